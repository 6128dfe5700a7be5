"""Estimate password strength from its minimum-cost segmentation into known patterns.

See Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016). Costs are in bits (log2 of
the number of guesses), so they are additive across segments. All pattern matchers and the dynamic
programming step run in linear time, so inputs are never truncated.
"""

import functools
import json
import math
import os
import re
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, groupby, pairwise
from pathlib import Path
from typing import NamedTuple

import ahocorasick

# The whole-word tokens in this vocabulary form a ranked list of ~30,000 English words and names.
DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Words used as placeholders for secrets in examples, templates and messages.
PLACEHOLDERS = """
    password secret token key example your my the here api none null true false user pass dummy
    sample placeholder redacted hidden required optional string value insert enter change me todo
    new old empty undefined unknown invalid incorrect expired missing access private public auth
    bearer client config env name foo bar baz
""".split()
# Common and default passwords that contain no digits.
COMMON_PASSWORDS = """
    qwerty admin letmein iloveyou welcome monkey dragon changeme root login guest test master hello
    freedom whatever sunshine princess football baseball soccer hockey shadow superman batman
    starwars michael jordan jennifer jessica charlie ashley hunter ranger buster tigger pepper
    ginger cookie cheese abcdef administrator postgres raspberry toor
""".split()

# Normalizes case and leetspeak. '1', '!' and 'l' all map to 'i', including in dictionary words.
_LEET_TRANSLATION = str.maketrans(
    string.ascii_uppercase, string.ascii_lowercase
) | str.maketrans("4@31!lL05$7", "aaeiiiiosst")

# US keyboard rows as (unshifted, shifted). A leading space aligns the lower rows with the top row.
_KEYBOARD_ROWS = (
    ("`1234567890-=", "~!@#$%^&*()_+"),
    (" qwertyuiop[]\\", " QWERTYUIOP{}|"),
    (" asdfghjkl;'", ' ASDFGHJKL:"'),
    (" zxcvbnm,./", " ZXCVBNM<>?"),
)
_KEY_POSITIONS = {
    key: (row, column)
    for row, layers in enumerate(_KEYBOARD_ROWS)
    for layer in layers
    for column, key in enumerate(layer)
    if key != " "
}
_SHIFTED_KEYS = frozenset("".join(shifted for _, shifted in _KEYBOARD_ROWS))
_ADJACENT_DIRECTIONS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)?[0-9]{2}"
# The regex for each date format, paired with the size of its search space in bits.
_DATE_PATTERNS = [
    (re.compile(f"(?=({pattern}))"), math.log2(guesses))
    for pattern, guesses in [
        (rf"{_DAY}([-./_]?){_MONTH}\2{_YEAR}", 3 * 365 * 100),
        (rf"{_MONTH}([-./_]?){_DAY}\2{_YEAR}", 3 * 365 * 100),
        (rf"{_YEAR}([-./_]?){_MONTH}\2{_DAY}", 3 * 365 * 100),
        ("(?:19|20)[0-9]{2}", 100),
    ]
]
# Match the shortest and the longest repeating unit, e.g. 'a' and 'aab' in 'aabaab'.
_REPEAT_PATTERNS = [
    re.compile(rf"({unit})\1++", re.DOTALL) for unit in (".{1,32}?", ".{1,32}")
]

# Rank multiplier for reversed words.
_REVERSAL_FACTOR = 8
# Per-match penalty for guessing which pattern type comes next.
_PATTERN_BITS = 1.0
_CHARACTER_BITS = dict.fromkeys(string.digits, math.log2(10)) | dict.fromkeys(
    string.ascii_lowercase, math.log2(26)
)
_OTHER_CHARACTER_BITS = 6.0


class Segment(NamedTuple):
    """A span of a password with its matched pattern type and cost in bits."""

    start: int
    end: int
    pattern: str
    bits: float


@dataclass(frozen=True)
class Dictionary:
    """Lowercase ``words`` ranked after the built-in word lists, most likely first."""

    words: tuple[str, ...] = field(default=(), repr=False)

    @classmethod
    def from_vocabulary(cls, path: str | None = None) -> "Dictionary":
        """Load the whole-word tokens of a BPE tokenizer that uses an end-of-word suffix.

        Token IDs must be in frequency order. Defaults to ``DEFAULT_VOCABULARY`` in $TOKENIZER_DIR.
        """
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        model = json.loads(vocab_path.read_bytes())["model"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        word_tokens = (
            token for token in sorted(vocab, key=vocab.get) if token.endswith(suffix)
        )
        words = (token.removesuffix(suffix) for token in word_tokens)
        return cls(tuple(word for word in words if re.fullmatch("[a-z]{3,}", word)))

    @functools.cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Automaton yielding (rank, spelling) for forward and reversed words in normalized text."""
        return _build_automaton(self.words)


@functools.lru_cache(maxsize=2)
def _build_automaton(words: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for rank, word in enumerate([*PLACEHOLDERS, *COMMON_PASSWORDS, *words], start=2):
        for guesses, spelling in ((rank, word), (_REVERSAL_FACTOR * rank, word[::-1])):
            key = spelling.translate(_LEET_TRANSLATION)
            automaton.add_word(
                key, min((guesses, spelling), automaton.get(key, (math.inf,)))
            )
    automaton.make_automaton()
    return automaton


def _match_dictionary_words(value: str, dictionary: Dictionary) -> Iterator[Segment]:
    for last_idx, (rank, word) in dictionary.automaton.iter(
        value.translate(_LEET_TRANSLATION)
    ):
        start = last_idx + 1 - len(word)
        token = value[start : last_idx + 1]
        n_uppercase = 1 if token.isupper() else sum(map(str.isupper, token))
        n_substitutions = sum(
            actual != expected for actual, expected in zip(token.lower(), word)
        )
        yield Segment(
            start, last_idx + 1, "word", math.log2(rank) + n_uppercase + n_substitutions
        )


def _match_dates(value: str) -> Iterator[Segment]:
    for pattern, bits in _DATE_PATTERNS:
        for match in pattern.finditer(value):
            yield Segment(*match.span(1), "date", bits)


def _match_repeats(value: str, dictionary: Dictionary) -> Iterator[Segment]:
    for match in chain.from_iterable(
        pattern.finditer(value) for pattern in _REPEAT_PATTERNS
    ):
        unit_bits = sum(
            segment.bits for segment in find_min_cost_segmentation(match[1], dictionary)
        )
        yield Segment(
            *match.span(),
            "repeat",
            unit_bits + math.log2(len(match[0]) / len(match[1])),
        )


def _get_key_direction(key: str, next_key: str) -> tuple[int, int] | None:
    if key in _KEY_POSITIONS and next_key in _KEY_POSITIONS:
        return (
            _KEY_POSITIONS[next_key][0] - _KEY_POSITIONS[key][0],
            _KEY_POSITIONS[next_key][1] - _KEY_POSITIONS[key][1],
        )
    return None


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    start = 0
    directions = (_get_key_direction(*keys) for keys in pairwise(value))
    for is_walk, run in groupby(directions, _ADJACENT_DIRECTIONS.__contains__):
        steps = list(run)
        if is_walk and len(steps) >= 2:
            keys = value[start : start + len(steps) + 1]
            n_straight_runs = sum(1 for _ in groupby(steps))
            n_shifts = sum(
                shifted for shifted, _ in groupby(keys, _SHIFTED_KEYS.__contains__)
            )
            bits = math.log2(
                len(_KEY_POSITIONS) / 2 * len(keys)
            ) + n_straight_runs * math.log2(len(_ADJACENT_DIRECTIONS))
            yield Segment(start, start + len(keys), "walk", bits + n_shifts)
        start += len(steps)


def match_known_patterns(
    value: str, dictionary: Dictionary = Dictionary()
) -> Iterator[Segment]:
    """Yield every dictionary word, date, repeat and keyboard walk found in ``value``."""
    words = _match_dictionary_words(value, dictionary)
    repeats = _match_repeats(value, dictionary)
    for segment in chain(
        words, _match_dates(value), repeats, _match_keyboard_walks(value)
    ):
        yield segment._replace(bits=segment.bits + _PATTERN_BITS)


def brute_force_bits(character: str) -> float:
    """Return the cost in bits of brute-forcing a single character."""
    return _CHARACTER_BITS.get(character, _OTHER_CHARACTER_BITS)


def find_min_cost_segmentation(
    value: str, dictionary: Dictionary = Dictionary()
) -> list[Segment]:
    """Split ``value`` into ``match_known_patterns`` and brute-force segments at minimum cost."""
    matches_by_end = defaultdict(list)
    for match in match_known_patterns(value, dictionary):
        matches_by_end[match.end].append(match)

    # For each prefix, track the minimum cost and the last segment of its optimal segmentation.
    costs = [0.0]
    backpointers = [Segment(0, 0, "brute force", 0.0)]
    for end, character in enumerate(value, start=1):
        bits = brute_force_bits(character)
        if backpointers[-1].pattern == "brute force":
            brute_force = Segment(
                backpointers[-1].start, end, "brute force", backpointers[-1].bits + bits
            )
        else:
            brute_force = Segment(end - 1, end, "brute force", bits)
        best = min(
            [brute_force, *matches_by_end.get(end, ())],
            key=lambda seg: costs[seg.start] + seg.bits,
        )
        costs.append(costs[best.start] + best.bits)
        backpointers.append(best)

    segments, end = [], len(value)
    while end:
        segments.append(backpointers[end])
        end = backpointers[end].start
    return segments[::-1]
