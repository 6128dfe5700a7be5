"""License detection using prioritized signature rules, in a single pass with no shuffle.

A keyword search prefilters the rules to run on each text. When matches overlap, a match contained
in another is suppressed; otherwise the higher-priority rule wins.
"""

import bisect
import functools
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, array_sort, coalesce, lit

from bindloom.llm.batches import map_text
from bindloom.llm.columns import with_struct_fields
from bindloom.llm.license_rules import EVIDENCE_CONFIDENCE, GRANT_PATTERN, RULES, Rule

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_IS_WORD_BYTE = np.array([code > 0x7F or chr(code).isalnum() for code in range(256)])
_NORMALISATION_TABLE = bytes(
    code if _IS_WORD_BYTE[code] else 0x20 for code in range(256)
).lower()
_GRANT_PREFIX_PATTERN = re.compile(f" (?:{GRANT_PATTERN})$")
_GRANT_LOOKBACK_CHARS = 80
_GRANTED_CONFIDENCE = 0.9

_SCAN_SCHEMA = (
    "n_words bigint, license_matches array<struct<label: string, evidence: string, "
    "first_word: bigint, start: int, end: int, confidence: double, suppressed: boolean>>"
)


class _Match(NamedTuple):
    start: int
    end: int
    rank: int


def _resolve_overlaps(matches: list[_Match]) -> set[_Match]:
    """Drop nested matches, then resolve the remaining overlaps by priority (lowest rank wins)."""
    outermost, max_end = [], 0
    for match in sorted(
        matches, key=lambda match: (match.start, -match.end, match.rank)
    ):
        if match.end > max_end:
            outermost.append(match)
            max_end = match.end
    selected, is_covered = set(), bytearray(max_end)
    for match in sorted(outermost, key=lambda match: match.rank):
        if is_covered.find(1, match.start, match.end) < 0:
            is_covered[match.start : match.end] = b"\1" * (match.end - match.start)
            selected.add(match)
    return selected


class _LicenseScanner:
    def __init__(self, rules: Sequence[Rule]):
        priorities = list(EVIDENCE_CONFIDENCE)
        self._rules = sorted(rules, key=lambda rule: priorities.index(rule.evidence))

    @functools.cached_property
    def _keywords(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for rank, rule in enumerate(self._rules):
            keyword = f" {rule.keyword}"
            automaton.add_word(keyword, (*automaton.get(keyword, ()), rank))
        automaton.make_automaton()
        return automaton

    def _matches(self, normalised: str) -> Iterator[_Match]:
        for ranks in {ranks for _, ranks in self._keywords.iter(normalised)}:
            for rank in ranks:
                for regex_match in self._rules[rank].regex.finditer(normalised):
                    yield _Match(*regex_match.span(), rank)

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        words = text.encode().translate(_NORMALISATION_TABLE).split()
        normalised = b" ".join([b"", *words, b""]).decode("latin-1")
        matches = sorted(self._matches(normalised))
        if not matches:
            return len(words), []

        # A match spans from the space before its first word to the space after its last word.
        space_offsets = np.flatnonzero(
            np.frombuffer(normalised.encode("latin-1"), np.uint8) == 0x20
        )
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
        word_spans = np.flatnonzero(
            np.diff(_IS_WORD_BYTE[np.minimum(code_points, 0xFF)])
        ).reshape(-1, 2)
        selected, results = _resolve_overlaps(matches), []
        for match in matches:
            rule = self._rules[match.rank]
            first_word, end_word = (
                bisect.bisect_left(space_offsets, pos)
                for pos in (match.start, match.end)
            )
            confidence = EVIDENCE_CONFIDENCE[rule.evidence]
            if confidence and _GRANT_PREFIX_PATTERN.search(
                normalised, match.start - _GRANT_LOOKBACK_CHARS, match.start
            ):
                confidence = max(confidence, _GRANTED_CONFIDENCE)
            span = word_spans[first_word, 0], word_spans[end_word - 1, 1]
            suppressed = match not in selected
            results.append(
                (rule.label, rule.evidence, first_word, *span, confidence, suppressed)
            )
        return len(words), results


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan each full text and add ``n_words``, ``license_matches``, ``licenses`` and ``license_score``.

    Each match has a label, an evidence type, a zero-based first word index, a span in code points,
    a confidence and a ``suppressed`` flag. ``licenses`` holds the sorted, distinct labels of the
    unsuppressed matches, excluding denials (zero confidence). ``license_score`` is their highest
    confidence, or 0 if there are none. Ties between identical spans are broken by evidence priority,
    then by rule order. Rows are scanned independently, including duplicates, and null text is
    treated as empty.

    Existing columns with these names are overwritten. Empty input returns an empty DataFrame.
    """
    scanned = with_struct_fields(
        docs, map_text(docs.sparkSession, _LicenseScanner(rules).scan, _SCAN_SCHEMA)
    )
    valid_matches = F.filter(
        "license_matches", lambda m: ~m["suppressed"] & (m["confidence"] > 0)
    )
    return scanned.withColumns(
        {
            "licenses": array_sort(array_distinct(valid_matches["label"])),
            "license_score": coalesce(array_max(valid_matches["confidence"]), lit(0.0)),
        }
    )
