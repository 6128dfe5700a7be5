"""Detect and redact secrets in a single pass, without a shuffle.

Three formats are always reported: a long value assigned to a secret-like name, an access key id and
a long hexadecimal string. In addition, each value in a credential context is scored by the number
of guesses needed to crack it, which separates real secrets from prose. A low-scoring value is still
reported if it is labelled as a password and follows common human password patterns.
"""

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from bindloom.llm.batches import map_text
from bindloom.llm.guess_cost import (
    COMMON_PASSWORDS,
    PLACEHOLDERS,
    Dictionary,
    Segment,
    find_min_cost_segmentation,
)

SECRET_FORMAT_KINDS = ("assign", "access", "hex")
# About 10^8 guesses, beyond which an online attack becomes impractical.
MIN_BITS = 26.0
_MIN_PASSWORD_LENGTH = 4
# These word separators do not add to the guess cost.
_SEPARATORS = ("_", "-", " ")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_LENGTH = 12
_STANDALONE_SECRET_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{14,}"),
    "hex": re.compile("[0-9a-f]{16,}"),
}

_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|["']?([^\s"',;]*[^\s"',;.]))"""
_ASSIGNMENT_OPERATOR = r"""["']?[ \t]*+(?::=|=>|[:=])[ \t]*+"""
# Credential contexts: a keyword that the text must contain, whether the value is a password, and
# a pattern whose last matched group is the value.
_CONTEXT_PATTERNS = [
    (keyword, is_password, re.compile(pattern, re.ASCII | re.IGNORECASE))
    for keyword, is_password, pattern in [
        (
            b"pass",
            True,
            rf"(?:pass(?:word|wd|phrase|code)|(?<![a-z])pass){_ASSIGNMENT_OPERATOR}{_VALUE_PATTERN}",
        ),
        (b"pass", True, rf"(?:pass(?:word|phrase) is:?|--password) ++{_VALUE_PATTERN}"),
        (b"pwd", True, rf"pwd{_ASSIGNMENT_OPERATOR}{_VALUE_PATTERN}"),
        (b"identified by", True, r"identified by ++'([^'\n]+)'"),
        (b"://", True, r"://[^\s/:@]*+:([^\s/@]++)@"),
        (b"secret", False, rf"secret{_ASSIGNMENT_OPERATOR}{_VALUE_PATTERN}"),
        (b"token", False, rf"token{_ASSIGNMENT_OPERATOR}{_VALUE_PATTERN}"),
        (b"credential", False, rf"credentials?{_ASSIGNMENT_OPERATOR}{_VALUE_PATTERN}"),
        (
            b"key",
            False,
            rf"(?:api|access|auth|private|secret|signing)[ _-]?key{_ASSIGNMENT_OPERATOR}{_VALUE_PATTERN}",
        ),
        (
            b"authorization",
            False,
            rf"""authorization{_ASSIGNMENT_OPERATOR}["']?(?:bearer|basic) ++{_VALUE_PATTERN}""",
        ),
    ]
]
# A variable, template placeholder or function call refers to a secret that is stored elsewhere.
_VARIABLE_NAME_PATTERN = r"""[\w .:/|$'"-]{0,200}"""
_VARIABLE_REFERENCE_PATTERN = re.compile(
    rf"""
    [$%\#]?(?: \{{+{_VARIABLE_NAME_PATTERN}\}}+ | \({_VARIABLE_NAME_PATTERN}\)s? | <{_VARIABLE_NAME_PATTERN}> | \[{_VARIABLE_NAME_PATTERN}\] )
    | [A-Za-z_][\w.]*+ (?: [(\[]{_VARIABLE_NAME_PATTERN}[)\],] | [(\[] )
    | (?<!["'])[a-z_]++(?:\.[A-Za-z_]++)++
    | (?<==\x20)[a-z]++(?:_[a-z]++)++
    | \$[A-Z_]++
    """,
    re.VERBOSE,
)
_PLACEHOLDER_PATTERN = re.compile(
    rf"(?:{'|'.join(sorted(PLACEHOLDERS, key=len, reverse=True))}|[-x*•#_. <>])*+",
    re.IGNORECASE,
)

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, value_start: int, guess_bits: double>>"


class Span(NamedTuple):
    """A detected secret. For assignments, ``value_start`` skips the name before the value."""

    kind: str
    start: int
    end: int
    value_start: int
    guess_bits: float | None = None


def _match_secret_formats(text: str, lower_bytes: bytes) -> Iterator[Span]:
    if any(
        keyword in lower_bytes for keyword in (b"passw", b"secret", b"token", b"key")
    ):
        for match in _ASSIGNMENT_PATTERN.finditer(text):
            if len(match[2]) >= _MIN_ASSIGNED_LENGTH:
                yield Span("assign", *match.span(), match.start(2))
    for kind, pattern in _STANDALONE_SECRET_PATTERNS.items():
        for match in pattern.finditer(text):
            yield Span(kind, *match.span(), match.start())


def _is_weak_password(value: str, segments: list[Segment]) -> bool:
    """Check whether a low-scoring value is a common password or has password-like patterns."""

    def is_walk_or_leetspeak(segment: Segment) -> bool:
        has_non_letters = not value[segment.start : segment.end].isalpha()
        return segment.pattern == "walk" or (
            segment.pattern == "word" and has_non_letters
        )

    is_common = value.lower().rstrip("!") in COMMON_PASSWORDS
    is_password_like = any(map(str.isdigit, value)) or any(
        map(is_walk_or_leetspeak, segments)
    )
    return len(value) >= _MIN_PASSWORD_LENGTH and (is_common or is_password_like)


def _is_placeholder_or_reference(text: str, start: int, end: int) -> bool:
    """Check whether a value is a placeholder or a reference to a secret stored elsewhere."""
    reference = _VARIABLE_REFERENCE_PATTERN.match(text, start)
    return bool(
        (reference and reference.end() >= end)
        or _PLACEHOLDER_PATTERN.fullmatch(text, start, end)
    )


def _looks_like_a_word(value: str) -> bool:
    return value.isalpha() and value[1:].islower()


@dataclass(frozen=True)
class _SecretScanner:
    min_bits: float
    dictionary: Dictionary

    def _judged(
        self, text: str, start: int, end: int, is_password: bool
    ) -> Span | None:
        if _is_placeholder_or_reference(text, start, end):
            return None
        value = text[start:end]
        segments = find_min_cost_segmentation(value, self.dictionary)
        bits = sum(
            seg.bits
            for seg in segments
            if value[seg.start : seg.end] not in _SEPARATORS
        )
        # Keys and tokens are machine-generated, so a word-like value is likely an unknown word.
        may_be_prose = not is_password and _looks_like_a_word(value)
        if bits >= (2 if may_be_prose else 1) * self.min_bits:
            return Span("credential", start, end, start, bits)
        if is_password and _is_weak_password(value, segments):
            return Span("weak", start, end, start, bits)
        return None

    def spans(self, text: str) -> list[Span]:
        lower_bytes = text.encode().lower()
        context_spans = {
            self._judged(text, *match.span(match.lastindex), is_password)
            for keyword, is_password, pattern in _CONTEXT_PATTERNS
            if keyword in lower_bytes
            for match in pattern.finditer(text)
        }
        spans = [
            *_match_secret_formats(text, lower_bytes),
            *sorted(context_spans - {None}),
        ]
        return sorted(spans, key=lambda span: span.start)

    def redacted(self, mask: str, text: str) -> str | None:
        parts, cursor = [], 0
        for start, end in sorted(
            (span.value_start, span.end) for span in self.spans(text)
        ):
            if _is_placeholder_or_reference(text, start, end):
                continue
            if start > cursor or not parts:
                parts += [text[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else None


def scan_secrets(
    docs: DataFrame, min_bits: float = MIN_BITS, dictionary: Dictionary | None = None
) -> DataFrame:
    """Add a ``secrets`` column with every ``Span`` in the text (code point offsets, end exclusive).

    The kind is one of ``SECRET_FORMAT_KINDS``, 'credential' for a value of at least ``min_bits``,
    or 'weak' for a password below that threshold. Spans are sorted by start and then by kind in the
    order listed here, and spans of different kinds may overlap. ``dictionary`` defaults to English,
    see ``Dictionary.from_vocabulary``. Rows are scanned independently, including duplicates; null
    or empty text has no secrets.

    An existing ``secrets`` column is overwritten. Empty input returns an empty DataFrame.
    """
    scanner = _SecretScanner(min_bits, dictionary or Dictionary.from_vocabulary())
    return docs.withColumn(
        "secrets", map_text(docs.sparkSession, scanner.spans, _SPANS_SCHEMA)
    )


def redact_secrets(
    docs: DataFrame,
    min_bits: float = MIN_BITS,
    mask: str = "[SECRET]",
    dictionary: Dictionary | None = None,
) -> DataFrame:
    """Replace each value detected by ``scan_secrets`` with ``mask``, merging overlapping spans.

    Placeholders and variable references are kept even if they match the assignment format. All rows
    and columns are preserved, regardless of column names, and empty input returns an empty
    DataFrame. Null text and text without secrets are left unchanged.
    """
    scanner = _SecretScanner(min_bits, dictionary or Dictionary.from_vocabulary())
    redacted = map_text(
        docs.sparkSession, functools.partial(scanner.redacted, mask), "string"
    )
    return docs.withColumn("text", coalesce(redacted, "text"))
