"""Quality filtering: remove boilerplate lines that repeat across a host's documents, and reject
documents with too little content left.

A single pass reduces each text to a few counts and one hash per line. Line counting and rule
evaluation use only these profiles; the text is read again only to produce the cleaned documents.
"""

import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from bindloom.functions.scalars import clip, row_hash
from bindloom.llm.batches import map_text
from bindloom.llm.columns import (
    hint_shuffle_hash,
    unused_column_name,
    with_struct_fields,
)
from bindloom.operators.joins import Lookup
from bindloom.sources.scratch import materialize, materialize_with_cleanup

_SYMBOLS = b"#*$%&|<>"
_PUNCTUATION = string.punctuation.encode()
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_LINES_SCHEMA = "array<struct<hash: bigint, number: int, n_words: int>>"
_PROFILE_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in _COUNT_COLUMNS), f"lines {_LINES_SCHEMA}"]
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds for the quality rules.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words belong to repeated trigrams. A line is removed if it appears
    in more than ``host_share`` of its host's documents, with that threshold clipped to between
    ``lowest_limit`` and ``highest_limit`` documents. A document that loses lines is marked
    ``depleted`` if its remaining words fall below ``min_words_left`` or ``min_percent_left``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    host_share: float = 0.01
    lowest_limit: int = 5
    highest_limit: int = 1000
    min_words_left: int = 20
    min_percent_left: int = 25


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, trigrams), np.int64, len(trigrams)) > 1
    return np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))


def _profile_text(text: str) -> tuple:
    data = text.encode()
    words = data.split()
    n_spaces = len(data) - sum(map(len, words))
    n_symbols = len(data) - len(data.translate(None, _SYMBOLS))
    lines = data.split(b"\n")
    non_blank_lines = [line for line in lines if line.strip()]

    line_profiles = []
    casefolded = text.casefold().encode().translate(_DIGITS_TO_ZERO, _PUNCTUATION)
    for line_number, line in enumerate(casefolded.split(b"\n")):
        if normalised := b" ".join(line.split()):
            signed_hash = xxhash.xxh3_64_intdigest(normalised) - 2**63
            line_profiles.append(
                (signed_hash, line_number, len(lines[line_number].split()))
            )
    n_dup_lines = len(non_blank_lines) - len(set(non_blank_lines))
    return (
        len(words),
        len(text) - n_spaces,
        n_symbols,
        n_dup_lines,
        _count_repeated_words(words),
        line_profiles,
    )


def _document_key(host_col: str) -> Column:
    """Build a join key that distinguishes documents even when their ids are null or duplicated."""
    return struct("doc_id", row_hash(0, host_col, "text").alias("content"))


def _find_frequent_lines(profiles: DataFrame, rules: LineRules) -> DataFrame:
    """Return ``host`` and ``hash`` for lines whose document frequency exceeds the host's threshold."""
    doc_hashes = profiles.select(
        "host", "identity.content", array_distinct("lines.hash").alias("all")
    )
    doc_hashes = doc_hashes.dropDuplicates(["host", "content"])
    threshold = clip(
        count("*") * rules.host_share, rules.lowest_limit, rules.highest_limit
    )
    host_thresholds = doc_hashes.groupBy("host").agg(threshold.alias("limit"))
    line_counts = (
        doc_hashes.select("host", explode("all").alias("hash"))
        .groupBy("host", "hash")
        .count()
    )
    # Nearly all lines are rare and most hosts are small, so filter both out before the join.
    candidates = materialize(line_counts.where(col("count") > rules.lowest_limit))
    with_thresholds = Lookup(
        host_thresholds.where(col("limit") > rules.lowest_limit)
    ).attach(candidates, ["host"])
    return with_thresholds.where(col("count") > coalesce("limit", lit(0))).select(
        "host", "hash"
    )


def _evaluate_rules(docs: DataFrame, rules: LineRules, host_col: str) -> DataFrame:
    keyed = docs.select(
        _document_key(host_col).alias("identity"),
        row_hash(0, host_col).alias("host"),
        "text",
    )
    profiled = with_struct_fields(
        keyed, map_text(docs.sparkSession, _profile_text, _PROFILE_SCHEMA)
    )
    profiles = materialize(profiled.drop("text"))
    lines = profiles.select("identity", "host", inline("lines"))
    removals = (
        Lookup(_find_frequent_lines(profiles, rules))
        .attach(lines, ["host", "hash"], "inner")
        .groupBy("identity")
        .agg(sort_array(collect_set(struct("number", "n_words"))).alias("lost"))
    )

    removed_lines = coalesce("lost", array())
    n_words = col("n_words")
    n_words_left = aggregate(
        removed_lines, n_words, lambda acc, line: acc - line["n_words"]
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    is_too_short = (n_words_left < rules.min_words_left) | (
        100 * n_words_left < rules.min_percent_left * n_words
    )
    is_depleted = (size(removed_lines) > 0) & is_too_short
    return profiles.join(removals, "identity", "left").select(
        "identity",
        *_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~is_depleted).alias("kept"),
        is_depleted.alias("depleted"),
        n_words_left.alias("n_words_left"),
        removed_lines["number"].alias("removed_lines"),
    )


def evaluate_documents(
    docs: DataFrame, rules: LineRules = LineRules(), host_col: str = "source"
) -> DataFrame:
    """Return ``doc_id``, the quality metrics and the rule outcomes for every input row.

    Words are split on ASCII whitespace, and ``removed_lines`` holds zero-based line numbers. Line
    comparison ignores case, ASCII punctuation, spacing and digit values; a line that is empty after
    normalisation is never removed. Identical texts from the same host are counted once, so
    duplicates do not cause each other's lines to be removed. A null host is treated as its own
    host. Null text has no words and fails the base checks. Ids may be null or duplicated.

    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    return (
        _evaluate_rules(docs, rules, host_col)
        .select("identity.doc_id", "*")
        .drop("identity")
    )


def _select_changes(evaluated: DataFrame) -> DataFrame:
    changed = evaluated.where(~col("kept") | (size("removed_lines") > 0))
    change = struct("identity", "kept", "removed_lines").alias("change")
    return changed.dropDuplicates(["identity"]).select(change)


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Bind the split result to a lambda argument so the text is split once, not once per line.
    return transform(array(split(text, "\n")), join_remaining_lines)[0]


def clean_documents(
    docs: DataFrame, rules: LineRules = LineRules(), host_col: str = "source"
) -> DataFrame:
    """Return the rows that pass ``evaluate_documents``, with boilerplate lines removed.

    Duplicate rows and all columns are preserved, regardless of column names. Empty input returns an
    empty DataFrame.
    """
    temp_col = unused_column_name(docs)
    changes = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _select_changes(_evaluate_rules(docs, rules, host_col)),
    )
    change, text = col(temp_col), col("text")
    cleaned_text = when(change.isNull(), text).otherwise(
        _remove_lines(text, change["removed_lines"])
    )
    return (
        docs.join(
            hint_shuffle_hash(changes.toDF(temp_col)),
            _document_key(host_col) == change["identity"],
            "left",
        )
        .where(change.isNull() | change["kept"])
        .withColumn("text", cleaned_text)
        .drop(temp_col)
    )
