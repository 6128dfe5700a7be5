"""Format chosen and rejected conversations for preference training using DataFrame operations.

The common prefix of the two conversations is rendered once as the prompt. The remaining turns on
each side form its completion, which comes with a character-level loss mask.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from bindloom.operators.joins import Lookup
from bindloom.operators.ordering import Ordered
from bindloom.sources.scratch import materialize

_SIDES = ("chosen", "rejected")
_MAX_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``turn_start``, role, ``text_start``, text, ``turn_end``, ``separator``.

    The loss mask covers the text and ``turn_end`` of every turn whose role is ``trained_role``.
    """

    turn_start: str = "<|im_start|>"
    text_start: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.turn_start), turn["role"], lit(self.text_start))

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        footer = lit(self.turn_end + self.separator)
        texts = transform(
            turns, lambda turn: concat(self._header(turn), turn["text"], footer)
        )
        return array_join(texts, "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask spans for the output of ``render``.

        Offsets are computed from lengths, so delimiters in the text cannot inject a span.
        """

        def add_turn(acc: Column, turn: Column) -> Column:
            start = acc["length"] + length(self._header(turn))
            end = start + length(turn["text"]) + len(self.turn_end)
            span = struct(start.alias("start"), end.alias("end"))
            is_trained = turn["role"] == self.trained_role
            spans = when(is_trained, array_append(acc["spans"], span)).otherwise(
                acc["spans"]
            )
            return struct(
                (end + len(self.separator)).alias("length"), spans.alias("spans")
            )

        acc_schema = "struct<length: int, spans: array<struct<start: int, end: int>>>"
        return aggregate(turns, struct(lit(0), array()).cast(acc_schema), add_turn)[
            "spans"
        ]


def _turns(conversations: DataFrame, side: str) -> DataFrame:
    return conversations.where(col("conv_id").isNotNull()).select(
        "conv_id",
        lit(side).alias("side"),
        coalesce(col("turn").cast("bigint"), lit(_MAX_TURN)).alias("turn"),
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )


def _align_turns(turns: DataFrame) -> DataFrame:
    """Collect each side's sorted turns per part, and add the common prefix length ``n_equal``."""

    def collect_sorted_turns(side: str) -> Column:
        turn_set = collect_set(
            when(col("side") == side, struct("turn", "role", "text"))
        )
        return transform(
            sort_array(turn_set), lambda turn: turn.dropFields("turn")
        ).alias(side)

    is_equal = zip_with(*_SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected))
    n_equal = array_position(array_append(is_equal, False), False).cast("int") - 1
    parts = turns.groupBy("conv_id", "part").agg(*map(collect_sorted_turns, _SIDES))
    return parts.withColumn("n_equal", n_equal)


def _align_turns_chunked(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Apply ``_align_turns`` in chunks to conversations too long for a single row or task."""
    sort_cols = [col(name) for name in ("turn", "role", "text")]
    bucket = floor(col("turn") / turns_per_row)
    numbered = Ordered.of(
        turns.distinct(), ["conv_id", "side"], bucket, *sort_cols
    ).numbered("place")
    part = floor((col("place") - 1) / turns_per_row)
    parts = materialize(_align_turns(numbered.withColumn("part", part)))
    mismatched_parts = parts.where(col("n_equal") < greatest(*map(size, _SIDES)))
    first_mismatch = Lookup(
        mismatched_parts.groupBy("conv_id").agg(F.min("part").alias("fork"))
    )
    n_equal = when(col("part") > col("fork"), 0).otherwise(col("n_equal"))
    return (
        first_mismatch.attach(parts, ["conv_id"])
        .withColumn("n_equal", n_equal)
        .drop("fork")
    )


def build_preference_pairs(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Pair two DataFrames of ``conv_id``, ``turn``, ``role`` and ``text`` by conversation.

    Returns ``conv_id``, ``part``, ``n_prompt_turns``, ``prompt``, the completions ``chosen`` and
    ``rejected``, and ``chosen_mask`` and ``rejected_mask`` (end-exclusive code point spans).
    Each pair is one row with part 0. Pairs longer than ``turns_per_row`` turns are split into
    multiple parts; concatenating the parts gives the full prompt and completions.

    Turns are sorted by turn number with nulls last and ties broken by role and text, then compared
    by role and text. Duplicate rows are removed. A null role defaults to 'unknown' and null text to
    the empty string. Rows with a null ``conv_id`` are dropped. Identical conversations produce
    empty completions, and a conversation missing from one side produces an empty prompt.

    Other columns are ignored, and empty input returns an empty result.
    """
    turns = _turns(chosen, "chosen").union(_turns(rejected, "rejected"))
    turn_counts = turns.groupBy("conv_id").count()
    long_convs = Lookup(turn_counts.where(col("count") > turns_per_row))
    flagged = long_convs.attach(turns, ["conv_id"])
    is_long = col("count").isNotNull()
    parts = _align_turns(
        flagged.where(~is_long).withColumn("part", lit(0).cast("bigint"))
    )
    if not long_convs.table.isEmpty():
        parts = parts.unionByName(
            _align_turns_chunked(flagged.where(is_long), turns_per_row)
        )

    n_equal = col("n_equal")
    completions = {side: F.slice(side, n_equal + 1, size(side)) for side in _SIDES}
    return parts.select(
        "conv_id",
        "part",
        n_equal.alias("n_prompt_turns"),
        template.render(F.slice("chosen", 1, n_equal)).alias("prompt"),
        *[template.render(suffix).alias(side) for side, suffix in completions.items()],
        *[
            template.mask(suffix).alias(f"{side}_mask")
            for side, suffix in completions.items()
        ],
    )
