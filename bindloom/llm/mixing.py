"""Temperature-based source mixing, using only DataFrame operations.

A source's weight is its token share raised to an exponent between 0 and 1, then normalised. An
exponent of 1 keeps the original distribution and 0 weights all sources equally. Each source is then
read as a stream of blocks, permuted again for each epoch, until its token quota is reached.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    struct,
)

from bindloom.functions.scalars import complex_literal, safe_divide, row_hash
from bindloom.llm.columns import hint_shuffle_hash, unused_column_name
from bindloom.operators.joins import Lookup
from bindloom.operators.ordering import Ordered
from bindloom.sources.scratch import materialize, materialize_with_cleanup

# Each pass over the sources evaluates every midpoint that five bisection steps could visit.
_INTERVALS_PER_PASS = 2**5
_SEARCH_PASSES = 4
# Number of leading hash bits used to range-partition each source's blocks per epoch for ranking.
_RANGE_BITS = 10


@dataclass(frozen=True)
class MixingConfig:
    """Configuration for source mixing.

    The distribution is flattened until its entropy, relative to uniform weights, reaches
    ``target_entropy``, or until a source would exceed ``max_epochs``, whichever comes first.
    The token budget is ``budget_share`` times the input token count.
    """

    target_entropy: float = 0.98
    max_epochs: float = 4.0
    budget_share: float = 1.0
    block_tokens: int = 2**16
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.budget_share <= self.max_epochs:
            raise ValueError("budget_share must be above 0 and at most max_epochs")


def word_count() -> Column:
    """Count the words in ``text``, approximating the token count without a tokenizer."""
    return regexp_count("text", lit(r"\S+"))


def _evaluate_exponents(
    sources: DataFrame, exponents: list[float], config: MixingConfig
) -> list[Row]:
    """Compute the normalised entropy, maximum epochs, total raw weight and budget per exponent."""
    raw_weight = F.pow("source_tokens", "exponent")
    total_weight = F.sum(raw_weight)
    budget = F.sum("source_tokens") * config.budget_share
    entropy = log(total_weight) - F.sum(raw_weight * log(raw_weight)) / total_weight
    mixtures = (
        sources.withColumn(
            "exponent", explode(complex_literal(exponents, "array<double>"))
        )
        .groupBy("exponent")
        .agg(
            safe_divide(entropy, log(count("*")), 1.0).alias("entropy"),
            (F.max(raw_weight / col("source_tokens")) * budget / total_weight).alias(
                "epochs"
            ),
            total_weight.alias("total"),
            budget.alias("budget"),
        )
    )
    return sorted(mixtures.collect())


def _bisect_exponent(sources: DataFrame, config: MixingConfig) -> Row:
    """Find the mixture at the entropy target or epoch cap. Both metrics fall as the exponent rises."""

    def should_flatten(mixture: Row) -> bool:
        return (
            mixture.entropy < config.target_entropy
            and mixture.epochs <= config.max_epochs
        )

    low, high = 0.0, 1.0
    for _ in range(_SEARCH_PASSES):
        step = (high - low) / _INTERVALS_PER_PASS
        candidates = _evaluate_exponents(
            sources, [low + n * step for n in range(_INTERVALS_PER_PASS + 1)], config
        )
        if not candidates:
            return Row(exponent=1.0, total=1.0, budget=0.0)
        n_flat_enough = sum(not should_flatten(mixture) for mixture in candidates)
        if n_flat_enough in (0, len(candidates)):
            return candidates[-1] if n_flat_enough else candidates[0]
        lower_mixture = candidates[n_flat_enough - 1]
        upper_mixture = candidates[n_flat_enough]
        low, high = lower_mixture.exponent, upper_mixture.exponent
    return lower_mixture if lower_mixture.epochs <= config.max_epochs else upper_mixture


def compute_source_weights(
    token_counts: DataFrame, config: MixingConfig = MixingConfig()
) -> DataFrame:
    """Return ``source_tokens``, ``exponent``, ``weight`` and ``quota`` for each source with tokens.

    ``token_counts`` must have ``source`` and ``n_tokens`` columns.
    """
    totals = token_counts.groupBy("source").agg(
        F.sum("n_tokens").alias("source_tokens")
    )
    sources = materialize(totals.where(col("source_tokens") > 0))
    mixture = _bisect_exponent(sources, config)
    weight = F.pow("source_tokens", mixture.exponent) / mixture.total
    quota = F.round(weight * mixture.budget).cast("bigint")
    return sources.withColumns(
        {"exponent": lit(mixture.exponent), "weight": weight, "quota": quota}
    )


def _schedule_block_reads(blocks: DataFrame, config: MixingConfig) -> DataFrame:
    """Return each block read that starts within its source's quota, with its starting token offset."""
    last_epoch = floor(col("quota") / col("source_tokens")).cast("int")
    block_hash = row_hash(config.seed, "block", "epoch")
    block_epochs = blocks.withColumn("epoch", explode(sequence(lit(0), last_epoch)))
    hash_range = shiftright(block_hash, 64 - _RANGE_BITS)
    permuted = Ordered.of(
        block_epochs, ["source", "epoch"], hash_range, block_hash, col("block")
    )
    with_end_offsets = permuted.running_totals(end=col("block_tokens")).rows
    start = col("epoch") * col("source_tokens") + col("end") - col("block_tokens")
    block_reads = with_end_offsets.select(
        "block", "epoch", "weight", "quota", start.alias("block_start")
    )
    return block_reads.where(col("block_start") < col("quota"))


def build_mixing_schedule(
    docs: DataFrame,
    config: MixingConfig = MixingConfig(),
    n_tokens: Column | None = None,
) -> DataFrame:
    """Build a schedule with one row for each time a document is sampled.

    Each row has ``doc_id``, ``source``, ``n_tokens``, the source's ``weight``, a zero-based ``epoch``
    and ``position``, the fraction of the source's quota consumed before the document. Ordering by
    ``position`` interleaves the sources in proportion to their weights. Documents are never
    truncated, so each source meets its quota to within half a document. The result is deterministic
    for a given seed, regardless of input partitioning.

    ``n_tokens`` defaults to ``word_count``. Documents with no tokens, such as those with null text,
    are never sampled. A null source is treated as its own source. Rows with the same id and source,
    including nulls, count as one document and their token counts are summed.

    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    row_tokens = word_count() if n_tokens is None else n_tokens
    token_counts = docs.groupBy("doc_id", "source").agg(
        F.sum(row_tokens).alias("n_tokens")
    )
    token_counts = materialize(token_counts.where(col("n_tokens") > 0))
    weights = Lookup(compute_source_weights(token_counts, config))

    doc_hash = row_hash(config.seed, "doc_id")
    block_number = pmod(
        doc_hash, ceil(col("source_tokens") / config.block_tokens)
    ).alias("number")
    block_docs = weights.attach(token_counts, ["source"]).withColumn(
        "block", struct("source", block_number)
    )
    blocks = block_docs.groupBy(
        "block", "source", "source_tokens", "weight", "quota"
    ).agg(F.sum("n_tokens").alias("block_tokens"))
    block_window = Window.partitionBy("block").orderBy(doc_hash, "doc_id")
    offset = F.sum("n_tokens").over(block_window) - col("n_tokens")
    start = col("block_start") + col("offset")
    return (
        block_docs.select(
            "doc_id", "source", "n_tokens", "block", offset.alias("offset")
        )
        .join(_schedule_block_reads(blocks, config), "block")
        .where(2 * start + col("n_tokens") <= 2 * col("quota"))
        .withColumn("position", start / col("quota"))
        .select("doc_id", "source", "n_tokens", "weight", "epoch", "position")
    )


def mix_sources(
    docs: DataFrame,
    config: MixingConfig = MixingConfig(),
    n_tokens: Column | None = None,
) -> DataFrame:
    """Resample and order the rows of ``docs`` according to ``build_mixing_schedule``.

    Each partition holds a random subset of the documents, sorted by ``position``. Any contiguous
    range of an output file therefore follows the source weights, and repeats of a document are an
    epoch apart. All input columns are preserved, regardless of their names. Empty input returns an
    empty DataFrame.
    """
    temp_col = unused_column_name(docs)
    join_key = struct("doc_id", "source")
    schedule = materialize_with_cleanup(
        docs.sparkSession, lambda: build_mixing_schedule(docs, config, n_tokens)
    )
    scheduled_reads = schedule.select(
        struct("position", join_key.alias("document")).alias(temp_col)
    )
    sampled = docs.join(
        hint_shuffle_hash(scheduled_reads), join_key == col(temp_col)["document"]
    )
    return sampled.sortWithinPartitions(col(temp_col)["position"]).drop(temp_col)
