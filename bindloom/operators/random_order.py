"""Deterministic random ordering of rows, based only on a seed and the row contents.

Each row gets a random key: a 64-bit hash of the seed and the row. Unlike ``rand()``, the key does
not depend on file layout, task count or task retries.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
)

from bindloom.functions.scalars import (
    ColumnOrName,
    complex_literal,
    search_sorted,
    row_hash,
)
from bindloom.operators.ordering import Ordered
from bindloom.operators.parallel import get_shuffle_partitions
from bindloom.sources.datasets import create_literal_df

RANDOM_KEY = "_draw"

_BUCKETS_PER_TASK = 4


def with_random_key(
    df: DataFrame, seed: int, key: Sequence[str] | None = None
) -> DataFrame:
    """Add the random key column.

    Passing a unique ``key`` avoids a shuffle. Without one, duplicate rows are numbered first so
    that each gets its own random key.
    """
    if key:
        return df.withColumn(RANDOM_KEY, row_hash(seed, *key))
    numbered = number_duplicates(df, "_copy")
    return numbered.withColumn(RANDOM_KEY, row_hash(seed, *numbered.columns)).drop(
        "_copy"
    )


def number_duplicates(
    df: DataFrame, output_col: str, chunk_size: int = 10_000
) -> DataFrame:
    """Add ``output_col``, which numbers the exact duplicates of each row from 0.

    Duplicates are collapsed to a count before the shuffle and exploded again after it. A row with
    more than ``chunk_size`` duplicates is exploded in chunks across multiple tasks.
    """
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    last_index = col("_copies") - 1
    single_chunk_df = counts.where(last_index < chunk_size).withColumn(
        "_first", lit(0).cast("bigint")
    )
    multi_chunk_df = counts.where(last_index >= chunk_size).withColumn(
        "_first", explode(sequence(lit(0), last_index, lit(chunk_size)))
    )
    indices = sequence("_first", least(col("_first") + (chunk_size - 1), last_index))
    chunks = single_chunk_df.unionByName(
        multi_chunk_df.repartition(get_shuffle_partitions(df.sparkSession))
    )
    return chunks.select(*df.columns, explode(indices).alias(output_col))


def random_key_bucket(spark: SparkSession) -> Column:
    """Bucket the random key by its leading bits, giving a few equal-width ranges per task."""
    n_bits = (_BUCKETS_PER_TASK * get_shuffle_partitions(spark) - 1).bit_length()
    return shiftright(RANDOM_KEY, 64 - n_bits)


def order_by_random_key(keyed_df: DataFrame, groups: Sequence[str] = ()) -> Ordered:
    """Order the rows of each group by their random key."""
    return Ordered.of(
        keyed_df, groups, random_key_bucket(keyed_df.sparkSession), col(RANDOM_KEY)
    )


class RandomKeyHistogram:
    """Row counts per random key bucket, used to split rows at exact ranks without a global sort."""

    def __init__(self, keyed_df: DataFrame):
        self._draws = keyed_df.select(
            RANDOM_KEY, random_key_bucket(keyed_df.sparkSession).alias("bucket")
        )
        counts = sorted(self._draws.groupBy("bucket").count().collect())
        self._buckets = [bucket for bucket, _ in counts]
        *self._starts, self.n_rows = accumulate(
            (count for _, count in counts), initial=0
        )

    def section(
        self, start_ranks: Sequence[int], random_key: ColumnOrName = RANDOM_KEY
    ) -> Column:
        """Return each row's section index: the number of ``start_ranks`` at or below its 0-based rank.

        Only buckets that contain one of these ranks are sorted. A boundary can be off by one row
        only if two rows collide on the random key at that boundary (probability ``n_rows`` / 2**64).
        """
        boundary_keys = self._draws_at(
            [rank for rank in start_ranks if rank < self.n_rows]
        )
        return search_sorted(random_key, sorted(boundary_keys))

    def _draws_at(self, ranks: Sequence[int]) -> list[int]:
        if not ranks:
            return []
        bucket_indices = [bisect_right(self._starts, rank) - 1 for rank in ranks]
        buckets = [self._buckets[i] for i in bucket_indices]
        row_numbers = [
            rank - self._starts[i] + 1 for rank, i in zip(ranks, bucket_indices)
        ]
        targets_df = create_literal_df(
            self._draws.sparkSession,
            zip(buckets, row_numbers),
            "bucket bigint, place bigint",
        )
        matched_df = (
            self._draws.where(col("bucket").isin(set(buckets)))
            .withColumn(
                "place",
                row_number().over(Window.partitionBy("bucket").orderBy(RANDOM_KEY)),
            )
            .join(broadcast(targets_df), ["bucket", "place"])
        )
        return [row[RANDOM_KEY] for row in matched_df.select(RANDOM_KEY).collect()]


def shuffle_into_files(keyed_df: DataFrame, n_files: int) -> DataFrame:
    """Return the rows in random order, in ``n_files`` partitions of roughly equal size."""
    file_no = pmod(col(RANDOM_KEY), lit(n_files)).cast("int")
    return (
        keyed_df.repartitionById(n_files, file_no)
        .sortWithinPartitions(RANDOM_KEY)
        .drop(RANDOM_KEY)
    )


def shuffle_and_renumber(keyed_df: DataFrame, n_files: int) -> DataFrame:
    """Return the rows in random order with a 0-based ``row_no``, in ``n_files`` evenly sized partitions.

    Each row goes to partition ``file_no`` = floor(n_files * row_no / n), and each partition is
    sorted. The rows are shuffled only once.
    """
    histogram = RandomKeyHistogram(keyed_df)
    start_ranks = [
        -(-file_no * histogram.n_rows // n_files) for file_no in range(n_files)
    ]
    running_window = (
        Window.partitionBy("file_no")
        .orderBy(RANDOM_KEY)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    file_offset = complex_literal(start_ranks, "array<bigint>")[col("file_no")]
    return (
        keyed_df.withColumn("file_no", histogram.section(start_ranks[1:]))
        .repartitionById(n_files, "file_no")
        .withColumn("row_no", file_offset + F.count("*").over(running_window) - 1)
        .drop(RANDOM_KEY)
    )
