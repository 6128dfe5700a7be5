"""Helpers for partitioning, caching and running Spark actions concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from bindloom.functions.scalars import ColumnOrName

_BYTES_PER_COSTLY_TASK = 2**20
_BYTES_PER_FULL_TASK = 64 * 2**20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, but at least one per core."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count for expensive per-row work: one per core, or more for large inputs."""
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    max_tasks = get_shuffle_partitions(spark)
    if max_tasks == n_cores:
        return n_cores
    return min(
        max_tasks, max(n_cores, _estimate_size_bytes(df) // _BYTES_PER_COSTLY_TASK)
    )


def repartition_evenly(df: DataFrame, *unique_key: ColumnOrName) -> DataFrame:
    """Hash-partition rows evenly across tasks before expensive per-row work."""
    return df.repartition(estimate_task_count(df), xxhash64(*unique_key))


def repartition_aggregated(df: DataFrame, *unique_key: ColumnOrName) -> DataFrame:
    """Apply ``repartition_evenly`` to an aggregation result, skipping the shuffle if it is large.

    Adaptive execution coalesces small partitions by byte size, which would leave most cores idle
    when there are few rows and each is expensive to process.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    is_large = _estimate_size_bytes(df) > n_cores * _BYTES_PER_FULL_TASK
    return df if is_large else repartition_evenly(df, *unique_key)


def ensure_scan_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan to one partition per core if it has fewer. Larger scans are unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently in the caller's job group and return the results."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
