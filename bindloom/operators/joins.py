"""Skew-tolerant many-to-one joins against a table with one row per key.

All joins are null-safe: null keys match each other.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from bindloom.functions.scalars import complex_literal
from bindloom.operators.parallel import (
    repartition_aggregated,
    get_shuffle_partitions,
    estimate_task_count,
)
from bindloom.sources.scratch import materialize

# Keys with at least this fraction of the rows are salted. Adaptive execution handles milder skew.
_HOT_KEY_MIN_FRACTION = 0.01


def _rename_join_keys(
    table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    names = [f"_key{i}" for i in range(len(keys))]
    return table.withColumnsRenamed(dict(zip(keys, names))), names


def _null_safe_join_conditions(
    left_keys: Sequence[str], right_keys: Sequence[str]
) -> list[Column]:
    return [
        col(left).eqNullSafe(col(right)) for left, right in zip(left_keys, right_keys)
    ]


def _salt_hot_keys(
    df: DataFrame, table: DataFrame, on: Sequence[str], table_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a salted key hash to both sides: ``_route`` to ``df`` and ``_key_route`` to ``table``.

    Table rows with a hot key are replicated once per salt.
    """
    n_salts = get_shuffle_partitions(df.sparkSession)
    hashes = df.select(xxhash64(*on).alias("hash"))
    hot_hashes = complex_literal(
        hashes.stat.freqItems(["hash"], _HOT_KEY_MIN_FRACTION).first()[0],
        "array<bigint>",
    )

    # Derive the salt from the row and its partition id, so that it is stable across task retries
    # and duplicate rows in different partitions get different salts.
    hashable_cols = [
        df[f"`{name}`"] for name, data_type in df.dtypes if "map<" not in data_type
    ]
    hot_salt = pmod(
        xxhash64(*hashable_cols) % n_salts + spark_partition_id(), lit(n_salts)
    )
    left_hash = xxhash64(*on)
    right_hash = xxhash64(*table_keys)
    salt = when(array_contains(hot_hashes, left_hash), hot_salt).otherwise(0)
    max_salt = when(array_contains(hot_hashes, right_hash), n_salts - 1).otherwise(0)
    salted_df = df.withColumn("_route", left_hash.bitwiseXOR(salt))
    replicated_df = table.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    salted_right_hash = right_hash.bitwiseXOR(col("_salt"))
    return salted_df, replicated_df.withColumn("_key_route", salted_right_hash).drop(
        "_salt"
    )


def salted_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a 'left' or 'inner' shuffle join, salting hot keys to spread their rows across tasks.

    A fixed-size sketch detects hot keys in one extra pass over the key columns, so ``df`` should
    be cheap to read. Only the table rows with hot keys are replicated.
    """
    table, table_keys = _rename_join_keys(table, on)
    salted_df, replicated_df = _salt_hot_keys(df, table, on, table_keys)
    # Put the salted hash first in the join key, so the sort compares numbers, not long, similar strings.
    same_hash = col("_route") == col("_key_route")
    joined = salted_df.join(
        replicated_df.hint("merge"),
        [same_hash, *_null_safe_join_conditions(on, table_keys)],
        how,
    )
    return joined.drop("_route", "_key_route", *table_keys)


def salted_interleave(df: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Union and co-partition both DataFrames, salting hot keys as ``salted_join`` does.

    Use this when table rows are too wide to repeat on every matching row. Within a partition, each
    table row is flagged by ``_is_entry`` and immediately followed by the ``df`` rows with its key.
    """
    salted_df, replicated_df = _salt_hot_keys(df, table, on, on)
    entries = replicated_df.withColumnRenamed("_key_route", "_route").withColumn(
        "_is_entry", lit(True)
    )
    return (
        salted_df.withColumn("_is_entry", lit(False))
        .unionByName(entries, allowMissingColumns=True)
        .repartition(estimate_task_count(df), "_route")
        .sortWithinPartitions("_route", *on, desc("_is_entry"))
        .drop("_route")
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto-broadcast threshold in bytes; negative if it is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t").index(unit)


class Lookup:
    """A lookup table that is usually small, such as one row per protein or building block.

    The table is materialized once and its size measured. Joins broadcast it to avoid a shuffle if
    it fits within the session's broadcast threshold, and fall back to ``salted_join`` otherwise.
    """

    def __init__(self, table: DataFrame):
        observation = Observation()
        size_bytes = F.sum(octet_length(to_json(struct(*table.columns))))
        self.table = materialize(table.observe(observation, size_bytes.alias("size")))
        self.is_small = (observation.get["size"] or 0) <= broadcast_limit(
            table.sparkSession
        )

    def attach(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "left",
        names: Sequence[str] | None = None,
    ) -> DataFrame:
        """Join the table to ``df``, first renaming the table's columns to ``names`` if given."""
        table = self.table.toDF(*names) if names else self.table
        if not self.is_small:
            return salted_join(df, table, on, how)
        table, table_keys = _rename_join_keys(table, on)
        return df.join(
            broadcast(table), _null_safe_join_conditions(on, table_keys), how
        ).drop(*table_keys)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a column, evenly partitioned."""
    return repartition_aggregated(
        df.select(column).where(col(column).isNotNull()).distinct(), column
    )


def compute_per_distinct_value(
    df: DataFrame, column: str, compute: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``compute`` to the distinct values of ``column`` and join the new columns back to ``df``.

    The new columns are null wherever ``column`` is null.
    """
    return salted_join(df, compute(distinct_values(df, column)), [column])
