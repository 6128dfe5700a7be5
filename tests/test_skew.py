"""Tests that skew-aware joins and windows match the built-in ones and keep partitions balanced."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lead, length, row_number, when

from bindloom.operators.joins import (
    Lookup,
    distinct_values,
    compute_per_distinct_value,
    salted_join,
)
from bindloom.operators.ordering import Ordered
from bindloom.operators.ranking import Ranking
from tests.support import executed_plan, largest_partition_share, collect_sorted_rows


@pytest.fixture
def rows(spark, set_conf):
    """Return a skewed DataFrame where 40% of the keys are 'hot' and 30% are null."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    digit = col("id") % 10
    key = when(digit < 4, "hot").when(digit < 7, (col("id") % 997).cast("string"))
    return spark.range(40_000, numPartitions=8).withColumn("key", key)


@pytest.fixture
def table(rows):
    keys_df = rows.select("key").distinct().where(~col("key").eqNullSafe("5"))
    return keys_df.withColumn("value", F.hash("key"))


def reference_join(rows, lookup_df, how):
    right_df = lookup_df.toDF("other", "value")
    return rows.join(right_df, col("key").eqNullSafe(col("other")), how).drop("other")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join(rows, table, how):
    joined_df = salted_join(rows, table, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        reference_join(rows, table, how)
    )
    assert largest_partition_share(joined_df) < 0.2


def test_salted_join_balances_duplicate_rows_and_single_partition_input(rows, table):
    for skewed_df in (rows.select("key"), rows.coalesce(1)):
        assert largest_partition_share(salted_join(skewed_df, table, ["key"])) < 0.2


@pytest.mark.parametrize(
    ("limit", "is_broadcast"), [("10MB", True), ("1k", False), ("-1", False)]
)
def test_lookup_is_broadcast_only_within_threshold(
    rows, table, set_conf, limit, is_broadcast
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", limit)
    joined_df = Lookup(table).attach(rows, ["key"])
    assert ("Broadcast" in executed_plan(joined_df)) == is_broadcast
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        reference_join(rows, table, "left")
    )
    assert largest_partition_share(joined_df) < 0.2


def test_distinct_values_repartitions_only_small_aggregates(spark):
    for n_rows, n_shuffles in ((1000, 2), (10**12, 1)):
        distinct_df = distinct_values(
            spark.range(n_rows).selectExpr("hash(id) AS value"), "value"
        )
        assert executed_plan(distinct_df).count("Exchange") == n_shuffles


def test_compute_per_distinct_value(rows):
    def add_length(df):
        return df.withColumn("length", length("key"))

    assert collect_sorted_rows(
        compute_per_distinct_value(rows, "key", add_length)
    ) == collect_sorted_rows(add_length(rows))


def test_bucketed_windows_match_builtin_windows(rows):
    id_col = col("id")
    ordered = Ordered.of(rows, ["key"], floor(id_col / 500), id_col)
    actual_df = ordered.looking_ahead("next", id_col).running_totals(sum=id_col).rows
    running_window = Window.partitionBy("key").orderBy(id_col)
    expected_df = rows.withColumns(
        {
            "next": lead(id_col).over(running_window),
            "is_first": row_number().over(running_window) == 1,
            "sum": F.sum(id_col).over(running_window),
            "sum_total": F.sum(id_col).over(Window.partitionBy("key")),
        }
    )
    assert collect_sorted_rows(
        actual_df.select(expected_df.columns)
    ) == collect_sorted_rows(expected_df)
    assert largest_partition_share(actual_df) < 0.2


def test_ranking_balances_partitions_for_narrow_score_range(rows):
    scored_df = rows.withColumns(
        {"binds": col("id") % 2, "prob": 0.5 + col("id") * 1e-12}
    )
    assert largest_partition_share(Ranking.of(scored_df, ["key"]).thresholds()) < 0.25


def test_score_ranges_are_small_and_balanced_with_many_shuffle_partitions(
    spark, set_conf
):
    scored_df = spark.range(200_000).selectExpr(
        "id % 2 AS binds", "pow(id / 2e5, 9) AS prob"
    )
    set_conf("spark.sql.shuffle.partitions", "300")
    counts_df = Ranking.of(scored_df).counts.groupBy("score_range").count()
    sizes = [size for _, size in counts_df.collect()]
    assert sum(sizes) == 200_000 and max(sizes) < 200_000 / 300
