"""Tests that splits and shuffles have exact sizes and are independent of data values and partitioning."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from bindloom.operators.random_order import number_duplicates
from bindloom.plans.library import splits
from bindloom.schemas import BLOCK_COLUMNS
from tests.support import list_data_files, collect_sorted_rows, run_sql, sample_dir

NOT_NULL_PREDICATE = (
    "molecule_smiles IS NOT NULL AND protein_name IS NOT NULL AND binds IS NOT NULL"
)


def assert_largest_remainders(
    stratum_sizes: Counter, sample_sizes: Counter, n_sampled: int
):
    assert sample_sizes.total() == n_sampled
    rounded_up, rounded_down = [], []
    for stratum, size in stratum_sizes.items():
        base_quota, remainder = divmod(size * n_sampled, stratum_sizes.total())
        assert sample_sizes[stratum] in (base_quota, base_quota + 1)
        (rounded_up if sample_sizes[stratum] > base_quota else rounded_down).append(
            remainder
        )
    assert min(rounded_up, default=math.inf) >= max(rounded_down, default=0)


def assert_stratified(assignments, n_val: int, n_test: int):
    stratum_sizes = Counter(stratum for stratum, _ in assignments)
    train_val_sizes = Counter(
        stratum for stratum, split in assignments if split != "test"
    )
    train_sizes = Counter(stratum for stratum, split in assignments if split == "train")
    assert_largest_remainders(stratum_sizes, train_val_sizes, len(assignments) - n_test)
    assert_largest_remainders(
        train_val_sizes, train_sizes, len(assignments) - n_test - n_val
    )


def test_number_duplicates_spreads_duplicates_across_partitions(spark):
    df = spark.range(1003).select(when(col("id") < 3, "rare").alias("value"))
    numbered_rows = collect_sorted_rows(
        number_duplicates(df, "copy", 7).withColumn("task", spark_partition_id())
    )
    assert sorted(
        duplicate_no for value, duplicate_no, _ in numbered_rows if value is None
    ) == list(range(1000))
    assert sorted(
        duplicate_no for value, duplicate_no, _ in numbered_rows if value
    ) == [0, 1, 2]
    assert (
        max(Counter(partition_id for *_, partition_id in numbered_rows).values()) < 300
    )


def test_split_unstratified(spark, data_dir):
    rows = collect_sorted_rows(splits.split_unstratified(spark, data_dir))
    query = (
        f"SELECT id, protein_name, binds FROM library_train WHERE {NOT_NULL_PREDICATE}"
    )
    assert sorted(row[:3] for row in rows) == sorted(
        collect_sorted_rows(run_sql(data_dir, query))
    )
    assert sum(row[3] == "val" for row in rows) == math.ceil(len(rows) / 10)


def test_block_holdout_split(spark, data_dir):
    query = f"SELECT id, list_distinct([{', '.join(BLOCK_COLUMNS)}]) FROM library_train"
    blocks_by_id = dict(collect_sorted_rows(run_sql(data_dir, query)))
    rows = collect_sorted_rows(splits.block_holdout_split(spark, data_dir))
    holdout_blocks = {block for *_, blocks in rows for block in blocks}
    assert len(holdout_blocks) == math.ceil(
        3 * len(set().union(*blocks_by_id.values())) / 100
    )
    expected = {
        row_id: sorted(holdout_blocks.intersection(blocks))
        for row_id, blocks in blocks_by_id.items()
    }
    assert sorted(rows) == sorted(
        (row_id, int(bool(blocks)), blocks) for row_id, blocks in expected.items()
    )


def test_shuffle_library(spark, data_dir, tmp_path):
    rows = collect_sorted_rows(splits.shuffle_library(spark, data_dir, str(tmp_path)))
    ids = collect_sorted_rows(run_sql(data_dir, "SELECT id FROM library_train"))
    assert sorted(row[:1] for row in rows) == sorted(ids)
    assert all(file_no == 20 * row_no // len(rows) for _, row_no, file_no in rows)
    files = [
        pq.read_table(file) for file in list_data_files(tmp_path / "shuffled.parquet")
    ]
    assert [n for file in files for n in file["row_no"].to_pylist()] == list(
        range(len(rows))
    )
    if rows:
        assert [set(file["file_no"].to_pylist()) for file in files] == [
            {n} for n in range(20)
        ]


def test_shuffle_order_is_uncorrelated_with_ids(spark):
    rows = sorted(
        collect_sorted_rows(splits.shuffle_library(spark, sample_dir("sf0.01")))
    )
    positions = np.array([row_no for _, row_no, _ in rows])
    assert abs(np.corrcoef(positions, np.arange(len(positions)))[0, 1]) < 0.03
    assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.03
