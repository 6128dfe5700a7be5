"""Tests for the training loop: shard aggregation, early stopping, checkpointing and resuming."""

import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from bindloom.models.shards import Batches, Shards


def test_sum_with_tree_aggregation(spark):
    def sum_ids(batches):
        return (
            {"total": batch["id"].to_numpy().sum(keepdims=True)} for batch in batches
        )

    assert Shards(spark.range(100, numPartitions=11), 11, fan_in=2).sum(sum_ids) == {
        "total": 4950
    }
    assert Shards(spark.range(0, numPartitions=3), 3, fan_in=2).sum(sum_ids) == {}


def test_sum_keeps_tensors_missing_from_some_partitions(spark):
    def emit_tensor_per_row(batches):
        return (
            {f"row{row_id}": np.ones(1)}
            for batch in batches
            for row_id in batch["id"].to_pylist()
        )

    assert Shards(spark.range(2, numPartitions=2), 2).sum(emit_tensor_per_row) == {
        "row0": 1,
        "row1": 1,
    }


def test_step_distributes_batches_evenly_across_tasks(spark):
    for step in Batches.of(
        spark.range(12_000), ["id"], seed=0, batch_size=30, n_steps=2
    ).steps:
        file_counts_df = step.examples.groupBy("_metadata.file_name").count()
        n_batches = [count for _, count in file_counts_df.collect()]
        assert sum(n_batches) == 200 and len(n_batches) == min(step.count, 200)
        assert max(n_batches) - min(n_batches) <= 1


def test_step_uses_all_cores_regardless_of_shuffle_partitions(spark, set_conf):
    n_cores = spark.sparkContext.defaultParallelism
    set_conf("spark.sql.shuffle.partitions", str(n_cores + 1))
    # Spark's size estimate ignores filter selectivity, so these few rows look as large as the input.
    examples_df = spark.range(n_cores * 10**6).where("id % 1000 = 0")
    for step in Batches.of(examples_df, ["id"], seed=0, batch_size=50, n_steps=2).steps:
        partition_counts_df = step.examples.groupBy(spark_partition_id()).count()
        assert [n_batches for _, n_batches in partition_counts_df.collect()] == [
            10
        ] * n_cores
