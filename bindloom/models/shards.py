"""Sharding of training examples across tasks, and tensor aggregation over the shards."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
)

from bindloom.functions.scalars import row_hash
from bindloom.operators.parallel import cached, repartition_evenly, estimate_task_count
from bindloom.operators.random_order import RANDOM_KEY
from bindloom.operators.tasks import map_batches
from bindloom.sources.scratch import materialize
from bindloom.sources.tensors import Tensors


def _total(partial_sums: Iterable[Tensors]) -> Tensors:
    total = {}
    for partial_sum in partial_sums:
        total |= {
            name: total.get(name, 0) + tensor for name, tensor in partial_sum.items()
        }
    return total


def _serialize_tensors(tensors: Tensors) -> Iterator[pa.RecordBatch]:
    if tensors:
        arrays = {name: np.asarray(tensor) for name, tensor in tensors.items()}
        yield pa.record_batch({"tensors": [pickle.dumps(arrays)]})


def _deserialize_tensors(batches: Iterable[pa.RecordBatch]) -> Iterator[Tensors]:
    return (
        pickle.loads(payload.as_buffer())
        for batch in batches
        for payload in batch["tensors"]
    )


def _sum_tensor_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _serialize_tensors(_total(_deserialize_tensors(batches)))


@dataclass(frozen=True)
class Shards:
    """Training examples split into ``count`` partitions."""

    examples: DataFrame
    count: int
    fan_in: int = 32

    def sum(
        self, compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Tensors]]
    ) -> Tensors:
        """Sum the tensors that ``compute`` yields on all shards; the result is empty if it yields none.

        Uses tree aggregation, so no process receives more than ``fan_in`` partial sums.
        """
        schema = "tensors binary"
        n_partitions = self.count
        partial_sums = map_batches(
            self.examples,
            lambda shard: _serialize_tensors(_total(compute(shard))),
            schema,
        )
        while n_partitions > self.fan_in:
            n_partitions = math.ceil(n_partitions / self.fan_in)
            with_partition_id = partial_sums.withColumn("part", spark_partition_id())
            repartitioned = with_partition_id.repartitionById(
                n_partitions, "part"
            ).sortWithinPartitions("part")
            partial_sums = map_batches(repartitioned, _sum_tensor_batches, schema)
        return _total(_deserialize_tensors(partial_sums.toArrow().to_batches()))


@contextmanager
def sharded(
    molecules: DataFrame, featurize: Callable[[DataFrame], DataFrame]
) -> Iterator[Shards]:
    """Repartition and featurize the molecules, caching the result for the ``with`` block.

    ``molecule_smiles`` must be unique. ``featurize`` adds the feature columns that replace it.
    """
    features = featurize(repartition_evenly(molecules, "molecule_smiles")).drop(
        "molecule_smiles"
    )
    with cached(features) as examples:
        yield Shards(examples, estimate_task_count(molecules))


@dataclass(frozen=True)
class Batches:
    """Examples assigned to batches by content hash, so results do not depend on cluster size.

    Each batch belongs to one step of an epoch. Storage is partitioned by step, so a step reads
    only its own batches.
    """

    steps: Sequence[Shards]

    @classmethod
    def of(
        cls,
        examples: DataFrame,
        key: Sequence[str],
        seed: int,
        batch_size: int,
        n_steps: int = 1,
    ) -> "Batches":
        """Batch examples by their unique ``key``. The input is read twice, so it should be cheap."""
        n_batches = n_steps * max(1, round(examples.count() / (batch_size * n_steps)))
        random_key = row_hash(seed, *key)
        n_cores = examples.sparkSession.sparkContext.defaultParallelism
        # Spark only balances a step's files across cores if the file count is a multiple of the core count.
        n_tasks = n_cores * max(1, estimate_task_count(examples) // n_cores)
        members = sort_array(
            collect_list(struct(random_key.alias(RANDOM_KEY), *examples.columns))
        )
        # A step takes as long as its largest task, so assign batches round-robin rather than by hash.
        batches = (
            examples.withColumn("batch_no", pmod(random_key, lit(n_batches)))
            .withColumn(
                "task", (floor(col("batch_no") / n_steps) % n_tasks).cast("int")
            )
            .repartitionById(n_tasks, "task")
            .groupBy("task", "batch_no")
            .agg(members.alias("members"))
            .select("batch_no", "members", (col("batch_no") % n_steps).alias("step"))
        )
        materialized = materialize(batches, partition_by=["step"])
        return cls(
            [
                Shards(materialized.where(col("step") == step), n_tasks)
                for step in range(n_steps)
            ]
        )


def iter_batches(
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the batch number and examples of each batch in one partition of a step."""
    for chunk in chunks:
        for batch_no, members in zip(chunk["batch_no"].to_pylist(), chunk["members"]):
            yield batch_no, pa.RecordBatch.from_struct_array(members.values)
