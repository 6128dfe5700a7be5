"""Helpers for processing Arrow batches in Python, in size-bounded slices of whole texts."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from bindloom.functions.scalars import ColumnOrName
from bindloom.models.shards import Shards
from bindloom.operators.tasks import BatchFunction, ship_package

_SLICE_SIZE = 2**20
_TREE_REDUCE_FAN_IN = 16


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of about a million bytes or items, never splitting a string or list."""
    is_list = pa.types.is_nested(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    slice_ids = np.cumsum(lengths.fill_null(0).to_numpy()) // _SLICE_SIZE
    _, starts, counts = np.unique(slice_ids, return_index=True, return_counts=True)
    return map(values.slice, starts, counts)


def make_sliced_udf(
    spark: SparkSession, load_func: Callable[[], BatchFunction], return_type: str
) -> Callable[[ColumnOrName], Column]:
    """Build an Arrow UDF that loads its function once per task and applies it slice by slice."""
    ship_package(spark)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = load_func()
        for batch in batches:
            yield from map(func, iter_slices(batch))

    # Nondeterministic so the optimizer never copies the call into a filter or a second projection.
    return arrow_udf(run, return_type).asNondeterministic()


def map_text(
    spark: SparkSession, func: Callable[[str], object], return_type: str
) -> Column:
    """Apply ``func`` to each row's full text. A null text is passed as the empty string."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text) for text in texts.to_pylist()], arrow_type)

    return make_sliced_udf(spark, lambda: map_batch, return_type)(text_or_empty())


def tree_sum_batches(
    df: DataFrame, accumulate: Callable[[np.ndarray, pa.RecordBatch], None], *shape: int
) -> np.ndarray:
    """Sum every batch of ``df`` into an array of fixed ``shape`` using ``accumulate``.

    Each task computes a partial sum. These are combined with a tree reduce, so no process receives
    more than a few arrays regardless of the number of tasks.
    """

    def partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[dict[str, np.ndarray]]:
        acc = np.zeros(shape)
        for batch in batches:
            accumulate(acc, batch)
        if acc.any():
            yield {"sum": acc}

    shards = Shards(df, df.rdd.getNumPartitions(), _TREE_REDUCE_FAN_IN)
    return shards.sum(partial_sum).get("sum", np.zeros(shape))
