"""Arrow-based helpers for running model inference, file I/O and user functions on executors."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import bindloom
from bindloom.functions.scalars import ColumnOrName
from bindloom.sources.scratch import new_scratch_path
from bindloom.sources.storage import Location

BatchFunction = Callable[[pa.Array], pa.Array]

_ROWS_PER_BATCH = 10_000
# Convert per-row results to Arrow in small batches, before the garbage collector has to scan them.
_ROWS_PER_CONVERSION = 32
_CONVERSION_ERRORS = (ValueError, TypeError, OverflowError)

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, whether or not it is installed there."""
    context = spark.sparkContext
    package_dir = Path(bindloom.__file__).parent
    if context in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_location = Location(spark, f"{new_scratch_path(spark, 'bindloom')}.zip")
    zip_location.create([buffer.getvalue()])
    context.addPyFile(zip_location.qualified())
    _shipped_contexts.add(context)


def make_batch_predict_udf(
    spark: SparkSession,
    make_predict_fn: Callable[[], BatchFunction],
    return_type: str | DataType,
    batch_size: int = 1024,
) -> Callable[[ColumnOrName], Column]:
    """Create a batch inference UDF that loads its model once per task.

    ``make_predict_fn`` returns a function that predicts up to ``batch_size`` rows per call. Only
    the input column is passed to the model, so labels stay on their rows without leaking to it.
    """
    ship_package(spark)

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict = make_predict_fn()
        for batch in batches:
            offsets = range(0, len(batch), batch_size)
            yield pa.concat_arrays(
                [predict(batch.slice(offset, batch_size)) for offset in offsets]
            )

    # Nondeterministic, so the optimiser never duplicates the call in a filter or second projection.
    return arrow_udf(predict_batches, return_type).asNondeterministic()


def make_batch_udf(
    spark: SparkSession,
    func: BatchFunction,
    return_type: str | DataType,
    batch_size: int = _ROWS_PER_BATCH,
) -> Callable[[ColumnOrName], Column]:
    """Like ``make_batch_predict_udf``, for a function that needs no per-task initialisation."""
    return make_batch_predict_udf(spark, lambda: func, return_type, batch_size)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | DataType,
) -> DataFrame:
    """Ship this package to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's columns as keyword arguments and return the rows it yields."""
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in func(**row)
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return map_batches(df, process_batches, schema)


def map_with_default(
    df: DataFrame, column: str, func: Callable, return_type: str, default: object
) -> DataFrame:
    """Apply a Python function to one column, adding ``result`` and ``failed`` columns.

    If the function raises or returns a value incompatible with ``return_type``, ``result`` is
    ``default`` and ``failed`` is true, so a single bad row never fails the job.
    """
    outcome_type = DataType.fromDDL(f"result {return_type}, failed boolean")
    arrow_type = to_arrow_type(outcome_type)

    def call_or_default(value: object) -> tuple[object, bool]:
        try:
            return func(value), False
        except Exception:
            return default, True

    def validate_or_default(outcome: tuple[object, bool]) -> tuple[object, bool]:
        try:
            pa.scalar(outcome, arrow_type)
        except _CONVERSION_ERRORS:
            return default, True
        return outcome

    def process_batch(values: pa.Array) -> pa.Array:
        outcomes = [call_or_default(value) for value in values.to_pylist()]
        try:
            return pa.array(outcomes, arrow_type)
        except _CONVERSION_ERRORS:
            return pa.array(map(validate_or_default, outcomes), arrow_type)

    outcome_col = make_batch_udf(
        df.sparkSession, process_batch, outcome_type, _ROWS_PER_CONVERSION
    )(column)
    return df.withColumn("_outcome", outcome_col).select(*df.columns, "_outcome.*")
