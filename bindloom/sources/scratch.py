"""Scratch space on the cluster's shared storage, so intermediate data survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from bindloom.sources.storage import TemporaryFolder

_application_folders: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _get_application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc not in _application_folders:
        _application_folders[sc] = TemporaryFolder(
            spark, get_checkpoint_dir(spark)
        ).path
    return _application_folders[sc]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch folder, which is deleted on exit."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if provided, otherwise a new scratch path."""
    return out_dir or new_scratch_path(spark, "output")


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute ``df`` once and truncate its lineage.

    The result is stored as Parquet, so later reads benefit from column and partition pruning.
    """
    return _write_and_reload(
        df, _new_materialization_path(df.sparkSession), partition_by
    )


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate materializations."""
    path = _new_materialization_path(spark)
    with short_lived_frames(spark):
        return _write_and_reload(build_df(), path)


def _new_materialization_path(spark: SparkSession) -> str:
    return f"{_scoped_folder.get() or _get_application_folder(spark)}/frame-{uuid.uuid4().hex}"


def _write_and_reload(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_frames(spark: SparkSession) -> Iterator[None]:
    """Delete the DataFrames that this thread materializes in the block when it exits.

    Long-running jobs need this to keep scratch usage bounded.
    """
    with closing(TemporaryFolder(spark, _get_application_folder(spark))) as folder:
        token = _scoped_folder.set(folder.path)
        try:
            yield
        finally:
            _scoped_folder.reset(token)
