"""Read and write Parquet and CSV datasets, inferring the format from the path suffix."""

import logging
import posixpath
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import bool_or, col, concat_ws, count, count_if, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StringType, StructField, StructType

from bindloom.functions.csv_text import parse_field
from bindloom.schemas import TABLE_SCHEMAS
from bindloom.sources.storage import Location, staged

log = logging.getLogger(__name__)

# Quotes are escaped by doubling; backslashes and surrounding whitespace are preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Marker file written to a CSV folder when any value contains a line break.
_MULTI_LINE_MARKER = "_MULTI_LINE"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a known table from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


@contextmanager
def named_table(spark: SparkSession, data_dir: str, name: str) -> Iterator[str]:
    """Register a table as a temp view and yield the view name, for jobs that read by name."""
    view_name = f"{name}_{uuid.uuid4().hex}"
    read_table(spark, data_dir, name).createTempView(view_name)
    try:
        yield view_name
    finally:
        spark.catalog.dropTempView(view_name)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, avoiding deserialization in Python workers."""
    records = pa.array(list(rows), to_arrow_type(StructType.fromDDL(schema)))
    return spark.createDataFrame(pa.Table.from_struct_array(records))


def infer_dataset_format(path: str) -> str:
    """Return 'parquet' or 'csv' based on the case-sensitive suffix of ``path``."""
    for file_format in ("parquet", "csv"):
        if path.rstrip("/").endswith(f".{file_format}"):
            return file_format
    raise ValueError(f"unsupported format, expected a .parquet or .csv path: {path}")


def read_dataset(
    spark: SparkSession,
    path: str,
    required_columns: Mapping[str, str] | None = None,
    null_markers: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """Read a file or folder, raising an error if any of ``required_columns`` is missing.

    ``required_columns`` maps names to types. Parquet columns keep their stored types. For CSV,
    required columns are cast to the given type and all others are read as strings. Markers such as
    'NA' are parsed as null; if ``null_markers`` is false, this applies only to non-string columns.

    CSV files are split across tasks at line boundaries. If values contain line breaks, each file
    must be read by a single task: set ``multi_line``, unless ``write_dataset`` wrote the files.
    """
    required_columns = required_columns or {}
    is_csv = infer_dataset_format(path) == "csv"
    df = (
        _read_csv_as_strings(spark, path, multi_line=multi_line)
        if is_csv
        else spark.read.parquet(path)
    )
    missing = [name for name in required_columns if name not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks the required columns {missing}")
    return _cast_columns(df, required_columns, null_markers) if is_csv else df


def _read_csv_as_strings(
    spark: SparkSession, path: str, header: Sequence[str] = (), multi_line: bool = False
) -> DataFrame:
    folder = path if Location(spark, path).is_folder() else posixpath.dirname(path)
    multi_line = (
        multi_line
        or Location(spark, posixpath.join(folder, _MULTI_LINE_MARKER)).exists()
    )
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, enforceSchema=False
    )
    # With a non-empty nullValue, unquoted empty fields are null while "" stays an empty string.
    reader = reader.option("nullValue", "\0")
    if header:
        reader = reader.schema(
            StructType([StructField(name, StringType()) for name in header])
        )
    return reader.csv(path)


def _cast_columns(
    raw_df: DataFrame, types: Mapping[str, str], null_markers: bool
) -> DataFrame:
    types = {name: types.get(name, "string") for name in raw_df.columns}
    return raw_df.withColumns(
        {
            name: parse_field(raw_df[f"`{name}`"], data_type)
            for name, data_type in types.items()
            if null_markers or data_type != "string"
        }
    )


@dataclass(frozen=True)
class Dataset:
    """Handle to a written dataset, with its path, schema and row count."""

    spark: SparkSession
    path: str
    schema: StructType
    n_rows: int

    def read(self) -> DataFrame:
        """Read the dataset back with the schema it was written with."""
        if infer_dataset_format(self.path) == "parquet":
            return self.spark.read.schema(self.schema).parquet(self.path)
        types = {column.name: column.dataType.simpleString() for column in self.schema}
        raw_df = _read_csv_as_strings(self.spark, self.path, self.schema.names)
        return _cast_columns(raw_df, types, null_markers=False)


def _create_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    return df.write.format(file_format).options(
        **(_CSV_OPTIONS if file_format == "csv" else {})
    )


def _has_line_breaks(df: DataFrame, file_format: str) -> Column:
    is_csv = file_format == "csv"
    string_cols = [
        df[f"`{name}`"] for name, dtype in df.dtypes if is_csv and dtype == "string"
    ]
    return bool_or(concat_ws("", *string_cols).rlike("[\r\n]")).alias(
        _MULTI_LINE_MARKER
    )


def _write_multi_line_marker(
    spark: SparkSession, folder: str, observation: Observation
) -> None:
    if observation.get[_MULTI_LINE_MARKER]:
        Location(spark, f"{folder}/{_MULTI_LINE_MARKER}").create([])


def write_and_count(df: DataFrame, path: str, file_format: str = "parquet") -> int:
    """Write ``df`` to a new folder and return the row count, collected in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, count("*").alias("n_rows"), _has_line_breaks(df, file_format)
    )
    _create_writer(observed_df, file_format).save(path)
    _write_multi_line_marker(df.sparkSession, path, observation)
    return observation.get["n_rows"]


def write_dataset(df: DataFrame, path: str) -> Dataset:
    """Write ``df`` to the folder ``path``, overwriting any existing data."""
    file_format = infer_dataset_format(path)
    with staged(df.sparkSession, path) as staging_path:
        n_rows = write_and_count(df, staging_path, file_format)
    log.info("wrote %d rows to %s", n_rows, path)
    return Dataset(df.sparkSession, path, df.schema, n_rows)


def write_partitioned_datasets(
    df: DataFrame,
    partition_col: str,
    names: Sequence[str],
    folder: str,
    file_format: str = "parquet",
    options: Mapping[str, object] | None = None,
) -> dict[str, Dataset]:
    """Write a dataset ``folder/<name>.<format>`` for each value of ``partition_col``, in one pass.

    A name with no rows gets an empty dataset with the same schema. ``options`` are passed to the
    writer.
    """
    spark = df.sparkSession
    schema = df.drop(partition_col).schema
    staging_dir = f"{folder}/_staging/{uuid.uuid4().hex}"
    observation = Observation()
    counts = [count_if(col(partition_col) == name).alias(name) for name in names]
    observed_df = df.observe(observation, *counts, _has_line_breaks(df, file_format))
    _create_writer(observed_df, file_format).options(**(options or {})).partitionBy(
        partition_col
    ).save(staging_dir)

    datasets = {}
    for name in names:
        n_rows = observation.get[name]
        datasets[name] = Dataset(
            spark, f"{folder}/{name}.{file_format}", schema, n_rows
        )
        with staged(spark, datasets[name].path) as partition_path:
            if n_rows:
                Location(spark, f"{staging_dir}/{partition_col}={name}").rename(
                    partition_path
                )
                _write_multi_line_marker(spark, partition_path, observation)
            else:
                _create_writer(df.drop(partition_col).limit(0), file_format).save(
                    partition_path
                )
        log.info("wrote %d rows to %s", n_rows, datasets[name].path)
    return datasets


def read_partitioned_datasets(
    datasets: Mapping[str, Dataset], partition_col: str
) -> DataFrame:
    """Union the datasets from ``write_partitioned_datasets``, with names in ``partition_col``."""
    combined_df, *other_dfs = (
        ds.read().withColumn(partition_col, lit(n)) for n, ds in datasets.items()
    )
    for other_df in other_dfs:
        combined_df = combined_df.unionByName(other_df)
    return combined_df
