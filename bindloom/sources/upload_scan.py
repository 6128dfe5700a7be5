"""Scan uploaded files with Spark's text and Parquet sources.

Each upload has its own header or schema, and any file may be corrupt. Tasks therefore inspect each
file's header line or footer first, and Spark then scans files with the same layout together. A file
is marked unreadable if its content cannot be decoded, whereas a storage error fails the task.
Extra Parquet columns are ignored regardless of their names, types or compression.
"""

import io
import math
import re
import shutil
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    is_valid_utf8,
    lit,
    pmod,
    regexp_replace,
    struct,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from bindloom.operators.joins import Lookup
from bindloom.operators.parallel import get_shuffle_partitions, repartition_evenly
from bindloom.operators.tasks import flat_map
from bindloom.operators.uploads import csv_header, csv_records, parquet_records
from bindloom.session import clone_session
from bindloom.sources.object_store import (
    FILE_KEY,
    VERSIONED_FILE,
    ObjectStore,
    column_list,
)
from bindloom.sources.scratch import materialize
from bindloom.sources.storage import Location

# Spark plans a scan from its full file list, so larger loads are split into multiple scans.
_FILES_PER_SCAN = 50_000
# By default, Spark launches one listing task per input file.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# The default open cost of 4 MiB per file would launch a task for every 32 small uploads.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "256k"}
_TEXT_LAYOUT = "lines"
_INSPECTION_SCHEMA = (
    f"{VERSIONED_FILE}, verdict string, scanned string, layout string, header binary"
)
# Spark's file sources skip hidden files, and treat other characters as globs or fail on them.
_SAFE_PATH_PATTERN = re.compile(r"[\w .,()/-]+/[A-Za-z0-9][\w .,()-]*", re.ASCII)
_BYTE_ORDER_MARK = "\ufeff".encode()
_UNSIGNED_TYPES = {8: "smallint", 16: "int", 32: "bigint", 64: "decimal(20,0)"}


class StorageError(Exception):
    """A storage read failure, as distinct from Arrow's ``OSError``, which may mean corrupt data."""


class _StoredFile(io.BufferedReader):
    def read(self, size: int = -1) -> bytes:
        try:
            return super().read(size)
        except OSError as error:
            raise StorageError(str(error)) from error


class _InspectionResult(NamedTuple):
    """Validation status of a file's header or footer, and the path of the file or copy to scan."""

    verdict: str
    scanned: str
    layout: str | None = None
    header: bytes | None = None


def _to_spark_type(arrow_type: pa.DataType) -> str:
    if pa.types.is_unsigned_integer(arrow_type):
        return _UNSIGNED_TYPES[arrow_type.bit_width]
    if pa.types.is_nested(arrow_type) or pa.types.is_temporal(arrow_type):
        raise TypeError(f"{arrow_type} is neither text nor a number")
    return from_arrow_type(arrow_type).simpleString()


def _get_compression_codecs(
    parquet: pq.ParquetFile, columns: Collection[str]
) -> set[str]:
    column_indices = [
        i for i, leaf in enumerate(parquet.schema) if leaf.path in columns
    ]
    row_groups = map(parquet.metadata.row_group, range(parquet.num_row_groups))
    return {
        row_group.column(i).compression
        for row_group in row_groups
        for i in column_indices
    }


def _is_spark_compatible(parquet: pq.ParquetFile, columns: Collection[str]) -> bool:
    """Return whether Spark can read the file directly.

    Spark has no Brotli codec and fails on column names that are duplicated or differ only in case.
    """
    name_lists = parquet.schema_arrow.names, [leaf.path for leaf in parquet.schema]
    is_ambiguous = any(
        len(set(map(str.lower, names))) < len(names) for names in name_lists
    )
    return not is_ambiguous and "BROTLI" not in _get_compression_codecs(
        parquet, columns
    )


def _load_paths(
    spark: SparkSession, reader: DataFrameReader, paths: Sequence[str]
) -> DataFrame:
    """Load ``paths`` like ``reader.load``, but without a JVM round trip per path."""
    if not paths:
        return reader.load([])
    java_paths = spark._jvm.java.util.regex.Pattern.compile("\0").split(
        "\0".join(paths)
    )
    return DataFrame(reader._jreader.load(java_paths), spark)


@dataclass(frozen=True)
class UploadScanner:
    """Read ``columns`` from uploads. ``aside`` is an empty directory in the store for copies."""

    store: ObjectStore
    columns: Mapping[str, str]
    aside: str

    def read(self, files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the files that exist and their records, both with ``version`` and ``verdict``."""
        try:
            inspected_df, records_df = self._read(files_df, decode_pages=False)
        except (Py4JJavaError, PySparkException):
            # A file with a valid footer can still have corrupt pages. Retry with page decoding to
            # exclude those files; any unrelated error is raised again.
            inspected_df, records_df = self._read(files_df, decode_pages=True)
        status_df = inspected_df.select(*FILE_KEY, "version", "verdict")
        return (
            flat_map(status_df, self._recheck, f"{VERSIONED_FILE}, verdict string"),
            records_df,
        )

    def _recheck(
        self, bucket_name: str, file_name: str, version: str, status: str
    ) -> Iterator[tuple]:
        """Mark a file unreadable if it changed during the scan; the new version is a new upload."""
        is_unchanged = self.store.version(bucket_name, file_name) == version
        yield bucket_name, file_name, version, status if is_unchanged else "unreadable"

    def _read(
        self, files_df: DataFrame, decode_pages: bool
    ) -> tuple[DataFrame, DataFrame]:
        keys_df = repartition_evenly(files_df.select(FILE_KEY), *FILE_KEY)
        metrics = Observation()
        file_lookup = Lookup(
            flat_map(keys_df, partial(self._inspect, decode_pages), _INSPECTION_SCHEMA)
            .withColumn(
                "header", csv_header(col("header").cast("string"), self.columns)
            )
            .observe(metrics, count("*").alias("n_files"))
        )
        valid_df = file_lookup.table.where(col("verdict") == "ok")
        n_scans = max(1, math.ceil(metrics.get["n_files"] / _FILES_PER_SCAN))
        scan_id = pmod(xxhash64("scanned"), lit(n_scans))
        scan_dfs = [
            self._scan(valid_df.where(scan_id == i), file_lookup)
            for i in range(n_scans)
        ]
        return file_lookup.table, reduce(lambda acc, df: acc.union(df), scan_dfs)

    def _scan(self, files_df: DataFrame, file_lookup: Lookup) -> DataFrame:
        n_tasks = get_shuffle_partitions(files_df.sparkSession)
        key_cols = [*FILE_KEY, "version"]
        spark = clone_session(
            files_df.sparkSession,
            {_LISTING_PARALLELISM_KEY: str(n_tasks), **_SMALL_FILES_CONF},
        )
        root = Location(spark, self.store.uri).qualified()
        paths_by_layout = {_TEXT_LAYOUT: []}
        for layout, path in files_df.select("layout", "scanned").collect():
            paths_by_layout.setdefault(layout, []).append(f"{root}/{path}")
        root_pattern = rf"^([^/]+/+){{{len(re.findall('[^/]+', root))}}}"
        rel_path = url_decode(regexp_replace("_metadata.file_path", root_pattern, ""))

        def join_file_metadata(df: DataFrame) -> DataFrame:
            keyed_df = df.select(
                struct(*df.columns).alias("stored"), rel_path.alias("scanned")
            )
            return file_lookup.attach(keyed_df, ["scanned"])

        text_reader = spark.read.format("text").option("lineSep", "\n")
        lines_df = join_file_metadata(
            _load_paths(spark, text_reader, paths_by_layout.pop(_TEXT_LAYOUT))
        )
        line = regexp_replace("stored.value", r"\r\z", "")
        # Strip the trailing CR only from valid UTF-8, since the regex would replace invalid bytes.
        line = when(is_valid_utf8("stored.value"), line).otherwise(col("stored.value"))
        lines_df = lines_df.select(*key_cols, "header", line.alias("line"))
        records_df = csv_records(
            lines_df.where(col("line") != ""), self.columns, key_cols
        )
        for layout, paths in paths_by_layout.items():
            parquet_reader = spark.read.format("parquet").schema(
                StructType.fromDDL(layout)
            )
            parquet_df = join_file_metadata(_load_paths(spark, parquet_reader, paths))
            records_df = records_df.union(
                parquet_records(parquet_df, self.columns, key_cols)
            )
        return materialize(records_df)

    def _inspect(
        self, decode_pages: bool, bucket_name: str, file_name: str
    ) -> Iterator[tuple]:
        if not (version := self.store.version(bucket_name, file_name)):
            return
        path = f"{bucket_name}/{file_name}"
        with _StoredFile(self.store.open(path)) as file:
            if file_name.endswith(".parquet"):
                result = self._inspect_parquet(file, path, decode_pages)
            elif file_name.endswith(".csv"):
                result = self._inspect_csv(file, path)
            else:
                result = _InspectionResult("bad_suffix", path)
        yield bucket_name, file_name, version, *result

    def _inspect_csv(self, file: _StoredFile, path: str) -> _InspectionResult:
        lines = (re.sub(rb"\r?\n", b"", line) for line in iter(file.readline, b""))
        if not (header := next(filter(None, lines), None)):
            return _InspectionResult("missing_column", path)
        file.seek(-1, io.SEEK_END)
        # Pad with CRLF so that a leading BOM or trailing CR is read as data instead of stripped.
        needs_padding = file.read() == b"\r" or header.startswith(_BYTE_ORDER_MARK)
        if needs_padding or not _SAFE_PATH_PATTERN.fullmatch(path):
            file.seek(0)
            with self._new_copy() as (path, sink):
                sink.write(b"\r\n")
                shutil.copyfileobj(file, sink)
                sink.write(b"\r\n")
        return _InspectionResult("ok", path, _TEXT_LAYOUT, header)

    def _inspect_parquet(
        self, file: _StoredFile, path: str, decode_pages: bool
    ) -> _InspectionResult:
        try:
            parquet = pq.ParquetFile(file)
            status, layout = self._judge_footer(parquet)
            if status != "ok":
                return _InspectionResult(status, path)
            needs_copy = not _SAFE_PATH_PATTERN.fullmatch(
                path
            ) or not _is_spark_compatible(parquet, self.columns)
            if decode_pages or needs_copy:
                for _ in parquet.iter_batches(columns=list(self.columns)):
                    pass
        except (OSError, pa.ArrowException):
            return _InspectionResult("unreadable", path)
        return _InspectionResult(
            "ok", self._copy_columns(parquet) if needs_copy else path, layout
        )

    def _judge_footer(self, parquet: pq.ParquetFile) -> tuple[str, str | None]:
        """Validate the footer and return the status and schema of the required non-void columns."""
        schema, types = parquet.schema_arrow, {}
        if not self.columns.keys() <= set(schema.names):
            return "missing_column", None
        if any(schema.names.count(name) > 1 for name in self.columns):
            return "unreadable", None
        if "LZO" in _get_compression_codecs(parquet, self.columns):
            return "lzo_codec", None
        for name in self.columns:
            try:
                types[name] = _to_spark_type(schema.field(name).type)
            except TypeError:
                return f"bad_{name}", None
        non_void_types = {
            name: dtype for name, dtype in types.items() if dtype != "void"
        }
        return "ok", f"struct<{column_list(non_void_types)}>"

    def _copy_columns(self, parquet: pq.ParquetFile) -> str:
        schema = pa.schema(map(parquet.schema_arrow.field, self.columns))
        with self._new_copy() as (path, sink), pq.ParquetWriter(sink, schema) as writer:
            for batch in parquet.iter_batches(columns=schema.names):
                writer.write_batch(batch)
        return path

    @contextmanager
    def _new_copy(self) -> Iterator[tuple[str, pa.NativeFile]]:
        path = f"{self.aside}/{uuid.uuid4().hex}"
        with self.store.filesystem.open_output_stream(
            f"{self.store.root}/{path}"
        ) as sink:
            yield path, sink
