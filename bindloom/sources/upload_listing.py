"""Streaming source for pending uploads in an object store, keyed by file version.

Spark's built-in file source tracks seen paths indefinitely, so it would miss a re-upload to the
same path. It also skips empty and hidden files. This source uses the inbox itself as the queue,
since loaded files are moved out of it: the offset is a checksum of the pending file versions, and
each micro-batch lists those files.
"""

import hashlib
import sys
from collections.abc import Iterator, Mapping, Sequence
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

import bindloom
from bindloom.operators.tasks import ship_package
from bindloom.settings import IngestSettings
from bindloom.sources.object_store import VERSIONED_FILE, ObjectStore

_SOURCE_FORMAT = "bindloom_uploads"


class ListingReader(DataSourceStreamReader):
    """Stream reader that creates one input partition per directory with pending files."""

    def __init__(self, options: Mapping[str, str]):
        self._store = ObjectStore.at(options["store"])
        inboxes = options["inboxes"]
        self._inboxes = inboxes.split("/") if inboxes else None
        self._archive = options["archive"]
        self._prefix = options["prefix"]

    def _waiting(self) -> Iterator[tuple]:
        for bucket in self._inboxes or self._store.buckets():
            if bucket != self._archive:
                yield from self._store.walk(bucket, self._prefix)

    def initialOffset(self) -> dict:
        return {"waiting": "0"}

    def latestOffset(self) -> dict:
        digests = (
            hashlib.sha256(repr(file).encode()).digest() for file in self._waiting()
        )
        return {"waiting": f"{sum(map(int.from_bytes, digests)):x}"}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        folders = {
            (bucket, name.rpartition("/")[0]) for bucket, name, _ in self._waiting()
        }
        return [InputPartition(folder) for folder in sorted(folders)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        entries = self._store.entries(*partition.value, self._prefix)
        return ((bucket, name, version) for bucket, name, version in entries if version)


def _register_source(spark: SparkSession) -> None:
    """Register the pending uploads data source with the session.

    Spark plans streams in a separate driver-side process that cannot import shipped files. The
    class is nested so that it is pickled by value, and it then adds this package to ``sys.path``.
    """
    package_root = str(Path(bindloom.__file__).absolute().parents[1])

    class PendingUploadsDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return _SOURCE_FORMAT

        def schema(self) -> str:
            return VERSIONED_FILE

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            if package_root not in sys.path:
                sys.path.append(package_root)
            return import_module(__name__).ListingReader(self.options)

    ship_package(spark)
    spark.dataSource.register(PendingUploadsDataSource)


def stream_pending_uploads(
    spark: SparkSession,
    store: ObjectStore,
    settings: IngestSettings,
    inboxes: Sequence[str] = (),
) -> DataFrame:
    """Stream a full listing of the upload prefix in ``inboxes`` whenever any file there changes.

    ``inboxes`` defaults to all buckets except the archive, including buckets created later.
    """
    _register_source(spark)
    return spark.readStream.format(_SOURCE_FORMAT).load(
        store=store.uri,
        inboxes="/".join(inboxes),
        archive=settings.archive_bucket,
        prefix=settings.upload_prefix,
    )
