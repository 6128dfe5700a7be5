"""Utilities for small files and directories on any Hadoop-compatible file system.

Only a ``TemporaryFolder`` is ever deleted. Overwritten output is moved to a sibling ``_replaced``
directory.
"""

import json
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_BYTES_PER_WRITE = 2**20


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def qualified(self) -> str:
        """Return the fully qualified path, as reported by Spark's file sources."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._hadoop_path)
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def rename(self, target: str) -> None:
        """Move the file or directory to ``target``, which must not exist."""
        destination = Location(self._spark, target)
        if destination.exists():
            raise FileExistsError(target)
        self._fs.mkdirs(destination._hadoop_path.getParent())
        if not self._fs.rename(self._hadoop_path, destination._hadoop_path):
            raise OSError(f"could not move {self.path} to {target}")

    def read_bytes(self) -> bytes:
        with closing(self._fs.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def create(self, chunks: Iterable[bytes]) -> None:
        """Write ``chunks`` to a new file, failing if it already exists."""
        with closing(self._fs.create(self._hadoop_path, False)) as stream:
            buffer = bytearray()
            for chunk in chunks:
                buffer += chunk
                if len(buffer) >= _BYTES_PER_WRITE:
                    stream.write(buffer)
                    buffer.clear()
            stream.write(buffer)


class TemporaryFolder(Location):
    """A temporary directory under ``parent``, deleted on close or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/bindloom-{uuid.uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._hadoop_path)

    def close(self) -> None:
        self._fs.delete(self._hadoop_path, True)
        self._fs.cancelDeleteOnExit(self._hadoop_path)


def _hidden_sibling_path(target: str, hidden_dir: str) -> str:
    parent, name = posixpath.split(target.rstrip("/"))
    return posixpath.join(parent, hidden_dir, f"{uuid.uuid4().hex}-{name}")


def staging_path(target: str) -> str:
    """Return a unique hidden path that can be renamed to ``target`` or one of its siblings."""
    return _hidden_sibling_path(target, "_staging")


@contextmanager
def staged(spark: SparkSession, target: str, replace: bool = True) -> Iterator[str]:
    """Yield a hidden staging path, then rename it to ``target`` if the block succeeds.

    Readers never see partial output, and a failed write leaves the existing output in place.
    """
    staging = staging_path(target)
    yield staging
    existing = Location(spark, target)
    if replace and existing.exists():
        existing.rename(_hidden_sibling_path(target, "_replaced"))
    Location(spark, staging).rename(target)


def write_file_atomic(spark: SparkSession, path: str, chunks: Iterable[bytes]) -> None:
    """Write a single file atomically."""
    with staged(spark, path) as staging:
        Location(spark, staging).create(chunks)


def write_json(spark: SparkSession, path: str, value: object) -> None:
    """Write a small value as a single JSON file."""
    write_file_atomic(
        spark, path, [json.dumps(value, indent=2, allow_nan=False).encode()]
    )
