"""Helpers for writing test uploads to a local directory that acts as the object store."""

import io
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from bindloom.sources.datasets import create_literal_df

HEADER = "molecule_smiles,protein_name,binds\n"


def put_files(store_dir: Path, files: dict[str, str | bytes]) -> None:
    """Write files to the object store, given a mapping of 'bucket/name' paths to contents."""
    for object_path, content in files.items():
        (store_dir / object_path).parent.mkdir(parents=True, exist_ok=True)
        (store_dir / object_path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )


def stored(store_dir: Path) -> set[str]:
    """Return the 'bucket/name' paths of the files in all buckets."""
    return {
        str(path.relative_to(store_dir))
        for path in store_dir.glob("[!_]*/**/*")
        if path.is_file()
    }


def parquet_bytes(rows_per_group: int | None = None, **columns: list) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer, row_group_size=rows_per_group)
    return buffer.getvalue()


def make_upload_events(spark: SparkSession, *object_paths: str) -> DataFrame:
    payloads = [
        json.dumps(dict(zip(("bucket", "name"), path.split("/", 1))))
        for path in object_paths
    ]
    return create_literal_df(spark, zip(payloads), "payload string")
