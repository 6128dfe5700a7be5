"""Model checkpoints: Parquet tables with one row (tensor_name, shape, weights) per tensor."""

import json
import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from bindloom.sources.storage import Location, write_file_atomic

Tensors = dict[str, np.ndarray]

# Every executor receives a full copy of the model, so it must be small.
MAX_CHECKPOINT_BYTES = 256 * 2**20

_METADATA_KEY = b"bindloom"


def write_checkpoint(
    spark: SparkSession,
    path: str,
    tensors: Tensors,
    metadata: Mapping[str, object] | None = None,
) -> None:
    """Write tensors in row-major order, with JSON ``metadata``, to a single Parquet file."""
    value_type = pa.from_numpy_dtype(np.result_type(*tensors.values()))
    table = pa.table(
        {
            "tensor_name": list(tensors),
            "shape": pa.array(
                [t.shape for t in tensors.values()], pa.list_(pa.int32())
            ),
            "weights": pa.array(
                [t.ravel() for t in tensors.values()], pa.list_(value_type)
            ),
        },
        metadata={_METADATA_KEY: json.dumps(metadata or {})},
    )
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer)
    write_file_atomic(spark, path, [buffer.getvalue().to_pybytes()])


def read_checkpoint(spark: SparkSession, path: str) -> tuple[Tensors, dict]:
    """Read tensors and metadata from a checkpoint file or a Spark output directory."""
    location = Location(spark, path)
    if location.size() > MAX_CHECKPOINT_BYTES:
        raise ValueError(f"{path} is too large for a checkpoint")
    files = [location]
    if location.is_folder():
        part_names = [
            name for name in location.names() if not name.startswith((".", "_"))
        ]
        files = [Location(spark, f"{path}/{name}") for name in part_names]

    tensors, metadata = {}, {}
    for file in files:
        table = pq.ParquetFile(pa.BufferReader(file.read_bytes())).read()
        metadata.update(
            json.loads((table.schema.metadata or {}).get(_METADATA_KEY, "{}"))
        )
        names = table["tensor_name"].to_pylist()
        shapes = table["shape"].to_pylist()
        for name, shape, weights in zip(names, shapes, table["weights"]):
            if math.prod(shape) != len(weights):
                raise ValueError(
                    f"tensor {name} has {len(weights)} values, not the shape {shape}"
                )
            tensors[name] = weights.values.to_numpy().reshape(shape)
    return tensors, metadata


def add_key_prefix(prefix: str, tensors: Tensors) -> Tensors:
    """Prefix the tensor names so that multiple sets of tensors can share a checkpoint."""
    return {f"{prefix}/{name}": tensor for name, tensor in tensors.items()}


def extract_by_prefix(prefix: str, tensors: Tensors) -> Tensors:
    """Return the tensors stored under ``prefix`` by ``add_key_prefix``, with the prefix removed."""
    scope = f"{prefix}/"
    return {
        name.removeprefix(scope): t
        for name, t in tensors.items()
        if name.startswith(scope)
    }
