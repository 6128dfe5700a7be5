"""PCA whitening: project embeddings onto their top principal components, scaled to unit variance.

The covariance matrix is never materialized. Tasks centre their vectors and multiply them by a thin
block of trial vectors, and Spark sums the products with a tree aggregation. The data sent to the
driver therefore grows linearly with the dimension and is independent of the row count.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_max, col, size, struct, when

from bindloom.llm.batches import make_sliced_udf, iter_slices
from bindloom.llm.jacobi_davidson import JacobiDavidson
from bindloom.models.arrays import to_matrix
from bindloom.models.shards import Shards
from bindloom.operators.parallel import cached
from bindloom.operators.tasks import map_batches
from bindloom.sources.scratch import materialize, short_lived_frames

# Variances below this fraction of the largest are indistinguishable from rounding error.
_ZERO_TOLERANCE = 2.0**-40
_BLOCK_DTYPES = ("int8", "int16", "float32", "float64")
_ENTRIES_PER_CHUNK = 2**16


def has_finite_embedding() -> Column:
    """Check that ``embedding`` is non-empty and has no null, NaN or infinite entries."""
    # NaN sorts above all numbers, and array_contains returns null if it finds nulls but no match.
    is_finite = (array_max("embedding") < math.inf) & ~array_contains(
        "embedding", -math.inf
    )
    return is_finite.eqNullSafe(True)


@dataclass(frozen=True)
class Whitening:
    """A whitening transform fitted on ``n_vectors`` distinct vectors whose sum is ``total``.

    ``variances`` is in descending order. ``components`` has one unit-norm column per variance,
    signed so that its largest-magnitude entry is positive. ``identity_error`` is the maximum
    absolute difference between the whitened covariance of the training vectors and the identity.
    """

    n_vectors: int
    total: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.variances / self.total_variance

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten each row of ``vectors``."""
        return (
            (vectors - self.total / self.n_vectors)
            @ self.components
            / np.sqrt(self.variances)
        )

    def _whiten_lists(self, vectors: pa.ListArray) -> pa.ListArray:
        has_vector = vectors.is_valid().to_numpy(zero_copy_only=False)
        matrix = vectors.flatten().to_numpy().reshape(has_vector.sum(), len(self.total))
        offsets = np.append(0, np.cumsum(has_vector)) * len(self.variances)
        return pa.ListArray.from_arrays(
            offsets, self.whiten(matrix).ravel(), mask=vectors.is_null()
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add a ``whitened`` column with one entry per component, without a shuffle.

        The value is null unless the embedding passes ``has_finite_embedding`` and has the fitted
        dimension. Rows are transformed independently, including duplicates. An existing
        ``whitened`` column is overwritten. Empty input returns an empty DataFrame.
        """
        is_valid = has_finite_embedding() & (size("embedding") == len(self.total))
        whiten_udf = make_sliced_udf(
            df.sparkSession, lambda: self._whiten_lists, "array<double>"
        )
        return df.withColumn("whitened", whiten_udf(when(is_valid, col("embedding"))))


def _downcast_lossless(matrix: np.ndarray) -> np.ndarray:
    """Cast the matrix to the smallest lossless dtype, since every pass has to read it."""
    with np.errstate(invalid="ignore", over="ignore"):
        return next(
            cast for cast in map(matrix.astype, _BLOCK_DTYPES) if (cast == matrix).all()
        )


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for vectors in iter_slices(batch["embedding"]):
            matrix = _downcast_lossless(to_matrix(vectors).astype(float))
            yield pa.record_batch(
                {"block": [matrix.tobytes()], "type": [matrix.dtype.name]}
            )


def _decode_blocks(
    batches: Iterator[pa.RecordBatch], dimension: int
) -> Iterator[np.ndarray]:
    """Decode blocks into float64 matrices, in chunks small enough to fit in the CPU cache."""
    chunk_size = dimension * math.ceil(_ENTRIES_PER_CHUNK / dimension)
    for batch in batches:
        for block, dtype in zip(batch["block"], batch["type"].to_pylist()):
            entries = np.frombuffer(block.as_buffer(), dtype)
            for start in range(0, len(entries), chunk_size):
                yield entries[start : start + chunk_size].astype(float).reshape(
                    -1, dimension
                )


def _fit_blocks(
    blocks: Shards,
    n_vectors: int,
    dimension: int,
    n_components: int,
    solver: JacobiDavidson,
) -> Whitening:
    def sum_over_chunks(func: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[dict[str, np.ndarray]]:
            return (
                {"sum": func(vectors)} for vectors in _decode_blocks(batches, dimension)
            )

        return blocks.sum(compute_partial_sums)["sum"]

    def multiply_by_covariance(trial_vectors: np.ndarray) -> np.ndarray:
        def compute_partial_product(vectors: np.ndarray) -> np.ndarray:
            centred = vectors - mean
            return centred.T @ (centred @ trial_vectors)

        return sum_over_chunks(compute_partial_product) / n_vectors

    def compute_whitened_scatter(vectors: np.ndarray) -> np.ndarray:
        whitened = model.whiten(vectors)
        return whitened.T @ whitened

    total = sum_over_chunks(lambda vectors: vectors.sum(axis=0))
    mean = total / n_vectors
    trace = sum_over_chunks(lambda vectors: np.square(vectors - mean).sum()) / n_vectors
    variances, components = solver.leading_pairs(
        multiply_by_covariance, dimension, n_components
    )
    components *= np.sign(
        components[np.abs(components).argmax(axis=0), range(len(variances))]
    )
    has_variance = variances > _ZERO_TOLERANCE * variances[0]
    model = Whitening(
        n_vectors,
        total,
        components[:, has_variance],
        variances[has_variance],
        float(trace),
    )
    errors = sum_over_chunks(compute_whitened_scatter) / n_vectors - np.eye(
        has_variance.sum()
    )
    return replace(model, identity_error=float(np.abs(errors).max(initial=0)))


def fit_whitening(
    df: DataFrame, n_components: int = 4, solver: JacobiDavidson = JacobiDavidson()
) -> Whitening:
    """Fit a whitening transform on the ``embedding`` column.

    Embeddings are deduplicated so that frequent vectors do not bias the components. Only rows that
    pass ``has_finite_embedding`` and have the most common dimension (the larger on ties) are used.
    Covariances are normalized by n. Zero-variance directions are dropped, so empty input or a
    single vector yields no components. Equal variances get an arbitrary orthonormal basis of their
    eigenspace. Other columns are ignored.
    """
    if n_components < 1:
        raise ValueError("n_components must be at least 1")
    with short_lived_frames(df.sparkSession):
        vectors_df = materialize(
            df.select("embedding").where(has_finite_embedding()).distinct()
        )
        dimension_counts = vectors_df.groupBy(
            size("embedding").alias("dimension")
        ).count()
        (most_common,) = dimension_counts.agg(
            F.max(struct("count", "dimension"))
        ).first()
        if not most_common:
            return Whitening(0, np.empty(0), np.empty((0, 0)), np.empty(0), 0.0)
        train_df = vectors_df.where(size("embedding") == most_common.dimension)
        with cached(
            map_batches(train_df, _encode_blocks, "block binary, type string")
        ) as blocks_df:
            shards = Shards(blocks_df, blocks_df.rdd.getNumPartitions())
            return _fit_blocks(shards, *most_common, n_components, solver)
