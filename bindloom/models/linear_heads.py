"""Logistic heads on dense features, trained with full-batch Adam on the focal loss.

All heads are trained in the same passes. Each pass sums the loss and gradient over every shard, so
the result does not depend on how the examples are partitioned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from bindloom.models.arrays import to_matrix
from bindloom.models.optimize import Adam, Focal
from bindloom.models.shards import Shards
from bindloom.sources.storage import Location
from bindloom.sources.tensors import Tensors, read_checkpoint, write_checkpoint


class HeadEpoch(NamedTuple):
    """Per-head row count, weights and mean loss after an epoch's optimizer step."""

    n_rows: np.ndarray
    weights: np.ndarray
    loss: np.ndarray


def _iter_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        yield [to_matrix(batch[name]) for name in ("features", "n_binders", "n_others")]


@dataclass(frozen=True)
class Scaling:
    """Per-head feature scaling, computed as (raw - shift) * factor."""

    shift: np.ndarray | float = 0.0
    factor: np.ndarray | float = 1.0

    @classmethod
    def standardizing(cls, shards: Shards) -> "Scaling":
        """Fit a scaling of integer features to zero mean and unit variance over each head's rows.

        Feature 0 is the intercept and is left unchanged. Any other constant feature is mapped to 0.
        """

        def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Tensors]:
            for features, n_binders, n_others in _iter_matrices(batches):
                row_counts = (n_binders + n_others).T
                values = features.astype(np.int64)
                yield {"sum": row_counts @ values, "squares": row_counts @ values**2}

        if not (sums := shards.sum(compute_moments)):
            return cls()
        # Arbitrary-precision Python integers keep the variance of a constant feature at exactly 0.
        total = sums["sum"].astype(object)
        sum_squares = sums["squares"].astype(object)
        n_rows = np.maximum(total[:, :1], 1)
        std = np.sqrt(((n_rows * sum_squares - total**2) / n_rows**2).astype(float))
        shift = (total / n_rows).astype(float)
        factor = np.divide(1, std, out=np.zeros_like(std), where=std > 0)
        shift[:, 0], factor[:, 0] = 0, 1
        return cls(shift, factor)


def _compute_loss_and_gradient(
    shards: Shards, weights: np.ndarray, scaling: Scaling
) -> Tensors:
    """Return per-head ``n_rows``, mean ``loss`` and ``gradient``; empty without examples."""
    raw_weights = weights * scaling.factor
    offsets = (raw_weights * scaling.shift).sum(axis=1)

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Tensors]:
        for features, n_binders, n_others in _iter_matrices(batches):
            features = features.astype(np.float64, copy=False)
            logits = features @ raw_weights.T - offsets
            losses, logit_grads = Focal().counted(logits, n_binders, n_others)
            gradient = (
                logit_grads.T @ features
                - logit_grads.sum(axis=0)[:, None] * scaling.shift
            )
            n_rows = (n_binders + n_others).sum(axis=0, dtype=np.float64)
            yield {"n_rows": n_rows, "loss": losses.sum(axis=0), "gradient": gradient}

    if sums := shards.sum(compute_partial_sums):
        n_rows = np.maximum(sums["n_rows"], 1)
        sums["loss"] = sums["loss"] / n_rows
        sums["gradient"] = sums["gradient"] * scaling.factor / n_rows[:, None]
    return sums


def fit_heads(
    shards: Shards,
    weights: np.ndarray,
    learning_rate: float,
    epochs: int,
    checkpoint_dir: str,
    scaling: Scaling = Scaling(),
) -> list[HeadEpoch]:
    """Train the heads with one Adam step per epoch, starting from ``weights`` (one row per head).

    The shards must contain ``features``, ``n_binders`` and ``n_others``. State is checkpointed
    after every epoch, and epochs already in ``checkpoint_dir`` are loaded instead of recomputed.
    Returns the per-epoch history, which is empty if there are no examples.
    """
    spark = shards.examples.sparkSession
    optimizer = Adam.starting_at({"weights": weights})
    stats = None
    history = []
    for epoch in range(epochs):
        path = f"{checkpoint_dir}/epoch_{epoch:03d}.parquet"
        if Location(spark, path).exists():
            stats, _ = read_checkpoint(spark, path)
            optimizer = Adam.from_tensors(stats)
        else:
            stats = stats or _compute_loss_and_gradient(shards, weights, scaling)
            if not stats:
                break
            optimizer = optimizer.step({"weights": stats["gradient"]}, learning_rate)
            stats = _compute_loss_and_gradient(
                shards, optimizer.weights["weights"], scaling
            )
            write_checkpoint(spark, path, {**optimizer.to_tensors(), **stats})
        history.append(
            HeadEpoch(stats["n_rows"], optimizer.weights["weights"], stats["loss"])
        )
    return history
