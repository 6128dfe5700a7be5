"""Logistic regression on fingerprints, fitted for several proteins and L2 penalties at once.

Each candidate is optimised with L-BFGS (Liu and Nocedal, 1989), and all run in lockstep: one pass
over the examples sums the losses and gradients of every candidate. The examples are packed once
into small bit matrices, so a pass costs little more than two matrix products per block.
"""

from collections.abc import Generator, Iterator, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from bindloom.models.optimize import sigmoid
from bindloom.models.shards import Shards
from bindloom.operators.parallel import cached
from bindloom.operators.tasks import map_batches
from bindloom.schemas import FINGERPRINT_BITS
from bindloom.sources.tensors import Tensors

_ROWS_PER_PRODUCT = 256
_BLOCK_SCHEMA = "used binary, bits binary, counts binary"
_LBFGS_HISTORY_SIZE = 40
# A fit has converged when the next step's expected decrease is below this fraction of the objective.
_TOLERANCE = 1e-4


class Candidate(NamedTuple):
    """Fitted weights (one per bit, then the intercept) and their unpenalised mean log losses."""

    weights: np.ndarray
    train_loss: float
    val_loss: float


def _minimize(
    point: np.ndarray,
) -> Generator[np.ndarray, tuple[float, np.ndarray], None]:
    """Run L-BFGS as a coroutine that yields points and receives their objective and gradient.

    The last point yielded is the minimum.
    """
    (value, gradient), history = (yield point), []
    while True:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        if -direction @ gradient < _TOLERANCE * max(value, 0.01):
            return

        next_value, next_gradient = yield point + direction
        while next_value > value + 1e-4 * direction @ gradient:
            direction = direction / 2
            next_value, next_gradient = yield point + direction
        history = [*history, (direction, next_gradient - gradient)][
            -_LBFGS_HISTORY_SIZE:
        ]
        point = point + direction
        value = next_value
        gradient = next_gradient


def _encode_block(batch: pa.RecordBatch, n_proteins: int) -> dict[str, bytes]:
    """Encode a batch as its ``used`` column indices, a packed ``bits`` matrix and ``counts``.

    Consecutive identical fingerprints collapse into one row of ``bits``, whose last column is the
    intercept. Each row's counts are indexed by protein, label and train/validation split.
    """
    fingerprints = batch["fp_bits"]
    bit_indices = fingerprints.flatten().to_numpy()
    is_used = np.append(np.bincount(bit_indices, minlength=FINGERPRINT_BITS) > 0, True)
    row_indices = np.repeat(np.arange(len(batch)), fingerprints.value_lengths())
    bits = np.zeros((len(batch), is_used.sum()), bool)
    bits[row_indices, np.cumsum(is_used).take(bit_indices) - 1] = bits[:, -1] = True
    packed = np.packbits(bits, axis=1)

    is_run_start = np.append(True, (packed[1:] != packed[:-1]).any(axis=1))
    count_indices = (
        np.asarray(batch[name]).astype(int)
        for name in ("protein_no", "binds", "is_val")
    )
    counts = np.zeros((n_proteins, 2, 2, is_run_start.sum()))
    np.add.at(
        counts,
        (*count_indices, np.cumsum(is_run_start) - 1),
        np.asarray(batch["count"]),
    )
    used_cols = np.flatnonzero(is_used).astype(np.int16)
    return {
        "used": used_cols.tobytes(),
        "bits": packed[is_run_start].tobytes(),
        "counts": counts.tobytes(),
    }


def _encode_blocks(
    n_proteins: int, chunks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in filter(len, chunks):
        offsets = range(0, len(chunk), _ROWS_PER_PRODUCT)
        blocks = [
            _encode_block(chunk.slice(offset, _ROWS_PER_PRODUCT), n_proteins)
            for offset in offsets
        ]
        yield pa.RecordBatch.from_pylist(blocks)


def _evaluate_weights(blocks: Shards, weights: np.ndarray) -> Tensors:
    """Return each protein's mean training ``bits`` and ``gradient``, and mean ``losses`` per split."""
    n_proteins, n_penalties, n_weights = weights.shape

    def compute_partial_sums(chunks: Iterator[pa.RecordBatch]) -> Iterator[Tensors]:
        n_rows = np.zeros((n_proteins, 1, 2))
        losses = np.zeros((n_proteins, n_penalties, 2))
        weights_by_bit = weights.reshape(-1, n_weights).T.copy()
        totals = np.zeros((n_weights, n_proteins * (1 + n_penalties)))
        for block in (block for chunk in chunks for block in chunk.to_pylist()):
            used_cols = np.frombuffer(block["used"], np.int16).astype(np.intp)
            counts = np.frombuffer(block["counts"]).reshape(n_proteins, 2, 2, -1)
            packed = np.frombuffer(block["bits"], np.uint8).reshape(
                counts.shape[-1], -1
            )
            bits = np.unpackbits(packed, axis=1, count=len(used_cols)).astype(float)
            logits = (
                (bits @ weights_by_bit.take(used_cols, 0))
                .T.copy()
                .reshape(n_proteins, n_penalties, -1)
            )
            neg_counts = counts[:, 0]
            pos_counts = counts[:, 1]
            split_counts = neg_counts + pos_counts
            log_term = np.log1p(np.exp(-np.abs(logits)))
            n_rows[:, 0] += split_counts.sum(axis=2)
            losses += (log_term + np.maximum(logits, 0)) @ neg_counts.mT
            losses += (log_term - np.minimum(logits, 0)) @ pos_counts.mT
            logit_grads = split_counts[:, :1] * sigmoid(logits) - pos_counts[:, :1]
            totals[used_cols] += (
                bits.T
                @ np.hstack([split_counts[:, :1], logit_grads]).reshape(-1, len(bits)).T
            )
        bit_sums, gradient = np.hsplit(totals.T.reshape(n_proteins, -1, n_weights), [1])
        yield {
            "n_rows": n_rows,
            "losses": losses,
            "bits": bit_sums,
            "gradient": gradient,
        }

    sums = blocks.sum(compute_partial_sums)
    n_rows = np.maximum(sums["n_rows"], 1)
    means = {name: sums[name] / n_rows[..., :1] for name in ("bits", "gradient")}
    return {**means, "losses": sums["losses"] / n_rows}


def fit_candidates(
    shards: Shards, n_proteins: int, penalties: Sequence[float]
) -> list[list[Candidate]]:
    """Fit a model per protein and penalty, minimising mean log loss + penalty / 2 * ||bit weights||^2.

    Each example has ``protein_no``, ``fp_bits``, ``binds``, an ``is_val`` flag and the ``count`` of
    rows it represents. The optimiser works on mean-centred bits, which gives the same minimum but
    converges faster. Consecutive examples with the same fingerprint are evaluated only once.
    """
    with cached(
        map_batches(shards.examples, partial(_encode_blocks, n_proteins), _BLOCK_SCHEMA)
    ) as blocks:
        return _search_penalties(
            replace(shards, examples=blocks), n_proteins, penalties
        )


def _search_penalties(
    blocks: Shards, n_proteins: int, penalties: Sequence[float]
) -> list[list[Candidate]]:
    points = np.zeros((n_proteins, len(penalties), FINGERPRINT_BITS + 1))
    is_bit = np.arange(FINGERPRINT_BITS + 1) < FINGERPRINT_BITS
    l2_strengths = np.outer(penalties, is_bit)
    optimizers = {
        index: _minimize(points[index].copy()) for index in np.ndindex(points.shape[:2])
    }
    for optimizer in optimizers.values():
        next(optimizer)

    bit_means = 0
    while optimizers:
        weights = points - ~is_bit * (points * bit_means).sum(axis=2, keepdims=True)
        evaluation = _evaluate_weights(blocks, weights)
        bit_means = evaluation["bits"] * is_bit
        loss_grads = evaluation["gradient"]
        objectives = (
            evaluation["losses"][..., 0] + (l2_strengths * points**2).sum(axis=2) / 2
        )
        gradients = (
            loss_grads - bit_means * loss_grads[..., -1:] + l2_strengths * points
        )
        for index, optimizer in list(optimizers.items()):
            try:
                points[index] = optimizer.send((objectives[index], gradients[index]))
            except StopIteration:
                del optimizers[index]
    return [
        [
            Candidate(fitted_weights, *map(float, losses))
            for fitted_weights, losses in zip(*protein_results)
        ]
        for protein_results in zip(weights, evaluation["losses"])
    ]
