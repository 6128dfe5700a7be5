"""A trigram model that predicts a masked token from the two tokens on each side of it.

Training is a single aggregation that counts trigrams. The mask id is counted like any other id,
so the model also handles contexts that contain masked tokens.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, posexplode, when

from bindloom.functions.tokens import MASK_ID
from bindloom.models.arrays import to_list_array, to_matrix
from bindloom.operators.tasks import make_batch_udf
from bindloom.sources.tensors import read_checkpoint, write_checkpoint

# Pseudo-count given to the lower-order estimate when smoothing.
_BACKOFF_WEIGHT = 2.0


def _token_id_at(ids_col: str, position: Column, n_ids: int) -> Column:
    """Return the id at ``position``, or the sentinel ``n_ids`` if out of bounds or out of vocabulary."""
    token_id = get(ids_col, position)
    return when((token_id >= 0) & (token_id < n_ids), token_id).otherwise(n_ids)


def _smooth_with_backoff(
    counts: np.ndarray, backoff_probs: np.ndarray | float
) -> np.ndarray:
    return (counts + _BACKOFF_WEIGHT * backoff_probs) / (
        counts.sum(-1, keepdims=True) + _BACKOFF_WEIGHT
    )


@dataclass(frozen=True)
class TokenContextModel:
    """A trigram model where ``chances[a, b, c]`` is the probability that id c follows ids a and b."""

    chances: np.ndarray

    @classmethod
    def fit(cls, sequences: DataFrame, ids_col: str, n_ids: int) -> "TokenContextModel":
        """Fit the model on arrays of token ids in which masked tokens are set to the mask id."""
        trigram = [
            _token_id_at(ids_col, col("pos") - lag, n_ids).alias(f"id{lag}")
            for lag in (2, 1, 0)
        ]
        # Collects at most (n_ids + 1) ** 3 rows, regardless of the number of sequences.
        trigram_counts = (
            sequences.select(ids_col, posexplode(ids_col))
            .groupBy(*trigram)
            .count()
            .toArrow()
        )
        *indices, frequencies = (column.to_numpy() for column in trigram_counts.columns)
        counts = np.zeros((n_ids + 1,) * 3)
        counts[tuple(indices)] = frequencies
        unigram_probs = _smooth_with_backoff(counts.sum(axis=(0, 1)), 1 / len(counts))
        return cls(
            _smooth_with_backoff(
                counts, _smooth_with_backoff(counts.sum(axis=0), unigram_probs)
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TokenContextModel":
        """Load a model written by ``save``."""
        return cls(**read_checkpoint(spark, path)[0])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the probability table to a single checkpoint file."""
        write_checkpoint(spark, path, {"chances": self.chances})

    def _fill(self, contexts: pa.ListArray) -> pa.ListArray:
        far_left, left, right, far_right = to_matrix(contexts).T
        likelihoods = (
            self.chances[far_left, left, :-1]
            * self.chances[left, :-1, right]
            * self.chances[:-1, right, far_right].T
        )
        likelihoods[:, MASK_ID] = 0
        return to_list_array(likelihoods / likelihoods.sum(axis=1, keepdims=True))

    def probabilities(
        self, spark: SparkSession, ids_col: str, position: Column
    ) -> Column:
        """Return the probability of each token id at ``position`` in the array column ``ids_col``."""
        n_ids = len(self.chances) - 1
        context = array(
            *[
                _token_id_at(ids_col, position + offset, n_ids)
                for offset in (-2, -1, 1, 2)
            ]
        )
        return make_batch_udf(spark, self._fill, "array<double>")(context)
