"""Vectorized word splitting and dictionary encoding in Arrow, avoiding per-word Python loops."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


class Words(NamedTuple):
    """Dictionary-encoded words: ``ids`` indexes ``distinct``, ``bounds`` holds per-text offsets."""

    distinct: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. ``texts`` must not contain nulls."""
        parts = pc.ascii_split_whitespace(texts)
        encoded = parts.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        # Leading or trailing whitespace produces an empty string.
        empty_indices = np.flatnonzero(ids == pc.index(encoded.dictionary, "").as_py())
        offsets = lengths_to_offsets(parts.value_lengths().to_numpy())
        offsets -= np.searchsorted(empty_indices, offsets)
        return cls(encoded.dictionary, np.delete(ids, empty_indices), offsets)
