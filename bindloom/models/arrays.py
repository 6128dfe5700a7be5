"""Conversions between Arrow list columns and NumPy matrices."""

import numpy as np
import pyarrow as pa


def to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def to_list_array(
    matrix: np.ndarray, is_null: np.ndarray | None = None
) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    mask = None if is_null is None else pa.array(is_null)
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=mask)


def to_bit_matrix(positions: pa.ListArray, n_bits: int) -> np.ndarray:
    """Convert lists of set-bit positions to a dense multi-hot matrix."""
    bits = np.zeros((len(positions), n_bits), np.float32)
    row_indices = np.repeat(np.arange(len(positions)), positions.value_lengths())
    bits[row_indices, positions.flatten().to_numpy()] = 1
    return bits
