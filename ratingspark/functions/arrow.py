"""Conversions between Arrow list columns and NumPy arrays, for use inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ListColumn = pa.Array | pa.ChunkedArray


def flatten_lists(lists: ListColumn) -> np.ndarray:
    """Flatten a list column into a 1-D array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_lengths(lists: ListColumn) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)


def list_parent_indices(lists: ListColumn) -> np.ndarray:
    """Return the parent row index of each element in the output of ``flatten_lists``."""
    return np.repeat(np.arange(len(lists)), list_lengths(lists))


def to_matrix(vectors: ListColumn, width: int = -1) -> np.ndarray:
    """Stack equal-length lists as matrix rows. ``width`` is required if the input may be empty."""
    return flatten_lists(vectors).reshape(len(vectors), width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    n_rows, n_cols = matrix.shape
    offsets = pa.array(np.arange(n_rows + 1) * n_cols, pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def to_single_list_array(values: np.ndarray) -> pa.ListArray:
    """Wrap all values of an array in a single-row list column."""
    return from_matrix(values.reshape(1, values.size))
