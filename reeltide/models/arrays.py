"""Arrow and NumPy helpers for code that runs on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def to_matrix(lists: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix."""
    return np.asarray(pc.list_flatten(lists), dtype=np.float64).reshape(len(lists), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return ragged_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def ragged_lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def unnest(lists: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Flatten a list-of-structs column into the list sizes, followed by one array per field."""
    fields = lists.flatten().flatten()
    return np.asarray(lists.value_lengths(), dtype=np.int64), *map(np.asarray, fields)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def top_k_per_row(
    scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, rank, column) arrays for each row's top `k` scores, modifying `scores` in place.

    Ranks start at 1, ties go to the smaller column index, and -inf is never selected.
    """
    rows = np.arange(len(scores))
    columns = np.empty((len(scores), k), dtype=np.int64)
    is_valid = np.empty(columns.shape, dtype=bool)
    for i in range(k):
        best_columns = columns[:, i] = scores.argmax(axis=1)
        is_valid[:, i] = scores[rows, best_columns] > -np.inf
        scores[rows, best_columns] = -np.inf
    rows, ranks = np.nonzero(is_valid)
    return rows, (ranks + 1).astype(np.int32), columns[is_valid]
