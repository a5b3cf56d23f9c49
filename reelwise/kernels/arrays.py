"""Conversions between Arrow list columns and NumPy arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ListColumn = pa.Array | pa.ChunkedArray


def flatten_lists(column: ListColumn) -> np.ndarray:
    """Flatten a list column into a one-dimensional array."""
    return np.asarray(pc.list_flatten(column))


def to_matrix(column: ListColumn) -> np.ndarray:
    """Convert a column of equal-sized vectors to a float64 matrix."""
    values = flatten_lists(column).astype(np.float64, copy=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def lists(values: np.ndarray, sizes: np.ndarray | None = None) -> pa.ListArray:
    """Build a list column from the rows of a matrix, or from flat values split by `sizes`."""
    sizes = np.full(len(values), values.shape[1]) if sizes is None else sizes
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(sizes)].astype(np.int32), values.ravel()
    )


def to_norms_and_directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2 norm and unit vector of each row. Zero vectors stay zero."""
    norms = np.linalg.norm(vectors, axis=1)
    return norms, vectors / np.where(norms > 0, norms, 1)[:, None]
