"""Vector helpers for Spark array columns, Arrow list arrays and NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import expr

# Lower bound on the norm to avoid division by zero, so a zero vector normalizes to zero.
MIN_NORM = 1e-30


def l2_norm(column: str) -> Column:
    """Return the Euclidean norm of a numeric array column."""
    return expr(f"sqrt(aggregate({column}, 0D, (total, x) -> total + x * x))")


def as_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), MIN_NORM)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array; the inverse of ``as_matrix``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
