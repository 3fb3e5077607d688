"""Helpers for embeddings stored as Spark columns or NumPy matrices."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    exists,
    greatest,
    isnull,
    lit,
)

from stationflow.llm.arrays import ArrowArray, flatten


def is_valid_vector(vector: str) -> Column:
    """Check that a vector is non-null and nonzero, and that all its components are finite numbers."""
    # Spark sorts NaN above infinity.
    max_abs = greatest(F.abs(array_min(vector)), F.abs(array_max(vector)))
    return coalesce(
        (max_abs > 0) & (max_abs < float("inf")) & ~exists(vector, isnull), lit(False)
    )


def to_float64_matrix(vectors: ArrowArray) -> np.ndarray:
    """Stack vectors as matrix rows. Requires a non-empty array of valid vectors with the same dimension."""
    return flatten(vectors)[0].astype(np.float64).reshape(len(vectors), -1)


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, avoiding overflow and underflow."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))
