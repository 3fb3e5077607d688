"""Convert between Arrow columns of equal-length arrays and NumPy matrices. NaN represents null."""

import numpy as np
import pyarrow as pa


def as_matrix(arrays: pa.ChunkedArray) -> np.ndarray:
    """Convert `arrays` to a matrix with one row per array. Requires at least one array."""
    return (
        arrays.combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(arrays), -1)
    )


def as_arrays(matrix: np.ndarray) -> pa.ListArray:
    """Convert `matrix` to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1) * n_cols, pa.array(matrix.ravel(), from_pandas=True)
    )
