"""Helpers for embedding tables, which have an integer `vec_id` column and an array `embedding` column."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_contains, col, floor, transform


def vec_id() -> Column:
    return col("vec_id").cast("long").alias("vec_id")


def embedding() -> Column:
    return col("embedding").cast("array<double>").alias("embedding")


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN elements. The result is never null."""
    # `array_contains` returns null instead of false when the value is absent and the array contains a null.
    has_nan, has_pos_inf, has_neg_inf = (
        array_contains(vector, float(value)) for value in ("nan", "inf", "-inf")
    )
    return (has_nan | has_pos_inf | has_neg_inf).eqNullSafe(False)


def to_fixed_point(vector: Column, scale: int, offset: int = 0) -> Column:
    """Quantize each element x to the integer floor(scale * x) + offset."""
    return transform(vector, lambda x: floor(x * scale) + offset)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack null-free vectors as the rows of a matrix, zero-padding those shorter than `width`."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy()
    if len(values) == len(vectors) * width:
        return values.reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array. Inverse of `to_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
