"""Helpers for embedding vectors as Spark columns and NumPy matrices."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def max_abs_component(vector_column: str) -> Column:
    """Return the largest absolute component, or 0 for an empty vector.

    The result is null if the vector is null or has a null or non-finite component.
    """
    max_abs = F.greatest(
        F.array_max(vector_column), -F.array_min(vector_column), F.lit(0.0)
    )
    # array_contains returns null instead of false if the array contains a null.
    has_no_nan = ~F.array_contains(vector_column, math.nan)
    return F.when(has_no_nan & (max_abs < math.inf), max_abs)


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding each row to ``width``."""
    matrix = np.zeros((len(vectors), width))
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix
