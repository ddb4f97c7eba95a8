"""Utilities for embedding vector columns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null with no null, NaN or infinite values. Never returns null."""
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(is_finite, F.lit(False))


def to_padded_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Return one row per vector, zero-padded to the larger of ``width`` and the longest vector."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    width = max(width or 0, lengths.max(initial=0))
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
