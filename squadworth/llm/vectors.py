"""Validate embedding columns, convert them to NumPy matrices and normalize them."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit


def is_valid_vector(vector: Column) -> Column:
    """Return false for a vector that is null, empty or all zeros, or that has a null, NaN or infinite component."""
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type | None = np.float64
) -> np.ndarray:
    """Stack one or more valid, equal-length vectors as matrix rows. ``dtype=None`` preserves the input type."""
    return np.asarray(pc.list_flatten(vectors), dtype).reshape(len(vectors), -1)


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to a magnitude near 1, avoiding overflow and underflow when squaring."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt(np.square(matrix).sum(axis=1))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    matrix = rescale_rows(matrix)
    return matrix / row_norms(matrix)[:, None]
