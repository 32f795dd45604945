"""Helpers for passing numeric columns to NumPy inside a task.

Spark's Arrow writer has per-row and per-column overhead, so the values are sent as a single array column,
which NumPy then reads as a zero-copy matrix.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import expr

from squadworth.functions.sql_text import quoted

VECTOR_COLUMN = "_vector"


def as_vector(columns: Sequence[str]) -> Column:
    """Assemble numeric columns into one array of doubles, aliased as ``VECTOR_COLUMN``."""
    return expr(
        f"array({', '.join(f'double({quoted(name)})' for name in columns)}) AS {VECTOR_COLUMN}"
    )


def as_matrix(
    batch: pa.RecordBatch | pa.Table, column: str = VECTOR_COLUMN
) -> np.ndarray:
    """Return an Arrow batch's vector column as a read-only matrix. Raise ``ValueError`` if any element is null."""
    values = pc.list_flatten(batch[column])
    if values.null_count:
        raise ValueError("the columns hold nulls; drop or fill those rows first")
    return values.to_numpy().reshape(len(batch), len(values) // max(len(batch), 1))


class FeaturePacking(NamedTuple):
    """Layout of the features sent to NumPy: dense columns (``numbers``) and sparse one-hot indices (``slots``).

    Each ``slots`` column holds the index of an active indicator, from 1 to ``indicator_count``, or 0 for none.
    """

    numbers: Sequence[str]
    slots: Sequence[str] = ()
    indicator_count: int = 0

    @property
    def columns(self) -> list[str]:
        """The names of the packed feature columns."""
        return [*self.numbers, *self.slots]

    def unpack(self, matrix: np.ndarray) -> np.ndarray:
        """Expand the slot columns into one-hot indicators. ``matrix`` must start with ``columns``."""
        if not self.slots:
            return matrix
        start, end = len(self.numbers), len(self.columns)
        indicators = np.zeros((len(matrix), 1 + self.indicator_count), bool)
        np.put_along_axis(
            indicators, matrix[:, start:end].astype(np.intp), True, axis=1
        )
        return np.hstack([matrix[:, :start], indicators[:, 1:], matrix[:, end:]])
