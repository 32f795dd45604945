"""Moments of high-dimensional sparse features, computed from cross products of each row's non-zero entries.

Spark sums the cross products in one pass and stores only the feature pairs that occur. A *slots* column holds a row's
sparse features by 1-based index (slot): either an array of the slots whose value is 1, or a map from slot to value.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from squadworth.functions.sql_text import double, quoted
from squadworth.models.linear import LinearModel, InsufficientRowsError
from squadworth.runtime import materialize

# Up to this many sums (100 MB) are multiplied on the driver; larger matrices stay in Spark and cost a job per product.
MAX_LOCAL_SUMS = 4_000_000
SUMS_PER_TASK = 1_000_000
# Variance below this fraction of a feature's mean square is rounding error, so the feature is treated as constant.
CONSTANT_BELOW = 1e-12


def slot_entries_sql(rows: DataFrame, slots: str) -> str:
    """Return SQL that converts a slots column to an array of (``key``, ``value``) structs."""
    if isinstance(rows.schema[slots].dataType, MapType):
        return f"map_entries({quoted(slots)})"
    return f"transform({quoted(slots)}, slot -> struct(slot AS key, 1D AS value))"


def slot_lookup_sql(values: Sequence[float], slot: str) -> str:
    """Return SQL that looks up ``slot`` in ``values``, or 0 if out of range. Spark constant-folds the array."""
    values_csv = ",".join(map(repr, map(float, [*values, 0])))
    return f"coalesce(get(CAST(split('{values_csv}', ',') AS array<double>), int({slot}) - 1), 0)"


def weighted_slot_sum(rows: DataFrame, slots: str, weights: Sequence[float]) -> Column:
    """Return the dot product of each row's sparse features and ``weights``."""
    merge_sql = f"total + cell.value * {slot_lookup_sql(weights, 'cell.key')}"
    return F.expr(
        f"aggregate({slot_entries_sql(rows, slots)}, 0D, (total, cell) -> {merge_sql})"
    )


class SparseMoments:
    """The ``mean``, ``variance`` and covariances of numeric and sparse features, without a dense covariance matrix.

    ``with_label`` holds each feature's covariance with the label. The input is scanned twice. The driver holds only
    per-feature vectors, plus the cross-product sums if there are at most ``max_local_sums`` of them.
    """

    def __init__(
        self,
        rows: DataFrame,
        numeric_cols: Sequence[str],
        slots: str,
        label: str,
        *,
        min_slots: int = 0,
        max_local_sums: int = MAX_LOCAL_SUMS,
    ):
        dense_cols = [quoted(name) for name in (label, *numeric_cols)]
        entries_sql = slot_entries_sql(rows, slots)
        summary_exprs = (
            "count(*)",
            f"count({', '.join(dense_cols)})",
            f"max(array_max({entries_sql}.key))",
        )
        # Integer offsets avoid catastrophic cancellation while preserving the zeros in sparse counts and indicators.
        offset_exprs = (
            f"double(if(min({name}) = max({name}), min({name}), rint(avg({name}))))"
            for name in dense_cols
        )
        self.count, non_null_count, max_slot, *offsets = rows.selectExpr(
            *summary_exprs, *offset_exprs
        ).first()
        if not self.count:
            raise InsufficientRowsError("the training set has no rows")
        if non_null_count < self.count:
            raise ValueError("the columns hold nulls; drop or fill those rows first")
        shifted_exprs = [
            f"{name} - {double(offset)}" for name, offset in zip(dense_cols, offsets)
        ]
        sums_df = materialize(_sum_cross_products(rows, shifted_exprs, entries_sql))
        size = len(dense_cols) + max(min_slots, max_slot or 0)

        i, j, totals = _columns(
            sums_df.filter("j >= 0 AND (i <= 0 OR i = j)").toArrow()
        )
        means, mean_label_products, mean_squares = (
            np.bincount(j[mask], totals[mask], size) / self.count
            for mask in (i < 0, i == 0, i == j)
        )
        variances = np.where(
            mean_squares - means**2 > CONSTANT_BELOW * mean_squares,
            mean_squares - means**2,
            0.0,
        )
        unshifted_means = means + np.pad(offsets, (0, size - len(offsets)))
        self.label_mean = unshifted_means[0]
        self.mean = unshifted_means[1:]
        self.label_variance = variances[0]
        self.variance = variances[1:]
        self.with_label = (mean_label_products - means * means[0])[1:]
        self._shifted_mean = means[1:]
        upper_triangle_df = sums_df.filter("0 < i AND i < j").selectExpr(
            "int(i - 1) AS i", "int(j - 1) AS j", "total"
        )
        self._squares = mean_squares[1:]
        num_sums = upper_triangle_df.count()
        self._across = (
            _LocalSymmetricMatrix(upper_triangle_df.toArrow())
            if num_sums <= max_local_sums
            else _DistributedSymmetricMatrix(
                upper_triangle_df, num_sums, max_local_sums
            )
        )

    @property
    def scale(self) -> np.ndarray:
        """Inverse standard deviation of each feature, or 0 for constant features."""
        return np.divide(
            1,
            np.sqrt(self.variance),
            out=np.zeros(len(self.variance)),
            where=self.variance > 0,
        )

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply the feature covariance matrix by a vector, or by each row of a matrix in a single pass."""
        off_diagonal_product = self._across.times(np.atleast_2d(vectors)).reshape(
            vectors.shape
        )
        mean_dot_product = (self._shifted_mean * vectors).sum(axis=-1, keepdims=True)
        return (
            off_diagonal_product / self.count
            + self._squares * vectors
            - self._shifted_mean * mean_dot_product
        )

    def model(self, weights: np.ndarray) -> LinearModel:
        """Build a model with the given weights and the optimal unpenalised intercept."""
        return LinearModel(float(self.label_mean - self.mean @ weights), weights)


class _LocalSymmetricMatrix:
    """Sparse symmetric matrix on the driver, built from its strict upper triangle and sorted by row."""

    def __init__(self, upper_triangle: pa.Table):
        i, j, totals = _columns(upper_triangle)
        row_indices = np.append(i, j)
        col_indices = np.append(j, i)
        order = np.lexsort((col_indices, row_indices))
        self._columns = col_indices[order].astype(np.intp)
        self._totals = np.tile(totals, 2)[order]
        self._rows, self._starts = np.unique(row_indices[order], return_index=True)

    def times(self, vectors: np.ndarray) -> np.ndarray:
        products = np.zeros(vectors.shape)
        for vector, product in zip(vectors, products):
            terms = vector.take(self._columns)
            terms *= self._totals
            product[self._rows] = np.add.reduceat(terms, self._starts)
        return products


class _DistributedSymmetricMatrix:
    """Sparse symmetric matrix in Spark, stored as binary blocks to avoid row-by-row reads during multiplication.

    Partial products are summed on the driver if they total at most ``max_collected`` values, otherwise with a shuffle.
    """

    def __init__(self, upper_triangle_df: DataFrame, count: int, max_collected: int):
        def serialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    [[column.tobytes()] for column in _columns(batch)],
                    batch.schema.names,
                )

        self._tasks = math.ceil(count / SUMS_PER_TASK)
        self._max_collected = max_collected
        self._blocks = materialize(
            upper_triangle_df.mapInArrow(
                serialize_batches, "i binary, j binary, total binary"
            ).repartition(self._tasks)
        )

    def times(self, vectors: np.ndarray) -> np.ndarray:
        def multiply_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            products = np.zeros(vectors.shape)
            for block in (block for batch in batches for block in zip(*batch.columns)):
                i, j, totals = (
                    np.frombuffer(blob.as_buffer(), dtype)
                    for blob, dtype in zip(block, ("i4", "i4", "f8"))
                )
                for vector, product in zip(vectors, products):
                    np.add.at(product, i, totals * vector.take(j))
                    np.add.at(product, j, totals * vector.take(i))
            yield pa.record_batch(
                {"place": np.flatnonzero(products), "value": products[products != 0]}
            )

        partial_products_df = self._blocks.mapInArrow(
            multiply_partition, "place bigint, value double"
        )
        if self._tasks * vectors.size > self._max_collected:
            partial_products_df = partial_products_df.groupBy("place").sum("value")
        return np.bincount(
            *_columns(partial_products_df.toArrow()), vectors.size
        ).reshape(vectors.shape)


def _sum_cross_products(
    rows: DataFrame, dense_exprs: Sequence[str], entries_sql: str
) -> DataFrame:
    """Sum entry ``i`` times entry ``j`` as ``total``, for ``i <= j``. Entry -1 is a constant 1, and slots come last."""
    dense_sql = ", ".join(
        f"struct({index}L AS key, double({expr}) AS value)"
        for index, expr in enumerate(["1", *dense_exprs], -1)
    )
    sparse_sql = f"transform({entries_sql}, cell -> struct(cell.key + {len(dense_exprs) - 1}L AS key, cell.value AS value))"
    return (
        rows.selectExpr(
            f"explode(array(concat(filter(array({dense_sql}), cell -> cell.value != 0), {sparse_sql}))) AS row"
        )
        .selectExpr("row", "posexplode(row) AS (at, first)")
        .selectExpr("first", "explode(slice(row, at + 1, size(row))) AS second")
        .groupBy(
            F.expr("least(first.key, second.key) AS i"),
            F.expr("greatest(first.key, second.key) AS j"),
        )
        .agg(F.expr("sum(first.value * second.value) AS total"))
    )


def _columns(table: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [column.to_numpy() for column in table.columns]
