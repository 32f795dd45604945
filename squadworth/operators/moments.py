"""Single-pass counts, means and co-moments of many columns per group.

These are sufficient statistics for a linear model and can be merged across groups. One Spark
aggregation by fold therefore covers every fold, penalty and feature subset, whereas MLlib would scan
the data once per fit. Tasks multiply Arrow batches with BLAS, which is far cheaper than about 500
``sum`` expressions, and shuffle one small matrix per group regardless of the group's size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from squadworth.functions.vectors import as_matrix, as_vector

# Maximum number of groups a task buffers before flushing its partial moments, to bound memory use.
MAX_OPEN_GROUPS = 4_096
# Above this many shuffle partitions, partial moments are merged with a two-level tree aggregation.
MAX_FAN_IN = 256

MOMENT_FIELDS = (
    StructField("row_count", LongType()),
    StructField("mean", ArrayType(DoubleType())),
    StructField("scatter", ArrayType(DoubleType())),
)


@dataclass(frozen=True)
class Moments:
    """Row count, column means and scatter matrix (sums of products of deviations from the means).

    Centring avoids catastrophic cancellation and gives a constant column a scatter of exactly zero.
    """

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, num_columns: int) -> Moments:
        """Return the moments of an empty dataset."""
        return cls(0, np.zeros(num_columns), np.zeros((num_columns, num_columns)))

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        """Compute moments from a matrix with one observation per row."""
        centred = matrix - matrix[0]
        offset = centred.mean(axis=0)
        centred -= offset
        return cls(len(matrix), matrix[0] + offset, centred.T @ centred)

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two datasets (Chan, Golub and LeVeque, 1979)."""
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.count * other.count / count)
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            self.scatter + other.scatter + between_scatter,
        )

    def select(self, columns: Sequence[int]) -> Moments:
        """Return the moments for the given column indices."""
        return Moments(
            self.count, self.mean[list(columns)], self.scatter[np.ix_(columns, columns)]
        )


KeyedMoments = Iterable[tuple[tuple, Moments]]
BlockFunction = Callable[[np.ndarray], np.ndarray]


def grouped_moments(
    rows: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
    derive: BlockFunction = np.asarray,
) -> DataFrame:
    """Return one row per group with the moments of ``columns``, in the format expected by ``read_moments``.

    ``derive`` optionally transforms each batch's matrix into derived columns first.
    """
    group_cols = list(group_cols)

    def compute_batch_moments(batch: pa.RecordBatch) -> KeyedMoments:
        matrix = derive(as_matrix(batch))
        if not group_cols:
            return [((), Moments.of(matrix))]
        indexed_keys = pa.table(batch.select(group_cols)).append_column(
            "_row", pa.array(np.arange(len(matrix)))
        )
        groups = indexed_keys.group_by(group_cols, use_threads=False).aggregate(
            [("_row", "list")]
        )
        return zip(
            _iter_group_keys(groups, group_cols),
            (
                Moments.of(matrix[indices.values.to_numpy()])
                for indices in groups["_row_list"]
            ),
        )

    return merge_moments(
        sum_moments_per_partition(
            rows.select(*group_cols, as_vector(columns)),
            group_cols,
            compute_batch_moments,
        ),
        group_cols,
    )


def merge_moments(moments: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Merge partial moments into one row per group, streaming them instead of holding them all in memory."""
    group_cols = list(group_cols)
    partitions = int(moments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if partitions > MAX_FAN_IN:
        salted_df = moments.withColumn(
            "_pool", spark_partition_id() % math.isqrt(partitions)
        )
        moments = _shuffle_and_merge(salted_df, [*group_cols, "_pool"]).drop("_pool")
    return _shuffle_and_merge(moments, group_cols)


def _shuffle_and_merge(moments: DataFrame, group_cols: list[str]) -> DataFrame:
    # Sorting by key ensures that every group is complete when a task flushes it.
    shuffled_df = (
        moments.repartition(*group_cols).sortWithinPartitions(*group_cols)
        if group_cols
        else moments.repartition(1)
    )
    return sum_moments_per_partition(
        shuffled_df, group_cols, lambda batch: read_moments(batch, group_cols)
    )


def read_moments(
    table: pa.RecordBatch | pa.Table, group_cols: Sequence[str] = ()
) -> KeyedMoments:
    """Yield (group key, moments) pairs from ``grouped_moments`` output in Arrow format."""
    for key, count, mean, scatter in zip(
        _iter_group_keys(table, group_cols),
        table["row_count"],
        table["mean"],
        table["scatter"],
    ):
        yield key, Moments(
            count.as_py(),
            mean.values.to_numpy(),
            scatter.values.to_numpy().reshape(len(mean), -1),
        )


def collect_moments(
    rows: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str],
    derive: BlockFunction = np.asarray,
) -> dict[tuple, Moments]:
    """Collect each group's moments to the driver. Use only with low-cardinality keys, such as folds or years."""
    keyed_moments = read_moments(
        grouped_moments(rows, columns, group_cols, derive).toArrow(), group_cols
    )
    # A deterministic order makes downstream sums reproducible.
    return dict(sorted(keyed_moments, key=lambda entry: repr(entry[0])))


def total_moments(
    rows: DataFrame, columns: Sequence[str], derive: BlockFunction = np.asarray
) -> Moments:
    """Compute the moments over all rows."""
    moments_by_key = dict(
        read_moments(grouped_moments(rows, columns, derive=derive).toArrow())
    )
    return moments_by_key.get((), Moments.empty(len(columns)))


def sum_over_rows(
    rows: DataFrame, columns: Sequence[str], batch_fn: BlockFunction
) -> np.ndarray:
    """Apply ``batch_fn`` to each batch's matrix and sum the resulting fixed-length vectors element-wise."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(batch_fn(as_matrix(batch)).ravel() for batch in batches)
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"slot": np.arange(len(total)), "value": total})

    partial_sums = rows.select(as_vector(columns)).mapInArrow(
        sum_partition, "slot bigint, value double"
    )
    return (
        partial_sums.groupBy("slot")
        .sum("value")
        .toArrow()
        .sort_by("slot")
        .column(1)
        .to_numpy()
    )


def _iter_group_keys(
    table: pa.RecordBatch | pa.Table, group_cols: Sequence[str]
) -> Iterable[tuple]:
    return (
        zip(*(table[name].to_pylist() for name in group_cols))
        if group_cols
        else [()] * table.num_rows
    )


def sum_moments_per_partition(
    rows: DataFrame,
    group_cols: list[str],
    batch_fn: Callable[[pa.RecordBatch], KeyedMoments],
) -> DataFrame:
    """Sum the moments from ``batch_fn`` by key within each partition. Key types must match ``group_cols``."""

    def to_record_batch(
        groups: dict[tuple, Moments], input_schema: pa.Schema
    ) -> pa.RecordBatch:
        key_columns = {
            name: pa.array([key[i] for key in groups], input_schema.field(name).type)
            for i, name in enumerate(group_cols)
        }
        moment_columns = {
            "row_count": [moments.count for moments in groups.values()],
            "mean": [moments.mean for moments in groups.values()],
            "scatter": [moments.scatter.ravel() for moments in groups.values()],
        }
        return pa.record_batch(key_columns | moment_columns)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple, Moments] = {}
        for batch in filter(len, batches):
            for key, moments in batch_fn(batch):
                if key not in groups and len(groups) >= MAX_OPEN_GROUPS:
                    yield to_record_batch(groups, batch.schema)
                    groups = {}
                groups[key] = groups[key] + moments if key in groups else moments
        if groups:
            yield to_record_batch(groups, batch.schema)

    key_fields = [StructField(name, rows.schema[name].dataType) for name in group_cols]
    return rows.mapInArrow(
        aggregate_partition, StructType([*key_fields, *MOMENT_FIELDS])
    )
