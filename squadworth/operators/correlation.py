"""Pearson correlations for all column pairs, using pairwise-complete observations."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from squadworth.functions.vectors import VECTOR_COLUMN, as_vector
from squadworth.operators.columns import numeric_columns
from squadworth.operators.moments import (
    KeyedMoments,
    Moments,
    sum_moments_per_partition,
    merge_moments,
    read_moments,
)
from squadworth.runtime import create_local_df

PAIR_KEY = ["first", "second"]
# If centring shrinks a sum of squares below this fraction, too much precision is lost, so recompute it from the rows.
CANCELLATION_TOLERANCE = 1e-6


def pairwise_correlations(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the correlation of each ordered pair of numeric columns; null if either is constant or has an infinity.

    A single pass computes the moments of every pair, for any number of columns and pattern of nulls. ``corr``
    would need one aggregate per pair and fails on a constant column in ANSI mode.
    """
    columns = list(columns or numeric_columns(df))
    vectors = df.select(as_vector(columns), *(lit(0).alias(name) for name in PAIR_KEY))
    moments_by_pair = dict(
        read_moments(
            merge_moments(
                sum_moments_per_partition(vectors, PAIR_KEY, _pair_moments), PAIR_KEY
            ).toArrow(),
            PAIR_KEY,
        )
    )

    def build_row(i: int, j: int) -> tuple:
        moments = moments_by_pair.get((min(i, j), max(i, j)), Moments.empty(2))
        return columns[i], columns[j], moments.count, _correlation(moments)

    rows = (build_row(*pair) for pair in product(range(len(columns)), repeat=2))
    schema = "column_a string, column_b string, pair_count bigint, correlation double"
    return create_local_df(df.sparkSession, rows, schema)


def _pair_moments(batch: pa.RecordBatch) -> KeyedMoments:
    """Compute each column pair's moments over its pairwise-complete rows, using four masked matrix products."""
    block = (
        pc.list_flatten(batch[VECTOR_COLUMN])
        .to_numpy(zero_copy_only=False)
        .reshape(len(batch), -1)
    )
    present = ~np.isnan(block)
    finite = np.isfinite(block)
    col_means = np.where(finite, block, 0).sum(axis=0) / finite.sum(axis=0).clip(1)
    centred = np.where(finite, block - col_means, 0)
    mask = present.astype(float)
    counts = mask.T @ mask
    sums = centred.T @ mask
    squares = (centred**2).T @ mask
    products = centred.T @ centred
    ss_xx = squares - sums**2 / counts.clip(1)
    ss_xy = products - sums * sums.T / counts.clip(1)
    is_stable = (ss_xx > CANCELLATION_TOLERANCE * squares) & (present == finite).all(
        axis=0
    )[:, None]

    def compute_moments(i: int, j: int) -> Moments:
        if not (is_stable[i, j] and is_stable[j, i]):
            return Moments.of(block[:, [i, j]][present[:, i] & present[:, j]])
        mean = col_means[[i, j]] + sums[[i, j], [j, i]] / counts[i, j]
        return Moments(
            int(counts[i, j]),
            mean,
            np.array([[ss_xx[i, j], ss_xy[i, j]], [ss_xy[i, j], ss_xx[j, i]]]),
        )

    return [
        (pair, compute_moments(*pair))
        for pair in combinations_with_replacement(range(len(counts)), 2)
        if counts[pair]
    ]


def _correlation(moments: Moments) -> float | None:
    (ss_xx, ss_xy), (_, ss_yy) = moments.scatter
    if not (0 < ss_xx < math.inf and 0 < ss_yy < math.inf):
        return None
    return max(-1.0, min(1.0, ss_xy / math.sqrt(ss_xx * ss_yy)))
