"""Fit and evaluate least squares models on subsets of the training matrix: by segment, year or split scheme."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnotnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from squadworth.layout import FEATURES, KEY, LABEL
from squadworth.models.linear import (
    LinearModel,
    Scaler,
    least_squares,
    fit_unscaled_least_squares,
)
from squadworth.operators.moments import (
    Moments,
    collect_moments,
    grouped_moments,
    merge_moments,
    read_moments,
)
from squadworth.operators.splits import TEST, TRAIN, assign_split
from squadworth.runtime import materialize, run_concurrently, create_local_df

SPLIT_SCHEMES = {"by_row": KEY, "by_player": ("player_id",)}

COLUMNS = (*FEATURES, LABEL)
EMPTY_MOMENTS = Moments.empty(len(COLUMNS))

SEGMENT_METRICS_SCHEMA = """train_rows bigint, test_rows bigint, own_rmse double, shared_rmse double,
                     terms array<struct<term: string, coefficient: double>>"""
BACKTEST_SCHEMA = """year bigint, train_rows bigint, test_rows bigint,
                     rmse double, mean_predicted double, baseline_rmse double"""
SPLIT_SCHEME_SCHEMA = "scheme string, train_rows bigint, test_rows bigint, shared_players bigint, test_rmse double"


def evaluate_segment_models(df: DataFrame, segment_col: str) -> DataFrame:
    """Compare a per-segment model with the global model for each non-null segment with both train and test rows.

    ``terms`` holds the segment model's coefficients on the scaled features. Segments are fitted in
    parallel from two rows of moments each, so there is no limit on their number or size.
    """
    moments_df = materialize(grouped_moments(df, COLUMNS, [segment_col, "split"]))
    global_moments = _moments_by_split(merge_moments(moments_df, ["split"]).toArrow())
    scalers = {split: Scaler.of(moments) for split, moments in global_moments.items()}
    global_model = least_squares(scalers[TRAIN].scale(global_moments[TRAIN]))

    schema = StructType(
        [df.schema[segment_col], *StructType.fromDDL(SEGMENT_METRICS_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def evaluate_segment(group: pa.Table) -> pa.Table:
        segment_moments = _moments_by_split(group)
        train, test = (
            scalers[split].scale(segment_moments[split]) for split in (TRAIN, TEST)
        )
        if not (train.count and test.count):
            return arrow_schema.empty_table()
        segment_model = least_squares(train)
        result = {
            segment_col: group[segment_col][0].as_py(),
            "train_rows": train.count,
            "test_rows": test.count,
            "own_rmse": segment_model.rmse(test),
            "shared_rmse": global_model.rmse(test),
            "terms": segment_model.terms(FEATURES),
        }
        return pa.Table.from_pylist([result], arrow_schema)

    return (
        moments_df.where(isnotnull(segment_col))
        .groupBy(segment_col)
        .applyInArrow(evaluate_segment, schema)
    )


def backtest_by_year(matrix_df: DataFrame) -> DataFrame:
    """Evaluate each year after the first with a model scaled and trained on all earlier years (expanding window)."""
    moments_by_year = {
        year: moments
        for (year,), moments in collect_moments(matrix_df, COLUMNS, ["year"]).items()
    }
    results, train = [], EMPTY_MOMENTS
    for year in sorted(moments_by_year):
        test = moments_by_year[year]
        if train.count:
            model = fit_unscaled_least_squares(train)
            baseline = LinearModel.through_mean(train, np.zeros(len(FEATURES)))
            metrics = (
                model.rmse(test),
                model.mean_prediction(test),
                baseline.rmse(test),
            )
            results.append((year, train.count, test.count, *metrics))
        train += test
    return create_local_df(matrix_df.sparkSession, results, BACKTEST_SCHEMA)


def compare_split_schemes(matrix_df: DataFrame) -> DataFrame:
    """Compare row counts, player overlap and test RMSE for splits by row and by player. Scans ``matrix_df`` twice."""
    spark = matrix_df.sparkSession
    schemes = list(SPLIT_SCHEMES)
    split_df = matrix_df.withColumns(
        {scheme: assign_split(key) for scheme, key in SPLIT_SCHEMES.items()}
    )
    overlap_df = split_df.groupBy("player_id").agg(
        *((F.min(name) != F.max(name)).alias(name) for name in schemes)
    )
    group_moments, overlap_counts = run_concurrently(
        spark,
        [
            lambda: collect_moments(split_df, COLUMNS, schemes),
            overlap_df.agg(*map(count_if, schemes)).first,
        ],
    )

    def get_scaled_moments(scheme_index: int, split: str) -> Moments:
        pooled = sum(
            (
                moments
                for key, moments in group_moments.items()
                if key[scheme_index] == split
            ),
            EMPTY_MOMENTS,
        )
        return Scaler.of(pooled).scale(pooled)

    results = []
    for scheme_index, scheme in enumerate(schemes):
        train = get_scaled_moments(scheme_index, TRAIN)
        test = get_scaled_moments(scheme_index, TEST)
        test_rmse = least_squares(train).rmse(test) if train.count else None
        results.append(
            (scheme, train.count, test.count, overlap_counts[scheme_index], test_rmse)
        )
    return create_local_df(spark, results, SPLIT_SCHEME_SCHEMA)


def _moments_by_split(table: pa.Table) -> dict[str, Moments]:
    return {TRAIN: EMPTY_MOMENTS, TEST: EMPTY_MOMENTS} | {
        split: moments for (split,), moments in read_moments(table, ["split"])
    }
