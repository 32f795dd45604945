"""Model diagnostics: error analysis, feature importance and reliability of the test error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from squadworth.layout import ATTRIBUTES, FEATURES, KEY, LABEL, LEAGUE, PREDICTION
from squadworth.models.linear import Scaler, column_r_squared
from squadworth.models.segments import backtest_by_year, compare_split_schemes
from squadworth.models.selection import (
    cross_validate_attributes,
    compute_ablation_errors,
    iter_forward_selection,
)
from squadworth.models.study import DEFAULT_COMPONENTS
from squadworth.operators.moments import total_moments
from squadworth.operators.ranking import with_global_rank
from squadworth.operators.splits import IS_TEST
from squadworth.plans.inputs import read_matrix, read_study
from squadworth.runtime import create_local_df

# A feature is redundant if the others leave less than this fraction of its variance unexplained.
REDUNDANCY_LIMIT = 1e-8


def errors_by_segment(
    spark: SparkSession, source_dir: str, components: int = DEFAULT_COMPONENTS
) -> DataFrame:
    """Compute each model's test error by position, league and year. Positive ``bias`` means overprediction."""
    study = read_study(
        spark, source_dir, folds=True, reread=True, components=components
    )
    predictions = study.test_predictions(["position", LEAGUE, "year"])
    errors = predictions.selectExpr(
        "model",
        f"{PREDICTION} - {LABEL} AS error",
        "position",
        f"{LEAGUE} AS league",
        "string(year) AS year",
    )
    return (
        errors.unpivot(
            ["model", "error"], ["position", "league", "year"], "dimension", "segment"
        )
        .groupBy("model", "dimension", "segment")
        .agg(
            expr("count(*) AS test_rows"),
            expr("sqrt(avg(error * error)) AS rmse"),
            expr("avg(abs(error)) AS mae"),
            expr("avg(error) AS bias"),
        )
    )


def calibration_by_decile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare mean predicted and actual values on the test set, by decile of the least-squares prediction."""
    study = read_study(spark, source_dir, reread=True)
    predictions = study.rows.filter(IS_TEST).select(
        study.test_prediction(study.linear).alias(PREDICTION), *KEY, LABEL
    )
    ranked, row_count = with_global_rank(predictions, [PREDICTION, *KEY])
    return ranked.groupBy(expr(f"1 + 10 * place DIV {row_count} AS decile")).agg(
        expr("count(*) AS test_rows"),
        expr(f"avg({PREDICTION}) AS mean_predicted"),
        expr(f"avg({LABEL}) AS mean_actual"),
        expr(f"count_if({PREDICTION} < 0) AS negative_count"),
    )


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how dropping each of the twelve attributes increases the least-squares cross-validation error."""
    study = read_study(spark, source_dir, folds=True)
    baseline = cross_validate_attributes(study, ATTRIBUTES)
    rows = (
        (name, rmse, baseline, rmse / baseline if baseline else None)
        for name, rmse in compute_ablation_errors(study).items()
    )
    return create_local_df(
        spark,
        rows,
        "attribute string, cv_rmse_without double, cv_rmse_full double, error_ratio double",
    )


def forward_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run greedy forward selection, adding the attribute that minimises cross-validation error at each step."""
    steps = enumerate(
        iter_forward_selection(read_study(spark, source_dir, folds=True)), 1
    )
    rows = ((step, attribute, rmse) for step, (attribute, rmse) in steps)
    return create_local_df(spark, rows, "step bigint, attribute string, cv_rmse double")


def collinearity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each feature's collinearity with the others, which is the reason for preferring penalised models."""
    moments = total_moments(read_matrix(spark, source_dir), [*FEATURES, LABEL])
    scatter = Scaler.of(moments).scale(moments).scatter[:-1, :-1]

    def assess_collinearity(r2: float | None) -> tuple:
        if r2 is None:
            return None, None, True
        return (
            (1.0, None, True)
            if 1 - r2 < REDUNDANCY_LIMIT
            else (r2, 1 / (1 - r2), False)
        )

    report = (
        (name, *assess_collinearity(column_r_squared(scatter, i)))
        for i, name in enumerate(FEATURES)
    )
    return create_local_df(
        spark,
        report,
        "feature string, r2 double, variance_inflation double, redundant boolean",
    )


def player_grouped_holdout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how much player leakage between the training and test sets understates the test error."""
    return compare_split_schemes(read_matrix(spark, source_dir, reread=True))


def yearly_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run an expanding-window backtest that mirrors production use: predict each year from all earlier years."""
    return backtest_by_year(read_matrix(spark, source_dir))
