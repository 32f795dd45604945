"""Challengers to the global linear model: per-league, log-scale, robust and non-linear regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from squadworth.layout import KEY, LABEL, LEAGUE, PREDICTION
from squadworth.models.curved import SplineModel
from squadworth.models.huber import THRESHOLD, fit_huber
from squadworth.models.log_value import predict_via_log_value
from squadworth.models.segments import evaluate_segment_models
from squadworth.operators.splits import IS_TEST, IS_TRAIN
from squadworth.plans.inputs import read_matrix, read_study
from squadworth.plans.training import coefficient_table
from squadworth.runtime import materialize, run_concurrently
from squadworth.sources.store import Outputs


def per_league_models(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare per-league regressions with the global model, and write ``league_coefficients``."""
    rows = read_matrix(spark, source_dir, split=True).withColumnRenamed(
        LEAGUE, "league"
    )
    league_results = materialize(evaluate_segment_models(rows, "league"))
    Outputs(spark, output_dir).publish(
        league_coefficients=league_results.selectExpr("league", "inline(terms)")
    )
    return league_results.selectExpr(
        "league", "train_rows", "test_rows", "own_rmse AS league_rmse", "shared_rmse"
    )


def log_value_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the test set with a log-value model, in which effects are multiplicative and outliers don't dominate."""
    rows = read_matrix(spark, source_dir, split=True, reread=True)
    return rows.filter(IS_TEST).select(
        *KEY, LABEL, predict_via_log_value(rows).alias(PREDICTION)
    )


def robust_value_model(
    spark: SparkSession, source_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Fit a Huber regression on the scaled features, limiting the influence of outliers to suit typical players."""
    model, loss = fit_huber(read_study(spark, source_dir, reread=True), threshold)
    return coefficient_table(spark, model, mean_loss=loss)


def nonlinear_value_model(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a spline model with interactions, save it as ``curved_model`` and score every row."""
    rows = read_matrix(spark, source_dir, split=True, reread=True)
    model = SplineModel.train(rows.filter(IS_TRAIN))
    model.save(Outputs(spark, output_dir).table("curved_model"))
    return rows.select(*KEY, "split", LABEL, model.prediction().alias(PREDICTION))


def challenger_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the least-squares, log-value, robust and non-linear models on the same test set.

    ``rmse`` is dominated by a few high-value players. ``mae`` and ``share_within_half``, the fraction of
    predictions within 50% of the actual value, show how a model performs on typical players.
    """
    study = read_study(spark, source_dir, reread=True)
    log_model_prediction, (huber_model, _), spline_model = run_concurrently(
        spark,
        [
            lambda: predict_via_log_value(study.rows),
            lambda: fit_huber(study),
            lambda: SplineModel.train(study.rows.filter(IS_TRAIN)),
        ],
    )
    predictions = {
        "linear": study.test_prediction(study.linear),
        "log_value": log_model_prediction,
        "robust": study.test_prediction(huber_model),
        "nonlinear": spline_model.prediction(),
    }
    return (
        study.rows.filter(IS_TEST)
        .withColumns(predictions)
        .unpivot([LABEL], list(predictions), "model", "value")
        .groupBy("model")
        .agg(
            expr("count(*) AS test_rows"),
            expr(f"sqrt(avg(pow(value - {LABEL}, 2))) AS rmse"),
            expr(f"avg(abs(value - {LABEL})) AS mae"),
            expr(
                f"avg(int(abs(value - {LABEL}) <= abs({LABEL}) / 2)) AS share_within_half"
            ),
        )
    )
