"""Training, cross-validation and test metrics for the four regression models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from squadworth.functions.draws import SEED
from squadworth.functions.numbers import round_half_even
from squadworth.layout import KEY, LABEL, PREDICTION
from squadworth.models.linear import least_squares
from squadworth.models.study import DEFAULT_COMPONENTS, SCALE_PER_SPLIT, Study
from squadworth.models.validation import TunedModel, cross_validate
from squadworth.operators import market
from squadworth.operators.correlation import pairwise_correlations
from squadworth.operators.encoding import filter_complete_rows, with_one_hot_columns
from squadworth.operators.panel import build_panel
from squadworth.operators.splits import with_folds, with_split
from squadworth.plans.inputs import is_feature_table, read_panel, read_study
from squadworth.runtime import materialize, run_concurrently, create_local_df
from squadworth.sources.store import Outputs
from squadworth.sources.tables import read_sources

REPORTED_DECIMALS = 2


def model_comparison(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    components: int = DEFAULT_COMPONENTS,
    scale_test_by: str = SCALE_PER_SPLIT,
    seed: int = SEED,
) -> DataFrame:
    """Run the end-to-end analysis, from raw tables to the cross-validation and test errors of four regressions.

    Also writes ``valuation_timeline``, ``correlation_matrix``, ``training_r2``, ``fold_errors``,
    ``pcr_curve``, ``cv_errors`` and ``test_errors``. The nearly 6,000 fits take two passes over the
    feature table. If ``source_dir`` is a stored feature table, no raw tables are read and no timeline is written.
    """
    outputs = Outputs(spark, output_dir)
    if is_feature_table(spark, source_dir):
        panel = read_panel(spark, source_dir)
    else:
        sources = read_sources(spark, source_dir)
        write_timeline = partial(
            outputs.publish,
            valuation_timeline=market.value_timeline(sources.player_valuations),
        )
        panel, _ = run_concurrently(
            spark, [lambda: materialize(build_panel(sources)), write_timeline]
        )

    def compare_models() -> DataFrame:
        matrix = with_one_hot_columns(
            with_folds(with_split(filter_complete_rows(panel), seed=seed), seed=seed)
        )
        study = Study(matrix, components=components, scale_test_by=scale_test_by)
        errors = study.fold_errors()
        rows = (
            (name, fmean(errors[name]), model.rmse(study.test))
            for name, model in study.models().items()
        )
        comparison = create_local_df(
            spark, rows, "model string, cv_rmse double, test_rmse double"
        ).withColumns(
            {
                name: round_half_even(name, REPORTED_DECIMALS)
                for name in ("cv_rmse", "test_rmse")
            }
        )
        outputs.publish(
            training_r2=_r2_table(study),
            fold_errors=_fold_table(study, errors),
            pcr_curve=_curve_table(study),
            cv_errors=comparison.drop("test_rmse"),
            test_errors=comparison.drop("cv_rmse"),
        )
        return comparison

    return run_concurrently(
        spark,
        [
            compare_models,
            lambda: outputs.publish(correlation_matrix=pairwise_correlations(panel)),
        ],
    )[0]


def training_r2(
    spark: SparkSession, source_dir: str, components: int = DEFAULT_COMPONENTS
) -> DataFrame:
    """Compute each model's R squared on the training set."""
    return _r2_table(
        read_study(spark, source_dir, folds=True, reread=True, components=components)
    )


def r2_score(
    spark: SparkSession, source_dir: str, components: int = DEFAULT_COMPONENTS
) -> DataFrame:
    """Compute each model's R squared on the training and test sets. A large gap suggests overfitting."""
    study = read_study(
        spark, source_dir, folds=True, reread=True, components=components
    )
    rows = (
        (name, model.r2(study.train), model.r2(study.test))
        for name, model in study.models().items()
    )
    return create_local_df(spark, rows, "model string, train_r2 double, test_r2 double")


def cv_fold_rmse(
    spark: SparkSession, source_dir: str, components: int = DEFAULT_COMPONENTS
) -> DataFrame:
    """Compute the RMSE of least squares and principal-component regression on each of the ten folds."""
    study = read_study(spark, source_dir, folds=True, components=components)
    return _fold_table(study, study.untuned_fold_errors())


def nested_cv_rmse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the RMSE of lasso and ridge regression on each of the ten outer folds, retuning for every fold."""
    study = read_study(spark, source_dir, folds=True, reread=True)
    return _fold_table(study, study.nested_fold_errors())


def cv_mean_rmse(
    spark: SparkSession, source_dir: str, components: int = DEFAULT_COMPONENTS
) -> DataFrame:
    """Report each model's mean, minimum and maximum fold RMSE, to show whether models differ meaningfully."""
    errors = read_study(
        spark, source_dir, folds=True, reread=True, components=components
    ).fold_errors()
    rows = (
        (name, fmean(fold_rmses), min(fold_rmses), max(fold_rmses))
        for name, fold_rmses in errors.items()
    )
    return create_local_df(
        spark,
        rows,
        "model string, cv_rmse double, lowest_fold_rmse double, highest_fold_rmse double",
    )


def nested_cv_lasso(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report, for each fold, the lasso penalty tuned on the other nine folds and the held-out RMSE."""
    study = read_study(spark, source_dir, folds=True)
    return _nested_table(study, study.nested_lassos).drop("tuning_mse")


def nested_cv_ridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report, for each fold, the ridge penalty tuned on the other nine folds and the held-out RMSE."""
    study = read_study(spark, source_dir, folds=True, reread=True)
    return _nested_table(study, study.nested_ridges).withColumnRenamed(
        "tuning_mse", "loo_mse"
    )


def pcr_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the cross-validation RMSE for each number of principal components, with a least-squares baseline."""
    return _curve_table(read_study(spark, source_dir, folds=True))


def holdout_predictions(
    spark: SparkSession, source_dir: str, components: int = DEFAULT_COMPONENTS
) -> DataFrame:
    """Score the test set with each of the four models."""
    predictions = read_study(
        spark, source_dir, folds=True, reread=True, components=components
    ).test_predictions(KEY)
    return predictions.select(*KEY, "model", LABEL, PREDICTION)


def holdout_rmse(
    spark: SparkSession, source_dir: str, components: int = DEFAULT_COMPONENTS
) -> DataFrame:
    """Compute each model's RMSE and bias (mean error) on the test set."""
    study = read_study(
        spark, source_dir, folds=True, reread=True, components=components
    )
    test = study.test
    rows = (
        (
            name,
            test.count,
            model.rmse(test),
            model.mean_prediction(test) - test.mean[-1] if test.count else None,
        )
        for name, model in study.models().items()
    )
    return create_local_df(
        spark, rows, "model string, test_rows bigint, rmse double, bias double"
    )


def scaling_comparison(
    spark: SparkSession, source_dir: str, components: int = DEFAULT_COMPONENTS
) -> DataFrame:
    """Compare each model's test RMSE when the test set is scaled with its own versus the training statistics."""
    study = read_study(
        spark, source_dir, folds=True, reread=True, components=components
    )
    train_scaled_test = study.train_scaler.scale(study.unscaled_test)
    rows = (
        (name, model.rmse(study.test), model.rmse(train_scaled_test))
        for name, model in study.models().items()
    )
    return create_local_df(
        spark, rows, "model string, own_rmse double, train_scaled_rmse double"
    )


def _r2_table(study: Study) -> DataFrame:
    rows = (
        (name, study.train.count, model.r2(study.train))
        for name, model in study.models().items()
    )
    return create_local_df(
        study.rows.sparkSession, rows, "model string, train_rows bigint, r2 double"
    )


def _fold_table(study: Study, errors: Mapping[str, Sequence[float]]) -> DataFrame:
    rows = (
        (name, fold.number, fold.held_out.count, rmse)
        for name, fold_rmses in errors.items()
        for fold, rmse in zip(study.folds, fold_rmses)
    )
    return create_local_df(
        study.rows.sparkSession,
        rows,
        "model string, fold bigint, fold_rows bigint, rmse double",
    )


def _nested_table(study: Study, tuned_models: Sequence[TunedModel]) -> DataFrame:
    rows = (
        (
            fold.number,
            tuned.alpha,
            tuned.tuning_mse,
            fold.held_out.count,
            tuned.model.rmse(fold.held_out),
        )
        for fold, tuned in zip(study.folds, tuned_models)
    )
    schema = (
        "fold bigint, alpha double, tuning_mse double, fold_rows bigint, rmse double"
    )
    return create_local_df(study.rows.sparkSession, rows, schema)


def _curve_table(study: Study) -> DataFrame:
    baseline = cross_validate(study.folds, least_squares)
    rows = ((k, rmse, baseline) for k, rmse in study.component_errors().items())
    return create_local_df(
        study.rows.sparkSession, rows, "k bigint, cv_rmse double, ols_cv_rmse double"
    )
