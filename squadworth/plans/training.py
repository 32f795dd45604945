"""Training plans for each of the four compared regression models: coefficients, tuning curves and PCA."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from squadworth.layout import FEATURES, KEY
from squadworth.models import lasso
from squadworth.models.linear import LinearModel, least_squares
from squadworth.models.projection import score_names
from squadworth.models.selection import (
    COMPONENT_TOLERANCE,
    select_first_within_tolerance,
)
from squadworth.models.study import DEFAULT_COMPONENTS
from squadworth.models.validation import compute_lasso_cv_curve
from squadworth.plans.inputs import read_study
from squadworth.runtime import create_local_df


def coefficient_table(
    spark: SparkSession,
    model: LinearModel,
    features: Sequence[str] = FEATURES,
    **figures: float,
) -> DataFrame:
    """Return one row per model ``term`` with its ``coefficient``, adding ``figures`` as constant columns."""
    schema = ", ".join(
        ["term string", "coefficient double", *(f"{name} double" for name in figures)]
    )
    return create_local_df(
        spark, ((*term, *figures.values()) for term in model.terms(features)), schema
    )


def ols_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit OLS on the scaled training features, using the minimum-norm solution as the design matrix is singular."""
    return coefficient_table(spark, read_study(spark, source_dir).linear)


def ridge_cv_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit ridge regression on the scaled training features, selecting alpha by leave-one-out cross-validation."""
    cv_result = read_study(spark, source_dir, reread=True).ridge
    return coefficient_table(
        spark, cv_result.model, alpha=cv_result.alpha, loo_mse=cv_result.tuning_mse
    )


def lasso_cv_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit lasso regression on the scaled training features, selecting alpha by five-fold cross-validation."""
    cv_result = read_study(spark, source_dir, folds=True).lasso
    return coefficient_table(spark, cv_result.model, alpha=cv_result.alpha)


def lasso_cv_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cross-validated lasso MSE for each of 100 decreasing alphas."""
    alphas, cv_errors = compute_lasso_cv_curve(
        read_study(spark, source_dir, folds=True).folded
    )
    return create_local_df(
        spark,
        zip(range(len(alphas)), alphas, cv_errors),
        "step bigint, alpha double, mean_mse double",
    )


def lasso_path(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the lasso coefficients for 100 decreasing alphas, showing the order in which features enter the model."""
    train = read_study(spark, source_dir).train
    alphas = lasso.penalty_grid(train)
    rows = (
        (step, feature, alphas[step], weight)
        for step, weights in enumerate(lasso.lasso_path(train, alphas))
        for feature, weight in zip(FEATURES, weights)
    )
    return create_local_df(
        spark, rows, "step bigint, feature string, alpha double, coefficient double"
    )


def pca_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit PCA on the scaled training features and return each component's loadings and explained variance."""
    pca = read_study(spark, source_dir).axes
    total_variance = pca.variances.sum()
    rows = (
        (
            component,
            feature,
            loading,
            variance,
            variance / total_variance if total_variance else None,
        )
        for component, (axis, variance) in enumerate(zip(pca.axes.T, pca.variances), 1)
        for feature, loading in zip(FEATURES, axis)
    )
    schema = "component bigint, feature string, loading double, explained_variance double, variance_share double"
    return create_local_df(spark, rows, schema)


def pca_project(
    spark: SparkSession, source_dir: str, components: int = DEFAULT_COMPONENTS
) -> DataFrame:
    """Project training and test rows onto the leading principal components of the training set."""
    return read_study(spark, source_dir, reread=True).component_scores(KEY, components)


def pcr_fit(
    spark: SparkSession, source_dir: str, components: int = DEFAULT_COMPONENTS
) -> DataFrame:
    """Fit principal component regression: least squares on the leading component scores."""
    study = read_study(spark, source_dir)
    return coefficient_table(
        spark,
        least_squares(study.axes.project(study.train, components)),
        score_names(components),
    )


def pcr_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cumulative explained variance ratio and cross-validated RMSE for each number of components."""
    study = read_study(spark, source_dir, folds=True)
    cum_variance = study.axes.variances.cumsum()
    rows = (
        (k, cum_variance[k - 1] / cum_variance[-1] if cum_variance[-1] else None, rmse)
        for k, rmse in study.component_errors().items()
    )
    return create_local_df(
        spark, rows, "k bigint, variance_kept double, cv_rmse double"
    )


def choose_components(
    spark: SparkSession,
    source_dir: str,
    components: int = DEFAULT_COMPONENTS,
    tolerance: float = COMPONENT_TOLERANCE,
) -> DataFrame:
    """Select the fewest components with an RMSE within ``tolerance`` of the best, and compare with a manual choice."""
    cv_errors = read_study(spark, source_dir, folds=True).component_errors()
    chosen_k = select_first_within_tolerance(cv_errors, tolerance)
    schema = "chosen_k bigint, chosen_cv_rmse double, lowest_cv_rmse double, manual_k bigint, manual_cv_rmse double"
    return create_local_df(
        spark,
        [
            (
                chosen_k,
                cv_errors[chosen_k],
                min(cv_errors.values()),
                components,
                cv_errors[components],
            )
        ],
        schema,
    )
