"""Retrain models from stored features, or on user-selected attributes and categorical levels."""

from __future__ import annotations

from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from squadworth.functions.numbers import is_finite, round_half_even
from squadworth.layout import (
    ATTRIBUTES,
    FEATURES,
    KEY,
    LABEL,
    LEVELS,
    NUMERIC_FEATURES,
    OFF_FIELD_COLUMNS,
    PREDICTION,
)
from squadworth.models.linear import Scaler, ridge
from squadworth.models.open_layout import OpenVocabularyDesign, OpenVocabularyModel
from squadworth.models.selection import (
    COMPONENT_TOLERANCE,
    select_first_within_tolerance,
    select_attributes,
)
from squadworth.models.study import LASSO, LINEAR, PCR, RIDGE, Study
from squadworth.models.valuation import DEFAULT_ALPHA
from squadworth.operators.encoding import filter_complete_rows, with_one_hot_columns
from squadworth.operators.moments import total_moments
from squadworth.operators.panel import fill_foot
from squadworth.operators.splits import IS_TEST, IS_TRAIN, TRAIN, with_folds, with_split
from squadworth.plans.inputs import read_panel, read_features_with_profiles
from squadworth.plans.refresh import FEATURE_TABLE, refresh_player_year_features
from squadworth.runtime import materialize, run_concurrently, create_local_df
from squadworth.sources.store import Outputs
from squadworth.sources.tables import read_source

# Tie-break order: when errors are nearly equal, prefer the more regularized model.
PREFERENCE = (LASSO, RIDGE, PCR, LINEAR)

COMPARISON_SCHEMA = (
    "version string, model string, components bigint, train_rows bigint, test_rows bigint, "
    "train_r2 double, cv_rmse double, test_rmse double, selected boolean"
)
SELECTED_SCHEMA = "version string, model string, place int, term string, coefficient double, mean double, factor double"
CHOSEN_MODEL = "chosen_model"

OFF_FIELD_PENALTY = 10.0


def retrain_from_stored_features(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    components: int = 0,
    refresh: bool = True,
) -> DataFrame:
    """Refresh the stored feature table, then compare the four regression models on its first and latest versions.

    Models are trained on the stored table only; with ``refresh=False`` no source is read. Both versions are evaluated
    on the latest test set, using the scaler fitted on that version's training set. ``components`` overrides the number
    of principal components chosen by cross-validation. Writes ``retraining_comparison``, and saves each version's best
    model with its scaling parameters and feature order to ``selected_models``.
    """
    outputs = Outputs(spark, output_dir)
    if refresh:
        refresh_player_year_features(spark, source_dir, outputs.path)
    table = outputs.table(FEATURE_TABLE)
    versions = {
        "earlier": _split_matrix(table.read(version=1)),
        "refreshed": _split_matrix(materialize(table.read())),
    }
    test_df = versions["refreshed"].filter(IS_TEST)

    def retrain(version: str) -> tuple[list[tuple], list[tuple]]:
        study = Study(
            versions[version].filter(IS_TRAIN).unionByName(test_df), scale_test_by=TRAIN
        )
        study.components = components or select_first_within_tolerance(
            study.component_errors(), COMPONENT_TOLERANCE
        )
        return _compare_and_select(version, study)

    metrics, terms = zip(
        *run_concurrently(spark, (partial(retrain, version) for version in versions))
    )
    comparison = create_local_df(spark, sum(metrics, []), COMPARISON_SCHEMA)
    selected = create_local_df(spark, sum(terms, []), SELECTED_SCHEMA)
    outputs.publish(retraining_comparison=comparison, selected_models=selected)
    return comparison


def score_with_chosen_features(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    attributes: str = "",
    train: bool = True,
    feature_table: str = "",
) -> DataFrame:
    """Score prospects with a lasso on selected attributes, with a coefficient for every categorical level in the data.

    ``attributes`` is a comma-separated list; if empty, forward selection chooses them. The model is saved as
    ``chosen_model``, and ``train=False`` reuses the saved model as is. Set ``feature_table`` to train on stored
    features. Writes ``chosen_predictions``.
    """
    prospects = read_source(spark, source_dir, "prospects")
    outputs = Outputs(spark, output_dir)
    selected = attributes.replace(",", " ").split()
    if unknown := [name for name in selected if name not in ATTRIBUTES]:
        raise ValueError(f"{unknown} are not among the attributes {list(ATTRIBUTES)}")
    if train:
        panel = materialize(read_panel(spark, feature_table or source_dir))
        selected = selected or select_attributes(Study(_split_matrix(panel)))
        numeric, categorical = (
            [name for name in names if name in selected]
            for names in (NUMERIC_FEATURES, LEVELS)
        )
        train_df = panel.filter(is_finite(LABEL)).dropna(subset=[LABEL, *numeric])
        outputs.table(CHOSEN_MODEL).replace(
            OpenVocabularyDesign(train_df, numeric, categorical, levels_from=panel)
            .lasso(DEFAULT_ALPHA)
            .terms
        )
    model = OpenVocabularyModel(outputs.read(CHOSEN_MODEL))
    predictions = model.predict(fill_foot(prospects)).select(
        "prospect_id",
        expr(f"{model.feature_count()}L AS feature_count"),
        "unknown_levels",
        round_half_even(PREDICTION).alias(PREDICTION),
    )
    outputs.publish(chosen_predictions=predictions)
    return outputs.read("chosen_predictions")


def off_field_value_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    alpha: float = OFF_FIELD_PENALTY,
    feature_table: str = "",
) -> DataFrame:
    """Evaluate on held-out players whether club, role, origin and agent explain value beyond the 30 base features.

    Returns each test row's prediction from a ridge regression with these columns one-hot encoded, and its baseline
    prediction without them as ``base_value``. Writes the result to ``off_field_predictions``, the model to
    ``off_field_model``, and both test RMSEs to ``off_field_errors``. Set ``feature_table`` to train on stored features.
    """
    panel = read_features_with_profiles(spark, source_dir, feature_table)
    encoded = with_one_hot_columns(materialize(with_split(panel, ["player_id"])))
    outputs = Outputs(spark, output_dir)
    design = OpenVocabularyDesign(
        encoded.filter(IS_TRAIN),
        FEATURES,
        OFF_FIELD_COLUMNS,
        levels_from=encoded.filter(IS_TRAIN),
    )
    outputs.publish(off_field_model=design.ridge(alpha).terms)

    moments = total_moments(encoded.filter(IS_TRAIN), [*FEATURES, LABEL])
    scaler = Scaler.of(moments)
    base_value = (
        scaler.unscale(ridge(scaler.scale(moments), alpha))
        .prediction(FEATURES)
        .alias("base_value")
    )
    scored = OpenVocabularyModel(outputs.read("off_field_model")).predict(
        encoded.filter(IS_TEST)
    )
    unseen_levels = col("unknown_levels").alias("unseen_levels")
    outputs.publish(
        off_field_predictions=scored.select(
            *KEY, LABEL, unseen_levels, PREDICTION, base_value
        )
    )
    predictions = outputs.read("off_field_predictions")
    metrics = predictions.selectExpr(
        "count(*) AS test_rows",
        f"sqrt(avg(pow({PREDICTION} - {LABEL}, 2))) AS rmse",
        f"sqrt(avg(pow(base_value - {LABEL}, 2))) AS base_rmse",
    )
    outputs.publish(off_field_errors=metrics)
    return predictions


def _split_matrix(panel: DataFrame) -> DataFrame:
    return with_one_hot_columns(with_folds(with_split(filter_complete_rows(panel))))


def _compare_and_select(version: str, study: Study) -> tuple[list[tuple], list[tuple]]:
    """Return the metrics of a study's four models, and the coefficients and scaling of the selected model."""
    cv_errors = study.fold_errors()
    models = study.models()
    cv_errors[PCR], models[PCR] = cv_errors[study.pcr_name], models[study.pcr_name]
    selected = select_first_within_tolerance(
        {name: fmean(cv_errors[name]) for name in PREFERENCE}, COMPONENT_TOLERANCE
    )

    def evaluate_model(name: str) -> tuple:
        model = models[name]
        components = study.components if name == PCR else None
        metrics = model.r2(study.train), fmean(cv_errors[name]), model.rmse(study.test)
        return (
            version,
            name,
            components,
            study.train.count,
            study.test.count,
            *metrics,
            name == selected,
        )

    scaling = zip([None, *study.train_scaler.mean], [None, *study.train_scaler.factor])
    terms = enumerate(zip(models[selected].terms(FEATURES), scaling))
    return list(map(evaluate_model, PREFERENCE)), [
        (version, selected, i, *term, *scale) for i, (term, scale) in terms
    ]
