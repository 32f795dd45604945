"""Train models on configurable attribute sets, one-hot encoding every categorical level in the data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from squadworth.functions.vectors import FeaturePacking
from squadworth.layout import (
    ATTRIBUTES,
    KEY,
    LABEL,
    LEVELS,
    NUMERIC_FEATURES,
    OFF_FIELD_COLUMNS,
    PREDICTION,
)
from squadworth.models.open_layout import OpenVocabularyDesign, OpenVocabularyModel
from squadworth.models.selection import (
    COMPONENT_TOLERANCE,
    select_first_within_tolerance,
    select_attributes,
)
from squadworth.models.study import PCR, Study
from squadworth.models.valuation import DEFAULT_ALPHA
from squadworth.operators.columns import union_by_name
from squadworth.operators.encoding import (
    fit_level_index,
    unpivot_categoricals,
    with_one_hot_columns,
    with_level_indices,
)
from squadworth.operators.splits import with_folds, with_split
from squadworth.plans.inputs import read_features_with_profiles
from squadworth.runtime import materialize, run_concurrently, create_local_df
from squadworth.sources.store import Outputs

NUMBERS = (*NUMERIC_FEATURES, "year")
TEXTS = (*LEVELS, *OFF_FIELD_COLUMNS)
EXTENDED_SET = (*ATTRIBUTES, "year", "sub_position", "country_of_citizenship")
LEVEL_MODEL = "all_levels_model"

REPORT_SCHEMAS = {
    "feature_set_features": "place bigint, attribute string, level string",
    "feature_set_training_r2": "model string, r2 double",
    "feature_set_fold_errors": "model string, fold bigint, rmse double",
    "feature_set_pcr_curve": "k bigint, cv_rmse double",
    "feature_set_comparison": "model string, feature_count bigint, components bigint, cv_rmse double, test_rmse double",
}


def compare_feature_sets(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    feature_sets: str = "",
    feature_table: str = "",
) -> DataFrame:
    """Tune and compare the four regression models on each feature set, learning categorical levels from the data.

    ``feature_sets`` has the form ``few=age,goals;roles=age,sub_position``. By default, compares the attributes
    ``chosen`` by forward selection with an ``extended`` set that adds year, sub-position and citizenship to the
    standard twelve. Uses the same rows, split and folds as ``model_comparison``. Set ``feature_table`` to read the
    rows from a stored feature table.

    Writes the result to ``feature_set_comparison``, along with ``feature_set_features``, ``feature_set_training_r2``,
    ``feature_set_fold_errors`` and ``feature_set_pcr_curve``. Evaluating every component count needs memory quadratic
    in the number of features; use ``train_on_all_levels`` for attributes with thousands of levels.
    """
    columns_by_set = {}
    for entry in filter(str.strip, feature_sets.split(";")):
        name, _, attributes = entry.partition("=")
        columns_by_set[name.strip()] = _split_attributes(
            attributes.replace(",", " ").split()
        )
    features_df = materialize(
        with_folds(
            with_split(read_features_with_profiles(spark, source_dir, feature_table))
        )
    )
    if not columns_by_set:
        selected = select_attributes(Study(with_one_hot_columns(features_df)))
        columns_by_set = {
            "chosen": _split_attributes(selected),
            "extended": _split_attributes(EXTENDED_SET),
        }
    reports = dict(
        zip(
            columns_by_set,
            run_concurrently(
                spark,
                (
                    partial(_evaluate_feature_set, features_df, *columns)
                    for columns in columns_by_set.values()
                ),
            ),
        )
    )

    def build_report_df(table_name: str) -> DataFrame:
        report_rows = (
            (name, *row)
            for name, report in reports.items()
            for row in report[table_name]
        )
        return create_local_df(
            spark, report_rows, f"feature_set string, {REPORT_SCHEMAS[table_name]}"
        )

    outputs = Outputs(spark, output_dir)
    outputs.publish(
        **{table_name: build_report_df(table_name) for table_name in REPORT_SCHEMAS}
    )
    return outputs.read("feature_set_comparison")


def train_on_all_levels(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    attributes: str = ",".join((*NUMERIC_FEATURES, *TEXTS)),
    alpha: float = DEFAULT_ALPHA,
    feature_table: str = "",
) -> DataFrame:
    """Train the scoring lasso on every club, position, country and agent, and return its coefficients in euros.

    ``attributes`` is a comma-separated list of columns of any cardinality. Each result row contains a ``term``, its
    ``level``, the row count for that level (``level_rows``), its ``coefficient`` and the final ``objective`` value.
    Writes the model to ``all_levels_model`` and its prediction for every training row to ``all_levels_predictions``.
    Set ``feature_table`` to train on a stored feature table.
    """
    (numeric_cols, categorical_cols), outputs = _split_attributes(
        attributes.replace(",", " ").split()
    ), Outputs(spark, output_dir)
    features_df = materialize(
        read_features_with_profiles(spark, source_dir, feature_table)
    )
    outputs.table(LEVEL_MODEL).replace(
        OpenVocabularyDesign(
            features_df, numeric_cols, categorical_cols, levels_from=features_df
        )
        .lasso(alpha)
        .terms
    )
    model = OpenVocabularyModel(outputs.read(LEVEL_MODEL))
    outputs.publish(
        all_levels_predictions=model.predict(features_df).select(
            *KEY, LABEL, PREDICTION
        )
    )

    (mse,) = (
        outputs.read("all_levels_predictions")
        .selectExpr(f"avg(pow({PREDICTION} - {LABEL}, 2))")
        .first()
    )
    (l1_norm,) = (
        model.terms.filter("place > 0")
        .selectExpr("coalesce(sum(abs(coefficient)), 0)")
        .first()
    )
    terms = model.terms.filter("place IS NOT NULL").withColumnRenamed(
        "attribute", "term"
    )
    term_dfs = [
        terms.filter("level IS NULL").withColumn("level_rows", expr("bigint(NULL)"))
    ]
    if categorical_cols:
        level_counts = (
            unpivot_categoricals(features_df, (), categorical_cols)
            .groupBy("source_column", "level")
            .count()
        )
        term_dfs.append(
            terms.join(
                level_counts.toDF("term", "level", "level_rows"), ["term", "level"]
            )
        )
    objective = lit(mse / 2 + alpha * l1_norm).alias("objective")
    return union_by_name(term_dfs).select(
        "term", "level", "level_rows", "coefficient", objective
    )


def _split_attributes(attributes: Sequence[str]) -> tuple[list[str], list[str]]:
    """Split a non-empty list of attributes into numeric and categorical columns, in layout order."""
    if not attributes or not set(attributes) <= {*NUMBERS, *TEXTS}:
        raise ValueError(
            f"{list(attributes)} must be one or more of the attributes {[*NUMBERS, *TEXTS]}"
        )
    return [name for name in NUMBERS if name in attributes], [
        name for name in TEXTS if name in attributes
    ]


def _evaluate_feature_set(
    rows: DataFrame, numbers: list[str], texts: list[str]
) -> dict[str, list[tuple]]:
    """Evaluate one feature set and return its rows for each table in ``REPORT_SCHEMAS``."""
    features, packing = {name: (name, None) for name in numbers}, FeaturePacking(
        numbers
    )
    if texts:
        levels = fit_level_index(rows, texts)
        indicators = {
            f"indicator_{slot}": (column, level)
            for column, level, slot in levels.orderBy("slot").collect()
        }
        slot_cols = {
            f"slot_{i}": expr(f"coalesce(get(slots, {i}), 0)")
            for i in range(len(texts))
        }
        rows, features = (
            with_level_indices(rows, texts, levels).withColumns(slot_cols),
            features | indicators,
        )
        packing = FeaturePacking(numbers, list(slot_cols), len(indicators))
    study = Study(rows, list(features), packing=packing)
    pcr_curve = study.component_errors()
    study.components = select_first_within_tolerance(pcr_curve, COMPONENT_TOLERANCE)
    errors = study.fold_errors()
    models = study.models()
    components = {PCR: study.components}
    errors[PCR], models[PCR] = errors.pop(study.pcr_name), models.pop(study.pcr_name)
    return {
        "feature_set_features": [
            (index, *feature) for index, feature in enumerate(features.values(), 1)
        ],
        "feature_set_training_r2": [
            (name, model.r2(study.train)) for name, model in models.items()
        ],
        "feature_set_fold_errors": [
            (name, *fold_error)
            for name in models
            for fold_error in enumerate(errors[name])
        ],
        "feature_set_pcr_curve": list(pcr_curve.items()),
        "feature_set_comparison": [
            (
                name,
                len(features),
                components.get(name),
                fmean(errors[name]),
                model.rmse(study.test),
            )
            for name, model in models.items()
        ],
    }
