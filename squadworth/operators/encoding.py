"""Prepare the feature table for training: filter out incomplete rows and one-hot encode categorical columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    concat_ws,
    expr,
    isnull,
    lit,
    when,
)

from squadworth.functions.numbers import is_finite
from squadworth.functions.sql_text import quoted, string
from squadworth.layout import KEY, LABEL, LEVELS, NUMERIC_FEATURES, indicator_name
from squadworth.operators.joins import lookup_join
from squadworth.operators.ranking import with_global_rank

Levels = Mapping[str, Sequence[str]]


def is_complete() -> Column:
    """Check that all nine numeric features are non-null and the label is finite. Never evaluates to null."""
    return expr(
        " AND ".join(f"{name} IS NOT NULL" for name in (*NUMERIC_FEATURES, LABEL))
    ) & is_finite(LABEL)


def filter_complete_rows(panel: DataFrame) -> DataFrame:
    """Keep the complete rows for training and drop ``height_in_cm``, which the models don't use."""
    return panel.filter(is_complete()).drop("height_in_cm")


def incomplete_rows(panel: DataFrame) -> DataFrame:
    """Return the keys of incomplete rows, listing the columns with missing or invalid values in ``lacks``."""
    missing_features = [when(isnull(name), name) for name in NUMERIC_FEATURES]
    invalid_label = when(is_finite(LABEL), None).otherwise(LABEL)
    return panel.filter(~is_complete()).select(
        *KEY, concat_ws(",", *missing_features, invalid_label).alias("lacks")
    )


def with_one_hot_columns(df: DataFrame, levels: Levels = LEVELS) -> DataFrame:
    """Add a 0/1 column per level, without dropping a reference level. Null or unseen values encode as all zeros."""
    indicators = [
        f"bigint({quoted(column)} <=> {string(level)}) AS {quoted(indicator_name(column, level))}"
        for column, categories in levels.items()
        for level in categories
    ]
    return df.selectExpr("*", *indicators)


def unknown_level_count(levels: Levels = LEVELS) -> Column:
    """Count the categorical columns in each row that hold a non-null value outside their known levels."""
    unknown_flags = (
        f"if({quoted(column)} NOT IN ({', '.join(map(string, categories))}), 1L, 0L)"
        for column, categories in levels.items()
    )
    return expr(" + ".join(unknown_flags))


def unpivot_categoricals(
    df: DataFrame, key_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot categorical columns to long format, with the name in ``source_column`` and the value in ``level``."""
    return df.unpivot(list(key_cols), list(columns), "source_column", "level")


def distinct_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct (``source_column``, ``level``) pairs, excluding null levels."""
    return unpivot_categoricals(df, (), columns).filter("level IS NOT NULL").distinct()


def fit_level_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign a 1-based index (``slot``) to each non-null level, ordered by column and then by code point.

    The result stays in a DataFrame, so it supports columns of any cardinality.
    """
    column_order = array_position(lit(list(columns)), col("source_column"))
    levels = distinct_levels(df, columns).withColumn("_column", column_order)
    ranked_df, _ = with_global_rank(levels, ["_column", "level"])
    return ranked_df.selectExpr("source_column", "level", "place + 1 AS slot")


def encode_sparse_one_hot(
    df: DataFrame, key_cols: Sequence[str], columns: Sequence[str], levels: DataFrame
) -> DataFrame:
    """Return one row per non-zero one-hot indicator, using the fitted ``levels``. Skip null and unseen values."""
    unpivoted_df = unpivot_categoricals(df, key_cols, columns)
    return lookup_join(unpivoted_df, levels, ["source_column", "level"]).selectExpr(
        *key_cols,
        "source_column",
        "concat(source_column, '_', level) AS indicator_name",
        "slot",
    )


def with_level_indices(
    df: DataFrame, columns: Sequence[str], levels: DataFrame, output_col: str = "slots"
) -> DataFrame:
    """Add an array column with the indices of each row's non-zero one-hot indicators, using the fitted ``levels``."""
    for i, column in enumerate(columns):
        lookup_df = levels.filter(col("source_column") == column).selectExpr(
            "level AS _level", f"slot AS _slot_{i}"
        )
        df = lookup_join(
            df.withColumn("_level", expr(quoted(column))), lookup_df, ["_level"], "left"
        ).drop("_level")
    slot_cols = [f"_slot_{i}" for i in range(len(columns))]
    return df.withColumn(
        output_col, array_compact(array(*slot_cols).cast("array<bigint>"))
    ).drop(*slot_cols)
