"""Shared readers that prepare model inputs from a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from squadworth.layout import OFF_FIELD_COLUMNS, PANEL_COLUMNS
from squadworth.models.study import DEFAULT_COMPONENTS, Study
from squadworth.operators.columns import require_columns
from squadworth.operators.encoding import filter_complete_rows, with_one_hot_columns
from squadworth.operators.panel import build_panel
from squadworth.operators.splits import with_folds, with_split
from squadworth.runtime import materialize
from squadworth.sources.store import StoredTable
from squadworth.sources.tables import read_source, read_sources


def is_feature_table(spark: SparkSession, source_dir: str) -> bool:
    """Return whether ``source_dir`` is a stored table rather than one or more source directories."""
    return "," not in source_dir and StoredTable(spark, source_dir).exists()


def read_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the feature table from a source directory, or read it if the path is a stored feature table."""
    if not is_feature_table(spark, source_dir):
        return build_panel(read_sources(spark, source_dir))
    panel = StoredTable(spark, source_dir).read()
    require_columns(panel, PANEL_COLUMNS, source_dir)
    return panel.select(*PANEL_COLUMNS)


def read_features_with_profiles(
    spark: SparkSession, source_dir: str, feature_table: str = ""
) -> DataFrame:
    """Join complete feature rows (from ``feature_table`` if set) to the profile ``OFF_FIELD_COLUMNS`` as strings."""
    string_casts = (f"string({name}) AS {name}" for name in OFF_FIELD_COLUMNS)
    profiles = read_source(spark, source_dir, "players").selectExpr(
        "player_id", *string_casts
    )
    return filter_complete_rows(read_panel(spark, feature_table or source_dir)).join(
        profiles, "player_id"
    )


def read_matrix(
    spark: SparkSession,
    source_dir: str,
    *,
    split: bool = False,
    folds: bool = False,
    reread: bool = False,
) -> DataFrame:
    """Return the complete feature rows with one-hot columns and, optionally, ``split`` and fold assignments.

    Set ``reread`` if the result will be read more than once. The rows are then materialized before
    one-hot encoding widens them, so the much larger source tables are scanned only once.
    """
    features_df = filter_complete_rows(read_panel(spark, source_dir))
    if split or folds:
        features_df = with_split(features_df)
    if folds:
        features_df = with_folds(features_df)
    return with_one_hot_columns(materialize(features_df) if reread else features_df)


def read_study(
    spark: SparkSession,
    source_dir: str,
    *,
    folds: bool = False,
    reread: bool = False,
    components: int = DEFAULT_COMPONENTS,
) -> Study:
    """Build a ``Study`` from a source directory using the standard train/test split."""
    return Study(
        read_matrix(spark, source_dir, split=True, folds=folds, reread=reread),
        components=components,
    )
