"""Jobs that build player history features: previous years, recent form, historical clubs and opponents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from squadworth.functions.numbers import is_finite
from squadworth.layout import CLUB_FEATURES, FEATURES, KEY, LABEL
from squadworth.models.selection import cross_validate_attributes
from squadworth.models.study import Study
from squadworth.operators.encoding import filter_complete_rows, with_one_hot_columns
from squadworth.operators.facts import yearly_totals
from squadworth.operators.history import (
    FORM_DAYS,
    HISTORY_COLUMNS,
    aggregate_absences,
    form_before_valuations,
    main_club,
    aggregate_opponent_stats,
    build_club_spells,
    value_at_year_end,
    with_history,
)
from squadworth.operators.panel import build_feature_rows
from squadworth.operators.splits import with_folds, with_split
from squadworth.runtime import partition_count, create_local_df
from squadworth.sources.tables import read_source, read_sources

CANDIDATE_FEATURES = {
    "previous_value": ("previous_value", "was_valued"),
    "previous_form": ("previous_goals", "previous_minutes"),
    "career_totals": ("career_goals", "career_minutes"),
    "club_of_year": ("club_count", *(f"then_{name}" for name in CLUB_FEATURES)),
    "opponents": ("opponent_count", "mean_opponent_strength", "goals_against_stronger"),
}


def previous_year_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute previous-year value and form, year-over-year value ratio and prior career totals per feature row."""
    sources = read_sources(spark, source_dir)
    totals = with_history(yearly_totals(sources.appearances, sources.player_valuations))
    return build_feature_rows(
        totals, sources.players, sources.clubs, keep=HISTORY_COLUMNS
    ).selectExpr(
        *KEY,
        "previous_value",
        "previous_goals",
        "previous_minutes",
        f"try_divide({LABEL}, previous_value) AS value_ratio",
        "career_goals",
        "career_minutes",
    )


def carried_forward_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest value as of the end of each year played, forward-filling years with no valuation."""
    return value_at_year_end(
        read_source(spark, source_dir, "appearances"),
        read_source(spark, source_dir, "player_valuations"),
    )


def form_before_valuation(
    spark: SparkSession, source_dir: str, days: int = FORM_DAYS
) -> DataFrame:
    """Aggregate player performance over the ``days`` before each valuation date, so no feature postdates its label."""
    return form_before_valuations(
        read_source(spark, source_dir, "player_valuations"),
        read_source(spark, source_dir, "appearances"),
        days,
    )


def club_of_year_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each player's main club per year; using the current club would leak future data into past rows."""
    return main_club(
        read_source(spark, source_dir, "appearances"),
        read_source(spark, source_dir, "clubs"),
    )


def club_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build each player's effective-dated club history from their appearances and valuations.

    A spell runs from ``valid_from`` until the next one starts, so every later date maps to exactly one club.
    """
    return build_club_spells(
        *(
            read_source(spark, source_dir, name)
            for name in ("appearances", "player_valuations")
        )
    )


def opponent_strength_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate opponent count, opponent strength and goals against stronger clubs per player and year."""
    return aggregate_opponent_stats(
        read_source(spark, source_dir, "appearances"),
        read_source(spark, source_dir, "clubs"),
    )


def absence_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the number of missed club match days and the longest absence per player and year.

    This is the closest proxy for injury history in the appearance data. Each absence is attributed entirely to the
    year the player returns. Gaps that span a change of club are not counted.
    """
    return aggregate_absences(read_source(spark, source_dir, "appearances"))


def history_feature_gain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report cross-validated RMSE after adding each history feature group, and all groups, to the 30 base features.

    ``error_ratio`` is relative to the base features alone. Missing history is set to 0 so all models use the same rows.
    """
    players, valuations, appearances, clubs = read_sources(spark, source_dir)
    num_partitions = partition_count(appearances)
    totals = yearly_totals(appearances, valuations).repartition(
        num_partitions, "player_id"
    )
    panel = build_feature_rows(
        with_history(totals), players, clubs, keep=HISTORY_COLUMNS
    )
    yearly_clubs = main_club(appearances, clubs).withColumnsRenamed(
        {name: f"then_{name}" for name in CLUB_FEATURES}
    )
    candidate_cols = [name for names in CANDIDATE_FEATURES.values() for name in names]
    features_df = (
        filter_complete_rows(panel)
        .repartition(num_partitions, *KEY)
        .join(yearly_clubs.repartition(num_partitions, *KEY), list(KEY), "left")
        .join(aggregate_opponent_stats(appearances, clubs), list(KEY), "left")
        .withColumn(
            "previous_value", when(is_finite("previous_value"), col("previous_value"))
        )
        .selectExpr("*", "int(previous_value IS NOT NULL) AS was_valued")
        .fillna(0, candidate_cols)
    )
    study = Study(
        with_one_hot_columns(with_folds(with_split(features_df))),
        [*FEATURES, *candidate_cols],
    )
    groups = {"standard": FEATURES} | CANDIDATE_FEATURES
    trials = (
        {"none": []}
        | {name: [name] for name in CANDIDATE_FEATURES}
        | {"all": list(CANDIDATE_FEATURES)}
    )
    errors = {
        name: cross_validate_attributes(study, ["standard", *extra], groups)
        for name, extra in trials.items()
    }
    report_rows = (
        (name, error, error / errors["none"] if errors["none"] else None)
        for name, error in errors.items()
    )
    return create_local_df(
        spark, report_rows, "added string, cv_rmse double, error_ratio double"
    )
