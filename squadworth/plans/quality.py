"""Data quality reports on the source tables, including rows that the feature build would drop or miscount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from squadworth.layout import FEATURES
from squadworth.operators import quality
from squadworth.operators.columns import union_by_name
from squadworth.operators.versions import APPEARANCE_KEY, VALUATION_KEY
from squadworth.plans.inputs import read_matrix
from squadworth.schemas import DATE_COLUMNS
from squadworth.sources.tables import read_source, read_sources, read_stored_sources

# Join keys of the feature build, as (table, column, referenced table, referenced key).
FOREIGN_KEYS = (
    ("appearances", "player_id", "players", "player_id"),
    ("player_valuations", "player_id", "players", "player_id"),
    ("players", "current_club_id", "clubs", "club_id"),
)


def missing_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count missing and distinct values in every source column, to help decide what to impute, drop or encode."""
    return quality.profile_columns(read_stored_sources(spark, source_dir)._asdict())


def date_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the row count and date range for each format found in the four parsed date columns."""
    return quality.profile_date_formats(
        {name: read_source(spark, source_dir, name) for name in DATE_COLUMNS}
    )


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orphaned player and club ids, which the feature table joins silently drop."""
    tables = read_sources(spark, source_dir)._asdict()
    return union_by_name(
        quality.find_orphan_keys(
            tables[table], column, tables[parent_table], parent_key
        ).selectExpr(f"'{table}.{column}' AS source_column", "missing_id", "row_count")
        for table, column, parent_table, parent_key in FOREIGN_KEYS
    )


def repeated_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate appearances and valuations, which distort totals and means."""
    appearances = quality.find_duplicate_keys(
        read_source(spark, source_dir, "appearances"), APPEARANCE_KEY
    )
    valuations = quality.find_duplicate_keys(
        read_source(spark, source_dir, "player_valuations"), VALUATION_KEY
    )
    metrics = ("copies", "versions", "first_loaded_at", "last_loaded_at")
    return union_by_name(
        [
            valuations.selectExpr(
                "'player_valuations' AS table_name",
                "player_id",
                "datetime AS fact_key",
                *metrics,
            ),
            appearances.selectExpr(
                "'appearances' AS table_name", "appearance_id AS fact_key", *metrics
            ),
        ]
    )


def panel_attrition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, by year, the player-years that reach the training matrix and those dropped at each step."""
    outcomes = quality.player_year_outcomes(read_sources(spark, source_dir))
    return outcomes.groupBy("year", "outcome").agg(expr("count(*) AS player_years"))


def scoring_input_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure feature drift between the scoring input and training data, to detect data entry errors and outliers."""
    requests = read_source(spark, source_dir, "new_players")
    return quality.feature_drift(read_matrix(spark, source_dir), requests, FEATURES)
