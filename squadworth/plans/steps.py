"""Individual data preparation steps, each applied to a full table.

The feature build combines these into a single query plan. Run a step on its own to debug dropped rows
or trace a value's lineage.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, isnull

from squadworth.functions import numbers
from squadworth.functions.dates import parse_timestamp, parse_date, year_of
from squadworth.layout import CLUB_FEATURES, FEATURES, KEY, LABEL, LEVELS, STATS
from squadworth.operators import columns, market
from squadworth.operators.encoding import unpivot_categoricals
from squadworth.operators.panel import (
    UNUSED_PROFILE_COLUMNS,
    fill_foot,
    fill_profiles,
    join_clubs,
    join_profiles,
)
from squadworth.operators.quality import shape
from squadworth.plans.features import (
    clean_players,
    yearly_mean_value,
    yearly_stat_totals,
)
from squadworth.plans.inputs import read_matrix, read_panel, read_study
from squadworth.schemas import DATE_COLUMNS
from squadworth.sources.tables import read_source


def drop_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop the descriptive columns and snapshot values from the raw player profiles."""
    return columns.without_nan(
        columns.drop_columns(
            read_source(spark, source_dir, "players"), UNUSED_PROFILE_COLUMNS
        )
    )


def select_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select the seven appearance columns that the feature build reads."""
    return read_source(spark, source_dir, "appearances").select(
        "player_id", "date", *STATS
    )


def parse_date_format(
    spark: SparkSession,
    source_dir: str,
    pattern: str = "yyyy-MM-dd",
    strict: bool = False,
) -> DataFrame:
    """Parse valuation dates with ``pattern``, keeping the raw text. Invalid dates become null, or raise if ``strict``."""
    valuations = read_source(spark, source_dir, "player_valuations")
    valued_at = parse_timestamp("datetime", pattern, strict=strict)
    return valuations.select("player_id", "datetime", valued_at.alias("valued_at"))


def parse_date_inferred(
    spark: SparkSession, source_dir: str, strict: bool = False
) -> DataFrame:
    """Parse birth and contract dates as ISO dates or timestamps. Invalid dates become null, or raise if ``strict``."""
    parsed_cols = (
        parse_timestamp(name, strict=strict).alias(name)
        for name in DATE_COLUMNS["players"]
    )
    return read_source(spark, source_dir, "players").select("player_id", *parsed_cols)


def extract_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the calendar year of each appearance, or null if it has no valid date."""
    appearances = read_source(spark, source_dir, "appearances")
    return appearances.select(
        "appearance_id",
        "date",
        year_of(parse_date("date", allow_time=True)).alias("year"),
    )


def derive_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add ``day`` and ``year`` columns to the valuations and replace NaN values with null."""
    valuations = read_source(spark, source_dir, "player_valuations")
    day = parse_date("datetime")
    return columns.without_nan(valuations).withColumns(
        {"day": day, "year": year_of(day)}
    )


def filter_year_range(
    spark: SparkSession,
    source_dir: str,
    after: int = market.AFTER_YEAR,
    before: int = market.BEFORE_YEAR,
) -> DataFrame:
    """Filter valuations to the charted years, keeping all columns. This filter is not applied to labels."""
    return market.filter_between_years(
        read_source(spark, source_dir, "player_valuations"), after, before
    )


def filter_high_value(
    spark: SparkSession, source_dir: str, threshold: float = market.HIGH_VALUE
) -> DataFrame:
    """Return valuations above ``threshold`` in the charted years, including club, league and load time."""
    return market.filter_between_years(
        market.filter_above_value(
            read_source(spark, source_dir, "player_valuations"), threshold
        )
    )


def filter_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cleaned profiles with a non-null birth date, which is required to compute age."""
    return clean_players(spark, source_dir).filter(isnotnull("date_of_birth"))


def fill_from_expression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute missing contract years from the last season and flag those rows with ``was_filled``."""
    profiles = clean_players(spark, source_dir).withColumn(
        "was_filled", isnull("contract_expiration_year")
    )
    return fill_profiles(profiles).select(
        "player_id", "last_season", "contract_expiration_year", "was_filled"
    )


def fill_constant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute missing ``foot`` values with the default and flag those rows with ``was_filled``."""
    profiles = read_source(spark, source_dir, "players").withColumn(
        "was_filled", isnull("foot")
    )
    return fill_foot(profiles).select("player_id", "foot", "was_filled")


def distinct_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count players for each distinct position, foot and league value, including null."""
    unpivoted_df = unpivot_categoricals(
        read_source(spark, source_dir, "players"), (), list(LEVELS)
    )
    return unpivoted_df.groupBy("source_column", "level").agg(
        expr("count(*) AS player_count")
    )


def scale_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert yearly mean values to millions of euros."""
    return yearly_mean_value(spark, source_dir).select(
        *KEY, numbers.to_millions(LABEL).alias("value_millions")
    )


def round_half_even(spark: SparkSession, source_dir: str) -> DataFrame:
    """Round yearly mean values to whole euros the same way as predictions, so the two are comparable."""
    return yearly_mean_value(spark, source_dir).withColumn(
        LABEL, numbers.round_half_even(LABEL)
    )


def join_player_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join cleaned profiles to yearly totals, one row per year played. Players with no appearances are dropped."""
    return join_profiles(
        yearly_stat_totals(spark, source_dir), clean_players(spark, source_dir)
    ).drop("age")


def join_yearly_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join yearly totals to the same year's mean value. Years without a valuation are dropped, not imputed."""
    return yearly_stat_totals(spark, source_dir).join(
        yearly_mean_value(spark, source_dir), list(KEY)
    )


def join_club_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up the features of each player's current club. Players with no matching club are dropped."""
    players, clubs = (
        read_source(spark, source_dir, name) for name in ("players", "clubs")
    )
    return join_clubs(players, clubs, "current_club_id").select(
        "player_id", *CLUB_FEATURES
    )


def age_at_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the age reached in each year played, for players with a birth date."""
    player_years = join_profiles(
        yearly_stat_totals(spark, source_dir), filter_not_null(spark, source_dir)
    )
    return player_years.select(*KEY, "date_of_birth", "age")


def sort_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sort the feature table by player and year for inspection. Training is order-independent and skips this sort."""
    return read_panel(spark, source_dir).orderBy(*KEY)


def table_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the row and feature counts of the design matrix."""
    return shape(read_matrix(spark, source_dir), "training_matrix", len(FEATURES))


def feature_label_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split each design matrix row into a ``features`` array and a ``label``, the format other trainers expect."""
    assembled_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="vector"
    ).transform(read_matrix(spark, source_dir))
    return assembled_df.select(
        *KEY, vector_to_array("vector").alias("features"), col(LABEL).alias("label")
    )


def leading_components(
    spark: SparkSession, source_dir: str, components: int = 2
) -> DataFrame:
    """Return each design matrix row's leading principal component scores (two by default) for plotting players."""
    return read_study(spark, source_dir, reread=True).component_scores(
        [*KEY, "position"], components
    )
