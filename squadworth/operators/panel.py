"""The feature table: one row per player and year with performance, profile, club and mean value.

Profiles are a snapshot, so every year uses the player's current club and contract. This data leakage
inflates model scores; see ``history`` for point-in-time features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from squadworth.functions.dates import age_in_year, parse_date, year_of
from squadworth.functions.numbers import nan_to_null
from squadworth.layout import CLUB_FEATURES, LABEL, LEAGUE, PANEL_COLUMNS
from squadworth.operators.columns import drop_columns
from squadworth.operators.facts import (
    MEAN_VALUE,
    HAS_APPEARANCES,
    HAS_VALUATIONS,
    yearly_totals,
)
from squadworth.schemas import Sources

DEFAULT_FOOT = "Right"

# Purely descriptive profile columns, plus the two snapshot values that would leak the label.
UNUSED_PROFILE_COLUMNS = (
    "name",
    "first_name",
    "last_name",
    "player_code",
    "current_club_name",
    "country_of_citizenship",
    "country_of_birth",
    "city_of_birth",
    "sub_position",
    "market_value_in_eur",
    "highest_market_value_in_eur",
    "agent_name",
    "image_url",
    "url",
)


def clean_profiles(players: DataFrame) -> DataFrame:
    """Select the profile columns used for modelling and parse dates, without dropping rows or imputing values."""
    return drop_columns(players, UNUSED_PROFILE_COLUMNS).select(
        "player_id",
        "current_club_id",
        LEAGUE,
        parse_date("date_of_birth", allow_time=True).alias("date_of_birth"),
        "position",
        "foot",
        nan_to_null("height_in_cm").alias("height_in_cm"),
        year_of(parse_date("contract_expiration_date", allow_time=True)).alias(
            "contract_expiration_year"
        ),
        "last_season",
    )


def fill_profiles(profiles: DataFrame) -> DataFrame:
    """Impute a missing contract expiration year as ``last_season + 1`` and a missing foot as ``DEFAULT_FOOT``."""
    contract_year = expr("coalesce(contract_expiration_year, try_add(last_season, 1))")
    return fill_foot(profiles.withColumn("contract_expiration_year", contract_year))


def fill_foot(df: DataFrame) -> DataFrame:
    """Replace null ``foot`` values with ``DEFAULT_FOOT``. Empty or unexpected strings are left unchanged."""
    return df.withColumn("foot", coalesce("foot", lit(DEFAULT_FOOT)))


def join_clubs(
    df: DataFrame, clubs: DataFrame, club_column: str, how: str = "inner"
) -> DataFrame:
    """Join club features on ``club_column``.

    No join hint is used: Spark broadcasts ``clubs`` based on its file size, and otherwise splits skewed partitions.
    """
    return df.join(
        clubs.selectExpr(f"club_id AS {club_column}", *CLUB_FEATURES), club_column, how
    )


def join_profiles(
    player_years: DataFrame, profiles: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join profiles to player-year rows and add ``age``. Each player has at most one row per year, which limits skew."""
    return player_years.join(profiles, "player_id", how).withColumn(
        "age", age_in_year("date_of_birth", col("year"))
    )


def build_feature_rows(
    totals: DataFrame, players: DataFrame, clubs: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build feature rows for the player-years in ``totals`` that have both appearances and valuations.

    Players without a birth date or a known current club are excluded. ``keep`` lists additional columns
    of ``totals`` to pass through.
    """
    return join_features(totals, prepare_profiles(players), clubs, keep)


def prepare_profiles(players: DataFrame) -> DataFrame:
    """Clean and impute profiles, dropping players without a birth date."""
    return fill_profiles(clean_profiles(players)).filter("date_of_birth IS NOT NULL")


def join_features(
    totals: DataFrame, profiles: DataFrame, clubs: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the same rows as ``build_feature_rows`` from the output of ``prepare_profiles``."""
    player_years = totals.filter(f"{HAS_APPEARANCES} AND {HAS_VALUATIONS}").withColumn(
        LABEL, expr(MEAN_VALUE)
    )
    # Join each table separately so that Spark knows its size when deciding whether to broadcast it.
    return join_clubs(
        join_profiles(player_years, profiles), clubs, "current_club_id"
    ).selectExpr(*PANEL_COLUMNS, *keep)


def build_panel(sources: Sources) -> DataFrame:
    """Build the feature table from the four source tables as a single lazy plan."""
    return build_feature_rows(
        yearly_totals(sources.appearances, sources.player_valuations),
        sources.players,
        sources.clubs,
    )
