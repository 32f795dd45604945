"""Point-in-time features computed from a player's history, without lookahead.

Facts are aggregated to one row per player and day or year before any window function runs. Window
partition size is therefore bounded by the date range, even for a player who accounts for a third of
all rows, and no range or as-of join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from squadworth.layout import CLUB_FEATURES, KEY, LABEL, STATS
from squadworth.operators.columns import union_by_name
from squadworth.operators.facts import (
    MEAN_VALUE,
    HAS_APPEARANCES,
    daily_values,
    parse_appearances,
    parse_valuations,
    sum_columns,
)
from squadworth.operators.joins import lookup_join, salted_join
from squadworth.operators.panel import join_clubs
from squadworth.runtime import materialize, partition_count

FORM_DAYS = 365
HISTORY_COLUMNS = (
    "previous_value",
    "previous_goals",
    "previous_minutes",
    "career_goals",
    "career_minutes",
)


def with_history(totals: DataFrame) -> DataFrame:
    """Add ``HISTORY_COLUMNS`` to yearly totals: previous calendar year values and sums over all earlier years."""
    window_spec = "PARTITION BY player_id ORDER BY year"
    previous_year_window = (
        f"OVER ({window_spec} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    )
    career_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return totals.selectExpr(
        "*",
        f"max({MEAN_VALUE}) {previous_year_window} AS previous_value",
        f"max(if({HAS_APPEARANCES}, goals, NULL)) {previous_year_window} AS previous_goals",
        f"max(if({HAS_APPEARANCES}, minutes_played, NULL)) {previous_year_window} AS previous_minutes",
        f"coalesce(sum(goals) {career_window}, 0) AS career_goals",
        f"coalesce(sum(minutes_played) {career_window}, 0) AS career_minutes",
    )


def value_at_year_end(appearances: DataFrame, valuations: DataFrame) -> DataFrame:
    """Return the latest value as of 31 December of each year played and its age in days, or nulls if none exists."""
    player_years = parse_appearances(appearances).select(*KEY).distinct()
    year_ends = player_years.selectExpr(*KEY, "make_date(int(year), 12, 31) AS day")
    daily_valuations = daily_values(valuations).selectExpr("*", "day AS valued_on")
    # Valuation rows have a null year, so one dated 31 December sorts before the year-end row.
    as_of_window = "IGNORE NULLS OVER (PARTITION BY player_id ORDER BY day, year NULLS FIRST ROWS UNBOUNDED PRECEDING)"
    return (
        union_by_name([year_ends, daily_valuations])
        .selectExpr(
            *KEY,
            "day",
            f"last(valued_on) {as_of_window} AS valued_on",
            f"last({LABEL}) {as_of_window} AS {LABEL}",
        )
        .filter("year IS NOT NULL")
        .selectExpr(
            *KEY, "valued_on", LABEL, "bigint(datediff(day, valued_on)) AS days_old"
        )
    )


def form_before_valuations(
    valuations: DataFrame, appearances: DataFrame, lookback_days: int = FORM_DAYS
) -> DataFrame:
    """Return the mean value per player and valuation day, with totals over the preceding ``lookback_days`` days."""
    stat_cols = ("appearance_count", *STATS)
    daily_stats = (
        parse_appearances(appearances)
        .groupBy("player_id", "day")
        .agg(expr("count(*) AS appearance_count"), *sum_columns(*STATS))
    )

    def build_running_total(name: str, offset_days: int) -> str:
        window_spec = f"PARTITION BY player_id ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND {offset_days} PRECEDING"
        return f"coalesce(sum({name}) OVER ({window_spec}), 0)"

    # Spark recomputes a sliding frame for every row; subtracting two running totals is O(1) per row.
    rolling_sums = (
        f"{build_running_total(name, 1)} - {build_running_total(name, lookback_days + 1)} AS {name}"
        for name in stat_cols
    )
    return (
        union_by_name([daily_stats, daily_values(valuations)])
        .selectExpr("player_id", "day AS valued_on", LABEL, *rolling_sums)
        .filter(f"{LABEL} IS NOT NULL")
    )


def main_club(appearances: DataFrame, clubs: DataFrame) -> DataFrame:
    """Return the club with the most minutes played per player and year, breaking ties by lowest club id."""
    club_minutes = (
        parse_appearances(appearances.filter("player_club_id IS NOT NULL"))
        .groupBy(*KEY, "player_club_id")
        .agg(*sum_columns("minutes_played"))
    )
    main_clubs = club_minutes.groupBy(*KEY).agg(
        expr("min(struct(-minutes_played, player_club_id)).player_club_id AS club_id"),
        expr("max(minutes_played) AS club_minutes"),
        expr("count(*) AS club_count"),
    )
    return join_clubs(main_clubs, clubs, "club_id", "left").select(
        *main_clubs.columns, *CLUB_FEATURES
    )


def build_club_spells(appearances: DataFrame, valuations: DataFrame) -> DataFrame:
    """Collapse each player's consecutive observed days at the same club into spells.

    Each day is assigned the club with the most fact rows, breaking ties by lowest club id. Few facts share a
    player and day, so map-side aggregation is skipped and the partition count scales with the input size.
    """
    observations = union_by_name(
        [
            parse_appearances(appearances).selectExpr(
                "player_id", "day", "player_club_id AS club_id"
            ),
            parse_valuations(valuations).selectExpr(
                "player_id", "day", "current_club_id AS club_id"
            ),
        ]
    )
    partitions = partition_count(appearances, valuations)
    partitioned_df = observations.dropna(subset=["player_id", "club_id"]).repartition(
        partitions, "player_id", "day"
    )
    club_counts = partitioned_df.groupBy("player_id", "day", "club_id").count()
    daily_clubs = club_counts.groupBy("player_id", "day").agg(
        expr("min(struct(-count, club_id)).club_id AS club_id")
    )
    player_window = "OVER (PARTITION BY player_id ORDER BY day)"
    return (
        daily_clubs.repartition(partitions, "player_id")
        .selectExpr(
            "*",
            f"lag(club_id) {player_window} AS club_before",
            f"lag(day) {player_window} AS day_before",
            "max(day) OVER (PARTITION BY player_id) AS last_day",
        )
        .filter("NOT club_id <=> club_before")
        .selectExpr(
            "player_id",
            f"bigint(row_number() {player_window}) AS spell_no",
            "club_id",
            "day AS valid_from",
            f"coalesce(lead(day_before) {player_window}, last_day) AS last_seen_on",
            f"lead(day) {player_window} AS valid_until",
        )
    )


def build_fixtures(appearances: DataFrame, clubs: DataFrame) -> DataFrame:
    """Return each game's appearance ``count`` and, if it is ``usable``, both clubs' ids and strengths.

    A club's strength is its number of national team players.
    """
    game_clubs = (
        appearances.select("game_id", "player_club_id")
        .dropna()
        .groupBy("game_id", "player_club_id")
        .count()
    )
    return (
        join_clubs(game_clubs, clubs, "player_club_id", "left")
        .groupBy("game_id")
        .agg(
            expr("sum(count) AS count"),
            expr("count(*) = 2 AND count(national_team_players) = 2 AS usable"),
            expr("min(player_club_id) AS first_club"),
            expr("max(player_club_id) AS second_club"),
            expr("min_by(national_team_players, player_club_id) AS first_strength"),
            expr("max_by(national_team_players, player_club_id) AS second_strength"),
        )
    )


def aggregate_opponent_stats(appearances: DataFrame, clubs: DataFrame) -> DataFrame:
    """Compute opponent count, mean opponent strength and goals against stronger clubs per player and year.

    Each game is aggregated to one row before joining to its appearances, which avoids a many-to-many self-join.
    Few appearances share a player, year and opponent, so the partition count scales with the number of appearances.
    """
    valid_appearances = appearances.filter(
        "game_id IS NOT NULL AND player_club_id IS NOT NULL"
    ).select("game_id", "player_club_id", "player_id", "date", "goals")
    games = materialize(build_fixtures(valid_appearances, clubs))
    partitions = partition_count(appearances)
    parsed_appearances = parse_appearances(valid_appearances).drop("date", "day")
    matchups = salted_join(
        parsed_appearances,
        games.filter("usable"),
        ["game_id"],
        key_counts=games,
        partitions=partitions,
    ).selectExpr(
        *KEY,
        "goals",
        "if(player_club_id = first_club, second_club, first_club) AS opponent",
        "if(player_club_id = first_club, second_strength, first_strength) AS strength",
        "if(player_club_id = first_club, first_strength, second_strength) AS own_strength",
    )
    opponent_stats = (
        matchups.repartition(partitions, *KEY, "opponent")
        .groupBy(*KEY, "opponent")
        .agg(
            expr("count(*) AS meetings"),
            expr("sum(double(strength)) AS strength_sum"),
            expr("sum(if(strength > own_strength, goals, 0)) AS goals"),
        )
    )
    return (
        opponent_stats.repartition(partitions, *KEY)
        .groupBy(*KEY)
        .agg(
            expr("coalesce(sum(meetings), 0) AS appearance_count"),
            expr("count(*) AS opponent_count"),
            expr("sum(strength_sum) / sum(meetings) AS mean_opponent_strength"),
            expr("coalesce(sum(goals), 0) AS goals_against_stronger"),
        )
    )


def aggregate_absences(appearances: DataFrame) -> DataFrame:
    """Compute days played and the count, total length and maximum length of absences per player and year.

    An absence is the run of club match days missed between two consecutive appearances for that club, and counts
    towards the year in which it ends. Each club's match days are numbered, so the length is computed by
    subtraction instead of a range join.
    """
    club_appearances = parse_appearances(
        appearances, known="player_club_id"
    ).withColumnRenamed("player_club_id", "club")
    match_day_expr = "row_number() OVER (PARTITION BY club ORDER BY day) AS match_day"
    club_match_days = materialize(
        club_appearances.select("club", "day")
        .distinct()
        .selectExpr("*", match_day_expr)
    )
    player_days = (
        club_appearances.filter("player_id IS NOT NULL")
        .groupBy(*KEY, "day")
        .agg(expr("min(club) AS club"))
    )
    player_window = "OVER (PARTITION BY player_id ORDER BY day)"
    missed_expr = f"if(club = lag(club) {player_window}, match_day - lag(match_day) {player_window} - 1L, 0L) AS missed"
    return (
        lookup_join(player_days, club_match_days, ["club", "day"])
        .selectExpr(*KEY, missed_expr)
        .groupBy(*KEY)
        .agg(
            expr("count(*) AS days_played"),
            expr("count_if(missed > 0) AS absence_count"),
            expr("sum(missed) AS missed_match_days"),
            expr("max(missed) AS longest_absence"),
        )
    )
