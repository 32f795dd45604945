"""Market value summaries over time, by value band and by league."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    hll_sketch_agg,
    isnan,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
    try_divide,
)

from squadworth.functions.numbers import to_millions, is_finite
from squadworth.layout import LABEL
from squadworth.operators.columns import union_by_name
from squadworth.operators.facts import parse_valuations, filter_valid_valuations

# Exclusive year bounds for the charts, and the high-value threshold in euros.
AFTER_YEAR, BEFORE_YEAR = 2004, 2023
HIGH_VALUE = 40_000_000

PERCENTS = (10, 25, 50, 75, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def filter_between_years(
    valuations: DataFrame, after_year: int = AFTER_YEAR, before_year: int = BEFORE_YEAR
) -> DataFrame:
    """Return parsed valuations for the years strictly between ``after_year`` and ``before_year``."""
    # Valid dates sort lexicographically, and unlike year(...), a string range is pushed down to the Parquet scan.
    in_range = col("datetime").between(
        f"{after_year + 1:04d}-01-01", f"{before_year - 1:04d}-12-31"
    )
    return parse_valuations(valuations.filter(in_range))


def filter_above_value(
    valuations: DataFrame, threshold: float = HIGH_VALUE
) -> DataFrame:
    """Return valuations strictly above ``threshold``. Apply directly to the source to allow predicate pushdown."""
    return valuations.filter((col(LABEL) > float(threshold)) & ~isnan(LABEL))


def value_timeline(
    valuations: DataFrame, after_year: int = AFTER_YEAR, before_year: int = BEFORE_YEAR
) -> DataFrame:
    """Return the data points for the value-over-time chart, in millions of euros."""
    return filter_between_years(valuations, after_year, before_year).select(
        "player_id",
        expr("day AS valued_on"),
        to_millions(LABEL).alias("value_millions"),
    )


def high_values(valuations: DataFrame, threshold: float = HIGH_VALUE) -> DataFrame:
    """Return valuations above ``threshold`` within the charts' year range."""
    return filter_between_years(filter_above_value(valuations, threshold)).selectExpr(
        "player_id", "day AS valued_on", "year", LABEL
    )


def monthly_value_histogram(valuations: DataFrame) -> DataFrame:
    """Count valuations in the charts' year range by month and one-million-euro band."""
    return (
        filter_between_years(valuations.filter(is_finite(LABEL)))
        .groupBy(
            trunc("day", "month").alias("month_start"),
            floor(to_millions(LABEL)).alias("band_millions"),
        )
        .agg(expr("count(*) AS valuation_count"))
    )


def league_trend(valuations: DataFrame) -> DataFrame:
    """Compute player count, sum and mean of player mean values, and year-over-year growth per league and year."""
    player_groups = filter_valid_valuations(_filter_known_league(valuations)).groupBy(
        "league", "year", "player_id"
    )
    league_stats = (
        player_groups.agg(expr(f"avg({LABEL}) AS value"))
        .groupBy("league", "year")
        .agg(
            expr("count(*) AS player_count"),
            expr("sum(value) AS total_value"),
            expr("avg(value) AS mean_value"),
        )
    )
    previous_year_window = (
        Window.partitionBy("league").orderBy("year").rangeBetween(-1, -1)
    )
    return league_stats.withColumn(
        "growth_ratio",
        try_divide("mean_value", F.max("mean_value").over(previous_year_window)),
    )


def yearly_quantiles(
    valuations: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute approximate value percentiles per year, using sketches that merge across tasks."""
    estimates = percentile_approx(
        LABEL, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        parse_valuations(valuations)
        .filter(f"{LABEL} IS NOT NULL")
        .groupBy("year")
        .agg(
            expr("count(*) AS valuation_count"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("found"),
        )
        .selectExpr("year", "valuation_count", "explode(found)")
        .selectExpr(
            "year", "bigint(key) AS percent", "valuation_count", "value AS approx_value"
        )
    )


def player_coverage(valuations: DataFrame) -> DataFrame:
    """Count valuations and approximate distinct players per league and year; null means all leagues or years.

    Each row is added to one HyperLogLog sketch. Totals are unions of those sketches, so players aren't double-counted.
    """
    sketches = (
        parse_valuations(
            _filter_known_league(valuations).filter("player_id IS NOT NULL")
        )
        .groupBy("league", "year")
        .agg(
            expr("count(*) AS valuations"),
            hll_sketch_agg("player_id", SKETCH_BITS).alias("players"),
        )
    )
    # cube() emits no grand total for empty input. A placeholder row forces one and is filtered out afterwards.
    with_placeholder = union_by_name(
        [sketches, valuations.sparkSession.sql("SELECT 0L AS valuations")]
    )
    totals = with_placeholder.cube("league", "year").agg(
        expr("sum(valuations) AS valuation_count"),
        expr(
            "coalesce(hll_sketch_estimate(hll_union_agg(players, true)), 0) AS approx_players"
        ),
        expr("grouping(league) + grouping(year) = 2 AS is_total"),
    )
    return totals.filter("valuation_count > 0 OR is_total").drop("is_total")


def _filter_known_league(valuations: DataFrame) -> DataFrame:
    return valuations.withColumnRenamed(
        "player_club_domestic_competition_id", "league"
    ).filter("league IS NOT NULL")
