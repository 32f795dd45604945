"""Dated facts (appearances and valuations) and their totals per player and calendar year.

Everything here is a filter or an aggregate that combines on the map side, so a player who holds a
third of all rows costs one row per task and year in the shuffle. It all works on streams too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull

from squadworth.functions.dates import parse_date
from squadworth.functions.numbers import nan_to_null
from squadworth.layout import KEY, LABEL, STATS
from squadworth.operators.columns import union_by_name

# Additive measures from which all yearly metrics are derived. They can be re-aggregated across loads or batches.
TOTAL_COLUMNS = (
    "appearance_count",
    *STATS,
    "valuation_rows",
    "valuation_count",
    "value_sum",
)
HAS_APPEARANCES = "appearance_count > 0"
HAS_VALUATIONS = "valuation_rows > 0"
MEAN_VALUE = "try_divide(value_sum, valuation_count)"


def _parse_and_filter_dates(
    facts: DataFrame, date_col: str, allow_time: bool
) -> DataFrame:
    valid_df = facts.filter(isnotnull(parse_date(date_col, allow_time=allow_time)))
    # The date string is already validated, so convert it directly and take its first four digits as the year.
    return valid_df.selectExpr(
        "*",
        f"try_to_date({date_col}) AS day",
        f"try_cast(left({date_col}, 4) AS bigint) AS year",
    )


def parse_appearances(appearances: DataFrame, known: str = "player_id") -> DataFrame:
    """Keep appearances with a valid date and a non-null value in the column ``known``, adding ``day`` and ``year``."""
    return _parse_and_filter_dates(
        appearances.filter(isnotnull(known)), "date", allow_time=True
    )


def parse_valuations(valuations: DataFrame) -> DataFrame:
    """Keep valuations with a valid ``datetime``, add ``day`` and ``year``, and replace NaN values with null."""
    return _parse_and_filter_dates(valuations, "datetime", allow_time=False).withColumn(
        LABEL, nan_to_null(LABEL)
    )


def filter_valid_valuations(valuations: DataFrame) -> DataFrame:
    """Return parsed valuations that have a player ID and a value that is neither null nor NaN."""
    return parse_valuations(
        valuations.filter(
            f"player_id IS NOT NULL AND {LABEL} IS NOT NULL AND NOT isnan({LABEL})"
        )
    )


def sum_columns(*columns: str) -> list[Column]:
    """Build a sum expression for each column, keeping its name and coalescing a null sum to 0."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns]


def yearly_stats(appearances: DataFrame) -> DataFrame:
    """Compute ``appearance_count`` and total cards, goals, assists and minutes per player and year."""
    return (
        parse_appearances(appearances)
        .groupBy(*KEY)
        .agg(expr("count(*) AS appearance_count"), *sum_columns(*STATS))
    )


def yearly_values(valuations: DataFrame) -> DataFrame:
    """Compute ``valuation_count`` and the mean value per player and year. The mean is null if all values are null."""
    return (
        parse_valuations(valuations.filter("player_id IS NOT NULL"))
        .groupBy(*KEY)
        .agg(
            expr(f"count({LABEL}) AS valuation_count"), expr(f"avg({LABEL}) AS {LABEL}")
        )
    )


def daily_values(valuations: DataFrame) -> DataFrame:
    """Average the valid valuations per player and ``day``."""
    return (
        filter_valid_valuations(valuations)
        .groupBy("player_id", "day")
        .agg(expr(f"avg({LABEL}) AS {LABEL}"))
    )


def union_fact_measures(
    appearances: DataFrame, valuations: DataFrame, *keep_cols: str
) -> DataFrame:
    """Union the valid rows of both fact tables, with player, year, ``keep_cols`` and the ``TOTAL_COLUMNS`` measures."""
    appearance_measures = parse_appearances(appearances).selectExpr(
        *KEY, *keep_cols, "1L AS appearance_count", *STATS
    )
    valuation_measures = parse_valuations(
        valuations.filter("player_id IS NOT NULL")
    ).selectExpr(
        *KEY,
        *keep_cols,
        "1L AS valuation_rows",
        f"if({LABEL} IS NULL, 0L, 1L) AS valuation_count",
        f"{LABEL} AS value_sum",
    )
    return union_by_name([appearance_measures, valuation_measures])


def yearly_totals(appearances: DataFrame, valuations: DataFrame) -> DataFrame:
    """Sum ``TOTAL_COLUMNS`` for every player and year found in either table.

    Both tables are unioned and aggregated once, which avoids a join on player and year.
    """
    return (
        union_fact_measures(appearances, valuations)
        .groupBy(*KEY)
        .agg(*sum_columns(*TOTAL_COLUMNS))
    )
