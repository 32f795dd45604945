"""Data quality checks on the sources: missing values, invalid dates, orphan keys, duplicates and their impact.

Every check uses map-side aggregation first, so duplicates and hot keys never overload a single task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, when

from squadworth.functions.dates import is_invalid_date, parse_date
from squadworth.functions.sql_text import quoted, string
from squadworth.layout import LABEL
from squadworth.operators.columns import union_by_name, without_nan
from squadworth.operators.encoding import is_complete
from squadworth.operators.facts import (
    MEAN_VALUE,
    HAS_APPEARANCES,
    HAS_VALUATIONS,
    yearly_totals,
)
from squadworth.operators.joins import lookup_join
from squadworth.operators.panel import clean_profiles, fill_profiles, join_profiles
from squadworth.runtime import materialize, create_local_df
from squadworth.schemas import DATE_COLUMNS, Sources

Tables = Mapping[str, DataFrame]


def shape(df: DataFrame, stage: str, column_count: int | None = None) -> DataFrame:
    """Return one row with the ``row_count`` and ``column_count`` of ``df``, labelled with ``stage``."""
    num_columns = len(df.columns) if column_count is None else column_count
    return df.selectExpr(
        f"{string(stage)} AS stage",
        "count(*) AS row_count",
        f"{num_columns}L AS column_count",
    )


def profile_columns(tables: Tables) -> DataFrame:
    """Count rows, missing values (null or NaN) and exact distinct non-missing values per table and column.

    Columns of the same type are unpivoted to (column index, value) pairs and counted together. This keeps
    shuffled rows narrow, whereas multiple ``count(DISTINCT)`` calls would copy each full-width row per column.
    """
    indexed_columns: list[tuple[int, str, str]] = []
    unpivoted_by_type = defaultdict(list)
    for table_name, table in tables.items():
        columns_by_type = defaultdict(list)
        for name, sql_type in table.dtypes:
            columns_by_type[sql_type].append(name)
        for sql_type, names in columns_by_type.items():
            unpivoted_df = _unpivot_columns(without_nan(table), names)
            unpivoted_by_type[sql_type].append(
                unpivoted_df.selectExpr(
                    f"number + {len(indexed_columns)} AS number", "value"
                )
            )
            indexed_columns += [
                (index, table_name, name)
                for index, name in enumerate(names, len(indexed_columns))
            ]

    value_counts = union_by_name(
        union_by_name(dfs)
        .groupBy("number", "value")
        .count()
        .selectExpr("number", "value IS NULL AS missing", "count")
        for dfs in unpivoted_by_type.values()
    )
    column_stats = value_counts.groupBy("number").agg(
        expr("sum(count) AS row_count"),
        expr("sum(if(missing, count, 0)) AS missing_count"),
        expr("count_if(NOT missing) AS distinct_count"),
    )
    columns_df = create_local_df(
        column_stats.sparkSession,
        indexed_columns,
        "number int, table_name string, column_name string",
    )
    # The broadcast side has one row per column.
    return (
        columns_df.join(broadcast(column_stats), "number", "left")
        .drop("number")
        .fillna(0)
    )


def profile_date_formats(tables: Tables) -> DataFrame:
    """Return the row count and the earliest and latest date per date column and format."""
    date_strings = union_by_name(
        tables[table_name].selectExpr(
            f"'{table_name}.{column}' AS source_column", f"{column} AS text"
        )
        for table_name, columns in DATE_COLUMNS.items()
        for column in columns
    )
    format_expr = """CASE WHEN text IS NULL THEN 'missing' WHEN day IS NULL THEN 'unreadable'
                   WHEN contains(text, ' ') THEN 'day_and_time' ELSE 'day' END AS form"""
    # Dates repeat heavily, so parse each distinct string only once.
    return (
        date_strings.groupBy("source_column", "text")
        .count()
        .withColumn("day", parse_date("text", allow_time=True))
        .groupBy("source_column", expr(format_expr))
        .agg(
            expr("sum(count) AS row_count"),
            expr("min(day) AS first_day"),
            expr("max(day) AS last_day"),
        )
    )


def unreadable_dates(tables: Tables) -> DataFrame:
    """Return one row per unparseable date value, with its source column and the source row's ids."""
    return union_by_name(
        tables[table_name]
        .filter(is_invalid_date(column, allow_time=allow_time))
        .selectExpr(
            f"'{table_name}.{column}' AS source_column",
            f"{column} AS date_text",
            *(
                name
                for name in ("player_id", "appearance_id")
                if name in tables[table_name].columns
            ),
        )
        for table_name, columns in DATE_COLUMNS.items()
        for column, allow_time in columns.items()
    )


def find_orphan_keys(
    df: DataFrame, foreign_key: str, reference_df: DataFrame, reference_key: str
) -> DataFrame:
    """Return ``missing_id`` and ``row_count`` for each ``foreign_key`` value, including null, not in ``reference_df``."""
    key_counts = df.groupBy(col(foreign_key).alias("missing_id")).agg(
        expr("count(*) AS row_count")
    )
    return key_counts.join(
        reference_df.select(col(reference_key).alias("missing_id")),
        "missing_id",
        "left_anti",
    )


def find_duplicate_keys(facts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the number of ``copies`` and distinct ``versions``, and first and last load time, per duplicate key.

    Null keys are ignored. Duplicates are detected from the key columns alone, and only their rows are compared in full.
    """
    facts = facts.dropna(subset=list(key_cols))
    duplicate_keys = materialize(
        facts.groupBy(*key_cols).count().filter("count > 1").drop("count")
    )
    content_cols = [name for name in facts.columns if name != "loaded_at"]
    versions = without_nan(
        lookup_join(facts, duplicate_keys, key_cols, "left_semi")
    ).groupBy(*content_cols)
    return (
        versions.agg(
            expr("count(*) AS copies"),
            expr("min(loaded_at) AS first"),
            expr("max(loaded_at) AS last"),
        )
        .groupBy(*key_cols)
        .agg(
            expr("sum(copies) AS copies"),
            expr("count(*) AS versions"),
            expr("min(first) AS first_loaded_at"),
            expr("max(last) AS last_loaded_at"),
        )
    )


def player_year_outcomes(sources: Sources) -> DataFrame:
    """Label each player-year in the facts with the reason it is excluded from the training matrix, or ``kept``."""
    totals = yearly_totals(sources.appearances, sources.player_valuations).withColumn(
        LABEL, expr(MEAN_VALUE)
    )
    profiles = fill_profiles(clean_profiles(sources.players)).withColumn(
        "has_profile", lit(True)
    )
    joined_df = join_profiles(totals, profiles, "left").join(
        sources.clubs, expr("current_club_id = club_id"), "left"
    )
    exclusion_reason = expr(f"""CASE WHEN has_profile IS NULL THEN 'no_profile'
                 WHEN NOT {HAS_APPEARANCES} THEN 'no_appearance'
                 WHEN NOT {HAS_VALUATIONS} THEN 'no_valuation'
                 WHEN club_id IS NULL THEN 'no_club'
                 WHEN date_of_birth IS NULL THEN 'no_birth_date' END""")
    outcome = coalesce(exclusion_reason, when(is_complete(), "kept"), lit("incomplete"))
    return joined_df.select("player_id", "year", outcome.alias("outcome"))


def feature_drift(
    training_df: DataFrame, scoring_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's standardised mean shift from training to scoring, and its missing and out-of-range counts."""
    feature_names = create_local_df(
        training_df.sparkSession, enumerate(features), "number int, feature string"
    )
    training_stats = (
        _unpivot_columns(training_df, features)
        .groupBy("number")
        .agg(
            expr("avg(value) AS train_mean"),
            expr("stddev_pop(value) AS train_deviation"),
            expr("min(value) AS lowest"),
            expr("max(value) AS highest"),
        )
    )
    # Both broadcast sides have one row per feature.
    training_stats = broadcast(materialize(training_stats))
    scoring_stats = (
        _unpivot_columns(scoring_df, features)
        .join(training_stats, "number", "left")
        .groupBy("number")
        .agg(
            expr("avg(value) AS scoring_mean"),
            expr("count_if(value IS NULL) AS missing_count"),
            expr("count_if(value < lowest) AS below_count"),
            expr("count_if(value > highest) AS above_count"),
        )
    )
    return (
        feature_names.join(training_stats, "number", "left")
        .join(broadcast(scoring_stats), "number", "left")
        .selectExpr(
            "feature",
            "train_mean",
            "train_deviation",
            "scoring_mean",
            "if(lowest < highest, (scoring_mean - train_mean) / train_deviation, NULL) AS mean_shift",
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in ("missing_count", "below_count", "above_count")
            ),
        )
    )


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot columns of the same type into rows of ``number`` (the index in ``columns``) and ``value``."""
    return df.selectExpr(
        f"posexplode(array({', '.join(map(quoted, columns))})) AS (number, value)"
    )
