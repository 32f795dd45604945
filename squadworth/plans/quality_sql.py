"""DuckDB reference queries for the data quality reports."""

from squadworth.layout import FEATURES
from squadworth.plans.features_sql import (
    CLEAN_PLAYERS,
    TRAINING_MATRIX,
    YEARLY_MEAN_VALUE,
    YEARLY_STAT_TOTALS,
    day,
    number,
)
from squadworth.schemas import DATE_COLUMNS, SCHEMAS, file_schema

MISSING_VALUE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count(cell) AS missing_count, count(DISTINCT cell) AS distinct_count
        FROM (SELECT {number(column) if dtype == "double" else column} AS cell FROM {table})"""
    for table in ("players", "player_valuations", "appearances", "clubs")
    for column, dtype in SCHEMAS[table].items()
)

DATE_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}.{column}' AS source_column,
               CASE WHEN {column} IS NULL THEN 'missing'
                    WHEN {day(column, allow_time=False)} IS NOT NULL THEN 'day'
                    WHEN {day(column)} IS NOT NULL THEN 'day_and_time' ELSE 'unreadable' END AS form,
               count(*) AS row_count, min({day(column)}) AS first_day, max({day(column)}) AS last_day
        FROM {table} GROUP BY form"""
    for table, columns in DATE_COLUMNS.items()
    for column in columns
)

ORPHAN_REFERENCES = """
SELECT 'appearances.player_id' AS source_column, player_id AS missing_id, count(*) AS row_count
FROM appearances ANTI JOIN players USING (player_id) GROUP BY player_id
UNION ALL
SELECT 'player_valuations.player_id', player_id, count(*)
FROM player_valuations ANTI JOIN players USING (player_id) GROUP BY player_id
UNION ALL
SELECT 'players.current_club_id', current_club_id, count(*)
FROM players ANTI JOIN clubs ON club_id = current_club_id GROUP BY current_club_id
"""

REPEATED_FACTS = f"""
SELECT 'appearances' AS table_name, NULL::BIGINT AS player_id, appearance_id AS fact_key, count(*) AS copies,
       count(DISTINCT row({", ".join(file_schema("appearances"))})) AS versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM appearances GROUP BY appearance_id HAVING count(*) > 1
UNION ALL
SELECT 'player_valuations', player_id, datetime, count(*),
       count(DISTINCT row(date, dateweek, {number("market_value_in_eur")}, current_club_id,
                          player_club_domestic_competition_id)),
       min(loaded_at), max(loaded_at)
FROM player_valuations WHERE player_id IS NOT NULL AND datetime IS NOT NULL
GROUP BY player_id, datetime HAVING count(*) > 1
"""

PANEL_ATTRITION = f"""
WITH totals AS ({YEARLY_STAT_TOTALS}), means AS ({YEARLY_MEAN_VALUE}),
     pairs AS (SELECT player_id, year FROM totals UNION SELECT player_id, year FROM means)
SELECT pairs.year,
       CASE WHEN p.player_id IS NULL THEN 'no_profile' WHEN totals.year IS NULL THEN 'no_appearance'
            WHEN means.year IS NULL THEN 'no_valuation' WHEN club_id IS NULL THEN 'no_club'
            WHEN date_of_birth IS NULL THEN 'no_birth_date' WHEN m.year IS NULL THEN 'incomplete'
            ELSE 'kept' END AS outcome,
       count(*) AS player_years
FROM pairs
LEFT JOIN totals USING (player_id, year)
LEFT JOIN means USING (player_id, year)
LEFT JOIN ({TRAINING_MATRIX}) m USING (player_id, year)
LEFT JOIN ({CLEAN_PLAYERS}) p USING (player_id)
LEFT JOIN clubs ON club_id = current_club_id
GROUP BY ALL
"""

_UNPIVOTED_FEATURES = (
    f"unnest({list(FEATURES)}) AS feature, unnest([{', '.join(FEATURES)}]) AS amount"
)

SCORING_INPUT_DRIFT = f"""
WITH training AS (
    SELECT feature, avg(amount) AS train_mean, stddev_pop(amount) AS train_deviation,
           min(amount) AS lowest, max(amount) AS highest
    FROM (SELECT {_UNPIVOTED_FEATURES} FROM ({TRAINING_MATRIX})) GROUP BY feature
)
SELECT feature, train_mean, train_deviation, avg(amount) AS scoring_mean,
       (avg(amount) - train_mean) / nullif(train_deviation, 0) AS mean_shift,
       count(*) - count(amount) AS missing_count,
       count(*) FILTER (amount < lowest) AS below_count, count(*) FILTER (amount > highest) AS above_count
FROM (SELECT {_UNPIVOTED_FEATURES} FROM new_players) JOIN training USING (feature)
GROUP BY feature, train_mean, train_deviation
"""
