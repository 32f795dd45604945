"""DuckDB SQL equivalents of the individual data preparation steps."""

from squadworth.layout import LEAGUE, LEVELS, STATS
from squadworth.plans.exploration_sql import CHARTED_VALUATIONS
from squadworth.plans.features_sql import (
    CLEAN_PLAYERS,
    PLAYER_YEAR_FEATURES,
    TRAINING_MATRIX,
    YEARLY_MEAN_VALUE,
    YEARLY_STAT_TOTALS,
    day,
    number,
)

DROP_COLUMNS = f"""
SELECT player_id, current_club_id, {LEAGUE}, date_of_birth, position, foot,
       {number("height_in_cm")} AS height_in_cm, contract_expiration_date, last_season
FROM players
"""

SELECT_COLUMNS = f"SELECT player_id, date, {', '.join(STATS)} FROM appearances"

EXTRACT_YEAR = (
    f"SELECT appearance_id, date, year({day('date')}) AS year FROM appearances"
)

DERIVE_COLUMN = f"""
SELECT * REPLACE ({number("market_value_in_eur")} AS market_value_in_eur),
       {day("datetime", allow_time=False)} AS day, year({day("datetime", allow_time=False)}) AS year
FROM player_valuations
"""

FILTER_YEAR_RANGE = f"SELECT * RENAME (valued_on AS day) FROM ({CHARTED_VALUATIONS})"

FILTER_HIGH_VALUE = (
    f"SELECT * FROM ({FILTER_YEAR_RANGE}) WHERE market_value_in_eur > 40000000"
)

FILTER_NOT_NULL = f"SELECT * FROM ({CLEAN_PLAYERS}) WHERE date_of_birth IS NOT NULL"

FILL_FROM_EXPRESSION = f"""
SELECT player_id, last_season, coalesce(p.contract_expiration_year, last_season + 1) AS contract_expiration_year,
       p.contract_expiration_year IS NULL AS was_filled
FROM ({CLEAN_PLAYERS}) p
"""

FILL_CONSTANT = "SELECT player_id, coalesce(p.foot, 'Right') AS foot, p.foot IS NULL AS was_filled FROM players p"

DISTINCT_VALUES = " UNION ALL ".join(
    f"SELECT '{column}' AS source_column, {column} AS level, count(*) AS player_count FROM players GROUP BY {column}"
    for column in LEVELS
)

SCALE_UNITS = f"SELECT player_id, year, market_value_in_eur / 1000000 AS value_millions FROM ({YEARLY_MEAN_VALUE})"

ROUND_HALF_EVEN = f"""
SELECT player_id, year, round_even(market_value_in_eur, 0) AS market_value_in_eur FROM ({YEARLY_MEAN_VALUE})
"""

JOIN_PLAYER_STATS = (
    f"SELECT * FROM ({YEARLY_STAT_TOTALS}) JOIN ({CLEAN_PLAYERS}) USING (player_id)"
)

JOIN_YEARLY_VALUE = f"SELECT * FROM ({YEARLY_STAT_TOTALS}) JOIN ({YEARLY_MEAN_VALUE}) USING (player_id, year)"

JOIN_CLUB_LOOKUP = """
SELECT player_id, stadium_seats, national_team_players FROM players JOIN clubs ON club_id = current_club_id
"""

AGE_AT_YEAR = f"""
SELECT player_id, year, date_of_birth, year - year(date_of_birth) AS age
FROM ({JOIN_PLAYER_STATS}) WHERE date_of_birth IS NOT NULL
"""

SORT_BY_KEY = f"SELECT * FROM ({PLAYER_YEAR_FEATURES}) ORDER BY player_id, year"

TABLE_SHAPE = f"""
SELECT 'training_matrix' AS stage, count(*) AS row_count, 30::BIGINT AS column_count FROM ({TRAINING_MATRIX})
"""
