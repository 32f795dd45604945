"""DuckDB SQL reference queries for the exploration jobs that return exact results."""

from squadworth.layout import LABEL, NUMERIC_FEATURES
from squadworth.plans.features_sql import (
    DATED_VALUATIONS,
    PLAYER_YEAR_FEATURES,
    TRAIN_TEST_SPLIT,
    USABLE_VALUATIONS,
    YEARLY_MEAN_VALUE,
    YEARLY_STAT_TOTALS,
    number,
)

CHARTED_VALUATIONS = (
    f"SELECT * FROM ({DATED_VALUATIONS}) WHERE year > 2004 AND year < 2023"
)

PLAYERS_WITHOUT_NAN = f"""
SELECT * REPLACE ({number("height_in_cm")} AS height_in_cm, {number("market_value_in_eur")} AS market_value_in_eur,
                  {number("highest_market_value_in_eur")} AS highest_market_value_in_eur)
FROM players
"""

VALUATION_TIMELINE = f"""
SELECT player_id, valued_on, market_value_in_eur / 1000000 AS value_millions FROM ({CHARTED_VALUATIONS})
"""

HIGH_VALUE_VALUATIONS = f"""
SELECT player_id, valued_on, year, market_value_in_eur FROM ({CHARTED_VALUATIONS}) WHERE market_value_in_eur > 40000000
"""

VALUATION_DENSITY = f"""
SELECT date_trunc('month', valued_on)::DATE AS month_start,
       floor(market_value_in_eur / 1000000)::BIGINT AS band_millions, count(*) AS valuation_count
FROM ({CHARTED_VALUATIONS}) WHERE isfinite(market_value_in_eur) GROUP BY ALL
"""

LEAGUE_VALUE_TREND = f"""
WITH per_player AS (
    SELECT player_club_domestic_competition_id AS league, year, player_id, avg(market_value_in_eur) AS worth
    FROM ({USABLE_VALUATIONS}) WHERE player_club_domestic_competition_id IS NOT NULL GROUP BY ALL
), per_league AS (
    SELECT league, year, count(*) AS player_count, sum(worth) AS total_value, avg(worth) AS mean_value
    FROM per_player GROUP BY ALL
)
SELECT this.*, this.mean_value / nullif(earlier.mean_value, 0) AS growth_ratio
FROM per_league this LEFT JOIN per_league earlier ON earlier.league = this.league AND earlier.year = this.year - 1
"""

DISTINCT_POSITIONS = "SELECT DISTINCT position FROM players"

TOP_VALUED_PLAYER = f"""
SELECT * FROM ({PLAYERS_WITHOUT_NAN}) WHERE market_value_in_eur IS NOT NULL
ORDER BY market_value_in_eur DESC, player_id LIMIT 1
"""

PREVIEW_ROWS = f"""
SELECT row_number() OVER (ORDER BY player_id, year) AS row_no, * FROM ({PLAYER_YEAR_FEATURES}) QUALIFY row_no <= 3
"""

_CORRELATED = ("player_id", "year", "height_in_cm", *NUMERIC_FEATURES, LABEL)

CORRELATION_MATRIX = f"""
WITH cells AS (
    SELECT player_id, year, unnest({list(_CORRELATED)}) AS name,
           unnest([{", ".join(f"{name}::DOUBLE" for name in _CORRELATED)}]) AS amount
    FROM ({PLAYER_YEAR_FEATURES})
)
SELECT a.name AS column_a, b.name AS column_b, count(a.amount + b.amount) AS pair_count,
       {number("corr(a.amount, b.amount)")} AS correlation
FROM cells a JOIN cells b USING (player_id, year) GROUP BY a.name, b.name
"""

VALUE_BY_AGE = f"""
SELECT position, age, count(*) AS player_years, avg(market_value_in_eur) AS mean_value,
       median(market_value_in_eur) AS median_value
FROM ({PLAYER_YEAR_FEATURES}) WHERE market_value_in_eur IS NOT NULL GROUP BY ALL
"""

TABLE_SHAPES = f"""
WITH sides AS ({TRAIN_TEST_SPLIT})
SELECT 'players' AS stage, count(*) AS row_count, 23::BIGINT AS column_count FROM players
UNION ALL SELECT 'player_valuations', count(*), 8 FROM player_valuations
UNION ALL SELECT 'appearances', count(*), 13 FROM appearances
UNION ALL SELECT 'clubs', count(*), 5 FROM clubs
UNION ALL SELECT 'player_year_features', count(*), 16 FROM ({PLAYER_YEAR_FEATURES})
UNION ALL SELECT 'training_matrix', count(*), 30 FROM sides
UNION ALL SELECT 'train', count(*), 30 FROM sides WHERE split = 'train'
UNION ALL SELECT 'test', count(*), 30 FROM sides WHERE split = 'test'
"""

_REPORTED = {
    "valuation_timeline": VALUATION_TIMELINE,
    "high_value_valuations": HIGH_VALUE_VALUATIONS,
    "distinct_positions": DISTINCT_POSITIONS,
    "top_valued_player": TOP_VALUED_PLAYER,
    "yearly_mean_value": YEARLY_MEAN_VALUE,
    "yearly_stat_totals": YEARLY_STAT_TOTALS,
    "preview_rows": PREVIEW_ROWS,
    "correlation_matrix": CORRELATION_MATRIX,
    "table_shapes": TABLE_SHAPES,
}

EXPLORATION_REPORT = " UNION ALL ".join(
    f"SELECT '{name}' AS output_name, count(*) AS row_count FROM ({sql})"
    for name, sql in _REPORTED.items()
)
