"""DuckDB reference queries for the streaming jobs' output after all input has been processed."""

from squadworth.plans import features_sql
from squadworth.plans.features_sql import (
    DATED_APPEARANCES,
    DATED_VALUATIONS,
    STAT_SUMS,
    USABLE_VALUATIONS,
)

STREAM_YEARLY_STAT_TOTALS = f"""
SELECT player_id, year, count(*) AS appearance_count, {STAT_SUMS} FROM ({DATED_APPEARANCES}) GROUP BY player_id, year
"""

STREAM_YEARLY_MEAN_VALUE = f"""
SELECT player_id, year, count(market_value_in_eur) AS valuation_count, avg(market_value_in_eur) AS market_value_in_eur
FROM ({DATED_VALUATIONS}) WHERE player_id IS NOT NULL GROUP BY player_id, year
"""

STREAM_PLAYER_YEAR_FEATURES = features_sql.PLAYER_YEAR_FEATURES

STREAM_LATEST_VALUATION = f"""
SELECT player_id, valued_on, market_value_in_eur,
       max(market_value_in_eur) OVER (PARTITION BY player_id) AS highest_market_value_in_eur
FROM ({USABLE_VALUATIONS})
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY valued_on DESC, loaded_at DESC, market_value_in_eur DESC) = 1
"""

STREAM_HIGH_VALUE_ALERTS = f"""
SELECT DISTINCT player_id, valued_on, v.market_value_in_eur, name, position
FROM ({USABLE_VALUATIONS}) v LEFT JOIN players USING (player_id)
WHERE v.market_value_in_eur > 40000000
"""

STREAM_APPEARANCE_UPSERT = features_sql.CURRENT_APPEARANCES
