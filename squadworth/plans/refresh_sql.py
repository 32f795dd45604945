"""DuckDB reference query that fully recomputes the result of the incremental refresh."""

from squadworth.plans.features_sql import (
    DATED_APPEARANCES,
    DATED_VALUATIONS,
    PLAYER_YEAR_FEATURES,
)

_LOAD_TIMES = "player_id, year, min(loaded_at) AS first_at, max(loaded_at) AS last_at"

REFRESH_PLAYER_YEAR_FEATURES = f"""
WITH played AS (SELECT {_LOAD_TIMES} FROM ({DATED_APPEARANCES}) GROUP BY ALL),
     valued AS (SELECT {_LOAD_TIMES} FROM ({DATED_VALUATIONS}) GROUP BY ALL)
SELECT panel.*,
       CASE WHEN greatest(played.first_at, valued.first_at) >= TIMESTAMP '2022-07-01' THEN 'inserted'
            WHEN greatest(played.last_at, valued.last_at) >= TIMESTAMP '2022-07-01' THEN 'updated'
            ELSE 'kept' END AS change_type
FROM ({PLAYER_YEAR_FEATURES}) panel JOIN played USING (player_id, year) JOIN valued USING (player_id, year)
"""
