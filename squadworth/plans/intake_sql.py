"""DuckDB reference queries that fully recompute the results of the intake jobs."""

from squadworth.layout import KEY, LABEL, PANEL_COLUMNS
from squadworth.plans.features_sql import (
    DATED_APPEARANCES,
    DATED_VALUATIONS,
    PLAYER_YEAR_FEATURES,
    day,
)
from squadworth.plans.ingest_sql import UPSERT_PLAYER_PROFILES, loaded_records_sql
from squadworth.schemas import FACT_TABLES

GATE_FACT_LOADS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, loaded_at, count(*) AS row_count, count(bad) AS bad_date_count,
           min(bad) AS bad_text, CASE WHEN count(bad) > 0 THEN 'refused' ELSE 'admitted' END AS status
    FROM (SELECT loaded_at, CASE WHEN {day(column, allow_time)} IS NULL THEN {column} END AS bad FROM {table})
    GROUP BY loaded_at"""
    for table, column, allow_time in (
        ("appearances", "date", True),
        ("player_valuations", "datetime", False),
    )
)


def _fact_ctes_for_status(status: str) -> str:
    """Build CTEs that filter each fact table to the loads with the given status."""
    load_times_sql = (
        f"SELECT loaded_at FROM verdicts WHERE status = '{status}' AND table_name"
    )
    return ", ".join(
        f"{name} AS (FROM {name} WHERE loaded_at IN ({load_times_sql} = '{name}'))"
        for name in FACT_TABLES
    )


FEATURES_FROM_ADMITTED_LOADS = f"""
WITH verdicts AS ({GATE_FACT_LOADS}), features AS (
    WITH {_fact_ctes_for_status("admitted")} {PLAYER_YEAR_FEATURES}
), withheld AS (
    WITH {_fact_ctes_for_status("refused")}
    FROM (SELECT player_id, year, count(*) AS played FROM ({DATED_APPEARANCES}) GROUP BY ALL)
    FULL JOIN (SELECT player_id, year, count(*) AS valued FROM ({DATED_VALUATIONS}) GROUP BY ALL)
        USING (player_id, year)
)
SELECT features.*, coalesce(played, 0) AS withheld_appearances, coalesce(valued, 0) AS withheld_valuations
FROM features LEFT JOIN withheld USING (player_id, year)
"""

_VALUE_COLUMNS = [name for name in PANEL_COLUMNS if name not in KEY]
_OUTPUT_COLUMNS = ", ".join(
    f"CASE WHEN b.year IS NULL THEN a.{name} ELSE b.{name} END AS {name}"
    for name in _VALUE_COLUMNS
)
_UNCHANGED_CONDITION = " AND ".join(
    f"a.{name} IS NOT DISTINCT FROM b.{name}"
    for name in _VALUE_COLUMNS
    if name != LABEL
)

APPLY_DELIVERIES = f"""
WITH earlier AS ({PLAYER_YEAR_FEATURES}), later AS (
    WITH players AS ({UPSERT_PLAYER_PROFILES}),
         appearances AS (FROM appearances UNION ALL BY NAME {loaded_records_sql("appearances")}),
         player_valuations AS (FROM player_valuations UNION ALL BY NAME {loaded_records_sql("player_valuations")}),
         clubs AS (
             FROM (FROM clubs UNION ALL BY NAME {loaded_records_sql("clubs")})
             QUALIFY row_number() OVER (PARTITION BY club_id ORDER BY delivery_id DESC NULLS LAST, line_no DESC) = 1
         )
    {PLAYER_YEAR_FEATURES}
)
SELECT player_id, year, {_OUTPUT_COLUMNS},
       CASE WHEN a.year IS NULL THEN 'inserted' WHEN b.year IS NULL THEN 'deleted'
            WHEN {_UNCHANGED_CONDITION} AND (a.{LABEL} IS NOT DISTINCT FROM b.{LABEL} OR abs(a.{LABEL} / b.{LABEL} - 1) <= 1e-9)
            THEN 'kept' ELSE 'updated' END AS change_type
FROM earlier a FULL JOIN later b USING (player_id, year)
"""
