"""DuckDB reference queries for the feature jobs, over views named after the source tables.

Tests compare each job's output with the query of the same name. The jobs themselves never run this SQL.
"""

from squadworth.layout import FEATURES, LEAGUE, LEVELS, NUMERIC_FEATURES, STATS
from squadworth.schemas import APPEARANCES


def day(expr: str, allow_time: bool = True) -> str:
    """Return SQL that parses ``expr`` as a date, yielding null if it is invalid."""
    time_pattern = "( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?" if allow_time else ""
    matches_format = (
        f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{time_pattern}')"
    )
    return f"(CASE WHEN {matches_format} AND {expr} NOT LIKE '0000%' THEN TRY_CAST(left({expr}, 10) AS DATE) END)"


def number(column: str) -> str:
    """Return SQL that replaces NaN with null. Avoids a NaN comparison, which Parquet statistics pruning would skip."""
    return f"(CASE WHEN NOT isnan({column}) THEN {column} END)"


def draw(salt: str) -> str:
    """Return SQL that hashes the row key and ``salt`` to a deterministic pseudo-random integer."""
    return f"('0x' || left(md5('42|{salt}|' || player_id || '|' || year), 8))::BIGINT"


STAT_SUMS = ", ".join(f"coalesce(sum({name}), 0)::BIGINT AS {name}" for name in STATS)

DATED_APPEARANCES = f"""
SELECT *, year(played_on) AS year
FROM (SELECT *, {day("date")} AS played_on FROM appearances)
WHERE played_on IS NOT NULL AND player_id IS NOT NULL
"""

DATED_VALUATIONS = f"""
SELECT * REPLACE ({number("market_value_in_eur")} AS market_value_in_eur), year(valued_on) AS year
FROM (SELECT *, {day("datetime", allow_time=False)} AS valued_on FROM player_valuations)
WHERE valued_on IS NOT NULL
"""

USABLE_VALUATIONS = f"""
SELECT * FROM ({DATED_VALUATIONS}) WHERE player_id IS NOT NULL AND market_value_in_eur IS NOT NULL
"""

CLEAN_PLAYERS = f"""
SELECT player_id, current_club_id, {LEAGUE}, {day("date_of_birth")} AS date_of_birth, position, foot,
       {number("height_in_cm")} AS height_in_cm,
       year({day("contract_expiration_date")}) AS contract_expiration_year, last_season
FROM players
"""

YEARLY_MEAN_VALUE = f"""
SELECT player_id, year, avg(market_value_in_eur) AS market_value_in_eur
FROM ({DATED_VALUATIONS}) WHERE player_id IS NOT NULL GROUP BY player_id, year
"""

YEARLY_STAT_TOTALS = f"SELECT player_id, year, {STAT_SUMS} FROM ({DATED_APPEARANCES}) GROUP BY player_id, year"

PLAYER_YEAR_FEATURES = f"""
SELECT player_id, year, position, coalesce(foot, 'Right') AS foot, {LEAGUE}, height_in_cm,
       coalesce(contract_expiration_year, last_season + 1) AS contract_expiration_year, {", ".join(STATS)},
       stadium_seats, national_team_players, year - year(date_of_birth) AS age, market_value_in_eur
FROM ({CLEAN_PLAYERS})
JOIN ({YEARLY_STAT_TOTALS}) USING (player_id)
JOIN ({YEARLY_MEAN_VALUE}) USING (player_id, year)
JOIN clubs ON club_id = current_club_id
WHERE date_of_birth IS NOT NULL
"""

CURRENT_APPEARANCES = f"""
SELECT * FROM appearances
QUALIFY row_number() OVER (
    PARTITION BY appearance_id ORDER BY loaded_at DESC, {", ".join(f"{name} DESC NULLS LAST" for name in APPEARANCES)}
) = 1
"""

DEDUPLICATED_FEATURES = f"""
WITH appearances AS ({CURRENT_APPEARANCES}), player_valuations AS (
    SELECT * FROM player_valuations
    QUALIFY row_number() OVER (
        PARTITION BY player_id, datetime ORDER BY loaded_at DESC, {number("market_value_in_eur")} DESC NULLS LAST
    ) = 1
)
{PLAYER_YEAR_FEATURES}
"""

_INDICATORS = ", ".join(
    f"(CASE WHEN {column} = '{level}' THEN 1 ELSE 0 END)::BIGINT AS {column}_{level.lower()}"
    for column, levels in LEVELS.items()
    for level in levels
)

TRAINING_MATRIX = f"""
SELECT player_id, year, {", ".join(NUMERIC_FEATURES)}, {_INDICATORS}, market_value_in_eur
FROM ({PLAYER_YEAR_FEATURES})
WHERE isfinite(market_value_in_eur) AND {" AND ".join(f"{name} IS NOT NULL" for name in NUMERIC_FEATURES)}
"""

_UNPIVOTED_CATEGORICALS = " UNION ALL ".join(
    f"SELECT player_id, year, {index} AS place, '{column}' AS source_column, {column} AS text FROM panel"
    for index, column in enumerate(LEVELS)
)

ONE_HOT_ENCODE = f"""
WITH panel AS ({PLAYER_YEAR_FEATURES})
SELECT player_id, year, source_column, source_column || '_' || text AS indicator_name,
       dense_rank() OVER (ORDER BY place, text) AS slot
FROM ({_UNPIVOTED_CATEGORICALS}) WHERE text IS NOT NULL
"""

SPLIT_MATRIX = f"""
SELECT *, CASE WHEN {draw("split")} < 1073741824 THEN 'test' ELSE 'train' END AS split FROM ({TRAINING_MATRIX})
"""

TRAIN_TEST_SPLIT = f"SELECT player_id, year, split FROM ({SPLIT_MATRIX})"

KFOLD_ASSIGN = f"""
SELECT player_id, year, {draw("fold")} % 10 AS fold, {draw("inner")} % 5 AS inner_fold
FROM ({SPLIT_MATRIX}) WHERE split = 'train'
"""

_Z_SCORES = ", ".join(
    f"coalesce(({name} - avg({name}) OVER side) / nullif(stddev_pop({name}) OVER side, 0), 0) AS {name}"
    for name in FEATURES
)

STANDARDIZE = f"""
SELECT player_id, year, split, {_Z_SCORES}, market_value_in_eur
FROM ({SPLIT_MATRIX}) WINDOW side AS (PARTITION BY split)
"""
