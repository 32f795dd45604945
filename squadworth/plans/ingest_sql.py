"""DuckDB reference queries for the ingestion jobs. Each one recomputes its result from scratch."""

from squadworth.plans.exploration_sql import PLAYERS_WITHOUT_NAN
from squadworth.plans.features_sql import day
from squadworth.schemas import DATE_COLUMNS, file_schema

_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_NUMBERS = {"bigint": r"-?[0-9]+(\.0)?", "double": r"-?[0-9]+(\.[0-9]+)?"}

_RECORDS = f"""
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '({_FIELD},)+') THEN [
                  CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
                  FOR field IN regexp_extract_all(line_text || ',', '{_FIELD},', 1)] END AS fields
    FROM csv_lines
)
SELECT delivery_id, file_name, line_no, fields, names
FROM (SELECT * FROM split WHERE line_no > 1 AND line_text <> '')
LEFT JOIN (SELECT delivery_id, file_name, fields AS names FROM split WHERE line_no = 1) USING (delivery_id, file_name)
"""


def _text(column: str) -> str:
    field = f"fields[list_position(names, '{column}')]"
    return (
        f"(CASE WHEN {field} NOT IN ('', 'NA', 'N/A', 'null', 'NaN') THEN {field} END)"
    )


def _cast_sql(column: str, kind: str) -> str:
    if kind == "string":
        return _text(column)
    numeric_text = (
        f"split_part({_text(column)}, '.', 1)" if kind == "bigint" else _text(column)
    )
    return f"(CASE WHEN regexp_full_match({_text(column)}, '{_NUMBERS[kind]}') THEN TRY_CAST({numeric_text} AS {kind}) END)"


def _validation_sql(source: str) -> str:
    schema = file_schema(source)
    has_valid_header = " AND ".join(
        f"len([name FOR name IN names IF name = '{column}']) = 1" for column in schema
    )
    parse_checks = [
        *(
            (_cast_sql(column, dtype), column, "bad_number")
            for column, dtype in schema.items()
            if dtype in _NUMBERS
        ),
        *(
            (day(_text(column), allow_time), column, "bad_date")
            for column, allow_time in DATE_COLUMNS.get(source, {}).items()
        ),
    ]
    when_clauses = (
        f"WHEN {parsed} IS NULL AND {_text(column)} IS NOT NULL THEN '{status}'"
        for parsed, column, status in parse_checks
    )
    return f"""
        SELECT *, CASE WHEN ({has_valid_header}) IS NOT TRUE THEN 'bad_header'
                       WHEN (len(fields) = len(names)) IS NOT TRUE THEN 'malformed'
                       {" ".join(when_clauses)} ELSE 'loaded' END AS status
        FROM ({_RECORDS}) WHERE file_name = '{source}.csv'"""


def loaded_records_sql(source: str) -> str:
    """Return SQL that selects the loaded records of one source as typed rows."""
    typed_cols = ", ".join(
        f'{_cast_sql(column, dtype)} AS "{column}"'
        for column, dtype in file_schema(source).items()
    )
    return f"SELECT delivery_id, line_no, {typed_cols} FROM ({_validation_sql(source)}) WHERE status = 'loaded'"


LOAD_SOURCE_FILES = " UNION ALL ".join(
    f"SELECT delivery_id, file_name, status, count(*) AS record_count FROM ({_validation_sql(source)}) GROUP BY ALL"
    for source in ("players", "player_valuations", "appearances", "clubs")
)

READ_PLAYER_FILES = loaded_records_sql("players")

UPSERT_PLAYER_PROFILES = f"""
WITH stored AS ({PLAYERS_WITHOUT_NAN}), winners AS (
    SELECT * EXCLUDE (delivery_id, line_no) FROM ({READ_PLAYER_FILES}) WHERE player_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY delivery_id DESC, line_no DESC) = 1
), changed AS (SELECT * FROM winners EXCEPT SELECT * FROM stored)
SELECT *, CASE WHEN player_id IN (SELECT player_id FROM stored) THEN 'updated' ELSE 'inserted' END AS change_type
FROM changed
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN changed USING (player_id)
"""
