"""Source table schemas: column names, in storage order, mapped to their Spark SQL types."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from squadworth.layout import CLUB_FEATURES, FEATURES, LEVELS, NUMERIC_FEATURES, STATS

Schema = dict[str, str]

# Added at ingestion time, so it never appears in a CSV file.
LOADED_AT = "loaded_at"

PLAYERS: Schema = {
    "player_id": "bigint",
    "name": "string",
    "first_name": "string",
    "last_name": "string",
    "player_code": "string",
    "current_club_id": "bigint",
    "current_club_name": "string",
    "current_club_domestic_competition_id": "string",
    "country_of_citizenship": "string",
    "country_of_birth": "string",
    "city_of_birth": "string",
    "date_of_birth": "string",
    "position": "string",
    "sub_position": "string",
    "foot": "string",
    "height_in_cm": "double",
    "market_value_in_eur": "double",
    "highest_market_value_in_eur": "double",
    "contract_expiration_date": "string",
    "last_season": "bigint",
    "agent_name": "string",
    "image_url": "string",
    "url": "string",
}

VALUATIONS: Schema = {
    "player_id": "bigint",
    "datetime": "string",
    "date": "string",
    "dateweek": "string",
    "market_value_in_eur": "double",
    "current_club_id": "bigint",
    "player_club_domestic_competition_id": "string",
    LOADED_AT: "timestamp_ntz",
}

APPEARANCES: Schema = {
    "appearance_id": "string",
    "game_id": "bigint",
    "player_id": "bigint",
    "player_club_id": "bigint",
    "player_current_club_id": "bigint",
    "date": "string",
    "player_name": "string",
    **dict.fromkeys(STATS, "bigint"),
    LOADED_AT: "timestamp_ntz",
}

CLUBS: Schema = {
    "club_id": "bigint",
    "name": "string",
    "domestic_competition_id": "string",
    **dict.fromkeys(CLUB_FEATURES, "bigint"),
}

SCHEMAS: dict[str, Schema] = {
    "players": PLAYERS,
    "player_valuations": VALUATIONS,
    "appearances": APPEARANCES,
    "clubs": CLUBS,
    "new_players": dict.fromkeys(("request_id", *FEATURES), "bigint"),
    "prospects": dict.fromkeys(("prospect_id", *NUMERIC_FEATURES), "bigint")
    | dict.fromkeys(LEVELS, "string"),
    "csv_lines": {
        "delivery_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
}

# Fact tables are append-only, whereas snapshot tables have one current row per key.
FACT_TABLES = ("appearances", "player_valuations")
SNAPSHOT_KEYS = {"players": "player_id", "clubs": "club_id"}

# Date columns that the jobs parse, mapped to whether a time component is allowed.
DATE_COLUMNS: dict[str, dict[str, bool]] = {
    "players": {"date_of_birth": True, "contract_expiration_date": True},
    "player_valuations": {"datetime": False},
    "appearances": {"date": True},
}


class Sources(NamedTuple):
    """The four source tables used to build the feature table."""

    players: DataFrame
    player_valuations: DataFrame
    appearances: DataFrame
    clubs: DataFrame


def csv_name(source: str) -> str:
    """Return the file name for a CSV export of ``source``."""
    return "new_player.csv" if source == "new_players" else f"{source}.csv"


def file_schema(source: str) -> Schema:
    """Return the schema for a CSV export of ``source``."""
    return {
        name: sql_type
        for name, sql_type in SCHEMAS[source].items()
        if name != LOADED_AT
    }
