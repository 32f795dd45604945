"""Small source tables for tests. All names, values and deliberately malformed lines are synthetic."""

import csv
import io
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from squadworth.layout import (
    FEATURES,
    LABEL,
    LEAGUE,
    LEVELS,
    NUMERIC_FEATURES,
    STATS,
    indicator_name,
)
from squadworth.schemas import SCHEMAS, file_schema

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
DEFAULT_LOADED_AT = datetime(2022, 1, 1)
SKEWED_PLAYER_ID = 999

INVALID_DATES = [
    *(
        "",
        "unknown",
        "2019-02-30",
        "2100-02-29",
        "0000-01-01",
        "2020-1-1",
        "2020-01",
        "20200101",
        "+2020-01-01",
    ),
    *(
        " 2020-01-01",
        "2020-01-01 ",
        "2020-01-01\n",
        "2020-01-01T10:00:00",
        "2020-01-01 24:00:00",
        "٢٠٢٠-٠١-٠١",
    ),
]
BOUNDARY_DATES = [
    "0001-01-01",
    "1582-10-10",
    "2004-12-31",
    "2005-01-01",
    "2020-02-29",
    "2022-12-31",
    "9999-12-31",
]
EDGE_CASE_DATES = [None, "2020-09-27 02:30:00", *INVALID_DATES, *BOUNDARY_DATES]


def table(name, rows):
    """Build an Arrow table from dicts using the named source schema. Omitted columns with no default are null."""
    schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[name].items()]
    )
    return pa.Table.from_pylist(
        [{"loaded_at": DEFAULT_LOADED_AT, "appearance_id": "a", **row} for row in rows],
        schema,
    )


def create_source_df(spark, name, rows):
    return spark.createDataFrame(
        table(name, rows), ", ".join(map(" ".join, SCHEMAS[name].items()))
    )


def write_sources(source_dir, **rows):
    """Write every source table as Parquet and return the directory. Tables not passed in are written empty."""
    Path(source_dir).mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            table(name, rows.get(name, [])), Path(source_dir, f"{name}.parquet")
        )
    return str(source_dir)


def csv_line(fields, quote_all=False):
    buffer = io.StringIO()
    csv.writer(
        buffer,
        quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL,
        lineterminator="",
    ).writerow(fields)
    return buffer.getvalue()


def delivered(delivery_id, file_name, lines, first_line=1):
    return [
        {
            "delivery_id": delivery_id,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(lines, first_line)
    ]


def encode_features(prospect):
    imputed = prospect | {
        "foot": "Right" if prospect["foot"] is None else prospect["foot"]
    }
    indicators = {
        indicator_name(name, level): int(imputed[name] == level)
        for name in LEVELS
        for level in LEVELS[name]
    }
    return {name: prospect[name] for name in NUMERIC_FEATURES} | indicators


def generate_edge_case_tables():
    """Generate all seven tables. One league has no players, and one skewed player ID has a third of the appearances."""
    rng = random.Random(7)
    clubs = _generate_clubs(rng)
    players = _generate_players(rng)
    prospects = _generate_prospects(rng)
    tables = {
        "clubs": clubs,
        "players": players,
        "player_valuations": _add_duplicates(
            rng, _generate_valuations(rng, players), LABEL
        ),
        "appearances": _add_duplicates(
            rng, _generate_appearances(rng, players), "goals"
        ),
        "prospects": prospects,
        "new_players": [
            {"request_id": row["prospect_id"], **encode_features(row)}
            for row in prospects
        ],
    }
    return tables | {"csv_lines": _generate_deliveries(rng, tables)}


def _maybe_edge_case(rng, default, edge_cases, probability=0.04):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_date_in_year(rng, year):
    return date(year, 1, 1) + timedelta(rng.randrange(365))


def _random_loaded_at(rng, day):
    return datetime(day.year, day.month, day.day) + timedelta(
        _maybe_edge_case(rng, 1, [40, 700], 0.1)
    )


def _generate_text_columns(rng):
    return {
        "position": _maybe_edge_case(
            rng, rng.choice(LEVELS["position"]), [None, "", "attack", "Ｚ", "😀"], 0.08
        ),
        "foot": rng.choice([*LEVELS["foot"], None]),
        LEAGUE: _maybe_edge_case(
            rng, rng.choice(LEVELS[LEAGUE][1:]), [None, "gb1", "GB1 "], 0.08
        ),
    }


def _generate_clubs(rng):
    clubs = [
        {
            "club_id": club_id,
            "stadium_seats": rng.randrange(80_000),
            "national_team_players": rng.randrange(12),
        }
        for club_id in range(1, 31)
    ]
    return [*clubs, {"club_id": 31, "stadium_seats": 0, "name": "Nulls, United"}]


def _generate_players(rng):
    players = [
        {
            "player_id": player_id,
            "name": rng.choice(['Al "Ace" Vey', "Öz, Jr.", " Padded ", "Жуков", None]),
            "current_club_id": _maybe_edge_case(
                rng, rng.randint(1, 30), [None, 31, 77], 0.08
            ),
            "date_of_birth": _maybe_edge_case(
                rng,
                str(_random_date_in_year(rng, rng.randint(1984, 2000))),
                [None, *INVALID_DATES],
            ),
            "height_in_cm": _maybe_edge_case(
                rng, float(rng.randint(165, 200)), [None, math.nan, 0.0, -0.0], 0.2
            ),
            LABEL: rng.choice([None, math.nan, 1e6, 9e7]),
            "contract_expiration_date": _maybe_edge_case(
                rng, f"{rng.randint(2022, 2028)}-06-30 00:00:00", [None, "-"], 0.3
            ),
            "last_season": _maybe_edge_case(rng, rng.randint(2018, 2022), [None]),
            **_generate_text_columns(rng),
        }
        for player_id in [-5, 2**40, *range(1, 180)]
    ]
    return [*players, {"player_id": SKEWED_PLAYER_ID}]


def _generate_valuations(rng, players):
    rows = []
    for player_id in [*(row["player_id"] for row in players), None, 5000]:
        base_value = math.exp(rng.gauss(14.5, 1.2))
        for year in range(2016, 2024):
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                valuation_date = _random_date_in_year(rng, year)
                value = round(base_value * rng.uniform(0.5, 2), -4)
                rows.append(
                    {
                        "player_id": player_id,
                        "datetime": _maybe_edge_case(
                            rng, str(valuation_date), EDGE_CASE_DATES, 0.08
                        ),
                        LABEL: _maybe_edge_case(
                            rng,
                            value,
                            [None, math.nan, math.inf, 0.0, -2.5e6, 2e6, 4e7, 4e7 + 1],
                            0.08,
                        ),
                        "player_club_domestic_competition_id": rng.choice(
                            ["GB1", "GB1", "L1", "l1", "", None]
                        ),
                        "loaded_at": _random_loaded_at(rng, valuation_date),
                    }
                )
    return rows


def _generate_appearances(rng, players):
    player_ids = [*(row["player_id"] for row in players), None, 6000]
    rows = []
    for game_id in range(1200):
        game_date = _random_date_in_year(rng, rng.randint(2015, 2023))
        club_ids = rng.sample([*range(1, 32), 77], 2)
        for appearance_index in range(rng.randint(1, 8)):
            rows.append(
                {
                    "appearance_id": f"{game_id}_{appearance_index}",
                    "game_id": _maybe_edge_case(rng, game_id, [None]),
                    "player_id": _maybe_edge_case(
                        rng, rng.choice(player_ids), [SKEWED_PLAYER_ID], 1 / 3
                    ),
                    "player_club_id": _maybe_edge_case(
                        rng, rng.choice(club_ids), [None, 1]
                    ),
                    "date": _maybe_edge_case(rng, str(game_date), EDGE_CASE_DATES),
                    "player_name": rng.choice(["Ｚ", "😀", None]),
                    **{
                        name: _maybe_edge_case(rng, rng.choice([0, 0, 0, 1, 2]), [None])
                        for name in STATS
                    },
                    "minutes_played": _maybe_edge_case(
                        rng, rng.choice([45, 90, 90, 17]), [None, -1]
                    ),
                    "loaded_at": _random_loaded_at(rng, game_date),
                }
            )
    return rows


def _add_duplicates(rng, rows, corrected_column):
    for row in rng.sample(rows, 200):
        loaded_at_override = {
            "loaded_at": row["loaded_at"] + timedelta(rng.choice([0, 0, 400]))
        }
        rows.append(
            row
            | loaded_at_override
            | rng.choice([{}, {corrected_column: 3}, {corrected_column: None}])
        )
    rng.shuffle(rows)
    return rows


def _generate_prospects(rng):
    ranges = dict.fromkeys(NUMERIC_FEATURES, (0, 4)) | {
        "contract_expiration_year": (2022, 2028),
        "minutes_played": (0, 600),
        "stadium_seats": (0, 80_000),
        "age": (17, 38),
    }
    rows = [
        {
            name: _maybe_edge_case(
                rng, rng.randint(*bounds), [None, None, -1, 2001], 0.02
            )
            for name, bounds in ranges.items()
        }
        | _generate_text_columns(rng)
        for _ in range(120)
    ]
    return [
        row | {"prospect_id": prospect_id}
        for prospect_id, row in enumerate([*rows, *rows[:5]])
    ]


def _generate_deliveries(rng, tables):
    files = {
        f"{name}.csv": (list(file_schema(name)), tables[name])
        for name in list(SCHEMAS)[:4]
    }
    files["new_player.csv"] = (list(FEATURES), tables["new_players"])
    files["Players.csv"] = files["players.csv"]
    lines = []
    for delivery_id in range(1, 9):
        for file_name, (columns, rows) in files.items():
            header = rng.sample(columns, len(columns))
            header = {3: [*header, "note"], 4: header[1:], 5: [*header, header[0]]}.get(
                delivery_id, header
            )
            quote_all, null_marker = delivery_id % 2 == 0, rng.choice(
                ["", "NA", "N/A", "null", "NaN"]
            )
            body = [
                _generate_csv_record(rng, header, row, null_marker, quote_all)
                for row in rng.choices(rows, k=30)
            ]
            header_line = csv_line(header, quote_all) + (
                '"' if delivery_id == 6 else ""
            )
            file_lines = [header_line, *body, "", header_line, body[0]]
            lines += delivered(
                delivery_id,
                file_name,
                file_lines,
                first_line=2 if delivery_id == 7 else 1,
            )
    return lines


def _generate_csv_record(rng, header, row, null_marker, quote_all):
    row = row | rng.choice(
        [{}, {}, {"player_id": 7000}, {"player_id": None}, {"foot": "Left"}]
    )
    values = [row.get(name) for name in header]
    fields = [
        null_marker if value in (None, math.nan) else str(value).strip("\n")
        for value in values
    ]
    if rng.random() < 0.3:
        edge_cases = [
            "12k",
            "12.0",
            "12.00",
            "-0",
            "007",
            " 1",
            "1e3",
            ".5",
            "9" * 19,
            "2019-02-30",
            'a,"b"',
        ]
        fields[rng.randrange(len(fields))] = rng.choice(edge_cases)
    line = csv_line(fields, quote_all)
    return _maybe_edge_case(
        rng,
        line,
        [line[: len(line) // 2], line + ",", line + '"', f'x"{line}', " "],
        0.15,
    )
