"""Tests that check jobs against hand-computed results for a small synthetic player career."""

from datetime import date, datetime

import pytest

from squadworth.catalog import JOBS
from squadworth.layout import LABEL
from tests import league
from tests.compare import collect_sorted_rows

FIRST_LOAD = league.DEFAULT_LOADED_AT
SECOND_LOAD = datetime(2023, 1, 1)

# The valuation of 31 December 2019 comes 366, 365, 1 and 0 days after the first four games. Game 1 has
# one club and game 3 has three. The 2019 clubs tie on minutes, 2020 has no data, and the second load
# corrects appearance "e".
APPEARANCES = [
    ("a", 1, 1, 10, "2018-12-30", 1, 90, FIRST_LOAD),
    ("b", 2, 1, 10, "2018-12-31", 2, 90, FIRST_LOAD),
    ("c", 3, 1, 20, "2019-12-30", 4, 45, FIRST_LOAD),
    ("d", 4, 1, 10, "2019-12-31 20:00:00", 8, 45, FIRST_LOAD),
    ("e", 5, 1, 20, "2021-06-01", 16, 30, FIRST_LOAD),
    ("e", 5, 1, 20, "2021-06-01", 3, 30, SECOND_LOAD),
    ("f", 2, None, 20, None, 0, 90, FIRST_LOAD),
    ("g", 3, None, 10, None, 0, 90, FIRST_LOAD),
    ("h", 3, None, 30, "2019-02-30", 0, 90, FIRST_LOAD),
    ("i", 5, 9, 10, "2021-06-01", 1, 90, FIRST_LOAD),
]
VALUATIONS = [
    (1, "2018-06-01", 1e6, FIRST_LOAD),
    (1, "2019-12-31", 3e6, FIRST_LOAD),
    (1, "2019-12-31", 1e6, SECOND_LOAD),
    (1, "2021-12-21", 5e6, FIRST_LOAD),
    (2, "2004-12-31", 2.5, FIRST_LOAD),
]
PLAYERS = [
    {
        "player_id": 1,
        "current_club_id": 20,
        "date_of_birth": "2000-12-31",
        "last_season": 2021,
        LABEL: 7e6,
    },
    {
        "player_id": 2,
        "current_club_id": 99,
        "contract_expiration_date": "2025-06-30",
        "foot": "Left",
        LABEL: 7e6,
    },
]

EXPECTED = {
    "form_before_valuation": (
        f"valued_on {LABEL} appearance_count goals",
        [
            (date(2004, 12, 31), 2.5, 0, 0),
            (date(2018, 6, 1), 1e6, 0, 0),
            (date(2019, 12, 31), 2e6, 2, 6),
            (date(2021, 12, 21), 5e6, 2, 19),
        ],
    ),
    "carried_forward_value": (
        f"player_id year {LABEL} days_old",
        [
            (1, 2018, 1e6, 213),
            (1, 2019, 2e6, 0),
            (1, 2021, 5e6, 10),
            (9, 2021, None, None),
        ],
    ),
    "previous_year_features": (
        "year previous_value previous_goals value_ratio career_goals",
        [
            (2018, None, None, None, 0),
            (2019, 1e6, 3, 2.0, 3),
            (2021, None, None, None, 15),
        ],
    ),
    "club_of_year_features": (
        "player_id year club_id club_minutes club_count",
        [
            (1, 2018, 10, 180, 1),
            (1, 2019, 10, 45, 2),
            (1, 2021, 20, 60, 1),
            (9, 2021, 10, 90, 1),
        ],
    ),
    "opponent_strength_features": (
        "*",
        [(1, 2018, 1, 1, 2.0, 2), (1, 2021, 2, 1, 1.0, 0), (9, 2021, 1, 1, 2.0, 1)],
    ),
    "club_spells": (
        "*",
        [
            (1, 1, 10, date(2018, 12, 30), date(2018, 12, 31), date(2019, 12, 30)),
            (1, 2, 20, date(2019, 12, 30), date(2019, 12, 30), date(2019, 12, 31)),
            (1, 3, 10, date(2019, 12, 31), date(2019, 12, 31), date(2021, 6, 1)),
            (1, 4, 20, date(2021, 6, 1), date(2021, 6, 1), None),
            (9, 1, 10, date(2021, 6, 1), date(2021, 6, 1), None),
        ],
    ),
    "deduplicated_features": (
        f"year goals {LABEL}",
        [(2018, 3, 1e6), (2019, 12, 1e6), (2021, 3, 5e6)],
    ),
    "repeated_facts": (
        "*",
        [
            ("appearances", None, "e", 2, 2, FIRST_LOAD, SECOND_LOAD),
            ("player_valuations", 1, "2019-12-31", 2, 2, FIRST_LOAD, SECOND_LOAD),
        ],
    ),
    "panel_attrition": (
        "*",
        [
            (2004, "no_appearance", 1),
            (2018, "kept", 1),
            (2019, "kept", 1),
            (2021, "kept", 1),
            (2021, "no_profile", 1),
        ],
    ),
    "orphan_references": (
        "*",
        [
            ("appearances.player_id", None, 3),
            ("appearances.player_id", 9, 1),
            ("players.current_club_id", 99, 1),
        ],
    ),
    "date_audit": (
        "source_column form row_count last_day",
        [
            ("appearances.date", "day", 6, date(2021, 6, 1)),
            ("appearances.date", "day_and_time", 1, date(2019, 12, 31)),
            ("appearances.date", "missing", 2, None),
            ("appearances.date", "unreadable", 1, None),
            ("player_valuations.datetime", "day", 5, date(2021, 12, 21)),
            ("players.contract_expiration_date", "day", 1, date(2025, 6, 30)),
            ("players.contract_expiration_date", "missing", 1, None),
            ("players.date_of_birth", "day", 1, date(2000, 12, 31)),
            ("players.date_of_birth", "missing", 1, None),
        ],
    ),
    "league_value_trend": (
        "year mean_value growth_ratio",
        [(2004, 2.5, None), (2018, 1e6, None), (2019, 2e6, 2.0), (2021, 5e6, None)],
    ),
    "valuation_density": (
        "*",
        [
            (date(2018, 6, 1), 1, 1),
            (date(2019, 12, 1), 1, 1),
            (date(2019, 12, 1), 3, 1),
            (date(2021, 12, 1), 5, 1),
        ],
    ),
    "top_valued_player": ("player_id", [(1,)]),
    "filter_year_range": (
        "datetime",
        [("2018-06-01",), ("2019-12-31",), ("2019-12-31",), ("2021-12-21",)],
    ),
    "filter_not_null": ("player_id", [(1,)]),
    "fill_from_expression": (
        "player_id contract_expiration_year was_filled",
        [(1, 2022, True), (2, 2025, False)],
    ),
    "fill_constant": (
        "player_id foot was_filled",
        [(1, "Right", True), (2, "Left", False)],
    ),
    "round_half_even": (
        "*",
        [(1, 2018, 1e6), (1, 2019, 2e6), (1, 2021, 5e6), (2, 2004, 2.0)],
    ),
    "scale_units": (
        "*",
        [(1, 2018, 1.0), (1, 2019, 2.0), (1, 2021, 5.0), (2, 2004, 2.5e-6)],
    ),
    "join_player_stats": (
        "player_id year goals",
        [(1, 2018, 3), (1, 2019, 12), (1, 2021, 19)],
    ),
    "join_yearly_value": (
        f"year goals {LABEL}",
        [(2018, 3, 1e6), (2019, 12, 2e6), (2021, 19, 5e6)],
    ),
    "join_club_lookup": ("player_id stadium_seats", [(1, 200)]),
    "age_at_year": ("year age", [(2018, 18), (2019, 19), (2021, 21)]),
}


@pytest.fixture(scope="module")
def career_dir(tmp_path_factory):
    appearance_cols = "appearance_id game_id player_id player_club_id date goals minutes_played loaded_at".split()
    valuation_cols = [
        "player_id",
        "datetime",
        LABEL,
        "loaded_at",
        "player_club_domestic_competition_id",
    ]
    return league.write_sources(
        tmp_path_factory.mktemp("career"),
        players=PLAYERS,
        clubs=[
            {"club_id": 10 * i, "stadium_seats": 100 * i, "national_team_players": i}
            for i in (1, 2, 3)
        ],
        appearances=[dict(zip(appearance_cols, row)) for row in APPEARANCES],
        player_valuations=[
            dict(zip(valuation_cols, (*row, "GB1"))) for row in VALUATIONS
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_computed_rows(spark, career_dir, name):
    columns, expected = EXPECTED[name]
    assert (
        collect_sorted_rows(JOBS[name](spark, career_dir), *columns.split()) == expected
    )


def test_absence_counts_in_return_year_and_never_spans_clubs(spark, tmp_path):
    player_games = [
        (10, "2019-12-01"),
        (10, "2020-01-20"),
        (20, "2020-01-20"),
        (10, "2020-02-10"),
        (20, "2020-03-10"),
    ]
    missed_games = [
        (10, day)
        for day in (
            "2019-12-10",
            "2019-12-10 18:00:00",
            "2020-01-10",
            "2020-02-01",
            "2020-03-01",
        )
    ]
    appearances = [(1, *row) for row in player_games] + [
        (None, *row) for row in missed_games
    ]
    rows = [
        dict(zip(("player_id", "player_club_id", "date"), appearance))
        for appearance in appearances
    ]
    actual_df = JOBS["absence_features"](
        spark, league.write_sources(tmp_path, appearances=rows)
    )
    assert collect_sorted_rows(actual_df) == [
        (1, 2019, 1, 0, 0, 0),
        (1, 2020, 3, 2, 3, 2),
    ]


@pytest.mark.usefixtures("many_partitions")
def test_sort_by_key_orders_by_player_and_year(spark, made_up_dir):
    keys = [
        (row.player_id, row.year)
        for row in JOBS["sort_by_key"](spark, made_up_dir).collect()
    ]
    assert len(keys) > 100 and keys == sorted(keys)


def test_approx_valued_players_returns_zero_total_for_empty_input(spark, tmp_path):
    assert collect_sorted_rows(
        JOBS["approx_valued_players"](spark, league.write_sources(tmp_path))
    ) == [(None, None, 0, 0)]
