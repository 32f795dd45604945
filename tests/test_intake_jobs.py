"""Tests for the load validation, delivery merge and publishing jobs, including their output tables."""

import csv
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest

from squadworth.layout import FEATURES, LABEL, LEAGUE, NUMERIC_FEATURES
from squadworth.plans import features, intake, intake_sql, publishing, scoring
from squadworth.schemas import file_schema
from squadworth.sources.store import Outputs
from squadworth.sources.tables import read_source
from tests import league
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.test_restarts import stopped_at


def make_delivery(delivery_id, source, *rows):
    header = list(file_schema(source))
    lines = [header, *([row.get(name) for name in header] for row in rows)]
    return league.delivered(delivery_id, f"{source}.csv", map(league.csv_line, lines))


def test_invalid_date_rejects_entire_load(spark, tmp_path):
    valid_load = datetime(2020, 1, 1)
    invalid_load = datetime(2020, 1, 2)
    dates = [
        (valid_load, "2019-05-05"),
        (valid_load, None),
        (invalid_load, "2019-05-05"),
        (invalid_load, "soon"),
        (invalid_load, "2019-02-30"),
    ]
    rows = [
        {"player_id": 1, "goals": 1, "loaded_at": loaded_at, "date": text}
        for loaded_at, text in dates
    ]
    source_dir = league.write_sources(tmp_path / "in", appearances=rows)
    outputs = Outputs(spark, str(tmp_path / "out"))
    with pytest.raises(
        intake.RejectedLoadError, match="appearances.date holds '2019-02-30'"
    ):
        intake.gate_fact_loads(spark, source_dir, outputs.path, strict=True)
    assert not Path(outputs.path).exists()
    with stopped_at(2):
        intake.gate_fact_loads(spark, source_dir, outputs.path)
    assert collect_sorted_rows(
        intake.gate_fact_loads(spark, source_dir, outputs.path)
    ) == [
        ("appearances", valid_load, 2, 0, None, "admitted"),
        ("appearances", invalid_load, 3, 2, "2019-02-30", "refused"),
    ]
    assert collect_sorted_rows(
        features.yearly_stat_totals(spark, outputs.path), "year", "goals"
    ) == [(2019, 1)]
    combined_df = outputs.read("appearances").union(outputs.read("refused_appearances"))
    assert_same_rows(combined_df, read_source(spark, source_dir, "appearances"))


def test_deliveries_give_same_result_applied_incrementally_or_in_one_batch(
    spark, tmp_path
):
    def make_player(player_id, club_id):
        return {
            "player_id": player_id,
            "current_club_id": club_id,
            "date_of_birth": "2000-01-01",
        }

    appearance = {"date": "2020-01-01", "goals": 1}
    valuation = {"datetime": "2020-01-01", LABEL: 5.0}
    sources = {
        "players": [
            make_player(1, 1),
            make_player(2, 1),
            make_player(3, 2),
            make_player(4, 3),
            make_player(5, 1),
        ],
        "clubs": [
            {"club_id": 1, "stadium_seats": 10},
            {"club_id": 2, "stadium_seats": 20},
        ],
        "appearances": [appearance | {"player_id": i} for i in range(1, 6)],
        "player_valuations": [valuation | {"player_id": i} for i in range(1, 6)],
    }
    first_delivery = make_delivery(1, "players", make_player(2, 99)) + make_delivery(
        1, "clubs", {"club_id": 2, "stadium_seats": 21}
    )
    second_delivery = make_delivery(
        2, "clubs", {"club_id": 2}, {"club_id": 3, "stadium_seats": 30}
    )
    second_delivery += make_delivery(
        2, "appearances", *[appearance | {"player_id": 5}] * 2
    )
    output_dir = str(tmp_path / "out")
    intake.apply_deliveries(
        spark,
        league.write_sources(tmp_path / "second", **sources, csv_lines=second_delivery),
        output_dir,
    )
    first_delivery_dir = league.write_sources(
        tmp_path / "first", **sources, csv_lines=first_delivery
    )
    with stopped_at(7):
        intake.apply_deliveries(spark, first_delivery_dir, output_dir)
    changes_df = intake.apply_deliveries(spark, first_delivery_dir, output_dir)
    assert collect_sorted_rows(
        changes_df, "player_id", "stadium_seats", "goals", "change_type"
    ) == [
        (1, 10, 1, "kept"),
        (2, 10, 1, "deleted"),
        (3, None, 1, "updated"),
        (4, 30, 1, "inserted"),
        (5, 10, 3, "updated"),
    ]
    feature_table = Outputs(spark, output_dir).table("player_year_features")
    folders_before = feature_table.folders()
    combined_dir = league.write_sources(
        tmp_path / "both", **sources, csv_lines=first_delivery + second_delivery
    )
    assert_same_rows(
        intake.apply_deliveries(spark, combined_dir, output_dir),
        run_sql(combined_dir, intake_sql.APPLY_DELIVERIES),
    )
    assert feature_table.folders() == folders_before and collect_sorted_rows(
        feature_table.read(), "player_id"
    ) == [(1,), (3,), (4,), (5,)]


def test_published_values_use_365_day_window_and_round_trip_through_csv(
    spark, tmp_path
):
    tables = league.generate_edge_case_tables()
    profile = {
        "current_club_id": 1,
        "date_of_birth": "2006-12-31",
        "last_season": 2029,
        "position": "Attack",
    }
    tables["players"] += [
        profile
        | {"player_id": 8001, "name": ' "Ace", Öz ', "agent_name": 'A; "B";C; D\r'},
        profile | {"player_id": 8002, "name": "NA", "agent_name": ""},
        profile | {"player_id": 8003, "current_club_id": 77},
    ]
    boundary_dates = ["2029-03-19", "2029-03-20", "2030-03-19 23:59:59", "2030-03-20"]
    tables["appearances"] += [
        {"player_id": 8001, "date": day, "goals": 2**i}
        for i, day in enumerate(boundary_dates)
    ]
    tables["appearances"].append({"player_id": 8003, "date": boundary_dates[1]})
    source_dir = league.write_sources(tmp_path / "in", **tables)
    outputs = Outputs(spark, str(tmp_path / "out"))
    publishing.publish_player_values(spark, source_dir, outputs.path)
    published_df = publishing.publish_player_values(
        spark, source_dir, outputs.path, last_day="2030-03-19"
    )

    weights = dict(
        collect_sorted_rows(scoring.lasso_fit(spark, source_dir), "term", "coefficient")
    )
    feature_overrides = {
        "contract_expiration_year": 2030,
        "goals": 6,
        "age": 24,
        "foot": None,
        LEAGUE: None,
    }
    encoded = league.encode_features(
        dict.fromkeys(NUMERIC_FEATURES, 0)
        | tables["clubs"][0]
        | profile
        | feature_overrides
    )
    expected_value = np.rint(
        weights["intercept"] + sum(weights[name] * encoded[name] for name in FEATURES)
    )
    assert collect_sorted_rows(
        published_df.filter("player_id BETWEEN 8001 AND 8003")
    ) == [
        (8001, ' "Ace", Öz ', 'A\n"B";C\nD\r', 2, "scored", expected_value),
        (8002, "NA", None, 0, "inactive", None),
        (8003, None, None, 1, "incomplete", None),
    ]
    files = Path(outputs.read("player_values").first().folder).glob("*.csv")
    records = [
        record for file in files for record in csv.DictReader(file.open(newline=""))
    ]
    assert sorted(int(row["player_id"]) for row in records) == sorted(
        row["player_id"] for row in tables["players"]
    )
