"""Tests that incremental tables track source deliveries, rewrites and corrections, and write only changed rows."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from squadworth.incremental.ledger import FIRST_LOAD, FileLedger
from squadworth.layout import LABEL
from squadworth.plans import features, intake, refresh
from squadworth.schemas import Sources, file_schema
from squadworth.sources.files import FILE, FILE_ID
from squadworth.sources.store import Outputs
from squadworth.streaming import jobs as streams
from tests import league
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.test_intake_jobs import make_delivery
from tests.test_restarts import append_source_files, stopped_at


def make_player(player_id, club=1, **overrides):
    return {
        "player_id": player_id,
        "current_club_id": club,
        "date_of_birth": "2000-01-01",
        **overrides,
    }


def make_appearance(goals, load_day, player_id=1, date="2020-01-01"):
    return {
        "player_id": player_id,
        "date": date,
        "goals": goals,
        "loaded_at": datetime(2023, 1, load_day),
    }


@pytest.fixture
def folder(tmp_path, configure):
    """Create a source directory with three players who each scored once: two at club 1 and one at club 2."""
    configure("spark.sql.shuffle.partitions", "2")
    tables = {
        "players": [make_player(1), make_player(2), make_player(3, club=2)],
        "clubs": [
            {"club_id": 1, "stadium_seats": 10},
            {"club_id": 2, "stadium_seats": 20},
        ],
        "appearances": [make_appearance(1, 1, player_id) for player_id in (1, 2, 3)],
        "player_valuations": [
            {"player_id": i, "datetime": "2020-01-01", LABEL: 5.0} for i in (1, 2, 3)
        ],
        "csv_lines": [],
    }
    for name, rows in tables.items():
        append_source_files(tmp_path / "in", name, rows)
    return tmp_path / "in"


def test_ledger_reads_only_new_files(spark, folder, tmp_path):
    table = Outputs(spark, str(tmp_path / "out")).table("files")
    path = folder / "appearances.parquet"
    # Deliberately corrupt the existing file so that the read fails if it is opened.
    (path / "0.parquet").write_text("no Parquet")
    assert [
        FileLedger(table, str(folder), ["appearances", "clubs"]).load for _ in range(2)
    ] == [FIRST_LOAD] * 2
    append_source_files(folder, "appearances", [make_appearance(7, 2)])
    ledger = FileLedger(table, str(folder), ["appearances", "clubs"])
    assert ledger.changed_after(FIRST_LOAD, "appearances") and not ledger.changed_after(
        FIRST_LOAD, "clubs"
    )
    df = (
        spark.read.schema("goals long")
        .parquet(str(path))
        .withColumn(FILE, expr(FILE_ID))
    )
    assert collect_sorted_rows(
        ledger.arrivals("appearances", df, FIRST_LOAD), "goals", "load"
    ) == [(7, FIRST_LOAD + 1)]


def test_delivered_facts_are_counted_once_and_only_changed_rows_are_written(
    spark, folder, tmp_path
):
    outputs = Outputs(spark, str(tmp_path / "merged"))

    def apply_deliveries_and_refresh():
        intake.apply_deliveries(spark, str(folder), outputs.path)
        return refresh.refresh_player_year_features(
            spark, outputs.path, str(tmp_path / "out")
        ).drop("change_type")

    def read_last_written_ids(name):
        return pq.read_table(outputs.table(name).folders()[-1])["player_id"].to_pylist()

    append_source_files(
        folder, "csv_lines", make_delivery(1, "appearances", make_appearance(10, 1))
    )
    assert collect_sorted_rows(
        apply_deliveries_and_refresh(), "player_id", "goals"
    ) == [(1, 11), (2, 1), (3, 1)]
    append_source_files(folder, "appearances", [make_appearance(100, 2)])
    append_source_files(
        folder,
        "csv_lines",
        make_delivery(2, "clubs", {"club_id": 2, "stadium_seats": 21}),
    )
    refreshed_df = apply_deliveries_and_refresh()
    assert collect_sorted_rows(refreshed_df, "player_id", "goals", "stadium_seats") == [
        (1, 111, 10),
        (2, 1, 10),
        (3, 1, 21),
    ]
    assert_same_rows(refreshed_df, features.player_year_features(spark, outputs.path))
    assert (
        read_last_written_ids("appearances")
        == read_last_written_ids("player_year_features_totals")
        == [1]
    )
    assert read_last_written_ids("player_year_features_profiles") == [3]
    assert sorted(read_last_written_ids("player_year_features")) == [1, 3]

    tables = [
        outputs.table(name)
        for name in (*Sources._fields, "features_before", "player_year_features")
    ]
    files_before = [sorted(Path(table.path).rglob("*")) for table in tables]
    intake.apply_deliveries(spark, str(folder), outputs.path)
    assert [sorted(Path(table.path).rglob("*")) for table in tables] == files_before


def test_refresh_retracts_rewritten_files_and_optionally_deleted_files(
    spark, folder, tmp_path
):
    def refresh_goals(source_dir, **options):
        refreshed_df = refresh.refresh_player_year_features(
            spark, source_dir, str(tmp_path / "out"), **options
        )
        return dict(collect_sorted_rows(refreshed_df, "player_id", "goals"))

    append_source_files(folder, "appearances", [make_appearance(10, 2)])
    assert refresh_goals(str(folder)) == {1: 11, 2: 1, 3: 1}
    append_source_files(
        tmp_path / "later",
        "appearances",
        [make_appearance(1, 1, 1), make_appearance(1, 1, 2), make_appearance(5, 3, 2)],
    )
    assert refresh_goals(f"{tmp_path / 'later'},{folder}") == {1: 11, 2: 6}
    assert refresh_goals(f"{tmp_path / 'later'},{folder}", follow_deletions=True) == {
        1: 1,
        2: 6,
    }
    assert refresh_goals(str(folder), follow_deletions=True) == {1: 11, 2: 1, 3: 1}


def test_refresh_fails_on_partially_redelivered_file_until_fixed(
    spark, folder, tmp_path
):
    outputs = Outputs(spark, str(tmp_path / "out"))
    years = range(2020, 2010, -1)
    history = [make_appearance(1, 2, date=f"{year}-01-01") for year in years]
    new_row = make_appearance(10, 3)

    def export_and_refresh_goals(export_name, rows):
        append_source_files(tmp_path / export_name, "appearances", rows)
        refreshed_df = refresh.refresh_player_year_features(
            spark, f"{tmp_path / export_name},{folder}", outputs.path
        )
        return collect_sorted_rows(refreshed_df, "goals")

    assert export_and_refresh_goals("first", history) == [(1,)]
    with pytest.raises(ValueError, match="only a part of 1 removed"):
        export_and_refresh_goals("overlapping", [*history[:3], new_row])
    assert collect_sorted_rows(outputs.read(refresh.FEATURE_TABLE), "goals") == [(1,)]
    assert export_and_refresh_goals("mended", [new_row]) == [(11,)]


def test_batch_and_streaming_jobs_read_only_admitted_loads(spark, folder, tmp_path):
    outputs = Outputs(spark, str(tmp_path / "gated"))

    def run_batch():
        features_df = intake.features_from_admitted_loads(
            spark, str(folder), outputs.path
        )
        return collect_sorted_rows(
            features_df.filter("player_id = 1"), "goals", "withheld_appearances"
        )

    def run_stream():
        totals_df = streams.stream_yearly_stat_totals(
            spark, outputs.path, str(tmp_path / "live")
        )
        return collect_sorted_rows(totals_df.filter("player_id = 1"), "goals")

    append_source_files(
        folder,
        "appearances",
        [make_appearance(10, 2), make_appearance(20, 2, date="soon")],
    )
    assert run_batch() == [(1, 1)] and run_stream() == [(1,)]
    files_before = sorted(Path(outputs.path).rglob("*"))
    assert (
        run_batch() == [(1, 1)]
        and sorted(Path(outputs.path).rglob("*")) == files_before
    )

    corrected_table = league.table(
        "appearances", [make_appearance(10, 2), make_appearance(20, 2)]
    )
    pq.write_table(corrected_table, folder / "appearances.parquet" / "1.parquet")
    append_source_files(
        folder, "appearances", [make_appearance(1, 1), make_appearance(100, 3)]
    )
    with stopped_at(2, just_after=True):
        run_batch()
    assert run_batch() == [(132, 0)] and run_stream() == [(132,)]
    assert_same_rows(
        features.player_year_features(spark, f"{outputs.path},{folder}"),
        outputs.read("admitted_features"),
    )

    append_source_files(folder, "appearances", [make_appearance(0, 3, date="")])
    assert run_batch() == [(32, 1)]
    with pytest.raises(ValueError, match="rewritten"):
        run_stream()


def test_new_csv_export_replaces_previous_export(spark, folder, tmp_path):
    export_path = tmp_path / "export" / "appearances.csv"
    header = list(file_schema("appearances"))
    export_path.parent.mkdir()
    for goal_counts in ([2], [2, 3]):
        lines = [
            header,
            *(
                [make_appearance(goals, 1).get(name) for name in header]
                for goals in goal_counts
            ),
        ]
        export_path.write_text("\n".join(map(league.csv_line, lines)))
        refreshed_df = refresh.refresh_player_year_features(
            spark, f"{export_path.parent},{folder}", str(tmp_path / "out")
        )
        validation_df = intake.gate_fact_loads(
            spark, f"{export_path.parent},{folder}", str(tmp_path / "gated")
        )
    assert collect_sorted_rows(
        validation_df.filter("table_name = 'appearances'"), "row_count"
    ) == [(2,)]
    totals_df = features.yearly_stat_totals(spark, str(tmp_path / "gated"))
    assert (
        collect_sorted_rows(refreshed_df, "goals")
        == collect_sorted_rows(totals_df, "goals")
        == [(5,)]
    )
