"""Test that write jobs match a single clean run after mid-run failures, reruns and incremental loads."""

import itertools
import os
import random
from contextlib import contextmanager
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from squadworth.layout import LABEL
from squadworth.plans import (
    exploration,
    exploration_sql,
    ingest,
    ingest_sql,
    refresh,
    refresh_sql,
    scoring,
)
from squadworth.sources.deliveries import SOURCE_FILES
from squadworth.sources.files import Folder
from squadworth.sources.store import Outputs
from squadworth.streaming import jobs, jobs_sql
from tests import league
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql

FACT_TABLES = ("appearances", "player_valuations")


@pytest.fixture(scope="module")
def tables():
    return league.generate_edge_case_tables()


@contextmanager
def stopped_at(commit, *, just_after=False):
    """Inject a failure just before or after the ``commit``-th table commit and assert that the job raises it."""
    original_create = Folder.create_text
    commit_counter = itertools.count(1)

    def create_or_fail(folder, name, text):
        should_fail = next(commit_counter) == commit
        if just_after or not should_fail:
            original_create(folder, name, text)
        if should_fail:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Folder, "create_text", create_or_fail)
        yield


@pytest.mark.parametrize(
    "job, sql, commit",
    [
        (exploration.exploration_report, exploration_sql.EXPLORATION_REPORT, 4),
        (ingest.upsert_player_profiles, ingest_sql.UPSERT_PLAYER_PROFILES, 3),
        (
            refresh.refresh_player_year_features,
            refresh_sql.REFRESH_PLAYER_YEAR_FEATURES,
            2,
        ),
        (
            refresh.refresh_player_year_features,
            refresh_sql.REFRESH_PLAYER_YEAR_FEATURES,
            4,
        ),
    ],
    ids=["report", "profiles", "first build", "refresh"],
)
def test_reruns_after_failure_are_idempotent(
    spark, made_up_dir, tmp_path, job, sql, commit
):
    with stopped_at(commit):
        job(spark, made_up_dir, str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            job(spark, made_up_dir, str(tmp_path)), run_sql(made_up_dir, sql)
        )


def test_deliveries_are_loaded_exactly_once_without_data_loss(
    spark, tables, made_up_dir, tmp_path
):
    outputs = Outputs(spark, str(tmp_path / "out"))
    first_delivery = [row for row in tables["csv_lines"] if row["delivery_id"] == 1]
    initial_dir = league.write_sources(tmp_path / "in", csv_lines=first_delivery)
    ingest.load_source_files(spark, initial_dir, outputs.path)
    with stopped_at(3):
        ingest.load_source_files(spark, made_up_dir, outputs.path)
    for _ in range(2):
        report_df = ingest.load_source_files(spark, made_up_dir, outputs.path)
        assert_same_rows(report_df, run_sql(made_up_dir, ingest_sql.LOAD_SOURCE_FILES))

    assert {row.status for row in report_df.collect()} == {
        "loaded",
        "bad_header",
        "malformed",
        "bad_number",
        "bad_date",
    }
    assert_same_rows(
        outputs.read("delivered_players"),
        run_sql(made_up_dir, ingest_sql.READ_PLAYER_FILES),
    )
    loaded_counts = dict(
        report_df.filter("status = 'loaded'")
        .groupBy("file_name")
        .sum("record_count")
        .collect()
    )
    assert {
        f"{name}.csv": outputs.read(f"delivered_{name}").count()
        for name in SOURCE_FILES
    } == loaded_counts
    rejected_counts_df = (
        outputs.read("refused_records")
        .groupBy("delivery_id", "file_name", "status")
        .count()
    )
    assert collect_sorted_rows(rejected_counts_df) == collect_sorted_rows(
        report_df.filter("status != 'loaded'")
    )


def test_replayed_delivery_does_not_overwrite_newer_profile(
    spark, tables, made_up_dir, tmp_path
):
    ingest.upsert_player_profiles(spark, made_up_dir, str(tmp_path / "out"))
    first_delivery = [row for row in tables["csv_lines"] if row["delivery_id"] == 1]
    replay_dir = league.write_sources(
        tmp_path / "in", players=tables["players"], csv_lines=first_delivery
    )
    merged_df = ingest.upsert_player_profiles(spark, replay_dir, str(tmp_path / "out"))
    assert_same_rows(merged_df, run_sql(made_up_dir, ingest_sql.UPSERT_PLAYER_PROFILES))


def test_incremental_refresh_requires_only_new_facts(
    spark, tables, made_up_dir, tmp_path
):
    boundaries = [
        datetime.min,
        datetime(2019, 5, 1),
        datetime(2023, 1, 1),
        datetime.max,
    ]
    for start, end in itertools.pairwise(boundaries):
        batch = {
            name: [row for row in tables[name] if start <= row["loaded_at"] < end]
            for name in FACT_TABLES
        }
        input_dir = league.write_sources(
            tmp_path / f"from-{start.year}", **(tables | batch)
        )
        refreshed_df = refresh.refresh_player_year_features(
            spark, input_dir, str(tmp_path / "out")
        )
    assert_same_rows(
        refreshed_df, run_sql(made_up_dir, refresh_sql.REFRESH_PLAYER_YEAR_FEATURES)
    )


def test_refresh_counts_facts_once_with_tied_timestamps_late_data_and_moved_files(
    spark, tmp_path
):
    def run_refresh(input_dir):
        refreshed_df = refresh.refresh_player_year_features(
            spark, str(input_dir), str(tmp_path / "out")
        )
        return collect_sorted_rows(refreshed_df, "goals", LABEL)

    appearance = {
        "player_id": 1,
        "date": "2020-01-01",
        "loaded_at": datetime(2023, 1, 2),
    }
    valuation = {
        "player_id": 1,
        "datetime": "2020-01-01",
        "loaded_at": datetime(2023, 1, 1),
    }
    sources = {
        "players": [
            {"player_id": 1, "current_club_id": 1, "date_of_birth": "2000-01-01"}
        ],
        "clubs": [{"club_id": 1}],
        "appearances": [
            appearance | {"goals": 2},
            appearance | {"goals": 3},
            appearance | {"goals": 2},
        ],
        "player_valuations": [valuation | {LABEL: 10.0}, valuation | {LABEL: 30.0}],
    }
    for name, rows in sources.items():
        append_source_files(tmp_path / "in", name, rows[:1])
    assert run_refresh(tmp_path / "in") == [(2, 10)]
    for name in FACT_TABLES:
        append_source_files(tmp_path / "in", name, sources[name][1:])
    for commit in (1, 2, 2):
        with stopped_at(commit):
            run_refresh(tmp_path / "in")
    assert run_refresh(tmp_path / "in") == [(7, 20)]
    sources["appearances"].append(appearance | {"goals": 2})
    assert run_refresh(league.write_sources(tmp_path / "rewritten", **sources)) == [
        (9, 20)
    ]


def test_file_delivered_in_parts_is_fully_ingested(
    spark, tables, made_up_dir, tmp_path
):
    # Files in alternate deliveries are also missing their header in the initial load.
    partial_lines = [
        row for row in tables["csv_lines"] if (row["line_no"] + row["delivery_id"]) % 2
    ]
    initial_dir = league.write_sources(
        tmp_path / "in", players=tables["players"][::2], csv_lines=partial_lines
    )
    outputs = Outputs(spark, str(tmp_path / "out"))
    for job in (ingest.load_source_files, ingest.upsert_player_profiles):
        job(spark, initial_dir, outputs.path)
        expected = run_sql(made_up_dir, getattr(ingest_sql, job.__name__.upper()))
        assert_same_rows(job(spark, made_up_dir, outputs.path), expected)
    assert_same_rows(
        outputs.read("delivered_players"),
        run_sql(made_up_dir, ingest_sql.READ_PLAYER_FILES),
    )
    rejected_players_df = outputs.read("refused_records").filter(
        "file_name = 'players.csv'"
    )
    assert_same_rows(outputs.read("refused_profiles"), rejected_players_df)


def test_saved_model_scores_without_training_tables(
    spark, tables, made_up_dir, tmp_path
):
    scoring.lasso_fit(spark, made_up_dir, str(tmp_path / "out"))
    pq.write_table(
        league.table("prospects", tables["prospects"]), tmp_path / "prospects.parquet"
    )
    scored_df = scoring.score_prospects(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(scored_df, scoring.score_prospects(spark, made_up_dir))


def append_source_files(input_dir, name, rows, files=1):
    """Append ``rows`` to a source table, split across ``files`` new Parquet files."""
    table_dir = input_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    for part in range(files):
        pq.write_table(
            league.table(name, rows[part::files]),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )


STREAMING_JOBS = [name.lower() for name in vars(jobs_sql) if name.startswith("STREAM_")]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_is_invariant_to_order_batching_and_restarts(
    spark, configure, tables, made_up_dir, tmp_path, name
):
    configure("spark.sql.shuffle.partitions", "2")
    input_dir = tmp_path / "in"
    shuffled = {
        source: random.Random(1).sample(tables[source], len(tables[source]))
        for source in FACT_TABLES
    }

    def run_stream():
        return getattr(jobs, name)(
            spark, str(input_dir), str(tmp_path / "out"), files_per_batch=1
        )

    for source in ("players", "clubs"):
        append_source_files(input_dir, source, tables[source])
    for source, rows in shuffled.items():
        append_source_files(input_dir, source, rows[::2], files=2)
    with stopped_at(2, just_after=True):
        run_stream()
    for source, rows in shuffled.items():
        append_source_files(input_dir, source, rows[1::2])
    with stopped_at(2):
        run_stream()
    assert_same_rows(
        run_stream(), run_sql(made_up_dir, getattr(jobs_sql, name.upper()))
    )


def test_stream_starts_on_empty_directory_and_ingests_files_of_any_age(spark, tmp_path):
    def run_stream():
        return collect_sorted_rows(
            jobs.stream_yearly_mean_value(
                spark, str(tmp_path / "in"), str(tmp_path / "out")
            )
        )

    valuation = {"player_id": 1, "datetime": "2020-01-01"}
    append_source_files(tmp_path / "in", "player_valuations", [], files=0)
    assert run_stream() == []
    append_source_files(
        tmp_path / "in", "player_valuations", [valuation | {LABEL: 10.0}]
    )
    assert run_stream() == [(1, 2020, 1, 10.0)]
    append_source_files(
        tmp_path / "in", "player_valuations", [valuation | {LABEL: 20.0}]
    )
    old_timestamp = datetime(2001, 1, 1).timestamp()
    os.utime(
        tmp_path / "in" / "player_valuations.parquet" / "1.parquet",
        (old_timestamp, old_timestamp),
    )
    assert run_stream() == [(1, 2020, 2, 15.0)]
    assert list(
        (tmp_path / "out").rglob("*.changelog")
    ), "the state should be kept in RocksDB"


def test_resumed_scoring_stream_reuses_saved_model(
    spark, tables, made_up_dir, tmp_path
):
    input_dir = tmp_path / "in"
    requests = tables["new_players"]
    for source in ("players", "clubs", *FACT_TABLES):
        append_source_files(input_dir, source, tables[source])
    append_source_files(input_dir, "new_players", requests[::2])
    with stopped_at(2, just_after=True):
        jobs.stream_score_new_players(spark, str(input_dir), str(tmp_path / "out"))
    append_source_files(input_dir, "new_players", requests[1::2])
    append_source_files(
        input_dir,
        "player_valuations",
        [row | {LABEL: 9e9} for row in tables["player_valuations"]],
    )
    resumed_df = jobs.stream_score_new_players(
        spark, str(input_dir), str(tmp_path / "out")
    )
    assert_same_rows(resumed_df, scoring.score_new_players(spark, made_up_dir))
