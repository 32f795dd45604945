"""Test the feature pipeline and its reports on hand-computed cases, plus jobs with no SQL equivalent."""

import math
from collections import Counter
from datetime import datetime
from itertools import product

import numpy as np
import pytest

from squadworth.layout import FEATURES, KEY, LABEL, LEAGUE
from squadworth.models.linear import InsufficientRowsError
from squadworth.plans import (
    challengers,
    evaluation,
    exploration,
    exploration_sql,
    features,
    quality,
    scoring,
    steps,
    training,
)
from squadworth.plans.exploration_sql import VALUATION_TIMELINE
from squadworth.plans.features_sql import DATED_VALUATIONS
from squadworth.sources.store import Outputs
from squadworth.streaming import jobs as streams
from tests import league
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    defaults = {
        "current_club_id": 10,
        "date_of_birth": "2000-12-31 06:30:00",
        "last_season": 2021,
        LABEL: 9e9,
    }
    players = [
        {
            **defaults,
            "player_id": 1,
            "position": "Attack",
            LEAGUE: "GB1",
            "height_in_cm": math.nan,
        },
        {**defaults, "player_id": 2, "date_of_birth": "2001-02-29"},
        {**defaults, "player_id": 3, "current_club_id": 77},
        {**defaults, "player_id": 4, "last_season": None, "foot": ""},
    ]
    appearances = [
        {
            "player_id": 1,
            "date": "2019-01-01",
            "goals": 1,
            "minutes_played": 90,
            "player_club_id": 11,
        },
        {
            "player_id": 1,
            "date": "2019-12-31 23:59:59",
            "goals": 2,
            "minutes_played": -1,
        },
        {"player_id": 1, "date": "2020-03-01", "goals": 5},
        {"player_id": 1, "date": "2019-02-30", "goals": 50, "appearance_id": "bad"},
        *(
            {"player_id": player_id, "date": "2019-05-05"}
            for player_id in (2, 3, 4, None)
        ),
    ]
    valuations = [
        *(
            {"player_id": 1, "datetime": "2019-06-01", LABEL: value}
            for value in (10.0, 20.0, None, math.nan)
        ),
        {"player_id": 1, "datetime": "2019-06-01 00:00:00", LABEL: 1e6},
        *(
            {"player_id": player_id, "datetime": "2019-06-01", LABEL: math.inf}
            for player_id in (2, 3, 4, None)
        ),
    ]
    clubs = [
        {"club_id": club_id, "stadium_seats": club_id * 100, "national_team_players": 3}
        for club_id in (10, 11)
    ]
    tables = {
        "players": players,
        "appearances": appearances,
        "player_valuations": valuations,
        "clubs": clubs,
    }
    return league.write_sources(tmp_path_factory.mktemp("worked"), **tables)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return league.write_sources(tmp_path_factory.mktemp("empty"))


def test_builds_feature_table_and_reports_unparseable_dates(
    spark, worked_dir, tmp_path
):
    for _ in range(2):
        assert collect_sorted_rows(
            features.player_year_features(spark, worked_dir, str(tmp_path))
        ) == [
            (
                1,
                2019,
                "Attack",
                "Right",
                "GB1",
                None,
                2022,
                0,
                0,
                3,
                0,
                89,
                1000,
                3,
                19,
                15.0,
            ),
            (4, 2019, None, "", None, None, None, 0, 0, 0, 0, 0, 1000, 3, 19, math.inf),
        ]
    assert collect_sorted_rows(
        Outputs(spark, str(tmp_path)).read("unreadable_dates")
    ) == [
        ("appearances.date", "2019-02-30", 1, "bad"),
        ("player_valuations.datetime", "2019-06-01 00:00:00", 1, None),
        ("players.date_of_birth", "2001-02-29", 2, None),
    ]


def test_training_matrix_drops_and_reports_incomplete_rows(spark, worked_dir, tmp_path):
    (row,) = features.training_matrix(spark, worked_dir, str(tmp_path)).collect()
    assert [name for name in FEATURES[9:] if row[name]] == [
        "position_attack",
        "foot_right",
        f"{LEAGUE}_gb1",
    ]
    incomplete_df = Outputs(spark, str(tmp_path)).read("incomplete_rows")
    assert collect_sorted_rows(incomplete_df) == [
        (4, 2019, f"contract_expiration_year,{LABEL}")
    ]


@pytest.mark.usefixtures("many_partitions")
def test_training_matrix_files_are_sorted_by_key(spark, made_up_dir):
    matrix_df = features.training_matrix(spark, made_up_dir)
    keys = [
        row[2:]
        for row in collect_sorted_rows(
            matrix_df, "_metadata.file_name", "_metadata.row_index", *KEY
        )
    ]
    assert len(matrix_df.inputFiles()) > 1 and keys == sorted(keys)


def test_exploration_report_outputs_match_reference_sql(spark, made_up_dir, tmp_path):
    for name, _ in exploration.exploration_report(
        spark, made_up_dir, str(tmp_path)
    ).collect():
        expected = run_sql(made_up_dir, getattr(exploration_sql, name.upper()))
        assert_same_rows(Outputs(spark, str(tmp_path)).read(name), expected)


def test_date_parsing_preserves_time_of_day(spark, worked_dir):
    birth_timestamp = datetime(2000, 12, 31, 6, 30)
    assert collect_sorted_rows(steps.parse_date_inferred(spark, worked_dir))[:2] == [
        (1, birth_timestamp, None),
        (2, None, None),
    ]
    parsed_dates = set(
        collect_sorted_rows(
            steps.parse_date_format(spark, worked_dir), "datetime", "valued_at"
        )
    )
    assert parsed_dates == {
        ("2019-06-01", datetime(2019, 6, 1)),
        ("2019-06-01 00:00:00", None),
    }


def test_empty_input_returns_zero_counts_and_empty_tables(spark, empty_dir):
    counts = dict(exploration.exploration_report(spark, empty_dir).collect())
    assert counts == dict.fromkeys(counts, 0) | {
        "correlation_matrix": 169,
        "table_shapes": 8,
    }
    assert [
        row[2:] for row in quality.missing_value_profile(spark, empty_dir).collect()
    ] == [(0, 0, 0)] * 49
    assert {
        row[1:] for row in quality.scoring_input_drift(spark, empty_dir).collect()
    } == {(*[None] * 4, 0, 0, 0)}
    assert streams.stream_latest_valuation(spark, empty_dir).isEmpty()
    for job in (
        features.standardize,
        features.one_hot_encode,
        exploration.value_by_age,
    ):
        assert job(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    "job",
    [training.ols_fit, scoring.score_new_players, challengers.nonlinear_value_model],
)
def test_training_raises_on_empty_input(spark, empty_dir, job):
    with pytest.raises(InsufficientRowsError):
        job(spark, empty_dir)


def test_model_comparison_raises_on_empty_fold(spark, worked_dir):
    with pytest.raises(InsufficientRowsError, match="fold"):
        evaluation.model_comparison(spark, worked_dir)


def test_exact_size_split_assigns_every_row(spark, source_dir, matrix):
    assignments = collect_sorted_rows(features.exact_size_split(spark, source_dir))
    assert [row[:2] for row in assignments] == matrix.keys
    assert Counter(row[2] for row in assignments)["test"] == math.ceil(
        len(assignments) / 4
    )


def test_feature_arrays_are_in_layout_order(spark, source_dir, matrix):
    expected = [
        (*key, list(row), label)
        for key, row, label in zip(matrix.keys, matrix.features, matrix.labels)
    ]
    assert collect_sorted_rows(steps.feature_label_split(spark, source_dir)) == expected


def test_leading_components_match_reference_scores(spark, source_dir, matrix):
    test_set = matrix.test
    expected = zip(
        test_set.player_id,
        test_set.year,
        test_set.position,
        *matrix.scores(matrix.test_x, 2).T,
    )
    assert_same_rows(
        steps.leading_components(spark, source_dir)
        .filter("split = 'test'")
        .drop("split"),
        expected,
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, source_dir):
    sql = f"SELECT year, list({LABEL}) AS found FROM ({DATED_VALUATIONS}) WHERE {LABEL} IS NOT NULL GROUP BY year"
    values = {
        row["year"]: np.array(row["found"])
        for row in run_sql(source_dir, sql).to_pylist()
    }
    estimates = collect_sorted_rows(
        exploration.approx_value_quantiles(spark, source_dir)
    )
    assert [row[:2] for row in estimates] == list(
        product(sorted(values), (10, 25, 50, 75, 90, 99))
    )
    for year, percentile, count, estimate in estimates:
        min_rank = (values[year] < estimate).sum() + 1
        max_rank = (values[year] <= estimate).sum()
        tolerance = 0.002 * count + 1
        assert count == len(values[year]) and min_rank <= max_rank
        assert min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance


def test_approx_distinct_player_counts_are_within_tolerance(spark, source_dir):
    sql = f"""SELECT player_club_domestic_competition_id AS league, year, count(*), count(DISTINCT player_id)
              FROM ({DATED_VALUATIONS}) WHERE league IS NOT NULL AND player_id IS NOT NULL
              GROUP BY CUBE (league, year)"""
    exact_counts = {
        row[:3]: row[3] for row in zip(*run_sql(source_dir, sql).to_pydict().values())
    }
    approx_counts = {
        row[:3]: row[3]
        for row in exploration.approx_valued_players(spark, source_dir).collect()
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_timeline_sample_is_subset_stratified_by_year(spark, source_dir):
    sql = f"SELECT year(valued_on), * FROM ({VALUATION_TIMELINE}) WHERE value_millions IS NOT NULL"
    points = list(zip(*run_sql(source_dir, sql).to_pydict().values()))
    sample = exploration.timeline_sample(
        spark, source_dir, points_per_year=40
    ).collect()
    counts_by_year = Counter(point[0] for point in points)
    assert Counter(row[:4] for row in sample) <= Counter(points)
    expected = {
        (year, count / min(count, 40)): min(count, 40)
        for year, count in counts_by_year.items()
    }
    assert Counter((row.year, row.weight) for row in sample) == expected
