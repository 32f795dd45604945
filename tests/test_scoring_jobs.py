"""Test that the scoring model is an exact lasso solution and that every job using it matches its coefficients."""

import csv
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from squadworth.layout import ATTRIBUTES, FEATURES, LABEL, LEVELS
from squadworth.plans import scoring
from squadworth.sources.store import Outputs
from squadworth.streaming.jobs import stream_score_new_players
from tests import league
from tests import brute_force as brute
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql

INDICATOR_COLUMN_NAMES = {
    f"{name}_{level}": f"{name}_{level.lower()}"
    for name in LEVELS
    for level in LEVELS[name]
}


@pytest.fixture(scope="session")
def fitted(spark, source_dir):
    return (
        scoring.lasso_fit(spark, source_dir)
        .toPandas()
        .set_index("term")
        .loc[["intercept", *FEATURES]]
    )


@pytest.fixture(scope="session")
def model(fitted):
    return fitted.coefficient.to_numpy()


@pytest.fixture(scope="session")
def requests(source_dir):
    return (
        run_sql(source_dir, "FROM new_players")
        .to_pandas()
        .set_index("request_id")[list(FEATURES)]
        .astype(float)
    )


def scored(model, features):
    """Return the scoring status and the prediction, rounded to whole euros, for one feature row."""
    prediction = brute.predict(model, np.array(features, float))
    return (
        ("missing_value", None)
        if np.isnan(prediction)
        else ("scored", np.rint(prediction))
    )


def test_scoring_model_minimises_lasso_objective(fitted, model, matrix):
    brute.assert_lasso_optimal(
        model, matrix.features, matrix.labels, alpha=1.0, tolerance=1e-10
    )
    objective = (
        brute.rmse(model, matrix.features, matrix.labels) ** 2 / 2
        + abs(model[1:]).sum()
    )
    np.testing.assert_allclose(fitted.objective, objective, rtol=1e-10)


def test_every_request_is_scored_or_rejected(
    spark, source_dir, model, requests, tmp_path
):
    expected = [
        (key, *scored(model, row))
        for key, row in zip(requests.index, requests.to_numpy())
    ]
    assert_same_rows(
        scoring.score_new_players(spark, source_dir, str(tmp_path)), expected
    )
    rejected_df = Outputs(spark, str(tmp_path)).read("refused_requests")
    assert collect_sorted_rows(rejected_df, "request_id") == sorted(
        (key,) for key, status, _ in expected if status != "scored"
    )
    assert_same_rows(stream_score_new_players(spark, source_dir), expected)


def test_prospects_are_encoded_with_model_levels(spark, source_dir, model):
    expected = []
    for row in run_sql(source_dir, "FROM prospects").to_pylist():
        unknown_count = sum(
            row[name] not in (None, *levels) for name, levels in LEVELS.items()
        )
        _, prediction = scored(
            model, [league.encode_features(row)[name] for name in FEATURES]
        )
        expected.append((row["prospect_id"], unknown_count, prediction))
    assert_same_rows(scoring.score_prospects(spark, source_dir), expected)


def test_delivered_csv_lines_are_scored_or_rejected(spark, source_dir, model, tmp_path):
    def parse_csv_line(line):
        has_valid_quoting = re.fullmatch(r'(("([^"]|"")*"|[^",]*),)+', f"{line},")
        return next(csv.reader([line])) if has_valid_quoting else []

    def score_line(header, line):
        fields = [
            None if field in ("", "NA", "N/A", "null", "NaN") else field
            for field in parse_csv_line(line)
        ]
        header = [INDICATOR_COLUMN_NAMES.get(name, name) for name in header]
        if sorted(header) != sorted(FEATURES):
            return "bad_header", None
        if len(fields) != len(FEATURES):
            return "malformed", None
        if any(
            field and not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", field)
            for field in fields
        ):
            return "bad_number", None
        return scored(model, [fields[header.index(name)] for name in FEATURES])

    files = defaultdict(dict)
    for row in run_sql(
        source_dir, "FROM csv_lines WHERE file_name = 'new_player.csv'"
    ).to_pylist():
        files[row["delivery_id"]][row["line_no"]] = row["line_text"]
    expected = [
        (delivery_id, line_no, *score_line(parse_csv_line(lines.get(1, "")), line))
        for delivery_id, lines in files.items()
        for line_no, line in lines.items()
        if line_no > 1 and line
    ]
    assert_same_rows(
        scoring.score_delivered_files(spark, source_dir, str(tmp_path)), expected
    )
    expected_rejected = [
        (*row[:3], files[row[0]][row[1]]) for row in expected if row[2] != "scored"
    ]
    assert_same_rows(
        Outputs(spark, str(tmp_path)).read("refused_lines"), expected_rejected
    )


def test_scoring_jobs_agree_on_fractional_values_and_header_aliases(spark, tmp_path):
    tables = league.generate_edge_case_tables()
    request = dict.fromkeys(FEATURES, 0) | {
        "contract_expiration_year": 2025,
        "age": 22.9,
        "foot_left": 0.5,
    }
    aliases = {lower: name for name, lower in INDICATOR_COLUMN_NAMES.items()}
    header = ",".join(aliases.get(name, name) for name in FEATURES)
    lines = [
        header,
        league.csv_line(request.values()),
        league.csv_line(map(int, request.values())),
    ]
    wrong_case_lines = [header.replace(",age", ",Age"), lines[1]]
    files = league.delivered(1, "new_player.csv", lines) + league.delivered(
        2, "new_player.csv", wrong_case_lines
    )
    for name in ("players", "player_valuations", "appearances", "clubs", "csv_lines"):
        pq.write_table(
            league.table(name, (tables | {"csv_lines": files})[name]),
            tmp_path / f"{name}.parquet",
        )
    (tmp_path / "new_player.csv").write_text("\n".join(lines))
    (_, _, price), (_, _, truncated_price) = collect_sorted_rows(
        scoring.score_new_players(spark, str(tmp_path))
    )
    expected = [
        (1, 2, "scored", price),
        (1, 3, "scored", truncated_price),
        (2, 2, "bad_header", None),
    ]
    assert (
        price != truncated_price
        and collect_sorted_rows(scoring.score_delivered_files(spark, str(tmp_path)))
        == expected
    )


def test_predicts_known_players_and_ranks_most_undervalued(
    spark, source_dir, model, matrix
):
    pdf = matrix.rows.assign(value=brute.predict(model, matrix.features))
    expected_predictions = pdf[
        ["player_id", "year", "league", LABEL, "value"]
    ].itertuples(index=False)
    assert_same_rows(
        scoring.predict(spark, source_dir), expected_predictions, atol=0.01
    )

    undervalued = (
        pdf.assign(shortfall=pdf[LABEL] - pdf.value)
        .query("shortfall < 0")
        .dropna(subset="league")
    )
    undervalued = undervalued.sort_values(["shortfall", "player_id"])
    top_ranked = undervalued.assign(
        place=undervalued.groupby(["league", "year"]).cumcount() + 1
    ).query("place <= 10")
    expected = top_ranked[
        ["player_id", "year", "league", "place", LABEL, "value"]
    ].itertuples(index=False)
    assert_same_rows(
        scoring.undervalued_players(spark, source_dir), expected, atol=0.01
    )


def test_baseline_and_feature_effects_sum_to_prediction(
    spark, source_dir, model, matrix, requests
):
    valid_pdf = requests.dropna()
    effects = (valid_pdf - matrix.features.mean(axis=0)) * model[1:]
    grouped = np.column_stack(
        [effects[list(features)].sum(axis=1) for features in ATTRIBUTES.values()]
    )
    expected = [
        (key, matrix.labels.mean(), *row) for key, row in zip(valid_pdf.index, grouped)
    ]
    assert_same_rows(
        scoring.prediction_breakdown(spark, source_dir), expected, atol=0.01
    )
    np.testing.assert_allclose(
        matrix.labels.mean() + grouped.sum(axis=1),
        brute.predict(model, valid_pdf),
        atol=0.01,
    )


def test_prediction_intervals_cover_90_percent_of_test_rows(
    spark, source_dir, matrix, requests
):
    x_train = matrix.features[~matrix.is_test]
    x_test = matrix.features[matrix.is_test]
    ols_model = brute.least_squares(matrix.x, matrix.y)
    valid_pdf = requests.dropna()
    errors = np.sort(
        abs(
            brute.predict(ols_model, brute.standardize(x_test, x_train)) - matrix.test_y
        )
    )
    intervals_df = scoring.prediction_intervals(spark, source_dir)
    margin_index = abs(errors - intervals_df.first().margin).argmin()
    assert abs(margin_index + 1 - 0.9 * len(errors)) <= 0.002 * len(errors) + 1

    values = brute.predict(ols_model, brute.standardize(valid_pdf.to_numpy(), x_train))
    margin = errors[margin_index]
    expected = [
        (key, value, margin, value - margin, value + margin)
        for key, value in zip(valid_pdf.index, values)
    ]
    assert_same_rows(intervals_df, expected, atol=0.01)


def test_comparable_players_are_approximate_nearest_neighbours(
    spark, source_dir, matrix, requests
):
    points = brute.standardize(matrix.features)
    index_by_key = {key: i for i, key in enumerate(matrix.keys)}
    valid_pdf = requests.dropna().sort_index()
    actual = scoring.comparable_players(spark, source_dir).toArrow().to_pandas()
    actual = actual.sort_values(["request_id", "distance", "player_id", "year"])
    assert list(actual.request_id) == list(np.repeat(valid_pdf.index, 5))
    assert list(actual.neighbour_rank) == [1, 2, 3, 4, 5] * len(valid_pdf)
    assert not actual.duplicated(["request_id", "player_id", "year"]).any()

    indices = np.array(
        [index_by_key[key] for key in zip(actual.player_id, actual.year)]
    )
    np.testing.assert_allclose(actual[LABEL], matrix.labels[indices])
    queries = brute.standardize(valid_pdf.to_numpy(), matrix.features)
    for query, neighbours, actual_distances in zip(
        queries, indices.reshape(-1, 5), actual.distance.to_numpy().reshape(-1, 5)
    ):
        distances = np.linalg.norm(points - query, axis=1)
        np.testing.assert_allclose(actual_distances, distances[neighbours], atol=1e-9)
        assert (
            actual_distances.mean()
            <= 1.1 * np.partition(distances, 4)[:5].mean() + 1e-9
        )
