"""Test models trained on stored features or open-vocabulary encodings against NumPy reference fits."""

from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from squadworth.layout import FEATURES, LABEL, LEAGUE, LEVELS, NUMERIC_FEATURES
from squadworth.models.open_layout import OpenVocabularyDesign
from squadworth.plans import diagnostics, evaluation, features, retraining, scoring
from squadworth.plans.features_sql import PLAYER_YEAR_FEATURES
from squadworth.runtime import create_local_df
from squadworth.sources.store import Outputs
from tests import brute_force as brute
from tests import league
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql


def one_hot_encode(pdf, columns, reference):
    """One-hot encode ``columns`` with the levels in ``reference``; also return each row's unseen-level count."""
    blocks = [
        pd.get_dummies(
            pd.Categorical(reference[name]).categories.get_indexer(pdf[name])
        )
        for name in columns
    ]
    blocks = [
        block.reindex(columns=range(reference[name].nunique()), fill_value=0)
        for name, block in zip(columns, blocks)
    ]
    matrix = np.hstack(
        [np.empty((len(pdf), 0)), *(block.to_numpy(float) for block in blocks)]
    )
    return matrix, pdf[list(columns)].notna().sum(axis=1).to_numpy(int) - matrix.sum(
        axis=1
    ).astype(int)


def test_model_jobs_give_same_results_from_stored_features(
    spark, made_up_dir, tmp_path
):
    features.player_year_features(spark, made_up_dir, str(tmp_path))
    for job in (
        evaluation.model_comparison,
        scoring.lasso_fit,
        diagnostics.feature_importance,
    ):
        assert_same_rows(
            job(spark, str(tmp_path / "player_year_features")),
            job(spark, made_up_dir),
            atol=0.011,
        )
    errors_df = evaluation.cv_fold_rmse(
        spark, str(tmp_path / "player_year_features"), components=3
    )
    matrix = brute.Matrix(made_up_dir)
    expected = enumerate(matrix.least_squares_errors(matrix.scores(matrix.x, 3)))
    assert_same_rows(
        errors_df.where("model = 'PCR (3 components)'").select("fold", "rmse"), expected
    )


def test_retraining_compares_models_per_feature_version(spark, made_up_dir, tmp_path):
    tables = league.generate_edge_case_tables()
    for name in ("appearances", "player_valuations"):
        tables[name] = [
            row for row in tables[name] if row["loaded_at"] < datetime(2022, 7, 1)
        ]
    earlier = brute.Matrix(league.write_sources(tmp_path / "earlier", **tables))
    latest = brute.Matrix(made_up_dir)
    expected = []
    for version, matrix in {"earlier": earlier, "refreshed": latest}.items():
        n_components = min(
            k
            for k, error in matrix.curve.items()
            if error <= 1.001 * min(matrix.curve.values())
        )
        pcr = brute.least_squares(matrix.scores(matrix.x, n_components), matrix.y)
        models = matrix.models | {
            "PCR": np.append(pcr[0], matrix.components[1][:, :n_components] @ pcr[1:])
        }
        fold_errors = matrix.fold_errors | {"PCR": matrix.curve[n_components]}
        cv_errors = {
            name: np.mean(fold_errors[name])
            for name in (brute.LASSO, brute.RIDGE, "PCR", brute.LINEAR)
        }
        selected = next(
            name
            for name, error in cv_errors.items()
            if error <= 1.001 * min(cv_errors.values())
        )
        test_set = (
            brute.standardize(
                latest.features[latest.is_test], matrix.features[~matrix.is_test]
            ),
            latest.test_y,
        )
        for name, error in cv_errors.items():
            metrics = (
                brute.r2(models[name], matrix.x, matrix.y),
                error,
                brute.rmse(models[name], *test_set),
            )
            sizes = (
                n_components if name == "PCR" else None,
                len(matrix.y),
                len(latest.test_y),
            )
            expected.append((version, name, *sizes, *metrics, name == selected))

    outputs = Outputs(spark, str(tmp_path / "out"))
    assert_same_rows(
        retraining.retrain_from_stored_features(spark, made_up_dir, outputs.path),
        expected,
        rtol=1e-6,
    )
    saved = (
        outputs.read("selected_models")
        .where("version = 'refreshed'")
        .orderBy("place")
        .toArrow()
        .to_pandas()
    )
    x_test = (
        latest.features[latest.is_test] - saved["mean"][1:].to_numpy()
    ) * saved.factor[1:].to_numpy()
    (test_error,) = (row[-2] for row in expected[4:] if row[-1])
    assert tuple(saved.term[1:]) == FEATURES
    assert brute.rmse(
        saved.coefficient.to_numpy(), x_test, latest.test_y
    ) == pytest.approx(test_error)
    rerun_df = retraining.retrain_from_stored_features(
        spark, "no sources", outputs.path, components=4, refresh=False
    )
    assert collect_sorted_rows(rerun_df.where("model = 'PCR'"), "components") == [
        (4,),
        (4,),
    ]


def test_prospects_are_scored_with_forward_selected_features(spark, source_dir):
    steps = collect_sorted_rows(diagnostics.forward_selection(spark, source_dir))
    cutoff_step = min(
        step
        for step, _, error in steps
        if error <= 1.001 * min(error for *_, error in steps)
    )
    selected = [attribute for _, attribute, _ in steps[:cutoff_step]]
    numeric, categorical = (
        [name for name in names if name in selected]
        for names in (NUMERIC_FEATURES, LEVELS)
    )
    panel = run_sql(source_dir, PLAYER_YEAR_FEATURES).to_pandas()
    prospects = (
        run_sql(source_dir, "FROM prospects").to_pandas().fillna({"foot": "Right"})
    )
    training = panel[np.isfinite(panel[LABEL])].dropna(subset=numeric)
    x, x_new = (
        np.hstack([pdf[numeric], one_hot_encode(pdf, categorical, panel)[0]])
        for pdf in (training, prospects)
    )
    expected = brute.predict(
        brute.lasso_path(x, training[LABEL].to_numpy(), [1.0])[0], x_new
    )

    actual = (
        retraining.score_with_chosen_features(spark, source_dir).toArrow().to_pandas()
    )
    actual = actual.set_index("prospect_id").loc[prospects.prospect_id]
    assert set(actual.feature_count) == {x.shape[1]}
    assert list(actual.unknown_levels) == list(
        one_hot_encode(prospects, categorical, panel)[1]
    )
    assert list(actual.predicted_value.isna()) == list(np.isnan(expected))
    # Equally optimal lasso solutions may disagree on rows where a one-hot group is all zeros.
    is_fully_encoded = x_new[:, len(numeric) :].sum(axis=1) == len(categorical)
    np.testing.assert_allclose(
        actual.predicted_value[is_fully_encoded],
        expected[is_fully_encoded],
        rtol=1e-3,
        atol=100,
    )


def test_new_league_gets_own_coefficient_and_saved_model_scores_without_training_tables(
    spark, tmp_path
):
    leagues = [*LEVELS[LEAGUE], "NEW1", None]
    ids = [{"player_id": i} for i in range(len(leagues))]
    profile = {"current_club_id": 1, "date_of_birth": "2000-01-01"}
    prospects = [
        {"prospect_id": i, LEAGUE: name}
        for i, name in enumerate(["NEW1", "new1", None])
    ]
    input_dir = league.write_sources(
        tmp_path / "in",
        players=[key | profile | {LEAGUE: name} for key, name in zip(ids, leagues)],
        clubs=[{"club_id": 1}],
        appearances=[key | {"date": "2020-01-01"} for key in ids],
        player_valuations=[
            key | {"datetime": "2020-01-01", LABEL: 9e6 if key == ids[14] else 1e6}
            for key in ids
        ],
    )
    retraining.score_with_chosen_features(
        spark, input_dir, str(tmp_path / "out"), attributes=LEAGUE
    )
    pq.write_table(league.table("prospects", prospects), tmp_path / "prospects.parquet")
    scored_df = retraining.score_with_chosen_features(
        spark, str(tmp_path), str(tmp_path / "out"), train=False
    )
    assert_same_rows(
        scored_df, [(0, 15, 0, 9e6), (1, 15, 1, 1e6), (2, 15, 0, 1e6)], atol=20
    )


def test_off_field_model_matches_dense_ridge_regression(
    spark, source_dir, matrix, tmp_path
):
    columns = retraining.OFF_FIELD_COLUMNS
    profiles = run_sql(
        source_dir, f"SELECT player_id, {', '.join(columns)} FROM players"
    ).to_pandas()
    pdf = matrix.rows.merge(profiles, on="player_id")
    is_test = np.array(
        [brute.draw("split", player_id) < 2**30 for player_id in pdf.player_id]
    )
    x_base = brute.standardize(matrix.features, matrix.features[~is_test])
    x_off_field, unseen_counts = one_hot_encode(pdf, columns, pdf[~is_test])
    predictions = [
        brute.predict(brute.ridge(x[~is_test], matrix.labels[~is_test], 10), x[is_test])
        for x in (np.hstack([x_base, x_off_field]), x_base)
    ]
    test_pdf = pdf[is_test]
    expected = zip(
        test_pdf.player_id,
        test_pdf.year,
        test_pdf[LABEL],
        unseen_counts[is_test],
        *predictions,
    )
    assert_same_rows(
        retraining.off_field_value_model(spark, source_dir, str(tmp_path)),
        expected,
        atol=0.1,
    )
    errors = (
        np.sqrt(np.mean((y_pred - test_pdf[LABEL]) ** 2)) for y_pred in predictions
    )
    assert_same_rows(
        Outputs(spark, str(tmp_path)).read("off_field_errors"),
        [(len(test_pdf), *errors)],
        atol=0.1,
    )


def test_distributed_ridge_matches_local_ridge(spark):
    df = create_local_df(
        spark,
        [(1, "a", 3.0), (2, "b", 9.0), (5, "a", 4.0)],
        f"x int, agent string, {LABEL} double",
    )
    design = OpenVocabularyDesign(df, ["x"], ["agent"], levels_from=df)
    assert_same_rows(design.ridge(1.0, max_local_sums=0).terms, design.ridge(1.0).terms)
