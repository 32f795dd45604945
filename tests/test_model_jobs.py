"""Tests that check training, evaluation, diagnostics and challenger jobs against brute-force NumPy fits."""

import os

import numpy as np
import pandas as pd
import pytest

from squadworth.layout import ATTRIBUTES, FEATURES, KEY, LABEL, PREDICTION
from squadworth.models.curved import SplineModel
from squadworth.models.huber import fit_huber
from squadworth.models.study import Study
from squadworth.plans import (
    challengers,
    diagnostics,
    evaluation,
    exploration_sql,
    history,
    training,
)
from squadworth.plans.history_sql import (
    CLUB_OF_YEAR_FEATURES,
    OPPONENT_STRENGTH_FEATURES,
    PREVIOUS_YEAR_FEATURES,
)
from squadworth.plans.inputs import read_matrix
from squadworth.runtime import create_local_df
from squadworth.sources.store import Outputs
from tests import brute_force as brute
from tests.brute_force import LASSO, LINEAR, PCR, RIDGE
from tests.compare import assert_same_rows, run_sql

TERMS = ["intercept", *FEATURES]
CENT_TOLERANCE = 0.01


def fold_rows(matrix, *model_names):
    return [
        (name, fold, holdout_mask.sum(), matrix.fold_errors[name][fold])
        for name in model_names
        for fold, holdout_mask in enumerate(matrix.folds)
    ]


def expected_r2_rows(matrix):
    return [
        (name, len(matrix.y), brute.r2(model, matrix.x, matrix.y))
        for name, model in matrix.models.items()
    ]


def expected_curve_rows(matrix):
    baseline = np.mean(matrix.least_squares_errors(matrix.x))
    return [(k, error, baseline) for k, error in matrix.curve.items()]


def test_ols_returns_minimum_norm_solution(spark, source_dir, matrix):
    assert_same_rows(
        training.ols_fit(spark, source_dir),
        zip(TERMS, matrix.models[LINEAR]),
        atol=CENT_TOLERANCE,
    )


def test_ridge_alpha_minimizes_leave_one_out_error(spark, source_dir, matrix):
    model, alpha, error = matrix.ridge
    expected = [(*term, alpha, error) for term in zip(TERMS, model)]
    assert_same_rows(
        training.ridge_cv_fit(spark, source_dir), expected, atol=CENT_TOLERANCE
    )


def test_lasso_alpha_minimizes_inner_cv_error(spark, source_dir, matrix):
    model, alpha = matrix.lasso
    assert_same_rows(
        training.lasso_cv_fit(spark, source_dir),
        [(*term, alpha) for term in zip(TERMS, model)],
        atol=1,
    )


def test_lasso_cv_curve_matches_reference(spark, source_dir, matrix):
    expected = zip(range(100), *brute.lasso_curve(matrix.x, matrix.y, matrix.inner))
    assert_same_rows(training.lasso_cv_curve(spark, source_dir), expected, rtol=1e-7)


def test_lasso_path_starts_at_exactly_zero(spark, source_dir, matrix):
    alphas = brute.alpha_grid(matrix.x, matrix.y)
    expected = [
        (step, feature, alphas[step], weight)
        for step, model in enumerate(brute.lasso_path(matrix.x, matrix.y, alphas))
        for feature, weight in zip(FEATURES, model[1:])
    ]
    path_df = training.lasso_path(spark, source_dir)
    assert_same_rows(path_df, expected, atol=1)
    assert path_df.where("step = 0 AND coefficient != 0").isEmpty()


def test_pca_loadings_and_variances_match_reference(spark, source_dir, matrix):
    variances, axes = matrix.components
    actual_pdf = training.pca_fit(spark, source_dir).toPandas()
    actual_pdf = actual_pdf.pivot(index="feature", columns="component").loc[
        list(FEATURES)
    ]
    loadings = actual_pdf["loading"].to_numpy()
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(30), atol=1e-9)
    np.testing.assert_allclose(loadings * (variances > 0), axes, atol=1e-6)
    np.testing.assert_allclose(
        actual_pdf["explained_variance"], np.tile(variances, (30, 1)), rtol=1e-9
    )
    np.testing.assert_allclose(
        actual_pdf["variance_share"].iloc[0], variances / variances.sum(), rtol=1e-9
    )


def test_pca_projects_test_rows_onto_training_components(spark, source_dir, matrix):
    expected = [
        (player, year, split, *scores)
        for split, pdf, x in (
            ("train", matrix.train, matrix.x),
            ("test", matrix.test, matrix.test_x),
        )
        for player, year, scores in zip(pdf.player_id, pdf.year, matrix.scores(x))
    ]
    assert_same_rows(training.pca_project(spark, source_dir), expected, atol=1e-8)


def test_principal_component_regression(spark, source_dir, matrix):
    terms = ["intercept", *(f"pc_{i}" for i in range(1, 28))]
    expected = zip(terms, brute.least_squares(matrix.scores(matrix.x), matrix.y))
    assert_same_rows(training.pcr_fit(spark, source_dir), expected, atol=CENT_TOLERANCE)


def test_pcr_curve_and_sweep_match_reference(spark, source_dir, matrix):
    cumulative_variance_ratio = (
        matrix.components[0].cumsum() / matrix.components[0].sum()
    )
    assert_same_rows(
        evaluation.pcr_curve(spark, source_dir), expected_curve_rows(matrix)
    )
    assert_same_rows(
        training.pcr_sweep(spark, source_dir),
        zip(matrix.curve, cumulative_variance_ratio, matrix.curve.values()),
    )


def test_selects_fewest_components_within_tolerance_of_min_error(
    spark, source_dir, matrix
):
    min_error = min(matrix.curve.values())
    n_components = min(
        k for k, error in matrix.curve.items() if error <= 1.001 * min_error
    )
    expected = [
        (n_components, matrix.curve[n_components], min_error, 27, matrix.curve[27])
    ]
    assert_same_rows(training.choose_components(spark, source_dir), expected)


def test_model_comparison_metrics_and_output_tables(
    spark, source_dir, matrix, tmp_path
):
    comparison_df = evaluation.model_comparison(spark, source_dir, str(tmp_path))
    expected = [
        (
            name,
            np.mean(matrix.fold_errors[name]),
            brute.rmse(model, matrix.test_x, matrix.test_y),
        )
        for name, model in matrix.models.items()
    ]
    assert_same_rows(comparison_df, expected, atol=2 * CENT_TOLERANCE)
    assert all(
        metric == round(metric, 2)
        for row in comparison_df.collect()
        for metric in row[1:]
    )

    read_output = Outputs(spark, str(tmp_path)).read
    assert_same_rows(
        read_output("cv_errors").join(read_output("test_errors"), "model"),
        comparison_df,
    )
    assert_same_rows(read_output("training_r2"), expected_r2_rows(matrix), atol=1e-7)
    assert_same_rows(
        read_output("fold_errors"), fold_rows(matrix, *matrix.models), rtol=1e-7
    )
    assert_same_rows(read_output("pcr_curve"), expected_curve_rows(matrix))
    assert_same_rows(
        read_output("valuation_timeline"),
        run_sql(source_dir, exploration_sql.VALUATION_TIMELINE),
    )
    assert_same_rows(
        read_output("correlation_matrix"),
        run_sql(source_dir, exploration_sql.CORRELATION_MATRIX),
    )


def test_r_squared(spark, source_dir, matrix):
    assert_same_rows(
        evaluation.training_r2(spark, source_dir), expected_r2_rows(matrix), atol=1e-7
    )
    train_test_r2 = [
        (
            name,
            brute.r2(model, matrix.x, matrix.y),
            brute.r2(model, matrix.test_x, matrix.test_y),
        )
        for name, model in matrix.models.items()
    ]
    assert_same_rows(evaluation.r2_score(spark, source_dir), train_test_r2, atol=1e-7)


def test_fold_errors_match_brute_force_refits(spark, source_dir, matrix):
    assert_same_rows(
        evaluation.cv_fold_rmse(spark, source_dir), fold_rows(matrix, LINEAR, PCR)
    )
    assert_same_rows(
        evaluation.nested_cv_rmse(spark, source_dir),
        fold_rows(matrix, LASSO, RIDGE),
        rtol=1e-7,
    )
    summary = [
        (name, np.mean(errors), min(errors), max(errors))
        for name, errors in matrix.fold_errors.items()
    ]
    assert_same_rows(evaluation.cv_mean_rmse(spark, source_dir), summary, rtol=1e-7)


@pytest.mark.parametrize(
    "name, job",
    [(LASSO, evaluation.nested_cv_lasso), (RIDGE, evaluation.nested_cv_ridge)],
)
def test_nested_cv_tunes_alpha_per_fold(spark, source_dir, matrix, name, job):
    fits = matrix.nested_lassos if name == LASSO else matrix.nested_ridges
    expected = [
        (fold, *fits[fold][1:], size, error)
        for _, fold, size, error in fold_rows(matrix, name)
    ]
    assert_same_rows(job(spark, source_dir), expected, rtol=1e-7)


def test_holdout_predictions(spark, source_dir, matrix):
    expected = [
        (player, year, name, label, prediction)
        for name, model in matrix.models.items()
        for player, year, label, prediction in zip(
            matrix.test.player_id,
            matrix.test.year,
            matrix.test_y,
            brute.predict(model, matrix.test_x),
        )
    ]
    assert_same_rows(
        evaluation.holdout_predictions(spark, source_dir), expected, atol=1
    )


def test_holdout_rmse_with_test_and_train_scaling(spark, source_dir, matrix):
    x, y = matrix.test_x, matrix.test_y
    train_scaled_x = brute.standardize(
        matrix.features[matrix.is_test], matrix.features[~matrix.is_test]
    )
    models = matrix.models.items()
    expected_holdout = [
        (name, len(y), brute.rmse(model, x, y), np.mean(brute.predict(model, x) - y))
        for name, model in models
    ]
    assert_same_rows(
        evaluation.holdout_rmse(spark, source_dir), expected_holdout, atol=0.1
    )
    expected_comparison = [
        (name, brute.rmse(model, x, y), brute.rmse(model, train_scaled_x, y))
        for name, model in models
    ]
    assert_same_rows(
        evaluation.scaling_comparison(spark, source_dir), expected_comparison, atol=0.1
    )


def test_errors_by_segment(spark, source_dir, matrix):
    expected = []
    for name, model in matrix.models.items():
        errors_pdf = matrix.test.assign(
            error=brute.predict(model, matrix.test_x) - matrix.test_y
        )
        for dimension in ("position", "league", "year"):
            for segment, errors in errors_pdf.groupby(dimension, dropna=False).error:
                metrics = (
                    len(errors),
                    np.sqrt(np.mean(errors**2)),
                    errors.abs().mean(),
                    errors.mean(),
                )
                expected.append(
                    (
                        name,
                        dimension,
                        None if pd.isna(segment) else str(segment),
                        *metrics,
                    )
                )
    assert_same_rows(diagnostics.errors_by_segment(spark, source_dir), expected, atol=1)


@pytest.mark.usefixtures("many_partitions")
def test_deciles_are_exact(spark, source_dir, matrix):
    ranked_pdf = matrix.test.assign(
        value=brute.predict(matrix.models[LINEAR], matrix.test_x)
    ).sort_values(["value", *KEY])
    expected = [
        (
            decile,
            len(group),
            group.value.mean(),
            group[LABEL].mean(),
            (group.value < 0).sum(),
        )
        for decile, group in ranked_pdf.groupby(
            1 + 10 * np.arange(len(ranked_pdf)) // len(ranked_pdf)
        )
    ]
    assert_same_rows(
        diagnostics.calibration_by_decile(spark, source_dir),
        expected,
        atol=CENT_TOLERANCE,
    )


def test_feature_importance_matches_drop_column_error(spark, source_dir, matrix):
    baseline = matrix.error_with(ATTRIBUTES)
    ablation_errors = {
        name: matrix.error_with(ATTRIBUTES.keys() - {name}) for name in ATTRIBUTES
    }
    expected = [
        (name, error, baseline, error / baseline)
        for name, error in ablation_errors.items()
    ]
    assert_same_rows(diagnostics.feature_importance(spark, source_dir), expected)


def test_forward_selection(spark, source_dir, matrix):
    selected, expected = [], []
    for step in range(1, 13):
        errors = {
            name: matrix.error_with([*selected, name])
            for name in ATTRIBUTES
            if name not in selected
        }
        selected.append(min(errors, key=errors.get))
        expected.append((step, selected[-1], errors[selected[-1]]))
    assert_same_rows(diagnostics.forward_selection(spark, source_dir), expected)


def test_collinearity(spark, source_dir, matrix):
    x = brute.standardize(matrix.features)
    expected = []
    for i, name in enumerate(FEATURES):
        predictors = np.delete(x, i, axis=1)
        target = x[:, i]
        if not target.any():
            expected.append((name, None, None, True))
        elif (
            r2 := brute.r2(brute.least_squares(predictors, target), predictors, target)
        ) > 1 - 1e-8:
            expected.append((name, 1.0, None, True))
        else:
            expected.append((name, r2, 1 / (1 - r2), False))
    assert_same_rows(diagnostics.collinearity_report(spark, source_dir), expected)


def test_grouped_split_has_no_player_overlap(spark, source_dir, matrix):
    players, expected = matrix.rows.player_id, []
    grouped_test_mask = np.array(
        [brute.draw("split", player) < 2**30 for player in players]
    )
    for scheme, is_test in (
        ("by_row", matrix.is_test),
        ("by_player", grouped_test_mask),
    ):
        model = brute.least_squares(
            brute.standardize(matrix.features[~is_test]), matrix.labels[~is_test]
        )
        error = brute.rmse(
            model, brute.standardize(matrix.features[is_test]), matrix.labels[is_test]
        )
        expected.append(
            (
                scheme,
                (~is_test).sum(),
                is_test.sum(),
                len(set(players[is_test]) & set(players[~is_test])),
                error,
            )
        )
    assert_same_rows(diagnostics.player_grouped_holdout(spark, source_dir), expected)


def test_backtest_trains_on_earlier_years_only(spark, source_dir, matrix):
    years, expected = matrix.rows.year.to_numpy(), []
    for year in np.unique(years)[1:]:
        train_x = matrix.features[years < year]
        train_y = matrix.labels[years < year]
        x = brute.standardize(matrix.features[years == year], train_x)
        y = matrix.labels[years == year]
        model = brute.least_squares(brute.standardize(train_x), train_y)
        baseline = np.sqrt(np.mean((y - train_y.mean()) ** 2))
        expected.append(
            (
                year,
                len(train_x),
                len(y),
                brute.rmse(model, x, y),
                brute.predict(model, x).mean(),
                baseline,
            )
        )
    assert_same_rows(
        diagnostics.yearly_backtest(spark, source_dir), expected, rtol=1e-7
    )


def test_fits_one_model_per_league(spark, source_dir, matrix, tmp_path):
    scores, coefficients = [], []
    for league in set(matrix.train.league.dropna()) & set(matrix.test.league):
        train_mask, test_mask = (matrix.train.league == league).to_numpy(), (
            matrix.test.league == league
        ).to_numpy()
        league_model = brute.least_squares(matrix.x[train_mask], matrix.y[train_mask])
        errors = (
            brute.rmse(model, matrix.test_x[test_mask], matrix.test_y[test_mask])
            for model in (league_model, matrix.models[LINEAR])
        )
        scores.append((league, train_mask.sum(), test_mask.sum(), *errors))
        coefficients += [(league, *term) for term in zip(TERMS, league_model)]
    assert_same_rows(
        challengers.per_league_models(spark, source_dir, str(tmp_path)),
        scores,
        rtol=1e-7,
    )
    assert_same_rows(
        Outputs(spark, str(tmp_path)).read("league_coefficients"),
        coefficients,
        rtol=1e-7,
        atol=CENT_TOLERANCE,
    )


def test_log_value_model_skips_negative_labels(spark, source_dir, matrix):
    is_non_negative = matrix.y >= 0
    model = brute.least_squares(
        matrix.x[is_non_negative], np.log1p(matrix.y[is_non_negative])
    )
    predictions = np.expm1(brute.predict(model, matrix.test_x))
    expected = zip(matrix.test.player_id, matrix.test.year, matrix.test_y, predictions)
    assert_same_rows(challengers.log_value_model(spark, source_dir), expected)


@pytest.mark.parametrize("threshold", [1e6, 2e4])
def test_robust_model_minimizes_huber_loss(spark, source_dir, matrix, threshold):
    def compute_loss(model):
        return brute.huber_loss(model, matrix.x, matrix.y, threshold)

    actual_pdf = (
        challengers.robust_value_model(spark, source_dir, threshold)
        .toPandas()
        .set_index("term")
        .loc[TERMS]
    )
    np.testing.assert_allclose(
        actual_pdf.mean_loss,
        compute_loss(actual_pdf.coefficient.to_numpy()),
        rtol=1e-10,
    )
    assert actual_pdf.mean_loss.iloc[0] <= compute_loss(
        brute.huber(matrix.x, matrix.y, threshold)
    ) * (1 + 1e-7)


def test_robust_model_converges_with_high_leverage_outlier(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(0, 20, (300, 2)).astype(float)
    y = x @ [3, -1] + rng.standard_t(2, 300)
    x[0] = 1e8
    schema = "split string, goals double, assists double, value double"
    df = create_local_df(
        spark, (("train", *row) for row in np.column_stack([x, y])), schema
    )
    _, loss = fit_huber(Study(df, ["goals", "assists"], "value"), threshold=1.0)
    assert loss == pytest.approx(
        brute.huber_loss(
            brute.huber(brute.standardize(x), y, 1.0), brute.standardize(x), y, 1.0
        )
    )


def test_nonlinear_model_beats_ols_on_training_set_and_round_trips(
    spark, source_dir, matrix, tmp_path
):
    predictions_df = challengers.nonlinear_value_model(spark, source_dir, str(tmp_path))
    predictions_pdf = predictions_df.toPandas().sort_values(list(KEY))
    assert list(zip(predictions_pdf.player_id, predictions_pdf.year)) == matrix.keys
    assert np.isfinite(predictions_pdf[PREDICTION]).all()
    errors = (predictions_pdf[PREDICTION] - predictions_pdf[LABEL])[
        predictions_pdf.split == "train"
    ]
    assert np.sqrt(np.mean(errors**2)) < brute.rmse(
        matrix.models[LINEAR], matrix.x, matrix.y
    )

    loaded_model = SplineModel.load(Outputs(spark, str(tmp_path)).table("curved_model"))
    rescored_df = (
        read_matrix(spark, source_dir, split=True)
        .repartition(5)
        .withColumn(PREDICTION, loaded_model.prediction())
    )
    assert_same_rows(
        rescored_df.select(predictions_df.columns), predictions_df, rtol=0, atol=0
    )


def test_challengers_beat_ols_on_holdout_with_enough_data(spark):
    source_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    metrics = {
        row.model: row
        for row in challengers.challenger_comparison(spark, source_dir).collect()
    }
    matrix = brute.Matrix(source_dir)
    errors = abs(
        brute.predict(brute.least_squares(matrix.x, matrix.y), matrix.test_x)
        - matrix.test_y
    )
    expected = (
        len(errors),
        np.sqrt(np.mean(errors**2)),
        errors.mean(),
        np.mean(errors <= matrix.test_y / 2),
    )
    assert metrics["linear"][1:] == pytest.approx(expected)
    assert metrics["nonlinear"].rmse < 0.9 * metrics["linear"].rmse
    assert (
        max(metrics[name].mae for name in ("log_value", "robust", "nonlinear"))
        < metrics["linear"].mae
    )


def test_history_features_are_compared_on_the_same_rows_and_folds(
    spark, source_dir, matrix
):
    train_pdf = matrix.train[list(KEY)]
    for sql in (
        PREVIOUS_YEAR_FEATURES,
        CLUB_OF_YEAR_FEATURES,
        OPPONENT_STRENGTH_FEATURES,
    ):
        train_pdf = train_pdf.merge(run_sql(source_dir, sql).to_pandas(), how="left")
    train_pdf = train_pdf.replace([np.inf, -np.inf], np.nan)
    train_pdf = train_pdf.assign(was_valued=train_pdf.previous_value.notna()).fillna(0)
    feature_groups = {
        name: [col.removeprefix("then_") for col in cols]
        for name, cols in history.CANDIDATE_FEATURES.items()
    }
    errors = {
        name: np.mean(
            matrix.least_squares_errors(
                np.hstack(
                    [matrix.x, brute.standardize(train_pdf[extra_cols].to_numpy(float))]
                )
            )
        )
        for name, extra_cols in (
            feature_groups | {"none": [], "all": sum(feature_groups.values(), [])}
        ).items()
    }
    expected = [(name, error, error / errors["none"]) for name, error in errors.items()]
    assert_same_rows(history.history_feature_gain(spark, source_dir), expected)
