"""Tests for moments and the moment-based solvers, using hand-computed cases and random ill-conditioned designs."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from squadworth.models.lasso import lasso, lasso_path, penalty_grid
from squadworth.models.linear import (
    InsufficientRowsError,
    PrincipalAxes,
    Scaler,
    least_squares,
    ridge,
)
from squadworth.models.selection import select_first_within_tolerance
from squadworth.models.validation import FoldMoments
from squadworth.operators.moments import Moments
from tests import brute_force as brute

hypothesis_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


def compute_moments(x, y):
    return Moments.of(np.column_stack([x, y]).astype(float))


def coefficients(model):
    return np.append(model.intercept, model.weights)


@st.composite
def designs(draw):
    """Generate ``(x, y)`` of varying size with mixed scales, full one-hot groups, and duplicate and constant columns."""
    rng = np.random.default_rng(draw(st.integers(0, 10**6)))
    num_rows = draw(st.integers(1, 80))
    numeric = rng.integers(0, [5, 80_000, 8], (num_rows, 3)) + [0, 0, 2020]
    one_hot_groups = [
        np.eye(num_levels)[rng.integers(0, num_levels, num_rows)]
        for num_levels in (2, 3, 4)
    ]
    x = np.column_stack(
        [numeric, *one_hot_groups, numeric[:, 0], np.full(num_rows, 0.1)]
    )
    return x, x @ rng.normal(size=x.shape[1]) + rng.normal(size=num_rows) * draw(
        st.sampled_from([0, 1, 1e6])
    )


@hypothesis_settings
@given(designs(), st.integers(1, 7))
def test_merged_partition_moments_match_full_dataset(design, num_partitions):
    data = np.column_stack(design)
    merged = sum(
        (
            Moments.of(part)
            for part in np.array_split(data, num_partitions)
            if len(part)
        ),
        Moments.empty(data.shape[1]),
    )
    centred = data - data.mean(axis=0)
    scale = np.linalg.norm(centred, axis=0) + 1e-3
    assert merged.count == len(data)
    np.testing.assert_allclose(merged.mean, data.mean(axis=0), rtol=1e-9)
    np.testing.assert_allclose(
        (merged.scatter - centred.T @ centred) / np.outer(scale, scale), 0, atol=1e-9
    )
    assert not merged.scatter[-2].any()


@hypothesis_settings
@given(designs())
def test_least_squares_returns_minimum_norm_solution(design):
    moments = compute_moments(*design)
    actual = least_squares(Scaler.of(moments).scale(moments))
    expected = brute.least_squares(brute.standardize(design[0]), design[1])
    np.testing.assert_allclose(
        coefficients(actual), expected, atol=1e-7 * (1 + abs(expected).max())
    )
    assert actual.weights[-1] == 0


@hypothesis_settings
@given(designs(), st.sampled_from([0.1, 10.0]))
def test_ridge_is_exact_on_unscaled_features(design, alpha):
    x, y = design
    augmented_x = np.vstack([x - x.mean(axis=0), np.sqrt(alpha) * np.eye(x.shape[1])])
    expected = np.linalg.lstsq(
        augmented_x, np.append(y - y.mean(), np.zeros(x.shape[1]))
    )[0]
    np.testing.assert_allclose(
        ridge(compute_moments(x, y), alpha).weights,
        expected,
        atol=1e-6 * (1 + abs(expected).max()),
    )


@hypothesis_settings
@given(designs(), st.sampled_from([1e-3, 1.0, 1e4]))
def test_lasso_is_optimal_on_unscaled_singular_designs(design, alpha):
    brute.assert_lasso_optimal(
        coefficients(lasso(compute_moments(*design), alpha)),
        *design,
        alpha,
        tolerance=1e-8,
    )


@hypothesis_settings
@given(designs())
def test_lasso_path_is_optimal_with_nondecreasing_l1_norm(design):
    x, y = brute.standardize(design[0]), design[1]
    alphas = penalty_grid(compute_moments(x, y))
    path = lasso_path(compute_moments(x, y), alphas)
    for alpha, weights in zip(alphas, path, strict=True):
        brute.assert_lasso_optimal(
            brute.with_intercept(x, y, weights), x, y, alpha, tolerance=1e-8
        )
    l1_norms = abs(path).sum(axis=1)
    assert l1_norms[0] == 0 and (np.diff(l1_norms) >= -1e-8 * l1_norms.max()).all()


@pytest.mark.parametrize(
    "alpha, lasso_slope, ridge_slope", [(0, 3, 3), (1, 2, 2), (4, 0, 1)]
)
def test_penalties_use_documented_scale(alpha, lasso_slope, ridge_slope):
    moments = compute_moments([-1, 1], [-3, 3])
    assert lasso(moments, alpha).weights == pytest.approx([lasso_slope])
    assert ridge(moments, alpha).weights == pytest.approx([ridge_slope])


@hypothesis_settings
@given(designs())
def test_regression_on_all_components_matches_least_squares(design):
    moments = compute_moments(brute.standardize(design[0]), design[1])
    axes = PrincipalAxes.of(moments)
    expected = coefficients(least_squares(moments))
    actual = coefficients(
        axes.regression(moments, max(1, np.count_nonzero(axes.variances)))
    )
    np.testing.assert_allclose(actual, expected, atol=1e-7 * (1 + abs(expected).max()))


def test_axis_sign_tie_is_broken_by_first_feature():
    axes = PrincipalAxes.of(
        compute_moments(
            brute.standardize(np.array([[0.0, 3], [1, 1], [2, 2]])), [0, 0, 0]
        )
    )
    np.testing.assert_allclose(axes.axes, np.array([[1, 1], [-1, 1]]) / np.sqrt(2))
    with pytest.raises(ValueError, match="3 of 2 components"):
        axes.leading(3)


def test_r2_is_none_for_constant_label():
    moments = compute_moments([1, 2, 4], [0.1, 0.1, 0.1])
    assert least_squares(moments).r2(moments) is None


@pytest.mark.parametrize(
    "fit",
    [
        least_squares,
        PrincipalAxes.of,
        penalty_grid,
        lambda moments: lasso(moments, 1.0),
    ],
)
def test_fit_raises_on_empty_input(fit):
    with pytest.raises(InsufficientRowsError):
        fit(Moments.empty(3))


def test_empty_fold_raises():
    moments_by_fold = {
        (fold,): compute_moments([fold], [1]) for fold in range(10) if fold != 4
    }
    with pytest.raises(InsufficientRowsError, match="fold 4"):
        FoldMoments(("fold",), moments_by_fold, 2).folds("fold")


def test_selects_first_candidate_within_tolerance():
    assert select_first_within_tolerance({1: 103.0, 2: 100.05, 3: 100.0}, 1e-3) == 2
