"""Matrix-free regression and PCA solvers that only require products with the covariance matrix.

Memory usage is linear rather than quadratic in the number of features.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np

from squadworth.functions.draws import SEED
from squadworth.models.linear import LinearModel, PrincipalAxes
from squadworth.models.sparse import SparseMoments

MatVec = Callable[[np.ndarray], np.ndarray]

MAX_STEPS = 200_000
TOLERANCE = 1e-12
# Lasso stopping criteria, both required: the optimality gap relative to the objective, and the norm of the
# KKT residual relative to that of the penalties.
OBJECTIVE_TOLERANCE = 1e-6
BALANCE_TOLERANCE = 1e-3
# After this many iterations without a sign change, the non-zero weights are treated as the lasso's active set.
CONVERGENCE_STEPS = 400
POWER_ITERATIONS = 30
SPARE_AXES, AXIS_TOLERANCE = 8, 1e-8


def sparse_ridge(rows: SparseMoments, penalties: np.ndarray | float) -> LinearModel:
    """Fit ridge regression, minimising the sum of squared errors plus each squared weight times its penalty."""
    ridge_diagonal = np.broadcast_to(penalties / rows.count, rows.variance.shape)
    scale = np.divide(
        1,
        np.sqrt(rows.variance + ridge_diagonal),
        out=np.zeros(len(ridge_diagonal)),
        where=rows.variance > 0,
    )
    return _solve_linear_model(
        rows,
        scale,
        lambda weights: rows.times(weights) + ridge_diagonal * weights,
        TOLERANCE,
    )


def fit_sparse_least_squares(rows: SparseMoments) -> LinearModel:
    """Fit least squares. For a singular design, choose the solution with minimum-norm standardised weights."""
    return _solve_linear_model(rows, rows.scale, rows.times, 100 * TOLERANCE)


def sparse_lasso(rows: SparseMoments, alpha: float) -> LinearModel:
    """Fit lasso regression, minimising half the mean squared error plus ``alpha`` times the L1 norm of the weights.

    FISTA (Beck and Teboulle, 2009) with adaptive restarts identifies the active set. Its momentum maintains progress
    along the low-curvature directions caused by nested indicators, where coordinate descent stalls.
    Whenever the signs stabilise, and again at convergence, conjugate gradients solve the active-set equations.
    """
    if not alpha:
        return fit_sparse_least_squares(rows)
    return rows.model(_LassoProblem(rows, alpha).minimum() * rows.scale)


def fit_sparse_principal_axes(rows: SparseMoments, count: int) -> PrincipalAxes:
    """Compute the first ``count`` principal axes with LOBPCG (Knyazev, 2001)."""
    block_size = min(count + SPARE_AXES, len(rows.mean))
    subspace = np.random.default_rng(SEED).standard_normal((len(rows.mean), block_size))
    for _ in range(MAX_STEPS // (3 * block_size)):
        basis = np.linalg.qr(subspace).Q
        cov_basis = rows.times(np.ascontiguousarray(basis.T)).T
        eigenvalues, eigenvectors = (
            array[..., ::-1][..., :block_size]
            for array in np.linalg.eigh(basis.T @ cov_basis)
        )
        axes = basis @ eigenvectors
        residuals = cov_basis @ eigenvectors - axes * eigenvalues
        if abs(residuals[:, :count]).max() <= AXIS_TOLERANCE * eigenvalues[0]:
            sample_variances = eigenvalues[:count] * rows.count / max(rows.count - 1, 1)
            return PrincipalAxes.signed(rows.mean, sample_variances, axes[:, :count])
        subspace = np.hstack(
            [axes, residuals, basis[:, block_size:] @ eigenvectors[block_size:]]
        )
    raise ArithmeticError("the principal axes did not converge")


class _LassoProblem:
    """Lasso problem on scaled features. ``neg_grad`` denotes the negative gradient of the squared-error loss."""

    def __init__(self, rows: SparseMoments, alpha: float):
        self._rows, self._scale = rows, rows.scale
        self._target, self._penalties = (
            rows.with_label * self._scale,
            alpha * self._scale,
        )

    def minimum(self) -> np.ndarray:
        """Return the optimal weights for the scaled features."""
        weights = np.zeros(len(self._target))
        neg_grad = self._target
        if self._is_minimum(weights, neg_grad):
            return weights
        lookahead = weights
        lookahead_neg_grad = neg_grad
        step_size = 1 / self._greatest_curvature()
        momentum_steps = 0
        stable_steps = 0
        for _ in range(MAX_STEPS):
            new_weights = _soft_threshold(
                lookahead + step_size * lookahead_neg_grad, step_size * self._penalties
            )
            momentum_steps = (
                momentum_steps + 1
                if _dot(lookahead - new_weights, new_weights - weights) <= 0
                else 0
            )
            stable_steps = (
                stable_steps + 1
                if np.array_equal(np.sign(new_weights), np.sign(weights))
                else 0
            )
            if stable_steps == CONVERGENCE_STEPS:
                new_weights = self._on_active_set(new_weights)
                momentum_steps = 0
                stable_steps = 0
            new_neg_grad = self._target - self._times(new_weights)
            momentum = momentum_steps / (momentum_steps + 3)
            if self._is_minimum(new_weights, new_neg_grad):
                refined = self._on_active_set(new_weights)
                return (
                    refined
                    if self._is_minimum(refined, self._target - self._times(refined))
                    else new_weights
                )
            lookahead = new_weights + momentum * (new_weights - weights)
            lookahead_neg_grad = new_neg_grad + momentum * (new_neg_grad - neg_grad)
            weights, neg_grad = new_weights, new_neg_grad
        raise ArithmeticError("the lasso did not converge")

    def _times(self, vector: np.ndarray) -> np.ndarray:
        return self._scale * self._rows.times(self._scale * vector)

    def _greatest_curvature(self) -> float:
        """Estimate the largest eigenvalue, with a safety margin because power iteration converges from below."""
        vector = np.random.default_rng(SEED).standard_normal(len(self._target))
        for _ in range(POWER_ITERATIONS):
            vector = self._times(vector / _norm(vector))
        return 1.1 * _norm(vector)

    def _on_active_set(self, initial_weights: np.ndarray) -> np.ndarray:
        """Optimise the active weights with their signs fixed, stopping at the first zero crossing, if any."""
        signs = np.sign(initial_weights)
        weights = initial_weights
        kkt_residual = (
            abs(signs) * (self._target - self._times(initial_weights))
            - signs * self._penalties
        )
        deltas = _conjugate_gradients(
            lambda vector: abs(signs) * self._times(vector),
            kkt_residual,
            BALANCE_TOLERANCE,
        )
        for delta in islice(deltas, 10 * CONVERGENCE_STEPS):
            step = initial_weights + delta - weights
            if (crosses_zero := (weights + step) * signs < 0).any():
                weights = (
                    weights + (-weights[crosses_zero] / step[crosses_zero]).min() * step
                )
                return np.where(
                    weights * signs > TOLERANCE * abs(initial_weights), weights, 0.0
                )
            weights = weights + step
        return weights

    def _is_minimum(self, weights: np.ndarray, neg_grad: np.ndarray) -> bool:
        """Check convergence. By convexity, KKT residual times distance to the optimum bounds the optimality gap."""
        kkt_residual = np.where(
            weights == 0,
            _soft_threshold(neg_grad, self._penalties),
            neg_grad - np.sign(weights) * self._penalties,
        )
        objective = (
            self._rows.label_variance - _dot(weights, self._target + neg_grad)
        ) / 2
        objective += _dot(self._penalties, abs(weights))
        kkt_violation = _norm(kkt_residual) - TOLERANCE / 10 * _norm(self._target)
        satisfies_kkt = kkt_violation <= BALANCE_TOLERANCE * _norm(self._penalties)
        return satisfies_kkt and kkt_violation * _norm(
            weights
        ) <= OBJECTIVE_TOLERANCE * max(objective, 0)


def _solve_linear_model(
    rows: SparseMoments, scale: np.ndarray, matvec: MatVec, tolerance: float
) -> LinearModel:
    """Fit a model by solving ``matvec(weights) = rows.with_label``, using ``scale`` for diagonal preconditioning."""
    solution = np.zeros(len(scale))
    rhs = scale * rows.with_label
    iterations = 0
    for solution in _conjugate_gradients(
        lambda vector: scale * matvec(scale * vector), rhs, tolerance
    ):
        if (iterations := iterations + 1) > MAX_STEPS:
            raise ArithmeticError("the regression did not converge")
    return rows.model(scale * solution)


def _conjugate_gradients(
    matvec: MatVec, rhs: np.ndarray, tolerance: float
) -> Iterator[np.ndarray]:
    """Yield conjugate gradient iterates for ``matvec(x) = rhs`` until the relative residual is within ``tolerance``."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    residual_sq = initial_residual_sq = _dot(rhs, rhs)
    while residual_sq > tolerance**2 * initial_residual_sq:
        product = matvec(direction)
        step_size = residual_sq / max(
            _dot(direction, product), 1e-15 * _dot(direction, direction)
        )
        yield (solution := solution + step_size * direction)
        residual = residual - step_size * product
        residual_sq, prev_residual_sq = _dot(residual, residual), residual_sq
        direction = residual + residual_sq / prev_residual_sq * direction


def _soft_threshold(values: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    return values - values.clip(-threshold, threshold)


def _dot(x: np.ndarray, y: np.ndarray) -> float:
    """Compute the dot product without BLAS, whose threading overhead dominates for vectors this short."""
    return float(np.einsum("i,i", x, y))


def _norm(vector: np.ndarray) -> float:
    return math.sqrt(_dot(vector, vector))
