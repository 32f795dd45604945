"""Lasso regression, which minimises half the mean squared error plus ``alpha`` times the L1 norm of the weights.

One-hot encoded groups make the design matrix singular, so gradient methods such as MLlib's stop thousands
of euros short of the optimum. An active-set method (Osborne, Presnell and Turlach, 2000) reaches it
exactly in a few small linear solves.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from squadworth.models.linear import LinearModel, Scaler, require_rows
from squadworth.operators.moments import Moments

# Tuning searches 100 log-spaced penalties, down to a thousandth of the largest useful one.
GRID_STEPS = 100
GRID_SPAN = 1000.0

MAX_STEPS_PER_FEATURE = 100


def penalty_grid(
    rows: Moments, steps: int = GRID_STEPS, span: float = GRID_SPAN
) -> np.ndarray:
    """Return descending log-spaced penalties, starting at the smallest one that sets every weight to zero."""
    alpha_max = abs(require_rows(rows).scatter[-1, :-1]).max() / rows.count
    return alpha_max * span ** -np.linspace(0, 1, steps)


def lasso_path(rows: Moments, alphas: Sequence[float]) -> np.ndarray:
    """Return exact weights, one row per penalty. Solves are warm-started, so descending penalties are fastest."""
    problem = _LassoProblem(require_rows(rows))
    alphas = np.asarray(alphas, float)
    path = [np.zeros(len(problem.target))]
    while len(remaining := alphas[len(path) - 1 :]):
        path.extend(problem.follow(problem.minimise(remaining[0], path[-1]), remaining))
    return np.array(path[1:]) * problem.scale


def lasso(rows: Moments, alpha: float) -> LinearModel:
    """Fit the lasso exactly for a single penalty."""
    return LinearModel.through_mean(rows, lasso_path(rows, [alpha])[0])


def lasso_objective(model: LinearModel, rows: Moments, alpha: float) -> float:
    """Evaluate the lasso objective for ``model`` on ``rows``."""
    return model.mse(rows) / 2 + alpha * float(abs(model.weights).sum())


class _LassoProblem:
    """The lasso on scaled features, which keep its equations well conditioned. Penalties are scaled to match."""

    def __init__(self, rows: Moments):
        scaler = Scaler.of(rows)
        covariance = scaler.scale(rows).scatter / rows.count
        self.scale = scaler.factor
        self.gram = covariance[:-1, :-1]
        self.target = covariance[-1, :-1]
        self.tolerance = 1e-11 * abs(self.target).max()
        # With collinear features, this tiny ridge term makes a step follow the null space until a weight reaches zero.
        self.curvature = self.gram + 1e-13 * np.eye(len(self.gram))

    def minimise(self, alpha: float, initial_weights: np.ndarray) -> np.ndarray:
        """Solve exactly on the active set, dropping weights that change sign and adding others one at a time."""
        weights = initial_weights.copy()
        signs = np.sign(initial_weights)
        penalties = alpha * self.scale
        for _ in range(MAX_STEPS_PER_FEATURE * len(weights)):
            neg_gradient = self.target - self.gram @ weights
            if (
                abs(neg_gradient - penalties * signs) * abs(signs)
            ).max() <= self.tolerance:
                kkt_violations = (abs(neg_gradient) - penalties) * (signs == 0)
                entering = kkt_violations.argmax()
                if kkt_violations[entering] <= self.tolerance:
                    return weights
                signs[entering] = np.sign(neg_gradient[entering])
            step = self._response(neg_gradient - penalties * signs, signs)
            zero_crossings = ((weights + step) * signs < 0).nonzero()[0]
            if len(zero_crossings) == 0:
                weights += step
            else:
                step_sizes = -weights[zero_crossings] / step[zero_crossings]
                weights += step_sizes.min() * step
                leaving = zero_crossings[step_sizes.argmin()]
                weights[leaving] = signs[leaving] = 0.0
        raise ArithmeticError("the lasso did not converge")

    def follow(self, weights: np.ndarray, alphas: np.ndarray) -> np.ndarray:
        """Return ``weights``, the solution for ``alphas[0]``, and later solutions on the same linear path segment."""
        signs = np.sign(weights)
        extrapolated = weights + (alphas[0] - alphas)[:, None] * self._response(
            self.scale * signs, signs
        )
        is_dual_feasible = (
            abs(self.target - extrapolated @ self.gram)
            <= alphas[:, None] * self.scale + self.tolerance
        )
        is_optimal = (is_dual_feasible & (np.sign(extrapolated) == signs)).all(axis=1)
        return (
            extrapolated
            if is_optimal.all()
            else extrapolated[: max(is_optimal.argmin(), 1)]
        )

    def _response(self, neg_gradient: np.ndarray, signs: np.ndarray) -> np.ndarray:
        """Return the Newton step for ``neg_gradient``, restricted to the active set."""
        active = signs.nonzero()[0]
        step = np.zeros(len(signs))
        step[active] = np.linalg.solve(
            self.curvature[active][:, active], neg_gradient[active]
        )
        return step
