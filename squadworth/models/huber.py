"""Linear regression with the Huber loss, which grows only linearly beyond a threshold in euros.

MLlib's Huber regression estimates a scale along with the weights, so it can't hold the threshold
fixed, and it needs one pass over the data per gradient step. This solver takes about five Newton steps.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from squadworth.models.linear import LinearModel, eigendecompose
from squadworth.models.study import Study
from squadworth.operators.moments import Moments, sum_over_rows
from squadworth.operators.splits import IS_TRAIN

THRESHOLD = 1_000_000.0
TOLERANCE = 1e-9
MAX_PASSES = 200

# Weights for the curvature from rows beyond the threshold. 1 gives iteratively reweighted least squares, which
# always descends; near 0 gives Newton's method, which is fast near the optimum. Each pass evaluates all of them.
DAMPINGS = (1.0, 0.1, 0.01, 1e-4)


class _LossEvaluation(NamedTuple):
    """The total loss and its derivatives at given coefficients for the whitened features and the intercept."""

    coefficients: np.ndarray
    count: float
    loss: float
    descent: np.ndarray
    near_curvature: np.ndarray
    far_curvature: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        eigenvalues, eigenvectors = eigendecompose(
            self.near_curvature + damping * self.far_curvature
        )
        return eigenvectors @ (self.descent @ eigenvectors / eigenvalues)


def fit_huber(study: Study, threshold: float = THRESHOLD) -> tuple[LinearModel, float]:
    """Fit a Huber regression on the study's scaled training rows and return the model and its mean loss.

    Starts from the least-squares solution. The study's rows are scanned once per step, so materialize them first.
    """
    whitening = _whitening_matrix(study.train)
    initial_coefficients = np.append(
        np.linalg.solve(whitening, study.linear.weights), study.linear.intercept
    )
    best = _select_best_candidate(study, whitening, threshold, [initial_coefficients])
    for _ in range(MAX_PASSES):
        steps = [best.step(damping) for damping in DAMPINGS]
        if best.descent @ steps[-1] <= TOLERANCE * best.loss:
            break
        candidate = _select_best_candidate(
            study, whitening, threshold, [best.coefficients + step for step in steps]
        )
        if candidate.loss >= best.loss:
            break
        best = candidate
    else:
        raise ArithmeticError(f"the robust fit did not converge in {MAX_PASSES} passes")
    return (
        LinearModel(float(best.coefficients[-1]), whitening @ best.coefficients[:-1]),
        best.loss / best.count,
    )


def _whitening_matrix(train_moments: Moments) -> np.ndarray:
    """Return the matrix that maps scaled features to uncorrelated features of equal variance.

    A single player with an extreme appearance count makes the five statistics nearly collinear. Without
    whitening, the solver would treat the differences between them as rounding error.
    """
    variances, axes = np.linalg.eigh(
        train_moments.scatter[:-1, :-1] / max(train_moments.count, 1)
    )
    return axes / np.sqrt(variances.clip(1e-14))


def _select_best_candidate(
    study: Study,
    whitening: np.ndarray,
    threshold: float,
    candidates: Sequence[np.ndarray],
) -> _LossEvaluation:
    """Evaluate all candidate coefficients in one Spark pass and return the evaluation with the lowest loss."""
    columns = [*study.features, study.label]
    n_columns = len(columns)
    mean = study.train_scaler.mean
    transform = study.train_scaler.factor[:, None] * whitening

    def evaluate_batch(batch: np.ndarray) -> np.ndarray:
        design = np.column_stack(
            [(batch[:, :-1] - mean) @ transform, np.ones(len(batch))]
        )
        gram = design.T @ design
        stats = []
        for coefficients in candidates:
            residuals = batch[:, -1] - design @ coefficients
            clipped = np.clip(residuals, -threshold, threshold)
            is_outlier = clipped != residuals
            outliers = design[is_outlier]
            outlier_curvature = (
                outliers.T * (clipped[is_outlier] / residuals[is_outlier]) @ outliers
            )
            loss = clipped @ (residuals - clipped / 2)
            stats += [
                [len(batch), loss],
                clipped @ design,
                (gram - outliers.T @ outliers).ravel(),
                outlier_curvature.ravel(),
            ]
        return np.concatenate(stats)

    sums = sum_over_rows(study.rows.filter(IS_TRAIN), columns, evaluate_batch).reshape(
        len(candidates), -1
    )
    best_index = sums[:, 1].argmin()
    (count, loss), descent, curvatures = np.split(sums[best_index], [2, 2 + n_columns])
    return _LossEvaluation(
        candidates[best_index],
        float(count),
        float(loss),
        descent,
        *curvatures.reshape(2, n_columns, n_columns),
    )
