"""Feature scaling, least squares, ridge regression and PCA, computed from aggregated moments."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column

from squadworth.functions.numbers import weighted_sum
from squadworth.functions.sql_text import double, quoted
from squadworth.operators.moments import Moments

# Directions with less than this fraction of the largest variance are treated as constant. Every complete
# one-hot encoded group has such a direction, because its columns sum to 1.
RANK_TOLERANCE = 1e-10


class InsufficientRowsError(ValueError):
    """Raised when a model or fold has too few rows for fitting or evaluation."""


def require_rows(
    rows: Moments, description: str = "the training set", minimum: int = 1
) -> Moments:
    """Return ``rows``, or raise ``InsufficientRowsError`` if the row count is below ``minimum``."""
    if rows.count < minimum:
        raise InsufficientRowsError(
            f"{description} has {rows.count} rows but needs at least {minimum}"
        )
    return rows


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature."""

    intercept: float
    weights: np.ndarray

    @classmethod
    def through_mean(cls, rows: Moments, weights: np.ndarray) -> LinearModel:
        """Build a model with the given weights and the optimal unpenalised intercept for ``rows``."""
        return cls(
            float(require_rows(rows).mean[-1] - rows.mean[:-1] @ weights), weights
        )

    def mse(self, rows: Moments) -> float:
        """Return the mean squared error on ``rows``."""
        residual_weights = np.append(self.weights, -1.0)
        bias = self.intercept + rows.mean @ residual_weights
        return float(
            max(residual_weights @ rows.scatter @ residual_weights, 0.0) / rows.count
            + bias**2
        )

    def rmse(self, rows: Moments) -> float | None:
        """Return the root mean squared error on ``rows``, or None if there are no rows."""
        return math.sqrt(self.mse(rows)) if rows.count else None

    def r2(self, rows: Moments) -> float | None:
        """Return the fraction of label variance explained by the model, or None if the label is constant."""
        total_sum_of_squares = rows.scatter[-1, -1]
        return (
            1 - self.mse(rows) * rows.count / total_sum_of_squares
            if total_sum_of_squares
            else None
        )

    def mean_prediction(self, rows: Moments) -> float:
        """Return the mean prediction for ``rows``."""
        return float(self.intercept + rows.mean[:-1] @ self.weights)

    def prediction(self, features: Sequence[str]) -> Column:
        """Return the unclipped prediction as a Spark expression, which is null if any feature is null."""
        return weighted_sum(features, self.weights, self.intercept)

    def terms(self, features: Sequence[str]) -> list[tuple[str, float]]:
        """Return the intercept and weights as (name, value) pairs."""
        return [
            ("intercept", self.intercept),
            *zip(features, (self.weights + 0.0).tolist(), strict=True),
        ]


@dataclass(frozen=True)
class Scaler:
    """Scales features to z-scores using the population standard deviation. Constant features become 0.

    MLlib's ``StandardScaler`` uses the sample standard deviation instead.
    """

    mean: np.ndarray
    factor: np.ndarray

    @classmethod
    def of(cls, rows: Moments) -> Scaler:
        """Fit a scaler that gives the features of ``rows`` zero mean and unit variance."""
        stddev = np.sqrt(np.diag(rows.scatter)[:-1] / max(rows.count, 1))
        return cls(
            rows.mean[:-1],
            np.divide(1, stddev, out=np.zeros_like(stddev), where=stddev > 0),
        )

    def scale(self, rows: Moments) -> Moments:
        """Return the moments of ``rows`` after feature scaling."""
        factor = np.append(self.factor, 1.0)
        mean = (rows.mean - np.append(self.mean, 0.0)) * factor
        return Moments(rows.count, mean, rows.scatter * np.outer(factor, factor))

    def unscale(self, model: LinearModel) -> LinearModel:
        """Convert a model on scaled features to the equivalent model on raw features."""
        weights = model.weights * self.factor
        return LinearModel(float(model.intercept - self.mean @ weights), weights)

    def scaled_sql(self, features: Sequence[str]) -> list[str]:
        """Return a SQL expression for each scaled feature."""
        return [
            f"({quoted(name)} - {double(mean)}) * {double(factor)}" if factor else "0D"
            for name, mean, factor in zip(features, self.mean, self.factor, strict=True)
        ]


def eigendecompose(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return eigenvalues in descending order and their eigenvectors (as columns), excluding constant directions."""
    eigenvalues, eigenvectors = np.linalg.eigh(scatter)
    has_variance = eigenvalues > RANK_TOLERANCE * eigenvalues.max(initial=0.0)
    eigenvectors[np.diag(scatter) == 0] = 0.0
    return eigenvalues[has_variance][::-1], eigenvectors[:, has_variance][:, ::-1]


def ridge(rows: Moments, alpha: float) -> LinearModel:
    """Minimise the sum of squared errors plus ``alpha`` times the sum of squared weights."""
    scatter = rows.scatter[:-1, :-1]
    scale = Scaler.of(rows).factor
    # The weights lie in the span of the directions with nonzero variance. Find these in scaled units, so that
    # an indicator's small variance isn't treated as zero next to that of stadium capacity.
    _, eigenvectors = eigendecompose(scatter * np.outer(scale, scale))
    basis = (
        np.linalg.qr(eigenvectors * np.sqrt(np.diag(scatter))[:, None]).Q
        * (scale > 0)[:, None]
    )
    regularised_gram = basis.T @ scatter @ basis + alpha * np.eye(basis.shape[1])
    return LinearModel.through_mean(
        rows, basis @ np.linalg.solve(regularised_gram, rows.scatter[-1, :-1] @ basis)
    )


def least_squares(rows: Moments) -> LinearModel:
    """Minimise the sum of squared errors, returning the minimum-norm solution if the design matrix is singular.

    Features must be on similar scales, because the rank tolerance is relative to the largest variance.
    """
    eigenvalues, eigenvectors = eigendecompose(rows.scatter[:-1, :-1])
    return LinearModel.through_mean(
        rows, eigenvectors @ (rows.scatter[-1, :-1] @ eigenvectors / eigenvalues)
    )


def fit_unscaled_least_squares(rows: Moments) -> LinearModel:
    """Fit least squares on the z-scores of features in any units, and return weights in the original units."""
    scaler = Scaler.of(rows)
    return scaler.unscale(least_squares(scaler.scale(rows)))


def column_r_squared(scatter: np.ndarray, target_index: int) -> float | None:
    """Return the R squared from regressing one column on all the others, or None if that column is constant."""
    order = [*(i for i in range(len(scatter)) if i != target_index), target_index]
    moments = Moments(1, np.zeros(len(scatter)), scatter).select(order)
    return least_squares(moments).r2(moments)


@dataclass(frozen=True)
class PrincipalAxes:
    """Principal axes of the features (as columns), in descending order of sample variance."""

    mean: np.ndarray
    variances: np.ndarray
    axes: np.ndarray

    @classmethod
    def of(cls, rows: Moments) -> PrincipalAxes:
        """Compute the principal axes of ``rows``."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            require_rows(rows).scatter[:-1, :-1] / max(rows.count - 1, 1)
        )
        return cls.signed(rows.mean[:-1], eigenvalues[::-1], eigenvectors[:, ::-1])

    @classmethod
    def signed(
        cls, mean: np.ndarray, eigenvalues: np.ndarray, eigenvectors: np.ndarray
    ) -> PrincipalAxes:
        """Build axes from eigenvectors, flipping signs so that each one's first largest loading is positive."""
        max_loading_indices = np.isclose(
            abs(eigenvectors), abs(eigenvectors).max(axis=0), rtol=0, atol=1e-9
        ).argmax(axis=0)
        signs = np.sign(eigenvectors[max_loading_indices, np.arange(len(eigenvalues))])
        return cls(
            mean,
            np.where(eigenvalues > RANK_TOLERANCE * eigenvalues[0], eigenvalues, 0.0),
            eigenvectors * signs + 0.0,
        )

    def leading(self, count: int) -> np.ndarray:
        """Return the first ``count`` axes. Zero-variance axes are zeroed out because their scores would be noise."""
        if not 0 < count <= len(self.variances):
            raise ValueError(f"cannot take {count} of {len(self.variances)} components")
        return (self.axes * (self.variances > 0))[:, :count]

    def project(self, rows: Moments, count: int) -> Moments:
        """Return the moments of the first ``count`` component scores of ``rows`` and the label."""
        projection = np.zeros((len(rows.mean), count + 1))
        projection[:-1, :-1], projection[-1, -1] = self.leading(count), 1.0
        centred_mean = rows.mean - np.append(self.mean, 0.0)
        return Moments(
            rows.count,
            centred_mean @ projection,
            projection.T @ rows.scatter @ projection,
        )

    def regression(self, rows: Moments, count: int) -> LinearModel:
        """Fit least squares on the first ``count`` components and map the weights back to the original features."""
        return LinearModel.through_mean(
            rows, self.leading(count) @ least_squares(self.project(rows, count)).weights
        )

    def regressions(self, rows: Moments) -> list[LinearModel]:
        """Fit ``regression`` for every component count from 1. Well-conditioned fits share one factorization."""
        scatter = self.project(rows, len(self.variances)).scatter
        rank = max(1, np.count_nonzero(self.variances))

        def is_nearly_singular(count: int) -> bool:
            eigenvalues = np.linalg.eigvalsh(scatter[:count, :count])
            return eigenvalues[0] <= 100 * RANK_TOLERANCE * eigenvalues[-1]

        n_independent = bisect_left(range(1, rank + 1), True, key=is_nearly_singular)
        whitening = np.linalg.inv(
            np.linalg.cholesky(scatter[:n_independent, :n_independent])
        )
        weights_by_count = np.cumsum(
            whitening * (whitening @ scatter[:n_independent, -1])[:, None], axis=0
        )
        models = [
            LinearModel.through_mean(rows, weights)
            for weights in weights_by_count @ self.axes[:, :n_independent].T
        ]
        models += [
            self.regression(rows, count) for count in range(n_independent + 1, rank + 1)
        ]
        return models + models[-1:] * (len(self.variances) - rank)
