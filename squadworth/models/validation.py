"""Cross-validation and regularization tuning using per-fold moments aggregated by Spark."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from statistics import fmean
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from squadworth.models.lasso import lasso, lasso_path, penalty_grid
from squadworth.models.linear import (
    LinearModel,
    Scaler,
    least_squares,
    require_rows,
    ridge,
    eigendecompose,
)
from squadworth.operators.moments import BlockFunction, Moments, sum_over_rows
from squadworth.operators.splits import FOLDS, INNER_FOLDS

FOLD_COUNTS = {"fold": FOLDS, "inner_fold": INNER_FOLDS}

# Candidate ridge penalties for leave-one-out cross-validation.
RIDGE_ALPHAS = (0.1, 1.0, 10.0)

FitFunction = Callable[[Moments], LinearModel]


class TunedModel(NamedTuple):
    """A model refitted with the best alpha, along with that alpha and its validation MSE."""

    model: LinearModel
    alpha: float
    tuning_mse: float


class Fold(NamedTuple):
    """Moments of one fold's validation set (``held_out``) and training set (``rest``)."""

    number: int
    held_out: Moments
    rest: FoldMoments


@dataclass(frozen=True)
class FoldMoments:
    """Moments of a dataset, grouped by the fold numbers in ``columns``."""

    columns: tuple[str, ...]
    cells: Mapping[tuple, Moments]
    width: int

    @cached_property
    def total(self) -> Moments:
        """The combined moments of all groups."""
        return sum(self.cells.values(), Moments.empty(self.width))

    def folds(self, column: str) -> list[Fold]:
        """Split into folds by ``fold`` or ``inner_fold``. Raise if any fold is empty."""
        if column not in self.columns:
            raise ValueError(f"the rows have no {column} column")
        col_idx = self.columns.index(column)

        def get_subset(fold_id: int, in_fold: bool) -> FoldMoments:
            groups = {
                key: moments
                for key, moments in self.cells.items()
                if (key[col_idx] == fold_id) == in_fold
            }
            return FoldMoments(self.columns, groups, self.width)

        return [
            Fold(
                fold_id,
                require_rows(get_subset(fold_id, True).total, f"{column} {fold_id}"),
                get_subset(fold_id, False),
            )
            for fold_id in range(FOLD_COUNTS[column])
        ]


def fold_errors(folds: Sequence[Fold], fit: FitFunction) -> list[float]:
    """Return each fold's RMSE for a model fitted on the remaining folds."""
    return [fit(fold.rest.total).rmse(fold.held_out) for fold in folds]


def cross_validate(folds: Sequence[Fold], fit: FitFunction) -> float:
    """Return the unweighted mean of the per-fold RMSEs. This is not the pooled RMSE across all folds."""
    return fmean(fold_errors(folds, fit))


def make_ols_fitter(feature_indices: Sequence[int]) -> FitFunction:
    """Return a function that fits OLS using only the features at ``feature_indices``."""

    def fit(moments: Moments) -> LinearModel:
        weights = np.zeros(len(moments.mean) - 1)
        weights[list(feature_indices)] = least_squares(
            moments.select([*feature_indices, len(weights)])
        ).weights
        return LinearModel.through_mean(moments, weights)

    return fit


def compute_lasso_cv_curve(fold_moments: FoldMoments) -> tuple[np.ndarray, np.ndarray]:
    """Return the alpha grid and the MSE for each alpha, averaged over the inner folds."""
    alphas = penalty_grid(fold_moments.total)

    def compute_path_mse(fold: Fold) -> np.ndarray:
        train, held_out = fold.rest.total, fold.held_out
        residual_weights = np.column_stack(
            [lasso_path(train, alphas), -np.ones(len(alphas))]
        )
        bias = residual_weights @ (held_out.mean - train.mean)
        return (residual_weights @ held_out.scatter * residual_weights).sum(
            axis=1
        ) / held_out.count + bias**2

    return alphas, np.mean(
        [compute_path_mse(fold) for fold in fold_moments.folds("inner_fold")], axis=0
    )


def tune_lasso(fold_moments: FoldMoments) -> TunedModel:
    """Fit a lasso model with the alpha that minimizes inner-fold MSE. Ties go to the larger alpha."""
    alpha, mse = _select_best_alpha(*compute_lasso_cv_curve(fold_moments))
    return TunedModel(lasso(fold_moments.total, alpha), alpha, mse)


def tune_ridge_per_subset(
    df: DataFrame,
    columns: Sequence[str],
    scaler: Scaler,
    subsets: Mapping[int | None, Moments],
    alphas: Sequence[float] = RIDGE_ALPHAS,
    derive: BlockFunction = np.asarray,
) -> dict[int | None, TunedModel]:
    """Fit a ridge model per subset with the alpha that minimizes leave-one-out MSE. Ties go to the larger alpha.

    ``subsets`` maps each fold number to the scaled moments of ``df`` excluding that fold, and None to those
    of all rows. A row's leave-one-out error is ``residual / (1 - leverage)``, so a single Spark pass gives
    the exact MSE for every subset and alpha without refitting. ``derive`` optionally converts the leading
    columns of each block of rows into features first.
    """
    num_features = len(scaler.mean)
    fits = {fold: _RidgeFits.of(subset, alphas) for fold, subset in subsets.items()}
    fold_column = ["fold"] if any(fold is not None for fold in subsets) else []

    def sum_squared_errors(block: np.ndarray) -> np.ndarray:
        block = derive(block)
        scaled = (block[:, :num_features] - scaler.mean) * scaler.factor
        labels = block[:, num_features]
        sums = []
        for fold, fit in fits.items():
            in_subset = slice(None) if fold is None else block[:, -1] != fold
            sums.append(fit.leave_one_out_sums(scaled[in_subset], labels[in_subset]))
        return np.array(sums)

    sums = sum_over_rows(df, [*columns, *fold_column], sum_squared_errors).reshape(
        len(subsets), len(alphas)
    )
    best = (
        _select_best_alpha(alphas, errors / subset.count)
        for errors, subset in zip(sums, subsets.values())
    )
    return {
        fold: TunedModel(ridge(subsets[fold], alpha), alpha, mse)
        for fold, (alpha, mse) in zip(subsets, best)
    }


@dataclass(frozen=True)
class _RidgeFits:
    """Ridge fits for one dataset in its principal component basis, with one column per alpha."""

    rows: int
    mean: np.ndarray
    axes: np.ndarray
    shrinkage: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, moments: Moments, alphas: Sequence[float]) -> _RidgeFits:
        eigenvalues, axes = eigendecompose(
            require_rows(moments, minimum=2).scatter[:-1, :-1]
        )
        shrinkage = 1 / np.add.outer(eigenvalues, alphas)
        return cls(
            moments.count,
            moments.mean,
            axes,
            shrinkage,
            (moments.scatter[-1, :-1] @ axes)[:, None] * shrinkage,
        )

    def leave_one_out_sums(
        self, features: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        scores = (features - self.mean[:-1]) @ self.axes
        residuals = (labels - self.mean[-1])[:, None] - scores @ self.weights
        leverage = 1 / self.rows + scores**2 @ self.shrinkage
        return ((residuals / (1 - leverage)) ** 2).sum(axis=0)


def _select_best_alpha(
    alphas: Sequence[float], errors: Sequence[float]
) -> tuple[float, float]:
    alpha, error = min(zip(alphas, errors), key=lambda pair: (pair[1], -pair[0]))
    return float(alpha), float(error)
