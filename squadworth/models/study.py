"""Compare four regression models on a single train/test split of the training matrix."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, partial
from statistics import fmean

from pyspark.sql import Column, DataFrame

from squadworth.functions.sql_text import quoted
from squadworth.functions.vectors import FeaturePacking
from squadworth.layout import FEATURES, LABEL, PREDICTION
from squadworth.models.linear import LinearModel, PrincipalAxes, Scaler, least_squares
from squadworth.models.projection import with_component_scores
from squadworth.models.validation import (
    FOLD_COUNTS,
    Fold,
    FoldMoments,
    TunedModel,
    fold_errors,
    tune_lasso,
    tune_ridge_per_subset,
)
from squadworth.operators.moments import Moments, collect_moments
from squadworth.operators.splits import IS_TEST, IS_TRAIN, TEST, TRAIN
from squadworth.runtime import compute_in_tasks

# The 30 features have rank at most 27, because each of the three one-hot groups keeps all its levels.
DEFAULT_COMPONENTS = 27
# Above this feature count, the hundreds of fits per fold outweigh the overhead of launching a Spark task.
FEW_FEATURES = 64

SCALE_PER_SPLIT = "own"
LINEAR = "Linear Regression"
LASSO = "Lasso Regression"
RIDGE = "Ridge Regression"
PCR = "PCR"


class Study:
    """Compare OLS, lasso, ridge and principal component regression (PCR) on rows with a ``split`` column.

    The constructor runs one Spark aggregation, grouped by ``split`` and, if present, ``fold`` and
    ``inner_fold``. The thousands of fits in nested cross-validation reuse its result. Only ridge tuning and
    the methods that return a DataFrame rescan ``rows``, so materialize the input when using those.

    The scaler and principal axes are fitted once on the full training set, not per fold. ``scale_test_by``
    selects whether the test set is scaled with its ``own`` statistics or those of the ``train`` split.

    If ``packing`` is given, fitting and evaluation read the packed columns instead of one column per feature.
    Only the methods that return a DataFrame or Column then require the individual feature columns.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str] = FEATURES,
        label: str = LABEL,
        components: int = DEFAULT_COMPONENTS,
        scale_test_by: str = SCALE_PER_SPLIT,
        packing: FeaturePacking | None = None,
    ):
        if scale_test_by not in (SCALE_PER_SPLIT, TRAIN):
            raise ValueError(
                f"scale_test_by must be {SCALE_PER_SPLIT!r} or {TRAIN!r}, not {scale_test_by!r}"
            )
        self.rows = rows
        self.features = tuple(features)
        self.label = label
        self.components = components
        self._packing = packing or FeaturePacking(self.features)

        fold_columns = tuple(name for name in FOLD_COUNTS if name in rows.columns)
        groups = collect_moments(
            rows,
            [*self._packing.columns, label],
            ["split", *fold_columns],
            self._packing.unpack,
        )
        empty_moments = Moments.empty(len(features) + 1)
        train_groups = {
            key[1:]: moments for key, moments in groups.items() if key[0] == TRAIN
        }
        self.unscaled_test = sum(
            (moments for key, moments in groups.items() if key[0] == TEST),
            empty_moments,
        )

        self.train_scaler = Scaler.of(sum(train_groups.values(), empty_moments))
        self.test_scaler = (
            Scaler.of(self.unscaled_test)
            if scale_test_by == SCALE_PER_SPLIT
            else self.train_scaler
        )
        scaled_groups = {
            key: self.train_scaler.scale(moments)
            for key, moments in train_groups.items()
        }
        self.folded = FoldMoments(fold_columns, scaled_groups, len(empty_moments.mean))
        self.train = self.folded.total
        self.test = self.test_scaler.scale(self.unscaled_test)

    @property
    def pcr_name(self) -> str:
        """The display name of the PCR model, including the current number of ``components``."""
        return f"{PCR} ({self.components} components)"

    @cached_property
    def folds(self) -> list[Fold]:
        """The ten cross-validation folds shared by all models."""
        return self.folded.folds("fold")

    @cached_property
    def axes(self) -> PrincipalAxes:
        """Principal axes of the scaled training features."""
        return PrincipalAxes.of(self.train)

    @cached_property
    def linear(self) -> LinearModel:
        """The OLS model fitted on the full training set."""
        return least_squares(self.train)

    @cached_property
    def lasso(self) -> TunedModel:
        """The lasso model tuned on the full training set."""
        return tune_lasso(self.folded)

    @cached_property
    def ridge(self) -> TunedModel:
        """The ridge model tuned on the full training set."""
        return self._tune_ridges({None: self.train})[None]

    @cached_property
    def nested_lassos(self) -> list[TunedModel]:
        """One lasso model per outer fold, tuned on the remaining folds."""
        return [tune_lasso(fold.rest) for fold in self.folds]

    @cached_property
    def nested_ridges(self) -> list[TunedModel]:
        """One ridge model per outer fold, tuned on the remaining folds. Also caches ``ridge`` in the same pass."""
        tuned = self._tune_ridges(
            {None: self.train} | {fold.number: fold.rest.total for fold in self.folds}
        )
        self.ridge = tuned.pop(None)
        return list(tuned.values())

    def models(self) -> dict[str, LinearModel]:
        """Return the four models fitted on the full training set, with coefficients for the scaled features."""
        pcr = self.axes.regression(self.train, self.components)
        return {
            LINEAR: self.linear,
            LASSO: self.lasso.model,
            RIDGE: self.ridge.model,
            self.pcr_name: pcr,
        }

    def untuned_fold_errors(self) -> dict[str, list[float]]:
        """Return the per-fold RMSE for OLS and PCR."""
        fit_pcr = partial(self.axes.regression, count=self.components)
        return {
            LINEAR: fold_errors(self.folds, least_squares),
            self.pcr_name: fold_errors(self.folds, fit_pcr),
        }

    def nested_fold_errors(self) -> dict[str, list[float]]:
        """Return the per-fold RMSE for lasso and ridge, using nested cross-validation."""
        lasso_errors = self._per_fold(
            lambda fold: [tune_lasso(fold.rest).model.rmse(fold.held_out)]
        )
        ridge_errors = (
            tuned.model.rmse(fold.held_out)
            for fold, tuned in zip(self.folds, self.nested_ridges)
        )
        return {LASSO: [error for (error,) in lasso_errors], RIDGE: list(ridge_errors)}

    def fold_errors(self) -> dict[str, list[float]]:
        """Return the per-fold RMSE for all four models."""
        return self.untuned_fold_errors() | self.nested_fold_errors()

    def component_errors(self) -> dict[int, float]:
        """Return the cross-validated RMSE of PCR for each number of components."""
        fit_pcrs = self.axes.regressions
        by_fold = self._per_fold(
            lambda fold: [
                model.rmse(fold.held_out) for model in fit_pcrs(fold.rest.total)
            ]
        )
        return {count: fmean(errors) for count, errors in enumerate(zip(*by_fold), 1)}

    def test_prediction(self, model: LinearModel) -> Column:
        """Build the prediction expression that applies ``model`` to unscaled test features."""
        return self.test_scaler.unscale(model).prediction(self.features)

    def test_predictions(self, keep_cols: Sequence[str]) -> DataFrame:
        """Return one row per test row and ``model``, with ``keep_cols``, the label and the prediction."""
        predictions = [
            self.test_prediction(model).alias(name)
            for name, model in self.models().items()
        ]
        return self.rows.filter(IS_TEST).unpivot(
            [*keep_cols, self.label], predictions, "model", PREDICTION
        )

    def scaled_rows(self, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols``, ``split``, the scaled features and the label for every row."""
        train_exprs = self.train_scaler.scaled_sql(self.features)
        test_exprs = self.test_scaler.scaled_sql(self.features)
        scaled_exprs = (
            f"if({IS_TRAIN}, {train_sql}, {test_sql}) AS {quoted(name)}"
            for name, train_sql, test_sql in zip(self.features, train_exprs, test_exprs)
        )
        return self.rows.selectExpr(
            *keep_cols, "split", *scaled_exprs, quoted(self.label)
        )

    def component_scores(self, keep_cols: Sequence[str], count: int) -> DataFrame:
        """Return ``keep_cols``, ``split`` and scores on the training set's first ``count`` principal components."""
        scaled_df = self.scaled_rows(keep_cols).drop(self.label)
        return with_component_scores(
            scaled_df, self.features, self.axes.mean, self.axes.leading(count)
        )

    def _per_fold(
        self, compute_metrics: Callable[[Fold], list[float]]
    ) -> list[list[float]]:
        folds = self.folds
        if len(self.features) <= FEW_FEATURES:
            return list(map(compute_metrics, folds))
        return compute_in_tasks(
            self.rows.sparkSession,
            lambda fold_id: compute_metrics(folds[fold_id]),
            len(folds),
        )

    def _tune_ridges(
        self, subsets: dict[int | None, Moments]
    ) -> dict[int | None, TunedModel]:
        columns = [*self._packing.columns, self.label]
        return tune_ridge_per_subset(
            self.rows.filter(IS_TRAIN),
            columns,
            self.train_scaler,
            subsets,
            derive=self._packing.unpack,
        )
