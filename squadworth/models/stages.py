"""Reusable ``pyspark.ml`` estimators and models for arbitrary DataFrames and columns.

They can be used in a ``Pipeline`` or ``CrossValidator`` alongside MLlib stages and are persisted the same way.
Each departs from its MLlib counterpart where MLlib's behaviour would change the numerical results.

In addition to numeric columns, the scaler, PCA and regression stages accept one slots column (sparse feature indices)
as produced by the encoder. That column stays sparse, so a pipeline can have any number of indicators.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import (
    HasInputCols,
    HasLabelCol,
    HasOutputCol,
    HasPredictionCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, lit
from pyspark.sql.types import ArrayType, MapType

from squadworth.layout import indicator_name
from squadworth.models.lasso import lasso
from squadworth.models.linear import (
    LinearModel,
    PrincipalAxes,
    Scaler,
    ridge,
    fit_unscaled_least_squares,
)
from squadworth.models.projection import score_names, with_component_scores
from squadworth.models.sparse import (
    SparseMoments,
    slot_lookup_sql,
    slot_entries_sql,
    weighted_slot_sum,
)
from squadworth.models.sparse_solvers import (
    fit_sparse_principal_axes,
    sparse_lasso,
    fit_sparse_least_squares,
    sparse_ridge,
)
from squadworth.operators.encoding import fit_level_index, with_level_indices
from squadworth.operators.moments import Moments, total_moments
from squadworth.runtime import materialize

# Maps each penalty to its (dense, sparse) solvers. The sparse solver is used when there is a slots column.
SOLVERS = {
    "none": (
        lambda moments, _: fit_unscaled_least_squares(moments),
        lambda moments, _: fit_sparse_least_squares(moments),
    ),
    "ridge": (ridge, sparse_ridge),
    "lasso": (lasso, sparse_lasso),
}


def _make_param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc)


class _Stage(HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Base stage that takes params as keywords. Models store fitted state in params to reuse default persistence."""

    def __init__(self, **kwargs):
        super().__init__()
        self._set(**kwargs)

    def _inputs(self, df: DataFrame) -> tuple[list[str], str | None]:
        """Return the numeric input columns and the slots column, if any. Sparse features follow numeric ones."""
        slots_cols = [
            name
            for name in self.getInputCols()
            if isinstance(df.schema[name].dataType, ArrayType | MapType)
        ]
        if len(slots_cols) > 1:
            raise ValueError(
                f"only one of {slots_cols} can be an input; encode all text columns in one stage"
            )
        return [name for name in self.getInputCols() if name not in slots_cols], next(
            iter(slots_cols), None
        )

    def _moments(
        self, df: DataFrame, label_col: str | None = None
    ) -> Moments | SparseMoments:
        """Compute moments of the input columns and the label, using a constant placeholder if no label is given."""
        (numeric_cols, slots_col), df = self._inputs(df), df.withColumn(
            "_no_label", lit(0)
        )
        label_col = label_col or "_no_label"
        return (
            SparseMoments(df, numeric_cols, slots_col, label_col)
            if slots_col
            else total_moments(df, [*numeric_cols, label_col])
        )

    def _linear(self, df: DataFrame, intercept: float, weights: np.ndarray) -> Column:
        """Build an expression for ``intercept`` plus the weighted sum of the input features."""
        numeric_cols, slots_col = self._inputs(df)
        dense_sum = LinearModel(intercept, weights[: len(numeric_cols)]).prediction(
            numeric_cols
        )
        return (
            dense_sum + weighted_slot_sum(df, slots_col, weights[len(numeric_cols) :])
            if slots_col
            else dense_sum
        )


class IndicatorEncoder(_Stage, HasOutputCol, Estimator):
    """Replaces categorical columns with a one-hot encoding of all observed levels, in alphabetical order.

    No level is dropped. Levels are stored in a DataFrame, so cardinality is unlimited, and ``outputCol`` lists each
    row's active slots. With ``namedColumns``, each indicator also gets its own 0/1 column, which suits low cardinality.
    """

    namedColumns = _make_param(
        "namedColumns", "whether each indicator also gets a column of its own"
    )

    def __init__(
        self, outputCol: str = "indicator_slots", namedColumns: bool = False, **kwargs
    ):
        super().__init__(outputCol=outputCol, namedColumns=namedColumns, **kwargs)

    def _fit(self, dataset: DataFrame) -> IndicatorEncoderModel:
        levels_df = materialize(fit_level_index(dataset, self.getInputCols()))
        slots_by_name = {}
        for column, level, slot in (
            levels_df.orderBy("slot").collect()
            if self.getOrDefault(self.namedColumns)
            else ()
        ):
            name = indicator_name(column, level)
            # Spark column names are case-insensitive, so add a suffix to avoid collisions.
            slots_by_name[f"{name}#{slot}" if name in slots_by_name else name] = slot
        model = self._copyValues(IndicatorEncoderModel(namedSlots=slots_by_name))
        model.levels = levels_df
        return model


class IndicatorEncoderModel(_Stage, HasOutputCol, Model):
    """Fitted one-hot encoder. Null and unseen values get no slot, so all indicators for that column are 0."""

    namedSlots = _make_param("namedSlots", "the slot behind each named column")
    levels: DataFrame

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_cols = self.getInputCols()
        slots_col = self.getOutputCol()
        slots_by_name = self.getOrDefault(self.namedSlots)
        indicators = {
            name: array_contains(slots_col, slot).cast("bigint")
            for name, slot in slots_by_name.items()
        }
        return (
            with_level_indices(dataset, input_cols, self.levels, slots_col)
            .withColumns(indicators)
            .drop(*input_cols)
        )

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the levels as Parquet alongside the params."""
        return _LevelsWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader that loads the params and levels saved by ``write``."""
        return _LevelsReader(cls)


class _LevelsWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.levels.write.parquet(f"{path}/levels")


class _LevelsReader(DefaultParamsReader):
    def load(self, path: str) -> IndicatorEncoderModel:
        model = super().load(path)
        model.levels = self.sparkSession.read.parquet(f"{path}/levels")
        return model


class PopulationScaler(_Stage, Estimator):
    """Replaces numeric columns with z-scores using the population standard deviation. Constant columns become 0.

    A slots column becomes a map from slot to scaled value. Sparse features are not centred, since that would make
    them dense without changing regression predictions or component scores.
    """

    def _fit(self, dataset: DataFrame) -> PopulationScalerModel:
        moments = self._moments(dataset)
        scaler = (
            Scaler.of(moments)
            if isinstance(moments, Moments)
            else Scaler(moments.mean, moments.scale)
        )
        means = scaler.mean.tolist()
        factors = scaler.factor.tolist()
        return PopulationScalerModel(
            inputCols=self.getInputCols(), means=means, factors=factors
        )


class PopulationScalerModel(_Stage, Model):
    """Scales the input columns using statistics from the training data."""

    means = _make_param("means", "the mean of each feature")
    factors = _make_param("factors", "one over the deviation of each feature, or 0")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        numeric_cols, slots_col = self._inputs(dataset)
        means, factors = (
            np.array(self.getOrDefault(param)) for param in (self.means, self.factors)
        )
        scaled_exprs = dict(
            zip(
                numeric_cols,
                Scaler(
                    means[: len(numeric_cols)], factors[: len(numeric_cols)]
                ).scaled_sql(numeric_cols),
            )
        )
        if slots_col:
            entry_sql = f"struct(cell.key, cell.value * {slot_lookup_sql(factors[len(numeric_cols) :], 'cell.key')})"
            scaled_exprs[slots_col] = (
                f"map_from_entries(transform({slot_entries_sql(dataset, slots_col)}, cell -> {entry_sql}))"
            )
        return dataset.withColumns(
            {name: F.expr(expr) for name, expr in scaled_exprs.items()}
        )


class PrincipalComponents(_Stage, Estimator):
    """Replaces the inputs with ``k`` PCA scores (``pc_1``, ...). Unlike MLlib's, they are centred, with fixed signs."""

    k = _make_param("k", "number of components")

    def _fit(self, dataset: DataFrame) -> PrincipalComponentsModel:
        moments = self._moments(dataset)
        k = self.getOrDefault(self.k)
        pca = (
            PrincipalAxes.of(moments)
            if isinstance(moments, Moments)
            else fit_sparse_principal_axes(moments, k)
        )
        axes = pca.leading(k)
        return PrincipalComponentsModel(
            inputCols=self.getInputCols(), means=pca.mean.tolist(), axes=axes.tolist()
        )


class PrincipalComponentsModel(_Stage, Model):
    """Projects rows onto the principal axes of the training data."""

    means = _make_param("means", "the mean of each feature")
    axes = _make_param("axes", "one row of loadings per feature")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        means, axes = (
            np.array(self.getOrDefault(param)) for param in (self.means, self.axes)
        )
        if not self._inputs(dataset)[1]:
            return with_component_scores(dataset, self.getInputCols(), means, axes)
        scores = (self._linear(dataset, -means @ axis, axis) for axis in axes.T)
        return dataset.withColumns(dict(zip(score_names(axes.shape[1]), scores))).drop(
            *self.getInputCols()
        )


class ExactRegression(_Stage, HasLabelCol, HasPredictionCol, Estimator):
    """Fits least squares, ridge or lasso in one pass, with an exact solution even for a singular design matrix."""

    penalty = _make_param(
        "penalty",
        "'none', 'ridge' (on the summed errors) or 'lasso' (on half their mean)",
    )
    alpha = _make_param("alpha", "weight of the penalty")

    def __init__(self, penalty: str = "none", alpha: float = 1.0, **kwargs):
        super().__init__(penalty=penalty, alpha=alpha, **kwargs)

    def _fit(self, dataset: DataFrame) -> ExactRegressionModel:
        if (penalty := self.getOrDefault(self.penalty)) not in SOLVERS:
            raise ValueError(f"penalty must be one of {list(SOLVERS)}, not {penalty!r}")
        moments, (dense_solver, sparse_solver) = (
            self._moments(dataset, self.getLabelCol()),
            SOLVERS[penalty],
        )
        fitted = (dense_solver if isinstance(moments, Moments) else sparse_solver)(
            moments, self.getOrDefault(self.alpha)
        )
        return self._copyValues(
            ExactRegressionModel(
                intercept=fitted.intercept, weights=fitted.weights.tolist()
            )
        )


class ExactRegressionModel(_Stage, HasPredictionCol, Model):
    """Adds the prediction as a column expression."""

    intercept = _make_param("intercept", "the prediction where all inputs are 0")
    weights = _make_param("weights", "the weight of each feature")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        intercept = self.getOrDefault(self.intercept)
        weights = np.array(self.getOrDefault(self.weights))
        return dataset.withColumn(
            self.getPredictionCol(), self._linear(dataset, intercept, weights)
        )
