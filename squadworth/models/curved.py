"""A non-linear value model that trains in three passes over the data, versus hundreds for boosted trees.

Attributes affect a player's value multiplicatively, and age non-linearly. The first stage therefore fits
log value with a linear spline per numeric feature, giving each row a price ``level``. The
second stage is a least-squares fit in euros whose weights vary with that level:

    value = a(features) + level * b(features)

Ordinary least squares is the special case b = 0, so training error is never worse than OLS. Splines are
constant beyond their outer knots and predictions are clipped to the training label range, which limits the
impact of data entry errors. The roughly 130 terms are computed per Arrow batch because the JVM wouldn't
compile them as a single Spark expression.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from squadworth.functions.vectors import VECTOR_COLUMN, as_matrix, as_vector
from squadworth.layout import FEATURES, LABEL, NUMERIC_FEATURES
from squadworth.models.linear import InsufficientRowsError, fit_unscaled_least_squares
from squadworth.models.log_value import LOG_VALUE
from squadworth.operators.moments import total_moments
from squadworth.runtime import create_local_df
from squadworth.sources.store import StoredTable

# Knot positions in standard deviations from the mean, on an asinh scale to reduce the influence of outliers.
KNOT_DEVIATIONS = (-4, -1, 0, 1, 2, 4)

MODEL_SCHEMA = """features array<string>, knots array<array<double>>, lowest double, highest double,
                  level_terms array<double>, value_terms array<double>"""


@dataclass(frozen=True)
class SplineModel:
    """Knots for the leading numeric features, the label range, and both stages' coefficients (intercept first)."""

    features: list[str]
    knots: list[list[float]]
    lowest: float
    highest: float
    level_terms: list[float]
    value_terms: list[float]

    @classmethod
    def train(cls, df: DataFrame) -> SplineModel:
        """Fit the model on the training matrix. ``df`` is scanned three times, so materialize it first."""
        min_label, max_label, *knots = df.agg(
            F.min(LABEL), F.max(LABEL), *map(_knots_expr, NUMERIC_FEATURES)
        ).first()
        if min_label is None:
            raise InsufficientRowsError("there are no rows to train on")
        model = cls(list(FEATURES), knots, min_label, max_label, [], [])
        model = replace(
            model, level_terms=_fit_coefficients(df, model._level_inputs, LOG_VALUE)
        )
        return replace(
            model, value_terms=_fit_coefficients(df, model._value_inputs, LABEL)
        )

    def save(self, table: StoredTable) -> None:
        """Overwrite ``table`` with a single row containing this model."""
        table.replace(create_local_df(table.spark, [astuple(self)], MODEL_SCHEMA))

    @classmethod
    def load(cls, table: StoredTable) -> SplineModel:
        """Load the model most recently saved to ``table``."""
        return cls(**table.read().first().asDict())

    def prediction(self) -> Column:
        """Return the predicted value in euros. Rows must be encoded and have no missing features."""

        def predict_batch(vectors):
            inputs = self._value_inputs(
                as_matrix(pa.record_batch({VECTOR_COLUMN: vectors}))
            )
            return pa.array(
                _predict_linear(self.value_terms, inputs).clip(
                    self.lowest, self.highest
                )
            )

        return arrow_udf(predict_batch, "double")(as_vector(self.features))

    def _level_inputs(self, features: np.ndarray) -> np.ndarray:
        """Build the first-stage inputs: numeric features clipped to each knot interval, plus the indicators."""
        knots = np.array(self.knots).T
        numeric, indicators = np.hsplit(features, [len(self.knots)])
        return np.hstack(
            [
                *(numeric.clip(low, high) for low, high in zip(knots, knots[1:])),
                indicators,
            ]
        )

    def _value_inputs(self, features: np.ndarray) -> np.ndarray:
        """Build the second-stage inputs: the features, the price level, and their interaction terms."""
        knots = np.array(self.knots).T
        numeric, indicators = np.hsplit(features, [len(self.knots)])
        log_level = _predict_linear(
            self.level_terms, self._level_inputs(features)
        ).clip(0, np.log1p(max(self.highest, 0)))
        level = np.expm1(log_level)[:, None]
        return np.hstack(
            [
                features,
                level,
                level * numeric.clip(knots[0], knots[-1]),
                level * indicators,
            ]
        )


def _knots_expr(name: str) -> Column:
    knots = (
        f"sinh(avg(asinh({name})) + {z_score} * stddev_pop(asinh({name})))"
        for z_score in KNOT_DEVIATIONS
    )
    return expr(f"array({', '.join(knots)})")


def _fit_coefficients(
    df: DataFrame, build_inputs: Callable[[np.ndarray], np.ndarray], target_sql: str
) -> list[float]:
    def expand_features(batch: np.ndarray) -> np.ndarray:
        return np.column_stack([build_inputs(batch[:, :-1]), batch[:, -1]])

    moments = total_moments(
        df.withColumn("_target", expr(target_sql)),
        [*FEATURES, "_target"],
        expand_features,
    )
    model = fit_unscaled_least_squares(moments)
    return [model.intercept, *model.weights.tolist()]


def _predict_linear(coefficients: list[float], inputs: np.ndarray) -> np.ndarray:
    # Avoid a matrix product, which can round identical rows differently depending on their position in the batch.
    return coefficients[0] + (inputs * coefficients[1:]).sum(axis=1)
