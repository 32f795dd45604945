"""Player valuation model: a lasso trained on all rows with unscaled features and persisted as a small table."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from squadworth.functions.numbers import nan_to_null, round_half_even, weighted_sum
from squadworth.layout import FEATURES, LABEL, LEVELS, PREDICTION, indicator_name
from squadworth.models.lasso import lasso, lasso_objective
from squadworth.models.linear import LinearModel
from squadworth.operators.columns import require_columns
from squadworth.operators.encoding import (
    Levels,
    unknown_level_count,
    with_one_hot_columns,
)
from squadworth.operators.moments import total_moments
from squadworth.operators.panel import fill_foot
from squadworth.runtime import create_local_df
from squadworth.sources.store import StoredTable

DEFAULT_ALPHA = 1.0
SCORED, MISSING_VALUE = "scored", "missing_value"

MODEL_SCHEMA = "place int, term string, coefficient double, mean double, source_column string, level string, objective double"


@dataclass(frozen=True)
class ValuationModel:
    """A self-contained model that can score rows without the training tables.

    Scoring is a column expression, so it needs no shuffle and also works on streaming DataFrames.
    """

    features: tuple[str, ...]
    levels: Levels
    linear: LinearModel
    feature_means: np.ndarray
    mean_value: float
    objective: float

    @classmethod
    def train(
        cls, training_df: DataFrame, alpha: float = DEFAULT_ALPHA
    ) -> ValuationModel:
        """Fit on the full training matrix in a single pass. Raise if it is empty."""
        moments = total_moments(training_df, [*FEATURES, LABEL])
        model = lasso(moments, alpha)
        return cls(
            FEATURES,
            LEVELS,
            model,
            moments.mean[:-1],
            float(moments.mean[-1]),
            lasso_objective(model, moments, alpha),
        )

    def save(self, table: StoredTable) -> None:
        """Overwrite ``table`` with this model: the intercept, then one row per feature in order."""
        table.replace(self.to_table(table.spark))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame. The intercept row stores the label mean in ``mean``."""
        sources = {
            indicator_name(name, level): (name, level)
            for name, levels in self.levels.items()
            for level in levels
        }
        terms = zip(
            self.linear.terms(self.features), [self.mean_value, *self.feature_means]
        )
        rows = (
            (
                position,
                term,
                coefficient,
                mean,
                *sources.get(term, (None, None)),
                self.objective,
            )
            for position, ((term, coefficient), mean) in enumerate(terms)
        )
        return create_local_df(spark, rows, MODEL_SCHEMA)

    @classmethod
    def load(cls, table: StoredTable) -> ValuationModel:
        """Load the most recently saved model from ``table``."""
        intercept, *terms = sorted(table.read().collect(), key=lambda row: row.place)
        levels: dict[str, tuple[str, ...]] = {}
        for row in terms:
            if row.source_column is not None:
                levels[row.source_column] = (
                    *levels.get(row.source_column, ()),
                    row.level,
                )
        model = LinearModel(
            intercept.coefficient, np.array([row.coefficient for row in terms])
        )
        means = np.array([row.mean for row in terms])
        return cls(
            tuple(row.term for row in terms),
            levels,
            model,
            means,
            intercept.mean,
            intercept.objective,
        )

    def prediction(self) -> Column:
        """Return the unrounded predicted value in euros for encoded rows."""
        return self.linear.prediction(self.features)

    def score(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``status`` and the prediction in whole euros. The prediction is null if a feature value is missing."""
        require_columns(encoded_df, self.features, "the scoring input")
        scored_df = encoded_df.withColumn(
            PREDICTION, round_half_even(nan_to_null(self.prediction()))
        )
        return scored_df.withColumn(
            "status", expr(f"if({PREDICTION} IS NULL, '{MISSING_VALUE}', '{SCORED}')")
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """One-hot encode categorical columns with the model's levels and count unseen values in ``unknown_levels``."""
        encoded_df = with_one_hot_columns(fill_foot(df), self.levels)
        return encoded_df.withColumn("unknown_levels", unknown_level_count(self.levels))

    def effect(self, features: tuple[str, ...]) -> Column:
        """Return the contribution of ``features`` to the prediction, relative to the training mean."""
        indices = [self.features.index(name) for name in features]
        weights = self.linear.weights[indices]
        return weighted_sum(
            features, weights, -self.feature_means[indices] @ weights + 0.0
        )
