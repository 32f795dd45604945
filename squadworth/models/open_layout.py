"""Linear model over arbitrary numeric and categorical columns, with levels learned from the data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from squadworth.functions.numbers import weighted_sum
from squadworth.functions.sql_text import quoted
from squadworth.layout import LABEL, PREDICTION
from squadworth.models.linear import LinearModel
from squadworth.models.sparse import MAX_LOCAL_SUMS, SparseMoments
from squadworth.models.sparse_solvers import sparse_lasso, sparse_ridge
from squadworth.operators.columns import union_by_name
from squadworth.operators.encoding import fit_level_index, with_level_indices
from squadworth.operators.joins import lookup_join
from squadworth.runtime import create_local_df


@dataclass(frozen=True)
class OpenVocabularyModel:
    """Linear model backed by a ``terms`` DataFrame, which can be saved and loaded like any other table.

    Each term has a ``place``, an ``attribute``, a ``level`` and a ``coefficient``. The level is null for the intercept
    (place 0), the numeric features, and one marker row per categorical column, whose place and coefficient are null.
    """

    terms: DataFrame

    def feature_count(self) -> int:
        """Return the number of numeric and indicator features."""
        return self.terms.filter("place > 0").count()

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the unrounded prediction (null if any numeric input is null) and an ``unknown_levels`` count."""
        base_terms = (
            self.terms.filter("level IS NULL").orderBy("place", "attribute").collect()
        )
        intercept, *numeric_terms = (
            term for term in base_terms if term.place is not None
        )
        names = [term.attribute for term in numeric_terms]
        weights = [term.coefficient for term in numeric_terms]
        rows = rows.withColumn(
            PREDICTION, weighted_sum(names, weights, intercept.coefficient)
        )
        rows = rows.withColumn("unknown_levels", expr("0L"))
        for column in (term.attribute for term in base_terms if term.place is None):
            lookup_df = self.terms.filter(col("attribute") == column).selectExpr(
                "level AS _level", "coefficient AS _add"
            )
            rows = lookup_join(
                rows.withColumn("_level", expr(quoted(column))),
                lookup_df,
                ["_level"],
                "left",
            )
            rows = rows.selectExpr(
                f"* EXCEPT (_level, _add, {PREDICTION}, unknown_levels)",
                f"{PREDICTION} + coalesce(_add, 0) AS {PREDICTION}",
                "unknown_levels + int(_level IS NOT NULL AND _add IS NULL) AS unknown_levels",
            )
        return rows


class OpenVocabularyDesign:
    """Design matrix of ``numeric_cols`` plus one indicator per level of ``categorical_cols`` in ``levels_from``.

    Supports any number of levels. Each fit scans the training data twice.
    """

    def __init__(
        self,
        rows: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        levels_from: DataFrame,
    ):
        self._spark = rows.sparkSession
        self._numbers = list(numeric_cols)
        self._texts = list(categorical_cols)
        empty_levels_df = create_local_df(
            self._spark, [], "source_column string, level string, slot bigint"
        )
        self._levels = (
            fit_level_index(levels_from, categorical_cols)
            if categorical_cols
            else empty_levels_df
        )
        encoded_df = with_level_indices(rows, categorical_cols, self._levels)
        self._moments = partial(
            SparseMoments,
            encoded_df,
            numeric_cols,
            "slots",
            LABEL,
            min_slots=self._levels.count(),
        )

    def lasso(
        self, alpha: float, max_local_sums: int = MAX_LOCAL_SUMS
    ) -> OpenVocabularyModel:
        """Fit lasso regression on the unscaled features."""
        return self._model(
            sparse_lasso(self._moments(max_local_sums=max_local_sums), alpha)
        )

    def ridge(
        self, alpha: float, max_local_sums: int = MAX_LOCAL_SUMS
    ) -> OpenVocabularyModel:
        """Fit ridge regression on standardised numeric features and unscaled indicators."""
        moments = self._moments(max_local_sums=max_local_sums)
        is_numeric = np.arange(len(moments.variance)) < len(self._numbers)
        return self._model(
            sparse_ridge(moments, alpha * np.where(is_numeric, moments.variance, 1))
        )

    def _model(self, fitted: LinearModel) -> OpenVocabularyModel:
        numeric_weights, level_weights = np.split(
            fitted.weights + 0.0, [len(self._numbers)]
        )
        terms = LinearModel(fitted.intercept, numeric_weights).terms(self._numbers)
        base_terms = [(index, *term) for index, term in enumerate(terms)] + [
            (None, name, None) for name in self._texts
        ]
        weights_df = create_local_df(
            self._spark,
            enumerate(level_weights.tolist(), 1),
            "slot bigint, coefficient double",
        )
        level_terms_df = self._levels.join(weights_df, "slot").selectExpr(
            f"slot + {len(self._numbers)} AS place",
            "source_column AS attribute",
            "level",
            "coefficient",
        )
        base_terms_df = create_local_df(
            self._spark,
            base_terms,
            "place bigint, attribute string, coefficient double",
        )
        return OpenVocabularyModel(union_by_name([level_terms_df, base_terms_df]))
