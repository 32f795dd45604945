"""Least squares on log value, so that attributes act multiplicatively and high-value players don't dominate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expm1

from squadworth.layout import FEATURES, LABEL
from squadworth.models.linear import Scaler, least_squares
from squadworth.operators.moments import Moments, collect_moments
from squadworth.operators.splits import TEST, TRAIN

LOG_VALUE = f"log1p(greatest({LABEL}, 0))"


def predict_via_log_value(df: DataFrame) -> Column:
    """Fit log(1 + value) on the training split of ``df`` and return a prediction column, in euros, for the test split.

    Rows with a negative label are included in the scaling but excluded from the fit.
    """
    log_df = df.selectExpr(
        "split", *FEATURES, f"{LABEL} >= 0 AS usable", f"{LOG_VALUE} AS log_value"
    )
    moments_by_group = collect_moments(
        log_df, [*FEATURES, "log_value"], ["split", "usable"]
    )
    empty_moments = Moments.empty(len(FEATURES) + 1)

    def fit_scaler(split: str) -> Scaler:
        return Scaler.of(
            moments_by_group.get((split, True), empty_moments)
            + moments_by_group.get((split, False), empty_moments)
        )

    model = least_squares(
        fit_scaler(TRAIN).scale(moments_by_group.get((TRAIN, True), empty_moments))
    )
    return expm1(fit_scaler(TEST).unscale(model).prediction(FEATURES))
