"""Forecast next year's market values from the data available at the end of the current year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from squadworth.functions.numbers import is_finite
from squadworth.layout import ATTRIBUTES, KEY, LABEL, STATS
from squadworth.models.lasso import lasso
from squadworth.models.valuation import DEFAULT_ALPHA
from squadworth.operators.encoding import with_one_hot_columns
from squadworth.operators.facts import MEAN_VALUE, yearly_totals, yearly_values
from squadworth.operators.moments import total_moments
from squadworth.operators.panel import build_feature_rows
from squadworth.runtime import materialize, create_local_df
from squadworth.schemas import LOADED_AT
from squadworth.sources.store import Outputs
from squadworth.sources.tables import read_sources

FORECAST_YEAR = 2022
# Club, league and contract are excluded: they are current snapshot values and would leak future data.
FORECAST_FEATURES = (LABEL, *STATS, "age", *ATTRIBUTES["position"], *ATTRIBUTES["foot"])


def forecast_next_year_values(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    year: int = FORECAST_YEAR,
) -> DataFrame:
    """Forecast each player's mean value in ``year`` from facts loaded before that year, and compare with actuals.

    Fits a lasso that predicts each year's value from the previous year's value, form, age, position and foot. Every
    player with a feature row for ``year - 1`` gets a ``known_value``, a ``forecast_value`` and, if valued in ``year``,
    an ``actual_value``. Writes these to ``value_forecasts``, the coefficients to ``forecast_model``, and the RMSE of
    both the model and a no-change baseline to ``forecast_errors``.
    """
    sources = read_sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    before_cutoff = col(LOADED_AT) < lit(f"{year:04}-01-01").cast("timestamp_ntz")
    totals = materialize(
        yearly_totals(
            sources.appearances.filter(before_cutoff),
            sources.player_valuations.filter(before_cutoff),
        )
    )
    features_df = with_one_hot_columns(
        build_feature_rows(totals, sources.players, sources.clubs).filter(
            is_finite(LABEL)
        )
    )
    targets = totals.selectExpr(
        "player_id", "year - 1 AS year", f"{MEAN_VALUE} AS target"
    ).filter(is_finite("target"))
    train_df = features_df.filter(col("year") < year - 1).join(targets, list(KEY))
    model = lasso(
        total_moments(train_df, [*FORECAST_FEATURES, "target"]), DEFAULT_ALPHA
    )

    actuals = yearly_values(
        sources.player_valuations.filter(col("datetime").startswith(f"{year:04}-"))
    )
    forecasts = (
        features_df.filter(col("year") == year - 1)
        .withColumns(
            {
                "known_value": col(LABEL),
                "forecast_value": model.prediction(FORECAST_FEATURES),
            }
        )
        .select("player_id", "known_value", "forecast_value")
        .join(
            actuals.selectExpr("player_id", f"{LABEL} AS actual_value"),
            "player_id",
            "left",
        )
    )
    terms = create_local_df(
        spark, model.terms(FORECAST_FEATURES), "term string, coefficient double"
    )
    outputs.publish(value_forecasts=forecasts, forecast_model=terms)
    forecasts = outputs.read("value_forecasts")
    errors = forecasts.selectExpr(
        "count(actual_value) AS valued_players",
        "sqrt(avg(pow(forecast_value - actual_value, 2))) AS rmse",
        "sqrt(avg(pow(known_value - actual_value, 2))) AS no_change_rmse",
    )
    outputs.publish(forecast_errors=errors)
    return forecasts
