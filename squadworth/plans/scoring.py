"""Score players with the trained valuation model and explain the predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, percentile_approx

from squadworth.layout import ATTRIBUTES, FEATURES, KEY, LABEL, LEAGUE, PREDICTION
from squadworth.models.linear import Scaler
from squadworth.models.valuation import DEFAULT_ALPHA, SCORED, ValuationModel
from squadworth.operators.market import QUANTILE_ACCURACY
from squadworth.operators.moments import total_moments
from squadworth.operators.neighbours import nearest_neighbours
from squadworth.operators.ranking import first_n_per_key
from squadworth.operators.splits import IS_TEST
from squadworth.plans.inputs import read_matrix, read_study
from squadworth.runtime import materialize, run_concurrently
from squadworth.sources.deliveries import (
    LINE_KEY,
    LOADED,
    SCORING_FILE,
    validate_records,
)
from squadworth.sources.store import Outputs, StoredTable
from squadworth.sources.tables import read_source

MODEL_TABLE = "valuation_model"
SHORTLIST_LENGTH = 10
COVERAGE = 0.9
COMPARABLES = 5


def load_or_train_model(
    spark: SparkSession, source_dir: str, table: StoredTable
) -> ValuationModel:
    """Load the model from ``table``, training and saving it first if missing. Only then are the training tables read."""
    if not table.exists():
        ValuationModel.train(read_matrix(spark, source_dir)).save(table)
    return ValuationModel.load(table)


def lasso_fit(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Train the scoring model, a lasso on all rows and unscaled features, and save it as ``valuation_model``."""
    model = ValuationModel.train(read_matrix(spark, source_dir), alpha)
    model.save(Outputs(spark, output_dir).table(MODEL_TABLE))
    return model.to_table(spark).select("term", "coefficient", "objective")


def score_new_players(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    feature_table: str = "",
) -> DataFrame:
    """Run the end-to-end pipeline: build the features, train the model and score every encoded row of ``new_players``.

    Writes ``predictions``, and the rows with missing features to ``refused_requests``. Input with missing
    or extra columns is rejected before training. Set ``feature_table`` to train on stored features.
    """
    requests = read_source(spark, source_dir, "new_players")
    outputs = Outputs(spark, output_dir)
    scored = ValuationModel.train(
        read_matrix(spark, feature_table or source_dir)
    ).score(requests)
    outputs.publish(
        predictions=scored.select("request_id", "status", PREDICTION),
        refused_requests=scored.filter(f"status != '{SCORED}'").drop(PREDICTION),
    )
    return outputs.read("predictions")


def score_prospects(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score unencoded rows with the model saved in ``output_dir``, training one only if none exists.

    Writes ``prospect_predictions``. ``unknown_levels`` counts categorical values with no one-hot column in the model.
    """
    prospects = read_source(spark, source_dir, "prospects")
    outputs = Outputs(spark, output_dir)
    model = load_or_train_model(spark, source_dir, outputs.table(MODEL_TABLE))
    scored = model.score(model.encode(prospects))
    outputs.publish(
        prospect_predictions=scored.select("prospect_id", "unknown_levels", PREDICTION)
    )
    return outputs.read("prospect_predictions")


def score_delivered_files(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate delivered scoring files against the model's input schema and score each valid line.

    Writes every line's result to ``line_predictions``, and the raw text of rejected lines to ``refused_lines``.
    """
    outputs = Outputs(spark, output_dir)

    def validate_lines() -> DataFrame:
        records = validate_records(
            read_source(spark, source_dir, "csv_lines"), [SCORING_FILE]
        )
        values_expr = f"if(status = '{LOADED}', try_cast(values AS array<double>), NULL) AS numbers"
        return materialize(
            records.selectExpr(
                *LINE_KEY,
                "line_text",
                f"nullif(status, '{LOADED}') AS fault",
                values_expr,
            )
        )

    model, lines = run_concurrently(
        spark,
        [lambda: ValuationModel.train(read_matrix(spark, source_dir)), validate_lines],
    )
    encoded = lines.selectExpr(
        "*",
        *(f"get(numbers, {i}) AS {name}" for i, name in enumerate(SCORING_FILE.schema)),
    )
    scored = model.score(encoded).withColumn("status", coalesce("fault", "status"))
    outputs.publish(
        line_predictions=scored.select(*LINE_KEY, "status", PREDICTION),
        refused_lines=scored.filter(f"status != '{SCORED}'").select(
            *LINE_KEY, "status", "line_text"
        ),
    )
    return outputs.read("line_predictions")


def predict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the predicted and actual market value for every player-year in the training matrix."""
    matrix = read_matrix(spark, source_dir, reread=True)
    predictions = matrix.withColumn(
        PREDICTION, ValuationModel.train(matrix).prediction()
    )
    return predictions.selectExpr(*KEY, f"{LEAGUE} AS league", LABEL, PREDICTION)


def undervalued_players(
    spark: SparkSession, source_dir: str, count: int = SHORTLIST_LENGTH
) -> DataFrame:
    """Return the top transfer targets per league and year, ranked by how far predicted value exceeds market value."""
    gap = expr(f"{PREDICTION} - {LABEL}")
    undervalued = predict(spark, source_dir).filter(isnotnull("league") & (gap > 0))
    shortlist = first_n_per_key(
        undervalued, ["league", "year"], [gap.desc(), "player_id"], count
    )
    return shortlist.selectExpr(
        *KEY, "league", "bigint(rank) AS gap_rank", LABEL, PREDICTION
    )


def prediction_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decompose each complete request's prediction into a baseline (the mean value) and per-attribute contributions."""
    requests = _read_complete_requests(spark, source_dir)
    model = ValuationModel.train(read_matrix(spark, source_dir))
    effects = (
        model.effect(features).alias(
            "league_effect" if name == LEAGUE else f"{name}_effect"
        )
        for name, features in ATTRIBUTES.items()
    )
    return requests.select(
        "request_id", lit(model.mean_value).alias("baseline"), *effects
    )


def prediction_intervals(
    spark: SparkSession, source_dir: str, coverage: float = COVERAGE
) -> DataFrame:
    """Return each complete request's least-squares prediction, with an interval calibrated to ``coverage`` on test data."""
    requests = _read_complete_requests(spark, source_dir)
    study = read_study(spark, source_dir, reread=True)
    prediction = study.train_scaler.unscale(study.linear).prediction(FEATURES)
    abs_error = F.abs(prediction - col(LABEL))
    margin = (
        study.rows.filter(IS_TEST)
        .agg(percentile_approx(abs_error, coverage, QUANTILE_ACCURACY))
        .first()[0]
    )
    scored = requests.select(
        "request_id",
        prediction.alias(PREDICTION),
        lit(margin).cast("double").alias("margin"),
    )
    return scored.selectExpr(
        "*",
        f"{PREDICTION} - margin AS low_value",
        f"{PREDICTION} + margin AS high_value",
    )


def comparable_players(
    spark: SparkSession, source_dir: str, count: int = COMPARABLES
) -> DataFrame:
    """Return each complete request's nearest known player-years and their values, to sanity-check its prediction."""
    requests = _read_complete_requests(spark, source_dir)
    matrix = read_matrix(spark, source_dir, reread=True)
    scale_factors = dict(
        zip(FEATURES, Scaler.of(total_moments(matrix, [*FEATURES, LABEL])).factor)
    )
    neighbours = nearest_neighbours(
        requests, "request_id", matrix, KEY, scale_factors, count, carry=[LABEL]
    )
    return neighbours.selectExpr(
        "request_id", "bigint(rank) AS neighbour_rank", *KEY, "distance", LABEL
    )


def _read_complete_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "new_players").dropna(subset=list(FEATURES))
