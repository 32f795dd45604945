"""Structured Streaming job definitions.

Each run processes the source files that arrived since the last run with the same ``output_dir``, at most
``files_per_batch`` per micro-batch, and returns the stored result. There are no watermarks: late data is
always counted in the year of its event date. Arrival order, batching and restarts don't affect results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from squadworth.layout import KEY, LABEL, PREDICTION
from squadworth.operators.facts import (
    filter_valid_valuations,
    yearly_stats,
    yearly_totals,
    yearly_values,
)
from squadworth.operators.market import HIGH_VALUE, filter_above_value
from squadworth.operators.panel import join_features, prepare_profiles
from squadworth.operators.versions import (
    APPEARANCE_KEY,
    APPEARANCE_PRECEDENCE,
    current_of_stored_appearances,
)
from squadworth.plans.scoring import load_or_train_model
from squadworth.runtime import materialize
from squadworth.schemas import LOADED_AT
from squadworth.sources.store import Outputs
from squadworth.sources.tables import FILES_PER_BATCH, read_source, stream_source
from squadworth.streaming.sink import upsert_available_data


def stream_yearly_stat_totals(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each player's yearly appearances, cards, goals, assists and minutes."""
    totals = yearly_stats(
        stream_source(spark, source_dir, "appearances", files_per_batch)
    )
    return upsert_available_data(
        totals, Outputs(spark, output_dir).table("live_yearly_stat_totals", KEY)
    )


def stream_yearly_mean_value(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each player's yearly mean market value, which is the training label."""
    means = yearly_values(
        stream_source(spark, source_dir, "player_valuations", files_per_batch)
    )
    return upsert_available_data(
        means, Outputs(spark, output_dir).table("live_yearly_mean_value", KEY)
    )


def stream_player_year_features(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the feature table from independent appearance and valuation streams.

    Both streams feed one aggregation with one state row per player and year. A stream-stream join
    would have to keep every fact row in state, since either side may be arbitrarily late.
    """
    players, clubs = (
        read_source(spark, source_dir, name) for name in ("players", "clubs")
    )
    profiles = materialize(prepare_profiles(players))
    totals = yearly_totals(
        stream_source(spark, source_dir, "appearances", files_per_batch),
        stream_source(spark, source_dir, "player_valuations", files_per_batch),
    )
    table = Outputs(spark, output_dir).table("live_player_year_features", KEY)
    return upsert_available_data(
        totals, table, lambda batch_df: join_features(batch_df, profiles, clubs)
    )


def stream_latest_valuation(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each player's latest and highest market value.

    The latest valuation is chosen by date, then load time, then value, all descending, so a
    late-arriving older valuation never replaces a newer one.
    """
    snapshot = (
        filter_valid_valuations(
            stream_source(spark, source_dir, "player_valuations", files_per_batch)
        )
        .groupBy("player_id")
        .agg(
            F.max(struct("day", LOADED_AT, LABEL)).alias("latest"),
            F.max(LABEL).alias(f"highest_{LABEL}"),
        )
        .selectExpr(
            "player_id",
            "latest.day AS valued_on",
            f"latest.{LABEL}",
            f"highest_{LABEL}",
        )
    )
    return upsert_available_data(
        snapshot,
        Outputs(spark, output_dir).table("live_latest_valuation", ["player_id"]),
    )


def stream_high_value_alerts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    threshold: float = HIGH_VALUE,
) -> DataFrame:
    """Append alerts for valuations above ``threshold``, deduplicated by player, date and value.

    Each batch is anti-joined against the stored alerts, which handles both redelivered rows and replayed
    batches. Unlike a stateful ``dropDuplicates``, ``distinct`` also removes duplicates before the
    shuffle.
    """
    alert_key = ["player_id", "valued_on", LABEL]
    profiles = read_source(spark, source_dir, "players").select(
        "player_id", "name", "position"
    )
    valuations = filter_above_value(
        stream_source(spark, source_dir, "player_valuations", files_per_batch),
        threshold,
    )
    table = Outputs(spark, output_dir).table("high_value_alerts")

    def build_new_alerts(batch_df: DataFrame) -> DataFrame:
        new_alerts = batch_df.distinct()
        if table.exists():
            new_alerts = new_alerts.join(table.read(), alert_key, "left_anti")
        return new_alerts.join(profiles, "player_id", "left")

    return upsert_available_data(
        filter_valid_valuations(valuations).selectExpr(
            "player_id", "day AS valued_on", LABEL
        ),
        table,
        build_new_alerts,
    )


def stream_appearance_upsert(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the most recently loaded version of each appearance, breaking ties by the greatest column values.

    The table's precedence columns resolve conflicts across batches, so the job is stateless.
    Streaming state would be a second copy of the largest table.
    """
    table = Outputs(spark, output_dir).table(
        "current_appearances", APPEARANCE_KEY, APPEARANCE_PRECEDENCE
    )
    appearances = stream_source(spark, source_dir, "appearances", files_per_batch)
    return upsert_available_data(
        appearances, table, current_of_stored_appearances, small_tasks=True
    )


def stream_score_new_players(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score requests as they arrive. The first run trains and saves the model, and later runs reuse it."""
    outputs = Outputs(spark, output_dir)
    requests = stream_source(spark, source_dir, "new_players", files_per_batch)
    model = load_or_train_model(
        spark, source_dir, outputs.table("live_valuation_model")
    )
    predictions = model.score(requests).select("request_id", "status", PREDICTION)
    return upsert_available_data(
        predictions, outputs.table("live_predictions", ["request_id"])
    )
