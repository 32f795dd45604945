"""Incrementally refresh a stored feature table from batch loads, without rereading older facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from squadworth.incremental.live_features import IncrementalFeatures
from squadworth.layout import PANEL_COLUMNS
from squadworth.schemas import FACT_TABLES, LOADED_AT
from squadworth.sources.store import Outputs
from squadworth.sources.tables import may_be_archived

NEW_LOAD_START = "2022-07-01 00:00:00"
FEATURE_TABLE = "refreshed_features"


def refresh_player_year_features(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    since: str = NEW_LOAD_START,
    follow_deletions: bool = False,
) -> DataFrame:
    """Update the stored feature table with new and late-arriving facts, and with changed profiles and clubs.

    If ``refreshed_features`` doesn't exist yet, it is first built from the facts loaded before ``since``.
    ``change_type`` indicates whether the facts loaded from then on ``inserted``, ``updated`` or ``kept`` a row.
    A moved or rewritten fact file is counted once. A removed Parquet file is treated as archived and its facts are
    retained, unless ``follow_deletions`` is set to retract them. If new files only partially overlap a removed file,
    the job fails and leaves the table unchanged to avoid double counting.
    """
    cutoff = lit(since).cast("timestamp_ntz")
    timestamp_exprs = ("greatest(played_at, valued_at) AS complete_at", LOADED_AT)
    follow_deletions = follow_deletions or not all(
        may_be_archived(spark, source_dir, name) for name in FACT_TABLES
    )
    features = IncrementalFeatures(
        Outputs(spark, output_dir), FEATURE_TABLE, keep=timestamp_exprs
    )
    refreshed = features.update(
        source_dir,
        is_history=col(LOADED_AT) < cutoff,
        follow_deletions=follow_deletions,
    )
    change_type = (
        when(col("complete_at") >= cutoff, "inserted")
        .when(col(LOADED_AT) >= cutoff, "updated")
        .otherwise("kept")
    )
    return refreshed.select(*PANEL_COLUMNS, change_type.alias("change_type"))
