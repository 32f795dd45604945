"""Publish current player valuations for clubs and agents."""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, format_string, isnotnull, lit, when

from squadworth.functions.dates import age_in_year
from squadworth.layout import PREDICTION, STATS
from squadworth.models.valuation import SCORED, ValuationModel
from squadworth.operators.facts import parse_appearances, sum_columns
from squadworth.operators.history import FORM_DAYS
from squadworth.operators.panel import clean_profiles, fill_profiles, join_clubs
from squadworth.plans.inputs import read_matrix
from squadworth.runtime import create_local_df
from squadworth.sources.csv_files import read_csv, write_csv
from squadworth.sources.store import Outputs
from squadworth.sources.tables import read_source

LAST_DAY = "2023-03-19"
EDITION_TABLE = "player_values"


def publish_player_values(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    last_day: str = LAST_DAY,
    feature_table: str = "",
) -> DataFrame:
    """Score every player on the 365 days ending on ``last_day``, export to CSV, and return the export as read back.

    A player is ``inactive`` with no appearances in that window, and ``incomplete`` if a numeric feature is missing.
    Each export is written to a new directory and supersedes the previous one only once complete, when the single-row
    ``player_values`` table is updated to point to it. Set ``feature_table`` to train on stored features.
    """
    players, appearances, clubs = (
        read_source(spark, source_dir, name)
        for name in ("players", "appearances", "clubs")
    )
    model = ValuationModel.train(read_matrix(spark, feature_table or source_dir))
    scored = model.score(
        model.encode(
            current_features(players, appearances, clubs, date.fromisoformat(last_day))
        )
    )
    export_df = scored.join(
        players.select("player_id", "name", "agent_name"), "player_id"
    ).selectExpr(
        "player_id",
        "name",
        r"replace(agent_name, '; ', '\n') AS agents",
        "appearance_count",
        f"if(appearance_count = 0, 'inactive', if(status = '{SCORED}', status, 'incomplete')) AS status",
        f"if(appearance_count > 0, {PREDICTION}, NULL) AS {PREDICTION}",
    )
    pointer_table = Outputs(spark, output_dir).table(EDITION_TABLE)
    export_dir = f"{pointer_table.path}/csv/{uuid.uuid4().hex}"
    # Format as whole euros; Spark would otherwise write scientific notation such as 1.2E7.
    formatted_prediction = when(
        isnotnull(PREDICTION), format_string("%.0f", PREDICTION)
    )
    write_csv(export_df.withColumn(PREDICTION, formatted_prediction), export_dir)
    pointer_table.replace(
        create_local_df(
            spark, [(last_day, export_dir)], "last_day string, folder string"
        )
    )
    return read_csv(
        spark, export_dir, dict(export_df.dtypes), multi_line=True, marks=False
    )


def current_features(
    players: DataFrame, appearances: DataFrame, clubs: DataFrame, last_day: date
) -> DataFrame:
    """Return each player's unencoded features and ``appearance_count`` for the one-year window ending on ``last_day``."""
    first_day = last_day - timedelta(FORM_DAYS - 1)
    agg_columns = ["appearance_count", *STATS]
    # Valid dates sort lexicographically, and a string range filter is pushed down to the Parquet scan.
    recent = parse_appearances(
        appearances.filter(col("date").between(f"{first_day}", f"{last_day} 23:59:59"))
    )
    recent_stats = recent.groupBy("player_id").agg(
        expr("count(*) AS appearance_count"), *sum_columns(*STATS)
    )
    profiles = (
        fill_profiles(clean_profiles(players))
        .join(recent_stats, "player_id", "left")
        .fillna(0, agg_columns)
    )
    age = age_in_year("date_of_birth", lit(last_day.year))
    return join_clubs(profiles, clubs, "current_club_id", "left").withColumn("age", age)
