"""Jobs that ingest delivered CSV files into typed tables and the stored player profiles.

A file may arrive in parts, but delivered lines are immutable and no table loads the same line twice. The jobs
are therefore idempotent and can be rerun after an interruption at any point.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from squadworth.operators.columns import union_by_name, without_nan
from squadworth.operators.joins import lookup_join
from squadworth.operators.ranking import greatest_per_key
from squadworth.runtime import materialize, run_concurrently
from squadworth.schemas import PLAYERS
from squadworth.sources.deliveries import (
    FILE_KEY,
    IS_RECORD,
    LINE_KEY,
    LOADED,
    SOURCE_FILES,
    FileSpec,
    validate_records,
    parse_loaded_records,
    get_rejected_records,
)
from squadworth.sources.store import Outputs, StoredTable
from squadworth.sources.tables import read_source

RECORD_KEY = (*FILE_KEY, "line_no")
TALLY = ("count(*) AS record_count", "bit_xor(xxhash64(line_no)) AS lines_digest")
PROFILE = f"struct({', '.join(PLAYERS)})"
UNDELIVERED = tuple(f"bigint(NULL) AS {name}" for name in LINE_KEY)


def load_source_files(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered files for the four sources and report record counts by file and status.

    Writes ``delivered_<source>`` for each source, ``refused_records`` and finally ``load_report``, which is
    returned. A file is skipped if the report already covers exactly its current lines.
    """
    lines = read_source(spark, source_dir, "csv_lines")
    outputs = Outputs(spark, output_dir)
    report = outputs.table("load_report")
    quarantine_table = outputs.table("refused_records", RECORD_KEY)
    if report.exists():
        lines = lookup_join(
            lines,
            materialize(_fully_processed_files(lines, report.read())),
            FILE_KEY,
            "left_anti",
        )
    records = _validate_and_materialize(lines, *SOURCE_FILES.values())
    targets = [
        (outputs.table(f"delivered_{source}"), spec)
        for source, spec in SOURCE_FILES.items()
    ]
    load_tasks = [
        partial(_append_new_lines, table, parse_loaded_records(records, spec))
        for table, spec in targets
    ]
    run_concurrently(
        spark, [*load_tasks, partial(_quarantine_records, quarantine_table, records)]
    )

    def read_loaded_lines(table: StoredTable, spec: FileSpec) -> DataFrame:
        return table.read().select(
            *LINE_KEY,
            lit(spec.file_name).alias("file_name"),
            lit(LOADED).alias("status"),
        )

    line_statuses = union_by_name(
        [
            quarantine_table.read().select(*RECORD_KEY, "status"),
            *(read_loaded_lines(*target) for target in targets),
        ]
    )
    report.replace(line_statuses.groupBy(*FILE_KEY, "status").agg(*map(expr, TALLY)))
    return report.read().drop("lines_digest")


def read_player_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the valid records of all delivered profile files into typed rows, in any column order or quoting."""
    spec = SOURCE_FILES["players"]
    return parse_loaded_records(
        validate_records(read_source(spark, source_dir, "csv_lines"), [spec]), spec
    )


def upsert_player_profiles(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered profile files into ``current_players``, a stored copy of the profiles.

    A player's latest record replaces their entire row. The table tracks each row's delivery and line number,
    so replaying an old delivery never overwrites a newer one. Players with no delivered record are synced from
    the ``players`` source, and ``change_type`` compares each merged row with that source. Invalid records are
    quarantined in ``refused_profiles``.
    """
    spec = SOURCE_FILES["players"]
    outputs = Outputs(spark, output_dir)
    players = without_nan(read_source(spark, source_dir, "players"))
    target_table = outputs.table("current_players", ["player_id"], precedence=LINE_KEY)

    def sync_source_players() -> None:
        target_table.upsert(
            _filter_unapplied_profiles(target_table, players).selectExpr(
                "*", "'kept' AS change_type", *UNDELIVERED
            )
        )

    lines = read_source(spark, source_dir, "csv_lines")
    records, _ = run_concurrently(
        spark, [lambda: _validate_and_materialize(lines, spec), sync_source_players]
    )
    latest_profiles = greatest_per_key(
        parse_loaded_records(records, spec).filter("player_id IS NOT NULL"),
        ["player_id"],
        LINE_KEY,
    )
    upsert_task = partial(
        target_table.upsert, _with_change_type(latest_profiles, players)
    )
    quarantine_task = partial(
        _quarantine_records, outputs.table("refused_profiles", RECORD_KEY), records
    )
    run_concurrently(spark, [upsert_task, quarantine_task])
    return target_table.read().drop(*LINE_KEY)


def _append_new_lines(table: StoredTable, rows: DataFrame) -> None:
    """Append rows whose delivery and line number are not yet in ``table``, without scanning older deliveries."""
    if table.exists():
        (min_delivery_id,) = rows.agg(F.min("delivery_id")).first()
        if min_delivery_id is None:
            return
        rows = rows.join(
            table.read().filter(col("delivery_id") >= min_delivery_id),
            list(LINE_KEY),
            "left_anti",
        )
    table.append(rows)


def _validate_and_materialize(lines: DataFrame, *specs: FileSpec) -> DataFrame:
    """Validate records and materialize them for multiple writes, keeping the raw text only for rejected ones."""
    rejected_text = when(col("status") != LOADED, col("line_text"))
    return materialize(
        validate_records(lines, specs).withColumn("line_text", rejected_text)
    )


def _with_change_type(incoming: DataFrame, players: DataFrame) -> DataFrame:
    change_type = f"CASE WHEN before IS NULL THEN 'inserted' WHEN before <=> {PROFILE} THEN 'kept' ELSE 'updated' END"
    joined = incoming.join(
        players.selectExpr("player_id", f"{PROFILE} AS before"), "player_id", "left"
    )
    return joined.withColumn("change_type", expr(change_type)).drop("before")


def _filter_unapplied_profiles(
    target_table: StoredTable, players: DataFrame
) -> DataFrame:
    """Return new or changed source profiles, excluding those superseded by a delivered record."""
    if not target_table.exists():
        return players
    existing = target_table.read().selectExpr(
        f"{PROFILE} AS held", "delivery_id IS NOT NULL AS is_delivered"
    )
    join_condition = (
        f"player_id = held.player_id AND (is_delivered OR held <=> {PROFILE})"
    )
    return players.join(existing, expr(join_condition), "left_anti")


def _quarantine_records(refused: StoredTable, records: DataFrame) -> None:
    """Upsert rejected records, and delete earlier rejections for a missing header that have since been loaded."""
    recovered = None
    if refused.exists():
        loaded = records.filter(col("status") == LOADED)
        recovered = (
            refused.read()
            .filter("status = 'bad_header'")
            .join(loaded, list(RECORD_KEY), "left_semi")
        )
    refused.upsert(get_rejected_records(records), deleted=recovered)


def _fully_processed_files(lines: DataFrame, report: DataFrame) -> DataFrame:
    """Return the files with a valid header whose records exactly match those in the load report."""
    reported = (
        report.filter("status != 'bad_header'")
        .groupBy(*FILE_KEY)
        .agg(
            expr("sum(record_count) AS record_count"),
            expr("bit_xor(lines_digest) AS lines_digest"),
        )
    )
    delivered = lines.filter(IS_RECORD).groupBy(*FILE_KEY).agg(*map(expr, TALLY))
    return delivered.join(reported, delivered.columns, "left_semi").select(*FILE_KEY)
