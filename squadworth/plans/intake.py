"""Ingestion jobs: validate fact loads, and propagate delivered files to the feature table.

The jobs write tables under the source table names and append to the fact tables, so batch and streaming jobs can use
their output directory as a source. For the same reason, the load gate and the delivery job need separate directories.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, when

from squadworth.functions.dates import is_invalid_date
from squadworth.incremental.ledger import FileLedger, get_last_load_id
from squadworth.incremental.live_features import IncrementalFeatures, compare_features
from squadworth.layout import KEY
from squadworth.operators.columns import union_by_name, without_nan
from squadworth.operators.facts import yearly_totals
from squadworth.operators.joins import lookup_join
from squadworth.operators.ranking import greatest_per_key
from squadworth.plans.ingest import UNDELIVERED, load_source_files
from squadworth.runtime import materialize, run_concurrently
from squadworth.schemas import (
    DATE_COLUMNS,
    FACT_TABLES,
    LOADED_AT,
    SNAPSHOT_KEYS,
    Sources,
)
from squadworth.sources.deliveries import LINE_KEY
from squadworth.sources.files import FILE, FILE_ID
from squadworth.sources.store import Outputs, StoredTable
from squadworth.sources.tables import may_be_archived, read_source

LOAD_KEY = ("table_name", LOADED_AT)


class RejectedLoadError(ValueError):
    """Raised in strict mode when a load contains an unparseable date."""


def gate_fact_loads(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate each fact load, rejecting the entire load if any of its dates is unparseable.

    A load is the set of rows in a table that share a ``loaded_at``. Accepted loads are appended to ``appearances`` and
    ``player_valuations``, and rejected loads to ``refused_appearances`` and ``refused_player_valuations``. The
    validation results are written to ``load_verdicts`` and returned. With ``strict``, an invalid date fails the job
    before anything is written.

    A load that has changed in the source, such as a corrected one, is revalidated. A load removed from the source is
    retained if it came from Parquet files, which may be archived, and is deleted otherwise. Downstream jobs read the
    accepted facts, along with the remaining sources, from the source directories ``OUTPUTS,SOURCES``.
    """
    tables = {name: read_source(spark, source_dir, name) for name in FACT_TABLES}
    results = materialize(
        union_by_name(_validate_loads(name, facts) for name, facts in tables.items())
    )
    if strict and (
        failure := results.filter("status = 'refused'").orderBy(*LOAD_KEY).first()
    ):
        (column,) = DATE_COLUMNS[failure.table_name]
        raise RejectedLoadError(
            f"{failure.table_name}.{column} holds {failure.bad_text!r} in the load of {failure.loaded_at}"
        )
    outputs = Outputs(spark, output_dir)
    audit_table = outputs.table("load_verdicts", LOAD_KEY)
    if audit_table.exists():
        archivable = [
            name for name in FACT_TABLES if may_be_archived(spark, source_dir, name)
        ]
        deleted = (
            audit_table.read()
            .filter(~col("table_name").isin(archivable))
            .join(results, list(LOAD_KEY), "left_anti")
        )
        changed = results.join(
            audit_table.read(), [*LOAD_KEY, "row_count", "digest"], "left_anti"
        )
        results = materialize(
            changed.unionByName(deleted.withColumn("status", lit("gone")))
        )

    def write_loads(name: str, status: str) -> None:
        loads = results.filter(col("table_name") == name).select(LOADED_AT, "status")
        rows = lookup_join(
            tables[name],
            loads.filter(col("status") == status),
            [LOADED_AT],
            "left_semi",
        )
        table = outputs.table(name if status == "admitted" else f"refused_{name}")
        _replace_loads(table, loads, rows.select(*tables[name].columns))

    if not (audit_table.exists() and results.isEmpty()):
        run_concurrently(
            spark,
            (
                partial(write_loads, name, status)
                for name in FACT_TABLES
                for status in ("admitted", "refused")
            ),
        )
        audit_table.upsert(
            results.filter("status != 'gone'"),
            deleted=results.filter("status = 'gone'"),
        )
    return audit_table.read().drop("digest")


def features_from_admitted_loads(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all loads, update ``admitted_features`` from the accepted ones, and count the rejected facts.

    Each feature row gets ``withheld_appearances`` and ``withheld_valuations``: the number of facts for that player and
    year in rejected loads. Nothing is written if there are no new loads.
    """
    outputs = Outputs(spark, output_dir)
    gate_fact_loads(spark, source_dir, outputs.path)
    features = IncrementalFeatures(outputs, "admitted_features").update(
        f"{outputs.path},{source_dir}"
    )
    count_aliases = {
        "appearance_count": "withheld_appearances",
        "valuation_rows": "withheld_valuations",
    }
    rejected_counts = yearly_totals(
        *(outputs.read(f"refused_{name}") for name in FACT_TABLES)
    ).select(*KEY, *count_aliases)
    return (
        features.join(rejected_counts, list(KEY), "left")
        .fillna(0, list(count_aliases))
        .withColumnsRenamed(count_aliases)
    )


def apply_deliveries(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the delivered files to the stored ``player_year_features`` table, including updates to past years.

    Records are loaded with ``load_source_files`` and merged into replicas of the four sources: facts are appended with
    a UTC load timestamp that is set once, and profiles and clubs are upserted. Only the affected feature rows are
    recomputed. Returns a diff of the feature table against ``features_before``, which is built from the sources alone,
    with each row marked ``inserted``, ``updated``, ``deleted`` or ``kept``.
    """
    outputs = Outputs(spark, output_dir)
    update_baseline = partial(
        IncrementalFeatures(outputs, "features_before").update, source_dir
    )
    baseline, _ = run_concurrently(
        spark, [update_baseline, partial(_merge_deliveries, outputs, source_dir)]
    )
    features = IncrementalFeatures(outputs, "player_year_features")
    if not features.table.exists():
        features.table.replace(baseline)
    return compare_features(baseline, features.update(outputs.path))


def _validate_loads(name: str, facts: DataFrame) -> DataFrame:
    """Return the validation result for each load, with a checksum of its rows in ``digest``."""
    ((column, allow_time),) = DATE_COLUMNS[name].items()
    # A load has few distinct dates, so pre-aggregate to reduce the number of values to parse.
    date_counts = facts.groupBy(LOADED_AT, column).agg(
        count("*").alias("count"), F.sum(F.hash(*facts)).alias("digest")
    )
    is_invalid = is_invalid_date(column, allow_time=allow_time)
    loads = date_counts.groupBy(lit(name).alias("table_name"), LOADED_AT).agg(
        F.sum("count").alias("row_count"),
        F.sum(when(is_invalid, col("count")).otherwise(0)).alias("bad_date_count"),
        F.min(when(is_invalid, col(column))).alias("bad_text"),
        F.sum("digest").alias("digest"),
    )
    return loads.withColumn(
        "status", expr("if(bad_date_count > 0, 'refused', 'admitted')")
    )


def _replace_loads(table: StoredTable, loads: DataFrame, rows: DataFrame) -> None:
    """Replace the table's rows for ``loads`` with ``rows``, rewriting the table only if stored rows must be deleted."""
    if table.exists():
        stored, (min_loaded_at,) = (
            table.read(),
            loads.selectExpr(f"string(min({LOADED_AT}))").first(),
        )
        recent = stored.filter(
            col(LOADED_AT) >= lit(min_loaded_at).cast("timestamp_ntz")
        )
        existing = lookup_join(recent, loads, [LOADED_AT], "left_semi").select(
            *rows.columns
        )
        if not existing.isEmpty():
            if not existing.exceptAll(rows).isEmpty():
                table.replace(
                    rows.unionByName(
                        lookup_join(stored, loads, [LOADED_AT], "left_anti")
                    )
                )
                return
            rows = materialize(rows.exceptAll(existing))
        if rows.isEmpty():
            return
    table.append(rows, compact=False)


def _merge_deliveries(outputs: Outputs, source_dir: str) -> None:
    load_source_files(outputs.spark, source_dir, outputs.path)
    source_ledger = FileLedger(
        outputs.table("source_files"), source_dir, Sources._fields
    )
    delivered_tables = [f"delivered_{name}" for name in Sources._fields]
    delivery_ledger = FileLedger(
        outputs.table("delivered_files"), outputs.path, delivered_tables
    )
    replicas = (
        _SourceReplica(outputs, source_dir, name, source_ledger, delivery_ledger)
        for name in Sources._fields
    )
    run_concurrently(outputs.spark, (replica.update for replica in replicas))


class _SourceReplica:
    """A stored replica of a source table merged with its delivered records. Tracks the last load applied from each."""

    def __init__(
        self,
        outputs: Outputs,
        source_dir: str,
        name: str,
        source_ledger: FileLedger,
        delivered: FileLedger,
    ):
        self._outputs = outputs
        self._source_dir = source_dir
        self._name = name
        self._records_name = f"delivered_{name}"
        self._given = source_ledger
        self._delivered = delivered
        self._key = SNAPSHOT_KEYS.get(name)
        self._table = (
            outputs.table(name, [self._key], LINE_KEY)
            if self._key
            else outputs.table(name)
        )

    def update(self) -> None:
        """Merge any source or delivery changes since the last update."""
        source_load_id = get_last_load_id(self._table)
        delivery_load_id = self._table.progress().get("delivered", 0)
        if self._given.changed_after(
            source_load_id, self._name
        ) or self._delivered.changed_after(delivery_load_id, self._records_name):
            merge = self._merge_snapshot if self._key else self._merge_facts
            merge(
                source_load_id,
                delivery_load_id,
                {"load": self._given.load, "delivered": self._delivered.load},
            )

    def _merge_snapshot(
        self, source_load_id: int, delivery_load_id: int, progress: dict
    ) -> None:
        """Upsert the latest delivered record per player or club, reapplying all deliveries to a new snapshot."""
        is_new_snapshot = self._given.changed_after(source_load_id, self._name)
        records = self._records(0 if is_new_snapshot else delivery_load_id).filter(
            isnotnull(self._key)
        )
        latest = greatest_per_key(records, [self._key], LINE_KEY)
        if is_new_snapshot:
            snapshot = without_nan(
                read_source(self._outputs.spark, self._source_dir, self._name)
            )
            self._table.replace(
                union_by_name([snapshot.join(latest, self._key, "left_anti"), latest]),
                progress,
            )
        else:
            self._table.upsert(latest, progress)

    def _merge_facts(
        self, source_load_id: int, delivery_load_id: int, progress: dict
    ) -> None:
        """Append new facts. Fully reload the source only if a file was removed, preserving already delivered facts."""
        loaded_at = lit(datetime.now(UTC).isoformat()).cast("timestamp_ntz")
        records = self._records(delivery_load_id).withColumn(LOADED_AT, loaded_at)
        existing_records = (
            self._table.read().filter("delivery_id IS NOT NULL")
            if source_load_id
            else records.limit(0)
        )
        if self._delivered.lost_after(delivery_load_id, self._records_name):
            records = records.join(existing_records, list(LINE_KEY), "left_anti")
        if not source_load_id or self._given.lost_after(source_load_id, self._name):
            self._table.replace(
                union_by_name([self._source_facts(0), existing_records, records]),
                progress,
            )
        else:
            self._table.append(
                union_by_name([self._source_facts(source_load_id), records]),
                progress,
                compact=False,
            )

    def _source_facts(self, after_load_id: int) -> DataFrame:
        facts = read_source(
            self._outputs.spark, self._source_dir, self._name, with_file=True
        )
        return (
            self._given.arrivals(self._name, facts, after_load_id)
            .drop(FILE, "load")
            .selectExpr("*", *UNDELIVERED)
        )

    def _records(self, after_load_id: int) -> DataFrame:
        records = self._outputs.read(self._records_name).withColumn(FILE, expr(FILE_ID))
        return self._delivered.arrivals(
            self._records_name, records, after_load_id
        ).drop(FILE, "load")
