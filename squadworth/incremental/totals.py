"""Yearly totals, maintained incrementally from the fact files using retractable per-file partial sums.

A removed file was either archived, so its facts still count, or rewritten, so its facts arrive again in other files.
To tell these apart, each partial sum stores the hash of one sample fact in ``witness``. A file counts as rewritten if
at least half of these hashes reappear, and as archived if almost none do. Its sums are kept or retracted as a whole.
A partial overlap is an error: keeping the sums would double-count the redelivered facts, and retracting them would
lose the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when, xxhash64

from squadworth.incremental.ledger import HISTORY, FileLedger, get_last_load_id
from squadworth.layout import KEY
from squadworth.operators.columns import union_by_name
from squadworth.operators.facts import (
    HAS_APPEARANCES,
    TOTAL_COLUMNS,
    HAS_VALUATIONS,
    union_fact_measures,
    sum_columns,
)
from squadworth.operators.joins import lookup_join
from squadworth.runtime import materialize
from squadworth.schemas import FACT_TABLES, LOADED_AT, SCHEMAS, Sources
from squadworth.sources.files import FILE
from squadworth.sources.store import StoredTable

# A file can be removed and re-added, so its sums are also keyed by the load that ingested them (``taken``).
INGEST_KEY = [FILE, "taken"]
# Load timestamps of the first appearance, the first valuation and the latest fact.
TIMESTAMP_AGGREGATES = (
    "min(played_at) AS played_at",
    "min(valued_at) AS valued_at",
    f"max({LOADED_AT}) AS {LOADED_AT}",
)
# Up to this fraction of an archived file's sample hashes (at least one) may reappear as genuine duplicate rows.
DUPLICATE_FRACTION = 0.05


class RunningTotals:
    """Maintains the totals per player and year, with the ``load`` that last changed them, and their partial sums.

    ``sums_table`` has one row per file, player and year. A second row with ``retracts`` set acts as its tombstone.
    """

    def __init__(self, sums_table: StoredTable, totals_table: StoredTable):
        self._sums, self.table = sums_table, totals_table

    def take(
        self,
        ledger: FileLedger,
        sources: Sources,
        is_history: Column | None,
        follow_deletions: bool,
    ) -> None:
        """Append the partial sums of new files and retract those of rewritten files.

        With ``follow_deletions``, the sums of all removed files are retracted. On the first call, facts that match
        ``is_history`` are assigned to the separate ``HISTORY`` load.
        """
        last_load_id = get_last_load_id(self._sums)
        retraction_load_id = self.last_retraction()
        if not ledger.changed_after(last_load_id, *FACT_TABLES):
            return
        facts_df = _read_new_facts(ledger, sources, last_load_id)
        if is_history is not None and not last_load_id:
            facts_df = facts_df.withColumn(
                "load", when(is_history, HISTORY).otherwise(col("load"))
            )
        else:
            facts_df = facts_df.withColumn("load", lit(ledger.load))
        changes_df = facts_df.groupBy(*INGEST_KEY, "load", *KEY).agg(
            *_aggregate_exprs(), F.min("witness").alias("witness")
        )
        changes_df = changes_df.withColumn("retracts", lit(False))
        if last_load_id and ledger.lost_after(
            last_load_id if follow_deletions else 0, *FACT_TABLES
        ):
            stale_df = materialize(
                self._departed(ledger)
                if follow_deletions
                else self._rewritten(ledger, facts_df)
            )
            if not stale_df.isEmpty():
                retractions_df = stale_df.selectExpr(
                    *INGEST_KEY, *KEY, f"{ledger.load} AS load", "true AS retracts"
                )
                changes_df = union_by_name([changes_df, retractions_df])
                retraction_load_id = ledger.load
        self._sums.append(
            changes_df, {"load": ledger.load, "retracted": retraction_load_id}
        )

    def last_retraction(self) -> int:
        """Return the id of the last load that retracted sums, or 0 if there is none."""
        return self._sums.progress().get("retracted", 0)

    def history(self) -> DataFrame:
        """Return the totals of the facts in the ``HISTORY`` load."""
        return _aggregate_totals(self._sums.read().filter(col("load") == HISTORY))

    def add_up(self) -> None:
        """Merge the partial sums added since the last call into the totals per player and year.

        After a retraction the affected totals are recomputed, since subtracting would leave rounding errors and
        stale timestamps.
        """
        last_load_id = get_last_load_id(self.table)
        target_load_id = get_last_load_id(self._sums)
        if last_load_id == target_load_id:
            return
        sums_df = self._sums.read().filter(col("load") > last_load_id)
        keys_df = sums_df.select(*KEY)
        if self.last_retraction() > last_load_id:
            sums_df = union_by_name(
                [
                    self._counting().join(keys_df, list(KEY), "left_semi"),
                    sums_df.select(*KEY, "load"),
                ]
            )
        elif last_load_id:
            sums_df = union_by_name([self.table.read_keys(keys_df), sums_df])
        self.table.upsert(_aggregate_totals(sums_df), {"load": target_load_id})

    def _counting(self) -> DataFrame:
        sums_df = self._sums.read()
        return lookup_join(
            sums_df,
            sums_df.filter("retracts").select(*INGEST_KEY).distinct(),
            INGEST_KEY,
            "left_anti",
        )

    def _departed(self, ledger: FileLedger) -> DataFrame:
        return lookup_join(
            self._counting(),
            ledger.files.selectExpr(FILE, "load AS taken"),
            INGEST_KEY,
            "left_anti",
        )

    def _rewritten(self, ledger: FileLedger, facts_df: DataFrame) -> DataFrame:
        """Return the sums of rewritten files. Files that predate all new facts can't match, so they are skipped."""
        (min_loaded_at,) = facts_df.selectExpr(f"string(min({LOADED_AT}))").first()
        removed_df = self._departed(ledger)
        recent_files_df = (
            removed_df.filter(
                col(LOADED_AT) >= lit(min_loaded_at).cast("timestamp_ntz")
            )
            .select(*INGEST_KEY)
            .distinct()
        )
        if (recent_files_df := materialize(recent_files_df)).isEmpty():
            return removed_df.limit(0)
        candidates_df = materialize(
            lookup_join(removed_df, recent_files_df, INGEST_KEY, "left_semi")
        )
        joined_df = candidates_df.join(
            facts_df.selectExpr("witness", "true AS is_back").distinct(),
            "witness",
            "left",
        )
        is_rewritten = expr("2 * count(is_back) >= count(*) AS is_rewritten")
        is_archived = expr(
            f"count(is_back) <= greatest(1, {DUPLICATE_FRACTION} * count(*)) AS is_archived"
        )
        file_status_df = materialize(
            joined_df.groupBy(*INGEST_KEY).agg(is_rewritten, is_archived)
        )
        if ambiguous_count := file_status_df.filter(
            "NOT is_rewritten AND NOT is_archived"
        ).count():
            raise ValueError(
                f"new files repeat only a part of {ambiguous_count} removed fact file(s): supply the rest of their facts, "
                "leave the repeated ones out, or use follow_deletions to count just the present files"
            )
        return lookup_join(
            candidates_df,
            file_status_df.filter("is_rewritten"),
            INGEST_KEY,
            "left_semi",
        )


def _read_new_facts(
    ledger: FileLedger, sources: Sources, after_load_id: int
) -> DataFrame:
    new_fact_dfs = (
        ledger.arrivals(name, getattr(sources, name), after_load_id).withColumn(
            "witness", xxhash64(*SCHEMAS[name])
        )
        for name in FACT_TABLES
    )
    timestamp_exprs = (
        f"if({HAS_APPEARANCES}, {LOADED_AT}, NULL) AS played_at",
        f"if({HAS_VALUATIONS}, {LOADED_AT}, NULL) AS valued_at",
    )
    return union_fact_measures(
        *new_fact_dfs, FILE, "load", LOADED_AT, "witness"
    ).selectExpr("*", "load AS taken", *timestamp_exprs)


def _aggregate_exprs() -> list[Column]:
    return [*sum_columns(*TOTAL_COLUMNS), *map(expr, TIMESTAMP_AGGREGATES)]


def _aggregate_totals(sums_df: DataFrame) -> DataFrame:
    return sums_df.groupBy(*KEY).agg(*_aggregate_exprs(), F.max("load").alias("load"))
