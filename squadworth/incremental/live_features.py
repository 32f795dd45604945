"""A stored feature table, updated incrementally from its four sources. Only affected rows are rebuilt.

New facts affect their player and year. A profile or club change affects all years of each player whose joined profile
and club row no longer matches the stored digest.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from squadworth.incremental.ledger import HISTORY, FileLedger, get_last_load_id
from squadworth.incremental.totals import RunningTotals
from squadworth.layout import KEY, LABEL
from squadworth.operators.joins import lookup_join
from squadworth.operators.panel import build_feature_rows, join_clubs, prepare_profiles
from squadworth.runtime import materialize, run_concurrently
from squadworth.schemas import SNAPSHOT_KEYS, Sources
from squadworth.sources.store import Outputs
from squadworth.sources.tables import read_source

# Relative tolerance for comparing mean values; it absorbs floating-point differences due to summation order.
VALUE_TOLERANCE = 1e-9


class IncrementalFeatures:
    """Maintains the feature ``table`` called ``name``, including the totals columns ``keep``, and four state tables.

    ``<name>_files`` lists the source files, ``<name>_sums`` and ``<name>_totals`` hold the fact aggregates, and
    ``<name>_profiles`` holds one digest per player.
    """

    def __init__(self, outputs: Outputs, name: str, keep: Sequence[str] = ()):
        self.table = outputs.table(name, KEY)
        self._keep = keep
        self._spark = outputs.spark
        self._files = outputs.table(f"{name}_files")
        self._profiles = outputs.table(f"{name}_profiles", ["player_id"])
        self._totals = RunningTotals(
            outputs.table(f"{name}_sums"), outputs.table(f"{name}_totals", KEY)
        )

    def update(
        self,
        source_dir: str,
        *,
        is_history: Column | None = None,
        follow_deletions: bool = True,
    ) -> DataFrame:
        """Update the table and return it. If no file has changed, no source data is read and nothing is written.

        If ``is_history`` is given, the table's first version includes only the facts that match it. If
        ``follow_deletions`` is false, facts from archived files remain in the totals.
        """
        ledger = FileLedger(
            self._files, source_dir, Sources._fields, follow_deletions=follow_deletions
        )
        if get_last_load_id(self.table) == ledger.load:
            return self.table.read()
        read = partial(read_source, self._spark, source_dir)
        read_tasks = (
            partial(read, name, with_file=name not in SNAPSHOT_KEYS)
            for name in Sources._fields
        )
        sources = Sources(*run_concurrently(self._spark, read_tasks))
        ingest_facts = partial(
            self._totals.take, ledger, sources, is_history, follow_deletions
        )
        run_concurrently(
            self._spark, [ingest_facts, partial(self._note_profiles, ledger, sources)]
        )
        tasks = [self._totals.add_up]
        if is_history is not None and not self.table.exists():
            tasks.append(
                partial(
                    self.table.replace,
                    self._rows(self._totals.history(), sources),
                    {"load": HISTORY},
                )
            )
        run_concurrently(self._spark, tasks)
        self._rebuild_touched(ledger, sources)
        return self.table.read()

    def _note_profiles(self, ledger: FileLedger, sources: Sources) -> None:
        """Upsert the ``digest`` of each player whose profile or club changed; null if the player no longer has rows."""
        last_load_id = get_last_load_id(self._profiles)
        if not ledger.changed_after(last_load_id, *SNAPSHOT_KEYS):
            return
        joined_df = join_clubs(
            prepare_profiles(sources.players), sources.clubs, "current_club_id"
        )
        # Hash the JSON, because hashing the columns directly wouldn't distinguish which of them is null.
        digests_df = joined_df.selectExpr(
            "player_id", "xxhash64(to_json(struct(*))) AS digest"
        )
        if last_load_id:
            stored_df = self._profiles.read().selectExpr("player_id", "digest AS known")
            digests_df = digests_df.join(stored_df, "player_id", "full").filter(
                "NOT digest <=> known"
            )
        self._profiles.upsert(
            digests_df.withColumn("load", lit(ledger.load if last_load_id else 0)),
            {"load": ledger.load},
        )

    def _rebuild_touched(self, ledger: FileLedger, sources: Sources) -> None:
        last_load_id = get_last_load_id(self.table)
        progress = {"load": ledger.load}
        totals_df = self._totals.table.read()
        is_new = col("load") > last_load_id
        changed_players_df = (
            self._profiles.read().filter(col("load") > last_load_id).select("player_id")
        )
        affected_df = totals_df.filter(is_new)
        if not self.table.exists() or (
            last_load_id > self._totals.last_retraction()
            and changed_players_df.isEmpty()
        ):
            self.table.upsert(self._rows(affected_df, sources), progress)
            return
        changed_player_totals_df = lookup_join(
            totals_df.filter(~is_new), changed_players_df, ["player_id"], "left_semi"
        )
        affected_df = materialize(affected_df.unionByName(changed_player_totals_df))
        diff_df = compare_features(
            self.table.read_keys(affected_df.select(*KEY)),
            self._rows(affected_df, sources),
        )
        changes_df = materialize(diff_df.filter("change_type != 'kept'"))
        is_deleted = col("change_type") == "deleted"
        if changes_df.isEmpty():
            self.table.note(progress)
        else:
            self.table.upsert(
                changes_df.filter(~is_deleted),
                progress,
                deleted=changes_df.filter(is_deleted),
            )

    def _rows(self, totals_df: DataFrame, sources: Sources) -> DataFrame:
        return build_feature_rows(totals_df, sources.players, sources.clubs, self._keep)


def compare_features(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two feature tables, tagging every row with its ``change_type``. Deleted rows carry their old values."""
    value_columns = [name for name in new_df.columns if name not in KEY]
    old, new = (f"{side}.{LABEL}" for side in ("old", "new"))
    equality_checks = [
        f"old.{name} <=> new.{name}" for name in value_columns if name != LABEL
    ]
    equality_checks.append(
        f"({old} <=> {new} OR abs({old} - {new}) <= {VALUE_TOLERANCE} * least(abs({old}), abs({new})))"
    )
    change_type = (
        "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' "
        f"WHEN {' AND '.join(equality_checks)} THEN 'kept' ELSE 'updated' END"
    )
    return (
        old_df.select(*KEY, struct(*value_columns).alias("old"))
        .join(
            new_df.select(*KEY, struct(*value_columns).alias("new")), list(KEY), "full"
        )
        .selectExpr(
            *KEY, "coalesce(new, old) AS shown", f"{change_type} AS change_type"
        )
        .select(*KEY, "shown.*", "change_type")
    )
