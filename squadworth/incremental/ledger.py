"""Tracking of source files and the load in which each arrived.

New rows are detected by file rather than by ``loaded_at``, so duplicate timestamps and late-arriving data are safe.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from squadworth.operators.columns import union_by_name
from squadworth.operators.joins import lookup_join
from squadworth.runtime import materialize
from squadworth.sources.files import FILE, might_contain_file
from squadworth.sources.store import StoredTable
from squadworth.sources.tables import list_files

# Load 1 is reserved for historical rows in the initial files that a job wants to process separately.
HISTORY, FIRST_LOAD = 1, 2


def get_last_load_id(table: StoredTable) -> int:
    """Return the id of the last load committed to ``table``, or 0 if there is none."""
    return table.progress().get("load", 0)


class FileLedger:
    """A table with one row per current source file, reconciled with the source directory on construction.

    Any added or removed file starts a new ``load``; a rewritten file counts as both. A change to the caller's
    file-counting ``rules`` also starts a new load, in which every source is treated as having removed files.
    """

    def __init__(
        self, table: StoredTable, source_dir: str, names: Iterable[str], **rules: object
    ):
        names, progress = list(names), table.progress()
        files_df = union_by_name(
            list_files(table.spark, source_dir, name).withColumn("source", lit(name))
            for name in names
        )
        if progress:
            joined_df = materialize(
                files_df.selectExpr("*", "true AS present").join(
                    table.read(), ["source", FILE], "full"
                )
            )
            changes_by_source = joined_df.filter(
                "present IS NULL OR load IS NULL"
            ).groupBy("source")
            has_removals = dict(
                changes_by_source.agg(expr("any(present IS NULL)")).collect()
            )
            if progress["rules"] != rules:
                has_removals = dict.fromkeys(names, True)
            files_df = joined_df.filter("present").drop("present")
        else:
            progress = {"load": FIRST_LOAD - 1, "changed": {}, "lost": {}}
            files_df, has_removals = files_df.withColumn(
                "load", lit(FIRST_LOAD)
            ), dict.fromkeys(names, False)
        if has_removals:
            load_id = progress["load"] + 1
            last_changed = progress["changed"] | dict.fromkeys(has_removals, load_id)
            last_removed = progress["lost"] | {
                name: load_id for name in has_removals if has_removals[name]
            }
            progress = {
                "load": load_id,
                "changed": last_changed,
                "lost": last_removed,
                "rules": rules,
            }
            table.replace(files_df.fillna(load_id, "load"), progress)
        self.load = progress["load"]
        self._changed = progress["changed"]
        self._lost = progress["lost"]
        self.files = table.read()

    def changed_after(self, load_id: int, *names: str) -> bool:
        """Return whether any of the named sources had a file added or removed after ``load_id``."""
        return any(self._changed[name] > load_id for name in names)

    def lost_after(self, load_id: int, *names: str) -> bool:
        """Return whether any of the named sources had a file removed after ``load_id``."""
        return any(self._lost.get(name, 0) > load_id for name in names)

    def arrivals(self, name: str, df: DataFrame, after_load_id: int) -> DataFrame:
        """Return a source's rows that arrived after ``after_load_id``, each tagged with its ``load``.

        ``df`` must include the ``FILE`` column. Older files are pruned without being opened.
        """
        files_df = self.files.filter(
            (col("source") == name) & (col("load") > after_load_id)
        ).select(FILE, "load")
        return lookup_join(
            df.filter(might_contain_file(col(FILE), files_df)) if after_load_id else df,
            files_df,
            [FILE],
        )
