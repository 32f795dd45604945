"""Parquet result tables with atomic commits, so an interrupted job never exposes a partial write.

Each write goes to a new Parquet directory and then commits a small versioned manifest listing the
table's data directories. Readers use the latest manifest, so they only see committed writes. Files
are never overwritten or deleted. Concurrent writers to the same table are not supported.

Files of a keyed table are sorted by the key's hash bucket. Reads can then skip other buckets using
Parquet statistics, and only need to merge the buckets modified by later writes.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from squadworth.operators.columns import union_by_name
from squadworth.operators.ranking import greatest_per_key
from squadworth.runtime import run_concurrently, get_session_checkpoint_dir
from squadworth.sources.files import Folder

MAX_FOLDERS = 12
BUCKETS = 256
BUCKET, DELETED = "_bucket", "_deleted"

logger = logging.getLogger(__name__)


class StoredTable:
    """A Parquet table with atomic replace, upsert and append.

    Rows with the same non-null ``key`` are deduplicated by highest ``precedence``, with ties going to
    the latest write. Both settings are stored in the manifest, so readers only need the path. Unkeyed
    tables are not deduplicated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        precedence: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self._rules = {"key": list(key), "precedence": list(precedence)}
        self._files = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._files.has(_manifest_name(1))

    def read(self, version: int | None = None) -> DataFrame:
        """Read an immutable snapshot at ``version`` (numbered from 1), defaulting to the latest commit."""
        return self._visible(
            self._current()[1] if version is None else self._manifest(version)
        )

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows matching ``keys_df``, scanning only their buckets. ``keys_df`` is evaluated twice."""
        _, manifest = self._current()
        buckets = _collect_distinct_buckets(keys_df, _bucket_id(manifest["key"]))
        return self._visible(manifest, buckets).join(
            keys_df, manifest["key"], "left_semi"
        )

    def progress(self) -> dict:
        """Return the progress metadata committed atomically with the latest write."""
        return self._current()[1].get("progress", {}) if self.exists() else {}

    def folders(self) -> list[str]:
        """List the active data directories. Others under ``data`` can be deleted once no job is using the table."""
        return [f"{self.path}/{folder}" for folder in self._current()[1]["folders"]]

    def appended_files(self) -> str:
        """Return a glob for streaming the table's files. The table must be append-only and uncompacted."""
        version, manifest = self._current()
        if manifest["key"] or len(manifest["folders"]) < version:
            raise ValueError(
                f"a stream can't follow {self.path}, whose rows have been rewritten; fill a new table"
            )
        return f"{self.path}/data/{{{','.join(folder.removeprefix('data/') for folder in manifest['folders'])}}}"

    def note(self, progress: Mapping) -> None:
        """Commit progress metadata without changing any data."""
        version, manifest = self._current()
        self._publish(version + 1, {**manifest, "progress": progress})

    def replace(self, df: DataFrame, progress: Mapping | None = None) -> None:
        """Replace the table's contents with ``df``."""
        version = self._latest_version() + 1
        layout = {
            "schema": df.schema.jsonValue(),
            "folders": [self._write(df, self._rules["key"])],
            "touched": [],
        }
        self._publish(version, {**self._rules, **layout, "progress": progress or {}})

    def upsert(
        self,
        df: DataFrame,
        progress: Mapping | None = None,
        *,
        deleted: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` and delete the keys in ``deleted``. Cost scales with the input size, not the table size.

        Each key must appear at most once across both inputs.
        """
        self._add_folder(df, progress, deleted, compact=True)

    def append(
        self, df: DataFrame, progress: Mapping | None = None, *, compact: bool = True
    ) -> None:
        """Append ``df`` to an unkeyed table. With ``compact=False``, existing files are never compacted."""
        if self._rules["key"]:
            raise ValueError(f"{self.path} has a key, so rows must be upserted")
        self._add_folder(df, progress, None, compact)

    def _add_folder(
        self,
        df: DataFrame,
        progress: Mapping | None,
        deleted: DataFrame | None,
        compact: bool,
    ) -> None:
        if not self.exists():
            self.replace(df, progress)
            return
        version, manifest = self._current()
        df = df.select(*StructType.fromJson(manifest["schema"]).names)
        key = manifest["key"]
        if deleted is not None:
            df = union_by_name(
                [
                    df,
                    deleted.select(
                        *key, *manifest["precedence"], lit(True).alias(DELETED)
                    ),
                ]
            )
        folders = [*manifest["folders"], self._write(df, key)]
        if key and "touched" in manifest:
            written_buckets = _collect_distinct_buckets(
                self._scan(manifest, folders[-1:]), col(BUCKET)
            )
            manifest["touched"] = sorted({*manifest["touched"], *written_buckets})
        if compact and len(folders) > MAX_FOLDERS:
            folders = self._compact(manifest, folders)
        if len(folders) == 1:
            manifest["touched"] = []
        self._publish(
            version + 1, {**manifest, "folders": folders, "progress": progress or {}}
        )

    def _compact(self, manifest: dict, folders: list[str]) -> list[str]:
        """Compact the newer directories into one, skipping old ones larger than all later ones combined."""
        sizes = [self._files.size(folder) for folder in folders]
        num_skipped = 0
        while num_skipped < len(folders) - 2 and sizes[num_skipped] > sum(
            sizes[num_skipped + 1 :]
        ):
            num_skipped += 1
        return [
            *folders[:num_skipped],
            self._write(self._merge(manifest, folders[num_skipped:]), manifest["key"]),
        ]

    def _visible(
        self, manifest: dict, buckets: Sequence[int] = range(BUCKETS)
    ) -> DataFrame:
        merged_df = self._merge(manifest, manifest["folders"], buckets)
        return (
            merged_df.filter(isnull(DELETED)).drop(BUCKET, DELETED)
            if manifest["key"]
            else merged_df
        )

    def _merge(
        self,
        manifest: dict,
        folders: list[str],
        buckets: Sequence[int] = range(BUCKETS),
    ) -> DataFrame:
        key = manifest["key"]
        precedence = manifest["precedence"]
        bucket_filter = _may_be_in_buckets(manifest, buckets)
        if len(folders) < 2 or not key:
            return self._scan(manifest, folders).filter(bucket_filter)
        # The base directory usually holds most of the table; only rows whose keys appear in a delta need ranking.
        scans = (
            self._scan(manifest, [folder]).filter(bucket_filter) for folder in folders
        )
        base_df, *delta_dfs = (
            scan.withColumn("_write", lit(index)) for index, scan in enumerate(scans)
        )
        is_touched = _may_be_in_buckets(manifest, manifest.get("touched", ()))
        touched_df = base_df.filter(is_touched)
        candidates_df = union_by_name(delta_dfs)
        delta_keys_df = candidates_df.select(*key)
        if precedence:
            candidates_df = candidates_df.unionByName(
                touched_df.join(delta_keys_df, key, "left_semi")
            )
        deduped_df = greatest_per_key(candidates_df, key, [*precedence, "_write"])
        return union_by_name(
            [
                base_df.filter(~is_touched),
                touched_df.join(delta_keys_df, key, "left_anti"),
                deduped_df,
            ]
        ).drop("_write")

    def _scan(self, manifest: dict, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        if manifest["key"]:
            schema.add(BUCKET, "integer").add(DELETED, "boolean")
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def _write(self, df: DataFrame, key: Sequence[str]) -> str:
        folder = f"data/{uuid.uuid4().hex}"
        # Coalesce small local DataFrames to avoid writing one file per core.
        df = df.coalesce(1) if df.isLocal() else df
        if key:
            df = df.withColumn(BUCKET, _bucket_id(key)).sortWithinPartitions(BUCKET)
        df.write.parquet(f"{self.path}/{folder}")
        return folder

    def _publish(self, version: int, manifest: dict) -> None:
        self._files.create_text(_manifest_name(version), json.dumps(manifest))
        logger.info("published version %d of %s", version, self.path)

    def _current(self) -> tuple[int, dict]:
        version = self._latest_version()
        if version == 0:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return version, self._manifest(version)

    def _manifest(self, version: int) -> dict:
        return json.loads(self._files.read_text(_manifest_name(version)))

    def _latest_version(self) -> int:
        """Binary-search the contiguous versions for the latest, to avoid listing a stream's full commit history."""
        upper_bound = 1
        while self._files.has(_manifest_name(upper_bound)):
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect_left(
            candidates,
            True,
            key=lambda version: not self._files.has(_manifest_name(version)),
        )


def _manifest_name(version: int) -> str:
    return f"_versions/{version:010d}.json"


def _bucket_id(key: Sequence[str]) -> Column:
    return pmod(xxhash64(*key), BUCKETS).cast("int")


def _may_be_in_buckets(manifest: dict, buckets: Sequence[int]) -> Column:
    """Build a bucket-pruning predicate. A manifest without ``touched`` has unbucketed files, so all rows match."""
    if "touched" not in manifest or len(buckets) == BUCKETS:
        return lit(True)
    return (
        expr(f"{BUCKET} IN ({', '.join(map(str, buckets))})") if buckets else lit(False)
    )


def _collect_distinct_buckets(df: DataFrame, bucket_col: Column) -> list[int]:
    return [value for (value,) in df.select(bucket_col).distinct().collect()]


class Outputs:
    """A job's output directory, containing one stored table per name.

    Defaults to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (
            path or f"{get_session_checkpoint_dir(spark)}/outputs-{uuid.uuid4().hex}"
        )

    def table(
        self, name: str, key: Sequence[str] = (), precedence: Sequence[str] = ()
    ) -> StoredTable:
        """Return a handle to the named table, which may not exist yet."""
        return StoredTable(self.spark, f"{self.path}/{name}", key, precedence)

    def publish(self, **tables: DataFrame) -> None:
        """Replace the named tables concurrently."""
        run_concurrently(
            self.spark,
            (partial(self.table(name).replace, df) for name, df in tables.items()),
        )

    def read(self, name: str) -> DataFrame:
        """Read the latest snapshot of an existing table."""
        return self.table(name).read()
