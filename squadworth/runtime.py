"""Spark session utilities for checkpointing, partitioning and running concurrent actions."""

from __future__ import annotations

import math
import re
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
ROWS_PER_TASK = 500_000


def get_session_checkpoint_dir(spark: SparkSession) -> str:
    """The session's folder under ``spark.checkpoint.dir``, which every executor can reach.

    A temporary folder stands in only when Spark runs on this machine alone.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="squadworth-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_session_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def ensure_parallelism(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition ``rows`` by ``key`` if its partition count is at most half the default parallelism.

    Use before expensive transformations to avoid idle cores. Inputs with enough partitions are returned unchanged.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(*key)
        if 2 * rows.rdd.getNumPartitions() <= parallelism
        else rows
    )


def partition_count(*dfs: DataFrame) -> int:
    """Return a partition count for the combined inputs, targeting at most ``ROWS_PER_TASK`` rows per partition.

    The result is at least the default parallelism, so every core is used. The session's shuffle partition count is
    fixed, and Spark coalesces partitions by compressed size, but narrow rows of IDs need roughly 20 times that size
    to sort or aggregate.
    """
    parallelism = dfs[0].sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(sum(df.count() for df in dfs) / ROWS_PER_TASK))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently so that small stages don't leave the cluster idle."""
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def compute_in_tasks(
    spark: SparkSession, figures: Callable[[int], Sequence[float]], count: int
) -> list[list[float]]:
    """Run ``figures(i)`` in a separate task for each ``i`` in ``range(count)`` and collect the results in order.

    Intended for expensive model fits with small results.
    """

    def compute_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "figures", pa.array(map(figures, batch["id"].to_pylist()))
            )

    results_df = spark.range(count, numPartitions=count).mapInArrow(
        compute_partition, "id long, figures array<double>"
    )
    return [row.figures for row in sorted(results_df.collect())]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small local DataFrame (e.g. coefficients or fold errors) that can be read without a Spark job."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
