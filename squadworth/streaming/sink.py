"""Idempotent streaming sink for stored tables, so restarts neither lose nor duplicate data."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from squadworth.sources.store import StoredTable

# Data may arrive years late, so state can't expire. RocksDB keeps it on disk rather than on the heap, changelog
# checkpointing uploads only each batch's changes, and disabling row count tracking saves a lookup per write.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Table writes sort in memory, where unaggregated fact rows take many times their Parquet size.
SMALL_SPLIT_DEFAULTS = {
    SPLIT_SIZE: "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def upsert_available_data(
    stream_df: DataFrame,
    table: StoredTable,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    *,
    small_tasks: bool = False,
) -> DataFrame:
    """Upsert all data that arrived since the last run into ``table``, and return the table's contents.

    ``transform_batch`` maps a micro-batch of updated rows to table rows with unique keys. It must return
    absolute values rather than increments: Spark replays the last batch after an interruption, so the
    upsert has to be idempotent. The checkpoint is stored in the table's directory to keep the two
    in sync.

    Use ``small_tasks`` for stateless streams that write unaggregated fact rows. It lowers the session's input
    split size during the run, unless the user has set it, and uses one shuffle partition per split.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        if small_tasks:
            # The micro-batch belongs to the query's cloned session.
            batch_df.sparkSession.conf.set(
                SHUFFLE_PARTITIONS, max(1, batch_df.rdd.getNumPartitions())
            )
        table.upsert(transform_batch(batch_df))

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
        .option("checkpointLocation", f"{table.path}/_checkpoint")
        .trigger(availableNow=True)
    )
    # A file source splits each batch using the config of the session that created it, not the query's clone.
    with _apply_conf_defaults(
        stream_df.sparkSession, SMALL_SPLIT_DEFAULTS if small_tasks else {}
    ):
        with _apply_conf_defaults(stream_df.sparkSession, STATE_STORE_DEFAULTS):
            query = writer.start()
        query.awaitTermination()
    if not table.exists():
        table.replace(
            transform_batch(
                stream_df.sparkSession.createDataFrame([], stream_df.schema)
            )
        )
    return table.read()


@contextmanager
def _apply_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for config keys the user hasn't set. A query copies the config when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
