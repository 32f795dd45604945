"""Materialize intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from squadworth.runtime import get_session_checkpoint_dir
from squadworth.sources.files import Folder

WRITE_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Spark rebuilds the plan string at each stage, and a literal lookup table can inflate it to megabytes.
    "spark.sql.maxPlanStringLength": "100000",
    # The legacy format stores array elements without wrapping each in a group.
    "spark.sql.parquet.writeLegacyFormat": "true",
}
UNCOMPRESSED_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}


def materialize_to_parquet(rows: DataFrame, *, compressible: bool = True) -> DataFrame:
    """Write ``rows`` as a new Parquet table under ``spark.checkpoint.dir`` and read it back.

    The table survives the loss of any executor. Unlike a checkpoint it is read by column and has a known
    size, on which Spark bases its choice of joins. The shuffles behind it are released as soon as it is
    complete, so a job of many steps needs local disk only for its largest step. A table that consists of
    hashes isn't ``compressible``, and is written faster without the attempt.
    """
    return _materialize_in_dir(
        get_session_checkpoint_dir(rows.sparkSession), rows, compressible=compressible
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function like ``materialize_to_parquet`` whose tables are deleted on exit and must not be read later."""
    with Folder(spark, get_session_checkpoint_dir(spark)).temporary_folder() as folder:
        yield partial(_materialize_in_dir, folder)


def _materialize_in_dir(
    folder: str, rows: DataFrame, *, compressible: bool = True
) -> DataFrame:
    spark = rows.sparkSession
    path = f"{folder}/table-{uuid.uuid4().hex}"
    with configured(spark, WRITE_CONFIG):
        rows.write.options(**({} if compressible else UNCOMPRESSED_OPTIONS)).parquet(
            path
        )
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override session settings for actions inside the block, and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name) for name in settings}
    _set_spark_config(spark, settings)
    try:
        yield
    finally:
        _set_spark_config(spark, previous_settings)


def _set_spark_config(spark: SparkSession, settings: dict[str, str]) -> None:
    for name, value in settings.items():
        spark.conf.set(name, value)
