"""Compute global running totals without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, spark_partition_id

from squadworth.llm.scratch import materialize_to_parquet
from squadworth.runtime import create_local_df


def with_prefix_sums(
    rows: DataFrame, order_by: Sequence[Column | str], /, **values: Column
) -> DataFrame:
    """Add one column per keyword argument, holding the exclusive prefix sum of its non-null expression.

    ``order_by`` must uniquely identify a row. Rows are range-partitioned and summed within each partition. One row of
    totals per partition is collected to the driver to offset the later partitions. ``rows`` is scanned twice.
    """
    partitioned_df = materialize_to_parquet(
        rows.repartitionByRange(*order_by).withColumn("range_no", spark_partition_id())
    )
    totals_df = partitioned_df.groupBy("range_no").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    partition_totals = sorted(totals_df.collect())
    offsets = (
        accumulate([row[name] for row in partition_totals], initial=0)
        for name in values
    )
    offsets_df = create_local_df(
        rows.sparkSession,
        zip((row.range_no for row in partition_totals), *offsets),
        totals_df.schema.toDDL(),
    )
    window = (
        Window.partitionBy("range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {
        name: col(name) + coalesce(F.sum(value).over(window), lit(0))
        for name, value in values.items()
    }
    return (
        partitioned_df.join(broadcast(offsets_df), "range_no")
        .withColumns(prefix_sums)
        .drop("range_no")
    )
