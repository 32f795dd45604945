"""Deterministic stratified sampling: a fixed-size simple random sample from every group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, expr, lit, log, xxhash64

from squadworth.functions.draws import SEED, hash_to_uniform
from squadworth.operators.ranking import top_n_per_group


def sample_per_group(
    rows: DataFrame, group: Sequence[str], sample_size: int, seed: int = SEED
) -> DataFrame:
    """Sample up to ``sample_size`` rows per non-null group, without replacement and independently of row order.

    ``weight`` is the number of input rows that each sampled row represents.

    Every row gets an exponentially distributed sort key, and the rows with the smallest keys are selected.
    Duplicate rows are separate candidates, but at most ``sample_size`` of them can be selected, so only that many
    keys are generated, directly as order statistics (Renyi, 1953). Further duplicates add no cost to this step.
    Counting duplicates is the only full shuffle; after it, each task emits only its local top N.
    """
    columns = rows.columns
    row_counts = rows.groupBy(*columns).agg(expr("count(*) AS _copies"))

    def next_order_statistic(acc: Column, rank: Column) -> Column:
        return acc - log(hash_to_uniform(xxhash64("_row", rank))) / (
            col("_copies") - rank + 1
        )

    candidates = (
        row_counts.withColumn("_row", xxhash64(lit(seed), *columns))
        .selectExpr(
            "*", f"explode(sequence(1, least(_copies, {sample_size}))) AS _copy"
        )
        .withColumn(
            "_time",
            aggregate(expr("sequence(1, _copy)"), lit(0.0), next_order_statistic),
        )
    )
    weights = rows.groupBy(*group).agg(
        expr(f"count(*) / least(count(*), {sample_size}) AS weight")
    )
    sampled = top_n_per_group(candidates, group, ["_time", *columns], sample_size)
    return sampled.join(weights, list(group)).select(*columns, "weight")
