"""Deterministically shuffle rows into shards with balanced row counts.

Rows are indexed in key order, and a keyed Feistel permutation maps each index to a shuffled position.
A row's shard and slot are derived from that position, so they can be computed from its index alone.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from squadworth.functions.draws import SEED
from squadworth.llm.expressions import let, named
from squadworth.operators.ranking import with_global_rank

FEISTEL_ROUNDS = 6


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    key: Sequence[str] = ("doc_id",),
    seed: int = SEED,
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous zero-based ``slot`` within it. Shard sizes differ by at most one row.

    The result depends on the rows and the seed, not on input order or partitioning. Null keys sort first, ties are
    broken by a content hash, and duplicate rows each get a slot. Shards are balanced by row count, regardless of text
    length. Empty input gives an empty result. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    keyed_df = df.select(
        struct(*map(named, key)).alias("key"),
        xxhash64(struct("*").cast("string")).alias("content"),
        # Salt so heavily duplicated rows can span range partitions. They are identical, so their order is irrelevant.
        spark_partition_id().alias("origin"),
        struct("*").alias("row"),
    )
    ranked_df, count = with_global_rank(keyed_df, ["key", "content", "origin"])
    shuffled_df = ranked_df.select(
        "row", permute_index(col("place"), count, seed).alias("place")
    )
    data_cols = (
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    )
    return shuffled_df.select(
        *data_cols,
        expr(f"int(place % {num_shards}) AS shard"),
        expr(f"place DIV {num_shards} AS slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory, partitioned by shard.

    A large shard is written by multiple tasks. Reading its Parquet files in filename order preserves slot order.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def permute_index(index: Column, count: int, seed: int = SEED) -> Column:
    """Map ``index`` through a pseudo-random permutation of ``range(count)``.

    The Feistel network permutes the smallest square domain covering the range, and cycle walking re-encrypts any
    out-of-range result. Both the walk length and the number of rows that need one are bounded by the number of unused
    values in the domain, at most about ``2 * sqrt(count)``.
    """
    radix = math.isqrt(max(count - 1, 0)) + 1

    def apply_feistel_round(value: Column, round_number: Column) -> Column:
        high = call_function("div", value, lit(radix))
        low = value % radix
        return (
            low * radix
            + (high + pmod(xxhash64(lit(seed), round_number, low), radix)) % radix
        )

    def encrypt(value: Column) -> Column:
        return aggregate(
            sequence(lit(1), lit(FEISTEL_ROUNDS)), value, apply_feistel_round
        )

    def cycle_walk(start: Column) -> Column:
        steps = array_repeat(
            lit(True), when(start < count, 0).otherwise(radix * radix - count)
        )
        return aggregate(
            steps,
            start,
            lambda value, _: when(value < count, value).otherwise(encrypt(value)),
        )

    return let(encrypt(index.cast("long")), cycle_walk)
