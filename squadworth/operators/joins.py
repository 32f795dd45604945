"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from squadworth.functions.draws import SEED
from squadworth.functions.sql_text import quoted

MAX_BROADCAST_BYTES = 32 * 2**20
HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 1_000
SAMPLES_PER_HOT_KEY = 100
SALTS_PER_PARTITION = 4

logger = logging.getLogger(__name__)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join a lookup table that is usually small but grows with the data.

    The lookup is broadcast if its estimated size is at most ``max_bytes``; otherwise the join is salted.
    """
    size_bytes = lookup_df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    if size_bytes <= max_bytes:
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    hot_rows: int = HOT_KEY_ROWS,
    key_counts: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting the hot keys of ``df`` to spread them across tasks.

    Spark's built-in skew handling doesn't apply when a join side comes directly from an aggregation. Only
    lookup rows with hot keys are replicated. Hot key detection affects load balance, never the result.
    It uses ``key_counts`` (the row ``count`` per key) if given, and a sample of ``df`` otherwise.
    ``partitions`` overrides the session's shuffle partition count for the join.
    """

    def repartition_and_join(
        left: DataFrame, right: DataFrame, on: list[str]
    ) -> DataFrame:
        if partitions:
            left = left.repartition(partitions, *on)
            right = right.repartition(partitions, *on)
        return left.join(right, on, how)

    key_hash_expr = f"xxhash64({', '.join(map(quoted, join_keys))})"
    if key_counts is None:
        fraction = min(1.0, SAMPLES_PER_HOT_KEY / hot_rows)
        key_counts = (
            df.select(*join_keys).sample(fraction, SEED).groupBy(*join_keys).count()
        )
        hot_rows = hot_rows * fraction
    hot_key_hashes = _find_hot_key_hashes(key_counts, key_hash_expr, hot_rows)
    if not hot_key_hashes:
        return repartition_and_join(df, lookup_df, list(join_keys))
    is_hot_key = f"{key_hash_expr} IN ({', '.join(f'{key_hash}L' for key_hash in hot_key_hashes)})"
    num_salts = SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    logger.info(
        "spreading %d hot values of %s over %d salts",
        len(hot_key_hashes),
        ", ".join(join_keys),
        num_salts,
    )
    # Hashing the partition id spreads exact duplicates across salts and, unlike rand(), is stable on task retry.
    salted_df = df.selectExpr(
        "*",
        f"if({is_hot_key}, pmod(hash(spark_partition_id(), *), {num_salts}), 0) AS _salt",
    )
    replicated_lookup_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, if({is_hot_key}, {num_salts - 1}, 0))) AS _salt"
    )
    return repartition_and_join(
        salted_df, replicated_lookup_df, [*join_keys, "_salt"]
    ).drop("_salt")


def _find_hot_key_hashes(
    key_counts: DataFrame, key_hash_expr: str, hot_rows: float
) -> list[int]:
    """Return the hashes of the most frequent keys with at least ``hot_rows`` rows.

    Any key cut off by the ``MAX_HOT_KEYS`` limit accounts for less than 1/MAX_HOT_KEYS of all rows.
    """
    hot_keys = (
        key_counts.filter(f"count >= {hot_rows}")
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return [key_hash for (key_hash,) in hot_keys.selectExpr(key_hash_expr).collect()]
