"""Exact ranking, medians and deduplication without sending a whole table or group through one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    broadcast,
    collect_list,
    desc,
    explode,
    expr,
    isnotnull,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from squadworth.functions.sql_text import quoted
from squadworth.runtime import materialize

# monotonically_increasing_id stores the row number in this many low bits and the partition ID above them.
ROW_BITS = 33
HEATS = 256
# Size, in 64-bit words, of the bitmap that flags duplicate keys.
REPEAT_WORDS = 2**20


def with_global_rank(rows: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Add the exact zero-based global rank as ``place``, and return the result with its row count.

    ``order_by`` must uniquely identify a row, which also lets a run of equal values span many partitions.
    Rows are range-partitioned, sorted and numbered within partitions. Only one count per partition is collected.
    """
    indexed = materialize(
        rows.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = f"int(shiftright(_id, {ROW_BITS}))"
    row_index = f"(_id & {2**ROW_BITS - 1})"
    sizes = dict(indexed.groupBy(expr(partition_id)).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)), initial=0
        )
    )
    global_rank = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}] + {row_index}"
    )
    return indexed.withColumn("place", global_rank).drop("_id"), offsets[-1]


def mean_and_median(
    rows: DataFrame, group: Sequence[str], value: str, key: Sequence[str]
) -> DataFrame:
    """Compute the ``row_count``, ``mean`` and exact ``median`` of each group's non-null values.

    ``key`` must uniquely identify a row. Spark's ``median`` holds all of a group's values in one task,
    so this ranks the whole table once instead and joins each group to its one or two middle ranks.
    """
    order_by = [*group, value, *key]
    ranked, _ = with_global_rank(
        rows.select(*order_by).filter(isnotnull(value)), order_by
    )
    rank_bounds_sum = "min(place) + max(place)"
    group_stats = ranked.groupBy(*group).agg(
        expr("count(*) AS row_count"),
        expr(f"avg({quoted(value)}) AS mean"),
        expr(
            f"array(({rank_bounds_sum}) DIV 2, ({rank_bounds_sum} + 1) DIV 2) AS middle"
        ),
    )
    return (
        group_stats.withColumn("place", explode("middle"))
        .join(ranked.select("place", value), "place")
        .groupBy(*group, "row_count", "mean")
        .agg(avg(value).alias("median"))
    )


def top_n_per_group(
    rows: DataFrame, group: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group by ``order_by``, with a one-based ``rank``.

    Rows are first ranked within salt buckets, so the final window sees at most ``HEATS * count`` rows per group.
    """
    salted_rank = row_number().over(
        Window.partitionBy(*group, "_heat").orderBy(*order_by)
    )
    final_rank = row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return (
        rows.withColumn("_heat", spark_partition_id() % HEATS)
        .withColumn("rank", salted_rank)
        .filter(f"rank <= {count}")
        .withColumn("rank", final_rank)
        .filter(f"rank <= {count}")
        .drop("_heat")
    )


def first_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    count: int = 1,
) -> DataFrame:
    """Return the first ``count`` rows per key by ``order_by``, with a one-based ``rank``.

    Spark applies a small rank limit before the shuffle, so a hot key sends only ``count`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(f"rank <= {count}")


def greatest_per_key(
    rows: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row in descending ``precedence`` order with nulls last."""
    return first_n_per_key(rows, key, [desc(name) for name in precedence]).drop("rank")


def deduplicate_mostly_unique(
    rows: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate like ``greatest_per_key``, optimised for wide rows with few duplicate keys.

    Key hashes that occur more than once are flagged in a bitmap of bounded size. Only rows whose bit is set are
    shuffled and ranked; the rest have unique keys and skip the shuffle. ``rows`` is scanned three times.
    """
    hashed = rows.withColumn("_hash", xxhash64(*key))
    word_index = pmod(shiftright("_hash", 6), REPEAT_WORDS)
    bit_mask = "shiftleft(1L, int(_hash & 63))"
    duplicate_hashes = hashed.groupBy("_hash").count().filter("count > 1")
    bitmap = materialize(
        duplicate_hashes.groupBy(word_index.alias("_word")).agg(
            expr(f"bit_or({bit_mask}) AS _bits")
        )
    )
    joined = hashed.withColumn("_word", word_index).join(
        broadcast(bitmap), "_word", "left"
    )
    maybe_duplicate = expr(f"(coalesce(_bits, 0) & {bit_mask}) != 0")
    columns = list(map(quoted, rows.columns))
    deduplicated = greatest_per_key(
        joined.filter(maybe_duplicate).select(columns), key, precedence
    )
    return joined.filter(~maybe_duplicate).select(columns).unionByName(deduplicated)


def top_n_rows(rows: DataFrame, order_by: Sequence[str], count: int) -> DataFrame:
    """Return the first ``count`` rows of the table by ascending ``order_by``, with a one-based ``row_no``."""
    fields = [*order_by, *(name for name in rows.columns if name not in order_by)]
    head = (
        rows.orderBy(*order_by)
        .limit(count)
        .agg(sort_array(collect_list(struct(*fields))).alias("head"))
    )
    return head.selectExpr("posexplode(head)").selectExpr(
        "bigint(pos + 1) AS row_no", *(f"col.{quoted(name)}" for name in rows.columns)
    )
