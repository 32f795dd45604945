"""Approximate nearest-neighbour search by inner product, using an LSH forest (Bawa et al., 2005).

Each tree is a sorted array of all rows' random-hyperplane hashes, so rows that share a prefix form a contiguous
range. The arrays are range-partitioned into shards across the cluster, and a query is routed only to the shards that
contain its prefixes. The first round descends each tree to the longest prefix that the query shares with a few rows.
Later rounds ascend all trees synchronously until it is unlikely that a row scoring above the current k-th result has
been missed. This stops early on clustered data, and late when all rows are roughly equidistant.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    dense_rank,
    desc,
    expr,
    isnotnull,
    lit,
)

from squadworth.functions.draws import SEED
from squadworth.llm.batches import limit_batch_size, runs
from squadworth.llm.expressions import fingerprint, named
from squadworth.llm.scratch import materialize_to_parquet
from squadworth.llm.vectors import as_matrix, is_valid_vector, row_norms, normalize_rows
from squadworth.operators.ranking import first_n_per_key

HASH_BITS = 48
# Shard boundaries are estimated from SAMPLED_PER_RANGE rows per range, with at most MAX_RANGES ranges per tree.
SAMPLED_PER_RANGE, MAX_RANGES = 32, 2**13
# The descent stops at a prefix that matches this many rows per requested neighbour.
FIRST_ROWS_PER_NEIGHBOUR = 16
# The first ascent shortens the prefix by at most this many bits. The limit doubles every round.
FIRST_STEP = 6
VALUES_PER_SLICE = 2**20

SHARD = ["dims", "shard"]
FOUND = pa.schema(
    {"query": pa.int64(), "depth": pa.int64(), "id": pa.int64(), "score": pa.float64()}
)
NORM = "sqrt(aggregate(vector, 0D, (total, value) -> total + double(value) * value))"


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    count: int = 20,
    *,
    recall: float = 0.95,
    trees: int | None = None,
    shard_rows: int = 2**13,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find the approximate top ``count`` candidates by inner product for each query.

    Returns ``query_id``, ``rank`` (1-based, ties broken by smaller id), the candidate's id and ``score``, the exact
    inner product in double precision. Each true neighbour is found with probability at least ``recall``, and
    ``recall=1`` makes the search exact. If there are fewer than ``count`` candidates, all are returned. A query never
    matches the candidate with its own id.

    Ids must be integers. Rows are skipped if the id is null, or the vector is null, empty, zero or has a null or
    non-finite element. Rows with the same id are deduplicated by keeping the greatest vector. Only vectors of the same
    dimension are compared, other columns are ignored, and empty input returns an empty result.

    Each task holds about ``shard_rows`` candidates at a time. Each of the ``trees`` narrows the search but shuffles
    another copy of the candidates. The default is 4 trees for up to half a million rows and about 20 for a billion.
    """
    if count < 1:
        raise ValueError("count must be at least 1")
    valid_queries = materialize_to_parquet(
        _deduplicate_by_id(queries, id_column, vector_column)
    )
    # Ties are broken by smaller id, so further duplicates of a vector can't be in any query's top results.
    rows = materialize_to_parquet(
        first_n_per_key(
            _deduplicate_by_id(candidates, id_column, vector_column),
            ["copy_of"],
            ["id"],
            count + 1,
        )
    )
    forest = LSHForest.planted(rows, trees, shard_rows)
    results = _search(
        forest,
        materialize_to_parquet(first_n_per_key(valid_queries, ["copy_of"], ["id"])),
        rows,
        count + 1,
        recall,
    )
    non_self_matches = f"slice(filter(best, found -> found.id != id), 1, {count})"
    ranked = valid_queries.join(results, "copy_of").selectExpr(
        "id AS query_id", f"posexplode({non_self_matches}) AS (at, found)"
    )
    neighbour = col("found.id").alias(id_column)
    score = expr("0 - found.cost AS score")
    return ranked.select("query_id", expr("at + 1 AS rank"), neighbour, score)


@dataclass(frozen=True)
class LSHForest:
    """Hashes rows and assigns them to shards. Hashes start with the tree index, so one sorted array holds all trees.

    Vectors are divided by the maximum norm, ``longest``, and given an extra coordinate that makes them unit length. A
    larger inner product with a query then means a smaller angle, which is what random hyperplanes detect. ``cuts`` are
    the range boundaries, and each range has ``parts`` shards. A hash equal to a boundary is spread over adjacent ranges.
    """

    trees: int
    longest: float
    parts: int
    cuts: np.ndarray

    @classmethod
    def planted(cls, rows: DataFrame, trees: int | None, shard_rows: int) -> LSHForest:
        """Build a forest for ``rows``. Boundaries come from a bounded sample and affect shard balance, not the index."""
        num_rows, max_norm = rows.selectExpr(
            "greatest(1, count(*))", f"max({NORM})"
        ).first()
        shards_per_range = math.ceil(num_rows / shard_rows / MAX_RANGES)
        num_ranges = math.ceil(num_rows / shard_rows / shards_per_range)
        unpartitioned = cls(
            trees or max(4, round(num_rows**0.2 / 3)),
            max_norm or 1.0,
            shards_per_range,
            np.empty(0, np.int64),
        )
        sample = rows.filter(
            f"pmod(xxhash64(id), {num_rows}) < {SAMPLED_PER_RANGE * num_ranges}"
        )
        hashes = np.sort(
            unpartitioned.entries(sample)
            .select("string")
            .toArrow()["string"]
            .to_numpy()
        )
        total_ranges = unpartitioned.trees * num_ranges if len(hashes) else 1
        return replace(
            unpartitioned,
            cuts=hashes[np.arange(1, total_ranges) * len(hashes) // total_ranges],
        )

    def entries(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per tree, adding its hash (``string``) and ``shard`` in that tree."""
        return _assign_to_shards(rows.select("id", "dims", "vector"), self._place)

    def visits(self, queries: DataFrame) -> DataFrame:
        """Route each query to every ``shard`` containing its ``depth``-bit prefix, or by its full hash in round one."""
        return _assign_to_shards(
            queries.select("id", "dims", "vector", "depth", "floor"), self._route
        )

    def safe_depth(self, recall: float) -> str:
        """Return SQL for the longest prefix at which some tree finds a row scoring ``floor`` with probability ``recall``."""
        cosine = f"least(1 - 1e-9, greatest(-1, nanvl(try_divide(floor, norm * double('{self.longest}')), -1)))"
        log_tree_recall = math.log(1 - (1 - recall) ** (1 / self.trees))
        return f"least({HASH_BITS}, coalesce(floor({log_tree_recall}D / ln(1 - acos({cosine}) / pi())), 0))"

    def _place(self, rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        scaled = as_matrix(rows["vector"]) / self.longest
        hashes = self._strings(
            np.column_stack(
                [scaled, np.sqrt(np.maximum(0, 1 - row_norms(scaled) ** 2))]
            )
        )
        return hashes, self._home(hashes, rows["id"]), np.ones_like(hashes)

    def _route(self, queries: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        hashes = self._strings(
            np.column_stack(
                [normalize_rows(as_matrix(queries["vector"])), np.zeros(len(queries))]
            )
        )
        if queries["depth"].null_count:
            return hashes, self._home(hashes, queries["id"]), np.ones_like(hashes)
        depths = queries["depth"].to_numpy()[:, None]
        first, last = _find_prefix_range(self.cuts, hashes, depths)
        # At depth 0 every tree covers all rows, so searching one tree is enough.
        is_needed = (depths > 0) | (np.arange(self.trees) == 0)
        return hashes, first * self.parts, (last + 1 - first) * self.parts * is_needed

    def _home(self, hashes: np.ndarray, ids: pa.Array) -> np.ndarray:
        first, last = _find_prefix_range(self.cuts, hashes, HASH_BITS)
        salt = (ids.to_numpy() * 0x5851F42D4C957F2D >> 32)[:, None]
        return first * self.parts + salt % ((last + 1 - first) * self.parts)

    def _strings(self, points: np.ndarray) -> np.ndarray:
        planes = np.random.default_rng(SEED).standard_normal(
            (self.trees, points.shape[1], HASH_BITS)
        )
        weights = 2.0 ** np.arange(HASH_BITS)[::-1]
        hashes = np.column_stack(
            [(points @ tree_planes > 0) @ weights for tree_planes in planes]
        ).astype(np.int64)
        return hashes | np.arange(self.trees) << HASH_BITS


class Shard:
    """A contiguous range of the sorted hashes, with the corresponding ids and vectors."""

    def __init__(self, entries: pa.Table):
        self.strings = entries["string"].to_numpy()
        self.ids = entries["id"].to_numpy()
        self.vectors = as_matrix(entries["vector"])
        self._longest = row_norms(self.vectors).max()

    def search(self, probes: pa.RecordBatch, count: int) -> Iterator[pa.RecordBatch]:
        """Yield each query's top prefix matches that score at least ``floor``, batching matrix products by prefix."""
        hashes = probes["string"].to_numpy()
        queries = as_matrix(probes["vector"])
        depths = (
            self._descend(hashes, count)
            if probes["depth"].null_count
            else probes["depth"].to_numpy()
        )
        min_scores = probes["floor"].fill_null(-math.inf).to_numpy()
        query_ids = probes["id"].to_numpy()
        spans, span_idx = np.unique(
            np.column_stack(_find_prefix_range(self.strings, hashes, depths)),
            axis=0,
            return_inverse=True,
        )
        for (start, stop), group in zip(
            spans, np.split(np.argsort(span_idx), np.cumsum(np.bincount(span_idx)))
        ):
            for chunk_idx in (
                group[chunk]
                for chunk in runs(np.full(len(group), stop - start), VALUES_PER_SLICE)
            ):
                query_idx, ids, scores = self._best(
                    queries[chunk_idx], min_scores[chunk_idx], slice(start, stop), count
                )
                yield pa.record_batch(
                    [
                        query_ids[chunk_idx[query_idx]],
                        depths[chunk_idx[query_idx]],
                        ids,
                        scores,
                    ],
                    FOUND,
                )

    def _descend(self, hashes: np.ndarray, count: int) -> np.ndarray:
        starts, stops = _find_prefix_range(
            self.strings, hashes[:, None], np.arange(HASH_BITS + 1)
        )
        sizes = stops - starts
        return (
            sizes >= np.minimum(sizes[:, :1], FIRST_ROWS_PER_NEIGHBOUR * count)
        ).sum(axis=1) - 1

    def _best(
        self, queries: np.ndarray, min_scores: np.ndarray, span: slice, count: int
    ) -> tuple[np.ndarray, ...]:
        vectors, ids = self.vectors[span], self.ids[span]
        approx_scores = queries @ vectors.T
        if np.count_nonzero(approx_scores >= min_scores[:, None]) > count * len(
            queries
        ):
            min_scores = np.maximum(
                min_scores, np.partition(approx_scores, -count, axis=1)[:, -count]
            )
        # Matrix product rounding depends on shape, so rescore the candidates to get bit-identical scores in every shard.
        query_idx, row_idx = np.nonzero(
            ~(
                approx_scores
                < (min_scores - 1e-12 * self._longest * row_norms(queries))[:, None]
            )
        )
        scores = np.empty(len(query_idx))
        for chunk in runs(np.full(len(query_idx), vectors.shape[1]), VALUES_PER_SLICE):
            scores[chunk] = (queries[query_idx[chunk]] * vectors[row_idx[chunk]]).sum(
                axis=1
            )
        top_k = np.lexsort((ids[row_idx], -scores, query_idx))[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < count
        ]
        return query_idx[top_k], ids[row_idx[top_k]], scores[top_k]


def _deduplicate_by_id(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    rows = rows.select(
        named(id_column).cast("long").alias("id"), named(vector_column).alias("vector")
    )
    valid_rows = rows.filter(isnotnull("id") & is_valid_vector(col("vector")))
    derived_columns = {
        "dims": array_size("vector"),
        "copy_of": fingerprint(col("vector")),
    }
    return (
        valid_rows.groupBy("id")
        .agg(expr("max(vector) AS vector"))
        .withColumns(derived_columns)
    )


def _search(
    forest: LSHForest, queries: DataFrame, rows: DataFrame, count: int, recall: float
) -> DataFrame:
    """Return the ``best`` matches for each distinct query vector, sorted by ascending ``cost`` (the negated score)."""
    entries = forest.entries(rows)
    safe_depth = forest.safe_depth(recall)
    initial_columns = (
        "bigint(NULL) AS depth",
        "double(NULL) AS floor",
        "array_repeat(struct(0D AS cost, 0L AS id), 0) AS best",
    )
    initial_state = _round(
        forest,
        queries.selectExpr("*", f"{NORM} AS norm", *initial_columns),
        entries,
        count,
    )
    pending = initial_state
    completed = []
    step = FIRST_STEP
    while not completed or not pending.isEmpty():
        widened_queries = pending.withColumn(
            "depth", expr(f"greatest({safe_depth}, depth - {step})")
        )
        state = _round(forest, widened_queries, entries, count)
        pending = state.filter(f"depth > {safe_depth}")
        step = 2 * step
        completed.append(
            state.filter(f"depth <= {safe_depth}").select("copy_of", "best")
        )
    return reduce(DataFrame.union, completed)


def _round(
    forest: LSHForest, queries: DataFrame, entries: DataFrame, count: int
) -> DataFrame:
    """Run one search round over all trees, updating each query's ``best`` matches and ``floor`` (the k-th best score)."""
    probes = forest.visits(queries)
    # The number of ranges is bounded, so broadcast the probed ranges and shuffle only their entries.
    range_id = expr(f"shard DIV {forest.parts}")
    probed_ranges = broadcast(probes.select(range_id.alias("range")).distinct())
    combined = entries.join(
        probed_ranges, range_id == col("range"), "left_semi"
    ).withColumn("is_visit", lit(0))
    combined = combined.unionByName(
        probes.withColumn("is_visit", lit(1)), allowMissingColumns=True
    )
    search = limit_batch_size(queries.sparkSession)(
        partial(_search_shards, count=count)
    )
    matches = combined.repartition(*SHARD).sortWithinPartitions(
        *SHARD, "is_visit", "string"
    )
    matches = matches.mapInArrow(
        search, "query long, depth long, id long, score double"
    )
    previous_matches = queries.selectExpr(
        "id AS query", "depth", "inline(best)"
    ).selectExpr("query", "depth", "id", "0 - cost")
    rank = dense_rank().over(Window.partitionBy("query").orderBy(desc("score"), "id"))
    merged = (
        matches.union(previous_matches)
        .withColumn("place", rank)
        .filter(f"place <= {count}")
        .groupBy("query")
        .agg(
            expr("sort_array(collect_set(struct(0 - score AS cost, id))) AS best"),
            expr("min(depth) AS reached"),
        )
    )
    state = queries.drop("best").join(merged, expr("id = query"), "left")
    updated_columns = {
        "depth": coalesce("depth", "reached"),
        "floor": expr(f"0 - get(best, {count - 1}).cost"),
    }
    return materialize_to_parquet(
        state.withColumns(updated_columns).drop("query", "reached")
    )


def _assign_to_shards(
    rows: DataFrame, partitioner: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]
) -> DataFrame:
    """Replicate rows to their shards. ``partitioner`` returns the hash, first shard and shard count per row and tree."""

    @limit_batch_size(rows.sparkSession)
    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims in np.unique(batch["dims"]):
                group = batch.filter(batch["dims"].to_numpy() == dims)
                hashes, first_shards, shard_counts = (
                    array.ravel() for array in partitioner(group)
                )
                for chunk in runs(shard_counts * dims, VALUES_PER_SLICE):
                    hash_idx = np.repeat(
                        np.arange(chunk.start, chunk.stop), shard_counts[chunk]
                    )
                    shards = (
                        first_shards[hash_idx]
                        + np.arange(len(hash_idx))
                        - np.searchsorted(hash_idx, hash_idx)
                    )
                    replicas = group.take(hash_idx * len(group) // len(hashes))
                    yield replicas.append_column(
                        "string", pa.array(hashes[hash_idx])
                    ).append_column("shard", pa.array(shards))

    return rows.mapInArrow(
        replicate, ", ".join([*map(" ".join, rows.dtypes), "string long", "shard long"])
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Load each shard's entries, which must arrive first, then stream any number of queries against them."""
    loaded_key = shard = None
    for (*shard_key, is_probe), group in groupby(
        _split_batches_by_key(batches), lambda keyed_batch: keyed_batch[0]
    ):
        if not is_probe:
            loaded_key = shard_key
            shard = Shard(pa.Table.from_batches(batch for _, batch in group))
        elif shard_key == loaded_key:
            for _, probes in group:
                yield from pa.Table.from_batches(
                    shard.search(probes, count), FOUND
                ).combine_chunks().to_batches()


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    for batch in batches:
        keys = np.column_stack([batch[name] for name in (*SHARD, "is_visit")])
        starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1))
        yield from (
            (keys[start].tolist(), batch[start:stop])
            for start, stop in pairwise([*starts, len(batch)])
        )


def _find_prefix_range(
    sorted_hashes: np.ndarray, hashes: np.ndarray, depths: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of the ``sorted_hashes`` that share their first ``depths`` bits with each hash."""
    suffix_mask = (1 << (HASH_BITS - depths)) - 1
    return np.searchsorted(sorted_hashes, hashes & ~suffix_mask), np.searchsorted(
        sorted_hashes, hashes | suffix_mask, "right"
    )
