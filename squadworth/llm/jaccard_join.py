"""Near-duplicate document detection by Jaccard similarity of word n-grams, using MinHash LSH.

Candidate generation shuffles only band hashes. Text is fetched only for documents that share a bucket
with another document, and each candidate pair is verified once against the full n-gram sets.

Each bucket is identified by its first document, its representative (``leader``). Near duplicates collide in many
bands, but usually with the same representative, so text is shuffled once per representative instead of once per band.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, posexplode, struct, to_json, when

from squadworth.functions.draws import SEED
from squadworth.llm.batches import limit_batch_size
from squadworth.llm.expressions import (
    fingerprint,
    has_word,
    named,
    sanitize_text,
    word_hashes,
)
from squadworth.llm.linking import (
    compare_in_tiles,
    build_distinct_nodes,
    assign_clusters,
)
from squadworth.llm.scratch import materialize_to_parquet
from squadworth.operators.ranking import first_n_per_key

TILE_WORDS = 2**19
GRAMS_PER_SLICE = 2048
# The multiplier of the SplitMix64 finalizer.
HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class Banding(NamedTuple):
    """MinHash LSH banding parameters. Two documents are candidates if they match on all ``rows`` of any band."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with the given similarity becomes a candidate."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int = 128) -> Banding:
    """Choose the most rows per band, then the fewest bands, that achieve ``recall`` for pairs at ``threshold``."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(threshold) >= recall:
                return Banding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes can't reach a recall of {recall} at a similarity of {threshold}"
    )


def cluster_by_jaccard(
    documents: DataFrame,
    threshold: float = 0.8,
    *,
    gram_words: int = 5,
    recall: float = 0.9999,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_rows: int = 512,
) -> DataFrame:
    """Cluster documents by linking pairs whose word n-gram sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row with only its id, ``class_id`` (the smallest id in its connected component),
    ``n_links`` (the number of directly linked rows), ``kept`` (whether ``class_id`` is the row's own id) and the
    ``fingerprint`` of its text. There are no false positives. A pair at the threshold is found with probability
    ``recall``, and more similar pairs with higher probability.

    Word comparison is case-insensitive. Text with fewer than ``gram_words`` words is treated as a single n-gram,
    and null or blank text is never linked. Long text is not truncated. Ids need not be unique: duplicate rows link
    to each other, and ``class_id`` is null only if the cluster has no other id. Empty input returns an empty
    result. Each task compares at most about ``tile_rows`` by ``tile_rows`` documents.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie above 0 and at most at 1")
    text = sanitize_text(text_column)
    texts = documents.select(
        named(id_column).alias("id"),
        _text_fingerprint(text).alias("fingerprint"),
        text.alias("text"),
    )
    members = materialize_to_parquet(
        _with_band_hashes(texts, choose_banding(threshold, recall), gram_words)
    )
    nodes = build_distinct_nodes(members, "size", "bands")
    candidates = materialize_to_parquet(_with_bucket_representatives(nodes))
    entries = candidates.selectExpr(
        "node",
        "explode(array_distinct(map_values(leaders))) AS leader",
        "true AS resident",
        f"least(1, greatest(1 / {tile_rows}, size / {TILE_WORDS})) AS load",
    )
    find_links = partial(_links, threshold=threshold, gram_words=gram_words)
    links = compare_in_tiles(
        entries, ["leader"], _build_payloads(candidates, texts), find_links
    )
    clusters = assign_clusters(members, nodes, links)
    return clusters.select(
        col("id").alias(id_column), "class_id", "n_links", "kept", "fingerprint"
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the full row with the smallest id in each ``cluster_by_jaccard`` cluster, deduplicating it if repeated."""
    clusters = cluster_by_jaccard(
        documents, threshold, id_column=id_column, text_column=text_column
    )
    duplicate_keys = clusters.filter("NOT kept").select(
        struct(named(id_column), "fingerprint").alias("key")
    )
    join_key = struct(
        named(id_column),
        _text_fingerprint(sanitize_text(text_column)).alias("fingerprint"),
    )
    keyed_rows = documents.select(join_key.alias("key"), struct("*").alias("row"))
    other_columns = struct(
        *(col("row")[name] for name in documents.columns if name != text_column)
    )
    return (
        first_n_per_key(keyed_rows, ["key"], [to_json(other_columns)])
        .join(duplicate_keys, "key", "left_anti")
        .select("row.*")
    )


def _text_fingerprint(text: Column) -> Column:
    return when(has_word(text), fingerprint(text))


def _with_band_hashes(texts: DataFrame, banding: Banding, gram_words: int) -> DataFrame:
    """Return each document's ``id``, ``fingerprint``, word count (``size``) and MinHash band hashes (``bands``)."""
    rng = np.random.default_rng(SEED)
    permutations = (
        rng.integers(2**32, size=(banding.bands * banding.rows, 1), dtype=np.uint32) | 1
    )
    band_weights = rng.integers(2**64, size=banding, dtype=np.uint64) | 1

    @limit_batch_size(texts.sparkSession)
    def compute_band_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = np.full((len(batch), len(permutations)), 2**32 - 1, np.uint32)
            for signature, ngrams in zip(
                signatures, _hash_ngrams(batch["words"], gram_words)
            ):
                for start in range(0, len(ngrams), GRAMS_PER_SLICE):
                    permuted = permutations * ngrams[
                        start : start + GRAMS_PER_SLICE
                    ].astype(np.uint32)
                    np.minimum(signature, permuted.min(axis=1), out=signature)
            bands = (
                (signatures.reshape(-1, *banding) * band_weights)
                .sum(axis=2)
                .view(np.int64)
            )
            yield (
                batch.drop_columns("words")
                .append_column("size", batch["words"].value_lengths())
                .append_column("bands", pa.array(list(bands), pa.list_(pa.int64())))
            )

    keys = texts.select("id", "fingerprint")
    hashed = texts.select(*keys.columns, word_hashes(col("text")).alias("words"))
    return hashed.mapInArrow(
        compute_band_hashes, f"{keys.schema.toDDL()}, size int, bands array<long>"
    )


def _with_bucket_representatives(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket, adding ``leaders``, a map from each such band to the bucket's smallest node."""
    bucket_key = ["band", "band_hash"]
    node_buckets = nodes.select("node", posexplode("bands").alias(*bucket_key))
    bucket_stats = node_buckets.groupBy(*bucket_key).agg(
        expr("min(node) AS leader"), expr("count(*) AS members")
    )
    shared_buckets = materialize_to_parquet(
        bucket_stats.filter("members > 1").drop("members")
    )
    representatives = expr(
        "map_from_entries(collect_list(struct(band, leader))) AS leaders"
    )
    return (
        node_buckets.join(shared_buckets, bucket_key)
        .groupBy("node")
        .agg(representatives)
        .join(nodes, "node")
    )


def _build_payloads(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each candidate's hashed ``words`` and its representative per band, or itself for a singleton bucket."""
    join_key = struct(col("first_id").alias("id"), "fingerprint")
    keyed_texts = texts.select(struct("id", "fingerprint").alias("key"), "text")
    candidate_texts = candidates.withColumn("key", join_key).join(keyed_texts, "key")
    representatives = expr(
        "transform(bands, (unused, band) -> coalesce(leaders[band], node)) AS leaders"
    )
    deduplicated = candidate_texts.select(
        "node", "copies", representatives, "text"
    ).dropDuplicates(["node"])
    return deduplicated.withColumn("words", word_hashes(col("text"))).drop("text")


def _hash_ngrams(
    documents: pa.Array | pa.ChunkedArray, gram_words: int
) -> Iterator[np.ndarray]:
    """For each list of word hashes, yield the 64-bit hashes of all its n-grams of ``gram_words`` words."""
    for document in documents:
        words = document.values.to_numpy().view(np.uint64)
        ngram_size = min(gram_words, len(words))
        ngrams = np.zeros(min(len(words), len(words) - ngram_size + 1), np.uint64)
        for offset in range(ngram_size):
            ngrams += words[offset : offset + len(ngrams)]
            ngrams *= HASH_MULTIPLIER
        yield ngrams ^ (ngrams >> 32)


def _links(
    left: pa.Table, right: pa.Table, threshold: float, gram_words: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Verify the candidate pairs whose first shared bucket belongs to this tile's representative."""
    a_representatives, b_representatives = (
        np.stack(side["leaders"].to_numpy()) for side in (left, right)
    )
    same_bucket = a_representatives[:, None] == b_representatives
    first_representative = np.take_along_axis(
        a_representatives, same_bucket.argmax(axis=2), axis=1
    )
    is_assigned = same_bucket.any(axis=2) & (
        first_representative == left["leader"][0].as_py()
    )
    i, j = np.nonzero(np.triu(is_assigned, 1) if left is right else is_assigned)
    if not len(i):
        return []
    a, b = (
        [np.unique(ngrams) for ngrams in _hash_ngrams(side["words"], gram_words)]
        for side in (left, right)
    )
    a_sizes, b_sizes = (np.array([len(ngrams) for ngrams in side]) for side in (a, b))
    overlaps = _intersection_sizes(a, b)[i, j]
    is_similar = overlaps / (a_sizes[i] + b_sizes[j] - overlaps) >= threshold
    return [(i[is_similar], j[is_similar])]


def _intersection_sizes(a: Sequence[np.ndarray], b: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes between the sets in ``a`` and ``b`` by multiplying incidence matrices."""
    sets = [*a, *b]
    ngrams = np.concatenate(sets)
    order = np.argsort(ngrams)
    ngrams = ngrams[order]
    set_idx = np.repeat(np.arange(len(sets)), [len(ngram_set) for ngram_set in sets])[
        order
    ]
    starts = np.flatnonzero(np.r_[True, ngrams[1:] != ngrams[:-1]])
    doc_frequencies = np.diff(starts, append=len(ngrams))
    on_both_sides = (np.minimum.reduceat(set_idx, starts) < len(a)) & (
        np.maximum.reduceat(set_idx, starts) >= len(a)
    )
    set_idx = set_idx[np.repeat(on_both_sides, doc_frequencies)]
    num_shared = int(on_both_sides.sum())
    column_idx = np.repeat(np.arange(num_shared), doc_frequencies[on_both_sides])
    overlaps = np.zeros((len(a), len(b)))
    for chunk in range(math.ceil(num_shared / GRAMS_PER_SLICE)):
        cells = slice(
            *np.searchsorted(
                column_idx, [chunk * GRAMS_PER_SLICE, (chunk + 1) * GRAMS_PER_SLICE]
            )
        )
        incidence = np.zeros((len(sets), GRAMS_PER_SLICE), np.float32)
        incidence[set_idx[cells], column_idx[cells] % GRAMS_PER_SLICE] = 1
        overlaps += incidence[: len(a)] @ incidence[len(a) :].T
    return overlaps
