"""Align two tokenizations of the same texts and count linked token ID pairs across the corpus.

Tokens are split into groups at shared boundaries, the byte offsets where both an A token and a B token end. Each A
token is linked to every B token in its group. Most tokens align one-to-one at a locally constant index shift. These
diagonal runs are skipped with an exponential search over the end offsets. The mismatched group that ends a run is
resolved immediately, which gives the shift for the next run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    struct,
)

from squadworth.llm.batches import limit_batch_size
from squadworth.llm.expressions import named, sanitize_text
from squadworth.llm.scratch import materialize_to_parquet
from squadworth.llm.tokenizer_pair import PairEncoder, TokenizerPair

ALIGNMENT_FIELDS = {
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "groups": "string",
    "links": "struct<a_ids: array<int>, b_ids: array<int>, counts: array<long>>",
}
SCORE_AGGREGATES = {
    "n_links": "sum(links)",
    "n_best": "sum(if(is_best, links, 0))",
    "count_sum": "sum(links * documents)",
}
ID_PAIR = ["a_id", "b_id"]
# Separators in ``groups``: between IDs of one tokenizer, between A and B IDs, between groups, and at the end of a text.
SEPARATORS = (",", "|", ";", "")
# Approximate tokens per lane; a batch's lanes are scanned in lockstep. A prime rarely matches a repeating text's period.
LANE_TOKENS = 61


class TokenizedBatch(NamedTuple):
    """One tokenizer's output for a batch: token IDs, each token's group index, and each text's start offset."""

    ids: np.ndarray
    groups: np.ndarray
    text_starts: np.ndarray


def align_tokens(
    df: DataFrame, tokenizers: TokenizerPair, *, text_column: str = "text"
) -> DataFrame:
    """Add the token counts ``n_a`` and ``n_b``, plus ``n_groups``, ``groups`` and ``links``, for each full text.

    ``groups`` lists the token IDs in order, e.g. ``a1,a2|b1;a3|b2,b3``. ``links`` holds the distinct linked ID pairs
    as the parallel arrays ``a_ids`` and ``b_ids``, with each pair's frequency in the text in ``counts``.

    Special token strings are treated as plain text. A text that is null, empty, or doesn't round-trip through both
    tokenizers has no tokens and yields zeros, an empty string and empty arrays. Time and memory are linear in text
    length. Rows are aligned independently and none are dropped, so an empty input gives an empty result.
    Existing columns with any of the five output names are overwritten.
    """

    @arrow_udf(", ".join(map(" ".join, ALIGNMENT_FIELDS.items())))
    @limit_batch_size(df.sparkSession)
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PairEncoder(tokenizers)
        vocab_size = max(map(len, tokenizers.spellings))
        token_lengths = [
            pc.binary_length(token_bytes).to_numpy()
            for token_bytes in tokenizers.spellings
        ]
        labels = pa.array(
            f"{token_id}{separator}"
            for token_id in range(vocab_size)
            for separator in SEPARATORS
        )
        for texts in batches:
            encoded = encoder.encode(texts)
            ids, starts = [side.values.to_numpy() for side in encoded], [
                side.offsets.to_numpy() for side in encoded
            ]
            groups = assign_token_groups(
                *(np.cumsum(lengths[side]) for lengths, side in zip(token_lengths, ids))
            )
            a, b = map(TokenizedBatch, ids, groups, starts)
            group_offsets = np.append(0, a.groups + 1)[a.text_starts]
            sizes = (
                np.diff(offsets).astype(np.int64)
                for offsets in (a.text_starts, b.text_starts, group_offsets)
            )
            columns = [
                *sizes,
                _format_groups(a, b, labels),
                _links(a, b, group_offsets, vocab_size),
            ]
            yield pa.StructArray.from_arrays(columns, list(ALIGNMENT_FIELDS))

    aligned_df = df.withColumn(
        "n_a", align.asNondeterministic()(sanitize_text(text_column))
    )
    return aligned_df.withColumns({name: col("n_a")[name] for name in ALIGNMENT_FIELDS})


def count_id_pairs(aligned_df: DataFrame) -> DataFrame:
    """Count the ``documents``, including duplicates, that link each ``a_id`` and ``b_id`` in ``align_tokens`` output.

    ``is_best`` flags the pairs with the highest count for their A ID, including ties.
    """
    counts_df = (
        _explode_links(aligned_df).groupBy(*ID_PAIR).agg(expr("count(*) AS documents"))
    )
    return counts_df.withColumn(
        "is_best",
        col("documents") == F.max("documents").over(Window.partitionBy("a_id")),
    )


def score_links(aligned_df: DataFrame, *, broadcast_pairs: int = 2**20) -> DataFrame:
    """Replace the ``links`` column from ``align_tokens`` with corpus frequency scores based on ``count_id_pairs``.

    Every row is kept and gets ``n_links``, ``n_best`` (links whose pair is flagged ``is_best``) and ``count_sum`` (pair
    counts summed over the links), all 0 for a row without tokens. Existing columns with these names are overwritten.

    Up to ``broadcast_pairs`` of the most frequent pairs are broadcast. Only links for the remaining pairs are shuffled,
    which avoids skew from hot join keys.
    """
    passthrough_columns = [
        name
        for name in aligned_df.columns
        if name.lower() not in ("links", *SCORE_AGGREGATES)
    ]
    row_id = monotonically_increasing_id().alias("row_no")
    staged_df = materialize_to_parquet(
        aligned_df.select(
            row_id, struct(*map(named, passthrough_columns)).alias("row"), "links"
        )
    )
    pairs_df = materialize_to_parquet(count_id_pairs(staged_df))
    links_df = _explode_links(staged_df, "row_no")
    min_count = _min_broadcast_count(pairs_df, broadcast_pairs)
    frequent_df = broadcast(pairs_df.filter(col("documents") >= min_count))
    matched_df = links_df.join(frequent_df, ID_PAIR)
    if min_count > 1:
        matched_df = matched_df.unionByName(
            links_df.join(frequent_df, ID_PAIR, "left_anti").join(pairs_df, ID_PAIR)
        )
    scores_df = matched_df.groupBy("row_no").agg(
        *(expr(sql).alias(name) for name, sql in SCORE_AGGREGATES.items())
    )
    return staged_df.join(scores_df, "row_no", "left").selectExpr(
        "row.*", *(f"coalesce({name}, 0) AS {name}" for name in SCORE_AGGREGATES)
    )


def assign_token_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> list[np.ndarray]:
    """Return each A and B token's zero-based group index. End offsets must be ascending and share their last value."""
    group_deltas = [np.zeros(len(ends), np.int8) for ends in (a_ends, b_ends)]
    pos, shift, stop = _split_into_lanes(a_ends, b_ends)

    def is_on_diagonal(lanes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        ends_match = a_ends.take(tokens, mode="clip") == b_ends.take(
            tokens + shift[lanes, None], mode="clip"
        )
        return ends_match & (tokens < stop[lanes, None])

    def has_unmatched_end(_: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        ends = a_ends.take(tokens, mode="clip")
        return b_ends[np.searchsorted(b_ends, ends)] != ends

    while len(pos) and len(a_ends):
        pos = _exponential_search(is_on_diagonal, pos)
        is_mismatch = pos < stop
        pos, shift, stop = pos[is_mismatch], shift[is_mismatch], stop[is_mismatch]
        last_a = _exponential_search(has_unmatched_end, pos)
        last_b = np.searchsorted(b_ends, a_ends[last_a])
        for deltas, first, last in zip(
            group_deltas, (pos, pos + shift), (last_a, last_b)
        ):
            deltas[first] -= 1
            deltas[last] += 1
        pos, shift = last_a + 1, last_b - last_a
    group_end_masks = (np.cumsum(deltas, dtype=np.int8) == 0 for deltas in group_deltas)
    return [np.cumsum(mask) - mask for mask in group_end_masks]


def _split_into_lanes(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split at shared boundaries and return each lane's start index in A, index shift to B, and stop index in A."""
    a_candidates = np.arange(LANE_TOKENS, len(a_ends), LANE_TOKENS)
    b_candidates = np.searchsorted(b_ends, a_ends[a_candidates - 1]) + 1
    is_shared = b_ends[b_candidates - 1] == a_ends[a_candidates - 1]
    starts = a_candidates[is_shared]
    shifts = (b_candidates - a_candidates)[is_shared]
    return np.append(0, starts), np.append(0, shifts), np.append(starts, len(a_ends))


def _exponential_search(
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray], starts: np.ndarray
) -> np.ndarray:
    """Find the first token from each lane's start where ``predicate(lanes, tokens)`` is false, using doubling windows."""
    pos = starts.copy()
    lanes = np.arange(len(starts))
    window_size = 1
    while len(lanes):
        passed = predicate(lanes, pos[lanes, None] + np.arange(window_size))
        all_passed = passed.all(axis=1)
        pos[lanes] += np.where(all_passed, window_size, passed.argmin(axis=1))
        lanes = lanes[all_passed]
        window_size = 2 * window_size
    return pos


def _format_groups(
    a: TokenizedBatch, b: TokenizedBatch, labels: pa.StringArray
) -> pa.StringArray:
    """Build each text's ``groups`` string from ``labels``, a lookup table of every ID and separator combination."""
    a_stops, b_stops = (np.cumsum(np.bincount(side.groups)) for side in (a, b))
    label_indices = np.empty(len(a.ids) + len(b.ids), np.int32)
    text_starts = a.text_starts + b.text_starts
    a_positions = np.arange(len(a.ids)) + np.append(0, b_stops)[a.groups]
    label_indices[a_positions] = a.ids * len(SEPARATORS)
    label_indices[np.arange(len(b.ids)) + a_stops[b.groups]] = b.ids * len(SEPARATORS)
    label_indices[a_positions[a_stops - 1]] += SEPARATORS.index("|")
    group_stops = a_stops + b_stops
    label_indices[group_stops - 1] += np.where(
        np.isin(group_stops, text_starts), *map(SEPARATORS.index, ("", ";"))
    )
    _, offsets, data = labels.take(label_indices).buffers()
    text_offsets = pa.py_buffer(np.frombuffer(offsets, np.int32)[text_starts])
    return pa.StringArray.from_buffers(len(text_starts) - 1, text_offsets, data)


def _links(
    a: TokenizedBatch, b: TokenizedBatch, group_offsets: np.ndarray, vocab_size: int
) -> pa.StructArray:
    """Count linked ID pairs per text. IDs are deduplicated per group first to avoid quadratic cost on long groups."""
    (a_keys, a_counts), (b_keys, b_counts) = (
        np.unique(side.groups * vocab_size + side.ids, return_counts=True)
        for side in (a, b)
    )
    (a_groups, a_ids), (b_groups, b_ids) = np.divmod(a_keys, vocab_size), np.divmod(
        b_keys, vocab_size
    )
    b_sizes = np.bincount(b_groups)
    fanout = b_sizes[a_groups]
    a_indices = np.repeat(np.arange(len(a_keys)), fanout)
    b_indices = (
        np.arange(len(a_indices))
        + (np.cumsum(b_sizes)[a_groups] - np.cumsum(fanout))[a_indices]
    )
    group_to_text = np.repeat(np.arange(len(group_offsets) - 1), np.diff(group_offsets))
    keys = (group_to_text[a_groups] * vocab_size + a_ids)[
        a_indices
    ] * vocab_size + b_ids[b_indices]
    order = np.argsort(keys)
    keys = keys[order]
    counts = (a_counts[a_indices] * b_counts[b_indices])[order]
    key_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    text_indices, pair_keys = np.divmod(keys[key_starts], vocab_size**2)
    columns = [
        *(ids.astype(np.int32) for ids in np.divmod(pair_keys, vocab_size)),
        np.add.reduceat(counts, key_starts),
    ]
    offsets = np.searchsorted(text_indices, np.arange(len(group_offsets)))
    list_arrays = [pa.ListArray.from_arrays(offsets, column) for column in columns]
    return pa.StructArray.from_arrays(list_arrays, ["a_ids", "b_ids", "counts"])


def _explode_links(aligned_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per document and distinct ID pair, with the pair's count in that document as ``links``."""
    exploded_df = aligned_df.selectExpr(
        *passthrough_columns,
        "links.b_ids",
        "links.counts",
        "posexplode(links.a_ids) AS (at, a_id)",
    )
    return exploded_df.selectExpr(
        *passthrough_columns, "a_id", "b_ids[at] AS b_id", "counts[at] AS links"
    )


def _min_broadcast_count(pairs_df: DataFrame, capacity: int) -> int:
    """Return the smallest power-of-two document count threshold that selects at most ``capacity`` pairs."""
    histogram = pairs_df.groupBy(expr("length(bin(documents))")).count().collect()
    for bit_length, count in sorted(histogram, reverse=True):
        if (capacity := capacity - count) < 0:
            return 2**bit_length
    return 1
