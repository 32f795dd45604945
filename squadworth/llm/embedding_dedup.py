"""Exact near-duplicate detection for embeddings, using a pigeonhole similarity join over subspaces.

Unit vectors with cosine similarity at least t lie within squared distance 2 - 2t. If they are split into equal
blocks, at least one block must be within its share of that distance budget. Vectors are first rotated to spread
the variance evenly across blocks. Each task runs a range join per block and verifies a pair only in the first
block where it matches.

Each label is split into a few large partitions that are compared pairwise, so a vector is shuffled to a task once
for all of its blocks. If that would need too many partitions, each block is partitioned by a coarse grid instead,
and only neighbouring cells are compared.

The rotation is a Hadamard transform with random signs, applied to integer-quantized vectors. Every task therefore
computes identical block distances and agrees on which block is responsible for a pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, lit, when

from squadworth.functions.draws import SEED
from squadworth.llm.batches import limit_batch_size
from squadworth.llm.expressions import fingerprint, named
from squadworth.llm.linking import (
    compare_in_tiles,
    build_distinct_nodes,
    assign_clusters,
)
from squadworth.llm.range_join import find_candidate_leaves
from squadworth.llm.scratch import materialize_to_parquet
from squadworth.llm.vectors import (
    as_matrix,
    is_valid_vector,
    rescale_rows,
    row_norms,
    normalize_rows,
)
from squadworth.operators.joins import lookup_join

# Vector norms during and after rotation, chosen so that squared distances are exact in single precision.
ROTATION_UNIT, UNIT = 2**16, 1900
# Narrow blocks are easier to index, so use the narrowest that makes at most this fraction of all pairs candidates.
CANDIDATE_FRACTION = 0.005
PART_VALUES, VALUES_PER_SLICE = 2**24, 2**20
# A label uses USUAL_PARTS partitions once each has SMALL_PART_ROWS rows, and more only when those are full.
USUAL_PARTS, SMALL_PART_ROWS = 4, 2048
# Above MAX_PARTS partitions, the grid replicates each vector fewer times than pairwise comparison would.
MAX_PARTS, MAX_GRID_AXES = 16, 10
ALL_BLOCKS = -1

VECTOR_SPACE_KEY = ("label", "dims")


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
    tile_rows: int = 2**18,
) -> DataFrame:
    """Cluster vectors by linking every pair whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per input row with only its id, ``n_links`` (the number of directly linked rows),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that is the row's own id).

    Vectors are compared only if they have the same dimension and, given ``label_column``, the same non-null label.
    Null, empty and zero vectors, and those with a null or non-finite element, are never linked. Ids need not be
    unique: duplicate rows link to each other, and ``component_id`` is null only if the component has no other id.
    Empty input returns an empty result. Each task holds two partitions, each limited to about ``tile_rows`` vectors
    and ``PART_VALUES`` elements.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    label = named(label_column) if label_column else lit(0)
    vector = named(vector_column)
    members = embeddings.select(
        named(id_column).alias("id"),
        when(
            label.isNotNull() & is_valid_vector(vector), fingerprint(label, vector)
        ).alias("fingerprint"),
        label.alias("label"),
        array_size(vector).alias("dims"),
        vector.alias("vector"),
    )
    nodes = build_distinct_nodes(members, *VECTOR_SPACE_KEY, "vector")
    entries = partition_vectors(nodes, threshold, tile_rows)
    payloads = nodes.select("node", "copies", "vector")
    links = compare_in_tiles(
        entries,
        [*VECTOR_SPACE_KEY, "block", "cell"],
        payloads,
        partial(_links, threshold=threshold),
    )
    return assign_clusters(members, nodes, links).select(
        col("id").alias(id_column),
        "n_links",
        col("class_id").alias("component_id"),
        "kept",
    )


def partition_vectors(nodes: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    """Assign each ``node`` to every ``block`` and ``cell`` it is compared in; ``resident`` marks its home cell."""
    capacity_load = f"greatest(1 / {tile_rows}, dims / {PART_VALUES})"
    group_sizes = (
        nodes.groupBy(*VECTOR_SPACE_KEY)
        .count()
        .selectExpr("*", f"count * {capacity_load} AS parts")
    )
    large_groups = materialize_to_parquet(
        group_sizes.filter(f"count > {SMALL_PART_ROWS} OR parts > {MAX_PARTS}")
    )
    sized_nodes = lookup_join(nodes, large_groups, VECTOR_SPACE_KEY, "left")
    parallelism_load = f"least(1 / {SMALL_PART_ROWS}, {USUAL_PARTS} / (count + 1))"
    entries = sized_nodes.filter(f"coalesce(parts, 0) <= {MAX_PARTS}").selectExpr(
        *VECTOR_SPACE_KEY,
        "node",
        f"greatest({capacity_load}, {parallelism_load}) AS load",
        f"{ALL_BLOCKS}L AS block",
        "CAST(array() AS array<long>) AS cell",
        "true AS resident",
    )
    if large_groups.filter(f"parts > {MAX_PARTS}").isEmpty():
        return entries

    @limit_batch_size(nodes.sparkSession)
    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = np.column_stack([batch["dims"], batch["axes"]])
            for dims, axes in np.unique(shapes, axis=0):
                yield from _assign_grid_cells(
                    batch.filter((shapes == (dims, axes)).all(axis=1)), axes, threshold
                )

    axes = f"int(least({MAX_GRID_AXES}, ceil(log2(parts)))) AS axes"
    points = sized_nodes.filter(f"parts > {MAX_PARTS}").selectExpr(
        *VECTOR_SPACE_KEY, "node", f"{capacity_load} AS load", "vector", axes
    )
    return entries.union(
        materialize_to_parquet(
            points.mapInArrow(assign_cells, ", ".join(map(" ".join, entries.dtypes)))
        )
    )


class BlockLayout:
    """Rotates vectors and splits them into ``count`` blocks of ``width`` axes, each with a squared-distance ``budget``."""

    def __init__(self, dims: int, threshold: float):
        padded_dims = max(2, 1 << (dims - 1).bit_length())
        self.width = 2
        while (
            self.width < padded_dims
            and padded_dims / self.width * _match_probability(self.width, threshold)
            > CANDIDATE_FRACTION
        ):
            self.width *= 2
        self.count = padded_dims // self.width
        # Rounding before and after the rotation can increase the distance between two vectors by this much.
        tolerance = math.sqrt(padded_dims) * (1 + UNIT / ROTATION_UNIT) + 1
        self.budget = math.floor(
            (UNIT * math.sqrt(2 - 2 * threshold) + tolerance) ** 2 / self.count
        )
        self._signs = np.random.default_rng(SEED).choice((-1, 1), dims)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize, rotate and quantize the vectors into an integer array of shape (vector, block, axis)."""
        return np.concatenate(
            [
                *map(
                    self._rotated,
                    np.array_split(vectors, 1 + vectors.size // VALUES_PER_SLICE),
                )
            ]
        )

    def _rotated(self, vectors: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(vectors), self.count * self.width))
        padded[:, : len(self._signs)] = (
            np.rint(normalize_rows(vectors.astype(np.float64)) * ROTATION_UNIT)
            * self._signs
        )
        rotated_blocks = (
            padded.reshape(-1, self.width) @ _hadamard(self.width)
        ).reshape(-1, self.count, self.width)
        scale = UNIT / ROTATION_UNIT / math.sqrt(padded.shape[1])
        return np.rint(_hadamard(self.count) @ rotated_blocks * scale).astype(np.int16)


def _match_probability(width: int, threshold: float) -> float:
    """Return the probability that two random directions match in a block (chi-squared CDF, even degrees of freedom)."""
    half_x = (1 - threshold) * width / 2
    return 1 - sum(
        math.exp(k * math.log(half_x) - half_x - math.lgamma(k + 1))
        for k in range(width // 2)
    )


def _assign_grid_cells(
    points: pa.RecordBatch, axes: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """For each block, assign each point to its home cell and to the lexicographically later cells within range.

    Cells are more than twice as wide as a block's search radius, so only the nearer neighbour on each axis can match.
    """
    vectors = as_matrix(points["vector"])
    layout = BlockLayout(vectors.shape[1], threshold)
    cell_width = 2 * math.ceil(math.sqrt(layout.budget)) + 1
    home_cell, offset = np.divmod(
        layout.of(vectors)[:, :, :axes].astype(np.int64), cell_width
    )
    step = np.where(2 * offset < cell_width, -1, 1)
    squared_gap = np.square(np.minimum(offset, cell_width - offset))
    keys = points.select([*VECTOR_SPACE_KEY, "node", "load"])
    for crossed_axes in map(np.array, product((0, 1), repeat=home_cell.shape[2])):
        in_range = squared_gap @ crossed_axes <= layout.budget
        if crossed_axes.any():
            in_range &= step[:, :, crossed_axes.argmax()] > 0
        row, block = np.nonzero(in_range)
        cell = home_cell[row, block] + step[row, block] * crossed_axes
        list_offsets = np.arange(len(row) + 1, dtype=np.int32) * len(crossed_axes)
        yield (
            keys.take(row)
            .append_column("block", pa.array(block))
            .append_column("cell", pa.ListArray.from_arrays(list_offsets, cell.ravel()))
            .append_column("resident", pa.repeat(not crossed_axes.any(), len(row)))
        )


def _links(
    left: pa.Table, right: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Range-join two partitions on each block, verifying only candidate pairs that no earlier block matched."""
    a, b = (as_matrix(side["vector"], dtype=None) for side in (left, right))
    layout = BlockLayout(a.shape[1], threshold)
    assigned_block = left["block"][0].as_py()
    a_blocks = layout.of(a)
    b_blocks = a_blocks if left is right else layout.of(b)
    for block in (
        range(layout.count) if assigned_block == ALL_BLOCKS else [assigned_block]
    ):
        for i, j, is_candidate in find_block_candidates(
            a_blocks, b_blocks, block, layout.budget
        ):
            x = rescale_rows(a[i].astype(np.float64))
            y = rescale_rows(b[j].astype(np.float64))
            y_idx, x_idx = np.nonzero(
                is_candidate
                & (y @ x.T / np.outer(row_norms(y), row_norms(x)) >= threshold)
            )
            yield i[x_idx], j[y_idx]


def find_block_candidates(
    a: np.ndarray, b: np.ndarray, block: int, budget: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield indices into ``a`` and ``b``, and a (b, a) mask of pairs that are close overall and first match in ``block``."""
    points = a[:, block]
    probes = points if a is b else b[:, block]
    # The dot product of two augmented rows is their squared distance minus the budget.
    augmented_points = np.column_stack(
        [-2 * points, _squares(points) - budget, np.ones(len(points), np.float32)]
    )
    augmented_probes = np.column_stack(
        [probes, np.ones(len(probes), np.float32), _squares(probes)]
    )
    for i, j in find_candidate_leaves(points, probes, budget):
        mask = (
            augmented_probes.take(j, axis=0) @ augmented_points.take(i, axis=0).T <= 0
        )
        if a is b and i[0] == j[0]:
            mask[: len(i)] &= np.tri(len(i), k=-1, dtype=bool)
        hits = np.flatnonzero(mask) // len(i)
        if not len(hits):
            continue
        hits = hits[np.append(True, hits[1:] != hits[:-1])]
        j, x, y = j[hits], a[i].astype(np.float32), b[j[hits]].astype(np.float32)
        mask = mask[hits] & (
            _squared_distances(y.reshape(len(y), -1), x.reshape(len(x), -1))
            < (budget + 1) * a.shape[1]
        )
        for earlier_block in range(block):
            if mask.any():
                mask &= (
                    _squared_distances(y[:, earlier_block], x[:, earlier_block])
                    > budget
                )
        if mask.any():
            yield i, j, mask


def _squares(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points, dtype=np.float32)


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _squares(a)[:, None] - 2 * (a @ b.T) + _squares(b)


def _hadamard(size: int) -> np.ndarray:
    index = np.arange(size)
    return np.where(np.bitwise_count(index[:, None] & index) % 2, -1.0, 1.0)
