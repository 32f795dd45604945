"""K-d tree and distance routines that nearest-neighbour search tasks apply to one batch or cell at a time."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# None for a leaf, else [dimension, threshold, left subtree (<= threshold), right subtree (> threshold)].
# A cell's path encodes the branches from the root: 0 for left and 1 for right.
Tree = list | None

# Pairs of a cell path and the indices of the rows assigned to that cell.
CellAssignments = Iterator[tuple[str, np.ndarray]]

# Parallel arrays of query indices (ascending), point indices and distances.
Neighbours = tuple[np.ndarray, np.ndarray, np.ndarray]
NO_NEIGHBOURS: Neighbours = (np.empty(0, int), np.empty(0, int), np.empty(0))

QUERIES_PER_BLOCK = 256
SAMPLES_PER_LEAF = 64
TOLERANCE = 1e-9


def assign_cells(tree: Tree, vectors: np.ndarray) -> CellAssignments:
    """Assign each row to the leaf cell that contains it."""
    stack = [(tree, "", np.arange(len(vectors)))]
    while stack:
        node, path, rows = stack.pop()
        if node is None:
            yield path, rows
        elif len(rows):
            dimension, threshold, left, right = node
            is_left = vectors[rows, dimension] <= threshold
            stack += [
                (left, f"{path}0", rows[is_left]),
                (right, f"{path}1", rows[~is_left]),
            ]


def compute_search_bounds(
    query_idx: np.ndarray,
    distances: np.ndarray,
    num_queries: int,
    count: int,
    epsilon: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's largest candidate distance and its required search radius.

    Searching that radius guarantees a mean distance within a factor of ``1 + epsilon`` of the optimum.
    Once all points within a radius are known, each true distance is at least the lesser of the radius and the candidate
    distance of the same rank. Closer points may still replace the last candidates, so the bound must hold for every prefix.
    """
    rank = _rank_in_query(query_idx)
    nearest = np.zeros((num_queries, count))
    nearest[query_idx[rank < count], rank[rank < count]] = distances[
        np.lexsort((distances, query_idx))
    ][rank < count]
    prefix_sums = nearest.cumsum(axis=1)
    first, last = np.triu_indices(count)
    radii = (
        prefix_sums[:, last] / (1 + epsilon) - (prefix_sums - nearest)[:, first]
    ) / (last - first + 1)
    return nearest.max(axis=1), radii.max(axis=1)


@dataclass(frozen=True)
class SearchSpace:
    """Euclidean space for finding ``count`` nearest neighbours, with each dimension multiplied by its ``scale``."""

    scale: np.ndarray
    count: int

    def grow_tree(self, sample: np.ndarray, num_cells: float) -> Tree:
        """Build a k-d tree of roughly ``num_cells`` or more leaves, each with at least ``count`` sampled points.

        Each node splits at the median of the dimension whose two halves are furthest apart,
        so indicator features are split first.
        """
        size = len(sample)
        if num_cells <= 1 or size < 2 * self.count:
            return None
        median = np.partition(sample, size // 2, axis=0)[size // 2]
        below_median = np.where(sample < median, sample, -np.inf).max(axis=0)
        thresholds = np.where(
            (sample > median).sum(axis=0) >= (sample < median).sum(axis=0),
            median,
            below_median,
        )
        is_left = sample <= thresholds
        num_left = is_left.sum(axis=0)
        num_right = (~is_left).sum(axis=0)
        mean_gap = (sample * ~is_left).sum(axis=0) / num_right.clip(1) - (
            sample * is_left
        ).sum(axis=0) / num_left.clip(1)
        separation = (
            mean_gap * self.scale * (np.minimum(num_left, num_right) >= self.count)
        )
        dim = int(separation.argmax())
        if separation[dim] <= 0:
            return None
        halves = (sample[is_left[:, dim]], sample[~is_left[:, dim]])
        return [
            dim,
            float(thresholds[dim]),
            *(self.grow_tree(half, num_cells * len(half) / size) for half in halves),
        ]

    def cells_within(
        self,
        radius: np.ndarray,
        vectors: np.ndarray,
        paths: Sequence[str],
        lows: np.ndarray,
        highs: np.ndarray,
    ) -> CellAssignments:
        """Assign each row to every cell of one tree whose bounding box is within the row's ``radius``."""
        stack = [(0, list(range(len(paths))), np.arange(len(vectors)))]
        while stack:
            depth, cells, rows = stack.pop()
            box_offsets = vectors[rows]
            box_offsets -= box_offsets.clip(
                lows[cells].min(axis=0), highs[cells].max(axis=0)
            )
            rows = rows[
                box_offsets**2 @ self.scale**2 <= radius[rows] ** 2 * (1 + TOLERANCE)
            ]
            if len(cells) == 1:
                yield paths[cells[0]], rows
            elif len(rows):
                stack += [
                    (
                        depth + 1,
                        [cell for cell in cells if paths[cell][depth] == branch],
                        rows,
                    )
                    for branch in "01"
                ]

    def nearest(self, queries: np.ndarray, points: np.ndarray) -> Neighbours:
        """Find each query's nearest neighbours by brute force, including ties."""
        centre = np.median(points, axis=0)
        kth = min(self.count, len(points)) - 1
        scaled = (points - centre) * self.scale
        half_sq_norms = (scaled**2).sum(axis=1) / 2
        pairs = []
        for start in range(0, len(queries), QUERIES_PER_BLOCK):
            # Rank points with a fast matrix product, then compute exact distances only for the selected ones.
            scores = (
                half_sq_norms
                - (queries[start : start + QUERIES_PER_BLOCK] - centre)
                * self.scale
                @ scaled.T
            )
            cutoff = np.partition(scores, kth, axis=1)[:, [kth]]
            pairs.append(
                np.flatnonzero(scores <= cutoff + TOLERANCE * (1 + abs(cutoff)))
                + start * len(points)
            )
        query_idx, point_idx = np.divmod(np.concatenate(pairs), len(points))
        return (
            query_idx,
            point_idx,
            np.linalg.norm(
                (queries[query_idx] - points[point_idx]) * self.scale, axis=1
            ),
        )


class LeafIndex:
    """A task-local k-d tree over one cell's points, so searching another leaf needs no shuffle.

    Each query's results are sorted by distance, with ties broken by the lowest point index.
    """

    def __init__(self, space: SearchSpace, points: np.ndarray, leaf_rows: int):
        self._space, self._points = space, points
        self._tree = space.grow_tree(
            points[:: max(1, leaf_rows // SAMPLES_PER_LEAF)], len(points) / leaf_rows
        )
        self._members = dict(assign_cells(self._tree, points))
        self._lows = np.array(
            [points[rows].min(axis=0) for rows in self._members.values()]
        )
        self._highs = np.array(
            [points[rows].max(axis=0) for rows in self._members.values()]
        )

    def nearest(self, queries: np.ndarray, epsilon: float) -> Neighbours:
        """Search each query's own leaf, then any that could improve its mean distance beyond tolerance ``epsilon``."""
        own_leaves = dict(assign_cells(self._tree, queries))
        query_idx, _, distances = initial = self._search(
            queries, iter(own_leaves.items()), NO_NEIGHBOURS
        )
        _, radius = compute_search_bounds(
            query_idx, distances, len(queries), self._space.count, epsilon
        )
        nearby = self._visits(queries, radius)
        others = (
            (
                path,
                np.setdiff1d(rows, own_leaves.get(path, rows[:0]), assume_unique=True),
            )
            for path, rows in nearby
        )
        return self._search(queries, others, initial)

    def nearest_within(self, queries: np.ndarray, radius: np.ndarray) -> Neighbours:
        """Search the leaves that may contain a point within each query's ``radius``."""
        return self._search(queries, self._visits(queries, radius), NO_NEIGHBOURS)

    def _visits(self, queries: np.ndarray, radius: np.ndarray) -> CellAssignments:
        return self._space.cells_within(
            radius, queries, list(self._members), self._lows, self._highs
        )

    def _search(
        self, queries: np.ndarray, assignments: CellAssignments, initial: Neighbours
    ) -> Neighbours:
        candidates = [initial]
        for path, rows in assignments:
            if len(rows):
                members = self._members[path]
                query_idx, point_idx, distances = self._space.nearest(
                    queries[rows], self._points[members]
                )
                candidates.append((rows[query_idx], members[point_idx], distances))
        query_idx, point_idx, distances = map(np.concatenate, zip(*candidates))
        order = np.lexsort((point_idx, distances, query_idx))
        top_k = order[_rank_in_query(query_idx[order]) < self._space.count]
        return query_idx[top_k], point_idx[top_k], distances[top_k]


def _rank_in_query(query_idx: np.ndarray) -> np.ndarray:
    return np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
