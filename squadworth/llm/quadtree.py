"""A k^2-tree with k = 2 (Brisaboa, Ladra and Navarro, 2009) over the non-zero cells of one tile of a sparse matrix."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np

EMPTY_QUADRANT = -1
PAIRS_PER_STEP = 2**15


class QuadTree:
    """A quadtree over a square tile of side ``2**depth``. Empty quadrants are not subdivided.

    ``quadrants[level][row half, column half]`` maps each node to its child in the next level or ``EMPTY_QUADRANT``.
    Children of the last level index into ``leaves``, which holds each cell's index in the input arrays.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, depth: int):
        self.quadrants = []
        node_ids = np.zeros(len(rows), np.intp)
        num_nodes = 1
        for bit in reversed(range(depth)):
            slots = 4 * node_ids + 2 * (rows >> bit & 1) + (columns >> bit & 1)
            is_occupied = np.bincount(slots, minlength=4 * num_nodes) > 0
            ranks = np.where(is_occupied, np.cumsum(is_occupied) - 1, EMPTY_QUADRANT)
            self.quadrants.append(
                np.ascontiguousarray(
                    ranks.reshape(num_nodes, 2, 2).transpose(1, 2, 0), np.int32
                )
            )
            node_ids = ranks[slots]
            num_nodes = is_occupied.sum()
        self.leaves = np.argsort(node_ids)


def join_cells_on_column(
    left: QuadTree, right: QuadTree
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse two trees of equal depth together, yielding batches of cell pairs that share a column.

    A pair of quadrants is pruned as soon as either is empty. A self-join (``left is right``) yields each pair of
    distinct cells once.
    """
    stack = [(0, np.zeros(1, np.int32), np.zeros(1, np.int32))]
    while stack:
        level, left_ids, right_ids = stack.pop()
        if level == len(left.quadrants):
            is_distinct = (left_ids != right_ids) | (left is not right)
            yield left.leaves[left_ids[is_distinct]], right.leaves[
                right_ids[is_distinct]
            ]
            continue
        left_quads = left.quadrants[level].take(left_ids, axis=2)
        right_quads = right.quadrants[level].take(right_ids, axis=2)
        child_pairs = []
        for left_row_half, right_row_half, column_half in product((0, 1), repeat=3):
            left_children = left_quads[left_row_half, column_half]
            right_children = right_quads[right_row_half, column_half]
            matches = np.flatnonzero(
                (left_children != EMPTY_QUADRANT)
                & (
                    left_children <= right_children
                    if left is right
                    else right_children != EMPTY_QUADRANT
                )
            )
            child_pairs.append((left_children[matches], right_children[matches]))
        left_ids, right_ids = map(np.concatenate, zip(*child_pairs))
        batches = (
            slice(start, start + PAIRS_PER_STEP)
            for start in range(0, len(left_ids), PAIRS_PER_STEP)
        )
        stack += [(level + 1, left_ids[batch], right_ids[batch]) for batch in batches]
