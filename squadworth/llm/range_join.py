"""A range join for low-dimensional points, run within a single task.

Points are sorted and partitioned into slabs along the first axis, each slab along the second, and so on down to small
leaves. A probe skips any slab for which its accumulated squared distance exceeds the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

LEAF_ROWS = 16
PROBES_PER_STEP = 2**12


def find_candidate_leaves(
    points: np.ndarray, probes: np.ndarray, max_sq_dist: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate (point indices, probe indices) blocks that cover each pair within ``max_sq_dist`` exactly once.

    In a self-join (``probes is points``), pairs from different leaves appear in only one order, and each leaf's own
    points come first among its probes.
    """
    is_self_join = probes is points
    point_axes, probe_axes = (
        np.ascontiguousarray(side.T, np.float32) for side in (points, probes)
    )
    initial_probe_ids = np.arange(0 if is_self_join else len(probes))
    stack = [
        (
            0,
            np.arange(len(points)),
            initial_probe_ids,
            np.zeros(len(initial_probe_ids), np.float32),
        )
    ]
    while stack:
        axis, point_ids, probe_ids, sq_dists = stack.pop()
        if len(point_ids) <= LEAF_ROWS:
            probe_ids = np.append(point_ids, probe_ids) if is_self_join else probe_ids
            yield from (
                (point_ids, probe_ids[i : i + PROBES_PER_STEP])
                for i in range(0, len(probe_ids), PROBES_PER_STEP)
            )
            continue
        point_ids = point_ids[point_axes[axis].take(point_ids).argsort()]
        if is_self_join:
            probe_ids, sq_dists = np.append(point_ids, probe_ids), np.append(
                np.zeros(len(point_ids), np.float32), sq_dists
            )
        coords = probe_axes[axis].take(probe_ids)
        num_slabs = max(
            2,
            round(
                math.ceil(len(point_ids) / LEAF_ROWS) ** (1 / (len(point_axes) - axis))
            ),
        )
        for start, stop in pairwise(
            len(point_ids) * i // num_slabs for i in range(num_slabs + 1)
        ):
            eligible = slice(stop if is_self_join else 0, None)
            deltas = coords[eligible] - coords[eligible].clip(
                *point_axes[axis, point_ids[[start, stop - 1]]]
            )
            slab_sq_dists = sq_dists[eligible] + deltas * deltas
            in_range = np.flatnonzero(slab_sq_dists <= max_sq_dist)
            if is_self_join or len(in_range):
                stack.append(
                    (
                        axis + 1,
                        point_ids[start:stop],
                        probe_ids[eligible].take(in_range),
                        slab_sq_dists.take(in_range),
                    )
                )
