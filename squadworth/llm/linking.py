"""Building blocks for a similarity self-join that never materializes the matching pairs.

1. ``build_distinct_nodes`` deduplicates identical rows into a single node.
2. The caller assigns nodes to groups that cover all candidate pairs.
3. ``compare_in_tiles`` compares each group in tiles of bounded size. A tile emits one row per linked node rather
   than per link, holding the node's link count and a single edge that preserves connectivity.
4. ``assign_clusters`` sums the link counts and computes connected components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    first,
    greatest,
    least,
    monotonically_increasing_id,
)

from squadworth.llm.components import connected_components
from squadworth.llm.scratch import materialize_to_parquet
from squadworth.operators.joins import lookup_join

LINKS_PER_MERGE = 2**20

# Takes two blocks of a group (or the same block twice) and yields the row indices of each linked pair once, in batches.
LinkFinder = Callable[[pa.Table, pa.Table], Iterable[tuple[np.ndarray, np.ndarray]]]


def build_distinct_nodes(members: DataFrame, *columns: str) -> DataFrame:
    """Assign one ``node`` id per non-null ``fingerprint``, with its row count (``copies``) and minimum ``id``.

    ``columns`` are passed through and must be functionally dependent on the fingerprint.
    """
    passthrough = (first(name).alias(name) for name in columns)
    nodes = members.filter("fingerprint IS NOT NULL").groupBy("fingerprint")
    nodes = nodes.agg(
        expr("min(id) AS first_id"), expr("count(*) AS copies"), *passthrough
    )
    return materialize_to_parquet(
        nodes.withColumn("node", monotonically_increasing_id())
    )


def compare_in_tiles(
    entries: DataFrame,
    group_keys: Sequence[str],
    payloads: DataFrame,
    find_links: LinkFinder,
) -> DataFrame:
    """Compare each group's ``resident`` entries with all other entries in the group, once per pair.

    Each entry has a ``node`` and a ``load``, the fraction of a block it occupies. A group's resident and non-resident
    entries are hash-partitioned into separate blocks, and each tile holds two blocks. ``payloads`` provides each node's
    ``copies`` and any columns ``find_links`` needs. Returns one row per tile and linked ``node``, with the number of
    rows it matches in that tile (``links``) and the smallest node in its tile-local component (``root``).
    """
    block_counts = entries.groupBy(*group_keys).agg(
        expr("greatest(1, ceil(sum(if(resident, load, 0)))) AS homes"),
        expr("ceil(sum(if(resident, 0, load))) AS guests"),
    )
    tile_assignments = (
        lookup_join(
            entries,
            materialize_to_parquet(block_counts.filter("homes > 1 OR guests > 1")),
            group_keys,
            "left",
        )
        .fillna(1, ["homes", "guests"])
        .withColumn(
            "part",
            expr(
                "if(resident, pmod(xxhash64(node), homes), homes + pmod(xxhash64(node), guests))"
            ),
        )
        .withColumn(
            "partner", expr("explode(sequence(0, homes + if(resident, guests, 0) - 1))")
        )
        .filter("partner != part")
        .withColumns(
            {
                "left_no": least("part", "partner"),
                "right_no": greatest("part", "partner"),
            }
        )
        .withColumn(
            "meets_itself", expr("resident AND partner = (part + 1) % (homes + guests)")
        )
        .select(*group_keys, "left_no", "right_no", "part", "meets_itself", "node")
    )
    tiles = tile_assignments.join(payloads, "node").groupBy(
        *group_keys, "left_no", "right_no"
    )
    return materialize_to_parquet(
        tiles.applyInArrow(
            lambda tile: _summarize_tile_links(tile, find_links),
            "node long, links long, root long",
        )
    )


def assign_clusters(
    members: DataFrame, nodes: DataFrame, tile_links: DataFrame
) -> DataFrame:
    """Return each member's ``id`` and ``fingerprint`` with ``n_links``, ``class_id`` and ``kept``.

    ``class_id`` is the cluster's smallest non-null id. A member without a fingerprint forms a singleton cluster.
    """
    components = connected_components(tile_links.selectExpr("node AS a", "root AS b"))
    link_counts = tile_links.groupBy("node").agg(expr("sum(links) AS links"))
    linked = materialize_to_parquet(
        link_counts.join(components, "node").join(
            nodes.select("node", "first_id"), "node"
        )
    )
    # Materialize because Spark can't split a skewed cluster in a join whose other side comes from an aggregation.
    cluster_ids = materialize_to_parquet(
        linked.groupBy("component").agg(expr("min(first_id) AS class_id"))
    )
    clusters = nodes.join(
        linked.drop("first_id").join(cluster_ids, "component"), "node", "left"
    ).selectExpr(
        "fingerprint",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(class_id, first_id) AS class_id",
    )
    return (
        members.select("id", "fingerprint")
        .join(clusters.filter("n_links > 0"), "fingerprint", "left")
        .selectExpr(
            "id",
            "fingerprint",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(class_id, id) AS class_id",
        )
        .withColumn("kept", expr("id <=> class_id"))
    )


def _summarize_tile_links(tile: pa.Table, find_links: LinkFinder) -> pa.Table:
    tile = tile.sort_by("part")
    nodes, copies, block_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "part")
    )
    boundary = np.searchsorted(block_ids, block_ids[0], "right")
    blocks = [
        (start, block)
        for start, block in ((0, tile[:boundary]), (boundary, tile[boundary:]))
        if len(block)
    ]
    block_pairs = [
        (block, block) for block in blocks if block[1]["meets_itself"][0].as_py()
    ] + list(pairwise(blocks))
    sorted_nodes, node_ranks = np.unique(nodes, return_inverse=True)
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    edges = []
    n_pending = 0
    for (left_start, left), (right_start, right) in block_pairs:
        for left_indices, right_indices in find_links(left, right):
            endpoints = np.stack(
                [left_start + left_indices, right_start + right_indices]
            )
            np.add.at(link_counts, endpoints.ravel(), copies[endpoints[::-1].ravel()])
            edges.append(node_ranks[endpoints])
            if (n_pending := n_pending + len(left_indices)) >= LINKS_PER_MERGE:
                roots = _merge_components(roots, edges)
                edges = []
                n_pending = 0
    return pa.table(
        {
            "node": nodes,
            "links": link_counts,
            "root": sorted_nodes[_merge_components(roots, edges)[node_ranks]],
        }
    ).filter(link_counts > 0)


def _merge_components(roots: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Merge ``edges`` into the union-find ``roots`` and return the smallest index in each node's component."""
    a, b = np.concatenate([np.empty((2, 0), np.intp), *edges], axis=1)
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots
