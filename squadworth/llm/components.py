"""Distributed connected components for graphs that are too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from squadworth.llm.scratch import materialize_to_parquet

# Most edges form stars around their smallest node, which ordering by node id contracts in one pass. That ordering
# would shorten a path by only one node per pass, so later passes order the nodes by a hash salted per pass.
PASSES_IN_NODE_ORDER = 3


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``node`` in the undirected edges (``a``, ``b``).

    The label is one of the component's nodes. Each pass merges every node into its minimum neighbour and
    keeps only the edges between different merged nodes, so the algorithm converges in a logarithmic number
    of passes. High-degree nodes are handled by map-side aggregation and Spark's skew join splitting.
    ``edges_df`` is evaluated more than once.
    """
    mappings: list[DataFrame] = []
    while not mappings or not edges_df.isEmpty():
        mappings.append(
            materialize_to_parquet(_find_min_neighbours(edges_df, len(mappings)))
        )
        edges_df = materialize_to_parquet(_contract_edges(edges_df, mappings[-1]))
    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        parents_df = labels_df.selectExpr("node AS component", "component AS merged")
        labels_df = mapping_df.join(parents_df, "component", "left").selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return labels_df


def _find_min_neighbours(edges_df: DataFrame, pass_no: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours under this pass's ordering."""
    a_precedes_b = (
        "a < b"
        if pass_no < PASSES_IN_NODE_ORDER
        else f"xxhash64({pass_no}, a) < xxhash64({pass_no}, b)"
    )
    sort_key = (
        "choice" if pass_no < PASSES_IN_NODE_ORDER else f"xxhash64({pass_no}, choice)"
    )
    endpoints_df = edges_df.selectExpr(
        "explode(array(a, b)) AS node", f"if({a_precedes_b}, a, b) AS choice"
    )
    return endpoints_df.groupBy("node").agg(
        expr(f"min_by(choice, {sort_key}) AS component")
    )


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    return (
        edges_df.join(mapping_df.selectExpr("node AS a", "component AS new_a"), "a")
        .join(mapping_df.selectExpr("node AS b", "component AS new_b"), "b")
        .filter("new_a != new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )
