"""Test that the pigeonhole similarity join finds exactly the same links as a brute-force all-pairs comparison."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from squadworth.llm import jobs, jobs_sql
from squadworth.llm.components import connected_components
from squadworth.llm.embedding_dedup import (
    BlockLayout,
    partition_vectors,
    cluster_embeddings,
)
from squadworth.llm.range_join import find_candidate_leaves
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.support import brute_force_components

SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_clustered_vectors(count, cluster_size, dims, noise, seed):
    rng = np.random.default_rng(seed)
    centres = np.repeat(rng.standard_normal((count, dims)), cluster_size, axis=0)
    return (centres + noise * rng.standard_normal(centres.shape)) * rng.uniform(
        0.1, 9, (len(centres), 1)
    )


def test_job_matches_reference_sql_near_cosine_threshold(spark, tmp_path):
    vectors = generate_clustered_vectors(60, 8, 64, 0.29, seed=1).astype(np.float32)
    ids = np.random.default_rng(2).permutation(len(vectors))
    embeddings = pa.table(
        {"vec_id": ids, "embedding": list(vectors), "label": (ids % 2).astype(np.int32)}
    )
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    expected = pa.table(duckdb.sql(jobs_sql.EMBEDDING_NEAR_DEDUP_SQL))
    assert 100 < np.count_nonzero(expected["n_links"]) < 400
    assert_same_rows(jobs.embedding_near_dedup(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("tile_rows", [48, 12], ids=["paired parts", "grid"])
def test_small_tiles_count_links_once_for_large_clusters_and_edge_cases(
    spark, many_partitions, tile_rows
):
    vectors = [
        *generate_clustered_vectors(1, 150, 24, 0.25, seed=3),
        *generate_clustered_vectors(20, 4, 24, 0.25, seed=4),
        *generate_clustered_vectors(30, 1, 3, 0, seed=5),
    ]
    rows = [(i, vector.tolist(), 0) for i, vector in enumerate(vectors)]
    rows += [(1000 + i, rows[0][1], 0) for i in range(40)]
    rows += [
        rows[160],
        (None, rows[170][1], 0),
        (None, [1.0] * 5, 0),
        (2000, rows[0][1], 1),
    ]
    rows += [(2001, [1e200, 1e200], 0), (2002, [1e-200, 1.1e-200], 0)]
    rows += [(2003, rows[0][1], None), (2004, rows[0][1], None)]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows += [(3000 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]

    def normalize(vector):
        return (
            None
            if vector in invalid_vectors
            else np.array(vector) / math.hypot(*vector)
        )

    unit_vectors = [
        None if label is None else normalize(vector) for _, vector, label in rows
    ]

    def are_linked(i, j):
        a, b = unit_vectors[i], unit_vectors[j]
        return (
            a is not None
            and b is not None
            and (len(a), rows[i][2]) == (len(b), rows[j][2])
            and a @ b >= 0.93
        )

    embeddings_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS n_links", "'x' AS node", "0 AS id"
    )
    result_df = cluster_embeddings(
        embeddings_df, label_column="label", tile_rows=tile_rows
    )
    assert collect_sorted_rows(result_df) == brute_force_components(
        [row[0] for row in rows], are_linked
    )


@pytest.mark.parametrize("axes, spread", [(2, 300), (8, 20), (3, 2)])
def test_range_join_emits_each_close_pair_exactly_once(axes, spread):
    rng = np.random.default_rng(axes)
    max_sq_distance = spread**2 // 4
    points, other_points = (
        rng.integers(-spread, spread, (count, axes)) for count in (900, 5000)
    )
    for probes in (points, other_points):
        pair_counts = np.zeros((len(points), len(probes)), int)
        for i, j in find_candidate_leaves(points, probes, max_sq_distance):
            pair_counts[np.ix_(i, j)] += 1
            if probes is points:
                pair_counts[np.ix_(j[len(i) :], i)] += 1
        is_close = np.square(points[:, None] - probes).sum(axis=2) <= max_sq_distance
        assert pair_counts.max() == 1 and is_close.any() and pair_counts[is_close].all()


def test_range_join_prunes_most_pairs_of_random_vectors():
    layout = BlockLayout(64, 0.93)
    points = layout.of(np.random.default_rng(1).standard_normal((50_000, 64)))[:, 0]
    num_comparisons = sum(
        len(i) * len(j) for i, j in find_candidate_leaves(points, points, layout.budget)
    )
    assert num_comparisons < 0.06 * math.comb(len(points), 2)


def test_vector_replication_does_not_grow_with_label_group_size(spark):
    nodes_df = spark.range(1_110_000).selectExpr(
        "id AS node", "int(id >= 1e4) + int(id >= 11e4) AS label", "64 AS dims"
    )
    stats_df = (
        partition_vectors(nodes_df, 0.93, tile_rows=2**18)
        .groupBy("label")
        .agg({"node": "count", "load": "sum"})
    )
    assert collect_sorted_rows(
        stats_df.selectExpr("`count(node)`", "ceil(`sum(load)`)")
    ) == [(10**4, 4), (10**5, 4), (10**6, 4)]


def test_empty_input_returns_no_clusters(spark):
    result_df = cluster_embeddings(spark.createDataFrame([], SCHEMA))
    assert (
        result_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert result_df.isEmpty()


def test_long_path_forms_single_connected_component(spark):
    edges = (
        [(i, i + 1) for i in range(40)]
        + [(99, leaf) for leaf in range(50, 60)]
        + [(70, 70)]
    )
    members = {}
    for node, component in connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect():
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == [
        list(range(41)),
        [*range(50, 60), 99],
        [70],
    ]
