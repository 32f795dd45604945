"""Test nearest-neighbour search against brute force, using tiny cells to exercise every code path of a large run."""

import os
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from squadworth.functions.vectors import VECTOR_COLUMN
from squadworth.layout import FEATURES
from squadworth.operators.cell_index import CellIndex, IndexConfig
from squadworth.operators.neighbours import nearest_neighbours
from squadworth.operators.space import LeafIndex, SearchSpace
from squadworth.plans.scoring import comparable_players
from squadworth.runtime import create_local_df
from tests.brute_force import Matrix, standardize
from tests.compare import assert_same_rows

SCALE = {"a": 0.5, "b": 0.25, "flag": 4.0, "ignored": 0.0}
TINY_SIZES = IndexConfig(cell_rows=8, sample_rows=24, shard_rows=40)


def vectors(seed, size, kind):
    """Generate random vectors, a third of which are identical."""
    samples = np.random.default_rng(seed).uniform(0, [30, 60, 1.3, 9], (size, 4))
    samples[: size // 3] = [7, 7, 0, 1]
    return samples.astype(int) if kind == "bigint" else samples


def search(spark, queries, points, kind, sizes):
    def to_df(key, array):
        schema = ", ".join([f"{key} bigint", *(f"{name} {kind}" for name in SCALE)])
        return create_local_df(
            spark, ((i, *row) for i, row in enumerate(array.tolist())), schema
        )

    queries_df = to_df("query", queries)
    points_df = to_df("point", points)
    result_df = nearest_neighbours(
        queries_df,
        "query",
        points_df,
        ["point"],
        SCALE,
        count=3,
        slack=0.0,
        sizes=sizes,
    )
    return result_df.select("query", "rank", "point", "distance")


def brute_force_neighbours(queries, points):
    for query_id, query in enumerate(queries):
        distances = np.linalg.norm((points - query) * list(SCALE.values()), axis=1)
        for rank, point_id in enumerate(np.argsort(distances, kind="stable")[:3], 1):
            yield query_id, rank, point_id, distances[point_id]


@pytest.mark.parametrize(
    "kind, sizes",
    [("bigint", TINY_SIZES), ("double", IndexConfig(cell_rows=64, leaf_rows=8))],
)
def test_zero_slack_search_is_exact_including_ties(spark, kind, sizes):
    points = vectors(1, 600, kind)
    queries = np.vstack(
        [vectors(2, 150, kind), [[2001, 0, 0, 0], [5, 5, 2, 0], [-9, -9, -1, 0]]]
    )
    assert_same_rows(
        search(spark, queries, points, kind, sizes),
        brute_force_neighbours(queries, points),
    )


@pytest.mark.parametrize("query_count, point_count", [(4, 2), (4, 0), (0, 9)])
def test_search_handles_small_and_empty_inputs(spark, query_count, point_count):
    queries = vectors(3, query_count, "bigint")
    points = vectors(4, point_count, "bigint")
    assert_same_rows(
        search(spark, queries, points, "bigint", IndexConfig()),
        brute_force_neighbours(queries, points),
    )


@pytest.mark.parametrize("slack", [0.0, 0.1, 1.0])
def test_leaf_index_mean_distances_are_within_slack(slack):
    points = vectors(6, 3000, "double")
    queries = vectors(7, 600, "double")
    _, _, distances = LeafIndex(
        SearchSpace(np.array(list(SCALE.values())), 3), points, leaf_rows=16
    ).nearest(queries, slack)
    actual_means = distances.reshape(-1, 3).mean(axis=1)
    exact_means = np.reshape(
        [row[-1] for row in brute_force_neighbours(queries, points)], (-1, 3)
    ).mean(axis=1)
    assert (actual_means <= (1 + slack) * exact_means + 1e-9).all()
    assert (actual_means > exact_means + 1e-9).any() == (slack > 0)


def test_comparable_players_are_within_tolerance_with_many_cells(spark):
    source_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
    features = Matrix(source_dir).features
    requests = (
        pd.read_parquet(f"{source_dir}/new_players.parquet")
        .set_index("request_id")[list(FEATURES)]
        .dropna()
    )
    distances = (
        comparable_players(spark, source_dir)
        .toArrow()
        .to_pandas()
        .groupby("request_id")
        .distance
    )
    assert distances.size().to_dict() == dict.fromkeys(requests.index, 5)

    sample = requests[::100]
    points = standardize(features)
    for query, actual_mean in zip(
        standardize(sample.to_numpy(), features), distances.mean()[sample.index]
    ):
        exact_mean = np.partition(np.linalg.norm(points - query, axis=1), 4)[:5].mean()
        assert exact_mean - 1e-9 <= actual_mean <= 1.1 * exact_mean + 1e-9


def test_cell_size_is_bounded_and_outlier_query_prunes_all_cells(spark):
    points_df = create_local_df(
        spark,
        enumerate(vectors(5, 900, "double").tolist()),
        f"point bigint, {VECTOR_COLUMN} array<double>",
    )
    index = CellIndex(
        points_df, ["point"], SearchSpace(np.array(list(SCALE.values())), 3), TINY_SIZES
    )
    assert (
        max(size for _, size in index.points.groupBy("cell").count().collect())
        <= 4 * TINY_SIZES.cell_rows
    )

    search_radius = (2001 - 30) * SCALE["a"] / 1.1
    outlier_df = create_local_df(
        spark,
        [([2001.0, 5, 0, 0], search_radius)],
        f"{VECTOR_COLUMN} array<double>, radius double",
    )
    assert index.in_cells_within(outlier_df, "radius").isEmpty()
