"""Test LSH forest nearest-neighbour search against a brute-force scan."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from squadworth.llm import hash_forest, jobs
from squadworth.llm.hash_forest import LSHForest, find_nearest_neighbours
from tests.compare import collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>"


def assert_neighbour_recall(result_df, ids, vectors, query_ids):
    index_by_id = {vec_id: i for i, vec_id in enumerate(ids)}
    neighbours_by_query = {}
    for query_id, rank, vec_id, score in collect_sorted_rows(result_df):
        assert vec_id != query_id and score == pytest.approx(
            vectors[index_by_id[query_id]] @ vectors[index_by_id[vec_id]], 1e-12
        )
        neighbours_by_query.setdefault(query_id, []).append((rank, -score, vec_id))
    assert sorted(neighbours_by_query) == sorted(query_ids)
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        assert [
            rank for rank, *_ in sorted(neighbours, key=lambda row: row[1:])
        ] == list(range(1, 21))
        expected_ids = [
            ids[i]
            for i in np.lexsort((ids, -vectors @ vectors[index_by_id[query_id]]))
            if ids[i] != query_id
        ]
        hits += len({vec_id for *_, vec_id in neighbours} & set(expected_ids[:20]))
    assert hits / (20 * len(query_ids)) >= 0.93


def test_job_meets_recall_target(spark, corpus_dir):
    table = pq.read_table(f"{corpus_dir}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    result_df = jobs.neighbour_search(spark, corpus_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_neighbour_recall(result_df, ids, vectors, ids[ids % 20 == 0])


def test_sharded_search_meets_recall_target_on_unnormalized_vectors(
    spark, many_partitions
):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 20)) * rng.lognormal(0, 0.5, (3000, 1))
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    result_df = find_nearest_neighbours(
        df.filter("vec_id % 50 = 0"), df, shard_rows=500
    )
    assert_neighbour_recall(result_df, np.arange(3000), vectors, range(0, 3000, 50))


def test_queries_on_clustered_data_probe_few_shards(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = np.repeat(
        rng.standard_normal((100, 64)), 50, axis=0
    ) + 0.1 * rng.standard_normal((5000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    probe_counts = []
    original_round = hash_forest._round

    def spy_on_round(forest, queries_df, *args):
        probe_counts.append(forest.visits(queries_df).count())
        return original_round(forest, queries_df, *args)

    monkeypatch.setattr(hash_forest, "_round", spy_on_round)
    result_df = find_nearest_neighbours(
        df.filter("vec_id % 50 = 0"), df, trees=4, shard_rows=50
    )
    assert_neighbour_recall(result_df, np.arange(5000), vectors, range(0, 5000, 50))
    num_queries, num_shards = 100, 4 * 100
    assert sum(probe_counts) < 0.05 * num_queries * num_shards


def test_full_recall_is_exact_and_skewed_vectors_spread_across_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(hash_forest, "MAX_RANGES", 4)
    vectors = np.random.default_rng(3).integers(-3, 4, (600, 6)).astype(float)
    vectors[:300] = [1000, 0, 0, 0, 0, 0] + vectors[:300] / 2**20
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    prepared_df = df.selectExpr("vec_id AS id", "6 AS dims", "embedding AS vector")
    entries_df = LSHForest.planted(prepared_df, 2, shard_rows=50).entries(prepared_df)
    shard_sizes = [size for _, size in entries_df.groupBy("shard").count().collect()]
    assert sum(shard_sizes) == 2 * 600 and max(shard_sizes) < 150
    result_df = find_nearest_neighbours(
        df.filter("vec_id % 100 = 0"), df, 5, recall=1, trees=2, shard_rows=50
    )
    rankings = {
        query_id: np.argsort(-(vectors * vectors[query_id]).sum(axis=1), kind="stable")
        for query_id in range(0, 600, 100)
    }
    expected = [
        (query_id, *row)
        for query_id, ids in rankings.items()
        for row in enumerate(ids[ids != query_id][:5], 1)
    ]
    assert collect_sorted_rows(result_df, "query_id", "rank", "vec_id") == expected


def test_handles_ties_duplicates_and_invalid_rows(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (9, [2.0, 1.0]),
        (4, [2.0, 1.0]),
        (4, [-5.0, 0.0]),
        (5, [-1.0, 0.0]),
    ]
    rows += [(6, [1.0, 1.0, 1.0]), (None, [9.0, 9.0])]
    rows += enumerate(
        [None, [], [0.0, 0.0], [9.0, None], [9.0, math.nan], [math.inf, 0.0]], 10
    )
    df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS rank", "'x' AS score", "0 AS shard"
    )
    result_df = find_nearest_neighbours(
        df.filter("vec_id IS NULL OR vec_id NOT IN (4, 5, 9)"), df
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 4, 2.0),
        (0, 2, 9, 2.0),
        (0, 3, 5, -1.0),
    ]


def test_identical_vectors_are_ranked_by_id(spark):
    duplicates_df = spark.range(300).selectExpr(
        "id AS vec_id", "array(0.1D, 0.7D, 0.3D) AS embedding"
    )
    result_df = find_nearest_neighbours(
        duplicates_df.filter("vec_id = 1"), duplicates_df, 3, shard_rows=64
    )
    assert collect_sorted_rows(result_df, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert find_nearest_neighbours(empty_df, empty_df).isEmpty()
