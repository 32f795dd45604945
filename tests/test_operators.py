"""Test the distributed operators on skewed and edge-case data across many partitions."""

import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import desc, expr, spark_partition_id

from squadworth.operators import moments
from squadworth.operators import moments
from squadworth.operators.columns import SchemaError, drop_columns
from squadworth.operators.correlation import pairwise_correlations
from squadworth.operators.encoding import fit_level_index, encode_sparse_one_hot
from squadworth.operators.joins import lookup_join, salted_join
from squadworth.operators.ranking import (
    mean_and_median,
    top_n_per_group,
    with_global_rank,
)
from squadworth.operators.sampling import sample_per_group
from squadworth.operators.splits import with_exact_split, with_folds, with_split
from squadworth.runtime import create_local_df
from tests.compare import assert_same_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def skewed():
    """Return (id, group, value) rows where about half share one group, and about half of those share one value."""
    rng = random.Random(3)
    groups = ["hot"] * 6 + ["a", "b", "", None]
    rows = [
        (i, rng.choice(groups), rng.choice([5.0, float(rng.randrange(99))]))
        for i in range(1500)
    ]
    return [*rows, (1500, "single", 1.0), (1501, "pair", 1.0), (1502, "pair", 2.0)]


@pytest.fixture
def table(spark, skewed):
    return create_local_df(
        spark, skewed, "id bigint, group string, value double"
    ).repartition(5)


def largest_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_drop_columns_raises_on_unknown_column(table):
    with pytest.raises(SchemaError, match="valeu"):
        drop_columns(table, ["id", "valeu"])


def test_global_rank_is_exact_and_spreads_ties_across_partitions(table, skewed):
    ranked_df, count = with_global_rank(table, ["value", "id"])
    sorted_rows = sorted(skewed, key=lambda row: (row[2], row[0]))
    assert (count, collect_sorted_rows(ranked_df, "place", "id")) == (
        len(skewed),
        [(i, row[0]) for i, row in enumerate(sorted_rows)],
    )
    assert largest_partition_fraction(ranked_df) < 0.2


def test_global_rank_handles_empty_input(table):
    ranked_df, count = with_global_rank(table.where("id < 0"), ["id"])
    assert (count, ranked_df.collect()) == (0, [])


def test_medians_are_exact(table, skewed):
    groups = defaultdict(list)
    for _, group, value in skewed:
        groups[group].append(value)
    expected = [
        (group, len(values), statistics.mean(values), statistics.median(values))
        for group, values in groups.items()
    ]
    assert_same_rows(mean_and_median(table, ["group"], "value", ["id"]), expected)


def test_top_n_per_group(table, skewed):
    expected = [
        (*row, rank)
        for group in {row[1] for row in skewed}
        for rank, row in enumerate(
            sorted((row for row in skewed if row[1] == group), key=lambda row: -row[2])[
                :3
            ],
            1,
        )
    ]
    assert_same_rows(
        top_n_per_group(table, ["group"], [desc("value"), "id"], 3), expected
    )


@pytest.fixture
def lookup(spark):
    return create_local_df(
        spark,
        [("hot", 1), ("a", 2), (None, 3), ("unused", 4)],
        "group string, code int",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(table, lookup, how):
    assert_same_rows(
        salted_join(table, lookup, ["group"], how, hot_rows=120),
        table.join(lookup, "group", how),
    )


def test_salted_join_spreads_duplicate_rows_across_partitions(spark, lookup):
    duplicates_df = spark.range(0, 6000, 1, 60).selectExpr(
        "if(id % 10 = 0, 'a', 'hot') AS group"
    )
    assert largest_partition_fraction(duplicates_df.join(lookup, "group")) >= 0.9
    assert (
        largest_partition_fraction(
            salted_join(duplicates_df, lookup, ["group"], hot_rows=1000)
        )
        < 0.4
    )


def test_lookup_join_broadcasts_only_below_size_limit(table, lookup, capsys):
    for limit, is_broadcast in ((10_000, True), (10, False)):
        joined_df = lookup_join(table, lookup, ["group"], max_bytes=limit)
        joined_df.explain()
        assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
        assert_same_rows(joined_df, table.join(lookup, "group"))


def test_grouped_moments_are_correct_with_early_flush(table, skewed, monkeypatch):
    monkeypatch.setattr(moments, "MAX_OPEN_GROUPS", 2)
    grouped = moments.grouped_moments(table, ["id", "value"], ["group"]).toArrow()
    assert Counter(grouped["group"].to_pylist()) == dict.fromkeys(
        (row[1] for row in skewed), 1
    )
    for (group,), actual in moments.read_moments(grouped, ["group"]):
        values = np.array([(row[0], row[2]) for row in skewed if row[1] == group])
        assert actual.count == len(values)
        np.testing.assert_allclose(actual.mean, values.mean(axis=0))
        np.testing.assert_allclose(
            actual.scatter / actual.count, np.cov(values.T, bias=True), atol=1e-9
        )


def test_moments_reject_nulls(table):
    with pytest.raises(PySparkException, match="hold nulls"):
        moments.total_moments(table.selectExpr("nullif(value, 5) AS gap"), ["gap"])


def test_correlations_use_pairwise_complete_rows(spark):
    pairs = [(1, 1.0), (2, 5.0), (4, 3.0), (None, 9.0), (7, math.nan)]
    schema = "a int, b double, constant double, empty int, text string"
    df = create_local_df(spark, [(*pair, 0.1, None, "x") for pair in pairs], schema)
    actual = {
        tuple(row[:2]): tuple(row[2:]) for row in pairwise_correlations(df).collect()
    }
    assert len(actual) == 16
    assert (
        actual["a", "b"] == actual["b", "a"] == (3, pytest.approx(0.327327, abs=1e-6))
    )
    assert actual["a", "a"] == (4, 1)
    assert (actual["a", "constant"], actual["constant", "constant"]) == (
        (4, None),
        (5, None),
    )
    assert actual["a", "empty"] == (0, None)


def test_wide_correlations_with_nulls_match_pandas_using_two_level_aggregation(
    spark, monkeypatch
):
    monkeypatch.setattr(moments, "MAX_FAN_IN", 4)
    rng = np.random.default_rng(3)
    values = rng.normal(size=(300, 40)) @ rng.normal(size=(40, 40)) + 1e6
    values[rng.random(values.shape) < 0.3] = np.nan
    values[:, 0], values[:, 1] = 7, np.where(np.isnan(values[:, 2]), values[:, 1], 3)
    pdf = pd.DataFrame(values).add_prefix("c")
    actual = (
        pairwise_correlations(spark.createDataFrame(pa.table(pdf)).repartition(5))
        .toArrow()
        .to_pandas()
    )
    actual = actual.pivot(
        index="column_a", columns="column_b", values="correlation"
    ).loc[pdf.columns, pdf.columns]
    np.testing.assert_allclose(actual, pdf.corr(), atol=1e-9)
    assert actual.c0.isna().all() and np.isnan(actual.c1.c2)


def test_fitted_level_index_encodes_new_rows(spark, table):
    levels = fit_level_index(table, ["group"])
    new_df = create_local_df(
        spark, [(1, "hot"), (2, ""), (3, "Hot"), (4, None)], "id int, group string"
    )
    encoded_df = encode_sparse_one_hot(new_df, ["id"], ["group"], levels)
    assert collect_sorted_rows(encoded_df) == [
        (1, "group", "group_hot", 4),
        (2, "group", "group_", 1),
    ]


def test_splits_and_folds_are_independent_of_partitioning_and_other_rows(table):
    def collect_assignments(df):
        return collect_sorted_rows(
            with_folds(with_split(df, ["id"]), ["id"]),
            "id",
            "split",
            "fold",
            "inner_fold",
        )

    assert collect_assignments(table.repartition(7)) == collect_assignments(
        table.coalesce(1)
    )
    assert (
        collect_assignments(table.where("id < 100")) == collect_assignments(table)[:100]
    )


@pytest.mark.parametrize("size", [1, 13, 1503])
def test_exact_split_has_exact_sizes_regardless_of_partitioning(table, size):
    df = table.where(f"id < {size}").select("id")
    assignments = collect_sorted_rows(with_exact_split(df, ["id"]))
    assert assignments == collect_sorted_rows(
        with_exact_split(df.orderBy(desc("id")).coalesce(2), ["id"])
    )
    test_size = math.ceil(size / 4)
    expected = Counter({("test", None): test_size}) + Counter(
        ("train", i % 10) for i in range(size - test_size)
    )
    assert Counter(row[1:] for row in assignments) == expected


def test_exact_split_is_uniform_across_key_range(table):
    fractions_df = (
        with_exact_split(table, ["id"])
        .groupBy(expr("id DIV 501"))
        .agg(expr("avg(int(split = 'test'))"))
    )
    assert [fraction for _, fraction in fractions_df.collect()] == pytest.approx(
        [0.25] * 3, abs=0.05
    )


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(0, 30_004, 1, 6).selectExpr(
        "if(id < 30000, 'large', 'small') AS group", "if(id % 3 = 0, -1, id) AS value"
    )
    sample = collect_sorted_rows(sample_per_group(df, ["group"], 900))
    assert sample == collect_sorted_rows(
        sample_per_group(df.repartition(3), ["group"], 900)
    )
    assert sample[900:] == [("small", value, 1.0) for value in (-1, -1, 30_001, 30_002)]
    assert {(group, weight) for group, _, weight in sample[:900]} == {
        ("large", 30_000 / 900)
    }
    unique_values = [value for _, value, _ in sample[:900] if value != -1]
    assert len(unique_values) == len(set(unique_values)) == pytest.approx(600, abs=45)
    assert statistics.median(unique_values) == pytest.approx(15_000, abs=1_900)
