"""Tests that sparse covariance products match dense results, with sums stored locally or distributed."""

import numpy as np
import pytest

from squadworth.models import sparse
from squadworth.models.sparse import SparseMoments
from squadworth.models.sparse_solvers import fit_sparse_principal_axes

AGENTS, CLUBS = 20, 12


@pytest.fixture(scope="module")
def rows(spark):
    feature_exprs = (
        f"pmod(hash(id), {AGENTS}) AS agent",
        f"pmod(hash(id, 1), {CLUBS}) AS club",
        "18 + id % 17 AS age",
    )
    slots_expr = f"array(1 + agent, {1 + AGENTS} + club) AS slots"
    return (
        spark.range(900)
        .selectExpr(*feature_exprs, "double(id) AS label")
        .selectExpr("*", slots_expr)
    )


@pytest.fixture(scope="module")
def covariance(rows):
    agent, club, age = np.array(rows.select("agent", "club", "age").collect()).T
    return np.cov(
        np.column_stack([age, np.eye(AGENTS)[agent], np.eye(CLUBS)[club]]),
        rowvar=False,
        bias=True,
    )


@pytest.mark.parametrize(
    "bound",
    [0, 200, 10_000],
    ids=["shuffled shares", "collected shares", "one process"],
)
def test_sparse_covariance_products_match_dense(
    rows, covariance, many_partitions, monkeypatch, bound
):
    monkeypatch.setattr(sparse, "SUMS_PER_TASK", 100)
    moments = SparseMoments(rows, ["age"], "slots", "label", max_local_sums=bound)
    vectors = np.random.default_rng(1).standard_normal((3, len(covariance)))
    for operand in (vectors, vectors[0], 0 * vectors[0]):
        np.testing.assert_allclose(
            moments.times(operand), operand @ covariance, atol=1e-10
        )


def test_principal_axes_use_one_batched_product_per_iteration(
    rows, covariance, monkeypatch
):
    moments = SparseMoments(rows, ["age"], "slots", "label", max_local_sums=0)
    batch_sizes = []
    original_times = moments.times
    monkeypatch.setattr(
        moments,
        "times",
        lambda vectors: batch_sizes.append(len(vectors)) or original_times(vectors),
    )
    expected = (
        np.linalg.eigvalsh(covariance)[::-1][:3] * moments.count / (moments.count - 1)
    )
    np.testing.assert_allclose(
        fit_sparse_principal_axes(moments, 3).variances, expected, rtol=1e-7
    )
    assert len(batch_sizes) < 20 < sum(batch_sizes)
