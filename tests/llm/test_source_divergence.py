"""Test the sparse divergence audit against a dense SQL reference that scores every (source, term) pair."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from squadworth.llm import jobs, jobs_sql
from squadworth.llm.quadtree import QuadTree, join_cells_on_column
from squadworth.llm.source_divergence import audit_sources
from tests.compare import collect_sorted_rows
from tests.llm.support import generate_random_words, write_documents


def run_reference_divergence_sql(input_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{input_dir}/documents.parquet").create_view("documents")
    return sorted(
        tuple(row.values())
        for row in pa.table(connection.sql(jobs_sql.SOURCE_DIVERGENCE_SQL)).to_pylist()
    )


@pytest.mark.parametrize("share", [0, 0.02, 0.9])
def test_quadtree_join_emits_each_same_column_pair_once(share):
    rng = np.random.default_rng(1)
    left_cells, other_cells = (
        np.nonzero(rng.random((num_rows, 200)) < share) for num_rows in (30, 7)
    )
    left_tree = QuadTree(*left_cells, depth=8)
    for right_cells, right_tree in (
        (left_cells, left_tree),
        (other_cells, QuadTree(*other_cells, depth=8)),
    ):
        same_column = left_cells[1][:, None] == right_cells[1]
        actual_pairs = [
            pair
            for batch in join_cells_on_column(left_tree, right_tree)
            for pair in zip(*batch)
        ]
        assert sorted(actual_pairs) == list(
            zip(
                *np.nonzero(
                    np.triu(same_column, 1) if right_tree is left_tree else same_column
                )
            )
        )


def test_job_matches_reference_sql(spark, corpus_dir):
    result_df = jobs.source_divergence(spark, corpus_dir)
    assert result_df.dtypes[2:] == [
        ("part", "string"),
        ("item", "string"),
        ("value", "bigint"),
        ("rank", "int"),
    ]
    assert collect_sorted_rows(result_df) == run_reference_divergence_sql(corpus_dir)


def test_handles_small_tiles_and_edge_case_rows(spark, tmp_path, many_partitions):
    def generate_text(seed):
        return " ".join(generate_random_words(25, seed, 30 + seed)).translate(
            str.maketrans("0123456789", "aBcDéÉß😀￮z")
        )

    rows = [(i, generate_text(i), "en", f"s{i % 11 * (i % 3 > 0)}") for i in range(90)]
    rows += [
        rows[0],
        rows[0],
        (None, generate_text(1), "en", None),
        (90, generate_text(2), "en", ""),
        (91, None, "en", "silent"),
    ]
    rows += [
        (92, "", "en", "blank"),
        (93, "a_b@c[d`e{f\x7fg1h", "en", "s1"),
        (94, "rare " * 500_000, "en", "long"),
    ]
    rows += [
        (95, "once", "xx", "a"),
        (96, "once", "xx", "b"),
        *[(97, "tie tied", None, "only")] * 3,
    ]
    input_dir = write_documents(
        tmp_path,
        [*rows, (98, "rare", "en", "s1"), (99, "waa " * 600_000, "en", "long")],
    )
    documents_df = jobs.read_table(spark, input_dir, "documents").selectExpr(
        "*", "1 AS term", "'x' AS count", "0 AS rank"
    )
    assert collect_sorted_rows(
        audit_sources(documents_df, tile_sources=4, tile_terms=16)
    ) == run_reference_divergence_sql(input_dir)


def test_sources_without_terms_have_zero_divergence(spark, tmp_path):
    result_df = jobs.source_divergence(
        spark, write_documents(tmp_path, [(1, None, None, "a"), (2, "12", None, None)])
    )
    assert collect_sorted_rows(result_df) == [
        ("", "", "pair", "a", 0, 1),
        ("", "a", "pair", "", 0, 1),
    ]


def test_empty_input_returns_empty_output(spark, tmp_path):
    assert jobs.source_divergence(spark, write_documents(tmp_path, [])).isEmpty()
