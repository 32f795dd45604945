"""Test that each pipeline stage consumes the previous stage's output and that clean documents are retained."""

from collections import Counter

import pytest

import corpus_pipeline
from squadworth.llm.scratch import materialize_to_parquet
from tests.compare import collect_sorted_rows
from tests.llm.support import (
    sort_rows,
    generate_random_words,
    physical_plan,
    list_scratch_files,
    split_words,
    write_documents,
)


def generate_document_text(seed, line_words=40):
    words = generate_random_words(120, seed)
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, 120, line_words)
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (i, generate_document_text(i), "en" if i else None, ("a", "b", None)[i % 3])
        for i in range(12)
    ]
    without_letters = [
        (20, None, "en", "a"),
        (21, "", "en", "a"),
        (22, "12 34", "en", "a"),
    ]
    duplicate_lines = [
        (30, generate_document_text(1), "en", "a"),
        (31, f"{generate_document_text(2)}\nits own line", "en", "b"),
    ]
    rewrapped = [(40, generate_document_text(3, line_words=60), "en", "a")]
    input_dir = write_documents(
        tmp_path,
        clean_rows + clean_rows[:1] + without_letters + duplicate_lines + rewrapped,
    )
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    docs_df = docs_df.selectExpr("*", "'s' AS score", "'e' AS epoch", "'n' AS n_lines")
    input_dtypes, results = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize_to_parquet(stage(spark, docs_df, input_dir))
        results.append(docs_df.collect())
    identified, line_deduplicated, deduplicated, mixed, encoded = results

    assert sorted(row.doc_id for row in identified) == [0, *range(12), 30, 31, 40]
    assert sorted(row.doc_id for row in line_deduplicated) == [0, *range(12), 31, 40]
    assert sorted(row[:4] for row in deduplicated) == [
        *clean_rows,
        (31, "its own line", "en", "b"),
    ]
    assert all(
        row[4:] == (len(row.text), "s", "e", "n") for row in deduplicated + mixed
    )
    assert (
        abs(sum(len(split_words(row.text)) for row in mixed) - 1.5 * (12 * 120 + 3))
        <= 1.5
    )
    assert max(Counter(row.doc_id for row in mixed).values()) == 2
    assert sorted(row.doc_id for row in encoded) == sorted(row.doc_id for row in mixed)
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids) > 0 for row in encoded
    )


@pytest.fixture
def odd_documents(spark, tmp_path):
    rows = [
        (None, generate_document_text(0), "en", "a"),
        (1, None, "en", "a"),
        (2, "", None, None),
        (3, " \n", "en", "b"),
    ]
    rows += [
        (4, " ".join(generate_random_words(100_000, 4)), "en", "b"),
        *[(5, generate_document_text(5), None, None)] * 2,
    ]
    rows += [(6, generate_document_text(5), "en", "a")]
    docs_df = spark.read.parquet(f"{write_documents(tmp_path, rows)}/documents.parquet")
    conflicting_columns = (
        "score",
        "n_removed",
        "kept",
        "key",
        "row",
        "rank",
        "size",
        "epoch",
        "original",
        "token_ids",
    )
    return docs_df.selectExpr(
        "*", *(f"'mine' AS {name}" for name in conflicting_columns)
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [None, 4, 5, 5, 6]),
        ("line_dedup", [None, 4, 5, 5]),
        ("jaccard_join", [None, 1, 2, 3, 4, 5]),
    ],
)
def test_each_filter_stage_handles_edge_cases(spark, odd_documents, name, kept):
    rows_by_id = {row[0]: row for row in collect_sorted_rows(odd_documents)}
    assert collect_sorted_rows(
        dict(corpus_pipeline.STAGES)[name](spark, odd_documents, "")
    ) == [rows_by_id[doc_id] for doc_id in kept]


def test_mixing_stage_handles_edge_cases(spark, odd_documents):
    mixed = corpus_pipeline.mix_to_weights(spark, odd_documents, "").collect()
    assert Counter(row.doc_id for row in mixed) == {None: 2, 4: 2, 5: 4, 6: 2}
    assert sum(len(split_words(row.text)) for row in mixed) == 1.5 * (100_000 + 4 * 120)
    assert {row[5:] for row in mixed} == {("mine",) * 10}


def test_tokenize_stage_handles_edge_cases_in_single_udf_pass(spark, odd_documents):
    encoded_df = corpus_pipeline.tokenize(spark, odd_documents, "")
    assert physical_plan(encoded_df).count("ArrowEvalPython") == 1
    actual = sort_rows(
        (row.doc_id, row.n_tokens > 0, row.lossless) for row in encoded_df.collect()
    )
    assert actual == [
        (doc_id, doc_id not in (1, 2), True) for doc_id in (None, 1, 2, 3, 4, 5, 5, 6)
    ]


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(spark, write_documents(tmp_path, [])).isEmpty()


def test_stage_output_is_deleted_after_next_stage_is_written(
    spark, tmp_path, monkeypatch
):
    unrelated_df = materialize_to_parquet(spark.range(3))
    table_counts = []
    existing_files = list_scratch_files(spark)

    def count_tables(spark, docs_df, input_dir):
        table_counts.append(
            len({path.parent for path in list_scratch_files(spark) - existing_files})
        )
        return docs_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("count", count_tables)] * 4)
    result_df = corpus_pipeline.run_pipeline(
        spark, write_documents(tmp_path, [(1, "some text", "en", "a")])
    )
    assert collect_sorted_rows(count_tables(spark, result_df, "")) == [
        (1, "some text", "en", "a", 9)
    ]
    assert table_counts == [0, 1, 1, 1, 1]
    assert unrelated_df.count() == 3 and (tmp_path / "documents.parquet").exists()
