"""Test source targets against an iterative reallocation reference, and the mix against its word budgets."""

from collections import Counter
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import col, desc, lit

from squadworth.llm import jobs
from squadworth.llm.mixing import MixConfig, allocate_word_budgets, mix_sources
from squadworth.llm.prefix_sums import with_prefix_sums
from tests.compare import collect_sorted_rows
from tests.llm.support import generate_random_words, split_words, write_documents

SCHEMA = "doc_id long, text string, source string"


def compute_capped_allocations(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle((3, 1, 2)),
        )
    )
    targets, remaining_budget = {}, 1.5 * sum(source_sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 2 * source_sizes[source]
            for source, allocation in allocations.items()
            if allocation > 2 * source_sizes[source]
        }
        if not capped:
            return targets | allocations
        targets, remaining_budget = targets | capped, remaining_budget - sum(
            capped.values()
        )
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def test_prefix_sums_span_range_partitions(spark, many_partitions):
    result_df = with_prefix_sums(
        spark.range(200), [desc("id")], rows=lit(1), halves=col("id") / 2
    )
    expected_sums = accumulate((i / 2 for i in range(199, 0, -1)), initial=0)
    assert collect_sorted_rows(result_df, "rows", "id", "halves") == list(
        zip(range(200), range(199, -1, -1), expected_sums)
    )


def test_job_matches_reallocated_targets_to_nearest_word(
    spark, tmp_path, many_partitions
):
    sources = (
        ["hot"] * 150
        + ["B"] * 60
        + ["a"] * 3
        + ["é"] * 50
        + ["😀"] * 40
        + ["￮"] * 70
        + [None] * 45
        + [""] * 20
    )
    rows = [
        (i, " \t".join(generate_random_words(i * 7 % 40, i)), None, source)
        for i, source in enumerate(sources)
    ]
    rows += [
        (900, None, None, "hot"),
        (901, "", None, "void"),
        (902, "x\N{NO-BREAK SPACE}y\vz " * 900, None, "hot"),
    ]
    budgets = {
        row.doc_id: row
        for row in jobs.source_mix(spark, write_documents(tmp_path, rows)).collect()
    }
    source_sizes = Counter()
    allocated_words = Counter()
    truncated_counts = Counter()
    for doc_id, text, _, source in rows:
        size = len(split_words(text))
        assert budgets[doc_id].size == size and 0 <= budgets[doc_id].taken <= 2 * size
        source_sizes[source] += size
        allocated_words[source] += budgets[doc_id].taken
        truncated_counts[source] += budgets[doc_id].taken % max(size, 1) > 0
    targets = compute_capped_allocations(source_sizes)
    assert (
        1
        < sum(targets[source] == 2 * size for source, size in source_sizes.items())
        < len(source_sizes) - 1
    )
    for doc_id, _, _, source in rows:
        assert (budgets[doc_id].source_size, budgets[doc_id].target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert (
            abs(allocated_words[source] - targets[source]) <= 0.5 + 1e-6
            and truncated_counts[source] <= 1
        )

    mixed_word_counts = Counter()
    documents_df = spark.read.parquet(f"{tmp_path}/documents.parquet").repartition(5)
    for row in mix_sources(documents_df, jobs.STANDARD_RECIPE).collect():
        mixed_word_counts[row.doc_id] += len(split_words(row.text))
    assert mixed_word_counts == {
        doc_id: row.taken for doc_id, row in budgets.items() if row.taken
    }


def test_mix_repeats_epochs_and_truncates_last_document(spark):
    rows = [
        (None, " a b\nc d", None),
        (2, "e f g h", "twice"),
        (2, "e f g h", "twice"),
        (3, "i j k l", "left out"),
    ]
    documents_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "'mine' AS size", "'old' AS epoch"
    )
    mixed_df = mix_sources(
        documents_df,
        MixConfig({None: 3, "twice": 1, "absent": 5}, scale=0.92, max_epochs=4),
    )
    assert collect_sorted_rows(mixed_df, "doc_id", "epoch", "text", "size") == [
        (None, 0, " a b\nc d", "mine"),
        (None, 1, " a b\nc d", "mine"),
        (None, 2, " a b\nc", "mine"),
        (2, 0, "e f", "mine"),
        (2, 0, "e f", "mine"),
    ]


def test_empty_input_returns_no_budgets(spark):
    assert allocate_word_budgets(
        spark.createDataFrame([], SCHEMA), jobs.STANDARD_RECIPE
    ).isEmpty()
