"""Test that the filtered similarity join removes the same lines as a brute-force pairwise comparison."""

import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import product

import pytest

from squadworth.llm import jobs, line_dedup
from squadworth.llm.line_dedup import dedup_lines
from tests.compare import collect_sorted_rows
from tests.llm.support import (
    replace_random_words,
    generate_random_words,
    list_scratch_files,
    split_words,
    write_documents,
)

SCHEMA = "doc_id long, text string"


def brute_force_line_dedup(rows, threshold):
    p, q = Fraction(str(threshold)).as_integer_ratio()
    seen_by_size, deduped_rows = defaultdict(set), []
    for doc_id, text in sorted(rows):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            tokens = frozenset(split_words(line.lower()))
            candidate_sizes = (
                size
                for size in seen_by_size
                if q * min(size, len(tokens)) >= p * max(size, len(tokens)) > 0
            )
            candidates = (
                candidate
                for size in candidate_sizes
                for candidate in seen_by_size[size]
            )
            if not any(
                (p + q) * len(tokens & candidate) >= p * (len(tokens) + len(candidate))
                for candidate in candidates
            ):
                retained_lines.append(line)
            seen_by_size[len(tokens)].add(tokens)
        deduped_rows.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return deduped_rows


def generate_edge_case_corpus():
    """Generate short small-vocabulary lines, a large near-duplicate cluster, and long lines around the thresholds."""
    rng = random.Random(1)
    base_words = generate_random_words(40, 1)
    lines = [
        generate_random_words(rng.randint(1, 12), seed, vocabulary=14)
        for seed in range(400)
    ]
    lines += [
        replace_random_words(base_words, rng.randint(0, 9), seed) for seed in range(300)
    ]
    for size in (5, 10, 127, 128, 300, 1000, 5000):
        words = [f"s{size}_{i}" for i in range(size)]
        lines += [
            words,
            words[: size * 4 // 5],
            words[size // 5 + 1 :],
            words[: size // 2],
        ]
        lines += [
            replace_random_words(words, size // 9 + extra, size + extra)
            for extra in (0, 1)
        ]
    rng.shuffle(lines)
    return [
        (doc_id, "\n".join(map(" ".join, lines[doc_id::150]))) for doc_id in range(150)
    ]


@pytest.mark.parametrize("threshold, hot_lines", [(0.8, 20_000), (0.5, 50)])
def test_candidate_filters_have_no_false_negatives(
    spark, many_partitions, threshold, hot_lines
):
    rows = generate_edge_case_corpus()
    result_df = dedup_lines(
        spark.createDataFrame(rows, SCHEMA), threshold, hot_lines=hot_lines
    )
    assert collect_sorted_rows(result_df) == brute_force_line_dedup(rows, threshold)


@pytest.mark.parametrize("threshold", [0.8, 0.2, 1])
def test_matches_lines_across_size_buckets(spark, threshold):
    """Pair each line with its smallest matching subset and with a subset one word shorter, in both orders."""
    rows = []
    for size in [
        *range(2, 42),
        63,
        64,
        65,
        79,
        80,
        81,
        128,
        159,
        160,
        161,
        256,
        319,
        320,
        321,
    ]:
        min_overlap = math.ceil(size * Fraction(str(threshold)))
        for subset_size, order in product((min_overlap, min_overlap - 1), (1, -1)):
            words = [f"d{len(rows)}_{i}" for i in range(size)]
            rows.append(
                (
                    len(rows),
                    "\n".join(
                        [" ".join(words), " ".join(words[:subset_size][::-1])][::order]
                    ),
                )
            )
    assert collect_sorted_rows(
        dedup_lines(spark.createDataFrame(rows, SCHEMA), threshold)
    ) == brute_force_line_dedup(rows, threshold)


def generate_templated_lines(count, unique_count_fn):
    """Generate log-style lines, each with 40 shared words and ``unique_count_fn(doc_id)`` unique words."""
    shared_words = generate_random_words(40, 1)
    return [
        (i, " ".join(shared_words + [f"own{i}_{j}" for j in range(unique_count_fn(i))]))
        for i in range(count)
    ]


def test_templated_lines_match_brute_force_with_small_tiles(spark, many_partitions):
    rows = generate_templated_lines(
        500, lambda i: 6 if i < 150 else 5 + i % 3 if i < 400 else 2 + i % 7
    )
    rows += [
        (500 + doc_id, " ".join(replace_random_words(text.split(), 2, doc_id)))
        for doc_id, text in rows[::3]
    ]
    assert collect_sorted_rows(
        dedup_lines(spark.createDataFrame(rows, SCHEMA), hot_lines=16)
    ) == brute_force_line_dedup(rows, 0.8)


def test_templated_lines_avoid_candidate_pair_explosion(spark, monkeypatch):
    candidate_dfs = []
    original_filter = line_dedup._plausible
    monkeypatch.setattr(
        line_dedup,
        "_plausible",
        lambda df, rule: candidate_dfs.append(df) or original_filter(df, rule),
    )
    rows = generate_templated_lines(6000, lambda i: 6 if i < 3000 else 5 + i % 2)
    result_df = dedup_lines(spark.createDataFrame(rows, SCHEMA))
    assert collect_sorted_rows(result_df.filter("n_removed = 1"), "doc_id") == [
        (doc_id,) for doc_id in range(3002, 6000, 2)
    ]
    assert sum(df.count() for df in candidate_dfs) < 20 * len(rows)


def test_frequent_words_yield_no_candidates_and_intermediate_data_is_removed(
    spark, monkeypatch
):
    """Each shared word appears in 101 lines, but is a prefix token only in its single-word line."""
    fetch_counts = []
    original_fetch = line_dedup._fetch_tokens

    def fetch_tokens_spy(lines_df, *args):
        fetch_counts.append(lines_df.count())
        return original_fetch(lines_df, *args)

    monkeypatch.setattr(line_dedup, "_fetch_tokens", fetch_tokens_spy)
    rows = generate_templated_lines(100, lambda i: 40) + list(
        enumerate(generate_random_words(40, 1), 100)
    )
    files_before = list_scratch_files(spark)
    result_df = dedup_lines(spark.createDataFrame(rows, SCHEMA), hot_lines=64)
    assert collect_sorted_rows(result_df) == brute_force_line_dedup(rows, 0.8)
    assert fetch_counts == [0]
    scratch_df = spark.read.option("mergeSchema", True).parquet(
        *map(str, list_scratch_files(spark) - files_before)
    )
    assert not {"codes", "rarest", "tokens"} & set(scratch_df.columns)


def test_job_matches_brute_force(spark, tmp_path, sample_documents):
    rows = [(row["doc_id"], row["text"]) for row in sample_documents[:400]]
    input_dir = write_documents(tmp_path, [(*row, None, None) for row in rows])
    assert collect_sorted_rows(
        jobs.line_dedup(spark, input_dir)
    ) == brute_force_line_dedup(rows, 0.8)


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "first of all"),
        (1, "a b c d e\n\nA  B c d\r\n \nall of first\n"),
        (2, "b c d e f a\nb c d e f g a\nown"),
        (2, "b c d e f a\nb c d e f g a\nown"),
        (3, None),
        (4, ""),
        (5, "own own"),
    ]
    documents_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "'x' AS n_lines", "7 AS `lines.row`", "8 AS row"
    )
    assert collect_sorted_rows(dedup_lines(documents_df)) == [
        (None, "first of all", 7, 8, 1, 0),
        (1, "a b c d e\n\n \n", 7, 8, 6, 2),
        (2, "own", 7, 8, 3, 2),
        (2, "own", 7, 8, 3, 2),
        (3, None, 7, 8, 0, 0),
        (4, "", 7, 8, 1, 0),
        (5, "", 7, 8, 1, 1),
    ]


def test_empty_input_returns_empty_output(spark):
    assert dedup_lines(spark.createDataFrame([], SCHEMA)).isEmpty()
