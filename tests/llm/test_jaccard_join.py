"""Test that MinHash LSH banding finds the same links as a brute-force comparison of all pairs of n-gram sets."""

import pytest

from squadworth.llm import jobs
from squadworth.llm.jaccard_join import (
    Banding,
    choose_banding,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from tests.compare import collect_sorted_rows
from tests.llm.support import (
    brute_force_components,
    replace_random_words,
    generate_random_words,
    split_words,
)

SCHEMA = "doc_id long, text string"
RESULT_COLUMNS = ("doc_id", "n_links", "class_id", "kept")


def brute_force_jaccard_dedup(rows):
    def extract_shingles(text):
        words = split_words(text and text.lower())
        return (
            {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
            if words
            else set()
        )

    shingle_sets = [extract_shingles(text) for _, text in rows]

    def are_linked(i, j):
        a, b = shingle_sets[i], shingle_sets[j]
        return 0 < 0.8 * max(len(a), len(b)) <= min(len(a), len(b)) + 1 and 9 * len(
            a & b
        ) >= 4 * (len(a) + len(b))

    return brute_force_components([doc_id for doc_id, _ in rows], are_linked)


def test_chooses_most_selective_banding_that_meets_recall_target():
    assert choose_banding(0.8, 0.9999) == Banding(bands=24, rows=5)
    assert Banding(23, 5).recall(0.8) < 0.9999 <= Banding(24, 5).recall(0.8)
    assert choose_banding(0.8, 0.95).rows > 5
    with pytest.raises(ValueError, match="can't reach"):
        choose_banding(0.01, 0.9999)


def test_job_matches_brute_force(spark, corpus_dir, sample_documents):
    expected = brute_force_jaccard_dedup(
        [(row["doc_id"], row["text"]) for row in sample_documents]
    )
    assert (
        collect_sorted_rows(jobs.jaccard_join(spark, corpus_dir), *RESULT_COLUMNS)
        == expected
    )
    assert not all(kept for *_, kept in expected)


def test_small_tiles_count_links_once_for_large_clusters_and_edge_cases(
    spark, many_partitions
):
    base_doc, long_doc, chain_doc, threshold_doc = (
        generate_random_words(count, seed)
        for seed, count in enumerate((200, 60_000, 400, 54))
    )
    texts = [" ".join(replace_random_words(base_doc, i % 5, i)) for i in range(120)]
    texts += [
        " ".join(words)
        for words in (
            long_doc,
            replace_random_words(long_doc, 500, 1),
            long_doc[:30_000] + generate_random_words(30_000, 9),
        )
    ]
    texts += [" ".join(chain_doc[start : start + 200]) for start in range(0, 100, 15)]
    texts += [" ".join(threshold_doc[:count]) for count in (54, 44, 35)]
    texts += [
        None,
        None,
        "",
        " \n",
        "two words",
        "TWO\twords ",
        "words two",
        "a " * 50,
        "a " * 9,
    ]
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (4, "another text of one id"),
        (None, texts[120]),
        (None, "alone"),
    ]
    docs_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS class_id", "'x' AS fingerprint", "0 AS size"
    )
    assert collect_sorted_rows(
        cluster_by_jaccard(docs_df, tile_rows=24), *RESULT_COLUMNS
    ) == brute_force_jaccard_dedup(rows)


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    words = generate_random_words(100, 1)
    text = " ".join(words)
    near_dup = " ".join(replace_random_words(words, 1, 2))
    rows = [
        (5, text, "c"),
        (2, near_dup, "b"),
        (2, near_dup, "a"),
        (None, text, "d"),
        (7, None, "e"),
        (8, None, None),
    ]
    deduplicated_df = drop_near_duplicates(
        spark.createDataFrame(rows, f"{SCHEMA}, key string")
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (2, near_dup, "a"),
        (7, None, "e"),
        (8, None, None),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_jaccard(spark.createDataFrame([], SCHEMA)).isEmpty()
