"""Test hashed features against reference counts, and the held-out accuracy of the language and quality classifiers."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from squadworth.llm import jobs
from squadworth.llm.language_id import (
    fit_language_model,
    identify_language,
    keep_identified,
)
from squadworth.llm.quality_classifier import (
    DENSE_LEARNING_RATE,
    TrainingConfig,
    fit_quality_model,
    score_quality,
    sample_training_bags,
)
from squadworth.llm.text_features import WINDOW_CHARACTERS, Featurizer
from tests.compare import collect_sorted_rows
from tests.llm.support import generate_random_words, physical_plan, write_documents

SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"


def count_ngrams(words, max_n):
    padded = [f" {word} " for word in words]
    ngrams = (
        word[i : i + n]
        for word in padded
        for n in range(1, max_n + 1)
        for i in range(len(word) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def featurize_texts(featurizer, texts):
    bags = [Counter() for _ in texts]
    for counts in featurizer.counts(texts):
        for row, buckets in zip(
            counts.rows, np.split(counts.buckets, counts.starts[1:])
        ):
            bags[row].update(buckets.tolist())
    return bags


def test_batched_features_match_per_text_counts():
    texts = [
        "ab ab ab c",
        "c",
        "",
        " \n",
        "é😀\tx!",
        " ".join(dict.fromkeys(generate_random_words(20_000, 1))),
    ]
    featurizer = Featurizer(bits=32, longest_gram=3, whole_words=True)
    batched_bags = featurize_texts(featurizer, texts)
    assert batched_bags == [featurize_texts(featurizer, [text])[0] for text in texts]
    for text, bag in zip(texts, batched_bags):
        repeat_counts = [2] * text.startswith("ab ab")
        expected = [
            *count_ngrams(text.split(), 3).values(),
            *Counter(text.split()).values(),
            *repeat_counts,
        ]
        assert sorted(bag.values()) == sorted(expected)


@pytest.mark.parametrize("shift", range(-4, 3))
def test_word_longer_than_window_is_not_split(shift):
    long_word = "".join(generate_random_words(WINDOW_CHARACTERS, 1, vocabulary=10))[
        : 2 * WINDOW_CHARACTERS + shift
    ]
    words = [long_word, long_word, "x", long_word[::-1]]
    prev_bag, bag, next_bag = featurize_texts(
        Featurizer(bits=32, longest_gram=4, whole_words=True),
        ["", "\n".join(words), "y"],
    )
    repeat_count = 1
    assert sorted(bag.values()) == sorted(
        [*count_ngrams(words, 4).values(), *Counter(words).values(), repeat_count]
    )
    assert not prev_bag and next_bag.total() == 5


def test_language_posteriors_match_reference_naive_bayes(spark, many_partitions):
    train_rows = [
        ("the cat sat", "en"),
        ("the cat sat", "en"),
        ("Der Hund, der!", "de"),
        ("le chat été", "fr"),
    ]
    texts = ["at", "der 12 chat", "ÉTÉ", "het"]

    def count_text_ngrams(text):
        return count_ngrams(re.findall(r"[^\W\d_]+", text.lower()), 4)

    counts_by_lang = {
        label: sum(
            (count_text_ngrams(text) for text, lang in train_rows if lang == label),
            Counter(),
        )
        for _, label in train_rows
    }
    vocabulary = set().union(*counts_by_lang.values())
    expected = []
    for text in texts:
        known_ngrams = [
            ngram for ngram in count_text_ngrams(text).elements() if ngram in vocabulary
        ]
        joint = {
            label: sum(lang == label for _, lang in train_rows)
            * np.prod(
                [
                    (counts[ngram] + 0.1) / (counts.total() + 0.1 * len(vocabulary))
                    for ngram in known_ngrams
                ]
            )
            for label, counts in counts_by_lang.items()
        }
        expected.append(
            (
                max(joint, key=joint.get),
                pytest.approx(max(joint.values()) / sum(joint.values()), 1e-4),
            )
        )
    ignored_rows = [(8, None, "es"), (9, "at at at", None)]
    model = fit_language_model(
        spark.createDataFrame([(0, *row) for row in train_rows] + ignored_rows, SCHEMA),
        bits=20,
    )
    result_df = identify_language(
        spark.createDataFrame(
            [(i, text, "de") for i, text in enumerate(texts)], SCHEMA
        ),
        model,
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(result_df, "doc_id", "lang_pred", "score")
    ] == expected
    assert physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(result_df)


def test_language_id_handles_edge_cases(spark):
    model = fit_language_model(
        spark.createDataFrame([(1, "aaa", "x"), (2, "bbb", "y")], SCHEMA)
    )
    texts = [None, "", "12 + 3!", "zzz", "aaa " * 20_000 + "b" * 300_000]
    docs_df = spark.createDataFrame(
        [(i, text, None) for i, text in enumerate(texts)], SCHEMA
    )
    docs_df = docs_df.selectExpr("*", "'mine' AS score")
    result_df = identify_language(docs_df, model)
    assert result_df.columns == [*docs_df.columns, "lang_pred"]
    expected = [(0, "und", 0), (1, "und", 0), (2, "und", 0), (3, "x", 0.5), (4, "y", 1)]
    assert collect_sorted_rows(result_df, "doc_id", "lang_pred", "score") == expected
    assert collect_sorted_rows(keep_identified(docs_df, model), "doc_id", "score") == [
        (4, "mine")
    ]
    assert keep_identified(docs_df, model, languages=["x"]).isEmpty()
    untrained_model = fit_language_model(docs_df.limit(0))
    assert set(
        collect_sorted_rows(
            identify_language(docs_df, untrained_model), "lang_pred", "score"
        )
    ) == {("und", 0)}
    assert identify_language(docs_df.limit(0), model).isEmpty()


def test_language_job_is_accurate_on_held_out_documents(
    spark, corpus_dir, sample_documents
):
    true_labels = {row["doc_id"]: row["lang"] for row in sample_documents}
    predictions = jobs.language_id(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )


def test_unknown_languages_and_gibberish_are_rejected(spark, corpus_dir):
    docs_df = jobs.read_table(spark, corpus_dir, "documents")
    model = fit_language_model(docs_df.filter("doc_id % 2 = 0"))
    held_out_df = docs_df.filter("doc_id % 2 = 1")
    assert keep_identified(held_out_df, model).count() >= 0.99 * held_out_df.count()
    unknown_texts = [
        "Это совсем другой язык, которого модель никогда не видела. ",
        "Tämä on aivan toinen kieli, jota malli ei ole koskaan nähnyt. ",
        "هذه لغة أخرى تماما ",
        "qwxz jkqv ",
    ]
    unknown_df = spark.createDataFrame(
        [(0, text * repeats, "en") for text in unknown_texts for repeats in (1, 50)],
        SCHEMA,
    )
    assert keep_identified(unknown_df, model).isEmpty()
    assert not keep_identified(unknown_df, model, max_strangeness=math.inf).isEmpty()


def test_many_languages_keep_bucket_count_or_raise_over_size_limit(spark):
    docs_df = spark.createDataFrame(
        [(i, chr(0x4E00 + i) * 9, f"l{i:03}") for i in range(100)], SCHEMA
    )
    model = fit_language_model(docs_df.coalesce(1), bits=18)
    assert model.log_probabilities.shape == (100, 2**18)
    assert (
        identify_language(docs_df.coalesce(1), model)
        .filter("lang_pred != lang")
        .isEmpty()
    )
    with pytest.raises(ValueError, match="room for 64 languages"):
        fit_language_model(docs_df, max_model_bytes=2**26)


def test_held_out_labels_do_not_leak_into_predictions(
    spark, tmp_path, sample_documents
):
    def run_classifiers(name, held_out_label):
        def get_label(doc_id, fold, num_folds, original_label):
            return (
                held_out_label
                if zlib.crc32(b"%d" % doc_id) % num_folds == fold
                else original_label
            )

        (tmp_path / name).mkdir()
        rows = [
            (row["doc_id"], row["text"][:200], row["lang"])
            for row in sample_documents[:60]
        ]
        labels = [
            {"doc_id": doc_id, "quality": get_label(doc_id, 1, 3, doc_id % 2)}
            for doc_id, *_ in rows
        ]
        pq.write_table(pa.Table.from_pylist(labels), tmp_path / name / "labels.parquet")
        rows = [
            (doc_id, text, str(get_label(doc_id, 2, 4, lang)), name)
            for doc_id, text, lang in rows
        ]
        input_dir = write_documents(tmp_path / name, rows)
        return collect_sorted_rows(
            jobs.language_id(spark, input_dir)
        ), collect_sorted_rows(jobs.quality_scores(spark, input_dir))

    assert run_classifiers("one", 0) == run_classifiers("other", 1)


def test_quality_scores_match_reference_sgd(spark):
    config = TrainingConfig(
        updates=36,
        learning_rate=8.0,
        dimensions=3,
        featurizer=Featurizer(10, 2, whole_words=True),
    )
    texts = [
        " ".join(generate_random_words(4 + i, i, vocabulary=5 + 500 * (i % 2)))
        for i in range(12)
    ]
    docs_df = spark.createDataFrame(
        [(i, text, None) for i, text in enumerate(texts)], SCHEMA
    )
    sampled_ids = [
        doc_id
        for _, doc_id in collect_sorted_rows(
            docs_df.selectExpr(f"xxhash64({config.seed}, doc_id)", "doc_id")
        )
    ]
    features = [
        list(bag.elements()) for bag in featurize_texts(config.featurizer, texts)
    ]
    rng = np.random.default_rng(config.seed)
    embeddings, weights, bias = (
        np.zeros((2**10, 3)),
        rng.standard_normal((2, 3), np.float32).astype(float),
        np.zeros(2),
    )

    def forward(doc_id):
        hidden = np.mean([embeddings[bucket] for bucket in features[doc_id]], axis=0)
        exp_logits = np.exp(weights @ hidden + bias)
        return hidden, exp_logits / exp_logits.sum()

    for step, doc_id in enumerate(
        [sampled_ids[i] for _ in range(3) for i in rng.permutation(12)]
    ):
        hidden, probabilities = forward(doc_id)
        error = (
            (probabilities - np.eye(2)[doc_id % 2])
            * config.learning_rate
            * (1 - step / 36)
        )
        for bucket in features[doc_id]:
            embeddings[bucket] -= error @ weights / len(features[doc_id])
        weights, bias = (
            weights - DENSE_LEARNING_RATE * np.outer(error, hidden),
            bias - DENSE_LEARNING_RATE * error,
        )
    model = fit_quality_model(
        docs_df, docs_df.selectExpr("doc_id", "doc_id % 2 AS quality"), config
    )
    expected = [
        (doc_id, pytest.approx(forward(doc_id)[1][1], abs=1e-4)) for doc_id in range(12)
    ]
    assert (
        collect_sorted_rows(score_quality(docs_df, model), "doc_id", "score")
        == expected
    )


def test_very_long_text_does_not_shrink_training_sample(spark):
    labels_df = spark.range(50).selectExpr("id", "double(id % 2) AS label")
    (first_id,) = labels_df.selectExpr(
        f"min_by(id, xxhash64({TrainingConfig.seed}, id))"
    ).first()
    texts_df = labels_df.selectExpr(
        "id", f"repeat('some words ', if(id = {first_id}, 1900000, 1)) AS text"
    )
    assert collect_sorted_rows(
        sample_training_bags(texts_df, labels_df, TrainingConfig()), "id"
    ) == [(i,) for i in range(50)]
    assert (
        sample_training_bags(
            texts_df,
            labels_df.filter(f"id != {first_id}"),
            TrainingConfig(sample_rows=20),
        ).count()
        == 20
    )


def test_quality_job_is_accurate_on_held_out_documents(
    spark, corpus_dir, sample_documents
):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    }
    predictions = jobs.quality_scores(spark, corpus_dir).collect()
    assert len(predictions) == len(sample_documents)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in predictions
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_quality_fit_is_deterministic_and_handles_edge_cases(spark, many_partitions):
    def generate_text(doc_id):
        words = generate_random_words(30, doc_id)
        return " ".join(words if doc_id % 2 else sorted(words * 5))

    rows = [(i, generate_text(i), None) for i in range(60)]
    rows += [rows[0], (None, generate_text(1), None), (70, None, None), (71, "", None)]
    rows += [(72, f"{generate_text(1)}{' spam' * 50_000}", None)]
    docs_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "'x' AS score", "1 AS label", "0 AS quality"
    )
    edge_case_labels = [(0, 1), (None, 1), (41, None), (42, 7)]
    labels_df = spark.createDataFrame(
        [(i, i % 2) for i in range(40)] + edge_case_labels, LABELS_SCHEMA
    )
    config = TrainingConfig(updates=1500, sample_rows=30)
    model = fit_quality_model(docs_df, labels_df, config)
    refitted_model = fit_quality_model(
        docs_df.repartition(3), labels_df.repartition(2), config
    )
    assert np.array_equal(model.embeddings, refitted_model.embeddings)
    predictions = {row.doc_id: row for row in score_quality(docs_df, model).collect()}
    assert [predictions[doc_id].predicted for doc_id in (*range(60), None, 72)] == [
        *[0, 1] * 30,
        1,
        0,
    ]
    assert 0 <= predictions[70].score == predictions[71].score <= 1


def test_quality_score_is_neutral_without_labels(spark):
    docs_df = spark.createDataFrame([(1, "any text", None)], SCHEMA)
    model = fit_quality_model(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert collect_sorted_rows(score_quality(docs_df, model), "score", "predicted") == [
        (0.5, 1)
    ]
    assert score_quality(docs_df.limit(0), model).isEmpty()
