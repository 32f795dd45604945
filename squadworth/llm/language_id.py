"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per partition in a single pass, so only the counts are shuffled. Prediction
broadcasts the log-probability matrix and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from squadworth.llm.batches import limit_batch_size
from squadworth.llm.expressions import named, sanitize_text
from squadworth.llm.text_features import Featurizer

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log-prior and a row of n-gram bucket log-probabilities for each language.

    ``seen`` marks the buckets observed in training. ``usual_surprise`` and ``surprise_spread`` are the mean and
    standard deviation of n-gram surprisal (negative log-probability) in each language's training texts.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    seen: np.ndarray
    usual_surprise: np.ndarray
    surprise_spread: np.ndarray
    featurizer: Featurizer


def fit_language_model(
    documents: DataFrame,
    *,
    max_ngram: int = 4,
    bits: int = 18,
    smoothing: float = 0.1,
    max_model_bytes: int = 2**28,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit the model on n-gram counts from the full text of every row with a non-null label and text.

    Duplicate rows are all counted. With no training rows, the model has no languages and always predicts ``und``.
    Buckets unseen in training do not count as evidence for any language.

    The broadcast matrix uses ``4 * 2**bits`` bytes per language, and each counting task uses twice that. If the matrix
    would exceed ``max_model_bytes``, an error is raised before any text is read: increase the limit or reduce ``bits``.
    """
    label = named(label_column).cast("string")
    featurizer = Featurizer(bits, max_ngram, letters_only=True)
    labelled = documents.filter(label.isNotNull() & named(text_column).isNotNull())
    labelled = labelled.select(
        label.alias("language"), sanitize_text(text_column).alias("text")
    )
    max_languages = max_model_bytes // (4 * featurizer.buckets)
    doc_counts = dict(labelled.groupBy("language").count().take(max_languages + 1))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"max_model_bytes has room for {max_languages} languages of {bits} bits, but {label_column} has more"
        )
    languages = tuple(sorted(doc_counts))

    counts = _count_ngrams(labelled, languages, featurizer)
    seen = counts.any(axis=0)
    log_probabilities = np.empty(counts.shape, np.float32)
    calibration = np.empty((2, len(languages)))
    for i, language_counts in enumerate(counts):
        total = language_counts.sum() + smoothing * max(1, seen.sum())
        log_probabilities[i] = np.log((language_counts + smoothing) / total)
        calibration[:, i] = _leave_one_out_surprisal(
            language_counts[language_counts > 0], smoothing, total
        )
    log_priors = np.log(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageModel(
        languages, log_priors, log_probabilities, seen, *calibration, featurizer
    )


def identify_language(
    documents: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and ``score``, its posterior probability.

    Null texts and texts without letters get ``und`` and 0. Ties resolve to the first language in code point order.
    Rows are scored independently and none are dropped; empty input produces empty output. Existing columns with
    either name are overwritten.
    """
    prediction = _predict_language(
        documents.sparkSession, model, sanitize_text(text_column)
    )
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )


def keep_identified(
    documents: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.65,
    max_strangeness: float = 1.25,
    languages: Sequence[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Filter to rows predicted as one of ``languages`` (default: the model's) with at least ``min_score``.

    The score only compares known languages, so long texts in unknown languages also score highly. To reject these
    outliers, a text's mean n-gram surprisal may exceed its language's training mean by at most ``max_strangeness``
    standard deviations. Edge cases are scored as in ``identify_language``. Rows are returned unchanged.
    """
    allowed_languages = [
        language
        for language in languages or model.languages
        if language != UNDETERMINED
    ]
    prediction = _predict_language(
        documents.sparkSession, model, sanitize_text(text_column)
    )
    is_confident = (prediction["score"] >= min_score) & (
        prediction["strangeness"] <= max_strangeness
    )
    return documents.filter(
        prediction["lang_pred"].isin(allowed_languages) & is_confident
    )


def _predict_language(
    spark: SparkSession, model: LanguageModel, text: Column
) -> Column:
    # The extra row counts unseen n-grams, which don't affect the predicted language but do add to surprisal.
    matrix = spark.sparkContext.broadcast(
        np.vstack([model.log_probabilities * model.seen, ~model.seen])
    )
    unseen_log_probs = model.log_probabilities[:, model.seen.argmin()].copy()
    labels = pa.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors
    featurizer = model.featurizer
    mean = model.usual_surprise
    std = np.maximum(model.surprise_spread, np.finfo(np.float32).resolution)

    def predict_batch(texts: pa.Array) -> pa.Array:
        sums = np.zeros((len(texts), len(labels)))
        n_ngrams = np.zeros(len(texts))
        for counts in featurizer.counts(value.as_py() for value in texts):
            counts.add_product(matrix.value, sums)
            np.add.at(n_ngrams, counts.rows, counts.lengths())
        label_ids = np.full(len(texts), len(log_priors))
        score = np.zeros(len(texts))
        z_score = np.zeros(len(texts))
        if len(log_priors):
            rows = np.flatnonzero(n_ngrams)
            log_joint = sums[rows, :-1] + log_priors
            label_ids[rows] = predicted = log_joint.argmax(axis=1)
            score[rows] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            surprisal = (
                -(sums[rows, predicted] + sums[rows, -1] * unseen_log_probs[predicted])
                / n_ngrams[rows]
            )
            z_score[rows] = (surprisal - mean[predicted]) / std[predicted]
        return pa.StructArray.from_arrays(
            [labels.take(label_ids), score, z_score],
            ["lang_pred", "score", "strangeness"],
        )

    @arrow_udf("lang_pred string, score double, strangeness double")
    @limit_batch_size(spark)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(predict_batch, batches)

    return predict(text)


def _leave_one_out_surprisal(
    counts: np.ndarray, smoothing: float, total: float
) -> tuple[float, float]:
    """Return the mean and standard deviation of leave-one-out surprisal over a language's training n-grams."""
    surprisals = -np.log((counts - 1 + smoothing) / total)
    weights = counts / max(1, counts.sum())
    mean = weights @ surprisals
    return mean, np.sqrt(weights @ (surprisals - mean) ** 2)


def _count_ngrams(
    labelled: DataFrame, languages: tuple[str, ...], featurizer: Featurizer
) -> np.ndarray:
    """Count n-gram occurrences by language and hash bucket."""
    shape = (len(languages), featurizer.buckets)
    language_ids = {language: i for i, language in enumerate(languages)}

    @limit_batch_size(labelled.sparkSession)
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64).ravel()
        for batch in batches:
            offsets = (
                np.array(
                    [
                        language_ids[language]
                        for language in batch["language"].to_pylist()
                    ]
                )
                * shape[1]
            )
            for counts in featurizer.counts(text.as_py() for text in batch["text"]):
                np.add.at(
                    totals,
                    np.repeat(offsets[counts.rows], counts.lengths()) + counts.buckets,
                    1,
                )
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "total": totals[cells]})

    partial_counts = labelled.mapInArrow(count_partition, "cell long, total long")
    aggregated = (
        partial_counts.groupBy("cell").agg(expr("sum(total) AS total")).toArrow()
    )
    counts = np.zeros(shape)
    counts.put(aggregated["cell"].to_numpy(), aggregated["total"].to_numpy())
    return counts
