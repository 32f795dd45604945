"""A supervised quality classifier based on subword embeddings.

Each document is represented by the mean embedding of its hashed words and character n-grams, and a softmax
layer maps that to label probabilities. Training featurizes a bounded sample in parallel, then runs SGD
in a single task. Scoring covers every document and requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from squadworth.functions.draws import SEED
from squadworth.llm.batches import limit_batch_size
from squadworth.llm.expressions import named, sanitize_text
from squadworth.llm.text_features import Featurizer
from squadworth.operators.ranking import first_n_per_key

LABELS = (0, 1)
# Embedding gradients are scaled by feature frequency but output layer gradients are not, so it takes smaller steps.
DENSE_LEARNING_RATE = 0.01
PARTS_PER_MERGE = 32

# A document's distinct hash buckets and the relative frequency of each.
FeatureBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Training uses a random sample of at most ``sample_rows`` labelled documents. Documents are not truncated, but each
    stores at most one entry per bucket. Training runs as many epochs as needed to reach ``updates`` steps.
    """

    sample_rows: int = 10_000
    updates: int = 20_000
    learning_rate: float = 32.0
    dimensions: int = 8
    featurizer: Featurizer = Featurizer(bits=18, longest_gram=3, whole_words=True)
    seed: int = SEED


@dataclass(frozen=True)
class QualityModel:
    """A trained model: one embedding per hash bucket, plus the output layer's weights and bias per label."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    featurizer: Featurizer


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Train on a sample of the documents labelled 0 or 1 in ``labels``. Deterministic for the same input rows.

    Null ids and other labels are ignored, and null text is treated as empty. Duplicate ids are reduced to their lowest
    label and one of their texts. If there are no labelled documents, the model scores every text 0.5.
    """
    texts_df = documents.select(
        named(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    labels_df = labels.select(
        named(id_column).alias("id"), named(label_column).cast("double").alias("label")
    )

    @limit_batch_size(documents.sparkSession)
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        bags = [
            (
                np.frombuffer(row["buckets"], np.uint32),
                np.frombuffer(row["shares"], np.float32),
            )
            for row in rows
        ]
        layers = _descend(bags, [LABELS.index(row["label"]) for row in rows], config)
        yield pa.record_batch({"layer": [layer.tobytes() for layer in layers]})

    sorted_df = (
        sample_training_bags(texts_df, labels_df, config)
        .repartition(1)
        .sortWithinPartitions("draw", "id")
    )
    layers = sorted_df.mapInArrow(fit, "layer binary").collect()
    embeddings, output, bias = [
        np.frombuffer(row.layer, np.float32) for row in layers
    ] or _descend([], [], config)
    shape = (-1, config.dimensions)
    return QualityModel(
        embeddings.reshape(shape), output.reshape(shape), bias, config.featurizer
    )


def score_quality(
    documents: DataFrame, model: QualityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1 for the full text, and ``predicted``, 1 if the score is at least 0.5.

    Text that is null or has no words maps to the zero vector, so its score depends only on the bias. Rows are scored
    independently and none are dropped. Empty input gives an empty result. Existing output columns are overwritten.
    """
    # The output layer is linear, so applying it before mean pooling gives the same logits at lower cost.
    bucket_logits = documents.sparkSession.sparkContext.broadcast(
        model.output @ model.embeddings.T
    )
    bias, featurizer = model.bias, model.featurizer

    @arrow_udf("double")
    @limit_batch_size(documents.sparkSession)
    def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            logits = np.zeros((len(texts), len(LABELS)))
            num_features = np.zeros(len(texts))
            for counts in featurizer.counts(text.as_py() for text in texts):
                counts.add_product(bucket_logits.value, logits)
                np.add.at(num_features, counts.rows, counts.lengths())
            yield pa.array(
                _softmax(logits / np.maximum(num_features, 1)[:, None] + bias)[:, 1]
            )

    scored_df = documents.withColumn(
        "score", predict_probability(sanitize_text(text_column))
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def sample_training_bags(
    texts_df: DataFrame, labels_df: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample labelled documents and return each with a random sort key (``draw``) and its feature bag.

    Ids are sampled from ``labels_df`` (``id``, ``label``) before the join to ``texts_df`` (``id``, ``text``), so only
    sampled texts are shuffled and text length does not bias the sample.
    """
    labels_df = labels_df.filter(isnotnull("id") & col("label").isin(*LABELS))
    labels_df = labels_df.groupBy("id").agg(F.min("label").alias("label"))
    labels_df = labels_df.withColumn("draw", xxhash64(lit(config.seed), "id"))
    candidates_df = labels_df.filter(
        pmod("draw", lit(max(1, labels_df.count()))) < 2 * config.sample_rows
    )
    sampled_labels_df = candidates_df.orderBy("draw", "id").limit(config.sample_rows)
    sample_df = first_n_per_key(
        texts_df.join(broadcast(sampled_labels_df), "id"), ["id"], [xxhash64("text")]
    )

    @limit_batch_size(texts_df.sparkSession)
    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = _build_feature_bags(batch["text"].to_pylist(), config.featurizer)
            buckets, frequencies = (
                pa.array([values.tobytes() for values in column])
                for column in zip(*bags)
            )
            yield batch.drop_columns("text").append_column(
                "buckets", buckets
            ).append_column("shares", frequencies)

    schema = f"{sampled_labels_df.schema.toDDL()}, buckets binary, shares binary"
    return sample_df.select(*sampled_labels_df.columns, "text").mapInArrow(
        featurize_batches, schema
    )


def _build_feature_bags(texts: list[str], featurizer: Featurizer) -> list[FeatureBag]:
    """Merge the featurizer's partial counts into one feature bag per text."""
    keys, counts = np.empty(0, np.int64), np.empty(0)
    for parts in batched(featurizer.counts(texts), PARTS_PER_MERGE):
        part_keys = [
            np.repeat(part.rows, part.lengths()) * featurizer.buckets + part.buckets
            for part in parts
        ]
        batch_keys, batch_counts = np.unique(
            np.concatenate(part_keys), return_counts=True
        )
        keys, inverse_indices = np.unique(
            np.append(keys, batch_keys), return_inverse=True
        )
        counts = np.bincount(inverse_indices, np.append(counts, batch_counts))
    rows, buckets = np.divmod(keys, featurizer.buckets)
    frequencies = counts / np.bincount(rows, counts)[rows]
    bounds = np.searchsorted(rows, np.arange(1, len(texts)))
    return list(
        zip(
            np.split(buckets.astype(np.uint32), bounds),
            np.split(frequencies.astype(np.float32), bounds),
        )
    )


def _descend(
    bags: list[FeatureBag], targets: list[int], config: TrainingConfig
) -> Iterable[np.ndarray]:
    """Minimize cross-entropy with SGD, one document per step, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((config.featurizer.buckets, config.dimensions), np.float32)
    output = rng.standard_normal((len(LABELS), config.dimensions), np.float32)
    bias = np.zeros(len(LABELS), np.float32)
    epochs = math.ceil(config.updates / len(bags)) if bags else 0
    shuffled_rows = [row for _ in range(epochs) for row in rng.permutation(len(bags))]
    for step, row in enumerate(shuffled_rows):
        buckets, frequencies = bags[row]
        vectors = embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        error = _softmax(output @ hidden + bias)
        error[targets[row]] -= 1
        error *= config.learning_rate * (1 - step / len(shuffled_rows))
        embeddings[buckets] = vectors - np.outer(frequencies, error @ output)
        output -= DENSE_LEARNING_RATE * np.outer(error, hidden)
        bias -= DENSE_LEARNING_RATE * error
    return embeddings, output, bias


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
