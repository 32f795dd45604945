"""Corpus processing jobs over a directory of ``documents``, ``labels``, ``embeddings`` and ``pages`` tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from squadworth.llm.embedding_dedup import cluster_embeddings
from squadworth.llm.hash_forest import find_nearest_neighbours
from squadworth.llm.jaccard_join import cluster_by_jaccard
from squadworth.llm.language_id import fit_language_model, identify_language
from squadworth.llm.line_dedup import dedup_lines
from squadworth.llm.main_text import extract_main_text
from squadworth.llm.mixing import MixConfig, allocate_word_budgets
from squadworth.llm.piece_coding import round_trip
from squadworth.llm.piece_model import PieceModel, read_piece_model
from squadworth.llm.quality_classifier import fit_quality_model, score_quality
from squadworth.llm.secret_scan import PATTERN_RULES, scan_secrets
from squadworth.llm.sharding import assign_shards
from squadworth.llm.source_divergence import audit_sources
from squadworth.llm.token_alignment import align_tokens, score_links
from squadworth.llm.tokenizer_pair import TokenizerPair, read_tokenizer_pair

STANDARD_RECIPE = MixConfig(weights=(3, 1, 2), scale=1.5, max_epochs=2)
STANDARD_VOCABULARY = "piece_bpe_32k.model"
BYTE_LEVEL_VOCABULARY = "byte_bpe_50k.json"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def vocabulary(model_path: str = "") -> PieceModel:
    """Load the SentencePiece model at ``model_path``, defaulting to the standard model in ``TOKENIZER_DIR``."""
    return read_piece_model(
        model_path or Path(os.environ["TOKENIZER_DIR"], STANDARD_VOCABULARY)
    )


def load_tokenizer_pair(tokenizer_dir: str = "") -> TokenizerPair:
    """Load the standard byte-level and SentencePiece tokenizers from a directory (default: ``TOKENIZER_DIR``)."""
    directory = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return read_tokenizer_pair(
        directory / BYTE_LEVEL_VOCABULARY, directory / STANDARD_VOCABULARY
    )


def embedding_near_dedup(
    spark: SparkSession, source_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Cluster near-duplicate embeddings within each label and mark one per connected component as kept."""
    return cluster_embeddings(
        read_table(spark, source_dir, "embeddings"), threshold, label_column="label"
    )


def language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter from training to evaluate accuracy."""
    documents = read_table(spark, source_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    return identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def piece_round_trip(
    spark: SparkSession, source_dir: str, model_path: str = ""
) -> DataFrame:
    """Round-trip documents through SentencePiece, returning token counts and digests of the ids and decoded text."""
    return round_trip(
        read_table(spark, source_dir, "documents"), vocabulary(model_path)
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the quality of every document, holding out a third of the labels to evaluate accuracy."""
    documents = read_table(spark, source_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = fit_quality_model(
        documents, read_table(spark, source_dir, "labels").filter(~held_out)
    )
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the pattern-based matches."""
    pattern_kinds = [rule.kind for rule in PATTERN_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(labels, ",")

    return scan_secrets(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate per-document word budgets for the standard mix: 150% of the corpus, at most two epochs per source."""
    return allocate_word_budgets(
        read_table(spark, source_dir, "documents"), STANDARD_RECIPE
    )


def shard_manifest(spark: SparkSession, source_dir: str, shards: int = 24) -> DataFrame:
    """Shuffle documents into shards of equal row counts and list each document's position, size and checksum.

    The size covers the text plus an 8-byte id. ``grown_shard`` is null because, with row-balanced sharding
    (``law`` is ``rows``), adding a shard reassigns nearly every document.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    records = read_table(spark, source_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(records, shards).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def line_dedup(
    spark: SparkSession, source_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Remove lines from each document that are near-duplicates of an earlier line in the corpus."""
    deduplicated = dedup_lines(read_table(spark, source_dir, "documents"), threshold)
    return deduplicated.select("doc_id", "text", "n_lines", "n_removed")


def jaccard_join(
    spark: SparkSession, source_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents by Jaccard similarity of five-word shingles, returning each one's cluster and link count."""
    return cluster_by_jaccard(
        read_table(spark, source_dir, "documents"), threshold
    ).drop("fingerprint")


def neighbour_search(
    spark: SparkSession, source_dir: str, count: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the nearest neighbours by inner product for each embedding whose id is divisible by ``query_every``."""
    embeddings = read_table(spark, source_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(col("vec_id") % query_every == 0), embeddings, count
    )


def tokenizer_alignment(
    spark: SparkSession, source_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and score the links by corpus frequency."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    aligned = align_tokens(documents, load_tokenizer_pair(tokenizer_dir))
    digests = aligned.selectExpr(
        "* EXCEPT (text, groups)",
        "if(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256",
    )
    return score_links(digests).selectExpr("* EXCEPT (groups_sha256)", "groups_sha256")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, ads and other boilerplate."""
    pages = extract_main_text(read_table(spark, source_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute vocabulary divergence between same-language sources and each source's 200 most distinctive terms."""
    return audit_sources(read_table(spark, source_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a document is in ``fold`` out of ``of`` folds, based on the CRC-32 of its id as a string."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
