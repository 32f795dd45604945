"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes the session, the previous stage's output, and the corpus directory. All but the last return the
columns of ``documents`` and pass extra columns through, even if their names collide with an operator's own columns.
Every stage processes texts without truncation, preserves nulls in any column, and accepts an empty DataFrame.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from squadworth.llm.expressions import named
from squadworth.llm.jaccard_join import drop_near_duplicates
from squadworth.llm.jobs import STANDARD_RECIPE, read_table, vocabulary
from squadworth.llm.language_id import fit_language_model, keep_identified
from squadworth.llm.line_dedup import dedup_lines
from squadworth.llm.mixing import mix_sources
from squadworth.llm.piece_coding import round_trip
from squadworth.llm.scratch import temporary_tables, materialize_to_parquet


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents it cannot confidently classify.

    This drops unknown languages, gibberish, exact ties between languages, and texts that are null or have no letters.
    A missing ``lang`` or id does not cause a drop, and duplicate rows are either all kept or all dropped.
    """
    return keep_identified(docs, fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line, and drop documents with no words left.

    Null and empty texts are dropped too. Null ids sort first, and duplicate rows get the same text.
    """
    deduped_df = dedup_lines(_pack_columns(docs, "doc_id", "text"), drop_wordless=True)
    return _unpack_columns(deduped_df, docs.columns)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and deduplicate identical rows.

    Texts that are null or have no words are not clustered. A null id is kept only if its cluster has no other id.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the standard mix, in which each row appears zero, one or two times with its original id.

    A null source is treated as a separate source, duplicate rows all count, and null or wordless texts are excluded.
    """
    return _unpack_columns(
        mix_sources(_pack_columns(docs, "doc_id", "text", "source"), STANDARD_RECIPE),
        docs.columns,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` and flag whether it decodes losslessly. Null text is treated as empty."""
    encoded_df = round_trip(
        docs.select("doc_id", "lang", "source", "text"), vocabulary()
    )
    return encoded_df.selectExpr(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "lossless",
    )


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mix", mix_to_weights),
    ("piece_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output stays in the shared directory until the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as previous_stack:
        for stage in intermediate_stages:
            with ExitStack() as current_stack:
                write_temp_table = current_stack.enter_context(temporary_tables(spark))
                docs = write_temp_table(stage(spark, docs, sf_dir))
                previous_stack.close()
                previous_stack.enter_context(current_stack.pop_all())
        return materialize_to_parquet(final_stage(spark, docs, sf_dir))


def _pack_columns(docs: DataFrame, *needed: str) -> DataFrame:
    """Select an operator's inputs and pack all columns but ``text`` into ``original`` to avoid name collisions."""
    return docs.select(
        *needed,
        struct(*(named(name) for name in docs.columns if name != "text")).alias(
            "original"
        ),
    )


def _unpack_columns(rows: DataFrame, names: list[str]) -> DataFrame:
    """Restore the original columns, using the updated ``text`` and recomputing ``n_chars``."""
    overrides = {"text": col("text"), "n_chars": length("text").cast("long")}
    return rows.select(
        *(overrides.get(name, col("original")[name]).alias(name) for name in names)
    )
