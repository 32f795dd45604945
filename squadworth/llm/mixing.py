"""Mix corpus sources according to target weights, with exact word budgets.

Each source is sampled in a hash-based random order, over multiple epochs if needed, until its budget is reached.
Prefix sums over that order locate the cutoff document of the final epoch. Only ids and sizes are sorted. The
result is a sampling plan with one row per source, which is applied to each document independently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    expr,
    least,
    lit,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from squadworth.functions.draws import SEED
from squadworth.llm.expressions import named, word_count
from squadworth.llm.prefix_sums import with_prefix_sums
from squadworth.llm.scratch import materialize_to_parquet
from squadworth.operators.joins import lookup_join
from squadworth.runtime import create_local_df


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    The total budget, ``scale`` times the corpus word count, is split across sources by weight. Each source is capped
    at ``max_epochs`` times its own word count, and the excess is redistributed to the others by weight. ``weights`` is
    either a mapping from source to weight (omitted sources get 0), or a sequence assigned round-robin to the sources
    in code point order, nulls last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: int = 1
    seed: int = SEED
    id_column: str = "doc_id"
    source_column: str = "source"
    text_column: str = "text"


def allocate_word_budgets(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return each input row's id, word count (``size``), ``source_size``, ``target`` and allocated words (``taken``).

    Per source, ``taken`` (including repeats) sums to the target rounded to a whole word. Null text has size 0, and
    null sources and ids are treated as ordinary values. Duplicate rows are all counted; if the final epoch's cutoff
    falls among them, the remaining words are split evenly, rounding down. Long texts are counted in full and are
    partially allocated only if the cutoff falls inside them. Other columns are ignored. Empty input gives empty output.
    """
    sizes_df = materialize_to_parquet(
        documents.select(named(config.id_column).alias("id"), *_measure_columns(config))
    )
    allocated_df = _with_allocated_words(
        sizes_df, _build_sampling_plan(sizes_df, config)
    )
    return allocated_df.select(
        col("id").alias(config.id_column), "size", "source_size", "target", "taken"
    )


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix defined by ``allocate_word_budgets``, emitting each row once per ``epoch`` that samples it.

    Epochs start at 0. The document at a source's budget cutoff is truncated after its last allocated word; all others
    are kept whole, regardless of length. Texts with no words are never sampled. An existing ``epoch`` column is
    overwritten.
    """
    sizes_df = documents.select(struct("*").alias("row"), *_measure_columns(config))
    allocated_df = _with_allocated_words(
        sizes_df, _build_sampling_plan(sizes_df, config)
    )
    exploded_df = allocated_df.selectExpr(
        "*",
        "explode(if(taken > 0, sequence(0, int((taken - 1) DIV size)), NULL)) AS epoch",
    )
    text = col("row")[config.text_column]
    remaining_words = expr("taken - epoch * size")
    columns = {
        name: col("row")[name] for name in documents.columns if name.lower() != "epoch"
    }
    columns[config.text_column] = when(
        remaining_words < col("size"), _truncate_to_words(text, remaining_words)
    ).otherwise(text)
    return exploded_df.select(
        *(column.alias(name) for name, column in columns.items()), "epoch"
    )


def _measure_columns(config: MixConfig) -> list[Column]:
    """Build the ``source``, ``draw`` and ``size`` columns. The source is wrapped in a struct for null-safe joins."""
    text = named(config.text_column)
    return [
        struct(named(config.source_column).cast("string").alias("name")).alias(
            "source"
        ),
        xxhash64(lit(config.seed), named(config.id_column), text).alias("draw"),
        word_count(text).alias("size"),
    ]


def _build_sampling_plan(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's number of full ``epochs`` and the cutoff of its final partial epoch.

    ``last_draw`` is the hash of the cutoff document, and ``last_words`` is the number of words to take from it.
    """
    draws_df = materialize_to_parquet(
        sizes_df.groupBy("source", "draw").agg(
            expr("sum(size) AS words"), expr("count(*) AS copies")
        )
    )
    cumulative_df = materialize_to_parquet(
        with_prefix_sums(draws_df, ["source", "draw"], before=col("words"))
    )
    sources_df = cumulative_df.groupBy("source").agg(
        expr("sum(words) AS source_size"), expr("min(before) AS start")
    )
    budgets_df = materialize_to_parquet(
        _with_targets(
            materialize_to_parquet(_with_weights(sources_df, config.weights)), config
        )
        .withColumn("budget", expr("floor(target + 0.5D)"))
        .withColumn("epochs", expr("budget DIV greatest(source_size, 1)"))
        .withColumn("stop", expr("start + budget - epochs * source_size"))
    )
    cutoffs_df = (
        lookup_join(cumulative_df, budgets_df.select("source", "stop"), ["source"])
        .filter("before <= stop AND stop < before + words")
        .selectExpr(
            "source", "draw AS last_draw", "(stop - before) DIV copies AS last_words"
        )
    )
    return materialize_to_parquet(
        budgets_df.select("source", "source_size", "target", "epochs").join(
            cutoffs_df, "source", "left"
        )
    )


def _with_weights(
    sources_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = create_local_df(
            sources_df.sparkSession, weights.items(), "name string, weight double"
        )
        return sources_df.join(
            weights_df.selectExpr("struct(name) AS source", "weight"), "source", "left"
        ).fillna(0, "weight")
    ranked_df = with_prefix_sums(
        sources_df, [asc_nulls_last("source.name")], rank=lit(1)
    )
    return ranked_df.withColumn(
        "weight", lit([float(weight) for weight in weights])[col("rank") % len(weights)]
    )


def _with_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target = min(cap, weight * level)``, using water-filling to find the level that meets the total budget.

    Sources reach their caps in order of cap / weight. Assuming that exactly the first k are capped gives a lower
    bound on the level that is exact for some k, so the true level is the maximum over all k.
    """
    cap = col("source_size").cast("double") * config.max_epochs
    total_words, total_weight = sources_df.selectExpr(
        "coalesce(sum(source_size), 0)", "coalesce(sum(weight), 0)"
    ).first()
    ranked_df = with_prefix_sums(
        sources_df.filter("weight > 0"),
        [cap / col("weight"), "source"],
        capped_words=cap,
        capped_weight=col("weight"),
    )
    (level,) = ranked_df.agg(
        F.max(
            try_divide(
                config.scale * total_words - col("capped_words"),
                total_weight - col("capped_weight"),
            )
        )
    ).first()
    return sources_df.withColumn("target", least(cap, col("weight") * (level or 0.0)))


def _with_allocated_words(sizes_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    last_epoch_sql = "CASE WHEN draw < last_draw THEN size WHEN draw = last_draw THEN least(size, last_words) ELSE 0 END"
    return lookup_join(sizes_df, plan_df, ["source"]).withColumn(
        "taken", expr(f"epochs * size + {last_epoch_sql}")
    )


def _truncate_to_words(text: Column, count: Column) -> Column:
    return array_join(F.slice(split(text, r"(?<=\S)(?=\s)"), 1, count.cast("int")), "")
