"""Measure vocabulary divergence between sources of the same language, using exact integer arithmetic.

A language's counts form a sparse source-by-term matrix. Smoothing gives every zero in a row the same rate. Where one
of two rows is zero, the divergence therefore depends only on the other's counts, and where both are, only on the
number of such columns. This baseline is computed in closed form from each row's count histogram.

Columns where both rows are non-zero need a correction. Spark partitions the matrix into tiles, the top levels of a
quadtree, and each task traverses its tiles' trees jointly for all row pairs, pruning empty quadrants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    row_number,
)

from squadworth.llm.batches import limit_batch_size, iter_segments
from squadworth.llm.expressions import named, sanitize_text
from squadworth.llm.quadtree import QuadTree, join_cells_on_column
from squadworth.llm.scratch import materialize_to_parquet
from squadworth.operators.joins import lookup_join
from squadworth.operators.ranking import first_n_per_key

RATE_SCALE = 10**9
GROUP = ["lang", "source"]
PAIR_KEY = [*GROUP, "item"]


def audit_sources(
    documents: DataFrame,
    *,
    min_documents: int = 3,
    top_terms: int = 200,
    text_column: str = "text",
    language_column: str = "lang",
    source_column: str = "source",
    tile_sources: int = 128,
    tile_terms: int = 4096,
) -> DataFrame:
    """Compare each ``source`` with the others in its ``lang``, and list its most distinctive terms.

    Terms are runs of lowercased ASCII letters and non-ASCII characters. A language's vocabulary is the V terms found in
    at least ``min_documents`` of its documents. A term with ``count`` of N occurrences in a source or language has the
    rate ``1 + floor(10**9 * (count + 1) / (N + V))``, and the divergence of rate p from q is ``floor((p - q)**2 / q)``.

    Rows where ``part`` is "pair" have another source as ``item`` and the divergence from it over all terms as
    ``value``. Rows where it is "term" list the ``top_terms`` overrepresented in the source relative to its language.
    ``rank`` starts at 1 and orders by descending value, with ties broken by item.

    A null text, language or source is treated as an empty string. Sources without terms are still compared, texts are
    not truncated and rows are not deduplicated. Other columns are ignored, and empty input gives an empty result.
    Each task holds two tiles of about ``tile_sources`` by ``tile_terms`` cells.
    """
    group_cols = (
        coalesce(named(name).cast("string"), lit(""))
        for name in (language_column, source_column)
    )
    texts = documents.select(*group_cols, sanitize_text(text_column)).toDF(
        *GROUP, "text"
    )
    cells = materialize_to_parquet(_build_term_counts(texts, min_documents))
    histograms = materialize_to_parquet(
        cells.groupBy(*GROUP, "count").agg(expr("count(*) AS terms"))
    )
    group_stats = materialize_to_parquet(_compute_group_stats(texts, cells, histograms))
    rates = lookup_join(cells, group_stats, GROUP).withColumn(
        "rate", expr(_rate_sql("count", "size"))
    )

    contributions = _compute_disjoint_baseline(histograms, group_stats).unionByName(
        _compute_shared_term_corrections(rates, tile_sources, tile_terms)
    )
    sort_cols = [desc("value"), "item"]
    pairs = contributions.groupBy(*PAIR_KEY).agg(expr("sum(value) AS value"))
    pairs = pairs.withColumn(
        "rank", row_number().over(Window.partitionBy(*GROUP).orderBy(*sort_cols))
    )
    overrepresented = rates.withColumn(
        "usual", expr(_rate_sql("total", "language_size"))
    ).filter("rate > usual")
    terms = overrepresented.selectExpr(
        *GROUP, "term AS item", f"{_divergence_sql('rate', 'usual')} AS value"
    )
    parts = {"pair": pairs, "term": first_n_per_key(terms, GROUP, sort_cols, top_terms)}
    return DataFrame.union(
        *(
            df.select(*GROUP, lit(name).alias("part"), "item", "value", "rank")
            for name, df in parts.items()
        )
    )


def _rate_sql(count: str, size: str) -> str:
    """Build the SQL for a smoothed rate. Uses decimals because ten billion occurrences would overflow a long."""
    return f"1 + CAST({count} + 1 AS decimal(19, 0)) * {RATE_SCALE} DIV greatest({size} + vocabulary, 1)"


def _divergence_sql(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) DIV {q})"


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return np.square(p - q) // q


def _build_term_counts(texts: DataFrame, min_documents: int) -> DataFrame:
    """Return the non-zero ``count`` of each vocabulary term per group, with its ``total`` for the language.

    One row per language and term is flagged ``is_first``, so the vocabulary can be counted without another shuffle.
    """

    @limit_batch_size(texts.sparkSession)
    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _count_terms(batch).to_batches()

    partial_counts = texts.mapInArrow(
        count_partition_terms,
        "lang string, source string, term string, count long, documents long",
    )
    cells = partial_counts.groupBy(*GROUP, "term").agg(
        expr("sum(count) AS count"), expr("sum(documents) AS held")
    )
    term_window = Window.partitionBy("lang", "term")
    totals = {
        "total": F.sum("count").over(term_window),
        "held": F.sum("held").over(term_window),
    }
    with_totals = cells.withColumns(
        {**totals, "is_first": F.min("source").over(term_window) == col("source")}
    )
    return with_totals.filter(col("held") >= min_documents).drop("held")


def _count_terms(batch: pa.RecordBatch) -> pa.Table:
    text_bytes = [
        text.lower() + b" " for text in batch["text"].cast(pa.binary()).to_pylist()
    ]
    data = np.frombuffer(b"".join(text_bytes), np.uint8)
    text_ends = np.cumsum([*map(len, text_bytes)])
    in_term = (data >= ord("a")) & ((data <= ord("z")) | (data >= 0x80))
    parts = []
    for offsets, runs in iter_segments(
        data, np.concatenate([[True], in_term[1:] != in_term[:-1], [True]])
    ):
        is_term = in_term[offsets[:-1]]
        rows = np.searchsorted(text_ends, offsets[:-1][is_term], "right")
        keys, counts = np.unique(
            rows * len(runs.dictionary) + runs.indices.to_numpy()[is_term],
            return_counts=True,
        )
        rows, term_ids = np.divmod(keys, len(runs.dictionary))
        parts.append(
            pa.table(
                {"row": rows, "term": runs.dictionary.take(term_ids), "count": counts}
            )
        )
    term_counts = pa.concat_tables(parts)
    for name in GROUP:
        term_counts = term_counts.append_column(
            name, batch[name].take(term_counts["row"])
        )
    sums = term_counts.group_by([*GROUP, "term"], use_threads=False).aggregate(
        [("count", "sum"), ("row", "count_distinct")]
    )
    return sums.rename_columns(
        {"count_sum": "count", "row_count_distinct": "documents"}
    )


def _compute_group_stats(
    texts: DataFrame, cells: DataFrame, histograms: DataFrame
) -> DataFrame:
    """Return each group's token count (``size``), absent term count (``zeros``), ``zero_rate`` and language totals."""
    totals = histograms.groupBy(*GROUP).agg(
        expr("sum(count * terms) AS size"), expr("sum(terms) AS filled")
    )
    groups = materialize_to_parquet(
        texts.select(*GROUP).distinct().join(totals, GROUP, "left")
    )
    languages = groups.groupBy("lang").agg(
        expr("count(*) AS sources"), expr("sum(size) AS language_size")
    )
    vocab_sizes = cells.groupBy("lang").agg(expr("count_if(is_first) AS vocabulary"))
    groups = lookup_join(
        groups,
        materialize_to_parquet(languages.join(vocab_sizes, "lang", "left")),
        ["lang"],
    ).fillna(0)
    return groups.selectExpr(
        "*", "vocabulary - filled AS zeros", f"{_rate_sql('0', 'size')} AS zero_rate"
    )


def _compute_disjoint_baseline(
    histograms: DataFrame, group_stats: DataFrame
) -> DataFrame:
    """Compute baseline divergence contributions for each source pair, assuming the two share no terms.

    A source's terms are evaluated together by count, including those with a count of zero.
    """
    with_zeros = histograms.unionByName(
        group_stats.selectExpr(*GROUP, "0L AS count", "zeros AS terms")
    )
    rates = lookup_join(with_zeros, group_stats, GROUP).withColumn(
        "rate", expr(_rate_sql("count", "size"))
    )
    other_sources = group_stats.selectExpr(
        "lang", "source AS other", "zero_rate AS other_zero"
    )
    forward_sql = f"terms * {_divergence_sql('rate', 'other_zero')}"
    reverse_sql = f"terms * ({_divergence_sql('other_zero', 'rate')} - {_divergence_sql('other_zero', 'zero_rate')})"
    stack_sql = f"stack(2, source, other, {forward_sql}, other, source, {reverse_sql}) AS (source, item, value)"
    return (
        lookup_join(rates, other_sources, ["lang"])
        .filter("source != other")
        .selectExpr("lang", stack_sql)
    )


def _compute_shared_term_corrections(
    rates: DataFrame, tile_sources: int, tile_terms: int
) -> DataFrame:
    """Compute corrections for shared terms, grouped by term bucket (``strip``) and source bucket (``band``) pair."""
    tiles = (
        rates.withColumn(
            "strip", expr(f"pmod(xxhash64(term), ceil(vocabulary / {tile_terms}))")
        )
        .withColumn("bands", expr(f"ceil(sources / {tile_sources})"))
        .selectExpr(
            "*",
            "pmod(xxhash64(source), bands) AS band",
            "explode(sequence(0, bands - 1)) AS partner",
        )
        .withColumns(
            {"upper": least("band", "partner"), "lower": greatest("band", "partner")}
        )
        .select(
            "lang",
            "strip",
            "upper",
            "lower",
            "band",
            "source",
            "term",
            "total",
            "rate",
            "zero_rate",
        )
        .groupBy("lang", "strip", "upper", "lower")
    )
    return tiles.applyInArrow(
        _compute_tile_corrections, "lang string, source string, item string, value long"
    )


def _compute_tile_corrections(cells: pa.Table) -> pa.Table:
    # Sort frequent terms first so zeros cluster into large quadrants that can be pruned.
    cells = cells.sort_by([("total", "descending")])
    sources, terms = (
        cells[name].combine_chunks().dictionary_encode() for name in ("source", "term")
    )
    rows = sources.indices.to_numpy()
    columns = terms.indices.to_numpy()
    num_sources = len(sources.dictionary)
    rate, zero_rate, band = (
        cells[name].to_numpy() for name in ("rate", "zero_rate", "band")
    )
    bands = [
        np.flatnonzero(band == band_id)
        for band_id in {cells[name][0].as_py() for name in ("upper", "lower")}
    ]
    trees = [
        QuadTree(
            rows[idx],
            columns[idx],
            max(num_sources, len(terms.dictionary)).bit_length(),
        )
        for idx in bands
    ]
    corrections = np.zeros(num_sources * num_sources, np.int64)
    for left_matches, right_matches in join_cells_on_column(trees[0], trees[-1]):
        left_cells = bands[0][left_matches]
        right_cells = bands[-1][right_matches]
        for x, y in ((left_cells, right_cells), (right_cells, left_cells)):
            p = rate[x]
            q = rate[y]
            zero_p = zero_rate[x]
            zero_q = zero_rate[y]
            baseline = (
                _divergence(p, zero_q)
                + _divergence(zero_p, q)
                - _divergence(zero_p, zero_q)
            )
            np.add.at(
                corrections,
                rows[x] * num_sources + rows[y],
                _divergence(p, q) - baseline,
            )
    nonzero = np.flatnonzero(corrections)
    source, item = (
        pc.take(sources.dictionary, source_ids)
        for source_ids in np.divmod(nonzero, num_sources)
    )
    return pa.table(
        [pa.repeat(cells["lang"][0], len(nonzero)), source, item, corrections[nonzero]],
        [*PAIR_KEY, "value"],
    )
