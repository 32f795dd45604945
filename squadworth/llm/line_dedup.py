"""Remove near-duplicates of earlier lines in the corpus using an exact set-similarity join.

1. Deduplicate lines with identical token lists, storing the first occurrence with a short hash code per token.
2. Count code frequencies across these lines and sort each line's codes from rarest to most common.
3. Apply prefix filtering: similar lines must share a token early in that order. Only the prefixes are shuffled, by
   token and size class, and a semi-join keeps entries with a match passing the length, positional and bitmap filters.
4. Fetch the full tokens for the few remaining lines and verify the candidate pairs.

For two similar lines, the first shared token falls in a shorter prefix of the smaller line, its index prefix. Each line
with a frequent token is first compared with two earlier lines that have it in their index prefix, which resolves most
near-duplicates. Tokens with more entries than fit in a tile, such as template words, never get an all-pairs join: the
length and positional filters prune whole (size, position) groups, and the remaining groups are searched in tiles.

The codes, prefix entries and shuffled texts are each about as large as the corpus, so each large table is deleted
after its last use and the prefixes are filtered in multiple passes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from statistics import median_low

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    expr,
    first,
    inline,
    last,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from squadworth.llm.expressions import fingerprint, has_word, named, word_hashes
from squadworth.llm.scratch import configured, temporary_tables, materialize_to_parquet
from squadworth.operators.columns import union_by_name
from squadworth.operators.joins import lookup_join, salted_join
from squadworth.operators.ranking import first_n_per_key

COUNT_BUCKETS, BUCKETS_PER_ROW = 2**18, 2**9
# Size Spark's first-level aggregation hash map to fit every bucket. Use large input splits, since each task emits
# a row per bucket regardless of how little it reads.
WHILE_COUNTING = {
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(
        COUNT_BUCKETS.bit_length()
    ),
    "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
}
LEVELS, LEVELS_PER_DOUBLING = 128, 3
CODE_BITS, CLASS_BITS = 32, 5
CODES = f"transform(tokens, token -> int(shiftright(token, {64 - CODE_BITS})))"
# Each code flips one bitmap bit, so Hamming distance is a lower bound on the number of differing tokens. Filtering
# uses 64 bits for all codes, plus 64 for the lower half of the code range in long lines. Pairing uses 64 per quarter.
SHORT_LINE_TOKENS = 80
QUARTERS = range(4)
SCREENING_PASSES = 3
HOLDER = f"struct(place, line, size, position, {', '.join(f'quarter_{i}' for i in QUARTERS)})"
# Tokens with more entries than this count as frequent and don't go straight to an all-pairs join.
FEW_HOLDERS = 16
GROUP = ["token", "size", "position"]
# AQE uses a shuffled hash join, avoiding a sort, when every partition on one side is within this size.
WHILE_VERIFYING = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}
# Long lines saturate their bitmaps. To compensate, add one prefix token and one required match per this many tokens.
TOKENS_PER_EXTRA_MATCH = 128


@dataclass(frozen=True)
class JaccardFilters:
    """Integer-arithmetic SQL filters for a Jaccard threshold of ``p / q``. ``x`` and ``y`` alias the two lines."""

    p: int
    q: int

    def smallest_partner(self) -> str:
        """Return SQL for the minimum token count of a line similar to one with ``size`` tokens."""
        return f"({self.p}L * size + {self.q - 1}) DIV {self.q}"

    def size_classes(self) -> str:
        """Return SQL for the size classes a line must appear in. Pairs are joined in the smaller line's class."""
        return f"sequence({_size_class_sql(self.smallest_partner())}, {_size_class_sql('size')})"

    def longest_prefix(self) -> str:
        """Return SQL for a line's maximum prefix length across all size classes."""
        return f"int(size - {self.smallest_partner()} + 1 + size DIV {TOKENS_PER_EXTRA_MATCH})"

    def prefix_length(self) -> str:
        """Return SQL for the prefix length needed to match every similar line in a ``size_class``."""
        min_match_size = (
            f"greatest({self.smallest_partner()}, shiftleft(1L, size_class - 1))"
        )
        min_overlap = f"((size + {min_match_size}) * {self.p} + {self.p + self.q - 1}) DIV {self.p + self.q}"
        return f"int(size - {min_overlap} + 1 + size DIV {TOKENS_PER_EXTRA_MATCH})"

    def reached_by(self, overlap: str) -> str:
        """Return a predicate for whether ``overlap`` shared tokens meet the similarity threshold."""
        return f"({overlap}) * {self.p + self.q}L >= (x.size + y.size) * {self.p}L"

    def tolerates(self, hamming_distance: str) -> str:
        """Return a predicate for whether a line similar to ``x`` can differ from it by this many tokens."""
        return f"{hamming_distance} * {self.p}L <= x.size * {self.q - self.p}L"

    def in_index_prefix(self) -> str:
        """Return a predicate for whether ``position`` is in the prefix used to match lines of ``size`` or larger."""
        return f"(size - position + size DIV {TOKENS_PER_EXTRA_MATCH}) * {self.p + self.q}L >= size * {2 * self.p}L"

    def compatible(self) -> str:
        """Return the length and positional filters, which depend only on the two entries' sizes and positions."""
        position_filter = self.reached_by(
            f"least(x.size - x.position, y.size - y.position) + {self.extra_matches()}"
        )
        return f"{self.reached_by('least(x.size, y.size)')} AND {position_filter}"

    def plausible(self, hamming_distance: str) -> str:
        """Return the length, positional and bitmap filters, which similar lines pass on their first shared tokens."""
        return f"{self.compatible()} AND {self.reached_by(f'shiftright(x.size + y.size - ({hamming_distance}), 1)')}"

    @staticmethod
    def extra_matches() -> str:
        """Return SQL for the number of prefix tokens that similar lines must share beyond the first."""
        return f"least(x.size, y.size) DIV {TOKENS_PER_EXTRA_MATCH}"


def dedup_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    *,
    drop_wordless: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    hot_lines: int = 2048,
) -> DataFrame:
    """Remove lines whose token Jaccard similarity to an earlier line is at least ``threshold``.

    Lines are split on line feeds and ordered by document id, then line number. Tokens are case-insensitive words,
    compared by 64-bit hash. An earlier line counts as a match even if it is also removed. Lines without words are kept.

    Adds ``n_lines`` (the original count) and ``n_removed``, overwriting existing columns with those names. All rows are
    kept unless ``drop_wordless`` is set, which drops rows left with no words. Null text stays null and has no lines.
    Null ids sort first. Duplicate rows count as one document and get the same result; different texts with the same id
    are ordered by hash. Texts and lines are never truncated, and empty input produces empty output. A token that occurs
    in ``hot_lines`` prefixes may skip step 3 and is searched in tiles of that size; this never affects the result.
    """
    if not 0.1 <= threshold <= 1:
        raise ValueError("threshold must lie between 0.1 and 1")
    similarity = JaccardFilters(
        *Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    text = named(text_column)
    keyed = documents.select(
        struct(named(id_column).alias("id"), xxhash64(text).alias("content")).alias(
            "document"
        ),
        struct("*").alias("row"),
    )
    split = F.split(col("row")[text_column], "\n")
    lines = keyed.select("document", posexplode(split).alias("line_no", "text")).filter(
        has_word(col("text"))
    )
    spark = documents.sparkSession
    with temporary_tables(spark) as stage_for_verification:
        with temporary_tables(spark) as stage_for_filtering:
            with temporary_tables(spark) as stage_for_ranking:
                distinct_lines = stage_for_ranking(
                    _deduplicate_exact_lines(lines), compressible=False
                )
                levels = _build_frequency_levels(distinct_lines)
                prefixes = stage_for_filtering(
                    _build_prefixes(distinct_lines, similarity, levels),
                    compressible=False,
                )
                line_locations = materialize_to_parquet(
                    distinct_lines.drop("codes"), compressible=False
                )
            filtered_entries = union_by_name(
                [
                    stage_for_verification(part)
                    for part in _filter_prefix_entries(
                        prefixes, similarity, levels, hot_lines
                    )
                ]
            )
        with configured(spark, WHILE_VERIFYING):
            candidate_locations = line_locations.join(
                filtered_entries, "line", "left_semi"
            )
            candidates = stage_for_verification(
                _fetch_tokens(candidate_locations, keyed, split), compressible=False
            )
            duplicates = _find_duplicate_lines(
                filtered_entries, candidates, similarity, hot_lines
            )
    retained_lines = line_locations.join(
        duplicates.hint("shuffle_hash"), "line", "left_anti"
    )
    return _rewritten(
        keyed, retained_lines, text_column, "inner" if drop_wordless else "left"
    )


def _deduplicate_exact_lines(lines: DataFrame) -> DataFrame:
    """Return the first occurrence of each distinct token list, with a ``line`` id and its token ``codes``.

    Code collisions can add false candidates but never cause a missed match.
    """
    tokenized = lines.withColumn(
        "tokens", _distinct_token_hashes(col("text"))
    ).withColumn("key", fingerprint(col("tokens")))
    encoded = tokenized.selectExpr("document", "line_no", "key.*", f"{CODES} AS codes")
    distinct_lines = first_n_per_key(encoded, ["high", "low"], ["document", "line_no"])
    return distinct_lines.select(
        "document", "line_no", "codes", monotonically_increasing_id().alias("line")
    )


def _build_frequency_levels(distinct_lines: DataFrame) -> bytes:
    """Build a lookup table of log-scaled line frequencies, with one byte per code bucket.

    The join is exact under any consistent token order, so a fixed-size table can replace the full vocabulary.
    """
    counts = (
        distinct_lines.select(explode("codes").alias("code"))
        .groupBy(_bucket(col("code")).alias("bucket"))
        .count()
    )
    packed = f"bucket * {LEVELS} + least(int({LEVELS_PER_DOUBLING} * log2(count)), {LEVELS - 1})"
    chunks = counts.groupBy(expr(f"bucket DIV {BUCKETS_PER_ROW}")).agg(
        expr(f"collect_list({packed}) AS entries")
    )
    levels = bytearray(COUNT_BUCKETS)
    with configured(distinct_lines.sparkSession, WHILE_COUNTING):
        for chunk in chunks.collect():
            for entry in chunk.entries:
                levels[entry // LEVELS] = entry % LEVELS
    return bytes(levels)


def _build_prefixes(
    distinct_lines: DataFrame, similarity: JaccardFilters, levels: bytes
) -> DataFrame:
    """Compute each line's ``size``, bitmaps and ``rarest`` codes, packing each code with its frequency level."""
    # Spark constant-folds this into a single array, whereas a list would produce one expression per element.
    level_lookup = F.split(lit(",".join(map(str, levels))), ",").cast("array<bigint>")

    def to_sort_key(code: Column) -> Column:
        """Pack the level and code into a non-nullable key so Spark can sort the keys as primitives."""
        return coalesce(
            shiftleft(level_lookup[_bucket(code)], CODE_BITS) + code, lit(0)
        )

    lower_half = f"if(size(codes) > {SHORT_LINE_TOKENS}, {_bitmap_sql('code < 0')}, 0L) AS lower_half"
    lines = distinct_lines.selectExpr(
        "line",
        "size(codes) AS size",
        "codes",
        f"{_bitmap_sql('true')} AS bitmap",
        lower_half,
    )
    prefix = F.slice(
        sort_array(transform("codes", to_sort_key)),
        1,
        expr(similarity.longest_prefix()),
    )
    return lines.withColumn("rarest", prefix).drop("codes")


def _explode_prefixes(prefixes: DataFrame, similarity: JaccardFilters) -> DataFrame:
    """Emit one entry per line, size class and prefix ``position``. ``token`` packs the level, code and class."""
    # Non-nullable columns avoid a null check per pair during filtering.
    non_null_columns = (
        f"coalesce({name}, 0) AS {name}"
        for name in ("line", "size", "bitmap", "lower_half")
    )
    token = f"coalesce(shiftleft(ranked_code, {CLASS_BITS}) + size_class, 0) AS token"
    return (
        prefixes.selectExpr("*", f"explode({similarity.size_classes()}) AS size_class")
        .selectExpr(
            "*",
            f"posexplode(slice(rarest, 1, {similarity.prefix_length()})) AS (position, ranked_code)",
        )
        .selectExpr(*non_null_columns, "position", token)
    )


def _filter_prefix_entries(
    prefixes: DataFrame, similarity: JaccardFilters, levels: bytes, hot_lines: int
) -> list[DataFrame]:
    """Return the prefix entries that have a candidate match, in parts that can be computed sequentially.

    Entries for hot tokens bypass the filter to avoid task skew. Only prefix occurrences make a token hot: more words
    become frequent as a corpus grows, but they are seldom among a line's rarest tokens.
    """
    hot_level = max(
        int(LEVELS_PER_DOUBLING * math.log2(hot_lines)),
        median_low(levels) + 2 * LEVELS_PER_DOUBLING,
    )
    min_frequent_key = (hot_level << CODE_BITS) - 2 ** (CODE_BITS - 1)
    frequent_prefixes = prefixes.filter(
        f"try_element_at(rarest, -1) >= {min_frequent_key}"
    )
    frequent_entries = _explode_prefixes(frequent_prefixes, similarity).filter(
        f"token >= {min_frequent_key << CLASS_BITS}"
    )
    counts = frequent_entries.groupBy("token").count()
    hot_tokens = materialize_to_parquet(
        counts.filter(col("count") >= 2 ** (hot_level / LEVELS_PER_DOUBLING)).select(
            "token"
        )
    )
    entries, parts = _explode_prefixes(prefixes, similarity), []
    if not hot_tokens.isEmpty():
        parts.append(lookup_join(frequent_entries, hot_tokens, ["token"], "left_semi"))
        entries = lookup_join(entries, hot_tokens, ["token"], "left_anti")
    pass_no = pmod(shiftright("token", CLASS_BITS), SCREENING_PASSES)
    parts += [
        _keep_entries_with_candidates(entries.filter(pass_no == i), similarity)
        for i in range(SCREENING_PASSES)
    ]
    return [part.select("line", "position", "token") for part in parts]


def _keep_entries_with_candidates(
    entries: DataFrame, similarity: JaccardFilters
) -> DataFrame:
    """Keep entries that pass the length, positional and bitmap filters against another entry for the same token."""
    full_xor = "x.bitmap ^ y.bitmap"
    lower_xor = "x.lower_half ^ y.lower_half"
    split_distance = f"bit_count({lower_xor}) + bit_count({full_xor} ^ {lower_xor})"
    hamming_distance = f"if(least(x.size, y.size) > {SHORT_LINE_TOKENS}, {split_distance}, bit_count({full_xor}))"
    in_smaller_class = (
        f"x.token & {2**CLASS_BITS - 1} = {_size_class_sql('least(x.size, y.size)')}"
    )
    passes_filters = f"x.line != y.line AND {similarity.plausible(hamming_distance)} AND {in_smaller_class}"
    # The cheapest predicate goes first and rejects nearly all pairs.
    is_candidate = (
        f"{similarity.tolerates(f'bit_count({full_xor})')} AND {passes_filters}"
    )
    condition = expr(f"x.token = y.token AND {is_candidate}")
    return entries.alias("x").join(
        entries.alias("y").hint("merge"), condition, "left_semi"
    )


def _fetch_tokens(wanted: DataFrame, keyed: DataFrame, split: Column) -> DataFrame:
    """Return the ``wanted`` lines with their corpus location (``place``), full ``tokens`` and per-quarter bitmaps."""
    by_document = wanted.groupBy("document").agg(
        expr("collect_list(struct(line, line_no)) AS wanted")
    )
    texts = (
        keyed.join(by_document, "document")
        .select("document", "wanted", split.alias("lines"))
        .select("document", "lines", inline("wanted"))
        .selectExpr(
            "line", "struct(document, line_no) AS place", "lines[line_no] AS text"
        )
    )
    tokens = texts.dropDuplicates(["line"]).select(
        "line", "place", _distinct_token_hashes(col("text")).alias("tokens")
    )
    bitmaps = (
        f"{_bitmap_sql(f'shiftrightunsigned(code, {CODE_BITS - 2}) = {i}')} AS quarter_{i}"
        for i in QUARTERS
    )
    return tokens.withColumn("codes", expr(CODES)).selectExpr(
        "* EXCEPT (codes)", "size(tokens) AS size", *bitmaps
    )


def _find_duplicate_lines(
    filtered_entries: DataFrame,
    candidates: DataFrame,
    similarity: JaccardFilters,
    tile_size: int,
) -> DataFrame:
    """Find each ``line`` that is similar to an earlier one. The first pass only reduces work for the second.

    A token's entries are filtered directly in the join if they fit in one tile. Their groups are so small that
    materializing probe-group matches would write nearly a row per pair. The result has no lineage to the inputs.
    """
    frequent_tokens = materialize_to_parquet(
        filtered_entries.groupBy("token").count().filter(f"count > {FEW_HOLDERS}")
    )
    with_counts = salted_join(
        filtered_entries, frequent_tokens, ["token"], "left", key_counts=frequent_tokens
    )
    entries = materialize_to_parquet(
        with_counts.join(candidates.drop("tokens"), "line"), compressible=False
    )
    frequent_entries = entries.filter("count IS NOT NULL")
    is_tiled = expr(f"coalesce(count, 0) > {tile_size}")
    tiled = entries.filter(is_tiled)
    untiled = entries.filter(~is_tiled)
    likely_pairs = _plausible(
        _find_likely_pairs(frequent_entries, similarity, tile_size), similarity
    )
    known_duplicates = materialize_to_parquet(
        _verify_pairs(likely_pairs.distinct(), candidates, similarity)
    )

    def build_probes(df: DataFrame) -> DataFrame:
        return df.join(known_duplicates, "line", "left_anti").selectExpr(
            "token", f"{HOLDER} AS x"
        )

    entry_pairs = (
        build_probes(untiled)
        .join(untiled.selectExpr("token", f"{HOLDER} AS y"), "token")
        .select("x", "y")
    )
    if not frequent_tokens.filter(is_tiled).isEmpty():
        entry_pairs = entry_pairs.union(
            _join_probes_to_groups(
                build_probes(tiled), tiled, frequent_tokens, similarity, tile_size
            )
        )
    pairs = (
        _plausible(entry_pairs, similarity)
        .groupBy("later", "earlier", "extra")
        .count()
        .filter("count > extra")
    )
    return known_duplicates.union(
        materialize_to_parquet(_verify_pairs(pairs, candidates, similarity))
    )


def _find_likely_pairs(
    entries: DataFrame, similarity: JaccardFilters, tile_size: int
) -> DataFrame:
    """Pair each entry ``x`` with two earlier entries ``y`` that have its token in their index prefix.

    These are the first such entry overall and the closest preceding one in the same tile.
    """
    n_tiles = f"ceil(count / {tile_size})"
    first_entries = first_n_per_key(
        entries.filter(f"{n_tiles} > 1 AND {similarity.in_index_prefix()}"),
        ["token"],
        ["place"],
    )
    tiled = entries.selectExpr("*", f"pmod(xxhash64(line), {n_tiles}) AS tile").union(
        first_entries.drop("rank").selectExpr(
            "*", f"explode(sequence(0, {n_tiles} - 1)) AS tile"
        )
    )
    preceding = (
        Window.partitionBy("token", "tile")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    indexed_entry = expr(f"if({similarity.in_index_prefix()}, {HOLDER}, NULL)")
    matches = array(
        *(
            agg_fn(indexed_entry, ignorenulls=True).over(preceding)
            for agg_fn in (first, last)
        )
    )
    return tiled.withColumn("partners", matches).selectExpr(
        f"{HOLDER} AS x", "explode(partners) AS y"
    )


def _join_probes_to_groups(
    probes: DataFrame,
    entries: DataFrame,
    token_counts: DataFrame,
    similarity: JaccardFilters,
    tile_size: int,
) -> DataFrame:
    """Join each probe ``x`` to same-token entries ``y`` in compatible (size, position) groups with an earlier line."""
    groups = materialize_to_parquet(
        entries.groupBy(*GROUP).agg(
            expr("count(*) AS count"), expr("min(place) AS place")
        )
    )
    n_tiles = f"ceil(count / {tile_size})"
    group_summaries = groups.selectExpr(
        "token", "count", "struct(size, position, place) AS y"
    )
    compatible = salted_join(
        probes, group_summaries, ["token"], key_counts=token_counts
    ).filter(similarity.compatible())
    group_probes = materialize_to_parquet(
        compatible.filter("y.place < x.place").select(
            "token", "y.size", "y.position", "count", "x"
        )
    )
    group_probes = group_probes.selectExpr(
        *GROUP, f"explode(sequence(0, {n_tiles} - 1)) AS tile", "x"
    )
    members = salted_join(
        entries.selectExpr(*GROUP, f"{HOLDER} AS y"), groups, GROUP, key_counts=groups
    )
    members = members.selectExpr(
        *GROUP, f"pmod(xxhash64(y.line), {n_tiles}) AS tile", "y"
    )
    return salted_join(group_probes, members, [*GROUP, "tile"]).select("x", "y")


def _plausible(met: DataFrame, similarity: JaccardFilters) -> DataFrame:
    """Filter entry pairs, returning their ``later`` and ``earlier`` lines and the ``extra`` matches required."""
    hamming_distance = " + ".join(
        f"bit_count(x.quarter_{i} ^ y.quarter_{i})" for i in QUARTERS
    )
    filtered = met.filter(
        f"{similarity.plausible(hamming_distance)} AND y.place < x.place"
    )
    return filtered.selectExpr(
        "x.line AS later", "y.line AS earlier", f"{similarity.extra_matches()} AS extra"
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: JaccardFilters
) -> DataFrame:
    """Return the distinct later ``line`` ids of pairs whose exact Jaccard similarity meets the threshold."""
    return (
        pairs.join(candidates.alias("y"), expr("y.line = earlier"))
        .join(candidates.alias("x"), expr("x.line = later"))
        .filter(similarity.reached_by("size(array_intersect(x.tokens, y.tokens))"))
        .selectExpr("later AS line")
        .distinct()
    )


def _rewritten(
    keyed: DataFrame, retained_lines: DataFrame, text_column: str, how: str
) -> DataFrame:
    """Rebuild each input row's text from its retained lines and any lines without words."""
    # A document's lines are spread across tasks, so map-side aggregation would cost more than it saves.
    by_document = (
        retained_lines.repartition("document")
        .groupBy("document")
        .agg(expr("collect_list(line_no) surviving"))
    )
    wordless_line_nos = array_compact(
        transform("lines", lambda line, line_no: when(~has_word(line), line_no))
    )
    sorted_line_nos = sort_array(
        concat(coalesce("surviving", array()), wordless_line_nos)
    )
    is_unchanged = expr("array_size(surviving) = array_size(lines)")
    joined = (
        keyed.join(by_document.hint("shuffle_hash"), "document", how)
        .withColumn("lines", F.split(col("row")[text_column], "\n"))
        .withColumn(
            "kept", when(is_unchanged, col("surviving")).otherwise(sorted_line_nos)
        )
    )
    column_names = keyed.schema["row"].dataType.names
    columns = {
        name: col("row")[name]
        for name in column_names
        if name.lower() not in ("n_lines", "n_removed")
    }
    deduplicated_text = array_join(
        transform("kept", lambda line_no: col("lines")[line_no]), "\n"
    )
    columns[text_column] = when(is_unchanged, col("row")[text_column]).otherwise(
        deduplicated_text
    )
    columns["n_lines"] = expr("bigint(coalesce(array_size(lines), 0))")
    columns["n_removed"] = expr(
        "bigint(coalesce(array_size(lines) - array_size(kept), 0))"
    )
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def _distinct_token_hashes(line: Column) -> Column:
    return array_distinct(word_hashes(line, single_line=True))


def _bucket(code: Column) -> Column:
    return code.bitwiseAND(COUNT_BUCKETS - 1)


def _size_class_sql(size: str) -> str:
    """Return SQL for the bit length of ``size``."""
    return f"length(bin({size}))"


def _bitmap_sql(condition: str) -> str:
    """Return SQL for the bitmap of ``codes`` matching the condition. The shift uses only a code's lowest six bits."""
    # Making the bitmap non-nullable keeps Spark from recomputing it for a join's null check.
    return f"coalesce(aggregate(codes, 0L, (bits, code) -> if({condition}, bits ^ shiftleft(1L, code), bits)), 0L)"
