"""Detect credentials in text using regex patterns and sliding-window entropy.

The scan is a single column expression, so it needs no shuffle or Python UDF.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    concat,
    get,
    instr,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from squadworth.llm.expressions import let, sanitize_text

# Sums of count * log2(count) are stored as fixed-point integers to avoid floating-point drift as the window slides.
FIXED_POINT_SCALE = 2**32
SPAN_FIELDS = ("kind", "start", "end")


class PatternRule(NamedTuple):
    """Flags leftmost non-overlapping matches of ``pattern`` whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


class EntropyRule(NamedTuple):
    """Flags runs of ``alphabet`` in which any ``window`` has at least ``min_bits`` of entropy per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

# Values assigned to credential-like names, cloud access key ids, and long lowercase hex strings.
PATTERN_RULES = (
    PatternRule("assign", ASSIGNMENT_PATTERN, group=2, min_length=6),
    PatternRule("access", r"AKIA[A-Z0-9]{16,}"),
    PatternRule("hex", r"[0-9a-f]{24,}"),
)

# A single random window meets these thresholds about 97% of the time, and a longer key almost always does.
ENTROPY_RULES = (
    EntropyRule("entropy_hex", string.hexdigits, window=20, min_bits=3.0),
    EntropyRule(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=24,
        min_bits=4.0,
    ),
)

# High-entropy false positives: words and paths, numbers, UUIDs, sequential characters and placeholders.
ALLOW_LIST = (
    r"^\D*$",
    r"^\d*$",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i)01234567|12345678|abcdefgh",
    r"(?i)example|placeholder|changeme|redacted|xxxxxx",
)


def scan_secrets(
    documents: DataFrame,
    *,
    pattern_rules: Sequence[PatternRule] = PATTERN_RULES,
    entropy_rules: Sequence[EntropyRule] = ENTROPY_RULES,
    allow_list: Sequence[str] = ALLOW_LIST,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and exclusive ``end`` of every finding in the full text.

    Offsets are zero-based and measured in code points. Findings are sorted by start, then rule, and may overlap across
    rules. Entropy findings that contain a match for an ``allow_list`` pattern are suppressed; pattern findings
    never are. Null or empty text has no findings. Rows are scanned independently and none are dropped. Empty input
    gives an empty result. An existing ``secrets`` column is overwritten.
    """
    text = sanitize_text(text_column)
    findings = [
        (rule.kind, _find_pattern_secrets(text, rule)) for rule in pattern_rules
    ]
    findings += [
        (rule.kind, _find_entropy_secrets(text, rule, allow_list))
        for rule in entropy_rules
    ]
    sorted_spans = sort_array(
        concat(
            *(
                _to_sortable_spans(spans, i, kind)
                for i, (kind, spans) in enumerate(findings)
            )
        )
    )
    secrets = transform(
        sorted_spans,
        lambda span: struct(*(span[name].alias(name) for name in SPAN_FIELDS)),
    )
    return documents.withColumn("secrets", secrets)


def max_window_entropy(candidate: Column, rule: EntropyRule) -> Column:
    """Return the maximum Shannon entropy, in bits per character, of any window of a string over the rule's alphabet.

    Given character counts c, a window's entropy is log2(window) - sum(c * log2(c)) / window. Each step updates the
    counts of the incoming and outgoing characters and adjusts their two terms in the sum.
    """
    terms = [
        0,
        *(
            round(count * math.log2(count) * FIXED_POINT_SCALE)
            for count in range(1, rule.window + 2)
        ),
    ]
    increments = array(
        *(lit(current - previous).cast("long") for previous, current in pairwise(terms))
    )

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def slide_window(state: Column, step: Column) -> Column:
        counts = state["counts"]
        incoming = step[0]
        outgoing = step[1]
        is_full = outgoing.isNotNull()
        delta = increments[counts[incoming]] - when(
            is_full, increments[counts[outgoing] - 1]
        ).otherwise(0)

        def update_count(count: Column, symbol: Column) -> Column:
            return (
                count
                + (symbol == incoming).cast("int")
                - symbol.eqNullSafe(outgoing).cast("int")
            )

        return build_state(
            transform(counts, update_count),
            state["total"] + when(incoming == outgoing, 0).otherwise(delta),
            when(is_full, least(state["lowest"], state["total"])),
        )

    def finalize_entropy(state: Column) -> Column:
        return math.log2(rule.window) - least(state["lowest"], state["total"]) / (
            FIXED_POINT_SCALE * rule.window
        )

    steps = let(
        transform(
            split(candidate, ""),
            lambda character: instr(lit(rule.alphabet), character) - 1,
        ),
        lambda symbols: transform(
            symbols, lambda symbol, i: array(symbol, get(symbols, i - rule.window))
        ),
    )
    initial = build_state(array_repeat(lit(0), len(rule.alphabet)), lit(0), lit(None))
    return aggregate(
        steps,
        initial.cast("struct<counts: array<int>, total: long, lowest: long>"),
        slide_window,
        finalize_entropy,
    )


def _find_pattern_secrets(text: Column, rule: PatternRule) -> Column:
    def is_long_enough(match: Column) -> Column:
        return (
            length(regexp_extract(match["value"], rule.pattern, rule.group))
            >= rule.min_length
        )

    return F.filter(_find_match_spans(text, rule.pattern), is_long_enough)


def _find_entropy_secrets(
    text: Column, rule: EntropyRule, allow_list: Sequence[str]
) -> Column:
    def is_secret(match: Column) -> Column:
        is_allowed = reduce(
            lambda acc, pattern: acc | match["value"].rlike(pattern),
            allow_list,
            lit(False),
        )
        return ~is_allowed & (max_window_entropy(match["value"], rule) >= rule.min_bits)

    char_class = f"[{re.escape(rule.alphabet)}]"
    return F.filter(
        _find_match_spans(text, f"(?<!{char_class}){char_class}{{{rule.window},}}"),
        is_secret,
    )


def _find_match_spans(text: Column, pattern: str) -> Column:
    """Return every match with ``start`` and ``end`` offsets, computed from cumulative match and gap lengths."""

    def build_span(value: Column, end: Column) -> Column:
        return struct(
            value.alias("value"), (end - length(value)).alias("start"), end.alias("end")
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        ends = _prefix_sums(segment_lengths, size(matches))
        return when(size(matches) > 0, zip_with(matches, ends, build_span)).otherwise(
            array()
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute prefix sums with doubling strides. Appending one at a time would be quadratic due to array copies."""
    strides = transform(
        sequence(lit(0), log2(count).cast("int")),
        lambda power: F.pow(2, power).cast("int"),
    )

    def add_shifted_sums(sums: Column, stride: Column) -> Column:
        return transform(
            sums, lambda total, i: total + coalesce(get(sums, i - stride), lit(0))
        )

    return aggregate(strides, values, add_shifted_sums)


def _to_sortable_spans(spans: Column, rule_index: int, kind: str) -> Column:
    labels = lit(rule_index).alias("rule_no"), lit(kind).alias("kind")
    return transform(
        spans,
        lambda span: struct(
            span["start"].alias("start"), *labels, span["end"].alias("end")
        ),
    )
