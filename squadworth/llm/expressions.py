"""Column expressions shared by the corpus operators.

Whitespace means the space character and the characters from tab to carriage return. A word is a run of non-whitespace.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    coalesce,
    col,
    lit,
    lower,
    ltrim,
    make_valid_utf8,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from squadworth.functions.sql_text import quoted

OTHER_WHITESPACE = "\n\t\r\v\f"


def named(name: str) -> Column:
    """Return the column with this literal name, even if the name contains dots."""
    return col(quoted(name))


def sanitize_text(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return coalesce(make_valid_utf8(named(name)), lit(""))


def has_word(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return ltrim(text, lit(f" {OTHER_WHITESPACE}")) != ""


def word_count(text: Column) -> Column:
    """Count the words in the text, returning 0 for null."""
    return coalesce(
        array_size(array_remove(_split_on_whitespace(text), "")), lit(0)
    ).cast("long")


def word_hashes(text: Column, *, single_line: bool = False) -> Column:
    """Return a case-insensitive 64-bit hash of each word, in order. ``single_line`` assumes there are no line feeds."""
    tokens = _split_on_whitespace(
        text,
        lower,
        OTHER_WHITESPACE.replace("\n", "") if single_line else OTHER_WHITESPACE,
    )
    # Remove empty tokens last: Spark interprets a higher-order function's inputs but uses codegen downstream of it.
    return array_remove(
        transform(tokens, lambda token: xxhash64(token)), xxhash64(lit(""))
    )


def fingerprint(*values: Column) -> Column:
    """Return a 128-bit hash of the values. A 64-bit hash would have collisions across billions of rows."""
    return struct(
        xxhash64(lit(0), *values).alias("high"), xxhash64(lit(1), *values).alias("low")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once where Spark would re-evaluate it for each array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def _split_on_whitespace(
    text: Column,
    normalize: Callable[[Column], Column] = lambda text: text,
    other_whitespace: str = OTHER_WHITESPACE,
) -> Column:
    """Split on whitespace. Most single lines need only a literal space, which is three times as fast as a regex."""
    has_other_whitespace = reduce(
        or_, (text.contains(char) for char in other_whitespace)
    )
    return when(has_other_whitespace, split(normalize(text), r"\s")).otherwise(
        split(normalize(text), " ")
    )
