"""Expressions for splitting CSV records and parsing their fields.

``from_csv`` needs one schema for all rows and silently repairs malformed quoting. Incoming files each
have their own schema and must be rejected when malformed, so their lines are split with a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    concat,
    contains,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    rlike,
    split,
    startswith,
    substr,
    transform,
    when,
)

from squadworth.functions.sql_text import string

# Strings that exporters use to represent a missing value.
NULL_MARKERS = ("", "NA", "N/A", "null", "NaN")

# An RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
RECORD_PATTERN = rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z"

NUMBER_PATTERNS = {"bigint": r"\A-?\d+(?:\.0)?\z", "double": r"\A-?\d+(?:\.\d+)?\z"}


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(
        startswith(field, lit('"')), replace(inner, lit('""'), lit('"'))
    ).otherwise(field)


def split_fields(line: Column | str) -> Column:
    """Split a CSV record into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({FIELD_PATTERN}),"), 1
    )
    fast_path = when(~contains(line, lit('"')), split(line, ",", -1))
    return fast_path.when(
        rlike(line, lit(RECORD_PATTERN)), transform(raw_fields, _unquote)
    )


def null_if_missing(field: Column) -> Column:
    """Replace ``NULL_MARKERS`` with null, leaving other text unchanged, including whitespace."""
    # Inside a lambda, where Spark has no codegen, this is about four times as fast as isin.
    markers = expr(f"array({', '.join(map(string, NULL_MARKERS))})")
    return when(~array_contains(markers, field), field)


def cast_field_sql(field: str, sql_type: str) -> str:
    """Return SQL that casts the string ``field`` to bigint, double or string, assuming its format is valid."""
    value_sql = f"substring_index({field}, '.', 1)" if sql_type == "bigint" else field
    return f"try_cast({value_sql} AS {sql_type})"


def typed_field_sql(field: str, sql_type: str) -> str:
    """Return SQL that casts ``field`` to bigint or double, or to null unless it matches that type's plain format."""
    return f"if({field} RLIKE r'{NUMBER_PATTERNS[sql_type]}', {cast_field_sql(field, sql_type)}, NULL)"
