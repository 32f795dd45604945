"""Read CSV files with headers using Spark's CSV source and match them to a schema by column name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from squadworth.functions.csv_fields import null_if_missing, typed_field_sql
from squadworth.functions.sql_text import quoted, string
from squadworth.layout import FEATURES
from squadworth.operators.columns import require_columns
from squadworth.runtime import materialize
from squadworth.schemas import Schema
from squadworth.sources.files import FILE, FILE_ID, might_contain_file

# RFC 4180 quoting. By default, Spark escapes with a backslash and trims values on write.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    *,
    multi_line: bool | None = None,
    marks: bool = True,
    of_file: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, into typed columns.

    With a ``schema``, columns may appear in any order, extra columns are ignored, and a missing column or
    an invalid number raises an error. Without one, an extra pass infers the narrowest type of each column.
    Empty fields are read as null. If ``marks`` is true, so are missing-value markers such as ``NA``.

    ``multi_line`` specifies whether quoted fields may contain line breaks, which makes a file non-splittable.
    If omitted, a pass over the raw lines detects the multiline files, and the rest stay splittable. ``of_file``
    maps additional column names to expressions over Spark's ``_metadata`` for each row's source file.
    """
    of_file = of_file or {}
    raw_df = _read_text_columns(spark, path, multi_line, marks, of_file)
    schema = schema or _infer_schema(raw_df.drop(*of_file))
    require_columns(raw_df, schema, path)
    return _cast_to_schema(raw_df, schema, *of_file)


def read_scoring_csv(
    spark: SparkSession,
    path: str,
    features: Sequence[str] = FEATURES,
    key_cols: Sequence[str] = (),
) -> DataFrame:
    """Read manually encoded features as doubles in model order, raising on missing or extra features.

    Headers are case-insensitive, since users write ``position_Attack``. ``key_cols`` lists the ID columns to keep.
    """
    raw_df = _read_text_columns(spark, path, multi_line=None, marks=True, of_file={})
    raw_df = raw_df.toDF(*(name.lower() for name in raw_df.columns))
    schema = dict.fromkeys(key_cols, "bigint") | dict.fromkeys(features, "double")
    require_columns(raw_df, schema, path, exact=True)
    return _cast_to_schema(raw_df, schema)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory, one per partition, in a format ``read_csv`` can read back."""
    # By default, Spark doesn't quote a field just because it contains a carriage return.
    df.write.csv(path, quoteAll=True, **CSV_OPTIONS)


def _read_text_columns(
    spark: SparkSession,
    path: str,
    multi_line: bool | None,
    marks: bool,
    of_file: Mapping[str, Column],
) -> DataFrame:
    def scan_files(use_multi_line: bool, file_filter: Column) -> DataFrame:
        # An explicit schema would bind columns by position, and Spark supports only one null marker.
        raw_df = spark.read.csv(
            path,
            enforceSchema=False,
            mode="FAILFAST",
            multiLine=use_multi_line,
            **CSV_OPTIONS,
        )
        normalized_cols = {
            name: null_if_missing(expr(quoted(name)))
            for name in raw_df.columns
            if marks
        }
        return raw_df.filter(file_filter).withColumns({**normalized_cols, **of_file})

    if multi_line is None:
        has_unbalanced_quotes = (
            """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
        )
        multi_line_files = (
            spark.read.text(path)
            .filter(has_unbalanced_quotes)
            .selectExpr(f"{FILE_ID} AS {FILE}")
        )
        if not (multi_line_files := materialize(multi_line_files.distinct())).isEmpty():
            needs_multi_line = might_contain_file(expr(FILE_ID), multi_line_files)
            return scan_files(True, needs_multi_line).union(
                scan_files(False, ~needs_multi_line)
            )
    return scan_files(bool(multi_line), lit(True))


def _value_sql(name: str, sql_type: str) -> str:
    if sql_type == "bigint":
        return typed_field_sql(quoted(name), sql_type)
    return f"try_cast({quoted(name)} AS {sql_type})"


def _infer_schema(raw_df: DataFrame) -> Schema:
    types_by_width = ("bigint", "double", "string")

    def build_type_index_sql(name: str) -> str:
        when_clauses = (
            f"WHEN {_value_sql(name, sql_type)} IS NOT NULL THEN {i}"
            for i, sql_type in enumerate(types_by_width)
        )
        return f"coalesce(max(CASE {' '.join(when_clauses)} END), -1)"

    type_indices = raw_df.agg(
        *(expr(build_type_index_sql(name)) for name in raw_df.columns)
    ).first()
    return {
        name: types_by_width[type_index]
        for name, type_index in zip(raw_df.columns, type_indices)
    }


def _cast_to_schema(
    raw_df: DataFrame, schema: Schema, *passthrough_cols: str
) -> DataFrame:
    def build_strict_cast_sql(name: str, sql_type: str) -> str:
        if sql_type == "string":
            return quoted(name)
        error_sql = f"raise_error({string(f'{name} holds a value that is no {sql_type}: ')} || {quoted(name)})"
        return f"if({quoted(name)} IS NULL, NULL, coalesce({_value_sql(name, sql_type)}, {error_sql})) AS {quoted(name)}"

    return raw_df.selectExpr(
        *(build_strict_cast_sql(name, sql_type) for name, sql_type in schema.items()),
        *passthrough_cols,
    )
