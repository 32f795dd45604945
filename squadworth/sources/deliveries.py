"""Record-level validation and type casting for delivered CSV files, stored as one row per line.

Each file's header is parsed into the indices of the required columns and joined back to its lines, so a
file never has to be collected into a single task, regardless of its size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    expr,
    get,
    lit,
    transform,
    when,
)

from squadworth.functions.csv_fields import (
    cast_field_sql,
    null_if_missing,
    split_fields,
    typed_field_sql,
)
from squadworth.functions.dates import is_invalid_date
from squadworth.functions.sql_text import quoted, string
from squadworth.layout import FEATURES, LEVELS, indicator_name
from squadworth.operators.joins import lookup_join
from squadworth.runtime import ensure_parallelism
from squadworth.schemas import DATE_COLUMNS, Schema, Sources, csv_name, file_schema

FILE_KEY = ("delivery_id", "file_name")
LINE_KEY = ("delivery_id", "line_no")
LOADED = "loaded"
IS_RECORD = "line_no > 1 AND line_text != ''"


@dataclass(frozen=True)
class FileSpec:
    """Expected schema and validation rules for files with a given name."""

    file_name: str
    schema: Schema
    date_columns: Mapping[str, bool] = field(default_factory=dict)
    allow_extra_columns: bool = True
    other_spellings: Mapping[str, str] = field(default_factory=dict)


SOURCE_FILES = {
    name: FileSpec(csv_name(name), file_schema(name), DATE_COLUMNS.get(name, {}))
    for name in Sources._fields
}
SCORING_FILE = FileSpec(
    csv_name("new_players"),
    dict.fromkeys(FEATURES, "double"),
    allow_extra_columns=False,
    other_spellings={
        f"{name}_{level}": indicator_name(name, level)
        for name in LEVELS
        for level in LEVELS[name]
    },
)


def validate_records(lines: DataFrame, specs: Sequence[FileSpec]) -> DataFrame:
    """Validate the files matching ``specs``, returning one row per non-empty line after the header.

    ``status`` is the first applicable value of ``bad_header``, ``malformed``, ``bad_number``, ``bad_date``
    and ``loaded``. For loaded records, ``values`` contains the fields in the order of the spec's schema.
    """
    lines = lines.filter(col("file_name").isin([spec.file_name for spec in specs]))
    data_lines = ensure_parallelism(lines.filter(IS_RECORD), LINE_KEY)
    records = data_lines.withColumn("fields", split_fields("line_text"))
    values = transform(
        "places", lambda field_index: null_if_missing(get("fields", field_index))
    )
    status = coalesce(
        expr("if(places IS NULL, 'bad_header', NULL)"),
        expr("if(array_size(fields) <=> field_count, NULL, 'malformed')"),
        *map(_value_error_status, specs),
        lit(LOADED),
    )
    # Exploding a single-element array stops a downstream status filter from recomputing the values for every check.
    return (
        lookup_join(records, _parse_valid_headers(lines, specs), FILE_KEY, "left")
        .withColumn("values", explode_outer(array(values)))
        .select(*FILE_KEY, "line_no", status.alias("status"), "values", "line_text")
    )


def parse_loaded_records(records: DataFrame, kind: FileSpec) -> DataFrame:
    """Cast the loaded records for one file spec to typed columns, keeping the delivery ID and line number."""
    cast_exprs = (
        f"{cast_field_sql(f'values[{i}]', sql_type)} AS {quoted(name)}"
        for i, (name, sql_type) in enumerate(kind.schema.items())
    )
    return records.filter(
        f"file_name = {string(kind.file_name)} AND status = '{LOADED}'"
    ).selectExpr(*LINE_KEY, *cast_exprs)


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return rejected records with their raw text and rejection reason, so the sender can fix them."""
    return records.filter(f"status != '{LOADED}'").drop("values")


def _parse_valid_headers(lines: DataFrame, specs: Sequence[FileSpec]) -> DataFrame:
    """Return the field count and required column indices for headers that list each required column exactly once."""
    required_cols_sql = ", ".join(
        f"{string(spec.file_name)}, array({', '.join(map(string, spec.schema))})"
        for spec in specs
    )
    allows_extra_cols = col("file_name").isin(
        [spec.file_name for spec in specs if spec.allow_extra_columns]
    )
    alias_entries = (
        f"{string(f'{spec.file_name}/{alias}')}, {string(name)}"
        for spec in specs
        for alias, name in spec.other_spellings.items()
    )
    canonical_name_sql = f"coalesce(CAST(map({', '.join(alias_entries)}) AS map<string, string>)[file_name || '/' || name], name)"
    return (
        lines.filter("line_no = 1")
        .withColumns(
            {
                "names": split_fields("line_text"),
                "needed": expr(f"map({required_cols_sql})[file_name]"),
            }
        )
        .withColumn("names", expr(f"transform(names, name -> {canonical_name_sql})"))
        .filter(
            "array_sort(filter(names, name -> array_contains(needed, name))) = array_sort(needed)"
        )
        .filter(allows_extra_cols | expr("array_size(names) = array_size(needed)"))
        .selectExpr(
            *FILE_KEY,
            "array_size(names) AS field_count",
            "transform(needed, name -> int(array_position(names, name)) - 1) AS places",
        )
    )


def _value_error_status(kind: FileSpec) -> Column:
    """Return ``bad_number``, ``bad_date`` or null for a well-formed record, and null for files of other specs."""
    field_exprs = {name: f"values[{i}]" for i, name in enumerate(kind.schema)}

    def build_any_invalid_sql(sql_type: str) -> str:
        fields_sql = ", ".join(
            field_exprs[name]
            for name, declared_type in kind.schema.items()
            if declared_type == sql_type
        )
        is_invalid = (
            f"field IS NOT NULL AND {typed_field_sql('field', sql_type)} IS NULL"
        )
        return (
            f"exists(array({fields_sql}), field -> {is_invalid})"
            if fields_sql
            else "false"
        )

    error_status = when(
        expr(f"{build_any_invalid_sql('bigint')} OR {build_any_invalid_sql('double')}"),
        "bad_number",
    )
    for name, allow_time in kind.date_columns.items():
        error_status = error_status.when(
            is_invalid_date(expr(field_exprs[name]), allow_time=allow_time), "bad_date"
        )
    return when(col("file_name") == kind.file_name, error_status)
