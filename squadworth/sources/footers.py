"""Detect Parquet files that are missing a column, which Spark would silently fill with nulls.

The column defaults to a sentinel value outside the range of real data. Only files without the column return the
sentinel, and filtering on it lets Spark skip all other files using their footer statistics.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DecimalType, StructField, StructType

from squadworth.functions.sql_text import quoted, string
from squadworth.operators.columns import require_columns

MISSING_COLUMN_SENTINELS = {
    "tinyint": "-127Y",
    "smallint": "-32767S",
    "int": "-2147483641",
    "bigint": "-9223372036854775801L",
    "float": "-3.4E38F",
    "double": "-1.79E308D",
    "string": "'\U0010fffd\U0010fffd absent'",
    "date": "DATE '9999-12-29'",
    "timestamp": "TIMESTAMP '9999-12-29 01:02:03Z'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-29 01:02:03'",
}


def require_columns_in_every_file(
    spark: SparkSession, path: str, schema: StructType, columns: Iterable[str]
) -> None:
    """Raise with the file path if a non-empty file is missing any of ``columns``. Footers are read in parallel tasks."""
    sentinels = _get_sentinels(schema, columns)
    has_sentinel = " OR ".join(
        f"{quoted(name)} = {sentinel}" for name, sentinel in sentinels.items()
    )
    candidates_df = (
        spark.read.schema(schema_with_sentinels(schema, sentinels))
        .parquet(path)
        .filter(has_sentinel)
    )
    last_validated_path = ""
    while (
        file_path := candidates_df.filter(
            col("_metadata.file_path") > last_validated_path
        )
        .agg(F.min("_metadata.file_path"))
        .first()[0]
    ):
        require_columns(
            spark.read.option("basePath", path).parquet(unquote(file_path)),
            sentinels,
            file_path,
        )
        last_validated_path = file_path


def schema_with_sentinels(schema: StructType, columns: Iterable[str]) -> StructType:
    """Return a read schema in which each of ``columns`` defaults to its sentinel when missing from a file."""
    defaults = {
        name: {"EXISTS_DEFAULT": sentinel}
        for name, sentinel in _get_sentinels(schema, columns).items()
    }
    return StructType(
        [
            StructField(field.name, field.dataType, metadata=defaults.get(field.name))
            for field in schema
        ]
    )


def fail_on_sentinels(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Fail the job when a column missing from its file is used. ``df`` must be read with ``schema_with_sentinels``."""

    def build_guard_sql(name: str, sentinel: str) -> str:
        error_sql = (
            f"raise_error(_metadata.file_path || {string(f' lacks the column {name}')})"
        )
        return f"if({quoted(name)} = {sentinel}, {error_sql}, {quoted(name)})"

    return df.withColumns(
        {
            name: expr(build_guard_sql(name, sentinel))
            for name, sentinel in _get_sentinels(df.schema, columns).items()
        }
    )


def _get_sentinels(schema: StructType, columns: Iterable[str]) -> dict[str, str]:
    def get_sentinel(field: StructField) -> str | None:
        if isinstance(data_type := field.dataType, DecimalType):
            return f"CAST('-{'9' * data_type.precision}E-{data_type.scale}' AS {data_type.simpleString()})"
        return MISSING_COLUMN_SENTINELS.get(data_type.simpleString())

    return {
        name: sentinel for name in columns if (sentinel := get_sentinel(schema[name]))
    }
