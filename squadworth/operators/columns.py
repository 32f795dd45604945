"""Column helpers that fail fast on schema problems Spark would silently ignore."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from squadworth.functions.numbers import nan_to_null


class SchemaError(ValueError):
    """Raised when a DataFrame does not have the expected columns."""


def require_columns(
    df: DataFrame,
    columns: Iterable[str],
    table_name: str = "the table",
    *,
    exact: bool = False,
) -> None:
    """Raise ``SchemaError`` if ``df`` is missing any of ``columns`` or, when ``exact`` is set, has extra ones."""
    columns, actual_columns = list(columns), df.columns
    if missing := [name for name in columns if name not in actual_columns]:
        raise SchemaError(f"{table_name} lacks the columns {missing}")
    if exact and (extra := [name for name in actual_columns if name not in columns]):
        raise SchemaError(f"{table_name} has the unexpected columns {extra}")


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop ``columns``, raising if any is missing so that a typo cannot cause target leakage."""
    columns = list(columns)
    require_columns(df, columns)
    return df.drop(*columns)


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    return df.withColumns(
        {
            name: nan_to_null(name)
            for name, dtype in df.dtypes
            if dtype in ("double", "float")
        }
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
