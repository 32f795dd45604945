"""Helpers for comparing result tables regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from squadworth.schemas import SCHEMAS


def run_sql(source_dir, sql):
    """Run a DuckDB query against views of the tables in ``source_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(source_dir, f"{name}.parquet")
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(conn.sql(sql))


def assert_same_rows(actual, expected, rtol=1e-9, atol=1e-9):
    """Assert that columns, types and rows match, ignoring row order and comparing doubles within the tolerances."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    if not isinstance(expected, pa.Table):
        records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(records, actual.schema)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda field: field.type == pa.float64())
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if field.type == pa.float64():
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol,
                atol,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), (
                field.name,
                [pair for pair in zip(actual_col, expected_col) if pair[0] != pair[1]][
                    :5
                ],
            )


def collect_sorted_rows(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
