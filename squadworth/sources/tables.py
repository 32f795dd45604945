"""Readers for source tables: ``NAME.parquet`` or ``NAME.csv`` (file or directory), or a stored table ``NAME``.

``source_dir`` may be a comma-separated list of directories. Each table is read from the first that contains it.
"""

from __future__ import annotations

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from squadworth.functions.dates import to_utc_timestamp_ntz
from squadworth.layout import FEATURES
from squadworth.operators.columns import numeric_columns, require_columns
from squadworth.runtime import run_concurrently
from squadworth.schemas import LOADED_AT, SCHEMAS, Sources, csv_name, file_schema
from squadworth.sources.csv_files import read_csv, read_scoring_csv
from squadworth.sources.files import FILE, FILE_ID, Folder
from squadworth.sources.footers import (
    fail_on_sentinels,
    schema_with_sentinels,
    require_columns_in_every_file,
)
from squadworth.sources.store import StoredTable

FILES_PER_BATCH = 10_000
LISTING_TASKS = 16
# By default a file stream ignores files more than a week older than the newest, which would drop late arrivals.
MAX_FILE_AGE = "36500d"

# An unexpected column in this source means its features were encoded for a different model.
ENCODED_SOURCE = "new_players"


def source_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Resolve a source's path, falling back to its Parquet path in the first directory if it isn't found."""
    folders = source_dir.split(",")
    basenames = (f"{name}.parquet", csv_name(name), name)
    existing_paths = (
        f"{folder}/{basename}"
        for folder in folders
        for basename in basenames
        if Folder(spark, folder).has(basename)
    )
    return next(existing_paths, f"{folders[0]}/{basenames[0]}")


def may_be_archived(spark: SparkSession, source_dir: str, name: str) -> bool:
    """Return whether still-valid rows can be archived from a source. CSV exports and stored tables are full snapshots."""
    return source_path(spark, source_dir, name).endswith(".parquet")


def list_files(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """List a source's file IDs in the ``FILE`` column without opening the files."""
    path = source_path(spark, source_dir, name)
    roots = StoredTable(spark, path).folders() if path.endswith(f"/{name}") else [path]
    return (
        spark.read.format("binaryFile")
        .load(roots)
        .selectExpr(f"{FILE_ID} AS {FILE}")
        .coalesce(LISTING_TASKS)
    )


def read_stored(
    spark: SparkSession, source_dir: str, name: str, *, with_file: bool = False
) -> DataFrame:
    """Read all stored columns of a source and validate that the declared ones are present.

    ``with_file`` adds each row's source file ID as the ``FILE`` column.
    """
    path = source_path(spark, source_dir, name)
    metadata_cols = {FILE: expr(FILE_ID)} if with_file else {}
    if path.endswith(".csv"):
        return _read_csv_export(spark, path, name, metadata_cols)
    raw_df = (
        _read_parquet(spark, path, name)
        if path.endswith(".parquet")
        else StoredTable(spark, path).read()
    )
    require_columns(raw_df, SCHEMAS[name], name)
    return raw_df.withColumns(metadata_cols) if with_file else raw_df


def cast_to_declared_schema(
    raw_df: DataFrame, name: str, *extra_cols: str
) -> DataFrame:
    """Select and cast the declared columns of source ``name``, followed by ``extra_cols``.

    Invalid or lossy casts raise an error. Encoded features stored as floating point stay floating point.
    """
    if raw_df.dtypes == list(SCHEMAS[name].items()):
        return raw_df
    source_types = dict(raw_df.dtypes)
    numeric_cols = numeric_columns(raw_df)

    def build_cast_expr(column: str, target_type: str) -> str:
        value_expr = column
        if source_types[column] in ("float", "double") and target_type == "bigint":
            value_expr = f"nanvl({column}, NULL)"
            target_type = (
                "double"
                if name == ENCODED_SOURCE and column in FEATURES
                else target_type
            )
        if source_types[column] == target_type:
            return value_expr
        cast_expr = f"try_cast({value_expr} AS {target_type})"
        is_valid_expr = (
            f"try_cast({cast_expr} AS {source_types[column]}) = {value_expr}"
            if column in numeric_cols
            else f"{cast_expr} IS NOT NULL"
        )
        error_expr = f"raise_error('{name}.{column} holds a value that is no {target_type}: ' || string({column}))"
        return f"if({value_expr} IS NULL OR {is_valid_expr}, {cast_expr}, {error_expr})"

    select_exprs = (
        f"{build_cast_expr(column, target_type)} AS {column}"
        for column, target_type in SCHEMAS[name].items()
    )
    return raw_df.selectExpr(*select_exprs, *extra_cols)


def read_source(
    spark: SparkSession, source_dir: str, name: str, *, with_file: bool = False
) -> DataFrame:
    """Read a source in its declared schema, optionally adding the ``FILE`` column. Raise if a column is missing."""
    return cast_to_declared_schema(
        read_stored(spark, source_dir, name, with_file=with_file),
        name,
        *[FILE] * with_file,
    )


def read_stored_sources(spark: SparkSession, source_dir: str) -> Sources:
    """Read all stored columns of the four sources. Files are listed once, so all consumers see the same snapshot."""
    return Sources(
        *run_concurrently(
            spark,
            (partial(read_stored, spark, source_dir, name) for name in Sources._fields),
        )
    )


def apply_declared_schemas(raw_sources: Sources) -> Sources:
    """Cast an existing snapshot of the four sources to their declared schemas."""
    return Sources(
        *(
            cast_to_declared_schema(df, name)
            for name, df in raw_sources._asdict().items()
        )
    )


def read_sources(spark: SparkSession, source_dir: str) -> Sources:
    """Read the four sources in their declared schemas. Raise if a column is missing."""
    return apply_declared_schemas(read_stored_sources(spark, source_dir))


def stream_source(
    spark: SparkSession,
    source_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a source's Parquet files in its declared schema, including files added later.

    Existing files are checked for missing columns up front, and later files as they are read.
    For a stored table, the stream only includes writes committed before it starts.
    """
    path = source_path(spark, source_dir, name)
    reader = spark.readStream
    reader = reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE)
    if path.endswith(".csv"):
        raise ValueError(f"a stream can't follow the CSV export {path}")
    if not path.endswith(".parquet"):
        schema = read_stored(spark, source_dir, name).schema
        return cast_to_declared_schema(
            reader.schema(schema).parquet(StoredTable(spark, path).appended_files()),
            name,
        )
    reader = reader.schema(
        schema_with_sentinels(_read_parquet(spark, path, name).schema, SCHEMAS[name])
    )
    if _is_file(spark, path):
        # The file stream source accepts a directory or a glob, but not a single file path.
        path = f"{path.rpartition('/')[0]}/{{{name}.parquet}}"
    return cast_to_declared_schema(
        fail_on_sentinels(reader.parquet(path), SCHEMAS[name]), name
    )


def _is_file(spark: SparkSession, path: str) -> bool:
    folder, _, name = path.rpartition("/")
    return Folder(spark, folder).is_file(name)


def _read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet and validate every file's columns, since Spark infers the schema from one and null-fills the rest."""
    try:
        raw_df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        # The directory exists but has no files yet.
        return spark.read.schema(
            ", ".join(map(" ".join, SCHEMAS[name].items()))
        ).parquet(path)
    require_columns(raw_df, SCHEMAS[name], name, exact=name == ENCODED_SOURCE)
    if not _is_file(spark, path):
        require_columns_in_every_file(spark, path, raw_df.schema, SCHEMAS[name])
    return raw_df


def _read_csv_export(
    spark: SparkSession, path: str, name: str, metadata_cols: dict[str, Column]
) -> DataFrame:
    """Read a CSV source and add the ingestion-time columns that aren't stored in the file."""
    if name == ENCODED_SOURCE:
        return read_scoring_csv(spark, path).selectExpr(
            "monotonically_increasing_id() + 1 AS request_id", "*"
        )
    if LOADED_AT in SCHEMAS[name]:
        metadata_cols = {
            LOADED_AT: to_utc_timestamp_ntz("_metadata.file_modification_time"),
            **metadata_cols,
        }
    return read_csv(spark, path, file_schema(name), of_file=metadata_cols)
