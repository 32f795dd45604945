"""Tests for reading source directories and CSV files."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql.functions import col

from squadworth.layout import FEATURES
from squadworth.operators.columns import SchemaError
from squadworth.plans import features, scoring, steps
from squadworth.runtime import create_local_df
from squadworth.schemas import CLUBS, Sources, csv_name
from squadworth.sources.csv_files import read_csv, read_scoring_csv, write_csv
from squadworth.sources.tables import read_source, stream_source
from tests import league
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture
def csv_file(tmp_path):
    def write(*lines):
        path = tmp_path / "rows.csv"
        path.write_text("\n".join(lines))
        return str(path)

    return write


def test_read_csv_matches_columns_by_name_and_parses_null_markers(spark, csv_file):
    path = csv_file(
        "note,name,goals,value",
        'x,"Vey, ""Ace""",12.0,1e3',
        "y, padded ,NA,",
        "z,null,3,NaN",
    )
    df = read_csv(spark, path, {"goals": "bigint", "value": "double", "name": "string"})
    assert collect_sorted_rows(df) == [
        (None, None, " padded "),
        (3, None, None),
        (12, 1000.0, 'Vey, "Ace"'),
    ]


def test_csv_schema_inference_ignores_null_markers(spark, csv_file):
    df = read_csv(spark, csv_file("whole,real,text,empty", "1,1,1,", "NA,2.5,x,N/A"))
    assert df.dtypes == [
        ("whole", "bigint"),
        ("real", "double"),
        ("text", "string"),
        ("empty", "string"),
    ]


def test_read_csv_raises_on_missing_column_or_invalid_number(spark, csv_file):
    path = csv_file("goals", "12k")
    with pytest.raises(SchemaError, match="assists"):
        read_csv(spark, path, {"assists": "bigint"})
    with pytest.raises(
        PySparkException, match="goals holds a value that is no bigint: 12k"
    ):
        read_csv(spark, path, {"goals": "bigint"}).collect()


def test_csv_round_trip_preserves_values(spark, tmp_path):
    values = [(2**63 - 1, 1.6e8, ' "a", b\\'), (-1, 1e-7, "Жуков "), (0, None, None)]
    values += [(1, 0.5, 'two\nlines, "quoted"\n'), (2, 0.5, "old\rand\r\nnew")]
    write_csv(
        create_local_df(spark, values, "id bigint, value double, text string"),
        str(tmp_path / "out"),
    )
    assert collect_sorted_rows(read_csv(spark, str(tmp_path / "out"))) == sorted(values)


def test_multiline_csv_does_not_prevent_splitting_other_files(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "10000")
    (tmp_path / "broken.csv").write_text("id,note\n" + '-1,"two\nlines"\n' * 2000)
    (tmp_path / "clean.csv").write_text(
        "id,note\n" + "".join(f'{i},"one, line"\n' for i in range(2000))
    )
    metadata_columns = {"start": col("_metadata.file_block_start")}
    rows = read_csv(
        spark,
        str(tmp_path),
        {"id": "bigint", "note": "string"},
        of_file=metadata_columns,
    ).collect()
    assert sorted(row[:2] for row in rows) == [(-1, "two\nlines")] * 2000 + [
        (i, "one, line") for i in range(2000)
    ]
    assert {row.start for row in rows if row.id < 0} == {0} and len(
        {row.start for row in rows}
    ) == 4


def test_scoring_csv_requires_exact_feature_columns(spark, csv_file):
    feature_names = ["age", "foot_left"]
    assert collect_sorted_rows(
        read_scoring_csv(spark, csv_file("foot_Left,age", "1,22"), feature_names)
    ) == [(22.0, 1.0)]
    with pytest.raises(SchemaError, match="lacks"):
        read_scoring_csv(spark, csv_file("age", "22"), feature_names)
    with pytest.raises(SchemaError, match="unexpected"):
        read_scoring_csv(
            spark, csv_file("foot_left,age,height", "1,22,180"), feature_names
        )


def test_csv_and_parquet_sources_produce_same_features_and_predictions(
    spark, made_up_dir, tmp_path
):
    for name in (*Sources._fields, "new_players"):
        df = read_source(spark, made_up_dir, name).drop("loaded_at", "request_id")
        write_csv(df, str(tmp_path / csv_name(name)))
    csv_df, parquet_df = (
        features.training_matrix(spark, str(source_dir))
        for source_dir in (tmp_path, made_up_dir)
    )
    assert_same_rows(csv_df, parquet_df)
    csv_df, parquet_df = (
        scoring.score_new_players(spark, str(source_dir))
        for source_dir in (tmp_path, made_up_dir)
    )
    assert_same_rows(
        csv_df,
        parquet_df.selectExpr(
            "request_id + 1 AS request_id", "status", "predicted_value"
        ),
    )
    assert (
        read_source(spark, str(tmp_path), "appearances")
        .filter("loaded_at IS NULL")
        .isEmpty()
    )


def test_stored_types_are_widened_and_extra_columns_ignored(spark, tmp_path):
    clubs = league.table("clubs", [{"club_id": 1}]).set_column(
        0, "club_id", pa.array([1], pa.int32())
    )
    pq.write_table(
        clubs.append_column("coach", pa.array(["x"])), tmp_path / "clubs.parquet"
    )
    assert read_source(spark, str(tmp_path), "clubs").dtypes == list(CLUBS.items())


@pytest.mark.parametrize(
    "read",
    [features.player_year_features, lambda *args: stream_source(*args, "appearances")],
)
def test_missing_source_column_raises(spark, tmp_path, read):
    source_dir = league.write_sources(tmp_path)
    pq.write_table(
        league.table("appearances", []).drop_columns("goals"),
        Path(source_dir, "appearances.parquet"),
    )
    with pytest.raises(SchemaError, match=r"appearances lacks the columns \['goals'\]"):
        read(spark, source_dir)


def test_scoring_rejects_requests_with_mismatched_feature_columns(spark, tmp_path):
    source_dir = league.write_sources(tmp_path)
    requests = league.table("new_players", [])
    with_extra_column = requests.append_column(
        "position_coach", pa.array([], pa.int64())
    )
    for invalid_requests in (requests.drop_columns(FEATURES[-1]), with_extra_column):
        pq.write_table(invalid_requests, Path(source_dir, "new_players.parquet"))
        with pytest.raises(SchemaError):
            scoring.score_new_players(spark, source_dir)


def write_appearance_files(source_dir, *rename_flags):
    """Write one appearances file per flag, renaming ``goals`` to ``goal`` when the flag is true."""
    table_dir = source_dir / "appearances.parquet"
    table = league.table("appearances", [{"player_id": 1, "goals": 4}])
    table_dir.mkdir(parents=True, exist_ok=True)
    for should_rename in rename_flags:
        path = table_dir / f"part {len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(
            table.rename_columns({"goals": "goal"}) if should_rename else table, path
        )
    return str(source_dir)


@pytest.mark.parametrize("bad", [0, 1, 2])
def test_column_missing_from_any_file_raises(spark, tmp_path, bad):
    source_dir = write_appearance_files(tmp_path, *(i == bad for i in range(3)))
    for read in (read_source, stream_source):
        with pytest.raises(
            SchemaError,
            match=rf"(appearances|{bad}\.parquet) lacks the columns \['goals'\]",
        ):
            read(spark, source_dir, "appearances")


def test_stream_fails_when_new_file_is_missing_column(spark, tmp_path):
    stream_df = stream_source(
        spark, write_appearance_files(tmp_path / "in", False), "appearances"
    )
    write_appearance_files(tmp_path / "in", True)
    writer = stream_df.writeStream.format("noop").option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    with pytest.raises(
        StreamingQueryException, match=r"1\.parquet lacks the column goals"
    ):
        writer.trigger(availableNow=True).start().awaitTermination()


def test_lossy_cast_to_declared_type_raises(spark, tmp_path):
    def round_trip_seats(*values):
        clubs = league.table("clubs", [{}] * len(values)).set_column(
            3, "stadium_seats", pa.array(values)
        )
        pq.write_table(clubs, tmp_path / "clubs.parquet")
        return collect_sorted_rows(
            read_source(spark, str(tmp_path), "clubs"), "stadium_seats"
        )

    assert round_trip_seats(500.0, float("nan")) == [(None,), (500,)]
    with pytest.raises(
        PySparkException,
        match="clubs.stadium_seats holds a value that is no bigint: 500.5",
    ):
        round_trip_seats(500.5)


@pytest.mark.parametrize("job", [steps.parse_date_format, steps.parse_date_inferred])
def test_strict_date_parsing_raises_on_invalid_date(spark, made_up_dir, job):
    with pytest.raises(PySparkException, match="unreadable date"):
        job(spark, made_up_dir, strict=True).collect()
