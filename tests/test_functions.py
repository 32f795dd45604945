"""Tests for date, numeric, hashing and CSV column expressions."""

import itertools
import math
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from squadworth.functions import csv_fields, dates, draws, numbers, sql_text
from squadworth.runtime import create_local_df
from tests.league import BOUNDARY_DATES, INVALID_DATES


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark, configure):
    """Return a helper that evaluates an expression on values of column ``x``, with and without ANSI mode."""
    configure("spark.sql.ansi.enabled", request.param)

    def run(expression, values, data_type="string"):
        return [
            row[0]
            for row in create_local_df(spark, zip(values), f"x {data_type}")
            .select(expression)
            .collect()
        ]

    return run


def test_parse_date_accepts_only_valid_dates_in_exact_format(evaluate):
    assert evaluate(dates.parse_date("x"), BOUNDARY_DATES) == [
        date.fromisoformat(text) for text in BOUNDARY_DATES
    ]
    assert set(
        evaluate(dates.parse_date("x", allow_time=True), [None, *INVALID_DATES])
    ) == {None}
    assert evaluate(dates.is_invalid_date("x"), [None, "", "2020-01-02"]) == [
        False,
        True,
        False,
    ]


def test_parse_date_accepts_time_only_when_allowed(evaluate):
    values = ["2020-12-31 23:59:59", "2020-12-31 23:60:00"]
    assert evaluate(dates.parse_date("x", allow_time=True), values) == [
        date(2020, 12, 31),
        None,
    ]
    assert evaluate(dates.parse_date("x"), values) == [None, None]


def test_parse_timestamp_preserves_local_time_in_session_dst_gap(evaluate):
    dst_gap_time = datetime(2020, 9, 27, 2, 30)
    assert evaluate(dates.parse_timestamp("x"), ["2020-09-27 02:30:00", None]) == [
        dst_gap_time,
        None,
    ]
    assert evaluate(
        dates.parse_timestamp("x", "dd.MM.yyyy HH:mm"), ["27.09.2020 02:30", None]
    ) == [dst_gap_time, None]


def test_parse_timestamp_accepts_compact_iso_and_rejects_invalid_years(evaluate):
    expected = {
        "20200105": datetime(2020, 1, 5),
        "20200105T103015Z": datetime(2020, 1, 5, 10, 30, 15),
        "20200105T1030+0100": datetime(2020, 1, 5, 10, 30),
        "2020-01-05T10:30:15.5": datetime(2020, 1, 5, 10, 30, 15, 500_000),
        "2020-01": datetime(2020, 1, 1),
        **dict.fromkeys(
            ["0000-01-01", "00000101", "20200230", "202001", "-2020-01-01", "10:30:00"]
        ),
    }
    assert evaluate(dates.parse_timestamp("x", strict=False), list(expected)) == list(
        expected.values()
    )


def test_lenient_parsing_returns_null_on_pattern_mismatch(evaluate):
    values = ["2020-01-02 00:00:00", "x", "2020-1-2", "2019-02-30", ""]
    assert set(
        evaluate(dates.parse_timestamp("x", "yyyy-MM-dd", strict=False), values)
    ) == {None}


@pytest.mark.parametrize("pattern", [None, "yyyy-MM-dd"])
def test_strict_parsing_error_includes_invalid_value(evaluate, pattern):
    with pytest.raises(PySparkException, match="unreadable date: soon"):
        evaluate(dates.parse_timestamp("x", pattern), ["soon"])


def test_age_ignores_month_and_day(evaluate):
    assert evaluate(
        dates.age_in_year("x", lit(2020)),
        [date(2000, 12, 31), date(2000, 1, 1)],
        "date",
    ) == [20, 20]


def test_round_half_even_rounds_ties_to_even(evaluate):
    rounded = evaluate(
        numbers.round_half_even("x"), [2.5, 3.5, -2.5, -0.2, None], "double"
    )
    assert list(map(repr, rounded)) == ["2.0", "4.0", "-2.0", "0.0", "None"]
    assert evaluate(numbers.round_half_even("x", 2), [0.125, 0.375], "double") == [
        0.12,
        0.38,
    ]


def test_nan_to_null_and_is_finite_handle_non_finite_values(evaluate):
    values = [1.0, math.nan, -math.inf, None]
    assert evaluate(numbers.nan_to_null("x"), values, "double") == [
        1.0,
        None,
        -math.inf,
        None,
    ]
    assert evaluate(numbers.is_finite("x"), values, "double") == [
        True,
        False,
        False,
        None,
    ]


def test_weighted_sum_is_exact_and_propagates_null_with_zero_weight(evaluate):
    assert evaluate(
        numbers.weighted_sum(["x"], [1 / 3], 1e-300), [1, None], "bigint"
    ) == [1 / 3, None]
    assert evaluate(numbers.weighted_sum(["x"], [0.0], 5.0), [1, None], "bigint") == [
        5.0,
        None,
    ]


def test_sql_string_literal_round_trips_special_characters(evaluate):
    edge_cases = ["", "it's", "back\\slash", "${spark.app.name}", "😀"]
    assert evaluate(
        expr(f"array({', '.join(map(sql_text.string, edge_cases))})"), ["row"]
    ) == [edge_cases]


def test_portable_hash_matches_known_value(spark):
    df = create_local_df(spark, [(7, 2020)], "player_id bigint, year bigint")
    assert df.select(draws.portable_hash("split", df.columns)).first()[0] == 1026941296


def parse_csv_reference(line):
    """Parse an RFC 4180 line character by character, returning its fields or None if malformed."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (character == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += character
            state = "plain" if state in ("start", "plain") else "quoted"
    return None if state == "quoted" else fields


def test_split_fields_matches_rfc_4180_for_all_short_lines(evaluate):
    lines = [
        "".join(characters)
        for length in range(7)
        for characters in itertools.product('é", ', repeat=length)
    ]
    assert evaluate(csv_fields.split_fields("x"), lines) == [
        parse_csv_reference(line) for line in lines
    ]


def test_split_fields_handles_very_long_lines(evaluate):
    lines = ['"' + 'a""b,' * 100_000 + '",end', '"q",' * 50_000 + "end"]
    assert evaluate(csv_fields.split_fields("x"), lines) == [
        ['a"b,' * 100_000, "end"],
        ["q"] * 50_000 + ["end"],
    ]


@pytest.mark.parametrize(
    "kind, readings",
    [
        (
            "bigint",
            {
                "12.0": 12,
                "-007": -7,
                str(2**63 - 1): 2**63 - 1,
                str(2**63): None,
                "12.00": None,
                "1.5": None,
            },
        ),
        (
            "double",
            {
                "-1.50": -1.5,
                "3": 3.0,
                "1e3": None,
                ".5": None,
                "5.": None,
                " 1": None,
                "+1": None,
                "1\n": None,
            },
        ),
    ],
)
def test_numeric_fields_accept_only_plain_decimal_notation(evaluate, kind, readings):
    assert evaluate(
        expr(csv_fields.typed_field_sql("x", kind)), list(readings)
    ) == list(readings.values())
