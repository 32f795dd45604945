"""Date and timestamp parsing. Results are independent of the session's time zone and ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    isnull,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    rlike,
    timestamp_add,
    try_to_date,
    try_to_timestamp,
    unix_micros,
    when,
)

# yyyy-MM-dd from year 0001 on, and its optional ' HH:mm:ss' suffix.
DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
TIME_PATTERN = r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# ISO 8601 calendar dates and times, and the rewrites from their compact to their extended format.
ISO_DATE_PATTERN = r"\A\s*(?!0000)\d{4}(?:-\d\d?(?:-\d\d?(?:[T ].*)?)?)?\s*\z"
COMPACT_ISO_REWRITES = {
    r"\A(\s*\d{4})(\d\d)(\d\d)(?!\d)": "$1-$2-$3",
    r"(?<=\d[T ])(\d\d)(\d\d)(\d\d)(?!\d)": "$1:$2:$3",
    r"(?<=\d[T ])(\d\d):?(\d\d)(?![\d:])": "$1:$2:00",
}


def _matches_date_format(text: Column | str, allow_time: bool) -> Column:
    return rlike(
        text,
        lit(
            rf"\A{DATE_PATTERN}(?:{TIME_PATTERN})?\z"
            if allow_time
            else rf"\A{DATE_PATTERN}\z"
        ),
    )


def parse_date(text: Column | str, *, allow_time: bool = False) -> Column:
    """Parse ``text`` as yyyy-MM-dd, returning null if it is not a valid date.

    A plain cast would also accept padded, partial and signed dates, so the format is validated first.
    """
    return when(_matches_date_format(text, allow_time), try_to_date(text))


def is_invalid_date(text: Column | str, *, allow_time: bool = False) -> Column:
    """Return true where ``text`` is not null and cannot be parsed as a date."""
    return isnotnull(text) & isnull(parse_date(text, allow_time=allow_time))


def to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def parse_timestamp(
    text: Column | str, pattern: str | None = None, *, strict: bool = True
) -> Column:
    """Parse ``text`` as a ``timestamp_ntz``, using ``pattern`` or, by default, the ISO 8601 calendar date format.

    The default accepts a year from 0001, a month or a day (``2020``, ``2020-01``, ``2020-01-05``, ``20200105``). A day
    may be followed by ``T`` or a space, a time (``10:30``, ``10:30:15.5``, ``103015``) and a zone, which is ignored.
    Nulls are preserved. Unparseable text fails the job if ``strict``, and becomes null otherwise.
    """
    text = col(text) if isinstance(text, str) else text
    if pattern is None:
        normalized = text
        for compact_pattern, replacement in COMPACT_ISO_REWRITES.items():
            normalized = regexp_replace(normalized, compact_pattern, replacement)
        parsed = regexp_extract(normalized, ISO_DATE_PATTERN, 0).try_cast(
            "timestamp_ntz"
        )
    else:
        # Spark has no try_to_timestamp_ntz; parsing as UTC and converting back in UTC preserves the wall-clock time.
        parsed = to_utc_timestamp_ntz(
            try_to_timestamp(concat(text, lit("|Z")), lit(f"{pattern}|X"))
        )
    if not strict:
        return parsed
    return coalesce(
        parsed,
        when(text.isNotNull(), raise_error(concat(lit("unreadable date: "), text))),
    )


def year_of(date: Column | str) -> Column:
    """Return the calendar year (not the season) as a bigint."""
    return F.year(date).cast("bigint")


def age_in_year(birth_date: Column | str, year: Column) -> Column:
    """Return the age reached during ``year``, ignoring month and day."""
    return year - F.year(birth_date)
