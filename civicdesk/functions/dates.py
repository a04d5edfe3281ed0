"""Strict date parsing and UTC calendar fields, independent of the session time zone and ANSI mode."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    get,
    lit,
    make_date,
    regexp_replace,
    split,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)

_EPOCH = "timestamp_ntz'1970-01-01'"
_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_FORMAT_FIELDS = {
    "yyyy": r"(?<year>(?!0000)\d{4})",
    "MM": r"(?<month>\d\d)",
    "M": r"(?<month>\d\d?)",
    "dd": r"(?<day>\d\d)",
    "d": r"(?<day>\d\d?)",
}


def parse_date(text: Column, date_format: str) -> Column:
    """Parse ``text`` as a date, returning null unless it matches ``date_format`` exactly.

    A format consists of ``yyyy``, ``MM`` and ``dd`` (``M`` and ``d`` allow one digit) and separators.
    Invalid dates never roll over, and leading or trailing text is rejected.
    """
    tokens = re.split("(yyyy|MM?|dd?)", date_format)
    if sorted(token[0] for token in tokens[1::2]) != ["M", "d", "y"]:
        raise ValueError(
            f"a date format needs one year, one month and one day: {date_format!r}"
        )
    pattern = (
        r"\A"
        + "".join(_FORMAT_FIELDS.get(token) or re.escape(token) for token in tokens)
        + r"\z"
    )
    return when(
        text.rlike(pattern),
        regexp_replace(text, pattern, "${year}-${month}-${day}").try_cast("date"),
    )


def parse_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz`` in UTC, or null outside the years 1 to 9999."""
    return when(
        seconds.between(*EPOCH_RANGE), timestamp_add("SECOND", seconds, expr(_EPOCH))
    )


def is_valid_timestamp(text: Column) -> Column:
    """Check whether ``text`` is a valid timestamp in the exact format yyyy-MM-dd HH:mm:ss; false for null."""
    return text.try_cast("timestamp_ntz").isNotNull() & text.rlike(_TIME_PATTERN)


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a timestamp string as UTC, without validating its format."""
    return timestamp_seconds(
        (text.try_cast("timestamp_ntz") - expr(_EPOCH)).cast("bigint")
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_year_start(year: int) -> Column:
    """Return the start of a UTC year as a constant timestamp, which allows predicate pushdown."""
    start_date = make_date(lit(year), lit(1), lit(1))
    return (unix_date(start_date).cast("bigint") * SECONDS_PER_DAY).cast("timestamp")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def weekday_name(date: Column) -> Column:
    """Return the English weekday name of a date."""
    return get(split(lit(" ".join(WEEKDAYS)), " "), weekday(date))
