"""Date and time helpers. All timestamps are timezone-naive, and no result depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    dayofmonth,
    expr,
    hour,
    lit,
    make_date,
    month,
    regexp_extract,
    replace,
    substring,
    timestamp_add,
    to_date,
    translate,
    trunc,
    when,
    year,
)

from parcelflow.functions.columns import ColumnOrName, as_column

_DATE = r"\d{4}-\d\d-\d\d"
_CLOCK = r"\d\d:\d\d:[0-5]\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:[Zz]|[+-](?:[01]\d|2[0-3]):[0-5]\d)"


def parse_local_timestamp(text: ColumnOrName, *, strict: bool = False) -> Column:
    """Parse the local time of an RFC 3339 string, ignoring its offset and truncating to microseconds; null if invalid.

    Unless ``strict`` is set, the offset is optional and a space may replace the T separator.
    """
    pattern = (
        rf"\A({_DATE}[Tt]{_CLOCK}){_TIMEZONE_PATTERN}\z"
        if strict
        else rf"\A({_DATE}[Tt ]{_CLOCK}){_TIMEZONE_PATTERN}?\z"
    )
    return replace(regexp_extract(text, pattern, 1), lit("t"), lit("T")).try_cast(
        "timestamp_ntz"
    )


def utc_offset(text: ColumnOrName) -> Column:
    """Return the UTC offset of a valid RFC 3339 string as an interval; zero for Z, no offset or missing input."""
    sign = substring(text, -6, 1)
    minutes = substring(text, -5, 2).try_cast("int") * 60 + substring(
        text, -2, 2
    ).try_cast("int")
    signed_minutes = when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0)
    return signed_minutes * expr("INTERVAL 1 MINUTE")


def format_rfc3339(ts: ColumnOrName) -> Column:
    """Format a UTC timestamp as RFC 3339, with only as many fractional digits as needed."""
    return concat(replace(as_column(ts).cast("string"), lit(" "), lit("T")), lit("Z"))


def format_compact_time(ts: ColumnOrName) -> Column:
    """Format a timestamp as yyyyMMddHHmmss."""
    return translate(substring(as_column(ts).cast("string"), 1, 19), "-: ", "")


def format_display_time(ts: ColumnOrName) -> Column:
    """Format a timestamp for display to customers, e.g. '05 Mar 2025, 14:30'."""
    ts = as_column(ts)
    return concat(
        date_format(ts.cast("date"), "dd MMM yyyy, "),
        substring(ts.cast("string"), 12, 5),
    )


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)").cast(
        "double"
    ) / 3600


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return (as_column(end) - as_column(start)).cast("bigint")


def hour_start(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_add("HOUR", hour(ts), to_date(ts).cast("timestamp_ntz"))


def month_start(ts: ColumnOrName) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(to_date(ts), "month")


def month_name(month_num: ColumnOrName) -> Column:
    """Return the full English name for a month number (1-12)."""
    return date_format(make_date(lit(2000), month_num, lit(15)), "MMMM")


def date_key(ts: ColumnOrName) -> Column:
    """Return a timestamp's date as a yyyyMMdd integer key."""
    return year(ts) * 10000 + month(ts) * 100 + dayofmonth(ts)
