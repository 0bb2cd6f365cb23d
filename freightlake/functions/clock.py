"""Timestamp parsing, formatting, bucketing and arithmetic.

Dates and hours are UTC. They are derived from epoch time, so they do not depend on the session or
system time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    make_dt_interval,
    pmod,
    regexp_extract,
    timestamp_seconds,
    translate,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_OFFSET = r"Z|[+-]\d\d(?::?\d\d)?"
_COMPLETE_ISO = rf"^\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:{_OFFSET})\z"
# Capture groups: year, optional date separator, month, day, hour, minute, second and offset. Only
# the date is required.
_PARTIAL_ISO = (
    r"^(\d{4})(-?)(\d\d)\2(\d\d)"
    rf"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d(?:[.,]\d+)?))?)?({_OFFSET})?)?\z"
)


def parse_iso(column: str) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Invalid input returns null.

    A plain cast would also accept a year alone, or a time alone, to which it adds today's date.
    """
    text = col(column)

    def extract(group: int, default: str = "") -> Column:
        matched = regexp_extract(text, _PARTIAL_ISO, group)
        return when(matched == "", default).otherwise(matched)

    date = concat_ws("-", extract(1), extract(3), extract(4))
    time = translate(
        concat_ws(":", *(extract(group, "00") for group in (5, 6, 7))), ",", "."
    )
    normalized = concat(date, lit("T"), time, extract(8, "Z"))
    iso_text = when(text.rlike(_COMPLETE_ISO), text).when(
        text.rlike(_PARTIAL_ISO), normalized
    )
    return iso_text.try_cast("timestamp")


def format_iso(timestamp: Column | str) -> Column:
    """Format a timestamp like ``2025-02-24T08:05:09.120000+00:00``, omitting a zero fraction."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    datetime_text = (epoch + make_dt_interval(secs=unix_seconds(timestamp))).cast(
        "string"
    )
    micros = pmod(unix_micros(timestamp), lit(MICROS_PER_SECOND))
    fraction = when(micros > 0, concat(lit("."), lpad(micros.cast("string"), 6, "0")))
    return concat(
        translate(datetime_text, " ", "T"), fraction.otherwise(""), lit("+00:00")
    )


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the timestamp's ``seconds``-long bucket, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(period_number(timestamp, SECONDS_PER_HOUR), lit(24)).cast("int")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_seconds(
        period_number(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return trunc(utc_date(timestamp), "week")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of :func:`micros_between`."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from ``start`` to ``end`` in fractional minutes."""
    return micros_between(start, end) / MICROS_PER_MINUTE


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from ``start`` to ``end`` in fractional hours."""
    return micros_between(start, end) / MICROS_PER_HOUR


def whole_minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole minutes from ``start`` to ``end``; 59.9 seconds truncates to 0."""
    return call_function("div", micros_between(start, end), lit(MICROS_PER_MINUTE))
