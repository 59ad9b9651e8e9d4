"""Timestamp expressions. All times are UTC."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    lit,
    pmod,
    regexp_replace,
    timestamp_micros,
    unix_micros,
    when,
)

from pagetide.functions.columns import as_column, floor_divide

MILLISECOND = timedelta(milliseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE_PATTERN = r"(?!0000)(\d{4})-?(\d\d)-?(\d\d)"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d(?::?\d\d)?)?"
_STANDARD_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?" + _TIMEZONE_PATTERN + r"\z"
)
_ISO_TIMESTAMP_PATTERN = (
    r"\A"
    + _DATE_PATTERN
    + r"[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?"
    + _TIMEZONE_PATTERN
    + r"\z"
)
_DATE_ONLY_PATTERN = r"\A" + _DATE_PATTERN + r"\z"


def timestamp_literal(value: datetime | str) -> Column:
    """Build a timestamp literal from a datetime or ISO-8601 string. Assumes UTC if naive; raises on invalid input."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    return lit(value if value.tzinfo else value.replace(tzinfo=timezone.utc))


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval`` since the epoch."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(to_microseconds(interval)))
    )


def floor_to_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its hour."""
    return floor_time(timestamp, HOUR)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    return floor_divide(unix_micros(end) - unix_micros(start), 1000)


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO-8601 date and time. Offsets are converted to UTC, and a missing offset means UTC.

    Returns null for anything else, including strings that a plain cast would accept, such as a bare year.
    """
    text = as_column(text)
    # The cast requires separators and seconds, so less common formats are padded to the standard one.
    padded = regexp_replace(text, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:0$5:0$6.$70$8")
    normalized = regexp_replace(padded, r":0(\d\d)(?=[:.])", ":$1")
    canonical = when(text.rlike(_STANDARD_TIMESTAMP_PATTERN), text).when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), normalized
    )
    return canonical.try_cast("timestamp")


def parse_bound(text: Column | str) -> Column:
    """Parse a user-supplied range bound: a date and time, or a date interpreted as midnight."""
    text = as_column(text)
    return parse_instant(
        when(text.rlike(_DATE_ONLY_PATTERN), concat(text, lit("T00:00:00"))).otherwise(
            text
        )
    )


def format_hour_minute(timestamp: Column | str) -> Column:
    """Format a timestamp as ``HH:MM``, as used for window bounds in reports."""
    return date_format(timestamp, "HH:mm")


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO-8601 without a time zone, including microseconds only if they are non-zero."""
    text = date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return regexp_replace(text, r"\.000000$", "")
