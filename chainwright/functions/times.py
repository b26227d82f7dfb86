"""Date and timestamp helpers for the feed. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

# Durations in microseconds, the resolution of Spark timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Spark casts accept padding, missing fields and trailing text, so validate the format first.
EXPIRATION_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d?\z"
FETCH_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d++)?(?:Z|\+00:00)\z"


def parse_expiry(expiration: Column) -> Column:
    """Parse a year-month-day string (zero padding optional) as a date; null if invalid."""
    return when(expiration.rlike(EXPIRATION_PATTERN), expiration.try_cast("date"))


def parse_fetch_date(fetch_timestamp: Column) -> Column:
    """Parse the date from an ISO 8601 timestamp ending in ``Z`` or ``+00:00``; null if invalid."""
    return when(
        fetch_timestamp.rlike(FETCH_TIME_PATTERN), fetch_timestamp.try_cast("date")
    )


def parse_fetch_time(fetch_timestamp: Column) -> Column:
    """Parse an ISO 8601 timestamp ending in ``Z`` or ``+00:00``; null if invalid."""
    timestamp = fetch_timestamp.try_cast("timestamp_ltz")
    return when(fetch_timestamp.rlike(FETCH_TIME_PATTERN), timestamp)


def format_fetch_time(timestamp: Column) -> Column:
    """The instant as the raw files carry it, like ``2025-06-30T14:05:09.000120+00:00``."""
    micros = unix_micros(timestamp)
    time_parts = [
        floor(pmod(micros, lit(modulus)) / unit)
        for modulus, unit in (
            (DAY, HOUR),
            (HOUR, MINUTE),
            (MINUTE, SECOND),
            (SECOND, 1),
        )
    ]
    return format_string(
        "%sT%02d:%02d:%02d.%06d+00:00", utc_date(timestamp).cast("string"), *time_parts
    )


def period_number(timestamp: Column, period_micros: int) -> Column:
    """Return the number of whole periods of ``period_micros`` since the Unix epoch."""
    micros = unix_micros(timestamp)
    return call_function(
        "div", micros - pmod(micros, lit(period_micros)), lit(period_micros)
    )


def period_start(timestamp: Column, period_micros: int) -> Column:
    """Round a timestamp down to a multiple of ``period_micros``."""
    return timestamp_micros(period_number(timestamp, period_micros) * period_micros)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / SECOND
