"""Timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

# Exceeds the span of years 1 to 9999, but cannot overflow when added to a microsecond timestamp.
MAX_DURATION_MS = 10**15


def utc_date(timestamp: str) -> Column:
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def utc_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.expr(f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)")


def received_day() -> Column:
    return utc_date("received_at").alias("received_day")


def micros_between(start: str, end: str) -> Column:
    return F.expr(f"unix_micros({end}) - unix_micros({start})")


def limit_in_micros(milliseconds: str) -> Column:
    """Convert a time limit to microseconds, clamping it to avoid overflow.

    The bounds exceed the timestamp range, so clamping does not change the limit's effect.
    """
    return F.expr(
        f"greatest(least({milliseconds}, {MAX_DURATION_MS}), -{MAX_DURATION_MS}) * 1000"
    )


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min, UTC)
