"""Arithmetic on timezone-naive UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr

EPOCH = datetime(1970, 1, 1)

# Time unit conversion factors.
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400


def as_utc(moment: datetime | str) -> datetime:
    """Convert a datetime or ISO 8601 string to naive UTC. Naive input is assumed to be UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def present() -> datetime:
    """Return the current time as naive UTC, for the CLI and continuously running jobs."""
    return as_utc(datetime.now(timezone.utc))


def timestamp_sql(moment: datetime | str, seconds_before: int = 0) -> str:
    """Return the ``TIMESTAMP_NTZ`` SQL literal for ``moment`` minus ``seconds_before``."""
    shifted = as_utc(moment) - timedelta(seconds=seconds_before)
    return f"TIMESTAMP_NTZ '{shifted.isoformat(' ')}'"


def timestamp_literal(moment: datetime | str, seconds_before: int = 0) -> Column:
    """Return :func:`timestamp_sql` as a column."""
    return expr(timestamp_sql(moment, seconds_before))


def micros_between(start: str, end: str) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return expr(_micros_between_sql(start, end))


def seconds_between(start: str, end: str) -> Column:
    """Return the fractional seconds from ``start`` to ``end``."""
    return expr(f"{_micros_between_sql(start, end)} / {MICROS_PER_SECOND}")


def whole_seconds_between(start: str, end: str) -> Column:
    """Return :func:`seconds_between` rounded toward negative infinity."""
    micros = _micros_between_sql(start, end)
    return expr(
        f"({micros} - pmod({micros}, {MICROS_PER_SECOND})) DIV {MICROS_PER_SECOND}"
    )


def unix_seconds(timestamp: str) -> Column:
    """Return the seconds since the Unix epoch, rounded down."""
    return whole_seconds_between(timestamp_sql(EPOCH), timestamp)


def truncate_to_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return expr(
        f"timestampadd(HOUR, hour({timestamp}), CAST(date({timestamp}) AS TIMESTAMP_NTZ))"
    )


def format_timestamp(timestamp: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return expr(f"substring_index(CAST({timestamp} AS STRING), '.', 1)")


def _micros_between_sql(start: str, end: str) -> str:
    return f"((({end}) - ({start})) DIV INTERVAL 1 MICROSECOND)"
