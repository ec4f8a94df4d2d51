"""Parsing and arithmetic for calendar durations such as ``1y2mon3w4d5h30min10s``.

Every unit is optional, but the order is fixed and at least one is required. Years and months are
applied first, as a single calendar offset clamped to the last day of a shorter month. The other
units are a fixed number of seconds.
"""

from __future__ import annotations

import calendar
import re
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

from volkeeper.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, timestamp_sql

# Units in the order they must appear: name -> (suffix, months, seconds).
UNITS = {
    "years": ("y", 12, 0),
    "months": ("mon", 1, 0),
    "weeks": ("w", 0, 7 * SECONDS_PER_DAY),
    "days": ("d", 0, SECONDS_PER_DAY),
    "hours": ("h", 0, SECONDS_PER_HOUR),
    "minutes": ("min", 0, 60),
    "seconds": ("s", 0, 1),
}

_DURATION_PATTERN = "(?=[0-9])" + "".join(
    f"(?:([0-9]+){suffix})?" for suffix, _, _ in UNITS.values()
)

# Exceeds the supported date range, but is small enough that arithmetic cannot overflow.
_MAX_YEARS = 10_000


@dataclass(frozen=True)
class Duration:
    """A calendar duration parsed from the settings."""

    months: int
    seconds: int

    @classmethod
    def parse(cls, text: str | None) -> Duration:
        """Parse a duration string, raising ``ValueError`` if it is invalid."""
        match = re.fullmatch(_DURATION_PATTERN, text or "")
        if match is None:
            expected_format = "".join(f"[N{suffix}]" for suffix, _, _ in UNITS.values())
            raise ValueError(
                f"{text!r} is not a duration of the form {expected_format}"
            )
        unit_counts = list(zip(map(int, match.groups("0")), UNITS.values()))
        return cls(
            months=sum(count * months for count, (_, months, _) in unit_counts),
            seconds=sum(count * seconds for count, (_, _, seconds) in unit_counts),
        )

    def after(self, timestamp: datetime) -> datetime:
        """Add this duration to ``timestamp``."""
        year, month = divmod(
            timestamp.year * 12 + timestamp.month - 1 + self.months, 12
        )
        day = min(timestamp.day, calendar.monthrange(year, month + 1)[1])
        return timestamp.replace(year, month + 1, day) + timedelta(seconds=self.seconds)

    def before(self, timestamp: datetime) -> datetime:
        """Subtract this duration from ``timestamp``; raise ``ValueError`` if before year 1."""
        try:
            return Duration(-self.months, -self.seconds).after(timestamp)
        except (OverflowError, ValueError) as error:
            raise ValueError(
                f"{self} reaches from {timestamp} back before year 1"
            ) from error

    def span(self) -> Column:
        """Return this duration as a ``struct<months, seconds>`` column, like :func:`span`."""
        return expr(
            f"named_struct('months', {self.months}L, 'seconds', {self.seconds}L)"
        )


def parse_unit_counts(text: str) -> Column:
    """Parse a duration string into a struct of counts per unit, or null if it is invalid.

    The counts are doubles, which accept any number of digits without overflow and are exact for
    every duration within the supported date range.
    """
    pattern = rf"r'\A{_DURATION_PATTERN}\z'"
    counts = ", ".join(
        f"try_cast('0' || regexp_extract({text}, {pattern}, {group}) AS DOUBLE) AS {unit}"
        for group, unit in enumerate(UNITS, start=1)
    )
    return expr(f"IF({text} RLIKE {pattern}, struct({counts}), NULL)")


def span(counts: str) -> Column:
    """Convert unit counts to ``struct<months, seconds>``, or null if they are out of range."""
    months = " + ".join(
        f"{counts}.{unit} * {n}" for unit, (_, n, _) in UNITS.items() if n
    )
    seconds = " + ".join(
        f"{counts}.{unit} * {n}" for unit, (_, _, n) in UNITS.items() if n
    )
    return expr(f"""
        IF({months} <= {_MAX_YEARS * 12} AND {seconds} <= {_MAX_YEARS * 366 * SECONDS_PER_DAY},
           named_struct('months', bigint({months}), 'seconds', bigint({seconds})),
           NULL)""")


def add_duration(timestamp: str, duration: str) -> Column:
    """Add a duration struct to a timestamp."""
    return expr(_shift_time_sql(timestamp, duration, "+"))


def subtract_duration(timestamp: str, duration: str) -> Column:
    """Subtract a duration struct from a timestamp; null if the result is before year 1."""
    shifted = _shift_time_sql(timestamp, duration, "-")
    return expr(f"IF({shifted} >= {timestamp_sql(datetime.min)}, {shifted}, NULL)")


def _shift_time_sql(timestamp: str, duration: str, sign: str) -> str:
    month_shifted = f"timestampadd(MONTH, {sign}{duration}.months, {timestamp})"
    return f"timestampadd(SECOND, {sign}{duration}.seconds, {month_shifted})"
