"""Forecast each project's usage of its size quota.

The model has two components. Existing backups are deleted on the day their chain allows it. New
backups are created at last week's rate and have the same lifetime as the recent backups they are
modelled on. Usage therefore plateaus once deletions offset growth, which a linear trend would
miss.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from volkeeper.functions.quotas import RED_THRESHOLD
from volkeeper.functions.times import SECONDS_PER_DAY, seconds_between, timestamp_sql
from volkeeper.operators.keyed import union_by_name

_RATE_WINDOW_DAYS = 7
# Sizes in gigabytes are scaled by this factor so that every daily rate is an integer. Sums are
# then exact, and the day a quota turns red does not depend on summation order.
_RATE_DENOMINATOR = math.lcm(*range(1, _RATE_WINDOW_DAYS + 1))


def forecast_quota_usage(
    backups: DataFrame, projects: DataFrame, now: datetime
) -> DataFrame:
    """Forecast whether and when each project's size quota usage exceeds the red threshold.

    ``backups`` holds the history rows of backups in the cloud, with ``size_gb`` and release times.
    """
    quotas = projects.selectExpr(
        "project_id",
        "backup_gigabytes.limit AS quota_limit",
        "try_add(backup_gigabytes.in_use, backup_gigabytes.reserved) AS used_gb",
    )
    headroom = f"({RED_THRESHOLD}D * {_RATE_DENOMINATOR} * quota_limit - double(used_gb) * {_RATE_DENOMINATOR})"
    first_red_day = f"""
        CASE WHEN base + slope * first_day > {headroom} THEN first_day
             WHEN base + slope * last_day > {headroom} THEN int(({headroom} - base) / slope) + 1
             END"""
    growth = "base + greatest(slope * first_day, slope * last_day)"
    return (
        quotas.join(
            _build_linear_segments(_compute_daily_flows(backups, now), projects),
            "project_id",
        )
        .groupBy(*quotas.columns)
        .agg(
            expr(f"min_by(slope, first_day) / {_RATE_DENOMINATOR} AS daily_new_gb"),
            expr(f"used_gb + max({growth}) / {_RATE_DENOMINATOR} AS peak_gb"),
            expr(f"min({first_red_day}) FILTER (WHERE quota_limit > 0) AS days_to_red"),
        )
        .selectExpr(
            "*",
            f"date_add(date({timestamp_sql(now)}), days_to_red) AS red_on",
            """CASE WHEN quota_limit < 0 THEN 'unlimited'
                    WHEN quota_limit IS NULL OR quota_limit = 0 OR used_gb IS NULL THEN 'unknown'
                    WHEN days_to_red = 0 THEN 'red_now'
                    WHEN days_to_red > 0 THEN 'turns_red'
                    ELSE 'stays_below' END AS outlook""",
        )
    )


def _build_linear_segments(flows: DataFrame, projects: DataFrame) -> DataFrame:
    """Model each project's usage as piecewise linear, with a segment between consecutive flows.

    From ``first_day`` to ``last_day``, usage exceeds today's by ``base + slope * day``. It is
    constant after the last flow. The date range bounds the number of flows per project.
    """
    day_zero = projects.selectExpr(
        "project_id", "0 AS day", "0L AS leaving", "0L AS pace"
    )
    running_window = "OVER (PARTITION BY project_id ORDER BY day)"
    return union_by_name(day_zero, flows).selectExpr(
        "project_id",
        "day AS first_day",
        f"coalesce(lead(day) {running_window} - 1, day) AS last_day",
        f"double(sum(CAST(pace AS DECIMAL(19)) * day - leaving) {running_window}) AS base",
        f"double(sum(pace) OVER (PARTITION BY project_id) - sum(pace) {running_window}) AS slope",
    )


def _compute_daily_flows(backups: DataFrame, now: datetime) -> DataFrame:
    """Aggregate backups into at most one flow per project and future ``day``.

    In each flow, ``leaving`` is the size released on that day, and ``pace`` is the daily size of
    new backups with a lifetime of that many days.
    """
    durations = {
        "age": seconds_between("created_at", timestamp_sql(now)),
        "retained": seconds_between("created_at", "expires_at"),
        "stay": seconds_between("created_at", "releasable_at"),
    }

    def ceil_days_sql(seconds: str) -> str:
        return f"int(greatest(ceil(({seconds}) / {SECONDS_PER_DAY}), 1))"

    # Most backups past their retention are deleted, so the rate is estimated from newer ones.
    window_days = f"int(least(greatest(floor(retained / {SECONDS_PER_DAY}), 1), {_RATE_WINDOW_DAYS}))"
    return (
        backups.withColumns(durations)
        .selectExpr(
            "*",
            f"{window_days} AS window",
            f"coalesce(size_gb, 0L) * {_RATE_DENOMINATOR} AS size",
        )
        .selectExpr(
            "project_id",
            f"""inline(array(
                struct({ceil_days_sql("stay - age")} AS day, size AS leaving, 0L AS pace),
                struct({ceil_days_sql("stay")} AS day, 0L AS leaving,
                       IF(age >= 0 AND age < window * {SECONDS_PER_DAY}, size DIV window, 0) AS pace)))""",
        )
        .groupBy("project_id", "day")
        .agg(expr("sum(leaving) AS leaving"), expr("sum(pace) AS pace"))
    )
