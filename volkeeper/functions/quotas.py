"""Usage checks for ``struct<limit, in_use, reserved>`` quotas. A limit of -1 means unlimited."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Usage ratios above which a quota's status color changes.
RED_THRESHOLD = 0.8
YELLOW_THRESHOLD = 0.5


def usage_ratio(quota: str) -> Column:
    """Return the fraction of the limit in use or reserved; null if unknown or the limit is 0."""
    return expr(f"try_divide(double({quota}.in_use) + {quota}.reserved, {quota}.limit)")


def format_usage(quota: str) -> Column:
    """Format :func:`usage_ratio` to four places. Decimal division rounds exact ties correctly."""
    allocated = (
        f"CAST({quota}.in_use AS DECIMAL(19)) + CAST({quota}.reserved AS DECIMAL(19))"
    )
    return expr(
        f"string(round(try_divide({allocated}, CAST({quota}.limit AS DECIMAL(19))), 4))"
    )


def usage_color(ratio: str) -> Column:
    """Map a usage ratio to RED, YELLOW or GREEN, or to GREY if it is null."""
    return expr(f"""
        CASE WHEN {ratio} IS NULL THEN 'GREY'
             WHEN {ratio} > {RED_THRESHOLD} THEN 'RED'
             WHEN {ratio} > {YELLOW_THRESHOLD} THEN 'YELLOW'
             ELSE 'GREEN' END""")


def exceeds_quota(quota: str, amount: str) -> Column:
    """Check whether adding ``amount`` would exceed the limit; false if it is null or negative."""
    allocated = f"CAST(coalesce({quota}.in_use, 0) AS DECIMAL(19)) + coalesce({quota}.reserved, 0)"
    return expr(
        f"({quota}.limit >= 0 AND {allocated} + {amount} > {quota}.limit) IS TRUE"
    )
