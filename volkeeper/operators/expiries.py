"""Track when each volume is next due for a retention check.

A volume's backups need no action until the oldest backup from one of its servers has expired. An
*entry* holds a volume, a server and that backup's ``created_at``, and is partitioned by the
earliest day on which it can expire. A stale entry can come due too early but never too late, so
it is simply re-evaluated and replaced.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from volkeeper.functions.times import timestamp_sql
from volkeeper.operators.keyed import lookup_join, union_by_name
from volkeeper.operators.retention import parse_server_retentions
from volkeeper.schemas import IS_FULL
from volkeeper.settings import Settings

# Entries are scheduled at most this far ahead, which limits the partitions written per cycle.
HORIZON_DAYS = 64


def get_retention_overrides(
    servers: DataFrame, settings: Settings, now: datetime
) -> DataFrame:
    """Return the ``span`` and ``cutoff`` of each server with a valid retention override."""
    valid_overrides = parse_server_retentions(servers, settings, now).filter(
        "cutoff IS NOT NULL"
    )
    return valid_overrides.select("instance_id", "span", "cutoff")


def find_changed_servers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``instance_id`` of each server whose override was added, removed or changed.

    Both inputs are outputs of :func:`get_retention_overrides`.
    """
    override_counts = (
        union_by_name(before, after).groupBy("instance_id", "span").count()
    )
    return override_counts.filter("count = 1").select("instance_id").distinct()


def build_expiry_entries(*backup_dfs: DataFrame) -> DataFrame:
    """Build expiry entries from history rows or existing entries, skipping rows with no volume."""
    backups = union_by_name(
        *(df.select("volume_id", "instance_id", "created_at") for df in backup_dfs)
    )
    grouped = backups.filter("volume_id IS NOT NULL").groupBy(
        "volume_id", "instance_id"
    )
    return grouped.agg(F.min("created_at").alias("created_at"))


def find_chain_ends(backups: DataFrame) -> DataFrame:
    """Return each volume's ``chains_end``: its first full backup time from its latest ``cutoff`` on.

    No later backup has expired or can depend on an expired one.
    """
    first_unexpired_full = (
        f"min(created_at) FILTER (WHERE {IS_FULL} AND created_at >= cutoff)"
    )
    return backups.groupBy("volume_id").agg(
        expr(f"{first_unexpired_full} AS chains_end")
    )


def with_earliest_expiry_day(
    entries: DataFrame, overrides: DataFrame, settings: Settings, now: datetime
) -> DataFrame:
    """Add the earliest ``day`` on which each entry can expire, capped at the horizon.

    A cutoff subtracts months and then seconds, so this adds them in the reverse order.
    """
    plus_seconds = "timestampadd(SECOND, span.seconds, created_at)"
    expiry = f"date(timestampadd(MONTH, span.months, {plus_seconds}))"
    horizon = f"date({timestamp_sql(now)}) + {HORIZON_DAYS}"
    return (
        lookup_join(entries, overrides.select("instance_id", "span"), "instance_id")
        .withColumn("span", coalesce("span", settings.retention.span()))
        .selectExpr("* EXCEPT (span)", f"least({expiry}, {horizon}) AS day")
    )
