"""Find each server's latest restore point at which all volumes have backups close in time.

A backup *covers* the interval from its creation time to that time plus a tolerance. Each volume's
overlapping intervals are merged first, so their number is bounded by the time range rather than by
the number of backups. Only the merged intervals are replicated across servers that share a volume.
The last timestamp covered by all of a server's volumes selects a backup for each volume, and the
latest creation time among those backups is the restore point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from volkeeper.operators.inventory import explode_attachments
from volkeeper.operators.keyed import lookup_join, union_by_name
from volkeeper.operators.lineage import compute_restore_paths
from volkeeper.operators.ordered import Nearest, OrderedGroups, Total
from volkeeper.session import written


def get_restorable_backups(remote: DataFrame, history: DataFrame) -> DataFrame:
    """Return restorable backups that the service completed, with their ``path_gb``."""
    completed = history.filter("backup_completed = 1").select("backup_id").distinct()
    return (
        compute_restore_paths(remote)
        .filter("verdict = 'restorable'")
        .join(remote, "backup_id")
        .join(completed, "backup_id", "semi")
        .select("volume_id", "created_at", "backup_id", "path_gb")
    )


def build_restore_plan(
    servers: DataFrame, backups: DataFrame, tolerance: int
) -> DataFrame:
    """Return the server's ``restore_at`` and the backup to restore, per server and volume.

    Every volume of the server has a backup at most ``tolerance`` seconds before ``restore_at``.
    Ties on creation time are broken by the largest backup id.
    """
    attachments = (
        explode_attachments(servers)
        .select("instance_id", "volume_id")
        .dropna()
        .distinct()
    )
    attachments = written(attachments)
    backups = written(backups)
    latest_covered = _find_latest_restore_point(
        attachments, _get_coverage_bounds(backups, tolerance)
    )
    selected = written(
        _join_backups_as_of(
            lookup_join(attachments, latest_covered, "instance_id", "inner"), backups
        )
    )
    restore_points = selected.groupBy("instance_id").agg(
        F.max("created_at").alias("restore_at")
    )
    latest_backup_times = backups.groupBy("volume_id").agg(
        F.max("created_at").alias("newest_at")
    )
    plan = lookup_join(
        attachments.join(selected, attachments.columns, "left"),
        restore_points,
        "instance_id",
    )
    return lookup_join(plan, latest_backup_times, "volume_id").select(
        "instance_id", "volume_id", "restore_at", "backup_id", "path_gb", "newest_at"
    )


def _get_coverage_bounds(backups: DataFrame, tolerance: int) -> DataFrame:
    """Merge each volume's coverage intervals and return each one's start and end ``moment``."""
    intervals = backups.selectExpr(
        "*", f"timestampadd(SECOND, {tolerance:d}, created_at) AS until"
    )
    lag_lead_aggs = {
        "last_until": Nearest("until", inclusive=False),
        "next_at": Nearest("created_at", backward=True, inclusive=False),
    }
    bounds_sql = """
        stack(2, created_at, false, (created_at <= last_until) IS NOT TRUE,
                 until, true, (next_at <= until) IS NOT TRUE) AS (moment, is_last, is_end)"""
    by_volume = OrderedGroups(backups, "volume_id", "created_at", "backup_id")
    return (
        by_volume.scan(intervals, lag_lead_aggs)
        .selectExpr("volume_id", bounds_sql)
        .filter("is_end")
    )


def _find_latest_restore_point(attachments: DataFrame, bounds: DataFrame) -> DataFrame:
    """Find the last ``moment`` covered by all of a server's volumes, using a sweep line."""
    events = written(attachments.join(written(bounds), "volume_id"))
    by_server = OrderedGroups(events, "instance_id", "moment", "is_last", "volume_id")
    open_counts = by_server.scan(
        events, {"open": Total("IF(is_last, -1, 1)", inclusive=False)}
    )
    max_overlaps = open_counts.groupBy("instance_id").agg(
        expr("max(struct(open, moment)) AS peak")
    )
    return (
        max_overlaps.join(attachments.groupBy("instance_id").count(), "instance_id")
        .filter("peak.open = count")
        .select("instance_id", "peak.moment")
    )


def _join_backups_as_of(targets: DataFrame, backups: DataFrame) -> DataFrame:
    """As-of join each server and volume to the latest backup at or before its ``moment``."""
    timeline = written(
        union_by_name(
            backups.selectExpr("*", "created_at AS moment", "false AS is_asked"),
            targets.withColumn("is_asked", lit(True)),
        )
    )
    latest_backup = Nearest(
        "IF(is_asked, NULL, struct(created_at, backup_id, path_gb))"
    )
    sort_columns = "moment", "is_asked", "backup_id", "instance_id"
    forward_filled = OrderedGroups(timeline, "volume_id", *sort_columns).scan(
        timeline, {"latest": latest_backup}
    )
    return forward_filled.filter("is_asked").select(
        "instance_id", "volume_id", "latest.*"
    )
