"""Data quality checks for misconfigured backup policies and inconsistent records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    exists,
    expr,
    lit,
    lower,
    map_contains_key,
    map_keys,
)

from volkeeper.functions.text import normalize_failure_reason
from volkeeper.functions.times import as_utc, timestamp_sql, whole_seconds_between
from volkeeper.operators.inventory import (
    explode_attachments,
    get_metadata_value,
    opted_in,
    with_listed_flag,
)
from volkeeper.operators.keyed import flag, lookup_join, explode_findings
from volkeeper.operators.permission import with_managed_flag
from volkeeper.operators.retention import with_parsed_duration
from volkeeper.schemas import CLAIMED, COMPLETED, FAILED, IS_FINISHED, IS_OPEN, RUNNING
from volkeeper.session import written
from volkeeper.settings import Settings


def audit_server_policies(
    servers: DataFrame, settings: Settings, now: datetime
) -> DataFrame:
    """Return one row per server and finding for backup metadata that is invalid or has no effect."""
    flag_key = settings.backup_metadata_key
    retention_key = settings.retention_metadata_key
    policy_columns = {
        "has_flag": _has_key(flag_key),
        "flag": lower(get_metadata_value(flag_key)),
        "opted_in": opted_in(settings),
        "has_retention": _has_key(retention_key),
        "duration": lower(get_metadata_value(retention_key)),
        "miscased": _has_miscased_key(flag_key) | _has_miscased_key(retention_key),
        "volumes": expr(
            "coalesce(array_size(array_distinct(array_compact(attached_volumes.id))), 0)"
        ),
    }
    policies = (
        servers.withColumns(policy_columns)
        .select("instance_id", "project_id", *policy_columns)
        .distinct()
    )
    checks = {
        "unclear_flag": "has_flag AND (flag IN ('true', 'false')) IS NOT TRUE",
        "key_case": "miscased",
        "bad_retention": "has_retention AND cutoff IS NULL",
        "retention_without_backup": "has_retention AND NOT opted_in",
        "no_volumes": "opted_in AND volumes = 0",
    }
    return explode_findings(with_parsed_duration(policies, now), checks).select(
        "instance_id", "finding", "project_id", "volumes"
    )


def _has_key(key: str | None) -> Column:
    return map_contains_key("metadata", key) if key else lit(False)


def _has_miscased_key(key: str | None) -> Column:
    if not key:
        return lit(False)
    return exists(
        map_keys("metadata"), lambda k: (k != key) & (lower(k) == key.lower())
    )


def find_shared_volumes(servers: DataFrame, settings: Settings) -> DataFrame:
    """Return volumes attached to several servers, flagging backup or retention conflicts."""
    retention = lower(get_metadata_value(settings.retention_metadata_key))
    policy_columns = {
        "wants_backup": opted_in(settings),
        "retention": coalesce(retention, lit(settings.retention_time)),
    }
    return (
        explode_attachments(servers.withColumns(policy_columns))
        .filter("volume_id IS NOT NULL")
        .select("volume_id", "instance_id", *policy_columns)
        .distinct()
        .groupBy("volume_id")
        .agg(
            expr("count(*) AS servers"),
            expr("count_if(wants_backup) AS opted_in"),
            expr("min(IF(wants_backup, instance_id, NULL)) AS owner_instance_id"),
            expr("count(DISTINCT retention) AS retention_texts"),
        )
        .filter("servers > 1")
        .selectExpr(
            "*", "opted_in NOT IN (0, servers) OR retention_texts > 1 AS conflict"
        )
    )


def audit_queue(
    queue: DataFrame, history: DataFrame, settings: Settings, now: datetime
) -> DataFrame:
    """Return one row per task and finding: duplicate, stuck, incomplete or inconsistent with history.

    A claimed task is stuck after a full service period, a running task after the cycle timeout.
    """
    oldest_open_tasks = (
        queue.filter(IS_OPEN)
        .groupBy("volume_id")
        .agg(expr("min(id) AS id"))
        .selectExpr("id", "true AS is_oldest")
    )
    timeout_cutoff = timestamp_sql(settings.cycle_timeout.before(as_utc(now)))
    checks = {
        "doubled": f"{IS_OPEN} AND volume_id IS NOT NULL AND is_oldest IS NULL",
        "stuck_claim": f"backup_status = {CLAIMED} AND idle_s >= {settings.backup_service_period}",
        "overdue": f"backup_status = {RUNNING} AND touched_at <= {timeout_cutoff}",
        "already_recorded": f"{IS_OPEN} AND managed",
        "not_recorded": f"backup_status = {COMPLETED} AND NOT managed",
        "incomplete": (
            f"project_id IS NULL OR volume_id IS NULL OR ({IS_OPEN} OR {IS_FINISHED}) IS NOT TRUE"
        ),
    }
    tasks = (
        with_managed_flag(queue, history)
        .join(oldest_open_tasks, "id", "left")
        .selectExpr("*", "coalesce(updated_at, created_at) AS touched_at")
        .withColumn("idle_s", whole_seconds_between("touched_at", timestamp_sql(now)))
    )
    return explode_findings(tasks, checks).select(
        "id", "finding", "volume_id", "backup_status", "idle_s"
    )


def group_failures_by_pattern(queue: DataFrame) -> DataFrame:
    """Aggregate failed tasks by normalized failure reason."""
    return (
        queue.filter(f"backup_status = {FAILED}")
        .withColumn("pattern", normalize_failure_reason("reason"))
        .groupBy("pattern")
        .agg(
            expr("count(*) AS tasks"),
            expr("count(DISTINCT volume_id) AS volumes"),
            expr("count(DISTINCT project_id) AS projects"),
            expr("min(created_at) AS first_seen"),
            expr("max(created_at) AS last_seen"),
        )
    )


def reconcile_backups(
    history: DataFrame, remote: DataFrame, queue: DataFrame, projects: DataFrame
) -> DataFrame:
    """Return the backups that differ between the history and the cloud, each with a ``finding``.

    Most backups match and are filtered out after the single large join, so only the mismatches go
    through the remaining lookups.
    """
    recorded_backups = history.selectExpr(
        "backup_id", "id AS history_id", "project_id", "volume_id", "backup_completed"
    )
    remote_backups = remote.selectExpr(
        "backup_id",
        "struct(project_id, volume_id) AS owner",
        "status AS remote_status",
        "size_gb",
    )
    conflict_expr = """
        CASE WHEN NOT struct(project_id, volume_id) <=> owner THEN 'owner_differs'
             WHEN backup_completed = 1 AND startswith(remote_status, 'error') THEN 'unusable'
             WHEN backup_completed = 0 THEN 'failed_leftover' END"""
    mismatches = (
        recorded_backups.join(remote_backups, "backup_id", "full")
        .selectExpr("*", f"{conflict_expr} AS conflict")
        .filter("history_id IS NULL OR owner IS NULL OR conflict IS NOT NULL")
    )
    mismatches = flag(
        with_listed_flag(mismatches, projects),
        queue.select("backup_id").distinct(),
        "queued",
    )
    return mismatches.selectExpr(
        "backup_id",
        """CASE WHEN history_id IS NULL THEN IF(queued, 'unrecorded', 'unmanaged')
                WHEN owner IS NULL THEN IF(listed, 'gone', 'unverifiable')
                ELSE conflict END AS finding""",
        "history_id",
        "remote_status",
        "size_gb",
    )


def find_quota_mismatches(projects: DataFrame, remote: DataFrame) -> DataFrame:
    """Return quotas whose ``in_use`` differs from the project's cloud usage, with the ``drift``."""
    actual_usage = remote.groupBy("project_id").agg(
        expr("sum(size_gb) AS held_gb"), expr("count(*) AS held_backups")
    )
    unpivot_expr = """
        stack(2, 'backup_gigabytes', backup_gigabytes.in_use, coalesce(held_gb, 0),
                 'backups', backups.in_use, coalesce(held_backups, 0))"""
    return (
        projects.join(actual_usage, "project_id", "left")
        .selectExpr("project_id", f"{unpivot_expr} AS (resource, in_use, held)")
        .filter("in_use <> held")
        .selectExpr("*", "in_use - held AS drift")
    )


def find_orphaned_backups(
    history: DataFrame,
    remote: DataFrame,
    projects: DataFrame,
    servers: DataFrame,
    volumes: DataFrame,
) -> DataFrame:
    """Return cloud backups whose project, volume or server is missing, or whose volume is detached.

    Each distinct owner is checked once, rather than once per backup.
    """
    owner_keys = ["project_id", "instance_id", "volume_id"]
    owners = with_listed_flag(history.select(*owner_keys).distinct(), projects)
    owners = flag(owners, volumes.select("volume_id"), "has_volume")
    owners = flag(owners, servers.select("instance_id").distinct(), "has_server")
    attachments = (
        explode_attachments(servers).select("instance_id", "volume_id").distinct()
    )
    invalid_owners = (
        flag(owners, attachments, "attached")
        .filter("NOT (listed AND has_volume AND attached)")
        .selectExpr(
            *owner_keys,
            """CASE WHEN project_id IS NULL OR instance_id IS NULL OR volume_id IS NULL
                         THEN 'owner_unknown'
                    WHEN NOT listed THEN 'project_gone'
                    WHEN NOT has_volume THEN 'volume_gone'
                    WHEN NOT has_server THEN 'server_gone'
                    ELSE 'detached' END AS cause""",
        )
    )
    return (
        lookup_join(
            history, written(invalid_owners), owner_keys, "inner", nulls_match=True
        )
        .join(remote.select("backup_id", "size_gb"), "backup_id")
        .select(
            "backup_id", "cause", "project_id", "volume_id", "created_at", "size_gb"
        )
    )
