"""Read-only jobs that explain scheduling decisions and detect inconsistencies."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from volkeeper.operators import audits, calls, history, permission, planning
from volkeeper.settings import DEFAULT_NOW, DEFAULTS, Settings
from volkeeper.sources.fleet import Tables


def backup_method(
    spark: SparkSession,
    data_dir: str,
    schedules: Sequence[tuple[int, int]] = ((0, 0), (1, 3600), (2, 1800), (4, 86_400)),
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Report per volume and (depth, minimum interval) whether a backup is due, and in what mode."""
    tables = Tables(spark, data_dir)
    history_parts = tables.keyed_history.parts_by_volume()
    return planning.evaluate_schedules(tables.volumes, history_parts, schedules, now)


def plan_skip_reasons(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Explain for every known volume why the next cycle will or will not back it up."""
    tables = Tables(spark, data_dir)
    return planning.get_skip_reasons(
        tables.servers,
        tables.projects,
        tables.volumes,
        tables.history,
        tables.queue,
        settings,
        now,
    )


def plan_quota_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which planned backups would exceed their project's quota if started in queue order."""
    tables = Tables(spark, data_dir)
    return planning.check_quotas(tables.queue, tables.volumes, tables.projects)


def server_policy_audit(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Find servers whose backup metadata is mistyped or has no effect."""
    return audits.audit_server_policies(Tables(spark, data_dir).servers, settings, now)


def multi_attach_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List volumes attached to multiple servers and flag backup or retention policy conflicts."""
    return audits.find_shared_volumes(Tables(spark, data_dir).servers, settings)


def method_rule_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find recorded backups whose full or incremental mode violates the depth rule."""
    find_violations = partial(
        history.depth_rule_departures, depth=settings.full_backup_depth
    )
    return Tables(spark, data_dir).keyed_history.per_volume(find_violations)


def queue_health(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Find tasks that are duplicated, stuck or inconsistent with the history."""
    tables = Tables(spark, data_dir)
    matching_history = tables.keyed_history.matching(tables.queue, "backup_id")
    return audits.audit_queue(tables.queue, matching_history, settings, now)


def history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the history with the cloud listing and return every mismatched backup."""
    tables = Tables(spark, data_dir)
    return audits.reconcile_backups(
        tables.history, tables.remote, tables.queue, tables.projects
    )


def orphaned_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List backups that still use storage although their project, server or volume is gone."""
    tables = Tables(spark, data_dir)
    return audits.find_orphaned_backups(
        tables.history, tables.remote, tables.projects, tables.servers, tables.volumes
    )


def leaked_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find backups that the service created but no longer tracks, so retention never removes them.

    This happens when a cancelled backup cannot be deleted, a task requests its backup twice, or a
    task is removed while its project is not listed.
    """
    tables = Tables(spark, data_dir)
    return calls.find_untracked_backups(
        tables.calls, tables.remote, tables.history, tables.queue
    )


def quota_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotas whose recorded usage does not match the backups in the cloud."""
    tables = Tables(spark, data_dir)
    return audits.find_quota_mismatches(tables.projects, tables.remote)


def failure_streaks(spark: SparkSession, data_dir: str, shortest: int = 2) -> DataFrame:
    """Find volumes with consecutive backup failures, and whether they recovered."""
    keyed_history = Tables(spark, data_dir).keyed_history
    return keyed_history.per_volume(partial(history.streaks, shortest=shortest))


def failure_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed tasks by failure reason pattern to show the impact of each error."""
    return audits.group_failures_by_pattern(Tables(spark, data_dir).queue)


def delete_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track delete calls across retention cycles to find backups whose deletion keeps failing."""
    tables = Tables(spark, data_dir)
    return calls.summarize_delete_attempts(tables.calls, tables.remote)


def call_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cloud API error rates and causes by hour and call type."""
    return calls.count_hourly_errors(Tables(spark, data_dir).calls)


def delete_request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which projects repeatedly try to delete managed backups or other projects' backups."""
    tables = Tables(spark, data_dir)
    matching_history = tables.keyed_history.matching(
        tables.delete_requests, "backup_id"
    )
    return permission.count_requests_by_caller(
        tables.delete_requests, matching_history, tables.remote
    )
