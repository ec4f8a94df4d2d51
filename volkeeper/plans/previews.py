"""Read-only jobs that preview the inputs and actions of the next cycles."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from volkeeper.functions.times import as_utc
from volkeeper.operators import inventory, planning, reports, retention, tasks
from volkeeper.schemas import BLOCKS_NEW_TASK
from volkeeper.settings import DEFAULT_NOW, DEFAULTS, Settings
from volkeeper.sources.fleet import Tables


def opted_in_servers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the servers that have opted in to backups."""
    servers = Tables(spark, data_dir).servers.filter(inventory.opted_in(settings))
    return servers.select("instance_id", "project_id", "instance_name").distinct()


def attached_volumes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each server's attachments with their backup metadata, project and volume."""
    tables = Tables(spark, data_dir)
    return inventory.flatten_inventory(
        tables.servers, tables.projects, tables.volumes, settings
    )


def backup_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the volumes that the service protects, each with the server it is backed up for."""
    tables = Tables(spark, data_dir)
    return planning.get_candidate_volumes(
        tables.servers, tables.projects, tables.volumes, settings
    )


def open_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the planned and running tasks, which block new tasks for the same volumes."""
    return Tables(spark, data_dir).queue.filter(BLOCKS_NEW_TASK)


def observed_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each running task with its remote backup status and whether its project is listed."""
    tables = Tables(spark, data_dir)
    running_tasks = tasks.get_running_tasks(
        tables.queue, tables.projects, tables.remote
    )
    return running_tasks.select(
        "id", "backup_id", "project_id", "volume_id", "listed", "remote_status"
    )


def retention_effective(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Return each backup's effective cutoff (server override or default) and expired flag."""
    tables = Tables(spark, data_dir)
    with_cutoffs = tables.keyed_history.with_servers(
        retention.get_server_cutoffs(tables.servers, settings, now)
    )
    backups = retention.with_expired_flag(
        with_cutoffs, settings.retention.before(as_utc(now))
    )
    return backups.select("backup_id", "instance_id", "created_at", "cutoff", "expired")


def retention_plan(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Dry-run a retention cycle: return the action for each backup without requesting deletes."""
    tables = Tables(spark, data_dir)
    backups = retention.with_retention_status(
        tables.history, tables.servers, tables.remote, settings, now
    )
    actions = retention.with_retention_action(
        retention.with_pinned_flag(backups, tables.history), tables.projects
    )
    return actions.select("backup_id", "action")


def member_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each project's member email addresses with the number of role assignments for each."""
    tables = Tables(spark, data_dir)
    members = reports.get_member_emails(tables.roles, tables.users)
    return members.groupBy("project_id", "email").agg(expr("count(*) AS assignments"))


def reportable_projects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the projects that have tasks to report when reports are next due."""
    tables = Tables(spark, data_dir)
    members = reports.get_member_emails(tables.roles, tables.users)
    summaries = reports.build_project_summaries(
        tables.queue, tables.projects, tables.servers, members, settings
    )
    return summaries.select(
        "project_id", "project_name", "succeeded", "failed", "oldest", "receivers"
    )
