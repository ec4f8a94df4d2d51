"""Task state transitions: claim, start, poll and, if needed, cancel.

Each stage takes open tasks and returns all of them with their next state, so stages chain into one
query plan. A stage records the transition it applied in ``outcome``. A null ``backup_status`` marks
a task for removal from the queue. The functions at the end of the module turn the result into the
next queue, new history rows and cloud requests.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, substring, when

from volkeeper.functions.text import render_template
from volkeeper.functions.times import timestamp_literal, timestamp_sql, unix_seconds
from volkeeper.operators import calls as call_log
from volkeeper.operators.inventory import with_listed_flag
from volkeeper.operators.keyed import (
    first_row_per_key,
    lookup_join,
    prefilter_by_keys,
    union_by_name,
)
from volkeeper.operators.numbering import with_new_ids
from volkeeper.schemas import (
    CLAIMED,
    COLUMNS,
    COMPLETED,
    FAILED,
    HAS_NO_BACKUP,
    HISTORY,
    IS_OPEN,
    NO_BACKUP,
    PLANNED,
    QUEUE,
    MAX_REASON_LENGTH,
    RUNNING,
)
from volkeeper.settings import Settings

# Template for cloud backup names, and the maximum name length the cloud accepts.
_BACKUP_NAME_TEMPLATE = "{instance_name}_{volume_name}_{seconds}"
_MAX_BACKUP_NAME_LENGTH = 255

# Failure reasons shown to tenants in their reports.
_CREATE_FAILED_MESSAGE = (
    "Backup (name: {name}) creation for the volume {volume_id} failed. {reply.error}"
)
_PREFAILED_MESSAGE = "The backup creation for the volume {volume_id} was prefailed."
_ERROR_STATUS_MESSAGE = "The status of backup for the volume {volume_id} is error."
_NO_REPLY_MESSAGE = (
    "The backup creation for the volume {volume_id} got no reply in time."
)
_CANCELLED_MESSAGE = "Cancel backup {backup_id} because of timeout."
_DELETE_FAILED_MESSAGE = (
    "Backup {backup_id} deletion failed. Need delete manually: {delete_error}"
)

# Matches failed tasks whose backup still exists in the cloud.
IS_ABANDONED = (
    f"(backup_status = {FAILED} AND remote_status IS NOT NULL AND NOT {HAS_NO_BACKUP})"
)


def open_tasks(queue: DataFrame, projects: DataFrame) -> DataFrame:
    """Return the planned, claimed and running tasks with the columns the stages need."""
    tasks = queue.filter(IS_OPEN).selectExpr(
        "*", "backup_status AS previous_status", "string(NULL) AS outcome"
    )
    return with_listed_flag(tasks, projects)


def get_running_tasks(
    queue: DataFrame, projects: DataFrame, remote_backups: DataFrame
) -> DataFrame:
    """Return the running subset of :func:`open_tasks`, with ``remote_status`` added."""
    running_tasks = queue.filter(f"backup_status = {RUNNING}")
    return open_tasks(with_remote_status(running_tasks, remote_backups), projects)


def claim_planned_tasks(tasks: DataFrame, queue: DataFrame) -> DataFrame:
    """Claim each volume's oldest planned task in ``queue``; its other planned tasks wait."""
    oldest_tasks = (
        queue.filter(f"backup_status = {PLANNED}")
        .groupBy("volume_id")
        .agg(expr("min(id) AS id"))
        .selectExpr("id", "true AS is_oldest")
    )
    outcome_sql = "IF(is_oldest OR volume_id IS NULL, 'claimed', 'wait')"
    updates = {"claimed": {"backup_status": CLAIMED}}
    return _apply_transition(
        tasks.join(oldest_tasks, "id", "left"), PLANNED, outcome_sql, updates
    ).drop("is_oldest")


def drop_unstartable_tasks(tasks: DataFrame) -> DataFrame:
    """Drop claimed tasks that already have a backup ID or whose project is not listed."""
    outcome_sql = f"IF({HAS_NO_BACKUP} AND listed, NULL, 'dropped')"
    return _apply_transition(
        tasks, CLAIMED, outcome_sql, {"dropped": {"backup_status": None}}
    )


def fresh_replies(
    queue: DataFrame, calls: DataFrame, handled_rejections: DataFrame
) -> DataFrame:
    """Return each unstarted task's latest create reply, excluding :func:`get_handled_rejections`."""
    unstarted_tasks = queue.filter(f"backup_status IN ({PLANNED}, {CLAIMED})")
    return call_log.get_latest_create_replies(calls, unstarted_tasks).join(
        handled_rejections, ["id", "reply_id"], "anti"
    )


def get_handled_rejections(
    previous_rejections: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Return the rejections that triggered a fallback to a full backup, kept until the task closes.

    Such a rejection remains the task's latest reply until its new request is answered. Reprocessing
    it would replan the task in every cycle, and the full backup would never be requested.
    """
    closed_tasks = tasks.filter(f"({IS_OPEN}) IS NOT TRUE")
    new_rejections = tasks.filter("outcome = 'retry_full'").select("id", "reply_id")
    return union_by_name(
        previous_rejections.join(closed_tasks, "id", "anti"), new_rejections
    )


def start(tasks: DataFrame, replies: DataFrame) -> DataFrame:
    """Apply the create replies from :func:`fresh_replies` to the claimed tasks.

    An incremental backup that has no parent in the cloud is replanned as a full backup.
    """
    outcome_sql = """
        CASE WHEN reply IS NULL THEN 'waiting'
             WHEN reply.error IS NULL THEN 'started'
             WHEN reply.lacks_parent THEN 'retry_full'
             ELSE 'failed' END"""
    reason = render_template(_CREATE_FAILED_MESSAGE, name=backup_name("reply.ts"))
    updates = {
        "started": {
            "backup_status": RUNNING,
            "backup_id": expr(f"coalesce(reply.backup_id, '{NO_BACKUP}')"),
        },
        "retry_full": {"backup_status": PLANNED, "incremental": False},
        "failed": {
            "backup_status": FAILED,
            "reason": substring(reason, 1, MAX_REASON_LENGTH),
        },
    }
    tasks_with_replies = drop_unstartable_tasks(tasks).join(replies, "id", "left")
    return _apply_transition(tasks_with_replies, CLAIMED, outcome_sql, updates).drop(
        "reply"
    )


def with_remote_status(tasks: DataFrame, remote_backups: DataFrame) -> DataFrame:
    """Add the ``remote_status`` of each running task's backup, or null if it is not in the cloud.

    The cloud listing is prefiltered at scan time by the backup IDs of the stored ``tasks``, so few
    unrelated rows are shuffled at any scale. A skewed backup ID shared by many tasks is split as
    usual.
    """
    running_tasks = tasks.filter(f"backup_status = {RUNNING}").select("id", "backup_id")
    candidate_backups = prefilter_by_keys(remote_backups, running_tasks, "backup_id")
    statuses = running_tasks.join(candidate_backups, "backup_id").selectExpr(
        "id", "status AS remote_status"
    )
    return tasks.join(statuses, "id", "left")


def with_polled_status(
    tasks: DataFrame, calls: DataFrame, now: datetime = datetime.max
) -> DataFrame:
    """Add ``remote_status`` from the latest poll up to ``now``, or ``creating`` if never polled."""
    return lookup_join(
        tasks, call_log.get_latest_poll_statuses(calls, tasks, now), "backup_id"
    ).selectExpr(
        "* EXCEPT (status, gone)",
        "IF(gone, NULL, coalesce(status, 'creating')) AS remote_status",
    )


def get_delete_errors(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the latest ``delete_error`` for running tasks' backups the cloud refused to delete."""
    return call_log.find_failed_deletes(
        calls, queue.filter(f"backup_status = {RUNNING}")
    )


def with_delete_error(tasks: DataFrame, delete_errors: DataFrame) -> DataFrame:
    """Add the ``delete_error`` column from :func:`get_delete_errors`."""
    return lookup_join(tasks, delete_errors, "backup_id")


def follow(tasks: DataFrame) -> DataFrame:
    """Complete, fail, keep or remove each running task based on its ``remote_status``."""
    outcome_sql = f"""
        CASE WHEN {HAS_NO_BACKUP} THEN 'prefailed'
             WHEN NOT listed OR remote_status IS NULL THEN 'removed'
             WHEN remote_status = 'error' THEN 'failed'
             WHEN remote_status = 'creating' THEN 'running'
             ELSE 'completed' END"""
    updates = {
        "prefailed": {
            "backup_status": FAILED,
            "reason": render_template(_PREFAILED_MESSAGE),
        },
        "removed": {"backup_status": None},
        "failed": {
            "backup_status": FAILED,
            "reason": render_template(_ERROR_STATUS_MESSAGE),
        },
        "completed": {"backup_status": COMPLETED},
    }
    return _apply_transition(tasks, RUNNING, outcome_sql, updates)


def cancel(tasks: DataFrame, overdue: str = "true") -> DataFrame:
    """Cancel the ``overdue`` running tasks. Requires ``remote_status`` and ``delete_error``."""
    outcome_sql = f"""
        CASE WHEN NOT {overdue} THEN NULL
             WHEN NOT listed OR remote_status IS NULL THEN 'removed'
             WHEN delete_error IS NOT NULL THEN 'delete_failed'
             ELSE 'cancelled' END"""
    updates = {
        "removed": {"backup_status": None, "reason": None},
        "delete_failed": {
            "backup_status": FAILED,
            "reason": render_template(_DELETE_FAILED_MESSAGE),
        },
        "cancelled": {
            "backup_status": FAILED,
            "reason": render_template(_CANCELLED_MESSAGE),
        },
    }
    return _apply_transition(tasks, RUNNING, outcome_sql, updates)


def poll_and_cancel_running(tasks: DataFrame, delete_errors: DataFrame) -> DataFrame:
    """Update running tasks with :func:`follow`, then :func:`cancel` those still running."""
    return cancel(follow(with_delete_error(tasks, delete_errors)))


def poll_and_expire_stale(
    tasks: DataFrame, delete_errors: DataFrame, deadline: datetime
) -> DataFrame:
    """Update running tasks with :func:`follow`, and expire only tasks whose status has not changed
    since ``deadline``: running tasks are cancelled and claimed tasks fail.

    Until a task expires, a backup missing from the cloud listing is assumed to be in progress.
    """
    overdue_sql = f"""backup_status <=> previous_status
        AND coalesce(updated_at, created_at) <= {timestamp_sql(deadline)}"""
    remote_status_sql = "coalesce(remote_status, IF(overdue, NULL, 'creating'))"
    flagged_tasks = (
        with_delete_error(tasks, delete_errors)
        .withColumn("overdue", expr(overdue_sql))
        .withColumn("remote_status", expr(remote_status_sql))
    )
    updates = {
        "unanswered": {
            "backup_status": FAILED,
            "reason": render_template(_NO_REPLY_MESSAGE),
        }
    }
    updated_tasks = cancel(follow(flagged_tasks), "overdue")
    return _apply_transition(
        updated_tasks, CLAIMED, "IF(overdue, 'unanswered', NULL)", updates
    ).drop("overdue")


def reclaim_tasks(tasks: DataFrame, replies: DataFrame) -> DataFrame:
    """On restart, claim each volume's oldest task that still needs a create request.

    Both planned tasks and tasks claimed before the interruption are eligible.
    """
    tasks_to_claim = (
        tasks.filter(
            f"backup_status IN ({PLANNED}, {CLAIMED}) AND listed AND {HAS_NO_BACKUP}"
        )
        .filter("volume_id IS NOT NULL")
        .join(replies.select("id"), "id", "anti")
        .groupBy("volume_id")
        .agg(expr("min(id) AS id"))
        .selectExpr("id", "true AS is_owed")
    )
    column_updates = {
        "backup_status": expr(f"IF(is_owed, {CLAIMED}, backup_status)"),
        "outcome": expr("IF(is_owed, 'claimed', outcome)"),
    }
    return (
        tasks.join(tasks_to_claim, "id", "left")
        .withColumns(column_updates)
        .drop("is_owed")
    )


def _apply_transition(
    tasks: DataFrame,
    from_status: int,
    outcome_sql: str,
    updates: dict[str, dict[str, object]],
) -> DataFrame:
    """Evaluate ``outcome_sql`` for tasks in ``from_status`` and apply each outcome's updates."""
    new_outcome = col("_decided")
    column_updates = {"outcome": coalesce(new_outcome, "outcome")}
    for outcome, values in updates.items():
        condition = new_outcome == outcome
        for column, value in values.items():
            fallback = (
                column_updates[column] if column in column_updates else expr(column)
            )
            column_updates[column] = when(condition, value).otherwise(fallback)
    return (
        tasks.selectExpr(
            "*", f"IF(backup_status = {from_status}, {outcome_sql}, NULL) AS _decided"
        )
        .withColumns(column_updates)
        .drop("_decided")
    )


def backup_name(request_time_sql: str) -> Column:
    """Build the name of a task's backup from a SQL expression for its request time."""
    return substring(
        render_template(_BACKUP_NAME_TEMPLATE, seconds=unix_seconds(request_time_sql)),
        1,
        _MAX_BACKUP_NAME_LENGTH,
    )


def build_next_queue(
    queue: DataFrame, tasks: DataFrame, replace_where: str, now: datetime
) -> DataFrame:
    """Return the queue with rows matching ``replace_where`` replaced by the updated ``tasks``."""
    status_changed = (
        "backup_status <> previous_status OR outcome IN ('claimed', 'retry_full')"
    )
    retained_tasks = tasks.filter("backup_status IS NOT NULL").withColumn(
        "updated_at", expr(f"IF({status_changed}, {timestamp_sql(now)}, updated_at)")
    )
    return union_by_name(
        queue.filter(f"({replace_where}) IS NOT TRUE"),
        retained_tasks.select(*COLUMNS[QUEUE]),
    )


def build_create_requests(tasks: DataFrame, now: datetime) -> DataFrame:
    """Build one backup create request per task."""
    return tasks.withColumn("backup_name", backup_name(timestamp_sql(now))).selectExpr(
        "id AS task_id",
        "project_id",
        "volume_id",
        "backup_name",
        "incremental IS TRUE AS incremental",
        f"{timestamp_sql(now)} AS requested_at",
    )


def delete_requests(tasks: DataFrame, now: datetime) -> DataFrame:
    """Build delete requests for the tasks' backups, deduplicated by ``backup_id``."""
    requests = tasks.selectExpr(
        "backup_id", "id AS task_id", "project_id", "instance_id", "outcome AS cause"
    )
    return first_row_per_key(requests, "backup_id", "task_id").withColumn(
        "requested_at", timestamp_literal(now)
    )


def build_history_rows(
    tasks: DataFrame,
    existing_history: DataFrame,
    used_ids: DataFrame,
    settings: Settings,
    now: datetime,
) -> DataFrame:
    """Build history rows for finished tasks, skipping backups already in ``existing_history``.

    Failed backups are backdated so that retention soon checks whether the cloud has deleted them.
    """
    is_completed = f"backup_status = {COMPLETED}"
    backdated_sql = timestamp_sql(now, settings.failed_backup_age)
    history_rows = tasks.selectExpr(
        "id",
        "backup_id",
        "project_id",
        "volume_id",
        "instance_id",
        f"int({is_completed}) AS backup_completed",
        "incremental",
        f"IF({is_completed}, {timestamp_sql(now)}, {backdated_sql}) AS created_at",
        "CAST(NULL AS TIMESTAMP_NTZ) AS updated_at",
    )
    new_rows = first_row_per_key(history_rows, "backup_id", "id").join(
        existing_history, "backup_id", "anti"
    )
    return with_new_ids(new_rows, used_ids, "backup_id").select(*COLUMNS[HISTORY])


def filter_recordable_tasks(tasks: DataFrame) -> DataFrame:
    """Return the polled tasks that get a history row. Requires :func:`with_delete_error`.

    Backups that the cloud refused to delete are excluded and left for manual cleanup.
    """
    return tasks.filter(
        f"backup_status = {COMPLETED} OR ({IS_ABANDONED} AND delete_error IS NULL)"
    )
