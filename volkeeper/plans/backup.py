"""Jobs that run the backup cycle, either end to end or one stage at a time."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from volkeeper.functions.times import as_utc, timestamp_sql
from volkeeper.operators import planning, tasks
from volkeeper.operators.calls import get_relevant_calls
from volkeeper.operators.keyed import union_by_name
from volkeeper.operators.numbering import with_new_ids
from volkeeper.plans.reporting import publish_reports
from volkeeper.schemas import (
    CLAIMED,
    CLOUD_CREATES,
    CLOUD_DELETES,
    HISTORY,
    IS_OPEN,
    PLANNED,
    QUEUE,
    RUNNING,
    HANDLED_REJECTIONS,
)
from volkeeper.session import written
from volkeeper.settings import DEFAULT_NOW, DEFAULTS, Settings
from volkeeper.sources.fleet import Tables, begin_job
from volkeeper.sources.history import History
from volkeeper.sources.store import Change, Store
from volkeeper.sources.task_queue import (
    read_active_tasks,
    read_closed_tasks,
    replace_active_tasks,
    replace_all_tasks,
)

POLL_SECONDS = 60

# Tables that persist a job's results in its version, so that a rerun returns the same output.
_TASKS = "tasks"
_NEW_TASKS = "planned_tasks"
_NEW_BACKUPS = "recorded_backups"
_POLLED_TASKS = "polled_tasks"
# Progress key that stores the timeout of the cycle the polled tasks belong to.
_POLLED_CYCLE = "polled_cycle"

_IS_PLANNED = f"backup_status = {PLANNED}"
_IS_CLAIMED = f"backup_status = {CLAIMED}"
_IS_RUNNING = f"backup_status = {RUNNING}"


def backup_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
    timeout_by_age: bool = False,
    ingested: bool = False,
) -> DataFrame:
    """Run the leader's cycle: plan, start, poll and time out tasks, then report and purge.

    Returns the final queue. ``old_id`` is null for the tasks planned in this cycle.

    A cycle ends at its timeout and cancels any task still running. With ``timeout_by_age``, tasks
    carry over to later cycles instead: each claimed or running task gets the full timeout from its
    last status change, and no other task is planned for its volume in the meantime.

    If the call log is ``ingested`` into the same store, replies are read from the store instead of
    the raw log. With the ``follow_polls`` setting, the cloud's backup listing is not read either.
    With ``report_spool``, reporting is left to ``deliver_reports``.
    """
    tables, change = begin_job(spark, data_dir, out_dir, "backup_cycle", now)
    if change.is_new:
        queue = union_by_name(
            tables.active_queue,
            _plan_tasks(tables, change, settings, now, timeout_by_age),
        )
        next_queue = _process_queue(
            queue, tables, change, settings, now, timeout_by_age, ingested
        )
        full_queue = union_by_name(
            read_closed_tasks(change.store, change.base), next_queue
        )
        remaining_tasks = full_queue
        if not settings.report_spool:
            remaining_tasks = publish_reports(full_queue, tables, change, settings, now)
        if remaining_tasks is full_queue:
            replace_active_tasks(change, next_queue)
        else:
            replace_all_tasks(change, remaining_tasks)
        change.commit()
    old_id = when(~_is_newly_added(change.read(_NEW_TASKS)), col("id")).alias("old_id")
    return change.read(QUEUE).select(
        old_id, "volume_id", "project_id", "backup_id", "backup_status", "incremental"
    )


def worker_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
    timeout_by_age: bool = False,
    ingested: bool = False,
) -> DataFrame:
    """Claim, start, poll and time out the queued tasks, without planning or reporting.

    Returns the updated queue. See :func:`backup_cycle` for the options. Finished tasks already
    processed by an earlier cycle are neither read nor written.
    """
    tables, change = begin_job(spark, data_dir, out_dir, "worker_cycle", now)
    if change.is_new:
        queue = tables.active_queue
        next_queue = _process_queue(
            queue, tables, change, settings, now, timeout_by_age, ingested
        )
        replace_active_tasks(change, next_queue)
        change.commit()
    return change.read(QUEUE).select(
        "id",
        "project_id",
        "volume_id",
        "backup_id",
        "backup_status",
        "incremental",
        "reason",
    )


def backup_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Queue a full or incremental task for every volume that needs a backup; return the tasks."""
    tables, change = begin_job(spark, data_dir, out_dir, "backup_plan", now)
    if change.is_new:
        change.append(QUEUE, _plan_tasks(tables, change, settings, now))
        change.commit()
    return change.read(_NEW_TASKS).drop("id", "created_at", "updated_at")


def backup_dispatch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Claim one planned task per volume and send its create request to the cloud.

    Returns each planned task with its action: ``create``, ``wait`` or ``drop``.
    """
    tables, change = begin_job(spark, data_dir, out_dir, "backup_dispatch", now)
    if change.is_new:
        planned_tasks = tasks.open_tasks(
            tables.active_queue.filter(_IS_PLANNED), tables.projects
        )
        claimed_tasks = tasks.claim_planned_tasks(planned_tasks, tables.active_queue)
        updated_tasks = change.record(
            _TASKS, tasks.drop_unstartable_tasks(claimed_tasks)
        )
        replace_active_tasks(
            change,
            tasks.build_next_queue(
                tables.active_queue, updated_tasks, _IS_PLANNED, now
            ),
        )
        change.send(
            CLOUD_CREATES,
            tasks.build_create_requests(updated_tasks.filter(_IS_CLAIMED), now),
        )
        change.commit()
    return (
        change.read(_TASKS)
        .withColumn("backup_name", tasks.backup_name(timestamp_sql(now)))
        .selectExpr(
            "id",
            "project_id",
            "volume_id",
            "decode(outcome, 'claimed', 'create', 'dropped', 'drop', outcome) AS action",
            "backup_status AS next_status",
            f"IF({_IS_CLAIMED}, backup_name, NULL) AS backup_name",
            f"IF({_IS_CLAIMED}, incremental IS TRUE, NULL) AS incremental",
        )
    )


def create_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    ingested: bool = False,
) -> DataFrame:
    """Start, replan or fail each claimed task based on the cloud's reply; return the outcomes."""
    tables, change = begin_job(spark, data_dir, out_dir, "create_results", now)
    if change.is_new:
        claimed_tasks = tasks.open_tasks(
            tables.active_queue.filter(_IS_CLAIMED), tables.projects
        )
        updated_tasks = change.record(
            _TASKS,
            tasks.start(claimed_tasks, _get_create_replies(tables, change, ingested)),
        )
        change.replace(
            HANDLED_REJECTIONS,
            tasks.get_handled_rejections(
                change.read(HANDLED_REJECTIONS), updated_tasks
            ),
        )
        replace_active_tasks(
            change,
            tasks.build_next_queue(
                tables.active_queue, updated_tasks, _IS_CLAIMED, now
            ),
        )
        change.commit()
    return change.read(_TASKS).select(
        "id", "outcome", "backup_status", "backup_id", "incremental", "reason"
    )


def wip_transition(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Complete, fail, keep or remove each running task based on its backup's status in the cloud.

    Finished backups are appended to the history, and delete requests are sent for the failed ones.
    A failed backup whose last delete request was rejected is not added to the history.
    """
    tables, change = begin_job(spark, data_dir, out_dir, "wip_transition", now)
    if change.is_new:
        running_tasks = tasks.with_delete_error(
            _get_running_tasks(tables), _get_delete_errors(tables)
        )
        _apply_task_outcomes(tasks.follow(running_tasks), tables, change, settings, now)
        change.commit()
    return change.read(_TASKS).selectExpr(
        "id",
        "backup_id",
        "outcome",
        "backup_status",
        "reason",
        f"""CASE WHEN outcome = 'completed' THEN {timestamp_sql(now)}
                 WHEN outcome = 'failed' AND delete_error IS NULL
                 THEN {timestamp_sql(now, settings.failed_backup_age)} END AS history_created_at""",
    )


def backup_polling(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Poll the running tasks against the call log at one-minute steps until the timeout at ``now``.

    Each poll commits the backups that have finished, and polling stops once no task is running.
    Tasks still running at the timeout are cancelled. Returns each task's outcome and decision time.
    A cycle with a later timeout runs all its polls, even at timestamps an earlier cycle covered.

    The log is read once for all polls. It is reread only if another job commits between two polls,
    since more tasks may be running by then.
    """
    store = Store(spark, out_dir)
    timeout = as_utc(now)
    poll_time = settings.cycle_timeout.before(timeout)
    calls = last_committed_version = None
    while True:
        step = f"{timeout.isoformat()} polled at {poll_time.isoformat()}"
        tables, change = begin_job(
            spark, data_dir, store.folder.root, "backup_polling", step
        )
        if change.is_new:
            if change.base.number != last_committed_version:
                running_tasks = tables.active_queue.filter(_IS_RUNNING)
                calls = get_relevant_calls(
                    tables.calls, running_tasks, poll_time, timeout, POLL_SECONDS
                )
                calls = written(calls)
            _apply_poll(tables, calls, change, settings, poll_time, timeout)
            change.commit()
            last_committed_version = change.version.number
        if (
            poll_time == timeout
            or read_active_tasks(store, change.version).filter(_IS_RUNNING).isEmpty()
        ):
            return change.read(_POLLED_TASKS)
        poll_time = min(poll_time + timedelta(seconds=POLL_SECONDS), timeout)


def _apply_poll(
    tables: Tables,
    calls: DataFrame,
    change: Change,
    settings: Settings,
    moment: datetime,
    timeout: datetime,
) -> None:
    """Add one poll's results to ``change``; at the timeout, cancel the running tasks instead."""
    running_tasks = tables.active_queue.filter(_IS_RUNNING)
    if moment < timeout:
        tasks_with_status = tasks.with_polled_status(running_tasks, calls, moment)
        transition = tasks.follow
    else:
        tasks_with_status = running_tasks.withColumn("remote_status", lit("creating"))
        transition = tasks.cancel
    delete_errors = tasks.get_delete_errors(running_tasks, calls)
    open_tasks = tasks.with_delete_error(
        tasks.open_tasks(tasks_with_status, tables.projects), delete_errors
    )
    updated_tasks = _apply_task_outcomes(
        transition(open_tasks), tables, change, settings, moment
    )
    finished_tasks = updated_tasks.filter("outcome <> 'running'").selectExpr(
        "id",
        "backup_id",
        "IF(outcome IN ('cancelled', 'delete_failed'), 'timed_out', outcome) AS outcome",
        "backup_status",
        f"{timestamp_sql(moment)} AS decided_at",
    )
    last_cycle = change.base.progress.get(_POLLED_CYCLE)
    is_same_cycle = change.advance(_POLLED_CYCLE, timeout) == (
        last_cycle and last_cycle.step
    )
    (change.append if is_same_cycle else change.replace)(_POLLED_TASKS, finished_tasks)


def cancel_overdue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
    cycle_start: datetime | None = None,
) -> DataFrame:
    """Cancel every running task if the cycle has timed out; return the outcomes.

    Before the timeout, nothing changes and the result is empty. Without ``cycle_start``, the cycle
    is assumed to have just timed out.
    """
    start_cutoff = settings.cycle_timeout.before(as_utc(now))
    tables, change = begin_job(spark, data_dir, out_dir, "cancel_overdue", now)
    updated_tasks = tasks.cancel(
        tasks.with_delete_error(_get_running_tasks(tables), _get_delete_errors(tables))
    )
    if as_utc(cycle_start or start_cutoff) > start_cutoff:
        updated_tasks = updated_tasks.filter("false")
    elif change.is_new:
        updated_tasks = change.record(_TASKS, updated_tasks)
        cancelled_tasks = updated_tasks.filter("outcome = 'cancelled'")
        replace_active_tasks(
            change,
            tasks.build_next_queue(
                tables.active_queue, updated_tasks, _IS_RUNNING, now
            ),
        )
        change.append(
            HISTORY, _build_history_rows(cancelled_tasks, change, settings, now)
        )
        change.send(CLOUD_DELETES, tasks.delete_requests(cancelled_tasks, now))
        change.commit()
    else:
        updated_tasks = change.read(_TASKS)
    backdated_sql = timestamp_sql(now, settings.failed_backup_age)
    return updated_tasks.selectExpr(
        "id",
        "backup_id",
        "outcome",
        "backup_status",
        "reason",
        f"IF(outcome = 'cancelled', {backdated_sql}, NULL) AS history_created_at",
    )


def record_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Record the backups of running tasks as of the timeout; return the history."""
    tables, change = begin_job(spark, data_dir, out_dir, "record_history", now)
    if change.is_new:
        updated_tasks = tasks.poll_and_cancel_running(
            _get_running_tasks(tables), _get_delete_errors(tables)
        )
        recordable_tasks = change.record(
            _TASKS, tasks.filter_recordable_tasks(updated_tasks)
        )
        history_rows = _build_history_rows(recordable_tasks, change, settings, now)
        change.append(HISTORY, change.record(_NEW_BACKUPS, history_rows))
        change.commit()
    is_new = _is_newly_added(change.read(_NEW_BACKUPS))
    return change.read(HISTORY).withColumn("is_new", is_new).drop("id", "updated_at")


def cycle_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Resume the tasks of an interrupted cycle, sending each outstanding request exactly once.

    The two steps share state only through the store, so this job can itself be interrupted between
    or during them and safely rerun. Returns the requests in the outboxes.
    """
    store = Store(spark, out_dir)
    store_claims(spark, data_dir, store.folder.root, now)
    resume_from_claims(spark, data_dir, store.folder.root, settings, now)
    create_requests = store.outbox(CLOUD_CREATES).selectExpr(
        "'create' AS kind", "volume_id AS target_id", "task_id", "project_id"
    )
    delete_requests = store.outbox(CLOUD_DELETES).selectExpr(
        "'delete' AS kind", "backup_id AS target_id", "task_id", "project_id"
    )
    return union_by_name(create_requests, delete_requests)


def store_claims(
    spark: SparkSession, data_dir: str, out_dir: str, now: datetime
) -> None:
    """Persist claims for the tasks that still need a create request (restart step 1)."""
    tables, change = begin_job(spark, data_dir, out_dir, "restart_claims", now)
    if change.is_new:
        open_tasks = tasks.open_tasks(tables.active_queue, tables.projects)
        updated_tasks = change.record(
            _TASKS, tasks.reclaim_tasks(open_tasks, _get_create_replies(tables, change))
        )
        replace_active_tasks(
            change,
            tasks.build_next_queue(tables.active_queue, updated_tasks, IS_OPEN, now),
        )
        change.commit()


def resume_from_claims(
    spark: SparkSession, data_dir: str, out_dir: str, settings: Settings, now: datetime
) -> None:
    """Send create requests for the stored claims and finalize running tasks (restart step 2)."""
    tables, change = begin_job(spark, data_dir, out_dir, "restart_requests", now)
    if change.is_new:
        store = change.store
        claimed_tasks = store.read(_TASKS, store.last_of("restart_claims")).filter(
            "outcome = 'claimed'"
        )
        create_requests = tasks.build_create_requests(claimed_tasks, now)
        sent_requests = store.outbox(CLOUD_CREATES)
        change.send(
            CLOUD_CREATES,
            create_requests.join(sent_requests, ["task_id", "incremental"], "anti"),
        )
        polled_tasks = tasks.poll_and_cancel_running(
            _get_running_tasks(tables), _get_delete_errors(tables)
        )
        _apply_task_outcomes(polled_tasks, tables, change, settings, now)
        change.commit()


def _plan_tasks(
    tables: Tables,
    change: Change,
    settings: Settings,
    now: datetime,
    skip_claimed_volumes: bool = False,
) -> DataFrame:
    """Plan new tasks, store them in ``change`` and return them."""
    candidate_volumes = planning.get_candidate_volumes(
        tables.servers, tables.projects, tables.volumes, settings
    )
    queue = tables.active_queue
    if skip_claimed_volumes:
        queue = queue.replace(CLAIMED, PLANNED, "backup_status")
    history_parts = tables.keyed_history.parts_by_volume()
    planned_tasks = planning.plan_new_tasks(
        candidate_volumes, history_parts, queue, settings, now
    )
    tasks_with_ids = with_new_ids(
        planned_tasks, tables.used_task_ids(), "volume_id"
    ).selectExpr(
        "*",
        f"{timestamp_sql(now)} AS created_at",
        "CAST(NULL AS TIMESTAMP_NTZ) AS updated_at",
    )
    stored_tasks = change.record(_NEW_TASKS, tasks_with_ids)
    tables.note_task_ids(_NEW_TASKS)
    return stored_tasks


def _get_running_tasks(tables: Tables) -> DataFrame:
    return tasks.get_running_tasks(tables.active_queue, tables.projects, tables.remote)


def _get_create_replies(
    tables: Tables, change: Change, ingested: bool = False
) -> DataFrame:
    calls = tables.calls_about(tables.active_queue, "create", ingested)
    return tasks.fresh_replies(
        tables.active_queue, calls, change.read(HANDLED_REJECTIONS)
    )


def _get_delete_errors(tables: Tables) -> DataFrame:
    return tasks.get_delete_errors(tables.active_queue, tables.calls)


def _build_history_rows(
    done: DataFrame, change: Change, settings: Settings, now: datetime
) -> DataFrame:
    existing_history = History(change.store, change.base).matching(
        done, "backup_id", often_few=True
    )
    return tasks.build_history_rows(
        done, existing_history, change.used_ids(HISTORY), settings, now
    )


def _process_queue(
    queue: DataFrame,
    tables: Tables,
    change: Change,
    settings: Settings,
    now: datetime,
    timeout_by_age: bool,
    ingested: bool,
) -> DataFrame:
    """Run all stages on a queue, add their writes to ``change``, and return the next queue."""
    claimed_tasks = tasks.claim_planned_tasks(
        tasks.open_tasks(queue, tables.projects), queue
    )
    started_tasks = change.record(
        _TASKS,
        tasks.start(claimed_tasks, _get_create_replies(tables, change, ingested)),
    )
    if settings.follow_polls:
        status_calls = tables.calls_about(started_tasks, "status", ingested)
        tasks_with_status = tasks.with_polled_status(started_tasks, status_calls)
    else:
        tasks_with_status = tasks.with_remote_status(started_tasks, tables.remote)
    delete_errors = tasks.get_delete_errors(
        started_tasks, tables.calls_about(started_tasks, "delete", ingested)
    )
    if timeout_by_age:
        deadline = settings.cycle_timeout.before(as_utc(now))
        polled_tasks = tasks.poll_and_expire_stale(
            tasks_with_status, delete_errors, deadline
        )
    else:
        polled_tasks = tasks.poll_and_cancel_running(tasks_with_status, delete_errors)
    updated_tasks = change.record(_TASKS, polled_tasks)
    change.replace(
        HANDLED_REJECTIONS,
        tasks.get_handled_rejections(change.read(HANDLED_REJECTIONS), updated_tasks),
    )
    tasks_to_dispatch = updated_tasks.filter(
        f"previous_status = {PLANNED} AND outcome = 'waiting'"
    )
    change.send(CLOUD_CREATES, tasks.build_create_requests(tasks_to_dispatch, now))
    _finalize_tasks(updated_tasks, change, settings, now)
    return tasks.build_next_queue(queue, updated_tasks, IS_OPEN, now)


def _apply_task_outcomes(
    polled_tasks: DataFrame,
    tables: Tables,
    change: Change,
    settings: Settings,
    now: datetime,
) -> DataFrame:
    """Store the running tasks' outcomes and add the resulting writes to ``change``."""
    updated_tasks = change.record(_TASKS, polled_tasks)
    replace_active_tasks(
        change,
        tasks.build_next_queue(tables.active_queue, updated_tasks, _IS_RUNNING, now),
    )
    _finalize_tasks(updated_tasks, change, settings, now)
    return updated_tasks


def _finalize_tasks(
    done: DataFrame, change: Change, settings: Settings, now: datetime
) -> None:
    change.append(
        HISTORY,
        _build_history_rows(tasks.filter_recordable_tasks(done), change, settings, now),
    )
    change.send(
        CLOUD_DELETES, tasks.delete_requests(done.filter(tasks.IS_ABANDONED), now)
    )


def _is_newly_added(new_rows: DataFrame) -> Column:
    """Return whether a row is in ``new_rows``, whose IDs are higher than all existing IDs."""
    return coalesce(col("id") >= new_rows.selectExpr("min(id)").scalar(), lit(False))
