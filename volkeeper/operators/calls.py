"""Derive task and backup state from the cloud API call log.

Calls are ordered by event time (``ts``, then ``event_id``), never by ingestion time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, lit, struct

from volkeeper.functions.durations import Duration, add_duration
from volkeeper.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    truncate_to_hour,
    micros_between,
    timestamp_sql,
)
from volkeeper.operators.keyed import (
    flag,
    last_row_per_key,
    lookup_join,
    filter_by_keys,
    union_by_name,
)
from volkeeper.operators.ordered import Greatest, OrderedGroups
from volkeeper.schemas import HAS_NO_BACKUP, IS_OPEN
from volkeeper.session import written

IS_CREATE = "kind = 'create'"
IS_POLL = "kind = 'status'"
IS_DELETE = "kind = 'delete'"
# A final poll returned a terminal status. A closing poll returned a terminal status or a 404.
IS_FINAL_POLL = f"({IS_POLL} AND status <> 'creating')"
IS_CLOSING_POLL = f"({IS_POLL} AND (http_status = 404 OR status <> 'creating'))"
# A successful poll, i.e. one that returned any status or a 404.
IS_ANSWERED_POLL = f"({IS_POLL} AND (http_status = 404 OR status IS NOT NULL))"

# The two cloud API error messages that the service handles specifically.
NO_PARENT_ERROR = "No backups available to do an incremental backup"
HAS_CHILDREN_ERROR = "Incremental backups exist for this backup"
# Maximum length of an error message quoted in a task's reason, in code points.
QUOTED_ERROR_LENGTH = 64

# Offsets from the minimum timestamp are never negative, so integer division rounds them down.
_MIN_TIMESTAMP = timestamp_sql(datetime.min)
_HOUR_MICROS = SECONDS_PER_HOUR * MICROS_PER_SECOND


def first_call_sql(condition: str, *columns: str) -> str:
    """Build a SQL aggregate for ``ts``, ``event_id`` and ``columns`` of the first matching call."""
    return f"min(struct({', '.join(['ts', 'event_id', *columns])})) FILTER (WHERE {condition})"


def get_latest_create_replies(calls: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return the latest ``reply`` to each task's create request, with its ``reply_id``."""
    replies = calls.filter(f"{IS_CREATE} AND task_id IS NOT NULL").selectExpr(
        "task_id AS id",
        "ts",
        "event_id",
        "backup_id",
        f"left(error, {QUOTED_ERROR_LENGTH}) AS error",
        f"contains(error, '{NO_PARENT_ERROR}') AS lacks_parent",
    )
    return last_row_per_key(
        filter_by_keys(replies, tasks, "id"), "id", "ts", "event_id"
    ).selectExpr(
        "id",
        "event_id AS reply_id",
        "struct(ts, backup_id, error, lacks_parent) AS reply",
    )


def find_failed_deletes(calls: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return the tasks' backups whose latest delete call failed, with the ``delete_error``."""
    deletes = calls.filter(f"{IS_DELETE} AND backup_id IS NOT NULL").selectExpr(
        "backup_id",
        "ts",
        "event_id",
        f"left(error, {QUOTED_ERROR_LENGTH}) AS delete_error",
    )
    latest = last_row_per_key(
        filter_by_keys(deletes, tasks, "backup_id"), "backup_id", "ts", "event_id"
    )
    return latest.filter("delete_error IS NOT NULL").select("backup_id", "delete_error")


def get_latest_poll_statuses(
    calls: DataFrame, tasks: DataFrame, now: datetime
) -> DataFrame:
    """Return the latest polled ``status`` and ``gone`` flag of each task's backup as of ``now``."""
    polls = calls.filter(
        f"{IS_ANSWERED_POLL} AND ts <= {timestamp_sql(now)}"
    ).selectExpr("backup_id", "ts", "event_id", "status", "http_status <=> 404 AS gone")
    latest = last_row_per_key(
        filter_by_keys(polls, tasks, "backup_id"), "backup_id", "ts", "event_id"
    )
    return latest.select("backup_id", "status", "gone")


def get_relevant_calls(
    calls: DataFrame,
    tasks: DataFrame,
    start: datetime,
    end: datetime,
    interval_seconds: int,
) -> DataFrame:
    """Return the calls needed to poll tasks every ``interval_seconds`` from ``start`` to ``end``.

    For each task's backup, keep the latest delete call and the latest successful poll per polling
    interval. :func:`get_latest_poll_statuses` at those poll times, and :func:`find_failed_deletes`,
    return the same results on this subset as on the full log.
    """
    interval_micros = interval_seconds * MICROS_PER_SECOND
    relevant_calls = (
        calls.filter(
            f"{IS_DELETE} OR {IS_ANSWERED_POLL} AND ts <= {timestamp_sql(end)}"
        )
        .withColumn("elapsed", micros_between(timestamp_sql(start), "ts"))
        .selectExpr(
            "backup_id",
            "kind",
            f"IF({IS_POLL} AND elapsed > 0, (elapsed - 1) DIV {interval_micros} + 1, 0) AS first_poll",
            f"""struct(ts, event_id, http_status, status,
                       left(error, {QUOTED_ERROR_LENGTH}) AS error) AS reply""",
        )
    )
    return (
        filter_by_keys(relevant_calls, tasks, "backup_id")
        .groupBy("backup_id", "kind", "first_poll")
        .agg(F.max("reply").alias("reply"))
        .select("backup_id", "kind", "reply.*")
    )


def summarize_delete_attempts(calls: DataFrame, remote_backups: DataFrame) -> DataFrame:
    """Return delete attempt counts, failure counts and the current deletion state per backup."""
    attempts = (
        calls.filter(f"{IS_DELETE} AND backup_id IS NOT NULL")
        .selectExpr(
            "backup_id",
            "ts",
            "event_id",
            "error IS NOT NULL AS refused",
            f"contains(error, '{HAS_CHILDREN_ERROR}') AS has_children",
        )
        .distinct()
        .groupBy("backup_id")
        .agg(
            expr("count(*) AS attempts"),
            expr("count_if(has_children) AS blocked"),
            expr("count_if(NOT has_children) AS other_errors"),
            expr("min(ts) AS first_at"),
            expr("max(struct(ts, event_id, refused)) AS latest"),
        )
    )
    existing_backups = remote_backups.selectExpr("backup_id", "true AS held")
    return attempts.join(existing_backups, "backup_id", "left").selectExpr(
        "* EXCEPT (latest, held)",
        "latest.ts AS last_at",
        """CASE WHEN held IS NULL THEN 'gone'
                WHEN latest.refused THEN 'refused'
                ELSE 'accepted' END AS state""",
    )


def find_untracked_backups(
    calls: DataFrame, remote_backups: DataFrame, history: DataFrame, queue: DataFrame
) -> DataFrame:
    """Return backups created by the service that exist in the cloud but will never be recorded.

    They have no history row, and no open task references them or is awaiting their create reply.
    """
    created = calls.filter(f"{IS_CREATE} AND backup_id IS NOT NULL").select(
        "backup_id", "task_id"
    )
    unrecorded = created.distinct().join(history, "backup_id", "anti")
    open_tasks = queue.filter(IS_OPEN)
    return (
        flag(
            unrecorded,
            open_tasks.filter(HAS_NO_BACKUP).selectExpr("id AS task_id"),
            "awaited",
        )
        .groupBy("backup_id")
        .agg(expr("any(awaited) AS awaited"), expr("min(task_id) AS task_id"))
        .filter("NOT awaited")
        .join(open_tasks.select("backup_id").distinct(), "backup_id", "anti")
        .join(remote_backups, "backup_id")
        .drop("awaited", "parent_id")
    )


def count_hourly_errors(calls: DataFrame) -> DataFrame:
    """Count failed calls per hour and call kind, broken down by error category.

    Unanswered calls and server errors are retryable, unauthorized calls need a new session or more
    permissions, and the rest were rejected because of the request itself.
    """
    error_conditions = {
        "unanswered": "http_status IS NULL",
        "unauthorized": "http_status IN (401, 403)",
        "server_errors": "http_status >= 500",
        "refused": "http_status < 500 AND http_status NOT IN (401, 403)",
    }
    return (
        calls.selectExpr(
            "event_id", "ts", "kind", "http_status", "error IS NOT NULL AS has_error"
        )
        .distinct()
        .groupBy(truncate_to_hour("ts").alias("hour_start"), "kind")
        .agg(
            expr("count(*) AS calls"),
            expr("count_if(has_error) AS failed"),
            *(
                expr(f"count_if(has_error AND {condition}) AS {name}")
                for name, condition in error_conditions.items()
            ),
        )
        .selectExpr("*", "failed / calls AS error_rate")
    )


def build_backup_runs(calls: DataFrame) -> DataFrame:
    """Return one row per started backup, with its first create call and the run's outcome.

    ``closed_at`` is the time of the first closing poll, ``ended_at`` and ``end_status`` come from
    the first terminal status, and ``available_at`` is when the backup was first seen available.

    Polls before the start are ignored. They are rare, so all calls are aggregated in one pass, and
    only backups that appear to end before they start are re-aggregated without those polls.
    """
    calls = calls.filter(
        f"backup_id IS NOT NULL AND ({IS_CREATE} OR {IS_CLOSING_POLL})"
    )
    runs = written(_aggregate_runs(calls))
    closed_before_start = "closed_at < started_at"
    invalid_runs = runs.filter(closed_before_start).select("backup_id", "started_at")
    if invalid_runs.isEmpty():
        return runs
    valid_calls = lookup_join(
        calls, written(invalid_runs), "backup_id", "inner"
    ).filter("ts >= started_at")
    return union_by_name(
        runs.filter(f"({closed_before_start}) IS NOT TRUE"),
        _aggregate_runs(valid_calls),
    )


def _aggregate_runs(calls: DataFrame) -> DataFrame:
    return (
        calls.groupBy("backup_id")
        .agg(
            expr(f"{first_call_sql(IS_CREATE, 'volume_id', 'incremental')} AS start"),
            expr(f"{first_call_sql(IS_FINAL_POLL, 'status')} AS final"),
            expr(f"min(ts) FILTER (WHERE {IS_POLL}) AS closed_at"),
            expr(
                f"min(ts) FILTER (WHERE {IS_POLL} AND status = 'available') AS available_at"
            ),
        )
        .filter("start IS NOT NULL")
        .selectExpr(
            "* EXCEPT (start, final)",
            "start.volume_id",
            "start.incremental",
            "start.ts AS started_at",
            "final.ts AS ended_at",
            "final.status AS end_status",
        )
    )


def summarize_run_polling(calls: DataFrame) -> DataFrame:
    """Return one row per started backup, with its duration and poll counts."""
    calls = calls.filter(
        f"backup_id IS NOT NULL AND ({IS_CREATE} OR {IS_POLL})"
    ).selectExpr(
        "backup_id",
        "ts",
        "kind",
        "event_id",
        "http_status",
        "status",
        f"IF({IS_CREATE}, volume_id, NULL) AS volume_id",
        "error IS NOT NULL AS call_failed",
    )
    started_flag = {"started": Greatest(IS_CREATE)}
    closed_flag = {
        "closed_earlier": Greatest(f"started AND {IS_CLOSING_POLL}", inclusive=False)
    }
    # 'create' sorts before 'status', so a poll with the same timestamp as the start is included.
    return (
        OrderedGroups(calls, "backup_id", "ts", "kind", "event_id")
        .scan(calls.distinct(), started_flag, closed_flag)
        .filter("started AND closed_earlier IS NOT TRUE")
        .groupBy("backup_id")
        .agg(
            expr(f"{first_call_sql(IS_CREATE, 'volume_id')} AS start"),
            expr(
                f"{first_call_sql(IS_CLOSING_POLL, 'http_status', 'status')} AS closing"
            ),
            expr(f"count_if({IS_POLL}) AS polls"),
            expr(f"count_if({IS_POLL} AND call_failed) AS failed_polls"),
        )
        .withColumn("micros", micros_between("start.ts", "closing.ts"))
        .selectExpr(
            "backup_id",
            "start.volume_id",
            "start.ts AS started_at",
            "IF(closing.http_status = 404, 'gone', closing.status) AS final_status",
            "micros DIV 1000 AS duration_ms",
            "polls",
            "failed_polls",
        )
    )


def evaluate_timeouts(
    runs: DataFrame, volumes: DataFrame, candidates: Sequence[str]
) -> DataFrame:
    """Count the successful runs that each candidate timeout would cancel, per volume type.

    ``runs`` is the output of :func:`build_backup_runs`. ``volumes_never_done`` counts the volumes
    whose successful runs would all be cancelled.
    """
    timeouts = (
        struct(
            lit(candidate).alias("timeout"),
            Duration.parse(candidate).span().alias("span"),
        )
        for candidate in candidates
    )
    per_volume = (
        runs.filter("available_at IS NOT NULL")
        .select("*", inline(array(*timeouts)))
        .withColumn("deadline", add_duration("started_at", "span"))
        .groupBy("volume_id", "timeout")
        .agg(
            expr("count(*) AS successes"),
            expr("count_if(available_at >= deadline) AS late"),
        )
    )
    return (
        per_volume.join(volumes.select("volume_id", "volume_type"), "volume_id", "left")
        .groupBy("timeout", expr("coalesce(volume_type, 'unknown') AS volume_type"))
        .agg(
            expr("sum(successes) AS successes"),
            expr("sum(late) AS cut_short"),
            expr(
                "count(volume_id) FILTER (WHERE late = successes) AS volumes_never_done"
            ),
        )
    )


def compute_hourly_concurrency(runs: DataFrame, timeout: Duration) -> DataFrame:
    """Return the number of runs started and the peak concurrency for each hour in which runs start.

    Uses a sweep line over the output of :func:`build_backup_runs`: each run emits +1 at its start
    and -1 at its end or timeout. It emits another +1 at the start of every later hour it overlaps,
    so hours can be computed independently. The deltas are then summed per timestamp, per second
    and per hour. A second has at most a million timestamps and an hour 3,600 seconds, so window
    partitions stay bounded regardless of the number of backups.
    """
    intervals = (
        runs.withColumn("timeout", timeout.span())
        .withColumn("deadline", add_duration("started_at", "timeout"))
        .select(
            micros_between(_MIN_TIMESTAMP, "started_at").alias("start"),
            micros_between(_MIN_TIMESTAMP, "least(closed_at, deadline)").alias("stop"),
        )
    )
    hours = f"sequence(start DIV {_HOUR_MICROS}, stop DIV {_HOUR_MICROS})"
    deltas = (
        intervals.selectExpr("*", f"explode({hours}) AS hour")
        .selectExpr(
            "hour",
            f"""inline(array(
                struct(greatest(start, hour * {_HOUR_MICROS}) AS at, 1 AS step,
                       start >= hour * {_HOUR_MICROS} AS is_start),
                struct(stop AS at, -1 AS step, false AS is_start)))""",
        )
        .filter(f"at < (hour + 1) * {_HOUR_MICROS}")
        .groupBy("hour", expr(f"at DIV {MICROS_PER_SECOND} AS second"), "at")
        .agg(expr("sum(step) AS step"), expr("count_if(is_start) AS started"))
    )
    per_second = (
        deltas.selectExpr(
            "*", "sum(step) OVER (PARTITION BY second ORDER BY at) AS level"
        )
        .groupBy("hour", "second")
        .agg(
            expr("sum(step) AS step"),
            expr("sum(started) AS started"),
            expr("max(level) AS rise"),
        )
    )
    return (
        per_second.selectExpr(
            "*", "sum(step) OVER (PARTITION BY hour ORDER BY second) - step AS base"
        )
        .groupBy("hour")
        .agg(expr("sum(started) AS started"), expr("max(base + rise) AS peak_running"))
        .filter("started > 0")
        .selectExpr(
            f"timestampadd(HOUR, hour, {_MIN_TIMESTAMP}) AS hour_start",
            "started",
            "peak_running",
        )
    )
