"""Service scheduler: runs backup and retention cycles at separate intervals against one store.

The cloud responds to a backup cycle's requests after that cycle has committed, so a worker cycle
runs every minute while any task is open. It records finished backups and times out tasks that
have been running or awaiting a response for the cycle timeout.

Cycles process data incrementally. Cloud responses are ingested once, retention scans only the
volumes that are due, and a large history table is kept clustered by key.

All service state is persisted in the store, including each cycle's last run time, so a new
process resumes where the previous one stopped.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from volkeeper import schemas
from volkeeper.functions.durations import Duration
from volkeeper.functions.times import as_utc, present, timestamp_sql
from volkeeper.operators.keyed import union_by_name
from volkeeper.plans.backup import POLL_SECONDS, backup_cycle, worker_cycle
from volkeeper.plans.delivery import deliver_reports
from volkeeper.plans.retention import due_retention
from volkeeper.settings import DEFAULT_NOW, DEFAULTS, Settings
from volkeeper.sources.fleet import begin_job
from volkeeper.sources.history import cluster
from volkeeper.sources.store import Store, Version
from volkeeper.sources.tables import empty_table
from volkeeper.sources.task_queue import has_open_tasks
from volkeeper.streaming.calls import stream_call_ingest

RETRY_SECONDS = 60

_OUTBOXES = (schemas.CLOUD_CREATES, schemas.CLOUD_DELETES, schemas.REPORT_PAGES)
_COUNTED_TABLES = (schemas.QUEUE, schemas.HISTORY, *_OUTBOXES)
_JOURNAL_COLUMNS = {
    "version": "int",
    "cycle": "string",
    "ran_at": "timestamp_ntz",
    **dict.fromkeys(_COUNTED_TABLES, "bigint"),
}

_log = logging.getLogger(__name__)


def _run_backup_cycle(
    spark: SparkSession, data_dir: str, out_dir: str, settings: Settings, now: datetime
) -> None:
    stream_call_ingest(spark, data_dir, out_dir)
    backup_cycle(
        spark, data_dir, out_dir, settings, now, timeout_by_age=True, ingested=True
    )
    if settings.report_spool:
        deliver_reports(spark, data_dir, out_dir, settings, now)


def _run_worker_cycle(
    spark: SparkSession, data_dir: str, out_dir: str, settings: Settings, now: datetime
) -> None:
    stream_call_ingest(spark, data_dir, out_dir)
    worker_cycle(
        spark, data_dir, out_dir, settings, now, timeout_by_age=True, ingested=True
    )


def _run_retention_cycle(
    spark: SparkSession, data_dir: str, out_dir: str, settings: Settings, now: datetime
) -> None:
    tables, change = begin_job(spark, data_dir, out_dir, "cluster_history")
    if tables.keyed_history.is_stale():
        cluster(change)
        change.commit()
    due_retention(spark, data_dir, out_dir, settings, now)


CYCLES = {
    "backup_cycle": _run_backup_cycle,
    "worker_cycle": _run_worker_cycle,
    "retention_cycle": _run_retention_cycle,
}


def polled_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Ingest new responses and run a worker cycle that derives task status from poll results.

    Reads neither the cloud's backup listing nor call log files that an earlier run ingested.
    A backup with no poll response is treated as in progress and, like any other, is cancelled
    if it exceeds the cycle timeout. Returns the updated queue.
    """
    store_dir = Store(spark, out_dir).folder.root
    poll_settings = replace(settings, follow_polls=True)
    stream_call_ingest(spark, data_dir, store_dir)
    return worker_cycle(spark, data_dir, store_dir, poll_settings, now, ingested=True)


def get_next_cycle(
    store: Store, settings: Settings, now: datetime, retry_at: Mapping[str, datetime]
) -> tuple[datetime, str]:
    """Return the due time and name of the next cycle. Missed runs are not backfilled.

    A failed cycle is not due before its ``retry_at`` time, so it does not block other cycles.
    """
    latest = store.latest()

    def get_due_time(name: str, seconds: int) -> datetime:
        last_run = latest.progress.get(name)
        return (
            Duration(0, seconds).after(as_utc(last_run.step))
            if last_run
            else datetime.min
        )

    due_times = {
        "backup_cycle": get_due_time("backup_cycle", settings.backup_service_period),
        "retention_cycle": get_due_time(
            "retention_cycle", settings.retention_service_period
        ),
    }
    if has_open_tasks(store, latest):
        due_times["worker_cycle"] = max(
            get_due_time(n, POLL_SECONDS) for n in ("backup_cycle", "worker_cycle")
        )
    next_run_at, name = min(
        (max(due_at, retry_at.get(name, due_at)), name)
        for name, due_at in due_times.items()
    )
    return max(next_run_at, now), name


def _run_cycles(
    data_dir: str,
    store: Store,
    settings: Settings,
    clock: Callable[[], datetime],
    sleep: Callable[[float], None],
    until: datetime | None = None,
) -> None:
    """Run cycles on schedule. Failures are raised if ``until`` is set and retried otherwise."""
    retry_at: dict[str, datetime] = {}
    while True:
        now = as_utc(clock())
        due_at, name = get_next_cycle(store, settings, now, retry_at)
        if until and due_at > until:
            return
        sleep((due_at - now).total_seconds())
        try:
            CYCLES[name](store.spark, data_dir, store.folder.root, settings, due_at)
        except Exception:
            if until:
                raise
            _log.exception("%s for %s failed and will be tried again", name, due_at)
            retry_at[name] = as_utc(clock()) + timedelta(seconds=RETRY_SECONDS)


def serve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    settings: Settings = DEFAULTS,
    clock: Callable[[], datetime] = present,
    sleep: Callable[[float], None] = time.sleep,
) -> None:
    """Run cycles on schedule until the process is stopped.

    Every cycle re-reads ``data_dir``. A failed cycle changes nothing and is retried a minute
    later, while the other cycles stay on schedule.
    """
    _run_cycles(data_dir, Store(spark, out_dir), settings, clock, sleep)


def conductor_service(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
    until: datetime | None = None,
) -> DataFrame:
    """Run the cycles scheduled from ``now`` to ``until`` on a simulated clock, without sleeping.

    ``until`` defaults to one backup period after ``now``. Returns one row per cycle, with the
    resulting queue and history row counts and the number of requests and report pages published.
    """
    store = Store(spark, out_dir)
    now = as_utc(now)
    until = as_utc(until or now + timedelta(seconds=settings.backup_service_period))
    first_version = store.version_count()

    def advance_clock(seconds: float) -> None:
        nonlocal now
        now += timedelta(seconds=seconds)

    _run_cycles(data_dir, store, settings, lambda: now, advance_clock, until)
    versions = map(store.version, range(first_version, store.version_count()))
    journal_dfs = (
        _build_journal_row(store, version)
        for version in versions
        if version.job in CYCLES
    )
    return union_by_name(empty_table(spark, _JOURNAL_COLUMNS), *journal_dfs)


def _build_journal_row(store: Store, version: Version) -> DataFrame:
    """Return the cycle that committed a version, with its table and outbox batch row counts."""
    table_dfs = {
        name: store.read(name, version) for name in (schemas.QUEUE, schemas.HISTORY)
    }
    table_dfs |= {
        name: store.released(name, version)
        for name in _OUTBOXES
        if name in version.outbox
    }
    tagged_df = union_by_name(
        *(df.selectExpr(f"'{name}' AS part") for name, df in table_dfs.items())
    )
    return tagged_df.selectExpr(
        f"{version.number} AS version",
        f"'{version.job}' AS cycle",
        f"{timestamp_sql(version.progress[version.job].step)} AS ran_at",
        *(f"count_if(part = '{name}') AS {name}" for name in _COUNTED_TABLES),
    )
