"""Fault-tolerant report delivery: attempt, acknowledge, and only then purge.

Each of the three steps commits its own store version. A cycle first completes any steps left by an
interrupted one, so an acknowledged report is never resent and its tasks are always purged.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from volkeeper.operators import delivery, reports
from volkeeper.operators.delivery import ReportBatch, Sender
from volkeeper.operators.keyed import lookup_join
from volkeeper.plans.reporting import get_due_reports, record_report_times
from volkeeper.schemas import (
    ACKNOWLEDGEMENTS,
    ATTEMPT_PAGES,
    ATTEMPT_RECEIVERS,
    ATTEMPTS,
    QUEUE,
)
from volkeeper.settings import DEFAULT_NOW, DEFAULTS, Settings
from volkeeper.sources.fleet import Tables, begin_job
from volkeeper.sources.spool import Spool
from volkeeper.sources.store import Change, Store
from volkeeper.sources.task_queue import replace_all_tasks

_ATTEMPT = "attempt_reports"
_ACKNOWLEDGE = "acknowledge_reports"
_PURGE = "purge_delivered"
_REPORTED_TASKS = "reported_tasks"
_ANSWERED_ATTEMPTS = "answered_attempts"


def deliver_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
    sender: Sender | None = None,
) -> DataFrame:
    """Send any due reports through ``sender`` and purge the tasks of the delivered ones.

    A project whose report is rejected or deferred keeps its tasks, does not block other projects,
    and is retried when reports are next due. Every response is stored in the
    ``report_acknowledgements`` table. The default sender writes to the ``report_spool`` directory
    from the settings, falling back to ``spool`` in the store. Returns this cycle's attempts with
    their outcome and retained task count.
    """
    store = Store(spark, out_dir, seed_dir=data_dir)
    sender = sender or Spool(settings.report_spool or store.folder.path("spool"))
    _complete_attempts(store, sender, settings)
    tables, change = begin_job(spark, data_dir, store.folder.root, _ATTEMPT, now)
    if change.is_new and not _start_delivery_attempts(tables, change, settings, now):
        return delivery.with_retained_task_count(
            change.read(ACKNOWLEDGEMENTS).limit(0), tables.queue
        )
    _complete_attempts(store, sender, settings)
    purge_version = store.last_of(_PURGE)
    return delivery.with_retained_task_count(
        store.read(_ANSWERED_ATTEMPTS, purge_version), store.read(QUEUE, purge_version)
    )


def _start_delivery_attempts(
    tables: Tables, change: Change, settings: Settings, now: datetime
) -> bool:
    """Render the due reports and commit them to the outboxes; return whether reports were due."""
    member_emails = reports.get_member_emails(tables.roles, tables.users)
    due_reports = get_due_reports(
        tables.queue, member_emails, tables, change, settings, now
    )
    if due_reports is None:
        return False
    attempts = delivery.build_delivery_attempts(
        due_reports, change.read(ACKNOWLEDGEMENTS), settings, now
    )
    attempts = change.record(ATTEMPTS, attempts)
    sender_col = lit(settings.sender_email or reports.LOG_SENDER).alias("sender")
    attempt_numbers = attempts.select("project_id", "attempt")
    attempt_metadata = attempts.select(*attempt_numbers.columns, sender_col, "receiver")
    pages = reports.pages(tables.queue, attempts, settings, now)
    envelopes = reports.build_envelopes(attempts, member_emails, settings)
    change.replace(_REPORTED_TASKS, delivery.get_reported_tasks(tables.queue, attempts))
    change.send(ATTEMPT_PAGES, lookup_join(pages, attempt_metadata, "project_id"))
    change.send(
        ATTEMPT_RECEIVERS, lookup_join(envelopes, attempt_numbers, "project_id")
    )
    change.commit()
    return True


def _complete_attempts(store: Store, sender: Sender, settings: Settings) -> None:
    """Run any pending acknowledge and purge steps for the latest delivery attempts."""
    if not (last_attempt := store.latest().progress.get(_ATTEMPT)):
        return
    change = store.begin(_ACKNOWLEDGE, last_attempt.step)
    if change.is_new:
        attempts = change.read(ATTEMPTS)
        version = store.version(last_attempt.version)
        outboxes = (
            store.released(name, version) for name in (ATTEMPT_PAGES, ATTEMPT_RECEIVERS)
        )
        responses = sender(ReportBatch(attempts, *outboxes))
        acknowledgements = change.record(
            _ANSWERED_ATTEMPTS, delivery.with_delivery_outcome(attempts, responses)
        )
        change.append(ACKNOWLEDGEMENTS, acknowledgements)
        change.commit()
    change = store.begin(_PURGE, last_attempt.step)
    if change.is_new:
        acknowledgements = change.read(_ANSWERED_ATTEMPTS)
        reported_tasks = change.read(_REPORTED_TASKS)
        replace_all_tasks(
            change,
            delivery.drop_delivered_tasks(
                change.read(QUEUE), reported_tasks, acknowledgements
            ),
        )
        record_report_times(
            acknowledgements.filter(delivery.IS_DELIVERED),
            change,
            settings,
            last_attempt.step,
        )
        change.commit()
