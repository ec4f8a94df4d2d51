"""The report cycle and its individual steps. Reports are written to outboxes; no job sends email."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from volkeeper.functions.times import as_utc, timestamp_literal
from volkeeper.operators import reports
from volkeeper.operators.keyed import lookup_join, union_by_name
from volkeeper.schemas import (
    EXAMPLE_RECEIVERS,
    IS_FINISHED,
    PROJECT_REPORTS,
    QUEUE,
    REPORT_PAGES,
    REPORT_RECEIVERS,
    REPORT_SUMMARIES,
    REPORT_TIMES,
)
from volkeeper.settings import DEFAULT_NOW, DEFAULTS, Settings
from volkeeper.sources.fleet import Tables, begin_job
from volkeeper.sources.store import Change

# Example settings for each delivery mode: log, fixed list, domain and members.
DELIVERY_EXAMPLES = (
    replace(DEFAULTS, sender_email=None),
    replace(DEFAULTS, receiver=("ops@cloud.example", "audit@cloud.example")),
    replace(DEFAULTS, project_receiver_domain="tenants.example"),
    DEFAULTS,
)

_LAST_REPORT = "last_report_at"


def report_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """If reports are due, report and purge each project's finished tasks and record the time.

    Returns one row per project that had tasks to report.
    """
    tables, change = begin_job(spark, data_dir, out_dir, "report_cycle", now)
    if change.is_new:
        remaining_tasks = publish_reports(tables.queue, tables, change, settings, now)
        if remaining_tasks is not tables.queue:
            change.replace(QUEUE, remaining_tasks)
        change.commit()
    return change.read(REPORT_SUMMARIES)


def publish_reports(
    queue: DataFrame, tables: Tables, change: Change, settings: Settings, now: datetime
) -> DataFrame:
    """Stage the due reports in ``change`` and return ``queue`` without the reported tasks.

    The purge only takes effect on commit, after the reports have been written.
    """
    members = reports.get_member_emails(tables.roles, tables.users)
    summaries = get_due_reports(queue, members, tables, change, settings, now)
    if summaries is None:
        change.version.tables.pop(REPORT_SUMMARIES, None)
        return queue
    summaries = change.record("reported_projects", summaries)
    change.replace(REPORT_SUMMARIES, summaries)
    published = summaries.filter("published")
    change.send(REPORT_PAGES, reports.pages(queue, published, settings, now))
    change.send(REPORT_RECEIVERS, reports.build_envelopes(published, members, settings))
    record_report_times(published, change, settings, now)
    return reports.drop_finished_tasks(queue, published)


def get_due_reports(
    queue: DataFrame,
    members: DataFrame,
    tables: Tables,
    change: Change,
    settings: Settings,
    now: datetime,
) -> DataFrame | None:
    """Return summaries of projects due a report, or None if the fleet-wide period has not elapsed.

    The last seen report time is cached in the manifest, so it is queried only once per period.
    """
    if not settings.report_per_project:
        period_start = as_utc(now) - timedelta(seconds=settings.report_period)
        watermark = change.base.progress.get(_LAST_REPORT)
        if watermark and as_utc(watermark.step) > period_start:
            return None
        recent_reports = reports.filter_recent_reports(
            tables.report_times, settings, now
        )
        if last_report_at := recent_reports.selectExpr("max(created_at)").first()[0]:
            change.advance(_LAST_REPORT, last_report_at)
            return None
    summaries = reports.build_project_summaries(
        queue, tables.projects, tables.servers, members, settings
    )
    if not settings.report_per_project:
        return summaries
    recently_reported = reports.filter_recent_reports(
        change.read(PROJECT_REPORTS), settings, now
    )
    return summaries.join(recently_reported, "project_id", "anti")


def record_report_times(
    projects: DataFrame, change: Change, settings: Settings, now: datetime
) -> None:
    """Record a report time for each project and drop outdated report times."""
    recently_reported = reports.filter_recent_reports(
        change.read(PROJECT_REPORTS), settings, now
    )
    newly_reported = projects.select(
        "project_id", timestamp_literal(now).alias("created_at")
    )
    change.replace(PROJECT_REPORTS, union_by_name(recently_reported, newly_reported))
    report_times = change.read(REPORT_TIMES)
    used_ids = change.used_ids(REPORT_TIMES)
    change.replace(
        REPORT_TIMES,
        reports.update_report_times(report_times, projects, used_ids, settings, now),
    )


def report_html(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Render and store each listed project's report pages without publishing them to an outbox."""
    tables, change = begin_job(spark, data_dir, out_dir, "report_html")
    pages = change.record(
        "html_pages", reports.pages(tables.queue, tables.projects, settings, now)
    )
    change.commit()
    return pages.drop("subject")


def report_outbox(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Resolve the recipients of each listed project's report and publish them to an outbox.

    Without ``settings``, all four delivery modes are used. That output is for comparison only, so
    it goes to a separate outbox that is never delivered. Projects skipped because their members
    have no email address are recorded in the ``unreachable_projects`` table. A rerun with the same
    ``now`` publishes nothing.
    """
    delivery_settings = [settings] if settings else DELIVERY_EXAMPLES
    outbox = REPORT_RECEIVERS if settings else EXAMPLE_RECEIVERS
    job_name = "report_outbox" if settings else "report_outbox_examples"
    tables, change = begin_job(spark, data_dir, out_dir, job_name, now)
    if change.is_new:
        reportable_ids = (
            tables.queue.filter(IS_FINISHED).select("project_id").distinct()
        )
        due_projects = tables.projects.join(reportable_ids, "project_id", "semi")
        projects = change.record(
            "addressed_projects", due_projects.select("project_id", "project_name")
        )
        recipients, unreachable = None, projects.filter("false")
        if "members" in map(reports.delivery_mode, delivery_settings):
            roles = lookup_join(
                tables.roles, projects.select("project_id"), "project_id", "semi"
            )
            members = reports.get_member_emails(roles, tables.users)
            recipients = change.record(
                "address_lines", reports.join_member_emails(members)
            )
            unreachable = projects.join(recipients, "project_id", "anti")
        change.send(
            outbox,
            union_by_name(
                *(
                    reports.build_envelopes(projects, recipients, s)
                    for s in delivery_settings
                )
            ),
        )
        change.replace("unreachable_projects", unreachable)
        change.commit()
    return change.sent(outbox)


def purge_finished(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Purge finished tasks whose project is listed or null, and return the remaining tasks."""
    tables, change = begin_job(spark, data_dir, out_dir, "purge_finished")
    null_project = spark.sql("SELECT string(NULL) AS project_id")
    projects_to_purge = union_by_name(
        tables.projects.select("project_id"), null_project
    )
    change.replace(QUEUE, reports.drop_finished_tasks(tables.queue, projects_to_purge))
    change.commit()
    return change.read(QUEUE).select("id", "project_id", "volume_id", "backup_status")


def purge_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Purge report times older than ten report periods and return the remaining rows."""
    tables, change = begin_job(spark, data_dir, out_dir, "purge_reports")
    change.replace(
        REPORT_TIMES,
        reports.drop_outdated_report_times(tables.report_times, settings, now),
    )
    change.commit()
    return change.read(REPORT_TIMES)


def report_due(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[int] = (600, 86_400, 604_800),
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """For each period, return whether a report is due and how many report times would be purged."""
    return reports.evaluate_report_periods(
        Tables(spark, data_dir).report_times, periods, now
    )


def quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each project's backup quota usage, by size and by count."""
    return reports.rate_quota_usage(Tables(spark, data_dir).projects)


def unreported_backlog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find projects whose finished tasks accumulate because their report can never be published."""
    tables = Tables(spark, data_dir)
    members = reports.get_member_emails(tables.roles, tables.users)
    return reports.find_unreportable_projects(
        tables.queue, tables.projects, tables.servers, members, settings
    )
