"""Per-project reports on finished tasks: recipients, content and purging of reported tasks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, when

from volkeeper.functions import quotas
from volkeeper.functions.text import render_template, escape_html
from volkeeper.functions.times import format_timestamp, timestamp_literal, timestamp_sql
from volkeeper.operators.inventory import get_opted_in_projects, with_listed_flag
from volkeeper.operators.keyed import flag, lookup_join, union_by_name
from volkeeper.operators.numbering import with_new_ids
from volkeeper.operators.ordered import OrderedGroups, Total
from volkeeper.schemas import COMPLETED, FAILED, IS_FINISHED
from volkeeper.settings import Settings

# Report timestamps are retained for this many report periods.
RETENTION_PERIODS = 10
# Placeholder sender for reports that are logged instead of emailed.
LOG_SENDER = "RecordInLog"

# Report templates.
_SUBJECT_TEMPLATE = "Backup result: {project_id}"
_TIMESTAMPS_TEMPLATE = "Created at: {created_at}, Last updated at: {updated_at}"
_SUCCESS_LINE_TEMPLATE = (
    "Volume ID: {volume_id}, Backup ID: {backup_id}, Backup mode: {mode}, "
    + _TIMESTAMPS_TEMPLATE
)
_FAILURE_LINE_TEMPLATE = (
    "Volume ID: {volume_id}, Reason: {reason}, " + _TIMESTAMPS_TEMPLATE
)
_PAGE_TEMPLATE = (
    "<h3>{now}</h3><br>"
    "<h3>Project: {project_name} (ID: {project_id})</h3>"
    "<h3>Quota Usage (Backup Gigabytes)</h3>"
    "<FONT COLOR={color}><h4>Limit: {limit} GB, In Use: {in_use} GB, Reserved: {reserved} GB, "
    "Total rate: {rate}</h4></FONT>"
    "<h3>Success List</h3><FONT COLOR=GREEN><h4>{successes}</h4></FONT><br>"
    "<h3>Failed List</h3><FONT COLOR=RED><h4>{failures}</h4></FONT><br>"
)


def _is_recent(period: int, now: datetime) -> str:
    return f"created_at > {timestamp_sql(now, period)}"


def _is_outdated(period: int, now: datetime) -> str:
    return f"created_at < {timestamp_sql(now, period * RETENTION_PERIODS)}"


def filter_recent_reports(
    report_times: DataFrame, settings: Settings, now: datetime
) -> DataFrame:
    """Return the reports less than one period old. No new report is due while any exist."""
    return report_times.filter(_is_recent(settings.report_period, now))


def evaluate_report_periods(
    report_times: DataFrame, periods: Sequence[int], now: datetime
) -> DataFrame:
    """For each candidate period, return whether a report is due and how many rows it would purge."""
    period_structs = []
    for period in periods:
        is_due = f"count_if({_is_recent(period, now)}) = 0"
        purged_count = f"IF({is_due}, count_if({_is_outdated(period, now)}), 0)"
        period_structs.append(f"""
            struct({period:d} AS period_s, {is_due} AS due, max(created_at) AS last_report_at,
                   {purged_count} AS purged, count(*) - {purged_count} AS kept)""")
    aggregated_df = report_times.selectExpr(
        f"array({', '.join(period_structs)}) AS outcomes"
    )
    return aggregated_df.selectExpr("inline(outcomes)")


def drop_outdated_report_times(
    report_times: DataFrame, settings: Settings, now: datetime
) -> DataFrame:
    """Drop report timestamps older than the retention window."""
    return report_times.filter(f"NOT {_is_outdated(settings.report_period, now)}")


def update_report_times(
    report_times: DataFrame,
    published_projects: DataFrame,
    used_ids: DataFrame,
    settings: Settings,
    now: datetime,
) -> DataFrame:
    """Drop outdated report timestamps and append one for each project with a published report."""
    new_times_df = with_new_ids(
        published_projects.select("project_id"), used_ids, "project_id"
    ).select(
        "id",
        lit(settings.sender_email or LOG_SENDER).alias("sender"),
        timestamp_literal(now).alias("created_at"),
    )
    return union_by_name(
        drop_outdated_report_times(report_times, settings, now), new_times_df
    )


def rate_quota_usage(projects: DataFrame) -> DataFrame:
    """Return two quota usage rows per project: one for backup size and one for backup count."""
    quotas_by_resource = "map('backup_gigabytes', backup_gigabytes, 'backups', backups)"
    return (
        projects.selectExpr(
            "project_id", f"explode({quotas_by_resource}) AS (resource, quota)"
        )
        .withColumn("quota_usage", quotas.usage_ratio("quota"))
        .selectExpr(
            "project_id",
            "resource",
            "quota.limit AS quota_limit",
            "quota.in_use",
            "quota.reserved",
            "quota_usage",
        )
        .withColumn("quota_color", quotas.usage_color("quota_usage"))
    )


def count_finished_tasks(queue: DataFrame) -> DataFrame:
    """Count ``succeeded`` and ``failed`` tasks per project, with the ``oldest`` creation time."""
    return (
        queue.filter(IS_FINISHED)
        .groupBy("project_id")
        .agg(
            expr(f"count_if(backup_status = {COMPLETED}) AS succeeded"),
            expr(f"count_if(backup_status = {FAILED}) AS failed"),
            expr("min(created_at) AS oldest"),
        )
    )


def get_member_emails(roles: DataFrame, users: DataFrame) -> DataFrame:
    """Return the user's ``email`` for each role assignment, skipping users without one."""
    assignments_df = roles.selectExpr(
        "project_id", "coalesce(user_ref.id, user_id) AS user_id"
    )
    emails_df = users.filter("email <> ''").select("user_id", "email")
    return lookup_join(assignments_df, emails_df, "user_id", "inner").drop("user_id")


def delivery_mode(settings: Settings) -> str:
    """Return the report delivery mode: ``log``, ``list``, ``domain`` or ``members``."""
    if not settings.sender_email:
        return "log"
    if settings.receiver:
        return "list"
    return "domain" if settings.project_receiver_domain else "members"


def get_project_recipient(settings: Settings) -> Column:
    """Return the project-level recipient column, which is null in ``members`` and ``log`` modes."""
    mode = delivery_mode(settings)
    if mode == "domain":
        return concat("project_name", lit(f"@{settings.project_receiver_domain}"))
    return lit(", ".join(settings.receiver) if mode == "list" else None).cast("string")


def build_envelopes(
    projects: DataFrame, members: DataFrame | None, settings: Settings
) -> DataFrame:
    """Build the sender, receiver and subject of each project's report.

    Returns one row per project or, in ``members`` mode, one per matching row in ``members``.
    """
    mode = delivery_mode(settings)
    receiver = get_project_recipient(settings)
    if mode == "members":
        projects = lookup_join(
            members, projects.select("project_id"), "project_id", "semi"
        )
        receiver = col("email")
    envelope_columns = {
        "mode": lit(mode),
        "sender": lit(settings.sender_email or LOG_SENDER),
        "receiver": receiver,
        "subject": render_template(_SUBJECT_TEMPLATE),
    }
    return projects.withColumns(envelope_columns).select(
        "project_id", *envelope_columns
    )


def join_member_emails(members: DataFrame) -> DataFrame:
    """Concatenate each project's member addresses into one sorted ``email`` string.

    ``members`` is the output of :func:`get_member_emails`. Duplicates are preserved, but are
    pre-aggregated to counts so that only distinct addresses are collected.
    """
    return (
        members.groupBy("project_id", "email")
        .agg(expr("int(count(*)) AS times"))
        .groupBy("project_id")
        .agg(expr("sort_array(collect_list(struct(email, times))) AS counted"))
        .selectExpr(
            "project_id",
            """array_join(transform(counted, c -> c.email || repeat(', ' || c.email, c.times - 1)),
                          ', ') AS email""",
        )
    )


def build_project_summaries(
    queue: DataFrame,
    projects: DataFrame,
    servers: DataFrame,
    members: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return one row per listed project that has finished tasks and an opted-in server.

    ``published`` is false if the report has no recipients, except in ``log`` mode.
    """
    summaries_df = (
        count_finished_tasks(queue)
        .join(projects.drop("backups"), "project_id")
        .join(get_opted_in_projects(servers, settings), "project_id", "semi")
    )
    mode = delivery_mode(settings)
    if mode == "members":
        receiver_counts_df = members.groupBy("project_id").agg(
            expr("count(*) AS receivers")
        )
        summaries_df = summaries_df.join(
            receiver_counts_df, "project_id", "left"
        ).fillna(0, "receivers")
    else:
        receiver_count = {"log": 0, "list": len(settings.receiver), "domain": 1}[mode]
        summaries_df = summaries_df.selectExpr("*", f"{receiver_count}L AS receivers")
    return (
        summaries_df.withColumn("quota_usage", quotas.usage_ratio("backup_gigabytes"))
        .withColumn("quota_color", quotas.usage_color("quota_usage"))
        .withColumn("published", lit(True) if mode == "log" else expr("receivers > 0"))
        .selectExpr("*", "IF(published, succeeded + failed, 0) AS purged")
    )


def pages(
    queue: DataFrame, projects: DataFrame, settings: Settings, now: datetime
) -> DataFrame:
    """Render the HTML ``content`` and ``subject`` of each ``page`` of the given projects' reports.

    Pagination bounds the content size for large projects without omitting any task.
    """
    task_lists_df = (
        _build_report_lines(queue)
        .groupBy(
            "project_id",
            expr(f"int(earlier DIV {settings.report_page_size}) + 1 AS page"),
        )
        .agg(
            expr(f"{_concat_lines_sql(COMPLETED)} AS successes"),
            expr(f"{_concat_lines_sql(FAILED)} AS failures"),
        )
    )
    headers_df = (
        projects.selectExpr("project_id", "project_name", "backup_gigabytes AS quota")
        .withColumns(
            {"share": quotas.usage_ratio("quota"), "rate": quotas.format_usage("quota")}
        )
        .select("project_id", "project_name", "quota.*", "share", "rate")
    )
    display_columns = (
        "project_id",
        "project_name",
        "limit",
        "in_use",
        "reserved",
        "rate",
    )
    content = render_template(
        _PAGE_TEMPLATE,
        now=format_timestamp(timestamp_sql(now)),
        color=quotas.usage_color("share"),
        **{name: escape_html(name) for name in display_columns},
    )
    return lookup_join(task_lists_df, headers_df, "project_id", "inner").select(
        "project_id",
        "page",
        render_template(_SUBJECT_TEMPLATE).alias("subject"),
        content.alias("content"),
    )


def _build_report_lines(queue: DataFrame) -> DataFrame:
    """Render each finished task's ``line``, with its 0-based index in the project as ``earlier``."""
    finished_df = queue.filter(f"{IS_FINISHED} AND project_id IS NOT NULL")
    display_columns = ("volume_id", "backup_id", "reason", "created_at", "updated_at")
    success_line = render_template(_SUCCESS_LINE_TEMPLATE)
    failure_line = render_template(_FAILURE_LINE_TEMPLATE)
    line = when(expr(f"backup_status = {COMPLETED}"), success_line).otherwise(
        failure_line
    )
    return (
        OrderedGroups(finished_df, "project_id", "backup_status", "id")
        .scan(finished_df, {"earlier": Total("1", inclusive=False)})
        .selectExpr("*", "IF(incremental, 'Incremental', 'Full') AS mode")
        .withColumns(
            {name: format_timestamp(name) for name in ("created_at", "updated_at")}
        )
        .withColumns({name: escape_html(name) for name in display_columns})
        .select("project_id", "backup_status", "earlier", line.alias("line"))
    )


def _concat_lines_sql(status: int) -> str:
    """Return a SQL aggregate that concatenates a page's lines with the given status, in order.

    The page size bounds the size of the collected list.
    """
    lines = f"sort_array(collect_list(IF(backup_status = {status}, struct(earlier, line), NULL)))"
    return f"IF(size({lines}) = 0, '<br>', array_join({lines}.line, '<br>'))"


def drop_finished_tasks(queue: DataFrame, reported_projects: DataFrame) -> DataFrame:
    """Remove the finished tasks of ``reported_projects`` from the queue.

    The join is null-safe: a null ``project_id`` matches the tasks that have no project.
    """
    unreported_df = lookup_join(
        queue.filter(IS_FINISHED),
        reported_projects.select("project_id"),
        "project_id",
        "anti",
        nulls_match=True,
    )
    return union_by_name(queue.filter(f"({IS_FINISHED}) IS NOT TRUE"), unreported_df)


def find_unreportable_projects(
    queue: DataFrame,
    projects: DataFrame,
    servers: DataFrame,
    members: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return projects whose finished tasks cannot be reported, and thus purged, with the cause."""
    flagged_df = with_listed_flag(count_finished_tasks(queue), projects)
    flagged_df = flag(flagged_df, get_opted_in_projects(servers, settings), "opted_in")
    if delivery_mode(settings) == "members":
        flagged_df = flag(
            flagged_df, members.select("project_id").distinct(), "reachable"
        )
    else:
        flagged_df = flagged_df.withColumn("reachable", lit(True))
    return flagged_df.filter("NOT (listed AND opted_in AND reachable)").selectExpr(
        "project_id",
        """CASE WHEN NOT listed THEN 'unlisted'
                WHEN NOT opted_in THEN 'no_opt_in'
                ELSE 'no_receiver' END AS cause""",
        "succeeded + failed AS tasks",
        "failed",
        "oldest",
    )
