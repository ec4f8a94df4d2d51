"""Build report delivery attempts and apply their acknowledgements to the task queue."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from volkeeper.functions.times import timestamp_sql
from volkeeper.operators import reports
from volkeeper.operators.keyed import first_row_per_key, lookup_join
from volkeeper.schemas import IS_FINISHED
from volkeeper.settings import Settings

# Outcomes a sender may return. If a report has several, the first in this order takes precedence.
OUTCOMES = ("delivered", "rejected", "deferred")
IS_DELIVERED = "outcome = 'delivered'"


@dataclass(frozen=True)
class ReportBatch:
    """The reports of one cycle. All three DataFrames have ``project_id`` and ``attempt``.

    Attributes:
        reports: one row per report, with ``cycle_at``, ``project_name``, the number of ``tasks``,
            and a ``receiver`` unless it is sent to the project's members or only logged.
        pages: one row per ``page``, with ``sender``, ``receiver``, ``subject`` and HTML ``content``.
        receivers: the output of :func:`~volkeeper.operators.reports.build_envelopes`.
    """

    reports: DataFrame
    pages: DataFrame
    receivers: DataFrame


# Sends a batch and returns ``project_id``, ``outcome`` and ``cause`` for each report. Must be
# idempotent: attempts replayed after a restart must be acknowledged without being sent twice.
Sender = Callable[[ReportBatch], DataFrame]


def build_delivery_attempts(
    summaries: DataFrame, acknowledgements: DataFrame, settings: Settings, now: datetime
) -> DataFrame:
    """Build the next delivery ``attempt`` for each project whose report has a destination."""
    last_attempts = acknowledgements.groupBy("project_id").agg(
        F.max("attempt").alias("last_attempt")
    )
    recipient = reports.get_project_recipient(settings)
    return (
        summaries.filter("published")
        .join(last_attempts, "project_id", "left")
        .withColumn("receiver", recipient)
        .selectExpr(
            "*",
            "coalesce(last_attempt, 0) + 1 AS attempt",
            f"{timestamp_sql(now)} AS cycle_at",
            "succeeded + failed AS tasks",
        )
    )


def get_reported_tasks(queue: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return ``id`` and ``project_id`` of the tasks included in the attempted reports."""
    finished_tasks = queue.filter(IS_FINISHED).select("id", "project_id")
    return lookup_join(
        finished_tasks, attempts.select("project_id"), "project_id", "semi"
    )


def with_delivery_outcome(attempts: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each attempt's ``outcome``, and a ``cause`` if it was not delivered.

    An attempt with no recognized outcome from the sender is marked as deferred.
    """
    ranked = responses.filter(col("outcome").isin(*OUTCOMES)).selectExpr(
        "project_id",
        f"array_position(array{OUTCOMES}, outcome) AS rank",
        "outcome",
        "cause",
    )
    results = attempts.join(
        first_row_per_key(ranked, "project_id", "rank"), "project_id", "left"
    )
    cause = f"""
        CASE WHEN outcome IS NULL THEN 'not acknowledged'
             WHEN NOT {IS_DELIVERED} THEN coalesce(string(cause), 'no cause given') END"""
    outcome = "coalesce(outcome, 'deferred')"
    return results.withColumns({"cause": expr(cause), "outcome": expr(outcome)})


def drop_delivered_tasks(
    queue: DataFrame, reported_tasks: DataFrame, results: DataFrame
) -> DataFrame:
    """Remove the tasks in delivered reports from the queue. Tasks that finished later are kept."""
    delivered_projects = results.filter(IS_DELIVERED).select("project_id")
    delivered_tasks = lookup_join(
        reported_tasks, delivered_projects, "project_id", "semi"
    ).selectExpr("id AS told_id")
    return queue.join(delivered_tasks, expr(f"id = told_id AND {IS_FINISHED}"), "anti")


def with_retained_task_count(results: DataFrame, queue: DataFrame) -> DataFrame:
    """Add ``kept`` to each attempt: the number of its project's finished tasks still queued."""
    return results.join(
        reports.count_finished_tasks(queue), "project_id", "left"
    ).selectExpr(
        "project_id",
        "attempt",
        "cycle_at",
        "receiver",
        "tasks",
        "outcome",
        "coalesce(succeeded + failed, 0) AS kept",
        "cause",
    )
