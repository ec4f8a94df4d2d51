"""Incrementally updatable summaries of the latest API call for each task and backup.

A call's ``subject`` is the task ID for a create call and the backup ID otherwise. Summaries of
disjoint sets of calls can be merged in any order, so a late-arriving call is counted without
overwriting a newer one. A failed poll carries no backup status, so the latest poll response is
stored separately in ``answer``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, when

from volkeeper.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
)
from volkeeper.operators.calls import IS_ANSWERED_POLL, IS_CREATE, IS_POLL
from volkeeper.schemas import IS_OPEN

# A call is late if it is received more than this many seconds after its event time.
LATE_SECONDS = SECONDS_PER_HOUR

_LATEST_CALL_COLUMNS = ("ts", "event_id", "backup_id", "http_status", "status", "error")
_ANSWER_COLUMNS = ("ts", "event_id", "http_status", "status")
_CALL_KEY = "concat(length(kind), ':', kind, subject) AS call_key"


def calls_to_summaries(calls: DataFrame) -> DataFrame:
    """Convert deduplicated calls to single-call summaries, dropping those without a subject."""
    is_late = micros_between("ts", "received_at") > LATE_SECONDS * MICROS_PER_SECOND
    return (
        calls.withColumn("late_calls", is_late.cast("bigint"))
        .withColumn("subject", expr(f"IF({IS_CREATE}, string(task_id), backup_id)"))
        .withColumn("answer", when(expr(IS_ANSWERED_POLL), struct(*_ANSWER_COLUMNS)))
        .filter("subject IS NOT NULL")
        .selectExpr(
            "kind",
            "subject",
            *_LATEST_CALL_COLUMNS,
            "1L AS calls",
            "late_calls",
            _CALL_KEY,
            "answer",
        )
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries into one row per ``kind`` and ``subject``."""
    return (
        summaries.groupBy("kind", "subject")
        .agg(
            F.max(struct(*_LATEST_CALL_COLUMNS)).alias("latest"),
            expr("sum(calls) AS calls"),
            expr("sum(late_calls) AS late_calls"),
            expr("max(answer) AS answer"),
        )
        .selectExpr(
            "kind", "subject", "latest.*", "calls", "late_calls", _CALL_KEY, "answer"
        )
    )


def get_call_keys(tasks: DataFrame, kind: str) -> DataFrame:
    """Return the ``call_key`` of each open task's summary for the given call ``kind``."""
    subject = "string(id)" if kind == "create" else "backup_id"
    subjects_df = tasks.filter(IS_OPEN).selectExpr(
        f"'{kind}' AS kind", f"{subject} AS subject"
    )
    return subjects_df.selectExpr(_CALL_KEY)


def summaries_to_calls(summaries: DataFrame) -> DataFrame:
    """Return the latest creates, deletes and answered polls, for rules needing no earlier calls."""
    task_id = f"IF({IS_CREATE}, try_cast(subject AS BIGINT), NULL) AS task_id"
    response_columns = {
        name: expr(f"IF({IS_POLL}, answer.{name}, {name})") for name in _ANSWER_COLUMNS
    }
    return summaries.withColumns(response_columns).selectExpr(
        "kind", task_id, *_LATEST_CALL_COLUMNS
    )
