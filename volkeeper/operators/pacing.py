"""Rate limiting for delete requests, to avoid overloading the cloud API.

Expired backups are assigned time slots in either one fleet-wide sequence or one sequence per
project. Each backup uses a slot even if it produces no request. A sequence may span many retention
cycles, which neither repeat its requests nor add new ones until its last slot has ended.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from volkeeper.functions.times import timestamp_sql
from volkeeper.operators.keyed import flag, lookup_join, union_by_name
from volkeeper.operators.ordered import OrderedGroups, Total

IS_DELETE_REQUEST = "action = 'request_delete'"


def with_server_rank(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``server_rank``, which is higher for servers that first appear earlier in the history."""
    ranks_df = history.groupBy("instance_id").agg(expr("~min(id) AS server_rank"))
    return lookup_join(df, ranks_df, "instance_id", nulls_match=True)


def with_sequence_number(df: DataFrame, per_project: bool) -> DataFrame:
    """Add ``turn``, each row's position in its sequence, ordered by server and then newest first.

    ``df`` should be the materialized output of :func:`with_server_rank`.
    """
    keyed_df = df.withColumn("sequence", col("project_id") if per_project else lit(0))
    groups = OrderedGroups(
        keyed_df, "sequence", "server_rank", "instance_id", "created_at", "id"
    )
    return groups.scan(keyed_df, {"turn": Total("1", backward=True)}).drop("sequence")


def schedule_delete_requests(
    ranked_actions: DataFrame, slot_seconds: int, per_project: bool, now: datetime
) -> DataFrame:
    """Return the delete requests with their slot (``turn``) and earliest time (``not_before``)."""
    not_before = (
        f"timestampadd(SECOND, {slot_seconds:d} * (turn - 1), {timestamp_sql(now)})"
    )
    requests_df = with_sequence_number(ranked_actions, per_project).filter(
        IS_DELETE_REQUEST
    )
    return requests_df.selectExpr("*", f"{not_before} AS not_before")


def get_busy_projects(requests: DataFrame, slot_seconds: int) -> DataFrame:
    """Return ``busy_until``, the end of each project's last slot.

    ``requests`` is the output of :func:`schedule_delete_requests`.
    """
    last_slot_end = f"timestampadd(SECOND, {slot_seconds:d}, max(not_before))"
    return requests.groupBy("project_id").agg(expr(f"{last_slot_end} AS busy_until"))


def defer_busy_requests(
    actions: DataFrame, busy_projects: DataFrame, per_project: bool
) -> DataFrame:
    """Set the action to ``wait`` for delete requests whose sequence includes a busy project."""
    if per_project:
        flagged_df = flag(actions, busy_projects.select("project_id"), "is_busy")
    else:
        flagged_df = actions.withColumn("is_busy", lit(not busy_projects.isEmpty()))
    action = expr(f"IF(is_busy AND {IS_DELETE_REQUEST}, 'wait', action)")
    return flagged_df.withColumn("action", action).drop("is_busy")


def estimate_delete_backlog(
    ranked_actions: DataFrame, slot_seconds: int, period_seconds: int
) -> DataFrame:
    """Estimate, for each project with delete requests, the time until its last request's slot ends.

    ``fleet_wait_s`` assumes a fleet-wide sequence and ``own_wait_s`` a per-project one.
    ``skipped_cycles`` is the number of subsequent retention cycles, ``period_seconds`` apart, that
    the project skips during ``own_wait_s``.
    """
    slots_df = union_by_name(
        with_sequence_number(ranked_actions, per_project=False).selectExpr(
            "project_id", "action", "turn AS in_fleet"
        ),
        with_sequence_number(ranked_actions, per_project=True).select(
            "project_id", "action", "turn"
        ),
    )
    return (
        slots_df.groupBy("project_id")
        .agg(
            expr("count(turn) AS expired"),
            expr(f"count(turn) FILTER (WHERE {IS_DELETE_REQUEST}) AS requests"),
            expr(
                f"{slot_seconds:d} * max(in_fleet) FILTER (WHERE {IS_DELETE_REQUEST}) AS fleet_wait_s"
            ),
            expr(
                f"{slot_seconds:d} * max(turn) FILTER (WHERE {IS_DELETE_REQUEST}) AS own_wait_s"
            ),
        )
        .filter("requests > 0")
        .selectExpr("*", f"(own_wait_s - 1) DIV {period_seconds:d} AS skipped_cycles")
    )
