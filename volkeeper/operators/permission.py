"""Delete authorization: a tenant may delete only backups that the service does not manage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from volkeeper.operators.keyed import flag, lookup_join

_MISSING_ID_ERROR = "Error: backup_id is missing."


def with_managed_flag(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``managed``: whether the row's ``backup_id`` is in the history.

    If ``df`` is small, prefilter the history with :func:`~volkeeper.operators.keyed.filter_by_keys`.
    """
    return flag(df, history.select("backup_id").distinct(), "managed")


def answers(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Add the ``http_status`` and ``body`` that the cloud's policy check expects."""
    return with_managed_flag(requests, history).selectExpr(
        "* EXCEPT (managed)",
        "IF(backup_id IS NULL, 403, 200) AS http_status",
        f"""CASE WHEN backup_id IS NULL THEN '{_MISSING_ID_ERROR}'
                 WHEN managed THEN 'False'
                 ELSE 'True' END AS body""",
    )


def count_requests_by_caller(
    requests: DataFrame, history: DataFrame, remote_backups: DataFrame
) -> DataFrame:
    """Count total, denied and cross-project delete requests per calling project."""
    request_counts_df = requests.groupBy("project_id", "backup_id").agg(
        expr("count(DISTINCT request_id) AS times")
    )
    owners_df = remote_backups.selectExpr("backup_id", "project_id AS owner")
    return (
        lookup_join(
            with_managed_flag(request_counts_df, history), owners_df, "backup_id"
        )
        .groupBy("project_id")
        .agg(
            expr("sum(times) AS requests"),
            expr("count(backup_id) AS backups"),
            expr("sum(IF(backup_id IS NULL, times, 0)) AS without_id"),
            expr("sum(IF(managed, times, 0)) AS denied"),
            expr("sum(IF(owner <> project_id, times, 0)) AS for_other_projects"),
        )
    )
