"""Request log deduplication with bounded state, however late the duplicates arrive.

Most duplicates arrive shortly after the original and are dropped using Spark state, which expires
over time. All request ids are also kept in a store table. Because ids increase with arrival order,
that table is only checked for the few requests at or below its maximum id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, expr

from volkeeper.operators.keyed import probe_table
from volkeeper.sources.store import Change
from volkeeper.streaming.runner import Batch

# Input partitions per salt value in the deduplication key. A typical micro-batch has a single salt.
# In a very large one, salting spreads a hot request id over several tasks to avoid skew.
TEAM_TASKS = 16


def deduplicate_within_watermark(log: DataFrame, retention_seconds: int) -> DataFrame:
    """Drop most duplicate requests that arrive within ``retention_seconds`` of the original.

    The watermark uses processing time rather than event time, so no row is dropped as late.
    """
    salt = expr(f"spark_partition_id() DIV {TEAM_TASKS}")
    return (
        log.withColumns({"arrived_at": current_timestamp(), "team": salt})
        .withWatermark("arrived_at", f"{retention_seconds} seconds")
        .dropDuplicatesWithinWatermark(["request_id", "team"])
        .drop("arrived_at", "team")
    )


def deduplicate_against_seen(
    batch: Batch, change: Change, seen_table: str
) -> DataFrame:
    """Return the distinct requests not yet in ``seen_table``, and append their ids to it."""
    new_requests = batch.rows.distinct()
    stored_table = change.base.tables.get(seen_table)
    if stored_table and batch.figures.lowest_id <= (
        max_seen_id := change.store.highest_id(stored_table)
    ):
        possible_duplicates = batch.rows.filter(col("request_id") <= max_seen_id)
        new_requests = new_requests.join(
            probe_table(change.read(seen_table), possible_duplicates, "request_id"),
            "request_id",
            "anti",
        )
    new_requests = change.record("new_requests", new_requests)
    change.append(seen_table, new_requests.select("request_id"))
    return new_requests
