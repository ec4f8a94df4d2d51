"""Incremental ingestion of the cloud call log, so that cycles do not have to rescan it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from volkeeper.operators import replies
from volkeeper.operators.keyed import (
    deduplicate_rows,
    probe,
    probe_table,
    union_by_name,
)
from volkeeper.schemas import CALL_ARCHIVE, CALLS, COLUMNS, LATEST_CALLS
from volkeeper.sources.daily import append_by_day, read_day_partitions
from volkeeper.sources.store import Change
from volkeeper.streaming.runner import ONCE, Batch, StoreStream, Trigger

_HIGHEST_EVENT_ID = "highest_event_id"


def stream_call_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Trigger = ONCE,
) -> DataFrame:
    """Archive each cloud API response exactly once and track the latest per task and backup.

    Each run reads only files not yet processed for this store. Calls are written to
    ``days/call_archive``, partitioned by arrival date. The returned ``latest_calls`` table also
    holds, per key, the total number of calls and the number that arrived over an hour late.

    The stream is stateless. A duplicate has the same arrival time as its original, so however late
    it is delivered, it can be detected by checking that day's archive partition.
    """
    stream = StoreStream(spark, data_dir, out_dir, "stream_call_ingest", trigger)
    stream.run(
        stream.log(CALLS).withColumn("day", expr("date(received_at)")), _ingest_batch
    )
    return stream.store.read(LATEST_CALLS).drop("call_key", "answer")


def _ingest_batch(batch: Batch, change: Change) -> None:
    staging_folder = append_by_day(
        change, CALL_ARCHIVE, _get_unarchived_calls(batch, change)
    )
    new_calls = change.store.read_folders([staging_folder], COLUMNS[CALL_ARCHIVE])
    change.advance(_HIGHEST_EVENT_ID, batch.figures.highest_id)
    summaries = replies.calls_to_summaries(new_calls)
    if stored_table := change.base.tables.get(LATEST_CALLS):
        summaries = union_by_name(
            summaries, change.store.rows_of(stored_table, probe(summaries, "call_key"))
        )
    change.upsert(LATEST_CALLS, replies.merge_summaries(summaries), "call_key")


def _get_unarchived_calls(batch: Batch, change: Change) -> DataFrame:
    """Return distinct calls not yet archived. Ids above the high-water mark skip the lookup."""
    calls = deduplicate_rows(batch.rows, "event_id", batch.figures.rows)
    high_water_mark = change.base.progress.get(_HIGHEST_EVENT_ID)
    if high_water_mark is None or batch.figures.lowest_id > high_water_mark.step:
        return calls
    possible_duplicates = batch.rows.filter(col("event_id") <= high_water_mark.step)
    days = {
        day
        for (day,) in possible_duplicates.selectExpr("string(day)").distinct().collect()
    }
    archived_ids = read_day_partitions(
        change.store, CALL_ARCHIVE, days.__contains__
    ).select("event_id")
    return calls.join(
        probe_table(archived_ids, possible_duplicates, "event_id"), "event_id", "anti"
    )
