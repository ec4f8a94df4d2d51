"""Streaming jobs for client requests: task admission, queue updates and delete permissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from volkeeper.operators import permission, requests
from volkeeper.operators.keyed import probe
from volkeeper.plans.storage import patch_queue
from volkeeper.schemas import (
    ADMISSIONS,
    APPLIED_REQUESTS,
    DELETE_ANSWERS,
    DELETE_REQUESTS,
    QUEUE,
    STORE_REQUESTS,
)
from volkeeper.sources.history import History
from volkeeper.sources.store import Change
from volkeeper.sources.task_queue import read_active_tasks
from volkeeper.streaming.copies import (
    deduplicate_against_seen,
    deduplicate_within_watermark,
)
from volkeeper.streaming.runner import ONCE, Batch, StoreStream, Trigger


def stream_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Trigger = ONCE,
) -> DataFrame:
    """Admit the earliest task request for each volume, unless the volume has an active task."""
    stream = StoreStream(spark, data_dir, out_dir, "stream_dedup", trigger)
    task_requests = requests.get_planned_task_requests(stream.log(STORE_REQUESTS))

    def upsert_admissions(batch: Batch, change: Change) -> None:
        new_requests = deduplicate_against_seen(batch, change, "counted_requests")
        existing = change.store.rows_of(
            change.base.table(ADMISSIONS), probe(new_requests, "volume_id")
        )
        updates = requests.merge_admissions(
            new_requests, existing, read_active_tasks(change.store, change.base)
        )
        change.upsert(ADMISSIONS, updates, "volume_id")

    stream.run(
        deduplicate_within_watermark(task_requests, trigger.memory), upsert_admissions
    )
    return stream.store.read(ADMISSIONS)


def stream_queue_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Trigger = ONCE,
) -> DataFrame:
    """Merge streamed updates and deletes into the queue, committing one atomic version per trigger.

    Each request is applied exactly once, by either this stream or ``queue_merge``, against the
    state of the queue at that time.
    """
    stream = StoreStream(spark, data_dir, out_dir, "stream_queue_merge", trigger)
    write_requests = requests.filter_requests(
        stream.log(STORE_REQUESTS), QUEUE, "update", "delete"
    )

    def merge_batch(batch: Batch, change: Change) -> None:
        new_requests = requests.parse_payloads(
            deduplicate_against_seen(batch, change, APPLIED_REQUESTS)
        )
        patch_queue(
            change.record("task_patches", requests.build_task_patches(new_requests)),
            change,
        )

    stream.run(
        deduplicate_within_watermark(write_requests, trigger.memory), merge_batch
    )
    return stream.store.read(QUEUE).select(
        "id", *requests.TASK_STATE_COLUMNS, "updated_at"
    )


def stream_delete_permission(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Trigger = ONCE,
) -> DataFrame:
    """Respond to each tenant delete request exactly once, on arrival, through an outbox.

    The history is re-read on every trigger, so backups are protected as soon as they are recorded.
    """
    stream = StoreStream(spark, data_dir, out_dir, "stream_delete_permission", trigger)
    delete_requests = stream.log(DELETE_REQUESTS).drop("project_id")

    def send_responses(batch: Batch, change: Change) -> None:
        new_requests = deduplicate_against_seen(batch, change, "answered_requests")
        recorded_backups = History(change.store, change.base).matching(
            new_requests, "backup_id", often_few=True
        )
        change.send(DELETE_ANSWERS, permission.answers(new_requests, recorded_backups))

    stream.run(
        deduplicate_within_watermark(delete_requests, trigger.memory), send_responses
    )
    return stream.store.outbox(DELETE_ANSWERS).drop("version")
