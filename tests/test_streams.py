"""Streaming results are independent of arrival order and of where a query is stopped."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from unittest import mock

import pytest

from tests.fleets import (
    NOW,
    append_parquet_file,
    ago,
    make_call_event,
    make_history_row,
    make_request,
    make_task,
)
from tests.support import to_multiset, index_by_key, values
from volkeeper.jobs import JOBS
from volkeeper.schemas import CALLS, HISTORY, QUEUE, STORE_REQUESTS, TIMEOUT_NOTICES
from volkeeper.sources.store import Change, Store
from volkeeper.streaming import backups, requests
from volkeeper.streaming.runner import Trigger
from volkeeper.streaming.timeouts import stream_timeouts


def test_late_poll_withdraws_timeout(spark, fleet, out):
    data_dir = fleet(
        backup_calls=[
            make_call_event(1, "create", ago(hours=2), backup_id="quick"),
            make_call_event(2, "create", ago(hours=1), backup_id="silent"),
            make_call_event(3, "create", ago(seconds=299), backup_id="young"),
        ]
    )
    assert values(stream_timeouts(spark, data_dir, out), "backup_id") == [
        "quick",
        "silent",
    ]
    late_poll = make_call_event(
        4, "status", ago(minutes=119), backup_id="quick", status="available"
    )
    append_parquet_file(data_dir, CALLS, [late_poll])
    timeouts_df = stream_timeouts(spark, data_dir, out, now=ago(seconds=-1))
    assert values(timeouts_df, "backup_id") == ["silent", "young"]
    assert to_multiset(
        Store(spark, out).outbox(TIMEOUT_NOTICES), "backup_id", "notice"
    ) == Counter(
        [
            ("quick", "raised"),
            ("quick", "withdrawn"),
            ("silent", "raised"),
            ("young", "raised"),
        ]
    )


def test_late_poll_updates_history_row_in_place(spark, fleet, out):
    calls = [
        make_call_event(
            2 * n + step,
            call_type,
            ago(minutes=9 - 5 * step),
            backup_id=name,
            status="available",
        )
        for n, name in enumerate(["b1", "fresh"])
        for step, call_type in enumerate(["create", "status"])
    ]
    data_dir = fleet(backup_calls=calls, backup_data=[make_history_row(1)])
    store = Store(spark, out)
    backups.stream_history_append(spark, data_dir, out)
    row_ids = index_by_key(store.read(HISTORY), "backup_id", "id")
    assert row_ids["fresh"] > row_ids["b1"] == 1
    late_polls = [
        make_call_event(
            9 + row_ids[b], "status", ago(minutes=8), backup_id=b, status="error"
        )
        for b in row_ids
    ]
    append_parquet_file(data_dir, CALLS, late_polls)
    backups.stream_history_append(spark, data_dir, out)
    history = index_by_key(store.read(HISTORY), "backup_id", "id", "backup_completed")
    assert history == {"b1": (1, 1), "fresh": (row_ids["fresh"], 0)}


def test_late_poll_removes_backup_from_previous_report_period(spark, fleet, out):
    data_dir = fleet(
        backup_calls=[
            make_call_event(
                1, "status", ago(hours=1), backup_id="b", status="available"
            )
        ]
    )
    backups.stream_report(spark, data_dir, out)
    append_parquet_file(
        data_dir,
        CALLS,
        [make_call_event(2, "status", ago(hours=13), backup_id="b", status="error")],
    )
    counts = index_by_key(
        backups.stream_report(spark, data_dir, out),
        "period_start",
        "completed",
        "failed",
    )
    assert counts == {ago(hours=36): (0, 1)}


def test_micro_batch_is_applied_on_top_of_concurrent_commit(spark, fleet, out):
    data_dir = fleet(
        queue_data=[make_task(n, 0) for n in (1, 2, 3)],
        store_requests=[make_request(1, QUEUE, "delete", row_id=1)],
    )
    store = Store(spark, out, seed_dir=data_dir)
    original_commit = Change.commit

    def commit_with_conflict(change):
        if store.version_count() == 0:
            concurrent_change = store.begin("rival")
            concurrent_change.replace(
                QUEUE, concurrent_change.read(QUEUE).filter("id <> 2")
            )
            original_commit(concurrent_change)
        original_commit(change)

    with mock.patch.object(Change, "commit", commit_with_conflict):
        assert values(requests.stream_queue_merge(spark, data_dir, out), "id") == [3]


def test_streams_read_batch_job_commits_in_shared_store(spark, fleet, out):
    planned_task = {"volume_id": "v", "backup_status": 0}
    data_dir = fleet(
        delete_requests=[{"request_id": 1, "ts": NOW, "backup_id": "new"}],
        store_requests=[
            make_request(1, HISTORY, "insert", {"backup_id": "new"}),
            make_request(2, QUEUE, "insert", planned_task),
        ],
    )
    for job_name in ("append_backups", "queue_merge"):
        JOBS[job_name](spark, data_dir, out)
    for job_name in ("delete_permission", "stream_delete_permission"):
        assert values(JOBS[job_name](spark, data_dir, out), "body") == ["False"]
    assert values(
        requests.stream_dedup(spark, data_dir, out), "admitted_request_id"
    ) == [None]


@contextmanager
def running_stream(spark, job, *arguments, **options):
    """Run a periodic stream in the background, yielding its future and a polling helper."""

    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(job, spark, *arguments, Trigger(period=1), **options)
        try:
            yield future, wait_until
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()


def test_timeouts_fire_on_idle_source_but_not_on_future_dated_event(spark, fleet, out):
    data_dir = fleet(
        backup_calls=[
            make_call_event(1, "create", ago(minutes=1), backup_id="silent"),
            make_call_event(2, "create", ago(days=-900), backup_id="future"),
        ]
    )
    store = Store(spark, out)
    clock = mock.Mock(return_value=NOW)
    with running_stream(spark, stream_timeouts, data_dir, out, clock=clock) as (
        _,
        wait_until,
    ):
        wait_until(lambda: store.version_count() == 1)
        clock.return_value = ago(minutes=-4)
        wait_until(lambda: store.version_count() == 2)
    notices = index_by_key(
        store.outbox(TIMEOUT_NOTICES), "backup_id", "notice", "noticed_at"
    )
    assert notices == {"silent": ("raised", ago(minutes=-4))}


def test_periodic_stream_commits_one_version_per_trigger(spark, fleet, out):
    data_dir = fleet(
        queue_data=[make_task(n, 0) for n in (1, 2, 3)],
        store_requests=[make_request(1, QUEUE, "delete", row_id=1)],
    )
    store = Store(spark, out)
    with running_stream(spark, requests.stream_queue_merge, data_dir, out) as (
        future,
        wait_until,
    ):
        wait_until(lambda: store.version_count() >= 1)
        append_parquet_file(
            data_dir, STORE_REQUESTS, [make_request(2, QUEUE, "delete", row_id=2)]
        )
        wait_until(lambda: store.version_count() >= 2)
    assert values(store.read(QUEUE, store.version(0)), "id") == [2, 3]
    assert values(future.result(), "id") == [3]
