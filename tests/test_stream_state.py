"""Streaming state stays bounded, and evicted keys are still counted exactly once."""

from collections import Counter
from unittest import mock

import pyarrow as pa

from tests.fleets import NOW, append_parquet_file, ago, make_call_event, make_request
from tests.support import to_multiset, index_by_key, configured, values
from volkeeper.plans.upkeep import trigger_journal
from volkeeper.schemas import (
    CALLS,
    DELETE_REQUESTS,
    QUEUE,
    STORE_REQUESTS,
    TIMEOUT_NOTICES,
)
from volkeeper.sources.store import Store
from volkeeper.streaming import copies
from volkeeper.streaming.deadlines import first_calls, paired_calls
from volkeeper.streaming.requests import stream_dedup, stream_delete_permission
from volkeeper.streaming.runner import Trigger
from volkeeper.streaming.timeouts import stream_timeouts


def read_state_sizes(spark, out):
    journal = trigger_journal(spark, out).orderBy("batch").collect()
    assert not any(row.dropped_rows for row in journal)
    return [row.state_rows for row in journal]


def test_state_holds_only_open_backups_and_late_poll_still_withdraws_timeout(
    spark, fleet, out
):
    def make_create_event(event_id, backup_id, **age):
        return make_call_event(event_id, "create", ago(**age), backup_id=backup_id)

    def make_completion_event(event_id, backup_id, **age):
        return make_call_event(
            event_id, "status", ago(**age), backup_id=backup_id, status="available"
        )

    quick_ids = [f"quick{n}" for n in range(20)]
    create_events = [
        make_create_event(n, name, minutes=2)
        for n, name in enumerate([*quick_ids, "slow"])
    ]
    data_dir = fleet(
        backup_calls=[*create_events, make_create_event(30, "young", minutes=1)]
    )
    assert stream_timeouts(spark, data_dir, out).isEmpty()
    assert read_state_sizes(spark, out)[-1] == 22
    append_parquet_file(
        data_dir,
        CALLS,
        [
            make_completion_event(40 + n, name, minutes=1)
            for n, name in enumerate(quick_ids)
        ],
    )
    assert stream_timeouts(
        spark, data_dir, out, now=ago(minutes=-3, milliseconds=1)
    ).isEmpty()
    assert read_state_sizes(spark, out)[-1] == 2
    assert values(
        stream_timeouts(spark, data_dir, out, now=ago(minutes=-3)), "backup_id"
    ) == ["slow"]
    assert read_state_sizes(spark, out)[-1] == 1
    append_parquet_file(
        data_dir,
        CALLS,
        [
            make_completion_event(70, "slow", minutes=0),
            make_create_event(71, "quick0", days=7),
        ],
    )
    timeouts_df = stream_timeouts(spark, data_dir, out, now=ago(days=-2))
    assert index_by_key(timeouts_df, "backup_id", "closed_late_at") == {
        "young": None,
        "quick0": ago(minutes=1),
    }
    assert read_state_sizes(spark, out)[-1] == 0
    notices_df = Store(spark, out).outbox(TIMEOUT_NOTICES).filter("backup_id = 'slow'")
    assert values(notices_df, "notice") == ["raised", "withdrawn"]


def test_backlog_advances_event_time_without_premature_timeouts(spark, fleet, out):
    data_dir = fleet()
    append_parquet_file(
        data_dir,
        CALLS,
        [make_call_event(n, "create", ago(hours=2), backup_id=f"b{n}") for n in (1, 2)],
    )
    append_parquet_file(
        data_dir,
        CALLS,
        [
            make_call_event(
                3, "status", ago(minutes=119), backup_id="b1", status="creating"
            )
        ],
    )
    append_parquet_file(
        data_dir,
        CALLS,
        [
            make_call_event(
                4, "status", ago(minutes=118), backup_id="b1", status="error"
            )
        ],
    )
    append_parquet_file(data_dir, CALLS, [make_call_event(5, "delete", ago(hours=1))])
    stream_timeouts(spark, data_dir, out, Trigger(max_files=1))
    notices = to_multiset(
        Store(spark, out).outbox(TIMEOUT_NOTICES), "backup_id", "notice", "noticed_at"
    )
    assert notices == Counter([("b2", "raised", ago(hours=1))])


def test_hot_key_calls_are_deduplicated_before_shuffle():
    event_ids = range(3000, 0, -1)
    columns = {
        "moment": [n // 4 for n in event_ids],
        "opens": [n % 2 == 0 for n in event_ids],
    }
    batch = pa.record_batch(
        {"backup_id": ["b"] * 3000, "event_id": event_ids, **columns}
    )
    (deduplicated,) = first_calls(iter([batch]))
    assert sorted(deduplicated["event_id"].to_pylist()) == [1, 2]


def test_backups_closed_before_deadline_bypass_timers(spark, fleet, out):
    num_backups = 1000
    create_events = [
        make_call_event(n, "create", ago(minutes=20), backup_id=f"b{n}")
        for n in range(num_backups)
    ]
    close_events = [
        make_call_event(
            num_backups + n,
            "status",
            ago(minutes=18 if n else 15),
            backup_id=f"b{n}",
            status="error",
        )
        for n in range(num_backups)
    ]
    null_id_event = make_call_event(
        2 * num_backups, "create", ago(hours=1), backup_id=None
    )
    data_dir = fleet()
    append_parquet_file(
        data_dir, CALLS, [*create_events, *create_events[:9], null_id_event]
    )
    append_parquet_file(data_dir, CALLS, close_events)
    with configured(spark, {"spark.sql.shuffle.partitions": 2}):
        timeouts_df = stream_timeouts(spark, data_dir, out)
    assert index_by_key(timeouts_df, "backup_id", "closed_late_at") == {
        "b0": ago(minutes=15)
    }
    store = Store(spark, out)
    signals_df = store.read("batch", store.version(0))
    assert signals_df.count() == num_backups
    assert 0 < signals_df.filter("clock IS NOT NULL").count() < num_backups / 20


def test_paired_calls_preserves_unmatched_calls_and_null_fields():
    columns = {
        "backup_id": ["both", "both", "both", "opened", "closed", ""],
        "opens": [False, True, True, True, False, True],
        "moment": [9, 2, 2, 3, 4, 5],
        "event_id": [1, 3, 2, 4, 5, 6],
        "task_id": [7, 8, None, 9, 9, 9],
        "volume_id": ["v", "v", None, "v", "v", "v"],
        "deadline": [19, 12, 12, 13, 14, 15],
    }
    pairs = pa.Table.from_batches(paired_calls(iter([pa.record_batch(columns)])))
    assert index_by_key(
        pairs, "backup_id", "started_at", "task_id", "deadline", "closed_at"
    ) == {
        "both": (2, None, 12, 9),
        "opened": (3, 9, 13, None),
        "closed": (None, None, None, 4),
        "": (5, 9, 15, None),
    }


def test_late_duplicate_request_counts_once_after_state_eviction(spark, fleet, out):
    def make_insert_request(request_id):
        payload = {"volume_id": f"v{request_id % 2}", "backup_status": 0}
        return make_request(
            request_id, QUEUE, "insert", payload, ts=ago(days=7, seconds=-request_id)
        )

    data_dir = fleet(store_requests=[make_insert_request(1)])
    for file_index in range(1, 5):
        append_parquet_file(
            data_dir,
            STORE_REQUESTS,
            [
                make_insert_request(n)
                for n in range(50 * file_index, 50 * file_index + 50)
            ]
            * 2,
        )
    append_parquet_file(
        data_dir,
        STORE_REQUESTS,
        [make_insert_request(0), make_insert_request(1), make_insert_request(50)],
    )
    admitted_df = stream_dedup(spark, data_dir, out, Trigger(max_files=1, memory=0))
    actual = index_by_key(admitted_df, "volume_id", "requests", "admitted_request_id")
    assert actual == {"v0": (101, 0), "v1": (101, 1)}
    assert (
        len(state_sizes := read_state_sizes(spark, out)) >= 6
        and max(state_sizes) <= 100
    )


def test_request_duplicated_across_task_groups_is_answered_once(spark, fleet, out):
    data_dir = fleet()
    for _ in range(6):
        append_parquet_file(
            data_dir,
            DELETE_REQUESTS,
            [{"request_id": 1, "ts": NOW, "backup_id": "b"}] * 50,
        )
    with mock.patch.object(copies, "TEAM_TASKS", 2):
        assert values(stream_delete_permission(spark, data_dir, out), "request_id") == [
            1
        ]
    assert 1 < read_state_sizes(spark, out)[0] <= 4
