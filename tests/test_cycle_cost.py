"""Test that the per-minute cycle's reads, shuffles and writes scale only with open tasks."""

import random
from pathlib import Path

import pytest

from tests.fleets import (
    NOW,
    append_parquet_file,
    ago,
    make_call_event,
    make_remote_backup,
    make_project,
    make_task,
    write_input_tables,
)
from tests.support import (
    simulate_large_tables,
    to_multiset,
    index_by_key,
    configured,
    metered,
    plan_of,
    values,
)
from volkeeper.operators import calls
from volkeeper.plans import backup, previews, reporting, service
from volkeeper.schemas import (
    CALL_ARCHIVE,
    CALLS,
    CLAIMED,
    COMPLETED,
    FAILED,
    HISTORY,
    QUEUE,
    REMOTE,
    RUNNING,
)
from volkeeper.settings import DEFAULTS, Settings
from volkeeper.sources.daily import read_day_partitions
from volkeeper.sources.fleet import Tables, begin_job
from volkeeper.sources.store import Store
from volkeeper.streaming.calls import stream_call_ingest
from volkeeper.streaming.journal import read_journal


def write_sized_fleet(data_dir, num_completed):
    """Write ten open tasks and ``num_completed`` completed tasks with calls and remote backups."""
    completed_ids = range(100, 100 + num_completed)
    running_ids = range(5)
    return write_input_tables(
        data_dir,
        cloud_projects=[make_project()],
        queue_data=[
            *(
                make_task(n, RUNNING, backup_id=f"b{n}", updated_at=NOW)
                for n in running_ids
            ),
            *(make_task(n, CLAIMED, updated_at=NOW) for n in range(5, 10)),
            *(make_task(n, COMPLETED, backup_id=f"b{n}") for n in completed_ids),
        ],
        remote_backups=[
            make_remote_backup(f"b{n}", status="creating")
            for n in (*running_ids, *completed_ids)
        ],
        backup_calls=[
            make_call_event(n, "create", ago(days=1), task_id=n, backup_id=f"b{n}")
            for n in completed_ids
        ],
    )


def test_second_cycle_cost_does_not_grow_with_fleet_size(spark, tmp_path):
    metrics_per_run = []
    for num_completed in (2000, 20_000):
        data_dir = write_sized_fleet(tmp_path / str(num_completed), num_completed)
        run_cycle = service.CYCLES["worker_cycle"]
        run_cycle(spark, data_dir, data_dir, DEFAULTS, NOW)
        store = Store(spark, data_dir)
        completed_part = store.latest().tables[QUEUE].parts[0]
        append_parquet_file(
            data_dir,
            CALLS,
            [make_call_event(10**6, "create", NOW, task_id=5, error="no room")],
        )
        with metered(spark) as metrics:
            run_cycle(spark, data_dir, data_dir, DEFAULTS, ago(minutes=-1))
        metrics_per_run.append(metrics)
        assert store.latest().tables[QUEUE].parts[0] == completed_part
        assert to_multiset(store.read(QUEUE), "backup_status") == {
            (1,): 5,
            (2,): num_completed,
            (3,): 1,
            (4,): 4,
        }
        assert values(read_journal(store), "input_rows") == [1, num_completed]
    small_metrics, large_metrics = metrics_per_run
    assert small_metrics["written"] == large_metrics["written"] < 50
    assert large_metrics["shuffled"] <= small_metrics["shuffled"] + 20 < 150
    assert large_metrics["jobs"] <= 45


@pytest.mark.parametrize("can_broadcast", [True, False])
def test_observed_tasks_avoids_full_shuffle_of_remote_backups(
    spark, tmp_path, can_broadcast
):
    data_dir = write_sized_fleet(tmp_path, 20_000)
    spark_conf = {
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "10m" if can_broadcast else -1,
    }
    with simulate_large_tables(spark), configured(spark, spark_conf), metered(
        spark
    ) as metrics:
        observed_df = previews.observed_tasks(spark, data_dir)
        assert index_by_key(observed_df, "id", "remote_status") == dict.fromkeys(
            range(5), "creating"
        )
        assert ("might_contain" in plan_of(observed_df)) != can_broadcast
    assert metrics["shuffled"] < 100


def test_polling_scans_call_log_once_per_cycle(spark, fleet):
    num_calls = 20_000
    data_dir = fleet(
        cloud_projects=[make_project()],
        queue_data=[make_task(1, RUNNING, backup_id="b0")],
        backup_calls=[
            make_call_event(
                n, "status", ago(seconds=n), backup_id=f"b{n % 3}", status="creating"
            )
            for n in range(num_calls)
        ],
    )
    with metered(spark) as metrics:
        assert index_by_key(
            backup.backup_polling(spark, data_dir), "id", "outcome"
        ) == {1: "timed_out"}
    assert num_calls <= metrics["read"] < 1.1 * num_calls
    assert metrics["written"] < 50


def test_relevant_calls_give_same_poll_results_as_full_log(spark, fleet):
    rng = random.Random(0)
    events = [
        make_call_event(
            n,
            rng.choice(["status", "status", "delete", "create"]),
            ago(seconds=30 * rng.randint(-2, 9), microseconds=rng.randint(-1, 1)),
            backup_id=rng.choice([None, *(f"b{n}" for n in range(30))]),
            http_status=rng.choice([200, 200, 404, 500, None]),
            status=rng.choice(["creating", "available", "error", None]),
            error=rng.choice([None, f"refusal {n} " * 20]),
        )
        for n in range(900)
    ]
    running_tasks = [make_task(n, RUNNING, backup_id=f"b{n % 25}") for n in range(30)]
    tables = Tables(
        spark, fleet(queue_data=running_tasks, backup_calls=events + events[:50])
    )
    all_calls_df = tables.calls
    queue_df = tables.queue
    relevant_calls_df = calls.get_relevant_calls(
        all_calls_df, queue_df, ago(minutes=3), NOW, 60
    )
    assert relevant_calls_df.count() <= 25 * 5
    assert to_multiset(
        calls.find_failed_deletes(relevant_calls_df, queue_df)
    ) == to_multiset(calls.find_failed_deletes(all_calls_df, queue_df))
    for poll_time in (ago(minutes=minutes) for minutes in range(4)):
        expected = to_multiset(
            calls.get_latest_poll_statuses(all_calls_df, queue_df, poll_time)
        )
        assert (
            to_multiset(
                calls.get_latest_poll_statuses(relevant_calls_df, queue_df, poll_time)
            )
            == expected
        )


def test_polling_tracks_task_started_by_another_job_between_polls(
    spark, fleet, out, monkeypatch
):
    data_dir = fleet(
        cloud_projects=[make_project()],
        queue_data=[make_task(1, RUNNING, backup_id="b1"), make_task(2, CLAIMED)],
        backup_calls=[
            make_call_event(1, "create", ago(minutes=5), task_id=2, backup_id="b2"),
            make_call_event(
                2, "status", ago(minutes=4), backup_id="b1", status="available"
            ),
            make_call_event(
                3, "status", ago(minutes=4), backup_id="b2", status="available"
            ),
        ],
    )

    def begin_after_another_job(spark, data_dir, out_dir, job, step):
        if job == "backup_polling" and step.endswith(ago(minutes=4).isoformat()):
            backup.create_results(spark, data_dir, out_dir)
        return begin_job(spark, data_dir, out_dir, job, step)

    monkeypatch.setattr(backup, "begin_job", begin_after_another_job)
    polled_df = backup.backup_polling(spark, data_dir, out)
    assert index_by_key(polled_df, "id", "outcome") == {1: "completed", 2: "completed"}


def test_scheduling_checks_trigger_no_spark_jobs(spark, fleet, out):
    data_dir = fleet(
        cloud_projects=[make_project()],
        queue_data=[make_task(1, CLAIMED, updated_at=NOW)],
        report_timestamp=[{"id": 1, "created_at": ago(hours=1)}],
    )
    store = Store(spark, out)
    retry_at = dict.fromkeys(service.CYCLES, ago(hours=-1))
    del retry_at["worker_cycle"]
    reporting.report_cycle(spark, data_dir, out)
    for minutes, expected_cycle in ((1, "worker_cycle"), (5, "backup_cycle")):
        backup.worker_cycle(
            spark, data_dir, out, now=ago(minutes=-minutes), timeout_by_age=True
        )
        with metered(spark) as metrics:
            assert (
                service.get_next_cycle(store, DEFAULTS, NOW, retry_at)[1]
                == expected_cycle
            )
            reporting.report_cycle(spark, data_dir, out, now=ago(minutes=-minutes))
        assert metrics["jobs"] == 0


def test_ingest_keeps_late_events_and_drops_late_duplicates(spark, fleet, out):
    create_event = make_call_event(
        5, "create", ago(days=8), task_id=1, backup_id="newer"
    )
    null_key_event = make_call_event(6, "status", ago(days=1))
    data_dir = fleet(
        cloud_projects=[make_project()],
        queue_data=[
            make_task(1, CLAIMED),
            make_task(2, CLAIMED),
            make_task(3, CLAIMED),
        ],
        backup_calls=[create_event, create_event, null_key_event],
    )
    stream_call_ingest(spark, data_dir, out)
    late_events = [
        make_call_event(
            2, "create", ago(days=9), task_id=1, error="older", received_at=ago(days=8)
        ),
        make_call_event(
            7, "create", ago(days=2), task_id=2, backup_id="late", received_at=NOW
        ),
    ]
    append_parquet_file(data_dir, CALLS, [create_event, null_key_event, *late_events])
    latest_calls_df = stream_call_ingest(spark, data_dir, out)
    counts = index_by_key(latest_calls_df, "subject", "event_id", "calls", "late_calls")
    assert counts == {"1": (5, 2, 1), "2": (7, 1, 1)}
    started_df = backup.create_results(spark, data_dir, out, ingested=True)
    assert index_by_key(started_df, "id", "backup_id") == {
        1: "newer",
        2: "late",
        3: "NULL",
    }
    store = Store(spark, out)
    assert values(read_day_partitions(store, CALL_ARCHIVE), "event_id") == [2, 5, 6, 7]
    partition_df = read_day_partitions(
        store, CALL_ARCHIVE, lambda day: day == "2024-03-23"
    )
    assert values(partition_df, "event_id") == [2, 5]
    assert all("/day=2024-03-23/" in file for file in partition_df.inputFiles())


def test_worker_cycle_results_match_for_raw_log_and_ingested_calls(spark, hostile, out):
    stream_call_ingest(spark, hostile, out)
    result_df = backup.worker_cycle(spark, hostile, out, ingested=True)
    assert to_multiset(result_df) == to_multiset(backup.worker_cycle(spark, hostile))


def test_follow_polls_does_not_read_remote_backups_or_processed_calls(
    spark, fleet, out
):
    def make_poll_event(event_id, backup_id, seconds_ago, **response_fields):
        return make_call_event(
            event_id,
            "status",
            ago(seconds=seconds_ago),
            backup_id=backup_id,
            **response_fields,
        )

    data_dir = fleet(
        cloud_projects=[make_project()],
        queue_data=[
            make_task(n, RUNNING, backup_id=f"b{n}", updated_at=NOW)
            for n in range(1, 5)
        ],
        backup_calls=[
            make_poll_event(n, f"b{n}", 30, status="creating") for n in range(1, 4)
        ],
    )
    run_cycle = service.CYCLES["worker_cycle"]
    settings = Settings(follow_polls=True)
    run_cycle(spark, data_dir, out, settings, NOW)
    # Deliberately corrupt these two files so the cycle fails if it reads either one.
    for table in (REMOTE, CALLS):
        Path(data_dir, f"{table}.parquet", "0000.parquet").write_text("unreadable")
    new_events = [
        make_poll_event(4, "b1", 20, status="available"),
        make_poll_event(
            5, "b1", 10, http_status=500, error="a failed poll hides no answer"
        ),
        make_poll_event(6, "b2", 20, status="error"),
        make_poll_event(7, "b3", 90, status="error", received_at=NOW),
    ]
    append_parquet_file(data_dir, CALLS, new_events)
    run_cycle(spark, data_dir, out, settings, ago(minutes=-1))
    store = Store(spark, out)
    statuses = index_by_key(store.read(QUEUE), "id", "backup_status")
    assert statuses == {1: COMPLETED, 2: FAILED, 3: RUNNING, 4: RUNNING}
    assert index_by_key(store.read(HISTORY), "backup_id", "backup_completed") == {
        "b1": 1,
        "b2": 0,
    }
