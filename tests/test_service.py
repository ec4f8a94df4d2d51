"""Tests that run the service over several cycles with simulated cloud responses."""

from unittest import mock

import pytest

from tests.fleets import (
    NOW,
    append_parquet_file,
    ago,
    make_call_event,
    make_remote_backup,
    make_project,
    make_history_row,
    make_server,
    make_task,
    volume,
)
from tests.support import to_multiset, index_by_key, values
from volkeeper import Settings
from volkeeper.operators.calls import NO_PARENT_ERROR
from volkeeper.plans import service
from volkeeper.plans.backup import backup_cycle
from volkeeper.schemas import (
    CALLS,
    CLOUD_CREATES,
    CLOUD_DELETES,
    HISTORY,
    QUEUE,
    REMOTE,
    REPORT_PAGES,
)
from volkeeper.sources.store import Store


def minutes_later(minutes):
    return ago(minutes=-minutes)


def reply_to_create_requests(store, data_dir, requested_at, error=None):
    """Simulate cloud replies to the create requests made at `requested_at`; return the requests."""
    requests = [
        row
        for row in store.outbox(CLOUD_CREATES).collect()
        if row.requested_at == requested_at
    ]
    for row in requests:
        backup_id = None if error else f"backup-{row.task_id}"
        reply = {
            "task_id": row.task_id,
            "backup_id": backup_id,
            "incremental": row.incremental,
        }
        event_id = row.task_id * 100 + row.version
        append_parquet_file(
            data_dir,
            CALLS,
            [make_call_event(event_id, "create", requested_at, error=error, **reply)],
        )
        if backup_id:
            append_parquet_file(
                data_dir,
                REMOTE,
                [make_remote_backup(backup_id, volume_id=row.volume_id)],
            )
    return requests


def test_backup_is_created_reported_and_expired_across_restarts(spark, fleet, out):
    data_dir = fleet(
        cloud_projects=[make_project()],
        cloud_servers=[
            make_server(
                "s1", ["brief"], metadata={"backup": "true", "retention": "5min"}
            ),
            make_server("s2", ["lasting"]),
        ],
        cloud_volumes=[volume("brief"), volume("lasting")],
    )
    store = Store(spark, out)
    settings = Settings(sender_email=None, backup_min_interval=600)
    first_run_df = service.conductor_service(spark, data_dir, out, settings, until=NOW)
    assert index_by_key(first_run_df, "cycle", "cloud_creates") == {
        "backup_cycle": 2,
        "retention_cycle": 0,
    }
    assert [
        request.incremental
        for request in reply_to_create_requests(store, data_dir, NOW)
    ] == [False, False]

    assert service.conductor_service(
        spark, data_dir, out, settings, until=minutes_later(0.5)
    ).isEmpty()
    second_run_df = service.conductor_service(
        spark, data_dir, out, settings, minutes_later(0.5), until=minutes_later(30)
    )
    assert sorted(to_multiset(second_run_df, "ran_at", "cycle", "backup_data")) == [
        (minutes_later(1), "worker_cycle", 2),
        (minutes_later(20), "retention_cycle", 2),
        (minutes_later(30), "backup_cycle", 2),
    ]
    backup_by_volume = index_by_key(store.read(HISTORY), "volume_id", "backup_id")
    (report,) = values(store.outbox(REPORT_PAGES), "content")
    assert all(backup_id in report for backup_id in backup_by_volume.values())
    assert values(store.outbox(CLOUD_DELETES), "backup_id") == [
        backup_by_volume["brief"]
    ]
    assert [
        request.incremental
        for request in reply_to_create_requests(store, data_dir, minutes_later(30))
    ] == [True, True]


def test_rejected_incremental_is_retried_as_full_backup(spark, fleet, out):
    data_dir = fleet(
        cloud_projects=[make_project()],
        cloud_servers=[make_server()],
        cloud_volumes=[volume()],
        backup_data=[make_history_row(1)],
    )
    store = Store(spark, out)
    backup_cycle(spark, data_dir, out)
    (rejected,) = reply_to_create_requests(store, data_dir, NOW, error=NO_PARENT_ERROR)
    assert rejected.incremental
    for minutes in (30, 60):
        backup_cycle(spark, data_dir, out, now=minutes_later(minutes))
    (retried,) = reply_to_create_requests(store, data_dir, minutes_later(60))
    assert (retried.task_id, retried.incremental) == (rejected.task_id, False)
    backup_cycle(spark, data_dir, out, now=minutes_later(90))
    incremental_by_backup = index_by_key(
        store.read(HISTORY), "backup_id", "incremental"
    )
    assert incremental_by_backup[f"backup-{rejected.task_id}"] is False


def test_long_timeout_preserves_schedule_without_accumulating_claims(
    spark, fleet, out, monkeypatch
):
    monkeypatch.setattr(service, "POLL_SECONDS", 1200)
    data_dir = fleet(
        cloud_projects=[make_project()],
        cloud_servers=[make_server(volumes=["unanswered"])],
        cloud_volumes=[volume("unanswered")],
        queue_data=[make_task(n, 1, backup_id=f"b{n}", updated_at=NOW) for n in (1, 2)],
        remote_backups=[make_remote_backup("b1", status="creating")],
    )
    store = Store(spark, out)
    settings = Settings(backup_cycle_timeout="1h")
    run_log_df = service.conductor_service(
        spark, data_dir, out, settings, until=minutes_later(60)
    )
    assert sorted(
        to_multiset(run_log_df.filter("cycle <> 'retention_cycle'"), "ran_at", "cycle")
    ) == [
        (minutes_later(minutes), "worker_cycle" if minutes % 30 else "backup_cycle")
        for minutes in (0, 20, 30, 50, 60)
    ]
    pending_df = store.read(QUEUE, store.last_of("worker_cycle"))
    assert index_by_key(pending_df, "volume_id", "backup_status") == {
        "v1": 1,
        "v2": 1,
        "unanswered": 4,
    }
    assert index_by_key(store.read(QUEUE), "volume_id", "backup_status") == {
        "v1": 3,
        "unanswered": 3,
    }
    assert values(store.outbox(CLOUD_CREATES), "volume_id") == ["unanswered"]
    assert values(
        store.outbox(CLOUD_DELETES).filter("cause = 'cancelled'"), "backup_id"
    ) == ["b1"]


@pytest.mark.parametrize(
    ("failing", "other", "period"),
    [("retention_cycle", "backup_cycle", 30), ("backup_cycle", "retention_cycle", 20)],
)
def test_repeatedly_failing_cycle_does_not_block_other_cycle(
    spark, out, failing, other, period
):
    sleep_durations = []
    run_times = {name: [] for name in service.CYCLES}

    def fake_clock():
        return minutes_later(sum(sleep_durations) / 60)

    def make_fake_cycle(name):
        def run(spark, data_dir, out_dir, settings, now):
            if now >= minutes_later(360):
                raise KeyboardInterrupt
            run_times[name].append(now)
            if name == failing:
                raise OSError("a listing is out of reach")
            Store(spark, out_dir).begin(name, now).commit()

        return run

    with mock.patch.dict(
        service.CYCLES, {name: make_fake_cycle(name) for name in service.CYCLES}
    ):
        with pytest.raises(KeyboardInterrupt):
            service.serve(
                spark, "", out, clock=fake_clock, sleep=sleep_durations.append
            )
    assert run_times[other] == [
        minutes_later(minutes) for minutes in range(0, 360, period)
    ]
    assert run_times[failing] == [minutes_later(minutes) for minutes in range(360)]
