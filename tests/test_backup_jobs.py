"""Test the backup jobs' stored state, outbox requests, settings and restart behavior."""

from unittest import mock

import pytest

from tests.fleets import (
    NOW,
    ago,
    make_call_event,
    make_remote_backup,
    make_project,
    make_history_row,
    make_server,
    make_task,
    volume,
)
from tests.support import to_multiset, index_by_key, stopped_before, values
from volkeeper import Settings, schemas
from volkeeper.operators.calls import NO_PARENT_ERROR
from volkeeper.plans import backup
from volkeeper.schemas import (
    CLAIMED,
    CLOUD_CREATES,
    CLOUD_DELETES,
    COMPLETED,
    FAILED,
    HISTORY,
    PLANNED,
    QUEUE,
    RUNNING,
)
from volkeeper.sources.store import Store

BACKDATED = ago(seconds=315_360_000)
OUTBOXES = (
    CLOUD_CREATES,
    CLOUD_DELETES,
    schemas.REPORT_PAGES,
    schemas.REPORT_RECEIVERS,
)


def snapshot_store_state(store):
    tables = {name: to_multiset(store.read(name)) for name in schemas.SERVICE_TABLES}
    return tables | {name: to_multiset(store.outbox(name)) for name in OUTBOXES}


@pytest.fixture
def plannable(fleet):
    return fleet(
        cloud_projects=[make_project()],
        cloud_servers=[
            make_server(
                "s1", ["after_full", "deep", "recent", "just_failed", "broken"]
            ),
            make_server("s2", ["unwanted"], metadata={"nightly": "TRUE"}),
        ],
        cloud_volumes=[
            *map(volume, ["after_full", "deep", "recent", "just_failed", "unwanted"]),
            volume("broken", status="error"),
        ],
        backup_data=[
            make_history_row(1, volume_id="after_full"),
            *(
                make_history_row(n, volume_id="deep", incremental=n > 2)
                for n in (2, 3, 4)
            ),
            make_history_row(5, volume_id="recent", created_at=ago(seconds=1799)),
            make_history_row(
                6,
                volume_id="just_failed",
                created_at=ago(seconds=5),
                backup_completed=0,
            ),
        ],
        queue_data=[make_task(7, COMPLETED)],
        backup_calls=[make_call_event(1, "create", ago(days=1), task_id=90_000)],
    )


@pytest.mark.parametrize(
    ("settings", "incremental", "full"),
    [
        (Settings(), "after_full", "deep broken"),
        (Settings(full_backup_depth=0), "", "after_full deep broken"),
        (Settings(full_backup_depth=3), "after_full deep", "broken"),
        (
            Settings(backup_min_interval=0),
            "after_full recent just_failed",
            "deep broken",
        ),
        (Settings(count_failed_backups=False), "after_full", "deep broken just_failed"),
        (Settings(backup_metadata_key=None), "after_full", "deep broken unwanted"),
        (Settings(backup_metadata_key="nightly"), "", "unwanted"),
    ],
)
def test_backup_plan_respects_settings(spark, plannable, settings, incremental, full):
    planned_df = backup.backup_plan(spark, plannable, settings=settings)
    expected = dict.fromkeys(incremental.split(), True) | dict.fromkeys(
        full.split(), False
    )
    assert index_by_key(planned_df, "volume_id", "incremental") == expected


def test_backup_plan_is_idempotent_and_does_not_reuse_purged_task_ids(
    spark, plannable, out
):
    first_plan = to_multiset(backup.backup_plan(spark, plannable, out))
    assert to_multiset(backup.backup_plan(spark, plannable, out)) == first_plan
    created_at_by_id = index_by_key(
        Store(spark, out).read(QUEUE).filter("id <> 7"), "id", "created_at"
    )
    assert list(created_at_by_id.values()) == [NOW] * 3
    assert min(created_at_by_id) > 90_000


def test_dispatch_commits_claims_before_publishing_requests(spark, fleet, out):
    queue = [
        make_task(1, PLANNED, volume_id="v", instance_name="web", volume_name="disk"),
        make_task(2, PLANNED, volume_id="v"),
        make_task(3, PLANNED, project_id="unlisted"),
    ]
    data_dir = fleet(cloud_projects=[make_project()], queue_data=queue)
    store = Store(spark, out)
    with stopped_before("versions/"):
        backup.backup_dispatch(spark, data_dir, out)
    assert store.outbox(CLOUD_CREATES).isEmpty()
    backup.backup_dispatch(spark, data_dir, out)
    stored_tasks = index_by_key(store.read(QUEUE), "id", "backup_status", "updated_at")
    assert stored_tasks == {1: (CLAIMED, NOW), 2: (PLANNED, None)}
    create_requests = index_by_key(
        store.outbox(CLOUD_CREATES), "task_id", "backup_name", "incremental"
    )
    assert create_requests == {1: ("web_disk_1711886400", False)}


def test_create_results_is_idempotent(spark, hostile, out):
    backup.create_results(spark, hostile, out)
    queue_after_first_run = to_multiset(Store(spark, out).read(QUEUE))
    backup.create_results(spark, hostile, out, now=ago(minutes=-30))
    assert to_multiset(Store(spark, out).read(QUEUE)) == queue_after_first_run


@pytest.fixture
def running(fleet):
    backup_ids = ["done", "done", "known", "broke", "slow", "stuck", "gone", "NULL"]
    return fleet(
        cloud_projects=[make_project()],
        queue_data=[
            make_task(n, RUNNING, backup_id=backup_id)
            for n, backup_id in enumerate(backup_ids, start=1)
        ],
        remote_backups=[
            make_remote_backup("done"),
            make_remote_backup("known"),
            make_remote_backup("broke", status="error"),
            make_remote_backup("slow", status="creating"),
            make_remote_backup("stuck", status="creating"),
        ],
        backup_data=[make_history_row(50, backup_id="known")],
        backup_calls=[
            make_call_event(
                1, "delete", ago(minutes=1), backup_id="stuck", error="busy"
            )
        ],
    )


def get_new_history(store):
    new_history_df = store.read(HISTORY).filter("id > 50")
    assert (
        len(index_by_key(store.read(HISTORY), "id", "backup_id"))
        == new_history_df.count() + 1
    )
    return index_by_key(
        new_history_df, "backup_id", "volume_id", "backup_completed", "created_at"
    )


def test_wip_transition_records_finished_backups_and_deletes_failed_ones(
    spark, running, out
):
    backup.wip_transition(spark, running, out)
    store = Store(spark, out)
    statuses = index_by_key(store.read(QUEUE), "id", "backup_status")
    assert statuses == {1: 2, 2: 2, 3: 2, 4: FAILED, 5: RUNNING, 6: RUNNING, 8: FAILED}
    assert get_new_history(store) == {
        "done": ("v1", 1, NOW),
        "broke": ("v4", 0, BACKDATED),
    }
    assert values(store.outbox(CLOUD_DELETES), "backup_id") == ["broke"]


def test_cancel_overdue_waits_for_timeout(spark, running, out):
    invalid_timeout_settings = Settings(backup_cycle_timeout="1m")
    before_timeout_df = backup.cancel_overdue(
        spark, running, out, invalid_timeout_settings, cycle_start=ago(seconds=299)
    )
    assert before_timeout_df.isEmpty()
    store = Store(spark, out)
    assert store.version_count() == 0
    backup.cancel_overdue(
        spark, running, out, invalid_timeout_settings, cycle_start=ago(seconds=300)
    )
    assert index_by_key(store.read(QUEUE), "id", "backup_status") == dict.fromkeys(
        range(1, 7), FAILED
    )
    assert values(store.outbox(CLOUD_DELETES), "backup_id") == [
        "broke",
        "done",
        "known",
        "slow",
    ]
    assert {row[1:] for row in get_new_history(store).values()} == {(0, BACKDATED)}


def test_worker_cycle_finalizes_all_running_tasks(spark, running, out):
    backup.worker_cycle(spark, running, out, Settings(failed_backup_age=0))
    store = Store(spark, out)
    assert set(values(store.read(QUEUE), "updated_at")) == {NOW}
    delete_requests = index_by_key(store.outbox(CLOUD_DELETES), "backup_id", "cause")
    assert delete_requests == {
        "broke": "failed",
        "slow": "cancelled",
        "stuck": "delete_failed",
    }
    expected = {"done": ("v1", 1, NOW), "broke": ("v4", 0, NOW), "slow": ("v5", 0, NOW)}
    assert get_new_history(store) == expected
    assert store.outbox(schemas.REPORT_PAGES).isEmpty()


def test_worker_cycle_sends_requests_only_for_newly_claimed_tasks_without_response(
    spark, fleet, out
):
    data_dir = fleet(
        cloud_projects=[make_project()],
        queue_data=[
            make_task(1, PLANNED),
            make_task(2, CLAIMED),
            make_task(3, PLANNED, incremental=True),
        ],
        backup_calls=[
            make_call_event(
                1, "create", ago(minutes=1), task_id=3, error=NO_PARENT_ERROR
            )
        ],
    )
    result_df = backup.worker_cycle(spark, data_dir, out)
    assert index_by_key(result_df, "id", "backup_status") == {
        1: CLAIMED,
        2: CLAIMED,
        3: PLANNED,
    }
    store = Store(spark, out)
    assert index_by_key(store.read(QUEUE), "id", "updated_at") == {
        1: NOW,
        2: None,
        3: NOW,
    }
    assert values(store.outbox(CLOUD_CREATES), "task_id") == [1]


def test_record_history_is_idempotent(spark, running, out):
    first_run_df = backup.record_history(spark, running, out)
    assert values(first_run_df.filter("is_new"), "backup_id") == [
        "broke",
        "done",
        "slow",
    ]
    second_run_df = backup.record_history(spark, running, out, now=ago(minutes=-30))
    assert values(second_run_df, "is_new") == [False] * 4


@pytest.mark.parametrize(
    ("job", "stops"),
    [
        (
            backup.backup_cycle,
            ["versions/", "outbox/cloud_creates", "outbox/report_pages"],
        ),
        (
            backup.cycle_restart,
            ["versions/00000000", "versions/00000001", "outbox/cloud_deletes"],
        ),
    ],
)
def test_job_interrupted_at_each_step_matches_uninterrupted_run(
    spark, hostile, tmp_path, job, stops
):
    baseline_dir = str(tmp_path / "unbroken")
    interrupted_dir = str(tmp_path / "broken")
    expected = to_multiset(job(spark, hostile, baseline_dir))
    for prefix in stops:
        with stopped_before(prefix):
            job(spark, hostile, interrupted_dir)
    for _ in range(2):
        assert to_multiset(job(spark, hostile, interrupted_dir)) == expected
    state = snapshot_store_state(Store(spark, interrupted_dir))
    assert state == snapshot_store_state(Store(spark, baseline_dir))
    assert state[CLOUD_CREATES] and state[CLOUD_DELETES]


def test_later_restart_does_not_duplicate_requests(spark, hostile, out):
    sent_requests = to_multiset(backup.cycle_restart(spark, hostile, out))
    assert (
        to_multiset(backup.cycle_restart(spark, hostile, out, now=ago(hours=-1)))
        == sent_requests
    )


def test_each_poll_commits_results_and_remaining_tasks_time_out(spark, fleet, out):
    backup_ids = ["quick", "broken", "stubborn", "slow"]
    data_dir = fleet(
        cloud_projects=[make_project()],
        queue_data=[
            make_task(n, RUNNING, backup_id=backup_id)
            for n, backup_id in enumerate([*backup_ids, "quick"])
        ],
        backup_calls=[
            make_call_event(
                1, "status", ago(minutes=4), backup_id="quick", status="available"
            ),
            make_call_event(
                2, "status", ago(seconds=239), backup_id="broken", status="error"
            ),
            make_call_event(
                3, "status", ago(seconds=59), backup_id="slow", status="available"
            ),
            make_call_event(4, "delete", NOW, backup_id="stubborn", error="busy"),
        ],
    )
    with stopped_before("versions/00000002"):
        backup.backup_polling(spark, data_dir, out)
    assert index_by_key(
        backup.backup_polling(spark, data_dir, out), "id", "outcome", "decided_at"
    ) == {
        0: ("completed", ago(minutes=4)),
        1: ("failed", ago(minutes=3)),
        2: ("timed_out", NOW),
        3: ("timed_out", NOW),
        4: ("completed", ago(minutes=4)),
    }
    store = Store(spark, out)
    assert values(store.read(HISTORY, store.version(1)), "backup_id") == ["quick"]
    assert index_by_key(
        store.read(HISTORY), "backup_id", "backup_completed", "created_at"
    ) == {
        "quick": (1, ago(minutes=4)),
        "broken": (0, ago(minutes=3, seconds=315_360_000)),
        "slow": (0, ago(seconds=315_360_000)),
    }
    assert values(store.outbox(CLOUD_DELETES), "backup_id") == [
        "broken",
        "slow",
        "stubborn",
    ]
    assert values(store.read(QUEUE).filter("reason IS NOT NULL"), "id") == [1, 2, 3]


def test_polling_stops_when_no_tasks_are_running(spark, fleet, out):
    data_dir = fleet(queue_data=[make_task(1, RUNNING)])
    for _ in range(2):
        assert index_by_key(
            backup.backup_polling(spark, data_dir, out), "id", "outcome"
        ) == {1: "prefailed"}
    assert Store(spark, out).version_count() == 1
    assert backup.backup_polling(spark, data_dir, out, now=ago(minutes=-30)).isEmpty()


def test_failed_backup_is_excluded_from_history_when_cloud_delete_fails(
    spark, fleet, out
):
    data_dir = fleet(
        cloud_projects=[make_project()],
        queue_data=[make_task(n, RUNNING, backup_id=f"b{n}") for n in (1, 2)],
        remote_backups=[make_remote_backup(f"b{n}", status="error") for n in (1, 2)],
        backup_calls=[make_call_event(1, "delete", NOW, backup_id="b2", error="busy")],
    )
    history_timestamps = index_by_key(
        backup.wip_transition(spark, data_dir, out), "id", "history_created_at"
    )
    assert history_timestamps == {1: ago(seconds=315_360_000), 2: None}
    store = Store(spark, out)
    assert values(store.read(HISTORY), "backup_id") == ["b1"]
    assert values(store.outbox(CLOUD_DELETES), "backup_id") == ["b1", "b2"]


@pytest.mark.parametrize("timeout", ["5min", "1h"])
def test_polling_runs_for_adjacent_or_overlapping_cycles(spark, fleet, out, timeout):
    data_dir = fleet(
        cloud_projects=[make_project()],
        queue_data=[make_task(1, RUNNING, backup_id="slow"), make_task(2, CLAIMED)],
        backup_calls=[
            make_call_event(1, "create", NOW, task_id=2, backup_id="next"),
            make_call_event(2, "status", NOW, backup_id="next", status="available"),
        ],
    )
    store = Store(spark, out)
    settings = Settings(backup_cycle_timeout=timeout)
    with mock.patch.object(backup, "POLL_SECONDS", 3300):
        backup.backup_polling(spark, data_dir, out, settings)
        backup.create_results(spark, data_dir, out)
        for _ in range(2):
            polled_df = backup.backup_polling(
                spark, data_dir, out, settings, ago(minutes=-5)
            )
            assert index_by_key(polled_df, "id", "outcome", "decided_at") == {
                2: ("completed", NOW)
            }
    assert index_by_key(store.read(HISTORY), "backup_id", "backup_completed") == {
        "slow": 0,
        "next": 1,
    }
