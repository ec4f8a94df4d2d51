"""Cycles avoid shuffling large tables even when nothing is small enough to broadcast."""

from collections import Counter
from hashlib import md5, sha512
from unittest import mock

import pytest

from tests.fleets import (
    NOW,
    ago,
    make_call_event,
    make_remote_backup,
    make_project,
    make_history_row,
    make_task,
)
from tests.support import (
    simulate_large_tables,
    to_multiset,
    index_by_key,
    metered,
    values,
)
from volkeeper.operators import keyed
from volkeeper.plans import service
from volkeeper.plans.retention import due_retention
from volkeeper.schemas import CALL_ARCHIVE, CLAIMED, COMPLETED, HISTORY, QUEUE, RUNNING
from volkeeper.settings import DEFAULTS
from volkeeper.sources.daily import read_day_partitions
from volkeeper.sources.store import Store
from volkeeper.streaming.calls import stream_call_ingest

FLEET_SIZE = 20_000


@pytest.mark.parametrize("probed_keys", [1, keyed.MAX_PROBED_KEYS])
def test_worker_cycle_does_not_shuffle_listing_history_or_old_calls(
    spark, fleet, out, probed_keys
):
    old_ids = range(100, 100 + FLEET_SIZE)
    data = fleet(
        cloud_projects=[make_project()],
        queue_data=[
            *(
                make_task(n, RUNNING, backup_id=f"b{n}", updated_at=NOW)
                for n in (1, 2, 100)
            ),
            *(make_task(n, CLAIMED, updated_at=NOW) for n in (3, 101)),
        ],
        backup_data=[make_history_row(n) for n in old_ids],
        remote_backups=[
            make_remote_backup("b1", status="creating"),
            *(make_remote_backup(f"b{n}") for n in (2, *old_ids)),
        ],
        backup_calls=[
            make_call_event(n, "create", NOW, task_id=n, backup_id=f"b{n}")
            for n in old_ids
        ],
    )
    stream_call_ingest(spark, data, out)
    with mock.patch.object(keyed, "MAX_PROBED_KEYS", probed_keys):
        with simulate_large_tables(spark), metered(spark) as metrics:
            service.CYCLES["worker_cycle"](spark, data, out, DEFAULTS, NOW)
    store = Store(spark, out)
    expected_statuses = {
        1: RUNNING,
        2: COMPLETED,
        3: CLAIMED,
        100: COMPLETED,
        101: COMPLETED,
    }
    assert index_by_key(store.read(QUEUE), "id", "backup_status") == expected_statuses
    assert values(store.read(HISTORY), "backup_id") == sorted(
        f"b{n}" for n in (2, *old_ids)
    )
    assert metrics["shuffled"] < FLEET_SIZE / 10


def test_retention_shuffles_only_due_listing_rows(spark, fleet):
    rows = [make_history_row(n, created_at=ago(days=40 - n)) for n in (1, 2, 3)]
    data = fleet(
        cloud_projects=[make_project()],
        backup_data=[*rows, make_history_row(4, created_at=NOW, incremental=True)],
        remote_backups=[make_remote_backup(f"b{n}") for n in range(2, FLEET_SIZE)],
    )
    with simulate_large_tables(spark), metered(spark) as metrics:
        actions = index_by_key(due_retention(spark, data), "backup_id", "action")
    assert actions == {"b1": "delete_row", "b2": "request_delete", "b3": "blocked"}
    assert metrics["shuffled"] < FLEET_SIZE / 10


def test_read_after_bulk_delete_does_not_shuffle_remaining_rows(spark, fleet, out):
    store = Store(
        spark,
        out,
        seed_dir=fleet(backup_data=[make_history_row(n) for n in range(FLEET_SIZE)]),
    )
    txn = store.begin("remove")
    txn.remove(HISTORY, txn.read(HISTORY).filter("id % 16 = 0"))
    txn.commit()
    with simulate_large_tables(spark), metered(spark) as metrics:
        assert values(store.read(HISTORY), "id") == [
            n for n in range(FLEET_SIZE) if n % 16
        ]
    assert metrics["shuffled"] < FLEET_SIZE / 4


def test_non_duplicate_calls_are_archived_without_shuffle(spark, fleet, out):
    volume_ids = [sha512(b"%d" % n).hexdigest() for n in range(FLEET_SIZE)]
    events = [
        make_call_event(n, "status", NOW, backup_id="b1", volume_id=v)
        for n, v in enumerate(volume_ids)
    ]
    data = fleet(backup_calls=[*events, *events[:100], events[0] | {"volume_id": None}])
    with metered(spark) as metrics:
        latest = stream_call_ingest(spark, data, out)
    archive = read_day_partitions(Store(spark, out), CALL_ARCHIVE)
    assert to_multiset(archive, "event_id", "volume_id") == Counter(
        [*enumerate(volume_ids), (0, None)]
    )
    assert index_by_key(latest, "subject", "calls") == {"b1": FLEET_SIZE + 1}
    assert 2 * FLEET_SIZE < metrics["written"] < 2.1 * FLEET_SIZE
    assert metrics["shuffled_bytes"] < FLEET_SIZE * len(volume_ids[0]) / 4


def test_stored_ids_are_compressed(spark, fleet, out):
    rows = [
        make_history_row(n, backup_id=md5(b"%d" % n).hexdigest())
        for n in range(FLEET_SIZE)
    ]
    txn = Store(spark, out, seed_dir=fleet(backup_data=rows)).begin("copy")
    with metered(spark) as metrics:
        txn.record("ids", txn.read(HISTORY).select("backup_id"))
    assert 0 < metrics["written_bytes"] < FLEET_SIZE * 24
