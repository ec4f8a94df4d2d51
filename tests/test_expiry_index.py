"""Index-based retention matches the full cycle while evaluating only the volumes that are due."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.fleets import (
    NOW,
    ago,
    build_arrow_table,
    make_remote_backup,
    generate_adversarial_fleet,
    make_project,
    make_history_row,
    make_server,
)
from tests.support import to_multiset, index_by_key, stopped_before, values
from volkeeper import Settings
from volkeeper.plans.retention import delete_pacing, due_retention, retention_cycle
from volkeeper.schemas import (
    CLOUD_DELETES,
    EXPIRY_INDEX,
    HISTORY,
    PACED_DELETES,
    SERVERS,
)
from volkeeper.sources.store import Store


def overwrite_server_listing(data_dir, servers):
    pq.write_table(
        build_arrow_table(SERVERS, servers),
        Path(data_dir, f"{SERVERS}.parquet", "0000.parquet"),
    )


def commit_rows(store, operation, rows, *key):
    txn = store.begin("test")
    getattr(txn, operation)(
        HISTORY, store.spark.createDataFrame(build_arrow_table(HISTORY, rows)), *key
    )
    txn.commit()


def test_indexed_cycles_match_full_cycles_as_fleet_changes(spark, fleet, tmp_path):
    tables = generate_adversarial_fleet(seed=3)
    data = fleet(**tables)
    full_store, indexed_store = (
        Store(spark, str(tmp_path / name), seed_dir=data) for name in "ab"
    )

    def assert_cycles_match(days_ago, settings=Settings()):
        expected = retention_cycle(
            spark, data, full_store.folder.root, settings, ago(days=days_ago)
        )
        actual = due_retention(
            spark, data, indexed_store.folder.root, settings, ago(days=days_ago)
        )
        assert to_multiset(actual) == to_multiset(expected.filter("action <> 'keep'"))
        return indexed_store.latest().notes[EXPIRY_INDEX]["since"]

    assert assert_cycles_match(40) == assert_cycles_match(1) == 0
    retentions = [{"retention": "1h"}, {"retention": "2mon1d"}, {}]
    updated_servers = [
        row | {"metadata": retentions[sum(row["instance_id"].encode()) % 3]}
        for row in tables[SERVERS]
    ]
    overwrite_server_listing(data, updated_servers)
    for store in (full_store, indexed_store):
        commit_rows(
            store,
            "append",
            [make_history_row(10**6, volume_id="new", created_at=ago(days=3650))],
        )
    assert assert_cycles_match(0) == assert_cycles_match(-70) == 0
    assert assert_cycles_match(-71, Settings(retention_time="1y")) > 0
    assert to_multiset(indexed_store.read(HISTORY)) == to_multiset(
        full_store.read(HISTORY)
    )


def test_only_due_and_pending_volumes_are_evaluated(spark, fleet, out):
    ages = {"stuck": 18, "tomorrow": 16.5, "young": 1}
    rows = [
        make_history_row(n, volume_id=v, created_at=ago(days=ages[v]))
        for n, v in enumerate(ages)
    ]
    remote_backups = [make_remote_backup(row["backup_id"]) for row in rows]
    data = fleet(
        cloud_projects=[make_project()], backup_data=rows, remote_backups=remote_backups
    )
    store = Store(spark, out, seed_dir=data)

    def run_cycle(days_ahead):
        due_retention(spark, data, out, now=ago(days=-days_ahead))
        dfs = map(store.read, ("watched_expiries", "due_backups"))
        return [values(df, "volume_id") for df in dfs]

    with stopped_before("days/"):
        due_retention(spark, data, out)
    assert run_cycle(0.01) == [["stuck"], ["stuck"]]
    assert run_cycle(0.5) == [["stuck", "tomorrow"], ["stuck"]]
    assert run_cycle(0.51) == [["stuck", "tomorrow"]] * 2
    commit_rows(store, "upsert", [rows[2] | {"created_at": ago(days=99)}], "id")
    assert run_cycle(0.52) == [["stuck", "tomorrow", "young"]] * 2


def test_newer_chains_of_due_volume_are_indexed_but_not_evaluated(spark, fleet, out):
    rows = [
        make_history_row(n, created_at=ago(days=18 - n), incremental=n % 3 > 0)
        for n in range(12)
    ]
    remote_backups = [make_remote_backup(row["backup_id"]) for row in rows[4:]]
    data = fleet(
        cloud_projects=[make_project()], backup_data=rows, remote_backups=remote_backups
    )
    for days_ahead, expected_ids in ((0, [0, 1, 2, 3]), (4, [1, 2, 3, 4, 5, 6])):
        actions = due_retention(spark, data, out, now=ago(days=-days_ahead))
        assert values(Store(spark, out).read("due_backups"), "id") == expected_ids
    assert to_multiset(actions, "action") == {("delete_row",): 3, ("blocked",): 1}


@pytest.mark.parametrize(
    ("retention", "created_at"),
    [("1mon", ago(days=31, seconds=1)), ("1mon2d", ago(days=33, seconds=1))],
)
def test_month_end_does_not_delay_expiry(spark, fleet, out, retention, created_at):
    data = fleet(
        cloud_servers=[make_server(metadata={"retention": retention})],
        backup_data=[make_history_row(1, created_at=created_at)],
    )
    assert due_retention(spark, data, out, now=ago(days=20)).isEmpty()
    assert values(due_retention(spark, data, out, now=ago(days=2)), "backup_id") == [
        "b1"
    ]


def test_cycle_writes_throttled_deletes_to_single_outbox(spark, hostile, out):
    due_retention(spark, hostile, out, Settings(delete_pause=2))
    store = Store(spark, out)
    columns = ("backup_id", "not_before")
    schedule = index_by_key(store.outbox(CLOUD_DELETES), *columns)
    assert (
        schedule == index_by_key(delete_pacing(spark, hostile), *columns)
        and max(schedule.values()) > NOW
    )
    assert store.outbox(PACED_DELETES).isEmpty()
