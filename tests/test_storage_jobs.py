"""Tests for inventory loading, schema upgrades and exactly-once processing of write requests."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.fleets import (
    NOW,
    append_parquet_file,
    ago,
    build_arrow_table,
    make_remote_backup,
    make_project,
    make_history_row,
    make_request,
    make_task,
)
from tests.support import (
    simulate_large_tables,
    assert_matches,
    to_multiset,
    index_by_key,
    run_sql,
    values,
)
from volkeeper.plans import backup, storage
from volkeeper.schemas import (
    COLUMNS,
    HISTORY,
    LISTINGS,
    PLANNED,
    QUEUE,
    REJECTED_REQUESTS,
    REPORT_TIMES,
    STORE_REQUESTS,
    USERS,
)
from volkeeper.sources import landing, revisions
from volkeeper.sources.store import Store
from volkeeper.sources.tables import read_table
from volkeeper.statements import load_statement
from volkeeper.streaming.requests import stream_queue_merge

SHORT_ID_PATTERN = re.compile("[a-z2-7]{12}")


def test_listings_round_trip_through_json(spark, hostile, tmp_path, out):
    for listing in LISTINGS:
        landing.write_listing(
            read_table(spark, hostile, listing), str(tmp_path), listing
        )
    attachments_df = storage.load_inventory(spark, str(tmp_path), out)
    for listing in LISTINGS:
        original, loaded = (
            read_table(spark, d, listing).toArrow() for d in (hostile, out)
        )
        assert sorted(map(repr, loaded.to_pylist())) == sorted(
            map(repr, original.to_pylist())
        )
    expected = run_sql(hostile, load_statement("attachments")).drop_columns("opted_in")
    assert to_multiset(attachments_df, *expected.column_names) == to_multiset(expected)


def test_rejects_malformed_listing(spark, tmp_path):
    (tmp_path / USERS).mkdir()
    # The truncated line is synthetic test data.
    (tmp_path / USERS / "part.json").write_text('{"user_id": "u1"}\n{"user_id": "u')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        landing.read_listing(spark, str(tmp_path), USERS).collect()


def test_schema_upgrade_adds_null_columns_idempotently(spark, tmp_path, out):
    for table, revision, row in [
        (QUEUE, 0, make_task(1, PLANNED)),
        (QUEUE, 1, make_task(2, PLANNED, volume_name="")),
        (QUEUE, 3, make_task(3, PLANNED, incremental=False, reason="why")),
        (HISTORY, 1, make_history_row(4)),
    ]:
        folder = tmp_path / revisions.revision_folder(table, revision)
        folder.mkdir(parents=True)
        legacy_table = build_arrow_table(table, [row]).select(
            revisions.get_columns_at_revision(table, revision)
        )
        pq.write_table(legacy_table, folder / "part.parquet")
    for _ in range(2):
        upgraded_df = storage.upgrade_schema(spark, str(tmp_path), out)
        assert index_by_key(
            upgraded_df, "id", "from_revision", "volume_name", "incremental", "reason"
        ) == {
            1: (0, None, None, None),
            2: (1, "", None, None),
            3: (3, None, False, "why"),
            4: (1, None, None, None),
        }
    store = Store(spark, out)
    assert store.version_count() == 1
    assert store.latest().progress["schema_upgrade"].step == revisions.CURRENT_REVISION
    assert store.read(QUEUE).columns == list(COLUMNS[QUEUE])
    assert store.read(REPORT_TIMES).isEmpty()


def test_invalid_task_records_are_quarantined_with_payload(spark, fleet, out):
    # The truncated payload is synthetic test data.
    payloads = [{"backup_status": "0"}, '{"backup_sta', {"backup_status": 7}]
    requests = [
        make_request(n, QUEUE, "insert", payload) for n, payload in enumerate(payloads)
    ]
    storage.conform_queue(spark, fleet(store_requests=requests + requests), out)
    store = Store(spark, out)
    assert index_by_key(store.read("valid_tasks"), "request_id", "backup_status") == {
        0: PLANNED
    }
    assert index_by_key(
        store.read("quarantined_tasks"), "request_id", "problem", "payload"
    ) == {
        1: ("bad_json", '{"backup_sta'),
        2: ("bad_status", '{"backup_status": 7}'),
    }


def test_appended_backups_match_reference_sql_and_get_unique_ids(spark, hostile, out):
    with simulate_large_tables(spark):
        result_df = storage.append_backups(spark, hostile, out)
        assert_matches(
            result_df.drop("new_id"),
            run_sql(hostile, load_statement("appended_history")),
        )
    id_pairs = list(to_multiset(result_df, "backup_id", "new_id").elements())
    assert all(
        SHORT_ID_PATTERN.fullmatch(new_id) if backup_id is None else new_id is None
        for backup_id, new_id in id_pairs
    )
    stored_ids = index_by_key(Store(spark, out).read(HISTORY), "backup_id", "id")
    assert sorted(stored_ids) == sorted(
        backup_id or new_id for backup_id, new_id in id_pairs
    )
    assert len(set(stored_ids.values())) == len(stored_ids)


def test_incremental_append_applies_requests_once_and_records_rejections(
    spark, fleet, out
):
    payloads = [
        {"backup_id": "b1"},
        {"backup_id": "new"},
        {"backup_id": "new"},
        "[]",
        {},
    ]
    requests = [
        make_request(n, HISTORY, "insert", payload)
        for n, payload in enumerate(payloads)
    ]
    data_dir = fleet(backup_data=[make_history_row(1)], store_requests=requests)
    storage.append_backups(spark, data_dir, out)
    append_parquet_file(
        data_dir,
        STORE_REQUESTS,
        [requests[4], make_request(9, HISTORY, "insert", {"backup_id": "late"})],
    )
    second_run_df = storage.append_backups(spark, data_dir, out)
    assert values(second_run_df.filter("source = 'request'"), "source_id") == [9]
    store = Store(spark, out)
    assert store.read(HISTORY).count() == 4
    causes = index_by_key(store.read(REJECTED_REQUESTS), "request_id", "cause")
    assert causes == {0: "in_history", 2: "requested_earlier", 3: "bad_json"}


def test_queue_merge_is_idempotent_and_records_rejections(spark, fleet, out):
    earlier = ago(hours=1)
    requests = [
        make_request(1, QUEUE, "insert", {"volume_id": "fresh"}),
        make_request(
            2,
            QUEUE,
            "update",
            {"reason": None, "volume_name": "n"},
            row_id=1,
            ts=earlier,
        ),
        make_request(3, QUEUE, "delete", row_id=2),
        make_request(4, QUEUE, "update", {"reason": "x"}, row_id=77),
        make_request(5, QUEUE, "update", "[]", row_id=1),
        make_request(6, QUEUE, "get", {"id": 1}),
    ]
    data_dir = fleet(
        queue_data=[make_task(1, PLANNED, reason="old"), make_task(2, PLANNED)],
        store_requests=requests,
    )
    store = Store(spark, out)
    for _ in range(2):
        storage.queue_merge(spark, data_dir, out)
        updated, inserted = store.read(QUEUE).orderBy("id").collect()
        assert (updated.reason, updated.volume_name, updated.updated_at) == (
            None,
            "n",
            earlier,
        )
        assert inserted.id > 2 and SHORT_ID_PATTERN.fullmatch(inserted.backup_id)
        causes = index_by_key(store.read(REJECTED_REQUESTS), "request_id", "cause")
        assert causes == {4: "unknown_row", 5: "bad_json", 6: "not_a_write"}


@pytest.mark.parametrize("merge", [storage.queue_merge, stream_queue_merge])
def test_late_arriving_updates_do_not_overwrite_newer_values(spark, fleet, out, merge):
    def make_update(request_id, minutes_ago, **fields):
        return make_request(
            request_id, QUEUE, "update", fields, row_id=1, ts=ago(minutes=minutes_ago)
        )

    def merge_and_read_task():
        merge(spark, data_dir, out)
        columns = "backup_status", "reason", "volume_name", "updated_at"
        return index_by_key(Store(spark, out).read(QUEUE), "id", *columns)[1]

    data_dir = fleet(
        cloud_projects=[make_project()],
        queue_data=[make_task(1, PLANNED, backup_id="b")],
        remote_backups=[make_remote_backup("b")],
        store_requests=[make_update(1, 2, backup_status=1, reason="newer")],
    )
    assert merge_and_read_task() == (1, "newer", None, ago(minutes=2))
    append_parquet_file(
        data_dir,
        STORE_REQUESTS,
        [make_update(2, 30, reason="older", volume_name="late")],
    )
    assert merge_and_read_task() == (1, "newer", "late", ago(minutes=2))
    backup.wip_transition(spark, data_dir, out)
    append_parquet_file(data_dir, STORE_REQUESTS, [make_update(3, 1, reason="newest")])
    assert merge_and_read_task() == (2, "newest", "late", NOW)


def test_unmatched_deletes_are_recorded_as_rejected(spark, fleet, out):
    requests = [
        make_request(1, QUEUE, "delete", row_id=1),
        make_request(2, QUEUE, "delete", row_id=2),
        make_request(3, HISTORY, "delete"),
    ]
    history = [make_history_row(1), make_history_row(2)]
    data_dir = fleet(
        backup_data=history, queue_data=[make_task(1, 0)], store_requests=requests
    )
    paths_before = sorted(Path(data_dir).rglob("*"))
    storage.delete_rows(spark, data_dir, out)
    store = Store(spark, out)
    assert (values(store.read(HISTORY), "id"), values(store.read(QUEUE), "id")) == (
        [1, 2],
        [],
    )
    assert values(store.read(REJECTED_REQUESTS), "request_id") == [2, 3]
    assert sorted(Path(data_dir).rglob("*")) == paths_before


@pytest.mark.parametrize("rewrite_rows", [1, 1_000_000])
def test_repeated_delete_does_not_remove_newer_row(
    spark, fleet, out, monkeypatch, rewrite_rows
):
    monkeypatch.setattr("volkeeper.sources.store.REWRITE_ROWS", rewrite_rows)
    data_dir = fleet()
    store = Store(spark, out)
    first_id = None
    for n, backup_id in enumerate(["first", "second"]):
        append_parquet_file(
            data_dir,
            STORE_REQUESTS,
            [make_request(n, HISTORY, "insert", {"backup_id": backup_id})],
        )
        storage.append_backups(spark, data_dir, out)
        first_id = first_id or values(store.read(HISTORY), "id")[0]
        append_parquet_file(
            data_dir,
            STORE_REQUESTS,
            [make_request(10 + n, HISTORY, "delete", row_id=first_id)],
        )
        storage.delete_rows(spark, data_dir, out)
    assert values(store.read(HISTORY), "backup_id") == ["second"]


@pytest.mark.parametrize("merge", [storage.queue_merge, stream_queue_merge])
def test_earlier_delete_of_unknown_id_does_not_remove_later_task(
    spark, fleet, out, merge
):
    data_dir = fleet(
        queue_data=[make_task(1, 0)],
        store_requests=[make_request(1, QUEUE, "delete", row_id=7)],
    )
    merge(spark, data_dir, out)
    txn = Store(spark, out).begin("test")
    txn.append(
        QUEUE, spark.createDataFrame(build_arrow_table(QUEUE, [make_task(7, 0)]))
    )
    txn.commit()
    append_parquet_file(
        data_dir,
        STORE_REQUESTS,
        [make_request(2, QUEUE, "update", {"reason": "new"}, row_id=7)],
    )
    assert values(merge(spark, data_dir, out).dropna(subset="reason"), "reason") == [
        "new"
    ]
