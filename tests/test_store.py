"""Tests that store versions are atomic and immutable under job failures and concurrent writes."""

from pathlib import Path
from unittest import mock

import pytest

from tests.fleets import NOW, ago, make_task
from tests.support import index_by_key, configured, metered, stopped_before, values
from volkeeper import session
from volkeeper.schemas import CLOUD_CREATES, COLUMNS, QUEUE, SERVICE_TABLES
from volkeeper.sources import observed
from volkeeper.sources import store as store_module
from volkeeper.sources.files import Folder
from volkeeper.sources.fleet import Tables
from volkeeper.sources.store import ConcurrentCommit, Store


def commit(store, operation, *args):
    txn = store.begin("test")
    getattr(txn, operation)(*args)
    txn.commit()


def test_create_preserves_existing_data(spark, fleet, out):
    store = Store(spark, out)
    store.create()
    assert all(
        dict(store.read(table).dtypes) == COLUMNS[table] for table in SERVICE_TABLES
    )
    commit(
        store, "append", QUEUE, Tables(spark, fleet(queue_data=[make_task(1, 0)])).queue
    )
    Store(spark, out).create()
    assert values(store.read(QUEUE), "id") == [1]


def test_commit_leaves_earlier_versions_unchanged(spark, out):
    store = Store(spark, out)
    commit(store, "replace", "t", spark.range(2))
    commit(store, "append", "t", spark.range(2, 3))
    commit(store, "replace", "t", spark.range(7, 8))
    ids_by_version = [values(store.read("t", store.version(n)), "id") for n in range(3)]
    assert ids_by_version == [[0, 1], [0, 1, 2], [7]]


def test_failed_write_exposes_no_partial_changes(spark, out):
    store = Store(spark, out)
    commit(store, "replace", "t", spark.range(1))
    txn = store.begin("test")
    txn.replace("t", spark.range(5))
    txn.send(CLOUD_CREATES, spark.range(1).toDF("task_id"))
    txn.replace("u", spark.range(1).selectExpr("string(raise_error('disk full')) AS x"))
    with pytest.raises(Exception, match="disk full"):
        txn.commit()
    assert values(store.read("t"), "id") == [0]
    assert store.outbox(CLOUD_CREATES).isEmpty()


def test_next_job_publishes_outbox_batch_committed_by_interrupted_job(spark, out):
    store = Store(spark, out)
    with stopped_before("outbox/"):
        commit(store, "send", CLOUD_CREATES, spark.range(3).toDF("task_id"))
    assert store.outbox(CLOUD_CREATES).isEmpty()
    store.begin("next")
    store.begin("one more")
    assert values(store.outbox(CLOUD_CREATES), "task_id") == [0, 1, 2]


def test_concurrent_publish_of_same_batch_is_idempotent(spark, out):
    store = Store(spark, out)
    original_publish = Folder.publish

    def publish_after_concurrent_job(folder, staging_path, name):
        if name.startswith("outbox/"):
            original_publish(folder, staging_path, name)
        original_publish(folder, staging_path, name)

    with mock.patch.object(Folder, "publish", publish_after_concurrent_job):
        commit(store, "send", CLOUD_CREATES, spark.range(2).toDF("task_id"))
    assert values(store.outbox(CLOUD_CREATES), "task_id") == [0, 1]


def test_finds_latest_version_for_any_version_count(spark, out):
    store = Store(spark, out)
    for count in range(18):
        assert store.version_count() == count
        store.begin("test").commit()


def test_only_first_concurrent_commit_succeeds(spark, out):
    store = Store(spark, out)
    stale_txn = store.begin("slow")
    stale_txn.send(CLOUD_CREATES, spark.range(3).toDF("task_id"))
    commit(store, "replace", "t", spark.range(1))
    with pytest.raises(ConcurrentCommit):
        stale_txn.commit()
    assert store.latest().job == "test"
    assert store.outbox(CLOUD_CREATES).isEmpty()


def test_replayed_step_reads_its_original_results(spark, out):
    store = Store(spark, out)
    first_txn = store.begin("job", NOW)
    first_txn.replace("t", spark.range(1))
    first_txn.commit()
    commit(store, "replace", "t", spark.range(5))
    for step in (NOW, ago(microseconds=1)):
        replayed_txn = store.begin("job", step)
        assert not replayed_txn.is_new
        assert values(replayed_txn.read("t"), "id") == [0]
    assert store.begin("job", ago(microseconds=-1)).is_new


def test_compaction_preserves_appends_and_upserts(spark, out, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    store, expected = Store(spark, out), {}
    for step, operation in enumerate(["append"] * 5 + ["upsert"] * 4 + ["append"]):
        keys = (
            range(step * 10, step * 10 + 2)
            if operation == "append"
            else range(step, step + 4)
        )
        df = spark.range(keys.start, keys.stop).selectExpr("id", f"{step} AS step")
        commit(store, operation, "t", df, *(["id"] if operation == "upsert" else []))
        expected |= dict.fromkeys(keys, step)
        assert index_by_key(store.read("t"), "id", "step") == expected
        table = store.latest().tables["t"]
        assert len(table.parts) <= 3 and len(table.patches) <= 2


def test_deletes_are_compacted_and_eventually_trigger_rewrite(spark, out, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    monkeypatch.setattr(store_module, "REWRITE_ROWS", 2)
    store, table_states = Store(spark, out), []
    commit(store, "replace", "t", spark.range(32))
    for num_deleted in range(5):
        commit(
            store,
            "remove",
            "t",
            spark.range(32 - num_deleted, min(33 - num_deleted, 32)),
        )
        assert values(store.read("t"), "id") == list(range(32 - num_deleted))
        max_id = max(values(store.used_ids("t", store.latest()), "id"))
        table_states.append((len(store.latest().tables["t"].removals), max_id))
    assert table_states == [(0, 31), (1, 31), (2, 31), (1, 31), (0, 31)]


def test_store_tracks_seed_until_it_modifies_service_table(spark, fleet, out):
    data_dir = fleet(queue_data=[make_task(n, 0) for n in range(4)])
    seed_store = Store(spark, data_dir, seed_dir=data_dir)
    store = Store(spark, out, seed_dir=data_dir)
    commit(store, "replace", "answers", spark.range(1))
    commit(seed_store, "remove", QUEUE, spark.range(1))
    assert values(store.read(QUEUE), "id") == [1, 2, 3]
    commit(store, "remove", QUEUE, spark.range(3, 4))
    commit(seed_store, "remove", QUEUE, spark.range(1, 2))
    assert values(store.read(QUEUE), "id") == [1, 2]


def test_jobs_read_latest_store_version_in_input_directory(spark, fleet, out):
    data_dir = fleet(queue_data=[make_task(1, 0), make_task(2, 0)])
    store = Store(spark, data_dir, seed_dir=data_dir)
    commit(store, "replace", QUEUE, store.read(QUEUE).filter("id = 2"))
    assert values(Tables(spark, data_dir).queue, "id") == [2]
    assert values(Store(spark, out, seed_dir=data_dir).read(QUEUE), "id") == [2]


def test_intermediate_results_are_written_under_checkpoint_root(spark):
    root = session.get_checkpoint_root(spark).removeprefix("file:")
    assert root in session.new_scratch_path(spark, "x")
    assert all(root in file for file in session.written(spark.range(3)).inputFiles())
    session.checkpoint_df(spark.range(3))
    assert list(
        Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).glob("rdd-*")
    )


def test_rejects_cluster_without_checkpoint_directory():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_root(mock_spark)


def test_configure_preserves_user_overrides(spark):
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    with configured(spark, {key: "false"}):
        session.configure(spark)
        assert spark.conf.get(key) == "false"


def test_write_reports_row_count_and_id_range_without_extra_job(spark, out):
    store = Store(spark, out)
    with metered(spark) as metrics:
        txn = store.begin("test")
        txn.record("t", spark.range(5, 9))
        assert txn.figures("t") == (4, 5, 8)
        txn.append("t", spark.range(9).filter("id < 0"))
        txn.commit()
        table = store.latest().tables["t"]
    assert (metrics["jobs"], len(table.parts), table.highest_id) == (2, 1, 8)


def test_metrics_are_read_from_files_when_observation_times_out(
    spark, out, monkeypatch
):
    monkeypatch.setattr(observed, "PATIENCE_SECONDS", 0)
    assert observed.write_with_metrics(spark.range(5, 9), out) == (4, 5, 8)


def test_small_patches_are_compacted_without_rewriting_table(spark, out, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    store = Store(spark, out)
    for step, size in enumerate([100, 3, 2, 1]):
        commit(
            store,
            "upsert",
            "t",
            spark.range(size).selectExpr("id", f"{step} AS step"),
            "id",
        )
    assert index_by_key(store.read("t").filter("id < 4"), "id", "step") == {
        0: 3,
        1: 2,
        2: 1,
        3: 0,
    }
    table = store.latest().tables["t"]
    assert (table.parts, len(table.patches)) == (store.version(0).tables["t"].parts, 2)
