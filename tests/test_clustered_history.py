"""Test that clustered history matches unclustered results without a full shuffle or scan."""

import re
import shutil
from collections import Counter
from unittest import mock

import pytest

from tests.fleets import (
    ago,
    build_arrow_table,
    generate_chain_combinations,
    make_remote_backup,
    make_project,
    make_history_row,
    make_server,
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
from volkeeper.jobs import JOBS
from volkeeper.operators import colocated, keyed
from volkeeper.plans.lookups import history_lookup
from volkeeper.plans.upkeep import cluster_history
from volkeeper.schemas import COLUMNS, HISTORY
from volkeeper.sources import history
from volkeeper.sources.fleet import Tables
from volkeeper.sources.store import Store
from volkeeper.sources.tables import conform_to_schema

NUM_ROWS = 90_000


def create_history_df(spark, rows):
    return spark.createDataFrame(build_arrow_table(HISTORY, rows))


def count_shuffles_above_bucket_scans(df):
    """Return the number of shuffles between each bucketed scan and the root of the query plan."""
    path, counts = [], []
    for line in plan_of(df).splitlines():
        depth = re.match(r"[ :+-]*", line).end()
        path = [node for node in path if node[0] < depth] + [(depth, line[depth:])]
        if "history_by_" in line:
            counts.append(sum(operator.startswith("Exchange") for _, operator in path))
    return counts


@pytest.fixture(scope="module")
def large(spark, hostile, tmp_path_factory):
    """Build a skewed history (one volume has a third of the rows), cluster it, then modify it."""
    data_dir = str(
        shutil.copytree(hostile, tmp_path_factory.mktemp("large") / "it's a fleet")
    )
    volume_expr = "IF(id % 3 = 0, 'hot', 'v' || id DIV 30) AS volume_id"
    history_df = spark.range(NUM_ROWS).selectExpr(
        "id", "'b' || id AS backup_id", volume_expr, "now() created_at"
    )
    txn = Store(spark, data_dir, seed_dir=data_dir).begin("fill")
    txn.replace(HISTORY, conform_to_schema(history_df, COLUMNS[HISTORY]))
    txn.commit()
    with simulate_large_tables(spark, 2000), configured(
        spark, {"spark.sql.adaptive.enabled": False}
    ):
        cluster_history(spark, data_dir, data_dir, buckets=16)
    txn = Store(spark, data_dir).begin("change")
    txn.append(
        HISTORY, create_history_df(spark, [make_history_row(NUM_ROWS, volume_id="v1")])
    )
    txn.remove(HISTORY, spark.range(30, 57))
    txn.commit()
    return data_dir


def test_backup_method_and_chains_do_not_shuffle_buckets(spark, large):
    with simulate_large_tables(spark, 2000):
        assert count_shuffles_above_bucket_scans(
            JOBS["backup_method"](spark, large)
        ) == [0, 0]
        assert (
            count_shuffles_above_bucket_scans(JOBS["backup_chains"](spark, large))[0]
            == 0
        )


def test_hot_volume_is_stored_in_slices_instead_of_buckets(spark, large):
    layout_dir = f"{large}/{Tables(spark, large).keyed_history.layout.folder}/volume_id"
    hot_df = spark.read.parquet(f"{layout_dir}/*").filter("volume_id = 'hot'")
    rows_per_file = index_by_key(
        hot_df.groupBy("_metadata.file_path").count(), "file_path", "count"
    )
    assert all(
        "/slices/" in path and count < NUM_ROWS / 12
        for path, count in rows_per_file.items()
    )


def test_lookup_with_fresh_catalog_prunes_reads_and_includes_changes(spark, large):
    layout = Tables(spark, large).keyed_history.layout
    initial_version_count = Store(spark, large).version_count()
    for key in history.KEYS:
        spark.sql(f"DROP TABLE IF EXISTS {layout.table_name(key)}")
    with metered(spark) as metrics:
        result = history_lookup(
            spark, large, large, ["v1", "v1", "V1"], ["b7", "b31", f"b{NUM_ROWS}"]
        )
        result = result.toArrow()
    assert to_multiset(result, "lookup_key", "position", "id") == Counter(
        [("v1", 1, NUM_ROWS), ("v1", 2, 59), ("v1", 3, 58), ("V1", 0, None)]
        + [("b7", 1, 7), ("b31", 0, None), (f"b{NUM_ROWS}", 1, NUM_ROWS)]
    )
    assert metrics["read"] < NUM_ROWS / 3
    assert Store(spark, large).version_count() == initial_version_count


def test_many_delete_requests_shuffle_history_at_most_once(spark, large, fleet):
    requests = [{"request_id": n, "backup_id": f"b{7 * n}"} for n in range(1100)]
    unclustered_dir = fleet(
        delete_requests=requests,
        backup_data=[make_history_row(n) for n in range(NUM_ROWS)],
    )
    with simulate_large_tables(spark), metered(spark) as unclustered_metrics:
        JOBS["delete_permission"](spark, unclustered_dir)
    with simulate_large_tables(spark), metered(spark) as clustered_metrics:
        responses_df = JOBS["delete_permission"](spark, unclustered_dir, large)
    assert values(responses_df.filter("body = 'True'"), "backup_id") == [
        "b35",
        "b42",
        "b49",
        "b56",
    ]
    assert unclustered_metrics["shuffled"] < 1.1 * NUM_ROWS and clustered_metrics[
        "shuffled"
    ] < 10 * len(requests)


def test_history_becomes_stale_as_changes_accumulate(spark, large, hostile):
    assert not Tables(spark, hostile).keyed_history.is_stale()
    with mock.patch.object(history, "STALE_ROWS", 1):
        assert Tables(spark, hostile).keyed_history.is_stale()
        assert not Tables(spark, large).keyed_history.is_stale()
        with mock.patch.object(history, "STALE_SHARE", 28 / NUM_ROWS):
            assert Tables(spark, large).keyed_history.is_stale()


@pytest.fixture(scope="module")
def twins(spark, hostile, tmp_path_factory):
    """Apply the same changes to an unclustered and a clustered copy of the edge-case dataset."""
    base_dir = tmp_path_factory.mktemp("twins")
    unclustered_dir, clustered_dir = (
        str(shutil.copytree(hostile, base_dir / name)) for name in "ab"
    )
    with simulate_large_tables(spark, 40):
        cluster_history(spark, clustered_dir, clustered_dir)
    counts_df = (
        Tables(spark, unclustered_dir)
        .history.dropna(subset="volume_id")
        .groupBy("volume_id")
        .count()
    )
    growing_volume_id, other_volume_id = (
        row.volume_id for row in counts_df.orderBy("count", "volume_id").take(2)
    )
    volume_ids = [
        *[growing_volume_id] * 30,
        other_volume_id,
        other_volume_id,
        None,
        "new",
    ]
    new_rows = [
        make_history_row(
            10**6 + n,
            volume_id=volume_id,
            incremental=n % 4 > 0,
            created_at=ago(minutes=n),
        )
        for n, volume_id in enumerate(volume_ids)
    ]
    for data_dir in (unclustered_dir, clustered_dir):
        txn = Store(spark, data_dir, seed_dir=data_dir).begin("change")
        original_df = txn.read(HISTORY)
        updates_df = original_df.filter("id % 11 = 0").selectExpr(
            "* EXCEPT (volume_id)", "'new' volume_id"
        )
        txn.append(HISTORY, create_history_df(spark, new_rows))
        txn.upsert(HISTORY, updates_df, "id")
        txn.remove(HISTORY, txn.read(HISTORY).filter("id % 7 = 0"))
        txn.commit()
    return unclustered_dir, clustered_dir


@pytest.mark.parametrize(
    "name",
    [
        *(
            "backup_method",
            "backup_chains",
            "failure_streaks",
            "backup_spacing",
            "backup_plan",
        ),
        *("method_rule_audit", "delete_permission", "record_history", "due_retention"),
        *("retention_cycle", "retention_effective", "expiry_calendar", "queue_health"),
    ],
)
def test_clustered_and_unclustered_results_match_after_changes(spark, twins, name):
    unclustered_dir, clustered_dir = twins
    expected = to_multiset(JOBS[name](spark, unclustered_dir))
    assert to_multiset(JOBS[name](spark, clustered_dir)) == expected
    with (
        simulate_large_tables(spark, 40),
        mock.patch.object(keyed, "MAX_PROBED_KEYS", 5),
        mock.patch.object(colocated, "MOST_GUESTS", 5),
    ):
        assert to_multiset(JOBS[name](spark, clustered_dir)) == expected


def test_clustering_preserves_retention_results_for_all_short_chains(spark, fleet):
    data_dir = fleet(**generate_chain_combinations())
    expected = to_multiset(JOBS["retention_cycle"](spark, data_dir))
    cluster_history(spark, data_dir, data_dir)
    assert to_multiset(JOBS["retention_cycle"](spark, data_dir)) == expected


VOLUMES, BACKUPS_EACH = 200, 200


@pytest.fixture(scope="module")
def busy(spark, tmp_path_factory):
    """Cluster a history with one expired backup per volume, then append a new backup for each."""

    def make_backup_row(row_id):
        backup_index, volume_index = divmod(row_id, VOLUMES)
        keys = {"volume_id": f"v{volume_index}", "instance_id": f"s{volume_index}"}
        created_at = ago(
            minutes=BACKUPS_EACH - backup_index, days=0 if backup_index else 40
        )
        return make_history_row(
            row_id, **keys, created_at=created_at, incremental=backup_index % 3 == 2
        )

    rows = [make_backup_row(row_id) for row_id in range(VOLUMES * BACKUPS_EACH)]
    data_dir = write_input_tables(
        tmp_path_factory.mktemp("busy"),
        cloud_projects=[make_project()],
        cloud_servers=[
            make_server(f"s{n}", metadata={"retention": "1mon"}) for n in range(50)
        ],
        backup_data=rows[:-VOLUMES],
        remote_backups=[make_remote_backup(row["backup_id"]) for row in rows[:VOLUMES]],
    )
    cluster_history(spark, data_dir, data_dir)
    txn = Store(spark, data_dir).begin("change")
    txn.append(HISTORY, create_history_df(spark, rows[-VOLUMES:]))
    txn.commit()
    return data_dir


@pytest.mark.parametrize(
    "name", ["backup_chains", "expiry_calendar", "retention_cycle"]
)
def test_new_rows_and_retention_policies_do_not_cause_full_shuffle(spark, busy, name):
    with simulate_large_tables(spark, 2000), metered(spark) as metrics:
        result = JOBS[name](spark, busy).toArrow()
    assert len(result) == VOLUMES * BACKUPS_EACH
    assert metrics["shuffled"] < len(result) / 5


def test_clustering_shuffles_each_row_once_per_key(spark, fleet):
    num_rows = 20_000
    data_dir = fleet(
        backup_data=[
            make_history_row(n, volume_id=f"v{n // 2}") for n in range(num_rows)
        ]
    )
    with metered(spark) as metrics:
        history.cluster(Store(spark, seed_dir=data_dir).begin("cluster"))
    assert 2 * num_rows <= metrics["shuffled"] < 2.1 * num_rows


@pytest.mark.parametrize("width", [10, 100])
def test_bucket_size_is_bounded_regardless_of_row_width(spark, fleet, out, width):
    bucket_bytes = 50_000
    keys = [f"{n:0{width}d}" for n in range(4000)]
    rows = [
        make_history_row(n, backup_id=key, volume_id=key) for n, key in enumerate(keys)
    ]
    with mock.patch.object(history, "BUCKET_BYTES", bucket_bytes):
        result_df = history_lookup(
            spark, fleet(backup_data=rows), out, keys[:1], keys[-1:]
        )
    assert index_by_key(result_df, "kind", "id") == {
        "volume": 0,
        "backup": len(rows) - 1,
    }
    buckets_df = spark.read.parquet(f"{out}/tables/{HISTORY}/*/*/buckets")
    rows_per_file = values(buckets_df.groupBy("_metadata.file_path").count(), "count")
    assert sum(rows_per_file) == 2 * len(rows)
    assert (
        max(rows_per_file) * (8 * len(buckets_df.columns) + 2 * width)
        < 1.3 * bucket_bytes
    )


@pytest.mark.parametrize("partitions", [5, 24])
def test_bulk_lookup_avoids_full_shuffle_for_any_partition_count(
    spark, large, partitions
):
    keys_df = spark.range(100, 1200).selectExpr("'b' || id AS backup_id")
    with configured(spark, {"spark.sql.shuffle.partitions": partitions}):
        with simulate_large_tables(spark, 2000), metered(spark) as metrics:
            result_df = history_lookup(spark, large, large, backup_ids=keys_df)
            assert values(result_df, "id") == list(range(100, 1200))
    assert metrics["shuffled"] < NUM_ROWS / 5


def test_first_lookup_limits_history_scans(spark, fleet, out):
    num_rows = 20_000
    rows = [
        make_history_row(n, volume_id=f"v{n // 100}" if n else None)
        for n in range(num_rows)
    ]
    data_dir = fleet(backup_data=rows)
    volume_ids = [f"v{n}" for n in range(200)]
    with simulate_large_tables(spark, 2000), metered(spark) as metrics:
        result = history_lookup(spark, data_dir, out, volume_ids, ["b0"]).toArrow()
    assert len(result) == num_rows
    assert metrics["read"] < 7 * num_rows
    assert Store(spark, out).latest().table(HISTORY).highest_id == num_rows - 1


@pytest.mark.parametrize("slice_rows", [2, 2000])
def test_lookup_assigns_positions_with_duplicates_and_null_or_empty_keys(
    spark, fleet, out, slice_rows
):
    hot_rows = [make_history_row(n, volume_id="hot") for n in range(40)]
    edge_case_rows = [
        make_history_row(50, volume_id=None),
        *[make_history_row(51, volume_id="")] * 2,
    ]
    null_id_row = make_history_row(52, volume_id="lone") | {"id": None}
    data_dir = fleet(backup_data=[*hot_rows, *edge_case_rows, null_id_row])
    volume_ids = ["hot", "", None, "lone", "none"]
    with simulate_large_tables(spark, slice_rows):
        result = history_lookup(
            spark, data_dir, out, volume_ids, ["b50", "b50"]
        ).toArrow()
    assert to_multiset(result, "lookup_key", "position", "id", "volume_id") == Counter(
        [("hot", 40 - n, n, "hot") for n in range(40)]
        + [("", 1, 51, ""), ("", 2, 51, ""), ("lone", 1, None, "lone")]
        + [("none", 0, None, None), ("b50", 1, 50, None)]
    )


def test_hot_volume_lookup_computes_positions_in_slices(spark, large):
    with simulate_large_tables(spark, 2000):
        result_df = history_lookup(spark, large, large, ["hot"])
        assert "_slice" in plan_of(result_df)
        assert values(result_df, "position") == list(range(1, NUM_ROWS // 3 - 9 + 1))
