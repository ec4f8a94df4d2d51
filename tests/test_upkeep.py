"""Tests for store initialization, version diffs and detection of unreferenced folders."""

import re
from pathlib import Path
from unittest import mock

from pyspark.sql import DataFrameReader

from tests.fleets import ago, make_project, make_history_row, make_task
from tests.support import index_by_key, stopped_before, values
from volkeeper.plans import backup, retention, upkeep
from volkeeper.schemas import CLAIMED, COLUMNS, HISTORY, PLANNED, QUEUE, REPORT_TIMES
from volkeeper.sources.store import Store
from volkeeper.sources.tables import read_table


def test_create_store_creates_three_empty_tables(spark, out):
    row_counts = index_by_key(
        upkeep.create_store(spark, out), "table_name", "row_count"
    )
    assert row_counts == {HISTORY: 0, QUEUE: 0, REPORT_TIMES: 0}


def test_import_database_partitions_by_id_range_and_adds_missing_columns(
    spark, fleet, out
):
    data_dir = fleet(
        queue_data=[make_task(5, PLANNED), make_task(90, PLANNED)],
        backup_data=[make_history_row(7)],
    )
    partitioning = {}

    def fake_jdbc(reader, url, table, properties, **partition_options):
        table_name = re.search(r"(?:FROM |^)(\w+)", table)[1]
        df = read_table(spark, data_dir, table_name).drop("reason", "incremental")
        partitioning[table_name] = [
            partition_options.get(key)
            for key in ("lowerBound", "upperBound", "numPartitions")
        ]
        return df if partition_options else df.selectExpr("min(id)", "max(id)")

    with mock.patch.object(DataFrameReader, "jdbc", fake_jdbc):
        profiles_df = upkeep.import_database(spark, "jdbc:made-up", out, connections=4)
    assert index_by_key(profiles_df, "table_name", "row_count") == {
        HISTORY: 1,
        QUEUE: 2,
        REPORT_TIMES: 0,
    }
    assert partitioning == {
        HISTORY: [7, 8, 4],
        QUEUE: [5, 91, 4],
        REPORT_TIMES: [0, 1, 4],
    }
    assert dict(Store(spark, out).read(QUEUE).dtypes) == COLUMNS[QUEUE]


def test_version_changes_reports_updated_and_deleted_rows(spark, fleet, out):
    queue = [
        make_task(1, PLANNED),
        make_task(2, PLANNED, project_id="unlisted"),
        make_task(3, CLAIMED),
    ]
    data_dir = fleet(cloud_projects=[make_project()], queue_data=queue)
    backup.backup_dispatch(spark, data_dir, out)
    changes = index_by_key(
        upkeep.version_changes(spark, data_dir, out), "id", "change", "changed_columns"
    )
    assert changes == {
        1: ("updated", "backup_status, updated_at"),
        2: ("deleted", None),
    }


def test_unused_folders_lists_paths_not_referenced_by_retained_versions(
    spark, hostile, out
):
    with stopped_before("versions/"):
        retention.soft_remove(spark, hostile, out)
    orphaned_paths = {f"file:{path}" for path in Path(out).glob("tables/*/*")}
    for days in range(3):
        retention.soft_remove(spark, hostile, out, now=ago(days=-days))
    store = Store(spark, out)
    unused_paths = values(upkeep.unused_folders(spark, out, keep=2), "path")

    def references_unused_path(version):
        tables = store.version(version).tables.values()
        part_paths = [
            store.folder.path(part) for table in tables for part in table.parts
        ]
        return any(path.startswith(tuple(unused_paths)) for path in part_paths)

    assert orphaned_paths and orphaned_paths < set(unused_paths)
    assert [references_unused_path(version) for version in range(3)] == [
        True,
        False,
        False,
    ]
