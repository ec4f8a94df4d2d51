"""Tests that key lookups on the stored backup history avoid a full table scan."""

from hashlib import md5
from unittest import mock

import pyarrow as pa
import pytest

from tests.support import values
from volkeeper.operators import keyed
from volkeeper.schemas import COLUMNS, HISTORY
from volkeeper.sources.store import Store
from volkeeper.sources.tables import conform_to_schema

FILES, FILE_ROWS = 8, 5000


@pytest.fixture(scope="module")
def history(spark):
    df = spark.range(FILES * FILE_ROWS, numPartitions=FILES)
    df = df.selectExpr("id", "md5(string(id)) AS backup_id")
    txn = Store(spark).begin("fill")
    txn.replace(HISTORY, conform_to_schema(df, COLUMNS[HISTORY]))
    txn.commit()
    return txn.read(HISTORY)


def create_backup_ids_df(spark, ids, *extra_backup_ids):
    backup_ids = [md5(b"%d" % n).hexdigest() for n in ids]
    column = pa.array([*backup_ids, *backup_ids, *extra_backup_ids], pa.string())
    return spark.createDataFrame(pa.table({"backup_id": column}))


@pytest.mark.parametrize("count", [2, 200])
def test_skips_files_without_matching_keys(spark, history, count):
    matched_df = keyed.probe_table(
        history, create_backup_ids_df(spark, range(count), None, "", "a'b"), "backup_id"
    )
    assert sorted(row.id for row in matched_df.collect()) == list(range(count))
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 2 * FILE_ROWS


@pytest.mark.parametrize("count", [0, 3, 4])
def test_returns_all_matches_at_and_above_filter_key_limit(spark, history, count):
    ids = [n * FILE_ROWS for n in range(count)]
    with mock.patch.object(keyed, "MAX_PROBED_KEYS", 3):
        matched_df = keyed.probe_table(
            history, create_backup_ids_df(spark, ids, None), "backup_id"
        )
    assert values(matched_df, "id") == ids
