"""Test helpers for comparing results, collecting Spark metrics and simulating scale and failures."""

from __future__ import annotations

import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from volkeeper.operators.ordered import SLICE_ROWS_CONF
from volkeeper.sources.files import Folder


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def to_multiset(rows: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples."""
    table = rows.select(list(columns)) if columns else rows
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def index_by_key(rows: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to a column value, or a tuple for multiple columns. Keys must be unique."""
    records = list(to_multiset(rows, key, *columns).elements())
    assert len({row[0] for row in records}) == len(records), f"{key} repeats"
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in records}


def values(rows: DataFrame, column: str) -> list:
    """Return the sorted values of a column."""
    return sorted(value for (value,) in to_multiset(rows, column).elements())


def assert_matches(rows: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows are equal, ignoring row order."""
    actual = rows.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert (
        list(to_multiset(actual) - to_multiset(expected))[:3]
        == list(to_multiset(expected) - to_multiset(actual))[:3]
        == []
    )


def plan_of(rows: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan if the DataFrame has been collected."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def configured(spark: SparkSession, settings: dict[str, object]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_large_table_settings(slice_rows: int = 4) -> dict[str, object]:
    """Return settings that force large-table code paths: sliced groups and shuffle joins."""
    return {SLICE_ROWS_CONF: slice_rows, "spark.sql.autoBroadcastJoinThreshold": -1}


def simulate_large_tables(spark: SparkSession, slice_rows: int = 4):
    """Return a context manager that temporarily applies :func:`get_large_table_settings`."""
    return configured(spark, get_large_table_settings(slice_rows))


@contextmanager
def metered(spark: SparkSession):
    """Collect Spark metrics for the block. The yielded counter is populated on exit.

    It holds the number of ``jobs``, the ``read``, ``shuffled`` and ``written`` row counts,
    and the ``shuffled_bytes`` and ``written_bytes`` sizes.
    """
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids_per_job = [list(job.stageIds) for job in jobs]
    metrics["jobs"] = len(stage_ids_per_job)
    for stage in map(
        jvm_sc.statusStore().lastStageAttempt, set(sum(stage_ids_per_job, []))
    ):
        metrics["read"] += stage.inputRecords()
        metrics["shuffled"] += stage.shuffleWriteRecords()
        metrics["written"] += stage.outputRecords()
        metrics["shuffled_bytes"] += stage.shuffleWriteBytes()
        metrics["written_bytes"] += stage.outputBytes()


@contextmanager
def stopped_before(prefix: str):
    """Inject a failure just before a store entry with this prefix is published.

    Asserts that the block raises the injected error.
    """
    original_publish = Folder.publish

    def publish_or_fail(folder, draft, name):
        if name.startswith(prefix):
            raise OSError("stopped by the test")
        original_publish(folder, draft, name)

    with mock.patch.object(Folder, "publish", publish_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
