"""Tests for the physical plan properties that determine job performance."""

import re
from unittest import mock

import pytest

from tests.fleets import NOW
from tests.support import simulate_large_tables, configured, plan_of
from volkeeper.jobs import JOBS
from volkeeper.operators import ordered, permission, planning, tasks
from volkeeper.plans import lookups
from volkeeper.sources.fleet import Tables


@pytest.fixture(autouse=True)
def whole_plan_texts(spark):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        yield


def test_filters_are_pushed_down_to_scan(spark, sample):
    plan = plan_of(lookups.filter_dsl(spark, sample(0.001)))
    assert "EqualTo(backup_id,NULL)" in plan
    assert "GreaterThan(created_at,2024-03-31T11:30)" in plan


def test_pagination_avoids_global_sort(spark, sample):
    plan = plan_of(
        lookups.page_after(spark, sample(0.001), {"created_at": NOW, "id": 5})
    )
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    assert "LessThan(created_at,2024-03-31T12:00)" in plan


def test_recent_backup_modes_limits_history_before_shuffle(spark, sample):
    plan = plan_of(
        planning.get_recent_backup_modes(Tables(spark, sample(0.001)).history, depth=2)
    )
    _, before_shuffle = plan.split("Exchange")
    assert "WindowGroupLimit" in before_shuffle
    assert "struct<id:bigint,volume_id:string,incremental:boolean>" in before_shuffle


@pytest.mark.parametrize(
    "name", ["backup_chains", "backup_spacing", "failure_streaks", "method_rule_audit"]
)
def test_history_scans_shuffle_once_without_skew(spark, sample, name):
    assert plan_of(JOBS[name](spark, sample(0.001))).count("Exchange") == 1


@pytest.mark.parametrize("name", ["backup_chains", "expiry_calendar", "task_versions"])
def test_bidirectional_windows_sort_once(spark, sample, name):
    assert plan_of(JOBS[name](spark, sample(0.001))).count("Sort [") == 1


def count_shuffles(plan):
    return len(re.findall(r"\bExchange", plan))


def test_history_and_remote_backups_are_each_joined_once(spark, sample):
    tables = Tables(spark, sample(0.001))
    with simulate_large_tables(spark):
        permission_plan = plan_of(
            permission.answers(tables.delete_requests.distinct(), tables.history)
        )
        status_plan = plan_of(tasks.with_remote_status(tables.queue, tables.remote))
    assert (count_shuffles(permission_plan), permission_plan.count("FileScan")) == (
        4,
        2,
    )
    assert (
        count_shuffles(status_plan),
        status_plan.count("remote_backups.parquet"),
    ) == (4, 1)


def test_replies_are_aggregated_only_for_open_tasks(spark, sample):
    tables = Tables(spark, sample(0.001))
    consumed_replies_df = spark.range(0).selectExpr("id", "id AS reply_id")
    for replies_df in (
        tasks.fresh_replies(tables.queue, tables.calls, consumed_replies_df),
        tasks.get_delete_errors(tables.queue, tables.calls),
    ):
        _, before_aggregation = plan_of(replies_df).split("partial_max")
        assert "LeftSemi" in before_aggregation


@pytest.mark.parametrize(
    ("name", "table", "scans", "most_shuffles"),
    [
        ("retention_reclaim", "remote_backups", 1, 11),
        ("backup_chains", "backup_data", 2, 7),
    ],
)
def test_large_groups_do_not_recompute_joins(
    spark, hostile, name, table, scans, most_shuffles
):
    with simulate_large_tables(spark), mock.patch.object(
        ordered, "written", wraps=ordered.written
    ) as write_spy:
        dfs = [
            JOBS[name](spark, hostile),
            *(call.args[0] for call in write_spy.call_args_list),
        ]
        plans = "".join(map(plan_of, dfs))
    assert plans.count(f"{table}.parquet") == scans
    assert count_shuffles(plans) <= most_shuffles
