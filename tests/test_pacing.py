"""Delete throttling is enforced across retention cycles."""

from dataclasses import replace

import pytest

from tests.fleets import NOW, ago, make_remote_backup, make_project, make_history_row
from tests.support import to_multiset, index_by_key, stopped_before, values
from volkeeper import Settings
from volkeeper.plans.retention import (
    delete_backlog,
    due_retention,
    paced_retention,
    retention_cycle,
)
from volkeeper.schemas import CLOUD_DELETES, HISTORY
from volkeeper.sources.store import Store

THROTTLED_SETTINGS = Settings(delete_pause=600)


@pytest.fixture
def data(fleet):
    """Project p has four expired backups and q has one. The cloud never executes the deletes."""
    rows = [make_history_row(n, created_at=ago(days=30 - n)) for n in range(1, 5)]
    rows.append(
        make_history_row(5, project_id="q", instance_id="t", created_at=ago(days=30))
    )
    orphaned_row = make_history_row(
        6, volume_id="w", created_at=ago(days=17, minutes=-10)
    )
    return fleet(
        cloud_projects=[make_project(), make_project("q")],
        backup_data=[*rows, orphaned_row],
        remote_backups=[make_remote_backup(row["backup_id"]) for row in rows],
    )


def read_release_schedule(spark, out_dir):
    """Return all released delete requests as sorted (minutes after NOW, backup ID) pairs."""
    requests = to_multiset(
        Store(spark, out_dir).outbox(CLOUD_DELETES), "not_before", "backup_id"
    ).elements()
    return sorted(
        ((not_before - NOW).total_seconds() / 60, backup_id)
        for not_before, backup_id in requests
    )


def test_cycle_requests_no_deletes_while_fleet_schedule_is_active(spark, data, out):
    retention_cycle(spark, data, out, THROTTLED_SETTINGS)
    first_schedule = [(0, "b4"), (10, "b3"), (20, "b2"), (30, "b1"), (40, "b5")]
    throttled_actions = retention_cycle(
        spark, data, out, THROTTLED_SETTINGS, ago(minutes=-49)
    )
    assert to_multiset(throttled_actions, "action") == {
        ("wait",): 5,
        ("delete_row",): 1,
    }
    assert values(Store(spark, out).read(HISTORY), "id") == [1, 2, 3, 4, 5]
    retention_cycle(spark, data, out, THROTTLED_SETTINGS, ago(minutes=-50))
    assert read_release_schedule(spark, out) == first_schedule + [
        (minute + 50, backup_id) for minute, backup_id in first_schedule
    ]


def test_projects_are_throttled_independently_without_duplicates_on_restart(
    spark, data, out
):
    settings = replace(THROTTLED_SETTINGS, pace_per_project=True)
    with stopped_before("outbox/"):
        due_retention(spark, data, out, settings)
    assert paced_retention(spark, data, out, THROTTLED_SETTINGS).count() == 5
    later_requests = paced_retention(
        spark, data, out, THROTTLED_SETTINGS, ago(minutes=-20)
    )
    assert values(later_requests, "backup_id") == ["b5"]
    expected = [(0, "b4"), (0, "b5"), (10, "b3"), (20, "b2"), (20, "b5"), (30, "b1")]
    assert read_release_schedule(spark, out) == expected


def test_backlog_compares_fleet_wide_and_per_project_wait_times(spark, data):
    wait_columns = ("fleet_wait_s", "own_wait_s", "skipped_cycles")
    actual = index_by_key(
        delete_backlog(spark, data, THROTTLED_SETTINGS), "project_id", *wait_columns
    )
    assert actual == {"p": (2400, 2400, 1), "q": (3000, 600, 0)}
