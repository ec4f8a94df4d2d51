"""Tests that the retention cycle scans a plain history table only a few times, for any data."""

from collections import Counter
from unittest import mock

import pytest

from tests.fleets import ago, make_remote_backup, make_project, make_history_row
from tests.support import to_multiset, metered, values
from volkeeper.plans.retention import retention_cycle
from volkeeper.schemas import HISTORY
from volkeeper.sources import observed
from volkeeper.sources.store import Store


def test_history_scans_are_bounded_when_few_backups_expire(spark, fleet, out):
    num_rows = 20_000
    rows = [
        make_history_row(
            n,
            volume_id=f"v{n // 100}",
            created_at=ago(days=40 if n == num_rows - 1 else 1),
        )
        for n in range(num_rows)
    ]
    remote_backups = [make_remote_backup(row["backup_id"]) for row in rows[:-1]]
    data_dir = fleet(
        cloud_projects=[make_project()], backup_data=rows, remote_backups=remote_backups
    )
    with metered(spark) as metrics:
        actions_df = retention_cycle(spark, data_dir, out)
    assert Counter(values(actions_df, "action")) == {
        "keep": num_rows - 1,
        "delete_row": 1,
    }
    assert metrics["read"] < 5.5 * num_rows
    assert Store(spark, out).latest().table(HISTORY).highest_id == num_rows - 1


def test_null_keys_and_duplicate_ids_follow_normal_retention_rules(spark, fleet, out):
    expired_fields = {"created_at": ago(days=40), "incremental": False}
    rows = [
        make_history_row(
            1, backup_id="loose", volume_id=None, instance_id=None, **expired_fields
        ),
        make_history_row(
            2, backup_id="stray", volume_id="v2", project_id=None, **expired_fields
        ),
        *[make_history_row(3, backup_id="lost", volume_id="v3", **expired_fields)] * 2,
        make_history_row(4, backup_id="base", volume_id="v4", **expired_fields),
        make_history_row(
            5, backup_id="top", volume_id="v4", created_at=ago(days=1), incremental=True
        ),
    ]
    remote_backups = [
        make_remote_backup(backup_id) for backup_id in ("loose", "base", "top")
    ]
    data_dir = fleet(
        cloud_projects=[make_project()], backup_data=rows, remote_backups=remote_backups
    )
    assert to_multiset(
        retention_cycle(spark, data_dir, out), "backup_id", "action"
    ) == Counter(
        [
            ("loose", "request_delete"),
            ("stray", "retry"),
            ("base", "blocked"),
            ("top", "keep"),
        ]
        + [("lost", "delete_row")] * 2
    )


@pytest.mark.parametrize("patience", [0, observed.PATIENCE_SECONDS])
@pytest.mark.parametrize("size, figures", [(0, (0, None, None)), (9, (9, 0, 8))])
def test_filtered_write_reports_metrics_for_all_input_rows(
    spark, patience, size, figures
):
    with mock.patch.object(observed, "PATIENCE_SECONDS", patience):
        result = observed.write_filtered(spark.range(size), "id = 3")
    assert result.whole == figures
    assert values(result.rows, "id") == [3][:size]
