"""Tests for retention decisions, restart recovery and quota forecasts."""

import math
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest

from tests.fleets import (
    NOW,
    ago,
    make_remote_backup,
    generate_adversarial_fleet,
    make_project,
    quota,
    make_history_row,
    make_request,
    make_server,
)
from tests.support import to_multiset, index_by_key, run_sql, stopped_before, values
from volkeeper import Settings
from volkeeper.plans import retention, storage
from volkeeper.schemas import CLOUD_DELETES, HISTORY, PACED_DELETES, PROJECTS
from volkeeper.sources.fleet import Tables
from volkeeper.sources.store import Store
from volkeeper.statements import load_statement

DAY = timedelta(days=1)


@pytest.mark.parametrize(
    ("expired", "missing", "actions", "delete_order"),
    [
        (1, None, "blocked keep keep keep keep", []),
        (3, None, "request_delete request_delete request_delete keep keep", [3, 2, 1]),
        (
            4,
            None,
            "request_delete request_delete request_delete blocked keep",
            [3, 2, 1],
        ),
        (2, 3, "request_delete request_delete keep keep keep", [2, 1]),
        (3, 3, "request_delete request_delete delete_row keep keep", [2, 1]),
    ],
)
def test_two_chains_expire_from_their_oldest_backup(
    spark, fleet, out, expired, missing, actions, delete_order
):
    rows = [
        make_history_row(
            n,
            incremental=n not in (1, 4),
            created_at=ago(days=17, hours=expired - n + 1),
        )
        for n in range(1, 6)
    ]
    remote_backups = [make_remote_backup(f"b{n}") for n in range(1, 6) if n != missing]
    data_dir = fleet(
        cloud_projects=[make_project()], backup_data=rows, remote_backups=remote_backups
    )
    action_by_backup = index_by_key(
        retention.retention_cycle(spark, data_dir, out), "backup_id", "action"
    )
    assert [action_by_backup[f"b{n}"] for n in range(1, 6)] == actions.split()
    sent_deletes = index_by_key(
        Store(spark, out).outbox(CLOUD_DELETES), "delete_order", "backup_id"
    )
    assert sent_deletes == {
        position: f"b{n}" for position, n in enumerate(delete_order, start=1)
    }


def test_missing_full_backup_still_ends_previous_chain(spark, fleet):
    data_dir = fleet(
        cloud_projects=[make_project()],
        backup_data=[
            make_history_row(1, created_at=ago(days=30)),
            make_history_row(2, created_at=ago(days=20)),
            make_history_row(3, created_at=ago(days=10), incremental=True),
        ],
        remote_backups=[make_remote_backup("b1"), make_remote_backup("b3")],
    )
    action_by_backup = index_by_key(
        retention.retention_cycle(spark, data_dir), "backup_id", "action"
    )
    assert action_by_backup == {
        "b1": "request_delete",
        "b2": "delete_row",
        "b3": "keep",
    }


@pytest.mark.parametrize(
    ("key", "action"), [("retention", "delete_row"), (None, "keep")]
)
def test_server_retention_override_requires_metadata_key(spark, fleet, key, action):
    data_dir = fleet(
        cloud_projects=[make_project()],
        cloud_servers=[make_server(metadata={"retention": "20MIN"})],
        backup_data=[make_history_row(1, created_at=ago(minutes=20, microseconds=1))],
    )
    actions_df = retention.retention_cycle(
        spark, data_dir, settings=Settings(retention_metadata_key=key)
    )
    assert values(actions_df, "action") == [action]


@pytest.mark.parametrize("job", [retention.retention_cycle, retention.soft_remove])
def test_restarts_do_not_lose_rows_or_duplicate_requests(spark, hostile, out, job):
    for failure_point in ("versions/", "outbox/"):
        with stopped_before(failure_point):
            job(spark, hostile, out)
    actions_df = job(spark, hostile, out)
    store = Store(spark, out)
    history_df = Tables(spark, hostile).history
    retained_df = history_df.join(
        actions_df.filter("action = 'delete_row'"), "backup_id", "anti"
    )
    assert 0 < retained_df.count() < history_df.count()
    assert to_multiset(store.read(HISTORY)) == to_multiset(
        retained_df, *history_df.columns
    )
    requested_ids = values(actions_df.filter("action = 'request_delete'"), "backup_id")
    assert values(store.outbox(CLOUD_DELETES), "backup_id") == requested_ids


@pytest.mark.parametrize(
    "job", [retention.retention_cycle, retention.soft_remove, storage.delete_rows]
)
def test_deleting_row_does_not_rewrite_unexpired_rows(spark, fleet, out, job):
    data_dir = fleet(
        cloud_projects=[make_project()],
        backup_data=[
            make_history_row(1, backup_id="young"),
            make_history_row(2, created_at=ago(days=30)),
        ],
        store_requests=[make_request(1, HISTORY, "delete", row_id=2)],
    )
    job(spark, data_dir, out)
    store = Store(spark, out, seed_dir=data_dir)
    assert values(store.read(HISTORY), "id") == [1]
    assert (
        store.latest().tables[HISTORY].parts == store.version(-1).tables[HISTORY].parts
    )
    assert not any(
        b"young" in path.read_bytes() for path in Path(out).rglob("*.parquet")
    )


def test_paced_deletes_are_grouped_by_server_and_published_once(spark, fleet, out):
    instance_ids = ["late", None, "late", "early", None, "early", "early"]
    rows = [
        make_history_row(
            n, instance_id=instance_id, volume_id=None, created_at=ago(days=30)
        )
        for n, instance_id in enumerate(instance_ids, start=2)
    ]
    data_dir = fleet(
        cloud_projects=[make_project()],
        backup_data=[make_history_row(1, instance_id="early"), *rows],
        remote_backups=[
            make_remote_backup(row["backup_id"]) for row in rows if row["id"] != 7
        ],
    )
    for _ in range(2):
        retention.delete_pacing(spark, data_dir, out)
    expected_positions = {"b8": 1, "b5": 3, "b4": 4, "b2": 5, "b6": 6, "b3": 7}
    assert index_by_key(
        Store(spark, out).outbox(PACED_DELETES), "backup_id", "turn", "not_before"
    ) == {
        backup_id: (position, ago(seconds=2 - 2 * position))
        for backup_id, position in expected_positions.items()
    }


def test_out_of_range_default_retention_is_rejected_before_writing(spark, hostile, out):
    with pytest.raises(ValueError, match="before year 1"):
        retention.retention_cycle(spark, hostile, out, Settings(retention_time="3000y"))
    assert not Path(out).exists()


def test_forecast_plateaus_when_expiry_offsets_growth(spark, fleet):
    # Each project has made a full backup of 10 GB on each of the last seven days.
    policies = {
        "long": ("1y", 200),
        "short": ("1w", 200),
        "over": ("1w", 80),
        "free": ("1y", -1),
    }
    policies |= {"slow": ("1y", 2580), "roomy": ("1y", 4600)}
    rows = [
        make_history_row(
            100 * n + day,
            project_id=name,
            volume_id=name,
            instance_id=name,
            created_at=ago(days=day, hours=12),
        )
        for n, name in enumerate(policies)
        for day in range(7)
    ]
    data_dir = fleet(
        cloud_projects=[
            *(
                make_project(p, backup_gigabytes=quota(limit, 70))
                for p, (_, limit) in policies.items()
            ),
            make_project("idle", backup_gigabytes=quota(100, 80)),
            make_project("blank", backup_gigabytes=None),
        ],
        cloud_servers=[
            make_server(p, metadata={"retention": period})
            for p, (period, _) in policies.items()
        ],
        backup_data=rows,
        remote_backups=[make_remote_backup(row["backup_id"]) for row in rows],
    )
    columns = ("outlook", "daily_new_gb", "peak_gb", "days_to_red", "red_on")
    assert index_by_key(
        retention.quota_forecast(spark, data_dir), "project_id", *columns
    ) == {
        "long": ("turns_red", 10, 3650, 10, date(2024, 4, 10)),
        "slow": ("turns_red", 10, 3650, 200, date(2024, 10, 17)),
        "roomy": ("stays_below", 10, 3650, None, None),
        "short": ("stays_below", 10, 70, None, None),
        "over": ("red_now", 10, 70, 0, date(2024, 3, 31)),
        "free": ("unlimited", 10, 3650, None, None),
        "idle": ("stays_below", 0, 80, None, None),
        "blank": ("unknown", 0, None, None, None),
    }


def compute_daily_growth(backups):
    """Return each day's usage relative to today, in units of 1/420 GB.

    The series extends well past the date on which the last backup becomes releasable.
    """
    days = np.arange(
        100 + max([0, *((b["releasable_at"] - NOW).days for b in backups)])
    )
    growth = np.zeros_like(days)
    for backup in backups:
        size = 420 * (backup["size_gb"] or 0)
        created_at = backup["created_at"]
        release_day = max(math.ceil((backup["releasable_at"] - NOW) / DAY), 1)
        lifetime_days = max(math.ceil((backup["releasable_at"] - created_at) / DAY), 1)
        window_days = min(max((backup["expires_at"] - created_at) // DAY, 1), 7)
        daily_rate = (
            size // window_days if NOW - window_days * DAY < created_at <= NOW else 0
        )
        growth += daily_rate * np.minimum(days, lifetime_days) - size * (
            days >= release_day
        )
    return growth


def test_forecast_matches_daily_simulation(spark, fleet):
    tables = generate_adversarial_fleet(seed=3)
    for n, row in enumerate(tables[PROJECTS][::2]):
        row["backup_gigabytes"] = quota(40 + 7 * n, 30)
    tables[PROJECTS].append(make_project("full", backup_gigabytes=quota(10, 9)))
    data_dir = fleet(**tables)
    backups = run_sql(
        data_dir,
        f"""SELECT b.project_id, b.created_at, expires_at, releasable_at, size_gb
            FROM ({load_statement("expiry_calendar")})
            JOIN backup_data b USING (backup_id) JOIN remote_backups USING (backup_id)""",
    ).to_pylist()
    rows = retention.quota_forecast(spark, data_dir).collect()
    assert len(rows) == len(tables[PROJECTS])
    assert {"red_now", "turns_red", "stays_below", "unknown"} <= {
        row.outlook for row in rows
    }
    for row in rows:
        if row.used_gb is None:
            assert (row.peak_gb, row.days_to_red) == (None, None)
            continue
        project_backups = [
            backup for backup in backups if backup["project_id"] == row.project_id
        ]
        usage = 420 * row.used_gb + compute_daily_growth(project_backups)
        limit = max(row.quota_limit or 0, 0)
        days_over_threshold = np.flatnonzero(usage > 336.0 * limit) if limit else []
        assert row.days_to_red == next(iter(days_over_threshold), None)
        assert row.peak_gb == pytest.approx(usage.max() / 420)
