"""Tests for server restore points, using hand-written cases and reference SQL on dense timelines."""

import random

from tests.fleets import ago, make_remote_backup, make_history_row, make_server
from tests.support import simulate_large_tables, assert_matches, to_multiset, run_sql
from volkeeper.plans.insights import server_restore_plan
from volkeeper.statements import load_statement


def make_completed_backup_tables(backup_specs):
    """Build the tables for completed backups from (volume ID, age in seconds, overrides) tuples."""
    remote_backups = [
        make_remote_backup(
            f"b{n}", volume_id=volume_id, created_at=ago(seconds=age), **overrides
        )
        for n, (volume_id, age, overrides) in enumerate(backup_specs)
    ]
    return {
        "remote_backups": remote_backups,
        "backup_data": [make_history_row(n) for n in range(len(backup_specs))],
    }


def test_volumes_must_have_backups_within_one_period(spark, fleet):
    backup_specs = [
        *[("a", 0, {}), ("b", 1801, {}), ("b", 10, {"status": "error"})],
        *[
            ("a", 9000, {}),
            ("a", 9000, {"parent_id": "b5"}),
            ("b", 10_800, {}),
            ("a", 7000, {}),
        ],
    ]
    servers = [
        make_server("both", "aab"),
        make_server("one", "a"),
        make_server("never", ["b", "bare", None]),
    ]
    plan_df = server_restore_plan(
        spark,
        fleet(cloud_servers=servers * 2, **make_completed_backup_tables(backup_specs)),
    )
    assert set(to_multiset(plan_df)) == {
        ("both", "a", ago(seconds=9000), "b4", 20, ago(seconds=0)),
        ("both", "b", ago(seconds=9000), "b5", 10, ago(seconds=1801)),
        ("one", "a", ago(seconds=0), "b0", 10, ago(seconds=0)),
        ("never", "b", None, None, None, ago(seconds=1801)),
        ("never", "bare", None, None, None, None),
    }


def test_skewed_volume_shared_by_many_servers_matches_reference_sql(spark, fleet):
    rng = random.Random(1)
    volumes = ["hot"] * 4 + list("abcdefgh")
    backup_specs = [
        (rng.choice(volumes), 900 * rng.randrange(150), {}) for _ in range(300)
    ]
    servers = [
        make_server(str(n), rng.choices(volumes, k=1 + n % 6)) for n in range(60)
    ]
    data_dir = fleet(
        cloud_servers=servers, **make_completed_backup_tables(backup_specs)
    )
    with simulate_large_tables(spark, 16):
        plan_df = server_restore_plan(spark, data_dir)
        assert_matches(
            plan_df, run_sql(data_dir, load_statement("server_restore_plan"))
        )
