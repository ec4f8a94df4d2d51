"""An incremental inventory refresh matches a full load and re-joins only what changed."""

from itertools import count

import pytest

from tests.fleets import (
    NOW,
    generate_adversarial_fleet,
    make_project,
    make_history_row,
    make_server,
    volume,
    write_input_tables,
)
from tests.support import assert_matches, to_multiset, run_sql, stopped_before, values
from volkeeper import Settings
from volkeeper.plans.backup import backup_plan
from volkeeper.plans.listings import refresh_inventory
from volkeeper.schemas import INVENTORY, INVENTORY_CHANGES, PROJECTS, SERVERS, VOLUMES
from volkeeper.sources.landing import write_listing
from volkeeper.sources.store import Store
from volkeeper.sources.tables import read_table
from volkeeper.statements import load_statement


@pytest.fixture
def landed(spark, tmp_path):
    """Return a factory that writes tables to a new directory as landing files and as Parquet."""
    dir_counter = count()

    def write_landing_dir(**tables):
        data = write_input_tables(tmp_path / str(next(dir_counter)), **tables)
        for listing in (PROJECTS, SERVERS, VOLUMES):
            write_listing(read_table(spark, data, listing), data, listing)
        return data

    return write_landing_dir


def test_refresh_and_replayed_changes_match_full_load(spark, landed, out):
    store, replayed = Store(spark, out), {}
    for tables in (
        generate_adversarial_fleet(seed=4),
        generate_adversarial_fleet(seed=5),
        {},
    ):
        data = landed(**tables)
        for instance_id, position, change, *rest in to_multiset(
            refresh_inventory(spark, data, out)
        ):
            key = (instance_id, position)
            row = (instance_id, position, *rest)
            previous_row = replayed.pop(key, None)
            assert change == {None: "added", row: "removed"}.get(
                previous_row, "changed"
            )
            if change != "removed":
                replayed[key] = row
        assert_matches(
            store.read(INVENTORY), run_sql(data, load_statement("attached_volumes"))
        )
        assert set(replayed.values()) == set(to_multiset(store.read(INVENTORY)))


def test_refresh_updates_only_affected_servers(spark, landed, fleet, out):
    servers = [
        make_server("a", ["v"]),
        make_server("b", ["w"], project_id="q"),
        make_server("c", ["x", None]),
    ]
    tables = {
        "cloud_servers": servers * 2,
        "cloud_projects": [make_project(), make_project("q")],
    }
    store = Store(spark, out)
    refresh_inventory(spark, landed(**tables, cloud_volumes=[volume("x")]), out)
    tables["cloud_projects"] = [make_project(), make_project("q", project_name="")]
    updated_dir = landed(**tables, cloud_volumes=[volume("v"), volume("x")])
    with stopped_before("versions/"):
        refresh_inventory(spark, updated_dir, out)
    changes = refresh_inventory(spark, updated_dir, out)
    expected = {("a", "changed", "name-p", 10), ("b", "changed", "", None)}
    assert (
        set(to_multiset(changes, "instance_id", "change", "project_name", "size_gb"))
        == expected
    )
    assert values(store.read("affected_servers"), "instance_id") == ["a", "b"]

    assert (
        refresh_inventory(spark, updated_dir, out).isEmpty()
        and store.version_count() == 2
    )
    assert to_multiset(store.read(INVENTORY_CHANGES)) == to_multiset(changes)
    data = fleet(backup_data=[make_history_row(1, volume_id="x", created_at=NOW)])
    assert values(backup_plan(spark, data, out), "volume_id") == ["v"]
    new_key_changes = refresh_inventory(
        spark, updated_dir, out, Settings(backup_metadata_key="other")
    )
    assert to_multiset(new_key_changes, "change", "backup_flag") == {
        ("changed", None): 4
    }


def test_refresh_into_input_dir_supports_dry_runs_without_shadowing_history(
    spark, landed, fleet
):
    data = fleet(backup_data=[make_history_row(1)])
    listings = {
        PROJECTS: [make_project()],
        SERVERS: [make_server()],
        VOLUMES: [volume()],
    }
    refresh_inventory(spark, landed(**listings), data)
    assert to_multiset(backup_plan(spark, data), "volume_id", "incremental") == {
        ("v", True): 1
    }
