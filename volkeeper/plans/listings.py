"""Incremental refresh of the stored inventory from cloud listings in the landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from volkeeper.operators import inventory_changes as changes
from volkeeper.operators.keyed import filter_by_keys
from volkeeper.schemas import (
    COLUMNS,
    INVENTORY,
    INVENTORY_CHANGES,
    PROJECTS,
    SERVERS,
    VOLUMES,
)
from volkeeper.session import configure
from volkeeper.settings import DEFAULTS, Settings
from volkeeper.sources.landing import read_listing
from volkeeper.sources.store import Store
from volkeeper.sources.tables import empty_table

_KEY_COLUMNS = {SERVERS: "instance_id", PROJECTS: "project_id", VOLUMES: "volume_id"}


def refresh_inventory(
    spark: SparkSession, landing_dir: str, out_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update a store's inventory from the landing directory and return the changed attachments.

    The incoming servers, projects and volumes, the denormalized ``inventory`` table and its
    ``inventory_changes`` are committed as one version. Jobs on the store then use these listings
    instead of those in their input directory. If the store is empty, every row counts as new. If
    the listings match the stored ones, no version is created. Changing the metadata keys in the
    settings recomputes the join for all servers.
    """
    configure(spark)
    change = Store(spark, out_dir, seed_dir=out_dir).begin("refresh_inventory")
    stored = {name: change.read(name) for name in _KEY_COLUMNS}
    incoming = change.record_all(
        {name: read_listing(spark, landing_dir, name) for name in _KEY_COLUMNS}
    )
    changed_keys = change.record_all(
        {
            f"changed_{n}": changes.find_changed_keys(
                stored[n], incoming[n], _KEY_COLUMNS[n]
            )
            for n in _KEY_COLUMNS
        }
    )
    metadata_keys = [settings.backup_metadata_key, settings.retention_metadata_key]
    if change.base.notes.get(INVENTORY) != metadata_keys:
        changed_keys[f"changed_{SERVERS}"] = (
            stored[SERVERS].union(incoming[SERVERS]).select("instance_id")
        )
        change.version.notes[INVENTORY] = metadata_keys
    elif not any(change.figures(name).rows for name in changed_keys):
        return empty_table(spark, COLUMNS[INVENTORY_CHANGES])
    inventory = change.read(INVENTORY)
    affected_ids = change.record(
        "affected_servers", changes.affected_servers(inventory, *changed_keys.values())
    )
    old_rows, servers = (
        filter_by_keys(df, affected_ids, "instance_id")
        for df in (inventory, incoming[SERVERS])
    )
    servers = change.record("rejoined_servers", servers)
    new_rows = changes.rebuild_flat_rows(
        servers, incoming[PROJECTS], incoming[VOLUMES], settings
    )
    diff = change.record(INVENTORY_CHANGES, changes.diff_inventory(old_rows, new_rows))
    if change.figures(INVENTORY_CHANGES).rows:
        change.replace(INVENTORY, changes.apply_changes(inventory, diff))
    change.commit()
    return diff
