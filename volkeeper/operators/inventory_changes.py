"""Incremental updates of the flattened inventory from a new snapshot of the cloud listings.

A server's joins are recomputed only if the server, its project or one of its volumes changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from volkeeper.operators.inventory import explode_attachments, flatten_inventory
from volkeeper.operators.keyed import filter_by_keys, union_by_name
from volkeeper.settings import Settings

_ATTACHMENT_KEY = ["instance_id", "position"]


def find_changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the keys whose rows differ between two snapshots, shuffling only keys and row hashes."""
    digest_sql = "unhex(sha2(to_json(struct(*)), 256)) AS digest"
    signed_digests = union_by_name(
        before.selectExpr(key, digest_sql, "-1 AS sign"),
        after.selectExpr(key, digest_sql, "1 AS sign"),
    )
    net_counts = signed_digests.groupBy(key, "digest").agg(expr("sum(sign) AS balance"))
    return net_counts.filter("balance <> 0").select(key).distinct()


def affected_servers(
    inventory: DataFrame,
    server_keys: DataFrame,
    project_keys: DataFrame,
    volume_keys: DataFrame,
) -> DataFrame:
    """Return the servers affected by the :func:`find_changed_keys` result for each listing."""
    indirect = filter_by_keys(inventory, project_keys, "project_id"), filter_by_keys(
        inventory, volume_keys, "volume_id"
    )
    return union_by_name(server_keys, *indirect).select("instance_id").distinct()


def rebuild_flat_rows(
    servers: DataFrame, projects: DataFrame, volumes: DataFrame, settings: Settings
) -> DataFrame:
    """Rebuild the flattened inventory rows for a small, materialized set of ``servers``.

    Unrelated projects and volumes are scanned but not shuffled.
    """
    related_volumes = filter_by_keys(volumes, explode_attachments(servers), "volume_id")
    related_projects = filter_by_keys(projects, servers, "project_id")
    return flatten_inventory(servers, related_projects, related_volumes, settings)


def diff_inventory(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each ``added``, ``changed`` or ``removed`` inventory row with its last known values."""
    change_sql = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    values = struct(*(name for name in before.columns if name not in _ATTACHMENT_KEY))
    return (
        before.select(*_ATTACHMENT_KEY, values.alias("old"))
        .join(
            after.select(*_ATTACHMENT_KEY, values.alias("new")), _ATTACHMENT_KEY, "full"
        )
        .filter("NOT old <=> new")
        .selectExpr(
            *_ATTACHMENT_KEY, f"{change_sql} AS change", "coalesce(new, old) AS row"
        )
        .select(*_ATTACHMENT_KEY, "change", "row.*")
    )


def apply_changes(inventory: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from :func:`diff_inventory` to the flattened inventory."""
    upserts = changes.filter("change <> 'removed'").drop("change")
    return union_by_name(inventory.join(changes, _ATTACHMENT_KEY, "anti"), upserts)
