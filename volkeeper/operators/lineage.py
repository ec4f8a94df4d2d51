"""Lineage of cloud backups: restore paths and dependent backups."""

from __future__ import annotations

from pyspark.sql import DataFrame

from volkeeper.operators.forest import LINK_COLUMNS, Forest


def compute_restore_paths(remote_backups: DataFrame) -> DataFrame:
    """Compute each backup's root, the size of its restore path and whether it is restorable."""
    backups = remote_backups.selectExpr(
        *LINK_COLUMNS,
        "coalesce(size_gb, 0) AS gb",
        "int(status <> 'available') AS unavailable",
        "int(parent_id IS NULL) AS full",
    )
    paths = Forest(remote_backups).ancestors(
        backups, sums=["gb", "unavailable", "full"]
    )
    return paths.selectExpr(
        "backup_id",
        "root_id",
        "int(depth) AS depth",
        "path_gb",
        """CASE WHEN path_full = 0 THEN 'broken'
                WHEN path_unavailable > 0 THEN 'unavailable'
                ELSE 'restorable' END AS verdict""",
    )


def summarize_dependents(remote_backups: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the count, total size and depth of the descendants of each backup with children."""
    managed_ids = history.selectExpr("backup_id", "true AS managed").distinct()
    backups = remote_backups.join(managed_ids, "backup_id", "left").selectExpr(
        *LINK_COLUMNS,
        "1L AS backups",
        "coalesce(size_gb, 0L) AS gb",
        "bigint(managed IS NULL) AS unmanaged",
    )
    return (
        Forest(remote_backups)
        .descendants(backups, sums=["backups", "gb", "unmanaged"])
        .filter("children > 0")
        .selectExpr(
            "backup_id",
            "children",
            "subtree_backups - 1 AS dependents",
            "subtree_gb - gb AS dependent_gb",
            "subtree_unmanaged - unmanaged AS unmanaged",
            "int(height) AS height",
        )
    )
