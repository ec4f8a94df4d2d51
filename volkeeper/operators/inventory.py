"""Cloud inventory transformations: server backup opt-in and volume attachments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import equal_null, expr, lit, lower, try_element_at

from volkeeper.operators.keyed import flag, lookup_join
from volkeeper.settings import Settings


def get_metadata_value(key: str | None) -> Column:
    """Return the server metadata value for this exact key, or null if missing or the key is unset."""
    return try_element_at("metadata", lit(key)) if key else expr("string(NULL)")


def opted_in(settings: Settings) -> Column:
    """Return whether a server is opted in to backups. Always true if no opt-in key is set."""
    if not settings.backup_metadata_key:
        return lit(True)
    return equal_null(
        lower(get_metadata_value(settings.backup_metadata_key)), lit("true")
    )


def explode_attachments(servers: DataFrame) -> DataFrame:
    """Return one row per attached volume, with ``position``, ``volume_id`` and ``volume_name``."""
    return servers.selectExpr(
        "*", "posexplode(attached_volumes) AS (position, volume)"
    ).selectExpr(
        "* EXCEPT (attached_volumes, volume)",
        "volume.id AS volume_id",
        "volume.name AS volume_name",
    )


def filter_to_listed_projects(df: DataFrame, projects: DataFrame) -> DataFrame:
    """Keep the rows whose project is visible to the service."""
    return lookup_join(df, projects.select("project_id"), "project_id", "semi")


def with_listed_flag(df: DataFrame, projects: DataFrame) -> DataFrame:
    """Add a ``listed`` column indicating whether the row's project is visible to the service."""
    return flag(df, projects.select("project_id"), "listed")


def get_opted_in_projects(servers: DataFrame, settings: Settings) -> DataFrame:
    """Return the ``project_id`` of every project with at least one opted-in server."""
    return servers.filter(opted_in(settings)).select("project_id").distinct()


def flatten_inventory(
    servers: DataFrame, projects: DataFrame, volumes: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per server and attachment, enriched with project and volume attributes."""
    distinct_servers = servers.select(
        "instance_id",
        "project_id",
        "instance_name",
        "attached_volumes",
        get_metadata_value(settings.backup_metadata_key).alias("backup_flag"),
        get_metadata_value(settings.retention_metadata_key).alias("retention_text"),
    ).distinct()
    project_names = projects.select("project_id", "project_name")
    volume_states = volumes.selectExpr(
        "volume_id", "status AS volume_status", "size_gb"
    )
    attachments = lookup_join(
        explode_attachments(distinct_servers), project_names, "project_id"
    )
    return lookup_join(attachments, volume_states, "volume_id").select(
        "instance_id",
        "position",
        "project_id",
        "project_name",
        "instance_name",
        "volume_id",
        "volume_name",
        "backup_flag",
        "retention_text",
        "volume_status",
        "size_gb",
    )
