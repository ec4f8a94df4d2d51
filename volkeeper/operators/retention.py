"""Determine when backups expire and which can be deleted without breaking a backup chain.

A chain is a full backup and the subsequent incremental backups of the same volume. Rows without a
volume belong to no chain.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, lower, map_contains_key, when

from volkeeper.functions import durations
from volkeeper.functions.durations import Duration
from volkeeper.functions.times import as_utc, timestamp_sql, whole_seconds_between
from volkeeper.operators import forest
from volkeeper.operators.inventory import (
    get_metadata_value,
    filter_to_listed_projects,
    with_listed_flag,
)
from volkeeper.operators.keyed import lookup_join, filter_by_keys, union_by_name
from volkeeper.operators.ordered import (
    Greatest,
    Nearest,
    OrderedGroups,
    OrderedGroupsFactory,
    Total,
)
from volkeeper.operators.sieve import KeyBloomFilter
from volkeeper.schemas import IS_FULL
from volkeeper.session import written
from volkeeper.settings import Settings
from volkeeper.sources.observed import FilteredWrite

# Statuses in which a remote backup can be deleted without a force delete.
_DELETABLE_STATUSES = "('available', 'error', 'error_restoring')"


def with_parsed_duration(rows: DataFrame, now: datetime) -> DataFrame:
    """Parse the ``duration`` string column into ``counts``, ``span`` and ``cutoff``.

    The cutoff is null if and only if the string is not a valid retention period.
    """
    return (
        rows.withColumn("counts", durations.parse_unit_counts("duration"))
        .withColumn("span", durations.span("counts"))
        .withColumn("cutoff", durations.subtract_duration(timestamp_sql(now), "span"))
    )


def parse_server_retentions(
    servers: DataFrame, settings: Settings, now: datetime
) -> DataFrame:
    """Return one row per server with a retention override, including invalid overrides."""
    key = settings.retention_metadata_key
    has_override = map_contains_key("metadata", key) if key else lit(False)
    overrides = servers.filter(has_override).select(
        "instance_id", lower(get_metadata_value(key)).alias("duration")
    )
    return with_parsed_duration(overrides.distinct(), now)


def get_server_cutoffs(
    servers: DataFrame, settings: Settings, now: datetime
) -> DataFrame:
    """Return the ``cutoff`` of each server with a retention override, or null if it is invalid."""
    return parse_server_retentions(servers, settings, now).select(
        "instance_id", "cutoff"
    )


def with_cutoff(
    history: DataFrame, servers: DataFrame, settings: Settings, now: datetime
) -> DataFrame:
    """Add ``cutoff`` and ``expired``, using the server's retention override or the default."""
    default = settings.retention.before(as_utc(now))
    return apply_cutoffs(history, get_server_cutoffs(servers, settings, now), default)


def apply_cutoffs(
    history: DataFrame, cutoffs: DataFrame, default: datetime
) -> DataFrame:
    """Add ``cutoff`` and ``expired``, given :func:`get_server_cutoffs` output and a default."""
    return with_expired_flag(lookup_join(history, cutoffs, "instance_id"), default)


def with_expired_flag(rows: DataFrame, default: datetime) -> DataFrame:
    """Fill null server ``cutoff`` values with the default and add ``expired``."""
    with_default = rows.withColumn(
        "cutoff", expr(f"coalesce(cutoff, {timestamp_sql(default)})")
    )
    return with_default.selectExpr("*", "created_at < cutoff AS expired")


def expiring_chains(
    rows: DataFrame, volumes: OrderedGroupsFactory, default: datetime
) -> DataFrame:
    """Add ``expired`` to rows with a server ``cutoff`` and keep those a retention cycle needs.

    These are the expired rows, all later rows in their chains, and the full backup that ends each
    such chain. Computing ``pinned`` on this subset gives the same result as on the full history.
    """
    state_sql = f"CASE WHEN expired THEN true WHEN {IS_FULL} THEN false END"
    follows_expired_agg = {"follows_expired": Nearest(state_sql, inclusive=False)}
    flagged = volumes("created_at", "id").scan(
        with_expired_flag(rows, default), follows_expired_agg, joined=True
    )
    return flagged.filter("expired OR follows_expired").drop("follows_expired")


def with_retention_status(
    history: DataFrame,
    servers: DataFrame,
    remote: DataFrame,
    settings: Settings,
    now: datetime,
) -> DataFrame:
    """Add ``cutoff``, ``expired``, ``size_gb`` and ``held`` (the backup still exists remotely)."""
    sizes = remote.selectExpr("backup_id", "coalesce(size_gb, 0) AS size_gb")
    return (
        with_cutoff(history, servers, settings, now)
        .join(sizes, "backup_id", "left")
        .selectExpr("*", "size_gb IS NOT NULL AS held")
    )


def with_pinned_flag(
    rows: DataFrame, history: DataFrame, n_rows: int | None = None
) -> DataFrame:
    """Add ``pinned`` to rows from :func:`with_retention_status`; ``n_rows`` is the history size.

    A row is pinned if a later row in its chain is unexpired and still exists remotely, that is,
    if such a row occurs after it and before the next full backup.
    """
    pins_earlier_sql = (
        f"CASE WHEN {IS_FULL} THEN false WHEN held AND NOT expired THEN true END"
    )
    pinned_agg = {"pinned": Nearest(pins_earlier_sql, backward=True, inclusive=False)}
    return (
        OrderedGroups(history, "volume_id", "created_at", "id", n_rows=n_rows)
        .scan(rows, pinned_agg, joined=True)
        .withColumn("pinned", expr("pinned IS TRUE AND volume_id IS NOT NULL"))
    )


def get_expired_with_pinned_flag(
    rows: DataFrame,
    history: DataFrame,
    remote: DataFrame,
    expired_write: FilteredWrite | None = None,
) -> DataFrame:
    """Return the expired rows from :func:`apply_cutoffs`, with ``held`` and ``pinned`` added.

    Unexpired rows are included only for volumes with an expired backup, and are pruned to the
    columns needed to evaluate chains. The remote listing is joined only to the backup ids of the
    stored ``history``, and a full row is shuffled by backup id only if it may be missing remotely.
    The expired rows are read three times, so callers passing a full history as ``rows`` should
    materialize the expired subset and pass it as ``expired_write``.
    """
    expired = expired_write.rows if expired_write else rows.filter("expired")
    n_rows = expired_write.whole.rows if expired_write else None
    unexpired = rows.filter("NOT expired").drop("project_id", "instance_id", "cutoff")
    affected = union_by_name(expired, filter_by_keys(unexpired, expired, "volume_id"))
    missing_ids = written(
        history.select("backup_id").join(remote, "backup_id", "anti").distinct()
    )
    bloom = KeyBloomFilter(missing_ids, "backup_id")
    missing_flags = missing_ids.selectExpr("*", "false AS held")
    maybe_missing = lookup_join(
        bloom.caught(affected), missing_flags, "backup_id", nulls_match=True
    )
    with_held = union_by_name(maybe_missing, bloom.passed(affected)).fillna(
        {"held": True}
    )
    return with_pinned_flag(with_held, history, n_rows).filter("expired")


def with_retention_action(rows: DataFrame, projects: DataFrame) -> DataFrame:
    """Add the retention ``action`` for each row from :func:`with_pinned_flag`.

    A history row is deleted only once its backup no longer exists remotely, so a failed delete
    request is retried in the next cycle.
    """
    return with_listed_flag(rows, projects).selectExpr(
        "* EXCEPT (listed)",
        """CASE WHEN NOT expired THEN 'keep'
                WHEN NOT listed THEN 'retry'
                WHEN NOT held THEN 'delete_row'
                WHEN pinned THEN 'blocked'
                ELSE 'request_delete' END AS action""",
    )


def with_delete_order(rows: DataFrame) -> DataFrame:
    """Number each server's rows newest first, so incrementals are deleted before their parents."""
    by_server = OrderedGroups(rows, "instance_id", "created_at", "id")
    return by_server.scan(rows, {"delete_order": Total("1", backward=True)})


def classify_backup_outcomes(
    rows: DataFrame, projects: DataFrame, remote: DataFrame, later_remote: DataFrame
) -> DataFrame:
    """Classify the ``outcome`` of each backup in ``remote`` by comparing with a later listing.

    ``rows`` must come from :func:`apply_cutoffs`, evaluated as of the time of ``later_remote``.
    """
    child_counts = (
        later_remote.filter("parent_id <> backup_id")
        .groupBy(expr("parent_id AS backup_id"))
        .agg(expr("count(*) AS children"))
    )
    is_overdue = expr("expired AND later_status IS NOT NULL")
    overdue_seconds = when(is_overdue, whole_seconds_between("created_at", "cutoff"))
    return (
        with_listed_flag(rows, projects)
        .join(remote.select("backup_id", "size_gb"), "backup_id")
        .join(
            later_remote.selectExpr("backup_id", "status AS later_status"),
            "backup_id",
            "left",
        )
        .join(child_counts, "backup_id", "left")
        .fillna({"children": 0})
        .withColumn("overdue_s", overdue_seconds)
        .selectExpr(
            "backup_id",
            "project_id",
            "size_gb",
            "later_status",
            "children",
            """CASE WHEN later_status IS NULL
                    THEN IF(expired OR backup_completed = 0, 'deleted', 'lost')
                    WHEN NOT expired THEN 'kept'
                    WHEN NOT listed THEN 'unreachable'
                    WHEN children > 0 THEN 'pinned'
                    ELSE 'left_over' END AS outcome""",
            "overdue_s",
        )
    )


def plan_safe_removal(
    history: DataFrame, remote: DataFrame, cutoff: datetime
) -> DataFrame:
    """Assign an ``action`` to each row before the cutoff, skipping non-deletable statuses."""
    return (
        history.filter(f"created_at < {timestamp_sql(cutoff)}")
        .join(
            remote.selectExpr("backup_id", "status AS remote_status"),
            "backup_id",
            "left",
        )
        .selectExpr(
            "*",
            f"{timestamp_sql(cutoff)} AS cutoff",
            f"""CASE WHEN remote_status IS NULL THEN 'delete_row'
                     WHEN remote_status IN {_DELETABLE_STATUSES} THEN 'request_delete'
                     ELSE 'skip' END AS action""",
        )
    )


def compute_reclaimable_storage(rows: DataFrame, projects: DataFrame) -> DataFrame:
    """Sum the GB stored, freed by the next cycle, and expired but pinned, per listed project.

    ``rows`` must come from :func:`with_pinned_flag`.
    """
    project_totals = (
        rows.filter("held")
        .groupBy("project_id")
        .agg(
            expr("sum(size_gb) AS held_gb"),
            expr("sum(size_gb) FILTER (WHERE expired AND NOT pinned) AS freed_gb"),
            expr("sum(size_gb) FILTER (WHERE expired AND pinned) AS pinned_gb"),
        )
    )
    return (
        projects.selectExpr("project_id", "backup_gigabytes AS quota")
        .join(project_totals, "project_id", "left")
        .fillna(0, ["held_gb", "freed_gb", "pinned_gb"])
        .selectExpr("*", "double(quota.in_use) + quota.reserved - freed_gb AS left_gb")
        .selectExpr(
            "* EXCEPT (quota, left_gb)",
            "IF(quota.limit > 0, IF(left_gb < 0, 0, left_gb) / quota.limit, NULL) AS usage_after",
        )
    )


def evaluate_default_retentions(
    history: DataFrame,
    servers: DataFrame,
    candidates: Sequence[str],
    settings: Settings,
    now: datetime,
) -> DataFrame:
    """Count expired backups and volumes that would lose all their completed backups.

    Returns one row per project and candidate default retention. All candidates are evaluated in a
    single pass over the history.
    """
    volume_aggs, project_aggs = [], []
    for n, candidate in enumerate(candidates):
        default = timestamp_sql(Duration.parse(candidate).before(as_utc(now)))
        expired = f"created_at < coalesce(cutoff, {default})"
        volume_aggs += [
            expr(f"count_if({expired}) AS expired_{n}"),
            expr(f"every({expired}) FILTER (WHERE backup_completed = 1) AS bare_{n}"),
        ]
        project_aggs.append(
            f"""
            struct('{candidate}' AS default_retention,
                   project_id,
                   sum(backups) AS backups,
                   sum(expired_{n}) AS expired,
                   count_if(bare_{n} AND volume_id IS NOT NULL) AS volumes_left_bare)"""
        )
    return (
        lookup_join(history, get_server_cutoffs(servers, settings, now), "instance_id")
        .groupBy("project_id", "volume_id")
        .agg(expr("count(*) AS backups"), *volume_aggs)
        .groupBy("project_id")
        .agg(expr(f"array({', '.join(project_aggs)}) AS outcomes"))
        .selectExpr("inline(outcomes)")
    )


def get_server_retention_spans(
    servers: DataFrame, settings: Settings, now: datetime
) -> DataFrame:
    """Return each server's retention override as ``own`` (duration, span), or null if invalid."""
    return parse_server_retentions(servers, settings, now).selectExpr(
        "instance_id", "IF(cutoff IS NULL, NULL, struct(duration, span)) AS own"
    )


def release_times(
    history: DataFrame, volumes: OrderedGroupsFactory, settings: Settings
) -> DataFrame:
    """Add ``retention``, ``expires_at``, ``releasable_at`` and ``held_by`` (the pinning backup).

    ``history`` must already be joined to the output of :func:`get_server_retention_spans`.
    """
    rows = (
        history.withColumn(
            "retention", coalesce("own.duration", lit(settings.retention_time))
        )
        .withColumn("span", coalesce("own.span", settings.retention.span()))
        .withColumn("expires_at", durations.add_duration("created_at", "span"))
        .drop("own", "span")
    )
    later_chains_agg = {
        "later_chains": Total(f"int({IS_FULL})", backward=True, inclusive=False)
    }
    # From any row onward, later_chains is highest in that row's chain, so the max stays within it.
    holder_sort_key = "struct(later_chains, expires_at, created_at, id, backup_id)"
    is_pinned = "volume_id IS NOT NULL AND holder.expires_at > expires_at"
    holder_agg = {"holder": Greatest(holder_sort_key, backward=True)}
    scanned = volumes("created_at", "id").scan(
        rows, later_chains_agg, holder_agg, joined=True
    )
    return scanned.selectExpr(
        "* EXCEPT (later_chains, holder)",
        f"IF({is_pinned}, holder.expires_at, expires_at) AS releasable_at",
        f"IF({is_pinned}, holder.backup_id, NULL) AS held_by",
    )


def plan_deletion_waves(
    history: DataFrame,
    servers: DataFrame,
    projects: DataFrame,
    remote: DataFrame,
    settings: Settings,
    now: datetime,
) -> DataFrame:
    """Return each expired remote backup's deletion ``wave``, or the backup it is ``blocked_by``.

    Dependencies come from the remote parent links, which also cover tenant-created backups.
    """
    expired = with_cutoff(history, servers, settings, now).filter("expired")
    deletion_candidates = (
        filter_to_listed_projects(expired, projects)
        .selectExpr("backup_id", "true AS due")
        .distinct()
    )
    backups = remote.join(deletion_candidates, "backup_id", "left").selectExpr(
        *forest.LINK_COLUMNS, "due", "IF(due, NULL, backup_id) AS staying"
    )
    return (
        forest.Forest(remote)
        .descendants(backups, least=["staying"])
        .filter("due")
        .selectExpr(
            "backup_id",
            "int(IF(subtree_staying IS NULL, height + 1, NULL)) AS wave",
            "subtree_staying AS blocked_by",
        )
    )
