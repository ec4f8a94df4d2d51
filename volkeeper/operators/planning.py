"""Backup planning: select the volumes that are due and choose a full or incremental backup.

The history and queue are aggregated to one row per volume before any join, so all joins share the
same partitioning by volume and none has a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from volkeeper.functions import quotas
from volkeeper.functions.text import render_template
from volkeeper.functions.times import timestamp_sql
from volkeeper.operators.inventory import (
    explode_attachments,
    filter_to_listed_projects,
    opted_in,
    with_listed_flag,
)
from volkeeper.operators.keyed import first_row_per_key, lookup_join, union_by_name
from volkeeper.operators.ordered import OrderedGroups, Total
from volkeeper.schemas import (
    BLOCKS_NEW_TASK,
    FAILED,
    IS_FULL,
    MAX_NAME_LENGTH,
    NO_BACKUP,
    PLANNED,
)
from volkeeper.settings import Settings

_CAN_BACK_UP = "status IN ('available', 'in-use')"
_BAD_STATUS_MESSAGE = (
    "Volume {volume_id} is not trigger new backup task because it is in {status} status"
)


def _is_recent(min_interval: int, now: datetime) -> str:
    return (
        f"created_at > {timestamp_sql(now, min_interval)}" if min_interval else "false"
    )


def filter_relevant_history(history: DataFrame, settings: Settings) -> DataFrame:
    """Return the history rows that count toward the minimum interval and full backup depth."""
    return (
        history
        if settings.count_failed_backups
        else history.filter("backup_completed = 1")
    )


def get_recent_backup_modes(history: DataFrame, depth: int) -> DataFrame:
    """Collect each volume's last ``depth`` backups into ``modes``, an array of ``(id, is_full)``.

    Filtering on the rank lets each task keep only ``depth`` rows per volume before the shuffle.
    """
    return (
        history.filter("volume_id IS NOT NULL")
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY volume_id ORDER BY id DESC) AS rank"
        )
        .filter(f"rank <= {depth:d}")
        .groupBy("volume_id")
        .agg(expr(f"collect_list(struct(id, {IS_FULL} AS is_full)) AS modes"))
    )


def with_last_backups(
    volumes: DataFrame,
    history_parts: Sequence[DataFrame],
    depth: int,
    min_interval: int,
    now: datetime,
) -> DataFrame:
    """Add ``created_at`` and ``full_rank`` from each volume's latest backups.

    ``created_at`` is the time of the latest backup, if within ``min_interval``. ``full_rank`` is
    the position of the latest full backup, newest first, if among the last ``depth`` backups.

    Each history part is aggregated and joined separately, so a part that is already partitioned
    by volume is not shuffled.
    """
    result_df = volumes.selectExpr("*", "NULL AS created_at", "array() AS known")
    for part in history_parts:
        recent_by_volume = part.filter(_is_recent(min_interval, now)).groupBy(
            "volume_id"
        )
        result_df = (
            result_df.join(
                recent_by_volume.agg(expr("max(created_at) AS newest")),
                "volume_id",
                "left",
            )
            .join(get_recent_backup_modes(part, depth), "volume_id", "left")
            .selectExpr(
                *volumes.columns,
                "greatest(created_at, newest) AS created_at",
                "concat(known, coalesce(modes, array())) AS known",
            )
        )
    full_rank = (
        f"array_position(slice(sort_array(known, false), 1, {depth:d}).is_full, true)"
    )
    return result_df.selectExpr(
        "* EXCEPT (known)", f"nullif({full_rank}, 0) AS full_rank"
    )


def get_candidate_volumes(
    servers: DataFrame, projects: DataFrame, volumes: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per existing volume attached to an opted-in server in a listed project.

    ``can_back_up`` indicates whether its current ``status`` allows a backup. A volume attached to
    several servers is assigned to the one with the smallest ID.
    """
    attachments_df = explode_attachments(
        filter_to_listed_projects(servers.filter(opted_in(settings)), projects)
    )
    normalized_df = attachments_df.filter("volume_id IS NOT NULL").selectExpr(
        "volume_id",
        "instance_id",
        "position",
        "project_id",
        f"left(instance_name, {MAX_NAME_LENGTH}) AS instance_name",
        f"left(IF(volume_name <> '', volume_name, volume_id), {MAX_NAME_LENGTH}) AS volume_name",
    )
    deduplicated_df = first_row_per_key(
        normalized_df, "volume_id", "instance_id", "position"
    ).drop("position")
    statuses_df = volumes.selectExpr(
        "volume_id", "status", f"{_CAN_BACK_UP} AS can_back_up"
    )
    return deduplicated_df.join(statuses_df, "volume_id")


def plan_new_tasks(
    candidates: DataFrame,
    history_parts: Sequence[DataFrame],
    queue: DataFrame,
    settings: Settings,
    now: datetime,
) -> DataFrame:
    """Create a task for each candidate volume with no recent backup and no task in progress.

    ``candidates`` is the output of :func:`get_candidate_volumes`. A volume whose status does not
    allow a backup gets a failed task, so that it appears in the project's next report.
    """
    relevant_parts = [filter_relevant_history(part, settings) for part in history_parts]
    blocked_df = queue.filter(BLOCKS_NEW_TASK).select("volume_id").distinct()
    depth = settings.full_backup_depth
    min_interval = settings.backup_min_interval
    return (
        with_last_backups(
            candidates.join(blocked_df, "volume_id", "anti"),
            relevant_parts,
            depth,
            min_interval,
            now,
        )
        .filter("created_at IS NULL")
        .withColumn("refusal", render_template(_BAD_STATUS_MESSAGE))
        .selectExpr(
            "volume_id",
            f"'{NO_BACKUP}' AS backup_id",
            "project_id",
            "instance_id",
            f"IF(can_back_up, {PLANNED}, {FAILED}) AS backup_status",
            "instance_name",
            "volume_name",
            "full_rank IS NOT NULL AS incremental",
            "IF(can_back_up, NULL, refusal) AS reason",
        )
    )


def evaluate_schedules(
    volumes: DataFrame,
    history_parts: Sequence[DataFrame],
    schedules: Sequence[tuple[int, int]],
    now: datetime,
) -> DataFrame:
    """Compute ``due`` and ``incremental`` for each volume and (depth, minimum interval) pair."""
    depths, intervals = zip(*schedules)
    schedule_structs = ", ".join(
        f"""struct({depth:d} AS depth,
                   {interval:d} AS min_interval_s,
                   ({_is_recent(interval, now)}) IS NOT TRUE AS due,
                   (full_rank <= {depth:d}) IS TRUE AS incremental)"""
        for depth, interval in schedules
    )
    last_backups_df = with_last_backups(
        volumes, history_parts, max(depths), max(intervals), now
    )
    return last_backups_df.selectExpr("volume_id", f"inline(array({schedule_structs}))")


def get_skip_reasons(
    servers: DataFrame,
    projects: DataFrame,
    volumes: DataFrame,
    history: DataFrame,
    queue: DataFrame,
    settings: Settings,
    now: datetime,
) -> DataFrame:
    """Return the first rule that excludes each known volume from the next cycle, or ``planned``."""
    attachments_df = (
        explode_attachments(
            with_listed_flag(servers, projects).withColumn(
                "opted_in", opted_in(settings)
            )
        )
        .select("volume_id", "instance_id", "opted_in", "listed")
        .distinct()
    )
    combined_df = union_by_name(
        attachments_df,
        volumes.selectExpr("volume_id", f"{_CAN_BACK_UP} AS can_back_up"),
        filter_relevant_history(history, settings).select("volume_id", "created_at"),
        queue.filter(BLOCKS_NEW_TASK).selectExpr("volume_id", "true AS busy"),
    )
    skip_reason = f"""
        CASE WHEN count(instance_id) = 0 THEN 'unattached'
             WHEN NOT any(opted_in) THEN 'not_opted_in'
             WHEN NOT any(opted_in AND listed) THEN 'project_unlisted'
             WHEN any(can_back_up) IS NULL THEN 'volume_missing'
             WHEN any({_is_recent(settings.backup_min_interval, now)}) THEN 'recent_backup'
             WHEN any(busy) THEN 'open_task'
             WHEN NOT any(can_back_up) THEN 'bad_status'
             ELSE 'planned' END"""
    return (
        combined_df.filter("volume_id IS NOT NULL")
        .groupBy("volume_id")
        .agg(
            expr(f"{skip_reason} AS verdict"),
            expr("count(instance_id) AS servers"),
            expr("max(created_at) AS last_backup_at"),
            expr("any(can_back_up) IS NOT NULL AS is_listed"),
        )
        .filter("is_listed OR servers > 0")
        .drop("is_listed")
    )


def check_quotas(
    queue: DataFrame, volumes: DataFrame, projects: DataFrame
) -> DataFrame:
    """Check each planned task against its project's quotas, counting tasks queued before it."""
    planned_df = queue.filter(f"backup_status = {PLANNED}").select(
        "id", "project_id", "volume_id"
    )
    task_sizes_df = lookup_join(
        planned_df, volumes.select("volume_id", "size_gb"), "volume_id", "inner"
    )
    cumulative_df = OrderedGroups(planned_df, "project_id", "id").scan(
        task_sizes_df, {"position": Total("1"), "needed_gb": Total("size_gb")}
    )
    quota_status = (
        when(quotas.exceeds_quota("backup_gigabytes", "needed_gb"), "over_size")
        .when(quotas.exceeds_quota("backups", "position"), "over_count")
        .otherwise("fits")
    )
    return lookup_join(cumulative_df, projects, "project_id", "inner").select(
        "id", "project_id", "position", "needed_gb", quota_status.alias("verdict")
    )
