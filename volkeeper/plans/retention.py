"""The retention cycle and jobs that preview its effects."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from volkeeper.functions.durations import UNITS
from volkeeper.functions.times import as_utc, timestamp_sql
from volkeeper.operators import expiries, forecast, pacing, retention
from volkeeper.operators.keyed import union_by_name
from volkeeper.operators.pacing import IS_DELETE_REQUEST
from volkeeper.operators.sieve import KeyBloomFilter
from volkeeper.schemas import BUSY_PROJECTS, CLOUD_DELETES, HISTORY, PACED_DELETES
from volkeeper.session import written
from volkeeper.settings import DEFAULT_NOW, DEFAULTS, Settings
from volkeeper.sources.expiry_index import ExpiryIndex
from volkeeper.sources.fleet import Tables, begin_job
from volkeeper.sources.history import History
from volkeeper.sources.observed import write_filtered
from volkeeper.sources.store import Change

# Time allowed for the cloud to process each expired backup.
DEFAULT_DELETE_PAUSE_SECONDS = 2

# Tables that persist a job's decisions in its version, so a rerun returns the same result.
_SERVER_SPANS = "server_spans"
_EXPIRED = "expired_backups"

_IS_ROW_DELETE = "action = 'delete_row'"
_ACTION_COLUMNS = ("backup_id", "instance_id", "cutoff", "action", "delete_order")


def retention_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Request deletion of expired backups that no live incremental depends on, newest first.

    Expired backups that no longer exist in the cloud are deleted from the history without
    rewriting its other rows. Returns the action taken on every history row. If ``delete_pause`` is
    set, the action is ``wait`` for backups deferred behind an earlier cycle's requests.
    """
    tables, change = begin_job(spark, data_dir, out_dir, "retention_cycle", now)
    default_cutoff = settings.retention.before(
        as_utc(change.version.progress["retention_cycle"].step)
    )
    if change.is_new:
        overrides = change.record(
            _SERVER_SPANS,
            expiries.get_retention_overrides(tables.servers, settings, now),
        )
        actions = _build_expiry_actions(tables, overrides.drop("span"), default_cutoff)
        _apply_expiry_actions(actions, tables, change, settings, now)
        change.commit()
    remaining = History(change.store, change.version).with_servers(
        change.read(_SERVER_SPANS).drop("span")
    )
    backups = retention.with_expired_flag(remaining, default_cutoff)
    retained = backups.filter("NOT expired").selectExpr("*", "'keep' AS action")
    return union_by_name(retained, _read_applied_actions(change)).select(
        *_ACTION_COLUMNS
    )


def due_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Run the retention cycle incrementally, on only the volumes that have an expired backup.

    Makes the same delete requests and row deletions as ``retention_cycle`` and counts as a run of
    that job. Volumes are selected using a per-day expiry index that the cycles maintain in the
    store. Returns the action taken on each expired backup.
    """
    tables, change = begin_job(spark, data_dir, out_dir, "retention_cycle", now)
    if change.is_new:
        _expire_by_index(tables, change, settings, now)
        change.commit()
    return _read_applied_actions(change).select(*_ACTION_COLUMNS)


def _expire_by_index(
    tables: Tables, change: Change, settings: Settings, now: datetime
) -> None:
    default_cutoff = settings.retention.before(as_utc(now))
    overrides = change.record(
        _SERVER_SPANS, expiries.get_retention_overrides(tables.servers, settings, now)
    )
    index = ExpiryIndex(change, overrides, settings, now)
    due_backups = index.due_backups()
    backups = retention.apply_cutoffs(
        due_backups, overrides.drop("span"), default_cutoff
    )
    remote = KeyBloomFilter(due_backups, "backup_id").caught(tables.remote)
    actions = retention.with_retention_action(
        retention.get_expired_with_pinned_flag(backups, due_backups, remote),
        tables.projects,
    )
    index.refile(_apply_expiry_actions(actions, tables, change, settings, now))


def _apply_expiry_actions(
    actions: DataFrame,
    tables: Tables,
    change: Change,
    settings: Settings,
    now: datetime,
) -> DataFrame:
    """Stage the actions on expired backups in ``change`` and return the deleted history rows."""
    if settings.delete_pause:
        delete_requests = _schedule_deletes(actions, tables, change, settings, now)
    else:
        delete_requests = change.record(_EXPIRED, actions).filter(IS_DELETE_REQUEST)
    deleted_rows = change.read(_EXPIRED).filter(_IS_ROW_DELETE)
    change.remove(HISTORY, deleted_rows)
    change.send(
        CLOUD_DELETES,
        _to_delete_requests(retention.with_delete_order(delete_requests), now),
    )
    return deleted_rows


def _schedule_deletes(
    actions: DataFrame,
    tables: Tables,
    change: Change,
    settings: Settings,
    now: datetime,
) -> DataFrame:
    """Record the actions, update the busy projects and return the scheduled delete requests."""
    pause = settings.delete_pause
    per_project = settings.pace_per_project
    busy_projects = change.read(BUSY_PROJECTS).filter(
        f"busy_until > {timestamp_sql(now)}"
    )
    final_actions = change.record(
        _EXPIRED, pacing.defer_busy_requests(actions, busy_projects, per_project)
    )
    ranked = change.record(
        "ranked_backups", pacing.with_server_rank(final_actions, tables.history)
    )
    scheduled = change.record(
        "timed_deletes",
        pacing.schedule_delete_requests(ranked, pause, per_project, now),
    )
    change.replace(
        BUSY_PROJECTS,
        union_by_name(busy_projects, pacing.get_busy_projects(scheduled, pause)),
    )
    return scheduled


def _read_applied_actions(change: Change) -> DataFrame:
    return union_by_name(
        change.read(_EXPIRED).filter(f"NOT {IS_DELETE_REQUEST}"),
        change.sent(CLOUD_DELETES).selectExpr("*", "'request_delete' AS action"),
    )


def expiry_schedule(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Return, per volume and server, the first day its backups are due for a retention check."""
    tables = Tables(spark, data_dir)
    overrides = expiries.get_retention_overrides(tables.servers, settings, now)
    schedule = expiries.with_earliest_expiry_day(
        expiries.build_expiry_entries(tables.history), overrides, settings, now
    )
    return schedule.withColumnsRenamed({"created_at": "oldest_at", "day": "due_day"})


def delete_pacing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Assign an earliest send time to each delete request of a retention cycle.

    Every expired backup occupies a two-second slot, whether or not it produces a request. Servers
    are processed in order of first appearance in the history. The requests are published to the
    ``paced_deletes`` outbox. To rate-limit the cycles' own requests, set ``delete_pause``.
    """
    tables, change = begin_job(spark, data_dir, out_dir, "delete_pacing", now)
    if change.is_new:
        ranked = _build_ranked_actions(tables, settings, now)
        change.send(
            PACED_DELETES,
            pacing.schedule_delete_requests(
                ranked, DEFAULT_DELETE_PAUSE_SECONDS, False, now
            ),
        )
        change.commit()
    return change.sent(PACED_DELETES)


def paced_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Run a retention cycle that rate-limits deletes per project, and return its requests.

    A single fleet-wide queue allows 43,200 deletes a day at two seconds each, which is too few for
    a large fleet. Here, only projects with requests still pending from an earlier cycle are
    deferred, and all others proceed. The pause is ``delete_pause``, or two seconds if that is 0.
    """
    tables, change = begin_job(spark, data_dir, out_dir, "retention_cycle", now)
    if change.is_new:
        paced_settings = replace(
            settings, delete_pause=_get_delete_pause(settings), pace_per_project=True
        )
        _expire_by_index(tables, change, paced_settings, now)
        change.commit()
    delete_requests = change.sent(CLOUD_DELETES)
    return delete_requests.select(
        "backup_id", "project_id", "instance_id", "delete_order", "not_before"
    )


def delete_backlog(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Estimate how long each project's deletes take with fleet-wide and per-project rate limits."""
    ranked = _build_ranked_actions(Tables(spark, data_dir), settings, now)
    return pacing.estimate_delete_backlog(
        ranked, _get_delete_pause(settings), settings.retention_service_period
    )


def _get_delete_pause(settings: Settings) -> int:
    return settings.delete_pause or DEFAULT_DELETE_PAUSE_SECONDS


def _build_ranked_actions(
    tables: Tables, settings: Settings, now: datetime
) -> DataFrame:
    cutoffs = retention.get_server_cutoffs(tables.servers, settings, now)
    actions = _build_expiry_actions(
        tables, cutoffs, settings.retention.before(as_utc(now))
    )
    return written(pacing.with_server_rank(actions, tables.history))


def _build_expiry_actions(
    tables: Tables, cutoffs: DataFrame, default: datetime
) -> DataFrame:
    """Return the action for each expired backup.

    If the history is bucketed, only chains that contain an expired backup are shuffled.
    """
    history = tables.keyed_history
    remote = tables.remote
    unused_columns = ("backup_completed", "updated_at")
    if history.layout:
        chains = history.per_volume(
            partial(retention.expiring_chains, default=default), cutoffs
        )
        materialized_chains = written(chains)
        remote = KeyBloomFilter(materialized_chains, "backup_id").caught(remote)
        expired = retention.get_expired_with_pinned_flag(
            materialized_chains.drop(*unused_columns), materialized_chains, remote
        )
    else:
        backups = retention.apply_cutoffs(history.rows, cutoffs, default).drop(
            *unused_columns
        )
        write_result = write_filtered(backups, "expired")
        tables.note_highest_id(HISTORY, write_result.whole.highest_id)
        expired = retention.get_expired_with_pinned_flag(
            backups, history.rows, remote, write_result
        )
    return retention.with_retention_action(expired, tables.projects)


def soft_remove(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Remove backups older than the default retention, skipping any the cloud is processing."""
    cutoff = settings.retention.before(as_utc(now))
    tables, change = begin_job(spark, data_dir, out_dir, "soft_remove", now)
    if change.is_new:
        removal_plan = retention.plan_safe_removal(
            tables.history, tables.remote, cutoff
        )
        actions = change.record(_EXPIRED, removal_plan)
        change.remove(HISTORY, actions.filter(_IS_ROW_DELETE))
        change.send(
            CLOUD_DELETES, _to_delete_requests(actions.filter(IS_DELETE_REQUEST), now)
        )
        change.commit()
    return change.read(_EXPIRED).select("backup_id", "remote_status", "action")


def _to_delete_requests(backups: DataFrame, now: datetime) -> DataFrame:
    return backups.selectExpr(
        "*", "'expired' AS cause", f"{timestamp_sql(now)} AS requested_at"
    )


def instance_retention(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Parse each server's retention override into its duration units and resulting cutoff."""
    return retention.parse_server_retentions(
        Tables(spark, data_dir).servers, settings, now
    ).selectExpr(
        "instance_id",
        "duration",
        "cutoff IS NOT NULL AS valid",
        *(f"bigint(IF(valid, counts.{unit}, NULL)) AS {unit}" for unit in UNITS),
        "cutoff",
    )


def retention_reclaim(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Compute per-project storage reclaimable by the next cycle and pinned by live incrementals."""
    tables = Tables(spark, data_dir)
    backups = retention.with_retention_status(
        tables.history, tables.servers, tables.remote, settings, now
    )
    return retention.compute_reclaimable_storage(
        retention.with_pinned_flag(backups, tables.history), tables.projects
    )


def retention_setting_sweep(
    spark: SparkSession,
    data_dir: str,
    choices: Sequence[str] = ("1w", "2w3d", "1mon", "1y"),
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Summarize, per project, the backups that each candidate default retention would expire."""
    tables = Tables(spark, data_dir)
    return retention.evaluate_default_retentions(
        tables.history, tables.servers, choices, settings, now
    )


def expiry_calendar(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Return when each backup expires and when its chain dependencies allow it to be deleted."""
    return _compute_release_times(Tables(spark, data_dir), settings, now).select(
        "backup_id", "retention", "expires_at", "releasable_at", "held_by"
    )


def _compute_release_times(
    tables: Tables, settings: Settings, now: datetime
) -> DataFrame:
    server_spans = retention.get_server_retention_spans(tables.servers, settings, now)
    return tables.keyed_history.per_volume(
        partial(retention.release_times, settings=settings), server_spans
    )


def delete_waves(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Group expired backups into deletion waves so children are deleted before their parents."""
    tables = Tables(spark, data_dir)
    return retention.plan_deletion_waves(
        tables.history, tables.servers, tables.projects, tables.remote, settings, now
    )


def retention_followup(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW + timedelta(days=7),
) -> DataFrame:
    """Reconcile every managed backup against a later cloud listing taken at ``now``.

    A missing backup is ``deleted`` if its removal was expected, or ``lost`` if it was premature. A
    backup that still exists is ``kept`` or, if expired, ``unreachable``, ``pinned`` by an
    incremental or otherwise ``left_over``.
    """
    tables = Tables(spark, data_dir)
    backups = retention.with_cutoff(tables.history, tables.servers, settings, now)
    return retention.classify_backup_outcomes(
        backups, tables.projects, tables.remote, tables.later_remote
    )


def quota_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Forecast when each project's size quota hits the red level, given new backups and expiries."""
    tables = Tables(spark, data_dir)
    release_times = _compute_release_times(tables, settings, now)
    stored_backups = release_times.join(
        tables.remote.select("backup_id", "size_gb"), "backup_id"
    )
    return forecast.forecast_quota_usage(stored_backups, tables.projects, now)
