"""Read-only jobs that measure backup coverage, restorability and load."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from volkeeper.functions.times import SECONDS_PER_DAY
from volkeeper.operators import calls, history, lineage, planning, server_restores
from volkeeper.settings import DEFAULT_NOW, DEFAULTS, Settings
from volkeeper.sources.fleet import Tables


def protection_coverage(
    spark: SparkSession,
    data_dir: str,
    fresh_seconds: int = SECONDS_PER_DAY,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Count the opted-in volumes with a fresh, usable backup for each listed project."""
    tables = Tables(spark, data_dir)
    usable_backups = history.get_usable_backups(tables.history, tables.remote)
    fresh_after = now - timedelta(seconds=fresh_seconds)
    coverage = history.compute_backup_coverage(
        tables.servers, tables.volumes, usable_backups, settings, fresh_after
    )
    return coverage.join(tables.projects, "project_id", "semi")


def recovery_gaps(
    spark: SparkSession,
    data_dir: str,
    fresh_seconds: int = SECONDS_PER_DAY,
    days: int = 7,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Find protected volumes that lacked a fresh backup in the last ``days``, and for how long."""
    tables = Tables(spark, data_dir)
    candidates = planning.get_candidate_volumes(
        tables.servers, tables.projects, tables.volumes, settings
    )
    volumes = candidates.select("volume_id", "project_id")
    return history.compute_coverage_gaps(
        volumes, tables.history, fresh_seconds, now - timedelta(days=days), now
    )


def restore_points(
    spark: SparkSession,
    data_dir: str,
    days_back: Sequence[int] = (0, 1, 7, 30),
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Return each volume's latest usable backup and data loss window as of several past times."""
    tables = Tables(spark, data_dir)
    usable_backups = history.get_usable_backups(tables.history, tables.remote)
    return history.get_latest_backups_as_of(
        tables.volumes, usable_backups, days_back, now
    )


def restore_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each backup to its full backup to determine its restorability and restore size."""
    return lineage.compute_restore_paths(Tables(spark, data_dir).remote)


def server_restore_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the backups of each server's latest restore point that covers all its volumes.

    The backups must fall within one backup period. For a server without such a restore point, only
    each volume's ``newest_at`` is populated, which identifies the lagging volume.
    """
    tables = Tables(spark, data_dir)
    backups = server_restores.get_restorable_backups(tables.remote, tables.history)
    return server_restores.build_restore_plan(
        tables.servers, backups, settings.backup_service_period
    )


def backup_dependents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the incrementals that depend on each backup, directly or transitively."""
    tables = Tables(spark, data_dir)
    return lineage.summarize_dependents(tables.remote, tables.history)


def backup_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each volume's history into chains of a full backup and its subsequent incrementals."""
    return Tables(spark, data_dir).keyed_history.per_volume(history.chains)


def backup_spacing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the gaps between each volume's successful backups with the minimum interval."""
    compute_spacing = partial(
        history.spacing, min_interval=settings.backup_min_interval
    )
    return Tables(spark, data_dir).keyed_history.per_volume(compute_spacing)


def daily_backup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the history by project and day, with subtotals for each and a fleet total."""
    tables = Tables(spark, data_dir)
    return history.compute_daily_totals(tables.history, tables.remote)


def backup_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each backup run's start time, polls and duration from the call log."""
    return calls.summarize_run_polling(Tables(spark, data_dir).calls)


def backup_concurrency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the number of concurrent backups across the fleet for each hour."""
    runs = calls.build_backup_runs(Tables(spark, data_dir).calls)
    return calls.compute_hourly_concurrency(runs, settings.cycle_timeout)


def timeout_setting_sweep(
    spark: SparkSession,
    data_dir: str,
    choices: Sequence[str] = ("2min", "5min", "15min", "1h"),
) -> DataFrame:
    """Count, per volume type, the successful backups each candidate cycle timeout would cancel."""
    tables = Tables(spark, data_dir)
    return calls.evaluate_timeouts(
        calls.build_backup_runs(tables.calls), tables.volumes, choices
    )
