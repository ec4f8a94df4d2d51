"""Streaming jobs that derive backup states, period counts and history from cloud API responses.

Each job depends only on a backup's earliest calls of one or two kinds. These are kept in a store
table rather than in Spark state, which would have to retain every backup to handle late calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, least

from volkeeper.functions.times import EPOCH, timestamp_sql, unix_seconds
from volkeeper.operators.calls import (
    IS_CLOSING_POLL,
    IS_CREATE,
    IS_FINAL_POLL,
    IS_POLL,
    first_call_sql,
)
from volkeeper.operators.keyed import lookup_join, probe, probe_table, union_by_name
from volkeeper.operators.numbering import with_increasing_ids
from volkeeper.operators.permission import with_managed_flag
from volkeeper.schemas import (
    BACKUP_ENDS,
    BACKUP_RUNS,
    BACKUP_STATES,
    CALLS,
    CLOSING_POLLS,
    COLUMNS,
    COMPLETED,
    FAILED,
    FINAL_POLLS,
    HISTORY,
    PERIOD_COUNTS,
    RUNNING,
    STREAMED_BACKUPS,
)
from volkeeper.settings import DEFAULTS, Settings
from volkeeper.sources.history import History
from volkeeper.sources.store import Change
from volkeeper.sources.tables import conform_to_schema
from volkeeper.streaming.runner import ONCE, Batch, StoreStream, Trigger

_CALL_COLUMNS = ("backup_id", "kind", "ts", "event_id", "status")


def stream_transitions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Trigger = ONCE,
) -> DataFrame:
    """Maintain the state of each polled backup, as determined by its earliest closing poll."""
    stream = StoreStream(spark, data_dir, out_dir, "stream_transitions", trigger)
    polls = stream.log(CALLS).filter(f"{IS_POLL} AND backup_id IS NOT NULL")
    stream.run(polls.select(*_CALL_COLUMNS, "http_status"), _update_states)
    return stream.store.read(BACKUP_STATES)


def _update_states(batch: Batch, change: Change) -> None:
    closing_poll_sql = first_call_sql(IS_CLOSING_POLL, "http_status", "status")
    states = _upsert_earliest_calls(
        batch, change, CLOSING_POLLS, closing=closing_poll_sql
    ).selectExpr(
        "backup_id",
        """CASE WHEN closing IS NULL THEN 'running'
                WHEN closing.http_status = 404 THEN 'removed'
                WHEN closing.status = 'error' THEN 'failed'
                ELSE 'completed' END AS outcome""",
        f"""CASE outcome WHEN 'running' THEN {RUNNING}
                         WHEN 'failed' THEN {FAILED}
                         WHEN 'completed' THEN {COMPLETED} END AS backup_status""",
        "closing.ts AS decided_at",
    )
    change.upsert(BACKUP_STATES, states, "backup_id")


def _upsert_earliest_calls(
    batch: Batch, change: Change, table: str, **agg_exprs: str
) -> DataFrame:
    """Upsert each backup's earliest calls (see :func:`first_call_sql`) and return changed rows."""
    aggregates = (expr(sql).alias(name) for name, sql in agg_exprs.items())
    earliest_df = batch.rows.groupBy("backup_id").agg(*aggregates)
    if stored_table := change.base.tables.get(table):
        calls_struct = f"struct({', '.join(agg_exprs)})"
        existing_df = change.store.rows_of(stored_table, probe(batch.rows, "backup_id"))
        earliest_df = (
            earliest_df.join(
                existing_df.selectExpr("backup_id", f"{calls_struct} AS known"),
                "backup_id",
                "left",
            )
            .withColumns({name: least(name, f"known.{name}") for name in agg_exprs})
            .filter(f"NOT {calls_struct} <=> known")
            .drop("known")
        )
    changed_df = change.record("changed_backups", earliest_df)
    # A new DataFrame forces a separate write, so even the first batch gets Bloom filters.
    change.upsert(table, changed_df.select("*"), "backup_id")
    return changed_df


def stream_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Trigger = ONCE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain counts of completed and failed backups per project and report period."""
    stream = StoreStream(spark, data_dir, out_dir, "stream_report", trigger)
    period_start_sql = f"second - pmod(second, {settings.report_period})"

    def process_batch(batch: Batch, change: Change) -> None:
        final_poll_sql = first_call_sql(IS_FINAL_POLL, "project_id", "status")
        changed_df = _upsert_earliest_calls(
            batch, change, FINAL_POLLS, final=final_poll_sql
        )
        finished_df = changed_df.withColumn(
            "second", unix_seconds("final.ts")
        ).selectExpr(
            "backup_id",
            "final.project_id",
            f"timestampadd(SECOND, {period_start_sql}, {timestamp_sql(EPOCH)}) AS period_start",
            "final.ts AS finished_at",
            "final.status = 'error' AS failed",
        )
        _recount_periods(finished_df, change)

    polls = stream.log(CALLS).filter(f"{IS_FINAL_POLL} AND backup_id IS NOT NULL")
    stream.run(polls.select(*_CALL_COLUMNS, "project_id"), process_batch)
    return (
        stream.store.read(PERIOD_COUNTS)
        .filter("completed + failed > 0")
        .drop("period_key")
    )


def _recount_periods(changed_df: DataFrame, change: Change) -> None:
    """Recompute counts for periods that gained a backup or lost one because of a late poll.

    A late poll can only move a backup to an earlier time, so stored backups before the earliest
    changed period are unaffected and their files are skipped. A period with no remaining backups
    keeps a row with zero counts.
    """
    group_keys = ["project_id", "period_start"]
    min_period = changed_df.selectExpr("min(period_start)").scalar()
    existing_df = change.read(BACKUP_ENDS).filter(col("period_start") >= min_period)
    old_and_new_df = union_by_name(
        changed_df, existing_df.join(changed_df, "backup_id", "semi")
    )
    affected_periods = change.record(
        "touched_periods", old_and_new_df.select(*group_keys).distinct()
    )
    period_backups = lookup_join(
        existing_df, affected_periods, group_keys, "semi", nulls_match=True
    )
    counts = (
        union_by_name(
            affected_periods,
            changed_df,
            period_backups.join(changed_df, "backup_id", "anti"),
        )
        .groupBy(*group_keys)
        .agg(
            expr("count_if(NOT failed) AS completed"),
            expr("count_if(failed) AS failed"),
            expr("max(finished_at) AS last_finished_at"),
        )
        .withColumn("period_key", concat_ws("/", "period_start", "project_id"))
    )
    change.upsert(PERIOD_COUNTS, counts, "period_key")
    change.upsert(BACKUP_ENDS, changed_df, "backup_id")


def stream_history_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Trigger = ONCE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append each backup to the history once its create response and a final poll have arrived.

    Returns all such backups; ``appended`` is false for those already in the history.
    """
    stream = StoreStream(spark, data_dir, out_dir, "stream_history_append", trigger)
    age_sql = f"IF(final.status = 'error', {settings.failed_backup_age}, 0)"
    agg_exprs = {
        "start": first_call_sql(IS_CREATE, "project_id", "volume_id", "incremental"),
        "final": first_call_sql(IS_FINAL_POLL, "status"),
    }

    def process_batch(batch: Batch, change: Change) -> None:
        changed_df = _upsert_earliest_calls(batch, change, BACKUP_RUNS, **agg_exprs)
        finished_df = changed_df.filter(
            "start IS NOT NULL AND final IS NOT NULL"
        ).selectExpr(
            "backup_id",
            "start.project_id",
            "start.volume_id",
            "start.incremental",
            "int(final.status <> 'error') AS backup_completed",
            f"timestampadd(SECOND, -{age_sql}, final.ts) AS created_at",
        )
        _record_backups(finished_df, change)

    calls = stream.log(CALLS).filter(
        f"backup_id IS NOT NULL AND ({IS_CREATE} OR {IS_FINAL_POLL})"
    )
    stream.run(
        calls.select(*_CALL_COLUMNS, "project_id", "volume_id", "incremental"),
        process_batch,
    )
    streamed_df = stream.store.read(STREAMED_BACKUPS)
    return streamed_df.selectExpr("* EXCEPT (id)", "id IS NOT NULL AS appended")


def _record_backups(changed_df: DataFrame, change: Change) -> None:
    """Append new backups to the history, and update this stream's rows changed by late calls."""
    history_df = History(change.store, change.base).matching(
        changed_df, "backup_id", often_few=True
    )
    streamed_df = probe_table(change.read(STREAMED_BACKUPS), changed_df, "backup_id")
    seen_df = streamed_df.selectExpr("backup_id", "id", "true AS seen")
    joined_df = with_managed_flag(changed_df, history_df).join(
        seen_df, "backup_id", "left"
    )
    joined_df = change.record("matched_backups", joined_df)
    is_new = "seen IS NULL AND NOT managed"
    used_ids = change.used_ids(HISTORY)
    new_df = with_increasing_ids(
        joined_df.filter(is_new), used_ids, "created_at", "backup_id"
    )
    inserts_df = change.record(
        "recorded_backups", conform_to_schema(new_df, COLUMNS[HISTORY])
    )
    change.append(HISTORY, inserts_df)
    change.upsert(
        STREAMED_BACKUPS,
        union_by_name(joined_df.filter(f"NOT ({is_new})"), inserts_df),
        "backup_id",
    )
    updates_df = joined_df.filter("id IS NOT NULL AND managed")
    if not updates_df.isEmpty():
        change.upsert(HISTORY, conform_to_schema(updates_df, COLUMNS[HISTORY]), "id")
