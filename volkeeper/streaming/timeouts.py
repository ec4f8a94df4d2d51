"""Backup timeout detection: timers raise timeouts, and late-arriving calls can withdraw them.

Spark's state holds only in-progress backups. All other backups are tracked in the store, and each
timer signal is merged with the stored record, so a call is processed however late it arrives.

Timers fire on the watermark, which acts only as a clock and never drops late calls. It is advanced
by the log's event times, capped at the current time, and by *ticks*: small heartbeat files that the
job writes to a dedicated folder so that time also advances while the log is idle.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import suppress
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, timestamp_micros

from volkeeper.functions.durations import Duration, add_duration
from volkeeper.functions.times import (
    EPOCH,
    as_utc,
    micros_between,
    present,
    timestamp_sql,
)
from volkeeper.operators.calls import IS_CLOSING_POLL, IS_CREATE
from volkeeper.operators.keyed import probe, union_by_name
from volkeeper.schemas import CALLS, TIMEOUT_NOTICES, TIMEOUTS
from volkeeper.settings import DEFAULT_NOW, DEFAULTS, Settings
from volkeeper.sources.store import Change, Store
from volkeeper.streaming.deadlines import (
    PAIR_SCHEMA,
    SIGNAL_SCHEMA,
    DeadlineProcessor,
    first_calls,
    paired_calls,
)
from volkeeper.streaming.runner import ONCE, Batch, StoreStream, Trigger

_TICKS_FOLDER = "streams/timeout_ticks"
_MAX_TIMESTAMP = "TIMESTAMP '9999-12-31 23:59:59Z'"
# Pair calls per shard of backups, since each group passed to Python adds overhead.
_SHARDS_PER_PARTITION = 16


def stream_timeouts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Trigger = ONCE,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
    clock: Callable[[], datetime] = present,
) -> DataFrame:
    """Raise a timeout for every backup with no observed completion within the cycle timeout.

    Event time follows the log, capped at the current time. A one-off run uses ``now`` as the current
    time and advances to it before terminating. A periodic stream reads ``clock`` every period, so
    backups time out even while the log is idle. Timeouts are published through an outbox, as are
    withdrawals when a late row invalidates them.
    """
    stream = StoreStream(spark, data_dir, out_dir, "stream_timeouts", trigger)
    get_current_time = clock if trigger.period else lambda: now
    log = stream.log(CALLS)
    calls = _select_first_calls(log, settings.cycle_timeout)
    signals = (
        _build_signals(
            calls, _build_watermark_stream(stream.store, log, get_current_time())
        )
        .withColumns(
            {
                name: _from_epoch_micros(name)
                for name in ("started_at", "deadline", "clock")
            }
        )
        .withColumn("closed_late_at", _from_epoch_micros("closed_at"))
    )

    def evaluate_batch(batch: Batch, change: Change) -> None:
        _evaluate_timeouts(batch.rows, change, get_current_time())

    def emit_tick() -> None:
        _write_tick(stream.store, as_utc(get_current_time()))

    if trigger.max_files and not trigger.period:
        stream.run(signals, evaluate_batch)
    emit_tick()
    stream.run(signals, evaluate_batch, emit_tick)
    return stream.store.read(TIMEOUTS).filter("timed_out").drop("event_id", "timed_out")


def _to_epoch_micros(time: str) -> Column:
    return micros_between(timestamp_sql(EPOCH), time)


def _from_epoch_micros(micros: str) -> Column:
    return expr(f"timestampadd(MICROSECOND, {micros}, {timestamp_sql(EPOCH)})")


def _select_first_calls(log: DataFrame, timeout: Duration) -> DataFrame:
    calls = (
        log.filter(f"backup_id IS NOT NULL AND ({IS_CREATE} OR {IS_CLOSING_POLL})")
        .withColumn("timeout", timeout.span())
        .withColumn("deadline", add_duration("ts", "timeout"))
        .withColumns(
            {"moment": _to_epoch_micros("ts"), "deadline": _to_epoch_micros("deadline")}
        )
        .withColumn("opens", expr(IS_CREATE))
        .select(
            "backup_id",
            "opens",
            "moment",
            "event_id",
            "task_id",
            "volume_id",
            "deadline",
        )
    )
    return calls.mapInArrow(first_calls, calls.schema)


def _build_signals(calls: DataFrame, watermark_stream: DataFrame) -> DataFrame:
    """Build the per-backup signals for each micro-batch.

    Backups that start and finish on time within the batch need no timer. The first backup in each
    shard still goes to the stateful processor, since only that processor can report the watermark.
    """
    num_shards = _SHARDS_PER_PARTITION * int(
        calls.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sharded_calls = calls.withColumn(
        "lane", expr(f"pmod(xxhash64(backup_id), {num_shards})")
    )
    pairs = sharded_calls.groupBy("lane").applyInArrow(paired_calls, PAIR_SCHEMA)
    can_skip_timer = expr("(closed_at < deadline) IS TRUE AND place > 0")
    pending_pairs = (
        pairs.filter(~can_skip_timer)
        .drop("place")
        .withColumn("clock", expr(_MAX_TIMESTAMP))
    )
    timer_signals = (
        union_by_name(watermark_stream, pending_pairs)
        .groupBy("backup_id")
        .transformWithState(DeadlineProcessor(), SIGNAL_SCHEMA, "Update", "EventTime")
    )
    return union_by_name(timer_signals, pairs.filter(can_skip_timer).drop("place"))


def _build_watermark_stream(store: Store, log: DataFrame, now: datetime) -> DataFrame:
    """Build an empty stream whose watermark tracks the ticks and the log times capped at ``now``."""
    store.folder.make(_TICKS_FOLDER)
    ticks = store.spark.readStream.text(store.folder.path(_TICKS_FOLDER))
    event_times = union_by_name(
        ticks.selectExpr("CAST(value AS TIMESTAMP_NTZ) AS ts"),
        log.selectExpr(f"least(ts, {timestamp_sql(now)}) AS ts"),
    )
    clock_df = event_times.select(
        timestamp_micros(_to_epoch_micros("ts")).alias("clock")
    )
    return clock_df.withWatermark("clock", "0 seconds").filter(
        f"clock > {_MAX_TIMESTAMP}"
    )


def _write_tick(store: Store, moment: datetime) -> None:
    tick_path = f"{_TICKS_FOLDER}/{moment:%Y%m%d-%H%M%S.%f}"
    staging_path = f"drafts/{uuid.uuid4().hex}"
    if not store.folder.exists(tick_path):
        store.folder.write(staging_path, moment.isoformat().encode())
        with suppress(FileExistsError):
            store.folder.publish(staging_path, tick_path)


def _evaluate_timeouts(signals: DataFrame, change: Change, now: datetime) -> None:
    """Merge signals with the stored backup records and send a notice for each timeout status change."""
    max_event_time_sql = (
        f"least(max(greatest(started_at, closed_late_at, clock)), {timestamp_sql(now)})"
    )
    (batch_time,) = signals.selectExpr(
        f"greatest(max(clock), {max_event_time_sql})"
    ).first()
    clock_sql = timestamp_sql(change.advance("timeout_clock", batch_time))
    records = signals.withColumn("timed_out", lit(False))
    if timeouts_table := change.base.tables.get(TIMEOUTS):
        records = union_by_name(
            records, change.store.rows_of(timeouts_table, probe(signals, "backup_id"))
        )
    start_struct_sql = "struct(started_at, event_id, task_id, volume_id, deadline)"
    evaluated_backups = change.record(
        "rated_backups",
        records.groupBy("backup_id")
        .agg(
            expr(
                f"min({start_struct_sql}) FILTER (WHERE started_at IS NOT NULL) AS start"
            ),
            expr("min(closed_late_at) AS closed_late_at"),
            expr("any(timed_out) AS was_raised"),
        )
        .selectExpr(
            "* EXCEPT (start)",
            "start.*",
            f"""(start.deadline <= {clock_sql}) IS TRUE
                AND (closed_late_at < start.deadline) IS NOT TRUE AS timed_out""",
        ),
    )
    notices = evaluated_backups.filter("timed_out <> was_raised").selectExpr(
        "backup_id",
        "IF(timed_out, 'raised', 'withdrawn') AS notice",
        f"{clock_sql} AS noticed_at",
    )
    change.upsert(TIMEOUTS, evaluated_backups, "backup_id")
    change.send(TIMEOUT_NOTICES, notices)
