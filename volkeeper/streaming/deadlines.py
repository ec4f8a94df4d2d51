"""Deadline timers for in-progress backups. This module is pickled by value for Python workers.

Times are epoch microseconds, except for timers and the watermark, which Spark tracks in
milliseconds.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Row
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_START_SCHEMA = "started_at bigint, event_id bigint, task_id bigint, volume_id string, deadline bigint"
_START_DETAIL_COLUMNS = ("event_id", "task_id", "volume_id", "deadline")
_RUN_SCHEMA = f"backup_id string, {_START_SCHEMA}, closed_at bigint"
PAIR_SCHEMA = f"{_RUN_SCHEMA}, place bigint"
SIGNAL_SCHEMA = f"{_RUN_SCHEMA}, clock bigint"
_NO_START = (None,) * 5


def first_calls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the earliest call per ``backup_id`` and ``opens`` value within each Arrow batch.

    Stateful operators have no partial aggregation, so this reduces hot keys before the shuffle.
    """
    for batch in batches:
        calls = batch.sort_by([("moment", "ascending"), ("event_id", "ascending")])
        indexed_calls = pa.table(calls).append_column(
            "place", pa.array(range(len(calls)), pa.int64())
        )
        first_indices = indexed_calls.group_by(["backup_id", "opens"]).aggregate(
            [("place", "min")]
        )
        yield calls.take(first_indices["place_min"].combine_chunks())


def paired_calls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each batch's :func:`first_calls` into a zero-indexed ``PAIR_SCHEMA`` row per backup."""
    for batch in first_calls(batches):
        calls = pa.table(batch)
        is_start = pc.field("opens")
        starts = calls.filter(is_start).select(
            ["backup_id", "moment", *_START_DETAIL_COLUMNS]
        )
        starts = starts.rename_columns(
            ["backup_id", "started_at", *_START_DETAIL_COLUMNS]
        )
        ends = calls.filter(~is_start).select(["backup_id", "moment"])
        ends = ends.rename_columns(["backup_id", "closed_at"])
        pairs = starts.join(
            ends, "backup_id", join_type="full outer", use_threads=False
        )
        row_indices = pa.array(range(len(pairs)), pa.int64())
        yield from pairs.append_column("place", row_indices).to_batches()


class DeadlineProcessor(StatefulProcessor):
    """Emit a signal when a backup starts, closes, or is still open at its deadline.

    The start event stays in state only until the backup closes on time or its timer fires. Calls
    that arrive after the state is cleared still emit a signal, so the sink can reconcile them.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._start = handle.getValueState("start", _START_SCHEMA)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        start = closed_at = None
        for pair in rows:
            if pair.closed_at is not None and (
                closed_at is None or pair.closed_at < closed_at
            ):
                closed_at = pair.closed_at
            candidate_start = (
                pair.started_at,
                pair.event_id,
                pair.task_id,
                pair.volume_id,
                pair.deadline,
            )
            if pair.started_at is not None and (
                start is None or candidate_start[:2] < start[:2]
            ):
                start = candidate_start
        watermark_us = timerValues.getCurrentWatermarkInMs() * 1000
        if not (start and _closed_before_deadline(start, closed_at)):
            self._await(start, closed_at, watermark_us)
        yield _build_signal(key, start or _NO_START, closed_at, watermark_us)

    def _await(
        self, start: tuple | None, closed_at: int | None, watermark_us: int
    ) -> None:
        if stored_start := self._start.get():
            self._handle.deleteTimer(_get_timer_millis(stored_start))
            self._start.clear()
            start = start if start and start[:2] < stored_start[:2] else stored_start
        if (
            start
            and start[-1] > watermark_us
            and not _closed_before_deadline(start, closed_at)
        ):
            self._handle.registerTimer(_get_timer_millis(start))
            self._start.update(start)

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        start = self._start.get()
        self._start.clear()
        yield _build_signal(
            key, start or _NO_START, None, timerValues.getCurrentWatermarkInMs() * 1000
        )


def _closed_before_deadline(start: tuple, closed_at: int | None) -> bool:
    return closed_at is not None and closed_at < start[-1]


def _get_timer_millis(start: tuple) -> int:
    """Return a start event's deadline in milliseconds, rounded up."""
    return -(-start[-1] // 1000)


def _build_signal(
    key: tuple, start: tuple, closed_at: int | None, watermark_us: int
) -> Row:
    field_names = (column.split()[0] for column in SIGNAL_SCHEMA.split(","))
    return Row(*field_names)(*key, *start, closed_at, watermark_us)
