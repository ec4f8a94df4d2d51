"""Per-trigger streaming metrics, collected by a query listener without running extra Spark jobs."""

from __future__ import annotations

import json
import uuid
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

from volkeeper.schemas import COLUMNS, STREAM_JOURNAL, to_ddl
from volkeeper.sources.observed import PATIENCE_SECONDS
from volkeeper.sources.store import Store
from volkeeper.sources.tables import empty_table

_JOURNAL_FOLDER = "streams/journal"


class JournalListener(StreamingQueryListener):
    """Context manager that records progress metrics for the query named ``query_name``."""

    def __init__(self, store: Store, job: str):
        self.query_name = f"{job}-{uuid.uuid4().hex}"
        self._store = store
        self._job = job
        self._run_id: uuid.UUID | None = None
        self._ended = Event()

    def __enter__(self) -> JournalListener:
        self._store.spark.streams.addListener(self)
        return self

    def __exit__(self, *_exc_info: object) -> None:
        if self._run_id:
            self._ended.wait(PATIENCE_SECONDS)
        self._store.spark.streams.removeListener(self)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self.query_name:
            self._run_id = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        state_operators = event.progress.stateOperators
        if progress.name != self.query_name:
            return
        entry = {
            "job": self._job,
            "batch": progress.batchId,
            "started_at": progress.timestamp.removesuffix("Z"),
            "seconds": progress.batchDuration / 1000,
            "input_rows": sum(source.numInputRows for source in progress.sources),
            "state_rows": sum(op.numRowsTotal for op in state_operators),
            "evicted_rows": sum(op.numRowsRemoved for op in state_operators),
            "dropped_rows": sum(op.numRowsDroppedByWatermark for op in state_operators),
        }
        staging_path = f"drafts/{uuid.uuid4().hex}.json"
        self._store.folder.write(staging_path, json.dumps(entry).encode())
        self._store.folder.publish(
            staging_path, staging_path.replace("drafts", _JOURNAL_FOLDER)
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            self._ended.set()


def read_journal(store: Store) -> DataFrame:
    """Return one row of metrics per trigger for every stream that has run on the store."""
    columns = COLUMNS[STREAM_JOURNAL]
    if not store.folder.exists(_JOURNAL_FOLDER):
        return empty_table(store.spark, columns)
    return store.spark.read.schema(to_ddl(columns)).json(
        store.folder.path(_JOURNAL_FOLDER)
    )
