"""Run a streaming query that writes to the store, committing one version per trigger."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from volkeeper.session import configure
from volkeeper.sources.observed import WriteMetrics
from volkeeper.sources.store import Change, ConcurrentCommit, Store
from volkeeper.sources.tables import read_log_stream
from volkeeper.streaming.journal import JournalListener


class Batch(NamedTuple):
    """The materialized rows of a micro-batch and the metrics observed while writing them."""

    rows: DataFrame
    figures: WriteMetrics


BatchHandler = Callable[[Batch, Change], None]


@dataclass(frozen=True)
class Trigger:
    """Trigger settings for a streaming job.

    Attributes:
        period: trigger interval in seconds, for a stream that runs until it is stopped. If unset,
            the stream processes all available data and terminates.
        max_files: maximum number of files to read per trigger; the rest wait for later triggers.
        memory: how long a request is retained in Spark's deduplication state, in seconds. Later
            duplicates are still detected, but require a lookup in the store.
    """

    period: int | None = None
    max_files: int | None = None
    memory: int = 3600


ONCE = Trigger()


class StoreStream:
    """A streaming job and the store it writes to.

    The Spark checkpoint is kept in the store's folder, and each version records its batch ID. A job
    restarted on the same folder therefore resumes without committing any batch twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        job: str,
        trigger: Trigger,
    ):
        configure(spark)
        self.store = Store(spark, out_dir, seed_dir=data_dir)
        self._data_dir = data_dir
        self._job = job
        self._trigger = trigger

    def log(self, table: str) -> DataFrame:
        """Read a log table from the input folder as a streaming DataFrame."""
        return read_log_stream(
            self.store.spark, self._data_dir, table, self._trigger.max_files
        )

    def run(
        self,
        df: DataFrame,
        handler: BatchHandler,
        on_tick: Callable[[], None] = lambda: None,
    ) -> None:
        """Run the query, using ``handler`` to build a version from each trigger's new and updated rows.

        A periodic stream also calls ``on_tick`` once per period, even if no rows arrive.
        """
        period = self._trigger.period
        trigger_options = (
            {"processingTime": f"{period} seconds"}
            if period
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode("update")
            .option(
                "checkpointLocation", self.store.folder.path(f"streams/{self._job}")
            )
            .foreachBatch(partial(self._commit_batch, handler))
            .trigger(**trigger_options)
        )
        with JournalListener(self.store, self._job) as listener:
            query = writer.start(queryName=listener.query_name)
            try:
                while period and not query.awaitTermination(period):
                    on_tick()
                query.awaitTermination()
            finally:
                query.stop()

    def _commit_batch(
        self, handler: BatchHandler, batch_df: DataFrame, batch_id: int
    ) -> None:
        """Commit a non-empty micro-batch, retrying against the latest version on a commit conflict."""
        change = self.store.begin(self._job, batch_id)
        # Execute the batch even if it was committed before a restart, since that rebuilds Spark's state.
        batch = Batch(change.record("batch", batch_df), change.figures("batch"))
        while change.is_new and batch.figures.rows:
            handler(batch, change)
            try:
                return change.commit()
            except ConcurrentCommit:
                change = self.store.begin(self._job, batch_id)
