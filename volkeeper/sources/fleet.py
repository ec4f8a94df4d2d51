"""A job's input tables: the cloud listings, the logs and the service state."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from volkeeper import schemas
from volkeeper.operators import replies
from volkeeper.operators.keyed import probe
from volkeeper.session import configure
from volkeeper.sources.files import Folder
from volkeeper.sources.history import History
from volkeeper.sources.store import Change, Store, Version
from volkeeper.sources.tables import file_name, read_table
from volkeeper.sources.task_queue import read_active_tasks

_HIGHEST_TASK_ID = "highest_task_id"


def _table(name: str) -> cached_property:
    return cached_property(lambda tables: tables.read(name))


class Tables:
    """The tables in ``data_dir``, each opened lazily on first use.

    All service tables are read from a single version: the base version of ``change``, or else the
    latest version of a store in ``data_dir``. If neither exists, they are read as plain tables from
    ``data_dir``. A listing is read from the first of those two stores that a refresh has written
    it to.
    """

    projects = _table(schemas.PROJECTS)
    servers = _table(schemas.SERVERS)
    volumes = _table(schemas.VOLUMES)
    remote = _table(schemas.REMOTE)
    later_remote = _table(schemas.LATER_REMOTE)
    roles = _table(schemas.ROLES)
    users = _table(schemas.USERS)
    queue = _table(schemas.QUEUE)
    report_times = _table(schemas.REPORT_TIMES)
    calls = _table(schemas.CALLS)
    delete_requests = _table(schemas.DELETE_REQUESTS)
    store_requests = _table(schemas.STORE_REQUESTS)

    def __init__(
        self, spark: SparkSession, data_dir: str, change: Change | None = None
    ):
        configure(spark)
        self.spark = spark
        self._data_dir = data_dir
        self._change = change

    def read(self, table: str) -> DataFrame:
        store, version = self._state
        if table in schemas.LISTINGS and table not in version.tables:
            store, version = self._input_state
        if table in schemas.SERVICE_TABLES or table in version.tables:
            return store.read(table, version)
        return read_table(self.spark, self._data_dir, table)

    @cached_property
    def keyed_history(self) -> History:
        """The history, for lookups by volume or by backup."""
        return History(*self._state)

    @property
    def history(self) -> DataFrame:
        return self.keyed_history.rows

    def calls_about(self, tasks_df: DataFrame, kind: str, ingested: bool) -> DataFrame:
        """Return calls that include the latest call of the given kind for each open task.

        This is the full call log or, if the log is ``ingested``, only the matching rows of the
        latest calls table.
        """
        if not ingested:
            return self.calls
        (store, version), key_filter = self._state, probe(
            replies.get_call_keys(tasks_df, kind), "call_key"
        )
        return replies.summaries_to_calls(
            store.rows_of(version.table(schemas.LATEST_CALLS), key_filter)
        )

    def used_task_ids(self) -> DataFrame:
        """Return every ``id`` that a new task must not reuse.

        This includes purged tasks that the call log still references, since a new task with such
        an id would be matched to their replies. The log is scanned only until the store has
        :meth:`recorded <note_task_ids>` a high-water mark above all of those ids.
        """
        store, version = self._state
        ids_df = store.used_ids(schemas.QUEUE, version)
        if high_water_mark := version.progress.get(_HIGHEST_TASK_ID):
            return ids_df.union(
                self.spark.range(
                    high_water_mark.step, high_water_mark.step + 1, numPartitions=1
                )
            )
        if Folder(self.spark, self._data_dir).exists(file_name(schemas.CALLS)):
            return ids_df.union(self.calls.select("task_id"))
        return ids_df

    def note_task_ids(self, output_name: str) -> None:
        """Save the highest id of the tasks just recorded as ``output_name`` to the manifest."""
        if (max_id := self._change.figures(output_name).highest_id) is not None:
            self._change.advance(_HIGHEST_TASK_ID, max_id)

    def note_highest_id(self, table: str, max_id: int | None) -> None:
        """Record the highest id across all rows of a table on the job's change, if it has one."""
        if self._change:
            self._change.note_highest_id(table, max_id)

    @cached_property
    def active_queue(self) -> DataFrame:
        """The part of the queue that contains all open tasks."""
        return read_active_tasks(*self._state)

    @cached_property
    def _state(self) -> tuple[Store, Version]:
        return (
            (self._change.store, self._change.base)
            if self._change
            else self._input_state
        )

    @cached_property
    def _input_state(self) -> tuple[Store, Version]:
        store = Store(self.spark, self._data_dir, seed_dir=self._data_dir)
        return store, store.latest()


def begin_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    job: str,
    step: datetime | str | None = None,
) -> tuple[Tables, Change]:
    """Begin a change to the store in ``out_dir`` and return it with the job's input tables.

    Service tables are read from the store's latest version, or from ``data_dir`` until a job has
    modified one in the store. Streams follow the same rule. Without ``out_dir``, the store is a
    new directory under ``spark.checkpoint.dir``.
    """
    change = Store(spark, out_dir, seed_dir=data_dir).begin(job, step)
    return Tables(spark, data_dir, change), change
