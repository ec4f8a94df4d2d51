"""Task queue storage, partitioned so that a cycle only processes tasks that can still change.

Finished tasks are retained until the next report, which may be a day away. They are written once to
closed-task folders, which later cycles neither read nor rewrite. All other folders are *active*:
open-task folders, and those from another job or the input directory, which may hold both kinds.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from volkeeper.schemas import CLOSED_TASKS, IS_OPEN, OPEN_TASKS, QUEUE
from volkeeper.sources.store import Change, Store, Version


def read_active_tasks(store: Store, version: Version) -> DataFrame:
    """Read all open tasks, plus any closed tasks not yet moved to the closed partition."""
    table = version.table(QUEUE)
    closed_folders = _get_partition_folders(CLOSED_TASKS, version)
    return store.rows_of(
        replace(table, parts=[p for p in table.parts if p not in closed_folders])
    )


def read_closed_tasks(store: Store, version: Version) -> DataFrame:
    """Read the tasks in the queue's closed partition."""
    return store.rows_of(
        replace(
            version.table(QUEUE), parts=_get_partition_folders(CLOSED_TASKS, version)
        )
    )


def has_open_tasks(store: Store, version: Version) -> bool:
    """Check for open tasks. After a cycle the manifest suffices, as it omits empty folders."""
    if (
        _get_partition_folders(OPEN_TASKS, version)
        and not version.table(QUEUE).removals
    ):
        return True
    return not read_active_tasks(store, version).filter(IS_OPEN).isEmpty()


def replace_active_tasks(change: Change, tasks: DataFrame) -> None:
    """Replace the rows returned by :func:`read_active_tasks` with ``tasks``."""
    parts = _get_partition_folders(
        CLOSED_TASKS, change.version
    ) + _write_partitioned_tasks(change, tasks)
    change.version.tables[QUEUE] = replace(change.version.table(QUEUE), parts=parts)


def replace_all_tasks(change: Change, tasks: DataFrame) -> None:
    """Overwrite the entire queue with ``tasks``."""
    change.version.tables.pop(QUEUE, None)
    replace_active_tasks(change, tasks)


def _write_partitioned_tasks(change: Change, tasks: DataFrame) -> list[str]:
    change.replace(CLOSED_TASKS, tasks.filter(f"({IS_OPEN}) IS NOT TRUE"))
    change.replace(OPEN_TASKS, tasks.filter(IS_OPEN))
    return [
        change.version.tables.pop(partition).parts[0]
        for partition in (CLOSED_TASKS, OPEN_TASKS)
    ]


def _get_partition_folders(partition: str, version: Version) -> list[str]:
    return [
        part for part in version.table(QUEUE).parts if part.split("/")[-2] == partition
    ]
