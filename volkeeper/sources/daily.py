"""Append-only tables partitioned by day: ``days/NAME/day=2024-03-31/version=7/``.

These are plain partitioned Parquet directories. A version's files are moved in only after it is
committed, so an interrupted job adds no rows and a rerun adds no duplicates.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from volkeeper.schemas import COLUMNS, to_ddl
from volkeeper.sources.observed import COMPRESSION
from volkeeper.sources.store import Change, Store
from volkeeper.sources.tables import empty_table


def append_by_day(change: Change, name: str, df: DataFrame) -> str:
    """Stage ``df`` now, to be moved into its ``day`` partitions when ``change`` is committed.

    Returns the staging directory within the store, where the rows can be read until then.
    """
    folder = change.store.folder
    staging_dir = f"drafts/{uuid.uuid4().hex}"
    writer = df.select(*COLUMNS[name]).write
    writer.parquet(folder.path(staging_dir), partitionBy="day", compression=COMPRESSION)
    for partition in folder.names(f"{staging_dir}/day=*"):
        day_suffix = partition.removeprefix(staging_dir)
        change.version.filings[partition] = (
            f"days/{name}{day_suffix}/version={change.version.number}"
        )
    return staging_dir


def read_day_partitions(
    store: Store, name: str, day_filter: Callable[[str], bool] = bool
) -> DataFrame:
    """Read the partitions whose ISO date string passes ``day_filter``.

    Each row includes the ``version`` that added it. Other partitions are pruned before their
    files are listed.
    """
    columns = COLUMNS[name] | {"version": "int"}
    partitions = store.folder.names(f"days/{name}/day=*")
    paths = [
        store.folder.path(partition)
        for partition in partitions
        if day_filter(partition.rpartition("=")[2])
    ]
    if not paths:
        return empty_table(store.spark, columns)
    reader = store.spark.read.schema(to_ddl(columns))
    return reader.option("basePath", store.folder.path(f"days/{name}")).parquet(*paths)
