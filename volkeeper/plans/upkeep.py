"""Store maintenance jobs: initializing a store, inspecting changes, and finding unused folders."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from volkeeper.operators import profiles
from volkeeper.operators.keyed import union_by_name
from volkeeper.schemas import QUEUE, SERVICE_TABLES
from volkeeper.sources.database import read_database_table
from volkeeper.sources.fleet import begin_job
from volkeeper.sources.history import cluster
from volkeeper.sources.store import Store, Version
from volkeeper.streaming.journal import read_journal


def create_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Create the service tables if they do not exist; return a profile of each."""
    store = Store(spark, store_dir)
    store.create()
    return profile_tables(store, store.latest())


def import_database(
    spark: SparkSession,
    url: str,
    out_dir: str,
    options: Mapping[str, str] | None = None,
    connections: int = 16,
) -> DataFrame:
    """Copy the service tables from a JDBC URL into a store; return a profile of each.

    ``options`` are JDBC properties such as ``user`` and ``password``. Each id range is read in a
    separate transaction, so nothing should write to the database during the import.
    """
    change = Store(spark, out_dir).begin("import_database")
    for table in SERVICE_TABLES:
        change.record(
            table, read_database_table(spark, url, table, options or {}, connections)
        )
    change.commit()
    return profile_tables(change.store, change.version)


def version_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    table: str = QUEUE,
    version: int | None = None,
) -> DataFrame:
    """Return the rows of a service table that changed in a version (the latest by default)."""
    store = Store(spark, out_dir, seed_dir=data_dir)
    version_number = store.latest().number if version is None else version
    before_df, after_df = (
        store.read(table, store.version(n))
        for n in (version_number - 1, version_number)
    )
    return profiles.diff_rows(before_df, after_df)


def cluster_history(
    spark: SparkSession, data_dir: str, out_dir: str, buckets: int | None = None
) -> DataFrame:
    """Rewrite the history bucketed by volume and by backup; return a profile of each table.

    Lookups then read only a few pages, and planning no longer shuffles the history. Later changes
    are visible immediately, but stay unbucketed until this job or the service reclusters the table.
    """
    _, change = begin_job(spark, data_dir, out_dir, "cluster_history")
    cluster(change, buckets)
    change.commit()
    return profile_tables(change.store, change.version)


def trigger_journal(spark: SparkSession, store_dir: str) -> DataFrame:
    """List every streaming trigger of a store, with its row counts, duration and state size."""
    return read_journal(Store(spark, store_dir))


def unused_folders(spark: SparkSession, store_dir: str, keep: int = 10) -> DataFrame:
    """List the store folders that can be deleted while retaining the last ``keep`` versions."""
    paths = [(path,) for path in Store(spark, store_dir).unused_folders(keep)]
    return spark.createDataFrame(paths, "path string")


def profile_tables(store: Store, *versions: Version) -> DataFrame:
    """Return a profile of each service table at each of the given versions."""
    return union_by_name(
        *(
            profiles.profile_table(store.read(table, version)).selectExpr(
                f"{version.number} AS version", f"'{table}' AS table_name", "*"
            )
            for version in versions
            for table in SERVICE_TABLES
        )
    )
