"""Jobs that load the store, migrate its schema, and apply write requests to it."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from volkeeper.functions.ids import generate_short_id
from volkeeper.operators import inventory, reports, requests
from volkeeper.operators.keyed import lookup_join, union_by_name
from volkeeper.operators.numbering import with_increasing_ids
from volkeeper.plans.upkeep import profile_tables
from volkeeper.schemas import (
    APPLIED_REQUESTS,
    APPLIED_UPDATES,
    HISTORY,
    IS_FINISHED,
    LISTINGS,
    QUEUE,
    REJECTED_REQUESTS,
    REPORT_TIMES,
    SERVICE_TABLES,
    TASK_DATA_COLUMNS,
)
from volkeeper.session import run_concurrently
from volkeeper.settings import DEFAULT_NOW, DEFAULTS, Settings
from volkeeper.sources import landing, revisions
from volkeeper.sources.fleet import Tables, begin_job
from volkeeper.sources.store import Change, Store
from volkeeper.sources.tables import file_name


def load_inventory(
    spark: SparkSession, landing_dir: str, out_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the six raw listings into typed tables and a flattened table of volume attachments.

    ``out_dir`` must not contain these tables yet. Other jobs can then use it as ``data_dir``.
    """

    def load_listing(listing: str) -> None:
        listing_df = landing.read_listing(spark, landing_dir, listing)
        listing_df.write.parquet(f"{out_dir}/{file_name(listing)}")

    run_concurrently(spark, (partial(load_listing, listing) for listing in LISTINGS))
    tables = Tables(spark, out_dir)
    inventory_df = inventory.flatten_inventory(
        tables.servers, tables.projects, tables.volumes, settings
    )
    path = f"{out_dir}/{file_name('inventory')}"
    inventory_df.write.parquet(path)
    return spark.read.schema(inventory_df.schema).parquet(path)


def upgrade_schema(
    spark: SparkSession, old_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate the tables in ``old_dir`` to the current schema in a single store version.

    The store records the target revision, so the migration is idempotent. Returns every queue
    and history row with its ``table_name`` and ``from_revision``.
    """
    change = Store(spark, out_dir).begin("schema_upgrade", revisions.CURRENT_REVISION)
    if change.is_new:
        for table in SERVICE_TABLES:
            upgraded_df = revisions.read_all_revisions(spark, old_dir, table)
            change.replace(table, change.record(f"upgraded_{table}", upgraded_df))
        change.commit()
    return union_by_name(
        *(
            _with_table_name(change.read(f"upgraded_{table}"), table)
            for table in (QUEUE, HISTORY)
        )
    )


def store_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Create a store, load the service tables, then purge finished tasks and old report times.

    Each of the three steps commits a version. Returns a profile of every table in every version.
    """
    store = Store(spark, out_dir)
    store.create()
    load_change = store.begin("load", now)
    if load_change.is_new:
        source_tables = Tables(spark, data_dir)
        for table in SERVICE_TABLES:
            load_change.replace(table, source_tables.read(table))
        load_change.commit()
    trim_change = store.begin("trim", now)
    if trim_change.is_new:
        trim_change.replace(
            QUEUE, trim_change.read(QUEUE).filter(f"({IS_FINISHED}) IS NOT TRUE")
        )
        trim_change.replace(
            REPORT_TIMES,
            reports.drop_outdated_report_times(
                trim_change.read(REPORT_TIMES), settings, now
            ),
        )
        trim_change.commit()
    return profile_tables(
        store, store.version(0), load_change.version, trim_change.version
    )


def conform_queue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate raw task records against the queue schema; return each with its error, if any.

    Valid records are written to ``valid_tasks`` and invalid ones to ``quarantined_tasks``.
    """
    tables, change = begin_job(spark, data_dir, out_dir, "conform_queue")
    validated_df = requests.validate_task_inserts(tables.store_requests)
    split_dfs = change.divide(
        validated_df, "problem IS NULL", "valid_tasks", "quarantined_tasks"
    )
    change.commit()
    return union_by_name(*split_dfs).drop("payload")


def append_backups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append requested backups to the history, rejecting duplicate ids and generating missing ones.

    Returns the history, with a ``source`` column giving each row's origin in this run.
    """
    tables, change = begin_job(spark, data_dir, out_dir, "append_backups")
    inserts_df = _consume_new_requests(
        change, requests.filter_requests(tables.store_requests, HISTORY, "insert")
    )
    validated_df = change.record(
        "screened_backups", requests.validate_backup_inserts(inserts_df, tables.history)
    )
    accepted_df = requests.with_short_ids(
        validated_df.filter("cause IS NULL"), tables.history
    )
    backups_df = accepted_df.withColumn("backup_id", coalesce("backup_id", "new_id"))
    rejections_df = validated_df.filter("cause IS NOT NULL").select(
        "request_id", "cause"
    )
    numbered_df = with_increasing_ids(
        backups_df, change.used_ids(HISTORY), "created_at", "request_id"
    )
    change.append(HISTORY, numbered_df)
    change.append(REJECTED_REQUESTS, inserts_df.join(rejections_df, "request_id"))
    change.commit()
    return union_by_name(
        tables.history.selectExpr("'history' AS source", "id AS source_id", "*"),
        accepted_df.selectExpr("'request' AS source", "request_id AS source_id", "*"),
    ).select(
        "source",
        "source_id",
        "backup_id",
        "new_id",
        "project_id",
        "volume_id",
        "instance_id",
        "backup_completed",
        "incremental",
        "created_at",
    )


def queue_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge requested inserts, partial updates and deletes into the queue.

    Returns the queue, with a ``source`` column giving each task's origin in this run.
    """
    tables, change = begin_job(spark, data_dir, out_dir, "queue_merge")
    writes_df = _consume_new_requests(
        change, tables.store_requests.filter(f"target = '{QUEUE}'")
    )
    inserts_df = requests.extract_insert_rows(
        writes_df.filter("op = 'insert'"), TASK_DATA_COLUMNS
    )
    provided_id = expr("nullif(backup_id, '')")
    tasks_df = inserts_df.withColumn(
        "backup_id", coalesce(provided_id, generate_short_id("request_id"))
    )
    numbered_df = with_increasing_ids(
        tasks_df, tables.used_task_ids(), "created_at", "request_id"
    )
    staged_dfs = {
        "task_patches": requests.build_task_patches(writes_df),
        "inserted_tasks": numbered_df,
    }
    patches_df, new_tasks_df = change.record_all(staged_dfs).values()
    patch_queue(patches_df, change)
    tables.note_task_ids("inserted_tasks")
    min_new_id = change.figures("inserted_tasks").lowest_id
    change.append(QUEUE, new_tasks_df)
    change.append(
        REJECTED_REQUESTS, requests.find_noop_requests(writes_df, tables.queue)
    )
    change.commit()
    existing_tasks_df = change.read(QUEUE).filter(
        "true" if min_new_id is None else f"id < {min_new_id}"
    )
    return union_by_name(
        existing_tasks_df.selectExpr("'queue' AS source", "id AS source_id", "*"),
        inserts_df.selectExpr("'request' AS source", "request_id AS source_id", "*"),
    ).select(
        "source",
        "source_id",
        "backup_id",
        "volume_id",
        "backup_status",
        "incremental",
        "reason",
        "updated_at",
    )


def patch_queue(patches_df: DataFrame, change: Change) -> None:
    """Apply stored task patches to the queue, skipping updates superseded by ones already applied."""
    unapplied_df = requests.filter_unapplied_patches(
        patches_df, change.read(APPLIED_UPDATES)
    )
    change.replace(QUEUE, requests.apply_patches(change.read(QUEUE), unapplied_df))
    change.upsert(APPLIED_UPDATES, unapplied_df, "id")


def delete_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bulk delete history and queue rows by id; return the remaining rows."""
    tables, change = begin_job(spark, data_dir, out_dir, "delete_rows")
    targets = (HISTORY, QUEUE)
    log_df = tables.store_requests.filter(f"op = 'delete' AND target IN {targets}")
    deletes_df = _consume_new_requests(change, log_df)
    for table in targets:
        table_df = tables.read(table)
        table_deletes_df = requests.filter_requests(deletes_df, table, "delete")
        change.remove(table, requests.find_deleted_rows(table_df, table_deletes_df))
        change.append(
            REJECTED_REQUESTS,
            requests.find_unmatched_requests(table_deletes_df, table_df),
        )
    change.commit()
    remaining_df = union_by_name(
        *(_with_table_name(change.read(table), table) for table in targets)
    )
    return remaining_df.select("table_name", "id", "backup_id", "created_at")


def _consume_new_requests(change: Change, log: DataFrame) -> DataFrame:
    """Return the unapplied requests, deduplicated and parsed, and mark them as applied.

    The anti join uses only request ids, so the payloads of old requests are not shuffled.
    """
    if APPLIED_REQUESTS in change.base.tables:
        ids_df = log.select("request_id").distinct()
        new_ids_df = ids_df.join(change.read(APPLIED_REQUESTS), "request_id", "anti")
        log = lookup_join(
            log, change.record("new_request_ids", new_ids_df), "request_id", "semi"
        )
    new_requests_df = change.record(
        "taken_requests", requests.parse_payloads(log.distinct())
    )
    change.append(APPLIED_REQUESTS, new_requests_df)
    return new_requests_df


def _with_table_name(rows: DataFrame, table: str) -> DataFrame:
    return rows.selectExpr(f"'{table}' AS table_name", "*")
