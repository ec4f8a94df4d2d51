"""Query jobs: filtered listings, pagination, lookups by id and delete permission checks."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from volkeeper.functions.ids import uuid_to_short_id
from volkeeper.functions.times import as_utc
from volkeeper.operators import listing, permission, requests
from volkeeper.operators.history import rank_matches
from volkeeper.operators.keyed import union_by_name
from volkeeper.schemas import (
    COLUMNS,
    FAILED,
    HISTORY,
    NO_BACKUP,
    QUEUE,
    REPORT_TIMES,
    RUNNING,
    SERVICE_TABLES,
)
from volkeeper.session import written
from volkeeper.settings import DEFAULT_NOW, DEFAULTS, Settings
from volkeeper.sources.fleet import Tables, begin_job
from volkeeper.sources.history import History, cluster


@dataclass(frozen=True)
class ListQuery:
    """Filters and sort order for listing the rows of a service table."""

    table: str
    filters: Mapping[str, object] = field(default_factory=dict)
    sort_key: str | None = None
    descending: bool = False

    def __post_init__(self) -> None:
        if self.table not in SERVICE_TABLES:
            raise ValueError(f"the table must be one of {', '.join(SERVICE_TABLES)}")
        if self.sort_key is not None and self.sort_key not in COLUMNS[self.table]:
            raise ValueError(f"{self.table} has no column {self.sort_key!r} to sort by")

    def rows(self, tables: Tables) -> DataFrame:
        return listing.apply_filters(tables.read(self.table), self.table, self.filters)

    def page(
        self, tables: Tables, size: int, marker: Row | Mapping | None = None
    ) -> DataFrame:
        return listing.page(
            self.rows(tables), size, self.sort_key, self.descending, marker
        )


# Default queries, used unless the caller passes others. Some include non-filterable fields.
EXAMPLE_FILTERS = {
    "recent": ListQuery(HISTORY, {"created_at__gt": "2024-03-31T13:30:00+02:00"}),
    "failed": ListQuery(HISTORY, {"backup_completed__neq": 1, "incremental": True}),
    "no_project": ListQuery(HISTORY, {"project_id": None}),
    "open": ListQuery(QUEUE, {"backup_status__lte": RUNNING, "project_id__neq": None}),
    "never_started": ListQuery(
        QUEUE, {"backup_id__eq": NO_BACKUP, "backup_status__gte": FAILED, "reason": "x"}
    ),
    "old": ListQuery(REPORT_TIMES, {"created_at__lt": "2024-03-21T12:00:00Z"}),
    "all": ListQuery(REPORT_TIMES, {"id": 1}),
}

EXAMPLE_ORDERS = {
    "newest_backups": ListQuery(HISTORY, sort_key="created_at", descending=True),
    "oldest_failures": ListQuery(
        QUEUE, {"backup_status": FAILED}, sort_key="created_at"
    ),
    "first_reports": ListQuery(REPORT_TIMES),
}


def list_rows(
    spark: SparkSession,
    data_dir: str,
    table: str = HISTORY,
    filters: Mapping[str, object] | None = None,
    sort_key: str | None = None,
    descending: bool = False,
    marker: Row | Mapping | None = None,
    size: int | None = None,
) -> DataFrame:
    """Return a service table's rows matching ``filters``, as one sorted page if ``size`` is set."""
    query = ListQuery(table, filters or {}, sort_key, descending)
    tables = Tables(spark, data_dir)
    return query.rows(tables) if size is None else query.page(tables, size, marker)


def filter_dsl(
    spark: SparkSession,
    data_dir: str,
    listings: Mapping[str, ListQuery] = EXAMPLE_FILTERS,
) -> DataFrame:
    """Return the history, queue and report rows that match each named filter."""
    tables = Tables(spark, data_dir)
    return union_by_name(
        *(
            query.rows(tables).select(
                lit(name).alias("filter_name"), "id", "created_at"
            )
            for name, query in listings.items()
        )
    )


def top_rows(
    spark: SparkSession,
    data_dir: str,
    listings: Mapping[str, ListQuery] = EXAMPLE_ORDERS,
    size: int = 100,
) -> DataFrame:
    """Return the first ``size`` rows of each named query, in its sort order."""
    tables = Tables(spark, data_dir)
    pages = (
        query.page(tables, size).withColumn("listing", lit(name))
        for name, query in listings.items()
    )
    return union_by_name(
        *(page.select("listing", "position", "id", "created_at") for page in pages)
    )


def page_after(
    spark: SparkSession,
    data_dir: str,
    marker: Row | Mapping | None = None,
    sort_key: str = "created_at",
    descending: bool = True,
    size: int = 200,
    settings: Settings = DEFAULTS,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Return the page of history after ``marker``, which must contain ``id`` and the sort key.

    The marker defaults to the first row, in the same sort order, created at or before the default
    retention cutoff. If there is no such row, the page is empty.
    """
    tables = Tables(spark, data_dir)
    if marker is None:
        cutoff_filter = {"created_at__lte": settings.retention.before(as_utc(now))}
        marker_df = ListQuery(HISTORY, cutoff_filter, sort_key, descending).page(
            tables, 1
        )
        marker = marker_df.select("id", sort_key).first()
    unfiltered_query = ListQuery(HISTORY, sort_key=sort_key, descending=descending)
    page = unfiltered_query.page(tables, size if marker else 0, marker)
    return page.select("position", "id", "backup_id", "volume_id", "created_at")


def history_paged_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, size: int = 100
) -> DataFrame:
    """Write each project's full backup list in pages, newest first, and return the page index."""
    tables, change = begin_job(spark, data_dir, out_dir, "history_paged_export")
    paginated = change.record(
        "history_pages", listing.paginate_by_project(tables.history, size)
    )
    change.commit()
    return listing.build_page_index(paginated)


def lookup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up tasks by caller-supplied id, distinguishing invalid ids from unknown ones."""
    tables = Tables(spark, data_dir)
    results = requests.lookup_tasks(tables.store_requests, tables.queue)
    return results.select("request_id", "result", "id", "volume_id", "backup_status")


def task_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task version produced by update requests, with its validity interval."""
    tables = Tables(spark, data_dir)
    return requests.build_task_versions(tables.store_requests, tables.queue)


def short_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the twelve-character short id of every backup from its UUID."""
    history = Tables(spark, data_dir).history
    return history.select("backup_id", uuid_to_short_id("backup_id").alias("short_id"))


def history_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    volume_ids: Collection[str] | DataFrame | None = None,
    backup_ids: Collection[str] | DataFrame | None = None,
) -> DataFrame:
    """Look up history rows by volume id and by backup id, most recently recorded first.

    Ids are passed as strings or as a single-column DataFrame and must match exactly. If both
    arguments are None, they default to the volumes in the queue and the backups in tenants' delete
    requests. The history is clustered first, unless it is already clustered in the store. An
    unmatched key gets position 0.
    """
    tables, change = begin_job(spark, data_dir, out_dir, "cluster_history")
    if not tables.keyed_history.layout:
        cluster(change)
        change.commit()
    history = History(change.store, change.version)
    if volume_ids is None and backup_ids is None:
        volume_ids = tables.queue.select("volume_id")
        backup_ids = tables.delete_requests.select("backup_id")
    results = []
    for kind, ids in (("volume", volume_ids), ("backup", backup_ids)):
        if not isinstance(ids, DataFrame):
            ids = spark.createDataFrame(
                pa.table([pa.array(list(ids or ()), pa.string())], ["id"])
            )
        key = f"{kind}_id"
        lookup_keys = written(ids.toDF(key).dropna().distinct())
        matches = rank_matches(
            history.matching(lookup_keys, key),
            lookup_keys,
            key,
            history.overflow(lookup_keys, key),
        )
        results.append(matches.selectExpr(f"'{kind}' AS kind", "* EXCEPT (updated_at)"))
    return union_by_name(*results)


def delete_permission(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate tenants' delete requests, allowing only backups the service does not manage."""
    tables, change = begin_job(spark, data_dir, out_dir, "delete_permission")
    delete_requests = tables.delete_requests.select(
        "request_id", "backup_id"
    ).distinct()
    managed_backups = tables.keyed_history.matching(tables.delete_requests, "backup_id")
    decisions = change.record(
        "delete_permissions", permission.answers(delete_requests, managed_backups)
    )
    change.commit()
    return decisions
