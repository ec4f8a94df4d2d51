"""Batch processing of the log of read and write requests sent to the service's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, lit

from volkeeper.functions import payloads
from volkeeper.functions.ids import is_uuid_like
from volkeeper.operators.keyed import lookup_join, filter_by_keys, union_by_name
from volkeeper.operators.numbering import generate_unique_short_ids
from volkeeper.operators.ordered import Greatest, Nearest, OrderedGroups, Total
from volkeeper.operators.permission import with_managed_flag
from volkeeper.schemas import (
    BLOCKS_NEW_TASK,
    HISTORY_DATA_COLUMNS,
    MAX_NAME_LENGTH,
    PLANNED,
    QUEUE,
    MAX_REASON_LENGTH,
    TASK_DATA_COLUMNS,
)

# Columns that change during a task's lifecycle.
TASK_STATE_COLUMNS = ("backup_id", "backup_status", "incremental", "reason")

_UUID_FIELDS = ("project_id", "volume_id")
_MAX_FIELD_LENGTHS = {
    "backup_id": MAX_NAME_LENGTH,
    "instance_id": MAX_NAME_LENGTH,
    "volume_name": MAX_NAME_LENGTH,
    "instance_name": MAX_NAME_LENGTH,
    "reason": MAX_REASON_LENGTH,
}


def filter_requests(requests: DataFrame, table: str, *ops: str) -> DataFrame:
    """Filter requests by target table and operation, without deduplicating them."""
    return requests.filter(
        f"target = '{table}' AND op IN ({', '.join(map(repr, ops))})"
    )


def parse_payloads(requests: DataFrame) -> DataFrame:
    """Add ``members``, the payload parsed as a string map, or null if it is not a JSON object.

    Wrapping the result in ``explode`` prevents downstream filters from re-parsing the payload.
    """
    return requests.withColumn(
        "members", explode(array(payloads.parse_json_object("payload")))
    )


def validate_task_inserts(requests: DataFrame) -> DataFrame:
    """Validate queue inserts: return typed fields if valid, else ``problem`` and the payload."""
    inserts = parse_payloads(filter_requests(requests, QUEUE, "insert").distinct())
    uuid_exprs = {name: f"nullif(members['{name}'], '')" for name in _UUID_FIELDS}
    too_long = " OR ".join(
        f"length(members['{name}']) > {n}" for name, n in _MAX_FIELD_LENGTHS.items()
    )
    problem_sql = f"""
        CASE WHEN members IS NULL THEN 'bad_json'
             WHEN NOT uuids_fit THEN 'bad_uuid'
             WHEN {payloads.member_value_sql("backup_status")} IS NULL THEN 'bad_status'
             WHEN {payloads.member_value_sql("incremental")} IS NULL
                  AND members['incremental'] IS NOT NULL THEN 'bad_flag'
             WHEN {too_long} THEN 'too_long' END"""
    value_exprs = {
        name: uuid_exprs.get(name) or payloads.member_value_sql(name)
        for name in TASK_DATA_COLUMNS
    }
    has_valid_uuids = is_uuid_like(uuid_exprs["project_id"]) & is_uuid_like(
        uuid_exprs["volume_id"]
    )
    return (
        inserts.withColumn("uuids_fit", has_valid_uuids)
        .selectExpr("*", f"{problem_sql} AS problem")
        .selectExpr(
            "request_id",
            "IF(problem IS NULL, NULL, payload) AS payload",
            "problem",
            *(
                f"IF(problem IS NULL, {value}, NULL) AS {name}"
                for name, value in value_exprs.items()
            ),
        )
    )


def lookup_tasks(requests: DataFrame, queue: DataFrame) -> DataFrame:
    """Return the ``result`` of each get request for the queue, with the task if it was found."""
    get_requests = parse_payloads(
        filter_requests(requests, QUEUE, "get").distinct()
    ).selectExpr(
        "request_id",
        r"members['id'] RLIKE r'\A(0|-?[1-9][0-9]*)\z' AS integer_like",
        "IF(integer_like, try_cast(members['id'] AS BIGINT), NULL) AS wanted_id",
    )
    return lookup_join(
        get_requests, queue.selectExpr("id AS wanted_id", "*"), "wanted_id"
    ).selectExpr(
        "request_id",
        """CASE WHEN id IS NOT NULL THEN 'found'
                WHEN integer_like THEN 'not_found'
                ELSE 'invalid' END AS result""",
        *queue.columns,
    )


def extract_insert_rows(inserts: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Build a row, with its ``request_id``, for each insert parsed by :func:`parse_payloads`."""
    return inserts.filter("members IS NOT NULL").selectExpr(
        "request_id",
        *(f"{payloads.insert_value_sql(name)} AS {name}" for name in columns),
        "ts AS created_at",
        "CAST(NULL AS TIMESTAMP_NTZ) AS updated_at",
    )


def validate_backup_inserts(inserts: DataFrame, history: DataFrame) -> DataFrame:
    """Return history rows from :func:`extract_insert_rows` with a rejection ``cause`` or null.

    If several requests insert the same backup, the earliest is accepted.
    """
    rows = extract_insert_rows(inserts, HISTORY_DATA_COLUMNS).withColumn(
        "backup_id", expr("nullif(backup_id, '')")
    )
    earliest = rows.groupBy("backup_id").agg(
        expr("min(struct(created_at, request_id)).request_id AS earliest_id")
    )
    existing = filter_by_keys(history, rows, "backup_id")
    validated = lookup_join(
        rows, with_managed_flag(earliest, existing), "backup_id"
    ).selectExpr(
        "* EXCEPT (earliest_id, managed)",
        """CASE WHEN managed THEN 'in_history'
                WHEN request_id <> earliest_id THEN 'requested_earlier' END AS cause""",
    )
    malformed = inserts.filter("members IS NULL").selectExpr(
        "request_id", "'bad_json' AS cause"
    )
    return union_by_name(validated, malformed)


def with_short_ids(accepted: DataFrame, history: DataFrame) -> DataFrame:
    """Add a unique ``new_id`` to accepted backups that have no ``backup_id``."""
    used_ids = history.select("backup_id").union(accepted.select("backup_id"))
    new_ids = generate_unique_short_ids(accepted.filter("backup_id IS NULL"), used_ids)
    return accepted.join(new_ids, "request_id", "left")


def build_task_patches(requests: DataFrame) -> DataFrame:
    """Aggregate updates and deletes from :func:`parse_payloads` into one patch per task ``id``.

    The aggregation only takes maxima, so it is unaffected by duplicates and arrival order, and it
    behaves the same in streaming and batch queries.
    """
    return (
        requests.filter("row_id IS NOT NULL")
        .filter("op = 'delete' OR (op = 'update' AND members IS NOT NULL)")
        .groupBy(expr("row_id AS id"))
        .agg(
            expr("any(op = 'delete') AS deleted"),
            expr("max(ts) AS patched_at"),
            *(
                expr(f"max({payloads.assignment_sql(name)}) AS set_{name}")
                for name in TASK_DATA_COLUMNS
            ),
        )
    )


def filter_unapplied_patches(
    patches: DataFrame, applied_versions: DataFrame
) -> DataFrame:
    """Null out assignments from :func:`build_task_patches` that are stale or already applied.

    ``applied_versions`` holds, per task and column, the timestamp and id of the last request that
    set it. The result includes those columns too, updated to reflect the returned patches.
    """
    assignment_exprs, version_exprs = [], []
    for name in TASK_DATA_COLUMNS:
        version_sql = f"IF(set_{name} IS NULL, NULL, struct(set_{name}.ts, set_{name}.request_id))"
        assignment_exprs.append(
            f"IF({version_sql} <= {name}_set_by, NULL, set_{name}) AS set_{name}"
        )
        version_exprs.append(f"greatest({version_sql}, {name}_set_by) AS {name}_set_by")
    previous = filter_by_keys(applied_versions, patches, "id").withColumn(
        "patched_before", lit(True)
    )
    return patches.join(previous, "id", "left").selectExpr(
        "id",
        "deleted",
        "patched_at",
        "patched_before",
        *version_exprs,
        *assignment_exprs,
    )


def apply_patches(queue: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply patches from :func:`filter_unapplied_patches` to the queue.

    A late-arriving patch does not move a previously patched task's ``updated_at`` backward.
    """
    return (
        queue.join(patches, "id", "left")
        .filter("deleted IS NOT TRUE")
        .selectExpr(
            "id",
            *map(_patched_column_sql, TASK_DATA_COLUMNS),
            "created_at",
            """IF(patched_before, greatest(patched_at, updated_at),
                  coalesce(patched_at, updated_at)) AS updated_at""",
        )
    )


def _patched_column_sql(name: str) -> str:
    return f"IF(set_{name} IS NULL, {name}, set_{name}.value) AS {name}"


def build_task_versions(requests: DataFrame, queue: DataFrame) -> DataFrame:
    """Return each task's state after every update, with its validity interval (SCD Type 2)."""
    updates = filter_requests(requests, QUEUE, "update").filter("row_id IS NOT NULL")
    valid_updates = parse_payloads(updates.distinct()).filter("members IS NOT NULL")
    assignments = valid_updates.selectExpr(
        "row_id",
        "ts",
        "request_id",
        *(f"{payloads.assignment_sql(n)} AS own_{n}" for n in TASK_STATE_COLUMNS),
    )
    running_aggs = {
        "version": Total("1"),
        "valid_to": Nearest("ts", backward=True, inclusive=False),
        **{f"set_{name}": Greatest(f"own_{name}") for name in TASK_STATE_COLUMNS},
    }
    states = OrderedGroups(updates, "row_id", "ts", "request_id").scan(
        assignments, running_aggs
    )
    tasks = queue.selectExpr("id AS row_id", *TASK_STATE_COLUMNS)
    return lookup_join(states, tasks, "row_id", "inner").selectExpr(
        "row_id AS id",
        "int(version) AS version",
        "request_id",
        *map(_patched_column_sql, TASK_STATE_COLUMNS),
        "ts AS valid_from",
        "valid_to",
    )


def find_deleted_rows(rows: DataFrame, deletes: DataFrame) -> DataFrame:
    """Return the rows targeted by a delete request."""
    return filter_by_keys(rows, deletes.selectExpr("row_id AS id"), "id")


def find_unmatched_requests(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """Return requests whose ``row_id`` matches no row, with ``cause`` set to ``unknown_row``."""
    unmatched = lookup_join(requests, rows.selectExpr("id AS row_id"), "row_id", "anti")
    return unmatched.selectExpr("*", "'unknown_row' AS cause")


def find_noop_requests(requests: DataFrame, queue: DataFrame) -> DataFrame:
    """Return requests from :func:`parse_payloads` that are queue no-ops, each with a ``cause``."""
    cause_sql = """
        CASE WHEN op NOT IN ('insert', 'update', 'delete') THEN 'not_a_write'
             WHEN op <> 'delete' AND members IS NULL THEN 'bad_json' END"""
    classified = requests.selectExpr("* EXCEPT (members)", f"{cause_sql} AS cause")
    updates_and_deletes = classified.filter("cause IS NULL AND op <> 'insert'").drop(
        "cause"
    )
    return union_by_name(
        classified.filter("cause IS NOT NULL"),
        find_unmatched_requests(updates_and_deletes, queue),
    )


def get_planned_task_requests(requests: DataFrame) -> DataFrame:
    """Return ``request_id``, ``ts`` and ``volume_id`` for each insert of a planned task."""
    return (
        parse_payloads(filter_requests(requests, QUEUE, "insert"))
        .filter(f"{payloads.member_value_sql('backup_status')} = {PLANNED}")
        .selectExpr("request_id", "ts", "members['volume_id'] AS volume_id")
        .filter("volume_id <> ''")
    )


def merge_admissions(
    new_requests: DataFrame, admissions: DataFrame, queue: DataFrame
) -> DataFrame:
    """Merge new rows from :func:`get_planned_task_requests` into their volumes' ``admissions``.

    A request for a volume that already has an active task is counted but not admitted.
    """
    per_volume = new_requests.groupBy("volume_id").agg(
        expr("count(*) AS added"), expr("min(struct(ts, request_id)) AS first")
    )
    active_tasks = filter_by_keys(
        queue.filter(BLOCKS_NEW_TASK), new_requests, "volume_id"
    )
    busy_volumes = active_tasks.selectExpr("volume_id", "true AS busy").distinct()
    existing = admissions.selectExpr(
        "volume_id",
        "requests",
        """IF(admitted_at IS NULL, NULL,
              struct(admitted_at AS ts, admitted_request_id AS request_id)) AS admitted""",
    )
    return (
        per_volume.join(busy_volumes, "volume_id", "left")
        .join(existing, "volume_id", "left")
        .withColumn("admitted", expr("least(admitted, IF(busy, NULL, first))"))
        .selectExpr(
            "volume_id",
            "coalesce(requests, 0) + added AS requests",
            "admitted.request_id AS admitted_request_id",
            "admitted.ts AS admitted_at",
        )
    )
