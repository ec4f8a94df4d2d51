"""Table names, schemas and status codes. Every read uses these schemas; none is inferred."""

from __future__ import annotations

# Listings extracted from the cloud.
PROJECTS = "cloud_projects"
SERVERS = "cloud_servers"
VOLUMES = "cloud_volumes"
REMOTE = "remote_backups"
ROLES = "role_assignments"
USERS = "cloud_users"
LISTINGS = (PROJECTS, SERVERS, VOLUMES, REMOTE, ROLES, USERS)
# A second snapshot of the cloud's backups, taken a few days after the other listings.
LATER_REMOTE = "remote_backups_later"

# One row per server and attached volume, and the changes from the latest load of the listings.
INVENTORY = "inventory"
INVENTORY_CHANGES = "inventory_changes"

# State owned by the backup service.
HISTORY = "backup_data"
QUEUE = "queue_data"
REPORT_TIMES = "report_timestamp"
SERVICE_TABLES = (HISTORY, QUEUE, REPORT_TIMES)
# The two folder types that cycles split the queue into.
OPEN_TASKS = "open_tasks"
CLOSED_TASKS = "closed_tasks"

# Event logs. Rows with the same id are duplicates, and rows may arrive late.
CALLS = "backup_calls"
DELETE_REQUESTS = "delete_requests"
STORE_REQUESTS = "store_requests"

# Outbox tables, consumed by downstream systems that call the cloud and deliver reports.
CLOUD_CREATES = "cloud_creates"
CLOUD_DELETES = "cloud_deletes"
PACED_DELETES = "paced_deletes"
REPORT_PAGES = "report_pages"
REPORT_RECEIVERS = "report_receivers"
EXAMPLE_RECEIVERS = "example_receivers"
DELETE_ANSWERS = "delete_answers"
TIMEOUT_NOTICES = "timeout_notices"
ATTEMPT_PAGES = "attempt_pages"
ATTEMPT_RECEIVERS = "attempt_receivers"

# The latest report delivery attempts, and the full history of sender acknowledgements.
ATTEMPTS = "report_attempts"
ACKNOWLEDGEMENTS = "report_acknowledgements"

# Volumes indexed by next expiry date, and those whose expiry date has been reached.
EXPIRY_INDEX = "expiry_index"
PENDING_EXPIRIES = "pending_expiries"

# Projects with rate-limited delete requests that are not yet due.
BUSY_PROJECTS = "busy_projects"

# Incremental backup rejections that have already been handled, for tasks that are still open.
HANDLED_REJECTIONS = "spent_refusals"

# Each project's last report time, if within its report period. REPORT_TIMES has no project id.
PROJECT_REPORTS = "project_reports"
# Per-project summaries from the latest report cycle.
REPORT_SUMMARIES = "report_summaries"

# Store requests that have been applied, and the subset that had no effect.
APPLIED_REQUESTS = "applied_requests"
REJECTED_REQUESTS = "rejected_requests"
# The last request that set each column of a task, used to resolve late-arriving updates.
APPLIED_UPDATES = "applied_updates"

# Tables maintained by streaming jobs.
BACKUP_STATES = "backup_states"
TIMEOUTS = "backup_timeouts"
BACKUP_ENDS = "backup_ends"
PERIOD_COUNTS = "period_counts"
STREAMED_BACKUPS = "streamed_backups"
ADMISSIONS = "task_admissions"
CLOSING_POLLS = "first_closing_polls"
FINAL_POLLS = "first_final_polls"
BACKUP_RUNS = "backup_runs"
CALL_ARCHIVE = "call_archive"
LATEST_CALLS = "latest_calls"
STREAM_JOURNAL = "stream_journal"

# Status codes for queue_data.backup_status.
PLANNED = 0
RUNNING = 1
COMPLETED = 2
FAILED = 3
CLAIMED = 4

# Sentinel value of queue_data.backup_id until the cloud has accepted the task.
NO_BACKUP = "NULL"

# Shared SQL predicates on task and history rows.
IS_OPEN = f"backup_status IN ({PLANNED}, {RUNNING}, {CLAIMED})"
IS_FINISHED = f"backup_status IN ({COMPLETED}, {FAILED})"
BLOCKS_NEW_TASK = f"backup_status IN ({PLANNED}, {RUNNING})"
HAS_NO_BACKUP = f"(backup_id <=> '{NO_BACKUP}')"
IS_FULL = "(incremental IS NOT TRUE)"

_QUOTA_TYPE = "struct<limit:bigint,in_use:bigint,reserved:bigint>"
_TIMESTAMP_COLUMNS = {"created_at": "timestamp_ntz", "updated_at": "timestamp_ntz"}
_STORE_REQUEST_COLUMNS = {
    "request_id": "bigint",
    "ts": "timestamp_ntz",
    "target": "string",
    "op": "string",
    "row_id": "bigint",
    "payload": "string",
}
_ENVELOPE_COLUMNS = dict.fromkeys(
    ("project_id", "mode", "sender", "receiver", "subject"), "string"
)
_ATTEMPT_COLUMNS = {
    "project_id": "string",
    "attempt": "int",
    "cycle_at": "timestamp_ntz",
    "receiver": "string",
    "tasks": "bigint",
}

COLUMNS: dict[str, dict[str, str]] = {
    PROJECTS: {
        "project_id": "string",
        "project_name": "string",
        "backup_gigabytes": _QUOTA_TYPE,
        "backups": _QUOTA_TYPE,
    },
    SERVERS: {
        "instance_id": "string",
        "project_id": "string",
        "instance_name": "string",
        "status": "string",
        "metadata": "map<string,string>",
        "attached_volumes": "array<struct<id:string,name:string>>",
    },
    VOLUMES: {
        "volume_id": "string",
        "project_id": "string",
        "status": "string",
        "size_gb": "int",
        "volume_type": "string",
    },
    REMOTE: {
        "backup_id": "string",
        "project_id": "string",
        "volume_id": "string",
        "status": "string",
        "parent_id": "string",
        "size_gb": "int",
        "created_at": "timestamp_ntz",
    },
    ROLES: {
        "project_id": "string",
        "role_name": "string",
        "user_id": "string",
        "user_ref": "struct<id:string>",
        "group_id": "string",
    },
    USERS: {"user_id": "string", "user_name": "string", "email": "string"},
    HISTORY: {
        "id": "bigint",
        "backup_id": "string",
        "project_id": "string",
        "volume_id": "string",
        "instance_id": "string",
        "backup_completed": "int",
        "incremental": "boolean",
        **_TIMESTAMP_COLUMNS,
    },
    QUEUE: {
        "id": "bigint",
        "backup_id": "string",
        "project_id": "string",
        "volume_id": "string",
        "instance_id": "string",
        "backup_status": "int",
        "volume_name": "string",
        "instance_name": "string",
        "incremental": "boolean",
        "reason": "string",
        **_TIMESTAMP_COLUMNS,
    },
    REPORT_TIMES: {"id": "bigint", "sender": "string", **_TIMESTAMP_COLUMNS},
    CALLS: {
        "event_id": "bigint",
        "ts": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "kind": "string",
        "task_id": "bigint",
        "project_id": "string",
        "volume_id": "string",
        "backup_id": "string",
        "incremental": "boolean",
        "http_status": "int",
        "status": "string",
        "error": "string",
    },
    DELETE_REQUESTS: {
        "request_id": "bigint",
        "ts": "timestamp_ntz",
        "project_id": "string",
        "backup_id": "string",
    },
    STORE_REQUESTS: _STORE_REQUEST_COLUMNS,
    HANDLED_REJECTIONS: {"id": "bigint", "reply_id": "bigint"},
    PROJECT_REPORTS: {"project_id": "string", "created_at": "timestamp_ntz"},
    REPORT_SUMMARIES: {
        "project_id": "string",
        "succeeded": "bigint",
        "failed": "bigint",
        "quota_usage": "double",
        "quota_color": "string",
        "receivers": "bigint",
        "published": "boolean",
        "purged": "bigint",
    },
    APPLIED_REQUESTS: {"request_id": "bigint"},
    REJECTED_REQUESTS: {**_STORE_REQUEST_COLUMNS, "cause": "string"},
    CLOUD_CREATES: {
        "task_id": "bigint",
        "project_id": "string",
        "volume_id": "string",
        "backup_name": "string",
        "incremental": "boolean",
        "requested_at": "timestamp_ntz",
    },
    CLOUD_DELETES: {
        "backup_id": "string",
        "project_id": "string",
        "instance_id": "string",
        "task_id": "bigint",
        "cause": "string",
        "cutoff": "timestamp_ntz",
        "delete_order": "bigint",
        "requested_at": "timestamp_ntz",
        "not_before": "timestamp_ntz",
    },
    PACED_DELETES: {
        "backup_id": "string",
        "project_id": "string",
        "instance_id": "string",
        "turn": "bigint",
        "not_before": "timestamp_ntz",
    },
    BUSY_PROJECTS: {"project_id": "string", "busy_until": "timestamp_ntz"},
    REPORT_PAGES: {
        "project_id": "string",
        "page": "int",
        "subject": "string",
        "content": "string",
    },
    REPORT_RECEIVERS: _ENVELOPE_COLUMNS,
    EXAMPLE_RECEIVERS: _ENVELOPE_COLUMNS,
    DELETE_ANSWERS: {
        "request_id": "bigint",
        "ts": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
    TIMEOUT_NOTICES: {
        "backup_id": "string",
        "notice": "string",
        "noticed_at": "timestamp_ntz",
    },
    BACKUP_STATES: {
        "backup_id": "string",
        "outcome": "string",
        "backup_status": "int",
        "decided_at": "timestamp_ntz",
    },
    TIMEOUTS: {
        "backup_id": "string",
        "task_id": "bigint",
        "volume_id": "string",
        "started_at": "timestamp_ntz",
        "event_id": "bigint",
        "deadline": "timestamp_ntz",
        "closed_late_at": "timestamp_ntz",
        "timed_out": "boolean",
    },
    LATEST_CALLS: {
        "kind": "string",
        "subject": "string",
        "event_id": "bigint",
        "ts": "timestamp_ntz",
        "backup_id": "string",
        "http_status": "int",
        "status": "string",
        "error": "string",
        "calls": "bigint",
        "late_calls": "bigint",
        "call_key": "string",
        "answer": "struct<ts:timestamp_ntz,event_id:bigint,http_status:int,status:string>",
    },
    STREAM_JOURNAL: {
        "job": "string",
        "batch": "bigint",
        "started_at": "timestamp_ntz",
        "seconds": "double",
        **dict.fromkeys(
            ("input_rows", "state_rows", "evicted_rows", "dropped_rows"), "bigint"
        ),
    },
    EXPIRY_INDEX: {
        "volume_id": "string",
        "instance_id": "string",
        "created_at": "timestamp_ntz",
        "day": "date",
    },
    INVENTORY: {
        "instance_id": "string",
        "position": "int",
        "project_id": "string",
        "project_name": "string",
        "instance_name": "string",
        "volume_id": "string",
        "volume_name": "string",
        "backup_flag": "string",
        "retention_text": "string",
        "volume_status": "string",
        "size_gb": "int",
    },
    ATTEMPTS: {
        **_ATTEMPT_COLUMNS,
        "project_name": "string",
        "backup_gigabytes": _QUOTA_TYPE,
    },
    ACKNOWLEDGEMENTS: {**_ATTEMPT_COLUMNS, "outcome": "string", "cause": "string"},
    ATTEMPT_RECEIVERS: {**_ENVELOPE_COLUMNS, "attempt": "int"},
    ATTEMPT_PAGES: {
        "project_id": "string",
        "attempt": "int",
        "page": "int",
        **dict.fromkeys(("sender", "receiver", "subject", "content"), "string"),
    },
    BACKUP_ENDS: {
        "backup_id": "string",
        "project_id": "string",
        "period_start": "timestamp_ntz",
        "finished_at": "timestamp_ntz",
        "failed": "boolean",
    },
    PERIOD_COUNTS: {
        "period_key": "string",
        "project_id": "string",
        "period_start": "timestamp_ntz",
        "completed": "bigint",
        "failed": "bigint",
        "last_finished_at": "timestamp_ntz",
    },
    STREAMED_BACKUPS: {
        "backup_id": "string",
        "project_id": "string",
        "volume_id": "string",
        "incremental": "boolean",
        "backup_completed": "int",
        "created_at": "timestamp_ntz",
        "id": "bigint",
    },
    ADMISSIONS: {
        "volume_id": "string",
        "requests": "bigint",
        "admitted_request_id": "bigint",
        "admitted_at": "timestamp_ntz",
    },
}

# Columns that callers may write. The store sets the others itself and ignores their payload values.
TASK_DATA_COLUMNS = tuple(
    name for name in COLUMNS[QUEUE] if name not in ("id", *_TIMESTAMP_COLUMNS)
)
HISTORY_DATA_COLUMNS = tuple(
    name for name in COLUMNS[HISTORY] if name not in ("id", *_TIMESTAMP_COLUMNS)
)

COLUMNS[LATER_REMOTE] = COLUMNS[REMOTE]
COLUMNS[OPEN_TASKS] = COLUMNS[CLOSED_TASKS] = COLUMNS[QUEUE]
COLUMNS[CALL_ARCHIVE] = COLUMNS[CALLS] | {"day": "date"}
COLUMNS[INVENTORY_CHANGES] = {
    "instance_id": "string",
    "position": "int",
    "change": "string",
} | COLUMNS[INVENTORY]
COLUMNS[APPLIED_UPDATES] = {"id": "bigint"} | {
    f"{name}_set_by": "struct<ts:timestamp_ntz,request_id:bigint>"
    for name in TASK_DATA_COLUMNS
}

# Key column of each table in which streaming jobs do point lookups on every trigger.
LOOKUP_KEYS = {LATEST_CALLS: "call_key", ADMISSIONS: "volume_id"} | dict.fromkeys(
    (HISTORY, STREAMED_BACKUPS, TIMEOUTS, CLOSING_POLLS, FINAL_POLLS, BACKUP_RUNS),
    "backup_id",
)

# Maximum lengths of string columns, in code points.
MAX_NAME_LENGTH = 100
MAX_REASON_LENGTH = 255


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
