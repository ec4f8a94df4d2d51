"""Fleet test data builders. All ids, names, addresses and error messages are synthetic."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from datetime import timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from volkeeper import schemas
from volkeeper.operators.calls import HAS_CHILDREN_ERROR, NO_PARENT_ERROR
from volkeeper.settings import DEFAULT_NOW as NOW

LOG_TABLES = (schemas.CALLS, schemas.DELETE_REQUESTS, schemas.STORE_REQUESTS)
INPUT_TABLES = (
    *schemas.LISTINGS,
    schemas.LATER_REMOTE,
    *schemas.SERVICE_TABLES,
    *LOG_TABLES,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
    "struct<id:string>": pa.struct({"id": pa.string()}),
    "array<struct<id:string,name:string>>": pa.list_(
        pa.struct({"id": pa.string(), "name": pa.string()})
    ),
    "struct<limit:bigint,in_use:bigint,reserved:bigint>": pa.struct(
        dict.fromkeys(("limit", "in_use", "reserved"), pa.int64())
    ),
}


def ago(**duration):
    return NOW - timedelta(**duration)


def build_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with null."""
    fields = {
        name: _ARROW_TYPES[dtype] for name, dtype in schemas.COLUMNS[table].items()
    }
    return pa.Table.from_pylist(rows, pa.schema(fields))


def append_parquet_file(folder: Path | str, table: str, rows: list[dict]) -> None:
    """Append the rows to the table's directory as a new Parquet file."""
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"{len(list(table_dir.iterdir())):04d}.parquet"
    # Spark skips hidden files, so a running stream never reads a partially written file.
    pq.write_table(build_arrow_table(table, rows), table_dir / f".{filename}")
    (table_dir / f".{filename}").rename(table_dir / filename)


def write_input_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables and return the directory path. Unspecified tables are empty."""
    for table in INPUT_TABLES:
        append_parquet_file(folder, table, tables.get(table, []))
    return str(folder)


def quota(limit, in_use=0, reserved=0):
    return {"limit": limit, "in_use": in_use, "reserved": reserved}


def make_project(project_id="p", **values):
    row = {"project_name": f"name-{project_id}", "backup_gigabytes": quota(100, 10)}
    return {"project_id": project_id, **row, **values}


def make_server(instance_id="s", volumes=("v",), **values):
    attached = [{"id": volume_id, "name": f"disk-{volume_id}"} for volume_id in volumes]
    row = {"project_id": "p", "instance_name": "web", "metadata": {"backup": "true"}}
    return {
        "instance_id": instance_id,
        "status": "ACTIVE",
        "attached_volumes": attached,
    } | (row | values)


def volume(volume_id="v", **values):
    return {
        "volume_id": volume_id,
        "project_id": "p",
        "status": "in-use",
        "size_gb": 10,
        **values,
    }


def make_remote_backup(backup_id, **values):
    row = {"project_id": "p", "volume_id": "v", "status": "available", "size_gb": 10}
    return {"backup_id": backup_id, "created_at": ago(days=1), **row, **values}


def make_history_row(row_id, **values):
    row = {
        "project_id": "p",
        "volume_id": "v",
        "instance_id": "s",
        "created_at": ago(days=1),
    }
    return {
        "id": row_id,
        "backup_id": f"b{row_id}",
        "backup_completed": 1,
        **row,
        **values,
    }


def make_task(row_id, status, **values):
    row = {
        "backup_id": "NULL",
        "project_id": "p",
        "volume_id": f"v{row_id}",
        "instance_id": "s",
    }
    return {
        "id": row_id,
        "backup_status": status,
        "created_at": ago(minutes=10),
        **row,
        **values,
    }


def make_call_event(event_id, kind, ts, **values):
    return {"event_id": event_id, "kind": kind, "ts": ts, "received_at": ts, **values}


def make_request(request_id, target, op, payload=None, **values):
    payload_text = json.dumps(payload) if isinstance(payload, dict) else payload
    row = {"target": target, "op": op, "payload": payload_text, "ts": ago(minutes=5)}
    return {"request_id": request_id, **row, **values}


_EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "web",
    "<b>&amp;</b>",
    "a\r\n\tb",
    "Ünï çode",
    "𝔘" * 140,
    "NULL",
    "'\\",
)
_RETENTIONS = (
    *(
        None,
        "",
        "0d",
        "007d",
        "1w",
        "2W",
        "1mon",
        "13mon",
        "1Y1MON",
        "1mon15min",
        "36h",
        "3m",
    ),
    *(
        "2d1w",
        "14",
        "5d\n",
        " 5d",
        "٣d",
        "2023y2mon",
        "2023y3mon",
        "738975d",
        "738976d",
    ),
    *(
        "63847483200s",
        "63847483201s",
        "9" * 30 + "d",
        "0" * 30 + "2d",
        "1y2mon1w3d4h25min40s",
    ),
)
_REMOTE_STATUSES = (
    *["available"] * 6,
    *(
        "creating",
        "creating",
        "error",
        "error",
        "deleting",
        "error_restoring",
        "avail",
        "Error",
    ),
)
_ERRORS = (
    *[None] * 5,
    "",
    f"400: {NO_PARENT_ERROR}",
    f"{'x' * 90}{HAS_CHILDREN_ERROR}",
    "𝔘" * 300,
)
_MALFORMED_PAYLOADS = (
    *(None, "", "[]", "null", "7", '"text"', '[{"id": 1}]', '{"id": 1', "{'id': 1}"),
    *(
        '{"id": 1} tail',
        '{"id": 1}{"id": 2}',
        '{"id": 1},{"id": 2}',
        "{}",
        ' {"id": 3}\n',
    ),
)
# Ages, in seconds, that fall exactly on a rule's threshold.
_BOUNDARY_SECONDS = (
    0,
    300,
    1800,
    3600,
    86_400,
    7 * 86_400,
    10 * 86_400,
    17 * 86_400,
    31 * 86_400,
)


class _RandomValueGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def key(self, prefix: str, count: int, nulls: float = 0.06):
        """Return a nullable, skewed key; key 0 gets about a third of the non-null draws."""
        if self.random() < nulls:
            return None
        return f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(count)}"

    def moment(self, max_age: int):
        age = (
            self.choice(_BOUNDARY_SECONDS)
            if self.random() < 0.3
            else self.randrange(-60, max_age)
        )
        return ago(seconds=age, microseconds=self.pick(0, 0, 1, -1, 500_000))

    def quota(self):
        usage = (
            self.pick(None, 0, 1, 3, 50, 80, 500, 500),
            self.pick(None, 0, 0, 0, 0, 1),
        )
        limit = self.pick(None, -1, 0, 100, 100, 1000, 20_000, -100_000, 2**62)
        return None if self.random() < 0.1 else quota(limit, *usage)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 3)
        self.shuffle(rows)
        return rows

    def owner(self) -> dict:
        return {
            "project_id": self.key("p", 34),
            "volume_id": self.key("v", 130),
            "instance_id": self.key("s", 100),
        }


def generate_adversarial_fleet(seed: int) -> dict[str, list[dict]]:
    """Generate a small fleet with skew, nulls, duplicates, ties, boundary times and bad strings."""
    rng = _RandomValueGenerator(seed)
    return _generate_listings(rng) | _generate_service_tables(rng) | _generate_logs(rng)


def _generate_listings(rng: _RandomValueGenerator) -> dict[str, list[dict]]:
    def generate_metadata():
        flag = rng.pick("true", "true", "true", "TRUE", "false", " true", "yes", None)
        entries = {"backup": flag, "retention": rng.choice(_RETENTIONS)}
        metadata = {
            rng.pick(*[key] * 8, key.title(), "other"): value
            for key, value in entries.items()
        }
        return None if rng.random() < 0.05 else metadata

    def generate_attached_volumes():
        count = rng.randrange(-1, 5)
        volumes = [
            {"id": rng.key("v", 130), "name": rng.choice(_EDGE_CASE_TEXTS)}
            for _ in range(count)
        ]
        return None if count < 0 else volumes + [None] * (rng.random() < 0.1)

    def pick_parent_id(n: int):
        return rng.pick(
            *[f"b{n - 1}"] * 20, None, None, "b1", f"b{n}", f"b{rng.randrange(600)}"
        )

    servers = [
        make_server(
            f"s{n}",
            project_id=rng.key("p", 34, nulls=0),
            instance_name=rng.choice(_EDGE_CASE_TEXTS),
            metadata=generate_metadata(),
            attached_volumes=generate_attached_volumes(),
        )
        for n in range(90)
    ]
    roles = [
        {
            "project_id": rng.key("p", 34, nulls=0),
            "role_name": "member",
            "user_id": rng.pick("", rng.key("u", 24)),
            "user_ref": rng.pick(None, {"id": rng.key("u", 24, nulls=0.2)}),
        }
        for _ in range(90)
    ]
    emails = (
        None,
        "",
        " ",
        "a@x.example",
        "B@x.example",
        "é@x.example",
        "𝔘@x.example",
        "ｚ@x",
    )
    return {
        schemas.PROJECTS: [
            make_project(
                f"p{n}",
                project_name=rng.choice(_EDGE_CASE_TEXTS[1:]),
                backup_gigabytes=rng.quota(),
                backups=rng.quota(),
            )
            for n in range(30)
        ],
        schemas.SERVERS: rng.with_copies(servers),
        schemas.VOLUMES: [
            volume(
                f"v{n}",
                status=rng.pick("in-use", "in-use", "available", "error", "In-Use"),
                size_gb=rng.pick(0, 1, 20, 50, 2**31 - 1),
                volume_type=rng.pick(None, "fast", "cold", "unknown"),
            )
            for n in range(120)
        ],
        schemas.REMOTE: [
            make_remote_backup(
                f"b{n}",
                project_id=rng.key("p", 3, nulls=0),
                volume_id="v0" if n < 200 else rng.key("v", 6, nulls=0),
                status=rng.choice(_REMOTE_STATUSES),
                parent_id=pick_parent_id(n),
                size_gb=rng.pick(
                    None, 0, 5, 30, 30, 30, 2**31 - 1 if n % 9 == 0 else 1
                ),
                created_at=ago(hours=600 - n + rng.pick(*[0] * 30, 1, 5)),
            )
            for n in range(600)
            if rng.random() < 0.93
        ],
        schemas.LATER_REMOTE: [
            make_remote_backup(
                f"b{n}", parent_id=(None, "b1", f"b{n}", f"b{n - 3}")[n % 4]
            )
            for n in range(650)
            if n % 5
        ],
        schemas.ROLES: rng.with_copies(roles),
        schemas.USERS: [
            {"user_id": f"u{n}", "user_name": "someone", "email": rng.choice(emails)}
            for n in range(20)
        ],
    }


def _generate_service_tables(rng: _RandomValueGenerator) -> dict[str, list[dict]]:
    uuids = (
        "0123abcd-4567-489a-8bcd-0123456789ab",
        "FFFFFFFF-FFFF-4FFF-BFFF-FFFFFFFFFFFF",
        "00000000-0000-4000-9000-000000000000",
        "0123abcd-4567-189a-8bcd-0123456789ab",
        "0123abcd-4567-489a-cbcd-0123456789ab",
        "0123abcd-4567-489a-8bcd-0123456789ab\n",
    )
    backup_ids = [*(f"b{n}" for n in range(500) if rng.random() < 0.9), *uuids]
    reasons = (
        *_EDGE_CASE_TEXTS,
        f"lost {uuids[0]}{uuids[1]} after 12 s",
        " 3 of\n\n44\x0b",
    )
    return {
        schemas.HISTORY: [
            make_history_row(
                row_id,
                backup_id=backup_id,
                backup_completed=rng.pick(1, 1, 1, 1, 0, 0, None, 7),
                incremental=rng.pick(True, True, True, False, None),
                created_at=rng.moment(60 * 86_400),
                **rng.owner(),
            )
            for row_id, backup_id in zip(
                rng.sample(range(-5, 700), len(backup_ids)), backup_ids
            )
        ],
        schemas.QUEUE: [
            make_task(
                row_id,
                rng.pick(0, 0, 1, 1, 2, 2, 3, 3, 4, 4, None, 9),
                backup_id=rng.pick(
                    "NULL", "NULL", f"b{rng.randrange(480, 610)}", "b550"
                ),
                volume_name=rng.choice(_EDGE_CASE_TEXTS),
                instance_name=rng.choice(_EDGE_CASE_TEXTS),
                incremental=rng.pick(True, False, None),
                reason=rng.choice(reasons),
                created_at=rng.moment(7200),
                updated_at=rng.pick(None, rng.moment(3600)),
                **rng.owner(),
            )
            for row_id in rng.sample(range(-5, 400), 360)
        ],
        schemas.REPORT_TIMES: [
            {"id": n, "sender": rng.pick(None, "RecordInLog"), "created_at": created_at}
            for n in range(40)
            if (created_at := rng.moment(12 * 86_400)) <= ago(days=1)
        ],
    }


def _generate_logs(rng: _RandomValueGenerator) -> dict[str, list[dict]]:
    def generate_call_event(event_id: int) -> dict:
        backup_index = 0 if rng.random() < 1 / 3 else rng.randrange(160)
        age = backup_index // 4 * 3600 + rng.pick(
            0, 0, 1, 60, 300, 301, -60, -299, -300
        )
        return make_call_event(
            event_id,
            rng.pick(
                "create", "create", "status", "status", "status", "status", "delete"
            ),
            ago(seconds=age, microseconds=rng.pick(0, 0, 0, 1, 999_500)),
            task_id=rng.pick(
                None, *[rng.randrange(-5, 5000 if backup_index < 9 else 400)] * 6
            ),
            project_id=rng.key("p", 34),
            volume_id=rng.key("v", 130),
            backup_id=None if rng.random() < 0.05 else f"b{450 + backup_index}",
            incremental=rng.pick(True, False, None),
            http_status=rng.pick(*[200] * 8, 404, 503, None),
            status=rng.pick(None, "creating", rng.choice(_REMOTE_STATUSES)),
            error=rng.choice(_ERRORS),
        )

    def generate_payload():
        fields = {
            "id": rng.pick(
                rng.randrange(400), "17", "-3", "-0", "07", " 7", 7.0, 10**30, None
            ),
            "backup_id": rng.pick(
                "NULL", "", None, 5, *[f"b{rng.randrange(480, 520)}"] * 4
            ),
            "project_id": rng.pick(
                "", None, "p1", *["AB" * 16] * 5, "-" + "ab" * 16, "-"
            ),
            "volume_id": rng.pick(
                "", None, rng.key("v", 130), "ab" * 16, "cd" * 16, "f" * 33
            ),
            "backup_status": rng.pick(
                0, 0, 0, "0", 1, "2", 3, 4, 7, "01", 1.0, " 1", None, True
            ),
            "backup_completed": rng.pick(0, 1, "1", 7, "done", None),
            "incremental": rng.pick(True, False, "true", "false", None, "TRUE", 1),
            "volume_name": rng.pick(*_EDGE_CASE_TEXTS, "𝔘" * 100),
            "reason": rng.pick(*_EDGE_CASE_TEXTS, "x" * 255, "x" * 256),
            "Reason": "not a member",
        }
        sampled_fields = {
            name: value for name, value in fields.items() if rng.random() < 0.75
        }
        return (
            rng.choice(_MALFORMED_PAYLOADS) if rng.random() < 0.15 else sampled_fields
        )

    def generate_store_request(request_id: int) -> dict:
        target, op = rng.pick(
            *[
                (schemas.QUEUE, op)
                for op in ("insert", "insert", "update", "update", "get")
            ]
            * 2,
            *[(schemas.HISTORY, op) for op in ("insert", "insert", "delete")],
            (schemas.QUEUE, "delete"),
        )
        row_id = rng.pick(
            None, *[rng.randrange(100)] * 5, *[200 + len(op) + ord(op[0])] * 3
        )
        return make_request(
            request_id,
            target,
            op,
            generate_payload(),
            row_id=row_id,
            ts=rng.moment(600),
        )

    delete_requests = [
        {
            "request_id": n,
            "ts": rng.moment(86_400),
            "project_id": rng.key("p", 34),
            "backup_id": rng.pick(None, "", "B1", " b1", *[rng.key("b", 900)] * 8),
        }
        for n in range(200)
    ]
    return {
        schemas.CALLS: rng.with_copies([generate_call_event(n) for n in range(1500)]),
        schemas.DELETE_REQUESTS: rng.with_copies(delete_requests),
        schemas.STORE_REQUESTS: rng.with_copies(
            [generate_store_request(n) for n in range(900)]
        ),
    }


def generate_task_combinations() -> dict[str, list[dict]]:
    """Generate one task per combination of task state, cloud API responses and remote status."""
    cases = product(
        (0, 1, 2, 3, 4, None),
        ("p", "unlisted", None),
        (False, True),
        ("no reply", None, NO_PARENT_ERROR, "over quota"),
        (None, "creating", "error", "available", "deleting"),
        ("not asked", None, "busy"),
        (False, True),
    )
    tables = defaultdict(list, cloud_projects=[make_project()])
    for n, (
        status,
        project_id,
        started,
        create_error,
        remote_status,
        delete_error,
        in_history,
    ) in enumerate(cases):
        backup_id = f"b{n}"
        task_backup_id = backup_id if started else "NULL"
        row = make_task(
            n, status, project_id=project_id, backup_id=task_backup_id, incremental=True
        )
        tables[schemas.QUEUE].append(row)
        event_keys = {"task_id": n, "backup_id": backup_id}
        if create_error != "no reply":
            tables[schemas.CALLS].append(
                make_call_event(2 * n, "create", NOW, error=create_error, **event_keys)
            )
        if delete_error != "not asked":
            tables[schemas.CALLS].append(
                make_call_event(
                    2 * n + 1, "delete", NOW, error=delete_error, **event_keys
                )
            )
        if remote_status:
            tables[schemas.REMOTE].append(
                make_remote_backup(backup_id, status=remote_status)
            )
        if in_history:
            tables[schemas.HISTORY].append(make_history_row(n))
    return tables


def generate_chain_combinations() -> dict[str, list[dict]]:
    """Generate one volume per four-backup chain, varying incremental, expired and remote state."""
    backup_states = list(product((False, True), ("brief", "lasting"), (False, True)))
    history, remote = [], []
    for volume_index, backups in enumerate(product(backup_states, repeat=4)):
        for position, (incremental, instance_id, exists_remotely) in enumerate(backups):
            owner = {"volume_id": f"v{volume_index}", "instance_id": instance_id}
            backup_fields = {
                "incremental": incremental,
                "created_at": ago(days=5 - position),
            }
            history.append(make_history_row(len(history), **owner, **backup_fields))
            if exists_remotely:
                remote.append(make_remote_backup(history[-1]["backup_id"]))
    return {
        schemas.PROJECTS: [make_project()],
        schemas.SERVERS: [
            make_server("brief", metadata={"retention": "1d"}),
            make_server("lasting"),
        ],
        schemas.HISTORY: history,
        schemas.REMOTE: remote,
    }
