"""Test jobs against hand-computed results on small datasets with ties, nulls and boundary values.

All names, addresses, errors and malformed payloads in this module are synthetic.
"""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from tests.fleets import (
    NOW,
    ago,
    make_call_event,
    make_remote_backup,
    make_project,
    quota,
    make_history_row,
    make_request,
    make_server,
    make_task,
    volume,
    write_input_tables,
)
from tests.support import to_multiset
from volkeeper.functions.times import SECONDS_PER_DAY
from volkeeper.jobs import JOBS
from volkeeper.operators.calls import HAS_CHILDREN_ERROR
from volkeeper.schemas import QUEUE


class Case(NamedTuple):
    columns: str
    rows: list
    where: str = "true"


def days(num_days):
    return ago(days=num_days)


def at(seconds):
    """Return the timestamp the given number of seconds after 10:00."""
    return ago(hours=2, seconds=-seconds)


INVENTORY_TABLES = {
    "cloud_projects": [make_project()],
    "cloud_servers": [
        *[
            make_server(
                "s1", ["v1", "v2"], metadata={"backup": "TRUE", "retention": "1w"}
            )
        ]
        * 2,
        make_server("s2", ["v1"], metadata={"backup": "true", "retention": "7d"}),
        make_server("s3", ["v3"], metadata={"backup": " true", "Retention": "1d"}),
        make_server("s4", ["v4"], project_id="unlisted"),
        make_server("s5", metadata=None, attached_volumes=None),
        make_server(
            "s6",
            ["v5", "v6", "v7", "v8"],
            metadata={"backup": "true", "retention": "3m"},
        ),
        make_server("s7", []),
    ],
    "cloud_volumes": [
        volume("v6", status="error"),
        *(volume(f"v{n}") for n in "1234789"),
    ],
    "backup_data": [
        make_history_row(1, volume_id="v1", created_at=ago(seconds=1800)),
        make_history_row(
            2, volume_id="v2", created_at=ago(seconds=1799), incremental=True
        ),
        make_history_row(3, volume_id="v7", created_at=days(1)),
        make_history_row(4, volume_id="v8", created_at=days(2), backup_completed=0),
        make_history_row(5, volume_id="v7", created_at=days(7.5)),
        make_history_row(6, volume_id="v7", created_at=days(4)),
        make_history_row(7, volume_id="v7", created_at=days(4)),
    ],
    "remote_backups": [make_remote_backup(f"b{n}") for n in range(1, 6)],
    "queue_data": [make_task(1, 0, volume_id="v7"), make_task(2, 4, volume_id="v8")],
}
INVENTORY_CASES = {
    "opted_in_servers": Case("instance_id", ["s1", "s2", "s4", "s6", "s7"]),
    "attached_volumes": Case(
        "instance_id position volume_id project_name volume_status",
        [
            ("s1", 0, "v1", "name-p", "in-use"),
            ("s1", 1, "v2", "name-p", "in-use"),
            ("s2", 0, "v1", "name-p", "in-use"),
            ("s3", 0, "v3", "name-p", "in-use"),
            ("s4", 0, "v4", None, "in-use"),
            ("s6", 0, "v5", "name-p", None),
        ],
        "volume_id <= 'v5'",
    ),
    "backup_candidates": Case(
        "volume_id instance_id can_back_up",
        [("v1", "s1", True), ("v2", "s1", True), ("v6", "s6", False)]
        + [("v7", "s6", True), ("v8", "s6", True)],
    ),
    "plan_skip_reasons": Case(
        "volume_id verdict servers",
        [
            ("v1", "planned", 2),
            ("v2", "recent_backup", 1),
            ("v3", "not_opted_in", 1),
            ("v4", "project_unlisted", 1),
            ("v5", "volume_missing", 1),
            ("v6", "bad_status", 1),
            ("v7", "open_task", 1),
            ("v8", "planned", 1),
            ("v9", "unattached", 0),
        ],
    ),
    "server_policy_audit": Case(
        "instance_id finding",
        [
            ("s3", "unclear_flag"),
            ("s3", "key_case"),
            ("s6", "bad_retention"),
            ("s7", "no_volumes"),
        ],
    ),
    "multi_attach_conflicts": Case("*", [("v1", 2, 2, "s1", 2, True)]),
    "protection_coverage": Case("*", [("p", 5, 2, 1, 2, 30, 0.4)]),
    "recovery_gaps": Case(
        "volume_id lapses exposed_s longest_s",
        [
            ("v1", 1, 603_000, 603_000),
            ("v2", 1, 603_001, 603_001),
            ("v6", 1, 604_800, 604_800),
            ("v7", 2, 4.5 * SECONDS_PER_DAY, 2.5 * SECONDS_PER_DAY),
            ("v8", 1, 604_800, 604_800),
        ],
    ),
    "backup_method": Case(
        "volume_id depth due incremental",
        [("v1", 0, True, False), ("v1", 2, True, True)]
        + [("v2", 0, True, False), ("v2", 2, False, False)],
        "volume_id <= 'v2' AND depth IN (0, 2)",
    ),
    "restore_points": Case(
        "days_back backup_id loss_s",
        [
            (0, "b3", SECONDS_PER_DAY),
            (1, "b3", 0),
            (7, "b5", SECONDS_PER_DAY / 2),
            (30, None, None),
        ],
        "volume_id = 'v7'",
    ),
}

CHAIN_TABLES = {
    "cloud_projects": [make_project()],
    "cloud_servers": [
        make_server(),
        make_server("own", ["w"], metadata={"retention": "1H"}),
    ],
    "cloud_volumes": [volume()],
    "backup_data": [
        make_history_row(1, created_at=days(30), incremental=True),
        make_history_row(2, created_at=days(20)),
        make_history_row(3, created_at=days(20), incremental=True, backup_completed=0),
        make_history_row(4, created_at=days(17), incremental=True, backup_completed=0),
        make_history_row(5, created_at=days(1), incremental=True),
        make_history_row(6, created_at=days(18), volume_id=None, project_id="q"),
        make_history_row(7, created_at=ago(hours=2), volume_id="w", instance_id="own"),
    ],
    "remote_backups": [
        make_remote_backup("b1", created_at=days(30), size_gb=1, parent_id="lost"),
        make_remote_backup("b2", created_at=days(20), size_gb=2),
        make_remote_backup("b3", created_at=days(19), size_gb=4, parent_id="b2"),
        make_remote_backup(
            "b4", created_at=days(17), size_gb=None, parent_id="b3", status="error"
        ),
        make_remote_backup("b5", created_at=days(1), size_gb=8, parent_id="b4"),
        make_remote_backup("b6", size_gb=16),
        make_remote_backup("t1", created_at=days(2), size_gb=32, parent_id="b2"),
    ],
    "remote_backups_later": [
        make_remote_backup("b1", parent_id="b1"),
        make_remote_backup("b2"),
        make_remote_backup("b6"),
        make_remote_backup("t1", parent_id="b2"),
    ],
}
CHAIN_CASES = {
    "retention_effective": Case(
        "backup_id cutoff expired",
        [(f"b{n}", days(17), n not in (4, 5)) for n in range(1, 7)]
        + [("b7", ago(hours=1), True)],
    ),
    "retention_plan": Case(
        "backup_id action",
        [("b1", "request_delete"), ("b2", "blocked"), ("b3", "blocked"), ("b4", "keep")]
        + [("b5", "keep"), ("b6", "retry"), ("b7", "delete_row")],
    ),
    "retention_reclaim": Case("*", [("p", 15, 1, 6, 0.09)]),
    "retention_setting_sweep": Case(
        "default_retention backups expired volumes_left_bare",
        [("1w", 6, 5, 1), ("2w3d", 6, 4, 1), ("1mon", 6, 1, 1), ("1y", 6, 1, 1)],
        "project_id = 'p'",
    ),
    "retention_followup": Case(
        "backup_id children outcome overdue_s",
        [
            ("b1", 0, "left_over", 20 * SECONDS_PER_DAY),
            ("b2", 1, "pinned", 10 * SECONDS_PER_DAY),
            ("b3", 0, "deleted", None),
            ("b4", 0, "deleted", None),
            ("b5", 0, "lost", None),
            ("b6", 0, "unreachable", 8 * SECONDS_PER_DAY),
        ],
    ),
    "expiry_calendar": Case(
        "*",
        [
            ("b1", "2w3d", days(13), days(13), None),
            ("b2", "2w3d", days(3), days(-16), "b5"),
            ("b3", "2w3d", days(3), days(-16), "b5"),
            ("b4", "2w3d", NOW, days(-16), "b5"),
            ("b5", "2w3d", days(-16), days(-16), None),
            ("b6", "2w3d", days(1), days(1), None),
            ("b7", "1h", ago(hours=1), ago(hours=1), None),
        ],
    ),
    "delete_waves": Case(
        "*", [("b1", 1, None), ("b2", None, "b4"), ("b3", None, "b4")]
    ),
    "delete_pacing": Case("*", [("b1", "p", "s", 4, ago(seconds=-6))]),
    "backup_chains": Case(
        "backup_id chain_no position chain_length base_backup_id",
        [("b1", 0, 1, 1, None), ("b7", 1, 1, 1, "b7")]
        + [(f"b{n}", 1, n - 1, 4, "b2") for n in range(2, 6)],
    ),
    "method_rule_audit": Case("*", [("b5", "v", "overdue_full", 2)]),
    "failure_streaks": Case("*", [("v", 3, 4, 2, days(20), days(1))]),
    "backup_spacing": Case(
        "*",
        [
            (
                "v",
                3,
                10 * SECONDS_PER_DAY,
                10 * SECONDS_PER_DAY,
                19 * SECONDS_PER_DAY,
                days(20),
                0,
            )
        ],
    ),
    "history_reconcile": Case(
        "backup_id finding",
        [("b3", "failed_leftover"), ("b4", "failed_leftover"), ("b6", "owner_differs")]
        + [("b7", "gone"), ("t1", "unmanaged")],
    ),
    "orphaned_backups": Case("backup_id cause", [("b6", "owner_unknown")]),
    "restore_chain": Case(
        "*",
        [
            ("b1", "b1", 0, 1, "broken"),
            ("b2", "b2", 0, 2, "restorable"),
            ("b3", "b2", 1, 6, "restorable"),
            ("b4", "b2", 2, 6, "unavailable"),
            ("b5", "b2", 3, 14, "unavailable"),
            ("b6", "b6", 0, 16, "restorable"),
            ("t1", "b2", 1, 34, "restorable"),
        ],
    ),
    "backup_dependents": Case(
        "*", [("b2", 2, 4, 44, 1, 3), ("b3", 1, 2, 8, 0, 2), ("b4", 1, 1, 8, 0, 1)]
    ),
    "quota_drift": Case("*", [("p", "backup_gigabytes", 10, 63, -53)]),
    "daily_backup_summary": Case(
        "level project_id backups completed incrementals volumes stored_gb",
        [
            ("project_day", "p", 2, 1, 1, 1, 6),
            ("day", None, 2, 1, 1, 1, 6),
            ("project", "p", 6, 4, 4, 2, 15),
            ("project", "q", 1, 1, 0, 0, 16),
            ("fleet", None, 7, 5, 4, 2, 31),
        ],
        "day IS NULL OR day = '2024-03-11'",
    ),
}

REPORT_AGES = (
    ago(seconds=600),
    ago(seconds=6000),
    days(10),
    ago(days=10, microseconds=1),
)
TASK_TABLES = {
    "cloud_projects": [
        make_project(backup_gigabytes=quota(100, 80), backups=quota(1)),
        make_project("lone"),
    ],
    "cloud_servers": [make_server(), make_server("s2", project_id="lone")],
    "cloud_volumes": [volume()],
    "backup_data": [make_history_row(1)],
    "remote_backups": [make_remote_backup("b1", status="creating")],
    "queue_data": [
        *(make_task(n, 0, volume_id="v") for n in (1, 2, 3)),
        make_task(4, 1, backup_id="b1", updated_at=ago(seconds=300)),
        make_task(5, 1, backup_id="bx", updated_at=ago(seconds=299), project_id=None),
        make_task(6, 2, backup_id="b9"),
        make_task(7, 3, reason="Lost 12"),
        make_task(8, 3, reason=" Lost\n7", project_id="q"),
        make_task(9, 3, project_id=None),
        make_task(10, None),
        make_task(11, 4, created_at=ago(seconds=1800)),
        make_task(12, 2, backup_id="b1", project_id="lone"),
    ],
    "role_assignments": [
        {"project_id": "p", "user_id": "u1"},
        {"project_id": "p", "user_id": "u2", "user_ref": {"id": "u1"}},
        {"project_id": "lone", "user_id": "u2"},
    ],
    "cloud_users": [
        {"user_id": "u1", "email": "a@x.example"},
        {"user_id": "u2", "email": ""},
    ],
    "report_timestamp": [
        {"id": n, "created_at": created_at} for n, created_at in enumerate(REPORT_AGES)
    ],
}
TASK_CASES = {
    "open_tasks": Case("id", [1, 2, 3, 4, 5]),
    "observed_tasks": Case(
        "id listed remote_status", [(4, True, "creating"), (5, False, None)]
    ),
    "plan_quota_check": Case(
        "id position needed_gb verdict",
        [(1, 1, 10, "fits"), (2, 2, 20, "over_count"), (3, 3, 30, "over_size")],
    ),
    "queue_health": Case(
        "id finding",
        [(2, "doubled"), (3, "doubled"), (4, "overdue"), (4, "already_recorded")]
        + [
            (6, "not_recorded"),
            (11, "stuck_claim"),
            *((n, "incomplete") for n in (5, 9, 10)),
        ],
    ),
    "purge_finished": Case("id", [1, 2, 3, 4, 5, 8, 10, 11]),
    "failure_reason_summary": Case(
        "pattern tasks volumes projects", [("Lost <n>", 2, 2, 2), ("(none)", 1, 1, 0)]
    ),
    "member_emails": Case("*", [("p", "a@x.example", 2)]),
    "reportable_projects": Case(
        "project_id succeeded failed receivers", [("p", 1, 1, 2), ("lone", 1, 0, 0)]
    ),
    "unreported_backlog": Case(
        "project_id cause tasks failed",
        [
            ("q", "unlisted", 1, 1),
            (None, "unlisted", 1, 1),
            ("lone", "no_receiver", 1, 0),
        ],
    ),
    "quota_usage": Case(
        "project_id quota_usage quota_color",
        [
            ("p", 0.8, "YELLOW"),
            ("p", 0, "GREEN"),
            ("lone", 0.1, "GREEN"),
            ("lone", None, "GREY"),
        ],
    ),
    "report_due": Case(
        "period_s due purged kept",
        [
            (600, True, 2, 2),
            (SECONDS_PER_DAY, False, 0, 4),
            (7 * SECONDS_PER_DAY, False, 0, 4),
        ],
    ),
    "purge_reports": Case("id", [0, 1, 2]),
}

CALL_TABLES = {
    "cloud_volumes": [volume(volume_type="fast")],
    "remote_backups": [make_remote_backup("a"), make_remote_backup("c")],
    "queue_data": [make_task(3, 4)],
    "backup_calls": [
        *[make_call_event(1, "create", at(0), backup_id="a", task_id=1, volume_id="v")]
        * 2,
        make_call_event(2, "status", at(60), backup_id="a", status="creating"),
        make_call_event(
            3, "status", at(90), backup_id="a", http_status=500, error="broken"
        ),
        make_call_event(5, "status", at(120), backup_id="a", status="error"),
        make_call_event(4, "status", at(120), backup_id="a", status="available"),
        make_call_event(6, "create", at(120), backup_id="b", task_id=2),
        make_call_event(7, "status", at(180), backup_id="b", http_status=404),
        make_call_event(8, "create", at(130), backup_id="c", task_id=3),
        make_call_event(9, "status", at(190), backup_id="c", status="creating"),
        make_call_event(10, "create", at(200), error="no answer"),
        make_call_event(12, "delete", at(3600), backup_id="a"),
        make_call_event(
            11,
            "delete",
            at(3600),
            backup_id="a",
            http_status=400,
            error=HAS_CHILDREN_ERROR,
        ),
        make_call_event(
            13, "delete", at(3601), backup_id="b", http_status=403, error="denied"
        ),
    ],
}
CALL_CASES = {
    "stream_transitions": Case(
        "*",
        [("a", "completed", 2, at(120)), ("b", "removed", None, at(180))]
        + [("c", "running", 1, None)],
    ),
    "backup_durations": Case(
        "backup_id final_status duration_ms polls failed_polls",
        [
            ("a", "available", 120_000, 3, 1),
            ("b", "gone", 60_000, 1, 0),
            ("c", None, None, 1, 0),
        ],
    ),
    "backup_concurrency": Case("*", [(at(0), 3, 2)]),
    "timeout_setting_sweep": Case(
        "*",
        [
            ("2min", "fast", 1, 1, 1),
            *((t, "fast", 1, 0, 0) for t in ("5min", "15min", "1h")),
        ],
    ),
    "call_error_rates": Case(
        "hour_start kind calls failed unanswered unauthorized server_errors refused",
        [
            (at(0), "create", 4, 1, 1, 0, 0, 0),
            (at(0), "status", 6, 1, 0, 0, 1, 0),
            (at(3600), "delete", 3, 2, 0, 1, 0, 1),
        ],
    ),
    "delete_retries": Case(
        "backup_id attempts blocked other_errors state",
        [("a", 2, 1, 0, "accepted"), ("b", 1, 0, 1, "gone")],
    ),
    "leaked_backups": Case("backup_id task_id", [("a", 1)]),
}

DELETE_TARGETS = [(1, "b1"), (1, "b1"), (2, "B1"), (3, None), (4, ""), (5, "t1")]
RAW_ID_VALUES = ("1", '"0"', "-0", '"-0"', '"01"', "1.0", "null", "1}] {", str(2**63))
REQUEST_TABLES = {
    "backup_data": [make_history_row(1, backup_completed=0)],
    "remote_backups": [
        make_remote_backup("b1"),
        make_remote_backup("t1", project_id="q"),
    ],
    "queue_data": [make_task(0, 4), make_task(1, 1, reason="old")],
    "delete_requests": [
        *(
            {"request_id": n, "ts": NOW, "project_id": "p", "backup_id": b}
            for n, b in DELETE_TARGETS
        ),
        {"request_id": 6, "ts": NOW, "backup_id": "b1"},
    ],
    "store_requests": [
        *(
            make_request(n, QUEUE, "get", f'{{"id": {raw_id}}}')
            for n, raw_id in enumerate(RAW_ID_VALUES)
        ),
        make_request(21, QUEUE, "update", {"reason": "a"}, row_id=1, ts=at(0)),
        make_request(
            20,
            QUEUE,
            "update",
            {"reason": "b", "backup_status": "2"},
            row_id=1,
            ts=at(0),
        ),
        make_request(
            19,
            QUEUE,
            "update",
            {"reason": None, "backup_status": 9},
            row_id=1,
            ts=at(1),
        ),
        make_request(31, QUEUE, "insert", {"volume_id": "v0", "backup_status": 0}),
        *[make_request(30, QUEUE, "insert", {"volume_id": "v0", "backup_status": "0"})]
        * 2,
        make_request(32, QUEUE, "insert", {"volume_id": "v1", "backup_status": 0}),
        make_request(33, QUEUE, "insert", '{"backup_status":0}] junk }'),
        make_request(
            34,
            QUEUE,
            "insert",
            '{"backup_status": 0, "reason": 1.50, "volume_name":1e3 }',
        ),
        make_request(35, QUEUE, "insert", '{"backup_status": -0}'),
        make_request(
            36,
            QUEUE,
            "insert",
            r'{"backup_status": 0, "reason": "a\":1.50,", "x": 2.0}',
        ),
    ],
}
REQUEST_CASES = {
    "delete_permission": Case(
        "request_id http_status body",
        [(1, 200, "False"), (3, 403, "Error: backup_id is missing."), (6, 200, "False")]
        + [(n, 200, "True") for n in (2, 4, 5)],
    ),
    "delete_request_summary": Case("*", [("p", 5, 4, 1, 1, 1), (None, 1, 1, 0, 1, 0)]),
    "lookup_by_id": Case(
        "request_id result id",
        [(0, "found", 1), (1, "found", 0), (8, "not_found", None)]
        + [(n, "invalid", None) for n in range(2, 8)],
    ),
    "task_versions": Case(
        "version request_id backup_status reason valid_to",
        [(1, 20, 2, "b", at(0)), (2, 21, 2, "a", at(1)), (3, 19, None, None, None)],
    ),
    "stream_dedup": Case("*", [("v0", 2, 30, ago(minutes=5)), ("v1", 1, None, None)]),
    "conform_queue": Case(
        "request_id problem reason volume_name",
        [(33, "bad_json", None, None), (34, None, "1.50", "1e3")]
        + [(35, "bad_status", None, None), (36, None, 'a":1.50,', None)],
        "request_id >= 33",
    ),
}

SCENARIOS = [
    (INVENTORY_TABLES, INVENTORY_CASES),
    (CHAIN_TABLES, CHAIN_CASES),
    (TASK_TABLES, TASK_CASES),
    (CALL_TABLES, CALL_CASES),
    (REQUEST_TABLES, REQUEST_CASES),
]
CASES = {name: case for _, cases in SCENARIOS for name, case in cases.items()}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all jobs concurrently, since a single job on tiny tables leaves cores idle."""

    def run_job(name, data_dir):
        return to_multiset(
            JOBS[name](spark, data_dir).filter(CASES[name].where),
            *CASES[name].columns.split(),
        )

    futures = {}
    with ThreadPoolExecutor(4) as pool:
        for tables, cases in SCENARIOS:
            data_dir = write_input_tables(tmp_path_factory.mktemp("fleet"), **tables)
            futures |= {name: pool.submit(run_job, name, data_dir) for name in cases}
        yield futures


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(results, name):
    expected = Counter(
        row if isinstance(row, tuple) else (row,) for row in CASES[name].rows
    )
    assert results[name].result() == expected
