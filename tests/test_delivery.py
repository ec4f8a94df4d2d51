"""Each report is delivered once, and a delivery failure delays only the affected project."""

import email
import email.policy
from pathlib import Path
from unittest import mock

import pytest

from tests.fleets import (
    NOW,
    ago,
    build_arrow_table,
    make_project,
    make_server,
    make_task,
)
from tests.support import to_multiset, index_by_key, stopped_before, values
from volkeeper import Settings
from volkeeper.plans.delivery import deliver_reports
from volkeeper.plans.service import conductor_service
from volkeeper.schemas import (
    ACKNOWLEDGEMENTS,
    ATTEMPT_PAGES,
    QUEUE,
    REPORT_PAGES,
    REPORT_TIMES,
)
from volkeeper.sources.store import Store

DOMAIN_RECEIVER_SETTINGS = Settings(
    project_receiver_domain="tenants.example", report_page_size=2
)


@pytest.fixture
def tenants(fleet):
    """Three projects: one deliverable, one with no valid address, one with an invalid subject."""
    project_names = {"good": "good", "nameless": "not a name", "broken\nid": "fine"}
    task_project_ids = ["good", "good", "good", "nameless", "broken\nid"]
    return fleet(
        cloud_projects=[
            make_project(p, project_name=name) for p, name in project_names.items()
        ],
        cloud_servers=[make_server(p, project_id=p) for p in project_names],
        queue_data=[
            make_task(n, 2, project_id=p) for n, p in enumerate(task_project_ids)
        ],
        report_timestamp=[{"id": 1, "created_at": ago(days=11)}],
    )


def test_spool_commits_complete_reports_once_across_restarts(spark, tenants, out):
    spool = Path(out, "spool")
    store = Store(spark, out)
    with stopped_before("versions/00000001"):
        deliver_reports(spark, tenants, out, DOMAIN_RECEIVER_SETTINGS)
    (report,) = (spool / "ready").iterdir()
    pages = sorted(report.glob("page-*"))
    last_page = email.message_from_bytes(
        pages[1].read_bytes(), policy=email.policy.default
    )
    assert (
        last_page["Subject"] == "Backup result: good"
        and "Volume ID: v2" in last_page.get_content()
    )
    assert [file.read_text() for file in report.glob("to-*")] == [
        "good@tenants.example"
    ]
    (spool / "sent").mkdir()
    report.rename(spool / "sent" / report.name)

    outcomes = deliver_reports(spark, tenants, out, DOMAIN_RECEIVER_SETTINGS)
    assert index_by_key(outcomes, "project_id", "outcome", "kept") == {
        "good": ("delivered", 0),
        "nameless": ("rejected", 1),
        "broken\nid": ("deferred", 1),
    }
    assert not [*spool.glob("ready/*"), *spool.glob("staged/*/*")]
    causes = index_by_key(store.read(ACKNOWLEDGEMENTS), "project_id", "cause")
    assert (
        causes["good"] is None
        and causes["nameless"]
        and "ValueError" in causes["broken\nid"]
    )
    assert values(store.read(QUEUE), "id") == [3, 4]
    assert values(store.read(REPORT_TIMES), "created_at") == [NOW]


def test_crash_before_purge_does_not_resend_reports_or_lose_tasks(spark, tenants, out):
    def acknowledge(mailing):
        delivered_df = mailing.reports.filter("project_id = 'good' OR attempt = 2")
        return delivered_df.selectExpr(
            "project_id", "'delivered' AS outcome", "NULL AS cause"
        )

    sender = mock.Mock(side_effect=acknowledge)
    store = Store(spark, out, seed_dir=tenants)
    with stopped_before("versions/00000002"):
        deliver_reports(spark, tenants, out, DOMAIN_RECEIVER_SETTINGS, sender=sender)
    txn = store.begin("test")
    txn.append(
        QUEUE,
        spark.createDataFrame(
            build_arrow_table(QUEUE, [make_task(9, 3, project_id="good")])
        ),
    )
    txn.commit()
    assert deliver_reports(
        spark, tenants, out, DOMAIN_RECEIVER_SETTINGS, ago(hours=-1), sender
    ).isEmpty()
    assert (sender.call_count, values(store.read(QUEUE), "id")) == (1, [3, 4, 9])
    causes = index_by_key(store.read(ACKNOWLEDGEMENTS), "project_id", "cause")
    assert causes["nameless"] == "not acknowledged"

    for _ in range(2):
        retried = deliver_reports(
            spark, tenants, out, DOMAIN_RECEIVER_SETTINGS, ago(days=-1), sender
        )
        assert to_multiset(retried, "attempt", "tasks", "outcome", "kept") == {
            (2, 1, "delivered", 0): 3
        }
    assert sender.call_count == 2 and store.read(QUEUE).isEmpty()
    pages = store.outbox(ATTEMPT_PAGES).filter("project_id = 'nameless'")
    assert [content[4:14] for content in values(pages, "content")] == [
        "2024-03-31",
        "2024-04-01",
    ]


def test_service_delivers_to_project_members_via_spool(spark, fleet, out, tmp_path):
    addresses = [" a@example.org", "b@example.org", "b@example.org", "none"]
    data = fleet(
        cloud_projects=[make_project()],
        cloud_servers=[make_server()],
        queue_data=[make_task(1, 2)],
        role_assignments=[{"project_id": "p", "user_id": str(n)} for n in range(4)],
        cloud_users=[
            {"user_id": str(n), "email": address} for n, address in enumerate(addresses)
        ],
    )
    conductor_service(
        spark, data, out, Settings(report_spool=str(tmp_path / "mail")), until=NOW
    )
    recipients = sorted(file.read_text() for file in tmp_path.glob("mail/ready/*/to-*"))
    assert recipients == ["a@example.org", "b@example.org"]
    store = Store(spark, out)
    assert store.read(QUEUE).isEmpty() and store.outbox(REPORT_PAGES).isEmpty()
