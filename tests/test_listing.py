"""Tests for filtering, sorting and pagination."""

import pytest

from tests.fleets import NOW
from tests.support import to_multiset, values
from volkeeper.operators import listing
from volkeeper.plans import lookups
from volkeeper.schemas import HISTORY
from volkeeper.sources.fleet import Tables
from volkeeper.sources.store import Store


@pytest.mark.parametrize("entry", ["created_at__like", "unknown_field__like"])
def test_unknown_filter_operator_is_rejected(spark, hostile, entry):
    with pytest.raises(ValueError, match="like"):
        listing.apply_filters(Tables(spark, hostile).history, HISTORY, {entry: "x"})


@pytest.mark.parametrize(
    ("filters", "condition"),
    [
        (None, "true"),
        ({"volume_id": "v0", "id": 3}, "volume_id = 'v0'"),
        ({"volume_id": "v0' OR 'a' = 'a"}, "false"),
        ({"volume_id__gt": None}, "false"),
        ({"created_at__gte": NOW}, "created_at >= TIMESTAMP_NTZ '2024-03-31 12:00:00'"),
        (
            {"created_at": "2024-03-31T07:00-05:00"},
            "created_at = TIMESTAMP_NTZ '2024-03-31 12:00'",
        ),
    ],
)
def test_filters(spark, hostile, filters, condition):
    history = Tables(spark, hostile).history
    assert to_multiset(listing.apply_filters(history, HISTORY, filters)) == to_multiset(
        history.filter(condition)
    )


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("key", [None, "created_at", "incremental"])
def test_keyset_pagination_returns_every_row_once(spark, hostile, key, descending):
    history = Tables(spark, hostile).history
    fetched_rows = []
    while page := listing.page(
        history, 70, key, descending, *fetched_rows[-1:]
    ).collect():
        assert [row.position for row in page] == list(range(1, len(page) + 1))
        fetched_rows += page
    expected = sorted(
        history.collect(),
        key=lambda row: (row[key or "id"] is not None, row[key or "id"], row.id),
        reverse=descending,
    )
    assert [row.id for row in fetched_rows] == [row.id for row in expected]


def test_paged_export_assigns_each_row_a_unique_position(spark, hostile, out):
    lookups.history_paged_export(spark, hostile, out, size=7)
    pages = Store(spark, out).read("history_pages")
    assert values(pages, "id") == values(Tables(spark, hostile).history, "id")
    assert set(to_multiset(pages, "project_id", "page", "position").values()) == {1}
    assert set(values(pages, "position")) == set(range(1, 8))
