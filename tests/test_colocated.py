"""Test that colocated operations on a partitioned table match a regular union and join."""

from unittest import mock

import pytest

from tests.support import simulate_large_tables, to_multiset, values
from volkeeper.operators import colocated

COLUMNS = ("id", "key", "owner")
COLOCATED_ROWS = [
    (1, "alone", "a"),
    (2, "host", "a"),
    (3, "host", None),
    (4, "crowded", "unknown"),
]
UNPARTITIONED_ROWS = [
    *[(5, "host", "b"), (6, "host", None), (7, "new", "a"), (8, None, "a")],
    *[(row_id, "crowded", "b") for row_id in (9, 10, 11)],
]


def table(spark, rows):
    return spark.createDataFrame(rows, "id bigint, key string, owner string")


@pytest.mark.parametrize(
    ("placed", "loose", "staying"),
    [
        (COLOCATED_ROWS, UNPARTITIONED_ROWS, [1, 2, 3, 5, 6]),
        (COLOCATED_ROWS, [], [1, 2, 3, 4]),
        ([], UNPARTITIONED_ROWS, []),
    ],
)
def test_colocate_by_key_keeps_all_rows_of_a_key_in_one_output(
    spark, placed, loose, staying
):
    with simulate_large_tables(spark), mock.patch.object(colocated, "MOST_GUESTS", 2):
        colocated_df, remaining_df = colocated.colocate_by_key(
            table(spark, placed), table(spark, loose), "key"
        )
        assert values(colocated_df, "id") == staying
        all_rows = to_multiset(colocated_df, *COLUMNS) + to_multiset(
            remaining_df, *COLUMNS
        )
    assert sorted(all_rows.elements()) == placed + loose


def test_lookup_colocated_matches_left_join(spark):
    colocated_df = table(spark, COLOCATED_ROWS + UNPARTITIONED_ROWS).dropna(
        subset="key"
    )
    owners_df = spark.createDataFrame(
        [("a", 1), ("b", 2), (None, 3)], "owner string, value int"
    )
    with simulate_large_tables(spark):
        actual = to_multiset(
            colocated.lookup_colocated(
                colocated_df, owners_df, colocated_df.select("key", "owner")
            )
        )
    assert actual == to_multiset(
        colocated_df.join(owners_df, "owner", "left"), *COLUMNS, "value"
    )
