"""Core operators return correct results and keep tasks small under heavy key skew."""

import random
from collections import defaultdict
from unittest import mock

import pyarrow as pa
import pytest

from tests.support import (
    simulate_large_tables,
    index_by_key,
    configured,
    plan_of,
    values,
)
from volkeeper.functions.ids import generate_short_id
from volkeeper.operators import numbering
from volkeeper.operators.keyed import lookup_join
from volkeeper.operators.ordered import SLICE, Greatest, Nearest, OrderedGroups, Total
from volkeeper.session import configure

REFERENCE_AGGREGATES = {
    Total: sum,
    Greatest: lambda frame: max(frame, default=None),
    Nearest: lambda frame: frame[-1] if frame else None,
}


@pytest.mark.parametrize("slice_rows", [1, 7, 100, 10_000])
def test_running_aggregates_match_sequential_reference(spark, slice_rows):
    rng = random.Random(slice_rows)
    rows = [
        {
            "id": n,
            "key": rng.choice(["hot", None, f"k{rng.randrange(40)}"]),
            "time": rng.choice([0, rng.randrange(50)]),
            "value": rng.choice([None, None, None, rng.randrange(-9, 99)]),
        }
        for n in range(900)
    ]
    aggregates = {
        f"{agg_class.__name__}_{backward}_{inclusive}": agg_class(
            "value", backward, inclusive
        )
        for agg_class in REFERENCE_AGGREGATES
        for backward in (False, True)
        for inclusive in (False, True)
    }
    groups, expected = defaultdict(list), {}
    for row in sorted(rows[100:], key=lambda row: (row["time"], row["id"])):
        groups[row["key"]].append(row)
    for group in groups.values():
        for i, row in enumerate(group):
            results = []
            for agg in aggregates.values():
                frame = group[i:][::-1] if agg.backward else group[: i + 1]
                frame = [r["value"] for r in (frame if agg.inclusive else frame[:-1])]
                results.append(
                    REFERENCE_AGGREGATES[type(agg)]([v for v in frame if v is not None])
                )
            expected[row["id"]] = tuple(results)

    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    with simulate_large_tables(spark, slice_rows):
        ordered = OrderedGroups(df, "key", "time", "id")
        assert (
            index_by_key(
                ordered.scan(df.filter("id >= 100"), aggregates), "id", *aggregates
            )
            == expected
        )


def test_skewed_group_is_split_even_with_identical_timestamps(spark):
    df = spark.range(90_000).selectExpr(
        "id", "IF(id < 30000, -1, id DIV 9) AS key", "0 AS time"
    )
    with simulate_large_tables(spark, slice_rows=1000):
        slice_sizes = (
            OrderedGroups(df, "key", "time", "id")
            .sliced(df)
            .groupBy("key", SLICE)
            .count()
        )
        assert max(values(slice_sizes, "count")) < 2000
        assert slice_sizes.filter(f"key >= 0 AND {SLICE} > 0").isEmpty()


@pytest.fixture
def half_hot(spark):
    """Yield a DataFrame with half its rows on key 0, with AQE tuned to treat that as skew."""
    configure(spark)
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with simulate_large_tables(spark), configured(spark, skew_conf):
        yield spark.range(0, 60_000, 1, 8).selectExpr(
            "id", "IF(id % 2 = 0, 0, id) AS key"
        )


@pytest.mark.parametrize(
    ("how", "partitions"),
    [("left", 8), ("inner", 8), ("semi", 8), ("anti", 8), ("left", 2500)],
)
def test_lookup_join_on_aggregated_table_splits_skewed_partition(
    spark, half_hot, how, partitions
):
    lookup_df = spark.range(30_000).selectExpr("id DIV 2 AS key").distinct()
    with configured(spark, {"spark.sql.shuffle.partitions": partitions}):
        joined = lookup_join(half_hot, lookup_df, "key", how)
        assert joined.toArrow().num_rows == {"left": 60_000, "anti": 22_500}.get(
            how, 37_500
        )
        assert "skew=true" in plan_of(joined)


def test_lookup_join_converted_to_broadcast_uses_local_shuffle_read(spark, half_hot):
    with configured(spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "10k"}):
        counts = (
            lookup_join(half_hot, spark.range(99).toDF("key"), "key", "semi")
            .groupBy("key")
            .count()
        )
        assert counts.toArrow().num_rows == 50
        probe_side_plan, _ = (
            plan_of(counts).split("BroadcastHashJoin")[1].split("BroadcastQueryStage")
        )
        assert "AQEShuffleRead local" in probe_side_plan


def test_configure_warns_when_session_cannot_detect_skew():
    external_session = mock.Mock()
    external_session.conf.get = {"spark.sql.shuffle.partitions": "20000"}.get
    with pytest.warns(UserWarning, match="accurateBlockSkewedFactor"):
        configure(external_session)


def test_null_safe_join_is_opt_in(spark):
    df = spark.sql("SELECT * FROM VALUES (1, 'a'), (2, NULL), (3, '') AS (id, key)")
    lookup_df = spark.sql(
        "SELECT * FROM VALUES ('a', 'A'), (NULL, 'N') AS (key, found)"
    )
    assert index_by_key(lookup_join(df, lookup_df, "key"), "id", "found") == {
        1: "A",
        2: None,
        3: None,
    }
    matched = lookup_join(df, lookup_df, "key", nulls_match=True)
    assert index_by_key(matched, "id", "found") == {1: "A", 2: "N", 3: None}


def test_new_ids_are_unique_and_independent_of_partitioning(spark):
    df = spark.range(20_000).selectExpr("string(id) AS name")
    existing_df = spark.range(500)
    ids_by_name = index_by_key(
        numbering.with_new_ids(df, existing_df, "name"), "name", "id"
    )
    assert len(set(ids_by_name.values())) == 20_000
    assert min(ids_by_name.values()) >= 500
    repartitioned_df = numbering.with_new_ids(df.repartition(5), existing_df, "name")
    assert index_by_key(repartitioned_df, "name", "id") == ids_by_name


def test_increasing_ids_preserve_order_within_skewed_volume(spark):
    df = spark.range(300).selectExpr(
        "id AS time", "IF(id < 200, 'hot', string(id)) AS volume_id"
    )
    with simulate_large_tables(spark):
        ids_by_time = index_by_key(
            numbering.with_increasing_ids(df, spark.range(9), "time"), "time", "id"
        )
    assert len(set(ids_by_time.values())) == 300
    assert all(9 <= ids_by_time[time] < ids_by_time[time + 1] for time in range(199))


def test_short_id_is_regenerated_on_collision(spark):
    requests = spark.range(50).toDF("request_id")
    first_attempt = requests.withColumn("backup_id", generate_short_id("request_id"))
    second_attempt = requests.withColumn(
        "backup_id", generate_short_id("request_id", "1")
    )
    existing_df = first_attempt.filter("request_id < 20").union(
        second_attempt.filter("request_id < 5")
    )
    new_ids = set(
        values(numbering.generate_unique_short_ids(requests, existing_df), "new_id")
    )
    assert len(new_ids) == 50
    assert new_ids.isdisjoint(values(existing_df, "backup_id"))
