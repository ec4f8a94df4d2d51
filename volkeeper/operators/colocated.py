"""Add rows and columns to a key-partitioned (e.g. bucketed) table, preserving its partitioning.

A union discards its inputs' partitioning, and a join on another column replaces it. Either way, the
next window or aggregation by the key would shuffle the whole table. These operators shuffle only
the smaller side.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, inline, struct

from volkeeper.operators.keyed import lookup_join, union_by_name
from volkeeper.session import written

# Maximum number of rows added to a key in place. They are shuffled to its partition as one array.
MOST_GUESTS = 256


class ColocatedRows(NamedTuple):
    """A table split into two DataFrames with disjoint keys."""

    in_place: DataFrame
    elsewhere: DataFrame


def colocate_by_key(
    partitioned_df: DataFrame, extra_df: DataFrame, key: str
) -> ColocatedRows:
    """Union ``partitioned_df``, which must have few rows per key and unique ids, with ``extra_df``.

    A key's extra rows are joined to its first partitioned row and exploded, so the key stays
    ``in_place``. Keys that are null, have no partitioned row or have more than ``MOST_GUESTS``
    extra rows are returned in ``elsewhere``.
    """
    value_columns = [name for name in partitioned_df.columns if name != key]
    key_counts = extra_df.groupBy(key).count()
    skewed_keys = written(
        key_counts.filter(f"{key} IS NULL OR count > {MOST_GUESTS}").select(key)
    )
    regular_df, skewed_df = (
        lookup_join(extra_df, skewed_keys, key, how, nulls_match=True)
        for how in ("anti", "semi")
    )
    collected_df = written(
        regular_df.groupBy(key).agg(
            collect_list(struct(*value_columns)).alias("_guests")
        )
    )
    in_place = (
        partitioned_df.join(skewed_keys, key, "anti")
        .selectExpr(
            "*", f"row_number() OVER (PARTITION BY {key} ORDER BY id) = 1 AS _is_host"
        )
        .join(
            collected_df.withColumnRenamed(key, "_key"),
            expr(f"{key} = _key AND _is_host"),
            "left",
        )
        .selectExpr("*", "explode_outer(array_prepend(_guests, NULL)) AS _guest")
        .selectExpr(
            key,
            *(
                f"IF(_guest IS NULL, {name}, _guest.{name}) AS {name}"
                for name in value_columns
            ),
        )
    )
    unmatched_df = collected_df.join(partitioned_df.select(key), key, "anti").select(
        key, inline("_guests")
    )
    return ColocatedRows(
        in_place,
        written(
            union_by_name(
                partitioned_df.join(skewed_keys, key, "semi"), skewed_df, unmatched_df
            )
        ),
    )


def lookup_colocated(
    partitioned_df: DataFrame, table: DataFrame, key_pairs: DataFrame
) -> DataFrame:
    """Left join ``table`` to ``partitioned_df`` on a column other than the partition key.

    ``key_pairs`` holds the rows' partition key and join key, in that order. The distinct pairs are
    joined to ``table``, and the result is shuffled by the partition key. The join key is then
    matched with a range condition, since an equality would make Spark shuffle by both keys.
    """
    partition_key, join_key = key_pairs.columns
    matched_df = lookup_join(key_pairs.distinct(), table, join_key, "inner")
    lookup_df = matched_df.withColumnsRenamed(
        {partition_key: "_key", join_key: "_other"}
    )
    join_condition = expr(
        f"{partition_key} = _key AND {join_key} >= _other AND {join_key} <= _other"
    )
    return partitioned_df.join(lookup_df, join_condition, "left").drop("_key", "_other")
