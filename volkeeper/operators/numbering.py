"""Deterministic id generation for new rows.

Ids depend only on the input rows, so a retried task or a restarted job assigns the same ones. Rows
are hashed into buckets that are numbered independently, which leaves gaps in the sequence but
avoids a global counter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from volkeeper.functions.ids import SHORT_ID_LENGTH, generate_short_id
from volkeeper.operators.keyed import union_by_name
from volkeeper.operators.ordered import OrderedGroups, Total
from volkeeper.session import checkpoint_df

_NUM_ID_BUCKETS = 4096


def with_new_ids(df: DataFrame, existing: DataFrame, unique_key: str) -> DataFrame:
    """Assign rows created at the same time an ``id`` greater than every id in ``existing``."""
    row_number = expr(f"row_number() OVER (PARTITION BY _lane ORDER BY {unique_key})")
    return _assign_ids(
        df.withColumn("_lane", _id_bucket(unique_key)).withColumn("_place", row_number),
        existing,
    )


def with_increasing_ids(
    df: DataFrame, existing: DataFrame, *order_by: str
) -> DataFrame:
    """Like :func:`with_new_ids`, but ids increase in ``order_by`` order within each volume.

    ``df`` is read more than once and should be materialized.
    """
    bucketed = df.withColumn("_lane", _id_bucket("volume_id"))
    buckets = OrderedGroups(bucketed, "_lane", *order_by)
    return _assign_ids(buckets.scan(bucketed, {"_place": Total("1")}), existing)


def _id_bucket(key: str) -> Column:
    return expr(f"pmod(xxhash64({key}), {_NUM_ID_BUCKETS})")


def _assign_ids(df: DataFrame, existing: DataFrame) -> DataFrame:
    next_id = existing.selectExpr("coalesce(max(id), 0) + 1").scalar()
    offset = expr(f"(_place - 1L) * {_NUM_ID_BUCKETS} + _lane")
    return df.withColumn("id", next_id + offset).drop("_lane", "_place")


def generate_unique_short_ids(requests: DataFrame, existing: DataFrame) -> DataFrame:
    """Generate a unique ``new_id`` per ``request_id``, avoiding every ``backup_id`` in ``existing``.

    60-bit ids do collide across billions of rows, so colliding requests retry with a new salt.
    """
    existing_ids = existing.filter(f"length(backup_id) = {SHORT_ID_LENGTH}").selectExpr(
        "backup_id AS new_id"
    )
    attempts = requests.selectExpr("request_id", "0 AS draw")
    while True:
        candidates = attempts.withColumn(
            "new_id", generate_short_id("request_id", "draw")
        )
        collisions = (
            union_by_name(candidates, existing_ids)
            .groupBy("new_id")
            .agg(expr("count(request_id) > 0 AND count(*) > 1 AS contested"))
            .filter("contested")
        )
        if collisions.isEmpty():
            return candidates.select("request_id", "new_id")
        attempts = checkpoint_df(
            candidates.join(collisions, "new_id", "left").selectExpr(
                "request_id", "IF(contested, draw + 1, draw) AS draw"
            )
        )
