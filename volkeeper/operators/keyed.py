"""Skew-tolerant joins, filters and deduplication by key."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from volkeeper.operators.sieve import KeyBloomFilter
from volkeeper.session import written

# Maximum number of keys collected for a pushdown filter. With more, few row groups can be skipped.
MAX_PROBED_KEYS = 1000

RowFilter = Callable[[DataFrame], DataFrame]


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup ``table`` that is unique on the join key.

    Adaptive query execution broadcasts the table if it is small, and otherwise splits a hot key
    across tasks. In both cases the hot key stays in one task if the preceding or following step
    shares the join's partitioning, so the partitioning is masked on the inputs and the output.
    """
    key_aliases = {
        name: f"_{name}_sought" for name in ([key] if isinstance(key, str) else key)
    }
    equality_op = "<=>" if nulls_match else "="
    join_condition = " AND ".join(
        f"{name} {equality_op} {alias}" for name, alias in key_aliases.items()
    )
    lookup = _mask_partitioning(table, key_aliases).withColumnsRenamed(key_aliases)
    joined = _mask_partitioning(rows, key_aliases).join(
        lookup, expr(join_condition), how
    )
    return _mask_partitioning(joined.drop(*key_aliases.values()), key_aliases)


def _mask_partitioning(rows: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Hide any partitioning by ``keys`` from the optimizer without changing the data.

    ``greatest(k, k)`` equals ``k``, but the optimizer does not simplify it.
    """
    return rows.withColumns({key: expr(f"greatest({key}, {key})") for key in keys})


def flag(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Add a boolean column ``name``, true if the row's key is in ``keys``, which must be unique."""
    joined = lookup_join(rows, keys.selectExpr("*", f"true AS {name}"), keys.columns)
    return joined.withColumn(name, expr(f"{name} IS NOT NULL"))


def filter_by_keys(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join a large ``table`` to ``keys_df`` to reduce it before the two are joined.

    An outer join cannot broadcast its preserved side, so it would shuffle the whole table for a
    handful of rows. The semi join only scans the table if Spark can broadcast ``keys_df``.
    """
    return lookup_join(table, keys_df.select(key).distinct(), key, "semi")


def build_pushdown_filter(keys_df: DataFrame, key: str) -> Column | None:
    """Build an ``IN`` predicate from materialized keys, or return None above ``MAX_PROBED_KEYS``.

    A scan can use it to prune buckets and to skip row groups by min/max statistics or Bloom filter.
    """
    keys = keys_df.select(key).dropna().distinct().take(MAX_PROBED_KEYS + 1)
    return (
        col(key).isin([value for (value,) in keys])
        if len(keys) <= MAX_PROBED_KEYS
        else None
    )


def probe(keys_df: DataFrame, key: str) -> RowFilter:
    """Return a reusable :func:`filter_by_keys` filter for the keys in ``keys_df``.

    ``keys_df`` should be materialized and is often small, such as one micro-batch. A small key set
    is pushed down to the scan. A large one uses a Bloom filter followed by a semi join, with the
    same result.
    """
    if (predicate := build_pushdown_filter(keys_df, key)) is not None:
        return lambda table: table.filter(predicate)
    bloom_filter = KeyBloomFilter(keys_df, key)
    return lambda table: filter_by_keys(bloom_filter.caught(table), keys_df, key)


def probe_table(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter a single table to the keys in ``keys_df`` using :func:`probe`."""
    return probe(keys_df, key)(table)


def prefilter_by_keys(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Approximate :func:`probe_table` without a shuffle.

    The result may include false positives, so follow it with an exact join.
    """
    predicate = build_pushdown_filter(keys_df, key)
    return (
        KeyBloomFilter(keys_df, key).caught(table)
        if predicate is None
        else table.filter(predicate)
    )


def without(
    rows: DataFrame, excluded: DataFrame, key: str, n_excluded: int
) -> DataFrame:
    """Anti-join ``rows`` to the materialized ``excluded`` keys with minimal shuffling."""
    keys = excluded.select(key)
    if n_excluded <= MAX_PROBED_KEYS:
        return rows.join(keys, key, "anti")
    bloom_filter = KeyBloomFilter(keys, key, n_keys=n_excluded)
    return union_by_name(
        bloom_filter.caught(rows).join(keys, key, "anti"), bloom_filter.passed(rows)
    )


def deduplicate_rows(rows: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Drop exact duplicates from materialized rows. Where ``key`` is unique, only it is shuffled."""
    if n_rows <= MAX_PROBED_KEYS:
        return rows.distinct()
    bloom_filter = KeyBloomFilter(
        written(rows.groupBy(key).count().filter("count > 1").select(key)), key
    )
    return union_by_name(
        bloom_filter.caught(rows).distinct(), bloom_filter.passed(rows)
    )


def first_row_per_key(rows: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Return the first row per key in the given order. Each task shuffles one row per key."""
    return _pick_row_per_key(rows, key, order_by, "min")


def last_row_per_key(rows: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Return the last row per key in the given order. Each task shuffles one row per key."""
    return _pick_row_per_key(rows, key, order_by, "max")


def _pick_row_per_key(
    rows: DataFrame, key: str, order_by: Sequence[str], agg_func: str
) -> DataFrame:
    other_cols = [name for name in rows.columns if name != key and name not in order_by]
    struct_fields = ", ".join([*order_by, *other_cols])
    return (
        rows.groupBy(key)
        .agg(expr(f"{agg_func}(struct({struct_fields})) AS _row"))
        .select(key, "_row.*")
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def explode_findings(rows: DataFrame, conditions: dict[str, str]) -> DataFrame:
    """Emit each row once per condition it satisfies, with the condition's name as ``finding``."""
    findings_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return rows.selectExpr("*", f"explode(array({findings_sql})) AS finding").filter(
        "finding IS NOT NULL"
    )
