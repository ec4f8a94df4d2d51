"""Approximate queries using mergeable sketches, for when exact results are too expensive."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, spark_partition_id

from volkeeper.functions.times import seconds_between
from volkeeper.operators.keyed import lookup_join, union_by_name

# HyperLogLog with 2**14 registers has about 0.8% error. Small sets use a compact sparse form.
_HLL_PRECISION = 14
_WEEK_DAYS = 7

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}

# Frequent-items sketches are merged in this many groups first, so no task reads all of them.
_MERGE_GROUPS = 256

# A Bloom filter block is four 64-bit words, and an id sets two bits in each. Including its index,
# a block takes 40 bytes, or 3.3 bytes per id, for a false positive rate of about 1 in 3,000.
_BLOCK_WORDS = 4
_IDS_PER_BLOCK = 12


def estimate_daily_distinct_volumes(history: DataFrame) -> DataFrame:
    """Estimate distinct volumes backed up per day and trailing week, by project and fleet-wide.

    The history is scanned once to build a sketch per project and day. Weekly and fleet counts are
    unions of those sketches, so a window holds one row per day regardless of project size.
    """
    per_project = (
        history.filter(
            "backup_completed = 1 AND project_id IS NOT NULL AND volume_id IS NOT NULL"
        )
        .selectExpr(
            "project_id", "date(created_at) AS day", "xxhash64(volume_id) AS volume"
        )
        .groupBy("project_id", "day")
        .agg(
            expr("count(*) AS backups"),
            expr(f"hll_sketch_agg(volume, {_HLL_PRECISION}) AS volumes"),
        )
    )
    fleet = per_project.groupBy("day").agg(
        expr("sum(backups) AS backups"), expr("hll_union_agg(volumes) AS volumes")
    )
    week_window = (
        f"PARTITION BY project_id ORDER BY day RANGE {_WEEK_DAYS - 1} PRECEDING"
    )
    return union_by_name(per_project, fleet).selectExpr(
        "IF(project_id IS NULL, 'fleet', 'project') AS level",
        "* EXCEPT (volumes)",
        "hll_sketch_estimate(volumes) AS volumes_day",
        f"hll_sketch_estimate(hll_union_agg(volumes) OVER ({week_window})) AS volumes_week",
    )


def estimate_duration_quantiles(runs: DataFrame, volumes: DataFrame) -> DataFrame:
    """Estimate duration quantiles of successful runs, by volume type and backup mode."""
    run_durations = runs.filter("available_at IS NOT NULL").withColumn(
        "seconds", seconds_between("started_at", "available_at")
    )
    quantiles_sql = f"array({', '.join(map(str, _QUANTILES.values()))})"
    return (
        lookup_join(
            run_durations, volumes.select("volume_id", "volume_type"), "volume_id"
        )
        .groupBy(
            expr("coalesce(volume_type, 'unknown') AS volume_type"),
            expr("incremental IS TRUE AS incremental"),
        )
        .agg(
            expr("count(*) AS backups"),
            expr(
                f"percentile_approx(seconds, {quantiles_sql}, {_QUANTILE_ACCURACY}) AS found"
            ),
        )
        .selectExpr(
            "* EXCEPT (found)",
            *(f"found[{n}] AS {name}" for n, name in enumerate(_QUANTILES)),
        )
    )


def find_frequent_ids(requests: DataFrame, min_support: float) -> DataFrame:
    """Find every ``backup_id`` in at least a ``min_support`` fraction of the rows.

    No id with less than half that frequency is returned. A single pass builds a frequent-items
    sketch whose size depends only on ``min_support``, so the long tail of rare ids is never
    shuffled. Frequencies are overestimated by less than a quarter of ``min_support``.
    """
    threshold = 0.75 * min_support
    max_results = math.ceil(1 / (0.5 * min_support))
    max_items_tracked = math.ceil(3.5 / (0.25 * min_support))
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {max_results})"
    return (
        requests.filter("backup_id IS NOT NULL")
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr("count(*) AS seen"),
            expr(f"approx_top_k_accumulate(backup_id, {max_items_tracked}) AS sketch"),
        )
        # Spark fails when combining zero sketches; a constant grouping key avoids that case.
        .groupBy(lit("all"))
        .agg(expr("sum(seen) AS total"), expr(f"{top_k_sql} AS top"))
        .selectExpr("total", "inline(top) AS (backup_id, requests)")
        .filter(f"requests >= total * {threshold}")
        .drop("total")
    )


def build_bloom_filter(history: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of all backup ids, with one row per block.

    All bits of an id fall in one block, so the filter is built with a group-by and probed with a
    join, and never has to fit on a single machine. Empty blocks are omitted, except for the last
    one, from which readers derive the block count.
    """
    last_block = history.count() // _IDS_PER_BLOCK
    sentinel = history.sparkSession.range(
        last_block, last_block + 1, numPartitions=1
    ).toDF("block")
    return (
        union_by_name(
            _with_bloom_bits(history.select("backup_id"), last_block + 1), sentinel
        )
        .groupBy("block")
        .agg(*(expr(f"bit_or(bits_{n}) AS word_{n}") for n in range(_BLOCK_WORDS)))
    )


def with_maybe_managed_flag(rows: DataFrame, bloom: DataFrame) -> DataFrame:
    """Add ``maybe_managed``, which is false only if the ``backup_id`` is not in the filter."""
    n_blocks = bloom.selectExpr("max(block) + 1").first()[0]
    all_bits_set = " AND ".join(
        f"word_{n} & bits_{n} = bits_{n}" for n in range(_BLOCK_WORDS)
    )
    probed = lookup_join(_with_bloom_bits(rows, n_blocks), bloom, "block")
    return probed.selectExpr(
        *rows.columns, f"({all_bits_set}) IS TRUE AS maybe_managed"
    )


def _with_bloom_bits(rows: DataFrame, n_blocks: int) -> DataFrame:
    def bit_mask_sql(n: int) -> str:
        return f"shiftleft(1L, int(shiftrightunsigned(xxhash64(1, backup_id), {6 * n}) & 63))"

    mask_exprs = (
        f"{bit_mask_sql(2 * n)} | {bit_mask_sql(2 * n + 1)} AS bits_{n}"
        for n in range(_BLOCK_WORDS)
    )
    return rows.selectExpr(
        "*", f"pmod(xxhash64(backup_id), {n_blocks:d}) AS block", *mask_exprs
    )
