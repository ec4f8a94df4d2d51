"""Jobs with approximate results: sketches of large tables and predictive models of backup runs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from volkeeper.functions.times import timestamp_sql
from volkeeper.operators import calls, learning, permission, sketches
from volkeeper.session import new_scratch_path, written
from volkeeper.settings import DEFAULT_NOW
from volkeeper.sources.fleet import Tables, begin_job

# Models are trained on data available before this period and score the backups started during it.
HOLDOUT_PERIOD = timedelta(days=1)


def approx_protected_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct volumes backed up per day and week, by project and fleet-wide."""
    return sketches.estimate_daily_distinct_volumes(Tables(spark, data_dir).history)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration quantiles of successful backups by volume type and mode, to set a timeout."""
    tables = Tables(spark, data_dir)
    return sketches.estimate_duration_quantiles(
        calls.build_backup_runs(tables.calls), tables.volumes
    )


def approx_hot_delete_targets(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find backups targeted by at least ``share`` of delete requests, a sign of stuck scripts."""
    tables = Tables(spark, data_dir)
    frequent_ids = written(sketches.find_frequent_ids(tables.delete_requests, share))
    return permission.with_managed_flag(
        frequent_ids, tables.keyed_history.matching(frequent_ids, "backup_id")
    )


def approx_delete_screen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Prefilter delete requests with a Bloom filter, so unmanaged backups rarely need a lookup.

    The filter is stored for reuse in the ``history_filter`` table.
    """
    tables, change = begin_job(spark, data_dir, out_dir, "approx_delete_screen")
    bloom_filter = change.record(
        "history_filter", sketches.build_bloom_filter(tables.history)
    )
    change.commit()
    request_counts = (
        tables.delete_requests.filter("backup_id IS NOT NULL")
        .groupBy("backup_id")
        .agg(expr("count(DISTINCT request_id) AS requests"))
    )
    return sketches.with_maybe_managed_flag(request_counts, bloom_filter)


def backup_duration_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Train and save a backup duration model; predict durations for the last day's backups."""
    predictions = _train_and_predict(
        learning.DURATION_TARGET, Tables(spark, data_dir), model_dir, now
    )
    return predictions.selectExpr("backup_id", "actual_s", "estimate AS predicted_s")


def backup_failure_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Train and save a backup failure model; score the failure risk of the last day's backups."""
    predictions = _train_and_predict(
        learning.FAILURE_TARGET, Tables(spark, data_dir), model_dir, now
    )
    return predictions.selectExpr("backup_id", "failed", "estimate AS risk")


def _train_and_predict(
    target: learning.PredictionTarget,
    tables: Tables,
    model_dir: str | None,
    now: datetime,
) -> DataFrame:
    training_cutoff = now - HOLDOUT_PERIOD
    examples = written(
        learning.build_training_examples(
            calls.build_backup_runs(tables.calls), tables.volumes
        )
    )
    model = learning.RunModel.fit(target, examples, training_cutoff)
    model.save(model_dir or new_scratch_path(tables.spark, "model"))
    return model.predict(
        examples.filter(f"started_at >= {timestamp_sql(training_cutoff)}")
    )
