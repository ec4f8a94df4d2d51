"""Sketches stay within their error bounds, and models beat a constant baseline on held-out runs."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pytest

from tests.fleets import (
    NOW,
    ago,
    make_call_event,
    generate_adversarial_fleet,
    write_input_tables,
)
from tests.support import index_by_key, run_sql, values
from volkeeper.operators import calls, learning, sketches
from volkeeper.plans import estimates
from volkeeper.schemas import CALLS
from volkeeper.sources.fleet import Tables
from volkeeper.sources.store import Store

SPLIT_TIME = NOW - estimates.HOLDOUT_PERIOD
MODELS = [
    (estimates.backup_duration_model, learning.DURATION_TARGET, "predicted_s"),
    (estimates.backup_failure_model, learning.FAILURE_TARGET, "risk"),
]


@pytest.fixture(params=["sample", "hostile", "empty"])
def data(request, sample):
    return (
        sample(0.1)
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )


def read_table_rows(data_dir, table):
    return run_sql(data_dir, f"FROM {table}").to_pylist()


def compute_expected_runs(data_dir):
    """Return each backup's first create call, with its first ``available`` and ``final`` polls."""
    events = sorted(
        read_table_rows(data_dir, CALLS), key=lambda c: (c["ts"], c["event_id"])
    )
    runs = {}
    for row in events:
        if row["kind"] == "create" and row["backup_id"] is not None:
            runs.setdefault(row["backup_id"], row)
    for row in events:
        run = runs.get(row["backup_id"])
        if run and row["kind"] == "status" and row["ts"] >= run["ts"]:
            if row["status"] not in (None, "creating"):
                run.setdefault("final", row)
            if row["status"] == "available":
                run.setdefault("available", row)
                run.setdefault("seconds", (row["ts"] - run["ts"]).total_seconds())
    return runs


def test_distinct_volumes(spark, data):
    volumes = defaultdict(list)
    for row in read_table_rows(data, "backup_data"):
        if row["backup_completed"] == 1 and row["project_id"] and row["volume_id"]:
            for project_id in (row["project_id"], None):
                volumes[project_id, row["created_at"].date()].append(row["volume_id"])
    rows = estimates.approx_protected_volumes(spark, data).collect()
    assert Counter((row.project_id, row.day) for row in rows) == Counter(volumes.keys())
    for row in rows:
        daily_volumes = [
            volumes.get((row.project_id, row.day - timedelta(n)), []) for n in range(7)
        ]
        assert (row.level, row.backups) == (
            "project" if row.project_id else "fleet",
            len(daily_volumes[0]),
        )
        assert row.volumes_day == pytest.approx(
            len(set(daily_volumes[0])), rel=0.05, abs=1
        )
        assert row.volumes_week == pytest.approx(
            len(set().union(*daily_volumes)), rel=0.05, abs=1
        )


def test_duration_quantiles(spark, data):
    volume_types = {
        row["volume_id"]: row["volume_type"]
        for row in read_table_rows(data, "cloud_volumes")
    }
    durations = defaultdict(list)
    for run in compute_expected_runs(data).values():
        if "seconds" in run:
            group = (
                volume_types.get(run["volume_id"]) or "unknown",
                bool(run["incremental"]),
            )
            durations[group].append(run["seconds"])
    rows = estimates.approx_duration_quantiles(spark, data).collect()
    assert len(rows) == len(durations)
    for row in rows:
        exact = sorted(durations[row.volume_type, row.incremental])
        assert row.backups == len(exact)
        for quantile, estimate in [
            (0.5, row.p50_s),
            (0.9, row.p90_s),
            (0.99, row.p99_s),
        ]:
            min_rank = max(math.floor((quantile - 0.005) * len(exact)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(exact) + 1), len(exact))
            assert exact[min_rank - 1] <= estimate <= exact[max_rank - 1]


def assert_hot_targets(spark, data_dir):
    counts = Counter(
        row["backup_id"] for row in read_table_rows(data_dir, "delete_requests")
    )
    del counts[None]
    managed_ids = {row["backup_id"] for row in read_table_rows(data_dir, "backup_data")}
    result_df = estimates.approx_hot_delete_targets(spark, data_dir)
    hot_targets = index_by_key(result_df, "backup_id", "requests", "managed")
    total = counts.total()
    assert hot_targets.keys() >= {
        backup_id for backup_id, count in counts.items() if count >= 0.002 * total
    }
    for backup_id, (estimate, managed) in hot_targets.items():
        assert counts[backup_id] >= 0.001 * total >= abs(estimate - counts[backup_id])
        assert managed == (backup_id in managed_ids)


def test_hot_targets(spark, data):
    assert_hot_targets(spark, data)


def test_hot_targets_when_cardinality_exceeds_sketch_capacity(spark, fleet):
    backup_ids = [f"rare{n}" for n in range(150_000)]
    backup_ids += [
        f"hot{frequency}" for frequency in range(100, 700, 10) for _ in range(frequency)
    ]
    random.Random(0).shuffle(backup_ids)
    requests = [
        {"request_id": n, "ts": NOW, "backup_id": backup_id}
        for n, backup_id in enumerate(backup_ids)
    ]
    assert_hot_targets(spark, fleet(delete_requests=requests))


def test_delete_screen_has_no_false_negatives_and_is_compact(spark, data, out):
    managed_ids = {row["backup_id"] for row in read_table_rows(data, "backup_data")}
    requests = {
        (row["backup_id"], row["request_id"])
        for row in read_table_rows(data, "delete_requests")
    }
    screened_df = estimates.approx_delete_screen(spark, data, out)
    request_counts = Counter(
        backup_id for backup_id, _ in requests if backup_id is not None
    )
    assert index_by_key(screened_df, "backup_id", "requests") == request_counts
    flagged_ids = set(values(screened_df.filter("maybe_managed"), "backup_id"))
    assert flagged_ids >= request_counts.keys() & managed_ids
    assert (
        len(flagged_ids - managed_ids)
        <= 0.01 * len(request_counts.keys() - managed_ids) + 3
    )
    stored_bytes = sum(file.stat().st_size for file in Path(out).rglob("*.parquet"))
    assert stored_bytes <= 4 * len(managed_ids) + 65_536
    saved_filter = Store(spark, out).read("history_filter")
    history_df = sketches.with_maybe_managed_flag(
        Tables(spark, data).history, saved_filter
    )
    assert history_df.filter("NOT maybe_managed").isEmpty()


def test_duration_model_beats_median_baseline(spark, sample):
    runs = compute_expected_runs(sample(0.1))
    predictions_df = estimates.backup_duration_model(spark, sample(0.1))
    expected = {
        backup_id: run.get("seconds")
        for backup_id, run in runs.items()
        if run["ts"] >= SPLIT_TIME
    }
    assert index_by_key(predictions_df, "backup_id", "actual_s") == expected
    completed_runs = [run for run in runs.values() if "seconds" in run]
    median = statistics.median(
        run["seconds"] for run in completed_runs if run["available"]["ts"] < SPLIT_TIME
    )
    labeled_rows = predictions_df.filter("actual_s IS NOT NULL").collect()
    model_error = sum(abs(row.predicted_s - row.actual_s) for row in labeled_rows)
    assert model_error <= 0.85 * sum(abs(median - row.actual_s) for row in labeled_rows)


def test_failure_model_meets_auc_threshold(spark, sample):
    scored_df = estimates.backup_failure_model(spark, sample(0.1))
    assert index_by_key(scored_df, "backup_id", "failed") == {
        backup_id: run["final"]["status"] == "error" if "final" in run else None
        for backup_id, run in compute_expected_runs(sample(0.1)).items()
        if run["ts"] >= SPLIT_TIME
    }
    failure_risks = values(scored_df.filter("failed"), "risk")
    success_risks = values(scored_df.filter("NOT failed"), "risk")
    u_statistic = (
        sum(
            bisect_left(success_risks, risk) + bisect_right(success_risks, risk)
            for risk in failure_risks
        )
        / 2
    )
    assert u_statistic / (len(failure_risks) * len(success_risks)) >= 0.7


@pytest.mark.parametrize(("job", "target", "column"), MODELS)
def test_saved_model_reproduces_predictions_without_holdout_leakage(
    spark, hostile, tmp_path, out, job, target, column
):
    predictions = index_by_key(job(spark, hostile, out), "backup_id", column)
    assert all(
        0 < value < (1 if column == "risk" else math.inf)
        for value in predictions.values()
    )

    tables = Tables(spark, hostile)
    runs = learning.build_training_examples(
        calls.build_backup_runs(tables.calls), tables.volumes
    )
    model = learning.RunModel.load(spark, target, out)
    reloaded_predictions = index_by_key(model.predict(runs), "backup_id", "estimate")
    assert {
        backup_id: reloaded_predictions[backup_id] for backup_id in predictions
    } == pytest.approx(predictions)

    masked_tables = generate_adversarial_fleet(seed=1)
    masked_tables[CALLS] = [
        row
        for row in masked_tables[CALLS]
        if row["ts"] < SPLIT_TIME or row["kind"] == "create"
    ]
    without_outcomes = job(
        spark, write_input_tables(tmp_path / "blind", **masked_tables)
    )
    assert index_by_key(without_outcomes, "backup_id", column) == pytest.approx(
        predictions
    )


@pytest.mark.parametrize("past_runs", [0, 1, 3])
@pytest.mark.parametrize(("job", "target", "column"), MODELS)
def test_models_handle_little_or_no_training_data(
    spark, fleet, job, target, column, past_runs
):
    events = [make_call_event(0, "create", ago(hours=1), backup_id="today")]
    for n in range(1, past_runs + 1):
        events.append(make_call_event(2 * n, "create", ago(days=2), backup_id=f"b{n}"))
        events.append(
            make_call_event(
                2 * n + 1, "status", ago(days=2), backup_id=f"b{n}", status="available"
            )
        )
    (value,) = values(job(spark, fleet(backup_calls=events)), column)
    assert (
        0 <= value <= 1 if target is learning.FAILURE_TARGET else 0 < value < math.inf
    )
