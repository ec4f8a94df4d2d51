"""Writes that collect metrics as they run, so no extra Spark job has to count or scan the rows."""

from __future__ import annotations

import time
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from volkeeper.session import written

# Candidate id columns, in order of precedence.
_ID_COLUMNS = ("id", "request_id", "event_id")
# Timeout for observed metrics. They arrive as an event, which an overloaded Spark driver may drop.
PATIENCE_SECONDS = 20
# The stored data is mostly random ids as strings, which Snappy fails to compress.
COMPRESSION = "zstd"


class WriteMetrics(NamedTuple):
    """The number of rows written, and their id range if they have an id column."""

    rows: int
    lowest_id: int | None = None
    highest_id: int | None = None


class FilteredWrite(NamedTuple):
    """A materialized subset of a table's rows, with metrics for the unfiltered table."""

    rows: DataFrame
    whole: WriteMetrics


def find_id_column(columns: Mapping[str, str]) -> str | None:
    """Return the id column, if any, given a mapping of column names to types."""
    return next((name for name in _ID_COLUMNS if columns.get(name) == "bigint"), None)


def write_with_metrics(
    rows: DataFrame,
    path: str,
    options: Mapping[str, str] | None = None,
    by: str | None = None,
) -> WriteMetrics:
    """Write Parquet to a new directory, optionally partitioned ``by`` a column, and return metrics.

    The write tasks compute the metrics. The output is read back only if the observation is lost.
    """
    metric_exprs = _build_metric_exprs(rows)
    observation = Observation()
    observed_df = rows.observe(observation, *map(expr, metric_exprs))
    observed_df.write.options(**options or {}).parquet(
        path, partitionBy=by, compression=COMPRESSION
    )
    if _wait_for_observation(observation):
        return WriteMetrics(*observation.get.values())
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return WriteMetrics(*written_df.selectExpr(*metric_exprs).first())


def write_filtered(rows: DataFrame, condition: str) -> FilteredWrite:
    """Materialize the rows matching a condition, and collect metrics on all rows in one pass."""
    metric_exprs = _build_metric_exprs(rows)
    observation = Observation()
    filtered_df = written(
        rows.observe(observation, *map(expr, metric_exprs)).filter(condition)
    )
    metrics = (
        observation.get.values()
        if _wait_for_observation(observation)
        else rows.selectExpr(*metric_exprs).first()
    )
    return FilteredWrite(filtered_df, WriteMetrics(*metrics))


def _build_metric_exprs(rows: DataFrame) -> list[str]:
    id_column = find_id_column(dict(rows.dtypes))
    return ["count(1)", *(f"{agg}({id_column})" for agg in ("min", "max") if id_column)]


def _wait_for_observation(observation: Observation) -> bool:
    future = observation._jo.future()
    deadline = time.monotonic() + PATIENCE_SECONDS
    while time.monotonic() < deadline:
        if future.isCompleted():
            return observation._jo.getRow().size() > 0
        time.sleep(0.002)
    return False
