"""Filtering, sorting and pagination of the service's tables."""

from __future__ import annotations

import operator
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    row_number,
)

from volkeeper.functions.times import timestamp_literal
from volkeeper.operators.keyed import lookup_join
from volkeeper.operators.ordered import OrderedGroups, Total
from volkeeper.schemas import HISTORY, QUEUE, REPORT_TIMES

# The fields that each table can be filtered by.
FILTER_FIELDS = {
    HISTORY: {
        "backup_id",
        "project_id",
        "volume_id",
        "instance_id",
        "backup_completed",
        "created_at",
    },
    QUEUE: {
        "backup_id",
        "project_id",
        "volume_id",
        "instance_id",
        "backup_status",
        "created_at",
    },
    REPORT_TIMES: {"sender", "created_at"},
}

# Supported operator suffixes in `<field>__<operator>` filter keys.
_COMPARISONS = {
    "eq": operator.eq,
    "neq": operator.ne,
    "gt": operator.gt,
    "gte": operator.ge,
    "lt": operator.lt,
    "lte": operator.le,
}


def apply_filters(
    df: DataFrame, table_name: str, filters: Mapping[str, object] | None
) -> DataFrame:
    """Keep the rows that match all ``filters``, such as ``{"created_at__gt": "2024-03-01"}``.

    ``None`` with ``eq`` or ``neq`` tests for null. Timestamps may be ISO 8601 strings. Fields that
    the table cannot be filtered by are ignored; an unknown operator raises ``ValueError``.
    """
    for filter_key, value in (filters or {}).items():
        col_name, _, op = filter_key.partition("__")
        op = op or "eq"
        if op not in _COMPARISONS:
            raise ValueError(
                f"{filter_key!r}: the comparison must be one of {', '.join(_COMPARISONS)}"
            )
        if col_name in FILTER_FIELDS[table_name]:
            df = df.filter(_build_comparison(df, col_name, op, value))
    return df


def _build_comparison(df: DataFrame, col_name: str, op: str, value: object) -> Column:
    if value is None:
        return {"eq": isnull(col_name), "neq": isnotnull(col_name)}.get(op, lit(False))
    is_timestamp = dict(df.dtypes)[col_name] == "timestamp_ntz"
    return _COMPARISONS[op](
        col(col_name), timestamp_literal(value) if is_timestamp else value
    )


def page(
    df: DataFrame,
    page_size: int,
    sort_key: str | None = None,
    descending: bool = False,
    marker: Row | Mapping[str, object] | None = None,
) -> DataFrame:
    """Return the first ``page_size`` rows, after ``marker`` if given, with a 1-based ``position``.

    Ties are broken by ``id`` in the same direction, and nulls sort lowest. The marker is pushed
    down as a scan filter (keyset pagination), so later pages cost no more than the first.
    """
    sort_keys = list(dict.fromkeys([sort_key or "id", "id"]))
    if marker is not None:
        df = df.filter(_is_after_marker(df, sort_keys[0], descending, marker))
    order_by = [desc(key) if descending else asc(key) for key in sort_keys]
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(page_size).withColumn("position", position)


def _is_after_marker(
    df: DataFrame, key: str, descending: bool, marker: Row | Mapping
) -> Column:
    op = "lt" if descending else "gt"
    after_by_id = _build_comparison(df, key, "eq", marker[key]) & _build_comparison(
        df, "id", op, marker["id"]
    )
    if marker[key] is None:
        return after_by_id if descending else after_by_id | isnotnull(key)
    after_by_key = _build_comparison(df, key, op, marker[key])
    return (
        after_by_id | after_by_key | isnull(key)
        if descending
        else after_by_id | after_by_key
    )


def paginate_by_project(history: DataFrame, page_size: int) -> DataFrame:
    """Add each row's ``page`` within its project, newest first, and its ``position`` on that page."""
    return (
        OrderedGroups(history, "project_id", "created_at", "id")
        .scan(history, {"newer": Total("1", backward=True, inclusive=False)})
        .selectExpr(
            "* EXCEPT (newer)",
            f"newer DIV {page_size:d} + 1 AS page",
            f"int(newer % {page_size:d}) + 1 AS position",
        )
    )


def build_page_index(paginated: DataFrame) -> DataFrame:
    """Return one row per page of :func:`paginate_by_project`, with the marker for the next page."""
    pages = paginated.groupBy("project_id", "page").agg(
        expr("int(count(*)) AS row_count"),
        expr("min_by(id, position) AS first_id"),
        expr("max_by(id, position) AS marker_id"),
        expr("max(created_at) AS newest"),
        expr("min(created_at) AS oldest"),
    )
    pages_with_next = paginated.filter("position = 1 AND page > 1").selectExpr(
        "project_id", "page - 1 AS page", "true AS has_next"
    )
    page_index = lookup_join(
        pages, pages_with_next, ["project_id", "page"], nulls_match=True
    )
    return page_index.fillna(False, "has_next")
