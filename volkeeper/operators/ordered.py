"""Skew-tolerant running sums, maxima and lag/lead over ordered groups of any size.

A plain window processes a whole group in one task, which fails when one volume, server or project
holds a large share of a table. :class:`OrderedGroups` range-partitions such groups into slices of
consecutive rows, evaluates the window within each slice, and merges in the aggregate of the
preceding slices. Small groups are not split. Only the rows of large groups are materialized and
read again, to compute per-slice aggregates.

Slice boundaries are chosen from a sample. Sampling affects only how the work is distributed: every
row is processed, and the result does not depend on the boundaries.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit

from volkeeper.operators.keyed import lookup_join
from volkeeper.session import checkpoint_df, written

SLICE_ROWS_CONF = "spark.volkeeper.sliceRows"
DEFAULT_SLICE_ROWS = 25_000
SLICE = "_slice"

# The slice size grows once a table would need more slices than this. That limits the sample and the
# broadcast boundaries and slice aggregates to some tens of megabytes, regardless of table size.
_MAX_SLICES = 262_144
_SAMPLES_PER_SLICE = 32
# Each task gets a disjoint ID range for its large groups, as does each group for its slices. Group
# IDs are checkpointed with the boundaries, so they are stable across task retries.
_GROUP_NUMBER_STRIDE = 4 * _MAX_SLICES
_GROUP_NUMBER = f"spark_partition_id() * {_GROUP_NUMBER_STRIDE}L + monotonically_increasing_id() % {_GROUP_NUMBER_STRIDE}"
# A table that fits in this many slices is too small to be worth splitting.
_SMALL_TABLE_SLICES = 8


def rows_per_slice(spark: SparkSession, row_count: int) -> int:
    """Return the target number of rows per slice for a table of ``row_count`` rows."""
    configured_rows = int(spark.conf.get(SLICE_ROWS_CONF, str(DEFAULT_SLICE_ROWS)))
    return max(configured_rows, row_count // _MAX_SLICES)


@dataclass(frozen=True)
class RunningAggregate(ABC):
    """A cumulative aggregate over an ordered group. Null values are ignored.

    Attributes:
        value: SQL expression to aggregate.
        backward: accumulate from the group's last row instead of its first.
        inclusive: whether the window frame includes the current row.
    """

    value: str
    backward: bool = False
    inclusive: bool = True

    @abstractmethod
    def aggregate(self, order: Sequence[str]) -> str:
        """Return a SQL aggregate whose result does not depend on input row order."""

    @abstractmethod
    def merge(self, current: str, carried: str) -> str:
        """Return SQL that merges the current slice's result with that of the preceding slices."""

    def over(self, keys: Sequence[str], order: Sequence[str]) -> str:
        """Return the SQL window expression."""
        direction = " DESC" if self.backward else ""
        frame_end = "CURRENT ROW" if self.inclusive else "1 PRECEDING"
        return f"""
            {self.aggregate(order)} OVER (
                PARTITION BY {", ".join(keys)}
                ORDER BY {", ".join(name + direction for name in order)}
                ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"""


class Total(RunningAggregate):
    """Cumulative sum, 0 before the first value. ``Total("1")`` gives row numbers."""

    def aggregate(self, order: Sequence[str]) -> str:
        return f"sum({self.value})"

    def merge(self, current: str, carried: str) -> str:
        return f"{current} + coalesce({carried}, 0)"

    def over(self, keys: Sequence[str], order: Sequence[str]) -> str:
        return f"coalesce({super().over(keys, order)}, 0)"


class Greatest(RunningAggregate):
    """Cumulative maximum."""

    def aggregate(self, order: Sequence[str]) -> str:
        return f"max({self.value})"

    def merge(self, current: str, carried: str) -> str:
        return f"greatest({current}, {carried})"


class Nearest(RunningAggregate):
    """Last non-null value. With ``inclusive=False`` this is a lag, or a lead if ``backward``.

    Unlike the other aggregates, it needs no additional sort to run backward.
    """

    def aggregate(self, order: Sequence[str]) -> str:
        sort_key = f"IF(({self.value}) IS NULL, NULL, struct({', '.join(order)}))"
        return f"{'min_by' if self.backward else 'max_by'}({self.value}, {sort_key})"

    def merge(self, current: str, carried: str) -> str:
        return f"coalesce({current}, {carried})"

    def over(self, keys: Sequence[str], order: Sequence[str]) -> str:
        lag_or_lead = f"""
            {"lead" if self.backward else "lag"}({self.value}) IGNORE NULLS
            OVER (PARTITION BY {", ".join(keys)} ORDER BY {", ".join(order)})"""
        return self.merge(self.value, lag_or_lead) if self.inclusive else lag_or_lead


class OrderedGroups:
    """A window partitioned by ``key`` and sorted ascending by ``order``. Null keys form one group.

    ``table`` is counted, unless ``n_rows`` is given, and sampled if it is large, so it should be
    materialized and unfiltered. The rows passed to :meth:`scan` may be any subset of it, joined to
    other data. ``order`` must be unique among the scanned rows of each group. For example, to
    number each volume's backups and find the next one::

        volumes = OrderedGroups(history, "volume_id", "created_at", "id")
        next_backup = Nearest("backup_id", backward=True, inclusive=False)
        volumes.scan(history, {"number": Total("1"), "next_id": next_backup})
    """

    def __init__(
        self, table: DataFrame, key: str, *order: str, n_rows: int | None = None
    ):
        self.key = key
        self.order = order
        self.row_count = table.count() if n_rows is None else n_rows
        self.slice_rows = rows_per_slice(table.sparkSession, self.row_count)
        self._place = f"struct({', '.join(order)})"
        self._cuts, self._most_cuts = self._choose_cuts(table)

    def scan(
        self,
        rows: DataFrame,
        *passes: Mapping[str, RunningAggregate],
        joined: bool = False,
    ) -> DataFrame:
        """Add a column per running aggregate. A pass may reference columns from earlier passes.

        If there are large groups, ``rows`` is read twice. Set ``joined`` to materialize it first,
        so that an upstream join is computed only once.
        """
        if not self._most_cuts:
            return self._whole_groups(rows, passes)
        rows = written(rows) if joined else rows
        large_df = self._with_slice(rows, "inner")
        for columns in passes:
            large_df = written(large_df)
            carried_df = broadcast(self._carried(large_df, columns))
            large_df = _merge_slice_aggregates(
                self._windowed(large_df, [SLICE], columns), carried_df, columns
            )
        large_keys_df = broadcast(self._cuts.select(self.key))
        small_df = lookup_join(rows, large_keys_df, self.key, "anti", nulls_match=True)
        return self._whole_groups(small_df, passes).unionByName(large_df.drop(SLICE))

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add a slice ID column, which is null for rows in small groups."""
        if not self._most_cuts:
            return rows.withColumn(SLICE, lit(None).cast("bigint"))
        return self._with_slice(rows, "left")

    def _choose_cuts(self, table: DataFrame) -> tuple[DataFrame | None, int]:
        """Return each large group's ID and sorted boundaries, and the maximum boundary count."""
        if self.row_count <= _SMALL_TABLE_SLICES * self.slice_rows:
            return None, 0
        stride = min(_SAMPLES_PER_SLICE, self.slice_rows)
        boundaries_df = checkpoint_df(
            table.selectExpr(self.key, f"{self._place} AS place")
            .sample(stride / self.slice_rows, seed=0)
            .selectExpr(
                "*",
                f"row_number() OVER (PARTITION BY {self.key} ORDER BY place) AS rank",
            )
            .filter(f"rank % {stride} = 0")
            .groupBy(self.key)
            .agg(expr("sort_array(collect_list(place)) AS _cuts"))
            .withColumn("_group", expr(_GROUP_NUMBER))
        )
        return (
            boundaries_df,
            boundaries_df.selectExpr("coalesce(max(size(_cuts)), 0)").first()[0],
        )

    def _with_slice(self, rows: DataFrame, how: str) -> DataFrame:
        rows = lookup_join(rows, broadcast(self._cuts), self.key, how, nulls_match=True)
        rows = rows.selectExpr("*", f"{self._place} AS _place", "0 AS _passed")
        # Binary search over the group's boundaries, unrolled so that it stays in codegen.
        for bit in reversed(range(self._most_cuts.bit_length())):
            is_past_boundary = f"get(_cuts, _passed + {2**bit - 1}) < _place"
            rows = rows.withColumn(
                "_passed", expr(f"_passed + IF({is_past_boundary}, {2**bit}, 0)")
            )
        slice_id = expr(f"_group * {_GROUP_NUMBER_STRIDE} + _passed")
        return rows.withColumn(SLICE, slice_id).drop(
            "_group", "_cuts", "_place", "_passed"
        )

    def _whole_groups(
        self, rows: DataFrame, passes: Sequence[Mapping[str, RunningAggregate]]
    ) -> DataFrame:
        for columns in passes:
            rows = self._windowed(rows, [self.key], columns)
        return rows

    def _windowed(
        self, rows: DataFrame, keys: list[str], columns: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        return rows.withColumns(
            {name: expr(agg.over(keys, self.order)) for name, agg in columns.items()}
        )

    def _carried(
        self, sliced: DataFrame, columns: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Return, for each slice, the aggregates of the preceding slices in its group."""
        slice_aggs_df = sliced.groupBy(SLICE).agg(
            *(
                expr(f"{agg.aggregate(self.order)} AS _{name}")
                for name, agg in columns.items()
            )
        )
        group_id = f"{SLICE} DIV {_GROUP_NUMBER_STRIDE}"
        carried_exprs = (
            replace(agg, value=f"_{name}", inclusive=False).over([group_id], [SLICE])
            + f" AS _{name}_carried"
            for name, agg in columns.items()
        )
        return slice_aggs_df.selectExpr(SLICE, *carried_exprs)


class SmallGroups(OrderedGroups):
    """Groups known to fit in one task, which need no counting, sampling or splitting.

    Input that is already partitioned by the key is not shuffled.
    """

    def __init__(self, key: str, *order: str):
        self.key = key
        self.order = order
        self._cuts, self._most_cuts = None, 0


# Takes the ordering columns and returns OrderedGroups for a table and key bound by the caller.
OrderedGroupsFactory = Callable[..., OrderedGroups]


def _merge_slice_aggregates(
    windowed_df: DataFrame, carried: DataFrame, columns: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Merge the running aggregates within each slice with those carried from preceding slices."""
    merged_columns = {
        name: expr(agg.merge(name, f"_{name}_carried")) for name, agg in columns.items()
    }
    merged_df = windowed_df.join(carried, SLICE, "left").withColumns(merged_columns)
    return merged_df.drop(*(f"_{name}_carried" for name in columns))
