"""Keyed access to the history: bucketed, sorted tables in Spark's catalog, plus later changes.

:func:`cluster` rewrites the history once by volume and once by backup::

    tables/backup_data/<random>/layout.json          row count and bucket count
    tables/backup_data/<random>/KEY/buckets/         one sorted file per bucket of the key
    tables/backup_data/<random>/KEY/slices/          keys that are null or too skewed for a bucket

The files clustered by volume become the history's first part, so every job reads them like any
other part. Appends and deletes work as before. :class:`History` merges these changes on read, so
its results always reflect the version it was opened on, whether or not that is clustered.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from volkeeper.operators import colocated
from volkeeper.operators.keyed import (
    MAX_PROBED_KEYS,
    build_pushdown_filter,
    lookup_join,
    probe,
    filter_by_keys,
    union_by_name,
)
from volkeeper.operators.ordered import (
    OrderedGroups,
    OrderedGroupsFactory,
    SmallGroups,
    rows_per_slice,
)
from volkeeper.schemas import HISTORY, to_ddl
from volkeeper.session import run_concurrently, written
from volkeeper.sources.observed import COMPRESSION, write_with_metrics
from volkeeper.sources.store import REMOVAL_KEYS, Change, Store, StoredTable, Version

KEYS = ("volume_id", "backup_id")
# A single task sorts a bucket whenever it is written or joined, so its rows must fit in that task's
# memory. This is the target in-memory size. The maximum bucket count is Spark's own limit.
BUCKET_BYTES = 64 << 20
_FEWEST_BUCKETS, _MOST_BUCKETS = 8, 100_000
# Recluster once the changed rows reach both this count and this fraction of the clustered rows.
STALE_ROWS = 500_000
STALE_SHARE = 1 / 16
# Skew detection uses hash bins whose average row count is the skew threshold over this factor.
_BIN_SAFETY_FACTOR = 4

_FIRST_PART_GLOB = "/volume_id/*"
_LAYOUT_FILE = "layout.json"

Operator = Callable[[DataFrame, OrderedGroupsFactory], DataFrame]


@dataclass(frozen=True)
class Layout:
    """The location and size of a clustered history, and the key columns that have slices."""

    folder: str
    rows: int
    buckets: int
    sliced: list[str]

    def table_name(self, key: str) -> str:
        """Return the catalog name of the table bucketed by ``key``."""
        return f"history_by_{key}_{self.folder.rpartition('/')[2]}"


def cluster(change: Change, buckets: int | None = None) -> None:
    """Rewrite the history in ``change`` as bucketed tables. ``buckets`` defaults based on size."""
    store = change.store
    history_df = change.read(HISTORY)
    n_rows, n_bytes, highest_id = _compute_size_stats(history_df)
    change.note_highest_id(HISTORY, highest_id)
    skewed_keys_df = _find_skewed_keys(history_df, n_rows)
    buckets = buckets or min(
        max(n_bytes // BUCKET_BYTES + 1, _FEWEST_BUCKETS), _MOST_BUCKETS
    )
    layout = Layout(f"tables/{HISTORY}/{uuid.uuid4().hex}", n_rows, buckets, [])

    def write_clustered(key: str) -> None:
        key_dir = store.folder.path(f"{layout.folder}/{key}")
        unskewed_df, skewed_df = _split_by_skew(history_df, key, skewed_keys_df)
        writer = (
            unskewed_df.repartition(buckets, key)
            .write.bucketBy(buckets, key)
            .sortBy(key, "id")
        )
        options = {"path": f"{key_dir}/buckets", "compression": COMPRESSION}
        writer.saveAsTable(layout.table_name(key), "parquet", **options)
        # A global sort reads its input twice, so materialize the skewed rows first.
        if write_with_metrics(
            written(skewed_df).orderBy(key, "id"), f"{key_dir}/slices"
        ).rows:
            layout.sliced.append(key)

    run_concurrently(store.spark, (partial(write_clustered, key) for key in KEYS))
    metadata = {"rows": n_rows, "buckets": buckets, "sliced": sorted(layout.sliced)}
    store.folder.write(f"{layout.folder}/{_LAYOUT_FILE}", json.dumps(metadata).encode())
    change.version.tables[HISTORY] = StoredTable(
        dict(history_df.dtypes), [layout.folder + _FIRST_PART_GLOB]
    )


class History:
    """A reader for one version of the history that avoids shuffling its buckets, if it has any."""

    def __init__(self, store: Store, version: Version):
        self._store = store
        self._table = version.table(HISTORY)

    @cached_property
    def layout(self) -> Layout | None:
        """The clustering layout, or ``None`` if the history is not clustered."""
        if not self._table.parts or not self._table.parts[0].endswith(_FIRST_PART_GLOB):
            return None
        folder = self._table.parts[0].removesuffix(_FIRST_PART_GLOB)
        return Layout(
            folder,
            **json.loads(self._store.folder.read_text(f"{folder}/{_LAYOUT_FILE}")),
        )

    @cached_property
    def rows(self) -> DataFrame:
        """All rows, with no guaranteed partitioning or order."""
        return self._store.rows_of(self._table)

    def is_stale(self) -> bool:
        """Return whether enough rows have changed since the last clustering to recluster."""
        n_clustered_rows, n_clustered_parts = (
            (self.layout.rows, 1) if self.layout else (0, 0)
        )
        table = self._table
        appended_df = self._store.read_folders(
            table.parts[n_clustered_parts:] + table.patches, table.columns
        )
        return appended_df.count() + table.removed >= max(
            STALE_ROWS, STALE_SHARE * n_clustered_rows
        )

    def matching(
        self, keys_df: DataFrame, key: str, often_few: bool = False
    ) -> DataFrame:
        """Return the rows whose ``volume_id`` or ``backup_id`` is in the materialized ``keys_df``.

        A small key set is pushed down, so only the bucket pages that may contain it are read. A
        large one is shuffled to match the buckets and joined there. An unbucketed history is
        scanned; with ``often_few``, the keys are counted first in case row groups can be skipped.
        """
        if not self.layout:
            key_filter = (
                probe(keys_df, key)
                if often_few
                else lambda rows: filter_by_keys(rows, keys_df, key)
            )
            return key_filter(self.rows)
        if (pushdown_filter := build_pushdown_filter(keys_df, key)) is not None:
            return union_by_name(
                self._loose(key).filter(pushdown_filter),
                self._buckets(key, pushdown_filter),
            )
        # If the keys had more partitions than there are buckets, Spark would shuffle the buckets.
        distinct_keys_df = (
            keys_df.select(key).distinct().repartition(self.layout.buckets, key)
        )
        matched_df = self._buckets(key).join(distinct_keys_df, key, "semi")
        return union_by_name(filter_by_keys(self._loose(key), keys_df, key), matched_df)

    def overflow(self, keys_df: DataFrame, key: str) -> DataFrame:
        """Return the stored rows needed to detect which keys in ``keys_df`` are skewed.

        ``keys_df`` must be materialized and unique by key. A key has at most half a slice of rows
        in its bucket, so only unbucketed rows are read. The result includes deleted rows, and rows
        of other keys if ``keys_df`` is too large to push down.
        """
        table = self._table
        pushdown_filter = build_pushdown_filter(keys_df.limit(MAX_PROBED_KEYS + 1), key)
        parts = self._slices(key) + table.parts[1:] if self.layout else table.parts
        df = self._store.read_folders(parts + table.patches, table.columns)
        return (
            df.dropna(subset=key)
            if pushdown_filter is None
            else df.filter(pushdown_filter)
        )

    def of_volumes(self, volumes: DataFrame) -> DataFrame:
        """Like :meth:`matching`, but add the columns of the materialized, unique ``volumes``."""
        key = "volume_id"
        if not self.layout:
            return lookup_join(self.rows, volumes, key, "inner")
        pushdown_filter = build_pushdown_filter(volumes, key)
        predicate = lit(True) if pushdown_filter is None else pushdown_filter
        unbucketed_df = lookup_join(
            self._loose(key).filter(predicate), volumes, key, "inner"
        )
        return union_by_name(
            unbucketed_df, self._buckets(key, predicate).join(volumes, key)
        )

    def parts_by_volume(self) -> list[DataFrame]:
        """Return all rows, split into parts for rules that can aggregate each part separately.

        The buckets form one part, which is already partitioned by volume.
        """
        key = "volume_id"
        return [self._buckets(key), self._loose(key)] if self.layout else [self.rows]

    def with_servers(self, servers_df: DataFrame) -> DataFrame:
        """Return all rows joined to ``servers_df``, which must have one row per server."""
        *bucketed_dfs, unbucketed_df = self.parts_by_volume()
        joined_dfs = (
            colocated.lookup_colocated(
                part, servers_df, _select_volume_instance_pairs(part)
            )
            for part in bucketed_dfs
        )
        return union_by_name(
            *joined_dfs, lookup_join(unbucketed_df, servers_df, "instance_id")
        )

    def per_volume(
        self, operator: Operator, servers_df: DataFrame | None = None
    ) -> DataFrame:
        """Apply an operator that processes each volume independently.

        The operator receives all rows of each volume, optionally joined as in :meth:`with_servers`,
        and a factory for ordered groups. Bucketed volumes are not shuffled; their new rows are
        colocated with them. Skewed and new volumes are processed in a separate call.
        """
        key = "volume_id"
        remaining_df = self.rows
        results = []
        if self.layout:
            parts = self.parts_by_volume()
            df, remaining_df = colocated.colocate_by_key(*parts, key)
            if servers_df is not None:
                df = colocated.lookup_colocated(
                    df, servers_df, _select_volume_instance_pairs(*parts)
                )
            results.append(operator(df, partial(SmallGroups, key)))
        df = (
            remaining_df
            if servers_df is None
            else lookup_join(remaining_df, servers_df, "instance_id")
        )
        return union_by_name(
            *results, operator(df, partial(OrderedGroups, remaining_df, key))
        )

    def _buckets(self, key: str, predicate: Column | str = "true") -> DataFrame:
        """Read the table bucketed by ``key``, excluding deleted and patched rows.

        The table is external, so any session can register it. Deleted rows are joined on the key,
        with the id compared only in a non-equi condition. If the id were a second join key, Spark
        would shuffle the buckets by both.
        """
        spark = self._store.spark
        read_folders = self._store.read_folders
        table = self._table
        name = self.layout.table_name(key)
        path = self._store.folder.path(self.layout.folder)
        location = f"{path}/{key}/buckets".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {name} ({to_ddl(table.columns)}) USING parquet
            CLUSTERED BY ({key}) SORTED BY ({key}, id) INTO {self.layout.buckets} BUCKETS
            LOCATION '{location}'""")
        df = spark.table(name).filter(predicate)
        if table.removals:
            sliced_df = read_folders(self._slices(key), REMOVAL_KEYS).filter(predicate)
            deleted_df = read_folders(table.removals, REMOVAL_KEYS).join(
                sliced_df, [key, "id"], "anti"
            )
            deleted_df = deleted_df.selectExpr(f"{key} AS gone_key", "id AS gone_id")
            df = df.join(
                deleted_df, expr(f"{key} = gone_key AND id ^ gone_id = 0"), "anti"
            )
        if table.patches:
            df = df.join(read_folders(table.patches, table.columns), table.key, "anti")
        return df.select(*table.columns)

    def _slices(self, key: str) -> list[str]:
        return (
            [f"{self.layout.folder}/{key}/slices"] if key in self.layout.sliced else []
        )

    def _loose(self, key: str) -> DataFrame:
        """Read the unbucketed rows for ``key``: its slices, and all appended or patched rows."""
        parts = self._slices(key) + self._table.parts[1:]
        return self._store.rows_of(replace(self._table, parts=parts))


def _select_volume_instance_pairs(*parts: DataFrame) -> DataFrame:
    return union_by_name(*parts).select("volume_id", "instance_id")


def _compute_size_stats(rows: DataFrame) -> tuple[int, int, int | None]:
    """Return the row count, the estimated in-memory size in bytes, and the highest id."""
    length_exprs = (
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in rows.dtypes
        if dtype == "string"
    )
    row_size_expr = " + ".join([f"{8 * len(rows.columns)}L", *length_exprs])
    return tuple(
        rows.selectExpr(
            "count(*)", f"coalesce(sum({row_size_expr}), 0)", "max(id)"
        ).first()
    )


def _find_skewed_keys(rows: DataFrame, n_rows: int) -> DataFrame:
    """Return the ``name`` and ``value`` of each key that is null or has over half a slice of rows.

    The slice size grows with the table, which bounds the number of such keys. Rows are first
    counted per hash bin, and exact counts are computed only in bins large enough to contain one.
    """
    skew_threshold = rows_per_slice(rows.sparkSession, n_rows) // 2
    n_bins = _BIN_SAFETY_FACTOR * n_rows // max(skew_threshold, 1) + 1
    stack_args = ", ".join(f"'{key}', {key}" for key in KEYS)
    keys_df = rows.selectExpr(f"stack({len(KEYS)}, {stack_args}) AS (name, value)")
    binned_df = keys_df.selectExpr(
        "*", f"IF(value IS NULL, -1, pmod(xxhash64(value), {n_bins})) AS bin"
    )
    hot_bins_df = written(
        binned_df.groupBy("name", "bin")
        .count()
        .filter(f"bin < 0 OR count > {skew_threshold}")
    )
    candidates_df = binned_df.join(
        broadcast(hot_bins_df.filter("bin >= 0")), ["name", "bin"], "semi"
    )
    skewed_df = (
        candidates_df.groupBy("name", "value")
        .count()
        .filter(f"count > {skew_threshold}")
    )
    return written(
        union_by_name(skewed_df, hot_bins_df.filter("bin < 0")).select("name", "value")
    )


def _split_by_skew(
    rows: DataFrame, key: str, skewed_keys_df: DataFrame
) -> list[DataFrame]:
    """Split ``rows`` into unskewed and skewed rows, using keys from :func:`_find_skewed_keys`."""
    keys_df = broadcast(
        skewed_keys_df.filter(f"name = '{key}'").selectExpr(f"value AS {key}")
    )
    return [
        lookup_join(rows, keys_df, key, how, nulls_match=True)
        for how in ("anti", "semi")
    ]
