"""Aggregate along the cloud's parent links, both up to the root and down over all descendants.

A link is valid only if the parent exists and is strictly older, so the links form a forest. Trees
may be very deep or very wide, so no step enumerates ancestor-descendant pairs, traverses one level
at a time, or assigns a whole tree to one task. The algorithm has two phases:

1. Backups are hash-partitioned by volume into blocks of bounded size, with large volumes split by
   time. Nearly every link stays within a block, where vectorized pointer doubling resolves it. A
   connected component within a block is a *fragment*, identified by its root, ``top``.
2. Links between fragments are resolved by join-based pointer doubling, in a number of iterations
   logarithmic in the number of fragments on a path. This phase is skipped if there are none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from volkeeper.operators.keyed import lookup_join, filter_by_keys, union_by_name
from volkeeper.operators.ordered import SLICE, OrderedGroups
from volkeeper.schemas import to_ddl
from volkeeper.session import written

LINK_COLUMNS = ("backup_id", "parent_id", "volume_id", "created_at")

# Blocks are on average this many times smaller than a slice, so that they distribute evenly.
_BLOCKS_PER_SLICE = 4
_IS_FRAGMENT_ROOT = "backup_id = top"


class Forest:
    """The forest formed by the parent links in a listing of remote backups.

    Methods take ``backups``: all rows of that listing, with :data:`LINK_COLUMNS` and the columns
    to aggregate. Summed columns must be non-null integers.
    """

    def __init__(self, remote_backups: DataFrame):
        self._volumes = OrderedGroups(
            remote_backups, "volume_id", "created_at", "backup_id"
        )
        self._blocks = (
            1 + self._volumes.row_count * _BLOCKS_PER_SLICE // self._volumes.slice_rows
        )

    def ancestors(self, backups: DataFrame, sums: Sequence[str]) -> DataFrame:
        """Add each backup's ``root_id``, ``depth``, and ``path_NAME`` sums up to the root."""
        solved = _solve_blocks(self._by_volume(backups), path_sums=sums)
        block_results = written(
            solved.withColumn(
                "parent_id", expr(f"IF({_IS_FRAGMENT_ROOT}, parent_id, NULL)")
            )
        )
        path_columns = ["depth", *(f"path_{name}" for name in sums)]
        links = _build_fragment_links(block_results, path_columns)
        if links.isEmpty():
            return block_results.withColumnRenamed("top", "root_id")
        root_paths = _resolve_roots(links, path_columns).selectExpr(
            "top", f"struct(up, {', '.join(path_columns)}) AS above"
        )
        return (
            lookup_join(block_results, root_paths, "top")
            .withColumns(
                {
                    name: expr(f"{name} + coalesce(above.{name}, 0)")
                    for name in path_columns
                }
            )
            .selectExpr("* EXCEPT (top, above)", "coalesce(above.up, top) AS root_id")
        )

    def descendants(
        self, backups: DataFrame, sums: Sequence[str] = (), least: Sequence[str] = ()
    ) -> DataFrame:
        """Return each backup's ``children``, ``height``, and ``subtree_NAME`` aggregates.

        Other value columns are preserved, except those in ``least``, which are replaced by their
        subtree minimums.
        """
        aggregations = {
            f"subtree_{name}": "sum" if name in sums else "min"
            for name in (*sums, *least)
        }
        initial_values = {"children": expr("0L"), "height": expr("0L")}
        initial_values |= {f"subtree_{name}": col(name) for name in sums}
        backups = backups.withColumnsRenamed(
            {name: f"subtree_{name}" for name in least}
        ).withColumns(initial_values)
        block_results = written(
            _solve_blocks(self._by_volume(backups), subtree_folds=aggregations)
        )
        links = _build_fragment_links(
            block_results, ["depth"], carried=["height", *aggregations]
        )
        output_columns = backups.drop(*LINK_COLUMNS[1:]).columns
        if links.isEmpty():
            return block_results.select(output_columns)
        fragment_aggregations = aggregations | {"height": "max"}
        fragment_totals = _aggregate_subtrees(
            links.drop("parent_id"), fragment_aggregations
        )
        # Merge each fragment's totals into its parent backup, then recompute the parent's fragment.
        parent_updates = fragment_totals.join(
            links.select("top", "parent_id"), "top"
        ).selectExpr(
            "parent_id AS backup_id",
            "1L AS children",
            "height + 1 AS height",
            *aggregations,
        )
        parent_fragments = links.selectExpr("up AS top").distinct()
        internal_links = {
            "parent_id": expr(f"IF({_IS_FRAGMENT_ROOT}, NULL, parent_id)")
        }
        reset_rows = lookup_join(
            block_results, parent_fragments, "top", "semi"
        ).withColumns(initial_values | internal_links)
        seeded = _merge_aggregates(
            reset_rows,
            parent_updates,
            "backup_id",
            fragment_aggregations | {"children": "sum"},
        )
        recomputed = _solve_blocks(
            self._dealt(seeded, "top"), subtree_folds=aggregations
        )
        return union_by_name(
            lookup_join(block_results, parent_fragments, "top", "anti"), recomputed
        ).select(output_columns)

    def _by_volume(self, backups: DataFrame) -> DataFrame:
        block_keys = ("volume_id", SLICE)
        return self._dealt(self._volumes.sliced(backups), *block_keys).drop(*block_keys)

    def _dealt(self, backups: DataFrame, *block_keys: str) -> DataFrame:
        """Add a ``_block`` column by hashing ``block_keys``, so equal keys share a block."""
        block_expr = f"pmod(xxhash64({', '.join(block_keys)}), {self._blocks})"
        return backups.withColumn("_block", expr(block_expr))


def _solve_blocks(
    blocks: DataFrame,
    path_sums: Sequence[str] = (),
    subtree_folds: dict[str, str] | None = None,
) -> DataFrame:
    """Resolve the links in each block, adding ``top``, ``depth`` and the requested aggregates."""
    column_types = dict(blocks.drop("_block").dtypes) | {
        "top": "string",
        "depth": "bigint",
    }
    column_types |= {f"path_{name}": "bigint" for name in path_sums}
    solve = _make_block_solver(path_sums, subtree_folds)
    return blocks.groupBy("_block").applyInArrow(solve, to_ddl(column_types))


def _make_block_solver(path_sums: Sequence[str], subtree_folds: dict[str, str] | None):
    """Build the UDF that solves one block. It is self-contained, so executors need only numpy."""

    def solve(block):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        created_at = block["created_at"].to_numpy()
        match_idx = (
            pc.index_in(block["parent_id"], block["backup_id"]).fill_null(-1).to_numpy()
        )
        parent_idx = np.where(
            (match_idx >= 0) & (created_at[match_idx] < created_at), match_idx, -1
        )

        # Jump table for distances 1, 2, 4, ...: rows with an ancestor at that distance, and its index.
        jumps, ancestor_idx = [], parent_idx.copy()
        while (rows := np.flatnonzero(ancestor_idx >= 0)).size:
            jumps.append((rows, ancestor_idx[rows]))
            ancestor_idx[rows] = ancestor_idx[ancestor_idx[rows]]

        def sum_to_root(values):
            for rows, ancestors in jumps:
                values[rows] += values[ancestors]
            return values

        def reduce_subtree(values, ufunc):
            for rows, ancestors in jumps:
                ufunc.at(values, ancestors, values[rows])
            return values

        def get_int64_column(name):
            return block[name].to_numpy().astype(np.int64)

        root_idx = np.arange(len(block))
        for rows, ancestors in jumps:
            root_idx[rows] = root_idx[ancestors]
        depth = sum_to_root((parent_idx >= 0).astype(np.int64))

        result = {name: block[name] for name in block.column_names if name != "_block"}
        result |= {"top": block["backup_id"].take(root_idx), "depth": depth}
        result |= {
            f"path_{name}": sum_to_root(get_int64_column(name)) for name in path_sums
        }
        if subtree_folds is None:
            return pa.table(result)

        child_counts = np.bincount(parent_idx[parent_idx >= 0], minlength=len(block))
        result["children"] = get_int64_column("children") + child_counts
        result["height"] = (
            reduce_subtree(get_int64_column("height") + depth, np.maximum) - depth
        )
        for name, agg_func in subtree_folds.items():
            if agg_func == "sum":
                result[name] = reduce_subtree(get_int64_column(name), np.add)
            else:
                sort_order = pc.sort_indices(block[name]).to_numpy()
                min_rank = reduce_subtree(np.argsort(sort_order), np.minimum)
                result[name] = block[name].take(sort_order[min_rank])
        return pa.table(result)

    return solve


def _build_fragment_links(
    block_results: DataFrame, path_columns: Sequence[str], carried: Sequence[str] = ()
) -> DataFrame:
    """Link each fragment root ``top`` with an external parent to that parent's fragment root ``up``.

    ``path_columns`` are sums over the path from the parent to ``up``; ``depth`` also counts the
    link itself. ``carried`` columns are passed through from the ``top`` row.
    """
    parents = block_results.selectExpr(
        "backup_id AS parent_id",
        "created_at AS parent_created_at",
        "top AS up",
        *path_columns,
    )
    # Usually few rows. Materializing them lets Spark see that and avoid shuffling all the parents.
    fragment_roots = block_results.filter(
        f"{_IS_FRAGMENT_ROOT} AND parent_id IS NOT NULL"
    )
    unresolved_links = written(
        fragment_roots.select("top", "parent_id", "created_at", *carried)
    )
    return written(
        lookup_join(unresolved_links, parents, "parent_id", "inner")
        .filter("parent_created_at < created_at")
        .withColumn("depth", expr("depth + 1"))
        .select("top", "parent_id", "up", *path_columns, *carried)
    )


def _resolve_roots(links: DataFrame, path_columns: Sequence[str]) -> DataFrame:
    """Extend every link until ``up`` is a root. Each iteration extends only unresolved links."""
    resolved: list[DataFrame] = []
    pending = links.selectExpr("top", "up", *path_columns, "false AS at_root")
    while not pending.isEmpty():
        next_hops = union_by_name(pending, *resolved).selectExpr(
            "top AS up", "struct(*) AS onward"
        )
        extended = written(
            lookup_join(
                pending, filter_by_keys(next_hops, pending, "up"), "up"
            ).selectExpr(
                "top",
                "coalesce(onward.up, up) AS up",
                *(
                    f"{name} + coalesce(onward.{name}, 0) AS {name}"
                    for name in path_columns
                ),
                "onward.at_root IS NOT FALSE AS at_root",
            )
        )
        resolved.append(extended.filter("at_root"))
        pending = extended.filter("NOT at_root")
    return union_by_name(*resolved)


def _aggregate_subtrees(links: DataFrame, aggregations: dict[str, str]) -> DataFrame:
    """Aggregate the totals of each linked fragment with those of all its descendant fragments.

    In each iteration, a fragment propagates its partial aggregates to ``up``, which is ``depth``
    links above it, and then doubles the number of fragments that its pointer spans.
    """
    propagated_exprs = [
        f"{name} + depth AS {name}" if name == "height" else name
        for name in aggregations
    ]
    partials = [links.select("top", *aggregations)]
    while not links.isEmpty():
        partials.append(links.selectExpr("up AS top", *propagated_exprs))
        next_hops = links.selectExpr("top AS up", "struct(up, depth) AS onward")
        doubled = lookup_join(links, next_hops, "up", "inner").selectExpr(
            "top", "onward.up", "depth + onward.depth AS depth", *aggregations
        )
        links = written(_merge_aggregates(doubled, partials[-1], "top", aggregations))
    return _aggregate_by_key(union_by_name(*partials), "top", aggregations)


def _aggregate_by_key(
    df: DataFrame, key: str, aggregations: dict[str, str]
) -> DataFrame:
    return df.groupBy(key).agg(
        *(
            expr(f"{agg_func}({name}) AS {name}")
            for name, agg_func in aggregations.items()
        )
    )


def _merge_aggregates(
    df: DataFrame, partials: DataFrame, key: str, aggregations: dict[str, str]
) -> DataFrame:
    """Aggregate ``partials`` by ``key`` and merge the results into the matching rows of ``df``."""
    merge_templates = {
        "sum": "{0} + coalesce(part.{0}, 0)",
        "min": "least({0}, part.{0})",
        "max": "greatest({0}, part.{0})",
    }
    aggregated = _aggregate_by_key(partials, key, aggregations).selectExpr(
        key, "struct(*) AS part"
    )
    merged_columns = {
        name: expr(merge_templates[agg_func].format(name))
        for name, agg_func in aggregations.items()
    }
    return df.join(aggregated, key, "left").withColumns(merged_columns).drop("part")
