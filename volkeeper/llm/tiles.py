"""Similarity self-join that splits the sets sharing an anchor into tiles of bounded size.

Anchors (blocking keys) are hashed into bins. An oversized bin is split into chunks, and a *tile*
is one or two chunks of a bin. A pair of sets that shares several bins is counted in the lowest.

A hot anchor with many near-duplicates would need a quadratic number of tiles, so its sets are first
compared with their consensus set. The Jaccard distance is a metric, so sets within half the
distance threshold of the consensus are all similar to one another. They form a *clique*, whose
links are counted without pairwise comparison, and whose chunks never share a tile.

When only connected components are needed, a less similar group costs no more. It is *pre-joined*:
hash-partitioned into chunks with two different seeds, and each chunk is self-joined. Every set then
connects two chunks, so densely linked sets end up in one component, which is used in place of a
clique.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from volkeeper.llm.components import smallest_reachable
from volkeeper.llm.runtime import Workspace, release_memory
from volkeeper.llm.set_skipping import find_similar_sets
from volkeeper.llm.shingles import Shingles
from volkeeper.operators.keyed import lookup_join

CHUNK_SHINGLES = 250_000
_LINKS_SCHEMA = "set_key binary, root binary, linked bigint"
# Number of sets sampled per hot anchor to build its consensus. Affects performance, not results.
_NUM_VOTERS = 9
# Partitioning rounds in the pre-join, and the minimum sets per chunk regardless of set size.
_DEALS = 2
_MIN_PROBES = 4


@dataclass(frozen=True)
class TiledJoin:
    """Self-join of ``width``-word shingle sets that are at least ``percent`` similar."""

    width: int
    percent: int
    chunk_shingles: int = CHUNK_SHINGLES

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    def links(self, sets: DataFrame, workspace: Workspace) -> DataFrame:
        """Return one row per ``set_key`` and tile or clique in which it has links.

        ``linked`` is the number of rows it matches there, and ``root`` is the smallest set key
        reachable through those links. ``sets`` must be materialized, with columns ``set_key``,
        ``n_shingles``, ``copies``, ``anchors`` (primary first) and ``text``, which is smaller
        than its shingle set.
        """
        cliques = workspace.step(self._cliques(sets, workspace))
        bin_assignments = workspace.step(self._seats(sets, cliques))
        clique_totals = cliques.groupBy("clique").agg(
            F.min("set_key").alias("root"), F.sum("copies").alias("total")
        )
        with_totals = lookup_join(cliques, clique_totals, "clique")
        return self._joined(sets.join(bin_assignments, "set_key")).unionByName(
            with_totals.selectExpr("set_key", "root", "total - copies AS linked")
        )

    def spanning_links(self, sets: DataFrame, workspace: Workspace) -> DataFrame:
        """Like :meth:`links`, but return only enough links to connect every component."""
        members, hot_anchors = self._crowds(sets, workspace)
        prejoin_links, components = None, members.limit(0)
        if not hot_anchors.isEmpty():
            prejoin_links = workspace.step(self._scouted(members, hot_anchors))
            components = workspace.step(
                self._large_components(prejoin_links, sets, workspace)
            )
        tile_links = self._joined(
            sets.join(workspace.step(self._seats(sets, components)), "set_key")
        )
        return (
            tile_links
            if prejoin_links is None
            else tile_links.unionByName(prejoin_links)
        )

    def _crowds(
        self, sets: DataFrame, workspace: Workspace
    ) -> tuple[DataFrame, DataFrame]:
        """Return the sets with their primary anchor as ``clique``, and the hot anchors.

        An anchor is hot if its sets exceed the chunk size.
        """
        members = sets.selectExpr(
            "set_key", "n_shingles", "copies", "text", "anchors[0] AS clique"
        )
        return members, workspace.step(self._overfull(members))

    def _overfull(self, members: DataFrame) -> DataFrame:
        sizes = members.groupBy("clique").agg(
            expr("sum(n_shingles) load"), expr("count(*) n")
        )
        return sizes.filter(col("load") > self.chunk_shingles)

    def _scouted(self, members: DataFrame, hot_anchors: DataFrame) -> DataFrame:
        n_chunks_expr = f"ceil(least(load / {self.chunk_shingles}, n / {_MIN_PROBES}))"
        replicated = lookup_join(members, hot_anchors, "clique", "inner").selectExpr(
            "*",
            f"explode(sequence(1, {_DEALS})) AS deal",
            "CAST(array() AS array<bigint>) marks",
        )
        tile_key = expr(
            f"struct(clique, deal, pmod(xxhash64(deal, set_key), {n_chunks_expr}))"
        )
        return self._tile_links(replicated.withColumn("tile", tile_key))

    def _large_components(
        self, links: DataFrame, sets: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Return the sets in components larger than a chunk, each with its root as ``clique``."""
        roots = smallest_reachable(
            links.withColumnRenamed("set_key", "node"), workspace
        )
        members = sets.join(roots, expr("set_key = node"), "left").selectExpr(
            "set_key", "n_shingles", "coalesce(root, set_key) AS clique"
        )
        return lookup_join(members, self._overfull(members), "clique", "semi")

    def _cliques(self, sets: DataFrame, workspace: Workspace) -> DataFrame:
        """Return the sets close to their hot anchor's consensus, with that anchor as ``clique``."""
        members, hot_anchors = self._crowds(sets, workspace)
        consensus_sets = workspace.step(
            lookup_join(members, hot_anchors, "clique", "semi")
            .selectExpr(
                "*", "row_number() OVER (PARTITION BY clique ORDER BY set_key) AS rank"
            )
            .filter(col("rank") <= _NUM_VOTERS)
            .groupBy("clique")
            .applyInArrow(
                lambda sample: self._consensus(sample), "clique bigint, centre binary"
            )
        )
        candidates = lookup_join(members, consensus_sets, "clique", "inner")
        return candidates.mapInArrow(
            self._close_ones, "set_key binary, copies bigint, clique bigint"
        )

    def _consensus(self, sample: pa.Table) -> pa.Table:
        sets = self._sets(sample["text"].combine_chunks())
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        consensus = shingles[2 * counts > len(sets)]
        return pa.table(
            {"clique": sample["clique"][:1], "centre": [consensus.tobytes()]}
        )

    def _close_ones(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        def is_close(shingles: np.ndarray, consensus: np.ndarray) -> bool:
            n_common = len(np.intersect1d(shingles, consensus, assume_unique=True))
            return 200 * n_common >= (100 + self.percent) * (
                len(shingles) + len(consensus) - n_common
            )

        for batch in batches:
            consensus_sets = (
                np.frombuffer(raw, np.uint64) for raw in batch["centre"].to_pylist()
            )
            close_mask = list(map(is_close, self._sets(batch["text"]), consensus_sets))
            yield batch.select(["set_key", "copies", "clique"]).filter(close_mask)

    def _seats(self, sets: DataFrame, cliques: DataFrame) -> DataFrame:
        """Return each set's ``clique``, if any, and its bin assignments as ``seats``.

        A bin has one part per clique and one for its remaining sets, each with a chunk count.
        """
        total_shingles = sets.selectExpr(
            "coalesce(sum(n_shingles * size(anchors)), 0)"
        ).first()[0]
        n_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_bins = max(n_partitions, 2 * total_shingles // self.chunk_shingles)
        binned = sets.join(
            cliques.select("set_key", "clique"), "set_key", "left"
        ).selectExpr(
            "*",
            f"explode(array_distinct(transform(anchors, a -> pmod(a, {n_bins}L)))) AS bin",
        )
        n_chunks_expr = (
            f"least(ceil(sum(n_shingles) / {self.chunk_shingles}), count(*)) AS chunks"
        )
        bins = (
            binned.groupBy("bin", col("clique").alias("part"))
            .agg(expr(n_chunks_expr))
            .groupBy("bin")
            .agg(expr("collect_list(struct(part, chunks)) AS parts"))
        )
        return (
            lookup_join(binned, bins, "bin")
            .groupBy("set_key", "clique")
            .agg(expr("collect_list(struct(bin, parts)) AS seats"))
        )

    def _joined(self, assigned_sets: DataFrame) -> DataFrame:
        chunk_expr = "pmod(xxhash64(bin, set_key), filter(parts, p -> p.part <=> clique)[0].chunks)"
        # Pairs that share a mark are skipped: a lower bin or their own chunk's tile covers them.
        marks_expr = "concat(filter(seats.bin, b -> b < bin), array_remove(array(own), other)) AS marks"
        return self._tile_links(
            assigned_sets.selectExpr("*", "inline(seats)")
            .selectExpr("*", f"xxhash64(clique, {chunk_expr}) AS own", "inline(parts)")
            .filter("(part = clique) IS NOT TRUE")
            .selectExpr("*", "explode(sequence(0, chunks - 1)) AS number")
            .selectExpr("*", "xxhash64(part, number) AS other")
            .selectExpr(
                "struct(bin, least(own, other), greatest(own, other)) AS tile",
                *("set_key", "n_shingles", "copies", "text", marks_expr),
            )
        )

    def _tile_links(self, tiles: DataFrame) -> DataFrame:
        def join_tile(tile: pa.Table) -> pa.Table:
            links = self._join_tile(tile)
            release_memory()
            return links

        return tiles.groupBy("tile").applyInArrow(join_tile, _LINKS_SCHEMA)

    def _join_tile(self, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("n_shingles")
        sets = self._sets(tile["text"].combine_chunks())
        marks = tile["marks"].to_numpy()
        keys = tile["set_key"]
        copies = tile["copies"].to_numpy()
        key_order = pc.sort_indices(keys).to_numpy()
        roots = key_order.argsort()
        link_counts = np.zeros_like(copies)
        for index, matches in find_similar_sets(sets, marks, self.percent):
            link_counts[index] += copies[matches].sum()
            link_counts[matches] += copies[index]
            roots_to_merge = np.append(roots[matches], roots[index])
            if roots_to_merge.min() != roots_to_merge.max():
                roots[np.isin(roots, roots_to_merge, kind="table")] = (
                    roots_to_merge.min()
                )
        links = pa.table(
            {
                "set_key": keys,
                "root": keys.take(key_order[roots]),
                "linked": link_counts,
            }
        )
        return links.filter(link_counts > 0)

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        return list(Shingles(texts, self.width).sets())
