"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Prefix filtering: each set indexes only its rarest shingles, enough to guarantee that similar
   sets share several of them.
2. The sets in a posting list are grouped by the list's *anchor*, its smallest member. Near
   duplicates have the same anchor in most of their lists, so each set is shuffled to only a few
   groups, and no candidate pairs are materialized.
3. The grouped sets are split into :mod:`tiles <volkeeper.llm.tiles>` of bounded size, each of
   which is joined with :mod:`set-relation skipping <volkeeper.llm.set_skipping>`.
4. A tile emits one row per linked set rather than one per link. The connected components are
   computed from those rows.

Documents with identical shingle sets are treated as a single set throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, xxhash64

from volkeeper.llm.arrays import lengths_to_offsets
from volkeeper.llm.components import smallest_reachable
from volkeeper.llm.corpus import pack_rows_with_id, row_id
from volkeeper.llm.runtime import Workspace, map_in_arrow_with_cleanup
from volkeeper.llm.set_skipping import max_candidate_sizes, min_candidate_size
from volkeeper.llm.shingles import ShingleFrequencyOrder, Shingles
from volkeeper.llm.tiles import CHUNK_SHINGLES, TiledJoin
from volkeeper.operators.keyed import lookup_join
from volkeeper.operators.sieve import KeyBloomFilter


def find_jaccard_components(
    documents: DataFrame,
    *,
    width: int = 5,
    percent: int = 80,
    count_links: bool = True,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles are at least ``percent`` similar.

    Returns each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    connected component) and ``n_links`` (the number of other rows it is directly linked to).
    If ``count_links`` is false, ``n_links`` is omitted. The components are the same, but variants
    of a templated page, which have a quadratic number of links, are then processed in linear time.

    A text that is null or has no words is never linked. Duplicate rows are linked like any other
    exact duplicates. Rows with a null id can be linked, but ``component_id`` is null only if every
    id in the component is null. ``chunk_shingles`` controls task memory without affecting results.
    """
    with Workspace(documents.sparkSession, "jaccard") as workspace:
        join = TiledJoin(width, percent, chunk_shingles)
        components = _compute_components(documents, join, workspace, count_links)
    columns = (
        "row_id.doc_id",
        "n_shingles",
        col("first_row.doc_id").alias("component_id"),
    )
    return (
        components.select(*columns, "n_links")
        if count_links
        else components.select(*columns)
    )


def drop_near_duplicates(
    documents: DataFrame, *, width: int = 5, percent: int = 80
) -> DataFrame:
    """One row of each component of :func:`jaccard_classes`: that with the smallest id.

    Null ids come last, and a hash of the text decides between equal ids. Of rows that repeat in id
    and text, one stays. Rows that a sieve shows to be neither dropped nor repeated are not moved.
    """
    with Workspace(documents.sparkSession, "jaccard") as workspace:
        components = _compute_components(
            documents, TiledJoin(width, percent), workspace, count_links=False
        )
        duplicate_ids = workspace.result(
            components.groupBy("row_id", expr("row_id != first_row AS dropped"))
            .count()
            .filter("dropped OR count > 1")
        )
    rows = pack_rows_with_id(documents)
    bloom_filter = KeyBloomFilter(duplicate_ids, "row_id")
    retained = lookup_join(
        bloom_filter.caught(rows), duplicate_ids.filter("dropped"), "row_id", "anti"
    )
    return (
        bloom_filter.passed(rows)
        .unionByName(retained.dropDuplicates(["row_id"]))
        .select("row.*")
    )


def _compute_components(
    documents: DataFrame, join: TiledJoin, workspace: Workspace, count_links: bool
) -> DataFrame:
    texts = documents.select(row_id(), "text")
    rows = workspace.step(_summarize_shingle_sets(texts, join.width, join.percent))
    distinct_sets = workspace.step(
        rows.filter("n_shingles > 0")
        .groupBy("set_key", "n_shingles", "least_shared")
        .agg(
            expr("count(*) AS copies"),
            expr("min(struct(row_id.doc_id IS NULL AS nameless, row_id)) AS first"),
        )
    )
    candidates = workspace.step(
        _fetch_one_row_per_id(
            texts, _select_candidate_sets(rows, distinct_sets, workspace)
        )
    )
    find_links = join.links if count_links else join.spanning_links
    links = workspace.step(find_links(candidates, workspace))
    roots = smallest_reachable(links.withColumnRenamed("set_key", "node"), workspace)
    link_counts = links.groupBy("set_key").agg(F.sum("linked").alias("linked"))
    members = (
        distinct_sets.join(link_counts, "set_key", "left")
        .join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
        .withColumn("root", coalesce("root", "set_key"))
    )
    component_ids = members.groupBy("root").agg(
        F.min("first")["row_id"].alias("first_row")
    )
    set_components = lookup_join(members, component_ids, "root").select(
        "set_key", "first_row", "copies", "linked"
    )
    return workspace.result(
        lookup_join(rows, set_components, "set_key").selectExpr(
            "row_id",
            "n_shingles",
            "coalesce(first_row, row_id) AS first_row",
            "coalesce(copies - 1, 0) + coalesce(linked, 0) AS n_links",
        )
    )


def _summarize_shingle_sets(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each row's 128-bit set key, set size, prefix terms and minimum prefix overlap."""
    frequency_order = texts.sparkSession.sparkContext.broadcast(
        ShingleFrequencyOrder.of(texts, width)
    )

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(frequency_order.value.sets(Shingles(batch["text"], width)))
            terms = [_build_prefix_terms(shingles, percent) for shingles in sets]
            extensions = [
                _prefix_extension_length(min_candidate_size(len(s), percent), percent)
                for s in sets
            ]
            yield pa.record_batch(
                {
                    "row_id": batch["row_id"],
                    "set_key": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "least_shared": [extension + 1 for extension in extensions],
                    "terms": pa.ListArray.from_arrays(
                        lengths_to_offsets([len(row_terms) for row_terms in terms]),
                        np.concatenate(terms),
                    ),
                }
            )

    columns = (
        "set_key binary, n_shingles bigint, least_shared bigint, terms array<bigint>"
    )
    return map_in_arrow_with_cleanup(
        texts, summarize_batches, f"row_id {dict(texts.dtypes)['row_id']}, {columns}"
    )


def _prefix_extension_length(size: int, percent: int) -> int:
    """Return how many shingles to index beyond the prefix. Each adds 1 to the required overlap."""
    overlap = min_candidate_size(size, percent)
    return max(min(size - overlap, overlap - 1), 0) // 8


def _build_prefix_terms(sorted_shingles: np.ndarray, percent: int) -> np.ndarray:
    """Combine each prefix shingle with the size classes in which it can produce a link.

    ``sorted_shingles`` must be ordered rarest first. Two sets are matched in the size class of the
    smaller one, so sets of very different sizes never share a posting list.
    """
    size = len(sorted_shingles)
    class_bounds = _size_class_bounds(percent)
    max_sizes = np.append(
        np.full(_prefix_extension_length(size, percent), size),
        max_candidate_sizes(size, percent),
    )
    prefix = sorted_shingles[: len(max_sizes)].view(np.int64)
    lower = class_bounds.searchsorted(min_candidate_size(size, percent), "right")
    upper = class_bounds.searchsorted(max_sizes, "right")
    return np.concatenate([prefix + lower, (prefix + upper)[upper > lower]])


@cache
def _size_class_bounds(percent: int) -> np.ndarray:
    """Return size-class lower bounds such that a set's smaller matches span at most two classes."""
    bounds = [1]
    while bounds[-1] < 1 << 32:
        bounds.append(bounds[-1] * 100**2 // min(percent, 95) ** 2 + 1)
    return np.array(bounds)


def _select_candidate_sets(
    rows: DataFrame, distinct_sets: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the sets that share enough terms to possibly be linked, with those terms' anchors."""
    postings = rows.selectExpr("xxhash64(set_key) AS member", "explode(terms) AS term")
    term_anchors = workspace.step(
        postings.groupBy("term")
        .agg(F.min("member").alias("anchor"), F.max("member").alias("last"))
        .filter("anchor != last")
        .drop("last")
    )
    overlaps = (
        lookup_join(postings, term_anchors, "term", "inner")
        .groupBy("member", "anchor")
        .count()
        .groupBy("member")
        .agg(
            expr("sum(count) AS shared"),
            expr(
                "sort_array(collect_list(struct(count, anchor)), false).anchor AS anchors"
            ),
        )
    )
    return workspace.step(
        distinct_sets.join(overlaps, xxhash64("set_key") == col("member"))
        .filter("shared >= least_shared * copies")
        .select("set_key", "n_shingles", "copies", "first.row_id", "anchors")
    )


def _fetch_one_row_per_id(rows: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Join one row to each id in ``target_ids``, which must be distinct and materialized."""
    return (
        KeyBloomFilter(target_ids, "row_id")
        .caught(rows)
        .dropDuplicates(["row_id"])
        .join(target_ids, "row_id")
    )
