"""Measure how each source's term distribution diverges from other sources and from its language.

The corpus is scanned once. Each task aggregates its documents into *stripes*: for each language and
term, the document frequency and the count in every source (Lin and Dyer, "Data-Intensive Text
Processing with MapReduce", 2010). A task spills its stripes whenever its buffer grows too large,
and spilled stripes are merged by key. A merged stripe holds all the counts for its term, so the
term's contribution to every divergence can be computed without joining to other stripes.

All arithmetic uses integers, so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from volkeeper.llm.arrays import (
    to_binary_array,
    factorize,
    lengths_to_offsets,
    split_words,
    get_text_buffers,
)
from volkeeper.llm.corpus import valid_text
from volkeeper.llm.runtime import (
    Workspace,
    map_in_arrow_with_cleanup,
    configure_session,
)
from volkeeper.operators.keyed import lookup_join, union_by_name

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SPILL_CELLS = 500_000
SHARD_CELLS = 100_000

# Sentinel that no text yields. Its stripe lists every source of a language, even without terms.
_ALL_SOURCES_TERM = ""
_STRIPES_SCHEMA = (
    "lang string, term string, docs bigint, sources array<string>, counts array<bigint>"
)
_CONTRIBUTIONS_SCHEMA = (
    "lang string, source string, part string, item string, value bigint"
)
# Lower-cases A-Z and replaces every non-letter ASCII byte with a space.
_TERM_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
).lower()


def compute_source_divergences(
    documents: DataFrame,
    *,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    spill_cells: int = SPILL_CELLS,
    shard_cells: int = SHARD_CELLS,
) -> DataFrame:
    """For each ``lang`` and ``source``, rank the other sources and its most distinctive terms.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lower-cased. A language's
    vocabulary is the V terms that occur in at least ``min_documents`` of its rows. Within a source,
    or the language as a whole, a term that accounts for ``count`` of the N in-vocabulary
    occurrences has the smoothed frequency ``1 + floor(10^9 * (count + 1) / (N + V))``. The distance
    between two frequencies is ``floor((p - q)^2 / q)``, where p is the source's own. Output rows
    have ``part``, ``item``, ``value`` and ``rank``:

    - part ``pair``: each other source of the language, and the distance summed over the vocabulary.
    - part ``term``: the ``top_terms`` most overrepresented in the source relative to its language,
      and the distance between the two frequencies.

    Ranks start at 1 in descending order of value, with ties broken by item in UTF-8 order. A null
    text, language or source is treated as an empty string, and duplicate rows are all counted. A
    source without terms still gets its pair rows, whose values are 0 if the vocabulary is empty.
    Empty input produces no rows.

    Args:
        spill_cells: number of buffered (term, source) counts at which a task spills its stripes.
        shard_cells: approximate number of such counts a task converts to divergences at a time.
    """
    stripes = build_term_stripes(documents, spill_cells=spill_cells)
    return compute_stripe_divergences(
        stripes,
        min_documents=min_documents,
        top_terms=top_terms,
        shard_cells=shard_cells,
    )


def build_term_stripes(
    documents: DataFrame, *previous_stripes: DataFrame, spill_cells: int = SPILL_CELLS
) -> DataFrame:
    """Build a stripe per ``lang`` and ``term``: its ``docs`` count and ``counts`` by ``sources``.

    Rare terms are included, and the empty term lists all sources of its language. To update
    incrementally, persist the stripes and pass them as ``previous_stripes`` with the next batch:
    the result covers both batches, but only the new texts are read. Nulls and duplicates are
    handled as in :func:`compute_source_divergences`.
    """
    configure_session(documents.sparkSession)
    texts = documents.select(valid_text("lang"), valid_text("source"), valid_text())
    partial_stripes = map_in_arrow_with_cleanup(
        texts, partial(_aggregate_partition, spill_cells=spill_cells), _STRIPES_SCHEMA
    )
    all_stripes = union_by_name(
        partial_stripes,
        *(stripes.select(partial_stripes.columns) for stripes in previous_stripes),
    )
    sorted_stripes = all_stripes.repartition("term", "lang").sortWithinPartitions(
        "term", "lang"
    )
    return map_in_arrow_with_cleanup(
        sorted_stripes, _merge_sorted_stripes, _STRIPES_SCHEMA
    )


def compute_stripe_divergences(
    stripes: DataFrame,
    *,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    shard_cells: int = SHARD_CELLS,
) -> DataFrame:
    """Like :func:`compute_source_divergences`, but on the output of :func:`build_term_stripes`."""
    with Workspace(stripes.sparkSession, "divergence") as workspace:
        keep_condition = (col("docs") >= min_documents) | (
            col("term") == _ALL_SOURCES_TERM
        )
        filtered_stripes = workspace.step(stripes.filter(keep_condition))
        shards = _shard_with_totals(filtered_stripes, shard_cells, workspace).groupBy(
            "lang", "shard"
        )

        def process_shard(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield from _compute_contributions(
                key[0], pa.Table.from_batches(batches), top_terms
            )

        contributions = workspace.step(
            shards.applyInArrow(process_shard, _CONTRIBUTIONS_SCHEMA)
        )
        pairs = contributions.filter("part = 'pair'").groupBy(
            "lang", "source", "part", "item"
        )
        return workspace.result(
            union_by_name(
                _add_rank(pairs.agg(F.sum("value").alias("value"))),
                _add_rank(contributions.filter("part = 'term'")).filter(
                    col("rank") <= top_terms
                ),
            )
        )


def compute_smoothed_frequencies(
    counts: np.ndarray, totals: np.ndarray | int
) -> np.ndarray:
    """Compute ``1 + floor(10^9 * (count + 1) / total)``.

    Uses long division to avoid overflow for totals up to 9 * 10^15.
    """
    quotient, remainder = 0, counts + 1
    for _ in range(3):
        digits, remainder = np.divmod(remainder * 1000, totals)
        quotient = quotient * 1000 + digits
    return quotient + 1


def _chi_square_terms(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _aggregate_partition(
    batches: Iterator[pa.RecordBatch], spill_cells: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition into stripes, spilling when compaction frees too little memory."""
    buffer = []
    for batch in batches:
        buffer.append(_count_terms(batch))
        if sum(map(len, buffer)) >= 2 * spill_cells:
            buffer = [_sum_cells(buffer)]
            if len(buffer[0]) >= spill_cells:
                yield from _cells_to_stripes(buffer.pop()).to_batches()
    if buffer:
        yield from _cells_to_stripes(_sum_cells(buffer)).to_batches()


def _count_terms(batch: pa.RecordBatch) -> pa.Table:
    """Count the documents and occurrences for each language, term and source in a batch."""
    data, offsets = get_text_buffers(batch["text"])
    normalized = np.frombuffer(
        data.tobytes().translate(_TERM_TRANSLATION_TABLE), np.uint8
    )
    words, word_rows = split_words(
        to_binary_array(normalized, offsets).view(pa.string())
    )
    terms = pa.concat_arrays(
        [words, pa.array([_ALL_SOURCES_TERM] * len(batch))]
    ).dictionary_encode()
    rows = np.concatenate([word_rows, np.arange(len(batch))])
    term_row_keys, counts = np.unique_counts(factorize(terms) * len(batch) + rows)
    term_ids, row_indices = np.divmod(term_row_keys, len(batch))
    groups = np.unique_all(
        factorize(batch["lang"]) * len(batch) + factorize(batch["source"])
    )
    first_row_in_group = groups.indices[groups.inverse_indices]
    encoded = pa.table(
        {"term": term_ids, "row": first_row_in_group[row_indices], "count": counts}
    )
    cells = _aggregate_by(
        encoded, ["term", "row"], docs=("count", "count"), count=("count", "sum")
    )
    return pa.table(
        {
            "lang": pc.take(batch["lang"], cells["row"]),
            "term": pc.take(terms.dictionary, cells["term"]),
            "source": pc.take(batch["source"], cells["row"]),
            "docs": cells["docs"],
            "count": cells["count"],
        }
    )


def _aggregate_by(
    table: pa.Table, keys: list[str], **aggregates: tuple[str, str]
) -> pa.Table:
    grouped = table.group_by(keys, use_threads=False).aggregate(
        list(aggregates.values())
    )
    return grouped.rename_columns([*keys, *aggregates])


def _sum_cells(cells: list[pa.Table]) -> pa.Table:
    keys = ["lang", "term", "source"]
    return _aggregate_by(
        pa.concat_tables(cells), keys, docs=("docs", "sum"), count=("count", "sum")
    )


def _cells_to_stripes(cells: pa.Table) -> pa.Table:
    list_aggregates = {"sources": ("source", "list"), "counts": ("count", "list")}
    return _aggregate_by(
        cells, ["lang", "term"], docs=("docs", "sum"), **list_aggregates
    )


def _merge_sorted_stripes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge key-sorted stripes into one per key, buffering only each batch's last key."""
    pending = []
    for batch in batches:
        stripe_indices = pc.list_parent_indices(batch["sources"]).to_numpy()
        is_stripe_start = np.diff(stripe_indices, prepend=-1) > 0
        cells = pa.table(
            {
                "lang": batch["lang"].take(stripe_indices),
                "term": batch["term"].take(stripe_indices),
                "source": batch["sources"].flatten(),
                "docs": batch["docs"].to_numpy()[stripe_indices] * is_stripe_start,
                "count": batch["counts"].flatten(),
            }
        )
        cells = _sum_cells([*pending, cells])
        is_last_key = pc.and_(
            *(pc.equal(cells[key], batch[key][-1]) for key in ("lang", "term"))
        )
        pending = [cells.filter(is_last_key)]
        yield from _cells_to_stripes(cells.filter(pc.invert(is_last_key))).to_batches()
    for cells in pending:
        yield from _cells_to_stripes(cells).to_batches()


def _shard_with_totals(
    stripes: DataFrame, shard_cells: int, workspace: Workspace
) -> DataFrame:
    """Hash-partition each language's stripes into shards, adding a totals row per source to each.

    The totals rows hold the denominators N + V for the ``source`` and for the language.
    """
    source_stats = workspace.step(
        stripes.selectExpr("lang", "term", "posexplode(arrays_zip(sources, counts))")
        .groupBy("lang", col("col.sources").alias("source"))
        .agg(
            expr(f"sum(IF(term = '{_ALL_SOURCES_TERM}', 0, col.counts)) AS n"),
            expr(f"count_if(pos = 0 AND term <> '{_ALL_SOURCES_TERM}') AS terms"),
            expr("count(*) AS cells"),
        )
    )
    lang_stats = source_stats.groupBy("lang").agg(
        expr("sum(terms) AS v"),
        expr("sum(n + terms) AS lang_total"),
        expr(f"ceil(sum(cells) / {shard_cells:d}) AS shards"),
    )
    totals = lookup_join(source_stats, lang_stats, "lang").selectExpr(
        "lang",
        "explode(sequence(0, shards - 1)) AS shard",
        "source",
        "n + v total",
        "lang_total",
    )
    term_stripes = stripes.filter(col("term") != _ALL_SOURCES_TERM)
    sharded_stripes = lookup_join(
        term_stripes, lang_stats.select("lang", "shards"), "lang"
    ).selectExpr(
        "lang", "pmod(xxhash64(term), shards) AS shard", "term", "sources", "counts"
    )
    return union_by_name(totals, sharded_stripes)


def _compute_contributions(
    lang: pa.Scalar, shard: pa.Table, top_terms: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's contribution to each source pair's distance, and each source's top terms.

    Each source is compared with every other as if the other had a zero count for every term, and
    the result is corrected for the nonzero counts. The cost therefore scales with the number of
    nonzero counts rather than with V.
    """
    totals, stripes = (
        shard.filter(shard[name].is_valid()) for name in ("source", "term")
    )
    source_names = totals["source"].combine_chunks()
    terms = stripes["term"].combine_chunks()
    source_totals = np.maximum(totals["total"].to_numpy(), 1)
    source_lists, count_lists = (
        stripes[name].combine_chunks() for name in ("sources", "counts")
    )
    counts = count_lists.flatten().to_numpy()
    term_ids = pc.list_parent_indices(count_lists).to_numpy()
    lang_counts = _sum_segments(
        counts, lengths_to_offsets(count_lists.value_lengths().to_numpy())
    )
    lang_freqs = compute_smoothed_frequencies(
        lang_counts, totals["lang_total"][0].as_py()
    )

    source_ids = pc.index_in(source_lists.flatten(), source_names).to_numpy()
    sort_order = np.argsort(source_ids, kind="stable")
    source_ids = source_ids[sort_order]
    term_ids = term_ids[sort_order]
    counts = counts[sort_order]
    source_offsets = lengths_to_offsets(
        np.bincount(source_ids, minlength=len(source_names))
    )
    seen_freqs = compute_smoothed_frequencies(counts, source_totals[source_ids])
    unseen_freqs = compute_smoothed_frequencies(
        np.zeros_like(source_totals), source_totals
    )

    for source_id, source_name in enumerate(source_names):
        cells = slice(*source_offsets[source_id : source_id + 2])
        source_freqs = np.full(len(terms), unseen_freqs[source_id])
        source_freqs[term_ids[cells]] = seen_freqs[cells]
        distances = _sum_segments(
            _chi_square_terms(source_freqs[term_ids], seen_freqs)
            - _chi_square_terms(source_freqs[term_ids], unseen_freqs[source_ids]),
            source_offsets,
        )
        for frequency, n_terms in zip(*np.unique(source_freqs, return_counts=True)):
            distances += n_terms * _chi_square_terms(frequency, unseen_freqs)
        is_other_source = np.arange(len(source_names)) != source_id
        pairs = pa.record_batch({"item": source_names, "value": distances}).filter(
            is_other_source
        )
        yield _build_labelled_batch(pairs, lang, source_name, "pair")

        overrepresented = term_ids[cells][
            seen_freqs[cells] > lang_freqs[term_ids[cells]]
        ]
        scores = _chi_square_terms(
            source_freqs[overrepresented], lang_freqs[overrepresented]
        )
        scored_terms = pa.record_batch(
            {"item": terms.take(overrepresented), "value": scores}
        )
        top_scored_terms = scored_terms.sort_by(
            [("value", "descending"), ("item", "ascending")]
        )[:top_terms]
        yield _build_labelled_batch(top_scored_terms, lang, source_name, "term")


def _sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment between consecutive offsets. Exact even if the cumulative sum overflows."""
    return np.diff(lengths_to_offsets(values)[offsets])


def _build_labelled_batch(
    items: pa.RecordBatch, *labels: pa.Scalar | str
) -> pa.RecordBatch:
    label_columns = [pa.repeat(label, len(items)) for label in labels]
    return pa.record_batch(
        [*label_columns, *items.columns], ["lang", "source", "part", "item", "value"]
    )


def _add_rank(df: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("lang", "source").orderBy(desc("value"), "item")
    return df.withColumn("rank", row_number().over(window_spec))
