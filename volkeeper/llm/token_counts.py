"""Count tokens by field or section, tokenizing each document once as a whole.

Tokenizing sections separately yields different tokens at their boundaries, so the counts would not
add up to the document total. Instead, token character spans are joined to the section intervals,
and a token that overlaps several sections is allocated according to an :class:`AllocationRule`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from enum import StrEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, length, lit, struct

from volkeeper.llm.arrays import lengths_to_offsets, concat_ranges
from volkeeper.llm.corpus import valid_text
from volkeeper.llm.encoding import encoder_for, resolve_tokenizer_path
from volkeeper.llm.runtime import configure_session

SENTENCE_END = r"[.!?\n](?:\s+|(?<=\n))"

_SECTIONS_SCHEMA = "array<struct<name: string, start: bigint, end: bigint>>"
_COUNTS_SCHEMA = """doc_id bigint, n_tokens bigint, n_crossing bigint, n_outside bigint,
    sections array<struct<name: string, start: bigint, end: bigint, n_tokens: double>>"""


class AllocationRule(StrEnum):
    """How to allocate a token that overlaps several sections."""

    FIRST = "first"
    LAST = "last"
    # The section with the largest character overlap; ties go to the first.
    LARGEST = "largest"
    # Split across all of the sections in proportion to their character overlap.
    PROPORTIONAL = "proportional"


def count_by_span(
    documents: DataFrame,
    spans: Column,
    *,
    rule: AllocationRule = AllocationRule.LARGEST,
    tokenizer: str | None = None,
) -> DataFrame:
    """Count the tokens of ``text`` by ``spans``, an array of (name, start, end) in code points.

    Returns for each row its ``doc_id``, ``n_tokens``, ``n_crossing`` (tokens that overlap several
    sections), ``n_outside`` (tokens that overlap none) and the ``sections`` in text order, each
    with its ``n_tokens``. The section counts and ``n_outside`` add up to the document total.

    Ends are exclusive. Spans are clipped to the text, and where they overlap, the one that starts
    first takes precedence. Spans that are null, have a null bound or are empty after clipping are
    dropped. A null text is treated as empty, with no tokens or sections.
    """
    df = documents.select(
        "doc_id", valid_text(), spans.cast(_SECTIONS_SCHEMA).alias("spans")
    )
    return _count_tokens(df, None, rule, tokenizer)


def count_by_field(
    records: DataFrame,
    fields: Sequence[str],
    *,
    separator: str = "\n",
    rule: AllocationRule = AllocationRule.LARGEST,
    tokenizer: str | None = None,
) -> DataFrame:
    """Concatenate text columns and apply :func:`count_by_span` with one span per column.

    A null field is treated as empty. Separators do not belong to any field.
    """
    spans, start = [], lit(0)
    for name in fields:
        end = start + length(valid_text(name))
        spans.append(
            struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    text = concat_ws(separator, *map(valid_text, fields))
    documents = records.select(
        "doc_id", text.alias("text"), array(*spans).alias("spans")
    )
    return count_by_span(documents, col("spans"), rule=rule, tokenizer=tokenizer)


def count_by_section(
    documents: DataFrame,
    *,
    boundary: str = SENTENCE_END,
    rule: AllocationRule = AllocationRule.LARGEST,
    tokenizer: str | None = None,
) -> DataFrame:
    """Like :func:`count_by_span`, but split the text into unnamed sections (sentences by default).

    A section ends after each match of the regular expression ``boundary``.
    """
    return _count_tokens(
        documents.select("doc_id", valid_text()), re.compile(boundary), rule, tokenizer
    )


def _count_tokens(
    df: DataFrame,
    boundary: re.Pattern | None,
    rule: AllocationRule,
    tokenizer: str | None,
) -> DataFrame:
    configure_session(df.sparkSession)
    tokenizer_path, rule = resolve_tokenizer_path(tokenizer), AllocationRule(rule)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"]
            text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
            spans = _split_sections(texts, boundary) if boundary else batch["spans"]
            text_indices, names, starts, ends = _make_spans_disjoint(
                spans, text_offsets
            )
            *token_spans, token_offsets = encoder_for(tokenizer_path).spans(texts)
            counts, n_overlaps = allocate_tokens(*token_spans, starts, ends, rule)
            sections = pa.StructArray.from_arrays(
                [
                    names,
                    starts - text_offsets[text_indices],
                    ends - text_offsets[text_indices],
                    counts,
                ],
                ["name", "start", "end", "n_tokens"],
            )
            section_offsets = lengths_to_offsets(
                np.bincount(text_indices, minlength=len(texts))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].cast(pa.int64()),
                    "n_tokens": np.diff(token_offsets),
                    "n_crossing": np.diff(
                        np.flatnonzero(n_overlaps > 1).searchsorted(token_offsets)
                    ),
                    "n_outside": np.diff(
                        np.flatnonzero(n_overlaps < 1).searchsorted(token_offsets)
                    ),
                    "sections": pa.ListArray.from_arrays(section_offsets, sections),
                }
            )

    return df.mapInArrow(count_partition, _COUNTS_SCHEMA)


def allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    section_starts: np.ndarray,
    section_ends: np.ndarray,
    rule: AllocationRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count per section and the number of sections each token overlaps.

    Sections must be sorted and disjoint.
    """
    first = section_ends.searchsorted(token_starts, "right")
    stop = section_starts.searchsorted(token_ends)
    n_overlaps = stop - first
    counts = np.bincount(first[n_overlaps == 1], minlength=len(section_starts)).astype(
        float
    )
    crossing = np.flatnonzero(n_overlaps > 1)
    token_indices = crossing.repeat(n_overlaps[crossing])
    section_indices = concat_ranges(first[crossing], stop[crossing])
    overlap_lengths = np.minimum(
        token_ends[token_indices], section_ends[section_indices]
    )
    overlap_lengths -= np.maximum(
        token_starts[token_indices], section_starts[section_indices]
    )
    pair_offsets = lengths_to_offsets(n_overlaps[crossing])
    if rule is AllocationRule.PROPORTIONAL:
        totals = np.diff(lengths_to_offsets(overlap_lengths)[pair_offsets])
        np.add.at(
            counts,
            section_indices,
            overlap_lengths / totals.repeat(n_overlaps[crossing]),
        )
    else:
        sort_key = {
            AllocationRule.FIRST: section_indices,
            AllocationRule.LAST: -section_indices,
            AllocationRule.LARGEST: -overlap_lengths,
        }[rule]
        np.add.at(
            counts,
            section_indices[np.lexsort((sort_key, token_indices))[pair_offsets[:-1]]],
            1.0,
        )
    return counts, n_overlaps


def _split_sections(texts: pa.Array, boundary: re.Pattern) -> pa.ListArray:
    """Return spans from the start of each text to each section end; overlaps are clipped later."""
    ends = [
        [*map(re.Match.end, boundary.finditer(text)), len(text)]
        for text in texts.to_pylist()
    ]
    flat_ends = np.concatenate(ends)
    spans = pa.StructArray.from_arrays(
        [pa.nulls(len(flat_ends), pa.string()), np.zeros_like(flat_ends), flat_ends],
        ["name", "start", "end"],
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(text_ends) for text_ends in ends]), spans
    )


def _make_spans_disjoint(
    spans: pa.ListArray, text_offsets: np.ndarray
) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Clip spans into disjoint sections and return their text indices, names, starts and ends.

    Starts and ends are offsets into the concatenated texts.
    """
    text_indices = np.arange(len(spans)).repeat(
        spans.value_lengths().fill_null(0).to_numpy()
    )
    names, starts, ends = spans.flatten().flatten()
    text_lengths = np.diff(text_offsets)[text_indices]
    text_starts = text_offsets[text_indices]
    starts = (
        starts.fill_null(int(text_offsets[-1])).to_numpy().clip(0, text_lengths)
        + text_starts
    )
    ends = ends.fill_null(0).to_numpy().clip(0, text_lengths) + text_starts
    order = np.flatnonzero(starts < ends)
    order = order[starts[order].argsort(kind="stable")]
    starts, ends = starts[order], ends[order]
    starts[1:] = np.maximum(starts[1:], np.maximum.accumulate(ends)[:-1])
    non_empty = starts < ends
    return (
        text_indices[order[non_empty]],
        names.take(order[non_empty]),
        starts[non_empty],
        ends[non_empty],
    )
