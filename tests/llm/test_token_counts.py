"""Test that per-section token counts follow the allocation rule and sum to the document total."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import aggregate, col, lit
from tokenizers import Tokenizer

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_words,
    read_table_rows,
)
from tests.support import to_multiset
from volkeeper.llm import jobs
from volkeeper.llm.encoding import resolve_tokenizer_path
from volkeeper.llm.token_counts import (
    AllocationRule,
    count_by_field,
    count_by_section,
    count_by_span,
)


@pytest.fixture(scope="module")
def token_spans():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def compute_expected_token_counts(token_offsets, section_by_offset, rule):
    """Return token counts per section, and how many tokens overlap multiple sections or none."""
    section_counts = dict.fromkeys(section_by_offset.values(), 0)
    n_crossing = 0
    n_outside = 0
    for start, end in token_offsets:
        overlaps = Counter(
            section_by_offset[offset]
            for offset in range(start, end)
            if offset in section_by_offset
        )
        n_crossing = n_crossing + (len(overlaps) > 1)
        n_outside = n_outside + (not overlaps)
        if rule is AllocationRule.PROPORTIONAL:
            for name, n_chars in overlaps.items():
                section_counts[name] += n_chars / overlaps.total()
        elif overlaps:
            names = list(overlaps)
            section_by_rule = {
                "first": names[0],
                "last": names[-1],
                "largest": max(names, key=overlaps.get),
            }
            section_counts[section_by_rule[rule]] += 1
    return section_counts, n_crossing, n_outside


@pytest.mark.parametrize("rule", AllocationRule)
def test_count_by_span_applies_allocation_rule_to_arbitrary_spans(
    spark, token_spans, rule
):
    rng = random.Random(0)
    rows = [(100, None, [("a", 0, 5)]), (101, "no spans", None)]
    for doc_id in range(60):
        text = " é日𝔘 ".join(generate_words(doc_id, rng.randrange(9)))
        bounds = [None, *range(-2, len(text) + 3)]
        spans = [
            (f"s{n}", rng.choice(bounds), rng.choice(bounds))
            for n in range(doc_id % 20)
        ]
        rows.append((doc_id, text, [*spans, None]))
    schema = (
        "doc_id long, text string, parts array<struct<label: string, a: int, b: int>>"
    )
    counts_df = count_by_span(
        spark.createDataFrame(rows, schema), col("parts"), rule=rule
    )
    actual = {row.doc_id: row for row in counts_df.collect()}
    for doc_id, text, spans in rows:
        valid_spans = sorted(
            (s for s in spans or () if s and None not in s), key=lambda s: max(s[1], 0)
        )
        section_by_offset = {}
        for name, start, end in valid_spans:
            section_by_offset = (
                dict.fromkeys(range(max(start, 0), min(end, len(text or ""))), name)
                | section_by_offset
            )
        section_counts, n_crossing, n_outside = compute_expected_token_counts(
            token_spans(text), section_by_offset, rule
        )
        row = actual[doc_id]
        assert {
            section.name: section.n_tokens for section in row.sections
        } == pytest.approx(section_counts)
        assert {
            offset: s.name for s in row.sections for offset in range(s.start, s.end)
        } == section_by_offset
        assert row[1:4] == (len(token_spans(text)), n_crossing, n_outside)
    assert any(row.n_crossing for row in actual.values())


def test_count_by_field_splits_token_crossing_field_boundary(spark):
    schema = "doc_id long, a string, b string, c string"
    records_df = spark.createDataFrame([(1, "hel", "lo world", None)], schema)
    (row,) = count_by_field(
        records_df, ["a", "c", "b"], separator="", rule="proportional"
    ).collect()
    assert (row.n_tokens, row.n_crossing, row.n_outside) == (2, 1, 0)
    assert [tuple(section) for section in row.sections] == [
        ("a", 0, 3, 0.6),
        ("b", 3, 11, 1.4),
    ]
    (row,) = count_by_field(records_df, ["a", "b"]).collect()
    assert (row.n_tokens, row.n_crossing, row.n_outside) == (4, 0, 1)


def test_sections_cover_all_tokens_in_edge_case_texts(spark, token_spans):
    rows = make_edge_case_documents()
    total = aggregate("sections.n_tokens", lit(0.0), lambda acc, count: acc + count)
    counts_df = count_by_section(
        create_documents_df(spark, rows), boundary="a "
    ).withColumn("total", total)
    assert to_multiset(
        counts_df, "doc_id", "n_tokens", "total", "n_outside"
    ) == Counter(
        (row["doc_id"], *[len(token_spans(row["text"]))] * 2, 0) for row in rows
    )


def test_sentence_token_counts_job_matches_reference(spark, sample, token_spans):
    actual = {
        row.doc_id: row
        for row in jobs.sentence_token_counts(spark, sample(0.001)).collect()
    }
    for row in read_table_rows(sample(0.001)):
        sentences = list(re.finditer(r"(?s)(?=.).*?(?:[.!?]\s+|\n\s*|\Z)", row["text"]))
        section_by_offset = {
            offset: n
            for n, sentence in enumerate(sentences)
            for offset in range(*sentence.span())
        }
        section_counts, n_crossing, _ = compute_expected_token_counts(
            token_spans(row["text"]), section_by_offset, AllocationRule.LARGEST
        )
        counts = list(section_counts.values())
        end_offsets = [sentence.end() for sentence in sentences]
        assert actual[row["doc_id"]][1:] == (
            sum(counts),
            n_crossing,
            len(end_offsets),
            end_offsets,
            counts,
        )
