"""Test divergences against a per-term reference under different stripe spill and shard sizes."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpora import (
    make_document,
    create_documents_df,
    make_edge_case_documents,
    generate_words,
)
from tests.support import assert_matches, to_multiset, configured, run_sql
from volkeeper.llm.divergence import (
    compute_smoothed_frequencies,
    compute_source_divergences,
    compute_stripe_divergences,
    build_term_stripes,
)
from volkeeper.llm.jobs import divergence_report
from volkeeper.session import written
from volkeeper.statements import load_statement


def compute_expected_divergences(rows, top_terms=200):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    expected = []
    for row in rows:
        lowercased = (row["text"] or "").encode().lower().decode()
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowercased)
        term_counts[row["lang"] or ""][row["source"] or ""].update(terms)
        doc_freqs[row["lang"] or ""].update(set(terms))

    def smooth_counts(counts, vocabulary):
        total = sum(counts[term] + 1 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}

    for lang, source_counts in term_counts.items():
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= 3]
        lang_freqs = smooth_counts(sum(source_counts.values(), Counter()), vocabulary)
        source_freqs = {
            source: smooth_counts(counts, vocabulary)
            for source, counts in source_counts.items()
        }
        for source, p in source_freqs.items():
            other_freqs = {
                other: q for other, q in source_freqs.items() if other != source
            }
            overrepresented = [
                t
                for t in vocabulary
                if source_counts[source][t] and p[t] > lang_freqs[t]
            ]
            scores_by_part = {
                "pair": {
                    o: sum((p[t] - q[t]) ** 2 // q[t] for t in p)
                    for o, q in other_freqs.items()
                },
                "term": {
                    t: (p[t] - lang_freqs[t]) ** 2 // lang_freqs[t]
                    for t in overrepresented
                },
            }
            for part, scores in scores_by_part.items():
                ranked = sorted(scores, key=lambda item: (-scores[item], item.encode()))
                for rank, item in enumerate(
                    ranked[: top_terms if part == "term" else None], 1
                ):
                    expected.append((lang, source, part, item, scores[item], rank))
    return Counter(expected)


def make_varied_documents():
    sources = ["hot", "hot", "hot", "books", None, "", "ünï", "code"]
    rows = [
        make_document(
            n,
            " ".join(generate_words(n, 40, 60 + 9 * (n % 8))),
            ["en", "de", None][n % 3],
            sources[n % 8],
        )
        for n in range(150)
    ]
    tied_rows = [
        make_document(200 + n, "Tie-TIE9tie ￿ 𝔘 Éa éa z", "xx", "ties")
        for n in range(3)
    ]
    sparse_rows = [
        make_document(300, "123 !?", "xx", "silent"),
        make_document(301, "z z z z z z z z", "xx", "other"),
    ]
    empty_vocab_rows = [
        make_document(400, "alone", "rare", "a"),
        make_document(401, None, "rare", "b"),
    ]
    return [
        *rows,
        *tied_rows,
        *sparse_rows,
        *empty_vocab_rows,
        make_document(500, "one source", "solo"),
        *make_edge_case_documents(),
    ]


@pytest.mark.parametrize(
    ("options", "batch_rows"),
    [({}, 10_000), ({"spill_cells": 40, "shard_cells": 90}, 7)],
)
def test_divergences_match_brute_force(spark, options, batch_rows):
    rows = [
        row
        for row in make_varied_documents()
        if not options or (row["n_chars"] or 0) < 9999
    ]
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        actual = to_multiset(
            compute_source_divergences(
                create_documents_df(spark, rows), top_terms=4, **options
            )
        )
    assert actual == compute_expected_divergences(rows, top_terms=4)
    assert ("rare", "a", "pair", "b", 0, 1) in actual


def test_incremental_stripes_match_full_recompute(spark):
    rows = [row for row in make_varied_documents() if (row["n_chars"] or 0) < 9999]
    stored_stripes = written(build_term_stripes(create_documents_df(spark, rows[::2])))
    merged_stripes = build_term_stripes(
        create_documents_df(spark, rows[1::2]), stored_stripes
    )
    assert to_multiset(
        compute_stripe_divergences(merged_stripes)
    ) == compute_expected_divergences(rows)


def test_many_sources_with_few_terms_each(spark):
    rows = [
        make_document(n, " ".join(generate_words(n, 6, 40)), source=f"s{n % 70}")
        for n in range(140)
    ]
    assert to_multiset(
        compute_source_divergences(create_documents_df(spark, rows))
    ) == compute_expected_divergences(rows)


def test_smoothed_frequencies_avoid_int64_overflow():
    counts = [0, 9_300_000_000, 10**14 + 7, 9 * 10**15 - 1]
    total = 9 * 10**15
    expected = [1 + 10**9 * (count + 1) // total for count in counts]
    assert compute_smoothed_frequencies(np.array(counts), total).tolist() == expected


def test_empty_input_returns_no_rows(spark):
    assert compute_source_divergences(create_documents_df(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, sample):
    expected = run_sql(sample(0.001), load_statement("divergence_report"))
    assert_matches(divergence_report(spark, sample(0.001)), expected)
