"""Test that the Bloom filter loses no rows, even when saturated, and avoids shuffling most rows."""

import pytest

from tests.llm.corpora import (
    make_document,
    create_documents_df,
    make_edge_case_documents,
)
from tests.support import to_multiset, metered, plan_of, values
from volkeeper.llm.corpus import row_id, exclude_rows
from volkeeper.operators.sieve import MAX_WORDS, KeyBloomFilter
from volkeeper.session import written


@pytest.mark.parametrize(
    ("n_keys", "max_words", "most_caught"),
    [(0, MAX_WORDS, 0), (1000, MAX_WORDS, 1400), (1000, 1, 20_000)],
)
def test_bloom_filter_splits_all_rows_without_false_negatives(
    spark, n_keys, max_words, most_caught
):
    df = spark.range(20_000)
    bloom_filter = KeyBloomFilter(spark.range(n_keys), "id", max_words)
    candidate_ids = values(bloom_filter.caught(df), "id")
    unmatched_ids = values(bloom_filter.passed(df), "id")
    assert sorted(candidate_ids + unmatched_ids) == list(range(20_000))
    assert candidate_ids[:n_keys] == list(range(n_keys))
    assert len(candidate_ids) <= most_caught


def test_excluding_few_documents_shuffles_few_rows(spark):
    documents_df = written(
        create_documents_df(
            spark,
            [make_document(n, f"text {n}") for n in range(5000)]
            + make_edge_case_documents(),
        )
    )
    exclude_condition = "doc_id IS NULL OR doc_id < 20 OR doc_id IN (9001, 9007, 9009)"
    excluded_ids_df = written(documents_df.filter(exclude_condition).select(row_id()))
    with metered(spark) as metrics:
        filtered_df = exclude_rows(documents_df, excluded_ids_df)
        assert to_multiset(filtered_df) == to_multiset(
            documents_df.filter(f"NOT ({exclude_condition})")
        )
    assert metrics["shuffled"] < 300
    assert "Python" not in plan_of(filtered_df)
