"""Test inverted-index decontamination against a brute-force sliding-window search."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.llm.corpora import (
    make_document,
    create_documents_df,
    items,
    make_edge_case_documents,
    split_alphanumeric_words,
    generate_words,
    read_table_rows,
)
from tests.support import to_multiset, index_by_key
from volkeeper.llm import decontamination, jobs
from volkeeper.llm.decontamination import (
    find_benchmark_matches,
    summarize_contamination,
    build_inverted_index,
)


def index_benchmark_windows(benchmark, width):
    ids_by_window = defaultdict(set)
    for item_id, text in benchmark:
        words = split_alphanumeric_words(text)
        for start in range(max(len(words) - width, 0) + bool(words)):
            ids_by_window[tuple(words[start : start + width])].add(item_id)
    return ids_by_window


def compute_expected_matches(rows, benchmark, width):
    ids_by_window = index_benchmark_windows(benchmark, width)
    expected = Counter()
    lengths = set(map(len, ids_by_window))
    for row in rows:
        words = split_alphanumeric_words(row["text"])
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := ids_by_window.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ids - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        expected[
            row["doc_id"],
            len(words),
            len(matched_positions),
            len(matched_ids),
            digest,
            bool(matched_positions),
        ] += 1
    return expected


def test_summary_matches_sliding_window_search(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_BROADCAST_ROWS", 0)
    rng = random.Random(0)
    rows = [
        make_document(n, " ".join(generate_words(n, rng.randrange(80), vocabulary=5)))
        for n in range(60)
    ]
    rows += [
        make_document(100, "É, é!"),
        make_document(101, "é é"),
        make_document(102, "la " * 3000),
        *make_edge_case_documents(),
    ]
    benchmark = [
        (n, ", ".join(generate_words(-n, 3 + n % 6, vocabulary=5)))
        for n in range(1, 13)
    ]
    benchmark += [
        (20, "One"),
        (20, "One"),
        (21, None),
        (22, "?!"),
        (None, "no ID"),
        (23, "É é"),
    ]
    benchmark += [
        (24, "la la la la la"),
        (25, " ".join(generate_words("long", 60_000)[-30:])),
    ]
    summary_df = summarize_contamination(
        create_documents_df(spark, rows), items(spark, benchmark), window=4
    )
    assert to_multiset(summary_df.drop("n_near")) == compute_expected_matches(
        rows, benchmark, 4
    )


@pytest.mark.parametrize("lists", [1, 3])
def test_near_match_requires_words_in_order_within_slop(spark, lists):
    rows = [
        make_document(n, " ".join(generate_words(n, 150, vocabulary=7)))
        for n in range(40)
    ]
    benchmark = [
        (n, " ".join(generate_words(-n, 4, vocabulary=7))) for n in range(1, 9)
    ]
    documents_df = create_documents_df(spark, rows)
    ids_by_window = index_benchmark_windows(benchmark, 4)
    expected = set()
    for row in rows:
        words = split_alphanumeric_words(row["text"])
        for first in range(len(words)):
            for rest in combinations(range(first + 1, min(first + 6, len(words))), 3):
                for item_id in ids_by_window.get(
                    tuple(words[n] for n in (first, *rest)), ()
                ):
                    expected.add(
                        (row["doc_id"], item_id, first, rest[-1], rest[-1] - first - 3)
                    )
    matches_df = find_benchmark_matches(
        documents_df,
        items(spark, benchmark),
        window=4,
        lists=lists,
        index=build_inverted_index(documents_df),
    )
    actual = set(to_multiset(matches_df.drop("row_id")))
    assert actual <= expected
    for doc_id, item_id, first, last, _ in expected:
        assert any(
            m[:2] == (doc_id, item_id) and first <= m[2] and m[3] <= last
            for m in actual
        )


def test_drops_only_documents_matching_ten_consecutive_words(spark):
    item = "a b c d e f g h i j k"
    rows = [
        make_document(1, "x, B-c d e f\ng h i j K!"),
        make_document(1, "the same id with a clean text"),
        make_document(2, "a b c d e f g h i"),
        make_document(3, "a b c d e and f g h i j"),
        make_document(None, item),
        make_document(4, None),
    ]
    documents_df = create_documents_df(spark, rows)
    clean_df = decontamination.drop_contaminated(
        documents_df, items(spark, [(1, item)])
    )
    assert clean_df.columns == documents_df.columns
    assert index_by_key(clean_df, "doc_id", "text") == {
        r["doc_id"]: r["text"] for r in rows[1:4] + rows[5:]
    }


def test_job_matches_sliding_window_search(spark, sample):
    data_dir = sample(0.01)
    benchmark = [tuple(row.values()) for row in read_table_rows(data_dir, "benchmark")]
    expected = compute_expected_matches(read_table_rows(data_dir), benchmark, 10)
    assert any(row[-1] for row in expected)
    assert (
        to_multiset(jobs.contamination_report(spark, data_dir).drop("n_near"))
        == expected
    )
