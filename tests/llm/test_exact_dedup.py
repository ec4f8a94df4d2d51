"""Test exact deduplication, including hash collisions and bucket splits."""

import hashlib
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
from tests.support import assert_matches, to_multiset, index_by_key, metered, run_sql
from volkeeper.llm import jobs
from volkeeper.llm.exact_dedup import HashDirectory, find_exact_duplicates
from volkeeper.llm.shelf import BucketDirectory
from volkeeper.statements import load_statement


def compute_expected_duplicates(rows):
    groups, expected = defaultdict(list), Counter()
    for row in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row["text"] or "")].append(
            row["doc_id"]
        )
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update(
            (doc_id, ids[0], len(ids), n == 0, digest) for n, doc_id in enumerate(ids)
        )
    return expected


@pytest.mark.parametrize("options", [{}, {"bucket_bytes": 2000}, {"key_bits": 1}])
def test_groups_documents_by_normalized_text(spark, options):
    text_variants = [
        "a b",
        "a  b",
        "a\tb",
        "a \r\n b",
        " a b",
        "\na b",
        "a b ",
        "A b",
        "a b",
        "ab",
    ]
    rows = [
        make_document(n, " ".join(generate_words(n % 70 if n % 3 else 0, 9)))
        for n in range(200)
    ]
    rows += [
        make_document(300 + n, text) for n, text in enumerate(text_variants)
    ] + make_edge_case_documents()
    assert to_multiset(
        find_exact_duplicates(create_documents_df(spark, rows), **options)
    ) == compute_expected_duplicates(rows)


def test_splits_only_overfull_buckets_and_doubles_directory():
    directory = HashDirectory()
    directory.split_overfull(np.array([6, 6, 2, 2, 1, 1, 1, 1]), capacity=10)
    assert directory.buckets().tolist() == [0, 1, 2, 2, 3, 3, 3, 3]
    assert directory.local_depths.tolist() == [3, 3, 2, 2, 1, 1, 1, 1]


def test_unsplittable_bucket_stays_overfull():
    directory = HashDirectory()
    directory.split_overfull(np.array([0, 0, 0, 99]), capacity=10)
    assert directory.local_depths.tolist() == [1, 1, 2, 2]


def test_deduplicates_new_batch_against_stored_index(spark, tmp_path):
    first_index = str(tmp_path / "first")
    second_index = str(tmp_path / "second")
    old_rows = [make_document(100 + n, f"text {n % 5}") for n in range(10)]
    new_rows = [make_document(n, f"text\n{n}") for n in range(3, 40)]
    find_exact_duplicates(
        create_documents_df(spark, old_rows), index_dir=first_index, bucket_bytes=1500
    )
    result_df = find_exact_duplicates(
        create_documents_df(spark, new_rows),
        index_dir=second_index,
        earlier_index=first_index,
        bucket_bytes=1500,
    )
    assert index_by_key(result_df, "doc_id", "keep_id", "group_size", "kept") == {
        n: (100 + n, 3, False) if n < 5 else (n, 1, True) for n in range(3, 40)
    }
    before, after = (
        HashDirectory.read(spark, f"{index}/directory")
        for index in (first_index, second_index)
    )
    assert after.depth > before.depth
    bucket_by_key = index_by_key(
        spark.read.parquet(f"{second_index}/pages"), "key", "bucket"
    )
    assert len(bucket_by_key) == 40
    assert all(
        after.buckets()[key >> 63 - after.depth] == bucket
        for key, bucket in bucket_by_key.items()
    )


@pytest.mark.parametrize("key_bits", [63, 2])
def test_deduplicates_each_batch_against_all_previous_batches(
    spark, tmp_path, key_bits
):
    batches = [
        [make_document(500 + n, f"text {n % 40}") for n in range(60)]
        + make_edge_case_documents(),
        [
            make_document(400, "text\t7"),
            make_document(401, "long enough to split its bucket " * 300),
        ],
        [],
        [make_document(n, f"text {n % 90}") for n in range(120)]
        + make_edge_case_documents(),
    ]
    groups, previous_index = {}, None
    for batch_id, rows in enumerate(batches):
        index_dir = str(tmp_path / f"batch {batch_id}")
        expected = Counter()
        previous_groups = dict(groups)
        for (
            doc_id,
            first_id,
            group_size,
            is_kept,
            digest,
        ) in compute_expected_duplicates(rows).elements():
            keep_id, previous_size = previous_groups.get(digest, (first_id, 0))
            groups[digest] = keep_id, previous_size + group_size
            expected[
                doc_id, *groups[digest], is_kept and not previous_size, digest
            ] += 1
        options = {
            "index_dir": index_dir,
            "earlier_index": previous_index,
            "key_bits": key_bits,
        }
        assert (
            to_multiset(
                find_exact_duplicates(
                    create_documents_df(spark, rows), bucket_bytes=3000, **options
                )
            )
            == expected
        )
        previous_index = index_dir


def test_small_batch_avoids_shuffling_index_and_rewrites_only_affected_buckets(
    spark, tmp_path
):
    first_index = tmp_path / "first"
    second_index = tmp_path / "second"
    old_df = create_documents_df(
        spark, [make_document(n, f"text {n}") for n in range(3000)]
    )
    find_exact_duplicates(old_df, index_dir=str(first_index), bucket_bytes=30_000)
    new_df = create_documents_df(
        spark, [make_document(-1, "text 17"), make_document(-2, "another text")]
    )
    with metered(spark) as metrics:
        result_df = find_exact_duplicates(
            new_df,
            index_dir=str(second_index),
            earlier_index=str(first_index),
            bucket_bytes=30_000,
        )
    assert index_by_key(result_df, "doc_id", "keep_id") == {-1: 17, -2: -2}
    assert metrics["shuffled"] < 50
    assert [
        len(list(index.glob("pages/*/*.parquet")))
        for index in (first_index, second_index)
    ] == [32, 2]


def test_bucket_directory_drops_fully_superseded_folder():
    directory = (
        BucketDirectory()
        .with_batch("a", np.array([0]), np.array([80]))
        .split(np.array([0, 1 << 62]))
    )
    directory = directory.with_batch("b", np.array([1]), np.array([50]))
    assert (directory.folders, directory.loads.tolist()) == (["a", "b"], [40, 50])
    directory = directory.with_batch("c", np.array([0]), np.array([45]))
    assert (directory.folders, directory.batches.tolist()) == (["b", "c"], [1, 0])


def test_duplicates_are_combined_per_task_before_shuffle(spark, out):
    find_exact_duplicates(
        create_documents_df(spark, [make_document(n, "the same") for n in range(3000)]),
        index_dir=out,
    )
    (page,) = spark.read.parquet(f"{out}/pages").collect()
    assert (page.group_size, len(page.tickets)) == (3000, 3)


def test_job_matches_reference_sql(spark, sample):
    expected = run_sql(sample(0.01), load_statement("duplicate_report"))
    assert_matches(jobs.duplicate_report(spark, sample(0.01)), expected)
