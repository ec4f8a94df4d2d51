"""Tests that source mixing meets targets, preserves inclusion probabilities and is deterministic."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    make_document,
    create_documents_df,
    make_edge_case_documents,
    split_on_whitespace,
    read_table_rows,
)
from tests.support import to_multiset, index_by_key
from volkeeper.llm import jobs
from volkeeper.llm.mixing import (
    MixRecipe,
    build_mix_plan,
    mix_documents,
    pivotal_rounding,
)


def compute_expected_targets(rows):
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(split_on_whitespace(row["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)
    }, {}
    while weights:
        budget_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped_sources}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_sources
        }
    return targets


def assert_meets_targets(plan_df, rows):
    assert to_multiset(plan_df, "doc_id", "size") == Counter(
        (row["doc_id"], len(split_on_whitespace(row["text"]))) for row in rows
    )
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        assert row.taken == row.size * row.copies and 0 <= row.copies <= 3
        assert row.size == 0 or abs(row.copies - row.target / row.source_size) < 1
        rows_by_source[row.source].append(row)
    for source, target in compute_expected_targets(rows).items():
        source_rows = rows_by_source[source]
        assert source_rows[0].target == pytest.approx(target)
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(r.size for r in source_rows) / 2 + 1e-6
        )


def make_skewed_corpus():
    rng = random.Random(0)
    sources = ["hot"] * 20 + ["A", "b", "b", "é", "￿", "𝔘", "𝔘", None]
    rows = [
        make_document(n, "w " * rng.randrange(1, 60), source=rng.choice(sources))
        for n in range(500)
    ]
    return [
        *rows,
        make_document(600, "", source="blank"),
        *make_edge_case_documents(long_words=200),
    ]


def test_pivotal_rounding_preserves_inclusion_probabilities_and_total():
    sizes = [9, 7, 4, 4, 2, 0, 1]
    probabilities = [0.2, 0.9, 0.5, 0, 0.35, 0, 0.6]
    total_copies, num_trials = Counter(), 4000
    for seed in range(num_trials):
        rows = (
            {
                "n": n,
                "size": size,
                "mass": size * probability,
                "copies": 0,
                "lot": seed,
                "nodes": 2,
            }
            for n, (size, probability) in enumerate(zip(sizes, probabilities))
        )
        rounded_rows = list(pivotal_rounding(rows))
        assert sum(row["mass"] > 0 for row in rounded_rows) <= 1
        fractional_copies = {
            row["n"]: row["copies"] + row["mass"] / max(row["size"], 1)
            for row in rounded_rows
        }
        assert sum(
            fractional_copies[n] * size for n, size in enumerate(sizes)
        ) == pytest.approx(11.4)
        total_copies.update(fractional_copies)
    assert [total_copies[n] / num_trials for n in range(7)] == pytest.approx(
        probabilities, abs=0.03
    )


def test_deep_tree_meets_targets_regardless_of_row_order_and_partitioning(spark):
    rows = make_skewed_corpus()
    recipe = MixRecipe((5, 2, 1), fan_in=8)
    plan_df = build_mix_plan(create_documents_df(spark, rows), recipe)
    assert_meets_targets(plan_df, rows)
    assert to_multiset(
        build_mix_plan(create_documents_df(spark, rows[::-1], partitions=7), recipe)
    ) == to_multiset(plan_df)


def test_mix_contains_planned_number_of_copies(spark):
    documents_df = create_documents_df(spark, make_skewed_corpus())
    recipe = MixRecipe((5, 2, 1), seed=7)
    expected = Counter()
    for row in build_mix_plan(documents_df, recipe).collect():
        expected[row.doc_id, row.source] += row.copies
    mixed_df = mix_documents(documents_df, recipe)
    assert mixed_df.columns == documents_df.columns
    assert to_multiset(mixed_df, "doc_id", "source") == +expected


def test_heavily_duplicated_row_is_spread_across_partitions_and_meets_target(spark):
    rows = [make_document(1, "word", source="a")] * 28_000 + [
        make_document(2, "word", source="b")
    ] * 14_000
    mixed_df = mix_documents(create_documents_df(spark, rows), MixRecipe((5, 2)))
    assert to_multiset(mixed_df, "doc_id") == {(1,): 30_000, (2,): 12_000}
    assert (
        len(
            to_multiset(
                mixed_df.filter("doc_id = 1").selectExpr("spark_partition_id()")
            )
        )
        > 1
    )


def test_per_source_weights_with_budget_exceeding_capacity(spark):
    rows = [
        make_document(n, "two words", source=source)
        for n, source in enumerate(["a", "b", None] * 10)
    ]
    weights_df = spark.createDataFrame(
        pa.table({"source": ["a", None, "gone"], "weight": [9, 1, 5]})
    )
    plan_df = build_mix_plan(
        create_documents_df(spark, rows), MixRecipe(weights_df, budget=5, max_copies=2)
    )
    totals_df = plan_df.groupBy("source", "target").sum("taken")
    assert index_by_key(totals_df, "source", "target", "sum(taken)") == {
        "a": (40, 40),
        "b": (0, 0),
        None: (40, 40),
    }


def test_long_texts_are_counted_without_truncation(spark):
    rows = [*make_skewed_corpus()[:50], *make_edge_case_documents(long_words=200_000)]
    assert_meets_targets(
        build_mix_plan(create_documents_df(spark, rows), MixRecipe((5, 2, 1))), rows
    )


def test_job_meets_targets(spark, sample):
    assert_meets_targets(
        jobs.source_mix(spark, sample(0.01)), read_table_rows(sample(0.01))
    )
