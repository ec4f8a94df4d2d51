"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    make_document,
    create_documents_df,
    make_edge_case_documents,
    generate_words,
    split_on_whitespace,
)
from tests.support import assert_matches, to_multiset, index_by_key, run_sql
from volkeeper.llm import jaccard, jobs, set_skipping
from volkeeper.llm.components import smallest_reachable
from volkeeper.llm.runtime import Workspace
from volkeeper.llm.set_skipping import find_similar_sets, min_candidate_size
from volkeeper.llm.shingles import ShingleFrequencyOrder, Shingles
from volkeeper.llm.tiles import TiledJoin
from volkeeper.statements import load_statement


def shingle_set(text, width):
    words = split_on_whitespace(text)
    return {
        tuple(words[n : n + width]) for n in range(max(len(words) - width, 0) + 1)
    } - {()}


def are_similar(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def compute_expected_components(rows, width, percent):
    sets = [shingle_set(row["text"], width) for row in rows]
    components = [{n} for n in range(len(rows))]
    link_counts = Counter()
    for a, b in combinations(range(len(rows)), 2):
        if are_similar(sets[a], sets[b], percent):
            link_counts.update((a, b))
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    component_ids = [
        min({rows[m]["doc_id"] for m in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        (row["doc_id"], len(sets[n]), component_ids[n], link_counts[n])
        for n, row in enumerate(rows)
    )


def generate_near_duplicate_clusters(seed, num_clusters=8, variants_per_cluster=18):
    """Generate documents by slightly editing earlier ones, so many pairs are near the threshold."""
    rng, texts = random.Random(seed), []
    footer = generate_words("footer", 12)
    for cluster in range(num_clusters):
        variants = [
            generate_words(
                f"{seed} {cluster}", rng.choice([2, 8, 40, 90, 200]), vocabulary=60
            )
        ]
        for _ in range(variants_per_cluster):
            words = list(rng.choice(variants))
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(2)] = generate_words(
                rng.random(), rng.randrange(3)
            )
            variants.append(words)
        texts += [" ".join(words + footer * (cluster % 2)) for words in variants]
    rng.shuffle(texts)
    return [make_document(n, text) for n, text in enumerate(texts)]


def generate_random_sets(seed):
    rng, sets = random.Random(seed), []
    for _ in range(6):
        base = set(rng.sample(range(400), rng.choice([1, 3, 10, 40, 150])))
        for _ in range(12):
            removed = rng.sample(sorted(base), rng.randrange(len(base) // 4 + 1))
            sets.append(
                base - set(removed) | set(rng.sample(range(400), rng.randrange(4)))
            )
    return sorted(sets, key=len)


def find_similar_pairs(sets, markers, percent):
    arrays = [np.array(sorted(tokens), np.uint64) for tokens in sets]
    matches = find_similar_sets(
        arrays, [np.array(set_markers, int) for set_markers in markers], percent
    )
    return sorted(
        (neighbor, index)
        for index, neighbors in matches
        for neighbor in neighbors.tolist()
    )


@pytest.mark.parametrize("percent", [10, 50, 80, 90, 100])
@pytest.mark.parametrize("seed", range(4))
def test_finds_each_similar_pair_once_unless_sets_share_a_marker(seed, percent):
    sets = generate_random_sets(seed)
    rng = random.Random(seed)
    markers = [rng.sample(range(-1, 4), rng.randrange(2)) for _ in sets]
    assert find_similar_pairs(sets, markers, percent) == [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if are_similar(sets[a], sets[b], percent)
        and not set(markers[a]) & set(markers[b])
    ]


def test_near_duplicates_reuse_results_of_one_reference_set():
    sets = [set(range(100)) - {n} | {100 + n} for n in range(50)]
    with mock.patch.object(
        set_skipping, "_Guide", wraps=set_skipping._Guide
    ) as guide_spy:
        assert len(find_similar_pairs(sets, [[]] * 50, 90)) == 50 * 49 // 2
    assert guide_spy.call_count == 1


@pytest.mark.parametrize("percent", [5, 50, 80, 90, 97, 100])
def test_similar_sets_share_enough_prefix_terms_when_rarest_shingles_differ(percent):
    for size in (*range(1, 130), 1000):
        for smaller_size in range(min_candidate_size(size, percent), size + 1):
            overlap = set_skipping.min_overlap(size, smaller_size, percent)
            larger_set = np.arange(size, dtype=np.uint64)[::-1] << 20
            smaller_set = larger_set[size - smaller_size :].copy()
            smaller_set[: smaller_size - overlap] += 1 << 50
            shared_terms = np.intersect1d(
                jaccard._build_prefix_terms(larger_set, percent),
                jaccard._build_prefix_terms(smaller_set, percent),
            )
            assert len(shared_terms) > jaccard._prefix_extension_length(
                smaller_size, percent
            )


def test_equal_rank_shingles_are_ordered_consistently_across_texts():
    shingles = Shingles(pa.array(["a b c a b", "c b a"]), width=1)
    shingles.hashes &= 0xFFFF
    frequency_order = ShingleFrequencyOrder(
        np.zeros(1 << 20, np.uint8), np.zeros(1 << 22, np.uint8)
    )
    first, second = (tokens.tolist() for tokens in frequency_order.sets(shingles))
    assert first == second and len(first) == 3


@pytest.mark.parametrize(
    ("width", "percent", "chunk"), [(3, 90, 250_000), (2, 70, 700)]
)
def test_components_match_brute_force(spark, width, percent, chunk):
    rows = generate_near_duplicate_clusters(percent) + make_edge_case_documents(
        long_words=300 if chunk < 1000 else 30_000
    )
    components_df = jaccard.find_jaccard_components(
        create_documents_df(spark, rows),
        width=width,
        percent=percent,
        chunk_shingles=chunk,
    )
    assert to_multiset(components_df) == compute_expected_components(
        rows, width, percent
    )


def test_large_near_duplicate_cluster_is_counted_with_linear_edge_count(spark):
    page = generate_words("page", 150)
    rows = [
        make_document(n, " ".join([*page[: n % 150], str(n), *page[n % 150 + 1 :]]))
        for n in range(6000)
    ]
    rows.append(make_document(-1, " ".join(page[:135])))
    documents_df = create_documents_df(spark, rows)

    def check_edge_count(edges_df, workspace):
        assert edges_df.count() < 2 * len(rows)
        return smallest_reachable(edges_df, workspace)

    with mock.patch.object(jaccard, "smallest_reachable", check_edge_count):
        components_df = jaccard.find_jaccard_components(
            documents_df, width=3, percent=89, chunk_shingles=9000
        )
    truncated_shingles = shingle_set(rows[-1]["text"], 3)
    neighbor_ids = {
        r["doc_id"]
        for r in rows[:-1]
        if are_similar(shingle_set(r["text"], 3), truncated_shingles, 89)
    }
    assert 0 < len(neighbor_ids) < 6000
    expected = {n: (-1, 5999 + (n in neighbor_ids)) for n in range(6000)} | {
        -1: (-1, len(neighbor_ids))
    }
    assert index_by_key(components_df, "doc_id", "component_id", "n_links") == expected


def generate_templated_pages(count, edit_counts):
    rng, pages = random.Random(count), []
    for index in range(count):
        words = generate_words("page", 100)
        for position in rng.sample(range(100), rng.choice(edit_counts)):
            words[position] = f"{index}-{position}"
        pages.append(make_document(10_000 + index, " ".join(words)))
    return pages


def test_components_without_link_counts_match_brute_force(spark):
    rows = (
        generate_templated_pages(300, [2, 3, 4, 5, 6])
        + generate_near_duplicate_clusters(5)
        + make_edge_case_documents(300)
    )
    options = {"width": 3, "percent": 72, "chunk_shingles": 5000}
    components_df = jaccard.find_jaccard_components(
        create_documents_df(spark, rows), count_links=False, **options
    )
    assert to_multiset(components_df) == Counter(
        row[:3] for row in compute_expected_components(rows, 3, 72).elements()
    )


def test_templated_pages_far_from_consensus_are_replicated_to_few_tiles(spark):
    rows = generate_templated_pages(4000, [3])
    original_tile_links = TiledJoin._tile_links
    tile_row_counts = []

    def spy_tile_links(join, tiles_df):
        tile_row_counts.append(tiles_df.count())
        return original_tile_links(join, tiles_df)

    options = {"width": 3, "percent": 72, "chunk_shingles": 15_000}
    with mock.patch.object(TiledJoin, "_tile_links", spy_tile_links):
        components_df = jaccard.find_jaccard_components(
            create_documents_df(spark, rows), count_links=False, **options
        )
    assert to_multiset(components_df, "component_id") == {(10_000,): 4000}
    assert sum(tile_row_counts) < 5 * len(rows)


def test_deduplication_keeps_one_row_per_component_with_inclusive_threshold(spark):
    words = generate_words(1, 14)
    rows = [
        *[make_document(5, " ".join(words))] * 2,
        make_document(7, " ".join(words[:12]).upper()),
        make_document(8, " ".join(words[:10])),
        make_document(None, " ".join(words)),
        *[make_document(None, "nameless")] * 2,
        make_document(20, None),
        make_document(21, ""),
    ]
    documents_df = create_documents_df(spark, rows)
    deduplicated_df = jaccard.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert to_multiset(deduplicated_df, "doc_id") == Counter(
        [(5,), (8,), (None,), (20,), (21,)]
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    pairs = [*zip(path, path[1:]), *((n, 200) for n in range(100, 200)), (300, 300)]
    edges = pa.table({"node": list(map(max, pairs)), "root": list(map(min, pairs))})
    with Workspace(spark, "test") as workspace:
        roots = index_by_key(
            smallest_reachable(spark.createDataFrame(edges), workspace), "node", "root"
        )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(range(101, 201), 100)


def test_job_matches_reference_sql(spark, sample):
    expected = run_sql(sample(0.01), load_statement("similar_documents"))
    assert_matches(jobs.similar_documents(spark, sample(0.01)), expected)
