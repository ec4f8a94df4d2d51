"""Tests for the prefix trie against a brute-force reference. All chat turns are synthetic."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import read_table_rows
from tests.support import (
    simulate_large_tables,
    to_multiset,
    index_by_key,
    configured,
    values,
)
from volkeeper.llm.count_min import CountMinSketch
from volkeeper.llm.jobs import shared_prefixes
from volkeeper.llm.prefix_trie import (
    drop_contained_conversations,
    get_node_turns,
    build_prefix_trie,
    with_end_digests,
)
from volkeeper.llm.runtime import configure_session

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
CONFLICTING_COLUMNS = (
    "depth",
    "content",
    "size",
    "line",
    "kind",
    "low",
    "owner",
    "fork",
)


def create_turns_df(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(TURNS_SCHEMA.names, row)) for row in rows], TURNS_SCHEMA
    )
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def group_conversations(rows, turnless=()):
    """Map each conversation ID to its (role, text) pairs in turn order."""
    conversations = {conv_id: [] for conv_id in turnless}
    for conv_id, turn, role, text in rows:
        role, text = role or "", text or ""
        content_hash = sha256(f"{len(role)}:{role}{text}".encode()).digest()
        if conv_id is not None:
            conversations.setdefault(conv_id, []).append(
                (turn is not None, turn or 0, content_hash, role, text)
            )
    return {
        conv_id: tuple(turn[3:] for turn in sorted(turns))
        for conv_id, turns in conversations.items()
    }


def compute_expected_nodes(rows, turnless=()):
    conversations = group_conversations(rows, turnless)
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    child_counts = Counter()
    leaf_counts = Counter()
    saved_chars = Counter()
    nodes = Counter()
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        conv_ids = ids_by_prefix[prefix]
        terminal_ids = [
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        ]
        leaf_counts[prefix] += not child_counts[prefix]
        if prefix:
            saved_chars[prefix] += (len(conv_ids) - 1) * len(prefix[-1][1])
            child_counts[prefix[:-1]] += 1
            leaf_counts[prefix[:-1]] += leaf_counts[prefix]
            saved_chars[prefix[:-1]] += saved_chars[prefix]
        node_key = (
            conv_ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
        )
        totals = (
            len(conv_ids),
            child_counts[prefix],
            leaf_counts[prefix],
            saved_chars[prefix],
        )
        nodes[
            *node_key,
            *totals,
            sha256(",".join(terminal_ids).encode()).hexdigest(),
            len(terminal_ids),
        ] += 1
    return nodes


def branching_chats():
    rng = random.Random(3)
    conv_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-300_000, 300_000), 400)]
    rows = [
        (
            conv_id,
            turn,
            "user",
            rng.choice(["hi", "hi", "hi", "𝔘ü", "", f"only {conv_id}"]),
        )
        for conv_id in conv_ids
        for turn in range(rng.randrange(1, 9))
    ]
    long_conversation_rows = [
        (c, turn, "user", f"turn {turn}") for c in (1, 2) for turn in range(198 + c)
    ]
    edge_case_rows = [
        *[
            (3, 0, None, None),
            (4, None, "", ""),
            (4, -5, "user", "after the null turn"),
        ],
        *[
            (5, 0, "ab", "c"),
            (6, 0, "a", "bc"),
            (None, 0, "user", "of no conversation"),
        ],
        *[
            (7, 0, "user", "x"),
            (7, 1, "user", "y"),
            (8, 0, "user", "y"),
            (8, 1, "user", "x"),
        ],
        *[(9, 0, "user", "x"), (9, 0, "user", "y"), *[(10, 0, "user", "hi")] * 60],
        *[
            (c, 0, "user", "long " * 200_000 + suffix)
            for c, suffix in ((11, "a"), (12, "a"), (13, "b"))
        ],
    ]
    return rows + long_conversation_rows + edge_case_rows


@pytest.mark.parametrize(("sketch_bytes", "slice_rows"), [(1 << 20, 25_000), (1, 16)])
def test_trie_matches_brute_force_across_sketch_and_slice_sizes(
    spark, sketch_bytes, slice_rows
):
    rows = branching_chats()
    conversations_df = create_turns_df(spark, [(20,), (20,), (21,), (3,), (None,)])
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": 3 * slice_rows}
    with simulate_large_tables(spark, slice_rows), configured(spark, small_batch_conf):
        trie = build_prefix_trie(
            create_turns_df(spark, rows), conversations_df, sketch_bytes=sketch_bytes
        )
        assert to_multiset(with_end_digests(trie)) == compute_expected_nodes(
            rows, turnless=(20, 21)
        )
    assert values(trie.ends, "member") == sorted(
        {row[0] for row in rows} - {None} | {20, 21}
    )


@pytest.fixture(scope="module", params=[branching_chats, list])
def built(request, spark):
    """Return (rows, turns DataFrame, trie) for branching conversations and for empty input."""
    rows = request.param()
    turns_df = create_turns_df(spark, rows)
    return rows, turns_df, build_prefix_trie(turns_df)


def test_conversations_can_be_reconstructed_from_deduplicated_turns(built):
    rows, turns_df, trie = built
    node_turns = get_node_turns(trie, turns_df).toArrow().to_pylist()
    nodes = {(node["conv_id"], node["depth"]): node for node in node_turns}
    conversations = group_conversations(rows)

    def reconstruct_turns(conv_id, depth):
        if depth == 0:
            return ()
        node = nodes[conv_id, depth]
        return *reconstruct_turns(node["parent_conv_id"], depth - 1), (
            node["role"],
            node["text"],
        )

    terminal_nodes = index_by_key(trie.ends, "member", "conv_id", "depth")
    assert {
        member: reconstruct_turns(*node_key)
        for member, node_key in terminal_nodes.items()
    } == conversations
    prefixes = {
        turns[: index + 1]
        for turns in conversations.values()
        for index in range(len(turns))
    }
    assert len(node_turns) == len(prefixes)


def test_drops_duplicates_and_prefixes_of_other_conversations(built):
    rows, turns_df, trie = built
    conversations = group_conversations(rows)
    proper_prefixes = {
        turns[:depth] for turns in conversations.values() for depth in range(len(turns))
    }
    min_id_by_turns = {
        conversations[c]: c
        for c in sorted(conversations, reverse=True)
        if conversations[c] not in proper_prefixes
    }
    deduplicated_df = drop_contained_conversations(trie, turns_df)
    assert deduplicated_df.columns == turns_df.columns
    assert to_multiset(deduplicated_df, *TURNS_SCHEMA.names) == Counter(
        row for row in rows if row[0] in min_id_by_turns.values()
    )


def test_small_trie_matches_hand_computed_nodes(spark):
    conversations = {
        5: ["hello", "a"],
        6: ["hello", "bb"],
        7: ["hello", "bb"],
        8: ["hello"],
        9: ["bye"],
    }
    rows = [
        (c, n, "user", text)
        for c, texts in conversations.items()
        for n, text in enumerate(texts)
    ]
    trie = build_prefix_trie(create_turns_df(spark, rows))
    assert set(to_multiset(trie.nodes)) == {
        (5, 0, None, 5, 2, 3, 17, 0),
        (5, 1, 5, 4, 2, 2, 17, 1),
        (5, 2, 5, 1, 0, 1, 0, 1),
        (6, 2, 5, 2, 0, 1, 2, 2),
        (9, 1, 5, 1, 0, 1, 0, 1),
    }
    terminal_nodes = index_by_key(trie.ends, "member", "conv_id", "depth")
    assert terminal_nodes == {5: (5, 2), 6: (6, 2), 7: (6, 2), 8: (5, 1), 9: (9, 1)}


@pytest.mark.parametrize(
    "rows", [[], [(1, 0, "user", "alone"), (1, 1, "user", "still")]]
)
def test_handles_empty_input_and_single_conversation(spark, rows):
    assert to_multiset(
        with_end_digests(build_prefix_trie(create_turns_df(spark, rows)))
    ) == compute_expected_nodes(rows)


def test_sketch_detects_most_singletons_without_false_positives(spark):
    configure_session(spark)
    hashes_df = spark.range(60_000, numPartitions=5).selectExpr("id % 50000")
    for max_bytes, min_recall in ((1 << 20, 0.98), (6000, 0.0)):
        sketch = CountMinSketch.of(hashes_df, max_bytes)
        is_singleton = sketch.is_single(pa.array(range(50_000)))
        assert (
            not is_singleton[:10_000].any()
            and is_singleton[10_000:].mean() >= min_recall
        )
        assert sketch.bits.nbytes <= max_bytes


def test_job_matches_brute_force(spark, sample):
    rows = [
        tuple(row.values()) for row in read_table_rows(sample(0.01), "conversations")
    ]
    assert to_multiset(shared_prefixes(spark, sample(0.01))) == compute_expected_nodes(
        rows
    )
