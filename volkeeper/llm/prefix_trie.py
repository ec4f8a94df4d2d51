"""Build a trie of conversations to find shared prefixes and the savings from deduplicating them.

Prefixes are identified by 128-bit digests, so no text is shuffled. A count-min sketch of the digests
proves that most prefixes are unique to one conversation. Their extensions are then unique too, so
these tails become nodes without a shuffle. Only potentially shared prefixes are grouped.

Subtree totals need no trie traversal. A node's *owner* is its member with the smallest id. Each
conversation passes through nodes owned by others up to its *fork*, and owns all nodes after that. A
subtree total is thus the sum, over its root's members, of what each owns or passes through below.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, shiftright, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from volkeeper.llm.corpus import valid_text
from volkeeper.llm.count_min import MAX_BYTES, CountMinSketch
from volkeeper.llm.runtime import Workspace, iter_record_batches, configure_session
from volkeeper.operators.keyed import lookup_join, union_by_name
from volkeeper.operators.ordered import Nearest, OrderedGroups, RunningAggregate, Total

_PREFIX_KEY_COLUMNS = ["depth", "high", "low"]
_TURN_ORDER = ("turn", "content", "line")
# The owner of a node's parent. Valid only when evaluated on the row of the node's owner.
_PARENT_ID_SQL = (
    "CASE WHEN depth = fork.depth + 1 THEN fork.owner WHEN depth > 0 THEN conv_id END"
)
# Members are bucketed by id range into runs of at most 2 ** _RUN_BITS ids.
_RUN_BITS = 16
_END_DIGESTS_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()}
)


@dataclass(frozen=True)
class PrefixTrie:
    """A conversation trie whose nodes are keyed by smallest member ``conv_id`` and ``depth``.

    Attributes:
        nodes: the key columns, ``parent_conv_id`` (null for the root), the member count
            ``n_convs``, ``n_children``, the subtree's leaf count ``n_leaves``, ``saved_tokens`` and
            ``n_ends``, the number of members that end at the node. Deduplicating a node saves the
            code points of its last turn's text for all members but one, and ``saved_tokens`` sums
            that over the subtree. A subtree includes its root.
        ends: each conversation's id as ``member``, with the ``conv_id``, ``depth`` and ``n_convs``
            of its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame


class _RunningXor(RunningAggregate):
    """Cumulative bitwise XOR."""

    def aggregate(self, order: Sequence[str]) -> str:
        return f"bit_xor({self.value})"

    def merge(self, local: str, carry: str) -> str:
        return f"{local} ^ coalesce({carry}, 0)"


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    sketch_bytes: int = MAX_BYTES,
) -> PrefixTrie:
    """Build a prefix trie from rows with ``conv_id``, ``turn``, ``role`` and ``text``.

    Each distinct sequence of the first d turns, compared by role and full text, is a node of depth
    d. The root has depth 0. A null role or text is treated as empty, and rows with a null
    ``conv_id`` are ignored. A null ``turn`` sorts first, ties are broken by the content's SHA-256,
    and a duplicate row counts as an additional turn. With no conversations, the trie has no nodes.

    Args:
        conversations: ``conv_id`` values of additional members, which may have no turns.
        sketch_bytes: maximum size of the broadcast sketch. An undersized sketch causes more
            prefixes to be grouped but produces the same trie.
    """
    spark = turns.sparkSession
    with Workspace(spark, "trie") as workspace:
        digests = workspace.step(_with_digests(turns).drop("role", "text"))
        prefixes = workspace.step(_compute_prefixes(digests, conversations))
        sketch = spark.sparkContext.broadcast(
            CountMinSketch.of(prefixes.select("low"), sketch_bytes)
        )

        @arrow_udf("boolean")
        def is_unique(digests: pa.Array) -> pa.Array:
            return pa.array(sketch.value.is_single(digests))

        kind = when(col("depth") == 0, "shared").when(is_unique("parent_low"), "tail")
        kind = kind.when(is_unique("low"), "head").otherwise("shared")
        classified = workspace.result(
            prefixes.withColumn("kind", kind).drop("parent_low")
        )
        shared = classified.where("kind = 'shared'")
        prefix_stats = workspace.step(
            shared.groupBy(*_PREFIX_KEY_COLUMNS).agg(
                F.expr("min(conv_id) AS owner"),
                F.expr("count(*) AS n_convs"),
                F.expr("every(is_last) AS is_leaf"),
            )
        )
        paths = workspace.result(
            _summarize_paths(lookup_join(shared, prefix_stats, _PREFIX_KEY_COLUMNS))
        )
        shared_nodes = workspace.result(
            _build_shared_nodes(lookup_join(shared, paths, "conv_id"))
        )
    heads = lookup_join(
        classified.where("kind = 'head'"), paths.select("conv_id", "fork"), "conv_id"
    )
    singleton_nodes = _build_singleton_nodes(
        union_by_name(heads, classified.where("kind = 'tail'"))
    )
    ends = union_by_name(
        paths.where("ending IS NOT NULL").selectExpr("conv_id AS member", "ending.*"),
        classified.where("kind <> 'shared' AND is_last").selectExpr(
            "conv_id AS member", "conv_id", "depth", "1L AS n_convs"
        ),
    )
    return PrefixTrie(union_by_name(shared_nodes, singleton_nodes), ends)


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a digest of the conversations that end at each.

    The digest covers the ascending, comma-separated ids. Runs of ids are sorted and concatenated in
    parallel. SHA-256 is sequential, so a node's runs are then streamed through a single task, which
    holds only one batch in memory at a time.
    """
    configure_session(trie.nodes.sparkSession)
    node_keys = ["conv_id", "depth"]
    digests = (
        trie.ends.where("n_convs > 1")
        .groupBy(*node_keys, shiftright("member", _RUN_BITS).alias("run"))
        .agg(F.expr("array_join(sort_array(collect_list(member)), ',') AS members"))
        .repartition(*node_keys)
        .sortWithinPartitions(*node_keys, "run")
        .mapInArrow(_hash_id_runs, from_arrow_schema(_END_DIGESTS_SCHEMA))
    )
    nodes = union_by_name(
        trie.nodes.where("n_convs > 1").join(digests, node_keys, "left"),
        trie.nodes.where("n_convs = 1"),
    )
    return nodes.selectExpr(
        "* EXCEPT (n_ends, ends_sha256)",
        "coalesce(ends_sha256, sha2(IF(n_ends = 0, '', string(conv_id)), 256)) AS ends_sha256",
        "n_ends",
    )


def get_node_turns(trie: PrefixTrie, turns: DataFrame) -> DataFrame:
    """Return the ``turns`` the trie was built from, with shared prefixes deduplicated.

    Each non-root node has one row: its ``conv_id``, ``depth``, ``parent_conv_id`` and ``n_convs``,
    and the ``role`` and ``text`` of its last turn, with nulls as empty strings. Following parent
    links from one of the trie's ``ends`` reconstructs that conversation in reverse order.
    """
    with Workspace(turns.sparkSession, "node-turns") as workspace:
        hashed_turns = workspace.result(_with_digests(turns))
    numbered_turns = OrderedGroups(hashed_turns, "conv_id", *_TURN_ORDER).scan(
        hashed_turns, {"depth": Total("1")}
    )
    node_keys = ["conv_id", "depth"]
    node_turns = trie.nodes.join(numbered_turns, node_keys)
    return node_turns.select(*node_keys, "parent_conv_id", "n_convs", "role", "text")


def drop_contained_conversations(trie: PrefixTrie, turns: DataFrame) -> DataFrame:
    """Drop the ``turns`` of conversations that duplicate or are a prefix of another in the trie.

    Among identical conversations, the one with the smallest id is kept. All columns are preserved,
    and rows with a null ``conv_id`` are dropped.
    """
    leaves = trie.nodes.where("n_children = 0").select("conv_id")
    rows = turns.select(col("conv_id").cast("bigint"), struct("*").alias("row"))
    return lookup_join(rows, leaves, "conv_id", "semi").select("row.*")


def _hash_id_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (conv_id, depth), runs in groupby(rows, itemgetter("conv_id", "depth")):
            digest = hashlib.sha256(next(runs)["members"].encode())
            for run in runs:
                digest.update(f",{run['members']}".encode())
            yield {
                "conv_id": conv_id,
                "depth": depth,
                "ends_sha256": digest.hexdigest(),
            }

    return iter_record_batches(iter_digests(), _END_DIGESTS_SCHEMA, "ends_sha256")


def _with_digests(turns: DataFrame) -> DataFrame:
    """Add a content digest to each turn.

    ``line`` is a unique tiebreaker, so even a large run of duplicate rows can be split into slices.
    """
    rows = turns.select("conv_id", "turn", valid_text("role"), valid_text())
    return rows.where("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "* EXCEPT (conv_id)",
        "unhex(sha2(concat(length(role), ':', role, text), 256)) AS content",
        "length(text) AS size",
        "monotonically_increasing_id() AS line",
    )


def _compute_prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one row per conversation and depth, starting at depth 0.

    ``before`` and ``through`` are the prefix's code point counts without and with its last turn.

    A prefix digest is the XOR of the hashes of each turn and its depth. Unlike a hash chain, it can
    be computed in parallel over the slices of a long conversation.
    """
    position_aggs = {
        "depth": Total("1"),
        "through": Total("size"),
        "goes_on": Nearest("true", backward=True, inclusive=False),
    }
    hashes = {half: f"xxhash64('{half}', depth, content)" for half in ("high", "low")}
    ordered_turns = OrderedGroups(turns, "conv_id", *_TURN_ORDER)
    prefixes = ordered_turns.scan(
        turns, position_aggs, {half: _RunningXor(expr) for half, expr in hashes.items()}
    )
    members = turns.selectExpr("conv_id", "false AS is_last")
    if conversations is not None:
        extra_members = conversations.selectExpr(
            "bigint(conv_id) AS conv_id", "true AS is_last"
        )
        members = union_by_name(members, extra_members.dropna())
    root_columns = [
        f"0L AS {name}"
        for name in (*_PREFIX_KEY_COLUMNS, "parent_low", "before", "through")
    ]
    return union_by_name(
        members.groupBy("conv_id")
        .agg(F.expr("every(is_last) AS is_last"))
        .selectExpr("*", *root_columns),
        prefixes.selectExpr(
            "conv_id",
            "goes_on IS NULL AS is_last",
            *_PREFIX_KEY_COLUMNS,
            f"low ^ {hashes['low']} AS parent_low",
            "through - size AS before",
            "through",
        ),
    )


def _summarize_paths(shared_prefixes: DataFrame) -> DataFrame:
    """Return each conversation's ``fork``, ``ending`` (null if in a tail) and ``owns_leaf``."""
    return shared_prefixes.groupBy("conv_id").agg(
        F.expr(
            "max(struct(depth, through, owner)) FILTER (WHERE owner <> conv_id) AS fork"
        ),
        F.expr(
            "max(struct(owner AS conv_id, depth, n_convs)) FILTER (WHERE is_last) AS ending"
        ),
        F.expr("every(NOT is_last OR (is_leaf AND owner = conv_id)) AS owns_leaf"),
    )


def _build_shared_nodes(members: DataFrame) -> DataFrame:
    nodes = members.groupBy(*_PREFIX_KEY_COLUMNS).agg(
        F.expr("min(conv_id) AS conv_id"),
        F.expr(f"min_by({_PARENT_ID_SQL}, conv_id) AS parent_conv_id"),
        F.expr("count(*) AS n_convs"),
        F.expr(
            "count_if(NOT is_last AND (fork.depth > depth) IS NOT TRUE) AS n_children"
        ),
        F.expr("count_if(owns_leaf) AS n_leaves"),
        F.expr(
            "sum(IF(fork.depth >= depth, fork.through - before, 0)) AS saved_tokens"
        ),
        F.expr("count_if(is_last) AS n_ends"),
    )
    return nodes.selectExpr("conv_id", "* EXCEPT (conv_id, high, low)")


def _build_singleton_nodes(prefixes: DataFrame) -> DataFrame:
    return prefixes.selectExpr(
        "conv_id",
        "depth",
        f"{_PARENT_ID_SQL} AS parent_conv_id",
        "1L AS n_convs",
        "bigint(NOT is_last) AS n_children",
        "1L AS n_leaves",
        "0L AS saved_tokens",
        "bigint(is_last) AS n_ends",
    )
