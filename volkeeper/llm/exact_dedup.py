"""Exact deduplication using an extendible hash index on shared storage.

An index is a folder of tables. ``directory`` maps the prefix of a text's hash key to a bucket,
which is a range of keys, and ``pages`` holds each bucket's distinct texts in key order. A bucket
that would overflow is split on one more bit, and the directory doubles whenever a bucket's local
depth exceeds the global depth. Each bucket is processed by one task, which chains texts with the
same key and compares their bytes, so a hash collision never merges different texts.

An incremental batch shuffles only its own texts. The tasks for the affected buckets load their
pages through the :mod:`bucket directory <volkeeper.llm.shelf>`; no other page is read or written.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a space.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sha2,
    shiftright,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from volkeeper.llm.runtime import Workspace, iter_record_batches, stored
from volkeeper.llm.shelf import KEY_BITS, BucketDirectory
from volkeeper.sources.files import Folder

BUCKET_BYTES = 16 << 20
# Caps the directory, which is broadcast, at four million slots. Beyond that, buckets grow instead.
MAX_DEPTH = 22
# A task pre-aggregates duplicates across this many bytes of distinct text before flushing.
_RUN_BYTES = 32 << 20
# Memory overhead per buffered text and per id, excluding the data itself.
_ENTRY_BYTES = 200
_ID_BYTES = 40
# Matches any run of whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_PAGE_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "key": pa.int64(),
        "text": pa.binary(),
        "n_bytes": pa.int32(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "keeper": pa.int64(),
        "tickets": pa.list_(pa.int64()),
    }
)


def find_exact_duplicates(
    documents: DataFrame,
    *,
    index_dir: str | None = None,
    earlier_index: str | None = None,
    bucket_bytes: int = BUCKET_BYTES,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Group equal texts and keep the row with the smallest id of each group.

    Returns for each row its ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the
    ``text_sha256`` of the normalized text. A null text is empty. Null ids come last. Exactly one
    row of a group is kept, even if that row is repeated.

    Args:
        index_dir: a new folder to keep the index in.
        earlier_index: the index of documents that were deduplicated before. Their rows stay and
            count toward the groups. It is not changed, but the new index goes on using some of its
            pages: keep the folders that the new one lists in its table ``batches``.
        bucket_bytes: the distinct text that one owner task holds at a time.
        key_bits: how many of a key's bits come from the text; the same as in ``earlier_index``.
    """
    spark = documents.sparkSession
    key = (
        xxhash64("text")
        .bitwiseAND(2**KEY_BITS - 2 ** (KEY_BITS - key_bits))
        .alias("key")
    )
    with Workspace(spark, "exact-dedup") as workspace:
        partial_groups = workspace.step(
            _preaggregate_duplicates(documents).select(
                "*",
                key,
                octet_length("text").alias("n_bytes"),
                sha2("text", 256).alias("text_sha256"),
                monotonically_increasing_id().alias("ticket"),
            )
        )
        entries = partial_groups.selectExpr(
            "key",
            "text",
            "n_bytes",
            "ticket",
            "ids[0] AS keep_id",
            "size(ids) AS group_size",
        )
        hash_directory, bucket_directory = HashDirectory(), BucketDirectory()
        if earlier_index:
            hash_directory = HashDirectory.read(spark, f"{earlier_index}/directory")
            bucket_directory = BucketDirectory.read(spark, earlier_index)
        slot_sizes = _compute_slot_sizes(
            entries, bucket_directory, hash_directory.depth, bucket_bytes
        )
        hash_directory.split_overfull(slot_sizes, bucket_bytes)
        bucket_directory = bucket_directory.split(hash_directory.first_keys())
        output_dir = index_dir or workspace.path("steps")
        slots = stored(
            spark.createDataFrame(hash_directory.slots()), f"{output_dir}/directory"
        )
        bucketed_entries = entries.join(
            broadcast(slots), _directory_slot(hash_directory.depth) == col("slot")
        )
        pages = _build_pages(bucketed_entries, bucket_directory)
        pages = (
            _write_index(pages, bucket_directory, index_dir)
            if index_dir
            else workspace.step(pages)
        )
        group_assignments = pages.selectExpr(
            "explode(tickets) AS ticket", "keep_id", "group_size", "keeper"
        )
        return workspace.result(
            partial_groups.select("ticket", "ids", "text_sha256")
            .join(group_assignments, "ticket")
            .selectExpr("*", "posexplode(ids) AS (place, doc_id)")
            .selectExpr(
                "doc_id",
                "keep_id",
                "group_size",
                "ticket <=> keeper AND place = 0 AS kept",
                "text_sha256",
            )
        )


@dataclass
class HashDirectory:
    """An extendible hashing directory, stored as the local depth of each slot's bucket.

    A bucket of local depth ``d`` holds the keys that share a ``d``-bit prefix.
    """

    local_depths: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int32))

    @property
    def depth(self) -> int:
        """The global depth: the number of leading key bits that select a slot."""
        return len(self.local_depths).bit_length() - 1

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> HashDirectory:
        slots = spark.read.parquet(path).toArrow().sort_by("slot")
        return cls(slots["local_depth"].to_numpy().copy())

    def buckets(self) -> np.ndarray:
        """Return the bucket id of each slot. Buckets are numbered in key order."""
        is_bucket_start = (
            np.arange(len(self.local_depths)) % (1 << self.depth - self.local_depths)
            == 0
        )
        return is_bucket_start.cumsum(dtype=np.int32) - 1

    def first_keys(self) -> np.ndarray:
        """Return the lowest key of each bucket."""
        return np.unique(self.buckets(), return_index=True)[1] << KEY_BITS - self.depth

    def slots(self) -> pa.Table:
        columns = [np.arange(len(self.local_depths)), self.buckets(), self.local_depths]
        return pa.table(columns, ["slot", "bucket", "local_depth"])

    def split_overfull(self, slot_sizes: np.ndarray, capacity: int) -> None:
        """Split buckets until they fit within ``capacity``.

        ``slot_sizes`` is indexed by key prefix, and the prefix length limits the split depth.
        """
        max_depth = len(slot_sizes).bit_length() - 1
        while True:
            buckets = self.buckets()
            bucket_sizes = np.bincount(
                buckets, slot_sizes.reshape(len(buckets), -1).sum(axis=1)
            )
            should_split = (bucket_sizes[buckets] > capacity) & (
                self.local_depths < max_depth
            )
            if not should_split.any():
                return
            self.local_depths[should_split] += 1
            if self.local_depths.max() > self.depth:
                self.local_depths = self.local_depths.repeat(2)


def _preaggregate_duplicates(documents: DataFrame) -> DataFrame:
    """Normalize texts and combine duplicates map-side, collecting their ids in ascending order."""
    schema = pa.schema({"text": pa.binary(), "ids": pa.list_(pa.int64())})

    def flush(ids_by_text: dict[bytes, list[int | None]]) -> Iterator[pa.RecordBatch]:
        rows = (
            {"text": text, "ids": sorted(ids, key=_id_sort_key)}
            for text, ids in ids_by_text.items()
        )
        return iter_record_batches(rows, schema, "text")

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ids_by_text, buffered_bytes = {}, 0
        for batch in batches:
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            ):
                buffered_bytes += (
                    _ID_BYTES if text in ids_by_text else _ENTRY_BYTES + len(text)
                )
                ids_by_text.setdefault(text, []).append(doc_id)
            if buffered_bytes >= _RUN_BYTES:
                yield from flush(ids_by_text)
                ids_by_text, buffered_bytes = {}, 0
        yield from flush(ids_by_text)

    normalized_text = regexp_replace(
        coalesce("text", lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
    ).cast("binary")
    texts = documents.select(
        col("doc_id").cast("bigint").alias("doc_id"), normalized_text.alias("text")
    )
    return texts.mapInArrow(combine_partition, from_arrow_schema(schema))


def _directory_slot(depth: int) -> Column:
    return shiftright("key", KEY_BITS - depth)


def _compute_slot_sizes(
    entries: DataFrame,
    bucket_directory: BucketDirectory,
    min_depth: int,
    bucket_bytes: int,
) -> np.ndarray:
    """Return the bytes of distinct text per key prefix, using a few more bits than buckets need."""
    entry_sizes = entries.selectExpr("key", f"n_bytes + {_ENTRY_BYTES}L AS size")
    total_bytes = entry_sizes.selectExpr("coalesce(sum(size), 0)").first()[0] + int(
        bucket_directory.loads.sum()
    )
    depth = max(
        min_depth, min((total_bytes // bucket_bytes).bit_length() + 2, MAX_DEPTH)
    )
    new_slot_sizes = (
        entry_sizes.distinct().groupBy(_directory_slot(depth)).sum("size").toArrow()
    )
    slot_sizes = bucket_directory.split(np.arange(1 << depth) << KEY_BITS - depth).loads
    slot_sizes[new_slot_sizes[0].to_numpy()] += new_slot_sizes[1].to_numpy()
    return slot_sizes


def _build_pages(entries: DataFrame, bucket_directory: BucketDirectory) -> DataFrame:
    """Range-partition entries by bucket and build a page for each affected bucket."""
    spark = entries.sparkSession
    n_buckets = len(bucket_directory.first_keys)
    buckets_per_partition = max(
        n_buckets // int(spark.conf.get("spark.sql.shuffle.partitions")), 1
    )
    directory_broadcast = spark.sparkContext.broadcast(bucket_directory)

    def merge_bucket(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bucket = key[1].as_py()
        existing_entries = (
            entry | {"bucket": bucket, "ticket": None}
            for entry in directory_broadcast.value.entries(bucket)
        )
        yield from _build_bucket_page(
            chain(
                existing_entries,
                (entry for batch in batches for entry in batch.to_pylist()),
            )
        )

    return (
        entries.withColumn("owner", expr(f"int(bucket DIV {buckets_per_partition})"))
        .repartitionById(-(-n_buckets // buckets_per_partition), "owner")
        .groupBy("owner", "bucket")
        .applyInArrow(merge_bucket, from_arrow_schema(_PAGE_SCHEMA))
    )


def _write_index(
    pages: DataFrame, bucket_directory: BucketDirectory, index_dir: str
) -> DataFrame:
    """Write each page to its own file, then write the bucket directory that references them."""
    spark = pages.sparkSession
    pages_path = Folder(spark, index_dir).path("pages")
    sorted_pages = pages.sortWithinPartitions("bucket", "key")
    sorted_pages.write.parquet(pages_path, partitionBy="bucket", compression="zstd")
    written_pages = spark.read.schema(pages.schema).parquet(pages_path)
    bucket_sizes = (
        written_pages.groupBy("bucket")
        .agg(expr(f"sum(n_bytes + {_ENTRY_BYTES}L)"))
        .toArrow()
    )
    bucket_directory.with_batch(
        pages_path, bucket_sizes[0].to_numpy(), bucket_sizes[1].to_numpy()
    ).write(spark, index_dir)
    return written_pages


def _build_bucket_page(entries: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    """Deduplicate a bucket's entries, collecting the entry ids (``tickets``) of each distinct text.

    An entry from an earlier index has a null ``ticket``, and its row is kept regardless of the new
    rows' ids.
    """
    groups_by_key: dict[int, list[dict]] = {}
    for entry in entries:
        entry_id = entry["ticket"]
        groups = groups_by_key.setdefault(entry["key"], [])
        group = next(
            (group for group in groups if group["text"] == entry["text"]), None
        )
        priority = (entry_id is not None, _id_sort_key(entry["keep_id"]), entry_id)
        if group is None:
            groups.append(
                group := entry | {"group_size": 0, "tickets": [], "claim": priority}
            )
        if priority <= group["claim"]:
            group.update(claim=priority, keep_id=entry["keep_id"], keeper=entry_id)
        group["group_size"] += entry["group_size"]
        if entry_id is not None:
            group["tickets"].append(entry_id)
    yield from iter_record_batches(
        (group for key in sorted(groups_by_key) for group in groups_by_key[key]),
        _PAGE_SCHEMA,
        "text",
    )


def _id_sort_key(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0
