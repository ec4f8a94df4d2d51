"""Bucket-to-page directory for a hash index built incrementally from batches of documents.

A batch writes a new page for each bucket it updates. All other buckets keep pointing to a page
from an earlier batch. Buckets split but never merge, so each is contained in a single parent
bucket and, until it is updated, is just a key range on its parent's page.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from volkeeper.llm.runtime import resolve_filesystem, stored

KEY_BITS = 63
_NO_PAGE = -1
_BUCKET_COLUMNS = ("first_key", "load", "batch", "page")
_ENTRY_COLUMNS = ["key", "text", "n_bytes", "keep_id", "group_size"]


@dataclass
class BucketDirectory:
    """The first key, size in bytes and page location of each bucket, in key order.

    A page is identified by its batch (an index into ``folders``) and the id its bucket had in that
    batch. The defaults describe a new index with a single empty bucket.
    """

    first_keys: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    loads: np.ndarray = field(default_factory=lambda: np.zeros(1))
    batches: np.ndarray = field(default_factory=lambda: np.full(1, _NO_PAGE, np.int32))
    pages: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int32))
    folders: list[str] = field(default_factory=list)

    @classmethod
    def read(cls, spark: SparkSession, index_dir: str) -> BucketDirectory:
        buckets = (
            spark.read.parquet(f"{index_dir}/buckets").toArrow().sort_by("first_key")
        )
        batches = spark.read.parquet(f"{index_dir}/batches").toArrow().sort_by("batch")
        columns = (buckets[name].to_numpy() for name in _BUCKET_COLUMNS)
        return cls(*columns, batches["folder"].to_pylist())

    def write(self, spark: SparkSession, index_dir: str) -> None:
        buckets = pa.table(
            [self.first_keys, self.loads, self.batches, self.pages], _BUCKET_COLUMNS
        )
        folders = pa.array(self.folders, pa.string())
        batches = pa.table({"batch": np.arange(len(folders)), "folder": folders})
        stored(spark.createDataFrame(buckets), f"{index_dir}/buckets")
        stored(spark.createDataFrame(batches), f"{index_dir}/batches")

    def split(self, first_keys: np.ndarray) -> BucketDirectory:
        """Split buckets, reusing their pages. Keys are hashes, so loads are prorated by key range."""
        parents = self.first_keys.searchsorted(first_keys, "right") - 1
        loads = (self.loads / _key_range_widths(self.first_keys))[
            parents
        ] * _key_range_widths(first_keys)
        return BucketDirectory(
            first_keys, loads, self.batches[parents], self.pages[parents], self.folders
        )

    def with_batch(
        self, folder: str, buckets: np.ndarray, loads: np.ndarray
    ) -> BucketDirectory:
        """Return a copy with ``buckets`` pointing to pages in ``folder``, dropping unused folders."""
        updated = self.split(self.first_keys)
        updated.loads[buckets], updated.pages[buckets] = loads, buckets
        updated.batches[buckets] = len(self.folders)
        has_page = updated.batches != _NO_PAGE
        folders = [*self.folders, folder]
        used_batches, updated.batches[has_page] = np.unique(
            updated.batches[has_page], return_inverse=True
        )
        updated.folders = [folders[batch] for batch in used_batches]
        return updated

    def entries(self, bucket: int) -> list[dict]:
        """Read a bucket's entries from its page. Called by the task that owns the bucket."""
        if self.batches[bucket] == _NO_PAGE:
            return []
        filesystem, folder = resolve_filesystem(self.folders[self.batches[bucket]])
        bounds = zip((">=", "<"), self.first_keys[bucket : bucket + 2].tolist())
        return pq.read_table(
            f"{folder}/bucket={self.pages[bucket]}",
            columns=_ENTRY_COLUMNS,
            filters=[("key", op, key) for op, key in bounds],
            filesystem=filesystem,
            partitioning=None,
        ).to_pylist()


def _key_range_widths(first_keys: np.ndarray) -> np.ndarray:
    return np.diff(first_keys.astype(float), append=2.0**KEY_BITS)
