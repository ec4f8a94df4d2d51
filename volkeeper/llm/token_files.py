"""Write a corpus as files of token ids in :mod:`Simple-8b <volkeeper.llm.simple8b>` encoding.

Each task writes one shard covering a range of document ids. A shard is a series of segments, each
of which holds whole documents and can be read independently. All numbers are little-endian:

========  =====================================================================================
header    ``S8BTOK01``, then uint64: document, token, word and escape counts, CRC-32 of the body
int64     the document ids, then their token counts; the count is negated for a null id
int64     word offset and escape offset of each block, plus a final pair marking the end
uint64    the encoded words
uint32    the escaped token ids, padded to a multiple of eight bytes
========  =====================================================================================

The Parquet table ``index`` lists the segments. Every task attempt writes to a unique file name and
Spark commits the index, so a shard orphaned by a lost executor is never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from volkeeper.llm import simple8b
from volkeeper.llm.arrays import to_binary_array, lengths_to_offsets
from volkeeper.llm.corpus import valid_text
from volkeeper.llm.encoding import encoder_for, resolve_tokenizer_path
from volkeeper.llm.runtime import (
    Workspace,
    resolve_filesystem,
    map_in_arrow_with_cleanup,
    configure_session,
    stored,
)
from volkeeper.operators.ordered import OrderedGroups, Total
from volkeeper.sources.files import Folder

MAGIC = b"S8BTOK01"
_HEADER = struct.Struct("<8s5Q")
_INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "n_bytes": pa.int64(),
        "first_doc_id": pa.int64(),
        "n_documents": pa.int64(),
        "n_tokens": pa.int64(),
    }
)


def write_token_files(
    documents: DataFrame, out_dir: str, *, end_id: int, tokenizer: str | None = None
) -> DataFrame:
    """Tokenize every text, append ``end_id``, and write the token ids sorted by ``doc_id``.

    Returns the index, where ``start`` is a segment's global token offset. A null text is treated
    as empty and produces only ``end_id``. Null document ids sort last. Rows are not deduplicated,
    and those with the same ``doc_id`` are ordered by a hash of the text.

    ``out_dir`` must not already contain token files, and must be accessible to PyArrow on the
    executors.
    """
    tokenizer_path = resolve_tokenizer_path(tokenizer)
    folder = Folder(documents.sparkSession, out_dir)
    if folder.exists("index"):
        raise FileExistsError(folder.path("index"))
    folder.make("shards")
    root = folder.root

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (batch := next(batches, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        file_name = f"shards/{shard:06}-{uuid.uuid4().hex}.s8b"
        entries = []
        filesystem, shard_path = resolve_filesystem(f"{root}/{file_name}")
        with filesystem.open_output_stream(shard_path) as stream:
            while batch is not None:
                token_ids, offsets = encoder_for(tokenizer_path).ids(batch["text"])
                encoded = simple8b.encode(np.insert(token_ids, offsets[1:], end_id))
                data = Segment(
                    batch["doc_id"], np.diff(offsets) + 1, encoded
                ).to_bytes()
                first_doc_id = batch["doc_id"][0].as_py()
                entry = (
                    shard,
                    file_name,
                    stream.tell(),
                    len(data),
                    first_doc_id,
                    len(batch),
                    encoded.n_ids,
                )
                entries.append(dict(zip(_INDEX_SCHEMA.names, entry)))
                stream.write(data)
                batch = next(batches, None)
        yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)

    # Rows with equal id and text are interchangeable, so salt with the source partition to limit skew.
    texts = documents.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        valid_text(),
        spark_partition_id().alias("origin"),
    ).withColumn("text_hash", xxhash64("text"))
    sort_keys = asc_nulls_last("doc_id"), "text_hash"
    sorted_texts = texts.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(
        *sort_keys
    )
    with Workspace(documents.sparkSession, "token-files") as workspace:
        entries = map_in_arrow_with_cleanup(
            sorted_texts.select("doc_id", "text"),
            write_shard,
            from_arrow_schema(_INDEX_SCHEMA),
        )
        segments = workspace.step(entries).withColumn("corpus", lit(0))
        running_sums = {"start": Total("n_tokens", inclusive=False)}
        index = OrderedGroups(segments, "corpus", "shard", "offset").scan(
            segments, running_sums
        )
        return stored(index.drop("corpus"), folder.path("index"))


def read_token_files(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read a directory of token files into one row per document.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``
    as little-endian unsigned 32-bit integers. A corrupt segment raises an error.
    """
    configure_session(spark)
    folder = Folder(spark, token_dir)
    root = folder.root

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            filesystem, shard_path = resolve_filesystem(f"{root}/{entry['file']}")
            with filesystem.open_input_file(shard_path) as stream:
                segment = Segment.from_bytes(
                    stream.read_at(entry["n_bytes"], entry["offset"])
                )
            offsets = lengths_to_offsets(segment.lengths)
            yield pa.record_batch(
                {
                    "doc_id": segment.doc_ids,
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": segment.lengths,
                    "ids": to_binary_array(
                        segment.coded.decode().astype("<u4", copy=False), offsets
                    ),
                }
            )

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = spark.read.parquet(folder.path("index")).repartition(n_partitions)
    return map_in_arrow_with_cleanup(
        index, read_segments, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


@dataclass(frozen=True)
class Segment:
    """The ids, token counts and encoded tokens of consecutive documents."""

    doc_ids: pa.Array
    lengths: np.ndarray
    coded: simple8b.EncodedIds

    def tokens_of(self, doc_index: int) -> np.ndarray:
        """Return the token ids of one document, decoding only the blocks that contain them."""
        start = int(self.lengths[:doc_index].sum())
        return self.coded.decode(start, start + int(self.lengths[doc_index]))

    def to_bytes(self) -> bytes:
        encoded = self.coded
        is_null_id = self.doc_ids.is_null().to_numpy(zero_copy_only=False)
        doc_columns = self.doc_ids.fill_null(0), np.where(
            is_null_id, -self.lengths, self.lengths
        )
        body = b"".join(
            [
                np.concatenate([*doc_columns, encoded.blocks.ravel()])
                .astype("<i8")
                .tobytes(),
                encoded.words.astype("<u8", copy=False).tobytes(),
                np.pad(encoded.escapes, (0, len(encoded.escapes) % 2))
                .astype("<u4")
                .tobytes(),
            ]
        )
        counts = (
            len(self.lengths),
            encoded.n_ids,
            len(encoded.words),
            len(encoded.escapes),
        )
        return _HEADER.pack(MAGIC, *counts, zlib.crc32(body)) + body

    @classmethod
    def from_bytes(cls, data: bytes) -> Segment:
        header = data[: _HEADER.size].ljust(_HEADER.size)
        body = memoryview(data)[_HEADER.size :]
        magic, n_documents, n_ids, n_words, n_escapes, checksum = _HEADER.unpack(header)
        if magic != MAGIC or zlib.crc32(body) != checksum:
            raise ValueError("the token segment is damaged")
        sizes = (
            n_documents,
            n_documents,
            2 * (-(-n_ids // simple8b.BLOCK_IDS) + 1),
            n_words,
        )
        values = np.frombuffer(body, "<i8")
        doc_ids, lengths, blocks, words, padded_escapes = np.split(
            values, np.cumsum(sizes)
        )
        encoded = simple8b.EncodedIds(
            n_ids,
            blocks.reshape(-1, 2),
            words.view("<u8"),
            padded_escapes.view("<u4")[:n_escapes],
        )
        return cls(pa.array(doc_ids, mask=lengths < 0), np.abs(lengths), encoded)
