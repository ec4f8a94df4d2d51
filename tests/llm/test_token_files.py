"""Test that token IDs round-trip losslessly through Simple-8b encoding and token files."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    make_document,
    create_documents_df,
    make_edge_case_documents,
    generate_words,
    read_table_rows,
)
from tests.support import index_by_key, configured
from volkeeper.llm import jobs, simple8b
from volkeeper.llm.encoding import resolve_tokenizer_path
from volkeeper.llm.token_files import Segment, read_token_files, write_token_files

BOUNDARY_IDS = sorted(
    {max(2**bits - delta, 0) for bits in range(33) for delta in (1, 2, 3)}
)


def encode_with_reference_tokenizer(texts, end_id):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, end_id], "<u4").tobytes() for encoding in encodings
    ]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(BOUNDARY_IDS), st.sampled_from([1, 2, 7, 61, 500]))
    ),
    st.data(),
)
def test_simple8b_round_trips_arbitrary_ids_and_ranges(runs, data):
    ids = np.array(
        [value for value, run_length in runs for _ in range(run_length)], np.uint32
    )
    encoded = simple8b.encode(ids)
    assert encoded.decode().tolist() == ids.tolist()
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert encoded.decode(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("selector", range(16))
def test_each_selector_fills_one_word(selector):
    bits = min(simple8b.SELECTOR_BITS[selector], simple8b.SLOT_BITS)
    ids = np.full(simple8b.SELECTOR_COUNTS[selector], max(2**bits - 2, 0), np.uint32)
    assert (simple8b.encode(ids).words >> 60).tolist() == [selector]


def test_large_id_is_escaped_without_widening_adjacent_slots():
    encoded = simple8b.encode(np.array([4, 2**32 - 1, 6, 0, 9], np.uint32))
    assert encoded.words.tolist() == [
        11 << 60 | 10 << 48 | 1 << 36 | 7 << 24 | 0 << 12 | 5
    ]
    assert encoded.escapes.tolist() == [2**32 - 1]
    assert encoded.blocks.tolist() == [[0, 0], [1, 1]]


def test_segment_supports_random_access_and_detects_corruption():
    ids = np.arange(3000, dtype=np.uint32) ** 2
    data = Segment(
        pa.array([5, None]), np.array([1500, 1500]), simple8b.encode(ids)
    ).to_bytes()
    segment = Segment.from_bytes(data)
    assert segment.doc_ids.to_pylist() == [5, None]
    assert segment.tokens_of(1).tolist() == ids[1500:].tolist()
    # The data is intentionally corrupted for this test.
    for corrupted in (data[:-8], data[:20], data[:200] + b"\xff" + data[201:]):
        with pytest.raises(ValueError, match="damaged"):
            Segment.from_bytes(corrupted)


def test_token_files_contain_all_rows_ordered_by_doc_id(spark, tmp_path):
    rows = make_edge_case_documents() + [
        make_document(n * 37 % 101, " ".join(generate_words(n, n))) for n in range(101)
    ]
    output_dir = str(tmp_path / "token files")
    end_id = 2**31
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(spark, small_batch_conf):
        index = write_token_files(
            create_documents_df(spark, rows), output_dir, end_id=end_id
        ).collect()
    assert len(index) > len({entry.file for entry in index}) > 1
    (Path(output_dir) / "shards" / "000000-of-a-lost-executor.s8b").write_bytes(
        b"cut off"
    )
    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    doc_ids = sorted(row["doc_id"] for row in rows if row["doc_id"] is not None)
    assert [row.doc_id for row in actual] == [*doc_ids, None, None, None]
    assert [row.start for row in actual] == [
        0,
        *(row.start + row.n_tokens for row in actual[:-1]),
    ]
    expected = zip(
        (row["doc_id"] for row in rows),
        encode_with_reference_tokenizer((r["text"] for r in rows), end_id),
    )
    assert sorted(((row.doc_id, row.ids) for row in actual), key=repr) == sorted(
        expected, key=repr
    )
    with pytest.raises(FileExistsError):
        write_token_files(create_documents_df(spark, rows), output_dir, end_id=end_id)


def test_token_export_matches_reference_tokenizer(spark, sample):
    rows = sorted(read_table_rows(sample(0.01)), key=lambda row: row["doc_id"])
    expected, start = {}, 0
    for row, token_bytes in zip(
        rows, encode_with_reference_tokenizer((row["text"] for row in rows), 2)
    ):
        expected[row["doc_id"]] = (
            start,
            len(token_bytes) // 4,
            zlib.crc32(token_bytes),
        )
        start += len(token_bytes) // 4
    result_df = jobs.token_export(spark, sample(0.01))
    assert (
        index_by_key(result_df, "doc_id", "start", "n_tokens", "ids_crc32") == expected
    )
