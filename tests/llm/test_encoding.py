"""Test that piecewise encoding matches the tokenizers library's output for the full text."""

import os
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import make_edge_case_documents, generate_words
from volkeeper.llm import encoding
from volkeeper.llm.encoding import PieceEncoder, encoder_for, resolve_tokenizer_path

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x00\x7f\x85\xa0 　'.,<|>aZs7é×÷ÿßĀ٣日𝔘́",
    *("'s", "'re", "'ll", "  ", "\n\n", " the", "<|endoftext|>"),
]
TEXT_STRATEGY = (
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join) | st.text()
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path())


def assert_matches_tokenizer(encoder, tokenizer, texts):
    ids, offsets = encoder.ids(pa.array(texts, pa.string()))
    starts, ends, _ = encoder.spans(pa.array(texts, pa.string()))
    assert len(offsets) == len(texts) + 1
    char_offset = 0
    for text, (start, stop) in zip(texts, pairwise(offsets)):
        expected = tokenizer.encode(text, add_special_tokens=False)
        assert ids[start:stop].tolist() == expected.ids
        assert (
            list(zip(starts[start:stop] - char_offset, ends[start:stop] - char_offset))
            == expected.offsets
        )
        char_offset += len(text)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(TEXT_STRATEGY, max_size=6))
def test_edge_case_texts_match_tokenizer(tokenizer, texts):
    assert_matches_tokenizer(encoder_for(resolve_tokenizer_path()), tokenizer, texts)


def test_cache_resets_when_full(tokenizer, monkeypatch):
    monkeypatch.setattr(encoding, "_CACHED_PIECES", 50)
    encoder = PieceEncoder(tokenizer)
    for seed in range(6):
        assert_matches_tokenizer(
            encoder, tokenizer, [" ".join(generate_words(seed, 40, vocabulary=90) * 2)]
        )
        assert len(encoder._known) < 100


@pytest.mark.parametrize(
    ("name", "by_pieces"), [("byte_bpe_50k", True), ("word_bpe_49k", False)]
)
def test_only_byte_level_tokenizer_uses_piece_encoder(name, by_pieces):
    path = os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")
    assert isinstance(encoder_for(path), PieceEncoder) == by_pieces
    texts = [row["text"] or "" for row in make_edge_case_documents(long_words=5000)]
    assert_matches_tokenizer(encoder_for(path), Tokenizer.from_file(path), texts)
