"""Encode batches of full texts with a tokenizer from the ``tokenizers`` library.

A byte-level BPE tokenizer pre-tokenizes text into words and never merges across them. For such a
tokenizer, a batch is split into pieces at guaranteed word boundaries, each distinct piece is
encoded once, and the pieces' token ids are concatenated. This gives the same ids as encoding the
full texts, in a fraction of the time and memory. Any other tokenizer receives the texts unchanged.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from volkeeper.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    get_text_buffers,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Limits each worker's piece cache to about 60 MB.
_CACHED_PIECES = 400_000
_MAX_CACHED_LENGTH = 32
_PIECES_PER_CALL = 512


def resolve_tokenizer_path(path: str | None = None) -> str:
    """Return ``path`` if given, otherwise the path of the default tokenizer in ``TOKENIZER_DIR``.

    The file must be available at that path on every executor.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@lru_cache(maxsize=1)
def encoder_for(path: str) -> Encoder:
    """Return the worker's cached encoder for a tokenizer file.

    The encoder adds no special tokens and does not truncate.
    """
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        PieceEncoder(tokenizer) if PieceEncoder.suits(tokenizer) else Encoder(tokenizer)
    )


class Encoder:
    """Encodes non-null, valid UTF-8 texts."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return ids, lengths_to_offsets([len(encoding) for encoding in encodings])

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and end position of each token, and each text's offset into them.

        Positions are code point indices into the concatenated texts.
        """
        span_arrays = [np.empty(0, np.int64)]
        for text in texts.to_pylist():
            offsets = self._tokenizer.encode(text, add_special_tokens=False).offsets
            span_arrays.append(
                np.fromiter(chain.from_iterable(offsets), np.int64, 2 * len(offsets))
            )
        spans = np.concatenate(span_arrays).reshape(-1, 2)
        token_counts = [len(text_spans) // 2 for text_spans in span_arrays[1:]]
        text_starts = np.repeat(
            lengths_to_offsets(pc.utf8_length(texts).to_numpy())[:-1], token_counts
        )
        return (
            spans[:, 0] + text_starts,
            spans[:, 1] + text_starts,
            lengths_to_offsets(token_counts),
        )


class PieceEncoder(Encoder):
    """Encodes each distinct word once and caches the frequent ones."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        added_tokens = {
            token_id: token.content
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        byte_lengths = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        byte_lengths |= {
            token_id: len(content.encode())
            for token_id, content in added_tokens.items()
        }
        self._token_bytes = np.zeros(max(byte_lengths) + 1, np.int64)
        self._token_bytes[list(byte_lengths)] = list(byte_lengths.values())
        self._added = list(added_tokens.values())
        self._known: dict[bytes, bytes] = {}

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        """Return whether the tokenizer is lossless and uses standard byte-level word splitting."""
        pre_tokenizer = tokenizer.pre_tokenizer
        model = tokenizer.model
        return (
            tokenizer.normalizer is None
            and tokenizer.post_processor is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model, models.BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and all(
                model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
            )
            and not any(
                t.lstrip or t.rstrip
                for t in tokenizer.get_added_tokens_decoder().values()
            )
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_text_buffers(texts)
        split_offsets = self._cuts(texts, data, offsets)
        pieces = to_binary_array(data, split_offsets).dictionary_encode()
        piece_indices = pieces.indices.to_numpy()
        encoded = self._encoded(
            pieces.dictionary.to_numpy(zero_copy_only=False), piece_indices
        )
        token_ids = np.frombuffer(b"".join(encoded), np.uint32)
        token_offsets = (
            lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))
            // token_ids.itemsize
        )
        starts = token_offsets[piece_indices]
        stops = token_offsets[piece_indices + 1]
        first_piece_indices = split_offsets.searchsorted(offsets)
        return (
            token_ids[concat_ranges(starts, stops)],
            lengths_to_offsets(stops - starts)[first_piece_indices],
        )

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, offsets = self.ids(texts)
        byte_offsets = lengths_to_offsets(self._token_bytes[ids])
        # A token containing part of a multi-byte character spans the whole character.
        cumulative_chars = np.cumsum(get_text_buffers(texts)[0] & 0xC0 != 0x80)
        return (
            cumulative_chars[byte_offsets[:-1]] - 1,
            cumulative_chars[byte_offsets[1:] - 1],
            offsets,
        )

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the byte offsets at which the tokenizer is guaranteed to split.

        These are the text boundaries, and the positions where ASCII punctuation or whitespace
        follows a digit or an ASCII or Latin-1 letter, or a space follows any visible character
        of up to two bytes. Texts containing an added token are not split.
        """
        is_alphanumeric = ((data | 32) - np.uint8(97) < 26) | (data - np.uint8(48) < 10)
        ends_word_char = is_alphanumeric.copy()
        ends_visible_char = data - np.uint8(33) < 94
        ends_word_char[1:] |= (data[:-1] == 0xC3) & (data[1:] | 32 != 0xB7)
        ends_visible_char[1:] |= data[:-1] - np.uint8(0xC3) <= 0xDF - 0xC3
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            ends_word_char[:-1] & (data[1:] < 128) & ~is_alphanumeric[1:]
        )
        is_boundary[1:-1] |= ends_visible_char[:-1] & (data[1:] == 32)
        for token in self._added:
            if token.encode() in data.tobytes():
                for text_index in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_boundary[offsets[text_index] : offsets[text_index + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encoded(self, pieces: np.ndarray, piece_indices: np.ndarray) -> np.ndarray:
        """Return the token ids of each distinct piece, packed as bytes."""
        encoded = np.fromiter(map(self._known.get, pieces), object, len(pieces))
        cache_misses = np.flatnonzero(~encoded.astype(bool))
        words = [piece.decode() for piece in pieces[cache_misses]]
        chunks = [
            words[start : start + _PIECES_PER_CALL]
            for start in range(0, len(words), _PIECES_PER_CALL)
        ]
        encodings = self._tokenizer.encode_batch_fast(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        lengths = np.fromiter(
            map(len, pieces[cache_misses]), np.int64, len(cache_misses)
        )
        token_offsets = lengths_to_offsets(self._token_bytes[ids]).searchsorted(
            lengths_to_offsets(lengths)
        )
        encoded[cache_misses] = to_binary_array(ids, token_offsets).to_numpy(
            zero_copy_only=False
        )
        if len(self._known) >= _CACHED_PIECES:
            self._known.clear()
        # Reserve the second half of the cache for pieces that repeat within a batch.
        min_count = 1 if len(self._known) < _CACHED_PIECES // 2 else 2
        to_cache = cache_misses[
            (lengths <= _MAX_CACHED_LENGTH)
            & (np.bincount(piece_indices)[cache_misses] >= min_count)
        ]
        self._known.update(zip(pieces[to_cache], encoded[to_cache]))
        return encoded
