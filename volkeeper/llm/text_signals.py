"""Feature extraction for the quality filter: exact text statistics and hashed n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from volkeeper.llm.arrays import (
    factorize,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    split_words,
    get_text_buffers,
)

# Characters that are rare in prose but common in markup, tables and spam.
SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8
WORD_ORDERS = (1, 2)
CHARACTER_ORDERS = (3, 4)

FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS
# A text's index in its block and a feature id are packed into 32 bits. Block arrays fit in CPU cache.
_BLOCK_TEXTS = 1 << 32 - FEATURE_BITS
_BLOCK_BYTES = 1 << 17
_WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors in compressed sparse row (CSR) format, delimited by ``offsets``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        split_points = self.offsets[1:-1]
        return zip(
            np.split(self.features, split_points), np.split(self.values, split_points)
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each vector with ``weights``."""
        return _segment_sums(weights[self.features] * self.values, self.offsets)


class TextBlock:
    """A small batch of valid UTF-8 texts. Each statistic is an array with one value per text.

    Words are delimited by ASCII whitespace. Words and lines are compared without normalization.
    """

    def __init__(self, texts: pa.Array):
        self.texts = texts
        words, self._text_of_word = split_words(texts)
        self._words = words.dictionary_encode()

    @classmethod
    def cut_from(cls, texts: pa.Array) -> Iterator[TextBlock]:
        """Group whole texts, in order, into size-bounded blocks. An oversized text gets its own."""
        offsets, start = get_text_buffers(texts)[1], 0
        while start < len(texts):
            max_end = (
                np.searchsorted(offsets, offsets[start] + _BLOCK_BYTES, "right") - 1
            )
            end = int(np.clip(max_end, start + 1, start + _BLOCK_TEXTS))
            yield cls(texts[start:end])
            start = end

    @cached_property
    def n_words(self) -> np.ndarray:
        return self._per_text(self._text_of_word)

    @property
    def word_chars(self) -> np.ndarray:
        """Number of code points in words."""
        return self._bytes_other_than(_WHITESPACE_BYTES + _CONTINUATION_BYTES)

    @property
    def n_symbols(self) -> np.ndarray:
        """Number of characters that are in ``SYMBOLS``."""
        return np.diff(get_text_buffers(self.texts)[1]) - self._bytes_other_than(
            SYMBOLS
        )

    @property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank, LF-delimited lines that duplicate an earlier line."""
        lines = pc.split_pattern(self.texts, "\n")
        has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
        text_ids = pc.list_parent_indices(lines).filter(has_word).to_numpy()
        distinct_keys = np.unique(
            factorize(lines.flatten().filter(has_word)) * len(self.texts) + text_ids
        )
        return self._per_text(text_ids) - self._per_text(
            distinct_keys % len(self.texts)
        )

    @property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by a ``WINDOW_WORDS``-word window that repeats within the text."""
        text_ids = self._text_of_word
        word_ids = self._words.indices.to_numpy()
        starts = np.flatnonzero(
            text_ids[: 1 - WINDOW_WORDS] == text_ids[WINDOW_WORDS - 1 :]
        )
        columns = [
            text_ids[starts],
            *(word_ids[starts + offset] for offset in range(WINDOW_WORDS)),
        ]
        windows = np.stack(columns, axis=1, dtype=np.int32).tobytes()
        window_type = pa.binary(4 * len(columns))
        codes = factorize(
            pa.Array.from_buffers(
                window_type, len(starts), [None, pa.py_buffer(windows)]
            )
        )
        repeated_starts = starts[np.bincount(codes)[codes] > 1]
        is_covered = np.zeros(len(text_ids), bool)
        for offset in range(WINDOW_WORDS):
            is_covered[repeated_starts + offset] = True
        return self._per_text(text_ids[is_covered])

    def vectors(self) -> SparseVectors:
        """Return hashed word and character n-gram vectors, as square roots of relative frequencies.

        The square root gives each vector unit L2 norm and keeps frequent n-grams from dominating.
        """
        word_bytes, offsets = get_text_buffers(self._words.dictionary)
        positions = concat_ranges(
            np.zeros(len(offsets) - 1, np.int64), np.diff(offsets)
        )
        byte_hashes = splitmix64((positions << 8 | word_bytes).astype(np.uint64) + 1)
        word_hashes = _segment_sums(byte_hashes, offsets).astype(np.uint32)[
            self._words.indices.to_numpy()
        ]
        joined_text = get_text_buffers(self.texts)[0].tobytes().decode()
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32)
        lengths = pc.utf8_length(self.texts).to_numpy()
        ngrams = [
            *_hash_ngrams(word_hashes, self.n_words, WORD_ORDERS),
            *_hash_ngrams(code_points, lengths, CHARACTER_ORDERS),
        ]
        keys, counts = np.unique(np.concatenate(ngrams), return_counts=True)
        sizes = self._per_text(keys >> FEATURE_BITS)
        offsets = lengths_to_offsets(sizes)
        frequencies = np.divide(
            counts, np.repeat(_segment_sums(counts, offsets), sizes), dtype=np.float32
        )
        return SparseVectors(offsets, keys & N_FEATURES - 1, np.sqrt(frequencies))

    def _bytes_other_than(self, excluded: bytes) -> np.ndarray:
        texts = self.texts.cast(pa.binary()).to_pylist()
        return np.array(
            [len(text.translate(None, excluded)) for text in texts], np.int64
        )

    def _per_text(self, text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, minlength=len(self.texts))


def _hash_ngrams(
    tokens: np.ndarray, lengths: np.ndarray, orders: tuple[int, ...]
) -> Iterator[np.ndarray]:
    """Yield within-text n-gram keys per order: text index in the high bits, feature id in the low."""
    text_bits = np.repeat(
        np.arange(len(lengths), dtype=np.uint32) << FEATURE_BITS, lengths
    )
    hashes = np.zeros_like(tokens)
    for order in range(1, max(orders) + 1):
        last_tokens = tokens[order - 1 :]
        hashes = (hashes[: len(last_tokens)] ^ last_tokens) * np.uint32(0x9E3779B1)
        if order in orders:
            start_text_bits = text_bits[: len(last_tokens)]
            yield (start_text_bits | hashes >> 32 - FEATURE_BITS)[
                start_text_bits == text_bits[order - 1 :]
            ]


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment delimited by ``offsets``, independently of all other segments."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums
