"""Word shingle sets, and a global ordering of shingles by ascending frequency.

Texts are split into words on ASCII whitespace, with A-Z lowercased. A shingle is ``width``
consecutive words, represented by a 64-bit hash. A text with fewer than ``width`` words has one
shingle, and a text with no words has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from volkeeper.llm.arrays import lengths_to_offsets, concat_ranges, splitmix64
from volkeeper.llm.runtime import aggregate_vector

# Counts use fixed-size hash tables, so a ShingleFrequencyOrder is 5 MB regardless of corpus size.
_WORD_BITS = 20
_SHINGLE_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Shingles:
    """The shingles of a batch of texts, in document order and including duplicates."""

    def __init__(self, texts: pa.Array, width: int):
        self.words, word_counts = _hash_words(texts)
        self._width = width
        # Pad each text so that short texts fill a shingle and no shingle spans two texts.
        padded_offsets = lengths_to_offsets(word_counts + width - 1)
        self._padded_size = padded_offsets[-1]
        text_starts = padded_offsets[:-1]
        self._word_places = concat_ranges(text_starts, text_starts + word_counts)
        shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        self._starts = concat_ranges(text_starts, text_starts + shingle_counts)
        self.offsets = lengths_to_offsets(shingle_counts)
        self.hashes = splitmix64(self.folded(self.words, _HASH_MULTIPLIER))

    def folded(self, word_values: np.ndarray, multiplier: int = 1) -> np.ndarray:
        """Combine each shingle's word values as a polynomial in ``multiplier`` (a sum by default)."""
        padded = np.zeros(self._padded_size + self._width, word_values.dtype)
        padded[self._word_places] = word_values
        total = padded[: self._padded_size].copy()
        for shift in range(1, self._width):
            total *= multiplier
            total += padded[shift : shift + self._padded_size]
        return total[self._starts]

    def sets(self) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingle hashes in ascending order."""
        for start, end in pairwise(self.offsets):
            yield _drop_consecutive_duplicates(np.sort(self.hashes[start:end]))


@dataclass(frozen=True)
class ShingleFrequencyOrder:
    """A global shingle ordering based on approximate corpus-wide frequencies.

    Shingles with unusually high counts, such as boilerplate, sort last. The rest are too rare to
    distinguish from hash collision noise, so they are ordered by the frequency of their words. The
    similarity join is exact under any ordering; a good one only reduces false-positive candidates.
    """

    word_levels: np.ndarray
    shingle_levels: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame, width: int) -> ShingleFrequencyOrder:
        """Build the ordering by counting every word and shingle in the ``text`` column."""
        n_word_buckets = 1 << _WORD_BITS

        def update_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
            shingles = Shingles(batch["text"], width)
            np.add.at(
                counts[:n_word_buckets], _bucket_index(shingles.words, _WORD_BITS), 1
            )
            np.add.at(
                counts[n_word_buckets:],
                _bucket_index(shingles.hashes, _SHINGLE_BITS),
                1,
            )

        counts = aggregate_vector(
            texts.select("text"),
            update_counts,
            n_word_buckets + (1 << _SHINGLE_BITS),
            np.int64,
        )
        p16, median = np.quantile(counts[n_word_buckets:], [0.16, 0.5])
        excess = np.maximum(
            counts[n_word_buckets:] - (median + 2 * (median - p16) + 1), 0
        )
        return cls(_log_quantize(counts[:n_word_buckets]), _log_quantize(excess))

    def sets(self, shingles: Shingles) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingle hashes, rarest first."""
        word_levels = self.word_levels[
            _bucket_index(shingles.words, _WORD_BITS)
        ].astype(np.uint16)
        ranks = (
            self.shingle_levels[_bucket_index(shingles.hashes, _SHINGLE_BITS)].astype(
                np.uint64
            )
            << 56
        )
        ranks |= shingles.folded(word_levels).astype(np.uint64) << 40
        ranks |= shingles.hashes >> 24
        for start, end in pairwise(shingles.offsets):
            hashes = shingles.hashes[start:end]
            text_ranks = ranks[start:end]
            order = text_ranks.argsort()
            ordered = _drop_consecutive_duplicates(hashes[order])
            if len(ordered) != len(_drop_consecutive_duplicates(text_ranks[order])):
                # Distinct shingles have the same rank, so break the tie on the full hash.
                ordered = _drop_consecutive_duplicates(
                    hashes[np.lexsort((hashes, text_ranks))]
                )
            yield ordered


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    indices = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[indices]
    text_ids = pc.list_parent_indices(word_lists).to_numpy()[is_word]
    return hashes[indices[is_word]], np.bincount(text_ids, minlength=len(texts))


def _bucket_index(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> (64 - bits)).view(np.int64)


def _log_quantize(counts: np.ndarray) -> np.ndarray:
    """Quantize counts to one byte each on a logarithmic scale."""
    return np.ceil(4 * np.log2(1 + counts, dtype=np.float32)).astype(np.uint8)


def _drop_consecutive_duplicates(values: np.ndarray) -> np.ndarray:
    """Drop each value that equals the preceding one."""
    is_new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_new[1:])
    return values[is_new]
