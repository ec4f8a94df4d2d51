"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of a word are a selector that divides the other 60 bits into equal-width slots,
starting at the least significant bit. A slot stores an id plus one. Zero is the escape code: the
id was too wide for a slot and is the next entry in a separate list. The two zero-width selectors
encode runs of id 0.

Ids are encoded in blocks, and no word crosses a block boundary. A block index stores each block's
first word and escape offsets, so any range can be decoded without reading earlier blocks. Encoding
and decoding are both vectorized over all words with the same selector.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from volkeeper.llm.arrays import lengths_to_offsets

BLOCK_IDS = 1024
# Wider ids are escaped so that a single outlier does not force adjacent ids into wide slots.
SLOT_BITS = 20

# Slot count and bits per slot, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


@dataclass(frozen=True)
class EncodedIds:
    """An encoded sequence of uint32 ids. The last row of ``blocks`` holds the end offsets."""

    n_ids: int
    blocks: np.ndarray
    words: np.ndarray
    escapes: np.ndarray

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, reading only the blocks that contain them."""
        stop = self.n_ids if stop is None else stop
        start_block = start // BLOCK_IDS
        end_block = -(-stop // BLOCK_IDS)
        (start_word, start_escape), (end_word, end_escape) = (
            self.blocks[start_block],
            self.blocks[end_block],
        )
        codes = _unpack_words(self.words[start_word:end_word])
        is_escaped = codes == 0
        ids = codes - np.uint32(1)
        ids[is_escaped] = self.escapes[start_escape:end_escape]
        return ids[start - start_block * BLOCK_IDS : stop - start_block * BLOCK_IDS]


def encode(ids: np.ndarray) -> EncodedIds:
    """Encode ids by greedily packing as many as possible into each word."""
    escape_positions = np.flatnonzero(ids >= (1 << SLOT_BITS) - 1)
    codes = ids.astype(np.uint32) + np.uint32(1)
    codes[escape_positions] = 0
    selectors = _choose_selectors(codes)
    starts = _find_word_starts(selectors)
    words = selectors[starts].astype(np.uint64) << 60
    for selector, word_indices in _group_by_selector(selectors[starts]):
        positions = starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(SELECTOR_COUNTS[selector] if SELECTOR_BITS[selector] else 0):
            payload |= codes[positions + slot].astype(np.uint64) << int(
                slot * SELECTOR_BITS[selector]
            )
        words[word_indices] |= payload
    bounds = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    blocks = np.column_stack(
        [starts.searchsorted(bounds), escape_positions.searchsorted(bounds)]
    )
    return EncodedIds(len(ids), blocks, words, ids[escape_positions].astype(np.uint32))


def _choose_selectors(codes: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most codes within the block."""
    # The last selector fits any single code. Each earlier one packs more codes, at most twice as
    # many, and fits only where the later one does, so window maxima can be computed incrementally.
    selectors = np.full(len(codes), len(SELECTOR_COUNTS) - 1, np.uint8)
    remaining = np.resize(np.arange(BLOCK_IDS, 0, -1, dtype=np.int16), len(codes))
    window_max, all_ones = codes, codes == 1
    for selector in reversed(range(len(SELECTOR_COUNTS) - 1)):
        count = int(SELECTOR_COUNTS[selector])
        bits = int(SELECTOR_BITS[selector])
        shift = count - int(SELECTOR_COUNTS[selector + 1])
        window_max = np.maximum(window_max[:-shift], window_max[shift:])
        all_ones = all_ones[:-shift] & all_ones[shift:]
        fits = (window_max < 1 << bits if bits else all_ones) & (
            remaining[: len(window_max)] >= count
        )
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the start position of each word, scanning all blocks in lockstep."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_IDS)
    while len(positions):
        is_start[positions] = True
        positions = positions + SELECTOR_COUNTS[selectors[positions]]
        positions = positions[
            (positions % BLOCK_IDS > 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_start)


def _unpack_words(words: np.ndarray) -> np.ndarray:
    selectors = (words >> 60).astype(np.uint8)
    offsets = lengths_to_offsets(SELECTOR_COUNTS[selectors])
    codes = np.ones(offsets[-1], np.uint32)
    for selector, word_indices in _group_by_selector(selectors):
        positions = offsets[word_indices]
        payload = words[word_indices]
        bits = int(SELECTOR_BITS[selector])
        for slot in range(SELECTOR_COUNTS[selector] if bits else 0):
            codes[positions + slot] = (payload >> slot * bits) & (1 << bits) - 1
    return codes


def _group_by_selector(selectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    used_selectors = np.flatnonzero(np.bincount(selectors)).tolist()
    return [
        (selector, np.flatnonzero(selectors == selector)) for selector in used_selectors
    ]
