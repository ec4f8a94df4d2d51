"""Exact Jaccard similarity join of the sets in one tile, with set-relation skipping.

Implements the two skipping techniques from Wang, Qin, Lin, Zhang and Chang, "Leveraging Set
Relations in Exact Set Similarity Join" (VLDB 2017):

* Index-level skipping: a token's posting list is split into one block per set size, sorted by the
  token's position in the set. A probe scans a block only up to the last position at which the
  required overlap is still reachable, and skips the rest.
* Answer-level skipping: a set that is close to an already processed reference set is not compared
  with its candidates directly. Its overlaps are derived from those of the reference set, adjusted
  for the few tokens in which the two differ.

Thresholds are integer percentages, so no comparison depends on floating-point arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from volkeeper.llm.arrays import lengths_to_offsets, concat_ranges

# At or above this similarity, adjusting a reference set's overlaps is cheaper than recomputing.
_GUIDE_PERCENT = 70

Sizes = int | np.ndarray


def min_overlap(size: Sizes, other_size: Sizes, percent: int) -> Sizes:
    """Return the minimum overlap for sets of these sizes to meet the similarity threshold."""
    return -(-percent * (size + other_size) // (100 + percent))


def min_candidate_size(size: int, percent: int) -> int:
    """Return the size of the smallest set that can be similar to a set of the given size."""
    return -(-percent * size // 100)


def max_candidate_sizes(size: int, percent: int) -> np.ndarray:
    """Return the maximum candidate size, capped at ``size``, for each prefix position, assuming the
    token at that position is the first shared token. Positions past the prefix cannot match.
    """
    remaining = np.arange(size, max(min_candidate_size(size, percent), 1) - 1, -1)
    return np.minimum(remaining * (100 + percent) // percent - size, size)


def find_similar_sets(
    sets: Sequence[np.ndarray], exclusion_keys: Sequence[np.ndarray], percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield set indices, each with the indices of the earlier sets that are similar to it.

    ``sets`` must be sorted by ascending size. Pairs of sets that share any of their
    ``exclusion_keys`` are skipped, which leaves those pairs to another tile.
    """
    token_sets = _SetCollection(sets)
    exclusions = _SetCollection(exclusion_keys)
    index = _BlockIndex(token_sets, percent)
    sizes = token_sets.sizes

    def get_candidates(set_id: int) -> np.ndarray:
        candidate_ids = index.probe(set_id)
        if len(candidate_ids) and exclusions.sizes[set_id]:
            candidate_ids = candidate_ids[
                exclusions.holding(exclusions[set_id])[candidate_ids] == 0
            ]
        return candidate_ids

    def filter_similar(
        set_id: int, other_ids: np.ndarray, overlaps: np.ndarray, threshold: int
    ) -> np.ndarray:
        return other_ids[
            overlaps >= min_overlap(sizes[set_id], sizes[other_ids], threshold)
        ]

    processed = np.zeros(len(sets), bool)
    for set_id in reversed(range(len(sets))):
        if processed[set_id] or not len(candidates := get_candidates(set_id)):
            continue
        reference = _Guide(token_sets, set_id)
        overlaps = reference.overlaps(candidates)
        yield set_id, filter_similar(set_id, candidates, overlaps, percent)
        neighbors = filter_similar(set_id, candidates, overlaps, _GUIDE_PERCENT)
        for neighbor in neighbors[~processed[neighbors]].tolist():
            other_ids = get_candidates(neighbor)
            if len(other_ids):
                yield neighbor, filter_similar(
                    neighbor, other_ids, reference.derive(neighbor, other_ids), percent
                )
        processed[neighbors] = True


class _SetCollection:
    """Sets with tokens renumbered by ascending frequency, supporting lookup by set or by token."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(tokens) for tokens in sets])
        self.offsets = lengths_to_offsets(self.sizes)
        self.owners = np.repeat(np.arange(len(sets)), self.sizes)
        _, tokens, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        frequency_order = counts.argsort(kind="stable")
        tokens = frequency_order.argsort()[tokens]
        self.tokens = np.sort(self.owners * len(counts) + tokens) - self.owners * len(
            counts
        )
        self._holders = np.sort(tokens * len(sets) + self.owners) % len(sets)
        self._lists = lengths_to_offsets(counts[frequency_order])

    def __getitem__(self, set_id: int) -> np.ndarray:
        return self.tokens[self.offsets[set_id] : self.offsets[set_id + 1]]

    def holding(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of the given tokens each set contains."""
        set_ids = self._holders[
            concat_ranges(self._lists[tokens], self._lists[tokens + 1])
        ]
        return np.bincount(set_ids, minlength=len(self.sizes))


class _BlockIndex:
    """Inverted index of prefix tokens, sorted by token, set size and position within the set."""

    def __init__(self, family: _SetCollection, percent: int):
        self._family, self._percent = family, percent
        sizes, starts = family.sizes, family.offsets[:-1]
        self._stride = sizes.max() + 1
        # A set is only probed by sets at least as large, so the equal-size overlap is a lower bound.
        prefix_lengths = np.minimum(
            sizes - min_overlap(sizes, sizes, percent) + 1, sizes
        )
        positions = concat_ranges(starts, starts + prefix_lengths)
        set_ids = family.owners[positions]
        block_keys = family.tokens[positions] * self._stride + sizes[set_ids]
        self._blocks, block_ids = np.unique(block_keys, return_inverse=True)
        entries = block_ids * self._stride + positions - starts[set_ids]
        order = entries.argsort()
        self._entries = entries[order]
        self._owners = set_ids[order]

    def probe(self, set_id: int) -> np.ndarray:
        """Return the earlier sets that pass the prefix, length and position filters for this set."""
        size = int(self._family.sizes[set_id])
        stride = self._stride
        max_sizes = max_candidate_sizes(size, self._percent)
        token_keys = self._family[set_id][: len(max_sizes)] * stride
        blocks = concat_ranges(
            self._blocks.searchsorted(
                token_keys + min_candidate_size(size, self._percent)
            ),
            self._blocks.searchsorted(token_keys + max_sizes, "right"),
        )
        sizes = self._blocks[blocks] % stride
        max_positions = sizes - min_overlap(size, sizes, self._percent)
        entries = concat_ranges(
            self._entries.searchsorted(blocks * stride),
            self._entries.searchsorted(blocks * stride + max_positions, "right"),
        )
        return np.flatnonzero(np.bincount(self._owners[entries])[:set_id])


class _Guide:
    """A reference set whose overlaps are computed once and cached for reuse by similar sets."""

    def __init__(self, family: _SetCollection, set_id: int):
        self._family = family
        self._tokens = family[set_id]
        self._known = np.full(len(family.sizes), -1)

    def overlaps(self, other_ids: np.ndarray) -> np.ndarray:
        """Return the number of tokens the reference set shares with each set in ``other_ids``."""
        family = self._family
        uncached = other_ids[self._known[other_ids] < 0]
        if len(uncached):
            other_tokens = family.tokens[
                concat_ranges(family.offsets[uncached], family.offsets[uncached + 1])
            ]
            starts = lengths_to_offsets(family.sizes[uncached])[:-1]
            self._known[uncached] = np.add.reduceat(
                _isin_sorted(other_tokens, self._tokens), starts, dtype=int
            )
        return self._known[other_ids]

    def derive(self, neighbor_id: int, other_ids: np.ndarray) -> np.ndarray:
        """Derive a similar set's overlaps with ``other_ids`` from those of the reference set."""
        neighbor_tokens = self._family[neighbor_id]
        added = self._family.holding(
            neighbor_tokens[~_isin_sorted(neighbor_tokens, self._tokens)]
        )
        removed = self._family.holding(
            self._tokens[~_isin_sorted(self._tokens, neighbor_tokens)]
        )
        return self.overlaps(other_ids) + added[other_ids] - removed[other_ids]


def _isin_sorted(tokens: np.ndarray, sorted_tokens: np.ndarray) -> np.ndarray:
    return sorted_tokens.take(sorted_tokens.searchsorted(tokens), mode="clip") == tokens
