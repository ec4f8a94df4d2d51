"""Bloom filter pre-filtering for joins in which few rows match.

Joining to a table that is too large to broadcast shuffles every row of the other side, matched or
not. Applying a Bloom filter of the smaller table's keys at scan time sends only possible matches
to the exact join. The filter is built and applied using only DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

# Caps the size of the broadcast filter. The false positive rate rises beyond ten million keys.
MAX_WORDS = 1 << 21
# Each key sets bits in a single 64-bit word. These values give a false positive rate of about 1%.
_KEYS_PER_WORD = 5
_BITS_PER_KEY = 4


class KeyBloomFilter:
    """Splits rows into those that may match the stored ``keys`` and those that definitely do not.

    ``keys`` may contain duplicates, and the ``key`` column must have the same type in ``keys`` and
    in the filtered rows. The keys are counted unless the caller passes an estimate as ``n_keys``.
    """

    def __init__(
        self,
        keys: DataFrame,
        key: str,
        max_words: int = MAX_WORDS,
        n_keys: int | None = None,
    ):
        n_keys = keys.count() if n_keys is None else n_keys
        word_index = pmod(
            xxhash64(key), lit(min(n_keys // _KEYS_PER_WORD + 1, max_words))
        )
        mask = reduce(
            Column.bitwiseOR,
            (_bit_mask(key, hash_index) for hash_index in range(_BITS_PER_KEY)),
        )
        words = keys.groupBy(word_index.alias("sieve_word")).agg(
            bit_or(mask).alias("sieve_bits")
        )
        self._words = broadcast(words)
        self._holds = (word_index == col("sieve_word")) & (
            mask.bitwiseAND(expr("~sieve_bits")) == 0
        )

    def caught(self, rows: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus any false positives."""
        return rows.join(self._words, self._holds, "semi")

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return rows that definitely match no key, the complement of :meth:`caught`."""
        return rows.join(self._words, self._holds, "anti")


def _bit_mask(key: str, hash_index: int) -> Column:
    return expr(f"shiftleft(1L, int(xxhash64({key}, {hash_index}) & 63))")
