"""A count-min sketch that identifies values occurring exactly once.

Each value increments one counter in each of a few rows, and its estimated count is the minimum of
those counters (Cormode and Muthukrishnan, 2005). The sketch never underestimates, so an estimate of
one is exact. That is the only query supported, so counters saturate at two and are stored as one
bit each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from volkeeper.llm.arrays import to_binary_array, splitmix64
from volkeeper.llm.runtime import map_in_arrow_with_cleanup

MAX_BYTES = 64 << 20

# With three rows and four counters per value in each, about 1% of singletons go undetected.
_SKETCH_DEPTH = 3
_COUNTERS_PER_VALUE = 4
# The counters are partitioned into this many slices, each aggregated by one task.
_NUM_SLICES = 128


@dataclass(frozen=True)
class CountMinSketch:
    """A row-major bitmap with one bit per counter, set if the counter exceeds one."""

    bits: np.ndarray

    @classmethod
    def of(cls, hashes_df: DataFrame, max_bytes: int = MAX_BYTES) -> CountMinSketch:
        """Build a sketch from a materialized column of non-null 64-bit hashes.

        The sketch grows with the row count up to ``max_bytes``. Beyond that, it detects fewer
        singletons.
        """
        target_width = min(
            hashes_df.count() * _COUNTERS_PER_VALUE, 8 * max_bytes // _SKETCH_DEPTH
        )
        width = max(target_width // (8 * _NUM_SLICES), 1) * 8 * _NUM_SLICES
        slice_width = _SKETCH_DEPTH * width // _NUM_SLICES

        def emit_increments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counter_indices, increments = np.unique(
                    _get_counter_indices(batch[0], width), return_counts=True
                )
                slice_ids, positions = np.divmod(
                    np.repeat(counter_indices, np.minimum(increments, 2)), slice_width
                )
                unique_slice_ids, starts = np.unique(slice_ids, return_index=True)
                packed = to_binary_array(
                    positions.astype(np.uint32), np.append(starts, len(positions))
                )
                yield pa.record_batch({"slice": unique_slice_ids, "data": packed})

        def aggregate_slice(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(slice_width, np.uint8)
            for batch in batches:
                batch_positions = np.frombuffer(
                    b"".join(batch["data"].to_pylist()), np.uint32
                )
                positions, increments = np.unique(batch_positions, return_counts=True)
                counts[positions] = np.minimum(counts[positions] + increments, 2)
            bits = np.packbits(counts > 1, bitorder="little").tobytes()
            yield pa.record_batch({"slice": [key[0].as_py()], "data": [bits]})

        schema = "slice bigint, data binary"
        bits = np.zeros((_NUM_SLICES, slice_width // 8), np.uint8)
        slices_df = (
            map_in_arrow_with_cleanup(hashes_df, emit_increments, schema)
            .groupBy("slice")
            .applyInArrow(aggregate_slice, schema)
        )
        for slice_id, data in slices_df.collect():
            bits[slice_id] = np.frombuffer(data, np.uint8)
        return cls(bits.ravel())

    def is_single(self, values: pa.Array) -> np.ndarray:
        """Return a mask of the values with an estimated count of one.

        The values must be among those the sketch was built from.
        """
        counter_indices = _get_counter_indices(
            values, 8 * len(self.bits) // _SKETCH_DEPTH
        )
        return (self.bits[counter_indices >> 3] >> (counter_indices & 7) & 1).min(
            axis=0
        ) == 0


def _get_counter_indices(values: pa.Array, width: int) -> np.ndarray:
    """Return each value's counter index in each row of the sketch."""
    rows = np.arange(_SKETCH_DEPTH, dtype=np.uint64)[:, None]
    hashes = splitmix64(values.to_numpy().view(np.uint64) + splitmix64(rows + 1))
    return (rows * width + hashes % width).astype(np.int64)
