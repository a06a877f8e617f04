"""A size-bounded Bloom filter for dropping non-matching rows before a join.

There are no false negatives. Overfilling the filter only increases the false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr

# Cap the filter at 16 MB to limit the data collected to the driver and broadcast.
MAX_BLOCKS = 1 << 21

# The low bits of a hash select a 64-bit block; the six bits at each shift select a bit within it.
_SHIFTS = (40, 46, 52, 58)


def broadcast_bloom_filter(df: DataFrame, column: str) -> Broadcast:
    """Build and broadcast a Bloom filter from a 64-bit hash column of a materialized DataFrame."""
    blocks = np.zeros(min(1 << df.count().bit_length(), MAX_BLOCKS), np.uint64)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))" for shift in _SHIFTS
    )
    populated_blocks = (
        df.groupBy(col(column).bitwiseAND(len(blocks) - 1).alias("block"))
        .agg(bit_or(expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    blocks[populated_blocks["block"].to_numpy()] = (
        populated_blocks["bits"].to_numpy().view(np.uint64)
    )
    return df.sparkSession.sparkContext.broadcast(blocks)


def apply_bloom_filter(df: DataFrame, column: str, bloom: Broadcast) -> DataFrame:
    """Keep the rows whose 64-bit hash in `column` may be in the Bloom filter."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                probe_bloom_filter(
                    bloom.value, batch[column].to_numpy().view(np.uint64)
                )
            )

    return df.mapInArrow(filter_batches, df.schema)


def probe_bloom_filter(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    indices = np.arange(len(hashes))
    probed_blocks = blocks[hashes.view(np.int64) & (len(blocks) - 1)]
    for shift in _SHIFTS:
        hits = np.flatnonzero((probed_blocks >> ((hashes >> shift) & 63)) & 1 != 0)
        indices = indices[hits]
        probed_blocks = probed_blocks[hits]
        hashes = hashes[hits]
    return indices
