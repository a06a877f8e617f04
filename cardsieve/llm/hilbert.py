"""Hilbert curve sharding, which lets a filter on any clustering column skip most files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    greatest,
    lit,
    xxhash64,
)

from cardsieve.concurrency import run_concurrently
from cardsieve.llm.frames import packed, stored_result, unpack_rows, with_prefix_sums
from cardsieve.scratch import materialize
from cardsieve.storage import write_parquet

MAX_BITS = 16


@stored_result
def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    weight: Column | None = None,
    bits: int = 10,
) -> DataFrame:
    """Add each row's Hilbert index (`curve`), zero-based `shard` and consecutive position in the shard (`slot`).

    Each dimension can be any orderable scalar type and is binned into up to 2**`bits` cells by
    exact rank, with nulls first. Rows are sorted by the Hilbert index of their cells and split into
    contiguous ranges. Without a `weight`, shard row counts differ by at most one. With a weight, such
    as size in bytes, each shard is within one row's weight of the mean; a weight that is null or
    below 1 counts as 1.

    Ties are broken by the dimensions and a row hash, so the result is deterministic and a skewed
    cell spans multiple shards. Duplicate rows get distinct slots. Some shards are empty if there
    are too few rows.
    """
    if (
        num_shards < 1
        or not 0 < bits <= MAX_BITS
        or not 0 < bits * len(dimensions) < 64
    ):
        raise ValueError(
            f"needs a shard, a dimension, and up to {MAX_BITS} bits each and 63 in all"
        )
    row_weight = lit(1) if weight is None else greatest(weight.cast("long"), lit(1))
    packed_df = materialize(packed(rows, amount=row_weight))
    dim_cols = [col("row")[name] for name in dimensions]
    row_count, total_weight = packed_df.agg(F.count("*"), F.sum("amount")).first()
    grids = run_concurrently(
        rows.sparkSession,
        *(partial(_grid, packed_df, c, row_count, bits) for c in dim_cols),
    )

    def compute_curve_index(*columns: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index([_assign_cells(*pair) for pair in zip(columns, grids)], bits)
        )

    indexed = packed_df.withColumn(
        "curve", arrow_udf(compute_curve_index, "long")(*dim_cols)
    )
    order_by = ["curve", *dim_cols, xxhash64(col("row").cast("string"))]
    ranked = with_prefix_sums(
        indexed, order_by, {"rank": lit(1), "before": col("amount")}
    )
    midpoint_x2 = "cast(2 * before + amount AS decimal(24))"
    ranked = materialize(
        ranked.withColumn(
            "shard",
            expr(f"int({midpoint_x2} * {num_shards} div {2 * (total_weight or 1)})"),
        )
    )
    # Safe to broadcast: there is only one row per shard.
    offsets = broadcast(ranked.groupBy("shard").agg(F.min("rank").alias("first")))
    slot = col("rank") - col("first")
    return unpack_rows(
        ranked.join(offsets, "shard"), curve=col("curve"), shard=col("shard"), slot=slot
    )


def write_shards(
    df: DataFrame, dimensions: Sequence[str], output_dir: str, file_rows: int = 100_000
) -> DataFrame:
    """Write each shard to a new directory as Parquet files of up to `file_rows` rows, sorted by `slot`.

    Each task writes one file at a time, so shards can be arbitrarily large. Returns a manifest for
    file pruning: each `shard` and `shard_file` with its row count (`rows`) and the `min_` and `max_`
    of each dimension. Spark can skip the same files using Parquet statistics.
    """
    partition_cols = ("shard", "shard_file")
    output_df = df.withColumn("shard_file", expr(f"slot div {file_rows}"))
    write_parquet(
        output_df.repartition(*partition_cols).sortWithinPartitions(
            *partition_cols, "slot"
        ),
        output_dir,
        *partition_cols,
    )
    min_max_cols = [
        agg(name).alias(f"{agg.__name__}_{name}")
        for name in dimensions
        for agg in (F.min, F.max)
    ]
    return output_df.groupBy(*partition_cols).agg(
        F.count("*").alias("rows"), *min_max_cols
    )


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute the Hilbert index of each point (Skilling, "Programming the Hilbert curve", 2004)."""
    axes = [axis.astype(np.int64) for axis in coordinates]
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            should_invert = axis >> bit & 1 == 1
            swap_mask = np.where(should_invert, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(should_invert, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros_like(axes[0])
    for bit in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits form a Gray code, which is decoded as they are appended.
            index = index << 1 | (index ^ axis >> bit) & 1
    return index


def _grid(rows: DataFrame, value: Column, count: int, bits: int) -> pa.Table:
    """Return the minimum `value` of each non-empty `cell` in ascending order (at most 2**`bits` rows)."""
    value_counts = materialize(
        rows.where(value.isNotNull()).groupBy(value.alias("value")).count()
    )
    ranked = with_prefix_sums(value_counts, ["value"], {"before": col("count")})
    cell = expr(f"(2 * before + count) * {1 << bits} div {2 * max(count, 1)}").alias(
        "cell"
    )
    return (
        ranked.groupBy(cell)
        .agg(F.min("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )


def _assign_cells(values: pa.Array, grid: pa.Table) -> np.ndarray:
    cells = np.zeros(len(values), np.int64)
    non_null_values = values.drop_null().to_numpy(zero_copy_only=False)
    grid_indices = (
        np.searchsorted(grid["value"].to_numpy(), non_null_values, side="right") - 1
    )
    cells[values.is_valid().to_numpy(zero_copy_only=False)] = grid["cell"].to_numpy()[
        grid_indices
    ]
    return cells
