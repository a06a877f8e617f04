"""Join helpers that broadcast a side only after checking its size, and shuffle otherwise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr


def is_broadcastable(df: DataFrame) -> bool:
    """Check if the total size of the plan's leaf relations is within Spark's broadcast threshold.

    Intended for DataFrames no larger than their sources, such as aggregates and many-to-one joins.
    Spark estimates a join's size as the product of its sides, so it would shuffle the other side
    of the next join before finding that it could broadcast. Unknown sizes count as too large.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return broadcast(df) if is_broadcastable(df) else df


def prepare_summary_for_join(summary_df: DataFrame) -> DataFrame:
    """Add a broadcast or rebalance hint to an aggregate that will be joined on its grouping key.

    Spark splits a skewed join only if both sides come directly from a shuffle. Without the hint, a
    large aggregate would keep its partitioning, and all rows of a hot key would go to one task.
    """
    return summary_df.hint("broadcast" if is_broadcastable(summary_df) else "rebalance")


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    return df.join(prepare_summary_for_join(summary_df), on, how)


def join_on(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: str = "true",
    match_nulls: bool = False,
) -> DataFrame:
    """Join on identically named keys and an additional SQL condition, keeping the left key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        f"{key} {'<=>' if match_nulls else '='} {right_key}"
        for key, right_key in right_keys.items()
    ]
    on = expr(" AND ".join([*key_conditions, f"({condition})"]))
    return left_df.join(right_df.withColumnsRenamed(right_keys), on, how).drop(
        *right_keys.values()
    )
