"""Deduplication, filtering and counting by key, for data that may be heavily skewed."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    desc,
    lit,
    struct,
    substring,
)

from cardsieve.operators.joins import is_broadcastable

MAX_KEY_RANGES = 64
MAX_KEY_PREFIX_LENGTH = 16


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. Partial aggregation reduces hot keys before the shuffle."""
    return _extreme_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key."""
    return _extreme_per_key(df, keys, order_by, F.max)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def compute_key_ranges(df: DataFrame, key: str) -> list[tuple[str, str]]:
    """Return up to about `MAX_KEY_RANGES` (min, max) ranges covering all non-null values of a string key.

    Keys are grouped by the longest prefix that stays within that limit, so an outlier gets its own
    range instead of widening another.
    """
    keys_df = df.select(key).dropna()
    prefixes = [
        substring(key, 1, length) for length in range(MAX_KEY_PREFIX_LENGTH + 1)
    ]
    counts = keys_df.agg(
        *(approx_count_distinct(prefix, 0.2) for prefix in prefixes)
    ).first()
    prefix = [
        prefix for prefix, count in zip(prefixes, counts) if count <= MAX_KEY_RANGES
    ][-1]
    return sorted(
        (low, high)
        for _, low, high in keys_df.groupBy(prefix)
        .agg(F.min(key), F.max(key))
        .collect()
    )


def filter_by_batch_keys(
    existing_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Filter a large stored table to the rows whose key appears in the batch.

    Pushing down the batch's key ranges lets Parquet statistics skip most of the table. If the
    batch is small enough for Spark to broadcast, no shuffle is needed.
    """
    if not is_broadcastable(existing_df):
        range_filters = [
            col(key).between(low, high)
            for low, high in compute_key_ranges(batch_df, key)
        ]
        existing_df = existing_df.where(reduce(or_, range_filters, lit(False)))
    return existing_df.join(batch_df, key, "left_semi")


def get_new_records(
    batch_df: DataFrame, existing_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the batch's first row for each key that is not already in `existing_df`."""
    existing_keys_df = existing_df.select(key)
    if not is_broadcastable(existing_keys_df):
        existing_keys_df = filter_by_batch_keys(
            existing_keys_df, batch_df, key
        ).distinct()
    return first_per_key(batch_df, [key], order_by).join(
        existing_keys_df, key, "left_anti"
    )


def get_max_group_size(df: DataFrame, key: str) -> int:
    """Return the row count of the most frequent key."""
    largest_group = (
        df.groupBy(key).count().select("count").orderBy(desc("count")).first()
    )
    return largest_group[0] if largest_group else 0


def collect_distinct_days(df: DataFrame, date_col: Column | str) -> list[date]:
    """Collect the distinct non-null dates in ascending order, at most one value per calendar day."""
    return sorted(
        row[0] for row in df.select(date_col).distinct().collect() if row[0] is not None
    )


def _extreme_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    deduped_df = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *value_cols)).alias("_row")
    )
    return deduped_df.selectExpr(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )
