"""Skew handling for large fact tables, where one card, account or terminal may have a third of the rows.

A small sample goes through the same transformations as the full data. It is computed lazily, when
a join or window needs to detect hot keys. It affects only how the work is distributed, never
the result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
)

from cardsieve.operators.joins import is_broadcastable, join_on
from cardsieve.scratch import materialize

# A slice is the target number of rows per task for a single key.
SLICE_ROWS_CONF = "spark.cardsieve.sliceRows"
DEFAULT_SLICE_ROWS = 100_000

# Tables with fewer slices than this are too small to be worth sampling.
MIN_SLICES = 5

# The slice size grows to stay within this count, which bounds the sample and anything derived from it.
MAX_SLICES = 65_536
SAMPLES_PER_SLICE = 32
SAMPLE_SEED = 1


class TableScale:
    """A table's lazily computed row count, with its slice size and sampling rate."""

    def __init__(self, df: DataFrame) -> None:
        self._table = df

    @cached_property
    def rows(self) -> int:
        return self._table.count()

    @cached_property
    def slice_rows(self) -> int:
        configured_rows = self._table.sparkSession.conf.get(
            SLICE_ROWS_CONF, str(DEFAULT_SLICE_ROWS)
        )
        return max(int(configured_rows), math.ceil(self.rows / MAX_SLICES))

    @property
    def slices(self) -> int:
        return self.rows // self.slice_rows + 1

    @property
    def is_large(self) -> bool:
        return self.rows >= MIN_SLICES * self.slice_rows

    @property
    def samples_per_slice(self) -> int:
        return min(SAMPLES_PER_SLICE, self.slice_rows)

    def draw(self, df: DataFrame) -> DataFrame:
        return df.sample(self.samples_per_slice / self.slice_rows, SAMPLE_SEED)


class Facts:
    """A fact DataFrame paired with its sample. If `scale` is omitted, it is derived from `df`."""

    def __init__(self, df: DataFrame, scale: TableScale | None = None) -> None:
        self.rows = df
        self.scale = scale or TableScale(df)
        self._draw: Callable[[], DataFrame] = lambda: self.scale.draw(df)

    @classmethod
    def computed(cls, df: DataFrame, scale: TableScale) -> Facts:
        """Wrap a DataFrame that is expensive to recompute, materializing it if it is large."""
        return cls(materialize(df) if scale.is_large else df, scale)

    @cached_property
    def sample(self) -> DataFrame:
        stored = materialize(self._draw())
        self._draw = lambda: stored
        return stored

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Facts:
        """Apply a row-wise transformation, such as a filter or projection, to the data and its sample."""
        result = Facts(func(self.rows), self.scale)
        result._draw = lambda: func(self._draw())
        return result

    def where(self, condition: Column | str) -> Facts:
        return self.transform(lambda df: df.where(condition))

    def select(self, *columns: Column | str) -> Facts:
        return self.transform(lambda df: df.select(*columns))

    def hot_keys(self, column: str) -> dict[int, int]:
        """Map the hash of each value with at least one slice of rows to its estimated slice count."""
        if not self.scale.is_large:
            return {}
        num_slices = floor(count("*") / self.scale.samples_per_slice).alias("slices")
        return dict(
            self.sample.groupBy(F.hash(column))
            .agg(num_slices)
            .where("slices > 0")
            .collect()
        )

    def join(
        self,
        lookup_df: DataFrame,
        keys: str | Sequence[str],
        how: str = "inner",
        condition: str = "true",
        spread_by: str = "trans_id",
        stored: bool = False,
        distinct: bool = False,
    ) -> Facts:
        """Join to a lookup table with few rows per key; `how` is inner or left.

        For large facts, the lookup table is materialized first unless it is already `stored`. The
        sample can then reuse it, and its materialized size alone decides whether it is broadcast.
        If it is not, both sides are shuffled and hot values of the first key are salted by `spread_by`.

        `distinct` deduplicates the facts first. This reuses the join's shuffle, unless one value of
        `spread_by` has enough duplicates to overload a task.
        """
        keys = [keys] if isinstance(keys, str) else keys
        if not stored and not is_broadcastable(self.rows):
            lookup_df = materialize(lookup_df)
        can_broadcast = is_broadcastable(lookup_df)
        hot_keys = {} if can_broadcast else self.hot_keys(keys[0])
        reuse_shuffle = distinct and not can_broadcast and not self.hot_keys(spread_by)

        def join_lookup(
            df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
        ) -> DataFrame:
            df = df.repartition(*join_keys) if reuse_shuffle else df
            return join_on(
                df.distinct() if distinct else df, right_df, join_keys, how, condition
            )

        if not hot_keys:
            lookup_df = broadcast(lookup_df) if can_broadcast else lookup_df
            return self.transform(lambda df: join_lookup(df, lookup_df, keys))

        num_salts = _salt_count(keys[0], hot_keys)
        replicated_df = _replicate_per_salt(lookup_df, num_salts)

        def salted_join(df: DataFrame) -> DataFrame:
            salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
            return join_lookup(salted_df, replicated_df, [*keys, "_salt"]).drop("_salt")

        return self.transform(salted_join)

    @contextmanager
    def laid_out(
        self, key: str, spread_by: str
    ) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a function for repeated inner joins to materialized tables, shuffling the facts only once.

        The shuffle runs for the first table that is too large to broadcast. The salted, sorted rows
        are then persisted on executor disk until the context exits; Spark recomputes lost partitions.
        """
        hot_keys = self.hot_keys(key)
        num_salts = _salt_count(key, hot_keys) if hot_keys else lit(1)
        on = [key, "_salt"]
        num_partitions = int(
            self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        salted_df = self.rows.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
        cached_df = (
            salted_df.repartition(num_partitions, *on)
            .sortWithinPartitions(*on)
            .persist(StorageLevel.DISK_ONLY)
        )

        def join(lookup_df: DataFrame) -> DataFrame:
            if is_broadcastable(lookup_df):
                return self.rows.join(broadcast(lookup_df), key)
            return cached_df.join(_replicate_per_salt(lookup_df, num_salts), on).drop(
                "_salt"
            )

        try:
            yield join
        finally:
            cached_df.unpersist()


def _replicate_per_salt(df: DataFrame, num_salts: Column) -> DataFrame:
    return df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))


def _salt_count(key: str, hot_keys: dict[int, int]) -> Column:
    """Return the number of salt buckets for a row's key. Powers of two keep the CASE expression short."""
    hashes_by_salt_count = defaultdict(list)
    for key_hash, num_slices in hot_keys.items():
        hashes_by_salt_count[2 << num_slices.bit_length()].append(str(key_hash))
    cases = [
        f"WHEN hash({key}) IN ({', '.join(hashes)}) THEN {n}"
        for n, hashes in hashes_by_salt_count.items()
    ]
    return expr(f"CASE {' '.join(cases)} ELSE 1 END")
