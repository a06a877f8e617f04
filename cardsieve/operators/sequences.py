"""Skew-tolerant window functions for sequences that may be too large for one task.

A standard window sends all rows for a key to one task, and a single corporate account can have a
third of all transactions, many in the same second. This module uses a sample to choose boundaries
that split each large sequence into slices of roughly equal size, then runs the window per slice.
Each slice receives the context it needs from the rest of its sequence:

* for lag values, copies of the rows immediately before it;
* for running totals, one aggregate over all earlier slices.

Results are exact for any sample, and the rows are shuffled once, as with a standard window. The
broadcast tables have one or two rows per slice, with at most about `facts.MAX_SLICES` slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from cardsieve.operators.facts import Facts
from cardsieve.operators.joins import join_on
from cardsieve.scratch import materialize

# Maximum number of ranges a row is compared with at each level of the slice lookup.
RANGES_PER_STEP = 16

# Low bits that `monotonically_increasing_id` uses for the row number, below the partition ID.
ROW_BITS = 33


@dataclass(frozen=True, eq=False)
class Lookback:
    """A lag specification: the last `depth` non-null values of `value` before the current row.

    Skipping nulls lets rules that apply to different kinds of rows share one sort.
    """

    name: str
    value: Column
    depth: int = 1


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by `keys` in ascending `order`; nulls are regular values that sort first."""

    facts: Facts
    keys: Sequence[str]
    order: Sequence[str]

    def of(self, df: DataFrame, **overrides: Sequence[str]) -> Sequences:
        """Return a copy over the derived DataFrame `df`, optionally overriding `keys` or `order`."""
        return replace(self, facts=Facts.computed(df, self.facts.scale), **overrides)

    def with_neighbours(
        self, lookbacks: Sequence[Lookback] = (), ahead: Sequence[str] = ()
    ) -> DataFrame:
        """Add lag and lead columns. `order` must be unique within a key.

        Each lookback adds its value as `name` and its lagged values as `name_1`, `name_2` and so
        on. `ahead=["x"]` adds `next_x`, the value of `x` in the next row.
        """

        def add_lag_and_lead(df: DataFrame, window: WindowSpec) -> DataFrame:
            lag_columns = {
                f"{lookback.name}_{offset}": lag_non_null(lookback.name, offset, window)
                for lookback in lookbacks
                for offset in range(1, lookback.depth + 1)
            }
            return df.withColumns(
                lag_columns
                | {f"next_{column}": lead(column).over(window) for column in ahead}
            )

        return self.windowed(add_lag_and_lead, lookbacks, bool(ahead))

    def windowed(
        self,
        transform: Callable[[DataFrame, WindowSpec], DataFrame],
        lookbacks: Sequence[Lookback],
        uses_lead: bool = False,
    ) -> DataFrame:
        """Apply `transform(df, window)` as if the window covered each whole sequence.

        The transform may add columns and drop rows. Each lookback's value is available as a column
        with its name. The transform must not lag beyond the lookback depths or lead by more than
        one row.
        """
        df = self.facts.rows
        lookback_columns = {lookback.name: lookback.value for lookback in lookbacks}
        slices, max_slice_id = self._slices(lookbacks)
        if not max_slice_id:
            partitioned_df, window = self._gather(df)
            return transform(partitioned_df.withColumns(lookback_columns), window).drop(
                "_hash"
            )

        # Each slice starts at an actual row, the only one the previous slice needs for its lead.
        home_slice = col("_home")
        first_slice = (
            home_slice - col("_on_cut").cast("int") if uses_lead else home_slice
        )
        last_slice = home_slice
        for lookback in lookbacks:
            needs_replication = lookback.value.isNotNull() & expr(
                f"nvl(_at >= _from_{lookback.name}, true)"
            )
            last_slice = greatest(
                last_slice, when(needs_replication, col(f"_until_{lookback.name}"))
            )
        replicated_df = self._locate(slices, max_slice_id).select(
            *df.columns,
            home_slice,
            explode(sequence(first_slice, last_slice)).alias("_slice"),
        )
        partitioned_df, window = self._gather(replicated_df, "_slice")
        result_df = transform(partitioned_df.withColumns(lookback_columns), window)
        return result_df.where("_slice = _home").drop("_hash", "_slice", "_home")

    def with_running(
        self,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add running sums and maxima through the current row, including all ties in `order`."""
        df = self.facts.rows
        measures = {
            name: (F.sum, _null_safe_add, value) for name, value in (sums or {}).items()
        }
        measures |= {
            name: (F.max, greatest, value) for name, value in (maxima or {}).items()
        }
        aggregates = {
            name: agg_func(value) for name, (agg_func, _, value) in measures.items()
        }

        def add_running_aggregates(df: DataFrame, *extra_keys: str) -> DataFrame:
            partitioned_df, window = self._gather(df, *extra_keys)
            running_columns = {
                name: aggregate.over(window) for name, aggregate in aggregates.items()
            }
            return partitioned_df.withColumns(running_columns).drop("_hash")

        slices, max_slice_id = self._slices(())
        if not max_slice_id:
            return add_running_aggregates(df)

        # Even zones lie between two slice boundaries. Odd zones contain any number of rows tied on
        # a boundary. Tied rows all get the same totals, so they can be salted across tasks.
        zone = expr("2 * _home - int(_on_cut)")
        on_boundary = expr("_zone % 2 = 1")
        cumulative_window = Window.partitionBy(*self.keys).orderBy("_zone")
        preceding_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
        carryover_df = (
            self._locate(slices, max_slice_id, "inner")
            .groupBy(*self.keys, zone.alias("_zone"))
            .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
            .select(
                *self.keys,
                "_zone",
                *[
                    when(on_boundary, agg_func(name).over(cumulative_window))
                    .otherwise(agg_func(name).over(preceding_window))
                    .alias(f"_carried_{name}")
                    for name, (agg_func, _, _) in measures.items()
                ],
            )
        )
        zoned_df = self._locate(slices, max_slice_id).withColumn("_zone", zone)
        salt = when(on_boundary, F.hash(*df.columns)).alias("_salt")
        partial_df = add_running_aggregates(
            zoned_df.select(*df.columns, "_zone", salt), "_zone", "_salt"
        )
        merged_columns = {
            name: merge_func(col(f"_carried_{name}"), when(~on_boundary, col(name)))
            for name, (_, merge_func, _) in measures.items()
        }
        return (
            join_on(
                partial_df,
                broadcast(carryover_df),
                [*self.keys, "_zone"],
                "left",
                match_nulls=True,
            )
            .withColumns(merged_columns)
            .drop("_zone", "_salt", *[f"_carried_{name}" for name in measures])
        )

    def numbered(self, output_column: str) -> DataFrame:
        """Add a 1-based row number per key. `order` must be unique within a key."""
        return self.with_running(sums={output_column: lit(1)})

    def _gather(self, df: DataFrame, *extra_keys: str) -> tuple[DataFrame, WindowSpec]:
        """Repartition by the keys and return the DataFrame with a matching window spec.

        Sorting by a hash first is faster than comparing keys that share a common prefix.
        """
        keys = [*self.keys, *extra_keys]
        partitioned_df = df.repartition(*keys).withColumn("_hash", xxhash64(*keys))
        return partitioned_df, Window.partitionBy("_hash", *keys).orderBy(*self.order)

    def _slices(
        self, lookbacks: Sequence[Lookback]
    ) -> tuple[DataFrame | None, int | None]:
        """Return the slices of large sequences, numbered per key from 0, and the maximum slice ID.

        A slice covers the sort positions in [`_start`, `_stop`); null means unbounded. For each
        lookback, rows from `_from` onward may be needed by later slices up to `_until`. Outside
        those bounds, the sample shows enough intervening values to satisfy the lookback.
        """
        if not self.facts.scale.is_large:
            return None, None
        sample = self.facts.sample
        samples_per_slice = self.facts.scale.samples_per_slice
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        rank = row_number().over(window) - 1
        ranked_df = (
            sample.repartition(*self.keys).distinct() if lookbacks else sample
        ).withColumns(
            {
                "_at": struct(*self.order),
                "_home": (rank / samples_per_slice).cast("int"),
                "_opens": rank % samples_per_slice == 0,
            }
        )
        max_slice_id = F.max("_home").over(Window.partitionBy(*self.keys))
        replication_bounds = {}
        for lookback in lookbacks:
            marker_column = f"_{lookback.name}"
            ranked_df = ranked_df.withColumn(
                marker_column, when(lookback.value.isNotNull(), struct("_at", "_home"))
            )
            last_dependent_slice = expr(
                f"lead({marker_column}._home, {lookback.depth}) IGNORE NULLS"
            ).over(window)
            replication_bounds[f"_from{marker_column}"] = lag_non_null(
                f"{marker_column}._at", lookback.depth, window
            )
            replication_bounds[f"_until{marker_column}"] = coalesce(
                last_dependent_slice, max_slice_id
            )
        slice_window = Window.partitionBy(*self.keys).orderBy("_home")
        slices = materialize(
            ranked_df.withColumns(replication_bounds)
            .where("_opens")
            .select(
                *self.keys,
                "_home",
                expr("if(_home > 0, _at, NULL) AS _start"),
                lead("_at").over(slice_window).alias("_stop"),
                *[
                    lead(name).over(slice_window).alias(name)
                    for name in replication_bounds
                ],
            )
            .where("_start IS NOT NULL OR _stop IS NOT NULL")
        )
        return slices, slices.agg(F.max("_home")).first()[0]

    def _locate(
        self, slices: DataFrame, max_slice_id: int, how: str = "left"
    ) -> DataFrame:
        """Add each row's slice ID as `_home`: 0 for unsplit sequences, which an inner join drops.

        The lookup is hierarchical: `_page` links a range of many slices to its subranges.
        """
        levels = [slices]
        while True:
            levels[0] = levels[0].withColumn(
                "_page", expr(f"int(_home / {RANGES_PER_STEP})")
            )
            max_slice_id //= RANGES_PER_STEP
            if not max_slice_id:
                break
            parent_ranges = (
                levels[0]
                .groupBy(*self.keys, "_page")
                .agg(
                    min_by("_start", "_home").alias("_start"),
                    max_by("_stop", "_home").alias("_stop"),
                )
            )
            levels.insert(0, parent_ranges.withColumnRenamed("_page", "_home"))

        df = self.facts.rows.withColumns({"_at": struct(*self.order), "_home": lit(0)})
        range_condition = "nvl(_start <= _at, true) AND nvl(_at < _stop, true)"
        for ranges in levels:
            paged_df = df.drop("_start", "_stop", "_page").withColumnRenamed(
                "_home", "_page"
            )
            join_keys = [*self.keys, "_page"]
            df = join_on(
                paged_df,
                broadcast(ranges),
                join_keys,
                how,
                range_condition,
                match_nulls=True,
            )
        return df.withColumns(
            {"_home": expr("nvl(_home, 0)"), "_on_cut": expr("_at <=> _start")}
        )


def lag_non_null(column: str, offset: int, window: WindowSpec) -> Column:
    """Return `column` lagged by `offset`, ignoring nulls."""
    return expr(f"lag({column}, {offset}) IGNORE NULLS").over(window)


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a consecutive, 1-based row number across all partitions.

    Each sorted partition numbers its own rows. Those IDs are materialized immediately, so only
    one count per partition has to be collected to compute the offsets.
    """
    indexed_df = materialize(
        df.orderBy(*order_by).withColumn(output_column, monotonically_increasing_id())
    )
    partition_id_expr = f"int(shiftright({output_column}, {ROW_BITS}))"
    counts = dict(indexed_df.groupBy(expr(partition_id_expr)).count().collect())
    offsets = accumulate(
        (counts.get(n, 0) for n in range(max(counts, default=0))), initial=1
    )
    offset_expr = f"array({', '.join(map(str, offsets))})[{partition_id_expr}]"
    return indexed_df.withColumn(
        output_column, expr(f"{offset_expr} + {output_column} % {1 << ROW_BITS}")
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)
