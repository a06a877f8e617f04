"""Create the warehouse tables and seed the master data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, lit

from cardsieve.concurrency import run_concurrently
from cardsieve.operators.keyed import union_all
from cardsieve.operators.report import fraud_types
from cardsieve.sources import tables
from cardsieve.sources.tables import Table
from cardsieve.sources.warehouse import Change, Version, Warehouse


@dataclass(frozen=True)
class BootstrapResult:
    """The warehouse version after bootstrapping and the tables that were seeded."""

    version: Version
    seeded: set[Table]

    def inventory(self) -> DataFrame:
        """Return each core table's row count and whether this run seeded it."""
        table_names = array(*[lit(table.name) for table in tables.CORE_TABLES])
        table_names_df = self.version.spark.range(1).select(
            explode(table_names).alias("table_name")
        )
        table_dfs = [
            self.version.read(table).selectExpr(
                f"'{table.name}' AS table_name", "1 AS stored"
            )
            for table in tables.CORE_TABLES
        ]
        return (
            union_all([table_names_df, *table_dfs])
            .groupBy("table_name")
            .agg(count("stored").alias("row_count"))
            .withColumn(
                "seeded", col("table_name").isin([table.name for table in self.seeded])
            )
        )


def bootstrap(
    warehouse: Warehouse,
    seeds: Mapping[Table, DataFrame] | None = None,
    replace: bool = False,
) -> BootstrapResult:
    """Create missing tables and seed those that are empty.

    The fraud types are seeded with their default names unless `seeds` overrides them. If
    `replace` is set, the warehouse is reset first.
    """
    seeds = {tables.FRAUD_TYPES: fraud_types(warehouse.spark), **(seeds or {})}
    with warehouse.change() as change:
        if replace:
            change.start_over()
        steps = [
            partial(_initialize_table, change, table, seeds.get(table))
            for table in tables.CORE_TABLES
        ]
        seeded_flags = run_concurrently(warehouse.spark, *steps)
    return BootstrapResult(
        warehouse.current(), set(compress(tables.CORE_TABLES, seeded_flags))
    )


def _initialize_table(change: Change, table: Table, seed: DataFrame | None) -> bool:
    if seed is not None and change.read(table).isEmpty():
        return not change.replace(table, seed).isEmpty()
    change.create(table)
    return False
