"""Helpers for comparing results as multisets of rows and checking column names and types."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cardsieve.sources.dataset import TABLE_COLUMNS


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for name in TABLE_COLUMNS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, using Arrow so timestamps are not converted to the local time zone."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return [
        tuple(map(_to_hashable, row))
        for row in zip(*(c.to_pylist() for c in table.columns))
    ]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual_counts, expected_counts = (
        Counter(to_tuples(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    extra, missing = (
        sorted(diff.elements(), key=repr)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(extra) == len(missing) and all(map(_nearly_equal, extra, missing)), (
        f"of {expected_counts.total()} rows, {len(missing)} are missing: {missing[:3]}"
        f"\nand {len(extra)} are extra: {extra[:3]}"
    )


def assert_matches_sql(
    actual: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    actual_table = actual.toArrow()
    expected_table = connection.sql(sql).to_arrow_table()
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert_same_rows(to_tuples(actual_table), to_tuples(expected_table))


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def _nearly_equal(left: tuple, right: tuple) -> bool:
    """Compare floats with a tolerance, since sums depend on evaluation order, and other values exactly."""
    return len(left) == len(right) and all(
        math.isclose(a, b, abs_tol=1e-12) if type(a) is type(b) is float else a == b
        for a, b in zip(left, right)
    )
