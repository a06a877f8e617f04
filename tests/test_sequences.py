"""Tests that sliced windows match a plain Python reference and split skewed keys evenly."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from cardsieve.operators.facts import SLICE_ROWS_CONF, Facts
from cardsieve.operators.sequences import Lookback, Sequences, add_global_row_number
from tests.support.compare import assert_same_rows
from tests.support.rows import make_df

EVENT_SCHEMA = {
    "key": "string",
    "time": "int",
    "id": "int",
    "often": "int",
    "rare": "int",
}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate events with two hot keys (one null), with about half the rows sharing a timestamp."""
    rng = random.Random(5)
    return [
        (
            rng.choice(["hot", "hot", "hot", None, f"cold {rng.randrange(40)}"]),
            rng.choice([500, rng.randrange(1000)]),
            event_id,
            rng.choice([None, rng.randrange(100)]),
            rng.randrange(100) if rng.random() < 0.01 else None,
        )
        for event_id in range(2000)
    ]


@pytest.fixture(params=[3, 100, 10_000], ids="slices of {}".format)
def facts(request, spark, rows) -> Facts:
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_CONF, str(request.param))
    return Facts(make_df(session, EVENT_SCHEMA, rows))


def test_lag_and_lead_values_match_reference(facts, rows):
    expected = []
    for key in {row[0] for row in rows}:
        sequence = sorted(row[1:] for row in rows if row[0] == key)
        dense_values, sparse_values = [None, None], [None]
        for row, next_row in zip(sequence, [*sequence[1:], (None, None)]):
            expected.append(
                (
                    row[1],
                    dense_values[-1],
                    dense_values[-2],
                    sparse_values[-1],
                    next_row[1],
                )
            )
            dense_values += [] if row[2] is None else [row[2]]
            sparse_values += [] if row[3] is None else [row[3]]

    lookbacks = [Lookback("a", col("often"), 2), Lookback("b", col("rare"))]
    actual_df = Sequences(facts, ["key"], ["time", "id"]).with_neighbours(
        lookbacks, ["id"]
    )
    assert_same_rows(actual_df.select("id", "a_1", "a_2", "b_1", "next_id"), expected)


def test_running_totals_include_tied_timestamps(facts, rows):
    expected = []
    for key, time, event_id, _, _ in rows:
        frame_rows = [row for row in rows if row[0] == key and row[1] <= time]
        dense_values, sparse_values = (
            [row[n] for row in frame_rows if row[n] is not None] for n in (3, 4)
        )
        expected.append(
            (
                key,
                time,
                event_id,
                sum(dense_values) if dense_values else None,
                max(sparse_values, default=None),
            )
        )

    sequences = Sequences(facts, ["key"], ["time"])
    assert_same_rows(
        sequences.with_running({"often": col("often")}, {"rare": col("rare")}), expected
    )


def test_window_size_is_bounded_for_hot_key_with_identical_timestamps(spark):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_CONF, "1000")
    skewed_facts = Facts(
        session.range(50_000).selectExpr("'hot' AS key", "0 AS time", "id")
    )

    def add_window_size(df, window):
        unbounded_window = window.rowsBetween(-(2**63), 2**63)
        return df.withColumn("size", count("*").over(unbounded_window))

    sequences = Sequences(skewed_facts, ["key"], ["time", "id"])
    sizes_df = sequences.windowed(add_window_size, [Lookback("before", col("id"))])
    row_count, max_window_size = sizes_df.agg(count("*"), F.max("size")).first()
    assert row_count == 50_000
    assert max_window_size < 2500


@pytest.mark.parametrize("size", [0, 1, 60_000])
def test_add_global_row_number(spark, size):
    numbered_df = add_global_row_number(spark.range(size), [desc("id")], "position")
    assert numbered_df.where(col("position") == size - col("id")).count() == size
