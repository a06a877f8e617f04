"""Tests that compaction deduplicates and repartitions by day in a single shuffle."""

from __future__ import annotations

from cardsieve import schemas
from cardsieve.plans.maintenance import compact_transactions
from cardsieve.queries.workspace import scratch_warehouse
from cardsieve.sources import tables
from cardsieve.sources.dataset import Dataset
from tests.support.compare import assert_same_rows
from tests.support.datasets import write_dataset
from tests.support.rows import at, make_transaction
from tests.support.shuffles import recorded_shuffles

ROWS = [
    make_transaction(str(n), at(f"{n % 24:02d}:00", n % 3 + 1) if n else None)
    for n in range(30)
]


def count_compaction_shuffles(spark, data_dir, stored_rows: list[tuple]) -> int:
    warehouse = scratch_warehouse(
        Dataset(spark, write_dataset(data_dir, {"dwh_transactions": stored_rows}))
    )
    with recorded_shuffles() as shuffles:
        compact_transactions(warehouse)
    assert_same_rows(
        warehouse.read(tables.TRANSACTIONS).select(*schemas.TRANSACTION), ROWS
    )
    return len(shuffles)


def test_transactions_are_shuffled_once(spark, tmp_path):
    assert count_compaction_shuffles(spark, tmp_path, 2 * ROWS) == 1


def test_skewed_duplicates_are_reduced_in_an_extra_shuffle(crowded, tmp_path):
    assert count_compaction_shuffles(crowded, tmp_path, ROWS + 500 * ROWS[1:2]) == 2
