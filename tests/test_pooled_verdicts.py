"""Tests that sequence rule streams sort stored transactions once and pooling accounts preserves hits."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from cardsieve import schemas
from cardsieve.operators import rescan, rules
from cardsieve.queries.workspace import scratch_warehouse
from cardsieve.sources import tables
from cardsieve.sources.dataset import Dataset
from cardsieve.streaming import verdicts
from tests.support.compare import assert_same_rows
from tests.support.datasets import write_dataset
from tests.support.rows import (
    SMALL_BANK_TABLES,
    at,
    make_df,
    make_transaction,
    make_small_bank,
)
from tests.support.shuffles import recorded_shuffles


@pytest.mark.parametrize("stretches", [1, 1000])
def test_late_arrivals_shuffle_stored_transactions_once(
    shuffling, tmp_path, monkeypatch, stretches
):
    monkeypatch.setattr(rescan, "MOST_STRETCHES", stretches)
    rng = random.Random(4)
    cards = ["good", "good too", "expired", "banned"]
    timestamps = [
        at("18:00") + timedelta(minutes=rng.randrange(720)) for _ in range(80)
    ]
    rows = [
        make_transaction(str(i), ts, rng.choice(cards), rng.choice(["alder", "birch"]))
        for i, ts in enumerate(timestamps)
    ]
    warehouse = scratch_warehouse(
        Dataset(shuffling, write_dataset(tmp_path, SMALL_BANK_TABLES))
    )
    job = verdicts.city_change_stream(warehouse, None)
    job.handle(make_df(shuffling, schemas.TRANSACTION, rows[4:]), 0)
    with recorded_shuffles() as shuffles:
        job.handle(make_df(shuffling, schemas.TRANSACTION, rows[:4]), 1)

    assert (
        sum(
            {"trans_id", "terminal_city"} <= columns and "part" not in columns
            for columns in shuffles
        )
        == 1
    )
    hits_df = warehouse.read(tables.CITY_HITS)
    assert_same_rows(
        hits_df,
        rules.city_changes(make_small_bank(shuffling, rows)).select(*hits_df.columns),
    )
