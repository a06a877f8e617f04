"""Tests that backlog processing joins cards to clients once and applies the blacklist as of each day."""

from __future__ import annotations

from datetime import date

from cardsieve import schemas
from cardsieve.plans.backlog import catch_up
from cardsieve.queries.workspace import create_reporting_warehouse
from cardsieve.sources import tables
from cardsieve.sources.dataset import Dataset
from tests.support.compare import assert_same_rows
from tests.support.datasets import write_dataset
from tests.support.rows import SMALL_BANK_TABLES, at, staged
from tests.support.shuffles import recorded_shuffles


def test_joins_clients_once_for_all_days(shuffling, tmp_path):
    # The transactions and passport number are synthetic.
    warehouse = create_reporting_warehouse(
        Dataset(shuffling, write_dataset(tmp_path, SMALL_BANK_TABLES))
    )
    blacklist_entry = {"date": "2021-03-02", "passport": "0001"}
    rows_by_feed = {
        schemas.TRANSACTIONS_FEED: [
            (
                date(2021, 3, day),
                str(day),
                str(at("12:00", day)),
                "1,00",
                "good",
                "PAYMENT",
                "SUCCESS",
                "alder",
            )
            for day in (1, 2)
        ],
        schemas.BLACKLIST_FEED: [
            (
                date(2021, 3, 2),
                *map(blacklist_entry.get, schemas.FEED_FIELDS[schemas.BLACKLIST_FEED]),
            )
        ],
    }
    with recorded_shuffles() as shuffles:
        catch_up(
            warehouse,
            {
                feed: staged(shuffling, feed, rows)
                for feed, rows in rows_by_feed.items()
            },
        )
    assert sum("client" in columns for columns in shuffles) == 1
    assert_same_rows(
        warehouse.read(tables.REPORT).select("event_dt", "event_type"),
        [(at("12:00", 2), "passport")],
    )
