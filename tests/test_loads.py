"""Tests for merging staged feeds and master data updates: idempotency, ordering and history."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.analytics.audits import find_terminal_history_issues
from cardsieve.operators.master_data import upsert
from cardsieve.plans.feeds import load_feeds
from cardsieve.plans.maintenance import backfill_terminal_history, update_master_data
from cardsieve.queries import audits, loads
from cardsieve.queries.workspace import scratch_warehouse
from cardsieve.sources import tables
from cardsieve.sources.dataset import Dataset
from tests.support.compare import assert_same_rows
from tests.support.datasets import write_dataset
from tests.support.rows import BASE_DATE, at, make_df, staged, version


def test_reloading_same_rows_is_idempotent(spark, messy_dir):
    dataset = Dataset(spark, messy_dir)
    warehouse = scratch_warehouse(dataset)
    snapshots = []
    for _ in range(2):
        load_feeds(warehouse, dataset.staged_feeds())
        update_master_data(warehouse, dataset["master_updates"])
        snapshots.append(warehouse.current())

    for table_name in snapshots[1].folders:
        first_df, second_df = (
            snapshot.read(tables.BY_NAME[table_name]) for snapshot in snapshots
        )
        assert_same_rows(second_df, first_df)


def test_terminal_history_tracks_insert_update_delete_and_reinsert(spark, warehouse):
    city_by_day = {1: None, 2: "Alder", 3: "Alder", 6: "Alder"}
    rows = [
        (date(2021, 3, day), *version("t", city)[:4])
        for day, city in city_by_day.items()
    ]
    rows += [(date(2021, 3, day), *version("u", "Birch")[:4]) for day in (4, 5, 6)]
    staged_df = staged(spark, schemas.TERMINALS_FEED, rows)
    expected = [
        version("t", None, at("00:00", 1), at("23:59:59", 1)),
        version("t", "Alder", at("00:00", 2), at("23:59:59", 3)),
        version("t", "Alder", at("00:00", 4), at("23:59:59", 5), deleted=1),
        version("t", "Alder", at("00:00", 6)),
        version("u", "Birch", at("00:00", 4)),
    ]

    for days in ([1], [2, 3, 4], [5], [6, 1]):
        load_feeds(
            warehouse,
            {schemas.TERMINALS_FEED: staged_df.where(F.day("file_date").isin(days))},
        )
    stale_df = staged(
        spark, schemas.TERMINALS_FEED, [(date(2021, 3, 2), *version("t", "Cedar")[:4])]
    )
    load_feeds(warehouse, {schemas.TERMINALS_FEED: stale_df})
    assert_same_rows(warehouse.read(tables.TERMINAL_HISTORY), expected)
    quarantined_df = warehouse.read(tables.QUARANTINE).select("file_date", "reason")
    assert_same_rows(quarantined_df, [(date(2021, 3, 2), "stale")])

    backfilled_df = backfill_terminal_history(warehouse, staged_df)
    assert_same_rows(backfilled_df, expected)
    assert find_terminal_history_issues(backfilled_df).isEmpty()


def test_upsert_ignores_stale_update_in_later_batch(spark):
    def make_card_updates(*rows):
        updates = [
            (change_id, at("10:00", day), (card, account))
            for change_id, day, card, account in rows
        ]
        return make_df(spark, schemas.MASTER_UPDATE, updates)

    create_date = date(2020, 1, 1)
    update_date = date(2021, 3, 3)
    cards_df = make_df(
        spark,
        tables.CARDS.required,
        [("moved", "a", create_date), ("same", "a", create_date)],
    )
    cards_df = upsert(
        cards_df,
        make_card_updates((1, 3, "moved", None), (2, 3, "same", "a")),
        "new_card",
    )
    cards_df = upsert(
        cards_df,
        make_card_updates((3, 2, "moved", "b"), (4, 4, "new", "c")),
        "new_card",
    )
    assert_same_rows(
        cards_df.drop("last_changed_at"),
        [
            ("moved", None, create_date, update_date, 1),
            ("same", "a", create_date, None, 2),
            ("new", "c", update_date + timedelta(days=1), None, 4),
        ],
    )


def test_single_update_rewrites_one_file_and_null_key_is_quarantined(spark, warehouse):
    with warehouse.change() as change:
        change.append(
            tables.CLIENTS,
            make_df(spark, tables.CLIENTS.required, [(str(i),) for i in range(200)]),
        )
    files_before = set(warehouse.read(tables.CLIENTS).inputFiles())
    updates = [
        (1, at("10:00"), None, None, {"client_id": "7", "phone": "1"}),
        (2, at("11:00"), None, None, {"phone": "2"}),
    ]
    update_master_data(warehouse, make_df(spark, schemas.MASTER_UPDATE, updates))

    clients_df = warehouse.read(tables.CLIENTS)
    assert (
        len(files_before - set(clients_df.inputFiles())) == 1
        and clients_df.count() == 200
    )
    assert_same_rows(clients_df.select("client_id", "phone").dropna(), [("7", "1")])
    quarantined_df = warehouse.read(tables.CHANGE_QUARANTINE)
    assert_same_rows(
        quarantined_df, [(2, at("11:00"), "new_client", "no_id", '{"phone":"2"}')]
    )


def test_conflicting_and_rejected_rows_are_stored_with_their_values(
    spark, tmp_path, warehouse, monkeypatch
):
    feed_rows = [
        (row_id, BASE_DATE, "1", None, amount)
        for row_id, amount in enumerate(["1,5", "1.50", "2", "two"], start=1)
    ]
    data_dir = write_dataset(tmp_path / "data", {"txn_feed": feed_rows})

    monkeypatch.setattr(audits, "scratch_warehouse", lambda dataset: warehouse)
    audits.reconcile_transaction_feed(spark, data_dir)
    conflicts_df = warehouse.read(tables.FEED_CONFLICTS).select(
        "row_no", "delivered.amt", "kept.amt"
    )
    assert_same_rows(conflicts_df, [(3, Decimal(2), Decimal("1.5"))])

    monkeypatch.setattr(loads, "new_folder", lambda *args: str(tmp_path / "conformed"))
    loads.conform_transactions(spark, data_dir)
    rejected_df = spark.read.parquet(str(tmp_path / "conformed" / "output=rejected"))
    assert_same_rows(
        rejected_df.select("row_id", "reject_reason", "raw.amount"),
        [(4, "bad_amount", "two")],
    )
