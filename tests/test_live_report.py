"""Tests that live report batches join only their rescan windows to up-to-date cardholder data."""

from __future__ import annotations

from cardsieve import schemas
from cardsieve.operators import rules
from cardsieve.operators.linking import dated, with_accounts
from cardsieve.operators.rescan import RescanWindows
from cardsieve.queries.workspace import create_reporting_warehouse
from cardsieve.sources import tables
from cardsieve.sources.dataset import Dataset
from cardsieve.streaming import verdicts
from tests.support.compare import assert_same_rows
from tests.support.datasets import write_dataset
from tests.support.rows import (
    BASE_DATE,
    SMALL_BANK_TABLES,
    at,
    make_df,
    make_transaction,
    make_small_bank,
)
from tests.support.shuffles import recorded_shuffles, get_shuffle_columns


def test_late_arrival_rescan_selects_transactions_without_shuffle(shuffling):
    in_window = [
        make_transaction("late", at("00:10", 2)),
        make_transaction("before", at("23:10"), "good too"),
    ]
    out_of_window = [
        make_transaction("early", at("23:09:59")),
        make_transaction("stranger", at("00:10", 2), "expired"),
    ]
    bank = make_small_bank(shuffling, in_window + out_of_window)
    late_df = with_accounts(
        dated(bank.transactions).where("trans_id = 'late'"), bank.cards
    ).rows
    rescan_facts = RescanWindows(
        late_df, rules.DEFAULT_THRESHOLDS.lookback
    ).needed_by_card(dated(bank.transactions), bank.cards)
    assert get_shuffle_columns(rescan_facts.rows) == []
    assert_same_rows(rescan_facts.rows.select("trans_id"), [("late",), ("before",)])


def test_cardholder_lookup_is_rebuilt_only_after_master_data_changes(
    shuffling, tmp_path
):
    warehouse = create_reporting_warehouse(
        Dataset(shuffling, write_dataset(tmp_path, SMALL_BANK_TABLES))
    )
    job = verdicts.live_report_stream(warehouse, None)

    def batch_shuffles_clients(batch_id: int, card: str) -> bool:
        row = (
            batch_id,
            BASE_DATE,
            str(batch_id),
            f"2021-03-0{batch_id + 1} 12:00:00",
            "1,00",
            card,
            "PAYMENT",
            "SUCCESS",
            "alder",
        )
        with recorded_shuffles() as shuffles:
            job.handle(
                make_df(shuffling, schemas.staged(schemas.TRANSACTIONS_FEED), [row]),
                batch_id,
            )
        return any("client" in columns for columns in shuffles)

    assert batch_shuffles_clients(1, "expired")
    with warehouse.change() as change:
        change.append(
            tables.BLACKLIST,
            make_df(shuffling, schemas.BLACKLIST_ENTRY, [("0001", BASE_DATE)]),
        )
    assert not batch_shuffles_clients(2, "good")
    # The passport number above and the phone numbers are synthetic.
    with warehouse.change() as change:
        change.replace(
            tables.CLIENTS, change.read(tables.CLIENTS).replace("+0 2", "+0 9", "phone")
        )
    assert batch_shuffles_clients(3, "expired")
    report_df = warehouse.read(tables.LIVE_REPORT).select(
        "trans_id", "event_type", "phone"
    )
    assert_same_rows(
        report_df,
        [
            ("1", "passport", "+0 2"),
            ("2", "passport", "+0 1"),
            ("3", "passport", "+0 9"),
        ],
    )
