"""Tests for drift between incoming and stored transactions, using cases small enough to verify by hand."""

from __future__ import annotations

import pytest

from cardsieve import schemas
from cardsieve.analytics.drift import compute_feed_drift
from tests.support.compare import assert_same_rows
from tests.support.rows import BASE_DATE, at, make_df, make_transaction, staged


def drift(spark, stored_rows: list[tuple], incoming_rows: list[tuple]):
    raw_df = staged(
        spark, schemas.TRANSACTIONS_FEED, [(BASE_DATE, *row) for row in incoming_rows]
    )
    return compute_feed_drift(
        raw_df, make_df(spark, schemas.TRANSACTION, stored_rows)
    ).drop("file_date")


def test_detects_renamed_code_and_deduplicates_stored_rows(spark):
    stored_rows = [
        *3 * [make_transaction("1", at("10:00"))],
        make_transaction("2", None, terminal=None, amount=20),
    ]
    incoming_rows = 2 * [
        ("1", "2021-03-01 10:59:59", "20,01", "good", "payment", "SUCCESS", None)
    ]
    assert_same_rows(
        drift(spark, stored_rows, [*incoming_rows, ("3", "no time")]),
        [
            ("oper_type", 2, 2, 1.0),
            ("oper_result", 2, 0, 0.0),
            ("terminal", 2, 0, 0.5),
            ("hour", 2, 0, 0.5),
            ("amount", 2, 2, 1.0),
        ],
    )


@pytest.mark.parametrize(
    ("stored", "delivered", "expected"),
    [
        (range(1, 11), ["-5", "1", "1,01", None], [(4, 1, 0.8)]),
        ([None], ["1", None], [(2, 1, 0.5)]),
        ([], ["1"], []),
        ([1], ["no amount"], []),
    ],
    ids=[
        "a decile closes its bin",
        "no stored amount",
        "nothing stored",
        "nothing valid",
    ],
)
def test_amount_drift(spark, stored, delivered, expected):
    stored_rows = [
        make_transaction(str(amount), at("10:00"), amount=amount) for amount in stored
    ]
    drift_df = drift(spark, stored_rows, [("1", None, amount) for amount in delivered])
    assert_same_rows(drift_df.where("feature = 'amount'").drop("feature"), expected)
