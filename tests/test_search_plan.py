"""Tests that fraud detection prunes unused columns before each shuffle."""

from __future__ import annotations

from cardsieve.analytics.activity import find_compromise_points
from cardsieve.operators import rules
from tests.support.compare import assert_same_rows
from tests.support.rows import at, make_transaction, make_small_bank
from tests.support.shuffles import recorded_shuffles, get_shuffle_columns


def assert_shuffle_columns_pruned(shuffles: list[set[str]]) -> None:
    transaction_shuffles = [columns for columns in shuffles if "trans_id" in columns]
    assert len(transaction_shuffles) == 3
    for column, count in {
        "oper_type": 0,
        "oper_result": 0,
        "valid_to": 0,
        "terminal": 1,
        "account": 1,
    }.items():
        assert (
            sum(column in columns for columns in transaction_shuffles) == count
        ), column


def test_find_hits_prunes_columns_before_shuffles(shuffling):
    rows = [
        make_transaction("1", at("12:00")),
        make_transaction("2", at("12:30"), "good too", "birch"),
        make_transaction("3", at("12:00", 2), "ended", None),
        make_transaction("4", at("12:10"), "loose", "birch"),
    ]
    hits_df = rules.find_hits(make_small_bank(shuffling, rows), ["card_num"])
    assert_shuffle_columns_pruned(get_shuffle_columns(hits_df))
    assert_same_rows(hits_df.select("trans_id", "fraud_type_id"), [("2", 3), ("3", 2)])


def test_find_compromise_points_prunes_columns_before_shuffles(shuffling):
    visits = {"alder": at("12:00"), "birch": at("12:30")}
    rows = [
        make_transaction(card + terminal, time, card, terminal)
        for card in ("good", "ended")
        for terminal, time in visits.items()
    ]
    with recorded_shuffles() as shuffles:
        points_df = find_compromise_points(
            make_small_bank(
                shuffling, [*rows, make_transaction("1", at("09:00"), "expired")]
            )
        )
    assert_shuffle_columns_pruned(shuffles)
    assert_same_rows(points_df.drop("victim_share"), [("alder", 2, 3)])
