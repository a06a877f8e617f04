"""Tests that the rejection model runs its joins once and reuses the result for training and evaluation."""

from __future__ import annotations

from cardsieve.models.classifier import Classifier
from cardsieve.models.rejection import rejection_scores
from cardsieve.operators.linking import operations
from tests.support.compare import assert_same_rows
from tests.support.rows import at, make_transaction, make_small_bank
from tests.support.shuffles import recorded_shuffles, get_shuffle_columns


def test_joins_are_not_recomputed_for_training_or_scoring(
    shuffling, tmp_path, monkeypatch
):
    fit_shuffles, original_fit = [], Classifier.fit
    monkeypatch.setattr(
        Classifier,
        "fit",
        lambda df, features: fit_shuffles.extend(get_shuffle_columns(df))
        or original_fit(df, features),
    )
    rows = [
        make_transaction(
            str(n), at("12:00", n + 1), result="SUCCESS" if n % 3 else "REJECT"
        )
        for n in range(12)
    ]
    with recorded_shuffles() as shuffles:
        scored_df = rejection_scores(
            make_small_bank(shuffling, 2 * rows),
            at("00:00", 10),
            str(tmp_path / "model"),
        )
    assert fit_shuffles + get_shuffle_columns(scored_df) == []
    assert sum("oper_result" in columns for columns in shuffles) == 1
    assert_same_rows(
        scored_df.select("trans_id", "label"), [("9", 1), ("10", 0), ("11", 0)]
    )


def test_deduplication_reuses_join_shuffle_for_skewed_card(crowded):
    rows = [
        make_transaction(str(n), at("12:00"), "good" if n % 5 else None)
        for n in range(200)
    ]
    bank = make_small_bank(crowded, 2 * rows)
    joined_df = operations(bank.transactions, "card_num", cards=bank.cards).rows
    assert sum("trans_id" in columns for columns in get_shuffle_columns(joined_df)) == 1
    assert_same_rows(
        joined_df.select("trans_id", "account"),
        [(str(n), "a1" if n % 5 else None) for n in range(200)],
    )
