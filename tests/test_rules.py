"""Boundary tests for the fraud rules, using datasets small enough to verify by hand."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from cardsieve.operators import rule_variants, rules
from cardsieve.operators.rules import RuleThresholds
from cardsieve.period import Period
from tests.support.compare import assert_same_rows
from tests.support.rows import at, make_transaction, make_small_bank


def ids(hits_df) -> list[str]:
    return sorted(row.trans_id for row in hits_df.collect())


def probe(
    trans_id: str, day: int, amounts: list, approval_time: str = "10:10:00", **overrides
) -> list:
    """Build rejected debits one minute apart from 10:00, followed by an approved debit with ID `trans_id`."""
    rejected = [
        make_transaction(
            f"{trans_id} {n}",
            at(f"10:0{n}", day),
            amount=amount,
            result="REJECT",
            **overrides,
        )
        for n, amount in enumerate(amounts[:-1])
    ]
    return [
        *rejected,
        make_transaction(
            trans_id, at(approval_time, day), amount=amounts[-1], **overrides
        ),
    ]


@pytest.mark.parametrize(
    ("check", "card"),
    [
        (rules.passport_expired, "expired"),
        (rules.contract_expired, "ended"),
        (rules.contract_expired, "ownerless"),
    ],
)
def test_document_is_valid_through_expiry_date(spark, check, card):
    rows = [
        make_transaction("last moment", at("23:59:59.999999"), card),
        make_transaction("midnight", at("00:00", 2), card),
        make_transaction("undated", None, card),
        make_transaction("never expires", at("00:00", 2)),
    ]
    assert ids(check(make_small_bank(spark, 2 * rows))) == ["midnight"]


def test_blacklist_applies_retroactively_without_duplicate_hits(spark):
    bank = make_small_bank(
        spark,
        [
            make_transaction("1", at("10:00"), "banned"),
            make_transaction("2", at("10:00")),
        ],
    )
    assert_same_rows(
        rules.passport_blocked(bank),
        [("1", at("10:00"), "c3", "0003", date(2021, 4, 1))],
    )


def test_expired_and_blacklisted_passport_produces_one_hit(spark):
    rows = [
        make_transaction("1", at("10:00", 2), "banned"),
        make_transaction("2", at("10:01", 2), "banned", "birch"),
    ]
    hits_df = rules.find_hits(make_small_bank(spark, 3 * rows)).select(
        "trans_id", "fraud_type_id"
    )
    assert_same_rows(hits_df, [("1", 1), ("2", 1), ("2", 3)])


def test_detects_city_changes(spark):
    def make_pair(
        trans_id: str,
        day: int,
        end_time: str,
        terminal: str = "birch",
        card: str = "good",
    ) -> list:
        previous = make_transaction(
            f"before {trans_id}", at("10:00", day), card.removesuffix(" too")
        )
        return [previous, make_transaction(trans_id, at(end_time, day), card, terminal)]

    rows = [
        *make_pair("hit: one hour", 1, "11:00"),
        *make_pair("too late", 2, "11:00:00.000001"),
        *make_pair("same city", 3, "10:30", "alder"),
        *make_pair("hit: other card", 4, "10:30", card="good too"),
        *make_pair("no account", 5, "10:30", card="loose"),
        *make_pair("hit: deleted terminal", 6, "10:30", "removed"),
        *make_pair("hit: same second", 7, "10:00"),
        *make_pair("hit: across an unknown terminal", 8, "10:30"),
        make_transaction("unknown terminal", at("10:15", 8), terminal="unknown"),
        *make_pair("after a null city", 9, "10:30"),
        make_transaction("null city", at("10:15", 9), terminal="nowhere"),
    ]
    expected = sorted(row[0] for row in rows if row[0].startswith("hit"))
    assert ids(rules.city_changes(make_small_bank(spark, 2 * rows))) == expected


def test_detects_amount_probes(spark):
    hit_cases = {
        "twenty minutes": probe("twenty minutes", 1, [30, 20, 10], "10:20"),
        "long chain": probe("long chain", 2, [60, 50, 40, 30, 20, 10]),
        "across a deposit": probe("across a deposit", 3, [30, 20, 10]),
    }
    non_hit_rows = [
        make_transaction("deposit", at("10:05", 3), kind="DEPOSIT"),
        *probe("too slow", 4, [30, 20, 10], "10:20:01"),
        *probe("equal amounts", 5, [30, 30, 10]),
        *probe("null amount", 6, [30, None, 10]),
        *probe("too short", 7, [30, 10]),
        *probe("no account", 8, [30, 20, 10], card="loose"),
        *probe("interrupted", 9, [30, 20, 10]),
        make_transaction("interruption", at("10:00:30", 9), amount=25, result=None),
    ]
    bank = make_small_bank(spark, 2 * sum(hit_cases.values(), non_hit_rows))
    assert ids(rules.amount_probes(bank)) == sorted(hit_cases)
    assert ids(rules.find_hits(bank)) == sorted(hit_cases)
    assert ids(rules.amount_probes(bank, limits=RuleThresholds(probe_chain=6))) == [
        "long chain"
    ]
    assert "too short" in ids(
        rules.amount_probes(bank, limits=RuleThresholds(probe_chain=2))
    )
    chains_df = rule_variants.find_probing_chains(bank).select(
        "trans_id", "chain_length", "first_amt"
    )
    assert_same_rows(chains_df, [("long chain", 6, 60)])


def test_period_filter_uses_lookback_but_flags_only_rows_in_period(spark):
    rows = [
        make_transaction("1", at("22:50"), terminal="birch"),
        make_transaction("2", at("23:00")),
        make_transaction("3", at("00:00", 2), terminal="birch"),
        make_transaction("4", at("00:00", 3), "ended"),
    ]
    assert ids(
        rules.find_hits(
            make_small_bank(spark, rows), period=Period.of_day(date(2021, 3, 2))
        )
    ) == ["3"]


@pytest.mark.parametrize("limits", [{"probe_chain": 1}, {"city_window": timedelta(0)}])
def test_rejects_invalid_thresholds(limits):
    with pytest.raises(ValueError):
        RuleThresholds(**limits)
