"""Tests that the ledger is append-only and a report run overwrites only its own period."""

from __future__ import annotations

from datetime import date

import pytest

from cardsieve import schemas
from cardsieve.period import Period
from cardsieve.plans import backlog, reporting
from cardsieve.queries.workspace import create_reporting_warehouse
from cardsieve.sources import tables
from cardsieve.sources.dataset import Dataset
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.datasets import write_dataset
from tests.support.rows import SMALL_BANK_TABLES, at, make_transaction, staged

FIRST_RUN = at("06:00", 6)
SECOND_RUN = at("06:00", 7)


@pytest.fixture
def stocked(spark, tmp_path):
    transactions = [
        make_transaction("1", at("10:00", 2), "expired"),
        make_transaction("2", at("14:00", 2), "expired"),
        make_transaction("3", at("10:00", 3), "expired"),
        make_transaction("4", at("10:00", 4), "banned"),
        make_transaction("5", at("10:00", 5), "ended"),
        make_transaction("6", at("10:00", 5), "ownerless"),
    ]
    data_dir = write_dataset(
        tmp_path, {"dwh_transactions": transactions, **SMALL_BANK_TABLES}
    )
    return create_reporting_warehouse(Dataset(spark, data_dir))


def test_report_defaults_to_last_day_and_is_idempotent(stocked):
    for _ in range(2):
        assert reporting.run_report(stocked, None, FIRST_RUN) == Period.of_day(
            date(2021, 3, 5)
        )
        assert_same_rows(
            stocked.read(tables.REPORT),
            [(at("10:00", 5), "0001", "Ash Ann", "+0 1", "contract", FIRST_RUN)],
        )
        assert_same_rows(
            stocked.read(tables.LEDGER).select("trans_id"), [("5",), ("6",)]
        )


def test_report_writes_nothing_without_transactions(warehouse):
    assert reporting.run_report(warehouse, None, FIRST_RUN) is None
    assert warehouse.current().number == 0


def test_rebuild_overwrites_only_requested_period(stocked):
    reporting.rebuild_period(stocked, None, FIRST_RUN)
    ledger_before = to_tuples(stocked.read(tables.LEDGER))
    last_day_files = stocked.read(tables.REPORT, ["2021-03-05"]).inputFiles()
    with stocked.change() as change:
        change.replace(
            tables.CLIENTS, change.read(tables.CLIENTS).where("client_id != 'c2'")
        )

    reporting.rebuild_period(
        stocked, Period(at("12:00", 2), at("00:00", 5)), SECOND_RUN
    )
    assert_same_rows(
        stocked.read(tables.REPORT).select("event_dt", "fio", "report_dt"),
        [
            (at("10:00", 2), "Elm Ed E.", FIRST_RUN),
            (at("10:00", 4), "", SECOND_RUN),
            (at("10:00", 5), "Ash Ann", FIRST_RUN),
        ],
    )
    assert_same_rows(stocked.read(tables.LEDGER), ledger_before)
    assert stocked.read(tables.REPORT, ["2021-03-05"]).inputFiles() == last_day_files


@pytest.mark.parametrize("step", ["merge_feeds", "search_and_report"])
def test_interrupted_backfill_resumes_and_ignores_future_blacklist_entries(
    spark, stocked, monkeypatch, step
):
    days = [date(2021, 3, day) for day in (6, 7, 8)]
    rows = [(day, str(day), f"{day} 10:00:00", "1", "good") for day in days]
    feeds = {
        schemas.TRANSACTIONS_FEED: staged(spark, schemas.TRANSACTIONS_FEED, rows),
        schemas.BLACKLIST_FEED: staged(
            spark, schemas.BLACKLIST_FEED, [(days[2], None, "0001")]
        ),
    }
    calls, original_step = [], getattr(backlog, step)

    def fail_on_second_day(*args):
        calls.append(original_step(*args))
        if len(calls) == 2:
            raise InterruptedError

    monkeypatch.setattr(backlog, step, fail_on_second_day)
    with pytest.raises(InterruptedError):
        backlog.catch_up(stocked, feeds)
    assert backlog.catch_up(stocked, feeds)[-2:] == days[1:]
    assert backlog.catch_up(stocked, feeds) == []
    assert_same_rows(
        stocked.read(tables.REPORT).select("event_dt", "event_type", "report_dt"),
        [(at("10:00", 8), "passport", at("06:00", 9))],
    )
