"""Backfill staged feeds one day at a time, replaying the missed daily runs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardsieve.concurrency import run_concurrently
from cardsieve.operators.keyed import collect_distinct_days
from cardsieve.operators.report import get_card_contacts
from cardsieve.operators.rules import DEFAULT_THRESHOLDS
from cardsieve.period import Period
from cardsieve.plans.feeds import merge_feeds
from cardsieve.plans.reporting import search_and_report
from cardsieve.schemas import TRANSACTIONS_FEED
from cardsieve.scratch import materialize, scratch_scope
from cardsieve.sources.warehouse import Change, Warehouse

LOADED_MARK = "backlog_loaded_through"
FINISHED_MARK = "backlog_finished_through"


def catch_up(
    warehouse: Warehouse, feeds: Mapping[str, DataFrame], report_time: time = time(6)
) -> list[date]:
    """Process each pending date in the transactions feed and return those dates.

    Each run loads all feeds up to its date, then rebuilds the report for the last transaction day,
    timestamped the next morning. Both steps commit a watermark with their data, so an interrupted
    backfill resumes where it stopped.

    Fraud detection for one date runs concurrently with the next date's load. Detection reads the
    version it opened and commits first, so it never sees the next date's rows, even after a
    restart. Cards are joined to clients once, and again only if another job changes the master data.
    """
    finished_watermark = warehouse.current().marks.get(FINISHED_MARK, "")
    days = collect_distinct_days(feeds[TRANSACTIONS_FEED], "file_date")
    days = [day for day in days if day.isoformat() > finished_watermark]

    cached_master_state = contacts = None
    with scratch_scope(warehouse.spark):
        for day, next_day in zip([None, *days], [*days, None]):
            with warehouse.change() as load_change, warehouse.change() as detection_change:
                if (
                    day
                    and (master_state := detection_change.master_state())
                    != cached_master_state
                ):
                    cached_master_state, contacts = master_state, materialize(
                        get_card_contacts(detection_change.bank(days=()))
                    )
                steps = (
                    [
                        partial(
                            _detect_fraud_for_day,
                            detection_change,
                            day,
                            report_time,
                            contacts,
                        )
                    ]
                    if day
                    else []
                )
                steps += (
                    [partial(_load_day, load_change, next_day, feeds)]
                    if next_day
                    else []
                )
                with scratch_scope(warehouse.spark):
                    run_concurrently(warehouse.spark, *steps)
    return days


def _load_day(change: Change, day: date, feeds: Mapping[str, DataFrame]) -> None:
    date_filter = col("file_date") <= day
    if loaded_watermark := change.marks.get(LOADED_MARK):
        date_filter &= col("file_date") > date.fromisoformat(loaded_watermark)
    merge_feeds(change, {feed: df.where(date_filter) for feed, df in feeds.items()})
    change.marks[LOADED_MARK] = day.isoformat()


def _detect_fraud_for_day(
    change: Change, day: date, report_time: time, contacts: DataFrame
) -> None:
    if last_day := change.last_transaction_day():
        report_timestamp = datetime.combine(day + timedelta(days=1), report_time)
        search_and_report(
            change,
            Period.of_day(last_day),
            report_timestamp,
            DEFAULT_THRESHOLDS,
            contacts,
        )
    change.marks[FINISHED_MARK] = day.isoformat()
