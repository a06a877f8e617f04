"""Run fraud detection for a period, record the hits and rebuild the report for that period."""

from __future__ import annotations

import logging
from collections.abc import Callable, Container, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count_if, inline, lit, struct

from cardsieve.functions.times import moment
from cardsieve.operators.linking import operations, with_blacklist_status
from cardsieve.operators.report import (
    CONTACT_COLUMNS,
    build_events_from_cardholders,
    filter_unrecorded_hits,
)
from cardsieve.operators.rules import (
    DEFAULT_THRESHOLDS,
    RuleThresholds,
    get_cardholder_documents,
    find_hits,
)
from cardsieve.period import Period, resolve_period, is_valid_period
from cardsieve.scratch import materialize, scratch_scope
from cardsieve.sources import tables
from cardsieve.sources.settings import read_period_setting
from cardsieve.sources.warehouse import Change, Warehouse

log = logging.getLogger(__name__)

PREVIEW_SCHEMA = (
    "setting_no int, start_dt timestamp_ntz, end_dt timestamp_ntz, is_default boolean,"
    " operations bigint"
)


def run_report(
    warehouse: Warehouse,
    settings_path: str | None,
    now: datetime,
    limits: RuleThresholds = DEFAULT_THRESHOLDS,
) -> Period | None:
    """Rebuild the report for the configured period (default: last transaction day) and return the period.

    If there are no dated transactions, write nothing and return None.
    """
    last_day = warehouse.current().last_transaction_day()
    if last_day is None:
        log.warning("There are no dated transactions, so no report is built")
        return None
    period = resolve_period(
        read_period_setting(warehouse.spark, settings_path), last_day
    )
    rebuild_period(warehouse, period, now, limits)
    return period


def preview_periods(warehouse: Warehouse, settings_paths: Sequence[str]) -> DataFrame:
    """Return the resolved period and its transaction count for each settings file, numbered from 1."""
    spark = warehouse.spark
    last_day = warehouse.current().last_transaction_day()
    if last_day is None:
        return spark.createDataFrame([], PREVIEW_SCHEMA)
    settings = [read_period_setting(spark, path) for path in settings_paths]
    periods = [resolve_period(setting, last_day) for setting in settings]
    preview_structs = [
        struct(
            lit(setting_no).alias("setting_no"),
            moment(period.start).alias("start_dt"),
            moment(period.end).alias("end_dt"),
            lit(not is_valid_period(setting, last_day)).alias("is_default"),
            count_if(period.holds("trans_date")).alias("operations"),
        )
        for setting_no, (setting, period) in enumerate(zip(settings, periods), start=1)
    ]
    scan_period = Period(min(p.start for p in periods), max(p.end for p in periods))
    transactions_df = warehouse.read(tables.TRANSACTIONS, scan_period).where(
        scan_period.holds("trans_date")
    )
    return (
        operations(transactions_df)
        .rows.agg(array(*preview_structs).alias("lines"))
        .select(inline("lines"))
    )


def rebuild_period(
    warehouse: Warehouse,
    period: Period | None,
    now: datetime,
    limits: RuleThresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Run `search_and_report` in its own warehouse commit."""
    with scratch_scope(warehouse.spark), warehouse.change() as change:
        search_and_report(change, period, now, limits)


def search_and_report(
    change: Change,
    period: Period | None,
    now: datetime,
    limits: RuleThresholds = DEFAULT_THRESHOLDS,
    contacts_df: DataFrame | None = None,
) -> None:
    """Append new hits to the ledger and rebuild the report for `period`, or for all dates if None.

    The report is built from the stored ledger and current client data. Only daily partitions that
    overlap the period are rewritten, and their rows outside it are kept. Pass an up-to-date, stored
    result of `get_card_contacts` as `contacts_df` to repeat only the blacklist lookup.
    """
    cardholders_df = (
        load_cardholders(change)
        if contacts_df is None
        else with_blacklist_status(contacts_df, change.read(tables.BLACKLIST))
    )
    extend_ledger(change, period, now, limits, cardholders_df)
    _replace_report_rows(
        change,
        cardholders_df,
        period,
        period.holds if period else lambda time_col: lit(True),
        now,
    )


def load_cardholders(change: Change) -> DataFrame:
    """Join cards, accounts, clients and the blacklist, and materialize the result for the rules and report."""
    return materialize(get_cardholder_documents(change.bank(days=()), *CONTACT_COLUMNS))


def refresh_report(
    warehouse: Warehouse, now: datetime, limits: RuleThresholds = DEFAULT_THRESHOLDS
) -> set[str]:
    """Scan the full history for fraud, rebuild only the report days with new hits and return those days.

    A daily run only scans its own period. This picks up hits on earlier days caused by
    late-arriving rows and new blacklist entries.
    """
    with scratch_scope(warehouse.spark), warehouse.change() as change:
        cardholders_df = load_cardholders(change)
        return replace_report_days(
            change,
            cardholders_df,
            extend_ledger(change, None, now, limits, cardholders_df),
            now,
        )


def extend_ledger(
    change: Change,
    period: Period | None,
    now: datetime,
    limits: RuleThresholds = DEFAULT_THRESHOLDS,
    cardholders_df: DataFrame | None = None,
) -> DataFrame:
    """Append and return the period's new hits. Existing hits are kept even if their rule no longer matches."""
    scan_period = period and period.with_lookback(limits.lookback)
    return record_hits(
        change,
        find_hits(
            change.bank(scan_period), ["card_num"], period, limits, cardholders_df
        ),
        period,
        now,
    )


def record_hits(
    change: Change, hits_df: DataFrame, period: Period | None, now: datetime
) -> DataFrame:
    """Append and return the period's hits that are not already in the ledger."""
    new_hits_df = filter_unrecorded_hits(hits_df, change.read(tables.LEDGER, period))
    return change.append(
        tables.LEDGER, new_hits_df.withColumn("create_dt", lit(now.date()))
    )


def replace_report_days(
    change: Change, cardholders_df: DataFrame, hits_df: DataFrame, now: datetime
) -> set[str]:
    """Fully rebuild the report from the ledger for each day in `hits_df` and return those days."""
    days = tables.get_day_partitions(hits_df, "trans_date")
    if days:
        _replace_report_rows(
            change,
            cardholders_df,
            days,
            lambda time_col: tables.partition_by_day(time_col)().isin(days),
            now,
        )
    return days


def _replace_report_rows(
    change: Change,
    cardholders_df: DataFrame,
    days: Container[str] | None,
    time_filter: Callable[[str], Column],
    now: datetime,
) -> None:
    hits_df = change.read(tables.LEDGER, days).where(time_filter("trans_date"))
    events_df = build_events_from_cardholders(
        hits_df, cardholders_df, change.read(tables.FRAUD_TYPES)
    )
    report_df = events_df.withColumn("report_dt", moment(now))
    change.rewrite(
        tables.REPORT,
        days,
        lambda existing_df: existing_df.where(~time_filter("event_dt")).unionByName(
            report_df
        ),
    )
