"""Rule hits that depend on an account's other transactions, recomputed as late data arrives.

A late transaction can create or invalidate a hit on its successor. Each batch therefore stores its
transactions, re-evaluates the affected time windows with the batch rules, and overwrites their hits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardsieve import schemas
from cardsieve.operators import rules
from cardsieve.operators.conform import from_staging
from cardsieve.operators.facts import Facts
from cardsieve.operators.linking import (
    BankTables,
    dated,
    with_accounts,
    with_blacklist_status,
)
from cardsieve.operators.report import get_card_contacts, build_report_events
from cardsieve.operators.rescan import BucketedRescanWindows, RescanWindows
from cardsieve.operators.rules import DEFAULT_THRESHOLDS, RuleThresholds
from cardsieve.plans.feeds import merge_feeds
from cardsieve.scratch import materialize
from cardsieve.sources import tables
from cardsieve.sources.tables import Table
from cardsieve.sources.warehouse import Change, Warehouse
from cardsieve.streaming.job import StreamJob

# Metadata key for the master table state that the live report's contacts were built from.
CONTACTS_MARK = "live_contacts_linked_from"


def city_change_stream(
    warehouse: Warehouse,
    transactions_df: DataFrame,
    limits: RuleThresholds = DEFAULT_THRESHOLDS,
) -> StreamJob:
    """Detect city changes in a transaction stream, resolving each transaction's city on arrival."""
    rule = partial(rules.city_changes_among, limits=limits)
    handler = partial(
        _apply_rule_to_batch,
        rules.visits,
        tables.VISITS,
        rule,
        tables.CITY_HITS,
        limits.city_window,
    )
    return StreamJob("city_changes", warehouse, transactions_df, handler)


def amount_probe_stream(
    warehouse: Warehouse,
    transactions_df: DataFrame,
    limits: RuleThresholds = DEFAULT_THRESHOLDS,
) -> StreamJob:
    """Detect amount probes in a transaction stream."""
    rule = partial(rules.amount_probes_among, limits=limits)
    handler = partial(
        _apply_rule_to_batch,
        rules.debits,
        tables.DEBITS,
        rule,
        tables.PROBE_HITS,
        limits.probe_window,
    )
    return StreamJob("amount_probes", warehouse, transactions_df, handler)


def live_report_stream(
    warehouse: Warehouse,
    staged_df: DataFrame,
    limits: RuleThresholds = DEFAULT_THRESHOLDS,
) -> StreamJob:
    """Load a stream of staged transactions and maintain a report of their rule hits.

    Transactions ingested through other channels count as predecessors but are not reported.
    """
    job_name = "live_report"

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        raw_df = from_staging(materialize(batch_df, change.spark), job_name)
        added_df = merge_feeds(change, {schemas.TRANSACTIONS_FEED: raw_df})[
            schemas.TRANSACTIONS_FEED
        ]
        enriched_df = with_accounts(dated(added_df), change.read(tables.CARDS)).rows
        windows = RescanWindows(enriched_df, limits.lookback)
        if not windows.days:
            return
        bank = change.bank(windows.days)
        contacts_df = _get_or_refresh_contacts(change)
        candidates = windows.needed_by_card(
            dated(bank.transactions).where(windows.time_filter()), bank.cards
        )
        holders_df = with_blacklist_status(contacts_df, bank.blacklist).select(
            "card_num", "account", *rules.DOCUMENT_COLUMNS
        )
        columns = ["account", "card_num", "channel"]
        all_hits_df = rules.find_hits_in_transactions(
            candidates, bank.terminal_history, columns, limits, holders_df
        )
        hits_df = materialize(all_hits_df.where(col("channel") == job_name))
        events_df = build_report_events(
            hits_df,
            bank,
            change.read(tables.FRAUD_TYPES),
            "trans_id",
            "account",
            holders=contacts_df,
        )
        change.rewrite(
            tables.LIVE_REPORT,
            windows.days,
            partial(windows.revised, fresh=events_df, time="event_dt"),
        )

    return StreamJob(job_name, warehouse, staged_df, process_batch)


def _get_or_refresh_contacts(change: Change) -> DataFrame:
    """Return the stored `get_card_contacts` result, rebuilding it only if the master data has changed."""
    master_state = change.master_state()
    if change.marks.get(CONTACTS_MARK) != master_state:
        change.replace(tables.LIVE_CONTACTS, get_card_contacts(change.bank(days=())))
        change.marks[CONTACTS_MARK] = master_state
    return change.read(tables.LIVE_CONTACTS)


def _apply_rule_to_batch(
    enrich: Callable[[BankTables], Facts],
    seen: Table,
    rule: Callable[[Facts], DataFrame],
    hits_table: Table,
    lookback: timedelta,
    change: Change,
    batch_df: DataFrame,
) -> None:
    """Append the enriched batch to `seen` and recompute the rule's hits in the affected windows.

    Transactions are stored already enriched, so earlier ones do not need another lookup.
    """
    enriched_df = change.append(
        seen, enrich(replace(change.bank(days=()), transactions=batch_df)).rows
    )
    windows = BucketedRescanWindows(enriched_df, lookback)
    if windows.days:
        history_df = change.read(seen, windows.days).where(windows.time_filter())
        hits_df = rule(windows.needed(Facts(history_df)))
        change.rewrite(
            hits_table, windows.days, partial(windows.revised, fresh=hits_df)
        )
