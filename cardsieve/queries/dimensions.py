"""Queries for the terminal, card, account and client dimensions and their change history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import linking, snapshots
from cardsieve.operators.conform import from_staging
from cardsieve.plans import maintenance
from cardsieve.plans.feeds import load_feeds
from cardsieve.queries.workspace import scratch_warehouse, cast_effective_to_as_string
from cardsieve.schemas import LAST_CHANGE, AUDIT_DATES, TERMINALS_FEED
from cardsieve.sources import tables
from cardsieve.sources.dataset import Dataset
from cardsieve.sources.tables import Table

FLEET_MOMENTS = (
    datetime(2021, 1, 15, 12),
    datetime(2021, 2, 10, 23, 59, 59),
    datetime(2021, 2, 21),
)


def load_terminal_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all staged snapshots newer than the terminal history and return the updated history."""
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(dataset)
    load_feeds(warehouse, dataset.staged_feeds(TERMINALS_FEED))
    return cast_effective_to_as_string(
        warehouse.read(tables.TERMINAL_HISTORY).distinct()
    )


def terminal_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terminals that are new, changed or deleted in the latest staged snapshot."""
    dataset = Dataset(spark, data_dir)
    return snapshots.diff_latest_snapshot(
        dataset["dwh_terminals_hist"], from_staging(dataset["terminal_feed"])
    )


def terminal_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the terminal history from the staged snapshots alone, regardless of arrival order."""
    dataset = Dataset(spark, data_dir)
    raw_snapshots = from_staging(dataset["terminal_feed"])
    return cast_effective_to_as_string(
        maintenance.backfill_terminal_history(scratch_warehouse(dataset), raw_snapshots)
    )


def late_snapshot_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the terminal history by merging snapshots that arrived too late for the regular load."""
    dataset = Dataset(spark, data_dir)
    raw_snapshots = from_staging(dataset["terminal_feed"])
    return cast_effective_to_as_string(
        maintenance.repair_terminal_history(scratch_warehouse(dataset), raw_snapshots)
    )


def terminals_as_of(
    spark: SparkSession, data_dir: str, timestamps: Sequence[datetime] = FLEET_MOMENTS
) -> DataFrame:
    """Return the active terminals as of each timestamp."""
    return snapshots.get_active_terminals_as_of(
        Dataset(spark, data_dir)["dwh_terminals_hist"], timestamps
    )


def upsert_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the client changes and return the updated table."""
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(dataset)
    maintenance.update_master_data(warehouse, dataset["master_updates"], ["new_client"])
    return warehouse.read(tables.CLIENTS).drop(*LAST_CHANGE)


def upsert_cards_and_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the card and account changes and return each card with its contract and owner."""
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(dataset)
    maintenance.update_master_data(
        warehouse, dataset["master_updates"], ["new_card", "new_account"]
    )

    def read_dimension(table: Table, prefix: str) -> DataFrame:
        audit_renames = {name: f"{prefix}_{name}" for name in AUDIT_DATES}
        return (
            warehouse.read(table).drop(*LAST_CHANGE).withColumnsRenamed(audit_renames)
        )

    cards = read_dimension(tables.CARDS, "card")
    accounts = read_dimension(tables.ACCOUNTS, "account")
    return cards.join(accounts, "account", "left").select(
        *cards.columns, *accounts.columns[1:]
    )


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 history of each account's contract end date and owner."""
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(dataset)
    return cast_effective_to_as_string(
        maintenance.build_account_history(warehouse, dataset["master_updates"])
    )


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each operation to its account, client and point-in-time terminal version."""
    return linking.enrich(Dataset(spark, data_dir).bank())
