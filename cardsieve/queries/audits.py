"""Data quality audits for the feeds and warehouse tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cardsieve.analytics import audits
from cardsieve.analytics.drift import compute_feed_drift
from cardsieve.operators.conform import from_staging
from cardsieve.plans.reporting import rebuild_period
from cardsieve.queries.workspace import (
    RUN_TIME,
    create_reporting_warehouse,
    scratch_warehouse,
)
from cardsieve.scratch import materialize
from cardsieve.sources import tables
from cardsieve.sources.dataset import Dataset


def reconcile_transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize load outcomes of staged transactions per file date, and save conflicts for review."""
    dataset = Dataset(spark, data_dir)
    raw_df = from_staging(dataset["txn_feed"])
    classified_df = materialize(
        audits.classify_staged_transactions(raw_df, dataset["dwh_transactions"])
    )
    with scratch_warehouse(dataset).change() as change:
        change.append(
            tables.FEED_CONFLICTS, classified_df.where("outcome = 'conflicting'")
        )
    return audits.reconcile_staged_transactions(classified_df)


def transaction_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift between staged and stored transactions in codes, terminals, hours and amounts."""
    dataset = Dataset(spark, data_dir)
    return compute_feed_drift(
        from_staging(dataset["txn_feed"]), dataset["dwh_transactions"]
    )


def reconcile_fraud_report(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Build the ledger and the report, then count unreported hits by day and fraud type."""
    warehouse = create_reporting_warehouse(Dataset(spark, data_dir))
    rebuild_period(warehouse, None, now)
    input_tables = (tables.LEDGER, tables.REPORT, tables.FRAUD_TYPES)
    return audits.reconcile_report(*map(warehouse.read, input_tables))


def blacklist_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passports that are dropped or change entry date across blacklist files, which should be cumulative."""
    return audits.find_blacklist_feed_issues(
        from_staging(Dataset(spark, data_dir)["blacklist_feed"])
    )


def blacklist_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients whose passport differs from a blacklisted one only by formatting or one digit."""
    dataset = Dataset(spark, data_dir)
    return audits.find_blacklist_near_matches(
        dataset["stg_clients"], dataset["dwh_blacklist"]
    )


def terminal_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlaps, gaps, duplicates and missing open versions in the terminal history."""
    return audits.find_terminal_history_issues(
        Dataset(spark, data_dir)["dwh_terminals_hist"]
    )


def unlinked_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned transactions that the rules or the report miss because a dimension lookup fails."""
    return audits.count_orphaned_transactions(Dataset(spark, data_dir).bank())
