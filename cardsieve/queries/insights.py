"""Summary queries for fraud hits and account activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve.analytics import activity, estimates, summaries
from cardsieve.operators.rules import find_hits
from cardsieve.queries.workspace import scratch_warehouse
from cardsieve.sources import tables
from cardsieve.sources.dataset import Dataset


def fraud_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hits, accounts, payout amount and hit rate per day and fraud type."""
    return summaries.build_daily_summary(Dataset(spark, data_dir).bank())


def client_fraud_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per client with hits, for staff making follow-up calls."""
    return summaries.build_client_profiles(Dataset(spark, data_dir).bank())


def riskiest_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 terminals per city by sequence hit rate."""
    return summaries.rank_terminals_by_risk(Dataset(spark, data_dir).bank())


def fraud_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up rejections and hits by city, terminal type and operation type, with subtotals."""
    return summaries.build_rate_rollup(Dataset(spark, data_dir).bank())


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count operations per combination of the five checks, including those flagged by only one."""
    return summaries.compute_rule_overlap(Dataset(spark, data_dir).bank())


def fraud_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's flagged operations and return one row per incident."""
    return summaries.sessionize_incidents(Dataset(spark, data_dir).bank())


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 hits per day and fraud type for manual review, with weights for estimating totals."""
    return summaries.draw_stratified_sample(find_hits(Dataset(spark, data_dir).bank()))


def spend_after_first_hit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each account's payouts after its first sequence hit."""
    return activity.get_payouts_after_first_hit(Dataset(spark, data_dir).bank())


def city_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transition count and median time gap for each pair of cities."""
    return activity.compute_city_pair_flows(Dataset(spark, data_dir).bank())


def account_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every operation with its account's activity in the past hour and twenty minutes."""
    return activity.compute_account_velocity(Dataset(spark, data_dir).bank())


def common_compromise_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminals used by multiple accounts in the week before their first sequence hit."""
    return activity.find_compromise_points(Dataset(spark, data_dir).bank())


def expiry_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active accounts whose contract or owner's passport expires within 30 days."""
    return activity.build_expiry_watchlist(Dataset(spark, data_dir).bank())


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cards per city, both daily and across all days, from stored sketches."""
    dataset = Dataset(spark, data_dir)
    sketches = estimates.build_card_sketches(
        dataset["dwh_transactions"], dataset["dwh_terminals_hist"]
    )
    with scratch_warehouse(dataset).change() as change:
        return estimates.estimate_active_cards(
            change.replace(tables.CARD_SKETCHES, sketches)
        )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail amount quantiles per day, operation type and result."""
    return estimates.estimate_amount_quantiles(
        Dataset(spark, data_dir)["dwh_transactions"]
    )


def approx_frequent_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter cards and terminals by share of all rejections."""
    return estimates.find_rejection_heavy_hitters(
        Dataset(spark, data_dir)["dwh_transactions"]
    )
