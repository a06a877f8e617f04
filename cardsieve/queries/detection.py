"""Queries for individual fraud rules, rule variants and rescans after data changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import rescan, rule_variants, rules
from cardsieve.operators.conform import from_staging
from cardsieve.plans.feeds import get_new_rows
from cardsieve.schemas import BLACKLIST_FEED, TRANSACTIONS_FEED
from cardsieve.sources.dataset import Dataset


def passport_expired_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return operations made after the client's passport expired."""
    return rules.passport_expired(Dataset(spark, data_dir).bank())


def passport_blocked_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return operations by clients whose passport is blacklisted."""
    return rules.passport_blocked(Dataset(spark, data_dir).bank())


def contract_expired_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return operations made after the account's contract expired."""
    return rules.contract_expired(Dataset(spark, data_dir).bank())


def city_change_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return operations made in a different city within an hour of the account's previous one."""
    return rules.city_changes(Dataset(spark, data_dir).bank())


def amount_probing_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved debits after two rejected ones with falling amounts, within twenty minutes."""
    return rules.amount_probes(Dataset(spark, data_dir).bank())


def amount_probing_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full probing chains of more than three debits, with their length and first amount."""
    return rule_variants.find_probing_chains(Dataset(spark, data_dir).bank())


def client_city_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return operations whose client transacted in another city in the past hour, on any account."""
    return rule_variants.find_city_conflicts(Dataset(spark, data_dir).bank())


def contract_expired_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return operations whose contract had expired as of transaction time, even if later renewed."""
    dataset = Dataset(spark, data_dir)
    return rule_variants.find_point_in_time_contract_hits(
        dataset.bank(), dataset["master_updates"]
    )


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits for the two sequence rules across a range of time limits and chain lengths."""
    return rule_variants.sweep_thresholds(Dataset(spark, data_dir).bank())


def late_arrival_rescan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical hits gained or lost by including late-arriving staged transactions."""
    dataset = Dataset(spark, data_dir)
    bank = dataset.bank()
    new_transactions = get_new_rows(
        TRANSACTIONS_FEED, from_staging(dataset["txn_feed"]), bank.transactions
    )
    return rescan.rescan_late_arrivals(bank, new_transactions)


def blacklist_rescan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients newly blacklisted by the staged feed, with their retroactive hit counts."""
    dataset = Dataset(spark, data_dir)
    bank = dataset.bank()
    new_entries = get_new_rows(
        BLACKLIST_FEED, from_staging(dataset["blacklist_feed"]), bank.blacklist
    )
    return rescan.rescan_new_blacklist_entries(bank, new_entries)


def master_change_rescan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new and lapsed hits after applying the card, account and client updates."""
    dataset = Dataset(spark, data_dir)
    return rescan.rescan_master_changes(dataset.bank(), dataset["master_updates"])
