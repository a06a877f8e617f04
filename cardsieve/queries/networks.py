"""Graph queries over linked clients and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve.analytics import identities, networks
from cardsieve.sources.dataset import Dataset


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients by shared passports and phones, and count blacklisted members per group."""
    dataset = Dataset(spark, data_dir)
    return identities.group_linked_clients(
        dataset["stg_clients"], dataset["dwh_blacklist"]
    )


def blacklist_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hop count to the nearest blacklisted client via shared passports or phones."""
    dataset = Dataset(spark, data_dir)
    return identities.compute_blacklist_distances(
        dataset["stg_clients"], dataset["dwh_blacklist"]
    )


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk scores from accounts with sequence hits through shared terminals."""
    return networks.propagate_risk(Dataset(spark, data_dir).bank())


def fraud_ring_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of flagged accounts that repeatedly use the same terminals at similar times."""
    return networks.find_fraud_rings(Dataset(spark, data_dir).bank())
