"""Queries that conform and load staged transactions and passports into the insert-only tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct, when

from cardsieve.operators import conform
from cardsieve.plans import maintenance
from cardsieve.plans.feeds import load_feeds
from cardsieve.queries.workspace import scratch_warehouse
from cardsieve.schemas import (
    BLACKLIST_ENTRY,
    BLACKLIST_FEED,
    TERMINAL_ATTRIBUTES,
    TRANSACTION,
    TRANSACTIONS_FEED,
)
from cardsieve.scratch import new_folder
from cardsieve.sources import tables
from cardsieve.sources.dataset import Dataset


def conform_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast staged transactions to warehouse types, with a reject reason for rows to quarantine.

    Valid and rejected rows are written to separate partitions. Rejected rows retain their raw text.
    """
    staged = Dataset(spark, data_dir)["txn_feed"]
    is_valid = col("reject_reason").isNull()
    conformed = conform.conform_transactions(staged).select(
        "row_id",
        *TRANSACTION,
        "reject_reason",
        when(~is_valid, struct(*staged.columns)).alias("raw"),
        when(is_valid, "valid").otherwise("rejected").alias("output"),
    )
    output_dir = new_folder(spark, "conformed")
    conformed.write.partitionBy("output").parquet(output_dir)
    return spark.read.schema(conformed.schema).parquet(output_dir).drop("raw", "output")


def conform_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast staged blacklist entries to warehouse types, with a reject reason for rows to quarantine."""
    conformed = conform.conform_blacklist(Dataset(spark, data_dir)["blacklist_feed"])
    return conformed.select("row_id", "file_date", *BLACKLIST_ENTRY, "reject_reason")


def conform_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged terminal rows, with a reject reason for rows to quarantine."""
    conformed = conform.conform_terminals(Dataset(spark, data_dir)["terminal_feed"])
    return conformed.select(
        "row_id", "file_date", "terminal_id", *TERMINAL_ATTRIBUTES, "reject_reason"
    )


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid staged transactions that have a new id, and return them."""
    dataset = Dataset(spark, data_dir)
    inserted_by_feed = load_feeds(
        scratch_warehouse(dataset), dataset.staged_feeds(TRANSACTIONS_FEED)
    )
    return inserted_by_feed[TRANSACTIONS_FEED].select(*TRANSACTION, "file_date")


def load_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the first entry for each newly blacklisted passport, and return the inserted rows."""
    dataset = Dataset(spark, data_dir)
    inserted_by_feed = load_feeds(
        scratch_warehouse(dataset), dataset.staged_feeds(BLACKLIST_FEED)
    )
    return inserted_by_feed[BLACKLIST_FEED].select(*BLACKLIST_ENTRY, "file_date")


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three staged feeds, and count quarantine entries by feed, date and reason."""
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(dataset)
    load_feeds(warehouse, dataset.staged_feeds())
    quarantine_groups = warehouse.read(tables.QUARANTINE).groupBy(
        "feed", "file_date", "reason"
    )
    return quarantine_groups.agg(count("*").alias("entries"))


def compact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the transactions, rewrite them partitioned by day, and return control totals."""
    return maintenance.compact_transactions(scratch_warehouse(Dataset(spark, data_dir)))
