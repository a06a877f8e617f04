"""Streaming queries that each replay a full dataset table in several batches.

Each stream stops after every batch and resumes from its checkpoint. The result is the final
state of its output table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date

from cardsieve.functions.times import SECOND, time_bucket
from cardsieve.queries.workspace import (
    RUN_TIME,
    create_reporting_warehouse,
    scratch_warehouse,
    cast_effective_to_as_string,
)
from cardsieve.scratch import new_folder
from cardsieve.sources import tables
from cardsieve.sources.dataset import Dataset
from cardsieve.sources.landing import Landing
from cardsieve.streaming import alerts, loads, verdicts
from cardsieve.streaming.replay import (
    DEFAULT_NUM_BATCHES,
    Replay,
    assign_batch_number,
    run_replay,
)


def stream_landing_transactions(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = DEFAULT_NUM_BATCHES,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Ingest files as they arrive in the landing directories, and return the added transactions."""
    dataset = Dataset(spark, data_dir)
    files = dataset["landing_files"]
    warehouse = scratch_warehouse(dataset)
    landing = Landing(spark, new_folder(spark, "landing"))
    job = loads.landing_transactions_stream(
        warehouse, landing, lambda: now, arrival_times=files
    )
    batch_col = assign_batch_number(
        files, time_bucket("modified_at", SECOND), deliveries
    )
    for batch_number in range(deliveries):
        landing.unpack(files.where(batch_col == batch_number))
        job.catch_up()
    new_transactions = warehouse.read(tables.TRANSACTIONS).where(
        col("channel") == job.name
    )
    return new_transactions.select(*tables.TRANSACTIONS.required, "folder", "file_name")


def stream_fraud_report(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Build the fraud report incrementally from a stream of staged transactions."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_reporting_warehouse(dataset)
    feed = _replay_by_file_date(dataset["txn_feed"], deliveries)
    run_replay(verdicts.live_report_stream(warehouse, feed.stream), feed)
    report = warehouse.read(tables.LIVE_REPORT)
    return report.select(
        "trans_id", "event_type", "event_dt", "passport", "fio", "phone"
    )


def stream_document_alerts(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Alert on streamed transactions with an expired or blacklisted passport or an expired contract."""
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(dataset)
    transactions = _replay_in_file_order(dataset, deliveries)
    run_replay(alerts.document_alerts(warehouse, transactions.stream), transactions)
    document_alerts = warehouse.read(tables.DOCUMENT_ALERTS)
    return document_alerts.select(
        "trans_id", "reason", "trans_date", "account", "client_id"
    )


def stream_city_change(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Detect city changes in a stream with late and out-of-order transactions."""
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(dataset)
    transactions = _replay_in_file_order(dataset, deliveries)
    run_replay(
        verdicts.city_change_stream(warehouse, transactions.stream), transactions
    )
    return warehouse.read(tables.CITY_HITS)


def stream_amount_probing(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Detect amount probing in a transaction stream, including sequences that span batches."""
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(dataset)
    transactions = _replay_in_file_order(dataset, deliveries)
    run_replay(
        verdicts.amount_probe_stream(warehouse, transactions.stream), transactions
    )
    return warehouse.read(tables.PROBE_HITS)


def stream_blacklist_alerts(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Join streams of transactions and new blacklist entries, regardless of arrival order."""
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(dataset)
    transactions = _replay_in_file_order(dataset, deliveries)
    blacklist = _replay_by_file_date(dataset["blacklist_feed"], deliveries)
    run_replay(
        alerts.ban_alerts(warehouse, transactions.stream, blacklist.stream),
        transactions,
        blacklist,
    )
    return warehouse.read(tables.BAN_ALERTS)


def stream_reject_bursts(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = DEFAULT_NUM_BATCHES,
    min_rejects: int = 3,
) -> DataFrame:
    """Find cards with at least `min_rejects` rejections in a 20-minute sliding window."""
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(dataset)
    transactions = _replay_in_file_order(dataset, deliveries)
    run_replay(alerts.reject_windows(warehouse, transactions.stream), transactions)
    return warehouse.read(tables.REJECT_WINDOWS).where(col("rejects") >= min_rejects)


def stream_client_updates(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Upsert clients from a change stream that may contain late or duplicate events."""
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(dataset)
    updates = Replay(dataset["master_updates"], col("change_id"), deliveries)
    run_replay(
        loads.master_data_stream(warehouse, updates.stream, ["new_client"]), updates
    )
    return warehouse.read(tables.CLIENTS).drop("create_dt", "update_dt")


def stream_terminal_history(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Update the terminal history from a stream of snapshots, rejecting stale ones."""
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(dataset)
    feed = _replay_by_file_date(dataset["terminal_feed"], deliveries)
    run_replay(loads.terminal_history_stream(warehouse, feed.stream), feed)
    return cast_effective_to_as_string(
        warehouse.read(tables.TERMINAL_HISTORY).distinct()
    )


def _replay_in_file_order(dataset: Dataset, deliveries: int) -> Replay:
    """Create a replay of transactions in file order, where some arrive days after their event time."""
    return Replay(dataset["dwh_transactions"], col("_metadata.row_index"), deliveries)


def _replay_by_file_date(staged_feed: DataFrame, deliveries: int) -> Replay:
    return Replay(staged_feed, unix_date("file_date"), deliveries)
