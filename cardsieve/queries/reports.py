"""End-to-end pipeline runs that produce the hit ledger or the fraud report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cardsieve.concurrency import run_concurrently
from cardsieve.operators.conform import from_staging
from cardsieve.period import Period
from cardsieve.plans.backlog import catch_up
from cardsieve.plans.daily import run_daily
from cardsieve.plans.feeds import load_feeds
from cardsieve.plans.maintenance import update_master_data
from cardsieve.plans.reporting import (
    extend_ledger,
    rebuild_period,
    refresh_report,
    run_report,
)
from cardsieve.plans.upkeep import run_maintenance
from cardsieve.queries.workspace import (
    RUN_TIME,
    create_reporting_warehouse,
    create_scratch_landing,
    create_scratch_settings,
    scratch_warehouse,
)
from cardsieve.schemas import HIT
from cardsieve.scratch import scratch_scope
from cardsieve.sources import tables
from cardsieve.sources.dataset import Dataset

# Times of the last detection run over the stored tables and of the run over the staged backlog.
EARLIER_RUN_TIME = datetime(2021, 2, 22, 6)
BACKLOG_RUN_TIME = datetime(2021, 3, 1, 6)

DELIVERED_DAYS = Period(datetime(2021, 3, 1), datetime(2021, 3, 4))
YEAR_TO_DATE = Period(datetime(2021, 1, 1), datetime(2021, 3, 4))
CORRECTED_WEEK = Period(datetime(2021, 2, 8, 12), datetime(2021, 2, 15, 12))


def daily_run(
    spark: SparkSession,
    data_dir: str,
    period: Period = DELIVERED_DAYS,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Load the landing files, run fraud detection for the period, and return the report."""
    dataset = Dataset(spark, data_dir)
    seeds = dataset.seeds()
    warehouse = scratch_warehouse(dataset, without=seeds)
    landing = create_scratch_landing(dataset)
    settings_path = create_scratch_settings(dataset, period)
    return run_daily(
        spark, landing.root, warehouse.root, settings_path, now, seeds
    ).report


def fraud_report_run(
    spark: SparkSession,
    data_dir: str,
    period: Period = YEAR_TO_DATE,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Run fraud detection on the stored tables for the period, and return the report."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_reporting_warehouse(dataset)
    run_report(warehouse, create_scratch_settings(dataset, period), now)
    return warehouse.read(tables.REPORT)


def last_day_report(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Return the report for the last transaction day, the default for a run without settings."""
    warehouse = create_reporting_warehouse(Dataset(spark, data_dir))
    run_report(warehouse, None, now)
    return warehouse.read(tables.REPORT)


def fraud_ledger(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Build the ledger over the full history, with one row per flagged transaction and fraud type."""
    warehouse = scratch_warehouse(Dataset(spark, data_dir))
    with scratch_scope(spark), warehouse.change() as change:
        return extend_ledger(change, None, now).select(*HIT)


def ledger_increment(
    spark: SparkSession,
    data_dir: str,
    earlier_run_time: datetime = EARLIER_RUN_TIME,
    now: datetime = BACKLOG_RUN_TIME,
) -> DataFrame:
    """Build the ledger from the stored tables, then load the staged feeds and append new hits."""
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(dataset)
    with scratch_scope(spark), warehouse.change() as pre_load_change:
        run_concurrently(
            spark,
            lambda: extend_ledger(pre_load_change, None, earlier_run_time),
            lambda: load_feeds(warehouse, dataset.staged_feeds()),
        )
    with scratch_scope(spark), warehouse.change() as post_load_change:
        extend_ledger(post_load_change, None, now)
    ledger = warehouse.read(tables.LEDGER)
    return ledger.select("trans_id", "fraud_type_id", "trans_date", "create_dt")


def catch_up_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged feeds and run fraud detection one day at a time, then return the report."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_reporting_warehouse(dataset)
    catch_up(warehouse, dataset.staged_feeds())
    return warehouse.read(tables.REPORT)


def rebuild_report_window(
    spark: SparkSession,
    data_dir: str,
    window: Period = CORRECTED_WEEK,
    earlier_run_time: datetime = EARLIER_RUN_TIME,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Return the full report after applying client updates and rebuilding only `window`."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_reporting_warehouse(dataset)
    rebuild_period(warehouse, None, earlier_run_time)
    update_master_data(warehouse, dataset["master_updates"], ["new_client"])
    rebuild_period(warehouse, window, now)
    return warehouse.read(tables.REPORT)


def refresh_report_days(
    spark: SparkSession,
    data_dir: str,
    earlier_run_time: datetime = EARLIER_RUN_TIME,
    now: datetime = BACKLOG_RUN_TIME,
) -> DataFrame:
    """Return the full report after loading the staged feeds and rebuilding the days with new hits."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_reporting_warehouse(dataset)
    rebuild_period(warehouse, None, earlier_run_time)
    load_feeds(warehouse, dataset.staged_feeds())
    refresh_report(warehouse, now)
    return warehouse.read(tables.REPORT)


def warehouse_maintenance_run(
    spark: SparkSession,
    data_dir: str,
    earlier_run_time: datetime = EARLIER_RUN_TIME,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Build the full report, then apply late-arriving snapshots and compact the warehouse.

    Return a summary of the changes per transaction day.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = create_reporting_warehouse(dataset)
    rebuild_period(warehouse, None, earlier_run_time)
    return run_maintenance(warehouse, from_staging(dataset["terminal_feed"]), now)
