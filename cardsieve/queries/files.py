"""Queries for landing file ingestion and the load log."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import load_log
from cardsieve.operators.file_catalog import build_file_catalog, validate_files
from cardsieve.plans.ingest import ingest
from cardsieve.plans.steps import ingest_in_steps
from cardsieve.queries.workspace import (
    RUN_TIME,
    create_scratch_landing,
    scratch_warehouse,
)
from cardsieve.scratch import materialize
from cardsieve.sources import tables
from cardsieve.sources.dataset import Dataset

READ_COLUMNS = ("folder", "file_name", "row_no", "cells")


def ingest_landing_files(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Validate, read, merge, log and archive all feed files, and return each file's outcome."""
    dataset = Dataset(spark, data_dir)
    return ingest(scratch_warehouse(dataset), create_scratch_landing(dataset), now)


def ingest_backlog_in_steps(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Load the feed files one date at a time, and count the files and stored records after each."""
    dataset = Dataset(spark, data_dir)
    return ingest_in_steps(
        scratch_warehouse(dataset), create_scratch_landing(dataset), now
    )


def validate_landing_files(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Catalog the feed files by name and flag invalid, future or stale file dates."""
    dataset = Dataset(spark, data_dir)
    catalog = build_file_catalog(dataset["landing_files"]).select(
        "folder",
        "file_name",
        "info_type",
        "data_format",
        "file_date",
        "file_date_computed",
    )
    return validate_files(catalog, dataset["dwh_terminals_hist"], now)


def read_delimited_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all semicolon-delimited feed files; row 0 marks an unreadable file."""
    landing = create_scratch_landing(Dataset(spark, data_dir))
    catalog = materialize(build_file_catalog(landing.list_files()))
    return landing.read_delimited(catalog).select(*READ_COLUMNS)


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first sheet of each feed workbook; row 0 marks an unreadable file."""
    landing = create_scratch_landing(Dataset(spark, data_dir))
    return landing.read_workbooks(build_file_catalog(landing.list_files())).select(
        *READ_COLUMNS
    )


def load_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending files, numbered by date and name."""
    return load_log.build_load_queue(Dataset(spark, data_dir)["load_log"])


def sweep_interrupted_loads(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Close the entries left pending by an interrupted run and return the updated load log."""
    warehouse = scratch_warehouse(Dataset(spark, data_dir))
    with warehouse.change() as change:
        change.rewrite(
            tables.LOAD_LOG, [tables.OPEN], partial(load_log.sweep_interrupted, now=now)
        )
    return warehouse.read(tables.LOAD_LOG)


def latest_run_errors(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2021, 3, 1)
) -> DataFrame:
    """Return the files that failed in the latest run, or no rows if it started before `since`."""
    return load_log.get_latest_run_errors(Dataset(spark, data_dir)["load_log"], since)


def file_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status and attempt count of each delivered file."""
    return load_log.get_file_status(Dataset(spark, data_dir)["load_log"])


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each processed file's archive path and whether a later copy reused that path."""
    return load_log.build_archive_manifest(Dataset(spark, data_dir)["load_log"])


def missing_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the daily deliveries per office and feed."""
    return load_log.find_missing_deliveries(Dataset(spark, data_dir)["load_log"])
