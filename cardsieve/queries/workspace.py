"""Scratch warehouses and landing areas for running jobs without modifying the source dataset."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame

from cardsieve.functions.times import format_timestamp
from cardsieve.operators.report import fraud_types
from cardsieve.period import Period
from cardsieve.scratch import new_folder
from cardsieve.sources import tables
from cardsieve.sources.dataset import Dataset
from cardsieve.sources.landing import Landing
from cardsieve.sources.settings import write_period_setting
from cardsieve.sources.tables import Table
from cardsieve.sources.warehouse import Warehouse

# Default value of `now` in the queries, fixed so that results are reproducible.
RUN_TIME = datetime(2021, 3, 4, 6)


def scratch_warehouse(dataset: Dataset, without: Collection[Table] = ()) -> Warehouse:
    """Create a warehouse and attach the dataset's stored tables without copying them."""
    warehouse = Warehouse(dataset.spark, new_folder(dataset.spark, "warehouse"))
    dataset.attach_to(warehouse, without)
    return warehouse


def create_reporting_warehouse(dataset: Dataset) -> Warehouse:
    """Create a scratch warehouse that includes the fraud type lookup table."""
    warehouse = scratch_warehouse(dataset)
    with warehouse.change() as change:
        change.append(tables.FRAUD_TYPES, fraud_types(dataset.spark))
    return warehouse


def create_scratch_landing(dataset: Dataset, files: DataFrame | None = None) -> Landing:
    """Create a landing area and unpack `files` into it (default: all the dataset's landing files)."""
    landing = Landing(dataset.spark, new_folder(dataset.spark, "landing"))
    landing.unpack(dataset["landing_files"] if files is None else files)
    return landing


def create_scratch_settings(dataset: Dataset, period: Period) -> str:
    """Write a new settings file for the reporting period and return its path."""
    path = f"{new_folder(dataset.spark, 'settings')}/period.json"
    write_period_setting(dataset.spark, path, period)
    return path


def cast_effective_to_as_string(history: DataFrame) -> DataFrame:
    """Format `effective_to` as a string, because the year 2999 overflows pandas timestamps."""
    return history.withColumn("effective_to", format_timestamp("effective_to"))
