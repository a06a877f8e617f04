"""Update and query the load log, which has one entry for each file discovered in each run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    lag,
    lit,
    struct,
    when,
)

from cardsieve.functions.times import moment
from cardsieve.operators.facts import Facts
from cardsieve.operators.file_catalog import archive_path
from cardsieve.operators.sequences import Sequences, add_global_row_number
from cardsieve.schemas import LOG_ENTRY

INTERRUPTED = "interrupted"


def is_waiting() -> Column:
    return col("processing_dt").isNull() & col("error").isNull()


def is_loaded() -> Column:
    return col("processing_dt").isNotNull() & col("error").isNull()


def create_pending_entries(catalog: DataFrame, now: datetime) -> DataFrame:
    """Create pending log entries for catalogued files that already have an `id`."""
    null_value = lit(None)
    return catalog.withColumns(
        {"create_dt": moment(now), "processing_dt": null_value, "error": null_value}
    ).select(*LOG_ENTRY)


def close_entries(log: DataFrame, outcomes: DataFrame, now: datetime) -> DataFrame:
    """Set the processing time and error for the entries listed in `outcomes`."""
    updates = outcomes.select(
        "id", struct(moment(now).alias("at"), "error").alias("outcome")
    )
    return (
        log.join(updates, "id", "left")
        .withColumns(
            {
                "processing_dt": coalesce("outcome.at", "processing_dt"),
                "error": coalesce("outcome.error", "error"),
            }
        )
        .select(*LOG_ENTRY)
    )


def sweep_interrupted(log: DataFrame, now: datetime) -> DataFrame:
    """Mark entries left pending by an aborted run as interrupted."""
    return log.withColumns(
        {
            "processing_dt": when(is_waiting(), moment(now)).otherwise(
                col("processing_dt")
            ),
            "error": when(is_waiting(), INTERRUPTED).otherwise(col("error")),
        }
    )


def build_load_queue(log: DataFrame) -> DataFrame:
    """Return pending entries, numbered in load order."""
    file_cols = (
        "folder",
        "file_name",
        "info_type",
        "data_format",
        "file_date_computed",
    )
    pending = log.where(is_waiting()).select("id", *file_cols)
    sort_keys = (asc_nulls_last("file_date_computed"), "file_name", "folder", "id")
    return add_global_row_number(pending, sort_keys, "position").select(
        "id", "position", *file_cols
    )


def get_latest_run_errors(log: DataFrame, since: datetime) -> DataFrame:
    """Return the latest run's failed entries, numbered in file name order.

    The result is empty if that run started before `since`.
    """
    latest_run_time = log.agg(F.max("create_dt")).scalar()
    failed = log.where(
        (col("create_dt") == latest_run_time)
        & (col("create_dt") >= moment(since))
        & col("error").isNotNull()
    ).select("id", "folder", "file_name", "error")
    numbered = add_global_row_number(failed, ("file_name", "folder", "id"), "position")
    return numbered.select("id", "position", "folder", "file_name", "error")


def get_file_status(log: DataFrame) -> DataFrame:
    """Return each file's latest status, with counts of attempts and successful loads."""
    status = (
        when(is_waiting(), "waiting").when(is_loaded(), "loaded").otherwise("failed")
    )
    entry = struct("create_dt", "id", status.alias("status"), "error")
    return log.groupBy("folder", "file_name").agg(
        F.max(entry)["status"].alias("status"),
        F.max(entry)["error"].alias("last_error"),
        count("*").alias("attempts"),
        count_if(is_loaded()).alias("times_loaded"),
        F.min("create_dt").alias("first_seen_dt"),
        F.min(when(is_loaded(), col("processing_dt"))).alias("first_loaded_dt"),
    )


def build_archive_manifest(log: DataFrame) -> DataFrame:
    """Return each processed file's archive path, overwritten flag and stable numbered path."""
    archived = log.where(
        col("processing_dt").isNotNull() & ~col("error").eqNullSafe(INTERRUPTED)
    ).select("id", "processing_dt", archive_path().alias("archive_path"))
    copies = Sequences(Facts(archived), ["archive_path"], ["processing_dt", "id"])
    return (
        copies.of(copies.numbered("copy_no"))
        .with_neighbours(ahead=["id"])
        .selectExpr(
            "id",
            "archive_path",
            "copy_no",
            "next_id IS NOT NULL AS overwritten",
            "if(copy_no = 1, archive_path, concat(archive_path, '.', copy_no)) AS numbered_path",
        )
    )


def find_missing_deliveries(log: DataFrame) -> DataFrame:
    """Find date gaps between successfully loaded files for each source."""
    daily_status = (
        log.where(col("file_date_computed").isNotNull())
        .groupBy("folder", "info_type", col("file_date_computed").alias("day"))
        .agg(bool_or(is_loaded()).alias("covered"), count("error").alias("failures"))
    )
    source_window = Window.partitionBy("folder", "info_type").orderBy("day")
    cumulative_failures = F.sum(
        when(col("covered"), 0).otherwise(col("failures"))
    ).over(source_window)
    previous_day = lag("day").over(source_window)
    return (
        daily_status.withColumn("failures", cumulative_failures)
        .where("covered")
        .select(
            "folder",
            "info_type",
            date_add(previous_day, 1).alias("gap_start"),
            date_sub("day", 1).alias("gap_end"),
            (datediff("day", previous_day) - 1).alias("missing_days"),
            (col("failures") - lag("failures").over(source_window)).alias(
                "failed_attempts"
            ),
        )
        .where("missing_days > 0")
    )
