"""File name parsing, validation and archive paths for landing files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_extract, when

from cardsieve.functions.parsing import parse_file_date
from cardsieve.functions.times import midnight, moment
from cardsieve.operators.snapshots import last_snapshot_time
from cardsieve.schemas import TERMINALS_FEED

WORKBOOK_FORMAT = "xlsx"
FORMATS = ("txt", "csv", WORKBOOK_FORMAT)

# Feed files are named <feed>_<DDMMYYYY>.<format>. Any feed may use any format.
FILE_NAME_PATTERN = rf"\A(transactions|passport_blacklist|terminals)_([0-9]{{8}})\.({'|'.join(FORMATS)})\z"

# Default last snapshot time when the terminal history is empty.
MIN_SNAPSHOT_TIME = datetime(1900, 1, 1)

# Destinations for processed files, relative to their landing folder, and their file name suffix.
ARCHIVE_FOLDER = "archive"
ERROR_FOLDER = "archive/error"
ARCHIVE_SUFFIX = ".backup"


def build_file_catalog(files_df: DataFrame) -> DataFrame:
    """Filter to feed files and extract the feed, date and format from `file_name`."""
    fields = ("info_type", "file_date", "data_format")
    return (
        files_df.where(col("file_name").rlike(FILE_NAME_PATTERN))
        .withColumns(
            {
                field: regexp_extract("file_name", FILE_NAME_PATTERN, group)
                for group, field in enumerate(fields, start=1)
            }
        )
        .withColumn("file_date_computed", parse_file_date("file_date"))
    )


def validate_files(
    catalog_df: DataFrame, terminal_history_df: DataFrame, now: datetime
) -> DataFrame:
    """Add an `error` column that flags invalid dates, future dates and stale terminal snapshots."""
    file_time = midnight("file_date_computed")
    last_snapshot = coalesce(
        last_snapshot_time(terminal_history_df), moment(MIN_SNAPSHOT_TIME)
    )
    return catalog_df.withColumn(
        "error",
        when(file_time.isNull(), "bad_date")
        .when(file_time > moment(now), "future_date")
        .when(
            (col("info_type") == TERMINALS_FEED) & (file_time <= last_snapshot), "stale"
        ),
    )


def archive_name() -> Column:
    """Return a processed file's archive path, relative to its landing folder."""
    target_folder = when(col("error").isNull(), ARCHIVE_FOLDER).otherwise(ERROR_FOLDER)
    return concat(target_folder, lit("/"), "file_name", lit(ARCHIVE_SUFFIX))


def archive_path() -> Column:
    return concat("folder", lit("/"), archive_name())
