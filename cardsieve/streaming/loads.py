"""Streaming ingestion of landing files, terminal snapshots and client changes into the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cardsieve import schemas
from cardsieve.functions.times import moment
from cardsieve.operators.conform import from_staging
from cardsieve.operators.facts import Facts
from cardsieve.operators.file_catalog import build_file_catalog, validate_files
from cardsieve.plans.feeds import merge_feeds
from cardsieve.plans.ingest import FILE, feed_rows, with_load_stats
from cardsieve.plans.maintenance import MASTER_TABLES, merge_master_data
from cardsieve.scratch import materialize
from cardsieve.sources import tables
from cardsieve.sources.landing import Landing
from cardsieve.sources.warehouse import Change, Warehouse
from cardsieve.streaming.job import StreamJob


def catalog_transaction_files(files_df: DataFrame) -> DataFrame:
    """Build a file catalog containing only the delimited transaction files."""
    return build_file_catalog(files_df).where(
        "info_type = 'transactions' AND data_format != 'xlsx'"
    )


def landing_transactions_stream(
    warehouse: Warehouse,
    landing: Landing,
    clock: Callable[[], datetime] = datetime.now,
    arrival_times: DataFrame | None = None,
) -> StreamJob:
    """Load delimited transaction files as they arrive, and archive them.

    Rows are deduplicated by ID, keeping the first to arrive. Files are ordered by modification time,
    or by `arrival_times` (folder, file_name, modified_at) if copying did not preserve those times.
    Each batch loads every pending file that is not future-dated, including files redelivered under
    the same name. Files with an invalid date are left for the daily job to reject. Every attempt and
    its outcome is logged in `FILE_ATTEMPTS`, in the same warehouse version as the rows it adds.
    """
    job_name = "landing_transactions"

    def process_batch(change: Change, pending_files_df: DataFrame) -> None:
        now = clock()
        files_df = materialize(
            catalog_transaction_files(pending_files_df), change.spark
        )
        empty_history_df = change.read(tables.TERMINAL_HISTORY).limit(0)
        files_df = validate_files(files_df, empty_history_df, now).where(
            "error IS NULL"
        )
        if files_df.isEmpty():
            return
        if arrival_times is None:
            file_times_df = files_df.selectExpr(*FILE, "modified_ns AS modified_at")
        else:
            file_times_df = arrival_times.select(*FILE, "modified_at")

        raw_df = materialize(landing.read_delimited(files_df))
        timestamped_df = (
            Facts(raw_df).join(file_times_df, FILE, "left", spread_by="row_no").rows
        )
        unreadable_df = raw_df.where("row_no = 0").selectExpr(
            *FILE,
            "row_no",
            "info_type AS feed",
            f"'{job_name}' AS channel",
            "file_date_computed AS file_date",
            "'unreadable' AS reason",
        )
        feeds = {
            schemas.TRANSACTIONS_FEED: feed_rows(
                timestamped_df, schemas.TRANSACTIONS_FEED, job_name
            )
        }
        order_by = ("modified_at", "file_name", "folder", "row_no")
        added_by_feed = merge_feeds(change, feeds, order_by, refused=unreadable_df)
        attempts_df = with_load_stats(
            files_df, raw_df, added_by_feed.values()
        ).withColumns(
            {
                "error": when(col("unreadable"), "unreadable"),
                "rows_read": when(~col("unreadable"), col("read")),
                "rows_added": when(~col("unreadable"), col("added")),
                "processing_dt": moment(now),
            }
        )
        change.replace(
            tables.STREAMED_FILES, change.append(tables.FILE_ATTEMPTS, attempts_df)
        )

    def archive_files() -> None:
        with warehouse.change() as change:
            if change.folders.get(tables.STREAMED_FILES.name):
                landing.archive(change.read(tables.STREAMED_FILES))
                change.empty(tables.STREAMED_FILES)

    return StreamJob(job_name, warehouse, landing.watch(), process_batch, archive_files)


def terminal_history_stream(warehouse: Warehouse, staged_df: DataFrame) -> StreamJob:
    """Apply a stream of staged terminal snapshots, each of which must arrive in a single batch."""
    job_name = "terminal_history"

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        raw_df = from_staging(materialize(batch_df, change.spark), job_name)
        merge_feeds(change, {schemas.TERMINALS_FEED: raw_df})

    return StreamJob(job_name, warehouse, staged_df, process_batch)


def master_data_stream(
    warehouse: Warehouse,
    updates: DataFrame,
    record_types: Sequence[str] = tuple(MASTER_TABLES),
) -> StreamJob:
    """Merge a stream of possibly out-of-order updates into the master tables for `record_types`."""

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        merge_master_data(change, materialize(batch_df, change.spark), record_types)

    return StreamJob("master_data", warehouse, updates, process_batch)
