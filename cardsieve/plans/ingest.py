"""Ingest files from the landing area: discover, log, read, merge and archive them.

The merge is committed together with a receipt for each file. If a run is interrupted between the
commit and archiving, the next run finds the receipts and only finalizes those files. It must not
reread them: a subset of a day's terminal files would be mistaken for a full snapshot.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from cardsieve.operators import load_log
from cardsieve.operators.file_catalog import (
    archive_path,
    build_file_catalog,
    validate_files,
)
from cardsieve.operators.keyed import collect_distinct_days, last_per_key, union_all
from cardsieve.plans.feeds import FACT_FEEDS, merge_feeds
from cardsieve.schemas import FEED_FIELDS
from cardsieve.scratch import materialize, scratch_scope
from cardsieve.sources import tables
from cardsieve.sources.landing import Landing
from cardsieve.sources.warehouse import Change, Warehouse

# Set from the start of a run until its last file is archived.
UNFINISHED_MARK = "ingest_unfinished"

FILE = ["folder", "file_name"]
FILE_IDENTITY = [*FILE, "size", "modified_ns"]


def ingest(
    warehouse: Warehouse,
    landing: Landing,
    now: datetime,
    wave_ends: Sequence[date] = (),
    after_merge: Callable[[DataFrame], None] | None = None,
    by_date: bool = False,
    after_date: Callable[[date, DataFrame, DataFrame], None] | None = None,
) -> DataFrame:
    """Load all feed files and return each file's error, row counts and archive path.

    A rejected or unreadable file does not block the others. Files are merged in a single batch,
    unless `wave_ends` gives inclusive end dates that split a backlog into sequential batches.
    `after_merge` is called with each batch's receipts as soon as its rows are committed.

    `by_date` instead creates one batch per date with an accepted file. Once a batch is archived,
    `after_date` is called with the date, its receipts and all accepted files in the run.
    """
    batch_receipts = []
    with scratch_scope(warehouse.spark):
        catalog_df = _start_run(warehouse, landing, now)
        accepted_df = catalog_df.where(_is_accepted())
        file_dates = (
            collect_distinct_days(accepted_df, "file_date_computed") if by_date else []
        )
        wave_ends = file_dates[:-1] if by_date else wave_ends
        feeds, formats = _get_feeds_and_formats_by_batch(catalog_df, wave_ends)
        for batch in range(len(wave_ends) + 1):
            files_df = catalog_df.where(_batch_index(wave_ends) == batch)
            with warehouse.change() as change:
                receipts_df = _merge_files(
                    change, landing, files_df, feeds[batch], formats[batch]
                )
            if after_merge:
                after_merge(receipts_df)
            with warehouse.change() as change:
                close_entries = partial(
                    load_log.close_entries, outcomes=receipts_df, now=now
                )
                change.rewrite(tables.LOAD_LOG, [tables.OPEN], close_entries)
            landing.archive(receipts_df)
            batch_receipts.append(receipts_df)
            if after_date and file_dates:
                after_date(file_dates[batch], receipts_df, accepted_df)
    with warehouse.change() as change:
        del change.marks[UNFINISHED_MARK]
    return union_all(batch_receipts).select(
        *FILE, "error", "rows_read", "rows_added", archive_path().alias("archive_path")
    )


def get_failed_files(outcomes: DataFrame) -> DataFrame:
    """Return the rejected or unreadable files from an `ingest` result, sorted by name."""
    return (
        outcomes.where("error IS NOT NULL")
        .select(*FILE, "error")
        .orderBy("file_name", "folder")
    )


def feed_rows(raw_df: DataFrame, feed: str, channel: str = "landing") -> DataFrame:
    """Filter raw file rows to one feed and expand the `cells` array into named columns."""
    field_columns = {
        field: col("cells")[index] for index, field in enumerate(FEED_FIELDS[feed])
    }
    return raw_df.where((col("info_type") == feed) & (col("row_no") > 0)).withColumns(
        {
            "channel": lit(channel),
            "file_date": col("file_date_computed"),
            **field_columns,
        }
    )


def with_load_stats(
    files_df: DataFrame, raw_df: DataFrame, added: Iterable[DataFrame]
) -> DataFrame:
    """Add an `unreadable` flag and the `read` and `added` row counts to each file."""
    combined_df = union_all(
        [
            raw_df.select(*FILE, "row_no"),
            *(added_df.select(*FILE) for added_df in added),
        ]
    )
    stats_df = combined_df.groupBy(*FILE).agg(
        bool_or(col("row_no") == 0).alias("unreadable"),
        count("row_no").alias("read"),
        count_if(col("row_no").isNull()).alias("added"),
    )
    return files_df.join(stats_df, FILE, "left").fillna(
        {"unreadable": False, "read": 0, "added": 0}
    )


def _is_accepted() -> Column:
    """Match files that passed validation, including those an interrupted run then failed to read."""
    return expr("error IS NULL OR error = 'unreadable'")


def _needs_read() -> Column:
    return expr("error IS NULL AND receipt IS NULL")


def _batch_index(wave_ends: Sequence[date]) -> Column:
    """Return each file's zero-based batch index. Rejected files are assigned to the first batch."""
    after_end_flags = [
        (col("file_date_computed") > lit(end)).cast("int") for end in wave_ends
    ]
    return when(_is_accepted(), sum(after_end_flags, lit(0))).otherwise(0)


def _get_feeds_and_formats_by_batch(
    catalog_df: DataFrame, wave_ends: Sequence[date]
) -> tuple[dict[int, set], dict[int, set]]:
    """Collect each batch's feeds and formats, so it runs only the merges and readers it needs."""
    feeds = defaultdict(set)
    formats = defaultdict(set)
    file_types_df = catalog_df.where(_needs_read()).select(
        _batch_index(wave_ends), "info_type", "data_format"
    )
    for batch, feed, data_format in file_types_df.distinct().collect():
        feeds[batch].add(feed)
        formats[batch].add(data_format)
    return feeds, formats


def _start_run(warehouse: Warehouse, landing: Landing, now: datetime) -> DataFrame:
    """Close log entries left pending by an interrupted run, then log and return the current files."""
    with warehouse.change() as change:
        if UNFINISHED_MARK not in change.marks:
            change.empty(tables.FILE_RECEIPTS)
        change.marks[UNFINISHED_MARK] = now.isoformat()

        previous_receipts_df = last_per_key(
            change.read(tables.FILE_RECEIPTS), FILE_IDENTITY, ["id"]
        ).select(
            *FILE_IDENTITY, struct("error", "rows_read", "rows_added").alias("receipt")
        )
        last_id = coalesce(
            change.read(tables.LOAD_LOG).agg(F.max("id")).scalar(), lit(0)
        )
        history_df = change.read(tables.TERMINAL_HISTORY)
        catalog_df = materialize(
            validate_files(build_file_catalog(landing.list_files()), history_df, now)
            .join(previous_receipts_df, FILE_IDENTITY, "left")
            .withColumn("error", expr("if(receipt IS NULL, error, receipt.error)"))
            .withColumn("id", last_id + 1 + monotonically_increasing_id())
        )
        entries_df = load_log.create_pending_entries(catalog_df, now)
        change.rewrite(
            tables.LOAD_LOG,
            [tables.OPEN],
            lambda log_df: load_log.sweep_interrupted(log_df, now).unionByName(
                entries_df
            ),
        )
    return catalog_df


def _merge_files(
    change: Change,
    landing: Landing,
    files_df: DataFrame,
    feeds: set[str],
    formats: set[str],
) -> DataFrame:
    """Merge the accepted files that have no receipt yet, and write a receipt for every file."""
    raw_df = landing.read(files_df.where(_needs_read()), formats)
    added = (
        merge_feeds(change, {feed: feed_rows(raw_df, feed) for feed in sorted(feeds)})
        if feeds
        else {}
    )

    is_loaded = _needs_read() & ~col("unreadable")
    is_fact_load = is_loaded & col("info_type").isin(*FACT_FEEDS)
    receipts_df = with_load_stats(files_df, raw_df, added.values()).withColumns(
        {
            "error": when(col("unreadable"), "unreadable").otherwise(col("error")),
            "rows_read": when(is_loaded, col("read")).otherwise(
                col("receipt.rows_read")
            ),
            "rows_added": coalesce(
                when(is_fact_load, col("added")), "receipt.rows_added"
            ),
        }
    )
    return change.append(tables.FILE_RECEIPTS, receipts_df)
