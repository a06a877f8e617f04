"""Merge feed rows into the transactions, blacklist and terminal history tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, to_json, xxhash64

from cardsieve.concurrency import run_concurrently
from cardsieve.functions.parsing import is_blank
from cardsieve.operators import snapshots
from cardsieve.operators.conform import CONFORMERS, INGESTION_ORDER, rejected, valid
from cardsieve.operators.joins import join_on
from cardsieve.operators.keyed import union_all, get_new_records
from cardsieve.schemas import (
    BLACKLIST_FEED,
    FEED_FIELDS,
    TERMINALS_FEED,
    TRANSACTIONS_FEED,
)
from cardsieve.scratch import scratch_scope
from cardsieve.sources import tables
from cardsieve.sources.warehouse import Change, Warehouse

# The insert-only target table and key column for each fact feed.
FACT_FEEDS = {
    TRANSACTIONS_FEED: (tables.TRANSACTIONS, "trans_id"),
    BLACKLIST_FEED: (tables.BLACKLIST, "passport_num"),
}


def load_feeds(
    warehouse: Warehouse, feeds: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Run `merge_feeds` in its own warehouse commit."""
    with scratch_scope(warehouse.spark), warehouse.change() as change:
        return merge_feeds(change, feeds)


def merge_feeds(
    change: Change,
    feeds: Mapping[str, DataFrame],
    order: Sequence[str] = INGESTION_ORDER,
    refused: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Load each feed and return the rows appended to the insert-only tables, keyed by feed.

    Each feed must have its raw string fields, the source metadata columns and `row_no`. New rows
    are deduplicated by key, keeping the first by `order`. Invalid rows and stale snapshots are
    quarantined, along with any rejects the caller passes as `refused`. The load is idempotent.
    """
    rejects = [rejected(CONFORMERS[feed](raw), feed) for feed, raw in feeds.items()]
    if refused is not None:
        rejects.append(refused)
    fact_feeds = [feed for feed in feeds if feed in FACT_FEEDS]
    tasks = [
        partial(_append_new_rows, change, feed, feeds[feed], order)
        for feed in fact_feeds
    ]
    if TERMINALS_FEED in feeds:
        stale = snapshots.is_stale(change.read(tables.TERMINAL_HISTORY))
        unapplied_df = _find_unapplied_snapshots(
            feeds[TERMINALS_FEED], change.read(tables.APPLIED_SNAPSHOTS)
        )
        rejects.append(_to_stale_rejects(unapplied_df.where(stale)))
        tasks.append(partial(_apply_snapshots, change, feeds[TERMINALS_FEED], stale))
        tasks.append(
            partial(change.append, tables.APPLIED_SNAPSHOTS, unapplied_df.where(~stale))
        )
    results = run_concurrently(
        change.spark, *tasks, partial(_quarantine, change, rejects)
    )
    return dict(zip(fact_feeds, results))


def get_new_rows(
    feed: str,
    raw: DataFrame,
    existing_df: DataFrame,
    order: Sequence[str] = INGESTION_ORDER,
) -> DataFrame:
    """Return the typed rows that a transactions or blacklist feed would add to `existing_df`."""
    table, key = FACT_FEEDS[feed]
    # Valid rows sort first. Filtering after deduplication means each string is parsed only once.
    order = ("reject_reason", *order)
    conformed_df = CONFORMERS[feed](raw).select(
        *dict.fromkeys([*table.columns, *order])
    )
    return valid(
        get_new_records(conformed_df.where(~is_blank(key)), existing_df, key, order)
    )


def _append_new_rows(
    change: Change, feed: str, raw: DataFrame, order: Sequence[str]
) -> DataFrame:
    table, _ = FACT_FEEDS[feed]
    return change.append(table, get_new_rows(feed, raw, change.read(table), order))


def _apply_snapshots(change: Change, raw: DataFrame, stale: Column) -> None:
    snapshot_dates = snapshots.get_snapshot_dates(raw.where(~stale))
    if snapshot_dates:
        update_history = partial(
            snapshots.apply_snapshots, raw=raw, days=snapshot_dates
        )
        change.rewrite(tables.TERMINAL_HISTORY, [tables.OPEN], update_history)


def _find_unapplied_snapshots(raw: DataFrame, applied_df: DataFrame) -> DataFrame:
    """Return one row per incoming snapshot whose channel, date and checksum are not in `applied_df`."""
    row_hash = xxhash64(to_json(array(*FEED_FIELDS[TERMINALS_FEED]))).cast(
        "decimal(20,0)"
    )
    checksums_df = raw.groupBy("channel", "file_date").agg(
        F.sum(row_hash).alias("checksum")
    )
    return checksums_df.join(applied_df, applied_df.columns, "left_anti")


def _to_stale_rejects(stale_df: DataFrame) -> DataFrame:
    reject_columns = {
        "feed": lit(TERMINALS_FEED),
        "row_no": lit(0),
        "reason": lit("stale"),
    }
    return stale_df.select("channel", "file_date").withColumns(reject_columns)


def _quarantine(change: Change, rejects: Sequence[DataFrame]) -> None:
    rejects_df = union_all(rejects)
    existing_df = change.read(tables.QUARANTINE)
    new_rejects_df = join_on(
        rejects_df, existing_df, rejects_df.columns, "left_anti", match_nulls=True
    )
    change.append(tables.QUARANTINE, new_rejects_df)
