"""Jobs that rewrite tables atomically. Readers see the old table until the new one is complete."""

from __future__ import annotations

import posixpath
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from cardsieve.concurrency import run_concurrently
from cardsieve.functions.payments import sum_amounts
from cardsieve.functions.times import day_of
from cardsieve.operators import master_data, snapshots
from cardsieve.operators.account_order import OPERATION_ORDER
from cardsieve.operators.facts import Facts
from cardsieve.operators.keyed import union_all
from cardsieve.scratch import scratch_scope
from cardsieve.sources import tables
from cardsieve.sources.warehouse import ATTACHED, MIXED, Change, Warehouse

# The latest effective date in the terminal history, before and after the last repair.
REPAIRED_MARK = "terminal_history_repaired"

# The write directories whose daily transaction partitions are already deduplicated.
COMPACTED_MARK = "transactions_compacted"

MASTER_TABLES = {
    "new_card": tables.CARDS,
    "new_account": tables.ACCOUNTS,
    "new_client": tables.CLIENTS,
}


def update_master_data(
    warehouse: Warehouse,
    updates: DataFrame,
    record_types: Sequence[str] = tuple(MASTER_TABLES),
) -> None:
    """Run `merge_master_data` in its own warehouse commit."""
    with warehouse.change() as change:
        merge_master_data(change, updates, record_types)


def merge_master_data(
    change: Change, updates: DataFrame, record_types: Sequence[str]
) -> None:
    """Upsert the changes for the given record types and quarantine those without a key.

    Only partitions that contain a changed key are rewritten.
    """

    def upsert_records(record_type: str) -> None:
        table = MASTER_TABLES[record_type]
        if partitions := tables.get_partitions(
            master_data.get_keyed_changes(updates, record_type), table
        ):
            change.rewrite(
                table,
                partitions,
                partial(master_data.upsert, updates=updates, record=record_type),
            )

    def quarantine_missing_keys() -> None:
        rejects_df = union_all(
            master_data.get_changes_without_key(updates, record_type)
            for record_type in record_types
        )
        new_rejects_df = rejects_df.join(
            change.read(tables.CHANGE_QUARANTINE), ["change_id", "record"], "anti"
        )
        change.append(tables.CHANGE_QUARANTINE, new_rejects_df)

    run_concurrently(
        change.spark,
        *[partial(upsert_records, record_type) for record_type in record_types],
        quarantine_missing_keys,
    )


def build_account_history(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Build the account history from the stored accounts and `updates`, then write and return it."""
    with scratch_scope(warehouse.spark), warehouse.change() as change:
        history_df = master_data.build_record_history(
            change.read(tables.ACCOUNTS), updates, "new_account"
        )
        return change.replace(tables.ACCOUNT_HISTORY, history_df)


def backfill_terminal_history(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Rebuild the terminal history from only the given snapshots and return it."""
    with scratch_scope(warehouse.spark), warehouse.change() as change:
        change.empty(tables.TERMINAL_HISTORY)
        empty_df = change.read(tables.TERMINAL_HISTORY)
        history_df = snapshots.apply_snapshots(
            empty_df, raw, snapshots.get_snapshot_dates(raw)
        )
        return change.append(tables.TERMINAL_HISTORY, history_df)


def repair_terminal_history(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Run `merge_late_snapshots` in its own warehouse commit."""
    with scratch_scope(warehouse.spark), warehouse.change() as change:
        return merge_late_snapshots(change, raw)


def merge_late_snapshots(change: Change, raw: DataFrame) -> DataFrame:
    """Merge the late-arriving snapshots in `raw` into the terminal history and return it.

    A repair can open versions on the day after the latest stored effective date. This must not
    advance the cutoff for late snapshots, or each rerun would include one more day.
    """
    history_df = change.read(tables.TERMINAL_HISTORY)
    cutoff_date = _get_latest_effective_date(history_df)
    last_repair = change.marks.get(REPAIRED_MARK)
    if last_repair and last_repair["after"] == cutoff_date:
        cutoff_date = last_repair["before"]
    late_df = raw.where(col("file_date") <= lit(cutoff_date).cast("date"))
    repaired_df = change.replace(
        tables.TERMINAL_HISTORY,
        snapshots.repair_with_late_snapshots(history_df, late_df),
    )
    change.marks[REPAIRED_MARK] = {
        "before": cutoff_date,
        "after": _get_latest_effective_date(repaired_df),
    }
    return repaired_df


def compact_days(change: Change) -> None:
    """Deduplicate and rewrite the daily transaction partitions modified since their last compaction.

    Duplicate rows share a date, so the other partitions do not need to be read.
    """
    table_name = tables.TRANSACTIONS.name
    compacted_dirs = set(change.marks.get(COMPACTED_MARK, ()))
    dirty_partitions = {
        partition
        for folder, partition in change.folders.get(table_name, {}).items()
        if posixpath.dirname(folder) not in compacted_dirs
    }
    if dirty_partitions:
        change.rewrite(
            tables.TRANSACTIONS,
            None if dirty_partitions & {ATTACHED, MIXED} else dirty_partitions,
            _deduplicate_transactions,
            OPERATION_ORDER,
        )
        change.marks[COMPACTED_MARK] = sorted(
            set(map(posixpath.dirname, change.folders[table_name]))
        )


def compact_transactions(warehouse: Warehouse) -> DataFrame:
    """Deduplicate transactions into one folder per day and return daily control totals.

    This also compacts attached data and the small folders from streaming writes into that layout.
    """
    with warehouse.change() as change:
        before_df = change.read(tables.TRANSACTIONS)
        compact_days(change)
        after_df = change.read(tables.TRANSACTIONS)
    combined_df = union_all(
        [
            before_df.select("trans_date"),
            after_df.select("trans_date", "trans_id", "amt"),
        ]
    )
    return combined_df.groupBy(day_of("trans_date").alias("trans_day")).agg(
        count_if(col("trans_id").isNull()).alias("rows_before"),
        F.count("trans_id").alias("rows_after"),
        sum_amounts().alias("total_amt"),
        F.min("trans_id").alias("min_trans_id"),
        F.max("trans_id").alias("max_trans_id"),
    )


def merge_small_folders(
    warehouse: Warehouse,
    table_names: Iterable[str] | None = None,
    most_folders: int = 8,
) -> None:
    """Compact each partition that spans more than `most_folders` folders, leaving its rows unchanged.

    If `table_names` is given, only those tables are compacted.
    """
    for table_name in (
        warehouse.current().folders if table_names is None else table_names
    ):
        with warehouse.change() as change:
            folder_counts = Counter(
                partition
                for partition in change.folders[table_name].values()
                if partition != ATTACHED
            )
            if fragmented_partitions := {
                partition
                for partition, count in folder_counts.items()
                if count > most_folders
            }:
                change.merge_folders(tables.BY_NAME[table_name], fragmented_partitions)


def _deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Deduplicate and range-partition by time, co-locating duplicates and days. Only hot keys need an extra shuffle."""
    if Facts(transactions.select("trans_id")).hot_keys("trans_id"):
        return transactions.distinct().repartitionByRange(*OPERATION_ORDER)
    return transactions.repartitionByRange(*OPERATION_ORDER).distinct()


def _get_latest_effective_date(history_df: DataFrame) -> str | None:
    return history_df.agg(day_of(F.max("effective_from")).cast("string")).first()[0]
