"""Tests that the maintenance run is atomic, incremental and idempotent."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.plans import upkeep
from cardsieve.plans.maintenance import compact_transactions
from cardsieve.plans.reporting import rebuild_period
from cardsieve.queries.workspace import create_reporting_warehouse
from cardsieve.sources import tables
from cardsieve.sources.dataset import Dataset
from tests.support.compare import assert_same_rows
from tests.support.datasets import write_dataset
from tests.support.rows import (
    SMALL_BANK_TABLES,
    at,
    make_df,
    make_transaction,
    staged,
    version,
)

MAINTAINED_TABLES = (
    tables.TERMINAL_HISTORY,
    tables.TRANSACTIONS,
    tables.LEDGER,
    tables.REPORT,
)


def test_late_snapshot_updates_report_atomically_and_idempotently(
    spark, tmp_path, monkeypatch
):
    def interrupt(*args):
        raise InterruptedError

    def make_snapshot(day: int, *cities: str) -> list[tuple]:
        return [
            (at("00:00", day).date(), *version(*location)[:4])
            for location in zip("abc", cities)
        ]

    history = [
        version(*location, at("00:00"))
        for location in zip("abc", ("Alder", "Alder", "Birch"))
    ]
    transactions = [
        make_transaction(f"{day}{t}", at(f"10:0{n}", day), terminal=t)
        for day in (1, 2)
        for n, t in enumerate("abc")
    ]
    data_dir = write_dataset(
        tmp_path,
        SMALL_BANK_TABLES
        | {"dwh_terminals_hist": history, "dwh_transactions": 2 * transactions},
    )
    warehouse = create_reporting_warehouse(Dataset(spark, data_dir))
    rebuild_period(warehouse, None, at("06:00", 3))
    # Only the first snapshot is late, although backfilling it opens a version on the second snapshot's date.
    feed_df = staged(
        spark,
        schemas.TERMINALS_FEED,
        make_snapshot(1, "Alder", "Birch", "Birch") + make_snapshot(2, "Cedar"),
    )

    initial_version = warehouse.current().number
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(upkeep, "replace_report_days", interrupt)
        upkeep.run_maintenance(warehouse, feed_df, at("06:00", 4))
    assert warehouse.current().number == initial_version

    summary_df = upkeep.run_maintenance(warehouse, feed_df, at("06:00", 4)).withColumn(
        "trans_day", F.day("trans_day")
    )
    assert_same_rows(summary_df, [(1, 3, 1, 1, 1, 2, 2), (2, 3, 0, 0, 0, 1, 0)])

    version_before_rerun = warehouse.current()
    rerun_summary_df = upkeep.run_maintenance(warehouse, feed_df, at("06:00", 5))
    assert rerun_summary_df.where("relocated + hits_added + rebuilt_rows > 0").isEmpty()
    for table in MAINTAINED_TABLES:
        assert_same_rows(warehouse.read(table), version_before_rerun.read(table))


def test_compaction_rewrites_only_partitions_modified_since_last_run(spark, warehouse):
    def append_and_compact(*rows: tuple) -> dict[str, str]:
        with warehouse.change() as change:
            change.append(
                tables.TRANSACTIONS, make_df(spark, schemas.TRANSACTION, rows)
            )
        assert_same_rows(
            compact_transactions(warehouse).select("rows_after"), 3 * [(1,)]
        )
        return warehouse.current().folders[tables.TRANSACTIONS.name]

    rows = [
        make_transaction("1", at("10:00")),
        make_transaction("2", at("10:00", 2)),
        make_transaction("3", None),
    ]
    folders_before = append_and_compact(*rows, *rows)
    folders_after = append_and_compact(rows[1])
    assert [
        partition
        for folder, partition in folders_after.items()
        if folder not in folders_before
    ] == ["2021-03-02"]
    assert append_and_compact() == folders_after
