"""Tests that warehouse commits are atomic across tables and never delete stored data."""

from __future__ import annotations

from pathlib import Path

import pytest

from cardsieve import schemas
from cardsieve.plans.bootstrap import bootstrap
from cardsieve.plans.maintenance import merge_small_folders
from cardsieve.scratch import materialize, scratch_scope, get_shared_folder
from cardsieve.sources import tables
from cardsieve.sources.dataset import Dataset
from cardsieve.sources.warehouse import ConcurrentChangeError, Warehouse
from tests.support.compare import assert_same_rows
from tests.support.rows import SMALL_BANK_TABLES, at, make_df, make_transaction


def bans(spark, *passport_nums):
    return make_df(
        spark,
        schemas.BLACKLIST_ENTRY,
        [(passport_num,) for passport_num in passport_nums],
    )


def passports(source) -> list[str]:
    return sorted(row.passport_num for row in source.read(tables.BLACKLIST).collect())


def test_failed_change_rolls_back_and_readers_have_snapshot_isolation(spark, warehouse):
    with warehouse.change() as change:
        change.append(tables.BLACKLIST, bans(spark, "1"))
    snapshot = warehouse.current()

    with pytest.raises(ZeroDivisionError), warehouse.change() as change:
        change.replace(tables.BLACKLIST, bans(spark, "2"))
        assert (passports(change), passports(warehouse)) == (["2"], ["1"])
        raise ZeroDivisionError
    assert passports(warehouse) == ["1"]

    with warehouse.change() as change:
        change.replace(tables.BLACKLIST, bans(spark, "3"))
    assert (passports(warehouse), passports(snapshot)) == (["3"], ["1"])
    assert len(warehouse.retired_folders()) == 2


def test_concurrent_writers_conflict_only_on_same_table(spark, warehouse):
    with warehouse.change() as slow_writer, warehouse.change() as fast_writer:
        slow_writer.append(tables.BLACKLIST, bans(spark, "1"))
        fast_writer.create(tables.CARDS)
    assert set(warehouse.current().folders) == {
        tables.BLACKLIST.name,
        tables.CARDS.name,
    }

    with pytest.raises(ConcurrentChangeError), warehouse.change() as slow_writer:
        slow_writer.append(tables.BLACKLIST, bans(spark, "2"))
        with warehouse.change() as fast_writer:
            fast_writer.append(tables.BLACKLIST, bans(spark, "3"))
    assert passports(warehouse) == ["1", "3"]


def test_small_daily_partitions_are_read_and_compacted_independently(spark, warehouse):
    rows = [
        make_transaction("1", at("10:00")),
        make_transaction("2", None),
        make_transaction("3", at("10:00", 2)),
    ]
    for batch in (rows, rows[2:]):
        with warehouse.change() as change:
            change.append(
                tables.TRANSACTIONS, make_df(spark, schemas.TRANSACTION, batch)
            )

    def get_partition_files(day: str) -> list[str]:
        return warehouse.read(tables.TRANSACTIONS, [day]).inputFiles()

    first_day_files = get_partition_files("2021-03-01")
    assert (len(first_day_files), len(get_partition_files("2021-03-02"))) == (1, 2)
    assert warehouse.current().last_transaction_day() == at("10:00", 2).date()

    merge_small_folders(warehouse, most_folders=1)
    assert (
        get_partition_files("2021-03-01"),
        len(get_partition_files("2021-03-02")),
    ) == (first_day_files, 1)
    stored_df = warehouse.read(tables.TRANSACTIONS).select(*schemas.TRANSACTION)
    assert_same_rows(stored_df, rows + rows[2:])


def test_compaction_merges_small_batches_and_preserves_attached_data(
    spark, warehouse, tmp_path
):
    rows = [make_transaction(str(day), at("10:00", day)) for day in (1, 2, 3)]
    make_df(spark, schemas.TRANSACTION, rows[2:]).write.parquet(
        str(tmp_path / "export")
    )
    with warehouse.change() as change:
        change.attach(tables.TRANSACTIONS, str(tmp_path / "export"))
        for _ in range(2):
            change.append(
                tables.TRANSACTIONS, make_df(spark, schemas.TRANSACTION, rows[:2])
            )

    for folders_per_day in (2, 1):
        snapshot = warehouse.current()
        expected = sorted(folders_per_day * ["2021-03-01", "2021-03-02"] + ["attached"])
        assert sorted(snapshot.folders[tables.TRANSACTIONS.name].values()) == expected
        assert snapshot.last_transaction_day() == at("10:00", 3).date()
        assert_same_rows(
            snapshot.read(tables.TRANSACTIONS).select(*schemas.TRANSACTION),
            rows + rows[:2],
        )
        merge_small_folders(warehouse, most_folders=1)
    assert len(warehouse.retired_folders()) == 4


def test_compaction_skips_much_larger_folder(spark, warehouse):
    with warehouse.change() as change:
        large_df, *_ = (
            change.append(tables.BLACKLIST, bans(spark, *map(str, range(n))))
            for n in (9000, 1, 1)
        )
    merge_small_folders(warehouse, most_folders=1)
    compacted_df = warehouse.read(tables.BLACKLIST)
    assert (
        len(set(compacted_df.inputFiles()) ^ set(large_df.inputFiles())) == 1
        and compacted_df.count() == 9002
    )


def test_opening_warehouse_or_dataset_preserves_session_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    original_conf = session.conf.getAll
    Dataset(session, str(tmp_path)).attach_to(Warehouse(session, str(tmp_path)))
    assert session.conf.getAll == original_conf


def test_bootstrap_seeds_only_empty_tables(spark, warehouse):
    seeds = {
        tables.CARDS: make_df(
            spark, tables.CARDS.required, SMALL_BANK_TABLES["stg_cards"]
        )
    }
    assert bootstrap(warehouse, seeds).seeded == {tables.CARDS, tables.FRAUD_TYPES}
    for table in tables.CORE_TABLES:
        assert warehouse.read(table).columns == list(table.columns)

    with warehouse.change() as change:
        change.append(tables.BLACKLIST, bans(spark, "1"))
    assert bootstrap(warehouse, seeds).seeded == set()
    assert passports(warehouse) == ["1"]

    assert bootstrap(warehouse, seeds, replace=True).seeded == {
        tables.CARDS,
        tables.FRAUD_TYPES,
    }
    assert passports(warehouse) == []


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def get_input_path(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://"))

    unscoped_path = get_input_path(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_path = get_input_path(materialize(spark.range(1)))
        assert scoped_path.exists()
    assert unscoped_path.exists() and not scoped_path.exists()
    assert scoped_path.is_relative_to(get_shared_folder(spark).removeprefix("file:"))
