"""Tests that streaming jobs produce the same tables regardless of batching and recover from interruptions."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, day, floor

from cardsieve import schemas
from cardsieve.queries import common_sql as sql
from cardsieve.queries import streams
from cardsieve.queries.workspace import RUN_TIME, scratch_warehouse
from cardsieve.sources import tables
from cardsieve.sources.dataset import Dataset
from cardsieve.sources.landing import Landing
from cardsieve.sources.warehouse import Version
from cardsieve.streaming import alerts, loads, verdicts
from cardsieve.streaming.job import MAINTENANCE_INTERVAL_BATCHES, StreamJob
from cardsieve.streaming.replay import Replay
from tests.support.brute_ingest import ReferenceIngest
from tests.support.compare import assert_same_rows
from tests.support.datasets import write_dataset
from tests.support.feed_files import delimited
from tests.support.rows import (
    BASE_DATE,
    SMALL_BANK_TABLES,
    at,
    make_df,
    make_transaction,
)

OUTCOME_COLUMNS = ("error", "rows_read", "rows_added")


class ManualStreamSource:
    """Parquet streaming source that tests append rows to. Defaults to the transaction schema."""

    def __init__(
        self, spark, folder: Path, columns: dict = schemas.TRANSACTION
    ) -> None:
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.columns = columns
        self.stream = spark.readStream.schema(schemas.to_ddl(columns)).parquet(
            self.folder
        )

    def deliver(self, *rows: tuple) -> None:
        make_df(self.spark, self.columns, rows).write.mode("append").parquet(
            self.folder
        )


@pytest.fixture
def inbox(spark, tmp_path) -> ManualStreamSource:
    return ManualStreamSource(spark, tmp_path / "inbox")


def test_late_transaction_retracts_one_hit_and_adds_another(spark, tmp_path, inbox):
    warehouse = scratch_warehouse(
        Dataset(spark, write_dataset(tmp_path, SMALL_BANK_TABLES))
    )
    job = verdicts.city_change_stream(warehouse, inbox.stream)
    batches = {
        ("3", "1"): [
            make_transaction("1", at("23:30")),
            make_transaction("3", at("00:20", 2), terminal="birch"),
        ],
        ("2", "1"): [
            make_transaction("2", at("23:50"), "good too", "birch"),
            make_transaction("1", at("23:30")),
        ],
    }
    for expected_hit, rows in batches.items():
        inbox.deliver(*rows)
        job.catch_up()
        hits_df = warehouse.read(tables.CITY_HITS).select(
            "trans_id", "previous_trans_id"
        )
        assert_same_rows(hits_df, [expected_hit])


@pytest.mark.parametrize("moment", ["before publishing", "after publishing"])
def test_batch_is_applied_exactly_once_after_restart(warehouse, inbox, moment):
    def interrupt(*args):
        raise InterruptedError

    job = alerts.reject_windows(warehouse, inbox.stream)
    failing_jobs = {
        "before publishing": replace(
            job, apply=lambda *args: interrupt(job.apply(*args))
        ),
        "after publishing": replace(job, after_commit=interrupt),
    }
    inbox.deliver(*2 * [make_transaction("1", at("00:00"), result="REJECT")])
    with pytest.raises(StreamingQueryException):
        failing_jobs[moment].catch_up()
    job.catch_up()
    assert_same_rows(
        warehouse.read(tables.REJECT_WINDOWS).select("rejects"), 4 * [(1,)]
    )


def test_long_running_stream_compacts_small_folders(spark, warehouse):
    def append_batch(change, batch_df):
        change.append(tables.TRANSACTIONS, batch_df)

    rows = [
        make_transaction(str(n), at("10:00"))
        for n in range(MAINTENANCE_INTERVAL_BATCHES)
    ]
    for batch_id, row in enumerate(rows):
        batch_df = make_df(spark, schemas.TRANSACTION, [row])
        StreamJob("store", warehouse, batch_df, append_batch).handle(batch_df, batch_id)
    assert list(warehouse.current().folders[tables.TRANSACTIONS.name].values()) == [
        "2021-03-01"
    ]
    assert_same_rows(
        warehouse.read(tables.TRANSACTIONS).select(*schemas.TRANSACTION), rows
    )


def test_replay_emits_each_row_once_and_batches_tied_timestamps_together(
    spark, tmp_path
):
    replay = Replay(spark.range(90), floor(col("id") / 10))
    batches = []
    writer = replay.stream.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(sorted(row.id for row in batch_df.collect()))
    )
    writer = writer.option("checkpointLocation", str(tmp_path)).trigger(
        availableNow=True
    )
    for batch_id in range(replay.deliveries):
        replay.deliver(batch_id)
        writer.start().awaitTermination()
    assert sum(batches, []) == list(range(90))
    assert [len(batch) % 10 for batch in batches] == [0, 0, 0]


def test_landing_stream_loads_files_once_even_if_resent_or_early(
    spark, tmp_path, warehouse
):
    office_dir = tmp_path / "landing" / "north"
    office_dir.mkdir(parents=True)
    header = schemas.FEED_FIELDS[schemas.TRANSACTIONS_FEED]
    contents = {
        "transactions_01032021.txt": delimited([header, ["1"], ["2", "no time"]]),
        "transactions_02032021.txt": b"wrong header",
        "transactions_03032021.csv": b"",
        "transactions_05032021.txt": delimited([header, ["3"]]),
    }
    for file_name, content in contents.items():
        (office_dir / file_name).write_bytes(content)
    landing = Landing(spark, str(office_dir.parent))
    run_times = [RUN_TIME]
    job = loads.landing_transactions_stream(warehouse, landing, lambda: run_times[-1])
    job.catch_up()

    assert_same_rows(warehouse.read(tables.TRANSACTIONS).select("trans_id"), [("1",)])
    assert_same_rows(
        warehouse.read(tables.QUARANTINE).select(day("file_date"), "reason"),
        [(1, "bad_date"), (2, "unreadable"), (3, "unreadable")],
    )
    assert sorted(
        str(path.relative_to(office_dir)) for path in office_dir.rglob("trans*")
    ) == [
        "archive/error/transactions_02032021.txt.backup",
        "archive/error/transactions_03032021.csv.backup",
        "archive/transactions_01032021.txt.backup",
        "transactions_05032021.txt",
    ]

    idle_version = warehouse.current().number
    job.catch_up()
    assert warehouse.current().number == idle_version

    (office_dir / "transactions_02032021.txt").write_bytes(delimited([header, ["4"]]))
    for days_later, expected_ids in ((0, "14"), (1, "134"), (2, "134")):
        run_times.append(RUN_TIME + timedelta(days=days_later))
        job.catch_up()
        assert_same_rows(
            warehouse.read(tables.TRANSACTIONS).select("trans_id"), zip(expected_ids)
        )
    assert [path.name for path in office_dir.iterdir()] == ["archive"]
    assert_same_rows(
        warehouse.read(tables.FILE_ATTEMPTS).select(
            "file_name", day("processing_dt"), *OUTCOME_COLUMNS
        ),
        [
            ("transactions_01032021.txt", 4, None, 2, 1),
            ("transactions_02032021.txt", 4, "unreadable", None, None),
            ("transactions_03032021.csv", 4, "unreadable", None, None),
            ("transactions_02032021.txt", 4, None, 1, 1),
            ("transactions_05032021.txt", 5, None, 1, 1),
        ],
    )


def test_landing_stream_logs_attempt_once_when_interrupted_before_archiving(
    spark, tmp_path, warehouse
):
    def interrupt():
        raise InterruptedError

    file_path = tmp_path / "landing" / "transactions_01032021.txt"
    file_path.parent.mkdir()
    file_path.write_bytes(
        delimited([schemas.FEED_FIELDS[schemas.TRANSACTIONS_FEED], ["1"], ["1"]])
    )
    job = loads.landing_transactions_stream(
        warehouse, Landing(spark, str(file_path.parent))
    )
    with pytest.raises(StreamingQueryException):
        replace(job, after_commit=interrupt).catch_up()
    job.catch_up()
    assert_same_rows(
        warehouse.read(tables.FILE_ATTEMPTS).select(*OUTCOME_COLUMNS), [(None, 2, 1)]
    )
    assert not file_path.exists()


def test_new_blacklist_entry_reads_only_affected_card_partition(
    spark, tmp_path, inbox, monkeypatch
):
    warehouse = scratch_warehouse(
        Dataset(spark, write_dataset(tmp_path, SMALL_BANK_TABLES))
    )
    blacklist_schema = schemas.staged(schemas.BLACKLIST_FEED)
    blacklist_source = ManualStreamSource(spark, tmp_path / "bans", blacklist_schema)
    job = alerts.ban_alerts(warehouse, inbox.stream, blacklist_source.stream)
    inbox.deliver(
        *[
            make_transaction(card, at("10:00"), card)
            for card, _ in SMALL_BANK_TABLES["stg_cards"]
        ]
    )
    job.catch_up()

    original_read, recorded_dfs = Version.read, []

    def record_read(version, table, parts=None):
        if table is tables.WATCHED_OPERATIONS:
            recorded_dfs.append(original_read(version, table, parts))
        return original_read(version, table, parts)

    monkeypatch.setattr(Version, "read", record_read)
    blacklist_source.deliver((1, BASE_DATE, "2021-03-01", "0002"))
    job.catch_up()
    assert_same_rows(
        warehouse.read(tables.BAN_ALERTS).select("trans_id"), [("expired",)]
    )
    assert [len(df.inputFiles()) for df in recorded_dfs] == [1]


@pytest.mark.parametrize(("dataset", "deliveries"), [("bank_dir", 1), ("messy_dir", 3)])
def test_deduplication_keeps_first_row_by_arrival_order(
    request, spark, dataset, deliveries
):
    data_dir = request.getfixturevalue(dataset)
    reference = ReferenceIngest(
        data_dir, "data_format <> 'xlsx'", "modified_at, file_name, folder"
    )
    dedup_sql = f"""
        SELECT * EXCLUDE (file_date, reject_reason)
        FROM {sql.CONFORMED_TRANSACTIONS} ANTI JOIN dwh_transactions USING (trans_id)
        WHERE reject_reason IS NULL QUALIFY row_id = min(row_id) OVER (PARTITION BY trans_id)
    """
    assert_same_rows(
        streams.stream_landing_transactions(spark, data_dir, deliveries),
        [
            (*row, *reference.origins[row_id])
            for row_id, *row in reference.database.sql(dedup_sql).fetchall()
        ],
    )
