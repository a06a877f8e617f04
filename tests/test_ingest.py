"""Tests for landing file ingestion and crash recovery against a brute-force reference."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest

from cardsieve import schemas
from cardsieve.operators import load_log
from cardsieve.plans import ingest as ingest_plan
from cardsieve.plans.ingest import ingest
from cardsieve.plans.steps import ingest_in_steps
from cardsieve.queries import common_sql as sql
from cardsieve.queries import files, reports, reports_sql
from cardsieve.queries.workspace import (
    RUN_TIME,
    create_scratch_landing,
    scratch_warehouse,
)
from cardsieve.scratch import materialize
from cardsieve.sources import tables
from cardsieve.sources.dataset import Dataset
from cardsieve.sources.landing import REPLACED_FOLDER, HASHED_NAME_PREFIX, Landing
from tests.support.brute_ingest import ReferenceIngest
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.failures import losing_shuffles
from tests.support.feed_files import delimited, workbook
from tests.support.rows import make_df


class SimulatedCrash(Exception):
    """Raised to simulate a crash during ingestion."""


def stop(*args, **options):
    raise SimulatedCrash


def assert_loaded(warehouse, landing, expected: ReferenceIngest) -> None:
    """Assert that each record is loaded once, no log entry is pending, and every file is archived."""
    transactions_df = warehouse.read(tables.TRANSACTIONS).select(*schemas.TRANSACTION)
    assert_matches_sql(
        transactions_df, expected.database, f"FROM {sql.loaded_transactions()}"
    )
    passports_df = warehouse.read(tables.BLACKLIST).select("passport_num")
    assert_matches_sql(
        passports_df, expected.database, f"FROM {sql.loaded_blacklist()}"
    )
    history_df = warehouse.read(tables.TERMINAL_HISTORY).distinct()
    assert_matches_sql(history_df, expected.database, f"FROM {sql.loaded_history()}")

    log_df = warehouse.read(tables.LOAD_LOG)
    assert log_df.where(load_log.is_waiting()).isEmpty()
    assert log_df.select("id").distinct().count() == log_df.count()
    landing_paths = Path(landing.root.removeprefix("file:")).rglob("*")
    backup_names = [path.name for path in landing_paths if ".backup" in path.name]
    preexisting_backups = expected.database.sql(
        "FROM landing_files WHERE file_name LIKE '%.backup%'"
    )
    assert len(backup_names) == len(expected.files) + len(
        preexisting_backups.fetchall()
    )


def test_ingest_matches_reference_and_rerun_is_noop(spark, messy_dir):
    dataset = Dataset(spark, messy_dir)
    expected = ReferenceIngest(messy_dir)
    warehouse = scratch_warehouse(dataset)
    landing = create_scratch_landing(dataset)

    assert_same_rows(ingest(warehouse, landing, RUN_TIME), expected.outcomes())
    errors_df = load_log.get_latest_run_errors(
        warehouse.read(tables.LOAD_LOG), RUN_TIME
    )
    assert_same_rows(
        errors_df.select("folder", "file_name", "error"),
        [outcome[:3] for outcome in expected.outcomes() if outcome[2]],
    )
    reasons_sql = f"SELECT row_id, reject_reason FROM {sql.CONFORMED_TRANSACTIONS}"
    assert_same_rows(
        warehouse.read(tables.QUARANTINE)
        .where("feed = 'transactions'")
        .select("folder", "file_name", "reason"),
        [
            (*expected.origins[row_id], reason)
            for row_id, reason in expected.database.sql(reasons_sql).fetchall()
            if reason
        ],
    )

    assert ingest(warehouse, landing, RUN_TIME + timedelta(hours=1)).isEmpty()
    assert_loaded(warehouse, landing, expected)


@pytest.mark.parametrize(
    "moment", ["while merging", "before logging", "while archiving"]
)
def test_interrupted_ingest_recovers_on_next_run(spark, messy_dir, monkeypatch, moment):
    dataset = Dataset(spark, messy_dir)
    warehouse = scratch_warehouse(dataset)
    landing = create_scratch_landing(dataset)
    original_merge = ingest_plan.merge_feeds
    original_archive = Landing.archive
    crash_patches = {
        "while merging": (
            ingest_plan,
            "merge_feeds",
            lambda *args: stop(original_merge(*args)),
        ),
        "before logging": (load_log, "close_entries", stop),
        "while archiving": (
            Landing,
            "archive",
            lambda self, processed_df: stop(
                original_archive(self, processed_df.where("folder < 'b'"))
            ),
        ),
    }
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(*crash_patches[moment])
        ingest(warehouse, landing, RUN_TIME)

    pending_df = (
        warehouse.read(tables.LOAD_LOG).where(load_log.is_waiting()).select("id")
    )
    assert pending_df.isEmpty() == (moment == "while archiving")

    ingest(warehouse, landing, restart_time := RUN_TIME + timedelta(hours=1))
    assert_loaded(warehouse, landing, ReferenceIngest(messy_dir))
    interrupted_df = warehouse.read(tables.LOAD_LOG).where(
        f"error = 'interrupted' AND processing_dt = '{restart_time}'"
    )
    assert_same_rows(interrupted_df.select("id"), pending_df)


@pytest.mark.parametrize("dataset", ["bank_dir", "empty_dir"])
def test_backlog_step_counts_match_reference(request, spark, dataset):
    data_dir = request.getfixturevalue(dataset)
    assert_same_rows(
        files.ingest_backlog_in_steps(spark, data_dir),
        ReferenceIngest(data_dir).steps(),
    )


def test_ingest_in_steps_resumes_from_failed_step(spark, messy_dir, monkeypatch):
    dataset = Dataset(spark, messy_dir)
    expected = ReferenceIngest(messy_dir)
    warehouse = scratch_warehouse(dataset)
    landing = create_scratch_landing(dataset)
    original_read, days_read = landing.read, []

    def fail_on_third_read(catalog, formats):
        days_read.append({file.file_date_computed for file in catalog.collect()})
        return stop() if len(days_read) == 3 else original_read(catalog, formats)

    monkeypatch.setattr(landing, "read", fail_on_third_read)
    with pytest.raises(SimulatedCrash):
        ingest_in_steps(warehouse, landing, RUN_TIME)
    steps = expected.steps()
    assert_same_rows(
        ingest_in_steps(warehouse, landing, RUN_TIME + timedelta(hours=1)), steps[2:]
    )
    assert days_read == [{day} for day, *_ in steps[:3] + steps[2:]]
    assert_loaded(warehouse, landing, expected)


def test_redelivered_files_are_archived_at_manifest_paths(spark, tmp_path, warehouse):
    office_dir = tmp_path / "landing" / "north"
    office_dir.mkdir(parents=True)
    for copy_no in (1, 2, 3):
        (office_dir / "transactions_30022021.txt").write_text(str(copy_no))
        ingest(
            warehouse,
            Landing(spark, str(office_dir.parent)),
            RUN_TIME + timedelta(hours=copy_no),
        )

    expected = {}
    for entry in load_log.build_archive_manifest(
        warehouse.read(tables.LOAD_LOG)
    ).collect():
        numbered_path = Path(entry.numbered_path)
        path = (
            numbered_path.parent / REPLACED_FOLDER / numbered_path.name
            if entry.overwritten
            else entry.archive_path
        )
        expected[office_dir.parent / path] = str(entry.copy_no)
    assert {
        path: path.read_text() for path in office_dir.rglob("trans*")
    } == expected and len(expected) == 3


def test_archive_is_idempotent_and_skips_files_modified_after_listing(spark, tmp_path):
    for name in ("same", "changed"):
        (tmp_path / name).write_text("first")
    landing = Landing(spark, str(tmp_path))
    listing_df = materialize(landing.list_files()).selectExpr("*", "NULL AS error")
    (tmp_path / "changed").write_text("second")
    assert [landing.archive(listing_df) for _ in range(2)] == [1, 0]
    assert sorted(path.name for path in tmp_path.rglob("*")) == [
        "archive",
        "changed",
        "same.backup",
    ]


@pytest.mark.parametrize("delivery", ["real folders", "packed"])
def test_ingest_handles_special_office_folder_names(
    spark, tmp_path, warehouse, delivery
):
    offices = [
        "_hq",
        ".x",
        "a b",
        "a%20b",
        "a:b",
        "[a]*",
        "archive",
        "Отделение " * 9,
        f"{HASHED_NAME_PREFIX}0",
    ]
    offices += ["a/b", "..", "Отделение " * 30] if delivery == "packed" else []
    header = schemas.FEED_FIELDS[schemas.TRANSACTIONS_FEED]
    feed_files = [
        (
            office,
            f"transactions_01032021.{extension}",
            serialize([header, [f"{office}.{extension}"]]),
        )
        for office in offices
        for extension, serialize in (("txt", delimited), ("xlsx", workbook))
    ]
    root = tmp_path / "landing"
    landing = Landing(spark, str(root))
    if delivery == "packed":
        long_name_files = [("_hq", 300 * "x" + suffix, b"") for suffix in "12"]
        landing.unpack(
            make_df(
                spark,
                {"folder": "string", "file_name": "string", "content": "binary"},
                feed_files + long_name_files,
            )
        )
        assert landing.list_files().count() == len(feed_files + long_name_files)
    else:
        for office, name, content in feed_files:
            (root / office).mkdir(parents=True, exist_ok=True)
            (root / office / name).write_bytes(content)

    outcomes_df = ingest(warehouse, landing, RUN_TIME).drop("archive_path")
    assert_same_rows(
        outcomes_df, [(office, name, None, 1, 1) for office, name, _ in feed_files]
    )
    loaded_df = warehouse.read(tables.TRANSACTIONS).select("folder", "trans_id")
    assert_same_rows(
        loaded_df,
        [(office, office + Path(name).suffix) for office, name, _ in feed_files],
    )
    assert warehouse.read(tables.QUARANTINE).isEmpty()
    assert len(list(root.rglob("*.backup"))) == len(feed_files)


def test_file_outcomes_match_reference_on_bank_dataset(spark, bank_dir):
    assert_same_rows(
        files.ingest_landing_files(spark, bank_dir),
        ReferenceIngest(bank_dir).outcomes(),
    )


@pytest.mark.parametrize(
    ("dataset", "session"),
    [("bank_dir", "spark"), ("messy_dir", "crowded"), ("empty_dir", "spark")],
)
def test_daily_run_matches_reference_sql(request, dataset, session):
    data_dir = request.getfixturevalue(dataset)
    spark = request.getfixturevalue(session)
    expected_sql = reports_sql.build_period_report_query(
        "2021-03-01", "2021-03-04", reports_sql.LOADED_HITS, sql.loaded_transactions()
    )
    assert_matches_sql(
        reports.daily_run(spark, data_dir),
        ReferenceIngest(data_dir).database,
        expected_sql,
    )


def test_daily_run_recovers_from_lost_shuffle_files(spark, messy_dir):
    expected_sql = reports_sql.build_period_report_query(
        "2021-03-01", "2021-03-04", reports_sql.LOADED_HITS, sql.loaded_transactions()
    )
    with losing_shuffles(spark):
        assert_matches_sql(
            reports.daily_run(spark, messy_dir),
            ReferenceIngest(messy_dir).database,
            expected_sql,
        )
