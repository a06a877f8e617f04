"""End-to-end CLI tests, from an empty warehouse directory to the fraud report."""

from __future__ import annotations

import pytest

from cardsieve import schemas
from cardsieve.cli import main
from tests.support.compare import assert_same_rows
from tests.support.datasets import write_dataset
from tests.support.feed_files import delimited, workbook
from tests.support.rows import (
    BASE_DATE,
    SMALL_BANK_TABLES,
    at,
    make_transaction,
    version,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(name: str, *options) -> str:
        main(
            [name, "--warehouse", str(tmp_path / "warehouse"), *map(str, options)],
            spark,
        )
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("steps", [("--wave-ends", "2021-02-28"), ("--by-date",)])
def test_initial_daily_run_ingests_files_and_builds_report(run, tmp_path, steps):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    transactions = [
        schemas.FEED_FIELDS[schemas.TRANSACTIONS_FEED],
        ("1", "2021-03-01 10:00:00", "1,5", "good", "PAYMENT", "SUCCESS", "a"),
        ("2", "2021-03-01 10:30:00", "2,5", "good", "PAYMENT", "SUCCESS", "b"),
        ("3", "2021-03-01 11:00:00", "3,5", "expired", "PAYMENT", "SUCCESS", "b"),
    ]
    terminals = [version("a", "Alder")[:4], version("b", "Birch")[:4]]
    contents = {
        "transactions_01032021.txt": delimited(transactions),
        "terminals_01032021.xlsx": workbook(
            [schemas.FEED_FIELDS["terminals"], *terminals]
        ),
        "passport_blacklist_01032021.xlsx": workbook(
            [("date", "passport"), (44256, "0002")]
        ),
        "transactions_30022021.txt": b"",
    }
    for name, content in contents.items():
        (landing_dir / name).write_bytes(content)

    seeds_dir = write_dataset(tmp_path / "seeds", SMALL_BANK_TABLES)
    assert run(
        "daily", "--landing", landing_dir, "--seeds", seeds_dir, *steps
    ).splitlines() == [
        "Files handled: 4",
        "  bad_date: /transactions_30022021.txt",
        "Report rebuilt from 2021-03-01 00:00:00 up to 2021-03-02 00:00:00",
    ]
    output = run("sql", "SELECT concat(fio, ': ', event_type) FROM REP_FRAUD")
    assert "Ash Ann: city" in output and "Elm Ed E.: passport" in output
    assert [path.name for path in landing_dir.iterdir()] == ["archive"]


def test_commands_run_on_attached_export(spark, run, tmp_path):
    rows = [
        make_transaction("1", at("10:00")),
        make_transaction("2", at("11:30"), terminal="birch"),
    ]
    export_dir = write_dataset(
        tmp_path / "export", {"dwh_transactions": rows, **SMALL_BANK_TABLES}
    )
    incoming_dir = write_dataset(
        tmp_path / "delivery",
        {"txn_feed": [(1, BASE_DATE, "3", "2021-03-01 10:15:00")]},
    )
    run("attach", "--dataset", export_dir)
    assert "dwh_fact_transactions" in run("setup")
    assert run("refresh") == "Report days rebuilt: 0\n"
    assert run("backlog", "--dataset", export_dir) == "Days worked off: 0\n"
    run("update", "--dataset", export_dir)
    assert run("repair", "--dataset", export_dir) == "Terminal versions: 3\n"
    assert "|2021-03-01|2 " in run("compact")
    assert "|2021-03-01|2 " in run("maintain", "--dataset", export_dir)
    assert "|2021-03-01|hour|1|0|0.5|" in run(
        "drift", "--dataset", incoming_dir
    ).replace(" ", "")
    run("report", "--city-minutes", "90")
    assert export_dir not in run("tidy")
    run("sql", "SELECT event_type FROM rep_fraud", "--output", tmp_path / "result")
    assert_same_rows(spark.read.parquet(str(tmp_path / "result")), [("city",)])


def test_rejects_missing_landing_directory(run, tmp_path):
    with pytest.raises(SystemExit):
        run("ingest", "--landing", tmp_path / "nowhere")
    assert not (tmp_path / "warehouse").exists()


def test_runs_predefined_query(spark, bank_dir, capsys):
    main(["query", "file_load_status", "--dataset", bank_dir], spark)
    assert "times_loaded" in capsys.readouterr().out
