"""Factories for small test rows and DataFrames. All people and numbers are fictitious."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from cardsieve import schemas
from cardsieve.functions.times import OPEN_END
from cardsieve.operators.conform import from_staging
from cardsieve.operators.linking import BankTables
from cardsieve.sources.dataset import TABLE_COLUMNS
from tests.support.datasets import make_arrow_table

BASE_DATE = date(2021, 3, 1)


def at(time_of_day: str, day: int = 1) -> datetime:
    """Return the timestamp for the given time and day in March 2021."""
    return datetime.fromisoformat(f"2021-03-{day:02d} {time_of_day}")


def make_transaction(
    trans_id: str,
    time: datetime | None,
    card: str | None = "good",
    terminal: str | None = "alder",
    amount: int | None = 10,
    result: str | None = "SUCCESS",
    kind: str | None = "PAYMENT",
) -> tuple:
    return (
        trans_id,
        time,
        card,
        kind,
        None if amount is None else Decimal(amount),
        result,
        terminal,
    )


def version(
    terminal: str,
    city: str | None,
    start: datetime = datetime(2021, 1, 1),
    end: datetime = OPEN_END,
    deleted: int = 0,
) -> tuple:
    return terminal, "POS", city, "1 Main Street", start, end, deleted


# Each card is named after its holder's status on 2 March; the two "good" cards share an account.
SMALL_BANK_TABLES = {
    "stg_cards": [
        ("good", "a1"),
        ("good too", "a1"),
        ("expired", "a2"),
        ("banned", "a3"),
        ("ended", "a4"),
        ("ownerless", "a5"),
        ("loose", None),
    ],
    "stg_accounts": [
        ("a1", None, "c1"),
        ("a2", None, "c2"),
        ("a3", None, "c3"),
        ("a4", BASE_DATE, "c1"),
        ("a5", BASE_DATE, "unknown"),
    ],
    "stg_clients": [
        ("c1", "Ash", "Ann", None, None, "0001", None, "+0 1"),
        ("c2", "Elm", "Ed", "E.", None, "0002", BASE_DATE, "+0 2"),
        ("c3", None, None, None, None, "0003", BASE_DATE, None),
    ],
    "dwh_blacklist": [
        ("0003", date(2021, 4, 2)),
        ("0003", date(2021, 4, 1)),
        (None, None),
    ],
    "dwh_terminals_hist": [
        version("alder", "Alder"),
        version("birch", "Birch"),
        version("nowhere", None),
        version("removed", "Cedar", deleted=1),
    ],
}


def make_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Sequence[Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(columns, rows), schemas.to_ddl(columns)
    )


def staged(spark: SparkSession, feed: str, rows: Sequence[Sequence]) -> DataFrame:
    """Build a staged feed from (file_date, *fields) rows, assigning sequential row IDs."""
    numbered_rows = [(row_id, *row) for row_id, row in enumerate(rows, start=1)]
    return from_staging(make_df(spark, schemas.staged(feed), numbered_rows))


def make_small_bank(spark: SparkSession, transactions: Sequence[tuple]) -> BankTables:
    rows_by_table = {"dwh_transactions": transactions, **SMALL_BANK_TABLES}
    return BankTables(
        *[
            make_df(spark, TABLE_COLUMNS[name], rows)
            for name, rows in rows_by_table.items()
        ]
    )
