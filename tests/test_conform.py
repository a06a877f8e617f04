"""Tests for parsing and validating raw feed values and file names, including malformed input."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from cardsieve import schemas
from cardsieve.functions import parsing
from cardsieve.operators.conform import conform_transactions
from cardsieve.operators.file_catalog import build_file_catalog, validate_files
from tests.support.compare import assert_same_rows
from tests.support.rows import BASE_DATE, at, make_df, staged, version

AMOUNT_CASES = {
    "1,5": Decimal("1.50"),
    " +007.25 ": Decimal("7.25"),
    "12,345": Decimal("12.35"),
    "-0,005": Decimal("-0.01"),
    "999999999999,994": Decimal("999999999999.99"),
    "0" * 60 + "1,00" + "4" + "9" * 60: Decimal("1.00"),
    **dict.fromkeys(
        ["999999999999,995", "9" * 60, "1e3", "1 000", ",5", "5,", "1\n", "٣", "NaN"]
    ),
}
TIMESTAMP_CASES = {
    " 2021-03-01 10:00:00 ": at("10:00"),
    "2018-11-04 00:30:00": datetime(2018, 11, 4, 0, 30),
    "0001-01-01 00:00:00": datetime.min,
    **dict.fromkeys(
        ["2021-02-29 10:00:00", "2021-03-01 24:00:00", "2021-03-01 10:00:60"]
    ),
    **dict.fromkeys(
        ["2021-03-01", "2021-3-1 10:00:00", "2021-03-01T10:00:00", "now", "", None]
    ),
}
DATE_CASES = {
    "2021-03-01": BASE_DATE,
    "2021-03-01 23:59:59": BASE_DATE,
    **dict.fromkeys(["2021-03-01 25:00:00", "2021-03", "0000-01-01", "01.03.2021"]),
}
FILE_DATE_CASES = {
    "29022024": date(2024, 2, 29),
    "10101582": date(1582, 10, 10),
    **dict.fromkeys(["29022021", "00032021", "01132021", "01010000", "2021-03-01"]),
}


@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (parsing.parse_amount, AMOUNT_CASES),
        (parsing.parse_time, TIMESTAMP_CASES),
        (parsing.parse_day, DATE_CASES),
        (parsing.parse_file_date, FILE_DATE_CASES),
    ],
)
def test_parsing(spark, parse, cases):
    input_df = make_df(spark, {"text": "string"}, [(text,) for text in cases])
    assert_same_rows(input_df.select("text", parse("text")), cases.items())


def test_reject_reason_reports_first_error_and_allows_missing_values(spark):
    cases = {
        (" ", "x", "x"): "no_id",
        ("1", "x", "x"): "bad_date",
        ("2", " ", "x"): "bad_amount",
        (" 007", None, ""): None,
    }
    raw_df = staged(
        spark, schemas.TRANSACTIONS_FEED, [(BASE_DATE, *row) for row in cases]
    )
    assert_same_rows(
        conform_transactions(raw_df).select("trans_id", "reject_reason"),
        [(row[0], reason) for row, reason in cases.items()],
    )


def test_file_names_require_full_match_and_valid_date(spark):
    expected_errors = {
        "transactions_04032021.txt": None,
        "transactions_01012020.xlsx": None,
        "terminals_02032021.csv": None,
        "terminals_01032021.xlsx": "stale",
        "terminals_05032021.xlsx": "future_date",
        "passport_blacklist_31022021.xlsx": "bad_date",
    }
    ignored_names = [
        f"terminals_02032021.{extension}"
        for extension in ("pdf", "CSV", "csv\n", "csv.backup")
    ]
    files_df = make_df(
        spark,
        {"file_name": "string"},
        [(name,) for name in [*expected_errors, *ignored_names]],
    )
    history_df = make_df(
        spark, schemas.TERMINAL_VERSION, [version("t", "Alder", at("00:00"))]
    )
    validated_df = validate_files(
        build_file_catalog(files_df), history_df, at("06:00", 4)
    )
    assert_same_rows(validated_df.select("file_name", "error"), expected_errors.items())
