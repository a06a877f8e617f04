"""Tests for reading the period setting and resolving the period that a run rebuilds."""

from __future__ import annotations

from datetime import date

import pytest

from cardsieve.period import Period, resolve_period
from cardsieve.sources.settings import read_period_setting, write_period_setting
from tests.support.rows import at

LAST_DAY = Period(at("00:00", 3), at("00:00", 4))


@pytest.mark.parametrize(
    ("wanted", "chosen"),
    [
        (None, LAST_DAY),
        (Period(at("12:00"), at("12:00", 2)), Period(at("12:00"), at("12:00", 2))),
        (Period(at("12:00"), at("00:00", 9)), Period(at("12:00"), LAST_DAY.end)),
        (
            Period(at("00:00", 3), at("12:00", 3)),
            Period(at("00:00", 3), at("12:00", 3)),
        ),
        (Period(at("00:00:01", 3), at("12:00", 3)), LAST_DAY),
        (Period(at("12:00"), at("12:00")), LAST_DAY),
    ],
)
def test_resolve_period(wanted, chosen):
    assert resolve_period(wanted, date(2021, 3, 3)) == chosen


def test_period_end_is_exclusive():
    days = [f"2021-03-0{day}" for day in range(1, 5)]
    assert [
        day for day in days if day in Period(at("23:00", 2), at("00:00", 4))
    ] == days[1:3]
    assert "undated" not in LAST_DAY


def test_period_setting_round_trip(spark, tmp_path):
    path = str(tmp_path / "period.json")
    assert read_period_setting(spark, path) is None
    write_period_setting(spark, path, LAST_DAY)
    assert read_period_setting(spark, path) == LAST_DAY


@pytest.mark.parametrize(
    "content",
    [
        b'{"is_active": "0", "start_dt": "2021-03-01 00:00:00", "end_dt": "2021-03-04 00:00:00"}',
        b'{"is_active": "1", "start_dt": "2021-03-01", "end_dt": "2021-03-04"}',
        b'{"is_active": "1", "start_dt": 1, "end_dt": null}',
        b'{"is_active": "1"}',
        b"[]",
        b"\xff{",
        b"",
    ],
)
def test_inactive_or_malformed_setting_is_ignored(spark, tmp_path, content):
    path = tmp_path / "period.json"
    path.write_bytes(content)
    assert read_period_setting(spark, str(path)) is None
