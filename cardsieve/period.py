"""The time range covered by a report run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

from cardsieve.functions.times import moment


@dataclass(frozen=True)
class Period:
    """A time range from `start` (inclusive) to `end` (exclusive)."""

    start: datetime
    end: datetime

    @classmethod
    def of_day(cls, day: date) -> Period:
        start = datetime.combine(day, time.min)
        return cls(start, start + min(timedelta(days=1), datetime.max - start))

    def holds(self, column: str) -> Column:
        return (col(column) >= moment(self.start)) & (col(column) < moment(self.end))

    def with_lookback(self, lookback: timedelta) -> Period:
        return Period(self.start - min(lookback, self.start - datetime.min), self.end)

    def __contains__(self, day: str) -> bool:
        """Return whether the given day (yyyy-MM-dd) overlaps the period."""
        last_day = (self.end - timedelta(microseconds=1)).date()
        return self.start.date().isoformat() <= day <= last_day.isoformat()


def is_valid_period(configured_period: Period | None, last_day: date) -> bool:
    """Return whether the period is non-empty and starts no later than 00:00 on `last_day`."""
    return (
        configured_period is not None
        and configured_period.start < configured_period.end
        and configured_period.start <= Period.of_day(last_day).start
    )


def resolve_period(configured_period: Period | None, last_day: date) -> Period:
    """Return the configured period, capped at the end of the last transaction day.

    Fall back to that day alone if the period is missing or invalid.
    """
    default_period = Period.of_day(last_day)
    if not is_valid_period(configured_period, last_day):
        return default_period
    return Period(
        configured_period.start, min(configured_period.end, default_period.end)
    )
