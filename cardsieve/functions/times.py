"""Date and time arithmetic on timezone-naive timestamps.

Spark's `date_trunc`, `date_format` and `unix_timestamp` use the session time zone and would shift
timestamps around DST transitions. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, floor, substring_index

# Sentinel end timestamp for the current version of a record.
OPEN_END = datetime(2999, 12, 31, 23, 59, 59)

SECOND = timedelta(seconds=1)
MICROSECOND = timedelta(microseconds=1)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def moment(value: datetime) -> Column:
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def interval(duration: timedelta) -> Column:
    seconds, remainder = divmod(duration, SECOND)
    return expr(f"INTERVAL '{seconds}.{remainder.microseconds:06d}' SECOND")


def day_array(days: Sequence[date]) -> Column:
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return expr(f"CAST(array({date_literals}) AS array<date>)")


def day_of(time: Column | str) -> Column:
    return _to_column(time).cast("date")


def midnight(day: Column | str) -> Column:
    return _to_column(day).cast("timestamp_ntz")


def format_timestamp(time: Column | str) -> Column:
    """Format the timestamp as yyyy-MM-dd HH:mm:ss."""
    return substring_index(_to_column(time).cast("string"), ".", 1)


def truncate_to_second(time: Column | str) -> Column:
    return format_timestamp(time).cast("timestamp_ntz")


def is_within_interval(
    start: Column | str, end: Column | str, max_duration: timedelta
) -> Column:
    """Return whether `end` is at most `max_duration` after `start`, with microsecond precision."""
    return _to_column(end) - _to_column(start) <= interval(max_duration)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (_to_column(end) - _to_column(start)).cast("bigint")


def time_bucket(time: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return floor(seconds_between(moment(datetime.min), time) / -(-width // SECOND))


def version_end(next_start: Column | str) -> Column:
    """Return a version's inclusive end: one second before `next_start`, or `OPEN_END` if that is null."""
    return coalesce(_to_column(next_start) - interval(SECOND), moment(OPEN_END))
