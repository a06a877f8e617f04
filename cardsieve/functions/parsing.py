"""Strict parsing of raw feed strings. Malformed values become null and never fail a job.

Spark's casts accept far more formats than the feeds allow ('1e3', '2021-3', a time zone suffix),
so each value is validated against a regex before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    regexp_replace,
    replace,
    trim,
    when,
)

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
AMOUNT_PATTERN = r"[+-]?[0-9]+(?:[,.][0-9]+)?"


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the pattern. Avoids `$`, which allows a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_blank(column: str) -> Column:
    """Return whether the value is null, empty or only spaces."""
    return coalesce(trim(column), lit("")) == ""


def parse_time(column: str) -> Column:
    """Parse a timestamp in yyyy-MM-dd HH:mm:ss format."""
    text = trim(column)
    return when(
        matches(text, f"{DATE_PATTERN} {TIME_PATTERN}"), text.try_cast("timestamp_ntz")
    )


def parse_day(column: str) -> Column:
    """Parse a date in yyyy-MM-dd format. A valid time component is allowed and discarded."""
    text = trim(column)
    return when(
        matches(text, f"{DATE_PATTERN}(?: {TIME_PATTERN})?"), text.try_cast("date")
    )


def parse_amount(column: str) -> Column:
    """Parse an amount with a decimal comma or point, rounding to cents (half away from zero)."""
    text = trim(column)
    normalized = replace(text, lit(","), lit("."))
    return when(matches(text, AMOUNT_PATTERN), normalized.try_cast("decimal(14,2)"))


def parse_file_date(column: str) -> Column:
    """Parse a date in the DDMMYYYY format used in feed file names."""
    text = regexp_replace(column, r"\A(..)(..)(....)\z", "$3-$2-$1")
    return when(
        (length(column) == 8) & matches(text, DATE_PATTERN), text.try_cast("date")
    )
