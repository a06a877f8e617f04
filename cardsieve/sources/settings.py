"""Read and write the JSON settings file that specifies which report period to rebuild.

{"is_active": "1", "start_dt": "2021-03-01 00:00:00", "end_dt": "2021-03-04 00:00:00"}
"""

from __future__ import annotations

import json
import logging
import re
from datetime import datetime

from pyspark.sql import SparkSession

from cardsieve.functions.parsing import TIME_PATTERN, DATE_PATTERN
from cardsieve.period import Period
from cardsieve.storage import Location

log = logging.getLogger(__name__)


def read_period_setting(spark: SparkSession, path: str | None) -> Period | None:
    """Return the configured period, or None if the file is missing, inactive or malformed."""
    if path is None:
        return None
    file = Location(spark, path)
    if not file.is_file():
        log.warning("There is no settings file %s", path)
        return None
    try:
        setting = json.loads(file.read_bytes())
        if setting["is_active"] != "1":
            return None
        return Period(
            _parse_timestamp(setting["start_dt"]), _parse_timestamp(setting["end_dt"])
        )
    except (ValueError, KeyError, TypeError) as error:
        log.warning("Ignoring the broken settings file %s: %r", path, error)
        return None


def write_period_setting(spark: SparkSession, path: str, period: Period) -> None:
    """Create an active settings file for the period."""
    start, end = (
        timestamp.isoformat(" ", "seconds") for timestamp in (period.start, period.end)
    )
    Location(spark, path).publish(
        json.dumps({"is_active": "1", "start_dt": start, "end_dt": end})
    )


def _parse_timestamp(text: str) -> datetime:
    if not re.fullmatch(f"{DATE_PATTERN} {TIME_PATTERN}", text):
        raise ValueError(f"{text!r} is not written yyyy-MM-dd HH:mm:ss")
    return datetime.fromisoformat(text)
