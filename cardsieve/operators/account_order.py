"""Lookbacks over each account's operations, ordered by timestamp and then id."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, expr, lag, lit, struct, when

from cardsieve.functions.payments import is_approved, is_debit, is_rejected
from cardsieve.functions.times import is_within_interval
from cardsieve.operators.facts import Facts
from cardsieve.operators.sequences import Lookback, Sequences, lag_non_null

OPERATION_ORDER = ("trans_date", "trans_id")

# Columns required by `previous_location_lookback`.
LOCATION_COLUMNS = ("has_version", "terminal_city")

# Debit result codes, so the sort handles one byte instead of two string columns.
UNDECIDED, REJECTED, APPROVED = 0, 1, 2

MIN_AMOUNT_SENTINEL = "-1000000000000.00"


def debit_result() -> Column:
    """Return the result code that chain detection uses alongside `amt`; null for non-debits."""
    result = (
        when(is_rejected(), REJECTED).when(is_approved(), APPROVED).otherwise(UNDECIDED)
    )
    return when(is_debit(), result).cast("tinyint").alias("debit_result")


def previous_location_lookback(*columns: str) -> Lookback:
    """Define the `place_1` lookback: time and city of the previous operation with a terminal version."""
    location = struct("trans_date", "terminal_city", *columns)
    return Lookback("place", when(col("has_version"), location))


def is_different_city() -> Column:
    return expr("terminal_city != place_1.terminal_city")


def is_city_change(window: timedelta) -> Column:
    return is_different_city() & is_within_interval(
        "place_1.trans_date", "trans_date", window
    )


def is_probe_chain_end(chain: int) -> Column:
    """Check if an approved debit ends a run of `chain` decreasing amounts whose other debits were rejected."""
    conditions = [f"attempt_{offset}.descends" for offset in range(1, chain - 1)]
    return expr(" AND ".join([f"debit_result = {APPROVED}", "descends", *conditions]))


def is_probing(window: timedelta, chain: int) -> Column:
    return is_probe_chain_end(chain) & is_within_interval(
        f"attempt_{chain - 1}.trans_date", "trans_date", window
    )


def with_predecessors(
    facts: Facts,
    location_lookback: Lookback | None = None,
    chain: int | None = None,
    flags: Mapping[str, Column] | None = None,
    keep: Column | bool = False,
) -> DataFrame:
    """Return the deduplicated operations that match `keep` or may belong to a chain, using one sort.

    Given a `chain` length, `descends` marks a debit smaller than the rejected debit just before it,
    and `attempt_1`, `attempt_2` and so on hold the preceding rejected debits. These are computed in
    a second window pass over the few rows left after filtering. `flags` are columns added before
    the filter, and like `keep` they may reference `place_1`.

    Duplicate transactions are adjacent after the sort and are dropped there. Deduplication takes a
    separate shuffle only if one id has enough duplicates to overload a task.
    """
    if facts.hot_keys("trans_id"):
        facts = facts.transform(lambda df: df.distinct())
    lookbacks, flags, keep = (
        [location_lookback] if location_lookback else [],
        dict(flags or {}),
        lit(keep),
    )
    rejected_sql = f"debit_result = {REJECTED}"
    if chain:
        ceiling_sql = f"nvl(if({rejected_sql}, amt, NULL), {MIN_AMOUNT_SENTINEL})"
        lookbacks.append(
            Lookback(
                "ceiling", expr(f"nvl2(debit_result, {ceiling_sql}, NULL)"), chain - 1
            )
        )
        flags["descends"] = expr(
            "(debit_result IS NOT NULL AND amt < ceiling_1) IS TRUE"
        )
        keep |= expr(f"descends OR {rejected_sql}")

    def apply_lookbacks(df: DataFrame, window: WindowSpec) -> DataFrame:
        lag_cols = {
            f"{lookback.name}_1": lag_non_null(lookback.name, 1, window)
            for lookback in lookbacks
        }
        df = (
            df.withColumns(lag_cols | {"previous_id": lag("trans_id").over(window)})
            .withColumns(flags)
            .where(expr("NOT (trans_id <=> previous_id)") & keep)
        )
        if not chain:
            return df
        attempt = when(expr(rejected_sql), struct(*OPERATION_ORDER, "amt", "descends"))
        attempts = {
            f"attempt_{offset}": lag_non_null("attempt", offset, window)
            for offset in range(1, chain)
        }
        return df.withColumn("attempt", attempt).withColumns(attempts)

    return Sequences(facts, ["account"], OPERATION_ORDER).windowed(
        apply_lookbacks, lookbacks
    )
