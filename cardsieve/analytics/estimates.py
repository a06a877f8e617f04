"""Approximate metrics from mergeable sketches, in place of exact aggregations that need all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from cardsieve.functions.payments import is_rejected
from cardsieve.functions.times import day_of
from cardsieve.operators.linking import operations, with_cities
from cardsieve.scratch import materialize

# 2^14 registers: at most 16 kB per sketch, for a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_card_sketches(
    transactions: DataFrame, terminal_history: DataFrame
) -> DataFrame:
    """Count transactions and build a HyperLogLog sketch of card numbers per city and day."""
    card_transactions = operations(
        transactions.where("card_num IS NOT NULL"), "card_num", "terminal"
    )
    return (
        with_cities(card_transactions, terminal_history)
        .rows.where("terminal_city IS NOT NULL")
        .groupBy(
            col("terminal_city").alias("city"), day_of("trans_date").alias("trans_day")
        )
        .agg(
            count("*").alias("operations"),
            hll_sketch_agg("card_num", SKETCH_BITS).alias("cards"),
        )
    )


def estimate_active_cards(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cards per city and day, plus a total per city with a null `trans_day`."""
    return sketches.groupingSets(
        [["city", "trans_day"], ["city"]], "city", "trans_day"
    ).agg(
        F.sum("operations").alias("operations"),
        hll_sketch_estimate(hll_union_agg("cards")).alias("approx_cards"),
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate amount quantiles per day, operation type and result, without interpolation."""
    group_keys = ("trans_day", "oper_type", "oper_result")
    estimates = percentile_approx("amt", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        operations(
            transactions.where("amt IS NOT NULL"), "oper_type", "oper_result", "amt"
        )
        .rows.withColumn("trans_day", day_of("trans_date"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("operations"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
            F.max("amt").alias("max_amt"),
        )
    )


def find_rejection_heavy_hitters(
    transactions: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Find cards and terminals that account for at least `min_share` of all rejections.

    The counts are exact. Deduplication already shuffles the rejections, and the partial counts
    that follow are smaller than that shuffle, so a sketch would save nothing.
    """
    counts = materialize(
        operations(transactions.where(is_rejected()), "card_num", "terminal")
        .rows.selectExpr(
            "stack(2, 'card', card_num, 'terminal', terminal) AS (kind, key_value)"
        )
        .groupBy("kind", "key_value")
        .agg(count("*").alias("approx_rejects"))
    )
    total_rejects = counts.where("kind = 'card'").agg(F.sum("approx_rejects")).scalar()
    return counts.withColumn("total_rejects", total_rejects).where(
        col("key_value").isNotNull()
        & (col("approx_rejects") >= min_share * col("total_rejects"))
    )
