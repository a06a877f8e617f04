"""Per-account anomaly scoring, to detect fraud that the rules do not cover.

Each operation is compared with the account's other operations. Amount, hour and location each
contribute a log-likelihood ratio of the account's typical value to the observed one, and the
score is their sum. Accounts with few operations have no established baseline and score low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    get,
    hour,
    lit,
    log,
    nullif,
    sqrt,
    struct,
    when,
)

from cardsieve.functions.payments import log_amount
from cardsieve.operators.facts import Facts
from cardsieve.operators.joins import join_summary
from cardsieve.operators.linking import BankTables
from cardsieve.operators.rules import flag_operations
from cardsieve.scratch import materialize

HOUR_BANDS = 8

# Prior variance of an account's log amounts, and the weight of that prior as a number of
# pseudo-observations.
PRIOR_VARIANCE = 1.5
PRIOR_OPERATIONS = 4


def score_anomalies(bank: BankTables) -> DataFrame:
    """Score each operation that has an account; `rule_hit` marks those flagged by a sequence rule."""
    operations_df = materialize(
        flag_operations(bank, ["amt", "terminal_city"], documents=False)
        .where("account IS NOT NULL")
        .selectExpr(
            "trans_id",
            "trans_date",
            "account",
            "amt",
            "terminal_city AS city",
            "flagged AS rule_hit",
        )
    )
    features_df = operations_df.withColumns(
        {
            "size": log_amount(),
            "band": (hour("trans_date") * HOUR_BANDS / 24).cast("int"),
            "place": struct("city"),
        }
    )
    account_stats_df = features_df.groupBy("account").agg(
        count("size").alias("sizes"),
        F.sum("size").alias("size_sum"),
        F.sum(col("size") ** 2).alias("size_squares"),
        array(*[count_if(col("band") == band) for band in range(HOUR_BANDS)]).alias(
            "bands"
        ),
        count("city").alias("placed"),
    )
    city_counts_df = features_df.groupBy("account", "place").agg(
        count("city").alias("here")
    )

    z = _amount_z_score()
    score_terms = {
        "amount_surprise": coalesce(z * z / 2, lit(0.0)),
        "hour_surprise": _surprise(get("bands", col("band")), array_max("bands")),
        "place_surprise": when(
            col("here") > 0, _surprise(col("here"), col("placed"))
        ).otherwise(0.0),
    }
    return (
        Facts(features_df)
        .join(
            join_summary(city_counts_df, account_stats_df, "account"),
            ["account", "place"],
        )
        .rows.withColumns(score_terms)
        .select(
            *operations_df.columns,
            *score_terms,
            sum(map(col, score_terms)).alias("score"),
        )
    )


def _amount_z_score() -> Column:
    """Return the leave-one-out z-score of the log amount, allowing for uncertainty in the mean."""
    other_count = nullif(col("sizes") - 1, lit(0))
    mean = (col("size_sum") - col("size")) / other_count
    sum_sq_dev = col("size_squares") - col("size") ** 2 - other_count * mean**2
    variance = (sum_sq_dev + PRIOR_OPERATIONS * PRIOR_VARIANCE) / (
        other_count - 1 + PRIOR_OPERATIONS
    )
    return (col("size") - mean) / sqrt(variance * (1 + 1 / other_count))


def _surprise(observed_count: Column, baseline_count: Column) -> Column:
    """Return the log ratio of two counts. Counting the operation itself acts as add-one smoothing."""
    return log(baseline_count / observed_count)
