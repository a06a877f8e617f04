"""Predict which accounts will trigger the city-change or amount-probing rule in the next week."""

from __future__ import annotations

from bisect import bisect_left
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    create_map,
    datediff,
    explode,
    expr,
    lit,
    when,
)

from cardsieve.functions.payments import WITHDRAW, is_night, is_rejected
from cardsieve.functions.times import day_of
from cardsieve.models.classifier import Classifier, EvaluationMetrics
from cardsieve.operators.keyed import collect_distinct_days
from cardsieve.operators.linking import BankTables
from cardsieve.operators.rules import flag_operations
from cardsieve.scratch import materialize

# Counts are normalized per observed week because training uses a shorter history than scoring.
# Ratios are smoothed by adding 5 to the denominator, limiting the influence of a single operation.
FEATURES = {
    "activity": "log1p(past_operations / weeks)",
    "had_hit": "double(hit_days > 0)",
    "hit_frequency": "log1p(hit_days / weeks)",
    "reject_share": "rejects / (past_operations + 5)",
    "night_share": "at_night / (past_operations + 5)",
    "withdraw_share": "withdrawals / (past_operations + 5)",
}


def account_risk(
    bank: BankTables,
    cut: date,
    model_folder: str,
    horizon: timedelta = timedelta(days=7),
) -> DataFrame:
    """Return the risk score and observed label for each account active before the cutoff date `cut`.

    The model is trained with a cutoff one horizon earlier, so no data on or after `cut` leaks into
    the scores. It is saved to `model_folder` with evaluation metrics for the horizon starting at `cut`.
    """
    spark = bank.transactions.sparkSession
    daily_stats = (
        flag_operations(bank, ["oper_type", "oper_result"], documents=False)
        .where("account IS NOT NULL")
        .groupBy("account", day_of("trans_date").alias("day"))
        .agg(
            count("*").alias("past_operations"),
            bool_or("flagged").cast("int").alias("hit_days"),
            count_if(is_rejected()).alias("rejects"),
            count_if(is_night()).alias("at_night"),
            count_if(col("oper_type") == WITHDRAW).alias("withdrawals"),
        )
    )
    observed_days = collect_distinct_days(bank.transactions, day_of("trans_date"))
    examples = materialize(
        _build_examples(daily_stats, [cut - horizon, cut], horizon, observed_days)
    )

    Classifier.fit(examples.where(col("cut") < cut), list(FEATURES)).save(
        spark, model_folder
    )
    score = Classifier.load(spark, model_folder).score()
    scored = examples.where(col("cut") == cut).select(
        "account", "past_operations", "label", score.alias("score")
    )
    EvaluationMetrics.measure(scored).report(spark, model_folder)
    return scored


def _build_examples(
    days: DataFrame, cutoffs: list[date], horizon: timedelta, observed_days: list[date]
) -> DataFrame:
    """Build one example per cutoff and account, with features from prior days and a label from the horizon."""
    day_offset = datediff("day", "cut")
    count_columns = [name for name in days.columns if name not in ("account", "day")]
    weeks_by_cutoff = create_map(
        *[lit(x) for cut in cutoffs for x in (cut, bisect_left(observed_days, cut) / 7)]
    )
    return (
        days.withColumn("cut", explode(lit(cutoffs)))
        .where(day_offset < horizon.days)
        .groupBy("cut", "account")
        .agg(
            *[
                F.sum(when(day_offset < 0, col(name))).alias(name)
                for name in count_columns
            ],
            F.max(when(day_offset >= 0, col("hit_days")).otherwise(0)).alias("label"),
        )
        .where("past_operations > 0")
        .withColumn("weeks", weeks_by_cutoff[col("cut")])
        .withColumns({name: expr(formula) for name, formula in FEATURES.items()})
    )
