"""Rejection probability model, used to identify operations with unexpected results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, log, log1p

from cardsieve.functions.payments import (
    DEPOSIT,
    WITHDRAW,
    is_approved,
    is_night,
    is_rejected,
    log_amount,
)
from cardsieve.functions.times import moment
from cardsieve.models.classifier import Classifier, EvaluationMetrics
from cardsieve.operators.facts import Facts
from cardsieve.operators.linking import BankTables, operations
from cardsieve.scratch import materialize


def rejection_scores(bank: BankTables, cut: datetime, model_folder: str) -> DataFrame:
    """Train on approved and rejected operations before `cut`, and score those at or after it.

    The model and its holdout metrics are saved in `model_folder`.
    """
    spark = bank.transactions.sparkSession
    decided_df = bank.transactions.where(is_approved() | is_rejected())
    labeled_df = materialize(
        operations(
            decided_df, "card_num", "oper_type", "oper_result", "amt", cards=bank.cards
        ).rows.select(
            "trans_id",
            "trans_date",
            "account",
            "oper_type",
            is_night().alias("at_night"),
            log_amount().alias("size"),
            is_rejected().cast("int").alias("label"),
            (col("trans_date") < moment(cut)).alias("is_past"),
        )
    )
    account_stats_df = materialize(
        labeled_df.where("is_past AND account IS NOT NULL")
        .groupBy("account")
        .agg(
            count("*").alias("past"),
            F.sum("label").alias("past_rejects"),
            avg("size").alias("usual_size"),
        )
    )
    features = {
        name: coalesce(value.cast("double"), lit(0.0))
        for name, value in _build_features().items()
    }
    examples_df = (
        Facts(labeled_df).join(account_stats_df, "account", "left", stored=True).rows
    )

    # Training and evaluation make several passes, so materialize their inputs to avoid repeating the join.
    train_df = materialize(
        examples_df.where("is_past").drop("trans_id", "trans_date", "account")
    )
    Classifier.fit(train_df.withColumns(features), list(features)).save(
        spark, model_folder
    )
    score = Classifier.load(spark, model_folder).score()
    holdout_df = examples_df.where("NOT is_past").withColumns(features)
    scored_df = materialize(
        holdout_df.select("trans_id", "trans_date", "label", score.alias("score"))
    )
    EvaluationMetrics.measure(scored_df).report(spark, model_folder)
    return scored_df


def _build_features() -> dict[str, Column]:
    """Build the features, excluding each training row from its account's counts to avoid label leakage."""
    other_count = expr("nvl(past - int(is_past), 0)")
    other_rejects = expr("nvl(past_rejects - if(is_past, label, 0), 0)")
    return {
        "amount": col("size"),
        "no_amount": col("size").isNull(),
        "above_usual": col("size") - col("usual_size"),
        "withdrawal": col("oper_type") == WITHDRAW,
        "deposit": col("oper_type") == DEPOSIT,
        "night": col("at_night"),
        "account_record": log((other_rejects + 1) / (other_count + 15)),
        "account_activity": log1p(other_count),
    }
