"""Rule hits aggregated by day, client, terminal, rule and incident.

Each summary aggregates a single pass of the rules; hits are never joined back to the transactions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping,
    lag,
    least,
    lit,
    row_number,
    when,
    xxhash64,
)

from cardsieve.functions.payments import is_payout, is_rejected, sum_amounts
from cardsieve.functions.times import day_of, time_bucket, is_within_interval
from cardsieve.operators.linking import BankTables
from cardsieve.operators.rules import (
    CHECKS,
    FRAUD_TYPES,
    flag_operations,
    is_hit,
    run_checks,
    join_cardholder_documents,
)
from cardsieve.scratch import materialize

PAYOUT_COLUMNS = ("oper_type", "oper_result", "amt")
TYPE_IDS = tuple(type_id for type_id, _, _ in FRAUD_TYPES)


def build_daily_summary(bank: BankTables) -> DataFrame:
    """Aggregate hits, accounts and payout amounts per day and fraud type, including zero-hit groups."""
    # Every transaction also gets sentinel type 0, which provides the daily total.
    type_ids = array(lit(0), *[when(is_hit(type_id), type_id) for type_id in TYPE_IDS])
    totals = (
        flag_operations(bank, PAYOUT_COLUMNS)
        .withColumn("type_id", explode(type_ids))
        .where("type_id IS NOT NULL")
        .groupBy(day_of("trans_date").alias("trans_day"), "type_id")
        .agg(
            count("*").alias("rows"),
            count_distinct(when(col("type_id") > 0, col("account"))).alias("accounts"),
            sum_amounts(is_payout()).alias("paid"),
        )
    )
    is_total = col("type_id") == 0
    output_type_ids = when(is_total, lit(list(TYPE_IDS))).otherwise(array("type_id"))
    return (
        totals.withColumn("fraud_type_id", explode(output_type_ids))
        .groupBy("trans_day", "fraud_type_id")
        .agg(
            F.sum(when(is_total, col("rows"))).alias("operations"),
            F.sum(when(is_total, 0).otherwise(col("rows"))).alias("hits"),
            F.sum("accounts").alias("accounts"),
            sum_amounts(~is_total, "paid").alias("paid_amt"),
        )
        .withColumn("hit_rate", col("hits") / col("operations"))
    )


def build_client_profiles(bank: BankTables) -> DataFrame:
    """Build one summary row per client with hits, for staff making follow-up calls."""
    client_transactions = join_cardholder_documents(bank, "client_id").where(
        "client_id IS NOT NULL"
    )
    totals = (
        run_checks(
            client_transactions,
            bank.terminal_history,
            ["client_id", "card_num", *PAYOUT_COLUMNS],
        )
        .groupBy("client_id")
        .agg(
            *[
                count_if(is_hit(type_id)).alias(f"{name}_hits")
                for type_id, name, _ in FRAUD_TYPES
            ],
            count("*").alias("flagged"),
            count_distinct("card_num").alias("cards"),
            sum_amounts(is_payout()).alias("paid_amt"),
            F.min("trans_date").alias("first_event_dt"),
            F.max("trans_date").alias("last_event_dt"),
        )
    )
    return bank.clients.select("client_id", "phone").join(totals, "client_id")


def rank_terminals_by_risk(
    bank: BankTables, top_n: int = 10, min_transactions: int = 20
) -> DataFrame:
    """Return the `top_n` terminals in each city by sequence hit rate.

    Spark keeps only the top rows of each task before the shuffle, so large cities do not cause skew.
    """
    rank_window = Window.partitionBy("city").orderBy(
        desc("flagged_share"), desc("operations"), "terminal"
    )
    return (
        flag_operations(bank, ["terminal", "terminal_city"], documents=False)
        .where("terminal_city IS NOT NULL")
        .groupBy(col("terminal_city").alias("city"), "terminal")
        .agg(count("*").alias("operations"), count_if("flagged").alias("flagged"))
        .where((col("operations") >= min_transactions) & (col("flagged") > 0))
        .withColumn("flagged_share", _flagged_share())
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") <= top_n)
        .select(
            "city", "position", "terminal", "operations", "flagged", "flagged_share"
        )
    )


def build_rate_rollup(bank: BankTables) -> DataFrame:
    """Roll up transaction, rejection and hit counts by city, terminal type and operation type."""
    dimensions = ("city", "terminal_type", "oper_type")
    level = sum(1 - grouping(name) for name in dimensions).cast("int")
    measures = {
        "operations": count("*"),
        "rejected": count_if(is_rejected()),
        "flagged": count_if("flagged"),
        "flagged_accounts": count_distinct(when(col("flagged"), col("account"))),
    }
    return (
        flag_operations(
            bank, ["terminal_city", "terminal_type", "oper_type", "oper_result"]
        )
        .withColumnRenamed("terminal_city", "city")
        .rollup(*dimensions)
        .agg(
            level.alias("level"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
        .select(
            "level", *dimensions, *measures, _flagged_share().alias("flagged_share")
        )
    )


def compute_rule_overlap(bank: BankTables) -> DataFrame:
    """Count transactions and accounts for each observed combination of the five check results."""
    return (
        flag_operations(bank)
        .groupBy(*CHECKS)
        .agg(
            count("*").alias("operations"), count_distinct("account").alias("accounts")
        )
    )


def sessionize_incidents(
    bank: BankTables, session_gap: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Group each account's flagged transactions into incidents, split at gaps longer than `session_gap`.

    Transactions in one time bucket of that length always belong to the same incident. They are
    pre-aggregated, so even a high-volume account contributes only one row per bucket to the window.
    """
    buckets = (
        run_checks(
            join_cardholder_documents(bank), bank.terminal_history, PAYOUT_COLUMNS
        )
        .groupBy("account", time_bucket("trans_date", session_gap))
        .agg(
            F.min("trans_date").alias("start_dt"),
            F.max("trans_date").alias("end_dt"),
            count("*").alias("flagged"),
            sum_amounts(is_payout()).alias("amt"),
            *[bool_or(check).alias(check) for check in CHECKS],
        )
    )
    account_window = Window.partitionBy("account").orderBy("start_dt")
    is_new_incident = when(
        is_within_interval(lag("end_dt").over(account_window), "start_dt", session_gap),
        0,
    ).otherwise(1)
    type_ids = [when(bool_or(is_hit(type_id)), str(type_id)) for type_id in TYPE_IDS]
    return (
        buckets.withColumn("opens", is_new_incident)
        .withColumn("incident", F.sum("opens").over(account_window))
        .groupBy("account", "incident")
        .agg(
            F.min("start_dt").alias("start_dt"),
            F.max("end_dt").alias("end_dt"),
            F.sum("flagged").alias("flagged"),
            concat_ws(",", *type_ids).alias("fraud_types"),
            sum_amounts().alias("paid_amt"),
        )
        .drop("incident")
    )


def draw_stratified_sample(
    hits: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to `per_stratum` hits per day and fraud type, with weights for estimating totals.

    Hits are ranked by a seeded hash, so the same hits and seed always produce the same sample.
    """
    hits = materialize(hits.withColumn("day", day_of("trans_date")))
    stratum_keys = ["day", "fraud_type_id"]
    sample_hash = xxhash64(lit(seed), "trans_id", "fraud_type_id")
    sample_rank = row_number().over(
        Window.partitionBy(*stratum_keys).orderBy(sample_hash, "trans_id")
    )
    stratum_size = col("stratum_hits")
    return (
        hits.withColumn("draw", sample_rank)
        .where(col("draw") <= per_stratum)
        .join(
            hits.groupBy(*stratum_keys).agg(count("*").alias("stratum_hits")),
            stratum_keys,
        )
        .select(
            "trans_id",
            "fraud_type_id",
            "trans_date",
            stratum_size,
            (stratum_size / least(stratum_size, lit(per_stratum))).alias("weight"),
        )
    )


def _flagged_share() -> Column:
    return col("flagged") / col("operations")
