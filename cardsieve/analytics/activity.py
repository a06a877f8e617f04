"""Account activity analytics: location changes, spending, expiry and behaviour around the first hit."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    lit,
    when,
)

from cardsieve.functions.payments import (
    AMOUNT_SUM_TYPE,
    is_payout,
    is_rejected,
    sum_amounts,
)
from cardsieve.functions.times import (
    MICROSECOND,
    day_of,
    interval,
    seconds_between,
    is_within_interval,
)
from cardsieve.operators import account_order, rules
from cardsieve.operators.facts import Facts, TableScale
from cardsieve.operators.joins import broadcast_if_small, join_summary
from cardsieve.operators.linking import (
    BankTables,
    get_card_accounts,
    dated,
    with_accounts,
)
from cardsieve.operators.sequences import Sequences
from cardsieve.scratch import materialize


def get_first_sequence_hits(bank: BankTables) -> DataFrame:
    """Materialize the timestamp of each account's first city-change or amount-probing hit."""
    flagged = rules.run_checks(
        dated(bank.transactions),
        bank.terminal_history,
        holders=get_card_accounts(bank.cards),
    )
    return materialize(
        flagged.groupBy("account").agg(F.min("trans_date").alias("first_hit_dt"))
    )


def get_payouts_after_first_hit(bank: BankTables) -> DataFrame:
    """Aggregate payouts after each account's first hit, split into same-day and later totals.

    A daily batch run cannot prevent the same-day payouts.
    """
    first_hits = get_first_sequence_hits(bank)
    payouts = (
        dated(bank.transactions)
        .where(is_payout())
        .join(get_card_accounts(bank.cards).join(first_hits, "account"), "card_num")
        .rows.where("trans_date > first_hit_dt")
        .select("account", "first_hit_dt", "trans_id", "trans_date", "amt")
        .distinct()
    )
    is_same_day = day_of("trans_date") == day_of("first_hit_dt")
    return (
        payouts.unionByName(first_hits, allowMissingColumns=True)
        .groupBy("account", "first_hit_dt")
        .agg(
            count_if(is_same_day).alias("same_day_payouts"),
            sum_amounts(is_same_day).alias("same_day_amt"),
            count_if(~is_same_day).alias("later_payouts"),
            sum_amounts(~is_same_day).alias("later_amt"),
        )
    )


def find_compromise_points(
    bank: BankTables, lookback: timedelta = timedelta(days=7), min_victims: int = 2
) -> DataFrame:
    """Find terminals used by at least `min_victims` accounts within `lookback` before their first hit."""
    cards = get_card_accounts(bank.cards).join(
        get_first_sequence_hits(bank), "account", "left"
    )
    is_exposed = expr("trans_date < first_hit_dt") & is_within_interval(
        "trans_date", "first_hit_dt", lookback
    )
    return (
        dated(bank.transactions)
        .where("terminal IS NOT NULL")
        .join(cards, "card_num")
        .rows.groupBy("terminal", "account")
        .agg(bool_or(is_exposed).alias("exposed"))
        .groupBy("terminal")
        .agg(count_if("exposed").alias("victims"), count("*").alias("accounts"))
        .where(col("victims") >= min_victims)
        .withColumn("victim_share", col("victims") / col("accounts"))
    )


def compute_city_pair_flows(
    bank: BankTables, limits: rules.RuleThresholds = rules.DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count transitions between each pair of cities and compute their exact median time gap.

    The median comes from a cumulative count, which avoids collecting all gaps for a city pair.
    """
    pair_keys = ["from_city", "to_city"]
    transitions = materialize(
        account_order.with_predecessors(
            rules.visits(bank),
            account_order.previous_location_lookback(),
            keep=account_order.is_different_city(),
        ).select(
            col("place_1.terminal_city").alias("from_city"),
            col("terminal_city").alias("to_city"),
            "account",
            seconds_between("place_1.trans_date", "trans_date").alias("gap"),
            account_order.is_city_change(limits.city_window).alias("hit"),
        )
    )
    totals = transitions.groupBy(*pair_keys).agg(
        count("*").alias("moves"),
        count_distinct("account").alias("accounts"),
        count_if("hit").alias("hits"),
    )
    gap_counts = Facts.computed(
        transitions.groupBy(*pair_keys, "gap").count(), TableScale(transitions)
    )
    cumulative_counts = Sequences(gap_counts, pair_keys, ["gap"]).with_running(
        {"so_far": col("count")}
    )
    return (
        join_summary(cumulative_counts, totals, pair_keys)
        .where("2 * so_far >= moves AND 2 * (so_far - count) < moves")
        .select(*totals.columns, col("gap").alias("median_gap_seconds"))
    )


def compute_account_velocity(bank: BankTables) -> DataFrame:
    """Each operation with its account's activity in the hour and twenty minutes up to it.

    Spark adds up a sliding frame anew for every row, which is quadratic in a busy account. So
    an operation is booked once when it enters a window and once, negated, when it leaves.
    """
    is_entry, is_exit_1h, is_exit_20m = (
        col("booking") == event_code for event_code in range(3)
    )
    event_offset = (
        when(is_exit_1h, interval(timedelta(hours=1) + MICROSECOND))
        .when(is_exit_20m, interval(timedelta(minutes=20) + MICROSECOND))
        .otherwise(interval(timedelta(0)))
    )

    def explode_window_events(df: DataFrame) -> DataFrame:
        event_codes = expr("explode(if(rejected, array(0, 1, 2), array(0, 1)))")
        return df.withColumn("booking", event_codes).withColumn(
            "trans_date", event_offset + col("trans_date")
        )

    account_transactions = with_accounts(dated(bank.transactions), bank.cards).select(
        "trans_id",
        "account",
        "trans_date",
        is_rejected().alias("rejected"),
        when(is_payout(), col("amt")).alias("paid"),
    )
    events = Facts.computed(
        account_transactions.rows.distinct(), account_transactions.scale
    ).transform(explode_window_events)
    deltas = {
        "operations_1h": when(is_entry, 1).when(is_exit_1h, -1),
        "paid_amt_1h": when(is_entry, col("paid")).when(is_exit_1h, -col("paid")),
        "rejects_20m": when(is_entry & col("rejected"), 1)
        .when(is_exit_20m, -1)
        .otherwise(0),
    }
    return (
        Sequences(events, ["account"], ["trans_date"])
        .with_running(deltas)
        .where(is_entry)
        .withColumn(
            "paid_amt_1h", coalesce("paid_amt_1h", lit(0)).cast(AMOUNT_SUM_TYPE)
        )
        .select("trans_id", "account", "trans_date", *deltas)
    )


def build_expiry_watchlist(bank: BankTables, days_ahead: int = 30) -> DataFrame:
    """List active accounts whose contract or holder's passport expires within `days_ahead` days."""
    as_of_date = bank.transactions.agg(day_of(F.max("trans_date"))).first()[0]
    clients = bank.clients.select("client_id", "phone", "passport_valid_to")
    expiring = (
        bank.accounts.join(clients, col("client") == col("client_id"), "left")
        .selectExpr(
            "account",
            "stack(2, 'contract', valid_to, 'passport', passport_valid_to)"
            " AS (reason, last_valid_day)",
            "client_id",
            "phone",
        )
        .withColumn("days_left", datediff("last_valid_day", lit(as_of_date)))
        .where(col("days_left").between(0, days_ahead))
    )
    return (
        dated(bank.transactions)
        .join(
            get_card_accounts(bank.cards).join(broadcast_if_small(expiring), "account"),
            "card_num",
        )
        .rows.groupBy(
            "account", "reason", "last_valid_day", "days_left", "client_id", "phone"
        )
        .agg(
            count_distinct("trans_id").alias("operations"),
            F.max("trans_date").alias("last_trans_date"),
        )
    )
