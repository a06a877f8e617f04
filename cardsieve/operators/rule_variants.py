"""Stricter and broader variants of the fraud rules, and threshold sensitivity analysis."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    least,
    lit,
    sequence,
    stack,
    struct,
    when,
)

from cardsieve.functions.times import (
    MICROSECOND,
    day_of,
    interval,
    moment,
    is_within_interval,
)
from cardsieve.operators import rules
from cardsieve.operators.account_order import (
    OPERATION_ORDER,
    LOCATION_COLUMNS,
    is_different_city,
    debit_result,
    is_probe_chain_end,
    previous_location_lookback,
    with_predecessors,
)
from cardsieve.operators.facts import Facts, TableScale
from cardsieve.operators.joins import join_summary
from cardsieve.operators.keyed import get_max_group_size, last_per_key
from cardsieve.operators.linking import (
    BankTables,
    get_card_holders,
    dated,
    with_accounts,
    with_cities,
)
from cardsieve.operators.master_data import CHANGE_ORDER, get_keyed_changes
from cardsieve.operators.sequences import Lookback, Sequences
from cardsieve.operators.timeline import Timeline
from cardsieve.scratch import materialize


def find_probing_chains(
    bank: BankTables,
    min_length: int = 4,
    window: timedelta = rules.DEFAULT_THRESHOLDS.probe_window,
) -> DataFrame:
    """Find complete probing chains of at least `min_length`, keyed by their final approved debit.

    A `descent` is a run of debits, each for a smaller amount than the rejected debit just before it.
    Only its last debit can be approved, and the chain is the part of the run within `window` of it.
    """
    continues_run = col("attempt_1.descends") & is_within_interval(
        "attempt_2.trans_date", "attempt_1.trans_date", window
    )
    run_start_flag = when(continues_run, 0).otherwise(1).alias("opens")
    debits = rules.debits(bank)
    decreasing_debits = (
        with_predecessors(debits, chain=3)
        .where(
            col("descends")
            & is_within_interval("attempt_1.trans_date", "trans_date", window)
        )
        .select(
            "account",
            *OPERATION_ORDER,
            "amt",
            "attempt_1",
            run_start_flag,
            is_probe_chain_end(2).alias("ends"),
        )
    )
    sequences = Sequences(
        Facts.computed(decreasing_debits, debits.scale), ["account"], OPERATION_ORDER
    )
    decreasing_debits = materialize(
        sequences.with_running(sums={"descent": col("opens")})
    )
    chain_ends = decreasing_debits.where("ends").select(
        "account", "descent", *OPERATION_ORDER, "amt"
    )
    return (
        decreasing_debits.select("account", "descent", "attempt_1")
        .join(chain_ends, ["account", "descent"])
        .where(is_within_interval("attempt_1.trans_date", "trans_date", window))
        .groupBy("trans_id", "trans_date", "account", "amt")
        .agg(
            expr("int(count(*) + 1) AS chain_length"), F.min("attempt_1").alias("first")
        )
        .where(col("chain_length") >= min_length)
        .withColumns(
            {
                f"first_{name}": col(f"first.{name}")
                for name in ("trans_id", "trans_date", "amt")
            }
        )
        .drop("first")
    )


def find_city_conflicts(
    bank: BankTables, window: timedelta = rules.DEFAULT_THRESHOLDS.city_window
) -> DataFrame:
    """Find transactions whose client transacted in another city within `window`, on any account.

    Uses a sweep line to avoid a self-join. A city enters a client's sliding window with a
    transaction and expires if no other follows there in time, so a running sum gives the number
    of distinct cities in the window at any point.
    """
    candidates = _get_city_conflict_candidates(bank, window)
    by_city = Sequences(Facts(candidates), ["client_id", "city"], OPERATION_ORDER)
    with_session_flags = by_city.with_neighbours(
        [Lookback("here", col("trans_date"))], ["trans_date"]
    ).select(
        *candidates.columns,
        when(is_within_interval("here_1", "trans_date", window), 0)
        .otherwise(1)
        .alias("enters"),
        when(is_within_interval("trans_date", "next_trans_date", window), 0)
        .otherwise(1)
        .alias("leaves"),
    )
    by_client = by_city.of(with_session_flags, keys=["client_id"])
    events = (
        by_client.with_neighbours([Lookback("visit", struct("city", "trans_date"))])
        .withColumn("leaving", explode(sequence(lit(0), "leaves")))
        .select(
            "trans_id",
            (col("trans_date") + interval(window + MICROSECOND) * col("leaving")).alias(
                "trans_date"
            ),
            "client_id",
            "city",
            expr("if(leaving = 1, -1, enters) AS step"),
            expr("if(visit_1.city != city, visit_1.trans_date, NULL) AS left_at"),
        )
    )
    running_totals = by_client.of(events, order=["trans_date"]).with_running(
        sums={"cities": col("step")}, maxima={"last_conflict_dt": col("left_at")}
    )
    return running_totals.where("step >= 0 AND cities > 1").selectExpr(
        *candidates.columns, "int(cities - 1) AS other_cities", "last_conflict_dt"
    )


def find_point_in_time_contract_hits(bank: BankTables, updates: DataFrame) -> DataFrame:
    """Find transactions whose contract had expired as of transaction time, even if later renewed."""
    stored = bank.accounts.select(
        "account", "valid_to", moment(datetime.min).alias("changed_at")
    )
    terms = get_keyed_changes(updates, "new_account").drop("client")
    terms = terms.unionByName(stored, allowMissingColumns=True)
    latest_terms = last_per_key(terms, ["account"], CHANGE_ORDER).selectExpr(
        "account", "valid_to AS final_valid_to"
    )
    effective_terms = last_per_key(terms, ["account", "changed_at"], ["change_id"])
    sequences = Sequences(
        Facts.computed(effective_terms, TableScale(terms)), ["account"], ["changed_at"]
    )
    spans = sequences.with_neighbours(ahead=["changed_at"]).select(
        "account",
        "valid_to",
        col("changed_at").alias("span_start"),
        coalesce("next_changed_at", moment(datetime.max)).alias("span_stop"),
    )
    max_trans_date = bank.transactions.agg(F.max("trans_date")).scalar()
    expired_spans = spans.where(
        col("valid_to") < day_of(least("span_stop", max_trans_date))
    )
    expired_spans = materialize(join_summary(expired_spans, latest_terms, "account"))
    timeline = Timeline.of_spans(
        expired_spans, "account", get_max_group_size(expired_spans, "account")
    )
    cards = join_summary(
        bank.cards, expired_spans.select("account").distinct(), "account", "left_semi"
    )
    return (
        timeline.attach(with_accounts(dated(bank.transactions), cards), "inner")
        .rows.where("date(trans_date) > valid_to")
        .selectExpr(
            "trans_id",
            "trans_date",
            "account",
            "valid_to",
            "nvl(final_valid_to >= date(trans_date), true) AS renewed_later",
        )
        .distinct()
    )


def sweep_thresholds(
    bank: BankTables,
    city_minutes: Sequence[int] = (15, 30, 60, 120, 240),
    probe_minutes: Sequence[int] = (5, 10, 20, 40),
    chain_lengths: Sequence[int] = (3, 4, 5),
) -> DataFrame:
    """Count hits and distinct accounts per threshold setting for both sequence rules in one sort."""
    settings = [(3, minutes, 2) for minutes in city_minutes]
    settings += [
        (4, minutes, length) for minutes in probe_minutes for length in chain_lengths
    ]
    settings_df = bank.transactions.sparkSession.sql(
        f"VALUES {', '.join(map(str, settings))} AS (fraud_type_id, limit_minutes, chain_length)"
    )

    account_txns = with_accounts(dated(bank.transactions), bank.cards)
    txns = with_cities(account_txns, bank.terminal_history, "left").select(
        "account", *OPERATION_ORDER, *LOCATION_COLUMNS, "amt", debit_result()
    )
    stack_args = [lit(3), lit(2), when(is_different_city(), col("place_1.trans_date"))]
    for length in set(chain_lengths):
        start_time = when(
            is_probe_chain_end(length), col(f"attempt_{length - 1}.trans_date")
        )
        stack_args += [lit(4), lit(length), start_time]
    join_keys = ["fraud_type_id", "chain_length"]
    hits = (
        with_predecessors(
            txns,
            previous_location_lookback(),
            max(chain_lengths),
            keep=is_different_city(),
        )
        .select(
            "*",
            stack(lit(len(stack_args) // 3), *stack_args).alias(*join_keys, "start"),
        )
        .join(broadcast(settings_df), join_keys)
        .where("trans_date - start <= limit_minutes * INTERVAL 1 MINUTE")
        .select(*settings_df.columns, "account")
    )
    return (
        hits.unionByName(settings_df, allowMissingColumns=True)
        .groupBy(*settings_df.columns)
        .agg(
            count("account").alias("hits"), count_distinct("account").alias("accounts")
        )
    )


def _get_city_conflict_candidates(bank: BankTables, window: timedelta) -> DataFrame:
    """Return transactions with a known city from client-day buckets that contain multiple cities.

    Most clients stay in one city for days, so this prefilter avoids sorting their transactions.
    Each bucket starts one `window` before its day, so it includes every transaction that the
    day's transactions can conflict with.
    """
    holders = get_card_holders(bank.cards, bank.accounts, bank.clients, "inner")
    client_txns = dated(bank.transactions).join(
        holders.select("card_num", "client_id"), "card_num"
    )
    days = sequence(day_of("trans_date"), day_of(col("trans_date") + interval(window)))
    txn_cols = ["trans_id", "trans_date", "client_id"]
    bucketed_txns = (
        with_cities(client_txns, bank.terminal_history)
        .where("terminal_city IS NOT NULL")
        .select(
            *txn_cols, col("terminal_city").alias("city"), explode(days).alias("day")
        )
    )
    multi_city_flags = bucketed_txns.rows.groupBy("client_id", "day").agg(
        expr("min(city) < max(city) AS mixed")
    )
    candidates = bucketed_txns.join(
        multi_city_flags.where("mixed"), ["client_id", "day"]
    )
    return materialize(candidates.rows.select(*txn_cols, "city").distinct())
