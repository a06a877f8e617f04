"""Incrementally recompute fraud results, rescanning only transactions that new data can affect."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
)

from cardsieve.concurrency import run_concurrently
from cardsieve.functions.payments import is_payout, sum_amounts
from cardsieve.functions.times import day_of, interval
from cardsieve.operators import rules
from cardsieve.operators.facts import Facts
from cardsieve.operators.joins import (
    prepare_summary_for_join,
    broadcast_if_small,
    join_on,
    join_summary,
)
from cardsieve.operators.keyed import union_all
from cardsieve.operators.linking import (
    BankTables,
    get_card_accounts,
    get_card_holders,
    dated,
    with_accounts,
)
from cardsieve.operators.master_data import upsert
from cardsieve.schemas import TRANSACTION
from cardsieve.scratch import materialize

# Number of most recent days with their own time range predicate. Keeps the scan filter short.
FILTERED_DAYS = 4

# Maximum time ranges to broadcast across all days. Cards or accounts are hash-bucketed to fit.
MOST_STRETCHES = 1 << 18

_NEEDED = "trans_date BETWEEN _needed_from AND _until"


class RescanWindows:
    """Time ranges to rescan around new transactions, one per account and day.

    A new transaction can affect results from its timestamp until one lookback later. Recomputing
    those results also requires the transactions from one lookback before it.
    """

    KEY = ("account", "_day")

    def __init__(self, new_txns: DataFrame, lookback: timedelta) -> None:
        range_start, range_end = (
            col("trans_date") + interval(lookback) * sign for sign in (-1, 1)
        )
        days = sequence(unix_date(day_of(range_start)), unix_date(day_of(range_end)))
        self._stretches = materialize(
            self._keyed(new_txns)
            .withColumn("_day", explode(days))
            .groupBy(*self.KEY)
            .agg(
                F.min(range_start).alias("_needed_from"),
                F.min("trans_date").alias("_affected_from"),
                F.max(range_end).alias("_until"),
            )
        )

    @cached_property
    def days(self) -> dict[str, tuple[str, str]]:
        """Map each day to rescan (yyyy-MM-dd) to its first and last required timestamps."""
        bounds = self._stretches.groupBy(expr("string(date_from_unix_date(_day))")).agg(
            expr("string(min(_needed_from))"), expr("string(max(_until))")
        )
        return {day: (start, end) for day, start, end in bounds.collect()}

    def time_filter(self) -> str:
        """Build a `trans_date` predicate that lets a scan skip most data in the latest days."""
        latest_ranges = sorted(self.days.values())[-FILTERED_DAYS:]
        predicates = [
            f"trans_date BETWEEN '{start}' AND '{end}'" for start, end in latest_ranges
        ]
        if len(self.days) > len(latest_ranges):
            predicates.append(f"trans_date < '{latest_ranges[0][0]}'")
        return " OR ".join(predicates)

    def needed(self, account_txns: Facts) -> Facts:
        """Return transactions whose results can change, plus those needed to re-evaluate them."""
        rescan_txns = account_txns.transform(self._keyed).join(
            self._stretches, self.KEY, condition=_NEEDED
        )
        return rescan_txns.select(*account_txns.rows.columns)

    def needed_by_card(self, operations: Facts, cards: DataFrame) -> Facts:
        """Prefilter transactions to a superset of `needed`, without a shuffle, before joining accounts.

        Extra rows come from cards in the same hash bucket and do not affect results used by `revised`.
        """
        bucket = _pool("card_num", len(self.days))
        card_ranges = Facts(get_card_accounts(cards)).join(
            self._stretches, "account", spread_by="card_num", stored=True
        )
        bucket_ranges = card_ranges.rows.groupBy(bucket.alias("_pool"), "_day").agg(
            F.min("_needed_from").alias("_needed_from"), F.max("_until").alias("_until")
        )
        return self._needed_in_pools(operations, bucket, materialize(bucket_ranges))

    def revised(
        self, existing: DataFrame, fresh: DataFrame, time: str = "trans_date"
    ) -> DataFrame:
        """Merge results, using `fresh` within the affected time ranges and `existing` elsewhere."""
        combined = union_all(
            [existing, fresh.selectExpr(*existing.columns, "true AS _fresh")]
        )
        is_affected = f"{time} BETWEEN _affected_from AND _until"
        joined = join_on(
            self._keyed(combined, time), self._to_join(), self.KEY, "left", is_affected
        )
        return joined.where("(_fresh IS NULL) = (_until IS NULL)").select(
            *existing.columns
        )

    def _needed_in_pools(
        self, operations: Facts, bucket: Column, bucket_ranges: DataFrame
    ) -> Facts:
        def filter_to_ranges(df: DataFrame) -> DataFrame:
            keyed = self._keyed(df).withColumn("_pool", bucket)
            return join_on(
                keyed, broadcast(bucket_ranges), ["_pool", "_day"], "left_semi", _NEEDED
            ).select(*df.columns)

        return operations.transform(filter_to_ranges)

    def _keyed(self, df: DataFrame, time: str = "trans_date") -> DataFrame:
        return df.withColumn("_day", unix_date(day_of(time)))

    def _to_join(self) -> DataFrame:
        return prepare_summary_for_join(self._stretches)


class BucketedRescanWindows(RescanWindows):
    """Rescan windows grouped by account hash bucket, so they can be broadcast for any batch size.

    Some accounts with no new transactions are also re-evaluated. This is safe for results that
    depend only on stored transactions, since recomputing them gives the same output.
    """

    KEY = ("_pool", "_day")

    def __init__(self, new_txns: DataFrame, lookback: timedelta) -> None:
        lookback_days = -(-lookback // timedelta(days=1))
        days = super()._keyed(new_txns).select("_day").distinct()
        days = days.selectExpr(
            f"explode(sequence(_day - {lookback_days}, _day + {lookback_days}))"
        ).distinct()
        self._pool = _pool("account", days.count())
        super().__init__(new_txns, lookback)

    def needed(self, account_txns: Facts) -> Facts:
        return self._needed_in_pools(account_txns, self._pool, self._stretches)

    def _keyed(self, df: DataFrame, time: str = "trans_date") -> DataFrame:
        return super()._keyed(df, time).withColumn("_pool", self._pool)

    def _to_join(self) -> DataFrame:
        return broadcast(self._stretches)


def rescan_late_arrivals(bank: BankTables, added: DataFrame) -> DataFrame:
    """Return the hits gained and lost by merging the late-arriving transactions in `added`."""
    high_watermark = bank.transactions.agg(F.max("trans_date")).scalar()
    late_txns = materialize(
        added.where(col("trans_date") <= high_watermark).select(*TRANSACTION)
    )
    stored_txns = bank.transactions.selectExpr(*TRANSACTION, "false AS is_late")
    merged = replace(
        bank,
        transactions=stored_txns.unionByName(
            late_txns.withColumn("is_late", lit(True))
        ),
    )

    late_account_txns = with_accounts(Facts(late_txns), bank.cards).rows
    windows = RescanWindows(late_account_txns, rules.DEFAULT_THRESHOLDS.lookback)
    rescan_txns = windows.needed(rules.join_cardholder_documents(merged))
    change_labels = expr(
        "explode(if(is_late, array('gained'), array('lost', 'gained')))"
    )
    labeled_txns = rescan_txns.transform(
        lambda df: df.withColumns({"change": change_labels, "owner": col("account")})
    )
    return _diff_hits(
        labeled_txns, bank.terminal_history, ["owner", "is_late"]
    ).selectExpr(
        "trans_id",
        "fraud_type_id",
        "trans_date",
        "owner AS account",
        "change",
        "is_late",
    )


def rescan_master_changes(bank: BankTables, updates: DataFrame) -> DataFrame:
    """Return the hits added and removed by applying `updates` to the master data."""
    cards, accounts, clients = run_concurrently(
        updates.sparkSession,
        lambda: materialize(upsert(bank.cards, updates, "new_card")),
        lambda: materialize(upsert(bank.accounts, updates, "new_account")),
        lambda: materialize(upsert(bank.clients, updates, "new_client")),
    )
    snapshots = {
        "lapsed": bank,
        "new": replace(bank, cards=cards, accounts=accounts, clients=clients),
    }
    holders = materialize(
        union_all(
            rules.get_cardholder_documents(tables).withColumn("change", lit(change))
            for change, tables in snapshots.items()
        )
    )

    # When a card's attributes change, rescan all cards on its old and new accounts, because
    # the sequence rules look back across all transactions on an account.
    state_counts = holders.groupBy(
        "card_num", "account", *rules.DOCUMENT_COLUMNS
    ).count()
    changed_accounts = state_counts.where("count = 1").select("account").distinct()
    affected_holders = join_summary(holders, changed_accounts, "account", "left_semi")
    return _diff_hits(
        dated(bank.transactions).join(affected_holders, "card_num"),
        bank.terminal_history,
    )


def rescan_new_blacklist_entries(bank: BankTables, new_entries: DataFrame) -> DataFrame:
    """Summarize past transactions and new fraud hits for each newly blacklisted client."""
    client_cols = ("client_id", "passport_num", "entry_dt")
    blacklisted = bank.clients.join(broadcast_if_small(new_entries), "passport_num")
    blacklisted = materialize(blacklisted.select(*client_cols, "passport_valid_to"))
    cards = get_card_holders(bank.cards, bank.accounts, blacklisted, "inner")
    client_txns = (
        dated(bank.transactions)
        .join(cards.select("card_num", *blacklisted.columns), "card_num")
        .rows.select(
            *client_cols,
            "trans_id",
            "trans_date",
            expr(rules.DOCUMENT_CHECKS["passport_expired"]).alias("was_hit"),
            when(is_payout(), col("amt")).alias("amt"),
        )
        .distinct()
    )
    return (
        client_txns.unionByName(
            blacklisted.select(*client_cols), allowMissingColumns=True
        )
        .groupBy(*client_cols)
        .agg(
            count("trans_id").alias("operations"),
            count_if(~col("was_hit")).alias("new_hits"),
            sum_amounts().alias("paid_amt"),
            F.max("trans_date").alias("last_trans_date"),
        )
    )


def _pool(key: str, days: int) -> Column:
    return pmod(F.hash(key), max(MOST_STRETCHES // max(days, 1), 1))


def _diff_hits(
    labeled_txns: Facts, history: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return hits found in only one of the two snapshots labeled by `change`, using a single sort."""
    rekeyed_txns = labeled_txns.transform(
        lambda df: df.withColumn("account", concat("change", "account"))
    )
    return (
        rules.find_hits_in_transactions(rekeyed_txns, history, ["change", *columns])
        .groupBy("trans_id", "fraud_type_id", "trans_date", *columns)
        .agg(F.max("change").alias("change"), count("*").alias("sides"))
        .where("sides = 1")
        .drop("sides")
    )
