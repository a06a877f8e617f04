"""Join transactions to their cardholders and terminals.

Join keys use exact string equality, and null keys never match. The master tables are joined to
each other first, so transactions are shuffled at most once for the whole join chain. All of these
tables grow with the bank, so they are broadcast only when found to be small.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from cardsieve.functions.times import SECOND, MICROSECOND, interval, moment
from cardsieve.operators.facts import Facts, TableScale
from cardsieve.operators.joins import join_summary
from cardsieve.operators.keyed import get_max_group_size
from cardsieve.operators.timeline import Timeline
from cardsieve.period import Period
from cardsieve.scratch import materialize


@dataclass(frozen=True)
class BankTables:
    """Input tables for the fraud rules."""

    transactions: DataFrame
    cards: DataFrame
    accounts: DataFrame
    clients: DataFrame
    blacklist: DataFrame
    terminal_history: DataFrame

    def during(self, period: Period | None) -> BankTables:
        """Filter transactions and terminal versions to `period`, if given."""
        if period is None:
            return self
        starts_before_end = col("effective_from") < moment(period.end)
        overlaps_period = starts_before_end & (
            col("effective_to") >= moment(period.start)
        )
        return replace(
            self,
            transactions=self.transactions.where(period.holds("trans_date")),
            terminal_history=self.terminal_history.where(overlaps_period),
        )


def dated(transactions: DataFrame) -> Facts:
    """Return transactions with a non-null `trans_date`, without deduplicating."""
    return Facts(transactions.where("trans_date IS NOT NULL"), TableScale(transactions))


def operations(
    transactions: DataFrame, *columns: str, cards: DataFrame | None = None
) -> Facts:
    """Return deduplicated, dated transactions with `trans_id`, `trans_date` and `columns`.

    Rows with the same ID are exact duplicates, so the other columns need not be read. If `cards`
    is given, `account` is left-joined on `card_num` in the same shuffle as the deduplication.
    """
    projected = dated(transactions).select("trans_id", "trans_date", *columns)
    if cards is not None:
        return projected.join(
            get_card_accounts(cards), "card_num", "left", distinct=True
        )
    return projected.transform(lambda df: df.distinct())


def get_card_accounts(cards: DataFrame) -> DataFrame:
    """Return cards with a non-null `account`, without checking that the account exists."""
    return cards.where("account IS NOT NULL").select("card_num", "account")


def with_accounts(facts: Facts, cards: DataFrame, how: str = "inner") -> Facts:
    return facts.join(get_card_accounts(cards), "card_num", how)


def get_card_holders(
    cards: DataFrame, accounts: DataFrame, clients: DataFrame, how: str = "left"
) -> DataFrame:
    """Return one row per card with its account and client. An inner join requires both to match.

    Large intermediate tables are materialized, so prune `clients` to the required columns first.
    """
    contracts = Facts(
        accounts.selectExpr("account", "valid_to", "client", "true AS account_known")
    )
    owners = contracts.join(
        clients.withColumn("client", col("client_id")),
        "client",
        how,
        spread_by="account",
    )
    return (
        Facts(cards.select("card_num", "account"))
        .join(owners.rows, "account", how, spread_by="card_num")
        .rows
    )


def get_earliest_blacklist_entries(blacklist: DataFrame) -> DataFrame:
    """Return the earliest entry date for each blacklisted passport."""
    valid_entries = blacklist.where("passport_num IS NOT NULL")
    return valid_entries.groupBy("passport_num").agg(
        F.min("entry_dt").alias("entry_dt")
    )


def with_blacklist_status(
    clients: DataFrame, blacklist: DataFrame, how: str = "left"
) -> DataFrame:
    """Add `banned` and the blacklist `entry_dt`. An inner join keeps only blacklisted clients."""
    blacklist_entries = get_earliest_blacklist_entries(blacklist).withColumn(
        "banned", lit(True)
    )
    joined = join_summary(clients, blacklist_entries, "passport_num", how)
    return joined.withColumn("banned", expr("banned IS NOT NULL"))


def build_terminal_timeline(
    history: DataFrame,
    *columns: str,
    half_open: bool = False,
    include_deleted: bool = True,
) -> Timeline:
    """Build a point-in-time lookup by `terminal` for the given columns and `has_version`.

    A version is valid from `effective_from` to `effective_to`, inclusive. If versions overlap, the
    one with the latest start applies. `half_open` extends a version to the end of its final second,
    so timestamps with fractional seconds do not fall in the gap before the next version.
    """
    if not include_deleted:
        history = history.where("deleted_flg != 1")
    versions = history.select(
        col("terminal_id").alias("terminal"),
        col("effective_from").alias("span_start"),
        (col("effective_to") + interval(SECOND if half_open else MICROSECOND)).alias(
            "span_stop"
        ),
        lit(True).alias("has_version"),
        *columns,
    )
    return Timeline.of_versions(
        versions, "terminal", get_max_group_size(history, "terminal_id")
    )


def with_cities(facts: Facts, history: DataFrame, how: str = "inner") -> Facts:
    """Add `terminal_city` and `has_version`. An inner join drops rows with no terminal version."""
    return build_terminal_timeline(history, "terminal_city").attach(facts, how)


def relocated(
    transactions: DataFrame, old_history: DataFrame, new_history: DataFrame
) -> DataFrame:
    """Return dated transactions whose terminal city differs between two histories.

    `former_city` comes from `old_history` and `terminal_city` from `new_history`. Only terminals
    whose versions differ are looked up.
    """
    version_cols = ("terminal_id", "terminal_city", "effective_from", "effective_to")
    txn_cols = ("trans_id", "trans_date")
    versions = (
        old_history.select(*version_cols)
        .distinct()
        .union(new_history.select(*version_cols).distinct())
    )
    changed_ids = materialize(
        versions.groupBy(*version_cols)
        .count()
        .where("count = 1")
        .select("terminal_id")
        .distinct()
    )
    old_history, new_history = (
        history.join(changed_ids, "terminal_id", "left_semi")
        for history in (old_history, new_history)
    )

    txns = (
        dated(transactions)
        .select(*txn_cols, "terminal")
        .join(changed_ids.toDF("terminal"), "terminal", stored=True)
    )
    with_old_city = with_cities(txns, old_history, "left").select(
        *txn_cols, "terminal", col("terminal_city").alias("former_city")
    )
    with_both_cities = with_cities(with_old_city, new_history, "left").rows.drop(
        "has_version"
    )
    return with_both_cities.where("NOT former_city <=> terminal_city")


def enrich(bank: BankTables) -> DataFrame:
    """Left-join each transaction to its account, client and terminal version."""
    holder_cols = ("account", "valid_to", "client_id", "passport_num")
    version_cols = ("terminal_type", "terminal_city", "deleted_flg", "effective_from")
    clients = bank.clients.select("client_id", "passport_num")
    holders = get_card_holders(bank.cards, bank.accounts, clients).select(
        "card_num", *holder_cols
    )
    txns = operations(bank.transactions, "amt", "card_num", "terminal")
    timeline = build_terminal_timeline(bank.terminal_history, *version_cols)
    enriched = timeline.attach(txns.join(holders, "card_num", "left"))
    return enriched.rows.select(
        "trans_id", "trans_date", "amt", *holder_cols, *version_cols
    )
