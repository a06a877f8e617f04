"""The five fraud checks and the four fraud types they map to.

Three checks validate the cardholder's documents for each transaction independently. The other two
evaluate an account's transactions in order. Each check can run on its own, and `run_checks` runs
them all with a single sort. Given a period, a check flags only transactions within that period,
but still uses earlier transactions as context.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cardsieve.functions.payments import is_debit
from cardsieve.functions.times import day_of
from cardsieve.operators.account_order import (
    OPERATION_ORDER,
    LOCATION_COLUMNS,
    debit_result,
    is_city_change,
    is_probing,
    previous_location_lookback,
    with_predecessors,
)
from cardsieve.operators.facts import Facts
from cardsieve.operators.joins import is_broadcastable
from cardsieve.operators.linking import (
    BankTables,
    get_card_accounts,
    get_card_holders,
    dated,
    build_terminal_timeline,
    with_accounts,
    with_blacklist_status,
    with_cities,
)
from cardsieve.period import Period

# Fraud types as (id, report name, checks). A transaction is a hit if any of the checks matches.
FRAUD_TYPES = (
    (1, "passport", ("passport_expired", "passport_blocked")),
    (2, "contract", ("contract_expired",)),
    (3, "city", ("city_change",)),
    (4, "amount", ("amount_probing",)),
)
CHECKS = tuple(check for _, _, checks in FRAUD_TYPES for check in checks)

# Document checks as SQL predicates. A document with a null expiry date never expires.
DOCUMENT_COLUMNS = ("valid_to", "passport_valid_to", "banned")
DOCUMENT_CHECKS = {
    "passport_expired": "nvl(date(trans_date) > passport_valid_to, false)",
    "passport_blocked": "nvl(banned, false)",
    "contract_expired": "nvl(date(trans_date) > valid_to, false)",
}


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for the two sequence checks. Both time limits are inclusive."""

    city_window: timedelta = timedelta(hours=1)
    probe_window: timedelta = timedelta(minutes=20)
    probe_chain: int = 3

    def __post_init__(self) -> None:
        if self.probe_chain < 2 or min(
            self.city_window, self.probe_window
        ) <= timedelta(0):
            raise ValueError(
                "a chain needs two operations or more, and a window some time"
            )

    @property
    def lookback(self) -> timedelta:
        """The maximum lookback needed to evaluate a transaction."""
        return max(self.city_window, self.probe_window)


DEFAULT_THRESHOLDS = RuleThresholds()


def passport_expired(bank: BankTables, period: Period | None = None) -> DataFrame:
    """Return transactions made after the expiry date of the client's passport."""
    holders = get_card_holders(bank.cards, bank.accounts, bank.clients, "inner")
    return _find_expired_operations(
        bank.during(period), holders, "client_id", "passport_valid_to"
    )


def passport_blocked(bank: BankTables, period: Period | None = None) -> DataFrame:
    """Return transactions by clients with a blacklisted passport, even if they predate the entry."""
    client_columns = ("client_id", "passport_num", "entry_dt")
    blacklisted_clients = with_blacklist_status(bank.clients, bank.blacklist, "inner")
    cards = get_card_holders(
        bank.cards, bank.accounts, blacklisted_clients, "inner"
    ).select("card_num", *client_columns)
    hits = dated(bank.during(period).transactions).join(cards, "card_num")
    return hits.rows.select("trans_id", "trans_date", *client_columns).distinct()


def contract_expired(bank: BankTables, period: Period | None = None) -> DataFrame:
    """Return transactions made after the expiry date of the account's contract."""
    contracts = bank.accounts.select("account", "valid_to")
    holders = (
        Facts(get_card_accounts(bank.cards))
        .join(contracts, "account", spread_by="card_num", stored=True)
        .rows
    )
    return _find_expired_operations(bank.during(period), holders, "account", "valid_to")


def city_changes(
    bank: BankTables,
    period: Period | None = None,
    limits: RuleThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return transactions in a different city within `city_window` of the account's previous one."""
    filtered_bank = _filter_bank_with_lookback(bank, period, limits.city_window)
    return _filter_to_period(city_changes_among(visits(filtered_bank), limits), period)


def amount_probes(
    bank: BankTables,
    period: Period | None = None,
    limits: RuleThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return approved debits that end a rapid series of rejected debits with decreasing amounts."""
    filtered_bank = _filter_bank_with_lookback(bank, period, limits.probe_window)
    return _filter_to_period(amount_probes_among(debits(filtered_bank), limits), period)


def visits(bank: BankTables) -> Facts:
    """Return the city check's input: transactions joined to their account and terminal version."""
    enriched = with_cities(
        with_accounts(dated(bank.transactions), bank.cards), bank.terminal_history
    )
    return enriched.select("account", *OPERATION_ORDER, *LOCATION_COLUMNS)


def debits(bank: BankTables) -> Facts:
    """Return the probing check's input: payments and withdrawals joined to their account."""
    account_debits = with_accounts(
        dated(bank.transactions).where(is_debit()), bank.cards
    )
    return account_debits.select("account", *OPERATION_ORDER, "amt", debit_result())


def city_changes_among(rows: Facts, limits: RuleThresholds) -> DataFrame:
    hits = with_predecessors(
        rows,
        previous_location_lookback("trans_id"),
        keep=is_city_change(limits.city_window),
    )
    return hits.selectExpr(
        "trans_id",
        "trans_date",
        "account",
        "terminal_city AS city",
        "place_1.trans_id AS previous_trans_id",
        "place_1.trans_date AS previous_trans_date",
        "place_1.terminal_city AS previous_city",
    )


def amount_probes_among(rows: Facts, limits: RuleThresholds) -> DataFrame:
    chain_length = limits.probe_chain
    hits = with_predecessors(rows, chain=chain_length).where(
        is_probing(limits.probe_window, chain_length)
    )
    return hits.selectExpr(
        "trans_id",
        "trans_date",
        "account",
        "amt",
        f"attempt_{chain_length - 1}.trans_id AS first_trans_id",
        f"attempt_{chain_length - 1}.amt AS first_amt",
        (
            f"attempt_{chain_length - 2}.amt AS second_amt"
            if chain_length > 2
            else "amt AS second_amt"
        ),
    )


def get_cardholder_documents(bank: BankTables, *columns: str) -> DataFrame:
    """Return cards that have an account, with `DOCUMENT_COLUMNS` and any extra client `columns`."""
    client_columns = dict.fromkeys(
        ["client_id", "passport_valid_to", "banned", *columns]
    )
    clients = with_blacklist_status(bank.clients, bank.blacklist).select(
        *client_columns
    )
    holders = get_card_holders(get_card_accounts(bank.cards), bank.accounts, clients)
    return holders.select("card_num", "account", *DOCUMENT_COLUMNS, *columns)


def join_cardholder_documents(
    bank: BankTables, *columns: str, how: str = "inner"
) -> Facts:
    """Join dated transactions to `get_cardholder_documents`; an inner join drops unmatched rows."""
    return dated(bank.transactions).join(
        get_cardholder_documents(bank, *columns), "card_num", how
    )


def run_checks(
    transactions: Facts,
    terminal_history: DataFrame,
    columns: Sequence[str] = (),
    limits: RuleThresholds = DEFAULT_THRESHOLDS,
    keep_clean: bool = False,
    holders: DataFrame | None = None,
) -> DataFrame:
    """Return one row per flagged transaction, with `account`, one flag per check and `flagged`.

    `transactions` must have a date and an account. The document checks run only if
    `DOCUMENT_COLUMNS` are also present. `columns` selects extra transaction or terminal version
    columns. Set `keep_clean` to include unflagged transactions.

    If `holders` is given, the account and document columns are joined from it by card number, and
    unmatched transactions are dropped. That join runs last to keep the type, result and terminal
    strings out of its shuffle, and the account and document columns out of the shuffle by terminal.
    """
    terminal_columns = sorted(
        {"terminal_city", *columns} & set(terminal_history.columns)
    )
    enriched = build_terminal_timeline(terminal_history, *terminal_columns).attach(
        transactions.select("*", debit_result())
    )
    if holders is not None:
        enriched = enriched.join(holders, "card_num")
    has_documents = set(DOCUMENT_COLUMNS) <= set(enriched.rows.columns)
    document_checks = DOCUMENT_CHECKS if has_documents else {}
    output_columns = dict.fromkeys(["trans_id", "trans_date", "account", *columns])
    projected = enriched.select(
        *dict.fromkeys([*output_columns, *LOCATION_COLUMNS, "amt", "debit_result"]),
        *[
            expr(f"{condition} AS {check}")
            for check, condition in document_checks.items()
        ],
    )

    def is_account_hit(hit: Column) -> Column:
        return (col("account").isNotNull() & hit).eqNullSafe(True)

    city_check = {"city_change": is_account_hit(is_city_change(limits.city_window))}
    keep_condition = keep_clean or expr(" OR ".join([*document_checks, *city_check]))
    checks = [*document_checks, *city_check, "amount_probing"]
    result_df = (
        with_predecessors(
            projected,
            previous_location_lookback(),
            limits.probe_chain,
            city_check,
            keep_condition,
        )
        .withColumn(
            "amount_probing",
            is_account_hit(is_probing(limits.probe_window, limits.probe_chain)),
        )
        .selectExpr(*output_columns, *checks, f"{' OR '.join(checks)} AS flagged")
    )
    return result_df if keep_clean else result_df.where("flagged")


def flag_operations(
    bank: BankTables, columns: Sequence[str] = (), documents: bool = True
) -> DataFrame:
    """Return all transactions with `run_checks` flags; `documents=False` skips document checks."""
    if documents:
        transactions = join_cardholder_documents(bank, how="left")
    else:
        transactions = with_accounts(dated(bank.transactions), bank.cards, "left")
    return run_checks(transactions, bank.terminal_history, columns, keep_clean=True)


def is_hit(fraud_type_id: int) -> Column:
    """Return whether a `run_checks` row matches the given fraud type."""
    checks = next(
        checks for type_id, _, checks in FRAUD_TYPES if type_id == fraud_type_id
    )
    return expr(" OR ".join(checks))


def find_hits_in_transactions(
    transactions: Facts,
    terminal_history: DataFrame,
    columns: Sequence[str] = (),
    limits: RuleThresholds = DEFAULT_THRESHOLDS,
    holders: DataFrame | None = None,
) -> DataFrame:
    """Return one row per transaction and matching fraud type.

    `transactions` must include `DOCUMENT_COLUMNS` unless `holders` is given.
    """
    type_exprs = [
        f"if({' OR '.join(checks)}, {type_id}, 0)" for type_id, _, checks in FRAUD_TYPES
    ]
    return run_checks(
        transactions, terminal_history, columns, limits, holders=holders
    ).selectExpr(
        "trans_id",
        "trans_date",
        f"explode(array_remove(array({', '.join(type_exprs)}), 0)) AS fraud_type_id",
        *columns,
    )


def find_hits(
    bank: BankTables,
    columns: Sequence[str] = (),
    period: Period | None = None,
    limits: RuleThresholds = DEFAULT_THRESHOLDS,
    holders: DataFrame | None = None,
) -> DataFrame:
    """Return one row per transaction and matching fraud type, with `columns` as in `run_checks`.

    Pass `holders` to reuse an existing `get_cardholder_documents` result for this bank.
    """
    filtered_bank = _filter_bank_with_lookback(bank, period, limits.lookback)
    holders = (
        get_cardholder_documents(bank)
        if holders is None
        else holders.select("card_num", "account", *DOCUMENT_COLUMNS)
    )
    hits = find_hits_in_transactions(
        dated(filtered_bank.transactions),
        filtered_bank.terminal_history,
        columns,
        limits,
        holders,
    )
    return _filter_to_period(hits, period)


def _find_expired_operations(
    bank: BankTables, holders: DataFrame, owner_column: str, expiry_column: str
) -> DataFrame:
    """Return transactions made after expiry, deduplicating last so that step shuffles only hits."""
    cards = holders.select("card_num", owner_column, expiry_column)
    if not is_broadcastable(cards):
        latest_transaction_date = bank.transactions.agg(
            day_of(F.max("trans_date"))
        ).scalar()
        cards = cards.where(col(expiry_column) < latest_transaction_date)
    expired_condition = f"date(trans_date) > {expiry_column}"
    hits = dated(bank.transactions).join(cards, "card_num", condition=expired_condition)
    return hits.rows.select(
        "trans_id", "trans_date", owner_column, expiry_column
    ).distinct()


def _filter_bank_with_lookback(
    bank: BankTables, period: Period | None, lookback: timedelta
) -> BankTables:
    """Filter scans to the period plus lookback, as Spark won't push a time filter below a window."""
    return bank.during(period and period.with_lookback(lookback))


def _filter_to_period(rows: DataFrame, period: Period | None) -> DataFrame:
    return rows.where(period.holds("trans_date")) if period else rows
