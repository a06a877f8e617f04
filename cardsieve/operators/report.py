"""Build fraud report rows from rule hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators.facts import Facts
from cardsieve.operators.linking import BankTables, get_card_accounts, get_card_holders
from cardsieve.operators.rules import FRAUD_TYPES

HIT_KEY = ["trans_id", "fraud_type_id"]

# Client columns required by the report.
CONTACT_COLUMNS = (
    "client_id",
    "passport_num",
    "last_name",
    "first_name",
    "patronymic",
    "phone",
)


def fraud_types(spark: SparkSession) -> DataFrame:
    """Return a lookup table of fraud type IDs and their standard names."""
    values_sql = ", ".join(f"({type_id}, '{name}')" for type_id, name, _ in FRAUD_TYPES)
    return spark.sql(
        f"VALUES {values_sql} AS types (fraud_type_id, fraud_type)"
    ).coalesce(1)


def filter_unrecorded_hits(hits: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return hits with no ledger entry for the same transaction and fraud type."""
    return hits.join(ledger, HIT_KEY, "left_anti")


def get_card_contacts(bank: BankTables) -> DataFrame:
    """Return cards that have an account, with the cardholder columns for the rules and report.

    Blacklist status is not included.
    """
    clients = bank.clients.select("passport_valid_to", *CONTACT_COLUMNS)
    holders = get_card_holders(get_card_accounts(bank.cards), bank.accounts, clients)
    return holders.select("card_num", "account", "valid_to", *clients.columns)


def build_report_events(
    hits: DataFrame,
    bank: BankTables,
    type_names: DataFrame,
    *passthrough_cols: str,
    holders: DataFrame | None = None,
) -> DataFrame:
    """Build a report event with contact details for each hit whose `card_num` matches a client.

    `passthrough_cols` come first in the output. Pass an existing `get_card_contacts` result as
    `holders` to reuse it.
    """
    if holders is None:
        holders = get_card_holders(
            bank.cards, bank.accounts, bank.clients.select(*CONTACT_COLUMNS), "inner"
        )
    return build_events_from_cardholders(hits, holders, type_names, *passthrough_cols)


def build_events_from_cardholders(
    hits: DataFrame, holders: DataFrame, type_names: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Build report events using cardholder rows that already include `CONTACT_COLUMNS`."""
    contacts = holders.where("client_id IS NOT NULL").selectExpr(
        "card_num",
        "passport_num AS passport",
        "concat_ws(' ', last_name, first_name, patronymic) AS fio",
        "phone",
    )
    enriched_hits = (
        Facts(hits).join(contacts, "card_num").rows.join(type_names, "fraud_type_id")
    )
    return enriched_hits.selectExpr(
        *passthrough_cols,
        "trans_date AS event_dt",
        "passport",
        "fio",
        "phone",
        "fraud_type AS event_type",
    )
