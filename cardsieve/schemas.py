"""Schemas of the warehouse tables and their source feeds.

Business keys are strings to preserve leading zeros. Timestamps are local, with no time zone.
"""

from __future__ import annotations

from collections.abc import Mapping


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


TRANSACTION = {
    "trans_id": "string",
    "trans_date": "timestamp_ntz",
    "card_num": "string",
    "oper_type": "string",
    "amt": "decimal(14,2)",
    "oper_result": "string",
    "terminal": "string",
}

BLACKLIST_ENTRY = {"passport_num": "string", "entry_dt": "date"}

TERMINAL_ATTRIBUTES = ("terminal_type", "terminal_city", "terminal_address")

TERMINAL_VERSION = {
    "terminal_id": "string",
    **dict.fromkeys(TERMINAL_ATTRIBUTES, "string"),
    "effective_from": "timestamp_ntz",
    "effective_to": "timestamp_ntz",
    "deleted_flg": "int",
}

CARD = {"card_num": "string", "account": "string"}

ACCOUNT = {"account": "string", "valid_to": "date", "client": "string"}

CLIENT = {
    "client_id": "string",
    "last_name": "string",
    "first_name": "string",
    "patronymic": "string",
    "date_of_birth": "date",
    "passport_num": "string",
    "passport_valid_to": "date",
    "phone": "string",
}

AUDIT_DATES = {"create_dt": "date", "update_dt": "date"}

# The latest change applied to a master data record.
LAST_CHANGE = {"last_change_id": "bigint", "last_changed_at": "timestamp_ntz"}

MASTER_UPDATE = {
    "change_id": "bigint",
    "changed_at": "timestamp_ntz",
    "new_card": f"struct<{to_ddl(CARD)}>",
    "new_account": f"struct<{to_ddl(ACCOUNT)}>",
    "new_client": f"struct<{to_ddl(CLIENT)}>",
}

OPERATION = {"trans_id": "string", "trans_date": "timestamp_ntz"}

ACCOUNT_OPERATION = OPERATION | {"account": "string"}

HIT = OPERATION | {"fraud_type_id": "int"}

REPORTED_EVENT = {
    "event_dt": "timestamp_ntz",
    "passport": "string",
    "fio": "string",
    "phone": "string",
    "event_type": "string",
}

LOG_ENTRY = {
    "id": "bigint",
    "folder": "string",
    "file_name": "string",
    "info_type": "string",
    "data_format": "string",
    "file_date": "string",
    "file_date_computed": "date",
    "create_dt": "timestamp_ntz",
    "processing_dt": "timestamp_ntz",
    "error": "string",
}

# Names of the three daily feeds as they appear in file names, and their required header columns.
TRANSACTIONS_FEED = "transactions"
BLACKLIST_FEED = "passport_blacklist"
TERMINALS_FEED = "terminals"
FEED_FIELDS = {
    TRANSACTIONS_FEED: (
        "transaction_id",
        "transaction_date",
        "amount",
        "card_num",
        "oper_type",
        "oper_result",
        "terminal",
    ),
    BLACKLIST_FEED: ("date", "passport"),
    TERMINALS_FEED: ("terminal_id", *TERMINAL_ATTRIBUTES),
}

FEED_FILE = {
    "folder": "string",
    "file_name": "string",
    "info_type": "string",
    "file_date_computed": "date",
}

FILE_ROW = FEED_FILE | {"row_no": "bigint", "cells": "array<string>"}

# A row's ingestion channel and source file. Rows from staging tables have only the file date.
SOURCE_METADATA = {
    "channel": "string",
    "file_date": "date",
    "file_name": "string",
    "folder": "string",
}


def staged(feed: str) -> dict[str, str]:
    """Return the schema of a feed's staging table, which stores the feed fields as raw strings."""
    return {
        "row_id": "bigint",
        "file_date": "date",
        **dict.fromkeys(FEED_FIELDS[feed], "string"),
    }
