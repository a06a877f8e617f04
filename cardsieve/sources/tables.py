"""Warehouse table definitions: schemas and the partitioning used for reads and rewrites."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, pmod, when, xxhash64

from cardsieve import schemas
from cardsieve.functions.times import day_of
from cardsieve.operators.load_log import is_waiting
from cardsieve.operators.report import CONTACT_COLUMNS
from cardsieve.operators.snapshots import is_open

UNDATED = "undated"
OPEN = "open"
CLOSED = "closed"

# The number of partitions in a hash-partitioned table.
HASH_PARTS = 32


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. `part()` returns the partition expression. Writers may omit `optional` columns."""

    name: str
    required: Mapping[str, str]
    part: Callable[[], Column] | None = None
    optional: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> dict[str, str]:
        return {**self.required, **self.optional}


def partition_by_day(time: str) -> Callable[[], Column]:
    """Partition by day (yyyy-MM-dd), so processing a period reads and rewrites only its days."""
    return lambda: coalesce(day_of(time).cast("string"), lit(UNDATED))


def get_day_partitions(df: DataFrame, time: str) -> set[str]:
    """Return the distinct day partition values in `df`."""
    return {day for (day,) in df.select(partition_by_day(time)()).distinct().collect()}


def partition_by_hash(key: str) -> Callable[[], Column]:
    """Partition by the hash of `key`, so processing a few keys reads and rewrites only their partitions."""
    return lambda: pmod(xxhash64(key), HASH_PARTS).cast("string")


def get_partitions(df: DataFrame, table: Table) -> set[str]:
    """Return the partitions of `table` that the rows of `df` belong to."""
    return {partition for (partition,) in df.select(table.part()).distinct().collect()}


def partition_by_open_status(
    open_predicate: Callable[[], Column],
) -> Callable[[], Column]:
    """Split rows into a small open partition of mutable rows and an append-only closed partition."""
    return lambda: when(open_predicate(), OPEN).otherwise(CLOSED)


CARDS = Table(
    "stg_cards",
    schemas.CARD | schemas.AUDIT_DATES,
    partition_by_hash("card_num"),
    schemas.LAST_CHANGE,
)
ACCOUNTS = Table(
    "stg_accounts",
    schemas.ACCOUNT | schemas.AUDIT_DATES,
    partition_by_hash("account"),
    schemas.LAST_CHANGE,
)
CLIENTS = Table(
    "stg_clients",
    schemas.CLIENT | schemas.AUDIT_DATES,
    partition_by_hash("client_id"),
    schemas.LAST_CHANGE,
)
FRAUD_TYPES = Table(
    "meta_fraud_types", {"fraud_type_id": "int", "fraud_type": "string"}
)

TRANSACTIONS = Table(
    "dwh_fact_transactions",
    schemas.TRANSACTION,
    partition_by_day("trans_date"),
    schemas.SOURCE_METADATA,
)
BLACKLIST = Table(
    "dwh_fact_passport_blacklist",
    schemas.BLACKLIST_ENTRY,
    optional=schemas.SOURCE_METADATA,
)
TERMINAL_HISTORY = Table(
    "dwh_dim_terminals_hist",
    schemas.TERMINAL_VERSION,
    partition_by_open_status(is_open),
)

# Each hit stores its immutable card number, so the report avoids a join back to the transactions.
LEDGER = Table(
    "dwh_dim_fraud",
    schemas.HIT | {"card_num": "string", "create_dt": "date"},
    partition_by_day("trans_date"),
    {"update_dt": "date"},
)
REPORT = Table(
    "rep_fraud",
    schemas.REPORTED_EVENT | {"report_dt": "timestamp_ntz"},
    partition_by_day("event_dt"),
)

CORE_TABLES = (
    CARDS,
    ACCOUNTS,
    CLIENTS,
    FRAUD_TYPES,
    TRANSACTIONS,
    BLACKLIST,
    TERMINAL_HISTORY,
    LEDGER,
    REPORT,
)

ACCOUNT_HISTORY = Table(
    "dwh_dim_accounts_hist",
    {
        "account": "string",
        "version_no": "int",
        "valid_to": "date",
        "client": "string",
        "effective_from": "timestamp_ntz",
        "effective_to": "timestamp_ntz",
    },
)

LOAD_LOG = Table(
    "meta_file_processing_log", schemas.LOG_ENTRY, partition_by_open_status(is_waiting)
)

FILE_RECEIPTS = Table(
    "meta_file_receipts",
    {
        "id": "bigint",
        "directory": "string",
        "folder": "string",
        "file_name": "string",
        "size": "bigint",
        "modified_ns": "bigint",
        "error": "string",
        "rows_read": "bigint",
        "rows_added": "bigint",
    },
)

# Used to distinguish redelivered snapshots from late-arriving ones.
APPLIED_SNAPSHOTS = Table(
    "meta_applied_snapshots", {"file_date": "date", "checksum": "decimal(30,0)"}
)

# Invalid rows with their raw text. Row 0 represents an entire rejected file or snapshot.
QUARANTINE = Table(
    "meta_quarantine",
    {
        "feed": "string",
        **schemas.SOURCE_METADATA,
        "row_no": "bigint",
        "reason": "string",
        "cells": "array<string>",
    },
)

CHANGE_QUARANTINE = Table(
    "meta_change_quarantine",
    {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "record": "string",
        "reason": "string",
        "content": "string",
    },
)

FEED_CONFLICTS = Table(
    "meta_feed_conflicts",
    {
        "file_date": "date",
        "row_no": "bigint",
        "delivered": f"struct<{schemas.to_ddl(schemas.TRANSACTION)}>",
        "kept": f"struct<{schemas.to_ddl(schemas.TRANSACTION)}>",
    },
)

CARD_SKETCHES = Table(
    "rep_active_card_sketches",
    {"city": "string", "trans_day": "date", "operations": "bigint", "cards": "binary"},
)

# Streaming tables: state from previously processed rows (stg_) and results (rep_).
DOCUMENT_ALERTS = Table(
    "rep_document_alerts",
    schemas.OPERATION
    | {"reason": "string", "account": "string", "client_id": "string"},
    partition_by_day("trans_date"),
)
BAN_ALERTS = Table(
    "rep_ban_alerts",
    schemas.OPERATION | {"client_id": "string"} | schemas.BLACKLIST_ENTRY,
    partition_by_day("trans_date"),
)
WATCHED_OPERATIONS = Table(
    "stg_watched_operations",
    schemas.OPERATION | {"card_num": "string"},
    partition_by_hash("card_num"),
)

SEEN_REJECTS = Table(
    "stg_seen_rejects",
    schemas.OPERATION | {"card_num": "string", "amt": "decimal(14,2)"},
    partition_by_day("trans_date"),
)
REJECT_WINDOWS = Table(
    "rep_reject_windows",
    {
        "card_num": "string",
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "rejects": "bigint",
        "max_amt": "decimal(14,2)",
        "min_amt": "decimal(14,2)",
    },
    partition_by_day("window_start"),
)

VISITS = Table(
    "stg_visits",
    schemas.ACCOUNT_OPERATION | {"has_version": "boolean", "terminal_city": "string"},
    partition_by_day("trans_date"),
)
CITY_HITS = Table(
    "rep_city_changes",
    schemas.ACCOUNT_OPERATION
    | dict.fromkeys(("city", "previous_trans_id", "previous_city"), "string"),
    partition_by_day("trans_date"),
)

DEBITS = Table(
    "stg_debits",
    schemas.ACCOUNT_OPERATION | {"amt": "decimal(14,2)", "debit_result": "tinyint"},
    partition_by_day("trans_date"),
)
PROBE_HITS = Table(
    "rep_amount_probes",
    schemas.ACCOUNT_OPERATION | {"amt": "decimal(14,2)", "first_trans_id": "string"},
    partition_by_day("trans_date"),
)

LIVE_CONTACTS = Table(
    "stg_live_contacts",
    {
        "card_num": "string",
        "account": "string",
        "valid_to": "date",
        "passport_valid_to": "date",
    }
    | dict.fromkeys(CONTACT_COLUMNS, "string"),
)
LIVE_REPORT = Table(
    "rep_fraud_live",
    {"trans_id": "string", "account": "string"} | schemas.REPORTED_EVENT,
    partition_by_day("event_dt"),
)

# One row per ingestion attempt by the landing stream, so a redelivered file has multiple rows.
FILE_ATTEMPTS = Table(
    "meta_file_attempts",
    {
        name: data_type
        for name, data_type in FILE_RECEIPTS.columns.items()
        if name != "id"
    }
    | {"processing_dt": "timestamp_ntz"},
    partition_by_day("processing_dt"),
)

# Files from the last micro-batch, which must be archived before the next one starts.
STREAMED_FILES = Table(
    "meta_streamed_files",
    {
        name: FILE_RECEIPTS.columns[name]
        for name in ("directory", "file_name", "size", "modified_ns", "error")
    },
)

BY_NAME = {
    table.name: table for table in list(globals().values()) if isinstance(table, Table)
}
