"""A directory of Parquet tables containing a warehouse export and input data pending load."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from cardsieve import schemas
from cardsieve.operators.conform import from_staging
from cardsieve.operators.linking import BankTables
from cardsieve.sources import tables
from cardsieve.sources.tables import Table
from cardsieve.sources.warehouse import Warehouse

TABLE_COLUMNS = {
    "dwh_transactions": schemas.TRANSACTION,
    "dwh_blacklist": schemas.BLACKLIST_ENTRY,
    "dwh_terminals_hist": schemas.TERMINAL_VERSION,
    "stg_cards": schemas.CARD | schemas.AUDIT_DATES,
    "stg_accounts": schemas.ACCOUNT | schemas.AUDIT_DATES,
    "stg_clients": schemas.CLIENT | schemas.AUDIT_DATES,
    "master_updates": schemas.MASTER_UPDATE,
    "txn_feed": schemas.staged(schemas.TRANSACTIONS_FEED),
    "blacklist_feed": schemas.staged(schemas.BLACKLIST_FEED),
    "terminal_feed": schemas.staged(schemas.TERMINALS_FEED),
    "landing_files": {
        "folder": "string",
        "file_name": "string",
        "modified_at": "timestamp_ntz",
        "content": "binary",
    },
    "load_log": schemas.LOG_ENTRY,
}

# Maps each warehouse table to the dataset table that holds its export.
EXPORTS = {
    tables.TRANSACTIONS: "dwh_transactions",
    tables.BLACKLIST: "dwh_blacklist",
    tables.TERMINAL_HISTORY: "dwh_terminals_hist",
    tables.CARDS: "stg_cards",
    tables.ACCOUNTS: "stg_accounts",
    tables.CLIENTS: "stg_clients",
    tables.LOAD_LOG: "load_log",
}

# Maps each feed to its staging table in the dataset.
STAGING_TABLES = {
    schemas.TRANSACTIONS_FEED: "txn_feed",
    schemas.BLACKLIST_FEED: "blacklist_feed",
    schemas.TERMINALS_FEED: "terminal_feed",
}


class Dataset:
    """Read-only access to the tables stored at `<folder>/<name>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(TABLE_COLUMNS[name])).parquet(
            self.path(name)
        )

    def bank(self) -> BankTables:
        return BankTables(
            transactions=self["dwh_transactions"],
            cards=self["stg_cards"],
            accounts=self["stg_accounts"],
            clients=self["stg_clients"],
            blacklist=self["dwh_blacklist"],
            terminal_history=self["dwh_terminals_hist"],
        )

    def staged_feeds(self, *feeds: str) -> dict[str, DataFrame]:
        """Return the staged rows for the given feeds, defaulting to all three."""
        return {
            feed: from_staging(self[STAGING_TABLES[feed]])
            for feed in feeds or STAGING_TABLES
        }

    def seeds(self) -> dict[Table, DataFrame]:
        """Return the seed data for populating empty master data tables."""
        master_tables = (tables.CARDS, tables.ACCOUNTS, tables.CLIENTS)
        return {table: self[EXPORTS[table]] for table in master_tables}

    def attach_to(self, warehouse: Warehouse, without: Collection[Table] = ()) -> None:
        """Register the exported tables with a warehouse without copying their files."""
        with warehouse.change() as change:
            for table, name in EXPORTS.items():
                if table not in without:
                    change.attach(table, self.path(name))
