"""Versioned Parquet tables under one root, with atomic multi-table commits.

Spark's built-in overwrite deletes before it writes, and leaves a stale day partition in place if
its replacement is empty. Instead, every write goes to a new folder, and a small numbered manifest
in `_versions` lists the folders that make up each table. A job that fails before committing its
manifest has no visible effect, and readers keep the snapshot they opened.
"""

from __future__ import annotations

import copy
import hashlib
import json
import threading
import uuid
from collections.abc import Callable, Container, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.times import day_of
from cardsieve.operators.linking import BankTables
from cardsieve.schemas import to_ddl
from cardsieve.sources import tables
from cardsieve.sources.tables import Table
from cardsieve.storage import Location, write_parquet

# Sentinel partition values for folders that may contain rows from any partition: external data
# and the folders of unpartitioned tables, respectively.
ATTACHED = "attached"
MIXED = "mixed"

_publish_lock = threading.Lock()


class ConcurrentChangeError(RuntimeError):
    """Another job committed to the same table first. This change was not committed and can be retried."""


class Version:
    """A snapshot of the warehouse.

    `folders` maps each table to its folders and their partition values. `marks` holds the
    progress markers that jobs commit together with their data.
    """

    def __init__(
        self, spark: SparkSession, root: str, number: int, content: dict
    ) -> None:
        self.spark = spark
        self.root = root
        self.number = number
        self.folders: dict[str, dict[str, str | None]] = content["folders"]
        self.marks: dict[str, object] = content["marks"]

    def read(self, table: Table, parts: Container[str] | None = None) -> DataFrame:
        """Read the table, or at least the given partitions. A missing table reads as empty."""
        return self._scan(table, self._folders_with(table, parts))

    def read_since(self, table: Table, base_version: Version | None) -> DataFrame:
        """Read the rows written after `base_version`, or all rows if it is None."""
        base_folders = base_version.folders.get(table.name, {}) if base_version else {}
        return self._scan(
            table,
            [
                folder
                for folder in self._folders_with(table, None)
                if folder not in base_folders
            ],
        )

    def bank(self, days: Container[str] | None = None) -> BankTables:
        """Return the input tables for the fraud rules, with at least the transactions for `days`."""
        return BankTables(
            transactions=self.read(tables.TRANSACTIONS, days),
            cards=self.read(tables.CARDS),
            accounts=self.read(tables.ACCOUNTS),
            clients=self.read(tables.CLIENTS),
            blacklist=self.read(tables.BLACKLIST),
            terminal_history=self.read(tables.TERMINAL_HISTORY),
        )

    def master_state(self) -> str:
        """Return a fingerprint of the file paths backing the cards, accounts and clients tables."""
        files = [
            sorted(self.read(table).inputFiles())
            for table in (tables.CARDS, tables.ACCOUNTS, tables.CLIENTS)
        ]
        return hashlib.sha256(json.dumps(files).encode()).hexdigest()

    def register_views(self) -> None:
        """Register each table in this version as a temporary view of the same name."""
        for name in self.folders:
            self.read(tables.BY_NAME[name]).createOrReplaceTempView(name)

    def last_transaction_day(self) -> date | None:
        """Return the latest transaction date, scanning only folders that are not partitioned by day."""
        partitions = set(self.folders.get(tables.TRANSACTIONS.name, {}).values()) - {
            tables.UNDATED
        }
        latest_day = max(
            map(date.fromisoformat, partitions - {ATTACHED, MIXED}), default=None
        )
        if partitions.isdisjoint({ATTACHED, MIXED}):
            return latest_day
        unpartitioned_df = self.read(tables.TRANSACTIONS, parts=())
        recent_df = (
            unpartitioned_df.where(f"trans_date >= '{latest_day}'")
            if latest_day
            else unpartitioned_df
        )
        return recent_df.agg(day_of(F.max("trans_date"))).first()[0] or latest_day

    def _folders_with(self, table: Table, parts: Container[str] | None) -> list[str]:
        return [
            folder
            for folder, partition in self.folders.get(table.name, {}).items()
            if parts is None or partition in (ATTACHED, MIXED) or partition in parts
        ]

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            null_exprs = [
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in table.columns.items()
            ]
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
        paths = [
            folder if ":" in folder else f"{self.root}/{folder}" for folder in folders
        ]
        return self.spark.read.schema(to_ddl(table.columns)).parquet(*paths)


class Change(Version):
    """An uncommitted version. It reads its own writes, which are invisible to others until commit.

    Different tables may be written from different threads.
    """

    def __init__(
        self, spark: SparkSession, root: str, number: int, content: dict
    ) -> None:
        super().__init__(spark, root, number, content)
        self.written_tables: set[str] = set()

    def create(self, table: Table) -> None:
        """Create the table if it does not exist, writing an empty file that holds its schema."""
        if table.name not in self.folders:
            folder = self._new_folder(table)
            write_parquet(self.read(table), f"{self.root}/{folder}")
            self.folders[table.name] = {folder: tables.UNDATED if table.part else MIXED}

    def attach(self, table: Table, path: str) -> None:
        """Add external Parquet data to the table without copying or ever modifying it."""
        self.folders.setdefault(table.name, {})[
            Location(self.spark, path).qualified
        ] = ATTACHED

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` to the table and return the written rows, read back from storage."""
        return self._write(table, df)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the written rows, read back from storage."""
        self.empty(table)
        return self._write(table, df)

    def rewrite(
        self,
        table: Table,
        parts: Container[str] | None,
        transform: Callable[[DataFrame], DataFrame],
        range_columns: Sequence[str] = (),
    ) -> None:
        """Replace the rows of `read(table, parts)` with the result of applying `transform` to them.

        The input can include rows from other partitions, which `transform` must pass through. If
        its output is already range-partitioned so that each table partition stays together, pass
        those columns as `range_columns` to avoid a shuffle.
        """
        self._rewrite(table, self._folders_with(table, parts), transform, range_columns)

    def merge_folders(self, table: Table, parts: Iterable[str]) -> None:
        """Compact only the given partitions into fewer files without changing their rows.

        A folder much larger than all smaller ones combined is skipped, so the cost scales with
        the newly added data rather than the partition size.
        """
        folders = []
        for partition in parts:
            partition_folders = [
                folder
                for folder, folder_partition in self.folders[table.name].items()
                if folder_partition == partition
            ]
            folders_by_size = sorted(
                (Location(self.spark, f"{self.root}/{folder}").size(), folder)
                for folder in partition_folders
            )
            while folders_by_size and folders_by_size[-1][0] > 2 * sum(
                size for size, _ in folders_by_size[:-1]
            ):
                folders_by_size.pop()
            folders += [folder for _, folder in folders_by_size]
        if folders:
            self._rewrite(table, folders, lambda df: df.hint("rebalance"))

    def empty(self, table: Table) -> None:
        self.folders[table.name] = {}

    def start_over(self) -> None:
        """Drop all tables and progress markers. Data files are retained for earlier versions."""
        self.folders.clear()
        self.marks.clear()

    def _rewrite(
        self,
        table: Table,
        folders: list[str],
        transform: Callable[[DataFrame], DataFrame],
        range_columns: Sequence[str] = (),
    ) -> None:
        self._write(table, transform(self._scan(table, folders)), range_columns)
        for folder in folders:
            del self.folders[table.name][folder]

    def _write(
        self, table: Table, df: DataFrame, range_columns: Sequence[str] = ()
    ) -> DataFrame:
        missing_columns = table.optional.keys() - set(df.columns)
        df = df.selectExpr(
            *[
                f"CAST({'NULL' if name in missing_columns else name} AS {data_type}) AS {name}"
                for name, data_type in table.columns.items()
            ]
        )
        folder = self._new_folder(table)
        path = f"{self.root}/{folder}"
        if table.part:
            df = df.withColumn("part", table.part())
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            df = (
                df.sortWithinPartitions("part", *range_columns)
                if range_columns
                else df.hint("rebalance", "part")
            )
            write_parquet(df, path, "part")
            partition_folders = Location(self.spark, path).names("part=*")
            written_folders = {
                f"{folder}/{name}": name.removeprefix("part=")
                for name in partition_folders
            }
        else:
            write_parquet(df, path)
            written_folders = {folder: MIXED}
        self.folders.setdefault(table.name, {}).update(written_folders)
        self.written_tables.add(table.name)
        return self._scan(table, list(written_folders))

    def _new_folder(self, table: Table) -> str:
        return f"{table.name}/{self.number + 1:010d}-{uuid.uuid4().hex}"


class Warehouse:
    """The tables under `root`, supporting concurrent readers and one writer per table."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, root).qualified
        self._last_seen = 0

    def current(self) -> Version:
        return Version(self.spark, self.root, *self._latest())

    def read(self, table: Table, parts: Container[str] | None = None) -> DataFrame:
        return self.current().read(table, parts)

    @contextmanager
    def change(self) -> Iterator[Change]:
        """Atomically commit all writes in the `with` block as one new version, unless it raises.

        Other jobs may commit concurrently, as long as they write to different tables.
        """
        number, base_manifest = self._latest()
        staged_manifest = copy.deepcopy(base_manifest)
        yield Change(self.spark, self.root, number, staged_manifest)
        if staged_manifest == base_manifest:
            return
        with _publish_lock:
            number, latest_manifest = self._latest()
            merged_manifest = {
                key: _merge_changes(
                    base_manifest[key], staged_manifest[key], latest_manifest[key]
                )
                for key in latest_manifest
            }
            try:
                self._version_file(number + 1).publish(
                    json.dumps(merged_manifest, indent=1)
                )
            except FileExistsError as error:
                raise ConcurrentChangeError(
                    f"version {number + 1} was taken"
                ) from error

    def retired_folders(self) -> list[str]:
        """List the folders not referenced by the current version, as candidates for a retention job.

        They are never deleted here: a reader of an earlier version may still need one, and a
        running job may be about to commit one.
        """
        root = Location(self.spark, self.root)
        referenced_paths = {
            f"{self.root}/{folder}"
            for folders in self.current().folders.values()
            for folder in folders
        }
        folder_glob = f"{{{','.join(tables.BY_NAME)}}}/*"
        partition_paths = set(root.paths(f"{folder_glob}/part=*"))
        unpartitioned_paths = set(root.paths(folder_glob)) - {
            path.rpartition("/")[0] for path in partition_paths
        }
        return sorted((partition_paths | unpartitioned_paths) - referenced_paths)

    def _latest(self) -> tuple[int, dict]:
        """Return the latest version number and its manifest.

        Version numbers are contiguous, so an exponential search avoids listing the directory.
        """
        number, step = self._last_seen, 1
        while step:
            if self._version_file(number + step).exists():
                number, step = number + step, 2 * step
            else:
                step //= 2
        self._last_seen = number
        if not number:
            return 0, {"folders": {}, "marks": {}}
        return number, json.loads(self._version_file(number).read_bytes())

    def _version_file(self, number: int) -> Location:
        return Location(self.spark, f"{self.root}/_versions/{number:010d}.json")


def _merge_changes(base: dict, staged: dict, latest: dict) -> dict:
    """Three-way merge the changes from `base` to `staged` into `latest`, raising on conflicts."""
    changed_keys = {key for key in base | staged if base.get(key) != staged.get(key)}
    if conflicts := sorted(
        key for key in changed_keys if base.get(key) != latest.get(key)
    ):
        raise ConcurrentChangeError(f"another job has changed {', '.join(conflicts)}")
    retained_entries = {
        key: entry for key, entry in latest.items() if key not in changed_keys
    }
    return retained_entries | {
        key: entry for key, entry in staged.items() if key in changed_keys
    }
