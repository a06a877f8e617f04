"""Reference implementation of landing file ingestion, computed file by file without Spark."""

from __future__ import annotations

from cardsieve import schemas
from cardsieve.queries import common_sql as sql
from cardsieve.queries.files_sql import VALIDATE_LANDING_FILES
from cardsieve.sources.dataset import STAGING_TABLES
from tests.support.compare import connect
from tests.support.datasets import make_arrow_table
from tests.support.feed_files import read_feed_file


class ReferenceIngest:
    """Reads landing files and registers the accepted rows as the staging tables of `database`.

    `file_filter` is a SQL predicate that selects the files; `order` is the ORDER BY list for loading them.
    """

    def __init__(
        self,
        data_dir: str,
        file_filter: str = "true",
        order: str = "file_date_computed, file_name, folder",
    ) -> None:
        self.database = connect(data_dir)
        self.files = {}
        self.origins = []
        self.readable_by_day = {}
        rows_by_feed = {feed: [] for feed in STAGING_TABLES}
        files_query = f"""
            SELECT folder, file_name, info_type, file_date_computed, error, content
            FROM ({VALIDATE_LANDING_FILES}) JOIN landing_files USING (folder, file_name)
            WHERE {file_filter} ORDER BY {order}
        """
        for folder, name, feed, day, error, content in self.database.sql(
            files_query
        ).fetchall():
            rows = read_feed_file(name, content, schemas.FEED_FIELDS[feed])
            self.files[folder, name] = (feed, error, rows)
            if error is None:
                self.readable_by_day.setdefault(day, []).append(rows is not None)
            for row in (rows or []) if error is None else []:
                rows_by_feed[feed].append((len(self.origins), day, *row))
                self.origins.append((folder, name))
        for feed, table in STAGING_TABLES.items():
            self.database.execute(f"DROP VIEW {table}")
            self.database.register(
                table, make_arrow_table(schemas.staged(feed), rows_by_feed[feed])
            )

    def file_rows(self, workbooks: bool) -> list[tuple]:
        return [
            (folder, name, *numbered_row)
            for (folder, name), (_, _, rows) in self.files.items()
            if name.endswith(".xlsx") == workbooks
            for numbered_row in (
                [(0, None)] if rows is None else enumerate(rows, start=1)
            )
        ]

    def outcomes(self) -> list[tuple]:
        inserted_origins = [
            self.origins[row_id]
            for subquery in (sql.ADDED_TRANSACTIONS, sql.ADDED_BLACKLIST_ENTRIES)
            for (row_id,) in self.database.sql(
                f"SELECT row_id FROM {subquery}"
            ).fetchall()
        ]
        outcomes = []
        for (folder, name), (feed, error, rows) in self.files.items():
            if error or rows is None:
                outcome = (
                    error or "unreadable",
                    None,
                    None,
                    f"{folder}/archive/error/{name}.backup",
                )
            else:
                inserted_count = (
                    None
                    if feed == schemas.TERMINALS_FEED
                    else inserted_origins.count((folder, name))
                )
                outcome = (
                    None,
                    len(rows),
                    inserted_count,
                    f"{folder}/archive/{name}.backup",
                )
            outcomes.append((folder, name, *outcome))
        return outcomes

    def steps(self) -> list[tuple]:
        """Return per-date file counts (readable, unreadable, pending) and row counts from one load up to that date."""
        steps = []
        for day, readable_flags in sorted(self.readable_by_day.items()):
            date_filter = f"file_date <= DATE '{day}'"
            counts_query = f"""SELECT
                (SELECT count(DISTINCT trans_id) FROM {sql.loaded_transactions(date_filter)}),
                (SELECT count(DISTINCT passport_num) FROM {sql.loaded_blacklist(date_filter)}),
                (SELECT count(DISTINCT (terminal_id, effective_from)) FROM {sql.loaded_history(date_filter)})
            """
            pending_count = sum(
                len(flags)
                for file_date, flags in self.readable_by_day.items()
                if file_date > day
            )
            steps.append(
                (
                    day,
                    sum(readable_flags),
                    readable_flags.count(False),
                    pending_count,
                    *self.database.sql(counts_query).fetchall()[0],
                )
            )
        return steps
