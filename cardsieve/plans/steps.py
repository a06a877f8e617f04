"""Load a backlog of landing files one file date at a time and report counts after each step."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from cardsieve.operators.keyed import union_all
from cardsieve.plans.ingest import FILE_IDENTITY, ingest
from cardsieve.schemas import to_ddl
from cardsieve.sources import tables
from cardsieve.sources.landing import Landing
from cardsieve.sources.warehouse import Version, Warehouse

COUNT_COLUMNS = (
    "files_loaded",
    "files_unreadable",
    "files_waiting",
    "transactions",
    "passports",
    "terminal_versions",
)

# Maps each cumulative count column to its append-only table and key column.
APPEND_ONLY_TABLES = {
    "transactions": (tables.TRANSACTIONS, "trans_id"),
    "passports": (tables.BLACKLIST, "passport_num"),
}


@dataclass(frozen=True)
class IngestStep:
    """State after ingesting one file date: its receipts, the warehouse version and the pending file count."""

    day: date
    receipts: DataFrame
    version: Version
    files_waiting: int

    def dated(self, df: DataFrame) -> DataFrame:
        return df.withColumn("step_date", lit(self.day))


def ingest_in_steps(warehouse: Warehouse, landing: Landing, now: datetime) -> DataFrame:
    """Load, log and archive accepted files one date at a time, and return one summary row per date.

    Each row counts the step's loaded and unreadable files, the accepted files still pending, and the
    distinct transactions, passports and terminal versions stored so far. After a failure, the
    next call resumes from the incomplete step.
    """
    steps = []

    def record_step(day: date, receipts_df: DataFrame, accepted_df: DataFrame) -> None:
        pending_df = landing.list_files().join(accepted_df, FILE_IDENTITY, "left_semi")
        steps.append(
            IngestStep(day, receipts_df, warehouse.current(), pending_df.count())
        )

    ingest(warehouse, landing, now, by_date=True, after_date=record_step)
    if not steps:
        return warehouse.spark.createDataFrame(
            [], to_ddl({"step_date": "date"} | dict.fromkeys(COUNT_COLUMNS, "bigint"))
        )
    counts_df = union_all(
        [
            *map(_count_files, steps),
            *map(_count_terminal_versions, steps),
            *_count_new_keys(steps),
        ]
    )
    summary_df = counts_df.groupBy("step_date").agg(
        *[expr(f"nvl(sum({name}), 0) AS {name}") for name in COUNT_COLUMNS]
    )
    # There is only one row per date, so an unpartitioned window is safe.
    return summary_df.withColumns(
        {
            name: F.sum(name).over(Window.orderBy("step_date"))
            for name in APPEND_ONLY_TABLES
        }
    )


def _count_files(step: IngestStep) -> DataFrame:
    counts_df = step.receipts.selectExpr(
        "count_if(error IS NULL) AS files_loaded",
        "count_if(error = 'unreadable') AS files_unreadable",
    )
    return step.dated(counts_df.withColumn("files_waiting", lit(step.files_waiting)))


def _count_terminal_versions(step: IngestStep) -> DataFrame:
    versions_df = (
        step.version.read(tables.TERMINAL_HISTORY)
        .select("terminal_id", "effective_from")
        .distinct()
    )
    return step.dated(versions_df.selectExpr("count(*) AS terminal_versions"))


def _count_new_keys(steps: Sequence[IngestStep]) -> Iterator[DataFrame]:
    """Count each key in the step where it first appears, so each table is read once for all steps."""
    prev_versions = [None, *(step.version for step in steps)]
    for name, (table, key) in APPEND_ONLY_TABLES.items():
        added_df = union_all(
            step.dated(step.version.read_since(table, prev_version))
            for step, prev_version in zip(steps, prev_versions)
        )
        first_seen_df = (
            added_df.dropna(subset=key)
            .groupBy(key)
            .agg(F.min("step_date").alias("step_date"))
        )
        yield first_seen_df.groupBy("step_date").agg(count("*").alias(name))
