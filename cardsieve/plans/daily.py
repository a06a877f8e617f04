"""The daily job: bootstrap, ingest the landing files, detect fraud and rebuild the report."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators.rules import DEFAULT_THRESHOLDS, RuleThresholds
from cardsieve.period import Period
from cardsieve.plans.bootstrap import bootstrap
from cardsieve.plans.ingest import get_failed_files, ingest
from cardsieve.plans.reporting import run_report
from cardsieve.sources import tables
from cardsieve.sources.landing import Landing
from cardsieve.sources.tables import Table
from cardsieve.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DailyResult:
    """The ingestion status of each file, the rebuilt period (if any) and the full report."""

    files: DataFrame
    period: Period | None
    report: DataFrame

    @property
    def file_errors(self) -> DataFrame:
        """The files that were rejected or unreadable in this run, by name."""
        return get_failed_files(self.files)


def run_daily(
    spark: SparkSession,
    landing_root: str,
    warehouse_root: str,
    settings_path: str | None,
    now: datetime,
    seeds: Mapping[Table, DataFrame] | None = None,
    limits: RuleThresholds = DEFAULT_THRESHOLDS,
    batch_end_dates: Sequence[date] = (),
    by_date: bool = False,
) -> DailyResult:
    """Run the daily job end to end. `seeds` populates master tables that are still empty.

    `batch_end_dates` splits a backlog into batches ending on those file dates, so only one batch
    is reprocessed after a failure. `by_date` creates one batch per file date.
    """
    warehouse = Warehouse(spark, warehouse_root)
    bootstrap(warehouse, seeds)
    files = ingest(
        warehouse, Landing(spark, landing_root), now, batch_end_dates, by_date=by_date
    )
    period = run_report(warehouse, settings_path, now, limits)
    return DailyResult(files, period, warehouse.read(tables.REPORT))
