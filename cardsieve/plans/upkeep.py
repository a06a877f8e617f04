"""Maintenance job that repairs and compacts a warehouse and propagates the repairs to the report."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from cardsieve.concurrency import run_concurrently
from cardsieve.functions.times import day_of, moment
from cardsieve.operators.keyed import union_all
from cardsieve.operators.linking import relocated
from cardsieve.operators.report import HIT_KEY
from cardsieve.operators.rules import DEFAULT_THRESHOLDS, RuleThresholds, find_hits
from cardsieve.plans.maintenance import compact_days, merge_late_snapshots
from cardsieve.plans.reporting import record_hits, replace_report_days, load_cardholders
from cardsieve.scratch import materialize, new_folder, scratch_scope
from cardsieve.sources import tables
from cardsieve.sources.warehouse import Warehouse
from cardsieve.storage import write_parquet


def run_maintenance(
    warehouse: Warehouse,
    snapshots_df: DataFrame,
    now: datetime,
    limits: RuleThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Merge late-arriving snapshots, compact transactions, record new hits and rebuild their report days.

    All changes are committed as one version, and table updates are idempotent. The result has counts
    per transaction day: stored `operations`, those `relocated` to another city by the repair,
    `hits_added`, `hits_lapsed` (still in the ledger but no longer detected), `report_rows`, and
    `rebuilt_rows` (report rows with this run's timestamp).
    """
    spark = warehouse.spark
    output_path = new_folder(spark, "maintenance")
    with scratch_scope(spark), warehouse.change() as change:
        old_history_df = change.read(tables.TERMINAL_HISTORY)
        old_ledger_df = change.read(tables.LEDGER)
        run_concurrently(
            spark,
            lambda: merge_late_snapshots(change, snapshots_df),
            lambda: compact_days(change),
        )

        bank = change.bank()
        cardholders_df = load_cardholders(change)
        hits_df, relocated_df = run_concurrently(
            spark,
            lambda: materialize(
                find_hits(bank, ["card_num"], limits=limits, holders=cardholders_df)
            ),
            lambda: relocated(bank.transactions, old_history_df, bank.terminal_history),
        )
        new_hits_df = record_hits(change, hits_df, None, now)
        replace_report_days(change, cardholders_df, new_hits_df, now)

        report_df = change.read(tables.REPORT)
        counts_df = _count_by_day(
            {
                "operations": bank.transactions.select("trans_date"),
                "relocated": relocated_df.select("trans_date"),
                "hits_added": new_hits_df.select("trans_date"),
                "hits_lapsed": old_ledger_df.join(hits_df, HIT_KEY, "left_anti").select(
                    "trans_date"
                ),
                "report_rows": report_df.select("event_dt"),
                "rebuilt_rows": report_df.where(col("report_dt") == moment(now)).select(
                    "event_dt"
                ),
            }
        )
        write_parquet(counts_df, output_path)
    return spark.read.schema(counts_df.schema).parquet(output_path)


def _count_by_day(timestamps_by_metric: Mapping[str, DataFrame]) -> DataFrame:
    """Count each metric's non-null timestamps by day, returning one column per metric."""
    labeled_df = union_all(
        df.toDF("time").dropna().withColumn("kind", lit(metric))
        for metric, df in timestamps_by_metric.items()
    )
    count_exprs = [
        count_if(col("kind") == metric).alias(metric) for metric in timestamps_by_metric
    ]
    return labeled_df.groupBy(day_of("time").alias("trans_day")).agg(*count_exprs)
