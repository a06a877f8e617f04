"""Append-only alerts triggered by individual transactions. Alerts are never retracted."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, when, window

from cardsieve import schemas
from cardsieve.concurrency import run_concurrently
from cardsieve.functions.payments import is_rejected
from cardsieve.operators.conform import from_staging
from cardsieve.operators.facts import Facts
from cardsieve.operators.linking import get_card_holders, dated
from cardsieve.operators.rules import DOCUMENT_CHECKS, get_cardholder_documents
from cardsieve.plans.feeds import merge_feeds
from cardsieve.scratch import materialize
from cardsieve.sources import tables
from cardsieve.sources.tables import Table, get_day_partitions
from cardsieve.sources.warehouse import Change, Warehouse
from cardsieve.streaming.job import StreamJob


def document_alerts(warehouse: Warehouse, transactions_df: DataFrame) -> StreamJob:
    """Alert once per transaction and failed document check, using the master data as of arrival."""

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        reasons = [
            when(expr(condition), check) for check, condition in DOCUMENT_CHECKS.items()
        ]
        alerts_df = (
            dated(batch_df)
            .join(
                get_cardholder_documents(change.bank(days=()), "client_id"), "card_num"
            )
            .rows.withColumn("reason", explode(array(*reasons)))
            .where("reason IS NOT NULL")
        )
        _append_deduplicated(
            change, tables.DOCUMENT_ALERTS, alerts_df, ["trans_id", "reason"]
        )

    return StreamJob("document_alerts", warehouse, transactions_df, process_batch)


def ban_alerts(
    warehouse: Warehouse, transactions_df: DataFrame, bans_df: DataFrame
) -> StreamJob:
    """Alert on each transaction of a client whose passport is blacklisted by the staged `bans_df` stream.

    Each batch joins its transactions to all bans received so far. Earlier transactions are rescanned
    only when the batch adds a new ban for a client, and only in the partitions of the affected cards.
    """
    job_name = "ban_alerts"
    combined_df = transactions_df.select(
        *tables.WATCHED_OPERATIONS.columns
    ).unionByName(bans_df, allowMissingColumns=True)

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df, change.spark)
        raw_bans_df = from_staging(batch_df.where("row_id IS NOT NULL"), job_name)
        new_transactions_df, added_by_feed = run_concurrently(
            change.spark,
            lambda: change.append(tables.WATCHED_OPERATIONS, dated(batch_df).rows),
            lambda: merge_feeds(change, {schemas.BLACKLIST_FEED: raw_bans_df}),
        )
        bank = change.bank(days=())

        def get_banned_cards(blacklist_df: DataFrame) -> DataFrame:
            clients_df = bank.clients.join(blacklist_df, "passport_num").select(
                "client_id", *schemas.BLACKLIST_ENTRY
            )
            return get_card_holders(bank.cards, bank.accounts, clients_df, "inner")

        all_bans_df = bank.blacklist.where(col("channel") == job_name)
        alerts_df = (
            Facts(new_transactions_df)
            .join(get_banned_cards(all_bans_df), "card_num")
            .rows
        )
        newly_banned_cards_df = get_banned_cards(added_by_feed[schemas.BLACKLIST_FEED])
        if partitions := tables.get_partitions(
            newly_banned_cards_df, tables.WATCHED_OPERATIONS
        ):
            history = Facts(change.read(tables.WATCHED_OPERATIONS, partitions))
            alerts_df = alerts_df.unionByName(
                history.join(newly_banned_cards_df, "card_num").rows
            )
        _append_deduplicated(change, tables.BAN_ALERTS, alerts_df, ["trans_id"])

    return StreamJob(job_name, warehouse, combined_df, process_batch)


def reject_windows(
    warehouse: Warehouse,
    transactions_df: DataFrame,
    window_duration: timedelta = timedelta(minutes=20),
    slide_duration: timedelta = timedelta(minutes=5),
) -> StreamJob:
    """Count distinct rejected transactions per card in sliding event-time windows."""
    durations = [
        f"{duration.total_seconds()} seconds"
        for duration in (window_duration, slide_duration)
    ]

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        rejects_df = dated(batch_df).rows.where(
            is_rejected() & col("card_num").isNotNull()
        )
        new_rejects_df = _append_deduplicated(
            change, tables.SEEN_REJECTS, rejects_df, ["trans_id"]
        )
        windowed_df = new_rejects_df.select(
            "card_num", "amt", window("trans_date", *durations)
        ).selectExpr(
            "card_num",
            "window.start AS window_start",
            "window.end AS window_end",
            "1L AS rejects",
            "amt AS max_amt",
            "amt AS min_amt",
        )

        def merge_aggregates(existing_df: DataFrame) -> DataFrame:
            return (
                existing_df.unionByName(windowed_df)
                .groupBy("card_num", "window_start", "window_end")
                .agg(
                    F.sum("rejects").alias("rejects"),
                    F.max("max_amt").alias("max_amt"),
                    F.min("min_amt").alias("min_amt"),
                )
            )

        change.rewrite(
            tables.REJECT_WINDOWS,
            get_day_partitions(windowed_df, "window_start"),
            merge_aggregates,
        )

    return StreamJob("reject_windows", warehouse, transactions_df, process_batch)


def _append_deduplicated(
    change: Change, table: Table, df: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Append and return the distinct rows whose key is not already in the table.

    A duplicate has the same timestamp as its original, so only the batch's day partitions are scanned.
    """
    df = materialize(df.select(*table.columns).distinct(), change.spark)
    existing_df = change.read(table, get_day_partitions(df, "trans_date"))
    return change.append(table, df.join(existing_df, key_columns, "left_anti"))
