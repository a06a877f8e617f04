"""Conversion of raw feed strings to warehouse types.

Each conformer preserves all rows and their raw values, and adds typed columns and a `reject_reason`
that is null for valid rows. Ids and other string fields are left unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, when

from cardsieve import schemas
from cardsieve.functions.parsing import is_blank, parse_amount, parse_day, parse_time

# Deduplication keeps the first row per key in this order.
INGESTION_ORDER = ("file_date", "file_name", "folder", "row_no")


def from_staging(staging_df: DataFrame, channel: str = "staging") -> DataFrame:
    """Add source metadata columns to staging rows so they match rows read from files."""
    null_string = lit(None).cast("string")
    return staging_df.withColumns(
        {
            "channel": lit(channel),
            "file_name": null_string,
            "folder": null_string,
            "row_no": col("row_id"),
        }
    )


def conform_transactions(raw: DataFrame) -> DataFrame:
    typed_df = raw.withColumns(
        {
            "trans_id": col("transaction_id"),
            "trans_date": parse_time("transaction_date"),
            "amt": parse_amount("amount"),
        }
    )
    return typed_df.withColumn(
        "reject_reason",
        when(is_blank("transaction_id"), "no_id")
        .when(_is_malformed("transaction_date", "trans_date"), "bad_date")
        .when(_is_malformed("amount", "amt"), "bad_amount"),
    )


def conform_blacklist(raw: DataFrame) -> DataFrame:
    typed_df = raw.withColumns(
        {"passport_num": col("passport"), "entry_dt": parse_day("date")}
    )
    return typed_df.withColumn(
        "reject_reason",
        when(is_blank("passport"), "no_id").when(
            _is_malformed("date", "entry_dt"), "bad_date"
        ),
    )


def conform_terminals(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reject_reason", when(is_blank("terminal_id"), "no_id"))


CONFORMERS = {
    schemas.TRANSACTIONS_FEED: conform_transactions,
    schemas.BLACKLIST_FEED: conform_blacklist,
    schemas.TERMINALS_FEED: conform_terminals,
}


def valid(conformed_df: DataFrame) -> DataFrame:
    return conformed_df.where(col("reject_reason").isNull())


def rejected(conformed_df: DataFrame, feed: str) -> DataFrame:
    """Return invalid rows in the quarantine schema: source metadata, reason and raw values."""
    return conformed_df.where(col("reject_reason").isNotNull()).select(
        lit(feed).alias("feed"),
        *schemas.SOURCE_METADATA,
        "row_no",
        col("reject_reason").alias("reason"),
        array(*schemas.FEED_FIELDS[feed]).alias("cells"),
    )


def _is_malformed(raw: str, typed: str) -> Column:
    """Check if a non-blank value failed to parse. Missing values are valid."""
    return col(typed).isNull() & ~is_blank(raw)
