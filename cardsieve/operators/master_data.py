"""Apply card, account and client changes as upserts or as SCD Type 2 history.

Each change contains the record's full new state. Changes are ordered by event time rather than
arrival time, so late and duplicate changes are safe to apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, to_json

from cardsieve.functions.times import version_end, truncate_to_second
from cardsieve.operators.facts import Facts, TableScale
from cardsieve.operators.keyed import last_per_key
from cardsieve.operators.sequences import Lookback, Sequences
from cardsieve.schemas import LAST_CHANGE

CHANGE_ORDER = ("changed_at", "change_id")

# Primary key of each record struct in a change event.
RECORD_KEYS = {
    "new_card": "card_num",
    "new_account": "account",
    "new_client": "client_id",
}


def get_keyed_changes(updates: DataFrame, record: str) -> DataFrame:
    """Return changes to `record` that have a non-null key, with the struct flattened."""
    valid_changes = updates.where(col(f"{record}.{RECORD_KEYS[record]}").isNotNull())
    return valid_changes.select(f"{record}.*", *CHANGE_ORDER)


def get_changes_without_key(updates: DataFrame, record: str) -> DataFrame:
    """Return changes rejected for a null key, with the record serialized as JSON."""
    is_missing_key = (
        col(record).isNotNull() & col(f"{record}.{RECORD_KEYS[record]}").isNull()
    )
    return updates.where(is_missing_key).select(
        *CHANGE_ORDER,
        lit(record).alias("record"),
        lit("no_id").alias("reason"),
        to_json(record).alias("content"),
    )


def upsert(stored: DataFrame, updates: DataFrame, record: str) -> DataFrame:
    """Return `stored` with the latest change for each key upserted.

    Inserted records take `create_dt` from the change date. Existing records keep `create_dt`, and
    `update_dt` changes only if a value differs. Each record tracks its last applied change, so
    stale changes in later batches are ignored. Stored rows are not shuffled unless the changes
    are too large to broadcast.
    """
    key = RECORD_KEYS[record]
    changes = get_keyed_changes(updates, record)
    value_cols = [name for name in changes.columns if name not in (key, *CHANGE_ORDER)]
    null_defaults = {
        name: lit(None).cast(data_type) for name, data_type in LAST_CHANGE.items()
    }
    stored = stored.withColumns(
        {
            name: null_defaults[name]
            for name in null_defaults
            if name not in stored.columns
        }
    )

    existing = stored.join(changes, key, "left_semi").withColumn(
        "old", struct(*value_cols)
    )
    latest_changes = last_per_key(changes, [key], CHANGE_ORDER).withColumn(
        "new", struct(*value_cols)
    )
    is_stale = "(changed_at, change_id) <= (last_changed_at, last_change_id)"
    upserted = (
        latest_changes.drop(*value_cols)
        .join(existing.drop(*value_cols), key, "left")
        .withColumn("new", expr(f"if({is_stale}, old, new)"))
        .selectExpr(
            key,
            "new.*",
            "if(old IS NULL, date(changed_at), create_dt) AS create_dt",
            "if(new != old, date(changed_at), update_dt) AS update_dt",
            *[
                f"if({is_stale}, last_{name}, {name}) AS last_{name}"
                for name in CHANGE_ORDER
            ],
        )
    )
    return stored.join(changes, key, "left_anti").unionByName(upserted)


def build_record_history(
    stored: DataFrame, updates: DataFrame, record: str
) -> DataFrame:
    """Build numbered SCD Type 2 versions from the stored state, skipping no-op changes.

    Version start times are truncated to seconds, so only the last change in each second is kept.
    The stored state has a null `effective_from` because its start is unknown.
    """
    key = RECORD_KEYS[record]
    changes = get_keyed_changes(updates, record)
    value_cols = [name for name in changes.columns if name not in (key, *CHANGE_ORDER)]
    states = changes.withColumn(
        "effective_from", truncate_to_second("changed_at")
    ).unionByName(stored.select(key, *value_cols), allowMissingColumns=True)
    latest_per_second = last_per_key(states, [key, "effective_from"], CHANGE_ORDER)
    sequences = Sequences(
        Facts.computed(latest_per_second, TableScale(states)), [key], ["effective_from"]
    )
    versions = (
        sequences.with_neighbours([Lookback("state", struct(*value_cols))])
        .where("NOT (state <=> state_1)")
        .select(key, *value_cols, "effective_from")
    )
    numbered = sequences.of(sequences.of(versions).numbered("version_no"))
    return numbered.with_neighbours(ahead=["effective_from"]).select(
        key,
        col("version_no").cast("int"),
        *value_cols,
        "effective_from",
        version_end("next_effective_from").alias("effective_to"),
    )
