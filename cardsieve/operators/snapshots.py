"""Maintain the SCD Type 2 terminal history from full daily snapshots.

One job can apply any number of snapshots, with the same result as applying them sequentially.
Windows are partitioned by terminal with at most one row per day, so they are not prone to skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    explode,
    expr,
    get,
    lag,
    last,
    lead,
    lit,
    posexplode,
    struct,
    when,
)

from cardsieve.functions.times import (
    OPEN_END,
    day_array,
    day_of,
    midnight,
    moment,
    version_end,
)
from cardsieve.operators.conform import INGESTION_ORDER, conform_terminals, valid
from cardsieve.operators.joins import join_summary
from cardsieve.operators.keyed import collect_distinct_days, first_per_key, last_per_key
from cardsieve.schemas import TERMINAL_ATTRIBUTES, TERMINAL_VERSION
from cardsieve.scratch import materialize


def is_open() -> Column:
    return col("effective_to") == moment(OPEN_END)


def last_snapshot_time(history: DataFrame) -> Column:
    """Return the latest `effective_from` as a scalar subquery; null if the history is empty."""
    return history.agg(F.max("effective_from")).scalar()


def is_stale(history: DataFrame, date_column: str = "file_date") -> Column:
    """Return whether the snapshot date is at or before the start of the latest stored version."""
    return coalesce(midnight(date_column) <= last_snapshot_time(history), lit(False))


def deduplicate_snapshots(raw: DataFrame) -> DataFrame:
    """Keep the first ingested row for each snapshot date and terminal ID."""
    valid_df = valid(conform_terminals(raw)).select(
        "terminal_id", _attributes_struct(), *INGESTION_ORDER
    )
    deduplicated_df = first_per_key(
        valid_df, ["terminal_id", "file_date"], INGESTION_ORDER[1:]
    )
    return deduplicated_df.select("terminal_id", "file_date", "state")


def get_snapshot_dates(raw: DataFrame) -> list[date]:
    """Return the snapshot dates with at least one valid terminal record."""
    return collect_distinct_days(valid(conform_terminals(raw)), "file_date")


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return each terminal's open version, taking the latest if a corrupt history has several."""
    return last_per_key(history.where(is_open()), ["terminal_id"], ["effective_from"])


def diff_latest_snapshot(history: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the terminals that are new, changed or deleted in the latest snapshot."""
    latest_date = valid(conform_terminals(raw)).agg(F.max("file_date")).scalar()
    latest_snapshot = deduplicate_snapshots(raw.where(col("file_date") == latest_date))
    current_versions = get_current_versions(history).select(
        "terminal_id", _attributes_struct("stored"), "deleted_flg"
    )
    change_type = expr("""CASE WHEN stored IS NULL THEN 'new'
                WHEN state IS NULL THEN if(deleted_flg = 1, NULL, 'deleted')
                WHEN deleted_flg = 1 OR state != stored THEN 'changed' END""")
    return (
        latest_snapshot.join(current_versions, "terminal_id", "full")
        .select(
            "terminal_id",
            change_type.alias("change"),
            coalesce("state", "stored").alias("state"),
        )
        .where(col("change").isNotNull() & latest_date.isNotNull())
        .select("terminal_id", "change", "state.*")
    )


def apply_snapshots(
    history: DataFrame, raw: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return the history with the snapshots for `days` applied.

    `days` must be in ascending order and newer than the history. Closed versions pass through
    unchanged, so callers may omit them.
    """
    history = history.select(*TERMINAL_VERSION)
    if not days:
        return history.distinct()
    new_versions = materialize(
        _build_new_versions(get_current_versions(history), raw, days)
    )
    first_changes = new_versions.groupBy("terminal_id").agg(
        F.min("effective_from").alias("superseded_at")
    )
    effective_to = when(is_open(), version_end("superseded_at")).otherwise(
        col("effective_to")
    )
    existing_versions = join_summary(
        history.distinct(), first_changes, "terminal_id", "left"
    )
    return (
        existing_versions.withColumn("effective_to", effective_to)
        .select(*TERMINAL_VERSION)
        .unionByName(new_versions)
    )


def repair_with_late_snapshots(history: DataFrame, raw: DataFrame) -> DataFrame:
    """Rebuild the history without gaps or overlaps, applying late-arriving snapshots.

    A late snapshot overrides only its own date. On other dates, a terminal uses its latest stored
    version as of that date. Its state can therefore change only on a version's start date, on a
    late snapshot's date, or on the day after a late snapshot.
    """
    late_dates = get_snapshot_dates(raw.where(is_stale(history)))
    boundary_dates = sorted(
        {*late_dates, *(day + timedelta(days=1) for day in late_dates)}
    )
    late_date_array = day_array(late_dates)

    stored_versions = history.select(
        "terminal_id",
        day_of("effective_from").alias("day"),
        struct("effective_from", "deleted_flg", _attributes_struct()).alias("stored"),
    )
    late_snapshots = deduplicate_snapshots(
        raw.where(array_contains(late_date_array, col("file_date")))
    ).selectExpr("terminal_id", "file_date AS day", "state AS listed")
    combined_df = stored_versions.unionByName(late_snapshots, allowMissingColumns=True)
    date_spine = (
        combined_df.select("terminal_id")
        .distinct()
        .withColumn("day", explode(day_array(boundary_dates)))
    )

    window = Window.partitionBy("terminal_id").orderBy("day")
    state = when(array_contains(late_date_array, col("day")), col("listed")).when(
        col("stored.deleted_flg") != 1, col("stored.state")
    )
    changes = (
        combined_df.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("terminal_id", "day")
        .agg(F.max("stored").alias("stored"), F.max("listed").alias("listed"))
        .withColumn("stored", last("stored", ignorenulls=True).over(window))
        .withColumn("state", state)
        .withColumn("previous", lag("state").over(window))
        .where("NOT (state <=> previous)")
        .selectExpr(
            "terminal_id",
            "day",
            "coalesce(state, previous) AS state",
            "int(state IS NULL) AS deleted_flg",
        )
    )
    return _to_history_rows(changes)


def get_active_terminals_as_of(
    history: DataFrame, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return the active terminals and their attributes as of each timestamp."""
    matching_versions = history.withColumn(
        "as_of", explode(array(*map(moment, timestamps)))
    ).where("as_of BETWEEN effective_from AND effective_to")
    effective_versions = last_per_key(
        matching_versions, ["as_of", "terminal_id"], ["effective_from"]
    )
    return effective_versions.where("deleted_flg != 1").select(
        "as_of", "terminal_id", *TERMINAL_ATTRIBUTES, "effective_from"
    )


def _build_new_versions(
    current_versions: DataFrame, raw: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Build new terminal versions by comparing consecutive snapshots.

    Snapshots are numbered from 1, with the history's active terminals as snapshot 0. A record
    opens a version unless it is unchanged from the previous snapshot. A soft delete follows if
    the terminal is missing from the next snapshot.
    """
    snapshot_dates = day_array(days)
    snapshots = deduplicate_snapshots(
        raw.where(col("file_date").between(days[0], days[-1]))
    ).select(
        "terminal_id",
        "state",
        array_position(snapshot_dates, col("file_date")).alias("number"),
    )
    active_terminals = current_versions.where("deleted_flg != 1").select(
        "terminal_id", _attributes_struct(), lit(0).alias("number")
    )

    snapshot_number = col("number")
    window = Window.partitionBy("terminal_id").orderBy("number")
    previous_state = when(
        lag(snapshot_number).over(window) == snapshot_number - 1,
        lag("state").over(window),
    )
    is_new_version = (snapshot_number > 0) & ~previous_state.eqNullSafe(col("state"))
    is_deleted_next = (snapshot_number < len(days)) & ~lead(snapshot_number).over(
        window
    ).eqNullSafe(snapshot_number + 1)
    changes = (
        snapshots.where(snapshot_number > 0)
        .unionByName(active_terminals)
        .withColumn("events", array(is_new_version, is_deleted_next))
        .select("*", posexplode("events").alias("deleted_flg", "happens"))
        .where("happens")
        .withColumn(
            "day",
            get(snapshot_dates, (snapshot_number + col("deleted_flg") - 1).cast("int")),
        )
    )
    return _to_history_rows(changes)


def _to_history_rows(changes: DataFrame) -> DataFrame:
    next_change_date = lead("day").over(
        Window.partitionBy("terminal_id").orderBy("day")
    )
    return changes.select(
        "terminal_id",
        "state.*",
        midnight("day").alias("effective_from"),
        version_end(midnight(next_change_date)).alias("effective_to"),
        "deleted_flg",
    )


def _attributes_struct(name: str = "state") -> Column:
    """Pack the terminal attributes into a struct, which makes field comparisons null-safe."""
    return struct(*TERMINAL_ATTRIBUTES).alias(name)
