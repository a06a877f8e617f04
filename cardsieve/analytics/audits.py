"""Data quality checks on feeds and warehouse tables for issues that could let fraud go undetected."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    lead,
    length,
    lit,
    overlay,
    regexp_replace,
    struct,
    when,
)

from cardsieve.functions.parsing import is_blank
from cardsieve.functions.payments import sum_amounts
from cardsieve.functions.times import SECOND, day_array, day_of, is_within_interval
from cardsieve.operators.conform import conform_blacklist, conform_transactions, valid
from cardsieve.operators.facts import Facts, TableScale
from cardsieve.operators.joins import join_summary
from cardsieve.operators.keyed import (
    filter_by_batch_keys,
    collect_distinct_days,
    first_per_key,
)
from cardsieve.operators.linking import (
    BankTables,
    get_card_holders,
    dated,
    get_earliest_blacklist_entries,
    build_terminal_timeline,
    with_blacklist_status,
)
from cardsieve.operators.sequences import Lookback, Sequences
from cardsieve.operators.snapshots import is_open
from cardsieve.schemas import TERMINAL_ATTRIBUTES, TERMINAL_VERSION, TRANSACTION

PASSPORT_DIGITS = 10


def classify_staged_transactions(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Label each staged transaction with an `outcome`: rejected, added, repeated or conflicting.

    `delivered` is the parsed input row. `kept` is the existing or to-be-inserted warehouse row
    for the same transaction ID.
    """
    staged = conform_transactions(raw).select(
        "file_date",
        "row_no",
        when(col("reject_reason").isNull(), col("trans_id")).alias("trans_id"),
        struct(*TRANSACTION).alias("delivered"),
    )
    incoming = staged.where("trans_id IS NOT NULL").selectExpr(
        "trans_id", "struct(file_date, row_no) AS first", "delivered AS kept"
    )
    batch_ids = raw.where(~is_blank("transaction_id")).selectExpr(
        "transaction_id AS trans_id"
    )
    existing = filter_by_batch_keys(stored, batch_ids, "trans_id").select(
        "trans_id", struct(*TRANSACTION).alias("kept")
    )
    # Existing rows take precedence: their file position is null, and nulls sort first.
    candidates = incoming.unionByName(existing, allowMissingColumns=True)
    deduplicated = first_per_key(candidates, ["trans_id"], ["first"])
    return join_summary(staged, deduplicated, "trans_id", "left").selectExpr(
        "file_date",
        "row_no",
        "delivered",
        "kept",
        """CASE WHEN trans_id IS NULL THEN 'rejected'
                WHEN first.row_no = row_no THEN 'added'
                WHEN delivered = kept THEN 'repeated'
                ELSE 'conflicting' END AS outcome""",
    )


def reconcile_staged_transactions(classified: DataFrame) -> DataFrame:
    """Summarize outcome counts, late arrivals and the total amount added per file date."""
    is_added = col("outcome") == "added"
    return classified.groupBy("file_date").agg(
        count("*").alias("delivered"),
        *[
            count_if(col("outcome") == outcome).alias(outcome)
            for outcome in ("rejected", "added", "repeated", "conflicting")
        ],
        count_if(is_added & (day_of("delivered.trans_date") < col("file_date"))).alias(
            "late"
        ),
        sum_amounts(is_added, "delivered.amt").alias("added_amt"),
    )


def reconcile_report(
    ledger: DataFrame, report: DataFrame, type_names: DataFrame
) -> DataFrame:
    """Count recorded, reported and unreported hits per day and fraud type."""
    recorded = ledger.join(type_names, "fraud_type_id", "left").selectExpr(
        "trans_date AS event_dt", "fraud_type AS event_type", "true AS recorded"
    )
    reported = report.selectExpr("event_dt", "event_type", "false AS recorded")
    return (
        recorded.unionByName(reported)
        .groupBy(day_of("event_dt").alias("event_day"), "event_type")
        .agg(
            count_if("recorded").alias("hits"),
            count_if(~col("recorded")).alias("reported"),
        )
        .withColumn("unreported", col("hits") - col("reported"))
    )


def find_blacklist_feed_issues(raw: DataFrame) -> DataFrame:
    """Find passports dropped or redated between consecutive blacklist files in the same month."""
    entries = valid(conform_blacklist(raw)).select(
        "passport_num", "file_date", "row_no", "entry_dt"
    )
    file_dates = day_array(collect_distinct_days(entries, "file_date"))
    next_file_date = get(
        file_dates, array_position(file_dates, col("file_date")).cast("int")
    )
    passport_window = Window.partitionBy("passport_num").orderBy("file_date")
    return (
        first_per_key(entries, ["passport_num", "file_date"], ["row_no"])
        .withColumns(
            {
                "next_list": next_file_date,
                "seen": lead(struct("file_date", "entry_dt")).over(passport_window),
            }
        )
        .withColumn("stays", expr("seen.file_date <=> next_list"))
        .where("trunc(next_list, 'month') = trunc(file_date, 'month')")
        .where("NOT (stays AND seen.entry_dt <=> entry_dt)")
        .selectExpr(
            "next_list AS file_date",
            "passport_num",
            "if(stays, 'redated', 'dropped') AS issue",
            "file_date AS previous_file_date",
            "entry_dt AS previous_entry_dt",
            "if(stays, seen.entry_dt, NULL) AS entry_dt",
        )
    )


def find_blacklist_near_matches(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Find non-blacklisted clients whose passport matches an entry except for formatting or one digit.

    Two numbers differ by at most one digit if they are equal after masking the same position.
    At most ten numbers share a mask, so match distinct numbers first and join their holders afterwards.
    """

    def with_passport_digits(df: DataFrame) -> DataFrame:
        normalized = df.withColumn(
            "digits", regexp_replace("passport_num", "[^0-9]", "")
        )
        return normalized.where(length("digits") == PASSPORT_DIGITS)

    def explode_masks(df: DataFrame, digits_alias: str) -> DataFrame:
        masks = [
            overlay("digits", lit("?"), position + 1)
            for position in range(PASSPORT_DIGITS)
        ]
        numbers = df.select("digits").distinct()
        return numbers.select(
            col("digits").alias(digits_alias), explode(array(*masks)).alias("mask")
        )

    non_blacklisted = with_passport_digits(
        with_blacklist_status(clients, blacklist).where("NOT banned").drop("entry_dt")
    )
    blacklisted = with_passport_digits(get_earliest_blacklist_entries(blacklist))
    near_matches = (
        explode_masks(with_passport_digits(clients), "digits")
        .join(explode_masks(blacklisted, "listed_digits"), "mask")
        .where("digits != listed_digits OR startswith(mask, '?')")
    )
    blacklisted = blacklisted.withColumnsRenamed(
        {"passport_num": "listed_passport", "digits": "listed_digits"}
    )
    holders = Facts(non_blacklisted, TableScale(clients))
    return holders.join(
        near_matches.join(blacklisted, "listed_digits"), "digits", spread_by="client_id"
    ).rows.selectExpr(
        "client_id",
        "listed_passport",
        "passport_num",
        "int(digits != listed_digits) AS differing_digits",
        "entry_dt",
    )


def find_terminal_history_issues(history: DataFrame) -> DataFrame:
    """Validate the SCD2 terminal history, returning one row per version and issue (empty if valid)."""
    versions = Facts.computed(
        history.groupBy(*TERMINAL_VERSION).count(), TableScale(history)
    )
    ordered_versions = Sequences(versions, ["terminal_id"], ["effective_from"])
    state_lookback = Lookback("state", struct(*TERMINAL_ATTRIBUTES, "deleted_flg"))
    end = col("effective_to")
    next_start = col("next_effective_from")
    issue_conditions = {
        "repeated": col("count") > 1,
        "inverted": end < col("effective_from"),
        "overlap": end >= next_start,
        "gap": ~is_within_interval(end, next_start, SECOND),
        "not_open": next_start.isNull() & ~is_open(),
        "unchanged": col("state") == col("state_1"),
    }
    detected_issues = array(
        *[when(condition, issue) for issue, condition in issue_conditions.items()]
    )
    return (
        ordered_versions.with_neighbours([state_lookback], ahead=["effective_from"])
        .select(
            "terminal_id", "effective_from", explode(detected_issues).alias("issue")
        )
        .where("issue IS NOT NULL")
    )


def count_orphaned_transactions(bank: BankTables) -> DataFrame:
    """Count transactions with no matching cardholder or active terminal, by issue and join key."""
    history = bank.terminal_history
    terminals = history.selectExpr(
        "terminal_id AS terminal", "true AS terminal_known"
    ).distinct()
    holders = get_card_holders(
        bank.cards, bank.accounts, bank.clients.select("client_id")
    ).selectExpr(
        "card_num",
        "true AS card_known",
        "account",
        "account_known",
        "client",
        "client_id",
    )
    orphaned = (
        build_terminal_timeline(history, "deleted_flg")
        .attach(dated(bank.transactions).join(holders, "card_num", "left"))
        .where("client_id IS NULL OR has_version IS NULL OR deleted_flg = 1")
    )
    return (
        orphaned.join(terminals, "terminal", "left")
        .rows.selectExpr(
            "trans_id",
            "trans_date",
            """stack(2,
                CASE WHEN card_known IS NULL THEN 'no_card'
                     WHEN account_known IS NULL THEN 'no_account'
                     WHEN client_id IS NULL THEN 'no_client' END,
                CASE WHEN card_known IS NULL THEN card_num
                     WHEN account_known IS NULL THEN account
                     ELSE client END,
                CASE WHEN terminal_known IS NULL THEN 'no_terminal'
                     WHEN has_version IS NULL THEN 'no_version'
                     WHEN deleted_flg = 1 THEN 'deleted_terminal' END,
                terminal) AS (issue, key_value)""",
        )
        .where("issue IS NOT NULL")
        .distinct()
        .groupBy("issue", "key_value")
        .agg(
            count("*").alias("operations"),
            F.min("trans_date").alias("first_trans_date"),
            F.max("trans_date").alias("last_trans_date"),
        )
    )
