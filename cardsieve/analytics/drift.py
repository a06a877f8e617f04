"""Distribution drift between incoming and stored transactions.

An export that renames a code, shifts its timestamps or rescales its amounts loads without error
but stops the fraud rules from firing. Comparing distributions detects this before the load.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, when

from cardsieve.operators.conform import conform_transactions, valid
from cardsieve.operators.facts import Facts
from cardsieve.operators.joins import join_on, join_summary
from cardsieve.operators.keyed import union_all
from cardsieve.operators.sequences import Sequences
from cardsieve.scratch import materialize

# Maps each feature name to its source column.
FEATURES = {
    "oper_type": "oper_type",
    "oper_result": "oper_result",
    "terminal": "terminal",
    "hour": "hour",
    "amount": "amt",
}


def compute_feed_drift(
    raw: DataFrame, transactions: DataFrame, amount_bins: int = 10
) -> DataFrame:
    """Measure per-feature drift of each file date's valid rows against the deduplicated stored rows.

    Amounts are binned by the exact quantiles of the stored amounts. Every other value, including
    null, gets its own bin. `distance` is the total variation distance, from 0 for identical
    distributions to 1 for disjoint ones. `unseen_rows` counts rows in bins absent from the
    baseline. If there are no stored rows, there is no baseline and the result is empty.

    Each input is scanned once. All later steps operate on value counts.
    """
    counts = materialize(_count_feature_values(raw, transactions))
    amount_counts = counts.where("file_date IS NULL AND feature = 'amount'").withColumn(
        "amt", _parse_amount()
    )
    baseline_total, non_null_total = amount_counts.selectExpr(
        "nvl(sum(rows), 0)", "sum(nvl2(amt, rows, 0))"
    ).first()
    bin_edges = (
        _compute_quantiles(
            amount_counts.where("amt IS NOT NULL"), non_null_total, amount_bins
        )
        if non_null_total
        else []
    )

    binned = counts.groupBy(
        "file_date", "feature", _assign_bin(bin_edges).alias("bin")
    ).agg(F.sum("rows").alias("rows"))
    baseline = binned.where("file_date IS NULL").selectExpr(
        "feature", "bin", "rows AS stored"
    )
    feed_sizes = (
        counts.where("feature = 'hour'")
        .groupBy("file_date")
        .agg(F.sum("rows").alias("feed_rows"))
    )
    incoming = join_summary(
        binned.where(lit(baseline_total > 0)), feed_sizes, "file_date"
    )
    compared = join_on(
        incoming, baseline, ["feature", "bin"], "left", match_nulls=True
    ).fillna({"stored": 0})

    def compute_share_diff(feed_count: Column, baseline_count: Column) -> Column:
        return feed_count / col("feed_rows") - baseline_count / baseline_total

    # Positive and negative differences balance, so summing the positive ones is enough and
    # bins missing from the feed need no rows.
    is_overrepresented = (compute_share_diff(col("rows"), col("stored")) > 0).cast(
        "int"
    )
    return compared.groupBy("file_date", "feature", "feed_rows").agg(
        expr("sum(if(stored = 0, rows, 0)) AS unseen_rows"),
        compute_share_diff(
            F.sum(is_overrepresented * col("rows")),
            F.sum(is_overrepresented * col("stored")),
        ).alias("distance"),
    )


def _count_feature_values(raw: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count rows per `file_date`, `feature` and `value`. Stored rows have a null `file_date`."""
    columns = (
        "oper_type",
        "oper_result",
        "terminal",
        "hour(trans_date) AS hour",
        "amt",
    )
    stored = transactions.selectExpr("trans_id", *columns).distinct()
    incoming = valid(conform_transactions(raw)).selectExpr("file_date", *columns)
    feature_columns = [
        col(column).cast("string").alias(feature)
        for feature, column in FEATURES.items()
    ]
    return (
        union_all([stored, incoming])
        .unpivot("file_date", feature_columns, "feature", "value")
        .groupBy("file_date", "feature", "value")
        .agg(count("*").alias("rows"))
    )


def _compute_quantiles(
    amount_counts: DataFrame, total_rows: int, num_bins: int
) -> Sequence[Decimal]:
    """For each 0 < k < `num_bins`, return the smallest amount with cumulative share >= k / `num_bins`."""
    ordered_amounts = Sequences(
        Facts(amount_counts.select("feature", "amt", "rows")), ["feature"], ["amt"]
    )
    quantiles = [
        F.min(when(col("through") * num_bins >= k * total_rows, col("amt")))
        for k in range(1, num_bins)
    ]
    return (
        ordered_amounts.with_running(sums={"through": col("rows")})
        .agg(array(*quantiles))
        .first()[0]
    )


def _parse_amount() -> Column:
    return col("value").try_cast("decimal(14,2)")


def _assign_bin(bin_edges: Sequence[Decimal]) -> Column:
    bin_index = sum(
        ((_parse_amount() > edge).cast("int") for edge in bin_edges), lit(0)
    )
    is_amount = expr("feature = 'amount' AND value IS NOT NULL")
    return when(is_amount, bin_index.cast("string")).otherwise(col("value"))
