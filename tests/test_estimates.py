"""Tests that approximate aggregates and samples stay within tolerance of the exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from cardsieve.analytics.summaries import draw_stratified_sample
from cardsieve.queries import common_sql as sql
from cardsieve.queries import insights
from cardsieve.queries.reports_sql import FRAUD_LEDGER
from tests.support.compare import assert_same_rows, connect, to_tuples


@pytest.fixture(params=["sf0.1", "messy_dir", "empty_dir"])
def data_dir(request, data_root) -> str:
    is_scale_factor = request.param.startswith("sf")
    return (
        str(data_root / request.param)
        if is_scale_factor
        else request.getfixturevalue(request.param)
    )


def query_exact_results(data_dir: str, query: str, key_length: int) -> dict:
    rows = connect(data_dir).sql(query).fetchall()
    return {row[:key_length]: row[key_length:] for row in rows}


def test_approx_active_cards_within_tolerance(spark, data_dir):
    counts_sql = f"""
        SELECT city, trans_date::DATE AS day, count(*), count(DISTINCT card_num) FROM {sql.LINKED_OPERATIONS}
        WHERE city IS NOT NULL AND card_num IS NOT NULL GROUP BY city, ROLLUP (day)
    """
    expected = query_exact_results(data_dir, counts_sql, 2)
    rows = to_tuples(insights.approx_active_cards(spark, data_dir))
    assert_same_rows([row[:2] for row in rows], expected.keys())
    for city, day, transaction_count, estimate in rows:
        exact_transaction_count, exact_card_count = expected[city, day]
        assert transaction_count == exact_transaction_count
        assert abs(estimate - exact_card_count) <= max(0.05 * exact_card_count, 2)


def test_approx_amount_quantiles_within_tolerance(spark, data_dir):
    amounts_sql = f"""
        SELECT trans_date::DATE, oper_type, oper_result, list(amt ORDER BY amt)
        FROM {sql.OPERATIONS} WHERE amt IS NOT NULL GROUP BY ALL
    """
    expected = query_exact_results(data_dir, amounts_sql, 3)
    rows = to_tuples(insights.approx_amount_quantiles(spark, data_dir))
    assert_same_rows([row[:3] for row in rows], expected.keys())
    for *group_key, count, p50, p90, p99, max_amount in rows:
        (values,) = expected[tuple(group_key)]
        assert (count, max_amount) == (len(values), values[-1])
        for quantile, estimate in ((0.5, p50), (0.9, p90), (0.99, p99)):
            lower_rank = bisect_left(values, estimate)
            upper_rank = bisect_right(values, estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.002) * count + 1
                and upper_rank >= (quantile - 0.002) * count - 1
            )


def test_approx_frequent_rejects_match_exact_counts(spark, data_dir):
    rejects_sql = (
        f"SELECT card_num, terminal FROM {sql.OPERATIONS} WHERE oper_result = 'REJECT'"
    )
    rows = connect(data_dir).sql(rejects_sql).fetchall()
    counts = Counter(key for row in rows for key in zip(("card", "terminal"), row))
    expected = [
        (*key, count, len(rows))
        for key, count in counts.items()
        if key[1] is not None and count >= 0.0015 * len(rows)
    ]
    assert_same_rows(insights.approx_frequent_rejects(spark, data_dir), expected)


def test_review_sample_draws_up_to_twenty_hits_per_stratum(spark, data_dir):
    hits = query_exact_results(data_dir, FRAUD_LEDGER, 3)
    stratum_sizes = Counter(
        (trans_date.date(), type_id) for _, trans_date, type_id in hits
    )
    sample_counts = Counter()
    for trans_id, type_id, trans_date, size, weight in set(
        to_tuples(insights.review_sample(spark, data_dir))
    ):
        assert (trans_id, trans_date, type_id) in hits
        assert (size, weight) == (
            stratum_sizes[trans_date.date(), type_id],
            size / min(size, 20),
        )
        sample_counts[trans_date.date(), type_id] += 1
    assert sample_counts == {
        stratum: min(size, 20) for stratum, size in stratum_sizes.items()
    }


def test_stratified_sample_is_unbiased_and_order_independent(spark):
    hits_df = spark.range(20_000).selectExpr(
        "string(id) AS trans_id",
        "int(id % 50) AS fraud_type_id",
        "TIMESTAMP_NTZ '2021-03-01 00:00:00' + id * INTERVAL 1 SECOND AS trans_date",
    )
    sample = to_tuples(draw_stratified_sample(hits_df))
    assert_same_rows(draw_stratified_sample(hits_df.orderBy(desc("trans_id"))), sample)
    first_half_count = sum(int(row[0]) < 10_000 for row in sample)
    assert abs(first_half_count - len(sample) / 2) < 4 * math.sqrt(len(sample) / 4)
