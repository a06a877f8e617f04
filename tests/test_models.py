"""Tests for model quality on held-out data and for leakage of future data into scores."""

from __future__ import annotations

import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from cardsieve.functions.times import moment
from cardsieve.models.account_risk import account_risk
from cardsieve.models.anomaly import score_anomalies
from cardsieve.models.rejection import rejection_scores
from cardsieve.models.segments import FEATURES
from cardsieve.queries import common_sql as sql
from cardsieve.queries import scores
from cardsieve.queries.scores import TRAINING_CUT
from cardsieve.sources.dataset import Dataset
from tests.support.compare import assert_matches_sql, connect, to_tuples
from tests.support.rows import at, make_transaction, make_small_bank

ACCOUNT_LABELS_SQL = f"""
SELECT account, count(*) FILTER (trans_date < '2021-02-15') AS past_operations,
    bool_or(sequence_hit AND trans_date >= '2021-02-15' AND trans_date < '2021-02-22')::INT AS label
FROM {sql.CHECKED_OPERATIONS} WHERE account IS NOT NULL GROUP BY account HAVING past_operations > 0
"""

LABELED_OPERATIONS_SQL = f"""
SELECT trans_id, trans_date, (oper_result = 'REJECT')::INT AS label
FROM {sql.OPERATIONS} WHERE oper_result IN ('SUCCESS', 'REJECT')
"""

ACCOUNT_PROFILES_SQL = f"""
SELECT account, ln(count(*)) AS log_operations, coalesce(ln(1 + avg(abs(amt))), 0) AS log_amount,
    count(*) FILTER (oper_type = 'WITHDRAW') / count(*) AS withdraw_share,
    count(*) FILTER (oper_result = 'REJECT') / count(*) AS reject_share
FROM {sql.LINKED_OPERATIONS} WHERE account IS NOT NULL GROUP BY account
"""


def log_loss(labels, probabilities) -> float:
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()


def test_account_risk_predicts_next_week_hits(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.1"
    scored_df = account_risk(
        Dataset(spark, data_dir).bank(), TRAINING_CUT.date(), str(tmp_path)
    )
    assert_matches_sql(scored_df.drop("score"), connect(data_dir), ACCOUNT_LABELS_SQL)

    labels, probabilities = np.array(to_tuples(scored_df.select("label", "score"))).T
    margins = probabilities[labels == 1, None] - probabilities[None, labels == 0]
    roc_auc = (np.sign(margins).mean() + 1) / 2
    assert roc_auc >= 0.67
    assert 0.5 <= probabilities.mean() / labels.mean() <= 2
    reported_metrics = json.loads((tmp_path / "quality.json").read_text())
    assert reported_metrics["roc_auc"] == pytest.approx(roc_auc, abs=0.005)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_rejection_scores_outperform_base_rate(spark, data_root, scale):
    database = connect(data_root / scale)
    scored_df = scores.rejection_model(spark, str(data_root / scale))
    holdout_sql = f"{LABELED_OPERATIONS_SQL} AND trans_date >= '{TRAINING_CUT}'"
    assert_matches_sql(scored_df.drop("score"), database, holdout_sql)

    base_rate_sql = f"SELECT avg(label) FROM ({LABELED_OPERATIONS_SQL} AND trans_date < '{TRAINING_CUT}')"
    [(base_rate,)] = database.sql(base_rate_sql).fetchall()
    labels, probabilities = np.array(to_tuples(scored_df.select("label", "score"))).T
    assert log_loss(labels, probabilities) <= 0.92 * log_loss(labels, base_rate)


@pytest.mark.parametrize(
    ("model", "cut"),
    [(account_risk, TRAINING_CUT.date()), (rejection_scores, TRAINING_CUT)],
)
def test_results_after_cutoff_do_not_leak_into_scores(
    spark, messy_dir, tmp_path, model, cut
):
    bank = Dataset(spark, messy_dir).bank()
    flipped_result = when(
        col("trans_date") >= moment(TRAINING_CUT),
        expr("decode(oper_result, 'REJECT', 'SUCCESS', 'SUCCESS', 'REJECT')"),
    ).otherwise(col("oper_result"))
    flipped_bank = replace(
        bank, transactions=bank.transactions.withColumn("oper_result", flipped_result)
    )
    scores_before, scores_after = (
        {
            row[0]: row[-1]
            for row in to_tuples(model(bank_tables, cut, str(tmp_path / name)))
        }
        for name, bank_tables in (("before", bank), ("after", flipped_bank))
    )
    assert len(set(scores_before.values())) > 1
    assert all(0 < score < 1 for score in scores_before.values())
    assert scores_after == scores_before


def test_single_class_training_data_gives_constant_scores(spark, tmp_path):
    rows = [
        make_transaction("1", at("10:00")),
        make_transaction("2", at("10:00"), "ended", amount=None),
        make_transaction("3", at("10:00", 3), None, None, None, "REJECT"),
        make_transaction("4", at("10:00", 3), amount=500),
    ]
    bank = make_small_bank(spark, rows)
    cutoff = at("00:00", 2)
    for scored_df in (
        account_risk(bank, cutoff.date(), str(tmp_path / "risk")),
        rejection_scores(bank, cutoff, str(tmp_path / "rejection")),
    ):
        first, second = to_tuples(scored_df.select("score"))
        assert first == second


def test_account_segments_have_near_optimal_kmeans_cost(spark, bank_dir):
    segmented_df = scores.account_segments(spark, bank_dir)
    assert_matches_sql(
        segmented_df.drop("segment"), connect(bank_dir), ACCOUNT_PROFILES_SQL
    )
    profiles = np.array(to_tuples(segmented_df.select(*FEATURES, "segment")))
    points = (profiles[:, :4] - profiles[:, :4].mean(0)) / profiles[:, :4].std(0)

    def compute_squared_distances(assignments):
        centroids = np.array(
            [
                points[assignments == cluster].mean(0)
                for cluster in np.unique(assignments)
            ]
        )
        return ((points[:, None] - centroids) ** 2).sum(2)

    def compute_kmeans_cost(seed: int) -> float:
        initial_centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        assignments = ((points[:, None] - initial_centroids) ** 2).sum(2).argmin(1)
        for _ in range(50):
            assignments = compute_squared_distances(assignments).argmin(1)
        return compute_squared_distances(assignments).min(1).sum()

    segments = profiles[:, 4].astype(int)
    assert set(segments) == set(range(5))
    assert (compute_squared_distances(segments).argmin(1) == segments).mean() >= 0.98
    cost = compute_squared_distances(segments)[np.arange(len(points)), segments].sum()
    assert cost <= 1.2 * min(map(compute_kmeans_cost, range(40)))


def test_segment_accounts_handles_fewer_points_than_clusters(spark, tmp_path):
    rows = [
        make_transaction(card, at("10:00"), card, amount=None)
        for card in ("good", "ended")
    ]
    bank = make_small_bank(
        spark, [*rows, make_transaction("3", at("10:00"), "banned", amount=-5)]
    )
    segmented_df = scores.segment_accounts(bank.transactions, bank.cards, str(tmp_path))
    segments = dict(to_tuples(segmented_df.select("account", "segment")))
    assert segments["a1"] == segments["a4"] != segments["a3"]


def test_anomalous_amount_hour_or_location_scores_highest(spark):
    baseline = [
        make_transaction(str(day), at("10:00", day), amount=20 + day % 3)
        for day in range(1, 25)
    ]
    anomalies = [
        make_transaction("amount", at("10:00", 25), amount=90_000),
        make_transaction("hour", at("03:00", 26), amount=21),
        make_transaction("place", at("10:00", 27), terminal="birch", amount=21),
    ]
    cold_start_row = make_transaction("first ever", at("03:00"), "ended", None, None)
    scored_rows = score_anomalies(
        make_small_bank(spark, [*baseline, *anomalies, *anomalies, cold_start_row])
    ).collect()
    ranking = sorted(scored_rows, key=lambda row: -row.score)
    assert len(ranking) == len(baseline) + len(anomalies) + 1
    assert {row.trans_id for row in ranking[:3]} == {"amount", "hour", "place"}
    for row in ranking[:3]:
        assert row[f"{row.trans_id}_surprise"] > 0.9 * row.score
    assert (ranking[-1].trans_id, ranking[-1].score) == ("first ever", 0)


def test_all_linked_transactions_in_messy_data_are_scored(crowded, messy_dir):
    scored_df = scores.unusual_operation_scores(crowded, messy_dir).where(
        "score BETWEEN 0 AND 1000"
    )
    expected_sql = f"SELECT trans_id, sequence_hit AS rule_hit FROM {sql.CHECKED_OPERATIONS} WHERE account NOT NULL"
    assert_matches_sql(
        scored_df.select("trans_id", "rule_hit"), connect(messy_dir), expected_sql
    )


@pytest.mark.parametrize(
    "query",
    [
        scores.account_risk_model,
        scores.rejection_model,
        scores.account_segments,
        scores.unusual_operation_scores,
    ],
)
def test_empty_dataset_returns_no_scores(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
