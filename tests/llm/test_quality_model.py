"""Test the factorisation machine against its definition and check its accuracy on held-out labels."""

from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from cardsieve.llm import queries
from cardsieve.llm.factorisation import FactorisationMachine, SparseRows, TrainingConfig
from cardsieve.llm.quality_model import QualityModel
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
)
from tests.support.compare import assert_same_rows
from tests.support.rows import make_df

LABEL_SCHEMA = {"doc_id": "bigint", "label": "int"}
SPARSE_ROW = SparseRows(
    np.array([0, 4]), np.array([5, 0, 2, 3]), np.array([1.0, 0.5, -2.0, 0.3])
)


def test_matches_explicit_pairwise_sum_and_numerical_gradient():
    parameters = np.random.default_rng(0).normal(0, 0.5, (6, 4))

    def predict_proba(weights: np.ndarray) -> float:
        terms = weights[SPARSE_ROW.features] * SPARSE_ROW.values[:, None]
        return 1 / (
            1
            + np.exp(
                -terms[:, 0].sum()
                - sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
            )
        )

    model = FactorisationMachine(parameters)
    assert model.chances(SPARSE_ROW) == pytest.approx([predict_proba(parameters)])
    active_features, gradient = model.gradient(SPARSE_ROW, np.ones(1))
    for (row, column), derivative in np.ndenumerate(gradient):
        perturbed = parameters.copy()
        perturbed[active_features[row], column] += 1e-6
        assert derivative == pytest.approx(
            np.log(predict_proba(parameters) / predict_proba(perturbed)) / 1e-6,
            abs=1e-4,
        )


def test_learns_xor_feature_interaction():
    rows = SparseRows(
        np.arange(0, 9, 2), np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8, np.float32)
    )
    labels = np.array([0.0, 1.0, 1.0, 0.0])
    assert FactorisationMachine.fit(rows, labels, 4, TrainingConfig()).chances(
        rows
    ) == pytest.approx(labels, abs=0.05)


def test_uses_metadata_features_and_scores_edge_case_rows(spark):
    rows = [(n, generate_text(n // 2, 30), "ab"[n % 2]) for n in range(60)]
    labels = make_df(
        spark,
        LABEL_SCHEMA,
        [(n, n % 2) for n in range(60)] + [(None, 1), (900, None), (905, 0), (905, 1)],
    )
    docs = documents(spark, rows + make_edge_case_rows())
    model = QualityModel.fit(docs, labels, ["source", "n_chars"], max_examples=50)
    scores = model.score(docs).select("doc_id", "score").collect()
    assert len(scores) == len(rows) + len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert len({row.score for row in scores if row.doc_id == 905}) == 1
    assert_same_rows(
        model.keep(docs, 0.5).where("doc_id < 60"), docs.where("source = 'b'")
    )
    assert model.score(docs.limit(0)).isEmpty()
    assert_same_rows(
        QualityModel.fit(docs, labels.limit(0)).score(docs).select("score").distinct(),
        [(0.5,)],
    )


def test_predicts_held_out_labels_without_leakage(spark, corpus_dir, tmp_path):
    scores = queries.factorised_quality_scores(spark, corpus_dir)
    labels = dict(read_parquet_rows(corpus_dir, "labels", "doc_id", "quality"))
    rows = scores.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for quality in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0

    held_out = col("doc_id").isin([row.doc_id for row in rows if row.held_out])
    flipped_label = when(held_out, 1 - col("quality")).otherwise(col("quality"))
    overrides = {
        "labels": {"quality": flipped_label},
        "documents": {"lang": lit("x"), "source": lit("x")},
    }
    for name, columns in overrides.items():
        queries.read_table(spark, corpus_dir, name).withColumns(columns).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert_same_rows(queries.factorised_quality_scores(spark, str(tmp_path)), scores)
