"""Tests for curriculum targets, epochs and the source mix over the course of training."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardsieve.llm import queries
from cardsieve.llm.curriculum import apply_training_order, plan_curriculum
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    tokenize_whitespace,
    read_parquet_rows,
)
from tests.support.compare import assert_same_rows


def make_schedules_df(spark, schedules_by_source: dict):
    return spark.createDataFrame(
        list(schedules_by_source.items()), "source string, schedule array<int>"
    )


def test_source_mix_follows_schedules_over_time(crowded):
    docs = documents(
        crowded, [(n, "one two", "early" if n % 3 else "late") for n in range(900)]
    )
    plan = plan_curriculum(
        docs, make_schedules_df(crowded, {"early": [2, 1, 0], "late": [0, 1, 2]})
    )
    ordered_rows = (
        apply_training_order(docs, plan)
        .select("doc_id", "source", "epoch", "position", "key")
        .collect()
    )
    assert all(
        abs(row.position - 2 * index - 1) <= 2 for index, row in enumerate(ordered_rows)
    )
    for decile in range(10):
        late_count = sum(
            row.source == "late" for row in ordered_rows[90 * decile : 90 * decile + 90]
        )
        assert late_count == pytest.approx(9 * decile + 4.5, abs=1.5)
    assert Counter((row.source, row.epoch, row.key) for row in ordered_rows) == {
        ("early", 0, "extra"): 450,
        ("late", 0, "extra"): 300,
        ("late", 1, "extra"): 150,
    }


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    sizes = {"tiny": 2, "small": 10, "large": 80, "unplanned": 8}
    docs = documents(
        spark,
        [(n, "word", source) for source, size in sizes.items() for n in range(size)],
    )
    plan = plan_curriculum(
        docs,
        make_schedules_df(spark, {"tiny": [5, 5], "small": [2, 2], "large": [1, 1]}),
    )
    totals = plan.groupBy("source").agg(F.max("target"), F.sum("taken"))
    assert_same_rows(
        totals,
        [
            ("tiny", 6.0, 6),
            ("small", 30.0, 30),
            ("large", 64.0, 64),
            ("unplanned", 0.0, 0),
        ],
    )


@pytest.mark.parametrize(
    "wrong",
    [{"a": [1]}, {"a": [1, -1]}, {"a": [1, None]}, {"a": [1, 1], "b": [1, 1, 1]}],
)
def test_rejects_invalid_schedules(spark, wrong):
    with pytest.raises(ValueError):
        plan_curriculum(documents(spark, []), make_schedules_df(spark, wrong))


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = documents(spark, make_edge_case_rows())
    plan = plan_curriculum(docs, queries.assign_source_schedules(docs), budget_share=5)
    sizes = [
        (doc_id, len(tokenize_whitespace(text)))
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert_same_rows(
        plan.select("doc_id", "size", "taken"),
        [(doc_id, n, 3 * n) for doc_id, n in sizes],
    )
    assert_same_rows(
        apply_training_order(docs, plan).select("doc_id"),
        3 * [(doc_id,) for doc_id, n in sizes if n],
    )
    empty_df = documents(spark, [])
    assert apply_training_order(
        empty_df, plan_curriculum(empty_df, queries.assign_source_schedules(empty_df))
    ).isEmpty()


def test_sample_corpus_meets_targets_across_session_configs(spark, crowded, corpus_dir):
    mix = queries.curriculum_mix(spark, corpus_dir).collect()
    assert mix == queries.curriculum_mix(crowded, corpus_dir).collect()
    texts = read_parquet_rows(corpus_dir, "documents", "doc_id", "text")
    assert {row.doc_id: row.size for row in mix} == {
        doc_id: len(tokenize_whitespace(text)) for doc_id, text in texts
    }

    weights = {
        source: (5, 2, 1)[rank % 3]
        for rank, source in enumerate(sorted({row.source for row in mix}))
    }
    for source, weight in weights.items():
        rows = [row for row in mix if row.source == source]
        target = sum(row.size for row in mix) * weight / sum(weights.values())
        assert rows[0].target == pytest.approx(target) and rows[0].source_size == sum(
            row.size for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
