"""Test that each pipeline stage's output propagates to the next stage."""

from __future__ import annotations

from dataclasses import dataclass, field

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cardsieve.llm import queries, queries_sql
from cardsieve.llm.curriculum import plan_curriculum
from cardsieve.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    connect,
    make_edge_case_rows,
    read_parquet_rows,
)
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.support.datasets import make_arrow_table


@dataclass
class RecordingStore:
    """Spy for ``materialize`` that records each materialized DataFrame."""

    results: list = field(default_factory=list)

    def __call__(self, df):
        self.results.append(materialize(df))
        return self.results[-1]


def test_stages_match_references_on_sample_corpus(spark, corpus_dir, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "materialize", recorder := RecordingStore())
    tokens = corpus_pipeline.run(spark, corpus_dir)
    stages = recorder.results[:-1]
    assert all(
        stage.dtypes == queries.read_table(spark, corpus_dir, "documents").dtypes
        for stage in stages
    )
    quality_filtered, deduplicated, decontaminated, _ = (
        dict(stage.select("doc_id", "text").collect()) for stage in stages
    )

    labels = read_parquet_rows(corpus_dir, "labels", "doc_id", "quality")
    assert sum(
        (doc_id in quality_filtered) == quality for doc_id, quality in labels
    ) >= 0.98 * len(labels)
    assert set(deduplicated) == {
        cluster_id
        for _, cluster_id, _, _ in brute_force_clusters(list(quality_filtered.items()))
    }
    contaminated = connect(corpus_dir).sql(
        f"SELECT doc_id FROM ({queries_sql.BENCHMARK_OVERLAP}) WHERE contaminated"
    )
    assert (
        set(deduplicated)
        > set(decontaminated)
        == set(deduplicated) - {doc_id for (doc_id,) in contaminated.fetchall()}
    )

    plan = plan_curriculum(
        stages[2], queries.assign_source_schedules(stages[2])
    ).collect()
    copies = sorted(
        (position, row.key, row.doc_id) for row in plan for position in row.positions
    )
    assert [row.doc_id for row in tokens.orderBy("start").collect()] == [
        copy[2] for copy in copies
    ]


@pytest.mark.parametrize("rows", [[], make_edge_case_rows(200)], ids=["empty", "odd"])
def test_handles_empty_labels_and_benchmark(spark, tmp_path, rows):
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA | {"key": "int", "position": "int"}, rows),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table({"doc_id": "bigint", "quality": "int"}, []),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        make_arrow_table({"item_id": "bigint", "text": "string"}, []),
        tmp_path / "benchmark.parquet",
    )
    output_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert bool(output_ids) == bool(rows) and output_ids <= {None, 903, 904, 905, 906}
