"""Test that corpus queries return the same rows after repeated shuffle file loss."""

from __future__ import annotations

import pytest

import corpus_pipeline
from cardsieve.llm import queries
from tests.support.failures import losing_shuffles

# The pipeline covers the other five operators.
STANDALONE_QUERIES = [
    queries.perspective_chats,
    queries.host_line_quality,
    queries.cuckoo_line_dedup,
    queries.chained_passage_dedup,
    queries.hilbert_shards,
]


@pytest.mark.parametrize(
    "jobs", [[corpus_pipeline.run], STANDALONE_QUERIES], ids=["pipeline", "others"]
)
def test_results_are_unchanged_after_shuffle_file_loss(spark, corpus_dir, jobs):
    def collect_results() -> list[list[str]]:
        return [sorted(map(repr, job(spark, corpus_dir).collect())) for job in jobs]

    baseline = collect_results()
    with losing_shuffles(spark):
        assert collect_results() == baseline
