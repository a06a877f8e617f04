"""Tests that fuzzy passage matching stays cheap on texts that repeat one word. All words are synthetic."""

from __future__ import annotations

import random
from array import array
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from cardsieve.llm import anchors, chaining, passages
from cardsieve.llm.passages import remove_repeated_passages
from tests.llm.corpus import documents, edited, generate_text


def runs(*word_runs: tuple[int, int]) -> memoryview:
    return memoryview(
        array("I", [word for word, length in word_runs for _ in range(length)])
    )


@pytest.mark.parametrize(
    ("min_words", "min_identity"), [(50, 0.8), (25, 0.6), (30, 1.0)]
)
def test_prefilter_and_truncation_preserve_alignments(min_words, min_identity):
    rng, outcomes = random.Random(5), set()
    for _ in range(300):
        text, origin = (
            runs(
                (0, rng.randint(3, 60)),
                *[
                    (rng.randrange(4), rng.randint(1, 30))
                    for _ in range(rng.randrange(8))
                ],
            )
            for _ in range(2)
        )
        alignment = chaining.leading_passage(text, origin, min_words, min_identity)
        outcomes.add(
            (
                bool(alignment),
                chaining.may_start_passage(text, origin, min_words, min_identity),
            )
        )
        max_length = int(
            (len(origin) + chaining.max_excess_edits(min_words, min_identity))
            / min_identity
        )
        assert (
            chaining.leading_passage(text[:max_length], origin, min_words, min_identity)
            == alignment
        )
    assert outcomes - {(False, True)} == {(True, True), (False, False)}


def test_long_run_is_not_realigned_at_every_position(monkeypatch):
    calls = []
    monkeypatch.setattr(
        anchors,
        "leading_passage",
        lambda *args: calls.append(1) or chaining.leading_passage(*args),
    )
    spans = np.array([(position, 50) for position in range(1951)])
    matches = list(
        anchors._extend_spans_to_passages(
            runs((1, 2000)), runs((2, 60), (1, 45), (3, 60)), spans, 50, 0.8
        )
    )
    assert {
        position for start, end, _, _ in matches for position in range(start, end)
    } == set(range(2000))
    assert len(calls) < 100


def test_run_generates_one_probe_key_per_position():
    marks = bytes([anchors._REPEATED]) * 198 + bytes(2)
    batch = pa.record_batch(
        {
            "text_id": [7],
            "words": [bytes(runs((1, 200)))],
            "marks": [marks],
            "covers": [None],
        }
    )
    (probe_keys,) = anchors._generate_probe_keys([batch], 50, 0.8)
    assert probe_keys["place"].to_pylist() == list(range(151))


def test_merges_overlapping_passages_into_one_span(spark):
    spans_df = spark.range(500).selectExpr(
        "7L AS text_id", "if(id = 0, 600, id) AS start", "start + 50 AS end"
    )
    assert list(map(tuple, anchors._merge_covered_spans(spans_df).first().covers)) == [
        (1, 549),
        (600, 650),
    ]


def test_skips_realignment_when_origin_cannot_extend_passage(monkeypatch):
    calls = []
    monkeypatch.setattr(
        anchors,
        "leading_passage",
        lambda *args: calls.append(1) or chaining.leading_passage(*args),
    )
    text = runs((1, 56), (2, 28), (3, 28))
    origin = runs((1, 200), (3, 200))
    spans = np.array([(position, 84) for position in range(28)])
    assert list(anchors._extend_spans_to_passages(text, origin, spans, 50, 0.8)) == [
        (0, 56, 0, 0)
    ]
    assert len(calls) == 1


def test_texts_sharing_only_a_frequent_word_are_not_candidate_pairs(spark, monkeypatch):
    pair_counts, real_verified = [], anchors._verified

    def spy_verified(matches, *args, **kwargs):
        pair_counts.append(matches.select("text_id", "origin").distinct().count())
        return real_verified(matches, *args, **kwargs)

    monkeypatch.setattr(anchors, "_verified", spy_verified)
    texts = [20 * f"w{n} " for n in range(100)] + [
        20 * "the " + 20 * f"w{n} " + 20 * "the " for n in range(100)
    ]
    # After the edits, this copy's only remaining seeds and keys are those shared by 100 texts.
    texts.append(19 * "the " + "other " + 20 * "w70 " + "other " + 19 * "the ")
    results = (
        remove_repeated_passages(documents(spark, list(enumerate(texts))))
        .where("shares_passage")
        .collect()
    )
    assert {row.doc_id: list(map(tuple, row.passages)) for row in results} == {
        170: [],
        200: [(0, 60, 170, 0, 2)],
    }
    assert sum(pair_counts) < len(texts)


def test_candidate_origins_are_not_duplicated_per_key(spark, monkeypatch):
    index_row_counts = []
    real_later_holders = anchors.later_holders

    def spy_later_holders(probe_df, index_df, *args, **kwargs):
        index_row_counts.append(index_df.count())
        return real_later_holders(probe_df, index_df, *args, **kwargs)

    monkeypatch.setattr(anchors, "later_holders", spy_later_holders)
    passage = generate_text("common", 64)
    middle = generate_text("middle", 25)
    # Each key first occurs in a text with a different middle, and the last text's synthetic edits break all its seeds.
    texts = [" ".join([*passage.split()[:20], middle, *passage.split()[45:]]), middle]
    texts += [f"w{n} {passage}" for n in range(40)] + [
        edited(passage, *range(5, 60, 6))
    ]
    results = (
        remove_repeated_passages(documents(spark, list(enumerate(texts))))
        .where("doc_id = 42")
        .collect()
    )
    assert list(map(tuple, results[0].passages)) == [
        (0, 64, origin, 1, 10) for origin in range(2, 42)
    ]
    # The last text has 41 candidate origins. The keys its edits break are probed only by text 2, which has one.
    assert index_row_counts == [41 + 1]


def test_deletes_text_and_seed_files_before_generating_keys(spark, monkeypatch):
    files = []
    file_counts = []
    real_materialize = passages.materialize
    real_remaining = passages.remaining_passages

    def spy_materialize(df):
        materialized_df = real_materialize(df)
        files.extend(
            materialized_df.inputFiles() if {"text", "seeds"} & set(df.columns) else []
        )
        return materialized_df

    def spy_remaining(*args):
        file_counts.append(
            sum(Path(file.removeprefix("file://")).exists() for file in files)
        )
        return real_remaining(*args)

    monkeypatch.setattr(passages, "materialize", spy_materialize)
    monkeypatch.setattr(passages, "remaining_passages", spy_remaining)
    result_df = remove_repeated_passages(
        documents(spark, [(n, f"w{n} {generate_text('twice', 60)}") for n in range(2)])
    )
    assert sorted(row.n_removed for row in result_df.collect()) == [0, 60]
    assert files and file_counts == [0]


@pytest.mark.parametrize(
    ("min_words", "min_identity"), [(50, 0.8), (25, 0.6), (30, 1.0), (24, 0.4)]
)
def test_probe_keys_are_subset_of_index_keys_per_text(min_words, min_identity):
    rng, rows = random.Random(7), []
    for text_id in range(200):
        num_words, vocab_size, weights = (
            rng.randint(3, 200),
            rng.choice([2, 1000]),
            [1, 1, rng.choice([2, 8, 100])],
        )
        words = runs(*[(rng.randrange(vocab_size), 1) for _ in range(num_words)])
        marks = bytes(
            rng.choices(
                [0, anchors._SHARED, anchors._REPEATED], weights, k=num_words - 2
            )
        ) + bytes(2)
        rows.append(
            {"text_id": text_id, "words": bytes(words), "marks": marks, "covers": None}
        )
    batches = [pa.RecordBatch.from_pylist(rows)]
    bloom_filters = dict.fromkeys(
        ("key", "head", "tail"), SimpleNamespace(value=~np.zeros(1, np.uint64))
    )
    probe_keys = pa.Table.from_batches(
        anchors._generate_probe_keys(batches, min_words, min_identity)
    )
    index_keys = pa.Table.from_batches(
        anchors._generate_index_keys(batches, bloom_filters, min_words, min_identity)
    )
    assert len(probe_keys) and not len(
        probe_keys.join(index_keys, ["key", "text_id"], ["key", "origin"], "left anti")
    )
