"""Test candidate prefilters against full alignments. All word IDs are synthetic."""

from __future__ import annotations

import random
from array import array

import numpy as np
import pytest

from cardsieve.llm import anchors, chaining, holders
from cardsieve.scratch import materialize


@pytest.mark.parametrize(
    ("min_words", "min_identity"), [(50, 0.8), (25, 0.6), (30, 1.0), (300, 0.9)]
)
def test_prefilters_have_no_false_negatives(min_words, min_identity):
    rng, outcomes = random.Random(8), set()
    for _ in range(200):
        origin = [
            word
            for _ in range(rng.randint(1, 70))
            for word in [rng.randrange(9)] * rng.randint(1, 15)
        ]
        edit_rate = rng.choice([0, 0.1, 0.3, 0.5])
        edits = [
            rng.choice([[], [20], [word, 21]]) if rng.random() < edit_rate else [word]
            for word in origin
        ]
        text, origin = (
            memoryview(array("I", [0, 0, 0, *words]))
            for words in (sum(edits, []), origin)
        )
        passage = chaining.leading_passage(text, origin, min_words, min_identity)
        end = passage.end if passage else min_words
        outcomes.add(
            (
                bool(passage),
                chaining.may_reach_length(text, origin, end, min_words, min_identity),
            )
        )
        if passage:
            words, origin_words = np.asarray(text), np.asarray(origin)
            anchor_matches = anchors._find_matching_positions(
                anchors._hash_anchors(words), anchors._hash_anchors(origin_words)
            )
            assert (
                anchors._find_furthest_ends(
                    words, origin_words, anchor_matches, min_identity
                )[0]
                >= end
            )
            in_origin = np.isin(words, origin_words)[None, : chaining.LOOKAHEAD_WORDS]
            assert holders._may_contain_passage(
                in_origin, np.array([0]), min_words, min_identity
            )[0]
    assert outcomes - {(False, True)} == {(True, True), (False, False)}


def test_hot_key_split_into_groups_yields_each_candidate_pair_once(
    crowded, monkeypatch
):
    monkeypatch.setattr(holders, "GROUP_HOLDERS", 16)
    monkeypatch.setattr(holders, "GROUP_TEXTS", 8)
    rows = [
        (n, array("I", 20 * [0] + 20 * [1 + n % 7] + 20 * [0]).tobytes())
        for n in range(60)
    ]
    texts = crowded.createDataFrame(rows, "text_id long, words binary")
    keys = crowded.range(60).selectExpr("id", "5L AS key", "60L AS holders")
    spans = "array(struct(0L AS place, 60L AS length)) AS spans"
    probe_df = materialize(
        keys.selectExpr("key", "holders", "id AS text_id", "0L AS first", spans)
    )
    pairs = holders.later_holders(
        probe_df, keys.withColumnRenamed("id", "origin"), texts, 50, 0.8
    ).collect()
    expected = [
        (n, origin) for n in range(60) for origin in range(1, n) if n % 7 == origin % 7
    ]
    assert sorted((pair.text_id, pair.origin) for pair in pairs) == expected
