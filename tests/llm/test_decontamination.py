"""Test join-based decontamination against a brute-force sliding-window reference."""

from __future__ import annotations

import math
import random

import pytest

from cardsieve.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    documents,
    edited,
    make_edge_case_rows,
    tokenize_normalized,
    generate_text,
    shingles,
)
from tests.support.compare import assert_same_rows
from tests.support.rows import make_df

ITEM_SCHEMA = {"item_id": "bigint", "text": "string", "window": "string"}


def brute_force_overlap(
    text: str | None, items: list[tuple], overlap: OverlapConfig
) -> tuple:
    words = tokenize_normalized(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        length = min(overlap.window, len(tokenize_normalized(item)))
        for window in shingles(tokenize_normalized(item), length) if length else []:
            item_shingles = shingles(window, min(overlap.shingle, length))
            slack = math.floor(len(item_shingles) * (1 - overlap.containment) + 1e-9)
            for start, span in enumerate(shingles(words, length)):
                doc_shingles = shingles(span, len(item_shingles[0]))
                if (
                    sum(
                        s not in doc_shingles[max(n - slack, 0) : n + slack + 1]
                        for n, s in enumerate(item_shingles)
                    )
                    <= slack
                ):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids.add(item_id)
    return len(words), len(matched_positions), tuple(sorted(matched_item_ids))


@pytest.mark.parametrize(
    "overlap",
    [OverlapConfig(6, 3), OverlapConfig(100, 2, 0.8)],
    ids=["verbatim", "edited items"],
)
def test_matches_brute_force_on_small_vocabulary(crowded, overlap):
    rng = random.Random(3)

    def make_random_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAbéc") + rng.choice([" ", "_", ".\n"]) for _ in range(n_words)
        )

    items = [
        (n % 7, make_random_text(n_words))
        for n, n_words in enumerate([2, 3, 4, 5, 6, 8, 9, 12, 14])
    ]
    rows = [(n, make_random_text(n)) for n in range(70)]
    result_df = find_contamination(
        documents(crowded, rows), make_df(crowded, ITEM_SCHEMA, items), overlap
    )
    expected = [
        (doc_id, *brute_force_overlap(text, items, overlap)) for doc_id, text in rows
    ]
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )


def test_edited_item_requires_lower_containment_threshold(spark):
    item = generate_text("item", 40)
    docs = documents(
        spark, [(1, f"a b {edited(item, 9, 19, 29, 39)} c"), (2, generate_text(2, 50))]
    )
    benchmark = make_df(spark, ITEM_SCHEMA, [(7, item)])
    assert find_contamination(docs, benchmark).where("contaminated").isEmpty()
    assert_same_rows(
        drop_contaminated(docs, benchmark, OverlapConfig(100, 1, 0.9)),
        docs.where("doc_id = 2"),
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    suffix = " ".join(generate_text("long", 30_000).split()[-12:])
    items = [
        (1, None),
        (2, "?!"),
        (3, suffix),
        (3, suffix),
        (None, generate_text("twice", 3)),
        (4, generate_text("one", 1)),
    ]
    docs = documents(spark, make_edge_case_rows())
    benchmark = make_df(spark, ITEM_SCHEMA, items)
    result_df = find_contamination(docs, benchmark)
    assert_same_rows(
        result_df.select("doc_id", "n_words"),
        [(r[0], len(tokenize_normalized(r[1]))) for r in make_edge_case_rows()],
    )
    assert_same_rows(
        result_df.where("contaminated").select("doc_id", "spans", "item_ids"),
        [
            (904, ((29_988, 30_000),), (3,)),
            *2 * [(905, ((0, 3),), ())],
            (906, ((0, 1),), (4,)),
        ],
    )
    assert_same_rows(drop_contaminated(docs, benchmark.limit(0)), docs)
    assert find_contamination(docs.limit(0), benchmark).isEmpty()
