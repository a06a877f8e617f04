"""Test chaining against the quadratic recurrence and passage detection against all 50-word shingles."""

from __future__ import annotations

import random
from array import array

import pytest

from cardsieve.llm import queries
from cardsieve.llm.chaining import (
    GAP_COST,
    Match,
    align,
    score_chains,
    extract_chains,
    edit_distance,
)
from cardsieve.llm.passages import remove_repeated_passages
from tests.llm.corpus import (
    documents,
    edited,
    make_edge_case_rows,
    tokenize_normalized,
    generate_text,
    shingles,
    read_parquet_rows,
)
from tests.support.compare import assert_same_rows


def assert_complete_and_sound(results: list, texts: dict[int, str]) -> None:
    """Assert that passages cover every 50-word shingle seen in an earlier document and match their origins."""
    words = {doc_id: tokenize_normalized(text) for doc_id, text in texts.items()}
    seen_hashes = set()
    assert sorted(row.doc_id for row in results) == sorted(texts)
    for row in sorted(results, key=lambda row: row.doc_id):
        doc_words = words[row.doc_id]
        covered = {
            position
            for passage in row.passages
            for position in range(passage.start, passage.end)
        }
        shingle_hashes = list(map(hash, shingles(doc_words, 50)))
        assert all(
            covered.issuperset(range(n, n + 50))
            for n, h in enumerate(shingle_hashes)
            if h in seen_hashes
        )
        seen_hashes.update(shingle_hashes)
        assert tokenize_normalized(row.text) == [
            word for position, word in enumerate(doc_words) if position not in covered
        ]
        assert (row.n_words, row.n_removed) == (len(doc_words), len(covered))
        for start, end, origin_id, origin_start, edits in row.passages:
            origin_words = words[origin_id][
                origin_start : origin_start + end - start + edits
            ]
            assert (
                origin_id < row.doc_id
                and end - start >= 50
                and edits <= (end - start) / 4
            )
            assert (
                doc_words[start:end] == origin_words
                if not edits
                else len(set(doc_words[start:end]) - set(origin_words)) <= edits
            )


def test_fenwick_tree_finds_optimal_chains():
    rng = random.Random(2)
    matches = sorted(
        Match(rng.randrange(300), rng.randrange(300), rng.randint(1, 12))
        for _ in range(200)
    )
    best_scores = []
    for match in matches:
        gaps = [(match.x - m.x - m.length, match.y - m.y - m.length) for m in matches]
        gains = [
            score - GAP_COST * sum(gap)
            for score, gap in zip(best_scores, gaps)
            if min(gap) >= 0
        ]
        best_scores.append(match.length + max([0, *gains]))
    assert score_chains(matches)[0] == pytest.approx(best_scores)
    assert (
        sorted(match for chain in extract_chains(matches) for match in chain) == matches
    )


@pytest.mark.parametrize(("inserted", "pieces"), [(1, 1), (20, 1), (40, 2)])
def test_alignment_bridges_only_short_gaps(inserted, pieces):
    origin = list(range(200))
    text = (
        origin[:100]
        + list(range(1000, 1000 + inserted))
        + origin[100:150]
        + origin[152:]
    )
    chain = [Match(10, 10, 8), Match(120 + inserted, 120, 8)]
    alignments = align(
        memoryview(array("I", text)), memoryview(array("I", origin)), chain, 0.8
    )
    assert (len(alignments), alignments[0].start, alignments[-1].end) == (
        pieces,
        0,
        len(text),
    )
    for start, end, origin_start, origin_end, edits in alignments:
        assert edits == edit_distance(text[start:end], origin[origin_start:origin_end])


def test_removes_injected_duplicate_passages(crowded):
    passage = generate_text("passage", 120)
    composite = generate_text("mosaic", 60).split()
    frequent_passage = generate_text("hot", 50)
    texts = {
        1: f"{generate_text(1, 300)} {passage}",
        2: f"Before. {edited(passage, 30, 70, 100).title()}\nAfter.",
        3: f"{generate_text('passage', 49)} {generate_text(3, 80)}",
        4: " ".join(composite[:45]),
        5: " ".join(composite[15:]),
        6: " ".join(["six", *composite]),
        7: " ".join(["seven", *composite]),
        8: f"{frequent_passage} {frequent_passage}",
        9: 200 * "spam ",
        10: 700 * "spam ",
        11: f"{frequent_passage} {generate_text(11, 60)} {passage} {generate_text(1, 70)}",
    }
    texts[2] = texts[2].replace("Ñ", "ñ").replace("Я", "я")
    texts |= {
        n: f"{generate_text(n, n % 9)} {frequent_passage} {n}" for n in range(100, 200)
    } | {200: texts[2]}
    results = remove_repeated_passages(
        documents(crowded, list(texts.items()))
    ).collect()
    assert_complete_and_sound(results, texts)
    rows_by_id = {row.doc_id: row for row in results}
    assert (rows_by_id[2].text, list(map(tuple, rows_by_id[2].passages))) == (
        "Before. After.",
        [(1, 121, 1, 300, 3)],
    )
    assert [n for n in range(1, 12) if rows_by_id[n].n_removed] == [2, 7, 10, 11]
    assert [n for n in range(1, 12) if not rows_by_id[n].shares_passage] == [3, 4, 5]


def test_detects_edited_copy_despite_earlier_partial_matches(crowded):
    # The texts and edits are synthetic. Text 3 matches both ends of the composite passage but not its middle.
    composite = generate_text("mosaic", 60)
    texts = {
        3: edited(composite, *range(15, 45)),
        4: " ".join(composite.split()[:45]),
        5: " ".join(composite.split()[15:]),
        6: f"six {composite}",
        7: f"seven {edited(composite, 30)}",
    }
    results = remove_repeated_passages(
        documents(crowded, list(texts.items()))
    ).collect()
    assert_complete_and_sound(results, texts)
    passages_by_doc = {
        row.doc_id: list(map(tuple, row.passages))
        for row in results
        if row.shares_passage
    }
    assert passages_by_doc == {6: [], 7: [(1, 61, 6, 1, 1)]}


def test_detects_passages_without_exact_seed_down_to_min_identity(spark):
    # The passages and their word substitutions, insertions and deletions are synthetic.
    rng, pairs = random.Random(3), []
    for step in (5, 6, 8, 10):
        pairs.append(
            (
                generate_text(step, 59),
                edited(generate_text(step, 59), *range(step - 1, 56, step)),
            )
        )
    for n in range(100, 220):
        length = (50, 60, 100)[n % 3]
        words = generate_text(n, length).split()
        for position in rng.sample(range(3, length - 3), length // 5):
            words[position] = rng.choice(
                ["", "replaced", f"inserted {words[position]}"]
            )
        pairs.append((" ".join(words), generate_text(n, length)))
    pairs.append(
        (generate_text("gap", 120), edited(generate_text("gap", 120), *range(48, 72)))
    )
    expected = [count for _, copy in pairs for count in (0, len(copy.split()))] + [0, 0]
    pairs.append(
        (
            generate_text("unlike", 50),
            edited(generate_text("unlike", 50), *range(4, 48, 4)),
        )
    )
    texts = [
        f"before{side} {text} after{side}"
        for pair in pairs
        for side, text in enumerate(pair)
    ]
    results = (
        remove_repeated_passages(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert_complete_and_sound(results, dict(enumerate(texts)))
    assert [row.n_removed for row in results] == expected


def test_handles_edge_case_rows(spark):
    long_copy = (999, edited(generate_text("long", 30_000), *range(100, 29_900, 100)))
    result_df = remove_repeated_passages(
        documents(
            spark, [*make_edge_case_rows(), long_copy, (5, generate_text("no id", 70))]
        )
    )
    expected = [
        (doc_id, text or "", 0)
        for doc_id, text, _ in make_edge_case_rows()
        if doc_id or not text
    ]
    expected += [(999, "", 30_000), (None, "", 70), (5, generate_text("no id", 70), 0)]
    assert_same_rows(result_df.select("doc_id", "text", "n_removed"), expected)
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_sample_corpus_deduplication_is_complete_and_sound(spark, corpus_dir):
    texts = dict(read_parquet_rows(corpus_dir, "documents", "doc_id", "text"))
    assert_complete_and_sound(
        queries.chained_passage_dedup(spark, corpus_dir).collect(), texts
    )
