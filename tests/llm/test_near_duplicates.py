"""Test near-duplicate clustering against all-pairs weighted Jaccard similarity."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from cardsieve.llm import near_duplicates, queries, shingle_weights
from cardsieve.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from cardsieve.llm.weighted_sampling import WeightedSampler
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


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    inverted_index = defaultdict(dict)
    for text, doc_id in min_id_by_text.items():
        words = tokenize_normalized(text)
        for shingle, count in Counter(shingles(words, min(len(words), 5) or 1)).items():
            inverted_index[shingle][doc_id] = count
    total_weights = Counter()
    intersection_weights = Counter()
    for postings in inverted_index.values():
        idf = 1 + math.log(len(min_id_by_text) / len(postings)) / math.log(
            len(min_id_by_text)
        )
        total_weights.update(
            {doc_id: count * idf for doc_id, count in postings.items()}
        )
        for a, b in combinations(sorted(postings), 2):
            intersection_weights[a, b] += min(postings[a], postings[b]) * idf
    cluster_ids = {doc_id: doc_id for doc_id in min_id_by_text.values()}
    for (a, b), weight in intersection_weights.items():
        if weight >= 0.8 * (total_weights[a] + total_weights[b] - weight):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = {
                doc_id: low if cluster_id == high else cluster_id
                for doc_id, cluster_id in cluster_ids.items()
            }
    assignments = {doc_id: cluster_ids[min_id_by_text[text]] for doc_id, text in rows}
    sizes = Counter(assignments.values())
    return [
        (doc_id, cluster_id, sizes[cluster_id], doc_id != cluster_id)
        for doc_id, cluster_id in assignments.items()
    ]


def test_signature_match_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(4)
    elements = rng.integers(1 << 64, size=60, dtype=np.uint64)
    a = rng.uniform(1, 9, 60)
    for b in (a, 1.25 * a, rng.uniform(1, 9, 60)):
        signatures = WeightedSampler(4000).signatures(
            np.tile(elements, 2), np.append(a, b), np.array([0, 60, 120])
        )
        expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
        assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
            expected, abs=0.025
        )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(bands=6, band_samples=1)],
    ids=["default", "crowded buckets"],
)
def test_matches_brute_force_on_groups_chains_and_shared_passage(
    crowded, monkeypatch, similarity
):
    monkeypatch.setattr(shingle_weights, "CHUNK_BYTES", 20_000)
    rng = random.Random(8)
    base_text = generate_text("group", 200)
    shared_passage = generate_text("common", 100)
    texts = [
        edited(base_text, *rng.sample(range(200), rng.randint(0, 5)))
        for _ in range(120)
    ]
    texts += [
        " ".join(generate_text("chain", 400).split()[start : start + 150])
        for start in range(0, 200, 10)
    ]
    texts += [f"{shared_passage} {generate_text(n // 2, 25)} {n}" for n in range(80)]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    result_df = cluster_near_duplicates(documents(crowded, rows), similarity)
    assert_same_rows(
        result_df.select("doc_id", "class_id", "class_size", "is_duplicate"),
        brute_force_clusters(rows),
    )


def test_links_duplicates_dissimilar_to_pivot_without_template_pair_explosion(
    spark, monkeypatch
):
    original_similar = near_duplicates._similar
    pair_counts = []

    def spy_similar(pairs, *args):
        pair_counts.append(pairs.count())
        return original_similar(pairs, *args)

    def make_constant_signatures(sampler, elements, weights, bounds):
        return np.zeros((len(bounds) - 1, 1), np.uint64)

    monkeypatch.setattr(near_duplicates, "_similar", spy_similar)
    monkeypatch.setattr(WeightedSampler, "signatures", make_constant_signatures)
    rows = [
        (n, f"{generate_text('template', 200)} {generate_text(n, 20)}")
        for n in range(500)
    ]
    rows += [(500 + n, f"{text} too") for n, text in rows[:10]]
    result_df = cluster_near_duplicates(
        documents(spark, rows), SimilarityConfig(bands=1, band_samples=1)
    )
    assert_same_rows(
        result_df.where("is_duplicate").select("doc_id", "class_id"),
        [(500 + n, n) for n in range(10)],
    )
    assert pair_counts[1] == 9 and sum(pair_counts) < 2 * len(rows)


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "Hi, you"),
        (2, "hi YOU!"),
        (3, "hi"),
        (999, edited(generate_text("long", 30_000), 7)),
    ]
    docs = documents(spark, rows)
    duplicates = (
        cluster_near_duplicates(docs)
        .where("is_duplicate")
        .select("doc_id", "class_id", "class_size")
    )
    assert_same_rows(
        duplicates, [(901, 900, 3), (None, 900, 3), (2, 1, 2), (999, 904, 2)]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(n,) for n in (1, 3, 900, 902, 903, None, 904, 905, 906, 906)],
    )
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
    assert drop_near_duplicates(documents(spark, [(1, None)])).count() == 1


def test_matches_brute_force_on_sample_corpus(spark, corpus_dir):
    expected = brute_force_clusters(
        read_parquet_rows(corpus_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(queries.weighted_minhash_dedup(spark, corpus_dir), expected)
