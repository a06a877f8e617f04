"""Test incremental line index inserts and deletes against a full recomputation."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from cardsieve.llm import line_index
from cardsieve.llm.cuckoo import CuckooFilter
from cardsieve.llm.line_index import LineIndex
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support.compare import assert_same_rows


def compute_expected_rows(rows: list[tuple]) -> list[tuple]:
    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[line.encode().strip().lower().decode()].add(
                -1 if doc_id is None else doc_id
            )

    def should_keep(line: str, doc_id: int | None) -> bool:
        key = line.encode().strip().lower().decode()
        return (
            len(key) < 20
            or len(doc_ids_by_line[key]) < 3
            or doc_id == max(doc_ids_by_line[key])
        )

    results = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(line, doc_id)]
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def assert_matches_reference(index: LineIndex, rows: list[tuple]) -> None:
    deduplicated_df = index.deduplicate(documents(index.counts.sparkSession, rows))
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "n_lines", "n_dropped"),
        compute_expected_rows(rows),
    )


def test_overfull_cuckoo_filter_drops_only_removed_keys():
    hashes = np.random.default_rng(1).integers(-(1 << 63), 1 << 63, 100_000)
    cuckoo = CuckooFilter.with_room_for(200)
    n_inserted = cuckoo.buckets.size + 10
    for key_hash in hashes[:n_inserted].tolist():
        cuckoo.add(key_hash)
    assert (
        cuckoo.stash
        and cuckoo.contains(hashes[:n_inserted]).all()
        and cuckoo.contains(hashes[n_inserted:]).sum() < 30
    )
    for key_hash in hashes[100:n_inserted].tolist():
        cuckoo.remove(key_hash)
    assert cuckoo.contains(hashes[:n_inserted]).tolist() == [
        n < 100 for n in range(n_inserted)
    ]


def test_insertions_and_deletions_are_reversible(crowded, tmp_path):
    rng = random.Random(5)
    rows = [
        (n, "\n".join(generate_text(int(rng.paretovariate(0.3)), 6) for _ in range(12)))
        for n in range(120)
    ]
    initial = LineIndex.empty(crowded, shards=3).insert(documents(crowded, rows[:10]))
    initial.insert(documents(crowded, rows[5:])).save(str(tmp_path))
    updated = LineIndex.load(crowded, str(tmp_path))
    assert_matches_reference(updated, rows)

    reverted = updated.delete(crowded.range(10, 500).toDF("doc_id"))
    assert_matches_reference(reverted, rows[:10])
    assert_same_rows(reverted.counts, initial.counts)
    assert_same_rows(reverted.references, initial.references)
    assert_same_rows(
        reverted.probe(updated.counts.select("key")),
        initial.counts.where("documents >= 3").select("key"),
    )


def test_incremental_save_writes_only_changed_rows(spark, tmp_path):
    common_line = generate_text("common", 6)
    rows = [(n, f"{common_line}\n{generate_text(n, 6)}") for n in range(200)]
    base_path, delta_path, snapshot_path = (
        str(tmp_path / name) for name in ("base", "change", "whole")
    )
    LineIndex.empty(spark, shards=2).insert(documents(spark, rows)).save(base_path)
    LineIndex.load(spark, base_path).delete(documents(spark, rows[-1:])).save(
        delta_path
    )
    assert [
        spark.read.parquet(f"{delta_path}/{name}").count()
        for name in ("references", "counts")
    ] == [2, 2]

    after_delete = LineIndex.load(spark, delta_path)
    assert_matches_reference(after_delete, rows[:-1])
    after_delete.insert(documents(spark, rows[-1:])).save(snapshot_path, whole=True)
    restored = LineIndex.load(spark, snapshot_path)
    original = LineIndex.load(spark, base_path)
    assert len(restored.saved_in) == 1
    assert_same_rows(restored.counts, original.counts)
    assert_same_rows(restored.references, original.references)


@pytest.mark.parametrize(
    ("shard_keys", "shards"),
    [(100, 1), (20, 9)],
    ids=["a larger filter", "more shards"],
)
def test_resize_preserves_unchanged_lines_and_excludes_deleted_lines(
    spark, monkeypatch, shard_keys, shards
):
    monkeypatch.setattr(line_index, "SHARD_KEYS", shard_keys)
    rows = [(n, generate_text(n // 3, 6)) for n in range(300)]
    index = (
        LineIndex.empty(spark, shards=1)
        .insert(documents(spark, rows[:6]))
        .delete(documents(spark, rows[:1]))
    )
    assert index.filters.first().room < 98
    index = index.insert(documents(spark, rows[6:]))
    assert_matches_reference(index, rows[1:])
    assert index.probe(index.counts.select("key")).count() == index.repeated_keys == 99
    assert index.filters.count() == index.shards == shards


def test_handles_threshold_boundaries_and_edge_case_rows(spark):
    short, long = 19 * "я", 19 * "я" + "a"
    rows = [
        (1, f"{short}\n \t{long}\r\n{long}\n"),
        (None, f"{short}\n{long[:-1]}A"),
        (3, f"{long}\n{short}\n{long}\n{long.upper()}"),
        (4, generate_text("twice", 80)),
        *make_edge_case_rows(),
    ]
    index = LineIndex.empty(spark).insert(documents(spark, rows))
    assert [result[3] for result in compute_expected_rows(rows)[:4]] == [2, 1, 0, 0]
    assert_matches_reference(index, rows)
    assert_matches_reference(
        index.delete(documents(spark, [(None,)])), [row for row in rows if row[0]]
    )
    assert_matches_reference(LineIndex.empty(spark).insert(documents(spark, [])), [])
