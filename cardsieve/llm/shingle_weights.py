"""TF-IDF weights for word shingles, using exact corpus-wide document frequencies.

One row per shingle would be several times the size of the corpus. Instead, shingle counts are
pre-aggregated per chunk of texts and shuffled in packed blocks, partitioned by hash range.
Each hash range returns totals only for shingles that occur in more than one text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from cardsieve.llm.copies import get_distinct_texts
from cardsieve.llm.frames import get_shuffle_partitions, stored_result
from cardsieve.llm.words import (
    Words,
    to_binary_array,
    flatten_bytes,
    counts_to_offsets,
    pieces,
    concat_ranges,
    find_run_starts,
    runs,
)
from cardsieve.scratch import materialize

# Target bytes of text per chunk and per hash range. This bounds task memory usage.
CHUNK_BYTES = 4 << 20

_BLOCK = "shingles binary, counts binary"


@dataclass(frozen=True)
class WeightedSets:
    """Weighted shingle sets, where text `i` has the distinct shingles `shingles[bounds[i]:bounds[i + 1]]`."""

    text_ids: np.ndarray
    bounds: np.ndarray
    shingles: np.ndarray
    frequencies: np.ndarray
    weights: np.ndarray


def inverse_document_frequency(doc_freqs: np.ndarray, n_texts: int) -> np.ndarray:
    """Compute 1 + log(N / df) / log(N), from 2 for a shingle in one text to 1 for a shingle in all texts.

    The scale is independent of corpus size. Without the floor of 1, the text shared by a very large
    near-duplicate cluster would have negligible weight relative to the edits, splitting the cluster.
    """
    return 2 - np.log(doc_freqs) / math.log(max(n_texts, 2))


@stored_result
def map_weighted_sets(
    docs: DataFrame,
    catalog: DataFrame,
    width: int,
    map_fn: Callable[[WeightedSets], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `map_fn` to the weighted shingle sets of the catalog's texts, one batch at a time.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    n_texts, total_bytes = catalog.agg(
        count("*"), coalesce(F.sum(col("size") + 1), lit(1))
    ).first()
    texts_per_chunk = math.ceil(CHUNK_BYTES * max(n_texts, 1) / total_bytes)
    hash_ranges = max(
        math.ceil(total_bytes / CHUNK_BYTES), get_shuffle_partitions(docs.sparkSession)
    )
    chunk_id = expr(f"monotonically_increasing_id() div {texts_per_chunk}")
    texts = materialize(get_distinct_texts(docs, catalog).withColumn("chunk", chunk_id))

    count_frequencies = partial(
        _count_chunk_frequencies, width=width, hash_ranges=hash_ranges
    )
    blocks = texts.mapInArrow(
        count_frequencies, f"hash_range long, chunk long, {_BLOCK}"
    )
    corpus_counts = materialize(
        blocks.groupBy("hash_range").applyInArrow(
            _merge_corpus_counts, f"chunk long, {_BLOCK}"
        )
    )

    def map_chunk(chunk: pa.Table, count_blocks: pa.Table) -> pa.Table:
        shared_shingles, totals, _ = _unpack(count_blocks)
        lookup_keys = pa.array(shared_shingles)
        totals = np.append(totals, 1)
        batches = list(pieces(chunk.to_batches()))
        shingle_sets = [_count_terms(batch["text"], width) for batch in batches]
        indices = pc.index_in(
            pa.chunked_array([shingles for shingles, _, _ in shingle_sets]), lookup_keys
        )
        doc_freqs = totals[indices.fill_null(len(lookup_keys)).to_numpy()]
        results = []
        for batch, (shingles, counts, offsets) in zip(batches, shingle_sets):
            batch_freqs = doc_freqs[: len(shingles)]
            doc_freqs = doc_freqs[len(shingles) :]
            weights = counts * inverse_document_frequency(batch_freqs, n_texts)
            results.append(
                map_fn(
                    WeightedSets(
                        batch["text_id"].to_numpy(),
                        offsets,
                        shingles,
                        batch_freqs,
                        weights,
                    )
                )
            )
        return pa.Table.from_batches(results)

    return (
        texts.groupBy("chunk")
        .cogroup(corpus_counts.groupBy("chunk"))
        .applyInArrow(map_chunk, schema)
    )


def _count_terms(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingles, their term frequencies and the per-text offsets."""
    words = Words(texts)
    widths = np.clip(words.counts, 1, width)
    shingles_per_text = words.counts - widths + 1
    starts = concat_ranges(words.first[:-1], shingles_per_text)
    offsets = counts_to_offsets(shingles_per_text)
    shingles = words.span_hashes(starts, starts + np.repeat(widths, shingles_per_text))
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    run_starts = np.ones(len(shingles) + 1, bool)
    run_starts[1:-1] = shingles[1:] != shingles[:-1]
    run_starts[offsets] = True
    run_starts = np.flatnonzero(run_starts)
    return (
        shingles[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def _count_chunk_frequencies(
    batches: Iterator[pa.RecordBatch], width: int, hash_ranges: int
) -> Iterator[pa.RecordBatch]:
    for texts in runs(batches, "chunk"):
        chunk_shingles = np.concatenate(
            [_count_terms(batch["text"], width)[0] for batch in pieces([texts])]
        )
        shingles, counts = np.unique(chunk_shingles, return_counts=True)
        range_ids = ((shingles >> 32) * np.uint64(hash_ranges) >> 32).view(np.int64)
        starts = find_run_starts(range_ids)
        blocks = _pack(shingles, counts, np.append(starts, len(shingles)))
        chunk_ids = pa.repeat(texts["chunk"][0], len(starts))
        yield pa.record_batch(
            {"hash_range": range_ids[starts], "chunk": chunk_ids, **blocks}
        )


def _merge_corpus_counts(blocks: pa.Table) -> pa.Table:
    """Replace each block's counts with corpus-wide totals, dropping shingles that occur in only one text."""
    shingles, counts, offsets = _unpack(blocks)
    codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
    totals = np.bincount(codes, counts)[codes]
    shared_indices = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(shared_indices, offsets)
    merged = pa.table(
        {
            "chunk": blocks["chunk"],
            **_pack(shingles[shared_indices], totals[shared_indices], offsets),
        }
    )
    return merged.filter(np.diff(offsets) > 0)


def _pack(
    shingles: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    return {
        "shingles": to_binary_array(shingles, offsets),
        "counts": to_binary_array(counts.astype(np.int64), offsets),
    }


def _unpack(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    shingles, byte_offsets = flatten_bytes(blocks["shingles"])
    return (
        shingles.view(np.uint64),
        flatten_bytes(blocks["counts"])[0].view(np.int64),
        byte_offsets // 8,
    )
