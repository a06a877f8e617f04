"""Benchmark contamination detection using a set similarity join with prefix filtering.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    arrow_udf,
    asc_nulls_first,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
)

from cardsieve.llm.bloom import broadcast_bloom_filter, probe_bloom_filter
from cardsieve.llm.frames import (
    digest,
    evaluate_once,
    join_lookup,
    merge_spans,
    packed,
    stored_result,
    unpack_rows,
    text_or_empty,
)
from cardsieve.llm.words import WORD_PATTERN, Words, pieces
from cardsieve.operators.joins import broadcast_if_small
from cardsieve.scratch import materialize


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching a benchmark item in a document.

    Items are split into sliding windows of `window` words, and windows into shingles of `shingle`
    words. A shorter item forms a single window, and a shorter window a single shingle. A window
    matches a document span of the same length that has at least a `containment` fraction of its
    shingles, each shifted by no more than the number of shingles allowed to be missing.

    A `containment` of 1 requires an exact match, and lower values tolerate edits. Use a large
    `window` to compare whole items.
    """

    window: int = 10
    shingle: int = 5
    containment: float = 1.0

    def __post_init__(self) -> None:
        if min(self.window, self.shingle) < 1 or not 0 < self.containment <= 1:
            raise ValueError(
                "window and shingle must be positive, and containment above 0 and at most 1"
            )


@stored_result
def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Find the overlap between each row of `docs` and the `benchmark` (`item_id`, `text`).

    Returns `doc_id`, `n_words`, the matched word `spans`, their total length `n_hit`, the sorted
    matching `item_ids`, a `contaminated` flag, and the join `key` used by `drop_contaminated`.
    Word comparison ignores ASCII punctuation and ASCII case.

    Texts that are null or have no words never match, on either side. Benchmark rows sharing an id
    form one item. Items with a null id contribute spans but are omitted from `item_ids`. Duplicate
    documents produce identical rows, and other columns are ignored. Neither table has a size limit.
    """
    item_windows = materialize(_extract_item_windows(benchmark, overlap.window))
    windows = materialize(_build_shingle_sets(item_windows, overlap))
    shingles = windows.select(
        "window", "slack", posexplode("shingles").alias("offset", "shingle")
    )
    shingles = materialize(
        shingles.withColumn("shingle", arrow_udf(_hash_phrases, "long")("shingle"))
    )

    scanned_docs = materialize(_scan(docs, windows, shingles))
    postings = scanned_docs.select("key", "n_words", inline("postings"))
    prefix_shingles = _select_prefix_shingles(shingles, postings).join(
        windows, "window"
    )
    matches = materialize(
        _verified(join_lookup(postings, prefix_shingles, "shingle", "key"))
    )

    spans = (
        merge_spans(matches, ["key"])
        .groupBy("key")
        .agg(
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
            F.sum(col("end") - col("start")).alias("n_hit"),
        )
    )
    item_lookup = item_windows.select("window", "item_id").distinct()
    matched_items = join_lookup(
        matches.select("key", "window").distinct(), item_lookup, "window", "key"
    )
    matched_items = matched_items.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return scanned_docs.join(
        spans.join(matched_items, "key"), "key", "left"
    ).selectExpr(
        "doc_id",
        "n_words",
        "nvl(spans, array()) AS spans",
        "nvl(n_hit, 0) AS n_hit",
        "nvl(item_ids, array()) AS item_ids",
        "nvl(n_hit, 0) > 0 AS contaminated",
        "key",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows that match any benchmark window and return the rest unchanged."""
    contaminated_keys = materialize(
        find_contamination(docs, benchmark, overlap).where("contaminated").select("key")
    )
    return unpack_rows(
        packed(docs, key=_row_key()).join(
            broadcast_if_small(contaminated_keys), "key", "left_anti"
        )
    )


def _row_key() -> Column:
    return digest("doc_id", text_or_empty())


def _word_ngrams(words: Column, width: Column) -> Column:
    """Return the n-grams of `width` words as strings. Shorter inputs produce a single n-gram."""

    def build_ngrams(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - width + 1, lit(1)))
        return transform(
            starts, lambda start: array_join(F.slice(words, start, width), " ")
        )

    return evaluate_once(words, build_ngrams)


def _extract_item_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    words = regexp_extract_all(
        translate("text", ascii_uppercase, ascii_lowercase), lit(WORD_PATTERN), 0
    )
    phrases = benchmark.select(
        "item_id", explode(_word_ngrams(words, lit(window_size))).alias("phrase")
    )
    return phrases.where("phrase != ''").withColumn("window", digest("phrase"))


def _build_shingle_sets(item_windows: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return each distinct `window` with its `length`, `shingles` of `width` words and allowed misses (`slack`)."""
    words = split("phrase", " ")
    max_missing = floor(size("shingles") * (1 - overlap.containment) + 1e-9).cast("int")
    return (
        item_windows.select("window", "phrase")
        .distinct()
        .withColumns(
            {"length": size(words), "width": least(size(words), lit(overlap.shingle))}
        )
        .withColumn("shingles", _word_ngrams(words, col("width")))
        .withColumn("slack", max_missing)
        .drop("phrase")
    )


def _hash_phrases(phrases: pa.Array) -> pa.Array:
    words = Words(phrases)
    return pa.array(words.span_hashes(words.first[:-1], words.first[1:]).view(np.int64))


def _scan(docs: DataFrame, windows: DataFrame, shingles: DataFrame) -> DataFrame:
    """Compute each row's word count and benchmark shingle `postings` in a single pass over the corpus.

    Each posting includes enough context to verify any window around it, avoiding a join back to the text.
    """
    context_sizes = dict(
        windows.groupBy("width").agg(F.max(col("length") - col("width"))).collect()
    ) or {1: 0}
    bloom_filter = broadcast_bloom_filter(shingles, "shingle")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches):
            words = Words(chunk["text"])
            with_counts = chunk.drop_columns("text").append_column(
                "n_words", pa.array(words.counts)
            )
            yield with_counts.append_column(
                "postings", _build_postings(words, context_sizes, bloom_filter.value)
            )

    keyed_docs = docs.select(
        col("doc_id").cast("long"), _row_key().alias("key"), "text"
    )
    posting_ddl = "shingle long, place long, lead long, context string"
    return keyed_docs.mapInArrow(
        scan,
        f"doc_id long, key binary, n_words long, postings array<struct<{posting_ddl}>>",
    )


def _build_postings(
    words: Words, context_sizes: dict[int, int], bloom_filter: np.ndarray
) -> pa.Array:
    row_indices, postings = [], []
    for width, context_size in context_sizes.items():
        hashes = words.shingle_hashes(width)
        text_indices, starts = words.whole_shingles(
            probe_bloom_filter(bloom_filter, hashes), width
        )
        context_starts = np.maximum(starts - context_size, words.first[text_indices])
        context_ends = np.minimum(
            starts + width + context_size, words.first[text_indices + 1]
        )
        fields = {
            "shingle": hashes[starts].view(np.int64),
            "place": starts - words.first[text_indices],
            "lead": starts - context_starts,
            "context": words.phrases(context_starts, context_ends),
        }
        row_indices.append(text_indices)
        postings.append(pa.record_batch(fields).to_struct_array())
    row_indices = np.concatenate(row_indices)
    sort_order = np.argsort(row_indices, kind="stable")
    offsets = np.searchsorted(row_indices[sort_order], np.arange(len(words.first)))
    return pa.ListArray.from_arrays(
        offsets, pa.concat_arrays(postings).take(sort_order)
    )


def _select_prefix_shingles(shingles: DataFrame, postings: DataFrame) -> DataFrame:
    """Select the `slack + 1` rarest shingles of each window. Any match must contain at least one of them."""
    with_counts = join_lookup(
        shingles, postings.groupBy("shingle").count(), "shingle", "window", "left"
    )
    rarity_rank = row_number().over(
        Window.partitionBy("window").orderBy(asc_nulls_first("count"), "offset")
    )
    prefix_shingles = with_counts.withColumn("rarity", rarity_rank).where(
        "rarity <= slack + 1 AND count > 0"
    )
    return prefix_shingles.select("window", "offset", "shingle")


def _verified(candidates: DataFrame) -> DataFrame:
    """Verify each candidate window at every position its prefix shingle allows, and return the matching spans."""
    slack = col("slack")
    aligned = (
        candidates.where("n_words >= length")
        .withColumn(
            "inside", explode(sequence(col("offset") - slack, col("offset") + slack))
        )
        .withColumn("start", col("place") - col("inside"))
        .where(
            "inside BETWEEN 0 AND length - width AND start BETWEEN 0 AND n_words - length"
        )
    )
    span = F.slice(
        split("context", " "),
        (col("lead") - col("inside") + 1).cast("int"),
        col("length"),
    )

    def count_missing(span_shingles: Column) -> Column:
        def is_missing(shingle: Column, position: Column) -> Column:
            start = greatest(position - slack, lit(0))
            return ~array_contains(
                F.slice(span_shingles, start + 1, position + slack - start + 1), shingle
            )

        return size(F.filter("shingles", is_missing))

    matches = aligned.where(
        evaluate_once(_word_ngrams(span, col("width")), count_missing) <= slack
    )
    return matches.selectExpr("key", "window", "start", "start + length AS end")
