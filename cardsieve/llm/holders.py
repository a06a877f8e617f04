"""Candidate pair generation between texts that query a key and earlier texts that contain it (its holders).

Texts that repeat frequent words share keys with a constant fraction of any corpus, although few of
those matches contain the intervening words. Holders of a hot key are therefore prefiltered by
vocabulary before pairs are generated. This only prunes pairs that cannot share a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from cardsieve.llm.chaining import (
    ANCHOR_WORDS,
    LOOKAHEAD_WORDS,
    ROUNDING_TOLERANCE,
    max_excess_edits,
)
from cardsieve.llm.frames import join_lookup, get_shuffle_partitions
from cardsieve.llm.words import (
    SLICE_BYTES,
    to_binary_array,
    flatten_bytes,
    slice_texts_by_size,
)
from cardsieve.operators.facts import Facts
from cardsieve.scratch import materialize

# A key with more holders than this is a hot key. Holders of other keys are paired without prefiltering.
FEW_HOLDERS = 16

# Hot keys are salted into groups of roughly this many holders and query texts.
GROUP_HOLDERS = 4096
GROUP_TEXTS = 512

# Size of the vocabulary bitmap, in which each word sets one bit. Hash collisions only cause false positives.
VOCABULARY_BITS = 1024

_PAIR_FIELDS = ["text_id", "origin", "spans"]


def later_holders(
    wanted: DataFrame,
    held: DataFrame,
    texts: DataFrame,
    min_words: int,
    min_identity: float,
) -> DataFrame:
    """Pair each queried key's `text_id` and `spans` with every `origin` after `first` that may share a passage.

    All three inputs must be materialized, and `wanted` and `held` must include each key's `holders` count.
    """
    is_hot_key = col("holders") > FEW_HOLDERS
    is_in_range = "first < origin AND origin < text_id"
    cold_pairs = join_lookup(
        wanted.where(~is_hot_key),
        held.where(~is_hot_key).drop("holders"),
        "key",
        "text_id",
        stored=True,
    )
    cold_pairs = cold_pairs.where(is_in_range).select(_PAIR_FIELDS)

    wanted = wanted.where(is_hot_key)
    held = held.where(is_hot_key)
    query_counts = materialize(wanted.groupBy("key").agg(count("*").alias("seekers")))
    vocabularies = materialize(
        texts.mapInArrow(_build_vocabularies, "origin long, vocabulary binary")
    )
    holders = Facts(held).join(query_counts, "key", spread_by="origin", stored=True)
    holders = holders.join(vocabularies, "origin", spread_by="key", stored=True).rows
    queries = Facts(wanted).join(query_counts, "key", spread_by="text_id", stored=True)
    queries = queries.join(texts, "text_id", spread_by="key", stored=True).rows
    start = "array_min(spans.place)"
    end = f"array_max(spans.place) + {LOOKAHEAD_WORDS}"
    queries = queries.withColumn(
        "words", expr(f"substring(words, 4 * {start} + 1, 4 * ({end} - {start}))")
    )

    # Replicating a few query texts is cheap, so holders of rarely queried keys are split into more groups.
    tile_size = f"least(greatest(seekers * {GROUP_HOLDERS // GROUP_TEXTS}, {GROUP_TEXTS}), {GROUP_HOLDERS})"
    num_tiles = f"ceil(holders / {tile_size})"
    num_parts = f"ceil(seekers / {GROUP_TEXTS})"
    all_tiles = f"explode(sequence(0, {num_tiles} - 1)) AS tile"
    all_parts = f"explode(sequence(0, {num_parts} - 1)) AS part"
    tile_salt = f"pmod(xxhash64(origin), {num_tiles}) AS tile"
    part_salt = f"pmod(xxhash64(text_id), {num_parts}) AS part"
    holders = holders.selectExpr("key", tile_salt, all_parts, "origin", "vocabulary")
    queries = queries.selectExpr(
        "key", all_tiles, part_salt, "text_id", "first", "spans", "words"
    )
    group_cols = ("key", "tile", "part")
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    queries, holders = (
        df.repartition(num_partitions, *group_cols).groupBy(*group_cols)
        for df in (queries, holders)
    )

    def find_pairs(query_group: pa.Table, holder_group: pa.Table) -> pa.Table:
        return _find_candidate_pairs(query_group, holder_group, min_words, min_identity)

    schema = "text_id long, origin long, spans array<struct<place long, length long>>"
    return cold_pairs.unionByName(
        queries.cogroup(holders).applyInArrow(find_pairs, schema)
    )


def _build_vocabularies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts_by_size(batch["words"])
    ):
        words, offsets = flatten_bytes(texts["words"])
        bitmaps = np.zeros((len(texts), VOCABULARY_BITS), bool)
        bitmaps[
            np.repeat(np.arange(len(texts)), np.diff(offsets) // 4),
            words.view(np.uint32) % VOCABULARY_BITS,
        ] = True
        vocabularies = to_binary_array(
            np.packbits(bitmaps), np.arange(len(texts) + 1) * (VOCABULARY_BITS // 8)
        )
        yield pa.record_batch({"origin": texts["text_id"], "vocabulary": vocabularies})


def _find_candidate_pairs(
    queries: pa.Table, holders: pa.Table, min_words: int, min_identity: float
) -> pa.Table:
    """Find candidate pairs in one salted group. Holders matching the same query words are evaluated only once."""
    origins = holders["origin"].to_numpy()
    is_candidate = np.zeros((len(queries), len(holders)), bool)
    vocabularies = np.frombuffer(b"".join(holders["vocabulary"].to_pylist()), np.uint8)
    bitmaps = np.unpackbits(vocabularies).reshape(-1, VOCABULARY_BITS)
    for i, query in enumerate(
        queries.select(["text_id", "first", "spans", "words"]).to_pylist()
    ):
        eligible_indices = np.flatnonzero(
            (query["first"] < origins) & (origins < query["text_id"])
        )
        if not len(eligible_indices):
            continue
        bits, word_indices = np.unique(
            np.frombuffer(query["words"], np.uint32) % VOCABULARY_BITS,
            return_inverse=True,
        )
        matches = bitmaps[eligible_indices[:, None], bits]
        signatures = np.ascontiguousarray(np.packbits(matches, axis=1))
        _, unique_indices, inverse = np.unique(
            signatures.view(f"V{signatures.shape[1]}")[:, 0],
            return_index=True,
            return_inverse=True,
        )
        starts = np.array([span["place"] for span in query["spans"]])
        chunks = np.array_split(
            matches[unique_indices],
            len(unique_indices) * len(word_indices) // SLICE_BYTES + 1,
        )
        masks = [
            _may_contain_passage(
                chunk[:, word_indices], starts - starts.min(), min_words, min_identity
            )
            for chunk in chunks
        ]
        is_candidate[i, eligible_indices] = np.concatenate(masks)[inverse]
    query_indices, holder_indices = np.nonzero(is_candidate)
    return pa.table(
        [
            queries["text_id"].take(query_indices),
            origins[holder_indices],
            queries["spans"].take(query_indices),
        ],
        _PAIR_FIELDS,
    )


def _may_contain_passage(
    known: np.ndarray, starts: np.ndarray, min_words: int, min_identity: float
) -> np.ndarray:
    """Return whether each holder could contain a passage beginning at any of `starts`.

    Each row of `known` marks the query words in one holder's vocabulary. A passage needs a matching
    anchor that ends at least `min_words` from the start with no net drop in cumulative score, unless
    the passage extends past the lookahead window.
    """
    num_words = known.shape[1]
    scores = np.zeros((len(known), num_words + 1))
    np.cumsum(known - min_identity, axis=1, out=scores[:, 1:])
    is_anchor = np.logical_and.reduce(
        [known[:, n : num_words - ANCHOR_WORDS + 1 + n] for n in range(ANCHOR_WORDS)]
    )
    end_scores = np.full(scores.shape, -np.inf)
    end_scores[:, ANCHOR_WORDS:] = np.where(
        is_anchor, scores[:, ANCHOR_WORDS:], -np.inf
    )
    if num_words == starts.max() + LOOKAHEAD_WORDS:
        end_scores[:, num_words] = scores[:, starts.max() :].min(
            axis=1
        ) + max_excess_edits(min_words, min_identity)
    suffix_max = np.maximum.accumulate(end_scores[:, ::-1], axis=1)[:, ::-1]
    return (
        suffix_max[:, np.minimum(starts + min_words, num_words)]
        >= scores[:, starts] - ROUNDING_TOLERANCE
    ).any(axis=1)
