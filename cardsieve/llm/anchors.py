"""Exhaustive near-duplicate passage search, with no word sampling and no earlier candidate skipped.

An anchor is a word trigram. A passage starts with an exactly matching anchor and has another that
ends at or shortly after `min_words`. That pair is its join key. A shorter line cannot contain both,
so documents that share only a frequent line are never compared. Keys are generated only for spans
with enough shared anchors to potentially reach `min_identity`.

Every passage contains a minimal passage, and the bounds here hold for all minimal passages. The
score of an alignment is its remaining edit budget: the number of additional edits it can tolerate.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    collect_list,
    flatten,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from cardsieve.llm.bloom import (
    broadcast_bloom_filter,
    probe_bloom_filter,
    apply_bloom_filter,
)
from cardsieve.llm.chaining import (
    ANCHOR_WORDS,
    MAX_GAP,
    ROUNDING_TOLERANCE,
    Alignment,
    leading_passage,
    may_start_passage,
    may_reach_length,
    max_excess_edits,
    get_lookahead,
)
from cardsieve.llm.frames import (
    join_lookup,
    merge_spans,
    get_shuffle_partitions,
    stored_result,
    stored_results,
)
from cardsieve.llm.holders import later_holders
from cardsieve.llm.words import (
    Words,
    to_binary_array,
    flatten_bytes,
    mix64,
    counts_to_offsets,
    pieces,
    find_run_starts,
    slice_texts_by_size,
)
from cardsieve.operators.facts import Facts
from cardsieve.scratch import materialize

# Target number of anchors per bucket. Each pass shuffles only a subset of the anchors to limit disk usage.
BUCKET_ANCHORS = 1 << 19
SWEEPS = 3

# Target number of a text's candidate pairs that share one copy of its words and are verified by the same task.
PART_PAIRS = 8

# Anchor marks: the anchor occurs in another text (_SHARED) or in an earlier text (_REPEATED).
_SHARED, _REPEATED = 1, 2

_ANCHOR = np.dtype(
    [("hash", "<u4"), ("place", "<u4"), ("mark", "u1"), ("text_id", "<i8")]
)
_BUCKETS = "bucket long, anchors binary"
_KEYS = "key long, head long, tail long, text_id long, place long, length long"
_PASSAGE_FIELDS = ("text_id", "start", "end", "origin", "origin_start", "edits")
_REMEMBERED_ALIGNMENTS = 64
_REMEMBERED_TESTS = 4096


@stored_result
def remaining_passages(
    marked: DataFrame, known_passages: DataFrame, min_words: int, min_identity: float
) -> DataFrame:
    """Find passages not covered by `known_passages` in the materialized output of `mark_shared_anchors`.

    Each key is checked against the first text containing it, which resolves large duplicate clusters. If part
    of its span remains uncovered, it is checked against all other earlier texts with the key and enough word overlap.
    """
    thresholds = {"min_words": min_words, "min_identity": min_identity}
    probe_keys, index_keys = _find_shared_keys(marked, **thresholds)
    encoded = materialize(
        _prefilter_words_by_id(
            marked,
            materialize(
                probe_keys.selectExpr("explode(array(text_id, first))").distinct()
            ),
        )
    )
    first_matches = probe_keys.selectExpr(
        "text_id", "first AS origin", "array(struct(place, length)) AS spans"
    )
    first_passages = _verified(first_matches, encoded, **thresholds)

    covered_end_sql = "aggregate(covers, place, (done, span) -> if(span.start <= done, greatest(done, span.end), done))"
    probe_keys = join_lookup(
        probe_keys,
        _merge_covered_spans(known_passages.unionByName(first_passages)),
        "text_id",
        "key",
        "left",
    )
    probe_keys, index_keys = _merge_equivalent_keys(
        probe_keys.where(f"nvl({covered_end_sql}, place) < place + length"), index_keys
    )
    candidate_ids = materialize(
        probe_keys.select("text_id").union(index_keys.select("origin")).distinct()
    )
    encoded = materialize(_prefilter_words_by_id(marked, candidate_ids))
    return first_passages.unionByName(
        _verified(
            later_holders(probe_keys, index_keys, encoded, **thresholds),
            encoded,
            **thresholds,
        )
    )


@stored_results
def _find_shared_keys(
    marked: DataFrame, min_words: int, min_identity: float
) -> list[DataFrame]:
    """Return the probe keys that occur in an earlier text, and an inverted index from key to `origin`.

    Each probe key has the number of texts containing it (`holders`), their lowest ID (`first`) and a
    hash of their IDs (`circle`). Every text is indexed under its own probe keys, so keys with only one
    text are dropped before any join. The index may contain extra keys.
    """
    thresholds = {"min_words": min_words, "min_identity": min_identity}
    probe_keys = materialize(
        marked.mapInArrow(partial(_generate_probe_keys, **thresholds), _KEYS)
    )
    blooms = {
        name: broadcast_bloom_filter(probe_keys, name)
        for name in ("key", "head", "tail")
    }
    generate_index_keys = partial(_generate_index_keys, blooms=blooms, **thresholds)
    index_keys = materialize(
        marked.drop("covers").mapInArrow(generate_index_keys, "key long, origin long")
    )

    first_origin = F.min("origin")
    text_count = F.count("*")
    posting_list_hash = xxhash64(first_origin, text_count, bit_xor(xxhash64("origin")))
    shared_keys = index_keys.groupBy("key").agg(
        first_origin.alias("first"),
        text_count.alias("holders"),
        posting_list_hash.alias("circle"),
    )
    shared_keys = materialize(shared_keys.where("holders > 1"))
    bloom = broadcast_bloom_filter(shared_keys, "key")
    probe_keys = materialize(
        apply_bloom_filter(probe_keys.drop("head", "tail"), "key", bloom)
    )
    return [
        join_lookup(probe_keys, shared_keys, "key", "text_id", stored=True).where(
            "first < text_id"
        ),
        apply_bloom_filter(index_keys, "key", bloom),
    ]


def _merge_equivalent_keys(probe_keys: DataFrame, held: DataFrame) -> list[DataFrame]:
    """Merge keys with identical posting lists in `probe_keys` and the index `held`, materializing both.

    Each text's `spans` are collected under the merged `key`. Texts with a common passage share keys
    at every word of it, and the more texts there are, the more of those keys are probed. Merging
    stores their posting list once instead of once per key.
    """
    spans = collect_list(struct("place", "length")).alias("spans")
    representative_key = F.min("key").alias("key")
    probe_keys = materialize(
        probe_keys.groupBy("circle", "text_id", "first", "holders").agg(
            spans, representative_key
        )
    )
    key_groups = probe_keys.groupBy("circle", "holders").agg(
        representative_key, F.max("text_id").alias("last")
    )
    held = materialize(
        join_lookup(held, key_groups, "key", "origin")
        .where("origin < last")
        .drop("key", "last")
    )
    return [
        df.withColumnRenamed("circle", "key") for df in (probe_keys.drop("key"), held)
    ]


def _prefilter_words_by_id(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Select `words` for the materialized `ids`. A Bloom filter avoids a shuffle but allows false positives."""
    id_hash = xxhash64("text_id").alias("hashed")
    bloom = broadcast_bloom_filter(ids.toDF("text_id").select(id_hash), "hashed")
    return apply_bloom_filter(
        texts.select("text_id", "words", id_hash), "hashed", bloom
    ).drop("hashed")


def _merge_covered_spans(passages: DataFrame) -> DataFrame:
    """Merge each text's passages into disjoint spans. In repetitive text, a passage starts at every word."""
    spans = merge_spans(passages, ["text_id"])
    return spans.groupBy("text_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("covers")
    )


@stored_result
def _collect_marks_by_text(texts: DataFrame, n_words: int) -> DataFrame:
    """Collect each text's `marks` up to its last shared anchor, so the much larger anchor data can be released."""
    buckets = n_words // (SWEEPS * BUCKET_ANCHORS) + 1
    shared_anchors = reduce(
        DataFrame.unionByName,
        [
            _find_shared_anchors(texts, pass_index, buckets)
            for pass_index in range(SWEEPS)
        ],
    )

    def pack_marks_by_text(bucket: pa.Table) -> pa.Table:
        anchors = flatten_bytes(bucket["anchors"])[0].view(_ANCHOR)
        ids, text_indices = np.unique(anchors["text_id"], return_inverse=True)
        positions = anchors["place"].astype(np.int64)
        sizes = np.zeros(len(ids), np.int64)
        np.maximum.at(sizes, text_indices, positions + 1)
        offsets = counts_to_offsets(sizes)
        marks = np.zeros(offsets[-1], np.uint8)
        marks[offsets[text_indices] + positions] = anchors["mark"]
        return pa.table({"text_id": ids, "marks": to_binary_array(marks, offsets)})

    return shared_anchors.groupBy("bucket").applyInArrow(
        pack_marks_by_text, "text_id long, marks binary"
    )


def mark_shared_anchors(
    texts: DataFrame, known_passages: DataFrame, n_words: int
) -> DataFrame:
    """Return the texts that share an anchor. `texts` must be materialized; `n_words` is its total word count.

    Each row has the hashed `words`, the anchor `marks` per word, and the spans of `known_passages` as `covers`.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches):
            words = Words(chunk["text"])
            word_hashes = to_binary_array(words.hashes.astype(np.uint32), words.first)
            yield pa.record_batch({"text_id": chunk["text_id"], "words": word_hashes})

    marks = _collect_marks_by_text(texts, n_words)
    encoded = texts.mapInArrow(encode, "text_id long, words binary").join(
        marks.hint("merge"), "text_id"
    )
    encoded = encoded.join(_merge_covered_spans(known_passages), "text_id", "left")
    return encoded.selectExpr(
        "text_id",
        "words",
        "rpad(marks, int(length(words) / 4), x'00') AS marks",
        "covers",
    )


@stored_result
def _find_shared_anchors(texts: DataFrame, pass_index: int, buckets: int) -> DataFrame:
    """Find the shared anchors for one pass, bucketed by text. Hash collisions only add false positives."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches):
            words = Words(chunk["text"])
            text_indices, starts = words.shingle_starts(ANCHOR_WORDS)
            hashes = words.shingle_hashes(ANCHOR_WORDS)[starts]
            selected = np.flatnonzero((hashes >> 32) % SWEEPS == pass_index)
            selected = selected[np.argsort(hashes[selected])]
            text_indices = text_indices[selected]
            starts = starts[selected]
            hashes = hashes[selected]
            anchors = np.zeros(len(selected), _ANCHOR)
            anchors["hash"], anchors["place"] = (
                hashes,
                starts - words.first[text_indices],
            )
            anchors["text_id"] = chunk["text_id"].to_numpy()[text_indices]
            anchors["mark"] = _compute_anchor_marks(hashes, anchors["text_id"])
            # Anchors already marked as repeated can go to any bucket, which reduces skew from frequent anchors.
            partition_keys = np.where(
                anchors["mark"] == _REPEATED,
                starts,
                (hashes >> 32).view(np.int64) // SWEEPS,
            )
            yield _partition_anchors(anchors, partition_keys % buckets)

    def filter_shared_anchors(bucket: pa.Table) -> pa.Table:
        anchors = flatten_bytes(bucket["anchors"])[0].view(_ANCHOR)
        anchors = anchors.take(np.argsort(anchors["hash"]))
        anchors["mark"] = np.maximum(
            anchors["mark"], _compute_anchor_marks(anchors["hash"], anchors["text_id"])
        )
        anchors = anchors.take(np.flatnonzero(anchors["mark"]))
        anchors["hash"] = 0
        bucket_ids = mix64(anchors["text_id"].astype(np.uint64)) % buckets
        return pa.Table.from_batches(
            [_partition_anchors(anchors, bucket_ids.view(np.int64))]
        )

    return (
        texts.mapInArrow(extract_anchors, _BUCKETS)
        .groupBy("bucket")
        .applyInArrow(filter_shared_anchors, _BUCKETS)
    )


def _compute_anchor_marks(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Compute the mark for each anchor. The input must be sorted by hash."""
    starts = find_run_starts(hashes)
    counts = np.diff(starts, append=len(ids))
    min_ids, max_ids = (
        np.repeat(ufunc.reduceat(ids, starts), counts)
        for ufunc in (np.minimum, np.maximum)
    )
    return np.where(ids > min_ids, _REPEATED, _SHARED * (ids < max_ids))


def _partition_anchors(anchors: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(bucket_ids)
    starts = find_run_starts(bucket_ids[order])
    packed_anchors = to_binary_array(
        anchors.take(order).view(np.uint8),
        np.append(starts, len(order)) * _ANCHOR.itemsize,
    )
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]], "anchors": packed_anchors}
    )


def _hash_anchors(word_hashes: np.ndarray) -> np.ndarray:
    """Hash the anchor starting at each word. The last anchors wrap around to the start of the array."""
    hashes = np.zeros(len(word_hashes), np.uint64)
    for offset in range(ANCHOR_WORDS):
        hashes = mix64(
            hashes + np.concatenate([word_hashes[offset:], word_hashes[:offset]])
        )
    return hashes


class _Anchors:
    """Per-word anchor `hashes` and `marks` for a batch of marked texts, with text offsets in `first`."""

    def __init__(self, texts: pa.RecordBatch) -> None:
        self.marks, self.first = flatten_bytes(texts["marks"])
        self._ids = texts["text_id"].to_numpy()
        self._owners = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.hashes = _hash_anchors(flatten_bytes(texts["words"])[0].view(np.uint32))

    def spans(
        self, starts: np.ndarray, is_origin: bool, min_words: int, min_identity: float
    ) -> Iterator[tuple[np.ndarray, int]]:
        """Yield (starts, length) for each possible key length, keeping the starts that could begin a passage.

        The score is an upper bound: any two consecutive words are assumed to match, as are longer runs
        whose anchors occur elsewhere. It is tracked for runs of 0, 1 and 2+ matches since the last edit.
        """
        match_reward = 1 - min_identity
        edit_penalty = min_identity
        edit_budget = match_reward * min_words
        min_length = min_words
        max_length = min_words - 1 + MAX_GAP + ANCHOR_WORDS
        if is_origin:
            min_length = math.floor(edit_penalty * min_words - edit_budget)
            max_length = math.ceil((max_length + edit_budget) / edit_penalty)
        is_anchor_end = np.roll(
            self.marks >= (_SHARED if is_origin else _REPEATED), ANCHOR_WORDS - 1
        )

        # A substitution breaks three anchors and a deletion two, which bounds the future score gain.
        anchor_penalty = min(1 / 3, edit_penalty / 2)
        deltas = np.where(is_anchor_end, match_reward, match_reward - anchor_penalty)
        deltas[self.first[:-1]] = -len(deltas)
        prefix_sums = np.concatenate([[0], np.cumsum(deltas)])
        max_gain = (
            np.maximum.accumulate(prefix_sums[::-1])[::-1]
            - prefix_sums
            + ROUNDING_TOLERANCE
        ).astype(np.float32)

        words_left = self.first[self._owners[starts] + 1] - starts
        score0 = score1 = np.full(len(starts), -np.inf, np.float32)
        score2 = np.full(len(starts), (ANCHOR_WORDS - 1) * match_reward, np.float32)
        for length in range(ANCHOR_WORDS, max_length + 1):
            best = np.maximum(np.maximum(score0, score1), score2)
            if length % 8 == 0:
                upper_bound = (
                    best
                    + max_gain.take(starts + length - 1, mode="clip")
                    + 2 * anchor_penalty
                )
                viable = np.flatnonzero(
                    (upper_bound >= 0) & (words_left >= max(length, min_length))
                )
                starts, words_left, score0, score1, score2, best = (
                    a[viable]
                    for a in (starts, words_left, score0, score1, score2, best)
                )
            anchor_score = np.where(
                is_anchor_end.take(starts + length - 1, mode="clip"),
                score2 + match_reward,
                -np.inf,
            )
            score0, score1, score2 = (
                best - edit_penalty,
                np.maximum(score0, best - edit_penalty) + match_reward,
                score1 + match_reward,
            )
            # In the later text, a key ends at the first matching anchor that reaches the minimum length.
            if is_origin or length < min_words:
                score2 = np.maximum(score2, anchor_score)
            if length >= min_length:
                score = np.minimum(anchor_score, length - edit_penalty * min_words)
                score += np.minimum(
                    max_gain.take(starts + length, mode="clip"),
                    edit_budget + ROUNDING_TOLERANCE,
                )
                yield starts[(score >= 0) & (words_left >= length)], length

    def keys(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return mix64(
            3 * self.hashes[starts] + self.hashes[starts + length - ANCHOR_WORDS]
        )

    def rows(self, spans: list[tuple[np.ndarray, int]]) -> pa.RecordBatch:
        """Build the key rows, keeping only the longest of consecutive spans with the same start and key."""
        starts = np.concatenate([span_starts for span_starts, _ in spans])
        lengths = np.concatenate(
            [np.full(len(span_starts), length) for span_starts, length in spans]
        )
        order = np.argsort(starts, kind="stable")
        starts, lengths = starts[order], lengths[order]
        is_longest = np.ones(len(starts), bool)
        is_longest[:-1] = (np.diff(starts) != 0) | (
            np.diff(self.hashes[starts + lengths - ANCHOR_WORDS]) != 0
        )
        starts = starts[is_longest]
        lengths = lengths[is_longest]
        text_indices = self._owners[starts]
        hashes = [
            self.keys(starts, lengths),
            self.hashes[starts],
            self.hashes[starts + lengths - ANCHOR_WORDS],
        ]
        columns = [
            *(values.view(np.int64) for values in hashes),
            self._ids[text_indices],
            starts - self.first[text_indices],
            lengths,
        ]
        return pa.record_batch(
            columns, ["key", "head", "tail", "text_id", "place", "length"]
        )


def _split_marked_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts_by_size(batch["words"])
    )


def _generate_probe_keys(
    batches: Iterator[pa.RecordBatch], min_words: int, min_identity: float
) -> Iterator[pa.RecordBatch]:
    """Yield keys for spans that could start a passage and include a word outside their text's `covers`."""
    for texts in _split_marked_batches(batches):
        anchors = _Anchors(texts)
        is_uncovered = np.ones(len(anchors.marks), bool)
        for offset, covered_spans in zip(
            anchors.first.tolist(), texts["covers"].to_pylist()
        ):
            for span in covered_spans or ():
                is_uncovered[offset + span["start"] : offset + span["end"]] = False
        uncovered_before = counts_to_offsets(is_uncovered)
        spans = anchors.spans(
            np.flatnonzero(anchors.marks == _REPEATED), False, min_words, min_identity
        )
        yield anchors.rows(
            [
                (starts[uncovered_before[starts + n] > uncovered_before[starts]], n)
                for starts, n in spans
            ]
        )


def _generate_index_keys(
    batches: Iterator[pa.RecordBatch],
    blooms: dict[str, Broadcast],
    min_words: int,
    min_identity: float,
) -> Iterator[pa.RecordBatch]:
    """Yield keys for candidate origin spans that pass the probe-key Bloom filters, deduplicated per text."""
    for texts in _split_marked_batches(batches):
        anchors = _Anchors(texts)
        shared_positions = np.flatnonzero(anchors.marks)
        heads, tails = (
            shared_positions[
                probe_bloom_filter(blooms[name].value, anchors.hashes[shared_positions])
            ]
            for name in ("head", "tail")
        )
        is_end = np.zeros(len(anchors.marks) + 1, bool)
        is_end[tails + ANCHOR_WORDS] = True
        spans = []
        for starts, length in anchors.spans(heads, True, min_words, min_identity):
            starts = starts[is_end[starts + length]]
            spans.append(
                (
                    starts[
                        probe_bloom_filter(
                            blooms["key"].value, anchors.keys(starts, length)
                        )
                    ],
                    length,
                )
            )
        keys = (
            pa.table(anchors.rows(spans))
            .group_by(["key", "text_id"], use_threads=False)
            .aggregate([])
        )
        yield from keys.rename_columns(["key", "origin"]).to_batches()


@stored_result
def _verified(
    matches: DataFrame, encoded: DataFrame, min_words: int, min_identity: float
) -> DataFrame:
    """Verify each text's candidate `spans` (`place`, `length`) against its `origin` and return the passages."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in _split_marked_batches(batches):
            rows = []
            spans = np.column_stack(
                [field.to_numpy() for field in pairs["spans"].flatten().flatten()]
            )
            spans_by_pair = np.split(
                spans, np.cumsum(pairs["spans"].value_lengths().to_numpy())
            )
            for pair, pair_spans in zip(
                pairs.drop_columns("spans").to_pylist(),
                map(_select_longest_spans, spans_by_pair),
            ):
                text, origin = (
                    memoryview(pair[name]).cast("I")
                    for name in ("words", "origin_words")
                )
                for start, end, origin_start, edits in _extend_spans_to_passages(
                    text, origin, pair_spans, min_words, min_identity
                ):
                    rows.append(
                        (
                            pair["text_id"],
                            start,
                            end,
                            pair["origin"],
                            origin_start,
                            edits,
                        )
                    )
            columns = np.array(rows, np.int64).reshape(-1, len(_PASSAGE_FIELDS)).T
            yield pa.record_batch(dict(zip(_PASSAGE_FIELDS, columns)))

    pairs = materialize(
        matches.groupBy("text_id", "origin").agg(
            flatten(collect_list("spans")).alias("spans")
        )
    )
    return _join_pair_words(pairs, encoded).mapInArrow(
        verify, ", ".join(f"{name} long" for name in _PASSAGE_FIELDS)
    )


def _join_pair_words(pairs: DataFrame, encoded: DataFrame) -> DataFrame:
    """Join `words` and `origin_words` onto the materialized pairs. The salted join also balances them across tasks."""
    origins = _prefilter_words_by_id(encoded, pairs.select("origin")).toDF(
        "origin", "origin_words"
    )
    salt_counts = materialize(
        pairs.groupBy("text_id").agg(ceil(F.count("*") / PART_PAIRS).alias("parts"))
    )
    texts = _prefilter_words_by_id(encoded, salt_counts.select("text_id")).join(
        salt_counts, "text_id"
    )
    texts = texts.selectExpr(
        "text_id", "explode(sequence(0, parts - 1)) AS part", "words"
    )
    facts = Facts(pairs).join(salt_counts, "text_id", spread_by="origin", stored=True)
    pairs = facts.join(origins, "origin", spread_by="text_id", stored=True).rows
    pairs = pairs.withColumn("part", pmod(xxhash64("origin"), "parts"))
    join_keys = ["text_id", "part"]
    num_partitions = get_shuffle_partitions(pairs.sparkSession)
    pairs, texts = (df.repartition(num_partitions, *join_keys) for df in (pairs, texts))
    return pairs.join(texts.hint("merge"), join_keys).drop("part", "parts")


def _select_longest_spans(spans: np.ndarray) -> np.ndarray:
    """Return the longest (start, length) span for each start position, sorted by start."""
    spans = spans[np.lexsort((-spans[:, 1], spans[:, 0]))]
    return spans[find_run_starts(spans[:, 0])]


def _extend_spans_to_passages(
    text: memoryview,
    origin: memoryview,
    spans: np.ndarray,
    min_words: int,
    min_identity: float,
) -> Iterator[tuple[int, int, int, int]]:
    """Extend sorted (start, length) spans into passages, yielding (start, end, origin_start, edits)."""
    words = np.asarray(text)
    origin_words = np.asarray(origin)
    text_anchors = _hash_anchors(words)
    origin_anchors = _hash_anchors(origin_words)
    shared_positions = _find_matching_positions(text_anchors, origin_anchors)
    next_gaps = _find_next_gaps(shared_positions, len(text_anchors))
    ends = np.minimum(
        next_gaps,
        _find_furthest_ends(words, origin_words, shared_positions, min_identity),
    )
    spans = spans[ends[spans[:, 0]] - spans[:, 0] >= min_words]
    if not len(spans):
        return
    shared_positions = _find_matching_positions(origin_anchors, text_anchors)
    origin_next_gaps = _find_next_gaps(shared_positions, len(origin_anchors))
    groups_by_anchor = defaultdict(list)
    origin_ends = np.minimum(
        origin_next_gaps,
        _find_furthest_ends(origin_words, words, shared_positions, min_identity),
    )
    heads = _find_matching_positions(origin_anchors, text_anchors[spans[:, 0]])
    for y in heads[
        origin_ends[heads] - heads >= min_identity * min_words - ROUNDING_TOLERANCE
    ].tolist():
        # Group the segments of a repetitive origin so that each is a prefix of the previous one in its group.
        groups, origin_segment = (
            groups_by_anchor[origin_anchors[y]],
            origin[y : origin_next_gaps[y]],
        )
        if not groups or groups[-1][-1][1][: len(origin_segment)] != origin_segment:
            groups.append([])
        groups[-1].append((y, origin_segment))

    @lru_cache(_REMEMBERED_TESTS)
    def is_viable(lookahead: bytes, origin_lookahead: bytes, min_end: int) -> bool:
        segment = memoryview(lookahead).cast("I")
        origin_segment = memoryview(origin_lookahead).cast("I")
        return may_reach_length(
            segment, origin_segment, min_end, min_words, min_identity
        )

    @lru_cache(_REMEMBERED_ALIGNMENTS)
    def align(segment: bytes, origin_segment: bytes) -> Alignment | None:
        return leading_passage(
            memoryview(segment).cast("I"),
            memoryview(origin_segment).cast("I"),
            min_words,
            min_identity,
        )

    def find_passage(
        segment: memoryview, origin_segment: memoryview, min_end: int
    ) -> Alignment | None:
        """Align the segments, truncating to the length the origin can match so repetitive text hits the cache."""
        if not may_start_passage(segment, origin_segment, min_words, min_identity):
            return None
        if not is_viable(
            *map(
                bytes, get_lookahead(segment, origin_segment, min_words, min_identity)
            ),
            min_end,
        ):
            return None
        max_length = math.ceil(
            (len(origin_segment) + max_excess_edits(min_words, min_identity))
            / min_identity
        )
        return align(bytes(segment[:max_length]), bytes(origin_segment))

    covered_end, failed = 0, set()
    for x, length in spans.tolist():
        segment, prev_failed, failed = text[x : next_gaps[x]], failed, set()
        for group in groups_by_anchor[text_anchors[x]]:
            for y, origin_segment in group:
                min_end = max(min_words, covered_end - x + 1)
                if (
                    x + min(length, len(segment)) <= covered_end
                    or x + min_end > ends[x]
                ):
                    break
                # Skip if (x - 1, y - 1) failed: a passage here would imply one from the preceding matching word.
                alignment = (x - 1, y - 1) not in prev_failed and find_passage(
                    segment, origin_segment, min_end
                )
                if not alignment:
                    failed.add((x, y))
                    break
                if x + alignment.end > covered_end:
                    covered_end = x + alignment.end
                    yield x, covered_end, y, alignment.edits


def _find_furthest_ends(
    words: np.ndarray,
    other_words: np.ndarray,
    shared_positions: np.ndarray,
    min_identity: float,
) -> np.ndarray:
    """For each word, find the furthest shared-anchor end up to which enough words occur in `other_words`."""
    deltas = np.full(len(words) + 1, -min_identity)
    deltas[_find_matching_positions(words, other_words) + 1] += 1
    scores = np.cumsum(deltas)
    ends = (
        shared_positions[shared_positions <= len(words) - ANCHOR_WORDS] + ANCHOR_WORDS
    )
    end_scores = np.full(len(scores), -np.inf)
    end_scores[ends] = scores[ends]
    return len(words) - np.searchsorted(
        np.maximum.accumulate(end_scores[::-1]), scores[:-1] - ROUNDING_TOLERANCE
    )


def _find_next_gaps(shared_positions: np.ndarray, count: int) -> np.ndarray:
    """For each anchor, find the start of the next gap too long for a passage, or its own position if unshared."""
    next_gaps = np.arange(count)
    last_before_gap = shared_positions[
        np.diff(shared_positions, append=np.inf) > MAX_GAP + ANCHOR_WORDS
    ]
    next_gaps[shared_positions] = (
        last_before_gap[np.searchsorted(last_before_gap, shared_positions)]
        + ANCHOR_WORDS
    )
    return next_gaps


def _find_matching_positions(
    anchors: np.ndarray, other_anchors: np.ndarray
) -> np.ndarray:
    """Return the positions of the anchors that occur in `other_anchors`, which must be non-empty."""
    other_anchors = np.sort(other_anchors)
    return np.flatnonzero(
        other_anchors.take(np.searchsorted(other_anchors, anchors), mode="clip")
        == anchors
    )
