"""Remove passages that duplicate an earlier document, exactly or with edits.

Texts are sampled with minimizers (Roberts et al., "Reducing storage requirements for biological
sequence comparison", 2004). Each seed is joined to its first occurrence in the corpus, so a passage
shared by a million documents produces only a million matches. Matches are then chained per origin
(the earlier text) and aligned at the word level. This resolves most duplicates cheaply. `anchors`
then searches the remainder against all earlier texts, without sampling.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    desc,
    expr,
    inline,
    sort_array,
    struct,
    xxhash64,
)

from cardsieve.llm.anchors import mark_shared_anchors, remaining_passages
from cardsieve.llm.bloom import broadcast_bloom_filter, probe_bloom_filter
from cardsieve.llm.chaining import ANCHOR_WORDS, align, extract_chains, merge_diagonals
from cardsieve.llm.copies import get_distinct_texts, text_catalog, text_digest
from cardsieve.llm.frames import (
    join_lookup,
    merge_spans,
    pack_and_join,
    stored_result,
    stored_results,
    unpack_rows,
)
from cardsieve.llm.words import (
    Words,
    to_binary_array,
    counts_to_offsets,
    pieces,
    concat_ranges,
    slice_texts_by_size,
)
from cardsieve.scratch import materialize

# Words per tile. Origin texts are split into tiles before being joined to the texts that match them.
TILE_WORDS = 128

_SEEDS = "seed long, text_id long, place long"
_PASSAGE_FIELDS = ("start", "end", "origin", "origin_start", "edits")
_PASSAGE = pa.struct([(name, pa.int64()) for name in _PASSAGE_FIELDS])


@dataclass(frozen=True)
class PassageSearchConfig:
    """Search settings. A passage needs at least `min_words` words and an unedited fraction of `min_identity`.

    A passage starts and ends with three exactly matching words, with at most `chaining.MAX_GAP`
    words between consecutive such runs. Each seed in the fast first pass is the minimum-hash shingle
    among `window` consecutive shingles of `seed_words` words. Passages with no intact seed are still found.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 8
    window: int = 16

    def __post_init__(self) -> None:
        if min(self.seed_words, self.window) < 1 or self.min_words < self.window_words:
            raise ValueError(
                "a passage must be long enough to hold a whole window of seeds"
            )
        if self.min_words < ANCHOR_WORDS or not 0 < self.min_identity <= 1:
            raise ValueError(
                "a passage needs three words or more and an identity above 0 and up to 1"
            )

    @property
    def window_words(self) -> int:
        return self.seed_words + self.window - 1


def remove_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove passages from each row's `text` that also appear in a document with a smaller ID.

    Adds `n_words`, `n_removed`, `passages` (`start` and `end` as word offsets, `origin_id`,
    `origin_start`, `edits`) and `shares_passage`, which is also true for origins. Every exact match
    of `min_words` words is removed, and every edited passage is found and extended for as long as
    the texts remain similar. Word comparison ignores ASCII punctuation and ASCII case. Passages
    repeated only within a single text are kept.

    Null text becomes empty, and texts shorter than `min_words` are kept even if they are duplicates.
    Null IDs sort last. Different texts with the same ID are ordered by digest, and duplicate rows
    get identical results.
    """
    rows = pack_and_join(
        docs, _find_passages_by_text(docs, search), "digest", digest=text_digest()
    )
    has_min_words = f"n_words >= {search.min_words}"
    full_text_span = "struct(0L AS start, n_words AS end, first_id AS origin_id, 0L AS origin_start, 0L AS edits)"
    passages_expr = f"if({has_min_words} AND NOT doc_id <=> first_id, array({full_text_span}), nvl(passages, array()))"
    rows = rows.withColumn("passages", expr(passages_expr))
    cleaned = arrow_udf(_remove_spans, "text string, n_removed long")(
        "row.text", "passages.start", "passages.end"
    )
    return unpack_rows(
        rows.withColumn("cut", cleaned),
        text=col("cut.text"),
        n_words=col("n_words"),
        n_removed=col("cut.n_removed"),
        passages=col("passages"),
        shares_passage=expr(
            f"size(passages) > 0 OR is_origin OR ({has_min_words} AND copies > 1)"
        ),
    )


@stored_result
def _find_passages_by_text(docs: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return the text catalog with `n_words`, `passages` and `is_origin` added."""
    catalog = text_catalog(docs)
    lengths, passages, marked_texts = _seed_and_mark_texts(docs, catalog, search)
    remaining = remaining_passages(
        marked_texts, passages, search.min_words, search.min_identity
    )
    passages = materialize(_drop_nested_passages(passages.unionByName(remaining)))

    origins = catalog.selectExpr("text_id AS origin", "first_id AS origin_id")
    passage_struct = struct("start", "end", "origin_id", "origin_start", "edits")
    passages_by_text = (
        join_lookup(passages, origins, "origin", "text_id", stored=True)
        .groupBy("text_id")
        .agg(sort_array(collect_set(passage_struct)).alias("passages"))
    )
    return (
        catalog.join(lengths, "text_id")
        .join(passages_by_text, "text_id", "left")
        .join(passages.select("origin").distinct(), expr("text_id = origin"), "left")
        .selectExpr(
            "digest",
            "first_id",
            "copies",
            "n_words",
            "passages",
            "origin IS NOT NULL AS is_origin",
        )
    )


@stored_results
def _seed_and_mark_texts(
    docs: DataFrame, catalog: DataFrame, search: PassageSearchConfig
) -> list[DataFrame]:
    """Run `_find_seeded_passages` and `mark_shared_anchors`, then release the texts, which no later step needs."""
    texts = materialize(get_distinct_texts(docs, catalog))
    lengths, passages = _find_seeded_passages(texts, search)
    n_words = lengths.agg(F.sum("n_words")).first()[0] or 0
    return [lengths, passages, mark_shared_anchors(texts, passages, n_words)]


@stored_results
def _find_seeded_passages(
    texts: DataFrame, search: PassageSearchConfig
) -> list[DataFrame]:
    """Return `n_words` for each materialized text, and the passages found by the fast first pass."""
    schema = "text_id long, n_words long, seeds array<struct<seed long, place long>>"
    sampled = materialize(
        texts.mapInArrow(partial(_extract_seeds, search=search), schema)
    )
    seeds = sampled.select("text_id", inline("seeds"))
    aligned = _align_matches(
        materialize(_find_first_occurrences(seeds, seeds)), texts, search
    )
    unresolved = materialize(aligned.select("text_id", inline("doubts")))
    passages = aligned.select("text_id", inline("passages")).unionByName(
        _find_exact_passages(unresolved, texts, search.min_words)
    )
    return [sampled.select("text_id", "n_words"), passages]


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another passage from the same origin."""
    window_spec = Window.partitionBy("text_id", "origin").orderBy(
        "start", desc("end"), "edits", "origin_start"
    )
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        passages.withColumn("reach", prev_max_end)
        .where("end > nvl(reach, 0)")
        .drop("reach")
    )


def _find_first_occurrences(seeds: DataFrame, corpus_seeds: DataFrame) -> DataFrame:
    """Match seeds that appear in an earlier text to their first occurrence (`origin`, `origin_place`)."""
    first_occurrences = (
        corpus_seeds.groupBy("seed")
        .agg(
            *map(
                expr,
                [
                    "min(text_id) AS origin",
                    "min(text_id + place) AS address",
                    "max(text_id) AS last",
                ],
            )
        )
        .where("origin < last")
        .selectExpr("seed", "origin", "address - origin AS origin_place")
    )
    return (
        join_lookup(seeds, first_occurrences, "seed", "text_id")
        .where("origin < text_id")
        .drop("seed")
    )


@stored_result
def _align_matches(
    matches: DataFrame, texts: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return each matched text's `passages` and the unresolved spans (`doubts`) for `_find_exact_passages`."""
    first_tile = f"greatest(origin_place - {search.min_words}, 0) div {TILE_WORDS}"
    last_tile = (
        f"(origin_place + {search.seed_words + search.min_words}) div {TILE_WORDS}"
    )
    required_tiles = matches.selectExpr(
        "text_id", "origin", f"explode(sequence({first_tile}, {last_tile})) AS number"
    )
    required_tiles = materialize(required_tiles.distinct())
    tiles = _build_origin_tiles(texts, required_tiles.select("origin").distinct())

    tile_key = "struct(origin, number) AS tile"
    text_tiles = join_lookup(
        required_tiles.selectExpr("text_id", tile_key),
        tiles.selectExpr(tile_key, "words"),
        "tile",
        "text_id",
    )
    text_tiles = text_tiles.groupBy("text_id").agg(
        collect_list(struct("tile.*", "words")).alias("tiles")
    )
    match_struct = struct("origin", "place", "origin_place")
    alignment_inputs = (
        matches.groupBy("text_id")
        .agg(collect_list(match_struct).alias("matches"))
        .join(text_tiles, "text_id")
    )
    passage_schema = ", ".join(f"{name} long" for name in _PASSAGE_FIELDS)
    schema = f"text_id long, passages array<struct<{passage_schema}>>, doubts array<struct<seed long, place long>>"
    return texts.join(alignment_inputs, "text_id").mapInArrow(
        partial(_align_texts, search=search), schema
    )


def _find_exact_passages(
    doubts: DataFrame, texts: DataFrame, min_words: int
) -> DataFrame:
    """Find exact matches for unresolved spans of `min_words` words by looking up each span's hash.

    The texts where a passage's seeds first occur may each contain only part of the passage,
    masking the earlier text that contains all of it.
    """
    bloom = broadcast_bloom_filter(doubts, "seed")

    def find_candidate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches):
            words = Words(chunk["text"])
            hashes = words.shingle_hashes(min_words)
            text_indices, starts = words.whole_shingles(
                probe_bloom_filter(bloom.value, hashes), min_words
            )
            columns = [
                hashes[starts].view(np.int64),
                chunk["text_id"].take(text_indices),
                starts - words.first[text_indices],
            ]
            yield pa.record_batch(columns, ["seed", "text_id", "place"])

    spans = _find_first_occurrences(
        doubts, texts.mapInArrow(find_candidate_spans, _SEEDS)
    ).selectExpr(
        "text_id",
        "origin",
        "origin_place - place AS shift",
        "place AS start",
        f"place + {min_words} AS end",
    )
    return merge_spans(spans, ["text_id", "origin", "shift"]).selectExpr(
        "text_id",
        "start",
        "end",
        "origin",
        "start + shift AS origin_start",
        "0L AS edits",
    )


class _Minimizers:
    """Minimizer seeds for a batch of texts: text indices (`owners`), word offsets (`starts`) and `hashes`.

    Seed `of_window[i]` represents the window starting at word `window_starts[i]`.
    """

    def __init__(self, words: Words, search: PassageSearchConfig) -> None:
        hashes = words.shingle_hashes(search.seed_words)
        rolling_min = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < search.window:
            step = min(width, search.window - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        text_indices, self.window_starts = words.shingle_starts(search.window_words)
        min_positions = (rolling_min[self.window_starts] & 0xFFFFFFFF).view(np.int64)
        changes = np.flatnonzero(np.diff(min_positions, prepend=-1))
        text_indices = text_indices[changes]
        starts = min_positions[changes]

        # For a run of identical shingles, emit one seed per window length instead of one per word.
        block_starts = starts - (starts - words.first[text_indices]) % search.window
        keep_mask = np.ones(len(starts), bool)
        keep_mask[1:] = (np.diff(hashes[starts]) != 0) | (np.diff(block_starts) != 0)
        self.owners = text_indices[keep_mask]
        self.starts = starts[keep_mask]
        self.hashes = hashes[starts[keep_mask]]
        self._changes = changes[keep_mask]

    @property
    def of_window(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.starts)),
            np.diff(self._changes, append=len(self.window_starts)),
        )


def _build_seed_lists(
    words: Words, text_indices: np.ndarray, starts: np.ndarray, hashes: np.ndarray
) -> pa.Array:
    seeds = pa.StructArray.from_arrays(
        [hashes.view(np.int64), starts - words.first[text_indices]], ["seed", "place"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(words.first))), seeds
    )


def _extract_seeds(
    batches: Iterator[pa.RecordBatch], search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in pieces(batches):
        words = Words(chunk["text"])
        minimizers = _Minimizers(words, search)
        seeds = _build_seed_lists(
            words, minimizers.owners, minimizers.starts, minimizers.hashes
        )
        yield pa.record_batch(
            {"text_id": chunk["text_id"], "n_words": words.counts, "seeds": seeds}
        )


def _encode_words(words: Words) -> np.ndarray:
    """Encode each word as a nonzero 32-bit hash. Zero is reserved for words in tiles that were not fetched."""
    return words.hashes.astype(np.uint32) | np.uint32(1)


def _build_origin_tiles(texts: DataFrame, origins: DataFrame) -> DataFrame:
    """Split origin texts into tiles without shuffling them. Bloom filter false positives may add other texts."""
    bloom = broadcast_bloom_filter(
        materialize(origins.select(xxhash64("origin").alias("hashed"))), "hashed"
    )

    def split_into_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filtered = (
            batch.take(
                probe_bloom_filter(
                    bloom.value, batch["hashed"].to_numpy().view(np.uint64)
                )
            )
            for batch in batches
        )
        for chunk in pieces(filtered):
            words = Words(chunk["text"])
            counts = -(-words.counts // TILE_WORDS)
            text_indices = np.repeat(np.arange(len(chunk)), counts)
            tile_indices = concat_ranges(np.zeros_like(counts), counts)
            offsets = np.append(
                words.first[text_indices] + tile_indices * TILE_WORDS, words.first[-1]
            )
            columns = [
                chunk["text_id"].take(text_indices),
                tile_indices,
                to_binary_array(_encode_words(words), offsets),
            ]
            yield pa.record_batch(columns, ["origin", "number", "words"])

    return texts.withColumn("hashed", xxhash64("text_id")).mapInArrow(
        split_into_tiles, "origin long, number long, words binary"
    )


def _group_by_pair(lists: pa.ListArray) -> dict[tuple[int, int], list[tuple]]:
    """Group (origin, ...) entries by (row index, origin) into sorted lists of their remaining fields."""
    row_indices = np.repeat(
        np.arange(len(lists)), lists.value_lengths().to_numpy()
    ).tolist()
    origins, *value_fields = (
        field.to_numpy(zero_copy_only=False).tolist()
        for field in lists.flatten().flatten()
    )
    groups = defaultdict(list)
    for key, entry in zip(zip(row_indices, origins), zip(*value_fields)):
        groups[key].append(entry)
    return {key: sorted(entries) for key, entries in groups.items()}


def _align_texts(
    batches: Iterator[pa.RecordBatch], search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in pieces(batches):
        words = Words(chunk["text"])
        word_codes, offsets = memoryview(_encode_words(words)), words.first.tolist()
        tiles = _group_by_pair(chunk["tiles"])
        passages = [[] for _ in range(len(chunk))]
        matched_positions = []
        is_covered = np.zeros(len(word_codes), bool)
        for (row, origin), seeds in _group_by_pair(chunk["matches"]).items():
            matched_positions += [offsets[row] + position for position, _ in seeds]
            text = word_codes[offsets[row] : offsets[row + 1]]
            for start, end, origin_start, edits in _align_pair(
                text, tiles[row, origin], seeds, search
            ):
                passages[row].append((start, end, origin, origin_start, edits))
                is_covered[offsets[row] + start : offsets[row] + end] = True
        passage_array = pa.array(passages, pa.list_(_PASSAGE))
        unresolved = _find_unresolved_spans(
            words, matched_positions, is_covered, search
        )
        yield pa.record_batch(
            {
                "text_id": chunk["text_id"],
                "passages": passage_array,
                "doubts": unresolved,
            }
        )


def _align_pair(
    text: memoryview,
    tiles: list[tuple[int, bytes]],
    seeds: list[tuple[int, int]],
    search: PassageSearchConfig,
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (start, end, origin_start, edits) for each passage that a text shares with one origin."""
    tiles_by_index = dict(tiles)
    tile_bytes = 4 * TILE_WORDS
    tile_indices = range(tiles[0][0], tiles[-1][0] + 1)
    origin = memoryview(
        b"".join(
            tiles_by_index.get(i, b"").ljust(tile_bytes, b"\0") for i in tile_indices
        )
    ).cast("I")
    offset = tile_indices[0] * TILE_WORDS
    matches = merge_diagonals(
        ((x, y - offset) for x, y in seeds), search.seed_words, search.window
    )
    is_covered = bytearray(len(text))
    for chain in extract_chains(matches):
        uncovered_matches = [
            match
            for match in chain
            if is_covered.find(0, match.x, match.x + match.length) >= 0
        ]
        for alignment in align(text, origin, uncovered_matches, search.min_identity):
            if (
                alignment.end - alignment.start >= search.min_words
                and alignment.identity >= search.min_identity
            ):
                is_covered[alignment.start : alignment.end] = b"\1" * (
                    alignment.end - alignment.start
                )
                yield alignment.start, alignment.end, alignment.origin_start + offset, alignment.edits


def _find_unresolved_spans(
    words: Words,
    matched_positions: list[int],
    is_covered: np.ndarray,
    search: PassageSearchConfig,
) -> pa.Array:
    """Find spans of `min_words` words whose seeds all occur in earlier texts but that passages do not fully cover."""
    seeds = _Minimizers(words, search)
    is_matched, has_new_seed = np.zeros((2, len(is_covered)), bool)
    is_matched[matched_positions] = True
    has_new_seed[seeds.window_starts] = ~is_matched[seeds.starts][seeds.of_window]
    new_seed_cumsum = counts_to_offsets(has_new_seed)
    n_windows = search.min_words - search.window_words + 1
    candidate_starts = np.flatnonzero(
        new_seed_cumsum[n_windows:] == new_seed_cumsum[:-n_windows]
    )
    text_indices, starts = words.whole_shingles(candidate_starts, search.min_words)
    covered_cumsum = counts_to_offsets(is_covered)
    is_unresolved = (
        covered_cumsum[starts + search.min_words] - covered_cumsum[starts]
        < search.min_words
    )
    text_indices = text_indices[is_unresolved]
    starts = starts[is_unresolved]
    return _build_seed_lists(
        words,
        text_indices,
        starts,
        words.span_hashes(starts, starts + search.min_words),
    )


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Remove sorted word spans and their trailing separators. Return each text and its removed word count."""
    texts = texts.cast(pa.string()).fill_null("")
    has_spans = starts.value_lengths().to_numpy() > 0
    row_indices = np.flatnonzero(has_spans)
    cleaned = []
    n_removed = np.zeros(len(texts), np.int64)
    affected_texts = texts.take(row_indices)
    for chunk in slice_texts_by_size(affected_texts):
        words = Words(affected_texts[chunk])
        for i, row in enumerate(row_indices[chunk].tolist()):
            data = texts[row].as_buffer().to_pybytes()
            positions = (
                words.starts[words.first[i] : words.first[i + 1]] - words.text_starts[i]
            )
            positions = np.concatenate([[0], positions[1:], [len(data)]])
            segments, cursor = [], 0
            for start, end in zip(starts[row].as_py(), ends[row].as_py()):
                segments.append(data[positions[cursor] : positions[max(start, cursor)]])
                n_removed[row] += max(end - max(start, cursor), 0)
                cursor = max(cursor, end)
            cleaned.append(b"".join([*segments, data[positions[cursor] :]]))
    positions = np.where(
        has_spans, len(texts) + np.cumsum(has_spans) - 1, np.arange(len(texts))
    )
    result = pa.concat_arrays([texts, pa.array(cleaned, pa.string())]).take(positions)
    return pa.StructArray.from_arrays(
        [result, pa.array(n_removed)], ["text", "n_removed"]
    )
