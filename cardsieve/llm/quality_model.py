"""Document quality classifier based on word, text structure and metadata features."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asinh,
    avg,
    broadcast,
    col,
    lit,
    pmod,
    rint,
    xxhash64,
)
from pyspark.sql.types import NumericType

from cardsieve.llm.factorisation import FactorisationMachine, SparseRows, TrainingConfig
from cardsieve.llm.frames import text_or_empty
from cardsieve.llm.words import Words, flatten_bytes, pieces, slice_texts_by_size

WORD_BITS = 16
METADATA_BUCKETS = 1 << 12
BINS = 12

# The fraction of a text's bytes in each of these classes is a feature.
BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.ascii_lowercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n",
    b".,",
    b"!?",
    string.punctuation.encode().translate(None, b".,!?"),
    bytes(range(128, 256)),
)
# The other five statistics are word-level: word count, mean word length, type-token ratio,
# top word frequency, and the fraction of words that repeat the previous word.
NUM_STATISTICS = len(BYTE_CLASSES) + 5

_STATISTICS_OFFSET = 1 << WORD_BITS
_BINS_OFFSET = _STATISTICS_OFFSET + NUM_STATISTICS
_METADATA_OFFSET = _BINS_OFFSET + NUM_STATISTICS * (BINS + 1)
_BIAS_INDEX = _METADATA_OFFSET + METADATA_BUCKETS
_CLASS_OF_BYTE = np.array(
    [[byte in members for members in BYTE_CLASSES] for byte in range(256)], np.int64
)


@dataclass(frozen=True)
class QualityModel:
    """A factorisation machine that scores documents from their full `text` and the `metadata` columns."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        max_examples: int = 10_000,
        config: TrainingConfig = TrainingConfig(),
    ) -> QualityModel:
        """Train on the documents that appear in `labels` (`doc_id`, `label` of 0 or 1).

        Samples up to `max_examples` documents by ID hash, extracts features on the executors and
        fits the model on the driver. Null IDs and labels are ignored, and multiple labels for the
        same ID are averaged. With no training examples, every score is 0.5.
        """
        sample_order = [xxhash64("doc_id", lit(config.seed)), "doc_id"]
        sampled_labels = (
            labels.groupBy("doc_id")
            .agg(avg(col("label").cast("double")).alias("label"))
            .where("label IS NOT NULL")
            .join(docs.select("doc_id").distinct(), "doc_id")
            .orderBy(*sample_order)
            .limit(max_examples)
        )
        inputs = docs.select(
            "doc_id",
            text_or_empty().alias("text"),
            _metadata(docs, metadata).alias("metadata"),
        )
        examples = (
            inputs.join(broadcast(sampled_labels), "doc_id")
            .mapInArrow(
                _build_examples,
                "doc_id long, label double, features array<int>, values array<float>",
            )
            .orderBy(*sample_order, "features", "values")
            .limit(max_examples)
            .toArrow()
        )
        indices = examples["features"].combine_chunks()
        values = examples["values"].combine_chunks()
        rows = SparseRows(
            indices.offsets.to_numpy(),
            indices.values.to_numpy(),
            values.values.to_numpy(),
        )
        model = FactorisationMachine.fit(
            rows, examples["label"].to_numpy(), _BIAS_INDEX + 1, config
        )
        return cls(model, tuple(metadata))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column with the predicted probability of label 1. Requires no shuffle.

        Null text is scored as empty, null metadata is treated as its own category, and rows with
        identical inputs get identical scores.
        """
        return docs.withColumn("score", self._chance(docs))

    def keep(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Return the rows that score at least `min_score`, unchanged."""
        return docs.where(self._chance(docs) >= min_score)

    def _chance(self, docs: DataFrame) -> Column:
        # The broadcast size depends only on the model's rank.
        broadcast_params = docs.sparkSession.sparkContext.broadcast(
            self.machine.parameters
        )

        def predict_proba(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            model = FactorisationMachine(broadcast_params.value)
            scores = [
                model.chances(features(texts[chunk], metadata[chunk]))
                for chunk in slice_texts_by_size(texts)
            ]
            return pa.array(np.concatenate([[], *scores]))

        return arrow_udf(predict_proba, "double")(
            "text", _metadata(docs, self.metadata)
        )


def features(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    """Build sparse features: L2-normalized hashed words, text statistics, metadata buckets and a bias.

    Each statistic is encoded as a linear term, which extrapolates to values unseen in training, and
    is also interpolated between its two nearest bins so the model can learn nonlinear effects.
    """
    words = Words(texts)
    row_indices = np.arange(len(texts))
    buckets = (words.hashes >> 64 - WORD_BITS).view(np.int64)
    term_keys, counts = np.unique(
        np.repeat(row_indices << WORD_BITS, words.counts) | buckets, return_counts=True
    )
    text_indices = term_keys >> WORD_BITS
    term_freqs = counts / words.counts[text_indices]

    scaled_stats = BINS * np.clip(
        _compute_statistics(texts, words, text_indices, term_freqs), 0, 1 - 1e-9
    )
    bin_indices = (
        _BINS_OFFSET
        + (BINS + 1) * np.arange(NUM_STATISTICS)
        + scaled_stats.astype(np.int64)
    )
    one_hot_indices = _METADATA_OFFSET + metadata.flatten().to_numpy().reshape(
        len(row_indices), -1
    )
    one_hot_indices = np.column_stack(
        [one_hot_indices, np.full(len(row_indices), _BIAS_INDEX)]
    )
    linear_indices = np.broadcast_to(
        _STATISTICS_OFFSET + np.arange(NUM_STATISTICS), bin_indices.shape
    )
    dense_indices = np.hstack(
        [linear_indices, bin_indices, bin_indices + 1, one_hot_indices]
    )
    dense_values = np.hstack(
        [
            scaled_stats / BINS,
            1 - scaled_stats % 1,
            scaled_stats % 1,
            np.ones(one_hot_indices.shape),
        ]
    )

    word_offsets = np.searchsorted(text_indices, np.arange(len(row_indices) + 1))
    insert_positions = np.repeat(word_offsets[1:], dense_indices.shape[1])
    return SparseRows(
        word_offsets + dense_indices.shape[1] * np.arange(len(row_indices) + 1),
        np.insert(
            term_keys & (1 << WORD_BITS) - 1, insert_positions, dense_indices.ravel()
        ).astype(np.int32),
        np.insert(np.sqrt(term_freqs), insert_positions, dense_values.ravel()).astype(
            np.float32
        ),
    )


def _compute_statistics(
    texts: pa.Array, words: Words, text_indices: np.ndarray, term_freqs: np.ndarray
) -> np.ndarray:
    """Compute per-text statistics, scaled to roughly [0, 1]. `term_freqs` holds each distinct word's relative frequency."""
    data, offsets = flatten_bytes(texts)
    sizes = np.maximum(np.diff(offsets), 1)
    word_counts = np.maximum(words.counts, 1)
    byte_counts = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(offsets.tolist())
        ]
    )
    max_term_freqs = np.zeros(len(sizes))
    np.maximum.at(max_term_freqs, text_indices, term_freqs)
    repeat_text_indices, _ = words.whole_shingles(
        np.flatnonzero(words.hashes[1:] == words.hashes[:-1]), 2
    )
    return np.column_stack(
        [
            np.sqrt(byte_counts @ _CLASS_OF_BYTE / sizes[:, None]),
            np.log2(1 + words.counts) / BINS,
            sizes / word_counts / (2 * BINS),
            np.bincount(text_indices, minlength=len(sizes)) / word_counts,
            np.sqrt(max_term_freqs),
            np.sqrt(
                np.bincount(repeat_text_indices, minlength=len(sizes)) / word_counts
            ),
        ]
    )


def _metadata(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each column's value to a bucket, using the order of magnitude for numeric columns."""
    buckets = []
    for name in columns:
        value = col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = rint(asinh(value))
        buckets.append(pmod(xxhash64(lit(name), value), METADATA_BUCKETS))
    return array(*buckets).cast("array<long>")


def _build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in pieces(batches):
        rows = features(chunk["text"], chunk["metadata"])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].cast(pa.int64()),
                "label": chunk["label"],
                "features": pa.ListArray.from_arrays(rows.bounds, rows.features),
                "values": pa.ListArray.from_arrays(rows.bounds, rows.values),
            }
        )
