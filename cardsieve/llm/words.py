"""Words and word shingles of many texts at once, as numpy arrays inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A word is a run of ASCII letters and digits and of anything beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Work arrays are many times the size of their text, so a task takes this much text at a time.
SLICE_BYTES = 1 << 19

_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def slice_texts_by_size(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Runs of whole texts with about `size` bytes each."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // size)) + 1
    return [slice(a, b) for a, b in pairwise([0, *cuts.tolist(), len(texts)]) if a < b]


def pieces(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about `size` bytes of `text`."""
    for batch in batches:
        for part in slice_texts_by_size(batch["text"], size):
            yield batch[part]


def runs(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that have one value of a numeric column each."""
    for batch in batches:
        for a, b in pairwise(
            [*find_run_starts(batch[column].to_numpy()).tolist(), len(batch)]
        ):
            yield batch[a:b]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    opens = np.ones(len(values), bool)
    opens[1:] = values[1:] != values[:-1]
    return np.flatnonzero(opens)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """The bounds of consecutive groups with these sizes."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """`arange(start, start + count)` for each pair, one after the other."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts or binaries, and the bounds of each. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, bounds, data = values.buffers()
    offsets = np.frombuffer(bounds, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The raw bytes of `values[a:b]` for consecutive offsets, without a copy."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the constants of the SplitMix64 generator."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


class Words:
    """The `PLAIN_WORD`s of some texts with A to Z in lower case, numbered through all the texts.

    Text `i` has the words from `first[i]` up to `first[i + 1]`. `starts` and `ends` are places in
    the bytes of all texts, in which text `i` begins at `text_starts[i]`.
    """

    def __init__(self, texts: pa.Array) -> None:
        spaced = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        data, self.text_starts = flatten_bytes(spaced)
        self._folded = np.frombuffer(
            data.tobytes().translate(_NORMALIZATION_TABLE) + bytes(8), np.uint8
        )
        self._edges = np.flatnonzero(np.diff(self._folded != 0, prepend=False))
        self.starts, self.ends = self._edges[0::2].copy(), self._edges[1::2]
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, which is read eight bytes at a time."""
        eights = np.ndarray(len(self._folded) - 7, "<u8", self._folded, strides=1)
        lengths = self.ends - self.starts
        sums = eights[self.starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)]
        long = np.flatnonzero(lengths > 8)
        further = (lengths[long] - 1) >> 3
        word = np.repeat(long, further)
        skip = 8 * concat_ranges(np.ones_like(further), further)
        tails = (
            eights[self.starts[word] + skip]
            & _LEADING_BYTE_MASKS[np.minimum(lengths[word] - skip, 8)]
        )
        np.add.at(
            sums, word, mix64(tails + skip.astype(np.uint64) * np.uint64(_HASH_BASE))
        )
        return mix64(sums)

    def span_hashes(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """A 64-bit hash of each run of words, at a cost that does not depend on its length."""
        totals, inverse_powers = self._polynomial
        return mix64((totals[ends] - totals[starts]) * inverse_powers[starts])

    def shingle_hashes(self, width: int) -> np.ndarray:
        """The hash of the `width` words from each word on, also where they reach into the next text."""
        count = max(len(self.starts) - width + 1, 0)
        return self.span_hashes(slice(0, count), slice(width, width + count))

    def shingle_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The text and the first word of every shingle that lies within one text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.first[:-1], counts
        )

    def whole_shingles(
        self, starts: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The same for the shingles at the given words only."""
        texts = np.searchsorted(self.first, starts, side="right") - 1
        inside = starts + width <= self.first[texts + 1]
        return texts[inside], starts[inside]

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Each run of words as a text with single spaces."""
        words = to_binary_array(self._folded, np.concatenate([[0], self._edges]))
        chosen = words.take(2 * concat_ranges(starts, ends - starts) + 1).cast(
            pa.string()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(counts_to_offsets(ends - starts), chosen), " "
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        count = len(self.starts)
        totals = np.zeros(count + 1, np.uint64)
        np.cumsum(
            self.hashes * np.cumprod(np.full(count, _HASH_BASE, np.uint64)),
            out=totals[1:],
        )
        return totals, np.cumprod(np.full(count + 1, _HASH_BASE_INVERSE, np.uint64))
