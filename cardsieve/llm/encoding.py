"""Task-local batch tokenization using the `tokenizers` library."""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cardsieve.llm.words import (
    to_binary_array,
    flatten_bytes,
    counts_to_offsets,
    slice_texts_by_size,
)

REMEMBERED_BYTES = 10 << 20
_CALL_BYTES = 1 << 16
_JOINED_FRAGMENTS = 64

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


class TextEncoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    A byte-level BPE never merges a word with a following space, comma or period, so texts are split
    at those boundaries and each distinct fragment is encoded once. The first fragments seen, which
    tend to include the frequent ones, are cached. Other tokenizer types encode whole texts.
    """

    def __init__(self, definition: str) -> None:
        # Avoid oversubscribing the CPU: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(definition))
        self._fragments = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = flatten_bytes(texts)
        if self._token_bytes is None:
            return self._encode_each(to_binary_array(data, text_offsets))
        boundaries = _find_word_boundaries(data)
        boundaries[text_offsets] = True
        boundaries = np.flatnonzero(boundaries)

        n_cached = len(self._fragments)
        dict_array = pa.concat_arrays(
            [self._fragments, to_binary_array(data, boundaries)]
        ).dictionary_encode()
        id_lookup = pa.concat_arrays(
            [self._ids, self._encode_fragments(dict_array.dictionary[n_cached:])]
        )
        cache_size = (
            np.searchsorted(
                flatten_bytes(dict_array.dictionary)[1], REMEMBERED_BYTES, side="right"
            )
            - 1
        )
        self._fragments, self._ids = (
            dict_array.dictionary[:cache_size],
            id_lookup[:cache_size],
        )

        token_ids = id_lookup.take(dict_array.indices[n_cached:])
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        """Encode fragments, concatenating independent neighbours because the library is slow on tiny inputs."""
        data, offsets = flatten_bytes(fragments)
        split_mask = ~_find_word_boundaries(data)[offsets]
        split_mask[::_JOINED_FRAGMENTS] = True
        ids, _ = self._encode_each(to_binary_array(data, offsets[split_mask]))
        return pa.ListArray.from_arrays(
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = []
        for batch_slice in slice_texts_by_size(texts, _CALL_BYTES):
            batch = texts[batch_slice].cast(pa.string()).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids += [np.array(encoding.ids, np.int32) for encoding in encodings]
        return np.concatenate([np.empty(0, np.int32), *ids]), counts_to_offsets(
            [len(text_ids) for text_ids in ids]
        )


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return token byte lengths indexed by id, or None if the tokenizer is not a plain byte-level BPE."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens = definition.get("added_tokens", [])
    is_plain_bpe = (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or definition.get("normalizer"))
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        and not any(set(token["content"]) & set(" ,.") for token in added_tokens)
    )
    if not is_plain_bpe:
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces that definitely follow non-whitespace, and commas or periods that follow a letter."""
    second_prev = data[:-2]
    prev = data[1:-1]
    current = data[2:]
    maybe_whitespace = np.logical_or.reduce(
        [second_prev == byte for byte in _WIDE_SPACE_BYTES]
    ) & (prev > 127)
    follows_letter = (prev >= ord("a")) & (prev <= ord("z"))
    # 0xC3 is the UTF-8 lead byte of accented Latin letters, but also of the multiplication and division signs.
    follows_letter |= (second_prev == 0xC3) & (prev != 0x97) & (prev != 0xB7)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (current == ord(" ")) & (prev > ord(" ")) & ~maybe_whitespace
    is_boundary[2:-1] |= (
        (current == ord(",")) | (current == ord("."))
    ) & follows_letter
    return is_boundary
