"""Improved consistent weighted sampling (Ioffe, "Improved Consistent Sampling", 2010)."""

from __future__ import annotations

import numpy as np

from cardsieve.llm.words import mix64

# Number of bits of an element's salted hash used to index the precomputed random number tables.
TABLE_BITS = 16


class WeightedSampler:
    """Weighted MinHash sampler whose collision probability is the weighted Jaccard similarity of two sets."""

    def __init__(self, n_samples: int, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self._salts = rng.integers(
            1 << 64, size=n_samples, dtype=np.uint64
        ) | np.uint64(1)
        self._r = rng.gamma(2, size=1 << TABLE_BITS).astype(np.float32)
        self._log_c = np.log(rng.gamma(2, size=1 << TABLE_BITS)).astype(np.float32)
        self._beta = rng.random(1 << TABLE_BITS, np.float32)

    def signatures(
        self, elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Compute one signature row per set of hashed elements. Sets are delimited by `offsets` and must be non-empty.

        Each sample is a hash of the element that minimizes `log_a` and its quantized log weight `t`.
        """
        log_weights = np.log(weights).astype(np.float32)
        sizes = np.diff(offsets)
        signatures = np.empty((len(sizes), len(self._salts)), np.uint64)
        for sample_idx, salt in enumerate(self._salts):
            salted = elements * salt
            table_indices = (salted >> 64 - TABLE_BITS).view(np.int64)
            r = self._r.take(table_indices)
            beta = self._beta.take(table_indices)
            t = np.floor(log_weights / r + beta)
            log_a = self._log_c.take(table_indices) - r * (t - beta + 1)
            min_indices = np.flatnonzero(
                log_a == np.repeat(np.minimum.reduceat(log_a, offsets[:-1]), sizes)
            )
            hashes = mix64(
                salted[min_indices] + t[min_indices].astype(np.int64).view(np.uint64)
            )
            signatures[:, sample_idx] = np.minimum.reduceat(
                hashes, np.searchsorted(min_indices, offsets[:-1])
            )
        return signatures
