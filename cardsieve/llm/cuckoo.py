"""Per-shard cuckoo filter (Fan et al., "Cuckoo Filter: Practically Better Than Bloom", 2014)."""

from __future__ import annotations

import random

import numpy as np

SLOTS_PER_BUCKET = 4
MAX_LOAD_FACTOR = 0.9
MAX_KICKS = 500

_MAX_FINGERPRINT = (1 << 16) - 1


class CuckooFilter:
    """An approximate set of 64-bit hashes with deletion support and a false positive rate of 1 in 8,000.

    Each hash is stored as a 16-bit fingerprint in one of two candidate buckets. Either bucket can be
    derived from the other and the fingerprint. Fingerprints that do not fit overflow into a stash, so
    insertion never fails. Only previously added hashes may be removed, which is guaranteed by the
    exact counts backing the filter.
    """

    def __init__(self, buckets: bytes, stash: list[int]) -> None:
        self.buckets = (
            np.frombuffer(buckets, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()
        )
        self.stash = stash

    @classmethod
    def with_room_for(cls, capacity: int) -> CuckooFilter:
        return cls(
            bytes(
                2 * SLOTS_PER_BUCKET
                << int(capacity / SLOTS_PER_BUCKET / MAX_LOAD_FACTOR).bit_length()
            ),
            [],
        )

    @property
    def room(self) -> int:
        """The number of hashes that can still be added without exceeding `MAX_LOAD_FACTOR`."""
        return (
            int(self.buckets.size * MAX_LOAD_FACTOR)
            - int(np.count_nonzero(self.buckets))
            - len(self.stash)
        )

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        fingerprints, primary, alternate = self._homes(hashes)
        found = np.zeros(len(hashes), bool)
        for bucket in (primary, alternate):
            found |= (self.buckets[bucket] == fingerprints[:, None]).any(1)
            found |= np.isin(bucket << 16 | fingerprints, self.stash)
        return found

    def add(self, hash_value: int) -> None:
        fingerprint, primary, bucket = self._homes(hash_value)
        if self._replace(primary, 0, fingerprint) or self._replace(
            bucket, 0, fingerprint
        ):
            return
        rng = random.Random(hash_value)
        for _ in range(MAX_KICKS):
            slot = rng.randrange(SLOTS_PER_BUCKET)
            fingerprint, self.buckets[bucket, slot] = (
                int(self.buckets[bucket, slot]),
                fingerprint,
            )
            bucket = self._other(bucket, fingerprint)
            if self._replace(bucket, 0, fingerprint):
                return
        self.stash.append(bucket << 16 | fingerprint)

    def remove(self, hash_value: int) -> None:
        fingerprint, *candidate_buckets = self._homes(hash_value)
        for bucket in candidate_buckets:
            if self._replace(bucket, fingerprint, 0):
                return
            if (entry := bucket << 16 | fingerprint) in self.stash:
                self.stash.remove(entry)
                return
        raise KeyError(hash_value)

    def _homes(self, hashes: np.ndarray | int) -> tuple:
        """Return the nonzero fingerprint and the two candidate buckets for each hash."""
        fingerprints = (hashes >> 32) % _MAX_FINGERPRINT + 1
        primary = hashes & (len(self.buckets) - 1)
        return fingerprints, primary, self._other(primary, fingerprints)

    def _other(
        self, bucket: np.ndarray | int, fingerprints: np.ndarray | int
    ) -> np.ndarray | int:
        return (bucket ^ (fingerprints * 0x5BD1E995)) & (len(self.buckets) - 1)

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        slots = self.buckets[bucket].tolist()
        if old in slots:
            self.buckets[bucket, slots.index(old)] = new
        return old in slots
