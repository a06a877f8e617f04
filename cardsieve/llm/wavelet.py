"""Wavelet matrix for a single token shard ("The Wavelet Matrix", SPIRE 2012)."""

from __future__ import annotations

import numpy as np

# Number of 64-bit words per block. The rank table stores the cumulative popcount before each block.
BLOCK_WORDS = 8
BLOCK_BITS = 64 * BLOCK_WORDS


class WaveletMatrix:
    """An integer sequence stored as bit planes, most significant bit first.

    Values are stably partitioned between levels, zeros before ones, so equal values end up
    contiguous. Mapping a position down or up takes one rank or select query per level.
    """

    def __init__(self, length: int, levels: int, planes: bytes, ranks: bytes) -> None:
        self.length, self.levels = length, levels
        self.planes = np.frombuffer(planes, "<u8").reshape(levels, -1, BLOCK_WORDS)
        self.ranks = np.frombuffer(ranks, "<u4").reshape(levels, -1)
        self._zeros = [length - int(n_ones) for n_ones in self.ranks[:, -1]]

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        levels = max_value.bit_length()
        n_blocks = len(values) // BLOCK_BITS + 1
        planes = np.zeros((levels, n_blocks * BLOCK_BITS // 8), np.uint8)
        for level in range(levels):
            is_set = values & (1 << (levels - 1 - level)) != 0
            planes[level, : (len(values) + 7) // 8] = np.packbits(
                is_set, bitorder="little"
            )
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])
        ranks = np.zeros((levels, n_blocks + 1), "<u4")
        ranks[:, 1:] = (
            np.bitwise_count(planes.view("<u8"))
            .reshape(levels, n_blocks, -1)
            .sum(2)
            .cumsum(1)
        )
        return cls(len(values), levels, planes.tobytes(), ranks.tobytes())

    def decode(self) -> np.ndarray:
        """Reconstruct the original sequence."""
        values = np.zeros(self.length, np.min_scalar_type((1 << self.levels) - 1))
        buffer = np.empty_like(values)
        for level in reversed(range(self.levels)):
            plane = self.planes[level].view(np.uint8)
            n_zeros = self._zeros[level]
            is_set = np.unpackbits(plane, count=self.length, bitorder="little").view(
                bool
            )
            buffer[np.flatnonzero(~is_set)] = values[:n_zeros]
            buffer[np.flatnonzero(is_set)] = values[n_zeros:] | (
                1 << (self.levels - 1 - level)
            )
            values, buffer = buffer, values
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for level in range(self.levels):
            words = self.planes[level].ravel()[positions >> 6]
            is_set = (words >> (positions & 63).astype(np.uint64)) & 1 == 1
            values = 2 * values + is_set
            positions = self._down(level, positions, is_set)
        return values

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of `value` in the range [start, end)."""
        low, high = self._run(value, start, self.length if end is None else end)
        return high - low

    def locate(self, value: int) -> np.ndarray:
        """Return all positions of `value` in ascending order."""
        positions = np.arange(*self._run(value, 0, self.length))
        for level in reversed(range(self.levels)):
            bit = value >> (self.levels - 1 - level) & 1
            positions = self._select(level, bit, positions - bit * self._zeros[level])
        return positions

    def _run(self, value: int, start: int, end: int) -> list[int]:
        """Map the occurrences of `value` in [start, end) to their contiguous range after the last level."""
        if not 0 <= value < 1 << self.levels:
            return [0, 0]
        bounds = np.array([start, end])
        for level in range(self.levels):
            bounds = self._down(level, bounds, value >> (self.levels - 1 - level) & 1)
        return bounds.tolist()

    def _down(
        self, level: int, positions: np.ndarray, is_set: np.ndarray | int
    ) -> np.ndarray:
        rank = self._rank(level, positions)
        return np.where(is_set, self._zeros[level] + rank, positions - rank)

    def _rank(self, level: int, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, bit_offset = np.divmod(positions, BLOCK_BITS)
        widths = np.clip(bit_offset[:, None] - 64 * np.arange(BLOCK_WORDS), 0, 64)
        prefix_bits = np.where(
            widths > 0, self.planes[level, block] << (-widths & 63).astype(np.uint64), 0
        )
        return self.ranks[level, block] + np.bitwise_count(prefix_bits).sum(
            1, dtype=np.int64
        )

    def _select(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of `bit` for each zero-based rank, unpacking only the blocks needed."""
        block_ranks = self.ranks[level].astype(np.int64)
        if not bit:
            block_ranks = BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        blocks, inverse = np.unique(
            np.searchsorted(block_ranks, ranks, side="right") - 1, return_inverse=True
        )
        bits = np.unpackbits(
            self.planes[level, blocks].view(np.uint8), bitorder="little"
        )
        block_counts = block_ranks[blocks + 1] - block_ranks[blocks]
        n_skipped = block_ranks[blocks] - (np.cumsum(block_counts) - block_counts)
        return (
            blocks[inverse] * BLOCK_BITS
            + np.flatnonzero(bits == bit)[ranks - n_skipped[inverse]] % BLOCK_BITS
        )
