"""A log-frequency Bloom filter (Talbot and Osborne, 2007) over 64-bit keys.

A count is quantised to a level on a logarithmic scale, and its key is inserted once for each
level up to that one. A lookup probes successive levels until one is absent. Levels are never
underestimated, and the probability of an overestimate falls exponentially with its size.

Keys are sharded by their leading bits, and each shard is built and sized independently. All bits
of one insertion are in the same 64-bit word, so a probe is a single memory access.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

BITS_PER_INSERTION = 5
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class FilterConfig:
    """Shard count, quantisation base and bits per entry, which sets the false positive rate."""

    n_shards: int
    base: float
    bits_per_entry: int

    def by_shard(self, keys: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Group sorted keys by shard, yielding each shard id with its slice of ``keys``."""
        shard_ids = (keys >> 32) * self.n_shards >> 32
        boundaries = (
            [0, *(np.flatnonzero(np.diff(shard_ids)) + 1).tolist(), len(keys)]
            if len(keys)
            else []
        )
        for start, end in pairwise(boundaries):
            yield int(shard_ids[start]), slice(start, end)

    def least_counts(self) -> np.ndarray:
        """Return the minimum count of each level, from level 0. Each small count has its own level."""
        counts = [0, 1]
        while counts[-1] < 2**56:
            counts.append(max(counts[-1] + 1, round(counts[-1] * self.base)))
        return np.array(counts, np.float64)

    def build(self, keys: np.ndarray, counts: np.ndarray) -> bytes:
        """Build a serialised shard from distinct keys and their counts."""
        levels = np.searchsorted(self.least_counts()[:-1], counts, side="right") - 1
        words = np.zeros(int(levels.sum()) * self.bits_per_entry // 64 + 1, "<u8")
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            np.bitwise_or.at(words, *_bit_positions(keys, level, len(words)))
        return words.tobytes()

    def read(self, shard: bytes, keys: np.ndarray) -> np.ndarray:
        """Look up the estimated counts of keys in a single shard."""
        words = np.frombuffer(shard, "<u8")
        return self._read(
            words, keys, np.zeros_like(keys), np.full_like(keys, len(words))
        )

    def read_all(
        self, words: np.ndarray, offsets: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Look up the estimated counts of keys in the concatenated shards delimited by ``offsets``."""
        shard_ids = ((keys >> 32) * self.n_shards >> 32).view(np.int64)
        return self._read(words, keys, offsets[shard_ids], np.diff(offsets)[shard_ids])

    def _read(
        self, words: np.ndarray, keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        min_counts = self.least_counts()
        counts, rows = np.zeros(len(keys)), np.arange(len(keys))
        for level in range(1, len(min_counts) - 1):
            word_indices, mask = _bit_positions(keys, level, sizes)
            hits = np.flatnonzero(
                words[word_indices + starts.view(np.int64)] & mask == mask
            )
            if not len(hits):
                break
            rows, keys, starts, sizes = (
                array[hits] for array in (rows, keys, starts, sizes)
            )
            counts[rows] = (min_counts[level] + min_counts[level + 1] - 1) / 2
        return counts


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every output bit depends on every input bit."""
    keys = (keys ^ keys >> 30) * 0xBF58476D1CE4E5B9
    keys = (keys ^ keys >> 27) * 0x94D049BB133111EB
    return keys ^ keys >> 31


def _bit_positions(
    keys: np.ndarray, level: int, n_words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask of each key at the given level."""
    hashes = mix64(keys + level * GOLDEN_GAMMA % 2**64)
    mask = np.zeros_like(hashes)
    for bit in range(BITS_PER_INSERTION):
        mask |= np.uint64(1) << (hashes >> 6 * bit & 63)
    return ((hashes >> 32) * n_words >> 32).view(np.int64), mask
