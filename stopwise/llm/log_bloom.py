"""A log-frequency Bloom filter for approximate counts (Talbot and Osborne 2007).

Each count is quantized to a level, and a key at level q is inserted as the q events (key, 1) to
(key, q). A lookup recovers the level by probing successive events until one is absent. It never
underestimates, and overestimates by d levels with probability of about 0.005 ** d.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np

from stopwise.llm import ragged

# Each event sets five bits in a single 64-bit word, so a probe needs only one memory access.
EVENTS_PER_WORD = 4
_BIT_FIELDS = range(0, 30, 6)
_LEVEL_STEP = 0xD1342543DE82EF95


class LogScale:
    """Logarithmic quantizer. Level q starts at the q-th distinct value of ``ceil(base ** k)``."""

    def __init__(self, base: float) -> None:
        if not 1.2 <= base <= 16:
            raise ValueError("the base of the scale must be from 1.2 to 16")
        powers = base ** np.arange(np.log(2.0**58) / np.log(base))
        self._lowest = np.unique(np.ceil(powers)).astype(np.int64)
        self._middle = np.append(0, (self._lowest[:-1] + self._lowest[1:] - 1) / 2)

    def levels(self, counts: np.ndarray) -> np.ndarray:
        return self._lowest.searchsorted(counts, "right").astype(np.uint8)

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Return the midpoint of each level's count range, or 0 for level 0."""
        return self._middle.take(levels, mode="clip")


def shard_of(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return each key's shard. Keys are range-partitioned, so sorted keys are also sorted by shard."""
    return ((keys >> 32) * np.uint64(n_shards) >> 32).view(np.int64)


def build(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Build a filter just large enough for the given keys and return its 64-bit words."""
    n_words = max(1, -(-int(levels.sum()) // EVENTS_PER_WORD))
    bits = np.zeros(64 * n_words, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        hashes = _event_hashes(keys, level)
        bit_offsets = 64 * shard_of(hashes, n_words)
        for shift in _BIT_FIELDS:
            bits[bit_offsets + (hashes >> shift & 63).view(np.int64)] = True
    return np.packbits(bits, bitorder="little").view("<u8")


@dataclass(frozen=True, eq=False)
class ShardedBloomFilter:
    """Concatenated per-shard filters. Shard s is stored in ``words[offsets[s]:offsets[s + 1]]``."""

    words: np.ndarray
    offsets: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        shard = shard_of(keys, len(self.offsets) - 1)
        starts = self.offsets.take(shard)
        n_words = np.diff(self.offsets).take(shard).view(np.uint64)
        key_levels = np.zeros(len(keys), np.uint8)
        active = np.arange(len(keys))
        for level in itertools.count(1):
            hashes = _event_hashes(keys.take(active), level)
            mask = np.uint64(0)
            for shift in _BIT_FIELDS:
                mask = mask | 1 << (hashes >> shift & 63)
            word_idx = starts.take(active) + (
                (hashes >> 32) * n_words.take(active) >> 32
            ).view(np.int64)
            active = active[self.words.take(word_idx) & mask == mask]
            if not len(active):
                return key_levels
            key_levels[active] = level


def _event_hashes(keys: np.ndarray, level: int) -> np.ndarray:
    return ragged.mix64(keys + np.uint64(level * _LEVEL_STEP % 2**64))
