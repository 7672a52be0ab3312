"""A log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts in a few bits per key.

Each count is quantised to a level on a logarithmic scale, and its key is inserted once for every level up to
that one. A lookup probes successive levels until the first miss. The error is one-sided: a level is never
underestimated, and each extra level requires another false positive. All bits of an entry lie in one 64-bit
word (Putze et al., 2007), so a probe is a single memory access.

Within a shard, keys are identified by 32-bit fingerprints, which halves the key data to shuffle. A shard of two
million keys has a collision rate of about 1 in 2,000. This is far below the false positive rate, and collisions
likewise only cause overestimates.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from tallyglass.arrays import lengths_to_offsets, mix64

# The smallest count of each level: 0, 1, 2, 3, 4, 6, 8, 12, 18 and so on.
LEVEL_LOWER_BOUNDS = np.concatenate([[0], np.unique(np.ceil(1.5 ** np.arange(100)))])
# The estimated count for each level is the midpoint of its range.
LEVEL_COUNTS = (LEVEL_LOWER_BOUNDS[:-1] + LEVEL_LOWER_BOUNDS[1:] - 1) / 2

# Together these give a false positive rate of about 1 in 150 probes.
BITS_PER_ENTRY = 14
BITS_SET = 5


def shard_of(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return (keys % n_shards).astype(np.min_scalar_type(n_shards))


def fingerprint_of(keys: np.ndarray) -> np.ndarray:
    return (keys >> 32).astype(np.int32)


def build_shard(fingerprints: np.ndarray, counts: np.ndarray) -> bytes:
    """Build a shard's bit array from distinct keys, sized by entry count to keep the error rate constant."""
    levels = np.searchsorted(LEVEL_LOWER_BOUNDS, counts, "right") - 1
    words = np.zeros(1 + levels.sum() * BITS_PER_ENTRY // 64, "<i8")
    for level in range(1, levels.max(initial=0) + 1):
        fingerprints = fingerprints[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_bit_positions(fingerprints, level, len(words)))
    return words.tobytes()


@dataclass(frozen=True)
class CountFilter:
    """Concatenated filter shards. ``bounds`` holds the shard offsets in 64-bit words."""

    bits: bytes
    bounds: np.ndarray

    @classmethod
    def of_shards(cls, shards: Mapping[int, bytes], n_shards: int) -> CountFilter:
        shard_bits = [shards.get(shard, bytes(8)) for shard in range(n_shards)]
        return cls(
            b"".join(shard_bits), lengths_to_offsets(list(map(len, shard_bits))) // 8
        )

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's level as an index into ``LEVEL_COUNTS``."""
        return self.probe(shard_of(keys, len(self.bounds) - 1), fingerprint_of(keys))

    def probe(self, shards: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Look up the level of each fingerprint in its shard."""
        words = np.frombuffer(self.bits, "<i8")
        shard_sizes = np.diff(self.bounds)
        levels = np.zeros(len(shards), np.int8)
        active_indices = np.arange(len(shards))
        for level in range(1, len(LEVEL_COUNTS)):
            word_indices, masks = _bit_positions(
                fingerprints, level, shard_sizes[shards]
            )
            hits = np.flatnonzero(
                words[self.bounds[shards] + word_indices] & masks == masks
            )
            if not len(hits):
                break
            active_indices = active_indices[hits]
            fingerprints = fingerprints[hits]
            shards = shards[hits]
            levels[active_indices] = level
        return levels


def _bit_positions(
    fingerprints: np.ndarray, level: int, n_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask of each fingerprint at the given level."""
    hashes = mix64((fingerprints.astype(np.int64) << 32) + level)
    masks = np.zeros(len(fingerprints), np.int64)
    for i in range(BITS_SET):
        masks |= 1 << (hashes >> (32 + 6 * i) & 63)
    return (hashes & 0x7FFFFFFF) * n_words >> 31, masks
