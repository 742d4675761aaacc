"""A minimal perfect hash over 64-bit keys, built level by level with numpy.

Each level hashes the keys that are left to a bit array; a key alone on its bit stays there, the
others go on to the next level. The slot of a key is the number of set bits before its own, so n
keys get the slots 0 to n - 1 in about four bits a key. Follows Limasset et al., "Fast and
Scalable Minimal Perfect Hashing for Massive Key Sets" (SEA 2017).
"""

from __future__ import annotations

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """The splitmix64 finaliser: a one-to-one scrambling of 64-bit keys, another for each seed."""
    with np.errstate(over="ignore"):
        x = keys + _STEP * np.uint64(seed + 1)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Slots of a fixed set of distinct keys. A strange key gets some slot or -1."""

    def __init__(self, sizes: list[int], bits: bytes):
        self.sizes, self.bits = sizes, bits
        self._set = np.unpackbits(np.frombuffer(bits, np.uint8), count=sum(sizes)).astype(bool)
        self._rank = np.cumsum(self._set) - 1

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels, left = [], [], keys
        while len(left):
            size = max(64, 2 * len(left))
            spot = (mix(left, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(spot, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            left = left[~alone[spot]]
        return cls(sizes, np.packbits(np.concatenate(levels)).tobytes() if levels else b"")

    def slots(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        left, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            spot = start + (mix(keys[left], level) % np.uint64(size)).astype(np.int64)
            here = self._set[spot]
            found[left[here]] = self._rank[spot[here]]
            left, start = left[~here], start + size
        return found
