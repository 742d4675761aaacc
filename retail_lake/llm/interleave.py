"""Merges Burrows-Wheeler transforms of text shards without sorting their suffixes together.

The merged order is found by refining an interleave of the shards: in each step, the shard numbers
in the present order are dealt out by the character before each suffix, which sorts them by one
more character (Holt and McMillan, "Merging of multi-string BWTs with applications",
Bioinformatics 2014). Where neighbours first differ in step h, their common prefix has h - 1
characters, so after `depth` steps the blocks that are left are the repeated strings.
"""

from __future__ import annotations

import numpy as np

#: Characters of a shard. At most 250 shards are merged at once.
SHARD = 200_000


class Shard:
    """The transform of some strings: suffixes in order, and the character before each."""

    def __init__(self, text: np.ndarray, starts: np.ndarray, depth: int):
        """text: the strings, each closed by a 0; starts: where they begin. Suffixes run around
        their own string, so that the order is total up to `depth` characters."""
        sizes = np.diff(np.append(starts, len(text)))
        begin, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)
        within = np.arange(len(text)) - begin
        rank, step = np.zeros(len(text), np.int64), 7  # seven characters of nine bits fit one number
        for i in range(step):
            rank = rank << 9 | text[begin + (within + i) % size]
        _, rank = np.unique(rank, return_inverse=True)
        while step < depth:
            follows = rank[begin + (within + step) % size]
            _, rank = np.unique(rank * (int(rank.max()) + 1) + follows, return_inverse=True)
            step *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        self.before = text[(begin + (within - 1) % size)[self.suffixes]]


def repeated_strings(text: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in the text in merged order, and the number of the block of each: places in the same
    block begin with the same `depth` characters."""
    cuts = [0]
    for start in starts[1:].tolist():
        if start - cuts[-1] >= max(SHARD, len(text) // 250):
            cuts.append(start)
    shards, ends = [], [*cuts[1:], len(text)]
    for a, b in zip(cuts, ends, strict=True):
        shards.append(Shard(text[a:b], starts[(starts >= a) & (starts < b)] - a, depth))
    before = np.concatenate([s.before for s in shards])
    places = np.concatenate([s.suffixes + a for s, a in zip(shards, cuts, strict=True)])
    shard = np.repeat(np.arange(len(shards), dtype=np.uint8), [len(s.before) for s in shards])
    block, blocks = np.zeros(len(text), np.int32), 1
    merged = np.empty_like(before)
    for _ in range(depth):
        merged[np.argsort(shard, kind="stable")] = before
        dealt = np.argsort(merged, kind="stable")
        shard, character, block = shard[dealt], merged[dealt], block[dealt]
        new = (character[1:] != character[:-1]) | (block[1:] != block[:-1])
        block = np.concatenate([[0], np.cumsum(new, dtype=np.int32)]).astype(np.int32)
        if block[-1] + 1 == blocks:
            break  # a step that splits no block is followed by none that does
        blocks = int(block[-1]) + 1
    in_order = np.empty_like(places)
    in_order[np.argsort(shard, kind="stable")] = places
    return in_order, block
