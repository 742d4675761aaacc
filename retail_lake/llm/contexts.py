"""Cuts texts where their content says so, for finding long repeated strings.

Every window of a fixed length picks the short string inside it with the least hash. Neighbouring
windows mostly pick the same one, its anchor, and form a run. Equal windows have equal anchors at
equal places, so a window can only repeat one of a run with the same anchor, wherever it lies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Bytes of an anchor.
ANCHOR = 24
#: Windows of a text that are looked at together; runs are cut there without harm.
SLICE = 1 << 20
_PLACE = np.uint64((1 << 22) - 1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return factors.cumprod(dtype=np.uint64)


_UP, _DOWN = np.zeros(0, np.uint64), np.zeros(0, np.uint64)


class Hashes:
    """64-bit polynomial hashes of any substring of a byte array."""

    def __init__(self, text: np.ndarray):
        global _UP, _DOWN
        if len(_UP) <= len(text):
            size = max(SLICE * 2, len(text) + 1)
            _UP, _DOWN = _powers(_BASE, size), _powers(_INVERSE, size)
        self._sum = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * _UP[: len(text)], out=self._sum[1:])

    def every(self, length: int) -> np.ndarray:
        found = self._sum[length:] - self._sum[:-length]
        found *= _DOWN[: len(found)]
        return found

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sum[end] - self._sum[start]) * _DOWN[start]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each `width` neighbouring values, from running minima within blocks."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[: n - width + 1], behind[width - 1 : n])


def runs(texts: Iterable[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of all windows of `length` bytes: text number, first window, end of the last, place of the
    anchor, its hash, hash of all bytes of the run. Texts are looked at together, in slices."""
    held: list[tuple[int, int, bytes]] = []
    size = 0
    for number, text in enumerate(texts):
        for start in range(0, max(0, len(text) - length + 1), SLICE):
            part = text[start : start + SLICE + length - 1]
            if held and size + len(part) > SLICE + length:
                yield _runs(held, length)
                held, size = [], 0
            held.append((number, start, part))
            size += len(part)
    if held:
        yield _runs(held, length)


def _runs(held: list[tuple[int, int, bytes]], length: int) -> tuple[np.ndarray, ...]:
    text = np.frombuffer(b"".join(t for *_, t in held), np.uint8)
    sizes = np.array([len(t) for *_, t in held])
    ends = np.cumsum(sizes)
    hashes = Hashes(text)
    grams = hashes.every(ANCHOR)
    order = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    order = (order & ~_PLACE) | np.arange(len(order), dtype=np.uint64)
    anchor = (_least(order, length - ANCHOR + 1) & _PLACE).astype(np.int64)
    # Windows that cross from one text to the next belong to neither.
    number = np.repeat(np.arange(len(held)), sizes - length + 1)
    window = np.arange(len(number)) + number * (length - 1)
    anchor = anchor[window]
    first = np.flatnonzero(np.diff(anchor, prepend=-1) | np.diff(number, prepend=-1))
    last = np.append(first[1:], len(number)) - 1
    a, b, own = window[first], window[last] + length, number[first]
    base = np.array([s for _, s, _ in held]) - (ends - sizes)
    at = anchor[first]
    return np.array([n for n, *_ in held])[own], a + base[own], b + base[own], at + base[own], grams[at], hashes.of(a, b)
