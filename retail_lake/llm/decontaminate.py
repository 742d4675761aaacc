"""Finds benchmark items in documents, also where they were edited.

A random walk through a window copies characters to a longer string and moves on or waits by a
random bit for each step and character. Windows a small edit distance apart get strings with a
small Hamming distance (Chakraborty, Goldenberg, Koucky, "Streaming Algorithms for Embedding and
Computing Edit Distance", STOC 2016). Sampling a few places of that string, in several tables,
makes near windows meet. Each meeting is then checked by the exact edit distance.

Documents are cut into windows at regular steps; items into windows at every character, so that
for each copy of an item some windows of both begin at the same place.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lake.llm.common import batches, free_name, row_key, stored, texts_of

TABLES = 6
#: Sampled places of a window of each size, and characters from one window of a document to the next.
WINDOWS = {8: (4, 2), 16: (6, 4), 32: (7, 12)}
#: Windows that meet by chance are more edits apart than this share of their length.
MOST_EDITS = 0.36
#: Bytes of the items of one pass over the documents; a larger benchmark takes several passes. An index
#: takes about 250 times as much memory, and there is one at a time.
BLOCK_BYTES = 250_000
#: Items with fewer bytes have no windows to sample; they are found where they stand as whole words.
LEAST_CHARS = 12
_BUFFER = 1_000_000  # characters of the documents that are searched at once
_FILTER_BITS = 20
_IN_WORD = np.array([c >= 128 or chr(c).isalnum() or c == ord("_") for c in range(256)])
_PAIRS = 4_000  # pairs of windows that are compared at once

MATCHES = pa.schema(
    [
        ("row", pa.int64()),
        ("doc_id", pa.int64()),
        ("item_id", pa.int64()),
        ("distance", pa.int64()),
        ("first_word", pa.int64()),
        ("n_words", pa.int64()),
    ]
)
MATCHES_DDL = "row bigint, doc_id bigint, item_id bigint, distance bigint, first_word bigint, n_words bigint"


def normal(text: str | None) -> bytes:
    """UTF-8 with A-Z in lower case and single spaces between words."""
    return b" ".join((text or "").encode().lower().split())


def most_edits(n: int, similarity: float) -> int:
    """Edits allowed in an item of n characters; rounding keeps 1 - 0.8 from falling short of 0.2."""
    return int(round((1 - similarity) * n, 6))


def window_size(n: int) -> int:
    """Window for an item of n characters: two fifths of it at most, so that some lie between its edits."""
    return max(size for size in WINDOWS if size == min(WINDOWS) or 5 * size <= 2 * n)


def _walks(text: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Keys of the windows at the given starts, one row for each table."""
    random = np.random.default_rng(size)
    steps = size + size // 2
    move = random.integers(0, 2, (steps, 256), dtype=np.int32)
    sampled: dict[int, list[int]] = defaultdict(list)
    for table in range(TABLES):
        for step in random.choice(steps, WINDOWS[size][0], replace=False):
            sampled[int(step)].append(table)
    keys = np.zeros((TABLES, len(starts)), np.uint64)
    at = starts.astype(np.int32)
    last = at + np.int32(size - 1)
    for step in range(max(sampled) + 1):
        seen = text[at]
        for table in sampled.get(step, ()):
            keys[table] = keys[table] * np.uint64(0x100000001B3) + seen
        at += move[step][seen]
        np.minimum(at, last, out=at)
    return keys


def _keys(text: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the strings of a size at the given starts."""
    keys = np.zeros(len(starts), np.uint64)
    for i in range(size):
        keys = keys * np.uint64(0x100000001B3) + text[starts + i]
    return keys


def _short(keys: np.ndarray) -> np.ndarray:
    return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER_BITS)


class ItemIndex:
    """Windows of benchmark items, by window size and table."""

    def __init__(self, items: list[tuple[int, bytes]], similarity: float):
        self.items, self.similarity = items, similarity
        self._text = np.frombuffer(b"".join(t for _, t in items), np.uint8)
        self._begin = np.cumsum([0, *(len(t) for _, t in items)])[:-1]
        self._maps = self._places()
        by_size: dict[int, list[int]] = defaultdict(list)
        self.short: dict[bytes, list[int]] = {}
        for number, (_, text) in enumerate(items):
            if len(text) < LEAST_CHARS:
                self.short.setdefault(text, []).append(number)
            else:
                by_size[window_size(len(text))].append(number)
        self.sizes = {size: self._tables(size, own) for size, own in by_size.items()}

    def _tables(self, size: int, own: list[int]) -> list[tuple[np.ndarray, ...]]:
        text = np.frombuffer(b"".join(self.items[i][1] for i in own), np.uint8)
        counts = [len(self.items[i][1]) - size + 1 for i in own]
        offsets = np.concatenate([np.arange(n) for n in counts])
        before = np.cumsum([0, *(len(self.items[i][1]) for i in own)])[:-1]
        keys = _walks(text, np.repeat(before, counts) + offsets, size)
        number = np.repeat(own, counts)
        tables = []
        for row in keys:
            order = np.argsort(row, kind="stable")
            some = np.zeros(1 << _FILTER_BITS, bool)
            some[_short(row)] = True
            tables.append((row[order], number[order], offsets[order], some))
        return tables

    def near(self, text: np.ndarray) -> Iterator[tuple[int, int]]:
        """Places where an item may begin, as (place in the text, number of the item)."""
        found: set[tuple[int, int]] = set()
        for size, tables in self.sizes.items():
            starts = np.arange(0, len(text) - size + 1, WINDOWS[size][1])
            if not len(starts):
                continue
            for row, (keys, number, offsets, some) in zip(_walks(text, starts, size), tables, strict=True):
                hits = np.flatnonzero(some[_short(row)])
                low, high = (np.searchsorted(keys, row[hits], side) for side in ("left", "right"))
                same = high - low
                hits = np.repeat(starts[hits], same)
                at = np.arange(same.sum()) + np.repeat(low - np.cumsum(same) + same, same)
                alike = self._edits(text, hits, number[at], offsets[at], size) <= MOST_EDITS
                found.update(zip((hits - offsets[at])[alike].tolist(), number[at][alike].tolist(), strict=True))
        yield from found

    def short_in(self, text: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Where a short item stands as whole words, edited or not: place, end, number of the item, distance.

        An item with e edits keeps one of e + 1 parts as it was, so only places near such a part are compared.
        """
        if not self.short or not len(text):
            return
        inside = np.zeros(len(text) + 1, bool)  # between two characters of a word
        inside[1:-1] = _IN_WORD[text[1:]] & _IN_WORD[text[:-1]]
        begins = ~inside[:-1] & (text != ord(" ")) & (text != 0)
        strings: dict[int, np.ndarray] = {}
        for item, numbers in self.short.items():
            most = most_edits(len(item), self.similarity)
            cuts = np.linspace(0, len(item), most + 2).astype(int).tolist()
            near = []
            for start, end in zip(cuts, cuts[1:], strict=False):
                size = end - start
                if size not in strings:
                    strings[size] = _keys(text, np.arange(max(0, len(text) - size + 1)), size)
                same = np.flatnonzero(strings[size] == _keys(np.frombuffer(item, np.uint8), np.array([start]), size))
                near += [same - start + shift for shift in range(-most, most + 1)]
            places = np.unique(np.concatenate(near))
            places = places[(places >= 0) & (places < len(text))]
            places = places[begins[places]]
            distance, ends = _whole_words(item, text, places, inside, most)
            for i in np.flatnonzero(distance <= most).tolist():
                for number in numbers:
                    yield int(places[i]), int(ends[i]), number, int(distance[i])

    def _places(self) -> tuple[np.ndarray, np.ndarray]:
        """For each character that items have, a bitmap of its places in them, and its row by byte.

        Each number of a bitmap holds 64 places and begins eight after the one before it, so 56
        places from any one on can be read at once. Row 0 is for all other characters.
        """
        used = np.unique(self._text)
        row = np.zeros(256, np.int64)
        row[used] = np.arange(1, len(used) + 1)
        maps = np.zeros((len(used) + 1, len(self._text) // 8 + 1), np.uint64)
        for c in used:
            bits = np.packbits(self._text == c, bitorder="little")
            bits = np.pad(bits, (0, maps.shape[1] + 7 - len(bits)))
            maps[row[c]] = np.lib.stride_tricks.sliding_window_view(bits, 8).copy().view("<u8")[:, 0]
        return maps, row

    def _edits(self, text: np.ndarray, starts: np.ndarray, items: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
        """Edit distance of windows of the text and of items, as a share of the length compared.

        Windows have at most 56 characters, so a column of the distance table is one integer (see
        best_match); many pairs are worked on at once.
        """
        maps, row = self._maps
        one, last = np.uint64(1), np.uint64(size - 1)
        shares = [np.zeros(0)]
        for i in range(0, len(starts), _PAIRS):
            at = starts[i : i + _PAIRS]
            begin = self._begin[items[i : i + _PAIRS]] + offsets[i : i + _PAIRS]
            number, shift = begin >> 3, (begin & 7).astype(np.uint64)
            up, down = np.full(len(at), 2**64 - 1, np.uint64), np.zeros(len(at), np.uint64)
            score = np.full(len(at), size, np.uint64)
            best = score.copy()
            for step in range(size):
                same = maps[row[text[at + step]], number] >> shift
                diagonal = (((same & up) + up) ^ up) | same | down
                right_up, right_down = down | ~(diagonal | up), up & diagonal
                score += right_up >> last & one
                score -= right_down >> last & one
                np.minimum(best, score, out=best)
                right_up = right_up << one | one
                up, down = right_down << one | ~(diagonal | right_up), right_up & diagonal
            shares.append(best / size)
        return np.concatenate(shares)


def _whole_words(
    item: bytes, text: np.ndarray, starts: np.ndarray, inside: np.ndarray, most: int
) -> tuple[np.ndarray, np.ndarray]:
    """Least edit distance between a short item and whole words from each start on, and where they end."""
    one, last = np.uint64(1), np.uint64(len(item) - 1)
    table = np.zeros(256, np.uint64)
    for i, c in enumerate(item):
        table[c] |= one << np.uint64(i)
    up, down = np.full(len(starts), 2**64 - 1, np.uint64), np.zeros(len(starts), np.uint64)
    score = np.full(len(starts), len(item), np.int64)
    best, ends = np.full(len(starts), most + 1, np.int64), starts.copy()
    going = np.ones(len(starts), bool)
    for step in range(len(item) + most):
        at = np.minimum(starts + step, len(text) - 1)
        going &= (starts + step < len(text)) & (text[at] != 0)
        same = table[text[at]]
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | ~(diagonal | up), up & diagonal
        score += (right_up >> last & one).astype(np.int64) - (right_down >> last & one).astype(np.int64)
        right_up = right_up << one | one
        up, down = right_down << one | ~(diagonal | right_up), right_up & diagonal
        better = going & ~inside[at + 1] & (score < best)
        best[better], ends[better] = score[better], at[better] + 1
    return best, ends


def best_match(item: bytes, text: bytes) -> tuple[int, int]:
    """Least edit distance between the item and any part of the text, and where that part ends.

    Myers, "A fast bit-vector algorithm for approximate string matching" (JACM 1999).
    """
    n = len(item)
    full, high = (1 << n) - 1, 1 << (n - 1)
    places: dict[int, int] = defaultdict(int)
    for i, c in enumerate(item):
        places[c] |= 1 << i
    up, down, score = full, 0, n
    best = (n, 0)
    for end, c in enumerate(text, 1):
        same = places.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up = down | (full & ~(diagonal | up))
        right_down = up & diagonal
        score += bool(right_up & high) - bool(right_down & high)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        same |= down
        up = right_down | (full & ~(same | right_up))
        down = right_up & same
        best = min(best, (score, end))
    return best


def _searcher(index: Callable[[], ItemIndex]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def matches(held: list[tuple[int, int | None, bytes]]) -> Iterator[tuple]:
        items = index()
        starts = np.cumsum([0, *(len(t) + 1 for *_, t in held)])
        text = np.frombuffer(b"\0".join(t for *_, t in held), np.uint8)
        places: dict[tuple[int, int], list[int]] = defaultdict(list)
        for place, number in items.near(text):
            middle = place + len(items.items[number][1]) // 2
            doc = min(max(int(np.searchsorted(starts, middle, "right")) - 1, 0), len(held) - 1)
            places[doc, number].append(place - int(starts[doc]))
        nearest: dict[tuple[int, int], tuple[int, int, int]] = {}
        for place, end, number, distance in items.short_in(text):
            doc = int(np.searchsorted(starts, place, "right")) - 1
            match = distance, place - int(starts[doc]), end - int(starts[doc])
            nearest[doc, number] = min(match, nearest.get((doc, number), match))
        for (doc, number), (distance, place, end) in nearest.items():
            row, doc_id, own = held[doc]
            yield row, doc_id, items.items[number][0], distance, own[:place].count(b" "), own[place:end].count(b" ") + 1
        for (doc, number), found in places.items():
            row, doc_id, own = held[doc]
            item_id, item = items.items[number]
            most = most_edits(len(item), items.similarity)
            best, last = None, None
            for place in sorted(found):
                if last is not None and place - last <= most:
                    continue  # the part searched around the last place holds this one too
                last = place
                start = max(0, place - most)
                distance, end = best_match(item, own[start : place + len(item) + 2 * most])
                if distance <= most and (best is None or distance < best[0]):
                    best = distance, start + end
            if best:
                first = own[: max(0, best[1] - len(item))].count(b" ")
                yield row, doc_id, item_id, best[0], first, own[: best[1]].count(b" ") + 1 - first

    def rows(batches_in: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        held: list[tuple[int, int | None, bytes]] = []
        size = 0
        for batch in batches_in:
            keys, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for row, doc_id, text in zip(keys, ids, texts_of(batch.column(2)), strict=True):
                held.append((row, doc_id, normal(text)))
                size += len(held[-1][2])
                if size >= _BUFFER:
                    yield from matches(held)
                    held, size = [], 0
        if held:
            yield from matches(held)

    return lambda batches_in: batches(rows(batches_in), MATCHES)


def find_items(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Benchmark items found in documents, one row for each pair of a document row and an item.

    An item is found if its edit distance to some part of the document is at most 1 - similarity of
    its length, both with single spaces and A-Z in lower case. Returns row (the key of the
    document's id and text), doc_id, item_id, distance, first_word and n_words. Items shorter than 12
    bytes are found only as whole words. Items that are null or have no words are left out; repeated
    items are found each by itself; null texts hold nothing; long texts are searched whole. The
    benchmark is read in blocks of bounded size, each searched for in one pass over all documents.
    """
    spark = docs.sparkSession
    texts = docs.select(row_key().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    found = []
    for block in _blocks(benchmark):
        index = spark.sparkContext.broadcast(ItemIndex(block, similarity))
        found.append(stored(texts.mapInArrow(_searcher(lambda b=index: b.value), MATCHES_DDL), "matches"))
        index.destroy()
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], MATCHES_DDL)


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    held: list[tuple[int, bytes]] = []
    size = 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        if item := normal(row.text):
            if held and size + len(item) > BLOCK_BYTES:
                yield held
                held, size = [], 0
            held.append((row.item_id, item))
            size += len(item)
    if held:
        yield held


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item. All columns are kept."""
    key = free_name(docs, "row_key")
    found = find_items(docs, benchmark, similarity).select(F.col("row").alias(key)).distinct()
    return docs.withColumn(key, row_key()).join(found, key, "left_anti").select(*docs.columns)
