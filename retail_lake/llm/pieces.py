"""Exact SentencePiece encoding by backtracking, and decoding.

SentencePiece's merging models join the best pair of neighbouring pieces again and again. The same
pieces can be found from left to right: take the longest piece that starts here and that goes
with the piece before it, and step back when none does. Two neighbours go together if merging
their joined text alone gives just these two. A bit for each place remembers where no piece could
follow, so each place is left for good once at most. All pieces that start at a place are the
longest one, found with an Aho-Corasick automaton, and its prefixes that are pieces.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from retail_lake.llm.common import texts_of
from retail_lake.llm.tokens import WordMemory

#: Pairs of neighbours whose test is remembered by each Python worker.
KEPT_PAIRS = 500_000
#: Characters of the texts in one batch of results.
BATCH = 2_000_000

_MARK = "▁"  # stands for a space in pieces

_DDL = "doc_id bigint, ids array<int>, decoded string"


class PieceEncoder:
    """Encodes and decodes texts with a model file of the merging kind that falls back to bytes."""

    def __init__(self, path: str):
        self._model = model = SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        self._bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(model.is_byte, self._bytes)):
            raise ValueError(f"{path} can't write unknown characters as bytes")
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self._scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        # A piece that merging never gives for its own text can't occur.
        ids = {p: i for i in plain if self.merge(p := model.id_to_piece(i)) == [p]}
        self._piece = {i: p for p, i in ids.items()}
        self._length = [len(self._piece.get(i, "")) for i in range(size)]
        self._shorter = [-1] * size  # the longest piece that a piece begins with
        self._automaton = ahocorasick.Automaton()
        for piece, i in ids.items():
            self._automaton.add_word(piece, i)
            self._shorter[i] = next((ids[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in ids), -1)
        self._automaton.make_automaton()
        self._characters = {p for p in ids if len(p) == 1}
        # Where no piece goes on from another character to a space, texts can be cut there.
        cut = not any(re.search(f"[^{_MARK}]{_MARK}", p) for p in ids)
        self._words = re.compile(f"{_MARK}*[^{_MARK}]+|{_MARK}+" if cut else "(?s:.+)")
        self._pairs: dict[int, bool] = {}
        self._known = WordMemory(self._word)

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by merging: the best score first, then the leftmost."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [(-self._scores[p], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self._scores]
            if not pairs:
                break
            _, i = min(pairs)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _together(self, left: int, right: int) -> bool:
        if len(self._pairs) >= KEPT_PAIRS:
            self._pairs.clear()
        pair = [self._piece[left], self._piece[right]]
        known = self._pairs[left << 32 | right] = self.merge("".join(pair)) == pair
        return known

    def split(self, text: str) -> list[int]:
        """The ids of a text whose characters are all known."""
        length, shorter, pairs, longest = self._length, self._shorter, self._pairs, self._automaton.iter_long
        found: list[int] = []
        end = len(text)
        open_places = bytearray(b"\1") * (end + 1)
        at, last = 0, -1
        piece = next(longest(text))[1] if text else -1
        while at < end:
            while piece >= 0:
                if open_places[at + length[piece]]:
                    if last < 0:
                        break
                    known = pairs.get(last << 32 | piece)
                    if known or (known is None and self._together(last, piece)):
                        break
                piece = shorter[piece]
            if piece >= 0:
                found.append(piece)
                at += length[piece]
                last = piece
                if at < end:
                    piece = next(longest(text, at))[1]
            else:
                open_places[at] = 0
                piece = found.pop()
                at -= length[piece]
                last = found[-1] if found else -1
        return found

    def _word(self, word: str) -> bytes:
        if self._characters.issuperset(word):
            return array("i", self.split(word)).tobytes()
        ids: list[int] = []
        start = 0
        for i, c in enumerate(word):
            if c not in self._characters:
                ids += self.split(word[start:i])
                ids += [self._bytes[b] for b in c.encode()]
                start = i + 1
        ids += self.split(word[start:])
        return array("i", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as 32-bit integers."""
        known = self._known
        return b"".join([known[w] for w in self._words.findall(self._model.normalize(text))])

    def decode(self, ids: bytes) -> str:
        """The text that ids stand for; bytes that form no character become replacement characters."""
        return self._model.decode(np.frombuffer(ids, np.int32).tolist())


_OPEN: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """The encoder of a model file, read once in each Python worker."""
    if path not in _OPEN:
        _OPEN[path] = PieceEncoder(path)
    return _OPEN[path]


def _batch(doc_ids: list[int | None], ids: list[bytes], decoded: list[str]) -> pa.RecordBatch:
    ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
    joined = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
    columns = [pa.array(doc_ids, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), joined), pa.array(decoded, pa.string())]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "decoded"])


def _round_trip(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encoded(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(path)
        for batch in rows:
            held: tuple[list, list, list] = ([], [], [])
            size = 0
            for doc_id, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)), strict=True):
                ids = pieces.encode(text)
                for column, value in zip(held, (doc_id, ids, pieces.decode(ids)), strict=True):
                    column.append(value)
                size += len(text)
                if size >= BATCH:
                    yield _batch(*held)
                    held, size = ([], [], []), 0
            if held[0]:
                yield _batch(*held)

    return encoded


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """The ids of every whole text, and the text that they decode to: doc_id, ids, decoded.

    A null or empty text has no ids and decodes to an empty text. Rows with equal or null doc_id are
    encoded each by itself; an empty table gives no rows; other columns are ignored. No ids for the
    beginning or end of a text are added.
    """
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_round_trip(model_file), _DDL)
