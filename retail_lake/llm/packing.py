"""Harmonic packing of token ids into sequences of a fixed length.

A piece of length n belongs to class k if k such pieces, and no more, fit into a sequence:
capacity / (k + 1) < n <= capacity / k. A sequence of class k takes exactly k pieces, so workers
fill theirs without knowing of each other. Pieces that would waste much of their share are cut
first, so that the head fills the next class exactly. Sequences still open when a worker ends are
few (a bounded number for each worker); a second step joins their pieces end to end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lake.llm.common import batches, stored, texts_of
from retail_lake.llm.tokens import tokenizer

#: A piece may leave this share of its place in a sequence empty; else it is cut.
WASTE = 1 / 32
#: Workers whose open sequences one task of the second step joins.
JOINED = 16

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("ids", pa.binary()),
    ]
)
PIECES_DDL = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, `offset` bigint, ids binary"
)
# Sequence ids: the task in the upper bits, its count in the lower; the second step sets one more bit.
_TASK, _JOINED_BIT = 36, 1 << 62


def cut(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Pieces of a document as (length, class)."""
    while length:
        k = capacity // min(length, capacity)
        room = capacity // k
        if length < room - WASTE * room:
            k += 1
            room = capacity // k
        piece = min(length, room)
        yield piece, k
        length -= piece


def _packer(path: str, end_id: int, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = end_id.to_bytes(4, "little")

    def pieces(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        count = TaskContext.get().partitionId() << _TASK
        filling: dict[int, list[tuple]] = {}
        for batch in rows:
            encoded = tokenizer(path).encode_all(texts_of(batch.column(1)))
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded, strict=True):
                ids += end
                total, start = len(ids) // 4, 0
                for length, k in cut(total, capacity):
                    held = filling.setdefault(k, [])
                    held.append((doc_id, start, length, total, ids[4 * start : 4 * (start + length)]))
                    start += length
                    if len(held) == k:
                        yield from _sequence(count, filling.pop(k))
                        count += 1
        for held in filling.values():
            for doc_id, start, length, total, ids in held:
                yield doc_id, start, length, total, None, None, ids

    return lambda rows: batches(pieces(rows), PIECES)


def _sequence(number: int, held: list[tuple]) -> Iterator[tuple]:
    offset = 0
    for doc_id, start, length, total, ids in held:
        yield doc_id, start, length, total, number, offset, ids
        offset += length


def _joiner(capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Join pieces end to end and cut where a sequence is full; only the task's last stays short."""

    def pieces(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        number, offset = _JOINED_BIT | TaskContext.get().partitionId() << _TASK, 0
        for batch in rows:
            for p in batch.to_pylist():
                done = 0
                while done < p["length"]:
                    n = min(p["length"] - done, capacity - offset)
                    ids = p["ids"][4 * done : 4 * (done + n)]
                    yield p["doc_id"], p["start"] + done, n, p["doc_tokens"], number, offset, ids
                    done, offset = done + n, offset + n
                    if offset == capacity:
                        number, offset = number + 1, 0

    return lambda rows: batches(pieces(rows), PIECES)


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Pack every whole text into sequences of at most `capacity` ids.

    Returns one row per piece: doc_id, start and length in its document, doc_tokens (with the end
    id), sequence_id, offset in the sequence and the raw little-endian 32-bit ids. The pieces of a
    sequence lie end to end. A null or empty text is its end id alone; rows with equal or null
    doc_id are packed each by itself; an empty table gives no rows; other columns are ignored.
    """
    packed = stored(
        docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
            _packer(tokenizer_file, end_id, capacity), PIECES_DDL
        ),
        "packed",
    )
    full = packed.where(F.col("sequence_id").isNotNull())
    rest = packed.where(F.col("sequence_id").isNull())
    tasks = max(1, len(packed.inputFiles()) // JOINED)
    return full.unionByName(rest.repartition(tasks).mapInArrow(_joiner(capacity), PIECES_DDL))
