"""Binary token files with constant-time access by document id.

Documents are range-partitioned by id, encoded, and written in that order as blocks. A block holds
the raw ids of its documents (little-endian unsigned 32-bit integers, an end id after each
document) and an index: a minimal perfect hash gives the slot of a document id, and the slot holds
a fingerprint of the id, which tells strange ids apart, and the place of its row. Blocks are rows
of a Parquet table, since Spark's writers commit them once, on any store, also when executors are
lost.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_lake.llm.common import batches, texts_of
from retail_lake.llm.perfect_hash import PerfectHash, mix
from retail_lake.llm.tokens import tokenizer

#: A block is closed when it holds so many bytes of ids; a longer document has a block of its own.
BLOCK_BYTES = 4_000_000

BLOCKS = pa.schema(
    [
        ("part", pa.int32()),
        ("block", pa.int32()),
        ("first_id", pa.int64()),
        ("last_id", pa.int64()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("ends", pa.binary()),
        ("levels", pa.list_(pa.int64())),
        ("bits", pa.binary()),
        ("slots", pa.binary()),
        ("ids", pa.binary()),
    ]
)
BLOCKS_DDL = (
    "part int, block int, first_id bigint, last_id bigint, n_ids bigint, doc_ids array<bigint>, "
    "ends binary, levels array<bigint>, bits binary, slots binary, ids binary"
)
_SLOT = np.dtype([("fingerprint", "<u4"), ("row", "<u4")])
_FINGERPRINT_SEED = 1_000


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys, _FINGERPRINT_SEED) >> np.uint64(32)).astype("<u4")


def _block(part: int, number: int, doc_ids: list[int | None], payload: list[bytes]) -> tuple:
    ends = np.cumsum([len(p) // 4 for p in payload], dtype="<i8")
    known = [(d, row) for row, d in enumerate(doc_ids) if d is not None]
    keys, first = np.unique(np.array([d for d, _ in known], np.int64), return_index=True)
    keys = keys.view(np.uint64)
    index = PerfectHash.build(keys)
    slots = np.zeros(len(keys), _SLOT)
    at = index.slots(keys)
    slots["fingerprint"][at] = _fingerprints(keys)
    slots["row"][at] = np.array([row for _, row in known], np.int64)[first]
    low, high = (known[0][0], known[-1][0]) if known else (None, None)
    return (
        part, number, low, high, int(ends[-1]), doc_ids, ends.tobytes(),
        index.sizes, index.bits, slots.tobytes(), b"".join(payload),
    )


def _encoder(path: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = end_id.to_bytes(4, "little")

    def blocks(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        part, number, size = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        payload: list[bytes] = []
        for batch in rows:
            encoded = tokenizer(path).encode_all(texts_of(batch.column(1)))
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded, strict=True):
                if payload and size + len(ids) > BLOCK_BYTES:
                    yield _block(part, number, doc_ids, payload)
                    doc_ids, payload, size, number = [], [], 0, number + 1
                doc_ids.append(doc_id)
                payload.append(ids + end)
                size += len(ids) + 4
        if payload:
            yield _block(part, number, doc_ids, payload)

    return lambda rows: batches(blocks(rows), BLOCKS)


def write_token_shards(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text and write the ids in ascending doc_id order as a new table of blocks.

    A null text has only the end id. Documents without an id come first, in no fixed order, and
    are read back but can't be looked up; of equal ids a lookup finds the first. An empty table
    gives an empty table of blocks. Columns other than doc_id and text are ignored.
    """
    (
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(_encoder(tokenizer_file, end_id), BLOCKS_DDL)
        .write.option("compression", "zstd")
        .parquet(path)
    )


class Block:
    """One block as read back: the ids of a document by its id."""

    def __init__(self, row: dict):
        self.doc_ids, self._ids = row["doc_ids"], memoryview(row["ids"])
        self._ends = np.frombuffer(row["ends"], "<i8")
        self._index = PerfectHash(row["levels"], row["bits"])
        self._slots = np.frombuffer(row["slots"], _SLOT)

    def rows(self, doc_ids: list[int]) -> np.ndarray:
        """Row of the first document with each id, or -1."""
        keys = np.array(doc_ids, np.int64).view(np.uint64)
        slots = self._index.slots(keys)
        if not len(self._slots):
            return slots
        found = self._slots[np.maximum(slots, 0)]
        return np.where((slots >= 0) & (found["fingerprint"] == _fingerprints(keys)), found["row"].astype(np.int64), -1)

    def span(self, row: int) -> tuple[int, int]:
        """First id and number of ids of a row."""
        start = int(self._ends[row - 1]) if row else 0
        return start, int(self._ends[row]) - start

    def payload(self, row: int) -> memoryview:
        start, n = self.span(row)
        return self._ids[4 * start : 4 * (start + n)]


def _digests(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document: each known id is found by the index, repeats follow their first row."""
    schema = pa.schema(
        [(n, pa.int64()) for n in ("part", "block", "doc_id", "local_start", "n_tokens", "ids_crc32")]
    )

    def documents() -> Iterator[tuple]:
        for batch in rows:
            for k in range(batch.num_rows):
                one = {n: batch.column(n)[k].as_py() for n in batch.schema.names}
                block = Block(one)
                distinct = list(dict.fromkeys(d for d in block.doc_ids if d is not None))
                place = dict(zip(distinct, block.rows(distinct).tolist(), strict=True))
                place[None] = 0
                for doc_id in block.doc_ids:
                    row = place[doc_id]
                    place[doc_id] += 1
                    start, n = block.span(row)
                    yield one["part"], one["block"], doc_id, start, n, zlib.crc32(block.payload(row))

    return batches(documents(), schema)


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read all blocks back: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    The running totals are taken over blocks and then over partitions, never over documents.
    """
    blocks = spark.read.schema(BLOCKS_DDL).parquet(path)
    sizes = blocks.select("part", "block", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.join(parts.select("part", before.alias("before")), "part").select(
        "part", "block", (F.col("before") + F.coalesce(F.sum("n_ids").over(within), F.lit(0))).alias("block_start")
    )
    found = blocks.mapInArrow(
        _digests, "part bigint, block bigint, doc_id bigint, local_start bigint, n_tokens bigint, ids_crc32 bigint"
    )
    return found.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("block_start") + F.col("local_start")).alias("start"), "n_tokens", "ids_crc32"
    )


def fetch_ids(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The token ids (doc_id, ids as raw bytes) of a few documents; reads only blocks that may hold them."""
    wanted = sorted(set(doc_ids))
    near = F.exists(F.array(*map(F.lit, wanted)), lambda d: d.between(F.col("first_id"), F.col("last_id")))
    blocks = spark.read.schema(BLOCKS_DDL).parquet(path).where(
        (F.col("last_id") >= wanted[0]) & (F.col("first_id") <= wanted[-1]) & near
    )

    def found(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def documents() -> Iterator[tuple]:
            for batch in rows:
                for one in batch.to_pylist():
                    block = Block(one)
                    for doc_id, row in zip(wanted, block.rows(wanted).tolist(), strict=True):
                        if row >= 0 and block.doc_ids[row] == doc_id:
                            yield doc_id, bytes(block.payload(row))

        return batches(documents(), pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())]))

    return blocks.mapInArrow(found, "doc_id bigint, ids binary")
