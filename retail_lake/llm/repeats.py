"""Removes long strings that occur earlier in the corpus, byte by byte.

Texts are cut into runs of windows that content alone decides (see contexts). Runs with the same
anchor meet in one task. A run that equals an earlier one is removed whole. What is left where
repeated passages begin and end differs in part: the transforms of those strings are merged by
interleave refinement (see interleave), and their repeated intervals give the exact bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_lake.llm.common import row_key, stored, texts_of
from retail_lake.llm.contexts import Hashes, runs
from retail_lake.llm.interleave import repeated_strings

#: Runs of a task that are compared with each other before they are sent out.
HELD = 400_000
#: Characters of undecided strings that are merged at once; an anchor's strings stay together.
MERGED = 4_000_000
#: Neighbouring windows that are compared as one before single windows are.
STEP = 8

_RUNS = "doc_id bigint, row bigint, start bigint, `end` bigint, anchor_at bigint, anchor bigint, content bigint, again boolean"
_SPANS = "row bigint, start bigint, `end` bigint"


def _first_of(*keys: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the one before."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    return new


def _find_runs(length: int):
    names = ["doc_id", "row", "start", "end", "anchor_at", "anchor", "content"]

    def flush(held: list[list[np.ndarray]]) -> pa.RecordBatch:
        doc, row, a, b, at, anchor, content = (np.concatenate(c) for c in zip(*held, strict=True))
        order = np.lexsort((a, row, doc, content, anchor))
        new = _first_of(anchor[order], content[order])
        first = order[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        again = np.empty(len(a), bool)  # a repeated row is at the place of the first, not after it
        again[order] = (doc[order] != doc[first]) | (row[order] != row[first]) | (a[order] != a[first])
        # Rows stay in the order of the texts, where ids repeat and take little room in files.
        anchor[again], content[again] = 0, 0
        columns = [c.view(np.int64) for c in (doc, row, a, b, at, anchor, content)]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(again)], [*names, "again"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            doc, row = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for number, *found in runs((t.encode() for t in texts_of(batch.column(2))), length):
                held.append([doc[number], row[number], *found])
                count += len(number)
                if count >= HELD:
                    yield flush(held)
                    held, count = [], 0
        if held:
            yield flush(held)

    return find


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of undecided runs, from texts with the list of their runs."""
    for batch in batches:
        rows, texts = [], texts_of(batch.column("text"))
        for doc_id, row, own, text in zip(
            batch.column("doc_id").to_pylist(), batch.column("row").to_pylist(), batch.column("runs").to_pylist(), texts, strict=True
        ):
            raw = text.encode()
            rows += [(doc_id, row, r["start"], r["anchor_at"], r["anchor"], raw[r["start"] : r["end"]]) for r in own]
        if rows:
            names = ["doc_id", "row", "start", "anchor_at", "anchor", "bytes"]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names)


def _spans(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(row), pa.array(start), pa.array(end)], ["row", "start", "end"])


def decide(table: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """Spans of the windows in some undecided runs that an earlier one equals.

    Steps of a few windows come first; those that differ only in part are merged.
    """
    doc, row, start = (table.column(n).to_numpy() for n in ("doc_id", "row", "start"))
    order = np.lexsort((start, row, doc))
    table = table.take(order[_first_of(doc[order], row[order], start[order])])  # of repeated rows one
    doc, row, start, at = (table.column(n).to_numpy() for n in ("doc_id", "row", "start", "anchor_at"))
    strings = table.column("bytes").to_pylist()
    sizes = np.array([len(s) for s in strings])
    base = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"".join(strings), np.uint8)
    # Age of a document among those here; a window's age adds its place.
    order = np.lexsort((row, doc))
    age = np.empty(len(doc), np.int64)
    age[order] = np.cumsum(_first_of(doc[order], row[order])) << 40

    own = np.repeat(np.arange(len(doc)), sizes - length + 1)
    window = np.arange(len(own)) - np.repeat(np.cumsum(sizes - length + 1) - (sizes - length + 1), sizes - length + 1)
    step = (at[own] - start[own] - window) // STEP
    first = np.flatnonzero(_first_of(own, step))
    last = np.append(first[1:], len(own)) - 1
    own, a, b, step = own[first], window[first], window[last] + length, step[first]
    hashes = Hashes(text)
    core = base[own] + at[own] - start[own] - step * STEP
    shared = hashes.of(core, core + length - STEP + 1)
    whole = hashes.of(base[own] + a, base[own] + b)
    order = np.lexsort((age[own] + start[own] + a, whole, b - a, shared))
    own, a, b, shared, whole = (x[order] for x in (own, a, b, shared, whole))
    new_shared, new = _first_of(shared), _first_of(shared, whole, b - a)
    yield _spans(row[own[~new]], start[own[~new]] + a[~new], start[own[~new]] + b[~new])
    group = np.cumsum(new_shared) - 1
    open_ = np.flatnonzero(new & (np.bincount(group, weights=new)[group] > 1))
    if not len(open_):
        return

    own, a, b = own[open_], a[open_], b[open_]
    size = b - a + 1
    starts = np.cumsum(size) - size
    string = np.repeat(np.arange(len(own)), size)
    place = np.arange(size.sum()) - starts[string]
    closed = place == size[string] - 1
    source = np.where(closed, 0, base[own][string] + a[string] + place)
    merged = np.where(closed, 0, text[source].astype(np.uint16) + 1).astype(np.uint16)
    places, block = repeated_strings(merged, starts, length)
    string, place = string[places], place[places]
    full = place + length < size[string]
    string, place, block = string[full], place[full], block[full]
    begin = start[own[string]] + a[string] + place
    order = np.lexsort((age[own[string]] + begin, block))
    again = order[~_first_of(block[order])]
    yield _spans(row[own[string[again]]], begin[again], begin[again] + length)


def _decide(length: int):
    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            anchor = batch.column("anchor").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(anchor)) + 1).tolist(), len(anchor)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                part = batch.slice(a, b - a)
                if size >= MERGED and held[-1].column("anchor")[-1] != part.column("anchor")[0]:
                    yield from decide(pa.Table.from_batches(held), length)
                    held, size = [], 0
                held.append(part)
                size += part.column("bytes").nbytes
        if held:
            yield from decide(pa.Table.from_batches(held), length)

    return groups


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts with the key of their row. All joins start from these columns, so that Spark shuffles the texts once."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), row_key().alias("row"), "text")


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Spans (row, start, end in bytes) that cover all bytes to remove; they may overlap."""
    texts, age = _keyed(docs), F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id")
    found = stored(texts.select(age, "row", "text").mapInArrow(_find_runs(length), _RUNS), "runs")
    place = F.struct("doc_id", "row", "start")
    equal = Window.partitionBy("anchor", "content").orderBy("doc_id", "row", "start")
    every = Window.partitionBy("anchor")
    compared = stored(
        found.where(~F.col("again"))
        .withColumn("again", F.first(place).over(equal) != place)
        .withColumn("varied", F.min("content").over(every) != F.max("content").over(every))
        .where(F.col("again") | F.col("varied")),
        "compared",
        drop_shuffles=True,
    )
    undecided = (
        compared.where(~F.col("again"))
        .groupBy("row")
        .agg(F.collect_set(F.struct("start", "end", "anchor_at", "anchor")).alias("runs"))
    )
    strings = texts.join(undecided, "row").select(age, "row", "text", "runs").mapInArrow(
        _cut_out, "doc_id bigint, row bigint, start bigint, anchor_at bigint, anchor bigint, bytes binary"
    )
    partly = strings.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_decide(length), _SPANS)
    whole = [d.where("again").select("row", "start", "end") for d in (found, compared)]
    return whole[0].unionByName(whole[1]).unionByName(partly)


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        spans_of = batch.column("spans").to_pylist()
        for doc_id, text, spans in zip(batch.column("doc_id").to_pylist(), texts_of(batch.column("text")), spans_of, strict=True):
            raw, kept, end, count = text.encode(), [], 0, 0
            for s in sorted((s["start"], s["end"]) for s in spans or ()):
                if s[0] > end or not count:
                    count += 1
                    kept.append(raw[end : s[0]])
                end = max(end, s[1])
            kept.append(raw[end:])
            left = b"".join(kept)
            rows.append((doc_id, len(raw), len(raw) - len(left), count, left))
        types = [pa.int64()] * 4 + [pa.binary()]
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Each document without the bytes of strings of `length` bytes that occur earlier.

    Earlier means in a document with a smaller doc_id or further ahead in the same one; strings
    never cross documents and are judged on the texts as given. Returns doc_id, n_bytes, n_removed,
    n_spans (unbroken removed stretches) and kept (the bytes left, joined). A null text is empty, a
    null doc_id the smallest; rows with equal id and text are one document and treated alike.
    """
    spans = (
        repeated_spans(docs, length)
        .groupBy("row")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    return _keyed(docs).join(spans, "row", "left").mapInArrow(
        _removed, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )
