"""Document quality by text statistics and by how often its lines occur across a host.

Menus, notices and licence lines recur in many documents of a host. Lines above a limit are taken
out, and a document of which too little is left is rejected. Copies of a document don't make its
lines frequent: rows of a host with the same text count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lake.llm.common import free_name, row_key, stored, texts_of
from retail_lake.llm.line_dedup import lines_of

#: A line is frequent in a host if so many distinct documents have it, and so large a share of all.
LEAST_DOCS, LEAST_SHARE = 20, 0.01
#: A document keeps at least this share of its words when frequent lines are taken out.
LEAST_LEFT = 0.5

_WHITE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_LINE = pa.struct([("at", pa.int32()), ("line", pa.int64()), ("words", pa.int32())])
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SCHEMA = (
    "row bigint, doc_id bigint, host string, content bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, lines array<struct<at:int,line:bigint,words:int>>"
)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three which the text has more than once."""
    if len(words) < 4:
        return 0
    codes: dict[bytes, int] = {}
    ids = np.array([codes.setdefault(w, len(codes)) for w in words], np.int64)
    _, pairs = np.unique(ids[:-1] * len(codes) + ids[1:], return_inverse=True)
    _, window, count = np.unique(pairs[:-1] * len(codes) + ids[2:], return_inverse=True, return_counts=True)
    again = count[window] > 1
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i : i + len(again)] |= again
    return int(covered.sum())


def measure(text: str) -> tuple[list[int], list[dict]]:
    """The counts of a text and its lines that have words."""
    raw = text.encode()
    words = raw.split()
    seen: set[bytes] = set()
    repeats, lines = 0, []
    for at, line in enumerate(raw.split(b"\n")):
        if own := line.lower().split():
            repeats += line in seen
            seen.add(line)
            hashed = xxhash.xxh64_intdigest(b" ".join(own)) - 2**63
            lines.append({"at": at, "line": hashed, "words": len(own)})
    n_chars = len(text) - (len(raw) - len(raw.translate(None, _WHITE)))
    n_symbols = len(raw) - len(raw.translate(None, _SYMBOLS))
    return [len(words), n_chars, n_symbols, repeats, repeated_words(words)], lines


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [measure(t) for t in texts_of(batch.column(4))]
        counts = [pa.array([f[0][i] for f in found], pa.int64()) for i in range(len(_COUNTS))]
        lines = pa.array([f[1] for f in found], pa.list_(_LINE))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:4], *counts, lines], ["row", "doc_id", "host", "content", *_COUNTS, "lines"]
        )


def judge(docs: DataFrame, host: str = "source", least_docs: int = LEAST_DOCS, least_share: float = LEAST_SHARE) -> DataFrame:
    """Counts and verdict of each document row.

    Returns row (the key of id and text), doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (under 50 words, or over half of them in repeated windows),
    frequent (places of the lines taken out, or null), n_left (words left without them) and kept.
    A null text has no words and fails; a null host is a host of its own. Other columns are ignored.
    """
    measured = stored(
        docs.select(
            row_key().alias("row"),
            F.col("doc_id").cast("bigint"),
            F.coalesce(host, F.lit("")).alias("host"),
            F.xxhash64(F.coalesce("text", F.lit(""))).alias("content"),
            "text",
        ).mapInArrow(_measured, _SCHEMA),
        "quality",
    )
    lines = measured.select("row", "host", "content", F.inline("lines"))
    limits = (
        measured.select("host", "content")
        .distinct()
        .groupBy("host")
        .agg(F.greatest(F.lit(float(least_docs)), least_share * F.count(F.lit(1))).alias("limit"))
    )
    frequent = (
        lines.select("host", "line", "content")
        .distinct()
        .groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= least_docs)
        .join(limits, "host")
        .where(F.col("n") >= F.col("limit"))
        .select("host", "line")
    )
    removed = (
        lines.join(frequent, ["host", "line"])
        .groupBy("row")
        .agg(F.collect_set(F.struct("at", "words")).alias("frequent"))
        .select("row", "frequent.at", F.aggregate("frequent.words", F.lit(0), lambda a, b: a + b).alias("n"))
    )
    left = F.col("n_words") - F.coalesce("n", F.lit(0))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.join(removed, "row", "left").select(
        "row",
        "doc_id",
        *_COUNTS,
        failed.alias("base_failed"),
        F.col("at").alias("frequent"),
        left.alias("n_left"),
        (~failed & (left >= LEAST_LEFT * F.col("n_words"))).alias("kept"),
    )


def keep_good(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass, without their frequent lines. All columns are kept."""
    key, frequent = free_name(docs, "row_key"), free_name(docs, "row_frequent")
    good = (
        judge(docs, host)
        .where("kept")
        .groupBy("row")
        .agg(F.first("frequent").alias("frequent"))
        .withColumnsRenamed({"row": key, "frequent": frequent})
    )
    rest = F.array_join(F.filter(lines_of(), lambda _, i: ~F.array_contains(frequent, i)), "\n")
    return (
        docs.withColumn(key, row_key())
        .join(good, key)
        .withColumn("text", F.when(F.col(frequent).isNull(), F.col("text")).otherwise(rest))
        .select(*docs.columns)
    )
