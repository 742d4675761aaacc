"""SimHash near-duplicates, found by covering locality-sensitive hashing.

Fingerprints within a radius of r bits are found without missing any: each bit position gets a
non-zero vector of r + 1 bits, and each of the 2^(r+1) - 1 non-zero vectors v gives a table whose
mask holds the positions with an odd inner product with v. Up to r positions never span all
r + 1 dimensions, so for some v all of them lie outside the mask, and the pair shares a bucket
(Pagh, "Locality-sensitive Hashing without False Negatives", SODA 2016).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_lake.llm.common import free_name, row_key, stored
from retail_lake.operators.graph import connected_components

BITS = 64
_CHUNK = 100_000  # shingles whose bits are counted at once


def fingerprint(text: str | None, width: int) -> int:
    """SimHash of the word shingles of a text, as a signed 64-bit integer; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < width:
        words, width = [b" ".join(words)], 1
    ones = np.zeros(BITS, np.int64)
    n = len(words) - width + 1
    for a in range(0, n, _CHUNK):
        part = words[a : min(a + _CHUNK, n) + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width)), strict=False))
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(width: int) -> Column:
    @F.pandas_udf("bigint")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([fingerprint(t, width) for t in part], dtype="int64")

    return simhash


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which at least one hides any `radius` positions of a fingerprint."""
    vectors = range(1, 2 ** (radius + 1))
    at = [1 + i % len(vectors) for i in range(BITS)]
    return [sum(1 << i for i in range(BITS) if (at[i] & v).bit_count() % 2) for v in vectors]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def links(found: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join all fingerprints at most `radius` bits apart, for a radius of 1 or 2.

    found: distinct values in column fp. A bucket's fingerprints are not paired with each other:
    two of them are within 2 bits exactly if they have a common neighbour at one bit, or are
    neighbours, so each is sent to its neighbours that differ outside the bucket's mask. At most
    65 fingerprints meet there, whatever the size of the bucket. For a radius of 1 they are only
    linked to the neighbour itself. Another radius is an error.
    """
    if radius not in (1, 2):
        raise ValueError(f"radius must be 1 or 2, not {radius}")
    tables = F.array(
        *(
            F.struct(F.lit(t).alias("table"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("key"))
            for t, m in enumerate(covering_masks(radius))
        )
    )
    keyed = found.select("fp", F.inline(tables))
    shared = keyed.groupBy("table", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    close = keyed.join(shared.select("table", "key"), ["table", "key"]).select("table", "fp")
    flips = F.array(
        *(
            F.array(F.lit(0), *(F.lit(_signed(1 << i)) for i in range(BITS) if not m >> i & 1)).cast("array<bigint>")
            for m in covering_masks(radius)
        )
    )
    sent = close.select(
        "fp", F.explode(F.transform(flips[F.col("table")], lambda x: F.col("fp").bitwiseXOR(x))).alias("near")
    )
    met = sent.groupBy("near").agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1)
    if radius == 1:
        met = met.where(F.array_contains("fps", F.col("near")))
    least = F.array_min("fps") if radius == 2 else F.col("near")
    return met.select(least.alias("a"), F.explode("fps").alias("b")).where("a != b").distinct()


def near_duplicates(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked at `radius` (1 or 2) or fewer bits.

    Returns one row per input row: doc_id, fingerprint (16 hex digits), component_id (the smallest
    doc_id reachable over links) and row (the key of its id and text). Documents without words,
    null texts included, have the fingerprint zero and are linked like any other. Rows with a null
    doc_id take part; a group of nothing else has a null component_id. Other columns are ignored.
    """
    marked = stored(docs.select("doc_id", row_key().alias("row"), fingerprints(width)("text").alias("fp")), "simhash")
    found = marked.groupBy("fp").agg(F.min("doc_id").alias("least"))
    parts = connected_components(links(found.select("fp"), radius))
    roots = found.join(parts.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("component")
    )
    named = roots.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = roots.join(named, "component").select("fp", "component", "component_id")
    return marked.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "component", "row"
    )


def keep_first(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """The documents with only one of each group left: that with the smallest doc_id.

    Nulls count as the largest doc_id; of repeated rows one stays. All columns are kept.
    """
    found = near_duplicates(docs, width, radius)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = found.groupBy("component").agg(F.min(order)["row"].alias("row")).select("row")
    key = free_name(docs, "row_key")
    best = Window.partitionBy(key).orderBy(key)
    place = free_name(docs, "row_place")
    return (
        docs.withColumn(key, row_key())
        .join(first.withColumnRenamed("row", key), key, "left_semi")
        .withColumn(place, F.row_number().over(best))
        .where(F.col(place) == 1)
        .select(*docs.columns)
    )
