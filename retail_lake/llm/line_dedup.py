"""Removes lines that many documents share, leaving them in one document.

Lines travel as hashes. Counts are first taken for slices of the documents, so that a line found
everywhere is a few rows when hashes are range-partitioned; sorted by document within each hash,
the first row read names the document that keeps the line. The result is a bitmap of the lines to
keep for each document; texts are only read again when the bitmaps are applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_lake.llm.common import free_name, row_key, stored

#: Slices of the documents in which a line is counted before its counts meet.
SLICES = 32
_WHITE = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: str = "text") -> Column:
    """All lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def _lower(line: Column) -> Column:
    """A-Z in lower case and nothing else: lower() is quick, but also changes other letters."""
    others = line.rlike("[^\\x00-\\x7F\\p{Ll}\\p{P}]")
    return F.when(others, F.translate(line, _UPPER, _LOWER)).otherwise(F.lower(line))


def _keys(docs: DataFrame, least_chars: int) -> DataFrame:
    """For each document row its id, its key and its lines that count as (at, h, g): place and 96-bit hash."""
    stripped = F.transform(lines_of(), lambda x, i: F.struct(i.alias("at"), F.btrim(x, F.lit(_WHITE)).alias("line")))
    long = F.filter(stripped, lambda x: F.length(x["line"]) >= least_chars)

    def hashed(x: Column) -> Column:
        key = _lower(x["line"])
        return F.struct(x["at"].alias("at"), F.xxhash64(key).alias("h"), F.hash(key).alias("g"))

    found = docs.select(F.col("doc_id").alias("doc"), row_key().alias("row"), F.transform(long, hashed).alias("lines"))
    return stored(found, "lines")


def keep_bitmaps(docs: DataFrame, least_chars: int = 20, least_docs: int = 3) -> DataFrame:
    """Bitmaps of the lines to keep, for the documents that lose some.

    A line's key is the line without white space at its ends, A-Z in lower case. Keys of at least
    `least_chars` characters in at least `least_docs` documents lose all their lines except in the
    document with the largest doc_id. Returns row (the key of a document's id and text), n_dropped
    and keep: a map from word number to 64 bits, one for each line; words that keep every line are
    left out. Each row counts as a document, a null doc_id as the smallest; rows that share the
    largest doc_id all keep the line.
    """
    keys = _keys(docs, least_chars)
    lines = keys.select("doc", "row", F.inline("lines"))
    once = F.array_distinct(F.transform("lines", lambda x: F.struct(x["h"].alias("h"), x["g"].alias("g"))))
    counted = (
        keys.select("doc", F.pmod("row", F.lit(SLICES)).alias("slice"), F.inline(once))
        .groupBy("h", "g", "slice")
        .agg(F.count(F.lit(1)).alias("n"), F.max("doc").alias("doc"))
    )
    by_doc = Window.partitionBy("h", "g").orderBy(F.col("doc").desc_nulls_last())
    all_rows = by_doc.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    common = (
        counted.repartitionByRange("h", "g")
        .select("h", "g", "doc", F.row_number().over(by_doc).alias("place"), F.sum("n").over(all_rows).alias("n"))
        .where((F.col("place") == 1) & (F.col("n") >= least_docs))
        .select("h", "g", F.col("doc").alias("keeper"))
    )
    dropped = lines.join(common, ["h", "g"]).where(~F.col("doc").eqNullSafe(F.col("keeper")))
    word, bit = F.floor(F.col("at") / 64).cast("int"), F.expr("shiftleft(1L, at % 64)")
    return (
        dropped.select("row", word.alias("word"), bit.alias("bit"))
        .repartition("row")
        .groupBy("row", "word")
        .agg(F.bit_or("bit").alias("bits"))
        .groupBy("row")
        .agg(
            F.sum(F.bit_count("bits")).alias("n_dropped"),
            F.map_from_entries(F.collect_list(F.struct("word", F.bitwise_not("bits")))).alias("keep"),
        )
    )


def drop_common_lines(docs: DataFrame, least_chars: int = 20, least_docs: int = 3) -> DataFrame:
    """The documents with shared lines taken out of their texts, and n_dropped for each.

    Kept lines are joined by line feeds. A text that loses nothing stays as it is, a null one null.
    All other columns are kept; an own column n_dropped is replaced.
    """
    key, keep = free_name(docs, "row_key"), free_name(docs, "row_keep")
    maps = keep_bitmaps(docs, least_chars, least_docs).withColumnsRenamed({"row": key, "keep": keep})
    kept = F.filter(
        lines_of(),
        lambda _, i: F.getbit(
            F.coalesce(F.try_element_at(F.col(keep), F.floor(i / 64).cast("int")), F.lit(-1).cast("bigint")), i % 64
        )
        == 1,
    )
    own = docs.drop("n_dropped")
    return (
        own.withColumn(key, row_key())
        .join(maps, key, "left")
        .withColumn("text", F.when(F.col(keep).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .select(*own.columns, F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"))
    )
