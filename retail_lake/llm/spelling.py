"""Groups spelling variants: words one edit apart, of which one is much more frequent.

Words are paths in two tries, one read forwards and one backwards. The node where a word's first i
characters end and the node where its last characters end say together what is left when the
character between them is skipped. Two words that agree in such a pair of nodes differ in that one
character; a word that has the pair without skipping anything lacks the character. So neighbours are
found by equal pairs of two numbers, and each is found once.

A node's number is worked out from its parent's number and the letter that leads to it, so all tasks
number the nodes alike and the tries are never built. Pairs have 122 bits.

Words that share a pair differ in one letter, so there are no more of them than the alphabet has
letters, however many words there are. Neighbours are counted and compared within such groups; pairs
of words are never written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lake.llm.common import batches, stored

_PRIME = (1 << 61) - 1
_FORWARD, _BACKWARD = 0x1D3F_5A7B_9C2E_4F61, 0x0B5C_3E92_7F14_A8D3

# What a pair of nodes leaves out of a word: nothing, or a character. Taking a character out of a run
# of equal ones gives the same word at every place of the run, so only the last place counts for that.
_NOTHING, _SKIPPED, _SKIPPED_LAST = 0, 1, 2

PLACES = pa.schema([("prefix", pa.int64()), ("suffix", pa.int64()), ("place", pa.int64())])


def nodes(letters: str, factor: int) -> list[int]:
    """Numbers of the trie nodes on the way through a word, the root first."""
    node = 1
    path = [node]
    for c in letters:
        node = (node * factor + ord(c)) % _PRIME
        path.append(node)
    return path


def places(word: str) -> Iterator[tuple[int, int, int]]:
    """Pairs of a prefix node and a suffix node of a word, with what they leave out."""
    prefixes, suffixes = nodes(word, _FORWARD), nodes(word[::-1], _BACKWARD)[::-1]
    yield prefixes[-1], suffixes[-1], _NOTHING
    for i, c in enumerate(word):
        yield prefixes[i], suffixes[i], _NOTHING
        yield prefixes[i], suffixes[i + 1], _SKIPPED if word[i + 1 : i + 2] == c else _SKIPPED_LAST


def _places(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = (
        (prefix, suffix, rank << 2 | left_out)
        for batch in rows
        for rank, word in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
        for prefix, suffix, left_out in places(word)
    )
    return batches(found, PLACES, 50_000)


def neighbours(words: DataFrame) -> DataFrame:
    """For each word (rank, word) with neighbours: rank, n_near and the least rank of a neighbour."""
    groups = (
        words.select("rank", "word")
        .mapInArrow(_places, "prefix bigint, suffix bigint, place bigint")
        .groupBy("prefix", "suffix")
        .agg(F.array_sort(F.collect_list("place")).alias("places"))
        .where(F.size("places") > 1)
    )

    def having(test) -> F.Column:
        return F.transform(F.filter("places", lambda p: test(p % 4)), lambda p: F.shiftright(p, 2))

    groups = groups.select(
        F.get(having(lambda kind: kind == _NOTHING), F.lit(0)).alias("whole"),
        having(lambda kind: kind != _NOTHING).alias("skipped"),
        having(lambda kind: kind == _SKIPPED_LAST).alias("last"),
    )
    # Words that differ in the skipped character: the first is nearest to all others, the second to it.
    first, second = F.get("skipped", F.lit(0)), F.get("skipped", F.lit(1))
    replaced = F.transform(
        "skipped",
        lambda r: F.struct(
            r.alias("rank"), (F.size("skipped") - 1).cast("bigint").alias("n"), F.when(r == first, second).otherwise(first).alias("near")
        ),
    )
    longer = F.transform("last", lambda r: F.struct(r.alias("rank"), F.lit(1).cast("bigint").alias("n"), F.col("whole").alias("near")))
    shorter = F.array(F.struct(F.col("whole").alias("rank"), F.size("last").cast("bigint").alias("n"), F.get("last", F.lit(0)).alias("near")))
    links = groups.select(
        F.explode(F.concat(replaced, F.when(F.col("whole").isNotNull(), F.concat(longer, shorter)).otherwise(F.array()))).alias("link")
    )
    return (
        links.where(F.col("link.n") > 0)
        .groupBy("link.rank")
        .agg(F.sum("link.n").alias("n_near"), F.min("link.near").alias("near"))
    )


def group_variants(
    occurrences: DataFrame, word: str = "word", least_chars: int = 7, least_count: int = 2, ratio: int = 10
) -> DataFrame:
    """The more frequent spelling of each word, from one row for each occurrence of a word.

    Words of at least `least_chars` characters that occur `least_count` times or more are compared.
    Returns word, form (its most frequent neighbour, if at least `ratio` times as frequent; of
    equally frequent ones the first by code points), root (where forms of forms lead; the word
    itself if it has none), n, n_near (neighbours) and form_n. Nulls are left out, also very long
    words are compared whole, other columns are ignored, and an empty table gives no rows.
    """
    counted = (
        occurrences.select(F.col(word).alias("word"))
        .where(F.length("word") >= least_chars)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= least_count)
    )
    # Ranks rise from frequent to rare words, so the best of several neighbours has the least rank.
    order = [F.col("n").desc(), F.col("word")]
    ranked = counted.repartitionByRange(*order).sortWithinPartitions(*order)
    words = stored(ranked.withColumn("rank", F.monotonically_increasing_id()), "words")
    near = words.select(F.col("rank").alias("near"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    found = neighbours(words).join(near, "near")
    linked = words.join(found, "rank", "left")
    frequent = F.col("form_n") >= ratio * F.col("n")
    linked = stored(
        linked.select(
            "word",
            F.when(frequent, F.col("form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, F.col("form_n")).alias("form_n"),
        ),
        "forms",
    )
    return linked.join(_roots(linked, ratio), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(linked: DataFrame, ratio: int) -> DataFrame:
    """Where the forms of words with a form lead. Each round doubles the steps taken.

    Frequencies rise by the ratio at each step, which bounds the number of steps.
    """
    steps = linked.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    most = linked.agg(F.max("n")).first()[0] or 1
    longest = math.log(most) / math.log(ratio) if ratio > 1 else most
    for _ in range(math.ceil(math.log2(max(longest, 1)))):
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = stored(steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return steps
