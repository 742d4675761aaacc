"""Secrets in texts, told from examples by who uses them.

Known forms of credentials are found by patterns. How many documents and owners carry each value
is then counted over the whole corpus: a value that many owners have was copied from a manual, one
that stays with an owner looks live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_lake.llm.common import row_key

# A private key in text form: header fields if it has any, then its whole body. Keys also stand in
# quoted strings, with line feeds written as \n, or on one line. The first line can be the same in
# all keys of a type, so the value is the body up to the END line; of a key that was cut off, it is
# all lines that follow. Possessive repeats keep the search linear.
_BREAK = "(?:\\s|\\\\[nr])"
_END = "-----END [A-Z ]*PRIVATE KEY-----"
_KEY = (
    f"-----BEGIN [A-Z ]*PRIVATE KEY-----((?:{_BREAK}*+[A-Za-z]+-[A-Za-z]+:\\x20?[^\\s\\\\]++)*+"
    f"(?:[A-Za-z0-9+/=\\s\\\\]++(?={_END})|(?:{_BREAK}*+[A-Za-z0-9+/=]{{16,}}+)++))(?:{_END})?"
)

# Kind, pattern, group that holds the value, least characters of the value. These are always
# reported. A length in the pattern gives the same matches as a check afterwards where the pattern
# can't start anew inside a run that was too short.
BASE = [
    (
        "assign",
        "(?i)(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", "[0-9a-f]{32,}", 0, 32),
]
# Reported only if the value looks live: prefixed service tokens, signed web tokens, passwords in
# addresses, private keys. A signed token starts where no character of one stands before it, and
# possessive repeats never go back, so long texts of token characters are searched in one go.
MORE = [
    ("service", "\\b(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza|npm_)[A-Za-z0-9_-]{16,}", 0, 20),
    ("signed", "(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\\.eyJ[A-Za-z0-9_-]++\\.[A-Za-z0-9_-]++", 0, 40),
    ("address", "://[^\\s/:@]++:([^\\s/:@]++)@", 1, 6),
    ("private", _KEY, 1, 16),
]
#: A value with more owners than this is an example.
MOST_OWNERS = 2


def _matches(pattern: str, group: int, least: int) -> Column:
    """Matches of a pattern, left to right, each with the number of characters since the last one.

    Splitting a text at the pattern gives what lies between its matches.
    """
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all("text", F.lit(pattern), F.lit(group)) if group else found
    if pattern == _KEY:  # the same key with other line breaks has the same value
        values = F.transform(values, lambda v: F.regexp_replace(v, _BREAK, ""))
    zipped = F.arrays_zip(found.alias("found"), F.split("text", pattern).alias("gap"), values.alias("value"))
    return F.when(
        F.col("text").rlike(pattern),
        F.transform(
            F.filter(zipped, lambda x: x["found"].isNotNull()),
            lambda x: F.struct(
                F.length(x["gap"]).alias("gap"),
                F.length(x["found"]).alias("length"),
                F.when(F.length(x["value"]) >= least, F.xxhash64(x["value"])).alias("value"),
            ),
        ),
    )


def candidates(docs: DataFrame, owner: str) -> DataFrame:
    """All matches as (row, owner, kind, start, end, value): places in code points, values hashed."""
    kinds = F.array(
        *(
            F.struct(F.lit(i).alias("kind"), _matches(pattern, group, least).alias("matches"))
            for i, (_, pattern, group, least) in enumerate([*BASE, *MORE])
        )
    )
    found = docs.select(
        row_key().alias("row"),
        F.col(owner).alias("owner"),
        F.monotonically_increasing_id().alias("id"),
        F.filter(kinds, lambda k: k["matches"].isNotNull()).alias("kinds"),
    ).where(F.size("kinds") > 0)
    matches = found.select("row", "owner", "id", F.inline("kinds")).select(
        "row", "owner", "id", "kind", F.posexplode("matches").alias("at", "match")
    )
    so_far = Window.partitionBy("id", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("match.gap") + F.col("match.length")).over(so_far)
    return (
        matches.select("row", "owner", "kind", "match", end.alias("end"))
        .where(F.col("match.value").isNotNull())
        .select("row", "owner", "kind", (F.col("end") - F.col("match.length")).alias("start"), "end", "match.value")
    )


def find_secrets(docs: DataFrame, owner: str = "source", most_owners: int = MOST_OWNERS) -> DataFrame:
    """The secrets of each document that has any.

    Returns row (the key of the document's id and text) and secrets: an array, by start and kind,
    of structs with start, place (of the kind in the list of kinds), kind, end, documents and
    owners (how many carry the value) and live (at most `most_owners` owners). Base kinds are
    always listed, the others only if live. A null text has none, a null owner counts as one owner.
    """
    found = candidates(docs, owner)
    spread = (
        found.select("value", "owner", "row")
        .distinct()
        .groupBy("value", "owner")
        .agg(F.count(F.lit(1)).alias("documents"))
        .groupBy("value")
        .agg(F.sum("documents").alias("documents"), F.count(F.lit(1)).alias("owners"))
    )
    names = F.array(*(F.lit(kind) for kind, *_ in [*BASE, *MORE]))
    live = F.col("owners") <= most_owners
    secret = F.struct(
        "start", F.col("kind").alias("place"), names[F.col("kind")].alias("kind"), "end", "documents", "owners", live.alias("live")
    )
    return (
        found.join(spread, "value")
        .where((F.col("kind") < len(BASE)) | live)
        .groupBy("row")
        .agg(F.array_sort(F.collect_set(secret)).alias("secrets"))
    )
