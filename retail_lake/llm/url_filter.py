"""URL verdicts: listed rules first, gradient-boosted trees on lexical features for the rest.

The URLs that a rule decides are the labelled examples. The trees learn from them what blocked
addresses look like and judge those that no rule covers.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_lake.llm.common import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SYMBOLS = "abcdefghijklmnopqrstuvwxyz0123456789-._~/%?=&+"

#: Most distinct labelled URLs that the trees learn from: those with the smallest hashes.
EXAMPLES = 10_000
FEATURES = [
    "url_length", "host_length", "path_length", "host_depth", "path_depth", "digits", "entropy", "parameters",
    "hyphens", "secure", "suffix_length", "suffix_share", "suffix_blocked",
]


def host_of(url: Column) -> Column:
    """What follows the first '://' up to '/', '?', '#' or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to '?', '#' or the end; empty without '://'."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits columns host and path, as a struct (rule, verdict), or null.

    A rule such as 'example.org/en/' fits its host, all subdomains, and paths that start like it.
    """
    fitting = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r)):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith(
            "path", F.lit(slash + path)
        )
        fitting.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule:string,verdict:string>")


def _count(text: str, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _lexical(urls: DataFrame) -> DataFrame:
    """Features that a URL has by itself; null URLs count as empty ones."""
    df = urls.withColumn("url", F.translate(F.coalesce("url", F.lit("")), _UPPER, _LOWER))
    n = F.greatest(F.length("url"), F.lit(1))
    shares = [_count("url", c) / n for c in _SYMBOLS]
    entropy = -sum((F.when(s > 0, s * F.log2(s)).otherwise(0.0) for s in shares), F.lit(0.0))
    return df.withColumns(
        {
            "suffix": F.substring_index("host", ".", -1),
            "url_length": F.length("url"),
            "host_length": F.length("host"),
            "path_length": F.length("path"),
            "host_depth": _count("host", "."),
            "path_depth": _count("path", "/"),
            "digits": _count("url", "0123456789") / n,
            "entropy": entropy,
            "parameters": _count("url", "="),
            "hyphens": _count("url", "-_"),
            "secure": F.startswith("url", F.lit("https:")).cast("int"),
            "suffix_length": F.length(F.substring_index("host", ".", -1)),
        }
    )


class UrlModel:
    """Trees fitted to labelled URLs, with the statistics of the suffixes seen in them."""

    def __init__(self, labelled: DataFrame, examples: int = EXAMPLES, trees: int = 20, depth: int = 4):
        """labelled: columns url, host, path and blocked (0 or 1).

        Without examples of both verdicts every URL gets the only one seen, or 'allow'.
        """
        # Only hashes are made distinct over the whole table; URLs are once the last hash is known.
        order = F.xxhash64("url", "blocked")
        smallest = labelled.select(order.alias("h")).distinct().orderBy("h").limit(examples)
        last = smallest.agg(F.max("h")).first()[0]
        chosen = labelled.where(order <= F.lit(last)).select("url", "host", "path", "blocked").distinct()
        sample = stored(_lexical(chosen), "url-examples")
        seen = sample.agg(F.count(F.lit(1)).alias("n"), F.avg("blocked").alias("blocked")).first()
        self.share = float(seen["blocked"] or 0.0)
        # Rare suffixes lean to the overall share, as if ten more examples had been seen.
        self.suffixes = stored(
            sample.groupBy("suffix").agg(
                (F.count(F.lit(1)) / F.lit(float(max(seen["n"], 1)))).alias("suffix_share"),
                ((F.sum("blocked") + 10 * self.share) / (F.count(F.lit(1)) + 10)).alias("suffix_blocked"),
            ),
            "url-suffixes",
        )
        self.model = None
        if 0 < self.share < 1:
            trainer = GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=depth, seed=1)
            self.model = trainer.fit(self._vectors(sample))

    def _vectors(self, lexical: DataFrame) -> DataFrame:
        known = lexical.join(self.suffixes, "suffix", "left").fillna(
            {"suffix_share": 0.0, "suffix_blocked": self.share}
        )
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)

    def verdicts(self, urls: DataFrame) -> DataFrame:
        """urls: columns id, url, host and path. Returns id, host, path and verdict."""
        if self.model is None:
            return urls.select("id", "host", "path", F.lit("block" if self.share == 1 else "allow").alias("verdict"))
        judged = self.model.transform(self._vectors(_lexical(urls)))
        return judged.select(
            "id", "host", "path", F.when(F.col("prediction") == 1, "block").otherwise("allow").alias("verdict")
        )


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]], examples: int = EXAMPLES) -> DataFrame:
    """A verdict for each row of pages (page_id, url): page_id, host, path, rule, verdict.

    rules: (verdict, rule) pairs such as ('allow', 'example.org/en/'); the longest that fits decides
    and is returned, else rule is null and the trees decide. Null and malformed URLs have an empty
    host and path and are judged by the trees too. Other columns are ignored.
    """
    urls = pages.select(
        F.col("page_id").alias("id"), "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")
    ).withColumn("hit", matching_rule(rules))
    ruled = urls.where(F.col("hit").isNotNull())
    model = UrlModel(ruled.withColumn("blocked", (F.col("hit.verdict") == "block").cast("int")), examples)
    decided = ruled.select("id", "host", "path", "hit.rule", "hit.verdict")
    judged = model.verdicts(urls.where(F.col("hit").isNull()).drop("hit"))
    return decided.unionByName(judged.withColumn("rule", F.lit(None).cast("string"))).withColumnRenamed("id", "page_id")
