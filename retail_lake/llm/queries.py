"""The corpus operators on whole tables, one function of (spark, data folder) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.llm.common import load, new_folder, row_key
from retail_lake.llm.decontaminate import find_items
from retail_lake.llm.hilbert import assign_shards
from retail_lake.llm.line_dedup import drop_common_lines, lines_of
from retail_lake.llm.packing import pack
from retail_lake.llm.pieces import encode_texts
from retail_lake.llm.quality import judge
from retail_lake.llm.credentials import BASE, find_secrets
from retail_lake.llm.repeats import remove_repeats
from retail_lake.llm.simhash import near_duplicates
from retail_lake.llm.token_shards import read_digests, write_token_shards
from retail_lake.llm.url_filter import filter_urls

#: Host and path prefixes that are allowed or blocked; trees judge all other addresses.
URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by fingerprints of three-word shingles."""
    groups = near_duplicates(load(spark, data_dir, "documents"), width=3, radius=2)
    return groups.select("doc_id", "fingerprint", "component_id")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when strings of 100 bytes that occur earlier are removed."""
    kept = remove_repeats(load(spark, data_dir, "documents"), length=100)
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents as binary shards; per document, what the shards hold."""
    path = new_folder(spark, "tokens")
    write_token_shards(load(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return read_digests(spark, path)


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines each document has, lines it loses because others have them too, and a digest of the rest."""
    docs = load(spark, data_dir, "documents").withColumn("n_lines", F.size(lines_of()).cast("bigint"))
    kept = drop_common_lines(docs, least_chars=20, least_docs=3)
    text = F.coalesce("text", F.lit(""))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode(text, "UTF-8"), 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address may be crawled, by rule or by a model of the ruled ones."""
    return filter_urls(load(spark, data_dir, "pages"), URL_RULES)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to keep."""
    return judge(load(spark, data_dir, "documents")).drop("row", "frequent")


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of equal counts along a Hilbert curve through source, language, size and id."""
    text = F.coalesce("text", F.lit(""))
    docs = load(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = assign_shards(docs, ["source", "lang", "size", "doc_id"], shards=8, tie=["doc_id"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    packed = pack(load(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2, capacity=4096)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item or an edited copy of one."""
    return find_items(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")).drop("row")


def _spans(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of credentials in each document, with the number that look live."""
    docs = load(spark, data_dir, "documents")
    none = F.array().cast("array<struct<start:bigint,place:int,kind:string,end:bigint,documents:bigint,owners:bigint,live:boolean>>")
    found = docs.select("doc_id", row_key().alias("row")).join(find_secrets(docs), "row", "left")
    found = found.withColumn("secrets", F.coalesce("secrets", none))
    base = F.filter("secrets", lambda s: s["place"] < len(BASE))
    counts = [
        F.size(F.filter("secrets", lambda s: s["kind"] == F.lit(kind))).cast("bigint").alias(f"n_{kind}")
        for kind, *_ in BASE
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(F.encode(_spans(base), "UTF-8"), 256).alias("base_sha256"),
        _spans(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("bigint").alias("n_live"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's SentencePiece ids, and a digest of the text they decode to."""
    encoded = encode_texts(load(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
