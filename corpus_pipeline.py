"""Corpus cleaning from raw documents to packed training sequences.

Each stage takes (spark, docs, data folder), works on all documents that the one before it kept,
and returns them with the columns of the documents table. The last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_lake.llm.common import load, stored
from retail_lake.llm.decontaminate import drop_contaminated
from retail_lake.llm.line_dedup import drop_common_lines
from retail_lake.llm.packing import pack
from retail_lake.llm.quality import keep_good
from retail_lake.llm.queries import tokenizer_file
from retail_lake.llm.simhash import keep_first


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject short, repetitive and boilerplate documents; take frequent lines out of the others."""
    return keep_good(docs)


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave lines that several documents share in one of them."""
    return drop_common_lines(docs).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_first(docs, width=3, radius=2)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that hold benchmark items."""
    return drop_contaminated(docs, load(spark, data_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the token ids of what is left into sequences of 4096."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=2, capacity=4096)


STAGES = [
    ("quality", quality),
    ("line_dedup", lines),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the documents table; each writes its result for the next one to read."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
