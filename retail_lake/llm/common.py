"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.session import checkpoint_dir

# White space of the corpus operators: the space and the control characters from tab to return.
SPACES = "\\x20\\x09-\\x0D"
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A whole table of a data folder (one Parquet file or folder per table)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused path in the folder that all executors share."""
    return f"{checkpoint_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, drop_shuffles: bool = False) -> DataFrame:
    """Write rows to the shared folder and read them back.

    What follows starts from files instead of repeating the work above, also after an executor
    is lost. With drop_shuffles, Spark deletes the shuffle files of the write as soon as it ends,
    not when the driver next collects garbage.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    before = spark.conf.get(_CLEANUP)
    try:
        spark.conf.set(_CLEANUP, str(drop_shuffles or before == "true").lower())
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """One long that identifies a document row by its id and text, defined for nulls as well."""
    return F.xxhash64(F.col(doc_id), F.col(text), F.col(doc_id).isNull(), F.col(text).isNull())


def free_name(df: DataFrame, wanted: str) -> str:
    """A column name that the DataFrame doesn't have yet (Spark ignores case in names)."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def texts_of(column: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    """Texts one after another, so that only one is a Python object at a time; null is empty."""
    for value in column:
        yield value.as_py() or ""


def batches(rows: Iterable[tuple], schema: pa.Schema, most: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Arrow batches from a stream of rows; large binary values close a batch early."""
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, bytes))
        if len(held) >= most or size >= 8_000_000:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
    )
