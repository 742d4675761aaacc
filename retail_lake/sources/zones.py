"""Scans and sinks of the raw, silver and gold zones.

Writes report their row count through an Observation taken during the write itself, so a table is
written with one Spark action and never counted in a second pass.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_lake.settings import ZONES


def raw_table_path(raw_dir: str, table: str) -> str:
    """Location of a raw table inside a raw-zone folder (one Parquet file or folder per table)."""
    return f"{raw_dir.rstrip('/')}/{table}.parquet"


def scan_raw(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """Read a whole raw table."""
    return spark.read.parquet(raw_table_path(raw_dir, table))


def ingestion_range(start: dt.date | None, end: dt.date | None) -> Column:
    """Predicate on _ingestion_date for an inclusive range; a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("_ingestion_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("_ingestion_date") <= F.lit(end))
    return cond


def scan_raw_range(
    spark: SparkSession, path: str, start: dt.date | None, end: dt.date | None
) -> DataFrame:
    """Read a raw table restricted to landing days in [start, end].

    On a table partitioned by _ingestion_date the predicate becomes a partition filter, so only
    the folders in range are listed and read; on a single file it is pushed to the Parquet reader.
    """
    df = spark.read.parquet(path)
    if start is None and end is None:
        return df
    return df.where(ingestion_range(start, end))


def read_optional(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """Load a table, or None when its path does not exist. Any other failure propagates:
    a corrupt or unreadable table is an error, never an absent input."""
    if not path_exists(spark, path):
        return None
    return spark.read.format(fmt).load(current_snapshot(spark, path))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def read_table(
    spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Read a table written by write_table; with a schema, columns come back in its order and types."""
    if schema is None:
        return spark.read.format(fmt).load(path)
    df = spark.read.format(fmt).schema(schema).load(path)
    return df.select(*[F.col(f.name) for f in schema.fields])


def write_table(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] | list[str] = (),
    *,
    mode: str = "overwrite",
    fmt: str = "parquet",
    rebalance: bool = False,
    dynamic: bool = False,
) -> int:
    """Write a table with one action and return the number of rows written.

    rebalance asks AQE to even out output files per partition value (skewed values are split,
    small ones merged) instead of hash-repartitioning on the partition column, which would put all
    rows of one date into one task. dynamic replaces only the partitions present in df.
    An empty result is written unpartitioned so the table stays readable with its schema.
    """
    obs = Observation(f"write-{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if rebalance and partition_by:
        observed = observed.hint("rebalance", *partition_by)
    writer = observed.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    # Said outright either way: a session set to dynamic would else keep partitions that df lacks.
    writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    writer.save(path)
    rows = observed_rows(obs) or 0
    if rows == 0 and partition_by and mode == "overwrite" and not dynamic:
        df.limit(0).coalesce(1).write.format(fmt).mode("overwrite").save(path)
    return rows


def observed_rows(obs: Observation) -> int | None:
    """Rows seen by an observation, or None where Spark cut it out of the plan.

    Spark does that above and below a step that it knows to give no rows, before or while it runs.
    The observation then holds a row without a schema, which can't be turned into values.
    """
    try:
        return int(obs.get["rows"])
    except Py4JJavaError as error:
        if error.java_exception.getClass().getName() == "java.lang.AssertionError":
            return None
        raise


def write_raw(df: DataFrame, path: str, *, replace_days: bool = True) -> int:
    """Land rows in a raw table partitioned by _ingestion_date and _source_system.

    With replace_days, a rerun replaces only the (day, source) partitions present in df and leaves
    every other partition untouched; otherwise rows are appended.
    """
    zone = ZONES["raw"]
    if replace_days:
        return write_table(df, path, zone.partition_by, mode="overwrite", dynamic=True, rebalance=True)
    return write_table(df, path, zone.partition_by, mode="append", rebalance=True)


_READY = ".ready"


def write_silver(df: DataFrame, path: str) -> int:
    """Replace a silver table, partitioned by _processing_date.

    Each write makes a folder of its own under path. An empty file beside it, made last, says that
    it is whole; readers take the newest such folder (see current_snapshot). So they see the old
    table until the new one is complete, also when a write fails midway, and a table can be built
    from itself. Older folders are left to the storage's lifecycle rules.

    A silver snapshot has a single processing date, so the rows keep the partitioning of the
    deduplication shuffle instead of being hash-repartitioned onto one task.
    """
    zone = ZONES["silver"]
    snapshot = f"{path.rstrip('/')}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    rows = write_table(df, snapshot, zone.partition_by, mode="errorifexists", fmt=zone.format)
    if not rows:
        write_table(df.limit(0), snapshot, fmt=zone.format)
    fs, marker = hadoop_fs(df.sparkSession, snapshot + _READY)
    fs.create(marker, False).close()
    return rows


def current_snapshot(spark: SparkSession, path: str) -> str:
    """Folder of the newest whole snapshot of a table; the path itself if it isn't kept in snapshots."""
    fs, hpath = hadoop_fs(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    ready = max((n for n in names if n.endswith(_READY)), default=None)
    return f"{path.rstrip('/')}/{ready.removesuffix(_READY)}" if ready else path


def write_gold(df: DataFrame, path: str, partition_by: tuple[str, ...] | None = None) -> int:
    """Replace a gold table, partitioned by report_date, with balanced files per date."""
    zone = ZONES["gold"]
    parts = zone.partition_by if partition_by is None else partition_by
    return write_table(df, path, parts, mode="overwrite", fmt=zone.format, rebalance=bool(parts))


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem serving a path, for listing and deleting whole partition folders."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


class Stage:
    """Intermediate tables of an iterative job, written to the shared checkpoint folder.

    Writing a round's result and reading it back cuts the lineage (a lost executor recomputes one
    round, not all of them) and gives the optimizer the real size of the data, which keeps plan
    statistics from compounding over many rounds of joins. The folder is created by this object
    and removed by close().
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = f"{root.rstrip('/')}/stage-{uuid.uuid4().hex}"
        self.count = 0

    def put(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.root}/{self.count:05d}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def close(self) -> None:
        fs, hpath = hadoop_fs(self.spark, self.root)
        if fs.exists(hpath):
            fs.delete(hpath, True)

    def __enter__(self) -> "Stage":
        return self

    def __exit__(self, *exc) -> None:
        self.close()
