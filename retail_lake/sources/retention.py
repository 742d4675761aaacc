"""Retention of partitioned raw tables: which landing-day partitions expired, and the kept view.

The library never removes folders it did not create in the same run. Of tables in general, expired
partitions are listed (for the storage's own lifecycle rules or an operator to remove) and readers
get the kept view: a partition filter on _ingestion_date, under which expired folders are not even
listed. A LandedTable, whose folder a run made itself, can also delete them. Kept data is never
rewritten.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.operators.retention import retention_cutoff
from retail_lake.sources.zones import hadoop_fs, write_raw

DAY_PARTITION = "_ingestion_date"


def landing_day_folders(spark: SparkSession, path: str) -> list[tuple[dt.date, str]]:
    """(day, folder) for every _ingestion_date=YYYY-MM-DD folder of a table (a directory listing)."""
    fs, hpath = hadoop_fs(spark, path)
    out = []
    if not fs.exists(hpath):
        return out
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{DAY_PARTITION}="):
            value = name.split("=", 1)[1]
            try:
                out.append((dt.date.fromisoformat(value), status.getPath().toString()))
            except ValueError:
                continue
    return sorted(out)


def expired_partitions(spark: SparkSession, path: str, as_of: dt.datetime, days: int) -> list[str]:
    """Folders of landing days before the cutoff (UTC date of as_of minus days); -1 keeps all."""
    cutoff = retention_cutoff(as_of, days)
    if cutoff is None:
        return []
    return [folder for day, folder in landing_day_folders(spark, path) if day < cutoff]


def retained(spark: SparkSession, path: str, as_of: dt.datetime, days: int) -> DataFrame:
    """The table as retention leaves it: rows landed on or after the cutoff, read by partition
    pruning so expired folders are skipped without being opened."""
    df = spark.read.parquet(path)
    cutoff = retention_cutoff(as_of, days)
    if cutoff is None:
        return df
    return df.where(F.col(DAY_PARTITION) >= F.lit(cutoff))


class LandedTable:
    """A raw table in a new folder under root, landed day by day and trimmed within one run."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"

    def land(self, df: DataFrame) -> int:
        """Write rows, replacing the landing days and sources among them."""
        return write_raw(df, self.path)

    def delete_expired(self, as_of: dt.datetime, days: int) -> int:
        """Delete the partitions of landing days before the cutoff, whole; returns how many days went."""
        expired = expired_partitions(self.spark, self.path, as_of, days)
        for folder in expired:
            fs, hpath = hadoop_fs(self.spark, folder)
            fs.delete(hpath, True)
        return len(expired)
