"""Incremental silver orders: landing days are added to a stored table without rewriting it.

The table holds versions. Each landing day, or each batch of a stream, is written once as its own
partition with the newest version of each of its orders; writing it again replaces that partition
alone. Reading takes the newest version of each order over all partitions, by the tie rule of the
silver orders table, so adding the days in any order ends at the same table as a full rebuild.
Superseded versions stay until the table is compacted, which is a call of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_lake.plans.silver import SILVER_SPECS, to_silver
from retail_lake.settings import DEFAULT_AS_OF
from retail_lake.sources.zones import write_table

LAYOUT = "_landing"
KEY = "order_id"


def create_table(silver: DataFrame, path: str) -> int:
    """Start a table from silver orders."""
    return write_table(silver.withColumn(LAYOUT, F.lit("start")), path, (LAYOUT,), rebalance=True)


def add_versions(
    spark: SparkSession, path: str, batch: DataFrame, landing: Column | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> int:
    """Clean raw order rows and add the newest of each order, by landing day or under a given name."""
    incoming = to_silver(batch, SILVER_SPECS["silver_orders"], as_of)
    name = F.col("_ingestion_date").cast("string") if landing is None else landing
    return write_table(incoming.withColumn(LAYOUT, name), path, (LAYOUT,), dynamic=True, rebalance=True)


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """All stored versions."""
    return spark.read.parquet(path).drop(LAYOUT)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of each order. Spark drops older ones before the shuffle where it can."""
    versions = read_versions(spark, path)
    newest = Window.partitionBy(KEY).orderBy(
        F.col("updated_at").desc_nulls_last(), F.col("_ingestion_date").desc(), F.col("_raw_filename").desc()
    )
    return versions.withColumn("_place", F.row_number().over(newest)).where("_place = 1").drop("_place")


def compact(spark: SparkSession, path: str, new_path: str) -> int:
    """Write the current orders as a new table, free of superseded versions."""
    return create_table(read_current(spark, path), new_path)


def upsert_days(spark: SparkSession, path: str, raw: DataFrame, start: dt.date, as_of: dt.datetime = DEFAULT_AS_OF) -> int:
    """Add all landing days from `start` on, in one job. A run that stopped can simply be repeated."""
    return add_versions(spark, path, raw.where(F.col("_ingestion_date") >= F.lit(start)), as_of=as_of)
