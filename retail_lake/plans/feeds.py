"""Silver tables of the analytics feeds, and their comparison with the lake's own sessions."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lake.functions.columns import null_of
from retail_lake.operators.clean import stamp_processing, trim_strings
from retail_lake.plans.gold import MONEY_TOTAL, fact_sessions
from retail_lake.settings import ANALYTICS_PLATFORMS
from retail_lake.sources.api import decode_api_records
from retail_lake.sources.feeds import FEED_COLUMNS, FIELDS, feed_records, latest_records
from retail_lake.sources.zones import Stage, current_snapshot, read_table, write_silver, write_table

LINEAGE = ("_ingestion_date", "_processing_date", "_processing_timestamp")


def feed_table(platform: str, endpoint: str) -> str:
    return f"{platform}_{endpoint}"


def write_feeds(pages: DataFrame, silver_base: str, rejects_path: str, as_of: dt.datetime, stage: Stage) -> dict[str, int]:
    """Replace the silver table of each platform and endpoint with the latest records of its pages.

    A table has the columns of its own feed. Pages that can't be decoded go to rejects_path with
    their page_id and the reason. Returns the rows written to each table.
    """
    write_table(decode_api_records(pages)[1], rejects_path)
    latest = stage.put(stamp_processing(latest_records(trim_strings(feed_records(pages))), as_of))
    written = {}
    for platform, spec in ANALYTICS_PLATFORMS.items():
        for endpoint in spec.endpoints:
            own = latest.where((F.col("_source_system") == platform) & (F.col("endpoint") == endpoint)).select(
                "page_id", "record_index", "_source_system", "endpoint", *FEED_COLUMNS[endpoint], *LINEAGE
            )
            table = feed_table(platform, endpoint)
            written[table] = write_silver(own, f"{silver_base}/{table}")
    return written


def read_feeds(pages: DataFrame, silver_base: str, tables: list[str]) -> DataFrame:
    """The silver tables of the feeds in one, fields of other feeds null. pages gives the types."""
    spark = pages.sparkSession
    fields = feed_records(pages).schema

    def one(table: str) -> DataFrame:
        df = read_table(spark, current_snapshot(spark, f"{silver_base}/{table}"))
        return df.select(
            "page_id", "record_index", "_source_system", "endpoint",
            *(F.col(c) if c in df.columns else null_of(fields[c].dataType).alias(c) for c in FIELDS),
            *LINEAGE,
        )

    return reduce(DataFrame.unionByName, map(one, tables))


def analytics_reconciliation(pages: DataFrame, sessions: DataFrame, events: DataFrame | None) -> DataFrame:
    """Daily sessions, conversions and revenue as each platform reports them, beside the lake's own.

    Only the last restatement of a reported row counts. Differences are lake minus reported, null
    where a side has nothing to add up.
    """
    reports = latest_records(feed_records(pages.where(F.col("endpoint") == "reports")))
    reported = reports.groupBy(F.col("date").alias("report_date"), F.col("_source_system").alias("platform")).agg(
        F.sum("sessions").alias("reported_sessions"),
        F.sum("conversions").alias("reported_conversions"),
        F.sum("totalRevenue").cast(MONEY_TOTAL).alias("reported_revenue"),
    )
    own = (
        fact_sessions(sessions, events, keep=["_source_system"])
        .where(F.col("session_id").isNotNull())
        .groupBy("report_date", F.col("_source_system").alias("platform"))
        .agg(
            F.count(F.lit(1)).alias("lake_sessions"),
            F.sum("conversions").alias("lake_conversions"),
            F.sum("revenue").cast(MONEY_TOTAL).alias("lake_revenue"),
        )
    )
    # Days and platforms may be null, so both sides are stacked and added up instead of joined.
    both = reported.unionByName(own, allowMissingColumns=True)
    measures = [f"{side}_{what}" for what in ("sessions", "conversions", "revenue") for side in ("reported", "lake")]
    return (
        both.groupBy("report_date", "platform")
        .agg(*(F.max(m).alias(m) for m in measures))
        .withColumn("session_difference", F.col("lake_sessions") - F.col("reported_sessions"))
        .withColumn("revenue_difference", (F.col("lake_revenue") - F.col("reported_revenue")).cast(MONEY_TOTAL))
    )
