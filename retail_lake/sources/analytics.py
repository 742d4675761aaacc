"""Analytics platform feeds: request presets per platform and endpoint, fetched and landed raw.

Each feed is a set of page chains, one per date slice of the requested range, so a long backfill
splits into independent chains that the paged fetcher spreads over tasks within the platform's
request budget. The request list is built with Spark (a sequence of slice starts, exploded), the
pages are fetched by sources.http and landed once under raw/analytics/<platform>/<endpoint>.
Feeds are off unless listed in ActiveSources.analytics.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.settings import ANALYTICS_PLATFORMS
from retail_lake.sources import http


def feed_params(platform: str) -> str:
    """Query parameters every request of a platform's feed carries (dimensions and metrics)."""
    spec = ANALYTICS_PLATFORMS[platform]
    parts = []
    if spec.default_dimensions:
        parts.append("dimensions=" + ",".join(spec.default_dimensions))
    if spec.default_metrics:
        parts.append("metrics=" + ",".join(spec.default_metrics))
    return "&".join(parts)


def report_requests(
    spark: SparkSession,
    platform: str,
    endpoint: str,
    base_url: str,
    start: dt.date,
    end: dt.date,
    slice_days: int = 1,
) -> DataFrame:
    """One request per date slice of [start, end]: platform, endpoint, start_url, params."""
    if platform not in ANALYTICS_PLATFORMS:
        raise ValueError(f"unknown analytics platform {platform!r}")
    if endpoint not in ANALYTICS_PLATFORMS[platform].endpoints:
        raise ValueError(f"{platform} has no {endpoint!r} feed; it has {ANALYTICS_PLATFORMS[platform].endpoints}")
    if slice_days < 1 or end < start:
        raise ValueError("need slice_days >= 1 and start <= end")
    starts = F.sequence(F.lit(start), F.lit(end), F.expr(f"INTERVAL {slice_days} DAYS"))
    slices = spark.range(1).select(F.explode(starts).alias("slice_start")).withColumn(
        "slice_end", F.least(F.date_add("slice_start", slice_days - 1), F.lit(end))
    )
    url = F.concat(
        F.lit(f"{base_url.rstrip('/')}/{endpoint}?start_date="),
        F.date_format("slice_start", "yyyy-MM-dd"),
        F.lit("&end_date="),
        F.date_format("slice_end", "yyyy-MM-dd"),
    )
    params = feed_params(platform)
    return slices.select(
        F.lit(platform).alias("platform"),
        F.lit(endpoint).alias("endpoint"),
        url.alias("start_url"),
        (F.lit(params) if params else F.lit(None).cast("string")).alias("params"),
    )


def extract_feed(
    spark: SparkSession,
    platform: str,
    endpoint: str,
    base_url: str,
    start: dt.date,
    end: dt.date,
    raw_root: str,
    as_of: dt.datetime,
    transport_factory: Callable[[], http.Transport] = http.urllib_transport,
    policy: http.FetchPolicy = http.FetchPolicy(),
    slice_days: int = 1,
) -> int:
    """Fetch one feed over a date range and land its pages; returns the pages landed."""
    requests = report_requests(spark, platform, endpoint, base_url, start, end, slice_days)
    pages = http.fetch_pages(requests, transport_factory, policy)
    path = f"{raw_root.rstrip('/')}/{ANALYTICS_PLATFORMS[platform].landing_path}/{endpoint}"
    return http.land_pages(pages, path, as_of)
