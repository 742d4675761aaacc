"""Approximate reports: distinct visitors, order value quantiles and top pages.

All three are single aggregations with mergeable partial states (HyperLogLog++ sketches,
quantile summaries, per-key counts), so they combine map-side and never gather a group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_lake.functions.columns import strip_spaces, utc_date

# Relative standard deviation of the HyperLogLog++ sketch: 0.5% keeps daily counts well within
# a 3% error bound.
VISITOR_RSD = 0.005
# Quantile summary accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_daily_visitors(events: DataFrame, rsd: float = VISITOR_RSD) -> DataFrame:
    """Per UTC event date: exact event rows and estimated distinct non-null visitors."""
    return events.groupBy(utc_date(F.col("event_ts")).alias("report_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("visitor_id", rsd).alias("visitors"),
    )


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per source: non-null order count and approximate p50, p90 and p99 of total_amount."""
    amount = F.col("total_amount").cast("double")
    q = F.percentile_approx(amount, [0.5, 0.9, 0.99], accuracy)
    return (
        orders.where(F.col("total_amount").isNotNull())
        .groupBy(strip_spaces(F.col("source")).alias("source"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select(
            "source",
            "orders",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_top_pages(events: DataFrame, k: int = 20) -> DataFrame:
    """The k most viewed page URLs with view counts and rank (1 = most viewed).

    Views are counted per URL with partial aggregation (exact counts meet any error bound);
    only the top k rows are then ordered, using a per-partition top-k before a single merge.
    Ties are broken by URL so the ranking is deterministic.
    """
    views = events.where(F.lower(strip_spaces(F.col("event_type"))) == "page_view")
    counts = views.groupBy("page_url").agg(F.count(F.lit(1)).alias("views"))
    top = counts.orderBy(F.col("views").desc(), F.col("page_url").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("views").desc(), F.col("page_url").asc_nulls_last())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))
