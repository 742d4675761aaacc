"""Reports over gold and raw tables: reconciliation, product sales, customers, lateness, traffic."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lake.functions.columns import strip_spaces, utc_date
from retail_lake.plans.gold import MONEY_TOTAL, money_sum, normalised_sku


def payment_reconciliation(fact: DataFrame) -> DataFrame:
    """Per report date: orders, order and paid totals, paid/partial/unpaid counts, outstanding.

    The line-level fact is first reduced to one row per order (every line repeats the order's
    fields), then aggregated per date with partial aggregation.
    """
    per_order = fact.select(
        "order_id", "report_date", "total_amount", "paid_amount", "payment_status"
    ).dropDuplicates(["order_id", "report_date", "total_amount", "paid_amount", "payment_status"])
    status = F.col("payment_status")
    daily = per_order.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("total_amount").alias("order_total"),
        F.coalesce(money_sum("paid_amount"), F.lit(0).cast(MONEY_TOTAL)).alias("paid_total"),
        F.count_if(status == "paid").alias("paid_orders"),
        F.count_if(status == "partial").alias("partial_orders"),
        F.count_if(status == "unpaid").alias("unpaid_orders"),
    )
    return daily.withColumn(
        "outstanding", (F.col("order_total") - F.col("paid_total")).cast(MONEY_TOTAL)
    )


def product_sales_daily(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Units, line revenue and distinct orders per date and product category.

    Lines match products on the normalised SKU; unknown SKUs and missing categories are reported
    as '(unknown)' so line revenue is conserved. The product side is one row per SKU; AQE
    broadcasts it when its measured size is small and splits a hot SKU otherwise.
    """
    lines = fact.withColumn("_sku", normalised_sku(F.col("sku")))
    cats = products.select(F.col("sku").alias("_sku"), F.col("category").alias("_category"))
    joined = lines.join(cats, "_sku", "left")
    return joined.groupBy(
        "report_date", F.coalesce(F.col("_category"), F.lit("(unknown)")).alias("category")
    ).agg(
        F.sum("quantity").cast("bigint").alias("units"),
        money_sum("line_amount").alias("line_revenue"),
        F.count_distinct("order_id").alias("orders"),
    )


def customer_order_summary(orders: DataFrame) -> DataFrame:
    """Per customer: current orders, revenue, first and last order time; guests are left out."""
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            money_sum("total_amount").alias("revenue"),
            F.min("order_date").alias("first_order_at"),
            F.max("order_date").alias("last_order_at"),
        )
    )


# Record time of each table whose landing delay is measured.
RECORD_TIME_COLUMNS = {
    "shop_orders": "updated_at",
    "web_sessions": "session_start",
    "web_events": "event_ts",
    "shop_payments": "processed_at",
}


def late_rows_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per table, source and landing delay in days (landing day minus record UTC date)."""
    parts = []
    for name, df in tables.items():
        record = RECORD_TIME_COLUMNS[name]
        parts.append(
            df.select(
                F.lit(name).alias("table_name"),
                "_source_system",
                F.datediff(F.col("_ingestion_date"), utc_date(F.col(record))).cast("int").alias("lag_days"),
            )
        )
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("table_name", "_source_system", "lag_days").agg(
        F.count(F.lit(1)).alias("rows")
    )


def traffic_report(sessions_fact: DataFrame) -> DataFrame:
    """Sessions, users, conversions and revenue by date, source, medium and campaign."""
    return sessions_fact.groupBy(
        "report_date",
        strip_spaces(F.col("utm_source")).alias("utm_source"),
        strip_spaces(F.col("utm_medium")).alias("utm_medium"),
        strip_spaces(F.col("utm_campaign")).alias("utm_campaign"),
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("visitor_id").alias("users"),
        F.sum("conversions").cast("bigint").alias("conversions"),
        money_sum("revenue").alias("revenue"),
    )


# Steps of the shopping funnel, in order, as normalised event types.
FUNNEL_STEPS = ("page_view", "view_item", "add_to_cart", "begin_checkout", "purchase")


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Sessions per day reaching each funnel step, and the share that purchased.

    A session is dated by the UTC date of its first event; it reaches a step when any of its
    events has that type (space-stripped, lower-cased). Two aggregations with map-side partial
    results: per session, then per day, so a very busy session is combined before any shuffle.
    """
    kind = F.lower(strip_spaces(F.col("event_type")))
    per_session = events.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.min("event_ts").alias("first_event_ts"),
        *[F.max((kind == F.lit(step)).cast("int")).alias(step) for step in FUNNEL_STEPS],
    )
    daily = per_session.groupBy(utc_date(F.col("first_event_ts")).alias("report_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.coalesce(F.sum(step), F.lit(0)).cast("bigint").alias(f"{step}_sessions") for step in FUNNEL_STEPS],
    )
    return daily.withColumn("purchase_rate", F.col("purchase_sessions") / F.col("sessions"))


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first current order: for each later month, how
    many of them ordered and what they spent. Guests and orders without a date are left out.

    First months come from a per-customer aggregate joined back to the orders, so a wholesale
    customer holding a large share of orders is split by AQE's skew handling instead of being
    sorted whole in one window task.
    """
    dated = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "customer_id", F.trunc(utc_date(F.col("order_date")), "month").alias("order_month"), "total_amount"
    )
    first = dated.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))
    return (
        dated.join(first, "customer_id")
        .groupBy("cohort_month", "order_month")
        .agg(
            F.count_distinct("customer_id").alias("active_customers"),
            F.count(F.lit(1)).alias("orders"),
            money_sum("total_amount").alias("revenue"),
        )
        .withColumn("months_since_first", F.months_between("order_month", "cohort_month").cast("int"))
        .select("cohort_month", "order_month", "months_since_first", "active_customers", "orders", "revenue")
    )
