"""Quality suites: all rules of a zone over its tables, one aggregate scan per table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from retail_lake.operators import quality as q
from retail_lake.settings import DEFAULT_AS_OF, GOLD_METRIC_COLUMNS, RAW_KEYS

RAW_RULES = (
    "check_required_columns",
    "check_not_empty",
    "check_no_null_rows",
    "check_ingestion_recent",
    "check_not_null",
    "check_unique_key",
)
SILVER_RULES = (
    "check_required_columns",
    "check_unique_key",
    "check_trimmed",
    "check_non_negative",
    "check_email_format",
    "check_date_range",
)

# Key of each silver table for the unique-key rule; payments and sessions keep distinct rows only.
SILVER_KEYS = {
    "silver_orders": ("order_id",),
    "silver_customers": ("customer_id",),
    "silver_contacts": ("contact_id",),
    "silver_products": ("product_id",),
    "silver_catalog": ("sku",),
    "silver_events": ("event_id",),
    "silver_ad_spend": ("spend_date", "platform", "campaign"),
}


def raw_metrics(
    table: str, df: DataFrame, rules: Sequence[str], as_of: dt.datetime, keys: Sequence[str] | None = None
) -> list[q.Metric]:
    keys = tuple(keys if keys is not None else RAW_KEYS.get(table, ("id",)))
    out: list[q.Metric] = []
    for rule in rules:
        if rule == "check_required_columns":
            out += q.required_columns(table, df, "raw")
        elif rule == "check_not_empty":
            out += q.not_empty(table, df)
        elif rule == "check_no_null_rows":
            out += q.no_null_rows(table, df)
        elif rule == "check_ingestion_recent":
            out += q.ingestion_recent(table, df, as_of)
        elif rule == "check_not_null":
            out += q.not_null(table, df, keys)
        elif rule == "check_unique_key":
            out += q.unique_key(table, df, keys)
        elif rule == "check_trimmed":
            out += q.trimmed(table, df)
        elif rule == "check_date_range":
            out += q.date_range(table, df, as_of)
        elif rule == "check_non_negative":
            out += q.non_negative(table, df)
        elif rule == "check_email_format":
            out += q.email_format(table, df)
        else:
            raise ValueError(f"unknown raw rule {rule!r}")
    return out


def raw_suite(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    as_of: dt.datetime = DEFAULT_AS_OF,
    rules: Sequence[str] = RAW_RULES,
) -> DataFrame:
    """Raw-zone rules over every raw table: one aggregate per table, results stacked."""
    return q.stack(
        spark, [q.evaluate(spark, df, raw_metrics(t, df, rules, as_of)) for t, df in tables.items()]
    )


def silver_metrics(table: str, df: DataFrame, rules: Sequence[str], as_of: dt.datetime) -> list[q.Metric]:
    out: list[q.Metric] = []
    for rule in rules:
        if rule == "check_required_columns":
            out += q.required_columns(table, df, "silver")
        elif rule == "check_unique_key":
            if table in SILVER_KEYS:
                out += q.unique_key(table, df, SILVER_KEYS[table], strict=True)
        elif rule == "check_trimmed":
            out += q.trimmed(table, df)
        elif rule == "check_non_negative":
            out += q.non_negative(table, df)
        elif rule == "check_email_format":
            out += q.email_format(table, df)
        elif rule == "check_date_range":
            out += q.date_range(table, df, as_of)
        elif rule == "check_not_empty":
            out += q.not_empty(table, df)
        else:
            raise ValueError(f"unknown silver rule {rule!r}")
    return out


def silver_suite(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    as_of: dt.datetime = DEFAULT_AS_OF,
    rules: Sequence[str] = SILVER_RULES,
) -> DataFrame:
    """Silver-zone rules over the silver tables (keyed by silver job name)."""
    return q.stack(
        spark, [q.evaluate(spark, df, silver_metrics(t, df, rules, as_of)) for t, df in tables.items()]
    )


GOLD_RULES = (
    "check_required_columns",
    "check_not_empty",
    "check_not_null",
    "check_revenue_reconciles",
    "check_customer_count",
    "check_freshness",
)


def gold_suite(
    spark: SparkSession,
    revenue: DataFrame,
    silver_orders: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    rules: Sequence[str] = GOLD_RULES,
    table: str = "agg_daily_revenue",
) -> DataFrame:
    """Gold rules on the daily revenue table; single-table rules share one aggregate."""
    metrics: list[q.Metric] = []
    for rule in rules:
        if rule == "check_required_columns":
            metrics += q.required_columns(table, revenue, "gold")
        elif rule == "check_not_empty":
            metrics += q.not_empty(table, revenue)
        elif rule == "check_not_null":
            metrics += q.not_null(table, revenue, GOLD_METRIC_COLUMNS)
        elif rule == "check_freshness":
            metrics += q.freshness(table, revenue, as_of)
    frames = [q.evaluate(spark, revenue, metrics)]
    if "check_revenue_reconciles" in rules:
        frames.append(q.revenue_reconciles(spark, revenue, silver_orders))
    if "check_customer_count" in rules:
        frames.append(q.customer_count(spark, revenue, silver_orders))
    return q.stack(spark, frames)
