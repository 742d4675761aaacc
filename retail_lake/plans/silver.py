"""Raw -> silver: clean, apply the source's own rule, deduplicate, stamp and write.

A silver run reads the raw table whole and writes the silver table with one action. The counts of
the run report (raw rows, rows after the null-row drop, silver rows) are Observations taken on
that same action, so no extra pass over the data is made.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_lake.functions.columns import strip_spaces
from retail_lake.operators.clean import cast_types, drop_null_rows, stamp_processing, trim_strings
from retail_lake.operators.dedup import dedup_exact, dedup_latest
from retail_lake.settings import DEFAULT_AS_OF
from retail_lake.sources.zones import current_snapshot, observed_rows, read_table, scan_raw, write_silver, write_table

SourceHook = Callable[[DataFrame], DataFrame]


def no_hook(df: DataFrame) -> DataFrame:
    """The default per-source rule: change nothing."""
    return df


def lower_campaign(df: DataFrame) -> DataFrame:
    """Ad platforms re-case campaign codes; silver keeps them lower case."""
    return df.withColumn("campaign", F.lower(F.col("campaign")))


@dataclass(frozen=True)
class SilverSpec:
    """How one raw table becomes a silver table.

    strategy 'latest_by_timestamp' keeps the newest row per key by order_column;
    'exact' removes rows equal in every column.
    """

    name: str
    source: str
    keys: tuple[str, ...]
    order_column: str | None
    strategy: str
    hook: SourceHook = field(default=no_hook)


SILVER_SPECS: dict[str, SilverSpec] = {
    s.name: s
    for s in (
        SilverSpec("silver_orders", "shop_orders", ("order_id",), "updated_at", "latest_by_timestamp"),
        SilverSpec("silver_payments", "shop_payments", (), None, "exact"),
        SilverSpec("silver_customers", "shop_customers", ("customer_id",), "updated_at", "latest_by_timestamp"),
        SilverSpec("silver_contacts", "crm_contacts", ("contact_id",), "updated_at", "latest_by_timestamp"),
        SilverSpec("silver_products", "shop_products", ("product_id",), "updated_at", "latest_by_timestamp"),
        SilverSpec("silver_catalog", "pim_catalog", ("sku",), "updated_at", "latest_by_timestamp"),
        SilverSpec("silver_sessions", "web_sessions", (), None, "exact"),
        SilverSpec("silver_events", "web_events", ("event_id",), "_ingestion_date", "latest_by_timestamp"),
        SilverSpec(
            "silver_ad_spend",
            "ad_spend",
            ("spend_date", "platform", "campaign"),
            "_ingestion_date",
            "latest_by_timestamp",
            lower_campaign,
        ),
    )
}

# Names under which gold models look up silver tables.
SILVER_TABLE_NAMES = {
    "silver_orders": "ecommerce_orders",
    "silver_payments": "ecommerce_payments",
    "silver_customers": "ecommerce_customers",
    "silver_contacts": "crm_contacts",
    "silver_products": "ecommerce_products",
    "silver_catalog": "pim_catalog",
    "silver_sessions": "analytics_sessions",
    "silver_events": "analytics_events",
    "silver_ad_spend": "ad_spend",
}

RUN_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("raw_count", T.LongType()),
        T.StructField("after_null_drop", T.LongType()),
        T.StructField("silver_count", T.LongType()),
        T.StructField("dedup_removed", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def clean(df: DataFrame) -> DataFrame:
    """The cleaning every source gets: drop all-null data rows, then strip spaces."""
    return trim_strings(drop_null_rows(df))


def deduplicate(df: DataFrame, spec: SilverSpec) -> DataFrame:
    if spec.strategy == "exact":
        return dedup_exact(df)
    return dedup_latest(df, spec.keys, spec.order_column, spec.strategy)


def to_silver(
    raw: DataFrame,
    spec: SilverSpec,
    as_of: dt.datetime = DEFAULT_AS_OF,
    hook: SourceHook | None = None,
    observations: tuple[Observation, Observation] | None = None,
) -> DataFrame:
    """The silver rows of one source as a lazy plan (nothing runs until a write or a read)."""
    if observations:
        raw = raw.observe(observations[0], F.count(F.lit(1)).alias("rows"))
    kept = drop_null_rows(raw)
    if observations:
        kept = kept.observe(observations[1], F.count(F.lit(1)).alias("rows"))
    cleaned = (hook or spec.hook)(trim_strings(kept))
    return stamp_processing(deduplicate(cleaned, spec), as_of)


@dataclass(frozen=True)
class SilverRun:
    source: str
    raw_count: int
    after_null_drop: int
    silver_count: int
    status: str = "success"

    @property
    def dedup_removed(self) -> int:
        return self.raw_count - self.silver_count

    def as_row(self) -> tuple:
        return (
            self.source,
            self.raw_count,
            self.after_null_drop,
            self.silver_count,
            self.dedup_removed,
            self.status,
        )


def run_silver(
    spark: SparkSession,
    raw_dir: str,
    spec: SilverSpec,
    silver_path: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    hook: SourceHook | None = None,
) -> SilverRun:
    """Read a raw table whole, build its silver table and replace it in one write."""
    raw = scan_raw(spark, raw_dir, spec.source)
    observations = (Observation(f"{spec.name}-raw"), Observation(f"{spec.name}-kept"))
    silver = to_silver(raw, spec, as_of, hook, observations)
    written = write_silver(silver, silver_path)
    raw_count, kept = map(observed_rows, observations)
    # Where a step gave no rows, Spark may have dropped the counts before it: count what led there.
    if raw_count is None:
        raw_count = raw.count()
    if kept is None:
        kept = drop_null_rows(raw).count()
    return SilverRun(spec.source, raw_count, kept, written)


def read_silver(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a silver table back in the column order and types of the plan that wrote it."""
    return read_table(spark, current_snapshot(spark, path), like.schema)


def runs_frame(spark: SparkSession, runs: list[SilverRun]) -> DataFrame:
    return spark.createDataFrame([r.as_row() for r in runs], RUN_SCHEMA)


def normalised_campaign(col) -> F.Column:
    """Campaign code for reporting: stripped, lower-cased, '(none)' when null or empty."""
    key = F.lower(strip_spaces(col))
    return F.when(key.isNull() | (key == F.lit("")), F.lit("(none)")).otherwise(key)


def cast_with_rejects(df: DataFrame, types, rejects_path: str) -> DataFrame:
    """Cast text columns to declared types; rows that fail are written to rejects_path with the
    names of the failing columns, and the kept rows (cast) are returned."""
    kept, rejected = cast_types(df, types)
    write_table(rejected, rejects_path)
    return kept


def canonical_codes(df: DataFrame) -> DataFrame:
    """A per-source rule for commerce orders: channel codes lower case, currency codes upper case,
    so 'Email' and 'email' report as one channel."""
    return df.withColumns({"channel": F.lower(F.col("channel")), "currency": F.upper(F.col("currency"))})
