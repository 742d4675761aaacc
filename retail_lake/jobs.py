"""Runnable jobs over a raw-zone folder: each takes (spark, raw_dir) and returns a DataFrame.

raw_dir holds one table per raw source (`<raw_dir>/<table>.parquet`, a file or a partitioned
folder). Jobs that write (silver, gold, quality and run-log tables) write into the working lake of
that raw folder, inside the cluster's shared checkpoint folder, and return what they wrote read
back, which also cuts the lineage of the returned DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.operators import approx, clean, dedup, profile, quality
from retail_lake.operators.union import union_sources
from retail_lake.operators.retention import apply_retention
from retail_lake.plans import gold, journeys, reports, sales, suites
from retail_lake.plans.propensity import repeat_purchase_scores as score_customers
from retail_lake.plans.registry import MODEL_REGISTRY, STANDARD_MODELS, build_all_models, build_model, runs_frame as model_runs_frame
from retail_lake.plans.silver import clean as clean_rows
from retail_lake.plans.silver import SILVER_SPECS, SILVER_TABLE_NAMES, read_silver, run_silver, runs_frame, to_silver
from retail_lake.session import checkpoint_dir, lake_root
from retail_lake.settings import DEFAULT_AS_OF, RAW_TABLES
from retail_lake.functions.columns import to_utc
from retail_lake.operators.clean import stamp_ingestion
from retail_lake.plans.feeds import analytics_reconciliation as reconcile_analytics
from retail_lake.plans.feeds import read_feeds, write_feeds
from retail_lake.sources import api, feeds
from retail_lake.sources.zones import Stage, read_table, scan_raw, scan_raw_range, write_gold, write_raw, write_table


def _silver(spark: SparkSession, raw_dir: str, name: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """A silver table as a lazy plan straight from its raw table."""
    spec = SILVER_SPECS[name]
    return to_silver(scan_raw(spark, raw_dir, spec.source), spec, as_of)


def _zone(spark: SparkSession, raw_dir: str, zone: str, name: str) -> str:
    return f"{lake_root(spark, raw_dir)}/{zone}/{name}"


def _write_and_read_gold(spark: SparkSession, raw_dir: str, name: str, frame: DataFrame, partition_by=None) -> DataFrame:
    path = _zone(spark, raw_dir, "gold", name)
    write_gold(frame, path, partition_by)
    return read_table(spark, path, frame.schema)


# ------------------------------------------------------------------ silver


def run_silver_job(spark: SparkSession, raw_dir: str, name: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Build one silver table, replace it in the lake and return it read back."""
    spec = SILVER_SPECS[name]
    path = _zone(spark, raw_dir, "silver", SILVER_TABLE_NAMES[name])
    run_silver(spark, raw_dir, spec, path, as_of)
    like = to_silver(scan_raw(spark, raw_dir, spec.source), spec, as_of)
    return read_silver(spark, path, like)


def silver_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current orders: cleaned, newest version per order_id."""
    return run_silver_job(spark, raw_dir, "silver_orders")


def silver_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payment transactions, cleaned, exact repeats removed."""
    return run_silver_job(spark, raw_dir, "silver_payments")


def silver_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Shop customers, cleaned, newest version per customer_id."""
    return run_silver_job(spark, raw_dir, "silver_customers")


def silver_contacts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """CRM contacts, cleaned, one row per contact_id."""
    return run_silver_job(spark, raw_dir, "silver_contacts")


def silver_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Shop products, cleaned, newest version per product_id."""
    return run_silver_job(spark, raw_dir, "silver_products")


def silver_catalog(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Catalog rows, cleaned, newest per SKU."""
    return run_silver_job(spark, raw_dir, "silver_catalog")


def silver_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Analytics sessions, cleaned, re-delivered copies removed."""
    return run_silver_job(spark, raw_dir, "silver_sessions")


def silver_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Tracked events, cleaned, one row per event_id from its latest landing."""
    return run_silver_job(spark, raw_dir, "silver_events")


def silver_ad_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ad spend, cleaned, latest restatement per day, platform and campaign."""
    return run_silver_job(spark, raw_dir, "silver_ad_spend")


def run_metrics(spark: SparkSession, raw_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Run every silver job and report its counts, observed during each write."""
    runs = []
    for name, spec in SILVER_SPECS.items():
        path = _zone(spark, raw_dir, "silver", SILVER_TABLE_NAMES[name])
        runs.append(run_silver(spark, raw_dir, spec, path, as_of))
    return runs_frame(spark, runs)


# ------------------------------------------------------------------ operators on raw tables


def dedup_latest_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Newest row per order_id by updated_at on orders as landed."""
    return dedup.dedup_latest(scan_raw(spark, raw_dir, "shop_orders"), ["order_id"], "updated_at")


def dedup_exact_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payments with rows equal in every column kept once."""
    return dedup.dedup_exact(scan_raw(spark, raw_dir, "shop_payments"))


def dedup_data_columns_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders with repeats that differ only in lineage removed, latest landing kept."""
    return dedup.dedup_data_columns(scan_raw(spark, raw_dir, "shop_orders"))


def drop_null_rows_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer feed without rows whose data columns are all null."""
    return clean.drop_null_rows(scan_raw(spark, raw_dir, "shop_customers"))


def trim_strings_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders with every top-level string column space-stripped."""
    return clean.trim_strings(scan_raw(spark, raw_dir, "shop_orders"))


SESSION_DEFAULTS = {"channel": "direct", "device": "unknown", "utm_medium": "(none)"}


def fill_nulls_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sessions with null tokens and nulls in channel, device and medium replaced by defaults."""
    return clean.fill_nulls(scan_raw(spark, raw_dir, "web_sessions"), SESSION_DEFAULTS)


CUSTOMER_SCHEMA = "customer_id bigint, email_address string, first_name string, last_name string, country string, created_at timestamp, updated_at timestamp, loyalty_tier string"


def conform_schema_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer feed conformed to the declared customer schema (email renamed, loyalty tier added)."""
    from pyspark.sql.types import _parse_datatype_string

    schema = _parse_datatype_string(CUSTOMER_SCHEMA)
    return clean.conform_schema(scan_raw(spark, raw_dir, "shop_customers"), schema, {"email": "email_address"})


def union_products_catalog(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products then catalog stacked by column name."""
    return union_sources([scan_raw(spark, raw_dir, "shop_products"), scan_raw(spark, raw_dir, "pim_catalog")])


def apply_retention_events(spark: SparkSession, raw_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Landing days of raw events with their row counts and whether retention expired them."""
    return apply_retention(scan_raw(spark, raw_dir, "web_events"), as_of, days)


def scan_raw_range_events(
    spark: SparkSession,
    raw_dir: str,
    start: dt.date | None = dt.date(2026, 3, 1),
    end: dt.date | None = dt.date(2026, 3, 31),
) -> DataFrame:
    """Raw events landed between two days, both inclusive."""
    from retail_lake.sources.zones import raw_table_path

    return scan_raw_range(spark, raw_table_path(raw_dir, "web_events"), start, end)


def profile_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Type, nulls and exact distinct values of every column of raw events, in one scan."""
    return profile.profile_table(scan_raw(spark, raw_dir, "web_events"))


# ------------------------------------------------------------------ gold


def agg_daily_revenue(spark: SparkSession, raw_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily revenue by channel and source from current orders; written to gold."""
    frame = gold.agg_daily_revenue(_silver(spark, raw_dir, "silver_orders", as_of))
    return _write_and_read_gold(spark, raw_dir, "agg_daily_revenue", frame)


def fact_orders_frame(spark: SparkSession, raw_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return gold.fact_orders(
        _silver(spark, raw_dir, "silver_orders", as_of), _silver(spark, raw_dir, "silver_payments", as_of)
    )


def fact_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order line facts with payment status; written to gold."""
    return _write_and_read_gold(spark, raw_dir, "fact_orders", fact_orders_frame(spark, raw_dir))


def fact_sessions_frame(spark: SparkSession, raw_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return gold.fact_sessions(
        _silver(spark, raw_dir, "silver_sessions", as_of), _silver(spark, raw_dir, "silver_events", as_of)
    )


def fact_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Session facts with attribution; written to gold."""
    return _write_and_read_gold(spark, raw_dir, "fact_sessions", fact_sessions_frame(spark, raw_dir))


def dim_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer dimension across shop and CRM; written to gold."""
    frame = gold.dim_customers(
        _silver(spark, raw_dir, "silver_customers"), _silver(spark, raw_dir, "silver_contacts")
    )
    return _write_and_read_gold(spark, raw_dir, "dim_customers", frame, ())


def customer_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer dimension with history: one row per period in which nothing known changed."""
    frame = gold.customer_history(clean_rows(scan_raw(spark, raw_dir, "shop_customers")))
    return _write_and_read_gold(spark, raw_dir, "customer_history", frame, ())


def dim_products_frame(spark: SparkSession, raw_dir: str) -> DataFrame:
    return gold.dim_products(_silver(spark, raw_dir, "silver_products"), _silver(spark, raw_dir, "silver_catalog"))


def dim_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product master per SKU; written to gold."""
    return _write_and_read_gold(spark, raw_dir, "dim_products", dim_products_frame(spark, raw_dir), ())


def agg_campaign_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Campaign sessions, attributed orders, spend and ROAS; written to gold."""
    frame = gold.agg_campaign_performance(
        _silver(spark, raw_dir, "silver_sessions"),
        _silver(spark, raw_dir, "silver_orders"),
        _silver(spark, raw_dir, "silver_ad_spend"),
    )
    return _write_and_read_gold(spark, raw_dir, "agg_campaign_performance", frame)


def traffic_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sessions, users, conversions and revenue by date, source, medium and campaign."""
    return reports.traffic_report(fact_sessions_frame(spark, raw_dir))


def payment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily order totals against payments received."""
    return reports.payment_reconciliation(fact_orders_frame(spark, raw_dir))


def product_sales_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily units and line revenue per product category."""
    return reports.product_sales_daily(fact_orders_frame(spark, raw_dir), dim_products_frame(spark, raw_dir))


def customer_order_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders, revenue and first/last order time per customer."""
    return reports.customer_order_summary(_silver(spark, raw_dir, "silver_orders"))


def late_rows_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row counts by landing delay for orders, sessions, events and payments."""
    return reports.late_rows_report(
        {name: scan_raw(spark, raw_dir, name) for name in reports.RECORD_TIME_COLUMNS}
    )


def build_model_job(spark: SparkSession, raw_dir: str, model: str = "agg_daily_revenue", as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Write the silver inputs of one model, then build, write and report that model."""
    spec = MODEL_REGISTRY[model] if model in MODEL_REGISTRY else None
    if spec is None:
        raise ValueError(f"unknown gold model {model!r}")
    wanted = set(spec.inputs + spec.extras)
    silver_base = f"{lake_root(spark, raw_dir)}/silver"
    for name, table in SILVER_TABLE_NAMES.items():
        if table in wanted:
            run_silver(spark, raw_dir, SILVER_SPECS[name], f"{silver_base}/{table}", as_of)
    run = build_model(spark, model, silver_base, _zone(spark, raw_dir, "gold", model))
    return model_runs_frame(spark, [run])


def build_all_models_job(spark: SparkSession, raw_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Write every silver table, then build all gold models in registry order."""
    root = lake_root(spark, raw_dir)
    for name, spec in SILVER_SPECS.items():
        run_silver(spark, raw_dir, spec, f"{root}/silver/{SILVER_TABLE_NAMES[name]}", as_of)
    runs = build_all_models(spark, f"{root}/silver", f"{root}/gold", as_of, models=STANDARD_MODELS, run_log=f"{root}/runlog/gold_models")
    return model_runs_frame(spark, runs)


# ------------------------------------------------------------------ quality


def _raw_tables(spark: SparkSession, raw_dir: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    return {t: scan_raw(spark, raw_dir, t) for t in names}


def _raw_check(spark: SparkSession, raw_dir: str, rules, names=RAW_TABLES) -> DataFrame:
    return suites.raw_suite(spark, _raw_tables(spark, raw_dir, names), DEFAULT_AS_OF, rules)


def check_required_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lineage columns the raw zone requires, per raw table (schema only)."""
    return _raw_check(spark, raw_dir, ["check_required_columns"])


def check_not_empty(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row count of each raw table; an empty table fails."""
    return _raw_check(spark, raw_dir, ["check_not_empty"])


def check_no_null_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw rows whose data columns are all null."""
    return _raw_check(spark, raw_dir, ["check_no_null_rows"])


def check_ingestion_recent(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows landed before the freshness cutoff (a warning, never a failure)."""
    return _raw_check(spark, raw_dir, ["check_ingestion_recent"])


def check_not_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Nulls in the key columns of each raw table."""
    return _raw_check(spark, raw_dir, ["check_not_null"])


def check_unique_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows minus distinct keys of each raw table, null counting as a value."""
    return _raw_check(spark, raw_dir, ["check_unique_key"])


def check_trimmed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """String values with leading or trailing spaces, per raw column."""
    return _raw_check(spark, raw_dir, ["check_trimmed"])


def check_non_negative(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Negative order amounts in raw orders."""
    return _raw_check(spark, raw_dir, ["check_non_negative"], ["shop_orders"])


def check_email_format(spark: SparkSession, raw_dir: str) -> DataFrame:
    """E-mail values that do not match the accepted address pattern."""
    return _raw_check(spark, raw_dir, ["check_email_format"], ["shop_customers", "shop_orders", "crm_contacts"])


def check_date_range(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Dates and timestamps after the run date or before 2000-01-01, per raw column."""
    return _raw_check(spark, raw_dir, ["check_date_range"])


def _revenue_and_orders(spark: SparkSession, raw_dir: str, as_of: dt.datetime = DEFAULT_AS_OF):
    """Current orders written to silver and daily revenue written to gold, both read back."""
    orders = run_silver_job(spark, raw_dir, "silver_orders", as_of)
    frame = gold.agg_daily_revenue(orders)
    return _write_and_read_gold(spark, raw_dir, "agg_daily_revenue", frame), orders


def check_revenue_reconciles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gold daily revenue total against the silver order total, within one cent."""
    revenue, orders = _revenue_and_orders(spark, raw_dir)
    return quality.revenue_reconciles(spark, revenue, orders)


def check_customer_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Summed daily distinct customers against the overall distinct customer count."""
    revenue, orders = _revenue_and_orders(spark, raw_dir)
    return quality.customer_count(spark, revenue, orders)


def check_freshness(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whether the newest gold report date is recent enough."""
    revenue, _ = _revenue_and_orders(spark, raw_dir)
    return quality.evaluate(spark, revenue, quality.freshness("agg_daily_revenue", revenue, DEFAULT_AS_OF))


# Foreign keys checked between raw tables, as landed.
RAW_REFERENCES = (
    quality.Reference("shop_orders", "customer_id", "shop_customers", "customer_id"),
    quality.Reference("shop_payments", "order_id", "shop_orders", "order_id"),
    quality.Reference("web_events", "order_id", "shop_orders", "order_id"),
    quality.Reference("web_events", "session_id", "web_sessions", "session_id"),
    quality.Reference("shop_orders", "sku", "shop_products", "sku", array_column="line_items"),
)


def check_references(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Child rows whose foreign key has no parent, per relation."""
    frames = [
        quality.orphan_count(scan_raw(spark, raw_dir, r.child), scan_raw(spark, raw_dir, r.parent), r)
        for r in RAW_REFERENCES
    ]
    return quality.stack(spark, frames)


PAYMENTS_SCHEMA = (
    "payment_id bigint, order_id bigint, kind string, status string, amount decimal(18,2), "
    "currency string, gateway string, processed_at timestamp, settled_at timestamp"
)


def check_schema(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw payments against their declared schema: missing, extra and retyped columns."""
    from pyspark.sql.types import _parse_datatype_string

    expected = _parse_datatype_string(PAYMENTS_SCHEMA)
    return quality.schema_diff(spark, "shop_payments", scan_raw(spark, raw_dir, "shop_payments"), expected)


def _write_quality(spark: SparkSession, raw_dir: str, name: str, results: DataFrame) -> DataFrame:
    path = _zone(spark, raw_dir, "quality", name)
    write_table(results.coalesce(1), path)
    return read_table(spark, path, quality.RESULT_SCHEMA)


def raw_quality_suite(spark: SparkSession, raw_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """All raw rules over the ten raw tables, one aggregate per table; kept as a quality table."""
    results = suites.raw_suite(spark, _raw_tables(spark, raw_dir), as_of)
    return _write_quality(spark, raw_dir, "raw_quality_suite", results)


def _silver_tables(spark: SparkSession, raw_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    return {name: _silver(spark, raw_dir, name, as_of) for name in SILVER_SPECS}


def silver_quality_suite(spark: SparkSession, raw_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Silver rules over the nine silver tables; kept as a quality table."""
    results = suites.silver_suite(spark, _silver_tables(spark, raw_dir, as_of), as_of)
    return _write_quality(spark, raw_dir, "silver_quality_suite", results)


def gold_quality_suite(spark: SparkSession, raw_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Gold rules on daily revenue; kept as a quality table."""
    revenue, orders = _revenue_and_orders(spark, raw_dir, as_of)
    results = suites.gold_suite(spark, revenue, orders, as_of)
    return _write_quality(spark, raw_dir, "gold_quality_suite", results)


def quality_gate(spark: SparkSession, raw_dir: str, tag: str = "dev", as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """A tagged suite plus the gate verdict. 'dev': raw, silver and gold suites without the
    freshness SLA; 'prod': freshness, not-empty and not-null on daily revenue."""
    revenue, orders = _revenue_and_orders(spark, raw_dir, as_of)
    if tag == "dev":
        gold_rules = tuple(r for r in suites.GOLD_RULES if r != "check_freshness")
        parts = [
            suites.raw_suite(spark, _raw_tables(spark, raw_dir), as_of),
            suites.silver_suite(spark, _silver_tables(spark, raw_dir, as_of), as_of),
            suites.gold_suite(spark, revenue, orders, as_of, gold_rules),
        ]
    elif tag == "prod":
        parts = [suites.gold_suite(spark, revenue, orders, as_of, ("check_freshness", "check_not_empty", "check_not_null"))]
    else:
        raise ValueError(f"unknown quality tag {tag!r}; expected 'dev' or 'prod'")
    results = quality.gate_row(spark, quality.stack(spark, parts))
    return _write_quality(spark, raw_dir, f"quality_gate_{tag}", results)


# ------------------------------------------------------------------ identity and approximate reports


def identity_graph(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Identity clusters of visitors, customers and contacts from logins and shared e-mails."""
    from retail_lake.plans.identity import identity_graph as build

    checkpoint_dir(spark)
    return build(
        scan_raw(spark, raw_dir, "web_sessions"),
        scan_raw(spark, raw_dir, "web_events"),
        scan_raw(spark, raw_dir, "shop_customers"),
        scan_raw(spark, raw_dir, "crm_contacts"),
    )


def approx_daily_visitors(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact daily events and estimated distinct visitors."""
    return approx.approx_daily_visitors(scan_raw(spark, raw_dir, "web_events"))


def approx_order_value_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per source."""
    return approx.approx_order_value_quantiles(_silver(spark, raw_dir, "silver_orders"))


def approx_top_pages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 20 most viewed page URLs."""
    return approx.approx_top_pages(scan_raw(spark, raw_dir, "web_events"))


# ------------------------------------------------------------------ paged APIs


def decode_api_records(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Records out of stored API pages; undecodable pages are written to a rejects table."""
    records, rejects = api.decode_api_records(scan_raw(spark, raw_dir, "api_pages"))
    write_table(rejects, _zone(spark, raw_dir, "rejects", "api_pages"))
    return records


def walk_api_pages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every page visited from each first page, following next-page links to the end or a loop."""
    stage = Stage(spark, checkpoint_dir(spark))
    walks = api.walk_pages(scan_raw(spark, raw_dir, "api_pages"), stage)
    path = _zone(spark, raw_dir, "work", "walk_api_pages")
    write_table(walks, path)
    stage.close()
    return read_table(spark, path, walks.schema)


def land_commerce_feed(spark: SparkSession, raw_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stored order pages of all commerce platforms landed as one typed raw orders table."""
    orders = api.commerce_orders(scan_raw(spark, raw_dir, "api_pages"), as_of)
    path = _zone(spark, raw_dir, "raw", "commerce_orders")
    write_raw(orders, path)
    return read_table(spark, path, orders.schema).where(F.col("_ingestion_date") == F.lit(to_utc(as_of).date()))


def extract_analytics_report(spark: SparkSession, raw_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stored pages of all analytics feeds landed as one raw table of typed records, every report kept."""
    records = feeds.feed_records(scan_raw(spark, raw_dir, "analytics_pages"))
    records = stamp_ingestion(records, as_of, F.col("request_url"))
    path = _zone(spark, raw_dir, "raw", "analytics_records")
    write_raw(records, path)
    return read_table(spark, path, records.schema).where(F.col("_ingestion_date") == F.lit(to_utc(as_of).date()))


def silver_analytics_feeds(spark: SparkSession, raw_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The latest record of each analytics feed; one silver table per platform and endpoint, read back together."""
    pages = scan_raw(spark, raw_dir, "analytics_pages")
    base = f"{lake_root(spark, raw_dir)}/silver"
    with Stage(spark, checkpoint_dir(spark)) as stage:
        written = write_feeds(pages, base, _zone(spark, raw_dir, "rejects", "analytics_pages"), as_of, stage)
    return read_feeds(pages, base, list(written))


def analytics_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reported daily sessions, conversions and revenue against the lake's session facts; written to gold."""
    frame = reconcile_analytics(
        scan_raw(spark, raw_dir, "analytics_pages"),
        _silver(spark, raw_dir, "silver_sessions"),
        _silver(spark, raw_dir, "silver_events"),
    )
    return _write_and_read_gold(spark, raw_dir, "analytics_reconciliation", frame)


# ------------------------------------------------------------------ per-source rules and user models


def source_hook(spark: SparkSession, raw_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Current orders with a per-source rule between cleaning and deduplication: channel codes
    lower-cased and currency codes upper-cased, written as the silver orders table."""
    from retail_lake.plans.silver import canonical_codes

    spec = SILVER_SPECS["silver_orders"]
    path = _zone(spark, raw_dir, "silver", "ecommerce_orders_canonical")
    run_silver(spark, raw_dir, spec, path, as_of, hook=canonical_codes)
    like = to_silver(scan_raw(spark, raw_dir, spec.source), spec, as_of, hook=canonical_codes)
    return read_silver(spark, path, like)


# A user model given as SQL text over named silver inputs: daily orders and revenue per currency
# and payment state, from current orders (days are UTC whatever the session time zone).
ORDERS_BY_CURRENCY_SQL = """
SELECT date_from_unix_date(CAST(floor(unix_micros(order_date) / 86400000000) AS INT)) AS report_date,
       currency,
       financial_status,
       COUNT(order_id) AS order_count,
       SUM(total_amount) AS revenue
FROM {ecommerce_orders}
GROUP BY 1, currency, financial_status
"""


def custom_model(spark: SparkSession, raw_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Register a user-defined SQL model over current orders, build it into gold and return it."""
    from retail_lake.plans.registry import register_model, sql_model

    model = register_model(
        sql_model("orders_by_currency", "date_currency_status", ("ecommerce_orders",), ORDERS_BY_CURRENCY_SQL)
    )
    silver_base = f"{lake_root(spark, raw_dir)}/silver"
    run_silver(spark, raw_dir, SILVER_SPECS["silver_orders"], f"{silver_base}/ecommerce_orders", as_of)
    gold_path = _zone(spark, raw_dir, "gold", model.name)
    build_model(spark, model.name, silver_base, gold_path)
    return read_table(spark, gold_path).select("report_date", "currency", "financial_status", "order_count", "revenue")


def daily_refresh(spark: SparkSession, raw_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The daily run over a raw folder: silver, quality gate, gold; one run-log row per table."""
    from retail_lake.plans.refresh import RefreshLayout, daily_refresh as run

    layout = RefreshLayout.under(f"{lake_root(spark, raw_dir)}/daily")
    log = run(spark, raw_dir, layout, as_of)
    path = f"{lake_root(spark, raw_dir)}/daily/runlog/daily_refresh"
    write_table(log.coalesce(1), path)
    return read_table(spark, path, log.schema)


# ------------------------------------------------------------------ behaviour reports


def conversion_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sessions per day reaching each funnel step, from tracked events kept once per event id."""
    return reports.conversion_funnel(_silver(spark, raw_dir, "silver_events"))


def customer_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Active customers, orders and revenue by first-order month and order month."""
    return reports.customer_cohorts(_silver(spark, raw_dir, "silver_orders"))


# ------------------------------------------------------------------ sales and tracking reports


def products_bought_together(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pairs of SKUs that share orders, and how much more often than by chance."""
    return sales.products_bought_together(_silver(spark, raw_dir, "silver_orders"))


def price_realisation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What products sold for against the list price in force when ordered; written to gold."""
    products = clean_rows(scan_raw(spark, raw_dir, "shop_products"))
    frame = sales.price_realisation(_silver(spark, raw_dir, "silver_orders"), products)
    return _write_and_read_gold(spark, raw_dir, "price_realisation", frame)


def revenue_restatements(spark: SparkSession, raw_dir: str) -> DataFrame:
    """When and by how much each date's revenue changed as orders landed; written to gold."""
    frame = sales.revenue_restatements(clean_rows(scan_raw(spark, raw_dir, "shop_orders")))
    return _write_and_read_gold(spark, raw_dir, "revenue_restatements", frame)


def purchase_tracking_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders that web tracking missed, counted twice or valued wrongly, and purchases without an order."""
    return journeys.purchase_tracking_audit(
        _silver(spark, raw_dir, "silver_orders"), _silver(spark, raw_dir, "silver_events")
    )


def channel_contribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders and revenue credited to channels by what would be lost without each; written to gold."""
    frame = journeys.channel_contribution(
        _silver(spark, raw_dir, "silver_sessions"), _silver(spark, raw_dir, "silver_orders")
    )
    return _write_and_read_gold(spark, raw_dir, "channel_contribution", frame, ())


def repeat_purchase_scores(
    spark: SparkSession, raw_dir: str, cutoff: dt.datetime = dt.datetime(2026, 6, 1)
) -> DataFrame:
    """How likely each customer is to order within 30 days of the cutoff. The model's quality on outcomes
    that it did not learn from goes to the run log."""
    scores, quality = score_customers(
        _silver(spark, raw_dir, "silver_orders"), _silver(spark, raw_dir, "silver_sessions"), cutoff
    )
    schema = "cutoff timestamp, traits array<string>, by_frequency double, by_all_traits double"
    rows = [(to_utc(cutoff), quality.traits, quality.by_frequency, quality.by_all_traits)] if quality else []
    write_table(spark.createDataFrame(rows, schema).coalesce(1), _zone(spark, raw_dir, "runlog", "repeat_purchase_quality"))
    return scores
