"""Zone layout, source registry and per-table rules shared by every job."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Default run clock for the daily refresh: 2026-07-01 06:00 UTC.
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, 6, 0, tzinfo=dt.timezone.utc)

LINEAGE_PREFIX = "_"

# Columns each zone must carry.
REQUIRED_COLUMNS = {
    "raw": ("_ingestion_date", "_source_system", "_raw_filename"),
    "silver": ("_processing_date", "_processing_timestamp", "_source_system"),
    "gold": ("report_date",),
}


@dataclass(frozen=True)
class ZoneSettings:
    """Storage format, partition columns and retention of one zone (-1 keeps forever)."""

    format: str
    partition_by: tuple[str, ...]
    retention_days: int


# Silver and gold are Delta tables where Delta is installed; Parquet is the portable default.
ZONES = {
    "raw": ZoneSettings("parquet", ("_ingestion_date", "_source_system"), 90),
    "silver": ZoneSettings("parquet", ("_processing_date",), 365),
    "gold": ZoneSettings("parquet", ("report_date",), -1),
}

# The ten raw tables of the lake.
RAW_TABLES = (
    "shop_orders",
    "shop_payments",
    "shop_customers",
    "crm_contacts",
    "shop_products",
    "pim_catalog",
    "web_sessions",
    "web_events",
    "ad_spend",
    "api_pages",
)

# Key columns of each raw table, used by the not-null and unique-key checks.
RAW_KEYS = {
    "shop_orders": ("order_id",),
    "shop_payments": ("payment_id",),
    "shop_customers": ("customer_id",),
    "crm_contacts": ("contact_id",),
    "shop_products": ("product_id",),
    "pim_catalog": ("sku",),
    "web_sessions": ("session_id",),
    "web_events": ("event_id",),
    "ad_spend": ("spend_date", "platform", "campaign"),
    "api_pages": ("page_id",),
}

# Metric columns a gold daily revenue table must fill.
GOLD_METRIC_COLUMNS = ("revenue", "order_count", "unique_customers", "aov")


@dataclass(frozen=True)
class CommercePlatform:
    """A paged commerce API: request budget per second and raw landing folder."""

    name: str
    rate_limit: float
    landing_path: str
    endpoints: tuple[str, ...] = ("orders", "products", "customers")


# Request budgets (requests per second) of the commerce platforms; other hosts get 5/s.
COMMERCE_PLATFORMS = {
    "shopify": CommercePlatform("shopify", 2.0, "raw/ecommerce/shopify"),
    "magento": CommercePlatform("magento", 10.0, "raw/ecommerce/magento"),
    "woocommerce": CommercePlatform("woocommerce", 5.0, "raw/ecommerce/woocommerce"),
}
DEFAULT_RATE_LIMIT = 5.0


@dataclass(frozen=True)
class DatabaseDialect:
    """A JDBC dialect: driver class and URL template."""

    name: str
    driver: str
    url_template: str
    default_port: int


# The relational sources the lake can read.
DATABASES = {
    "postgres": DatabaseDialect(
        "postgres", "org.postgresql.Driver", "jdbc:postgresql://{host}:{port}/{database}", 5432
    ),
    "sqlserver": DatabaseDialect(
        "sqlserver",
        "com.microsoft.sqlserver.jdbc.SQLServerDriver",
        "jdbc:sqlserver://{host}:{port};databaseName={database}",
        1433,
    ),
    "mysql": DatabaseDialect(
        "mysql", "com.mysql.cj.jdbc.Driver", "jdbc:mysql://{host}:{port}/{database}", 3306
    ),
}

# File stores and where their drops land.
FILE_STORES = {
    "sftp": "raw/files/sftp",
    "azure_blob": "raw/files/blob",
}


@dataclass(frozen=True)
class AnalyticsPlatform:
    """An analytics export feed and its endpoints; all are off unless enabled."""

    name: str
    endpoints: tuple[str, ...]
    landing_path: str
    default_dimensions: tuple[str, ...] = ()
    default_metrics: tuple[str, ...] = ()


ANALYTICS_PLATFORMS = {
    "google_analytics": AnalyticsPlatform(
        "google_analytics",
        ("reports", "realtime"),
        "raw/analytics/google_analytics",
        ("date", "sessionSource", "sessionMedium", "sessionCampaignName"),
        ("sessions", "totalUsers", "conversions", "totalRevenue"),
    ),
    "adobe_analytics": AnalyticsPlatform(
        "adobe_analytics", ("reports", "segments"), "raw/analytics/adobe_analytics"
    ),
    "mixpanel": AnalyticsPlatform("mixpanel", ("export", "engage"), "raw/analytics/mixpanel"),
}


@dataclass(frozen=True)
class ActiveSources:
    """Which sources a daily ingest lands: one database, one file store, any feeds."""

    database: str = "postgres"
    file_store: str = "sftp"
    commerce: tuple[str, ...] = ()
    analytics: tuple[str, ...] = field(default_factory=tuple)
