"""Each query that has reference SQL returns the same rows as that SQL run by DuckDB.

The reference SQL sits beside the query's code in retail_lake/plans/<query>.sql and reads the raw
tables registered as views under their own names.

The odd tables hold versions of one order (or customer) that tie on every column of the tie rule
yet differ elsewhere; such rows are interchangeable, so there the comparison is restricted to the
columns the rule decides, and queries built on those survivors are compared on sf0.001 only.
"""

from __future__ import annotations

from pathlib import Path

import pytest

from retail_lake import jobs
from helpers import assert_same_rows, duckdb_over

SQL_DIR = Path(jobs.__file__).resolve().parent / "plans"
QUERIES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))

# Queries whose survivors may be any of several interchangeable tied versions.
TIE_DECIDED = {
    "silver_orders": ["order_id", "updated_at", "_ingestion_date", "_raw_filename"],
    "silver_customers": ["customer_id", "updated_at", "_ingestion_date", "_raw_filename"],
}
BUILT_ON_TIED_SURVIVORS = {
    "agg_campaign_performance",
    "agg_daily_revenue",
    "customer_order_summary",
    "customer_cohorts",
    "dim_customers",
    "fact_orders",
    "payment_reconciliation",
    "price_realisation",
    "product_sales_daily",
    "products_bought_together",
    "purchase_tracking_audit",
    "revenue_restatements",
}


def reference_rows(raw_dir: str, name: str):
    return duckdb_over(raw_dir).sql((SQL_DIR / f"{name}.sql").read_text()).df()


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, small_dir, name):
    got = getattr(jobs, name)(spark, small_dir).toPandas()
    assert_same_rows(got, reference_rows(small_dir, name))


@pytest.mark.parametrize("name", [q for q in QUERIES if q not in BUILT_ON_TIED_SURVIVORS])
def test_query_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    got = getattr(jobs, name)(spark, odd_dir).toPandas()
    expected = reference_rows(odd_dir, name)
    columns = TIE_DECIDED.get(name)
    if columns:
        got, expected = got[columns], expected[columns]
    assert_same_rows(got, expected)
