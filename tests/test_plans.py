"""Physical plans keep their promised shape: filters reach the scan, suites scan each table once,
and keep-newest dedup reduces rows before its shuffle."""

from __future__ import annotations

import datetime as dt
import re

from retail_lake import jobs
from retail_lake.operators import dedup, profile
from retail_lake.plans import gold
from retail_lake.sources.zones import scan_raw, scan_raw_range


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_landing_day_range_reaches_the_parquet_scan(spark, small_dir):
    df = scan_raw_range(spark, f"{small_dir}/web_events.parquet", dt.date(2026, 3, 1), dt.date(2026, 3, 31))
    plan = plan_text(df)
    assert re.search(r"PushedFilters: \[[^\]]*_ingestion_date", plan), plan


def test_projection_is_pruned_at_the_scan(spark, small_dir):
    df = scan_raw(spark, small_dir, "web_events").select("event_id", "event_type")
    plan = plan_text(df)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(f.split(":")[0] for f in schema.split(",")) == {"event_id", "event_type"}


def test_raw_suite_scans_each_table_once(spark, small_dir):
    plan = plan_text(jobs._raw_check(spark, small_dir, ["check_not_null", "check_unique_key", "check_no_null_rows"]))
    for table in ("shop_orders", "web_events", "api_pages"):
        assert len(re.findall(rf"{table}\.parquet", plan)) == 1, table


def test_keep_newest_limits_rows_before_the_shuffle(spark, small_dir):
    df = dedup.dedup_latest(scan_raw(spark, small_dir, "shop_orders"), ["order_id"], "updated_at")
    plan = df._jdf.queryExecution().sparkPlan().toString()
    before_shuffle = plan.split("Exchange")[-1]
    assert "WindowGroupLimit" in before_shuffle, plan


def test_session_facts_shuffle_no_columns_that_cannot_matter(spark, scratch):
    day = dt.date(2026, 1, 2)
    columns = ["session_id", "visitor_id", "customer_id", "session_start", "session_end", "channel", "utm_source", "utm_medium", "utm_campaign", "landing_page", "_ingestion_date", "_raw_filename"]
    start, end = dt.datetime(2026, 1, 2, 12), dt.datetime(2026, 1, 2, 13)
    # Made-up rows: copies of "a" tie up to session_end, which decides although it isn't returned; those of "b" tie
    # in all but the page; two rows have no id, of which the later landing counts.
    rows = [
        ("a", 1, 7, start, start, "social", None, None, None, "/z", day, "f"),
        ("a", 1, 7, start, end, "email", None, None, None, "/a", day, "f"),
        ("b", 2, 7, end, end, "direct", None, None, None, "/a", day, "f"),
        ("b", 2, 7, end, end, "direct", None, None, None, "/b", day, "f"),
        (None, 3, 7, end, end, None, None, None, None, None, day, "f"),
        (None, 4, None, end, end, None, None, None, None, None, day, "g"),
    ]
    types = "string, bigint, bigint, timestamp, timestamp, string, string, string, string, string, date, string".split(", ")
    schema = ", ".join(f"{c} {t}" for c, t in zip(columns, types))
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/sessions")
    facts = gold.fact_sessions(spark.read.parquet(f"{scratch}/sessions"), None)
    got = {r.session_id: (r.visitor_id, r.channel, r.attributed_channel) for r in facts.collect()}
    assert got == {"a": (1, "email", "email"), "b": (2, "direct", "email"), None: (4, None, None)}
    assert facts.count() == 3
    assert "landing_page" not in plan_text(facts)


def test_profile_groups_by_narrow_rows_in_wide_tables(spark):
    wide = spark.range(3).selectExpr("id", *[f"cast(id + {i} as string) as c{i}" for i in range(20)])
    plan = plan_text(profile.profile_table(wide))
    keys = [k.count("#") for k in re.findall(r"Aggregate\(keys=\[([^\]]*)\]", plan)]
    assert max(keys) == 3, plan  # the column's number, one field for long values and one for strings


def test_revenue_for_touched_days_prunes_the_order_scan(spark, scratch):
    from decimal import Decimal

    from retail_lake.streaming.streams import revenue_for_days

    utc = dt.timezone.utc
    rows = [
        ("o1", dt.datetime(2026, 1, 1, 0, 0, tzinfo=utc), "web", "shop", "c1", Decimal("10.00")),
        ("o2", dt.datetime(2026, 1, 1, 23, 59, 59, tzinfo=utc), "web", "shop", "c2", Decimal("5.50")),
        ("o3", dt.datetime(2026, 1, 2, 0, 0, tzinfo=utc), "web", "shop", "c1", Decimal("7.00")),
        ("o4", dt.datetime(2026, 1, 5, 12, 0, tzinfo=utc), "app", "shop", "c3", None),
        ("o5", None, "web", "shop", "c4", Decimal("1.00")),
    ]
    schema = "order_id string, order_date timestamp, channel string, source string, customer_id string, total_amount decimal(18,2)"
    path = f"{scratch}/orders-for-days"
    spark.createDataFrame(rows, schema).write.parquet(path)
    orders = spark.read.parquet(path)
    days = [dt.date(2026, 1, 1), dt.date(2026, 1, 5)]
    df = revenue_for_days(orders, days, has_null_day=True)
    assert re.search(r"PushedFilters: \[[^\]]*order_date", plan_text(df)), plan_text(df)
    got = {(r.report_date, r.channel): (r.order_count, r.revenue) for r in df.collect()}
    assert got == {
        (dt.date(2026, 1, 1), "web"): (2, Decimal("15.50")),
        (dt.date(2026, 1, 5), "app"): (1, None),
        (None, "web"): (1, Decimal("1.00")),
    }
