"""Analytics feeds against plain Python over the given pages, and typing on pages made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from retail_lake import jobs
from retail_lake.plans.feeds import analytics_reconciliation
from retail_lake.sources.feeds import FEED_KEYS, feed_records, latest_records

T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
PAGES = (
    "page_id bigint, _source_system string, endpoint string, request_url string, http_status int, body string, "
    "fetched_at timestamp, _ingestion_date date"
)


def made_up_pages(spark, *pages: tuple):
    rows = [(i, system, endpoint, f"u{i}", 200, json.dumps({"data": data}), T0, T0.date()) for i, (system, endpoint, data) in enumerate(pages)]
    return spark.createDataFrame(rows, PAGES)


def test_fields_are_typed_or_null(spark):
    pages = made_up_pages(
        spark,
        ("google_analytics", "reports", [{"date": "20260102", "sessions": "7", "totalRevenue": "1.5"}, 3, {"date": "2026-13-01", "sessions": 7, "totalRevenue": "much"}]),
        ("mixpanel", "export", [{"event": " e", "properties": {"time": 60, "distinct_id": "d", "$insert_id": "i", "$city": None}}, {"properties": {"time": "soon"}}]),
        ("mixpanel", "engage", [{"$distinct_id": "d", "$properties": {"$email": "x@shop.test", "$last_seen": "2026-01-02T03:04:05Z"}}]),
        ("adobe_analytics", "segments", [{"id": "s", "modified": "2026-01-02T03:04:05"}, {"id": "t", "modified": "2026"}]),
    )
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {(r["page_id"], r["record_index"]): r for r in feed_records(pages).selectExpr("*", "unix_seconds(time) t", "unix_seconds(last_seen) seen", "unix_seconds(modified) m").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert set(got) == {(0, 0), (0, 2), (1, 0), (1, 1), (2, 0), (3, 0), (3, 1)}
    assert (got[0, 0]["date"], got[0, 0]["sessions"], got[0, 0]["totalRevenue"]) == (dt.date(2026, 1, 2), 7, Decimal("1.50"))
    assert (got[0, 2]["date"], got[0, 2]["sessions"], got[0, 2]["totalRevenue"]) == (None, 7, None)
    assert (got[1, 0]["event"], got[1, 0]["t"], got[1, 0]["distinct_id"], got[1, 0]["insert_id"], got[1, 1]["t"]) == (" e", 60, "d", "i", None)
    second = int(dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc).timestamp())
    assert (got[2, 0]["email"], got[2, 0]["seen"], got[3, 0]["m"], got[3, 1]["m"]) == ("x@shop.test", second, second, None)


def test_later_records_replace_earlier_ones_but_not_those_without_a_key(spark):
    report = {"date": "20260102", "sessionSource": None, "sessions": 1}
    pages = made_up_pages(
        spark,
        ("google_analytics", "reports", [report, report]), ("google_analytics", "reports", [{**report, "sessions": 2}]),
        ("mixpanel", "engage", [{"$distinct_id": None}, {"$distinct_id": None}, {"$distinct_id": "a"}, {"$distinct_id": "a"}]),
    )
    got = sorted((r["page_id"], r["record_index"]) for r in latest_records(feed_records(pages)).collect())
    assert got == [(1, 0), (2, 0), (2, 1), (2, 3)]


def records_of(folder: str) -> dict[tuple, tuple]:
    """The latest record of each key as (page_id, record_index, endpoint), from plain Python."""
    latest: dict[tuple, tuple] = {}
    for page in pq.read_table(f"{folder}/analytics_pages.parquet").to_pylist():
        try:
            body = json.loads(page["body"] or "")
        except ValueError:
            continue
        if page["http_status"] != 200 or not isinstance(body, dict):
            continue
        for i, record in enumerate(body.get("data") or []):
            flat = {k.lstrip("$"): v for part in (record, record.get("properties") or {}, record.get("$properties") or {}) for k, v in part.items()}
            own = [str(flat.get(k)).strip(" ").replace("-", "") if k == "date" else (flat.get(k) or "").strip(" ") if flat.get(k) is not None else None for k in FEED_KEYS.get(page["endpoint"], ())]
            keyed = page["endpoint"] == "reports" or (own and own[0] is not None)
            key = (page["_source_system"], page["endpoint"], *(own if keyed else [page["request_url"], i, "place"]))
            version = (page["fetched_at"], page["page_id"], i)
            if key not in latest or version > latest[key][0]:
                latest[key] = (version, flat, page)
    return latest


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_silver_feeds_keep_the_latest_records(spark, data_root, scale):
    got = jobs.silver_analytics_feeds(spark, f"{data_root}/{scale}").collect()
    expected = {(v[1], v[2]) for v, *_ in records_of(f"{data_root}/{scale}").values()}
    assert {(r["page_id"], r["record_index"]) for r in got} == expected and len(got) == len(expected)
    assert all(r["name"] == r["name"].strip(" ") for r in got if r["name"])


def test_reconciliation_adds_up_both_sides(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = jobs.analytics_reconciliation(spark, folder).collect()
    reported = defaultdict(int)
    for _, flat, page in records_of(folder).values():
        if page["endpoint"] == "reports" and flat.get("date") and flat.get("sessions") is not None:
            reported[str(flat["date"]).replace("-", ""), page["_source_system"]] += int(flat["sessions"])
    assert {(r["report_date"].strftime("%Y%m%d"), r["platform"]): r["reported_sessions"] for r in got if r["report_date"] and r["reported_sessions"] is not None} == reported
    assert sum(r["lake_sessions"] or 0 for r in got) == jobs.fact_sessions_frame(spark, folder).count()
    assert all(r["session_difference"] == r["lake_sessions"] - r["reported_sessions"] for r in got if None not in (r["lake_sessions"], r["reported_sessions"]))


def test_reconciliation_takes_the_platform_of_the_latest_session_row(spark):
    day, later = dt.date(2026, 1, 2), dt.date(2026, 1, 3)
    # Made-up sessions: "a" landed twice, with another platform each time; one has no platform and one no id.
    rows = [("a", day, "mixpanel"), ("a", later, "google_analytics"), ("b", day, "mixpanel"), ("c", day, None), (None, day, "mixpanel")]
    sessions = spark.createDataFrame(
        [(i, 1, None, dt.datetime(2026, 1, 2, 12), "email", None, None, None, landed, system, "f") for i, landed, system in rows],
        "session_id string, visitor_id bigint, customer_id bigint, session_start timestamp, channel string, utm_source string, "
        "utm_medium string, utm_campaign string, _ingestion_date date, _source_system string, _raw_filename string",
    )
    events = spark.createDataFrame(
        [("a", "purchase", Decimal("5.00")), ("a", "click", None), ("d", "purchase", Decimal("9.00")), (None, "purchase", Decimal("9.00"))],
        "session_id string, event_type string, revenue decimal(18,2)",
    )
    both = analytics_reconciliation(made_up_pages(spark), sessions, events)
    got = {r["platform"]: (r["report_date"], r["lake_sessions"], r["lake_conversions"], r["lake_revenue"]) for r in both.collect()}
    assert got == {
        "google_analytics": (day, 1, 1, Decimal("5.00")),
        "mixpanel": (day, 1, 0, Decimal("0.00")),
        None: (day, 1, 0, Decimal("0.00")),
    }
    plan = both._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1, plan  # sessions with their events; the platform comes along
