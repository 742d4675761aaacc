"""Page fetching with a stand-in transport: retries, loops, parameters and request budgets."""

from __future__ import annotations

import json

from retail_lake.sources import http

# Made-up service for the test: URL -> list of answers, served in turn (the last one repeats).
BASE = "https://api.shop.example.test/orders"


def fake_service():
    return {
        f"{BASE}?cursor=0000&limit=2": [(200, json.dumps({"data": [{"id": 1}], "next_page_url": f"{BASE}?cursor=0001"}))],
        f"{BASE}?cursor=0001": [(429, "slow down"), (200, json.dumps({"data": [{"id": 2}], "next_page_url": f"{BASE}?cursor=0002"}))],
        f"{BASE}?cursor=0002": [(200, json.dumps({"data": [], "next_page_url": f"{BASE}?cursor=0001"}))],
        f"{BASE}?cursor=9000": [(503, "down")],
    }


def make_transport():
    answers = fake_service()
    calls: dict[str, int] = {}

    def get(url: str):
        n = calls.get(url, 0)
        calls[url] = n + 1
        served = answers.get(url, [(404, "no such page")])
        return served[min(n, len(served) - 1)]

    return get


def test_walk_chain_retries_follows_and_stops_on_loop():
    bucket = http.TokenBucket(1000.0)
    policy = http.FetchPolicy(max_retries=2, backoff=0.0)
    pages = list(
        http.walk_chain(make_transport(), "shopify", "orders", f"{BASE}?cursor=0000", "limit=2", bucket, policy, http.utc_now)
    )
    assert [p["request_url"] for p in pages] == [f"{BASE}?cursor=0000&limit=2", f"{BASE}?cursor=0001", f"{BASE}?cursor=0002"]
    assert [p["http_status"] for p in pages] == [200, 200, 200]


def test_failing_page_is_kept_after_bounded_retries_and_ends_chain():
    calls = []

    def get(url):
        calls.append(url)
        return 503, "down"

    policy = http.FetchPolicy(max_retries=3, backoff=0.0)
    pages = list(http.walk_chain(get, "magento", "orders", f"{BASE}?cursor=9000", None, http.TokenBucket(1000.0), policy, http.utc_now))
    assert len(calls) == 4 and len(pages) == 1 and pages[0]["http_status"] == 503 and pages[0]["next_page_url"] is None


def test_token_bucket_spaces_requests_by_the_rate():
    now = [0.0]
    slept = []

    def sleep(seconds):
        slept.append(seconds)
        now[0] += seconds

    bucket = http.TokenBucket(2.0, clock=lambda: now[0], sleep=sleep)
    for _ in range(5):
        bucket.take()
    assert now[0] == 2.0 and http.rate_limit("shopify") == 2.0 and http.rate_limit("other") == 5.0


def test_fetch_pages_runs_chains_per_platform_in_tasks(spark):
    requests = spark.createDataFrame(
        [("shopify", "orders", f"{BASE}?cursor=0000", "limit=2"), ("magento", "orders", f"{BASE}?cursor=9000", None)],
        "platform string, endpoint string, start_url string, params string",
    )
    policy = http.FetchPolicy(max_retries=1, backoff=0.0)
    service = fake_service()

    def factory():
        # Defined here so Spark ships it to the workers by value, with its made-up answers.
        calls: dict[str, int] = {}

        def get(url: str):
            n = calls.get(url, 0)
            calls[url] = n + 1
            served = service.get(url, [(404, "no such page")])
            return served[min(n, len(served) - 1)]

        return get

    rows = http.fetch_pages(requests, transport_factory=factory, policy=policy).collect()
    by_platform = {}
    for r in rows:
        by_platform.setdefault(r._source_system, []).append(r.http_status)
    assert by_platform == {"shopify": [200, 200, 200], "magento": [503]}
    assert len({r.page_id for r in rows}) == len(rows)


def test_analytics_feed_requests_one_chain_per_date_slice(spark, scratch):
    import datetime as dt

    from retail_lake.sources import analytics

    requests = analytics.report_requests(
        spark, "google_analytics", "reports", "https://ga.example.test/v1", dt.date(2026, 1, 1), dt.date(2026, 1, 5), 2
    ).collect()
    assert [r.start_url.split("?")[1] for r in requests] == [
        "start_date=2026-01-01&end_date=2026-01-02",
        "start_date=2026-01-03&end_date=2026-01-04",
        "start_date=2026-01-05&end_date=2026-01-05",
    ]
    assert requests[0].params.startswith("dimensions=date,") and "metrics=sessions" in requests[0].params

    def factory():
        # A made-up report service for the test: every slice answers with two rows on one page.
        def get(url: str):
            return 200, json.dumps({"rows": [{"date": url[-10:], "sessions": 3}, {"date": url[-10:], "sessions": 4}]})

        return get

    landed = analytics.extract_feed(
        spark, "mixpanel", "export", "https://mp.example.test", dt.date(2026, 1, 1), dt.date(2026, 1, 3),
        f"{scratch}/raw", dt.datetime(2026, 7, 1, 6, tzinfo=dt.timezone.utc), factory,
    )
    pages = spark.read.parquet(f"{scratch}/raw/raw/analytics/mixpanel/export").collect()
    assert landed == 3 and len(pages) == 3 and {p._source_system for p in pages} == {"mixpanel"}
    try:
        analytics.report_requests(spark, "mixpanel", "reports", "https://mp.example.test", dt.date(2026, 1, 1), dt.date(2026, 1, 1))
    except ValueError:
        pass
    else:
        raise AssertionError("an endpoint the platform lacks must be refused")
