"""Fetching paged APIs into raw page rows, within each platform's request budget.

A page chain (first page, then each next_page_url) must be fetched in order, but chains are
independent. Chains are grouped by platform: every platform's chains run in one task so a single
token bucket holds the platform's request rate (shopify 2/s, magento 10/s, woocommerce 5/s, any
other host 5/s), while different platforms run in parallel tasks. Tasks stream their pages out
in Arrow batches (mapInPandas), so a long crawl never sits whole in memory.

Failed requests (connection errors, 429 and 5xx answers) are retried a bounded number of times
with exponential backoff; a page that still fails is kept with its status and ends its chain.
Query parameters go on the first request only; next-page links are followed as given. A link
back to a page already fetched in the same chain ends the chain. The fetched rows are the raw
api_pages table: landed once, and everything downstream (decoding, walking, typing) works on it.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lake.settings import COMMERCE_PLATFORMS, DEFAULT_RATE_LIMIT

PAGE_SCHEMA = (
    "page_id bigint, _source_system string, endpoint string, request_url string, "
    "next_page_url string, http_status int, body string, fetched_at timestamp"
)

PAGE_COLUMNS = [c.strip().split(" ")[0] for c in PAGE_SCHEMA.split(",")]

# A transport takes a URL and returns (http status, body text); it raises on connection errors.
Transport = Callable[[str], tuple[int, str]]

CONNECTION_ERROR = 599  # stands for an answer that never came
RETRY_STATUSES = frozenset({429, 500, 502, 503, 504, CONNECTION_ERROR})


def urllib_transport(timeout: float = 30.0, headers: dict[str, str] | None = None) -> Transport:
    """A transport over the standard library; non-2xx answers are returned, not raised."""

    def get(url: str) -> tuple[int, str]:
        request = urllib.request.Request(url, headers=headers or {})
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, response.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")

    return get


class TokenBucket:
    """At most `rate` requests per second on average, bursts of at most one."""

    def __init__(self, rate: float, clock: Callable[[], float] = time.monotonic, sleep=time.sleep):
        self.interval = 1.0 / rate if rate > 0 else 0.0
        self.clock, self.sleep = clock, sleep
        self.next_at = clock()

    def take(self) -> None:
        now = self.clock()
        if now < self.next_at:
            self.sleep(self.next_at - now)
            now = self.next_at
        self.next_at = now + self.interval


def rate_limit(platform: str) -> float:
    known = COMMERCE_PLATFORMS.get(platform)
    return known.rate_limit if known else DEFAULT_RATE_LIMIT


def with_params(url: str, params: str | None) -> str:
    """The first request's URL: the start URL with the chain's query parameters added once."""
    if not params:
        return url
    joiner = "&" if urllib.parse.urlsplit(url).query else "?"
    return f"{url}{joiner}{params}"


def next_link(status: int, body: str) -> str | None:
    if status != 200:
        return None
    try:
        parsed = json.loads(body)
    except ValueError:
        return None
    link = parsed.get("next_page_url") if isinstance(parsed, dict) else None
    return link or None


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class FetchPolicy:
    max_retries: int = 3
    backoff: float = 0.5


def fetch_with_retries(get: Transport, url: str, bucket: TokenBucket, policy: FetchPolicy, sleep=time.sleep) -> tuple[int, str]:
    """One page, retried on connection errors and retryable statuses, each try within budget."""
    attempt = 0
    while True:
        bucket.take()
        try:
            status, body = get(url)
        except OSError as err:
            status, body = CONNECTION_ERROR, f"connection error: {err}"
        if status not in RETRY_STATUSES or attempt >= policy.max_retries:
            return status, body
        sleep(policy.backoff * (2**attempt))
        attempt += 1


def walk_chain(
    get: Transport, platform: str, endpoint: str, start: str, params: str | None,
    bucket: TokenBucket, policy: FetchPolicy, now: Callable[[], dt.datetime],
) -> Iterator[dict]:
    """Fetch one chain page by page; yields page rows (page_id filled in by the caller)."""
    url: str | None = with_params(start, params)
    seen: set[str] = set()
    while url and url not in seen:
        seen.add(url)
        status, body = fetch_with_retries(get, url, bucket, policy)
        link = next_link(status, body)
        yield {
            "_source_system": platform,
            "endpoint": endpoint,
            "request_url": url,
            "next_page_url": link,
            "http_status": status,
            "body": body,
            "fetched_at": now(),
        }
        url = link


def fetch_pages(
    requests: DataFrame,
    transport_factory: Callable[[], Transport] = urllib_transport,
    policy: FetchPolicy = FetchPolicy(),
    batch_rows: int = 500,
) -> DataFrame:
    """Fetch every chain of `requests` (platform, endpoint, start_url, params) into page rows.

    Chains of one platform share a task and its token bucket; platforms run in parallel. Page
    ids are unique: the task's partition id in the high bits, a running number below.
    """
    platforms = requests.select("platform").distinct().count()
    by_platform = requests.repartition(max(1, platforms), "platform").sortWithinPartitions("platform", "start_url")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        get = transport_factory()
        part = TaskContext.get().partitionId() if TaskContext.get() else 0
        buckets: dict[str, TokenBucket] = {}
        out: list[dict] = []
        seq = 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                bucket = buckets.setdefault(row.platform, TokenBucket(rate_limit(row.platform)))
                chain = walk_chain(get, row.platform, row.endpoint, row.start_url, row.params, bucket, policy, utc_now)
                for page in chain:
                    page["page_id"] = (part << 40) | seq
                    seq += 1
                    out.append(page)
                    if len(out) >= batch_rows:
                        yield pd.DataFrame(out, columns=PAGE_COLUMNS)
                        out = []
        if out:
            yield pd.DataFrame(out, columns=PAGE_COLUMNS)

    pages = by_platform.select("platform", "endpoint", "start_url", F.col("params").cast("string")).mapInPandas(
        run, PAGE_SCHEMA
    )
    return pages


def land_pages(pages: DataFrame, path: str, as_of: dt.datetime) -> int:
    """Write fetched pages once into the raw zone (partitioned by landing day and platform);
    decoding and walking then read this table instead of fetching again."""
    from retail_lake.operators.clean import stamp_ingestion
    from retail_lake.sources.zones import write_raw

    return write_raw(stamp_ingestion(pages, as_of), path)
