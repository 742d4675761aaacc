"""Queries without reference SQL against brute-force answers computed in plain Python."""

from __future__ import annotations

import math
import re

import pandas as pd
import pytest

from retail_lake import jobs
from retail_lake.functions.columns import EMAIL_PATTERN

# Python spells "end of string" \Z where Spark's Java regex uses \z.
EMAIL = re.compile(EMAIL_PATTERN.replace(r"\z", r"\Z"))


def read(raw_dir: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{raw_dir}/{table}.parquet")


def brute_identity(raw_dir: str) -> dict[tuple[str, int], tuple[int, int]]:
    parent: dict[tuple[str, int], tuple[str, int]] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb

    def present(v) -> bool:
        return v is not None and not (isinstance(v, float) and math.isnan(v)) and v is not pd.NA

    for table in ("web_sessions", "web_events"):
        for v, c in read(raw_dir, table)[["visitor_id", "customer_id"]].itertuples(index=False):
            if present(v):
                find(("visitor", int(v)))
            if present(c):
                find(("customer", int(c)))
            if present(v) and present(c):
                union(("visitor", int(v)), ("customer", int(c)))
    by_email: dict[str, tuple[str, int]] = {}
    for table, kind, column in (("shop_customers", "customer", "customer_id"), ("crm_contacts", "contact", "contact_id")):
        for node, email in read(raw_dir, table)[[column, "email"]].itertuples(index=False):
            if not present(node):
                continue
            find((kind, int(node)))
            if isinstance(email, str):
                key = email.strip(" ").lower()
                if key and EMAIL.match(key):
                    if key in by_email:
                        union((kind, int(node)), by_email[key])
                    else:
                        by_email[key] = (kind, int(node))
    members: dict[tuple[str, int], list[tuple[str, int]]] = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    out = {}
    for group in members.values():
        smallest = min(n[1] for n in group)
        for node in group:
            out[node] = (smallest, len(group))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_identity_graph_matches_union_find(spark, data_root, folder):
    raw_dir = f"{data_root}/{folder}"
    got = {(r.node_type, r.node_id): (r.cluster_id, r.cluster_size) for r in jobs.identity_graph(spark, raw_dir).collect()}
    assert got == brute_identity(raw_dir)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_daily_visitors_within_three_percent(spark, data_root, folder):
    raw_dir = f"{data_root}/{folder}"
    events = read(raw_dir, "web_events")
    events["day"] = pd.to_datetime(events["event_ts"]).dt.date
    exact = events.groupby("day", dropna=False).agg(events=("day", "size"), visitors=("visitor_id", "nunique"))
    got = {r.report_date: (r.events, r.visitors) for r in jobs.approx_daily_visitors(spark, raw_dir).collect()}
    assert len(got) == len(exact)
    for day, row in exact.iterrows():
        n, v = got[None if pd.isna(day) else day]
        assert n == row["events"]
        assert abs(v - row["visitors"]) <= 0.03 * row["visitors"], (day, v, row["visitors"])


def exact_quantile(values: list[float], q: float) -> float:
    ordered = sorted(values)
    return ordered[max(0, math.ceil(q * len(ordered)) - 1)]


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_order_value_quantiles_within_rank_error(spark, data_root, folder):
    raw_dir = f"{data_root}/{folder}"
    orders = jobs._silver(spark, raw_dir, "silver_orders").select("source", "total_amount").toPandas()
    orders = orders[orders["total_amount"].notna()]
    for r in jobs.approx_order_value_quantiles(spark, raw_dir).collect():
        values = [float(v) for v in orders[orders["source"].isna() if r.source is None else orders["source"] == r.source]["total_amount"]]
        assert r.orders == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            low, high = exact_quantile(values, max(q - 0.01, 0.0)), exact_quantile(values, min(q + 0.01, 1.0))
            assert low <= got <= high, (r.source, q, got, low, high)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_pages_within_bounds(spark, data_root, folder):
    raw_dir = f"{data_root}/{folder}"
    events = read(raw_dir, "web_events")
    views = events[events["event_type"].str.strip(" ").str.lower() == "page_view"]
    exact = views.groupby("page_url").size().sort_values(ascending=False)
    n = len(views)
    got = jobs.approx_top_pages(spark, raw_dir).collect()
    assert len(got) == min(20, len(exact)) and [r.rank for r in got] == list(range(1, len(got) + 1))
    twentieth = exact.iloc[min(20, len(exact)) - 1]
    listed = {r.page_url for r in got}
    for r in got:
        assert abs(r.views - exact[r.page_url]) <= 0.005 * n
        assert exact[r.page_url] >= twentieth - 0.01 * n
    for url, count in exact.items():
        if count > twentieth + 0.01 * n:
            assert url in listed


def test_custom_sql_model_equals_grouping_current_orders(spark, small_dir):
    from helpers import assert_same_rows

    orders = jobs._silver(spark, small_dir, "silver_orders").toPandas()
    orders["report_date"] = pd.to_datetime(orders["order_date"]).dt.date
    expected = (
        orders.groupby(["report_date", "currency", "financial_status"], dropna=False)
        .agg(order_count=("order_id", "count"), revenue=("total_amount", lambda s: s.dropna().sum() if s.notna().any() else None))
        .reset_index()
    )
    assert_same_rows(jobs.custom_model(spark, small_dir).toPandas(), expected)


def test_source_hook_applies_between_cleaning_and_dedup(spark, small_dir):
    from helpers import assert_same_rows

    plain = jobs.silver_orders(spark, small_dir).toPandas()
    plain["channel"] = plain["channel"].str.lower()
    plain["currency"] = plain["currency"].str.upper()
    assert_same_rows(jobs.source_hook(spark, small_dir).toPandas(), plain)
