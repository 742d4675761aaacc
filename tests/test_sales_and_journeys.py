"""Sales and tracking reports: hand-built rows, and channel credit against a plain re-computation."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from itertools import groupby

import numpy as np
import pytest

from retail_lake import jobs
from retail_lake.plans import journeys, sales

DAY = dt.datetime(2026, 3, 1, 12)
ORDER = "order_id bigint, customer_id bigint, order_date timestamp, total_amount decimal(18,2)"
VISIT = (
    "session_id string, customer_id bigint, session_start timestamp, channel string, "
    "_ingestion_date date, _raw_filename string"
)


def credit_by_hand(sessions: list, orders: list) -> dict:
    """Channel -> (sessions, removal effect, orders, revenue), with the chain solved anew for each removal."""
    steps, won, visits = Counter(), {}, Counter()
    for customer in {s["customer_id"] for s in sessions if s["customer_id"] is not None}:
        mine = sorted((s for s in sessions if s["customer_id"] == customer), key=lambda s: (s["session_start"], s["session_id"]))
        bought = [o for o in orders if o["customer_id"] == customer and o["order_date"]]

        def leads_to(s):
            later = [o for o in bought if dt.timedelta(0) <= o["order_date"] - s["session_start"] <= dt.timedelta(hours=168)]
            return min(((o["order_date"], o["order_id"]) for o in later), default=None)

        for order, run in groupby(mine, key=leads_to):
            path = [("channel", s["channel"]) for s in run]
            visits.update(path)
            steps.update(zip(["start", *path], [*path, "order" if order else "end"]))
            if order:
                won[order[1]] = next(o["total_amount"] or 0 for o in bought if o["order_id"] == order[1])
    states = ["start", *visits]

    def reach(removed=None) -> float:
        matrix, wins = np.eye(len(states)), np.zeros(len(states))
        for (a, b), n in steps.items():
            share = n / sum(m for (x, _), m in steps.items() if x == a)
            if b == "order":
                wins[states.index(a)] += share
            elif b != "end" and b != removed:
                matrix[states.index(a), states.index(b)] -= share
        return np.linalg.solve(matrix, wins)[0]

    effects = {c: 1 - reach(c) / reach() if won else 0.0 for c in visits}
    total = sum(effects.values()) or 1
    revenue = float(sum(won.values()))
    return {c[1]: (visits[c], e, e / total * len(won), e / total * revenue) for c, e in effects.items()}


def assert_credit(rows: list, expected: dict) -> None:
    assert len(rows) == len(expected)
    for row in rows:
        assert tuple(row)[1:] == pytest.approx(expected[row["channel"]], rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_channel_credit_equals_a_plain_computation(spark, folder, request):
    raw_dir = request.getfixturevalue(folder)
    sessions = jobs.fact_sessions_frame(spark, raw_dir).select("session_id", "customer_id", "session_start", "channel").collect()
    orders = jobs._silver(spark, raw_dir, "silver_orders").select("order_id", "customer_id", "order_date", "total_amount").collect()
    assert_credit(jobs.channel_contribution(spark, raw_dir).collect(), credit_by_hand(sessions, orders))


def test_channel_credit_of_ties_and_limits(spark):
    hour = dt.timedelta(hours=1)
    placed = [(1, 7, DAY, Decimal(10)), (2, 7, DAY, Decimal(99)), (3, 7, DAY + 400 * hour, None), (4, None, DAY, Decimal(5)), (5, 8, None, Decimal(5))]
    seen = [
        ("a", 7, DAY - 169 * hour, "Mail"),  # an hour too early for any order
        ("b", 7, DAY - 168 * hour, "mail"),
        ("c", 7, DAY, None),  # at the time of two orders: the smaller id counts
        ("d", 7, DAY + 399 * hour, "ads"),
        ("e", 8, DAY, "ads"),
        ("f", None, DAY, "ads"),
    ]
    orders = spark.createDataFrame(placed, ORDER)
    sessions = spark.createDataFrame([(*s, DAY.date(), "f") for s in seen], VISIT)
    led = {r["session_id"]: r["led_to"] and r["led_to"]["order_id"] for r in journeys.sessions_with_next_order(sessions, orders).collect()}
    assert led == {"a": None, "b": 1, "c": 1, "d": 3, "e": None}
    lower = [r.asDict() | {"channel": r["channel"] and r["channel"].lower()} for r in sessions.collect()]
    assert_credit(journeys.channel_contribution(sessions, orders).collect(), credit_by_hand(lower, orders.collect()))
    none = journeys.channel_contribution(sessions, orders.limit(0)).collect()
    assert {tuple(r) for r in none} == {("mail", 2, 0, 0, 0), (None, 1, 0, 0, 0), ("ads", 2, 0, 0, 0)}
    assert journeys.channel_contribution(sessions.limit(0), orders).collect() == []


def test_pairs_ignore_repeats_order_and_empty_skus(spark):
    baskets = [["b", " B ", "a"], ["A", "b", None, " "], ["c"], None, [], ["c", "a"]]
    orders = spark.createDataFrame(
        [([(s,) for s in b] if b is not None else None,) for b in baskets], "line_items array<struct<sku:string>>"
    )
    rows = {tuple(r) for r in sales.products_bought_together(orders).collect()}
    assert rows == {("A", "B", 2, 3, 2, 2 * 4 / 6), ("A", "C", 1, 3, 2, 4 / 6)}


def test_prices_in_force_at_the_time_of_the_order(spark):
    products = spark.createDataFrame(
        [
            (1, "x", "eur", Decimal(5), DAY, DAY.date(), "f"),
            (2, " X", "EUR ", Decimal(6), DAY, DAY.date(), "f"),  # same time: the greater id counts
            (1, "x", "eur", None, DAY + dt.timedelta(hours=1), DAY.date(), "f"),
            (1, "x", "eur", Decimal(9), DAY + dt.timedelta(hours=2), DAY.date(), "f"),
            (3, None, "eur", Decimal(1), DAY, DAY.date(), "f"),
        ],
        "product_id bigint, sku string, currency string, price decimal(18,2), updated_at timestamp, _ingestion_date date, _raw_filename string",
    )
    line = "array<struct<sku:string,quantity:int,unit_price:decimal(18,2)>>"
    at = [DAY - dt.timedelta(seconds=1), DAY, DAY + dt.timedelta(hours=1), DAY + dt.timedelta(hours=2)]
    orders = spark.createDataFrame(
        [(t, "EUR", [("X ", 2, Decimal(3)), ("", 1, Decimal(1))]) for t in at] + [(None, None, [("x", 1, None)])],
        f"order_date timestamp, currency string, line_items {line}",
    )
    rows = {(r["report_date"], r["sku"]): tuple(r)[2:] for r in sales.price_realisation(orders, products).collect()}
    assert rows == {
        (DAY.date(), "X"): (3, 1, 6, Decimal(42), Decimal(18), 18 / 42),
        (DAY.date(), None): (0, 4, 0, Decimal(0), Decimal(0), None),
        (None, "X"): (0, 1, 0, Decimal(0), Decimal(0), None),
    }


def test_restatements_follow_a_moved_order_and_skip_old_versions(spark):
    def day(n):
        return DAY + dt.timedelta(days=n)

    def version(order, updated, ordered, amount, landed):
        return (order, day(updated), day(ordered), amount and Decimal(amount), day(landed).date(), "f")

    landed = spark.createDataFrame(
        [
            version(1, 0, 0, 10, 0),
            version(1, 0, 0, 10, 1),  # a copy
            version(1, 2, 1, 12, 2),  # moved to the next date
            version(1, 1, 0, 99, 3),  # an older version that lands late
            version(None, 0, 0, None, 0),
        ],
        "order_id bigint, updated_at timestamp, order_date timestamp, total_amount decimal(18,2), _ingestion_date date, _raw_filename string",
    )
    date = [day(n).date() for n in range(3)]
    rows = {tuple(r) for r in sales.revenue_restatements(landed).collect()}
    assert rows == {(date[0], date[0], 0, 2, 0, 10), (date[0], date[2], 2, 1, 10, 0), (date[1], date[2], 0, 1, 0, 12)}


def test_purchases_without_an_order_id_meet_in_one_row(spark):
    orders = spark.createDataFrame(
        [(1, DAY, "web", Decimal(5)), (2, DAY, "web", None), (None, DAY, "app", Decimal(7))],
        "order_id bigint, order_date timestamp, source string, total_amount decimal(18,2)",
    )
    events = spark.createDataFrame(
        [(1, "Purchase", Decimal(5)), (None, "purchase", Decimal(1)), (None, "purchase", None), (9, "purchase", None), (2, "view", None)],
        "order_id bigint, event_type string, revenue decimal(18,2)",
    )
    rows = {(r["order_id"], r["source"], r["purchase_events"], r["tracked_revenue"], r["status"]) for r in journeys.purchase_tracking_audit(orders, events).collect()}
    assert rows == {
        (1, "web", 1, Decimal(5), "matched"),
        (2, "web", 0, None, "untracked"),
        (None, "app", 2, Decimal(1), "unknown_order"),
        (9, None, 1, None, "unknown_order"),
    }
