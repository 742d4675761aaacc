"""Repeat purchase scores: what they count, what they may look at, and how well they rank."""

from __future__ import annotations

import datetime as dt

import pytest

from retail_lake.plans.propensity import repeat_purchase_scores

CUTOFF = dt.datetime(2026, 6, 1)
ORDER, VISIT = "customer_id bigint, order_date timestamp", "customer_id bigint, session_start timestamp"


def days(n: float) -> dt.datetime:
    return CUTOFF + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def steady_and_gone(spark):
    """Customers made up for the test: even ids order every 20 days, odd ids stopped at different times."""
    orders = []
    for customer in range(120):
        stop = 40 if customer % 2 == 0 else -150 + customer
        orders += [(customer, days(n + customer % 20)) for n in range(-200, 40, 20) if n + customer % 20 < stop]
    orders += [(None, days(-5)), (7, None), (500, days(0)), (501, days(30)), (501, days(-1))]
    return spark.createDataFrame(orders, ORDER), spark.createDataFrame([(0, days(-3)), (None, days(-3))], VISIT)


def scored(orders, sessions) -> dict:
    return {r["customer_id"]: tuple(r)[1:] for r in repeat_purchase_scores(orders, sessions, CUTOFF)[0].collect()}


def test_counts_outcomes_and_ranks(steady_and_gone):
    orders, sessions = steady_and_gone
    rows = scored(orders, sessions)
    placed = [(r[0], r[1]) for r in orders.collect() if r[0] is not None and r[1]]
    assert {c: row[:2] for c, row in rows.items()} == {
        c: (
            sum(1 for d, at in placed if d == c and at < CUTOFF),
            any(d == c and CUTOFF <= at < days(30) for d, at in placed),
        )
        for c in {d for d, at in placed if at < CUTOFF}
    }
    steady = [rows[c][2] for c in range(0, 120, 2)]
    gone = [rows[c][2] for c in range(1, 100, 2)]
    assert min(steady) > max(gone)


def test_scores_ignore_what_came_after_the_cutoff(steady_and_gone):
    orders, sessions = steady_and_gone
    later = sessions.unionByName(sessions.sparkSession.createDataFrame([(1, days(2))], VISIT))
    before = scored(orders.where(orders.order_date < CUTOFF), sessions)
    assert {c: r[2] for c, r in scored(orders, later).items()} == pytest.approx({c: r[2] for c, r in before.items()})


def test_without_earlier_customers(spark):
    sessions = spark.createDataFrame([], VISIT)
    scores, quality = repeat_purchase_scores(spark.createDataFrame([(1, days(-2)), (1, days(3))], ORDER), sessions, CUTOFF)
    assert [tuple(r) for r in scores.collect()] == [(1, 1, True, 0.5)] and quality is None
    assert repeat_purchase_scores(spark.createDataFrame([], ORDER), sessions, CUTOFF)[0].collect() == []
    # One outcome only: nobody ever came back.
    scores, quality = repeat_purchase_scores(spark.createDataFrame([(1, days(-100)), (2, days(-90))], ORDER), sessions, CUTOFF)
    assert [r["score"] for r in scores.collect()] == [0, 0] and quality is None
