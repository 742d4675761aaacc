"""Web tracking set against orders: an audit of tracked purchases, and what each channel contributes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lake.functions.columns import utc_date
from retail_lake.operators.asof import carry_forward
from retail_lake.plans.gold import ATTRIBUTION_WINDOW_HOURS, latest_session_rows, money_sum


def purchase_tracking_audit(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Each order beside the purchases that web tracking saw for it, and purchases without an order.

    Purchases are summed per order before the join, so the many that carry no order id meet as one row.
    """
    purchases = (
        events.where(F.lower("event_type") == "purchase")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("purchase_events"), money_sum("revenue").alias("tracked_revenue"))
        .alias("p")
    )
    known = orders.select(
        "order_id",
        utc_date(F.col("order_date")).alias("report_date"),
        "source",
        F.col("total_amount").alias("order_total"),
        F.lit(True).alias("known"),
    ).alias("o")
    status = (
        F.when(F.col("order_id").isNull() | F.col("known").isNull(), "unknown_order")
        .when(F.col("purchase_events") == 0, "untracked")
        .when(F.col("purchase_events") > 1, "repeated")
        .when(F.col("tracked_revenue") == F.col("order_total"), "matched")
        .otherwise("amount_differs")
    )
    return (
        known.join(purchases, F.col("o.order_id").eqNullSafe(F.col("p.order_id")), "full")
        .select(
            F.coalesce("o.order_id", "p.order_id").alias("order_id"),
            "report_date",
            "source",
            "order_total",
            F.coalesce("purchase_events", F.lit(0)).cast("bigint").alias("purchase_events"),
            "tracked_revenue",
            "known",
        )
        .withColumn("status", status)
        .drop("known")
    )


def sessions_with_next_order(sessions: DataFrame, orders: DataFrame, hours: int = ATTRIBUTION_WINDOW_HOURS) -> DataFrame:
    """Each customer's sessions with the first order that follows within `hours` (null if none does).

    Sessions and orders are read backwards in time, and each order is carried to the sessions before
    it. Columns: customer_id, session_start, session_id, channel, led_to (order_id, ordered_at, amount).
    """
    order = F.struct(
        "order_id", F.col("order_date").alias("ordered_at"), F.coalesce("total_amount", F.lit(0)).alias("amount")
    )
    placed = orders.where("customer_id is not null and order_date is not null").select(
        "customer_id", F.col("order_date").alias("at"), "order_id", order.alias("order")
    )
    visits = sessions.where("customer_id is not null").select(
        "customer_id", F.col("session_start").alias("at"), "session_id", "channel", F.lit(True).alias("visit")
    )
    backwards = placed.unionByName(visits, allowMissingColumns=True).withColumns(
        {
            "day": -F.unix_date(utc_date(F.col("at"))).cast("bigint") * 1000,  # one block of the carry for each day
            "time": -F.unix_micros("at"),
            "is_visit": F.col("visit").isNotNull(),
            "last_id": -F.col("order_id"),
        }
    )
    carried = carry_forward(backwards, "customer_id", ["day", "time", "is_visit", "last_id", "session_id"], "order", "next")
    in_time = F.unix_micros("next.ordered_at") - F.unix_micros("at") <= hours * 3_600_000_000
    return carried.where("visit").select(
        "customer_id",
        F.col("at").alias("session_start"),
        "session_id",
        "channel",
        F.when(in_time, F.col("next")).alias("led_to"),
    )


def journey_steps(visits: DataFrame) -> DataFrame:
    """How often each channel follows another in a journey: (previous, channel, starts, ordered, steps).

    A journey is a longest run of a customer's sessions that lead to the same order, or all to none.
    Each session is there twice, once to be read by the next and once to read the last one, so that a
    customer with very many sessions is spread over tasks by day like any other.
    """
    seen = F.struct("channel", "led_to")
    twice = visits.select("*", F.inline(F.array(
        F.struct(F.lit(0).alias("turn"), F.lit(None).cast(visits.select(seen).schema[0].dataType).alias("seen")),
        F.struct(F.lit(1).alias("turn"), seen.alias("seen")),
    )))
    linked = carry_forward(twice, "customer_id", ["session_start", "session_id", "turn"], "seen", "last").where("turn = 0")
    starts = F.col("last").isNull() | ~F.col("last.led_to").eqNullSafe(F.col("led_to"))
    return (
        linked.select(
            F.when(~starts, F.col("last.channel")).alias("previous"),
            "channel",
            starts.alias("starts"),
            F.col("led_to").isNotNull().alias("ordered"),
        )
        .groupBy("previous", "channel", "starts", "ordered")
        .agg(F.count(F.lit(1)).alias("steps"))
    )


def removal_effects(steps: pd.DataFrame) -> pd.DataFrame:
    """Sessions of each channel, and the share of orders lost if every step into it ended the journey.

    Journeys are a Markov chain over channels. With the expected visits N = (1 - Q)^-1 of its inner
    steps Q, a journey reaches channel c with probability N[start, c] / N[c, c], and all orders won
    after that are lost without c.
    """
    channels, codes = np.unique(steps["channel"].map(lambda c: (c is not None, c or "")), return_inverse=True)
    place = {tuple(c): i for i, c in enumerate(channels)}
    count = steps["steps"].to_numpy(float)
    size = len(place)
    sessions, first, orders, inner = np.zeros(size), np.zeros(size), np.zeros(size), np.zeros((size, size))
    starts, ordered = steps["starts"].to_numpy(bool), steps["ordered"].to_numpy(bool)
    np.add.at(sessions, codes, count)
    np.add.at(first, codes[starts], count[starts])
    previous = np.array([place[(c is not None, c or "")] for c in steps["previous"][~starts]], dtype=int)
    np.add.at(inner, (previous, codes[~starts]), count[~starts])
    # Sessions of journeys to an order that no other session follows are the ones that ordered.
    np.add.at(orders, codes[ordered], count[ordered])
    np.add.at(orders, previous[ordered[~starts]], -count[~starts & ordered])
    visits = np.linalg.inv(np.eye(size) - inner / sessions[:, None])
    wins = visits @ (orders / sessions)
    start = first / first.sum()
    total = start @ wins
    reached = start @ visits / np.diag(visits)
    effect = reached * wins / total if orders.sum() else np.zeros(size)
    names = [text if known else None for known, text in place]
    return pd.DataFrame({"channel": names, "sessions": sessions.astype("int64"), "removal_effect": effect})


def channel_contribution(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders and revenue credited to channels by how many orders would be lost without each.

    `sessions` are silver sessions. The chain of channels is solved in one task from a table with at
    most four rows for each pair of channels, whatever the number of sessions.
    """
    latest = latest_session_rows(sessions).withColumn("channel", F.lower("channel"))
    visits = sessions_with_next_order(latest, orders)
    won = visits.where("led_to is not null").select("led_to.*").distinct()
    revenue = F.coalesce(F.sum("amount"), F.lit(0)).cast("double")
    totals = won.agg(F.struct(F.count(F.lit(1)).alias("orders"), revenue.alias("revenue"))).scalar()

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps = [batch for batch in batches if len(batch)]
        if steps:
            effects = removal_effects(pd.concat(steps, ignore_index=True))
            total = effects["removal_effect"].sum()
            yield effects.assign(share=effects["removal_effect"] / total if total else 0.0)

    effects = journey_steps(visits).repartition(1).mapInPandas(
        solve, "channel string, sessions bigint, removal_effect double, share double"
    )
    return effects.select(
        "channel",
        "sessions",
        "removal_effect",
        (F.col("share") * totals["orders"]).alias("credited_orders"),
        (F.col("share") * totals["revenue"]).alias("credited_revenue"),
    )
