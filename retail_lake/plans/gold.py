"""Gold models: facts, dimensions and daily aggregates built from silver tables.

Each builder is a pure function from silver DataFrames to one gold DataFrame; reading and writing
is done by the registry (plans.registry). Money sums stay decimal; ratios are doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_lake.functions.columns import normalised_email, strip_spaces, utc_date
from retail_lake.operators.asof import carry_forward
from retail_lake.operators.dedup import _newest_first, keep_first
from retail_lake.plans.silver import normalised_campaign

MONEY_TOTAL = T.DecimalType(28, 2)
ATTRIBUTION_WINDOW_HOURS = 168

def money_sum(col: Column | str) -> Column:
    return F.sum(col).cast(MONEY_TOTAL)


def agg_daily_revenue(orders: DataFrame) -> DataFrame:
    """Revenue, order count, distinct customers and average order value per UTC order date,
    channel and source.

    order_count counts non-null order ids (not distinct); aov is the mean of the non-null amounts,
    computed from the exact decimal sum, so it can differ from revenue / order_count.
    """
    amount = F.col("total_amount")
    return orders.groupBy(
        utc_date(F.col("order_date")).alias("report_date"), F.col("channel"), F.col("source")
    ).agg(
        F.count("order_id").alias("order_count"),
        money_sum(amount).alias("revenue"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.try_divide(F.sum(amount).cast("double"), F.count(amount)).alias("aov"),
    )


def paid_per_order(payments: DataFrame) -> DataFrame:
    """Sum of successful payment amounts per order (refunds are negative amounts)."""
    return (
        payments.where((F.col("status") == "success") & F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(money_sum("amount").alias("paid_amount"))
    )


def payment_status(paid: Column, total: Column) -> Column:
    return (
        F.when(paid.isNull() | (paid <= 0), F.lit("unpaid"))
        .when(total.isNotNull() & (paid >= total), F.lit("paid"))
        .otherwise(F.lit("partial"))
    )


def orders_with_payments(orders: DataFrame, payments: DataFrame | None) -> DataFrame:
    """Current orders with paid_amount and payment_status; payments of unknown orders drop out."""
    base = orders.select(
        "order_id",
        "customer_id",
        utc_date(F.col("order_date")).alias("report_date"),
        "channel",
        "source",
        "total_amount",
        "line_items",
    )
    if payments is None:
        paid = base.withColumn("paid_amount", F.lit(None).cast(MONEY_TOTAL))
    else:
        paid = base.join(paid_per_order(payments), "order_id", "left")
    return paid.withColumn(
        "payment_status", payment_status(F.col("paid_amount"), F.col("total_amount"))
    )


FACT_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "report_date",
    "channel",
    "source",
    "line_number",
    "sku",
    "quantity",
    "line_amount",
    "total_amount",
    "paid_amount",
    "payment_status",
)


def fact_orders(orders: DataFrame, payments: DataFrame | None) -> DataFrame:
    """One row per order line with the order's payment status.

    An order without lines gives one row whose line_amount is the order total. Explosion is a
    map-side operation, so a customer with very long line lists adds no shuffle skew.
    """
    paid = orders_with_payments(orders, payments)
    has_lines = F.coalesce(F.size("line_items"), F.lit(0)) > 0
    lines = paid.withColumn("_has_lines", has_lines).select(
        "*", F.explode_outer("line_items").alias("_line")
    )
    return lines.select(
        "order_id",
        "customer_id",
        "report_date",
        "channel",
        "source",
        F.col("_line.line_number").alias("line_number"),
        F.col("_line.sku").alias("sku"),
        F.col("_line.quantity").alias("quantity"),
        F.when(F.col("_has_lines"), F.col("_line.line_amount"))
        .otherwise(F.col("total_amount"))
        .alias("line_amount"),
        "total_amount",
        "paid_amount",
        "payment_status",
    )


def latest_session_rows(sessions: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per session_id: the latest landing, then the greatest raw file name, then the greatest
    other columns in their order.

    With `columns`, session_id among them, only these are returned. Rows that tie up to the last of
    them are equal in all of them, so columns after it can't matter: they are neither compared nor
    shuffled.
    """
    landing = ["_ingestion_date", "_raw_filename"]
    if columns is not None:
        others = [c for c in sessions.columns if c not in landing]
        last = max(others.index(c) for c in columns if c in others)
        sessions = sessions.select(*others[: last + 1], *landing)
    latest = keep_first(sessions, ["session_id"], _newest_first(sessions, landing, exclude=["session_id"]))
    return latest if columns is None else latest.select(*columns)


def session_event_totals(events: DataFrame) -> DataFrame:
    """Per session: events, purchase events and their revenue (partial aggregation map-side)."""
    purchase = F.lower(F.col("event_type")) == "purchase"
    return (
        events.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count_if(purchase).alias("conversions"),
            F.sum(F.when(purchase, F.col("revenue"))).cast(MONEY_TOTAL).alias("revenue"),
        )
    )


def fact_sessions(sessions: DataFrame, events: DataFrame | None, keep: Sequence[str] = ()) -> DataFrame:
    """One row per session with event counts, purchases and last non-direct channel attribution.

    A logged-in session is attributed to the customer's latest session up to and including it,
    by (session_start, session_id), whose channel is neither null nor 'direct'. `keep` names
    further columns to take over from the session's row.
    """
    used = ["session_id", "visitor_id", "customer_id", "session_start", "channel", "utm_source", "utm_medium", "utm_campaign", *keep]
    base = latest_session_rows(sessions, used).select(
        "session_id",
        "visitor_id",
        "customer_id",
        utc_date(F.col("session_start")).alias("report_date"),
        "session_start",
        F.lower(F.col("channel")).alias("channel"),
        "utm_source",
        "utm_medium",
        "utm_campaign",
        *keep,
    )
    if events is not None:
        with_events = base.join(session_event_totals(events), "session_id", "left")
    else:
        with_events = base.withColumns(
            {
                "event_count": F.lit(None).cast("bigint"),
                "conversions": F.lit(None).cast("bigint"),
                "revenue": F.lit(None).cast(MONEY_TOTAL),
            }
        )
    with_events = with_events.withColumns(
        {
            "event_count": F.coalesce("event_count", F.lit(0).cast("bigint")),
            "conversions": F.coalesce("conversions", F.lit(0).cast("bigint")),
            "revenue": F.coalesce("revenue", F.lit(0).cast(MONEY_TOTAL)),
            "_marker": F.when(
                F.col("channel").isNotNull() & (F.col("channel") != "direct"), F.col("channel")
            ),
        }
    )
    attributed = carry_forward(
        with_events, "customer_id", ["session_start", "session_id"], "_marker", "_last_paid"
    )
    return attributed.select(
        "session_id",
        "visitor_id",
        "customer_id",
        "report_date",
        "session_start",
        "channel",
        "utm_source",
        "utm_medium",
        "utm_campaign",
        "event_count",
        "conversions",
        "revenue",
        F.when(F.col("customer_id").isNull(), F.col("channel"))
        .otherwise(F.coalesce(F.col("_last_paid"), F.lit("direct")))
        .alias("attributed_channel"),
        *keep,
    )


def _one_per_key(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    keyed = df.where(F.col(key).isNotNull())
    return keep_first(keyed, [key], order)


def dim_customers(customers: DataFrame, contacts: DataFrame | None) -> DataFrame:
    """One customer dimension across the shop and the CRM, matched on normalised e-mail.

    Each side keeps one row per e-mail (highest id wins); rows without an e-mail are never merged.
    Only keyed rows take part in the full join, so the null-key group cannot skew it.
    """
    cust = customers.select(
        "customer_id",
        normalised_email(F.col("email")).alias("_key"),
        strip_spaces(F.col("email")).alias("_email"),
        "first_name",
        "last_name",
        "country",
    )
    if contacts is None:
        contacts = customers.sparkSession.createDataFrame(
            [], "contact_id bigint, email string, full_name string, segment string, lifecycle_stage string"
        )
    cont = contacts.select(
        "contact_id",
        normalised_email(F.col("email")).alias("_key"),
        strip_spaces(F.col("email")).alias("_email"),
        "full_name",
        "segment",
        "lifecycle_stage",
    )
    cust_keyed = _one_per_key(cust, "_key", [F.col("customer_id").desc_nulls_last()])
    cont_keyed = _one_per_key(cont, "_key", [F.col("contact_id").desc_nulls_last()])
    matched = cust_keyed.alias("a").join(cont_keyed.alias("b"), "_key", "full")
    cust_cols = ["first_name", "last_name", "country"]
    cont_cols = ["full_name", "segment", "lifecycle_stage"]
    merged = matched.select(
        F.col("a.customer_id").alias("customer_id"),
        F.col("b.contact_id").alias("contact_id"),
        F.col("_key").alias("email"),
        *[F.col(f"a.{c}").alias(c) for c in cust_cols],
        *[F.col(f"b.{c}").alias(c) for c in cont_cols],
        F.col("a._key").isNotNull().alias("in_ecommerce"),
        F.col("b._key").isNotNull().alias("in_crm"),
    )
    loose_customers = cust.where(F.col("_key").isNull()).select(
        "customer_id",
        F.lit(None).cast("bigint").alias("contact_id"),
        F.col("_email").alias("email"),
        *cust_cols,
        *[F.lit(None).cast("string").alias(c) for c in cont_cols],
        F.lit(True).alias("in_ecommerce"),
        F.lit(False).alias("in_crm"),
    )
    loose_contacts = cont.where(F.col("_key").isNull()).select(
        F.lit(None).cast("bigint").alias("customer_id"),
        "contact_id",
        F.col("_email").alias("email"),
        *[F.lit(None).cast("string").alias(c) for c in cust_cols],
        *cont_cols,
        F.lit(False).alias("in_ecommerce"),
        F.lit(True).alias("in_crm"),
    )
    return merged.unionByName(loose_customers).unionByName(loose_contacts)


HISTORY_ATTRIBUTES = ("email", "first_name", "last_name", "phone", "country", "accepts_marketing", "tags")


def customer_history(customers: DataFrame) -> DataFrame:
    """What was known of each customer in which period, from all versions of the customer feed.

    A version opens a period if it is the first or differs from the one before it. Versions without
    a customer or time are left out; of several with one time the latest landing counts, then the
    greatest attributes. Late or repeated landings therefore change nothing but what they add.
    """
    versions = customers.where(F.col("customer_id").isNotNull() & F.col("updated_at").isNotNull())
    order = [F.col(c).desc_nulls_last() for c in ("_ingestion_date", "_raw_filename", *HISTORY_ATTRIBUTES)]
    versions = keep_first(versions, ["customer_id", "updated_at"], order)
    in_time = Window.partitionBy("customer_id").orderBy("updated_at")
    known = F.struct(*HISTORY_ATTRIBUTES)
    before = F.lag(known).over(in_time)
    periods = versions.withColumn("_opens", before.isNull() | ~known.eqNullSafe(before)).where("_opens")
    valid_to = F.lead("updated_at").over(in_time)
    return periods.select(
        "customer_id",
        F.col("updated_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        *HISTORY_ATTRIBUTES,
    )


def normalised_sku(col: Column) -> Column:
    key = F.upper(strip_spaces(col))
    return F.when(key != F.lit(""), key)


def dim_products(products: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Product master per SKU (upper-cased, stripped): shop title and price with the catalog's
    brand and category path."""
    shop = products.withColumn("_key", normalised_sku(F.col("sku")))
    shop = _one_per_key(
        shop,
        "_key",
        [
            F.col("updated_at").desc_nulls_last(),
            F.col("product_id").desc_nulls_last(),
            F.col("_ingestion_date").desc_nulls_last(),
            F.col("_raw_filename").desc_nulls_last(),
        ],
    ).select("_key", "product_id", "title", "price", "status")
    if catalog is None:
        catalog = products.sparkSession.createDataFrame(
            [],
            "sku string, brand string, category string, subcategory string, category_l3 string, "
            "updated_at timestamp, _ingestion_date date, _raw_filename string",
        )
    cat = catalog.withColumn("_key", normalised_sku(F.col("sku")))
    cat = _one_per_key(
        cat,
        "_key",
        [
            F.col("updated_at").desc_nulls_last(),
            F.col("_ingestion_date").desc_nulls_last(),
            F.col("_raw_filename").desc_nulls_last(),
            F.col("brand").desc_nulls_last(),
            F.col("category").desc_nulls_last(),
            F.col("subcategory").desc_nulls_last(),
            F.col("category_l3").desc_nulls_last(),
        ],
    ).select("_key", "brand", "category", "subcategory", "category_l3")
    joined = shop.alias("s").join(cat.alias("c"), "_key", "full")
    levels = [F.col("c.category"), F.col("c.subcategory"), F.col("c.category_l3")]
    any_level = levels[0].isNotNull() | levels[1].isNotNull() | levels[2].isNotNull()
    return joined.select(
        F.col("_key").alias("sku"),
        F.col("s.product_id").alias("product_id"),
        F.col("s.title").alias("title"),
        F.col("s.price").alias("price"),
        F.col("s.status").alias("status"),
        F.col("c.brand").alias("brand"),
        F.col("c.category").alias("category"),
        F.col("c.subcategory").alias("subcategory"),
        F.col("c.category_l3").alias("category_l3"),
        F.when(any_level, F.concat_ws(" > ", *levels)).alias("category_path"),
        F.col("s._key").isNotNull().alias("in_shop"),
        F.col("c._key").isNotNull().alias("in_catalog"),
    )


def agg_campaign_performance(
    sessions: DataFrame, orders: DataFrame, spend: DataFrame | None = None
) -> DataFrame:
    """Daily campaign sessions, attributed orders, revenue, spend, conversion rate and ROAS.

    An order with a customer is credited to that customer's latest session that started at or
    before it and at most 168 hours earlier (equal starts: greatest session_id); it is reported
    under that session's date and campaign. Other orders go to '(unattributed)' on their own date,
    so revenue is conserved. The as-of match is a carry-forward over sessions and orders merged in
    time order per customer, which splits hot customers instead of joining all session pairs.
    """
    sess = sessions.select(
        "session_id",
        "customer_id",
        "session_start",
        utc_date(F.col("session_start")).alias("report_date"),
        normalised_campaign(F.col("utm_campaign")).alias("campaign"),
    )
    session_counts = sess.groupBy("report_date", "campaign").agg(
        F.count_distinct("session_id").alias("sessions")
    )

    markers = sess.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.col("session_start").alias("_ts"),
        F.lit(0).alias("_kind"),
        F.col("session_id").alias("_tie"),
        F.struct("session_start", "report_date", "campaign").alias("_marker"),
        F.lit(None).cast("decimal(18,2)").alias("total_amount"),
        F.lit(None).cast("date").alias("_order_day"),
    )
    order_rows = orders.select(
        "customer_id",
        F.col("order_date").alias("_ts"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("string").alias("_tie"),
        F.lit(None).cast(markers.schema["_marker"].dataType).alias("_marker"),
        "total_amount",
        utc_date(F.col("order_date")).alias("_order_day"),
    )
    timeline = markers.unionByName(order_rows)
    matched = carry_forward(
        timeline.where(F.col("_ts").isNotNull()), "customer_id", ["_ts", "_kind", "_tie"], "_marker", "_session"
    )
    undated = timeline.where(F.col("_ts").isNull()).withColumn(
        "_session", F.lit(None).cast(markers.schema["_marker"].dataType)
    )
    credited = matched.unionByName(undated).where(F.col("_kind") == 1)
    in_window = F.col("_session").isNotNull() & (
        F.col("_session.session_start")
        >= F.col("_ts") - F.expr(f"INTERVAL {ATTRIBUTION_WINDOW_HOURS} HOURS")
    )
    order_credit = credited.select(
        F.when(in_window, F.col("_session.report_date")).otherwise(F.col("_order_day")).alias("report_date"),
        F.when(in_window, F.col("_session.campaign")).otherwise(F.lit("(unattributed)")).alias("campaign"),
        "total_amount",
    ).groupBy("report_date", "campaign").agg(
        F.count(F.lit(1)).alias("conversions"), money_sum("total_amount").alias("revenue")
    )

    parts = [
        session_counts.select(
            "report_date",
            "campaign",
            "sessions",
            F.lit(0).cast("bigint").alias("conversions"),
            F.lit(None).cast(MONEY_TOTAL).alias("revenue"),
            F.lit(None).cast(MONEY_TOTAL).alias("spend"),
        ),
        order_credit.select(
            "report_date",
            "campaign",
            F.lit(0).cast("bigint").alias("sessions"),
            "conversions",
            "revenue",
            F.lit(None).cast(MONEY_TOTAL).alias("spend"),
        ),
    ]
    if spend is not None:
        spend_daily = spend.groupBy(
            F.col("spend_date").alias("report_date"),
            normalised_campaign(F.col("campaign")).alias("campaign"),
        ).agg(money_sum("spend").alias("spend"))
        parts.append(
            spend_daily.select(
                "report_date",
                "campaign",
                F.lit(0).cast("bigint").alias("sessions"),
                F.lit(0).cast("bigint").alias("conversions"),
                F.lit(None).cast(MONEY_TOTAL).alias("revenue"),
                "spend",
            )
        )
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p)
    zero = F.lit(0).cast(MONEY_TOTAL)
    totals = combined.groupBy("report_date", "campaign").agg(
        F.sum("sessions").alias("sessions"),
        F.sum("conversions").alias("conversions"),
        F.coalesce(F.sum("revenue"), zero).cast(MONEY_TOTAL).alias("revenue"),
        F.coalesce(F.sum("spend"), zero).cast(MONEY_TOTAL).alias("spend"),
    )
    return totals.select(
        "report_date",
        "campaign",
        "sessions",
        "conversions",
        "revenue",
        "spend",
        F.when(F.col("sessions") != 0, F.col("conversions") / F.col("sessions")).alias("conversion_rate"),
        F.when(
            F.col("spend") != 0, F.col("revenue").cast("double") / F.col("spend").cast("double")
        ).alias("roas"),
    )
