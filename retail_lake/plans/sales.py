"""Reports on what was sold: baskets, prices against the list, and revenue restated by late landings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_lake.functions.columns import utc_date
from retail_lake.operators.dedup import dedup_latest
from retail_lake.plans.gold import MONEY_TOTAL, money_sum, normalised_sku


def products_bought_together(orders: DataFrame) -> DataFrame:
    """Pairs of SKUs that share an order, with the orders of each and the lift over chance.

    An order's SKUs are compared upper-cased and stripped and count once. Pairs are made within the
    row of their order, so only counts are shuffled, summed on the map side first.
    """
    skus = F.filter(F.transform("line_items", lambda line: normalised_sku(line["sku"])), lambda s: s.isNotNull())
    baskets = orders.select(F.array_sort(F.array_distinct(skus)).alias("skus")).where(F.size("skus") > 0)
    sold = baskets.select(F.explode("skus").alias("sku")).groupBy("sku").agg(F.count(F.lit(1)).alias("orders"))
    pairs = (
        baskets.select("skus", F.posexplode("skus").alias("at", "sku_a"))
        .select("sku_a", F.explode(F.slice("skus", F.col("at") + 2, F.size("skus"))).alias("sku_b"))
        .groupBy("sku_a", "sku_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    all_orders = baskets.agg(F.count(F.lit(1))).scalar()
    lift = F.col("orders_together") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        pairs.join(sold.select(F.col("sku").alias("sku_a"), F.col("orders").alias("orders_a")), "sku_a")
        .join(sold.select(F.col("sku").alias("sku_b"), F.col("orders").alias("orders_b")), "sku_b")
        .select("sku_a", "sku_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
    )


def list_price_periods(products: DataFrame) -> DataFrame:
    """List prices as (sku, currency, price, valid_from, valid_to) from all versions of the products.

    A price holds from its version's time until the next one of the same SKU and currency; valid_to
    is null for the newest. Versions of one time are settled by product id, landing and price.
    """
    newest = F.struct("product_id", "_ingestion_date", "_raw_filename", "price")
    versions = (
        products.select(
            normalised_sku(F.col("sku")).alias("sku"),
            normalised_sku(F.col("currency")).alias("currency"),
            F.col("updated_at").alias("valid_from"),
            newest.alias("version"),
        )
        .where("sku is not null and currency is not null and valid_from is not null and version.price is not null")
        .groupBy("sku", "currency", "valid_from")
        .agg(F.max("version").alias("version"))
    )
    in_time = Window.partitionBy("sku", "currency").orderBy("valid_from")
    return versions.select(
        "sku", "currency", F.col("version.price").alias("price"), "valid_from", F.lead("valid_from").over(in_time).alias("valid_to")
    )


def price_realisation(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per UTC order date and SKU: units, their value at the list price of that time, and what they sold for.

    Lines without a list price, quantity or unit price are only counted (other_lines).
    """
    lines = orders.select(
        "order_date", normalised_sku(F.col("currency")).alias("currency"), F.explode("line_items").alias("line")
    ).select(
        "order_date",
        "currency",
        normalised_sku(F.col("line.sku")).alias("sku"),
        F.col("line.quantity").alias("quantity"),
        F.col("line.unit_price").alias("unit_price"),
    )
    periods = list_price_periods(products).alias("p")
    l = lines.alias("l")
    in_force = (
        (F.col("l.sku") == F.col("p.sku"))
        & (F.col("l.currency") == F.col("p.currency"))
        & (F.col("l.order_date") >= F.col("p.valid_from"))
        & (F.col("p.valid_to").isNull() | (F.col("l.order_date") < F.col("p.valid_to")))
    )
    priced = F.col("price").isNotNull() & F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    none = F.lit(0).cast(MONEY_TOTAL)
    return (
        l.join(periods, in_force, "left")
        .select("l.*", "p.price")
        .withColumn("priced", priced)
        .groupBy(utc_date(F.col("order_date")).alias("report_date"), "sku")
        .agg(
            F.count_if("priced").alias("priced_lines"),
            F.count_if(~F.col("priced")).alias("other_lines"),
            F.coalesce(F.sum(F.when(F.col("priced"), F.col("quantity"))), F.lit(0)).cast("bigint").alias("units"),
            F.coalesce(money_sum(F.when(F.col("priced"), F.col("quantity") * F.col("price"))), none).alias("list_value"),
            F.coalesce(money_sum(F.when(F.col("priced"), F.col("quantity") * F.col("unit_price"))), none).alias("sold_value"),
        )
        .withColumn("realisation", F.try_divide(F.col("sold_value").cast("double"), F.col("list_value").cast("double")))
    )


def revenue_restatements(landed: DataFrame) -> DataFrame:
    """How each order date's orders and revenue changed from one landing day to the next.

    `landed` holds all cleaned versions of the orders. The newest version of each order on each
    landing day is set against the newest known before. What it adds and takes away is summed per
    date, so no landing day's state is ever rebuilt, and one pass covers all days.
    """
    daily = dedup_latest(landed, ["order_id", "_ingestion_date"], "updated_at").select(
        "order_id",
        F.col("_ingestion_date").alias("landed_on"),
        F.struct(
            "updated_at",
            "_ingestion_date",
            utc_date(F.col("order_date")).alias("report_date"),
            F.coalesce("total_amount", F.lit(0)).cast(MONEY_TOTAL).alias("amount"),
        ).alias("version"),
    )
    by_landing = Window.partitionBy("order_id").orderBy("landed_on")
    known = daily.select(
        "landed_on",
        F.max("version").over(by_landing.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.max("version").over(by_landing.rowsBetween(Window.unboundedPreceding, 0)).alias("after"),
    ).where(~F.col("before").eqNullSafe(F.col("after")))

    def effect(version: str, sign: int):
        amount = (F.col(f"{version}.amount") * sign).cast(MONEY_TOTAL)
        return F.struct(F.col(f"{version}.report_date").alias("report_date"), F.lit(sign).alias("orders"), amount.alias("revenue"))

    effects = F.when(F.col("before").isNull(), F.array(effect("after", 1))).otherwise(
        F.array(effect("after", 1), effect("before", -1))
    )
    changes = (
        known.select("landed_on", F.inline(effects))
        .groupBy("report_date", "landed_on")
        .agg(F.sum("orders").alias("orders"), money_sum("revenue").alias("revenue"))
        .where("orders != 0 or revenue != 0")
    )
    so_far = Window.partitionBy("report_date").orderBy("landed_on").rowsBetween(Window.unboundedPreceding, 0)
    after = changes.withColumns(
        {"orders_after": F.sum("orders").over(so_far), "revenue_after": F.sum("revenue").over(so_far).cast(MONEY_TOTAL)}
    )
    return after.select(
        "report_date",
        "landed_on",
        (F.col("orders_after") - F.col("orders")).alias("orders_before"),
        "orders_after",
        (F.col("revenue_after") - F.col("revenue")).cast(MONEY_TOTAL).alias("revenue_before"),
        "revenue_after",
    )
