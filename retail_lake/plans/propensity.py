"""Which customers will order again soon: scores learned from what earlier customers did next."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_lake.functions.columns import as_utc_timestamp

HORIZON_DAYS = 30
_DAY = 86_400_000_000  # microseconds
#: Area under the ROC curve that more traits must add on unseen outcomes; less is taken for noise.
LEAST_GAIN = 0.005

FREQUENCY = ["frequency"]
ALL_TRAITS = [*FREQUENCY, "silence", "orders_lately", "visits_lately", "visit_silence"]


@dataclass(frozen=True)
class Quality:
    """Area under the ROC curve on outcomes that training did not see, and the traits chosen by it."""

    traits: list[str]
    by_frequency: float
    by_all_traits: float


def _days_between(earlier: Column, later: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / _DAY


def customer_traits(orders: DataFrame, sessions: DataFrame, cutoffs: list[dt.datetime]) -> DataFrame:
    """One row per cutoff and customer with an order before it: traits until then, and whether they ordered next.

    All cutoffs are served by one pass over each table. Rows are summed on the map side per customer,
    so one who holds a large share of them is no burden. Traits grow with the logarithm of what they
    measure; frequency is per day of recorded history, which makes cutoffs comparable.
    """
    points = F.array(*map(as_utc_timestamp, cutoffs))
    placed = orders.where("customer_id is not null and order_date is not null")
    begin = F.lit(placed.agg(F.unix_micros(F.min("order_date"))).first()[0])
    age = _days_between(F.col("order_date"), F.col("cutoff"))
    bought = (
        placed.select("customer_id", "order_date", F.explode(points).alias("cutoff"))
        .groupBy("cutoff", "customer_id")
        .agg(
            F.count_if(age > 0).alias("past_orders"),
            F.count_if((age > 0) & (age <= HORIZON_DAYS)).alias("orders_lately"),
            F.min(F.when(age > 0, age)).alias("silence"),
            (F.count_if((age <= 0) & (age > -HORIZON_DAYS)) > 0).alias("ordered"),
        )
        .where("past_orders > 0")
    )
    visit_age = _days_between(F.col("session_start"), F.col("cutoff"))
    visited = (
        sessions.where("customer_id is not null")
        .select("customer_id", "session_start", F.explode(points).alias("cutoff"))
        .where(visit_age > 0)
        .groupBy("cutoff", "customer_id")
        .agg(F.count_if(visit_age <= HORIZON_DAYS).alias("visits_lately"), F.min(visit_age).alias("visit_silence"))
    )
    history = F.greatest((F.unix_micros("cutoff") - begin) / _DAY, F.lit(1.0))
    return bought.join(visited, ["cutoff", "customer_id"], "left").select(
        "cutoff",
        "customer_id",
        "past_orders",
        "ordered",
        F.col("ordered").cast("double").alias("label"),
        F.log(F.col("past_orders") / history).alias("frequency"),
        F.log1p("silence").alias("silence"),
        F.log1p("orders_lately").alias("orders_lately"),
        F.log1p(F.coalesce("visits_lately", F.lit(0))).alias("visits_lately"),
        F.log1p(F.coalesce("visit_silence", history)).alias("visit_silence"),
    )


def _learn(examples: DataFrame, traits: list[str]) -> Column:
    """The probability of an order as an expression over the traits, by logistic regression."""
    vectors = VectorAssembler(inputCols=traits, outputCol="features").transform(examples)
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(vectors)
    weighted = [F.col(trait) * float(weight) for trait, weight in zip(traits, model.coefficients)]
    return 1 / (1 + F.exp(-sum(weighted, F.lit(model.intercept))))


def repeat_purchase_scores(orders: DataFrame, sessions: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, Quality | None]:
    """Scores of all customers with an order before the cutoff, and the quality of their model.

    The model learns from the 30 days before the cutoff and the 30 before those, each with the traits
    known when they began. First a model of the earlier period is judged on the later one: traits other
    than the frequency of orders are used only if they help there. Without earlier customers to learn
    from, all scores are 0.5 and there is no quality. Where either period has a single outcome, only
    the frequency is used.
    """
    earlier, later = (cutoff - dt.timedelta(days=n * HORIZON_DAYS) for n in (2, 1))
    traits = customer_traits(orders, sessions, [earlier, later, cutoff]).checkpoint()
    at = {point: traits.where(F.col("cutoff") == as_utc_timestamp(point)) for point in (earlier, later, cutoff)}
    result = ["customer_id", "past_orders", "ordered"]
    outcomes = {point: {r[0] for r in at[point].select("ordered").distinct().collect()} for point in (earlier, later)}
    if not any(outcomes.values()):
        return at[cutoff].select(*result, F.lit(0.5).alias("score")), None
    chosen, quality = FREQUENCY, None
    if all(len(o) == 2 for o in outcomes.values()):
        judge = BinaryClassificationEvaluator(rawPredictionCol="score")
        areas = [
            judge.evaluate(at[later].withColumn("score", _learn(at[earlier], columns))) for columns in (FREQUENCY, ALL_TRAITS)
        ]
        chosen = ALL_TRAITS if areas[1] - areas[0] > LEAST_GAIN else FREQUENCY
        quality = Quality(chosen, *areas)
    score = _learn(at[earlier].unionByName(at[later]), chosen)
    return at[cutoff].select(*result, score.alias("score")), quality
