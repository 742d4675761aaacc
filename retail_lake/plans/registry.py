"""Gold model registry: named models, their silver inputs, and building them into the gold zone.

Models commit one by one. A failed model is reported and the rest continue; a run log keyed by
the run's as_of lets a rerun after a stop skip models already written for that as_of.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_lake.functions.columns import to_utc
from retail_lake.plans import gold
from retail_lake.settings import DEFAULT_AS_OF
from retail_lake.sources.zones import read_optional, write_gold, write_table

Builder = Callable[..., DataFrame]
log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GoldModel:
    """A gold model: silver inputs in order (the first is required, the others may be absent),
    optional extra inputs, its grain and how it is partitioned."""

    name: str
    grain: str
    inputs: tuple[str, ...]
    builder: Builder
    partition_by: tuple[str, ...] = ("report_date",)
    extras: tuple[str, ...] = field(default_factory=tuple)


MODEL_REGISTRY: dict[str, GoldModel] = {}


def register_model(model: GoldModel) -> GoldModel:
    """Add (or replace) a model in the registry; build_all_models runs them in registration order."""
    MODEL_REGISTRY[model.name] = model
    return model


def sql_model(name: str, grain: str, inputs: tuple[str, ...], query: str, **kw) -> GoldModel:
    """A model written as SQL text that names its inputs as {input_name} placeholders."""

    def build(*frames: DataFrame | None) -> DataFrame:
        present = {n: f for n, f in zip(inputs, frames) if f is not None}
        spark = next(iter(present.values())).sparkSession
        return spark.sql(query, **present)

    return GoldModel(name, grain, inputs, build, **kw)


for _model in (
    GoldModel(
        "fact_orders",
        "order_line_item",
        ("ecommerce_orders", "ecommerce_payments"),
        gold.fact_orders,
    ),
    GoldModel(
        "fact_sessions",
        "session",
        ("analytics_sessions", "analytics_events"),
        gold.fact_sessions,
    ),
    GoldModel(
        "dim_customers",
        "customer",
        ("ecommerce_customers", "crm_contacts"),
        gold.dim_customers,
        partition_by=(),
    ),
    GoldModel(
        "dim_products",
        "product_sku",
        ("ecommerce_products", "pim_catalog"),
        gold.dim_products,
        partition_by=(),
    ),
    GoldModel(
        "agg_daily_revenue",
        "date_channel",
        ("ecommerce_orders",),
        gold.agg_daily_revenue,
    ),
    GoldModel(
        "agg_campaign_performance",
        "date_campaign",
        ("analytics_sessions", "ecommerce_orders"),
        gold.agg_campaign_performance,
        extras=("ad_spend",),
    ),
):
    register_model(_model)

# The models the daily run builds, in order; user models registered later are built on request.
STANDARD_MODELS = tuple(MODEL_REGISTRY)

MODEL_RUN_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("grain", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("sources_used", T.ArrayType(T.StringType())),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


@dataclass
class ModelRun:
    model: str
    grain: str | None
    row_count: int | None
    sources_used: list[str]
    status: str
    error: str | None = None

    def as_row(self) -> tuple:
        return (self.model, self.grain, self.row_count, self.sources_used, self.status, self.error)


def get_model(name: str) -> GoldModel:
    if name not in MODEL_REGISTRY:
        raise ValueError(f"unknown gold model {name!r}; known: {list(MODEL_REGISTRY)}")
    return MODEL_REGISTRY[name]


def load_inputs(
    spark: SparkSession, silver_base: str, names: tuple[str, ...], fmt: str = "parquet"
) -> dict[str, DataFrame | None]:
    """Load silver inputs by name; only a missing path makes an input absent."""
    return {n: read_optional(spark, f"{silver_base.rstrip('/')}/{n}", fmt) for n in names}


def build_frame(model: GoldModel, inputs: Mapping[str, DataFrame | None]) -> DataFrame:
    first = model.inputs[0]
    if inputs.get(first) is None:
        raise ValueError(f"model {model.name}: required input {first!r} is missing")
    args = [inputs.get(n) for n in model.inputs + model.extras]
    return model.builder(*args)


def build_model(
    spark: SparkSession,
    model_name: str,
    silver_base: str,
    gold_path: str,
    inputs: Mapping[str, DataFrame | None] | None = None,
) -> ModelRun:
    """Load a model's inputs, build it, replace its gold table and report the run."""
    model = get_model(model_name)
    if inputs is None:
        inputs = load_inputs(spark, silver_base, model.inputs + model.extras)
    frame = build_frame(model, inputs)
    rows = write_gold(frame, gold_path, model.partition_by)
    used = [n for n in model.inputs if inputs.get(n) is not None]
    return ModelRun(model.name, model.grain, rows, used, "success")


def _completed(spark: SparkSession, run_log: str, as_of: dt.datetime) -> dict[str, tuple]:
    logged = read_optional(spark, run_log)
    if logged is None:
        return {}
    day = to_utc(as_of)
    rows = (
        logged.where((F.col("as_of") == F.lit(day)) & (F.col("status") == "success"))
        .select("model", "grain", "row_count", "sources_used")
        .collect()
    )
    return {r["model"]: (r["grain"], r["row_count"], list(r["sources_used"])) for r in rows}


def build_all_models(
    spark: SparkSession,
    silver_base: str,
    gold_base: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    run_log: str | None = None,
    models: list[str] | None = None,
) -> list[ModelRun]:
    """Build every registered model in order; failures are reported and the rest continue.

    With a run log, each model appends its row (stamped with as_of) right after its table is written
    or its build has failed. Models logged as successful for this as_of are not rebuilt, failed ones are.
    """
    done = _completed(spark, run_log, as_of) if run_log else {}
    runs: list[ModelRun] = []
    for name in models or list(MODEL_REGISTRY):
        if name in done:
            grain, count, used = done[name]
            runs.append(ModelRun(name, grain, count, used, "success"))
            continue
        try:
            run = build_model(spark, name, silver_base, f"{gold_base.rstrip('/')}/{name}")
        except Exception as exc:  # a failing model must not stop the others
            log.exception("gold model %s failed", name)
            grain = MODEL_REGISTRY[name].grain if name in MODEL_REGISTRY else None
            run = ModelRun(name, grain, None, [], "failed", f"{type(exc).__name__}: {exc}")
        runs.append(run)
        if run_log:
            append_run_log(spark, run_log, run, as_of)
    return runs


def append_run_log(spark: SparkSession, run_log: str, run: ModelRun, as_of: dt.datetime) -> None:
    row = spark.createDataFrame([run.as_row()], MODEL_RUN_SCHEMA).withColumn(
        "as_of", F.lit(to_utc(as_of)).cast("timestamp")
    )
    write_table(row.coalesce(1), run_log, mode="append")


def runs_frame(spark: SparkSession, runs: list[ModelRun]) -> DataFrame:
    return spark.createDataFrame([r.as_row() for r in runs], MODEL_RUN_SCHEMA)


PRESENCE_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("present", T.BooleanType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def input_presence(spark: SparkSession, silver_base: str, names: tuple[str, ...]) -> DataFrame:
    """One row per input name: whether its path exists and, if so, its row count.

    A missing path is an absent input; a path that exists but cannot be read raises. The counts
    of all present inputs are one union of per-table aggregates, run as a single job.
    """
    inputs = load_inputs(spark, silver_base, names)
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("name"), F.lit(True).alias("present"), "row_count"
        )
        for name, df in inputs.items()
        if df is not None
    ]
    absent = [(name, False, None) for name, df in inputs.items() if df is None]
    out = spark.createDataFrame(absent, PRESENCE_SCHEMA)
    for part in parts:
        out = out.unionByName(part)
    return out
