"""Writes that are empty, fail or are repeated, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from retail_lake import jobs
from retail_lake.operators.asof import carry_forward
from retail_lake.plans import registry
from retail_lake.plans.registry import GoldModel, build_all_models
from retail_lake.plans.silver import SILVER_SPECS, run_silver
from retail_lake.settings import RAW_TABLES
from retail_lake.sources.retention import LandedTable
from retail_lake.sources.zones import current_snapshot, read_optional, scan_raw, write_silver

AS_OF = dt.datetime(2026, 7, 1, 6, tzinfo=dt.timezone.utc)


def rows(spark, n: int):
    return spark.range(n).withColumn("_processing_date", F.lit(AS_OF.date()))


def test_readers_keep_the_old_silver_table_until_a_new_one_is_whole(spark, scratch):
    path = f"{scratch}/orders"
    assert write_silver(rows(spark, 5), path) == 5
    old = current_snapshot(spark, path)
    half_way = rows(spark, 9).withColumn("id", F.when(F.col("id") == 8, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="stopped"):
        write_silver(half_way.repartition(3), path)
    assert current_snapshot(spark, path) == old and read_optional(spark, path).count() == 5
    assert write_silver(read_optional(spark, path).where("id < 2"), path) == 2  # from itself
    assert read_optional(spark, path).count() == 2
    assert write_silver(rows(spark, 0), path) == 0
    assert read_optional(spark, path).count() == 0 and set(read_optional(spark, path).columns) == {"id", "_processing_date"}


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("empty"))
    for table in (*RAW_TABLES, "analytics_pages"):
        scan_raw(spark, small_dir, table).limit(0).write.parquet(f"{folder}/{table}.parquet")
    return folder


JOBS = [
    *SILVER_SPECS, "fact_orders", "fact_sessions", "dim_customers", "dim_products", "agg_daily_revenue", "agg_campaign_performance",
    "customer_history", "land_commerce_feed", "silver_analytics_feeds", "analytics_reconciliation", "extract_analytics_report", "walk_api_pages",
]


@pytest.mark.parametrize("name", JOBS)
def test_jobs_give_empty_tables_for_empty_inputs(spark, empty_dir, name):
    assert getattr(jobs, name)(spark, empty_dir).count() == 0


def test_run_counts_hold_when_every_row_is_dropped(spark, small_dir, scratch):
    orders = scan_raw(spark, small_dir, "shop_orders").limit(3)
    nulls = orders.select(*(F.col(c) if c.startswith("_") else F.lit(None).cast(t).alias(c) for c, t in orders.dtypes))
    nulls.write.parquet(f"{scratch}/shop_orders.parquet")
    run = run_silver(spark, scratch, SILVER_SPECS["silver_orders"], f"{scratch}/silver", AS_OF)
    assert (run.raw_count, run.after_null_drop, run.silver_count, run.dedup_removed) == (3, 0, 0, 3)


def test_failed_models_are_logged_and_built_again(spark, scratch, monkeypatch):
    built = []

    def flaky(df):
        built.append("flaky")
        if len(built) == 1:
            raise RuntimeError("no memory")
        return df

    write_silver(rows(spark, 4).withColumn("report_date", F.lit(AS_OF.date())), f"{scratch}/silver/base")
    models = {n: GoldModel(n, "row", ("base",), f) for n, f in (("flaky", flaky), ("sound", lambda df: df))}
    monkeypatch.setattr(registry, "MODEL_REGISTRY", models)

    def build() -> list[tuple]:
        runs = build_all_models(spark, f"{scratch}/silver", f"{scratch}/gold", AS_OF, run_log=f"{scratch}/log")
        return [(r.model, r.status, r.row_count) for r in runs]

    assert build() == [("flaky", "failed", None), ("sound", "success", 4)]
    log = {(r["model"], r["status"]): r["error"] for r in spark.read.parquet(f"{scratch}/log").collect()}
    assert log == {("flaky", "failed"): "RuntimeError: no memory", ("sound", "success"): None}
    assert build() == [("flaky", "success", 4), ("sound", "success", 4)]
    assert build() == [("flaky", "success", 4), ("sound", "success", 4)] and len(built) == 2


def test_rows_without_a_key_are_dealt_over_all_tasks(spark):
    sessions = spark.range(20_000).select(
        F.when(F.col("id") % 100 == 0, F.col("id") % 7).alias("k"), F.lit(AS_OF).alias("t"), "id", F.col("id").alias("m")
    )
    got = carry_forward(sessions, "k", ["t", "id"], "m", "got")
    assert got.where(F.col("k").isNull() & F.col("got").isNotNull()).count() == 0
    assert got.where(F.col("k").isNotNull() & (F.col("got") != F.col("id"))).count() == 0
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in got.where("k is null").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(sizes) < 20_000 / 4


def test_expired_days_are_deleted_whole(spark, scratch):
    days = [dt.date(2026, 4, 1), dt.date(2026, 4, 2), dt.date(2026, 7, 1), None]
    landed = spark.createDataFrame([(i, d, "s") for i, d in enumerate(days)], "id int, _ingestion_date date, _source_system string")
    table = LandedTable(spark, scratch, "events")
    table.land(landed)
    files = {str(p): p.stat().st_mtime_ns for p in Path(table.path).rglob("*.parquet")}
    assert table.delete_expired(AS_OF, -1) == 0
    assert [table.delete_expired(AS_OF, 90) for _ in range(2)] == [1, 0]
    left = {str(p): p.stat().st_mtime_ns for p in Path(table.path).rglob("*.parquet")}
    assert left == {p: t for p, t in files.items() if "2026-04-01" not in p} and len(left) == 3
    assert sorted(r["id"] for r in spark.read.parquet(table.path).collect()) == [1, 2, 3]
