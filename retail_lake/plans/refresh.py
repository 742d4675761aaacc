"""The daily run: raw -> silver for every source, a quality gate, then every gold model.

One as_of clock drives the whole run, so a rerun after a stop rewrites the same tables. Silver
tables are replaced one by one; the gate reads them back (one aggregate per table) and its
results are kept as a quality table; gold models run only when the gate passes.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from retail_lake.operators import quality as q
from retail_lake.plans import suites
from retail_lake.plans.registry import STANDARD_MODELS, build_all_models
from retail_lake.plans.silver import SILVER_SPECS, SILVER_TABLE_NAMES, read_silver, run_silver, to_silver
from retail_lake.settings import DEFAULT_AS_OF
from retail_lake.sources.zones import read_table, scan_raw, write_table

log = logging.getLogger(__name__)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("rows_in", T.LongType()),
        T.StructField("rows_out", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)

# The gate between silver and gold.
GATE_RULES = ("check_required_columns", "check_not_empty", "check_unique_key")


@dataclass(frozen=True)
class RefreshLayout:
    """Where a run writes: silver and gold bases, the quality table and the gold run log."""

    silver: str
    gold: str
    quality: str
    run_log: str

    @classmethod
    def under(cls, root: str) -> "RefreshLayout":
        root = root.rstrip("/")
        return cls(f"{root}/silver", f"{root}/gold", f"{root}/quality/daily_gate", f"{root}/runlog/gold_models")


def run_all_silver(
    spark: SparkSession, raw_dir: str, silver_base: str, as_of: dt.datetime, parallel: int = 3
) -> list[tuple]:
    """Build every silver table. Independent tables are submitted from a few driver threads so
    small tables do not wait behind big ones; each table is still one Spark write."""

    def one(name: str) -> tuple:
        spec = SILVER_SPECS[name]
        try:
            run = run_silver(spark, raw_dir, spec, f"{silver_base}/{SILVER_TABLE_NAMES[name]}", as_of)
            return ("silver", name, run.raw_count, run.silver_count, "success")
        except Exception:  # a failing table must not stop the others
            log.exception("silver table %s failed", name)
            return ("silver", name, None, None, "failed")

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return list(pool.map(one, SILVER_SPECS))


def silver_gate(spark: SparkSession, raw_dir: str, silver_base: str, as_of: dt.datetime) -> DataFrame:
    """Gate results over the written silver tables (read back, not recomputed)."""
    tables = {}
    for name, spec in SILVER_SPECS.items():
        like = to_silver(scan_raw(spark, raw_dir, spec.source), spec, as_of)
        tables[name] = read_silver(spark, f"{silver_base}/{SILVER_TABLE_NAMES[name]}", like)
    results = suites.silver_suite(spark, tables, as_of, GATE_RULES)
    return q.gate_row(spark, results)


def daily_refresh(
    spark: SparkSession,
    raw_dir: str,
    layout: RefreshLayout,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run silver, gate and gold; return one run-log row per table (stage, name, rows_in,
    rows_out, status). A failed silver table or a failed gate blocks every gold model."""
    rows = run_all_silver(spark, raw_dir, layout.silver, as_of)
    silver_ok = all(r[-1] == "success" for r in rows)
    passed = False
    if silver_ok:
        write_table(silver_gate(spark, raw_dir, layout.silver, as_of).coalesce(1), layout.quality)
        verdict = read_table(spark, layout.quality, q.RESULT_SCHEMA).where("check = 'gate'").first()
        passed = verdict is not None and verdict["status"] == "pass"
    if passed:
        for run in build_all_models(
            spark, layout.silver, layout.gold, as_of, run_log=layout.run_log, models=list(STANDARD_MODELS)
        ):
            rows.append(("gold", run.model, None, run.row_count, run.status))
    else:
        rows += [("gold", name, None, None, "blocked") for name in STANDARD_MODELS]
    return spark.createDataFrame(rows, RUN_LOG_SCHEMA)
