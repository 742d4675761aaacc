"""Streaming jobs over landing folders that receive one or more files per landing day.

Every job reads its folder with Spark's file source and a declared schema. The file source takes
new files oldest first, so with files arriving in landing-day order each micro-batch holds files
of one day (maxFilesPerTrigger bounds a batch; a day may span several batches) and days are read
in date order. Progress lives in a checkpoint folder: a restart resumes after the last committed
batch, so input is neither lost nor repeated.

Sinks are exactly-once: Spark's file sink commits each batch's files through its own log, and
foreachBatch sinks write idempotently (re-running a batch rewrites the same partitions with the
same rows). Streaming state (event ids seen, session counters) uses the RocksDB state store,
which keeps state on local disk with changelogs in the checkpoint, so state far larger than
memory survives executor loss.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from retail_lake.functions.columns import strip_spaces, utc_date
from retail_lake.operators.clean import drop_null_rows, trim_strings
from retail_lake.plans import gold
from retail_lake.plans.upsert import KEY, add_versions, read_current, read_versions
from retail_lake.settings import ZONES
from retail_lake.sources.files import CORRUPT
from retail_lake.sources.zones import observed_rows, path_exists, read_optional, write_table

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


@dataclass(frozen=True)
class Trigger:
    """How a run of a streaming job ends: available_now processes what has arrived and stops
    (a scheduled run); otherwise the query keeps running with the given processing interval."""

    available_now: bool = True
    interval: str = "1 minute"
    files_per_batch: int = 50

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


def read_drop(
    spark: SparkSession, folder: str, schema: T.StructType, fmt: str, files_per_batch: int, corrupt: bool = False
) -> DataFrame:
    """Stream the files under folder/<day>/ oldest first, at most files_per_batch per batch."""
    if corrupt:
        schema = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    reader = (
        spark.readStream.format(fmt)
        .schema(schema)
        .option("maxFilesPerTrigger", str(files_per_batch))
        .option("latestFirst", "false")
    )
    if fmt == "json":
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
    return reader.load(f"{folder.rstrip('/')}/*/")


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return query


# ------------------------------------------------------------------ landing

_BATCH = "_batch"
_UNFIT_FILE = "_unfit_file"

def land_events_stream(
    spark: SparkSession,
    drop_dir: str,
    schema: T.StructType,
    raw_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: Trigger = Trigger(),
    wait: bool = True,
) -> StreamingQuery:
    """Land JSON-lines event files into the raw table (partitioned by _ingestion_date and
    _source_system) and records that do not fit the schema into a quarantine table.

    The write of a batch's events also counts its unfit records, so a batch is read a second time
    only if it has some. Both tables keep each batch in _batch partitions of its own, which a
    retried batch replaces.
    """
    for path in (raw_path, quarantine_path):
        if path_exists(spark, f"{path}/_spark_metadata"):
            raise ValueError(f"{path} was written by Spark's file sink, whose log hides other files: land into a new folder")
    unfit = F.col(CORRUPT).isNotNull()
    records = read_drop(spark, drop_dir, schema, "json", trigger.files_per_batch, corrupt=True)
    # Named here, where the file is read; null for all other records, so that they stay narrow.
    records = records.withColumn(_UNFIT_FILE, F.when(unfit, F.input_file_name()))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counted = Observation()
        events = batch.observe(counted, F.count(CORRUPT).alias("rows")).where(~unfit).select(*schema.fieldNames())
        write_table(events.withColumn(_BATCH, F.lit(batch_id)), raw_path, (*ZONES["raw"].partition_by, _BATCH), dynamic=True)
        bad = batch.where(unfit).select(
            F.col(schema.fields[0].name).alias(f"parsed_{schema.fields[0].name}"),
            F.col(CORRUPT).alias("record"),
            F.col(_UNFIT_FILE).alias("_raw_filename"),
        )
        # Without unfit records an empty file is written, which keeps the quarantine table readable.
        write_table(bad.limit(0) if observed_rows(counted) == 0 else bad, f"{quarantine_path}/{_BATCH}={batch_id}")

    query = trigger.apply(records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)).start()
    return _run(query, wait)


# ------------------------------------------------------------------ silver events


def silver_events_stream(
    spark: SparkSession,
    drop_dir: str,
    schema: T.StructType,
    silver_path: str,
    checkpoint: str,
    trigger: Trigger = Trigger(),
    wait: bool = True,
) -> StreamingQuery:
    """Clean events and keep each event_id once, however late a repeat arrives.

    The set of event ids seen is streaming state keyed by event_id (spread over the shuffle
    partitions, never one task), kept without a watermark so repeats are dropped forever. Rows
    are appended to the silver table with the batch's own processing date and timestamp.
    """
    use_rocksdb_state(spark)
    events = trim_strings(drop_null_rows(read_drop(spark, drop_dir, schema, "parquet", trigger.files_per_batch)))
    first = events.dropDuplicates(["event_id"]).withColumns(
        {"_processing_timestamp": F.current_timestamp(), "_processing_date": utc_date(F.current_timestamp())}
    )
    query = trigger.apply(
        first.writeStream.format("parquet")
        .partitionBy(*ZONES["silver"].partition_by)
        .option("checkpointLocation", checkpoint)
        .option("path", silver_path)
    ).start()
    return _run(query, wait)


# ------------------------------------------------------------------ session activity

SESSION_ACTIVITY_SCHEMA = (
    "session_id string, event_count bigint, purchases bigint, revenue decimal(28,2), "
    "first_event_ts timestamp, last_event_ts timestamp"
)


def session_activity_stream(
    spark: SparkSession,
    drop_dir: str,
    schema: T.StructType,
    out_path: str,
    checkpoint: str,
    trigger: Trigger = Trigger(),
    wait: bool = True,
) -> StreamingQuery:
    """Per-session counters from the event stream, repeats counted once, late events included.

    Two stateful steps: event ids seen (keyed by event_id) and the running counters per session
    (partial aggregation map-side, so a very busy session is combined before the shuffle). In
    update mode each batch emits the sessions it changed with their full current counters; the
    sink writes them to a folder of their own per batch id (rewritten whole if the batch is
    retried), and read_session_activity takes each session's row from its latest batch.
    """
    use_rocksdb_state(spark)
    events = read_drop(spark, drop_dir, schema, "parquet", trigger.files_per_batch)
    unique = events.dropDuplicates(["event_id"]).where(F.col("session_id").isNotNull())
    purchase = F.lower(strip_spaces(F.col("event_type"))) == F.lit("purchase")
    counters = unique.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count(F.when(purchase, F.lit(1))).alias("purchases"),
        F.sum(F.when(purchase, F.col("revenue"))).alias("revenue"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )

    def write_batch(df: DataFrame, batch_id: int) -> None:
        write_table(df, f"{out_path}/batch_id={batch_id:012d}")

    query = trigger.apply(
        counters.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    ).start()
    return _run(query, wait)


def read_session_activity(spark: SparkSession, out_path: str) -> DataFrame:
    """Current counters per session: the row from the latest batch that changed it."""
    updates = spark.read.schema(SESSION_ACTIVITY_SCHEMA + ", batch_id long").parquet(out_path)
    latest = updates.groupBy("session_id").agg(F.max_by(F.struct(*[c for c in updates.columns if c != "session_id"]), "batch_id").alias("r"))
    return latest.select(
        "session_id",
        "r.event_count",
        "r.purchases",
        F.coalesce(F.col("r.revenue"), F.lit(0).cast("decimal(28,2)")).alias("revenue"),
        "r.first_event_ts",
        "r.last_event_ts",
    )


# ------------------------------------------------------------------ daily revenue


def _day_runs(days: list[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """Sorted days as runs of consecutive days (first, last)."""
    runs: list[list[dt.date]] = []
    for d in sorted(set(days)):
        if runs and d == runs[-1][1] + dt.timedelta(days=1):
            runs[-1][1] = d
        else:
            runs.append([d, d])
    return [(a, b) for a, b in runs]


def _utc_midnight(day: dt.date):
    epoch_days = (day - dt.date(1970, 1, 1)).days
    return F.timestamp_micros(F.lit(epoch_days * 86_400_000_000))


def revenue_for_days(orders: DataFrame, days: list[dt.date], has_null_day: bool) -> DataFrame:
    """Daily revenue recomputed for the given report days only, from current orders.

    Besides the exact UTC-day test, timestamp order dates get instant ranges covering the days,
    which reach the Parquet scan as pushed filters: row groups whose order_date min/max miss
    every touched day are skipped, so a batch does not read the whole table.
    """
    ts = F.col("order_date")
    day = utc_date(ts)
    cond = day.isin(days) if days else F.lit(False)
    if has_null_day:
        cond = cond | day.isNull()
    if days and isinstance(orders.schema["order_date"].dataType, T.TimestampType):
        spans = [
            (ts >= _utc_midnight(a)) & (ts < _utc_midnight(b + dt.timedelta(days=1))) for a, b in _day_runs(days)
        ]
        span = spans[0]
        for extra in spans[1:]:
            span = span | extra
        if has_null_day:
            span = span | ts.isNull()
        # A separate top-level conjunct, so the ranges are pushed even when null days are kept.
        cond = span & cond
    return gold.agg_daily_revenue(orders.where(cond))


def daily_revenue_stream(
    spark: SparkSession,
    drop_dir: str,
    schema: T.StructType,
    orders_path: str,
    gold_path: str,
    checkpoint: str,
    trigger: Trigger = Trigger(),
    wait: bool = True,
) -> StreamingQuery:
    """Keep daily revenue current as order versions stream in.

    Each batch is merged into the current-orders table (newest version per order; an older
    version arriving late changes nothing). The report days touched are those of the merged
    versions and of the versions they displaced; only those days are recomputed from current
    orders and replaced in the gold table (dynamic partition overwrite per report_date). A day
    left without orders gets a single row marked _empty, which readers drop, since an overwrite
    cannot replace a partition with nothing. Retrying a batch repeats the same merge and the same
    overwrite, so the result is exactly-once.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        add_versions(spark, orders_path, batch, F.lit(f"batch-{batch_id}"))
        # Report days touched: those of all stored versions of the batch's orders. Versions stay
        # stored, so a batch that is tried again after a stop finds the same days.
        versions = read_versions(spark, orders_path).alias("v")
        ids = batch.select(KEY).distinct().alias("b")
        same = F.col(f"v.{KEY}").eqNullSafe(F.col(f"b.{KEY}"))
        touched = versions.join(ids, same, "left_semi").select(utc_date(F.col("order_date")).alias("d"))
        values = [r["d"] for r in touched.distinct().collect()]
        days = sorted(d for d in values if d is not None)
        has_null = any(d is None for d in values)
        fresh = revenue_for_days(read_current(spark, orders_path), days, has_null).withColumn("_empty", F.lit(False))
        touched_days = spark.createDataFrame([(d,) for d in days] + [(None,)] * has_null, "report_date date")
        present = fresh.select(F.col("report_date").alias("_present"))
        rest = [c for c in fresh.columns if c not in ("report_date", "_empty")]
        markers = touched_days.join(present, F.col("report_date").eqNullSafe(F.col("_present")), "left_anti").select(
            "report_date", *[F.lit(None).cast(fresh.schema[c].dataType).alias(c) for c in rest], F.lit(True).alias("_empty")
        )
        write_table(
            fresh.unionByName(markers), gold_path, ("report_date",), mode="overwrite", dynamic=True, rebalance=True
        )

    orders = read_drop(spark, drop_dir, schema, "parquet", trigger.files_per_batch)
    query = trigger.apply(orders.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)).start()
    return _run(query, wait)


def read_daily_revenue(spark: SparkSession, gold_path: str) -> DataFrame:
    """The streamed daily revenue table without the markers of emptied days."""
    df = read_optional(spark, gold_path)
    if df is None:
        raise FileNotFoundError(gold_path)
    return df.where(~F.col("_empty")).select(
        "report_date", "channel", "source", "order_count", "revenue", "unique_customers", "aov"
    )
