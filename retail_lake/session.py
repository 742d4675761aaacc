"""Session settings and the shared working folder of a run."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. AQE re-plans shuffles at run time: it coalesces small
# partitions, splits skewed join partitions and splits skewed rebalance partitions before writes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str | None = None, app_name: str = "retail_lake", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the lake's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Only when the session names none (a local run or a test) is a private folder created and set.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        current = spark.sparkContext.getCheckpointDir()
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    # spark.checkpoint.dir is fixed when the context starts; a run without one gets a private
    # folder set on the context, which later calls find through getCheckpointDir().
    local = tempfile.mkdtemp(prefix="retail-lake-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def lake_root(spark: SparkSession, raw_dir: str) -> str:
    """Working lake (silver, gold, quality and run-log zones) for a given raw folder.

    It lives in the shared checkpoint folder so every executor sees it, and it is stable for a
    given raw folder so reruns replace the same tables.
    """
    tag = hashlib.sha1(raw_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/retail_lake/lake-{tag}"
