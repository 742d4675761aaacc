"""Retention: which landing days fall outside a zone's window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lake.functions.columns import to_utc


def retention_cutoff(as_of: dt.datetime, days: int) -> dt.date | None:
    """First landing day kept: the UTC date of as_of minus days; None keeps everything (-1)."""
    if days < 0:
        return None
    return to_utc(as_of).date() - dt.timedelta(days=days)


def apply_retention(
    df: DataFrame, as_of: dt.datetime, days: int, date_column: str = "_ingestion_date"
) -> DataFrame:
    """One row per landing day: ingestion_date, row_count, expired (before the cutoff).

    Null days form one row that never expires. Nothing is deleted here; deleting is a separate,
    explicit call (sources.retention.delete_expired_partitions).
    """
    cutoff = retention_cutoff(as_of, days)
    expired = F.lit(False) if cutoff is None else F.coalesce(F.col("ingestion_date") < F.lit(cutoff), F.lit(False))
    return (
        df.groupBy(F.col(date_column).alias("ingestion_date"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("expired", expired)
    )
