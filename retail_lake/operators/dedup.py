"""Deduplication: newest row per key, exact repeats, and repeats that differ only in lineage.

Keep-one-per-key is a row_number() == 1 filter over a key window. Spark plans it with a partial
WindowGroupLimit before the shuffle, so each map task forwards at most one row per key: a hot key
(or the single group that all-null keys form) is reduced map-side instead of landing whole on
one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_lake.functions.columns import data_columns

DEDUP_STRATEGIES = ("latest_by_timestamp", "latest_landing", "exact", "none")

# Landing lineage that breaks ties between versions with the same order value: the latest
# landing day wins, then the greatest raw file name.
LANDING_TIE_BREAKERS = ("_ingestion_date", "_raw_filename")


def _orderable(data_type: T.DataType) -> bool:
    if isinstance(data_type, (T.MapType, T.VariantType)):
        return False
    if isinstance(data_type, T.ArrayType):
        return _orderable(data_type.elementType)
    if isinstance(data_type, T.StructType):
        return all(_orderable(f.dataType) for f in data_type.fields)
    return True


def _newest_first(df: DataFrame, order_columns: Sequence[str], exclude: Sequence[str]) -> list[Column]:
    """Sort order for 'newest wins': the order columns descending with nulls last, then every
    other orderable column, so the survivor does not depend on input partitioning."""
    used = list(order_columns)
    rest = [
        f.name
        for f in df.schema.fields
        if f.name not in used and f.name not in exclude and _orderable(f.dataType)
    ]
    return [F.col(c).desc_nulls_last() for c in used + rest]


def keep_first(df: DataFrame, keys: Sequence[str], ordering: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under the given ordering; null keys form one group."""
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*ordering)
    rn = "__rank_in_key"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def dedup_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_column: str | None,
    strategy: str = "latest_by_timestamp",
    tie_breakers: Sequence[str] = LANDING_TIE_BREAKERS,
) -> DataFrame:
    """One row per key tuple: the latest order value wins and a null order value loses.

    Ties go to the latest _ingestion_date, then the greatest _raw_filename, then the remaining
    columns. strategy 'none' returns the input; 'exact' removes whole-row repeats; an unknown
    strategy is an error rather than a silent no-op.
    """
    if strategy not in DEDUP_STRATEGIES:
        raise ValueError(f"unknown dedup strategy {strategy!r}; expected one of {DEDUP_STRATEGIES}")
    if strategy == "none":
        return df
    if strategy == "exact":
        return dedup_exact(df)
    if not keys:
        raise ValueError("dedup_latest needs at least one key column")
    order = [order_column] if order_column else []
    order += [c for c in tie_breakers if c in df.columns and c not in order]
    return keep_first(df, keys, _newest_first(df, order, exclude=keys))


def dedup_exact(df: DataFrame) -> DataFrame:
    """Keep one row of each set of rows equal in every column, lineage included (nulls equal).

    A distinct aggregate: partial aggregation drops repeats map-side before the shuffle.
    """
    return df.dropDuplicates()


def dedup_data_columns(df: DataFrame) -> DataFrame:
    """Drop repeats that differ only in lineage, keeping each record's latest landing.

    Rows equal in every data column (nested values compared whole) form one group; the survivor
    has the latest _ingestion_date, then the greatest _raw_filename, then _source_system.
    """
    keys = data_columns(df)
    order = [c for c in ("_ingestion_date", "_raw_filename", "_source_system") if c in df.columns]
    return keep_first(df, keys, _newest_first(df, order, exclude=keys))
