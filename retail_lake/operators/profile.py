"""Column profile of a table in a single scan."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _distinct_countable(data_type: T.DataType) -> bool:
    if isinstance(data_type, (T.MapType, T.VariantType)):
        return False
    if isinstance(data_type, T.ArrayType):
        return _distinct_countable(data_type.elementType)
    if isinstance(data_type, T.StructType):
        return all(_distinct_countable(f.dataType) for f in data_type.fields)
    return True


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: data_type, rows, nulls and exact distinct non-null values.

    One scan turns each row into a narrow row per column, which holds the column's number and its
    value in a field for its type. Equal values are counted together before they are counted by
    column, so no task holds a row as wide as the table for every distinct value.
    """
    fields = df.schema.fields
    values = [F.col(f.name) if _distinct_countable(f.dataType) else F.to_json(F.col(f.name)) for f in fields]
    types = [f.dataType if _distinct_countable(f.dataType) else T.StringType() for f in fields]
    kinds = list(dict.fromkeys(types))
    cells = [
        cell
        for i, (value, own) in enumerate(zip(values, types, strict=True))
        for cell in (F.lit(i), *(value if kind == own else F.lit(None).cast(kind) for kind in kinds))
    ]
    names = [f"_v{k}" for k in range(len(kinds))]
    distinct = df.select(F.stack(F.lit(len(fields)), *cells).alias("_column", *names)).groupBy("_column", *names).count()
    known = reduce(or_, [F.col(n).isNotNull() for n in names])
    counts = distinct.groupBy("_column").agg(
        F.sum("count").alias("rows"),
        F.sum(F.when(known, 0).otherwise(F.col("count"))).alias("nulls"),
        F.count_if(known).alias("distinct_values"),
    )
    # One row also for a table without rows.
    totals = counts.agg(
        *[F.max(F.when(F.col("_column") == i, F.struct("rows", "nulls", "distinct_values"))).alias(f"_c{i}") for i in range(len(fields))]
    )
    rows = [
        F.struct(
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            *[F.coalesce(F.col(f"_c{i}.{n}"), F.lit(0)).alias(n) for n in ("rows", "nulls", "distinct_values")],
        )
        for i, f in enumerate(fields)
    ]
    return totals.select(F.inline(F.array(*rows)))
