"""Shards along a Hilbert curve through several columns, for file pruning on any of them.

Each column is cut into bins of about equal counts; the bins of a row are a cell of a grid, and
the curve numbers the cells so that neighbours on the curve are neighbours in the grid. Rows
sorted by that number are cut into runs of equal length, so each shard spans a narrow range of
every column.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_lake.llm.common import stored

#: Bits of the grid in each dimension.
BITS = 4
_ROWS = 33  # monotonically_increasing_id holds the row's place in its partition in so many bits


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the curve of each grid cell (one row of small integers per cell).

    The transform of Skilling, "Programming the Hilbert curve" (AIP 2004), on all rows at once.
    """
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(n):
            up = (x[i] >> level & 1).astype(bool)
            swap = np.where(up, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(up, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flip
    place = np.zeros_like(flip)
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            place = place << 1 | x[i] >> level & 1
    return place


def _text_cuts(df: DataFrame, name: str, bins: int) -> list[str]:
    """The values that end bins of about equal counts, by the order of whole texts."""
    counts = df.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    values = stored(counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()), "curve-values")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        values.groupBy("part")
        .agg(F.sum("n").alias("size"))
        .select(
            "part",
            F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"),
            F.sum("size").over(Window.partitionBy()).alias("total"),
        )
    )
    so_far = Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    placed = values.withColumn("upto", F.sum("n").over(so_far)).join(starts, "part")
    ends = F.expr(f"least((start + upto) * {bins} div total, {bins - 1}) > (start + upto - n) * {bins} div total")
    return [r.value for r in placed.where(ends).select("value").collect()]


def curve_order(df: DataFrame, dimensions: list[str], bits: int = BITS) -> Column:
    """The Hilbert index of each row. Nulls fall in the lowest bin of their dimension."""
    steps = [i / 2**bits for i in range(1, 2**bits)]
    texts = {d for d in dimensions if isinstance(df.schema[d].dataType, T.StringType)}
    values = {d: F.col(d) if d in texts else F.col(d).cast("double") for d in dimensions}
    cuts = {d: _text_cuts(df, d, 2**bits) for d in texts}
    if numbers := [F.percentile_approx(v, steps, 1000).alias(d) for d, v in values.items() if d not in texts]:
        cuts |= df.select(*numbers).first().asDict()
    cells = [
        sum((F.coalesce(v > F.lit(c), F.lit(False)).cast("int") for c in sorted(set(cuts[d] or []))), F.lit(0))
        for d, v in values.items()
    ]

    @F.pandas_udf("bigint")
    def index(cells: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index(cells.to_numpy(), bits))

    return index(F.struct(*(c.alias(f"d{i}") for i, c in enumerate(cells))))


def assign_shards(df: DataFrame, dimensions: list[str], shards: int, tie: list[str]) -> DataFrame:
    """Each row with its shard and slot: runs of the curve whose counts are at most one apart.

    Slots are gapless from 0 in curve order; `tie` orders the rows of one cell and lets a cell be
    split over tasks however many rows it has. Rows that are equal in all of these get slots in
    any order. Adds the columns curve, shard and slot in place of columns of those names.
    """
    own = df.drop("shard", "slot", "curve")
    ordered = own.withColumn("curve", curve_order(own, dimensions)).repartitionByRange("curve", *tie)
    placed = stored(
        ordered.sortWithinPartitions("curve", *tie).withColumn("slot", F.monotonically_increasing_id()), "curve"
    )
    part, row = F.shiftright("slot", _ROWS), F.col("slot").bitwiseAND(F.lit((1 << _ROWS) - 1))
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        F.col("part").alias("shard"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
        F.sum("n").over(Window.partitionBy()).alias("total"),
    )
    # Names of the joined columns lie inside one struct, so they can't clash with the table's own.
    at = F.struct((F.col("start") + row).alias("rank"), "total")
    ranked = (
        placed.select(F.struct(*placed.columns).alias("own"), part.alias("shard"), "slot")
        .join(starts, "shard")
        .select("own", at.alias("at"))
        .withColumn("shard", F.expr(f"cast(at.rank * {shards} div at.total as int)"))
    )
    slot = F.expr(f"at.rank - (shard * at.total + {shards - 1}) div {shards}")
    return ranked.select(
        *(F.col("own")[c].alias(c) for c in own.columns), F.col("own.curve").alias("curve"), "shard", slot.alias("slot")
    )
