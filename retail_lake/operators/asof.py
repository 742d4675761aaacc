"""Carry-forward of the latest marker per key, robust to hot keys.

A window over the key alone sends every row of a key to one task, so a customer owning a third of
all rows would make one task do a third of the work. Here a key's rows are split into blocks by
their order value: a day for times, a thousand for numbers. Each (key, block) is scanned with a
window, and the last marker of each block is carried to the next ones through a table with one row
per block. Blocks depend on the values alone, so the result equals a plain window over the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BLOCK = "__block"
_LOCAL = "__local_marker"
_LAST = "__last_marker"
_INCOMING = "__incoming_marker"


def _block(df: DataFrame, order: str) -> Column:
    """Number of the block of an order value; never falls as the value rises, nulls come first."""
    kind = df.schema[order].dataType
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        number = F.unix_date(F.col(order).cast("date"))
    elif isinstance(kind, T.DateType):
        number = F.unix_date(order)
    else:
        number = F.floor(F.col(order) / 1000)
    return F.coalesce(number.cast("bigint"), F.lit(-(2**62)))


def carry_forward(df: DataFrame, key: str, order: Sequence[str], marker: str, output: str) -> DataFrame:
    """For each row, the last non-null `marker` among rows with the same key at or before it.

    `order` must order rows within a key totally (ties make the answer ambiguous); its first column
    is a time, a date or a number. Rows with a null key get a null result; however many there are,
    they are dealt over all tasks.
    """
    block = F.when(F.col(key).isNull(), F.xxhash64(*order)).otherwise(_block(df, order[0]))
    blocked = df.withColumn(_BLOCK, block)
    so_far = Window.partitionBy(key, _BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = blocked.withColumn(_LOCAL, F.last(marker, ignorenulls=True).over(so_far))
    ordering = F.when(F.col(marker).isNotNull(), F.struct(*order))
    blocks = blocked.where(F.col(key).isNotNull()).groupBy(key, _BLOCK).agg(F.max_by(marker, ordering).alias(_LAST))
    earlier = Window.partitionBy(key).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(key, _BLOCK, F.last(_LAST, ignorenulls=True).over(earlier).alias(_INCOMING))
    value = F.coalesce(_LOCAL, _INCOMING)
    out = local.join(carried, [key, _BLOCK], "left").withColumn(output, F.when(F.col(key).isNotNull(), value))
    return out.select(*df.columns, output)
