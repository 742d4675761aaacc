"""Data-quality rules for the raw, silver and gold zones.

Every rule reports rows of (check, table_name, column, observed, status), status being 'pass',
'warn', 'fail' or 'skipped'. A rule is a list of Metrics: an aggregate expression plus a status
rule. Metrics of many rules on one table are evaluated in a single aggregate over one scan, and
the one-row result is turned into report rows with inline(), so nothing is collected to the driver
and no table is scanned once per rule.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_lake.functions.columns import (
    all_null,
    data_columns,
    is_lineage,
    is_valid_email,
    strip_spaces,
    to_utc,
    utc_date_of,
)
from retail_lake.settings import REQUIRED_COLUMNS

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column", T.StringType()),
        T.StructField("observed", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)

SCHEMA_DIFF_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("actual_type", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

EARLIEST_VALID_DATE = dt.date(2000, 1, 1)


def pass_if_zero(observed: Column) -> Column:
    return F.when(observed == 0, F.lit("pass")).otherwise(F.lit("fail"))


def pass_if_positive(observed: Column) -> Column:
    return F.when(observed > 0, F.lit("pass")).otherwise(F.lit("fail"))


def warn_if_positive(observed: Column) -> Column:
    return F.when(observed > 0, F.lit("warn")).otherwise(F.lit("pass"))


def pass_if_non_negative(observed: Column) -> Column:
    return F.when(observed >= 0, F.lit("pass")).otherwise(F.lit("fail"))


def _skipped(_: Column) -> Column:
    return F.lit("skipped")


@dataclass(frozen=True)
class Metric:
    """One report row: an aggregate over a table (None when nothing needs scanning) and a status
    rule applied to the observed value."""

    check: str
    table: str
    column: str | None
    agg: Column | None
    status: Callable[[Column], Column]
    constant: float | None = None


def evaluate(spark: SparkSession, df: DataFrame | None, metrics: Sequence[Metric]) -> DataFrame:
    """Evaluate metrics of one table with a single aggregate and return report rows."""
    scanned = [m for m in metrics if m.agg is not None]
    if scanned:
        if df is None:
            raise ValueError("metrics that scan need a table")
        base = df.agg(*[m.agg.alias(f"_m{i}") for i, m in enumerate(scanned)])
    else:
        base = spark.range(1)
    rows, k = [], 0
    for m in metrics:
        if m.agg is not None:
            observed = F.col(f"_m{k}").cast("double")
            k += 1
        elif m.constant is not None:
            observed = F.lit(float(m.constant))
        else:
            observed = F.lit(None).cast("double")
        rows.append(
            F.struct(
                F.lit(m.check).alias("check"),
                F.lit(m.table).alias("table_name"),
                F.lit(m.column).cast("string").alias("column"),
                observed.alias("observed"),
                m.status(observed).alias("status"),
            )
        )
    if not rows:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return base.select(F.inline(F.array(*rows)))


def stack(spark: SparkSession, frames: Sequence[DataFrame]) -> DataFrame:
    if not frames:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------- single-table rules


def required_columns(table: str, df: DataFrame, zone: str) -> list[Metric]:
    """Each column the zone requires exists under its exact name (schema only, no scan)."""
    present = set(df.columns)
    return [
        Metric(
            "check_required_columns",
            table,
            c,
            None,
            pass_if_positive,
            constant=1.0 if c in present else 0.0,
        )
        for c in REQUIRED_COLUMNS[zone]
    ]


def not_empty(table: str, df: DataFrame) -> list[Metric]:
    return [Metric("check_not_empty", table, None, F.count(F.lit(1)), pass_if_positive)]


def no_null_rows(table: str, df: DataFrame) -> list[Metric]:
    cols = data_columns(df)
    return [Metric("check_no_null_rows", table, None, F.count_if(all_null(cols)), pass_if_zero)]


def ingestion_recent(table: str, df: DataFrame, as_of: dt.datetime, hours: float = 25) -> list[Metric]:
    """Warn (never fail) when rows landed before the UTC date of as_of minus hours."""
    if "_ingestion_date" not in df.columns:
        return [Metric("check_ingestion_recent", table, "_ingestion_date", None, _skipped)]
    cutoff = (to_utc(as_of) - dt.timedelta(hours=hours)).date()
    agg = F.count_if(F.col("_ingestion_date") < F.lit(cutoff))
    return [Metric("check_ingestion_recent", table, "_ingestion_date", agg, warn_if_positive)]


def not_null(table: str, df: DataFrame, columns: Sequence[str]) -> list[Metric]:
    """Null count per listed column; a column the table lacks is skipped."""
    out = []
    for c in columns:
        if c in df.columns:
            out.append(Metric("check_not_null", table, c, F.count_if(F.col(c).isNull()), pass_if_zero))
        else:
            out.append(Metric("check_not_null", table, c, None, _skipped))
    return out


def unique_key(table: str, df: DataFrame, keys: Sequence[str], strict: bool = False) -> list[Metric]:
    """Rows minus distinct key tuples, null equal to null (a struct of the keys is never null).

    Raw tables skip absent key columns; strict (silver) tables raise on them.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing and strict:
        raise ValueError(f"{table}: key columns {missing} are missing")
    present = [k for k in keys if k in df.columns]
    label = ",".join(keys)
    if not present:
        return [Metric("check_unique_key", table, label, None, _skipped)]
    agg = F.count(F.lit(1)) - F.count_distinct(F.struct(*[F.col(k) for k in present]))
    return [Metric("check_unique_key", table, label, agg, pass_if_zero)]


def trimmed(table: str, df: DataFrame) -> list[Metric]:
    """Per top-level string data column: non-null values with leading or trailing spaces."""
    return [
        Metric(
            "check_trimmed",
            table,
            f.name,
            F.count_if(F.col(f.name) != strip_spaces(F.col(f.name))),
            pass_if_zero,
        )
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and not is_lineage(f.name)
    ]


def non_negative(table: str, df: DataFrame, column: str = "total_amount") -> list[Metric]:
    if column not in df.columns:
        return [Metric("check_non_negative", table, column, None, _skipped)]
    return [Metric("check_non_negative", table, column, F.count_if(F.col(column) < 0), pass_if_zero)]


def email_format(table: str, df: DataFrame, columns: Sequence[str] = ("email",)) -> list[Metric]:
    """Per e-mail column: non-null values that do not match the accepted address pattern."""
    return [
        Metric(
            "check_email_format",
            table,
            c,
            F.count_if(F.col(c).isNotNull() & ~is_valid_email(F.col(c))),
            pass_if_zero,
        )
        for c in columns
        if c in df.columns
    ]


def date_range(
    table: str, df: DataFrame, as_of: dt.datetime, low: dt.date = EARLIEST_VALID_DATE
) -> list[Metric]:
    """Per date or timestamp data column, by UTC date: values after as_of's date, and before low."""
    high = to_utc(as_of).date()
    out = []
    for f in df.schema.fields:
        if is_lineage(f.name) or not isinstance(
            f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)
        ):
            continue
        day = utc_date_of(F.col(f.name), f.dataType)
        out.append(
            Metric("check_date_range_future", table, f.name, F.count_if(day > F.lit(high)), pass_if_zero)
        )
        out.append(
            Metric("check_date_range_past", table, f.name, F.count_if(day < F.lit(low)), pass_if_zero)
        )
    return out


def freshness(
    table: str, df: DataFrame, as_of: dt.datetime, hours: float = 48, column: str = "report_date"
) -> list[Metric]:
    """Days from the newest report date to as_of's date; fails when the newest date is before
    the UTC date of as_of minus hours. No dates at all passes."""
    as_of = to_utc(as_of)
    today = as_of.date()
    allowed = (today - (as_of - dt.timedelta(hours=hours)).date()).days
    agg = F.datediff(F.lit(today), F.max(F.col(column)))

    def status(observed: Column) -> Column:
        return F.when(observed.isNull() | (observed <= allowed), F.lit("pass")).otherwise(F.lit("fail"))

    return [Metric("check_freshness", table, column, agg, status)]


# ---------------------------------------------------------------- cross-table rules


def revenue_reconciles(
    spark: SparkSession, gold: DataFrame, silver_orders: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """|sum(gold revenue) - sum(silver total_amount)| within tolerance; a null sum counts as 0."""
    g = gold.agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("g"))
    s = silver_orders.agg(F.coalesce(F.sum("total_amount"), F.lit(0)).alias("s"))
    observed = F.abs(F.col("g") - F.col("s")).cast("double")
    row = F.struct(
        F.lit("check_revenue_reconciles").alias("check"),
        F.lit("agg_daily_revenue").alias("table_name"),
        F.lit("revenue").alias("column"),
        observed.alias("observed"),
        F.when(F.abs(F.col("g") - F.col("s")) <= F.lit(tolerance), "pass").otherwise("fail").alias("status"),
    )
    return g.crossJoin(s).select(F.inline(F.array(row)))


def customer_count(spark: SparkSession, gold: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """sum(unique_customers) minus distinct non-null customer_id of silver orders; a lower bound."""
    g = gold.agg(F.coalesce(F.sum("unique_customers"), F.lit(0)).alias("g"))
    s = silver_orders.agg(F.count_distinct("customer_id").alias("s"))
    observed = (F.col("g") - F.col("s")).cast("double")
    row = F.struct(
        F.lit("check_customer_count").alias("check"),
        F.lit("agg_daily_revenue").alias("table_name"),
        F.lit("unique_customers").alias("column"),
        observed.alias("observed"),
        pass_if_non_negative(observed).alias("status"),
    )
    return g.crossJoin(s).select(F.inline(F.array(row)))


@dataclass(frozen=True)
class Reference:
    """A foreign key: child rows (or array elements) whose key must exist in the parent."""

    child: str
    child_column: str
    parent: str
    parent_column: str
    array_column: str | None = None

    @property
    def label(self) -> str:
        if self.array_column:
            return f"{self.array_column}.{self.child_column}"
        return self.child_column


def orphan_count(child: DataFrame, parent: DataFrame, ref: Reference) -> DataFrame:
    """Count child keys without a parent: a left-anti join, repeats counted.

    Anti joins keep the child's partitioning; AQE splits a hot child key across tasks.
    """
    if ref.array_column:
        keys = child.select(F.explode(ref.array_column).alias("_e")).select(
            F.col(f"_e.{ref.child_column}").alias("_k")
        )
    else:
        keys = child.select(F.col(ref.child_column).alias("_k"))
    keys = keys.where(F.col("_k").isNotNull())
    parents = parent.select(F.col(ref.parent_column).alias("_k")).where(F.col("_k").isNotNull())
    orphans = keys.join(parents, "_k", "left_anti")
    observed = F.count(F.lit(1)).cast("double")
    return orphans.agg(observed.alias("observed")).select(
        F.lit("check_references").alias("check"),
        F.lit(ref.child).alias("table_name"),
        F.lit(ref.label).alias("column"),
        F.col("observed"),
        pass_if_zero(F.col("observed")).alias("status"),
    )


def schema_diff(
    spark: SparkSession, table: str, df: DataFrame, expected: T.StructType
) -> DataFrame:
    """Compare data columns with an expected schema: ok, missing, extra or retyped (no scan)."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields if not is_lineage(f.name)}
    wanted = {f.name: f.dataType.simpleString() for f in expected.fields if not is_lineage(f.name)}
    rows = []
    for name in list(wanted) + [n for n in actual if n not in wanted]:
        e, a = wanted.get(name), actual.get(name)
        if e is None:
            status = "extra"
        elif a is None:
            status = "missing"
        elif e == a:
            status = "ok"
        else:
            status = "retyped"
        rows.append((table, name, e, a, status))
    return spark.createDataFrame(rows, SCHEMA_DIFF_SCHEMA)


def gate_row(spark: SparkSession, results: DataFrame) -> DataFrame:
    """Append the gate verdict: 'fail' when any row failed; warnings never fail the gate."""
    verdict = results.agg(
        F.when(F.max(F.col("status") == "fail"), "fail").otherwise("pass").alias("status")
    ).select(
        F.lit("gate").alias("check"),
        F.lit(None).cast("string").alias("table_name"),
        F.lit(None).cast("string").alias("column"),
        F.lit(None).cast("double").alias("observed"),
        F.col("status"),
    )
    return results.unionByName(verdict)
