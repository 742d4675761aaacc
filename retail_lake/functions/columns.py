"""Column expressions shared across operators."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_lake.settings import LINEAGE_PREFIX

# Accepted e-mail address: local part of ASCII letters, digits or ._%+-; '@'; a domain of ASCII
# letters, digits, dots or hyphens; a dot; a top-level domain of two or more ASCII letters.
# \z anchors at the very end, so a trailing newline fails.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"

_MICROS_PER_DAY = 86_400_000_000


def is_lineage(name: str) -> bool:
    return name.startswith(LINEAGE_PREFIX)


def data_columns(df: DataFrame) -> list[str]:
    """Names of the data columns: every column whose name does not start with '_'."""
    return [c for c in df.columns if not is_lineage(c)]


def lineage_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if is_lineage(c)]


def all_null(columns: list[str]) -> Column:
    """True when every listed column is null (false for an empty list)."""
    if not columns:
        return F.lit(False)
    return reduce(lambda a, b: a & b, [F.col(c).isNull() for c in columns])


def strip_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs, newlines and case are kept."""
    return F.trim(col, F.lit(" "))


def utc_date(col: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone.

    Accepts timestamps with or without time zone (the latter are read as UTC wall time) and dates.
    """
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_date_of(col: Column, data_type: T.DataType) -> Column:
    """UTC date of a date, timestamp or timestamp_ntz column."""
    if isinstance(data_type, T.DateType):
        return col
    if isinstance(data_type, T.TimestampNTZType):
        return F.to_date(col)
    return utc_date(col)


def as_utc_timestamp(value: dt.datetime) -> Column:
    """A timestamp literal for an aware or naive (read as UTC) datetime."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def to_utc(value: dt.datetime) -> dt.datetime:
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def null_of(data_type: T.DataType) -> Column:
    return F.lit(None).cast(data_type)


def is_valid_email(col: Column) -> Column:
    return col.rlike(EMAIL_PATTERN)


def normalised_email(col: Column) -> Column:
    """Match key for e-mails: space-stripped, lower-cased; empty becomes null."""
    key = F.lower(strip_spaces(col))
    return F.when(key != F.lit(""), key)
