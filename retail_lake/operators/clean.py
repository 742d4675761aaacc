"""Row and column cleaning applied between the raw and silver zones."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_lake.functions.columns import (
    all_null,
    as_utc_timestamp,
    data_columns,
    is_lineage,
    null_of,
    strip_spaces,
    to_utc,
)


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows whose data columns are all null; lineage columns are ignored.

    Empty strings and empty arrays are values, not nulls. Repeats are kept.
    """
    cols = data_columns(df)
    if not cols:
        return df
    return df.where(~all_null(cols))


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip leading and trailing spaces (U+0020) from every top-level string column.

    Done in one projection so wide tables add one plan node, not one per column. Strings nested
    in structs or arrays are left as they are.
    """
    return df.select(
        *[
            strip_spaces(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def stamp_processing(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Add _processing_date (UTC date of as_of) and _processing_timestamp (as_of).

    One clock for the whole run, fixed by the caller, so reruns produce identical rows.
    """
    as_of = to_utc(as_of)
    return df.withColumns(
        {
            "_processing_date": F.lit(as_of.date()),
            "_processing_timestamp": as_utc_timestamp(as_of),
        }
    )


def tag_source(df: DataFrame, source_system: str, connector_type: str, landing_path: str) -> DataFrame:
    """Attach the source's identity to every row."""
    return df.withColumns(
        {
            "_source_system": F.lit(source_system),
            "_connector_type": F.lit(connector_type),
            "_landing_path": F.lit(landing_path),
        }
    )


def stamp_ingestion(df: DataFrame, as_of: dt.datetime, raw_filename=None) -> DataFrame:
    """Add _ingestion_date (UTC date of as_of) and, when given, _raw_filename (a column or text)."""
    out = df.withColumn("_ingestion_date", F.lit(to_utc(as_of).date()))
    if raw_filename is not None:
        value = raw_filename if not isinstance(raw_filename, str) else F.lit(raw_filename)
        out = out.withColumn("_raw_filename", value)
    return out


def cast_types(df: DataFrame, types: Mapping[str, str | T.DataType]) -> tuple[DataFrame, DataFrame]:
    """Cast text columns to declared types and split off rows that cannot be cast.

    A row is rejected when any listed column holds a non-null value that casts to null. Returns
    (kept, rejected); kept has the cast values, rejected keeps the original text plus
    _failed_columns, the names of the columns that failed. Both come from one plan, so a caller
    writing both should cache or write the tagged frame once.
    """
    tagged = tag_cast_failures(df, types)
    kept = tagged.where(F.size("_failed_columns") == 0).select(
        *[
            F.col(f"_cast_{c}").alias(c) if c in types else F.col(c)
            for c in df.columns
        ]
    )
    rejected = tagged.where(F.size("_failed_columns") > 0).select(*df.columns, "_failed_columns")
    return kept, rejected


def tag_cast_failures(df: DataFrame, types: Mapping[str, str | T.DataType]) -> DataFrame:
    """Add the cast value of each listed column and the array of columns that failed to cast."""
    casts = {f"_cast_{c}": F.col(c).try_cast(t) for c, t in types.items()}
    failed = [
        F.when(F.col(c).isNotNull() & F.col(f"_cast_{c}").isNull(), F.lit(c)) for c in types
    ]
    return df.withColumns(casts).withColumn(
        "_failed_columns", F.filter(F.array(*failed), lambda x: x.isNotNull())
    )


def fill_nulls(
    df: DataFrame,
    defaults: Mapping[str, object],
    null_tokens: Sequence[str] = ("", "null", "n/a", "none"),
) -> DataFrame:
    """Turn null tokens into nulls, then fill the listed columns with their defaults.

    Tokens match after stripping spaces and ignoring case; every other value is kept exactly.
    """
    tokens = [t.lower() for t in null_tokens]
    replaced = {}
    for name, default in defaults.items():
        col = F.col(name)
        field = df.schema[name]
        if isinstance(field.dataType, T.StringType) and tokens:
            is_token = F.lower(strip_spaces(col)).isin(tokens)
            col = F.when(is_token, F.lit(None).cast("string")).otherwise(col)
        replaced[name] = F.coalesce(col, F.lit(default).cast(field.dataType))
    return df.withColumns(replaced)


def conform_schema(
    df: DataFrame,
    schema: T.StructType,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Make the data columns match a declared schema; lineage columns follow unchanged.

    Columns are renamed (old -> new), put in the schema's order, and missing ones are added as
    typed nulls; data columns the schema does not name are dropped. Values are not altered.
    """
    renames = dict(renames or {})
    source_of = {new: old for old, new in renames.items()}
    present = set(df.columns)
    out = []
    for field in schema.fields:
        source = source_of.get(field.name, field.name)
        if source in present:
            out.append(F.col(source).alias(field.name))
        else:
            out.append(null_of(field.dataType).alias(field.name))
    out += [F.col(c) for c in df.columns if is_lineage(c) and c not in schema.fieldNames()]
    return df.select(*out)
