"""Column-level helpers built only from Spark's built-in functions (JVM-side, codegen friendly)."""

from retail_lake.functions.columns import (
    EMAIL_PATTERN,
    all_null,
    as_utc_timestamp,
    data_columns,
    is_valid_email,
    lineage_columns,
    null_of,
    strip_spaces,
    utc_date,
)

__all__ = [
    "EMAIL_PATTERN",
    "all_null",
    "as_utc_timestamp",
    "data_columns",
    "is_valid_email",
    "lineage_columns",
    "null_of",
    "strip_spaces",
    "utc_date",
]
