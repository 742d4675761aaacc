"""Comparison helpers: Spark results against DuckDB results as canonical, sorted rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_over(raw_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of raw_dir registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{raw_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def canon(v) -> str:
    if v is None or v is pd.NaT or v is pd.NA:
        return "<null>"
    if isinstance(v, (float, np.floating, decimal.Decimal)):
        f = float(v)
        if f != f:
            return "<null>"
        if f.is_integer() and abs(f) < 2**53:
            return str(int(f))
        return repr(round(f, 6))
    if isinstance(v, np.integer):
        return str(int(v))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return "{" + ",".join(canon(x) for x in v.values()) + "}"
    if isinstance(v, (list, tuple, np.ndarray)):
        return "[" + ",".join(canon(x) for x in v) + "]"
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    return str(v)


def canonical(df: pd.DataFrame, columns: list[str]) -> list[tuple[str, ...]]:
    rows = [tuple(canon(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]
    return sorted(rows)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    columns = list(got.columns)
    assert set(columns) <= set(expected.columns), (columns, list(expected.columns))
    g, e = canonical(got, columns), canonical(expected, columns)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    diff = [(a, b) for a, b in zip(g, e) if a != b]
    assert not diff, diff[:5]
