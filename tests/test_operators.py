"""Operators on small hand-built tables, with nulls, repeats and ties, against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import types as T

from retail_lake.operators import clean, dedup
from retail_lake.operators.asof import carry_forward
from retail_lake.operators.graph import connected_components
from retail_lake.operators.profile import profile_table
from retail_lake.operators.retention import apply_retention
from retail_lake.operators.union import union_sources

D1, D2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
T1, T2 = dt.datetime(2026, 1, 1, 10), dt.datetime(2026, 1, 1, 11)

VERSIONS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("_ingestion_date", T.DateType()),
        T.StructField("_raw_filename", T.StringType()),
    ]
)
VERSION_ROWS = [
    (1, "old", T1, D2, "b"),
    (1, "new", T2, D1, "a"),
    (1, "nulltime", None, D2, "z"),
    (2, "same-time-early-landing", T1, D1, "z"),
    (2, "same-time-late-landing", T1, D2, "a"),
    (3, "file-a", T1, D1, "a"),
    (3, "file-b", T1, D1, "b"),
    (None, "null-key-1", T1, D1, "a"),
    (None, "null-key-2", T2, D1, "a"),
    (None, None, None, D1, "c"),
]


def rows(df, *cols):
    """Collected rows, sorted with nulls first."""
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda r: [(v is not None, v) for v in r])


def test_dedup_latest_tie_rule_and_null_key_group(spark):
    df = spark.createDataFrame(VERSION_ROWS, VERSIONS)
    out = dedup.dedup_latest(df, ["order_id"], "updated_at")
    got = {r.order_id: r.status for r in out.collect()}
    assert got == {1: "new", 2: "same-time-late-landing", 3: "file-b", None: "null-key-2"}


def test_dedup_latest_is_idempotent_and_partitioning_free(spark):
    df = spark.createDataFrame(VERSION_ROWS * 3, VERSIONS)
    once = dedup.dedup_latest(df, ["order_id"], "updated_at")
    twice = dedup.dedup_latest(once, ["order_id"], "updated_at")
    spread = dedup.dedup_latest(df.repartition(7), ["order_id"], "updated_at")
    assert rows(once, *df.columns) == rows(twice, *df.columns) == rows(spread, *df.columns)


def test_dedup_latest_strategies(spark):
    df = spark.createDataFrame(VERSION_ROWS, VERSIONS)
    assert dedup.dedup_latest(df, ["order_id"], "updated_at", strategy="none").count() == len(VERSION_ROWS)
    with pytest.raises(ValueError):
        dedup.dedup_latest(df, ["order_id"], "updated_at", strategy="newest")


def test_dedup_exact_keeps_one_of_equal_rows_nulls_equal(spark):
    base = [(1, None, T1, D1, "a"), (1, None, T1, D1, "a"), (1, None, T1, D1, "b"), (None, None, None, D1, "a")]
    df = spark.createDataFrame(base + base[-1:], VERSIONS)
    assert dedup.dedup_exact(df).count() == 3


def test_dedup_data_columns_keeps_latest_landing(spark):
    df = spark.createDataFrame(
        [(1, "x", T1, D1, "a"), (1, "x", T1, D2, "a"), (1, "x", T1, D2, "b"), (1, "y", T1, D1, "a")], VERSIONS
    )
    assert rows(dedup.dedup_data_columns(df), "status", "_ingestion_date", "_raw_filename") == [
        ("x", D2, "b"),
        ("y", D1, "a"),
    ]


def test_drop_null_rows_ignores_lineage_and_keeps_empty_values(spark):
    schema = "id bigint, name string, tags array<string>, _ingestion_date date, _raw_filename string"
    df = spark.createDataFrame(
        [(None, None, None, D1, "f"), (None, "", None, D1, "f"), (None, None, [], D1, "f"), (1, None, None, None, None)],
        schema,
    )
    assert clean.drop_null_rows(df).count() == 3


def test_trim_strings_strips_spaces_only_at_top_level(spark):
    schema = "s string, t struct<inner: string>, n int"
    df = spark.createDataFrame([("  a b  ", (" x ",), 1), ("\tc\t ", None, 2), (None, None, 3)], schema)
    got = rows(clean.trim_strings(df), "n", "s", "t.inner")
    assert got == [(1, "a b", " x "), (2, "\tc\t", None), (3, None, None)]


def test_fill_nulls_tokens_and_defaults(spark):
    df = spark.createDataFrame(
        [(" N/A ", 1), ("null", None), ("web", 3), (None, None), ("Nonesuch", 5)], "channel string, views int"
    )
    out = clean.fill_nulls(df, {"channel": "direct", "views": 0})
    assert rows(out, "channel", "views") == sorted(
        [("direct", 1), ("direct", 0), ("web", 3), ("direct", 0), ("Nonesuch", 5)]
    )


def test_conform_schema_renames_orders_adds_and_drops(spark):
    df = spark.createDataFrame([(1, "a@b.co", "x", D1)], "id bigint, email string, extra string, _ingestion_date date")
    target = T.StructType(
        [T.StructField("email_address", T.StringType()), T.StructField("id", T.LongType()), T.StructField("tier", T.StringType())]
    )
    out = clean.conform_schema(df, target, {"email": "email_address"})
    assert out.columns == ["email_address", "id", "tier", "_ingestion_date"]
    assert out.schema["tier"].dataType == T.StringType()
    assert out.collect()[0].asDict() == {"email_address": "a@b.co", "id": 1, "tier": None, "_ingestion_date": D1}


def test_cast_types_splits_rejects(spark):
    df = spark.createDataFrame([("1", "2.50"), ("x", "1.00"), (None, "abc"), (None, None)], "qty string, price string")
    kept, rejected = clean.cast_types(df, {"qty": "int", "price": "decimal(18,2)"})
    assert kept.schema["qty"].dataType == T.IntegerType()
    assert rows(kept, "qty") == [(None,), (1,)]
    assert rows(rejected, "qty", "price", "_failed_columns") == [(None, "abc", ["price"]), ("x", "1.00", ["qty"])]


def test_union_sources_by_name_fills_missing(spark):
    a = spark.createDataFrame([(1, "p")], "id bigint, name string")
    b = spark.createDataFrame([("q", 2.0)], "name string, price double")
    out = union_sources([a, None, b])
    assert out.columns == ["id", "name", "price"]
    assert rows(out, "name", "id", "price") == [("p", 1, None), ("q", None, 2.0)]
    with pytest.raises(ValueError):
        union_sources([None])


def test_apply_retention_marks_days_before_cutoff(spark):
    df = spark.createDataFrame(
        [(dt.date(2026, 3, 1),), (dt.date(2026, 4, 2),), (dt.date(2026, 4, 2),), (None,)], "_ingestion_date date"
    )
    as_of = dt.datetime(2026, 7, 1, 6, tzinfo=dt.timezone.utc)
    got = {r.ingestion_date: (r.row_count, r.expired) for r in apply_retention(df, as_of, 90).collect()}
    assert got == {dt.date(2026, 3, 1): (1, True), dt.date(2026, 4, 2): (2, False), None: (1, False)}
    assert not any(r.expired for r in apply_retention(df, as_of, -1).collect())


def _union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(150)]
    edges += [(i, i + 1) for i in range(300, 340)]  # a long path needs several rounds
    edges += [(5, 5), (7, 3), (3, 7)]  # self-loop and a repeated edge
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == _union_find([e for e in edges if e[0] != e[1]], nodes)


def test_carry_forward_equals_plain_window_with_a_hot_key(spark):
    rng = random.Random(3)
    data = []
    for i in range(400):
        key = 1 if i % 3 else rng.choice([2, 3, None])  # key 1 holds two thirds of the rows
        data.append((key, i, rng.choice([None, None, f"m{i}"])))
    df = spark.createDataFrame(data, "k bigint, t int, m string")
    got = {r.t: r.last_m for r in carry_forward(df, "k", ["t"], "m", "last_m").collect()}
    expected, last = {}, {}
    for key, t, m in sorted(data, key=lambda r: r[1]):
        if key is not None and m is not None:
            last[key] = m
        expected[t] = last.get(key) if key is not None else None
    assert got == expected


def test_profile_counts_values_of_every_type(spark):
    schema = "n bigint, s string, f double, day date, list array<int>, tags map<string, int>, empty string"
    rows = [
        (1, "a", 0.0, D1, [1], {"k": 1}, None),
        (1, "A", -0.0, D2, [1, None], {"k": 1}, None),
        (2, "a ", float("nan"), D1, [], {"k": 2}, None),
        (None, "", float("nan"), None, None, None, None),
    ]
    expected = {"n": (1, 2), "s": (0, 4), "f": (0, 2), "day": (1, 2), "list": (1, 3), "tags": (1, 2), "empty": (4, 0)}
    table = spark.createDataFrame(rows, schema)
    got = profile_table(table).collect()
    assert [(r.column, r.data_type) for r in got] == table.dtypes
    assert {r.column: (r.nulls, r.distinct_values) for r in got} == expected and {r.rows for r in got} == {4}
    assert [tuple(r)[2:] for r in profile_table(table.limit(0)).collect()] == [(0, 0, 0)] * 7
