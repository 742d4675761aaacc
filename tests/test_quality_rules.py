"""Each quality rule on small tables made up for these tests: counts, and pass, warn, fail or skipped."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from retail_lake.operators import quality as q

AS_OF = dt.datetime(2026, 7, 1, 6, tzinfo=dt.timezone.utc)
DAY = dt.date(2026, 6, 30)
SCHEMA = "id bigint, email string, amount bigint, seen timestamp, born date, _ingestion_date date, _source_system string"


def moment(*parts: int) -> dt.datetime:
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(
        [
            (1, "a@shop.test", 5, moment(2026, 6, 1), dt.date(1999, 12, 31), DAY, "x"),
            (1, " b@shop.test", -5, moment(2036, 1, 1), dt.date(2000, 1, 1), DAY, "x"),
            (None, "n/a", None, moment(1970, 1, 1), dt.date(2026, 7, 1), dt.date(2026, 6, 1), "x"),
            (None, None, None, None, None, dt.date(2026, 6, 29), "x"),
        ],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def clean(spark):
    return spark.createDataFrame([(1, "a@shop.test", 0, moment(2026, 7, 1, 23), dt.date(2000, 1, 1), DAY, "x")], SCHEMA)


def results(spark, df, metrics) -> list[tuple]:
    return [(r["column"], r["observed"], r["status"]) for r in q.evaluate(spark, df, metrics).collect()]


def test_required_columns(spark, rows):
    expected = [("_ingestion_date", 1, "pass"), ("_source_system", 1, "pass"), ("_raw_filename", 0, "fail")]
    assert results(spark, rows, q.required_columns("t", rows, "raw")) == expected


def test_not_empty(spark, rows):
    assert results(spark, rows, q.not_empty("t", rows)) == [(None, 4, "pass")]
    assert results(spark, rows.where("false"), q.not_empty("t", rows)) == [(None, 0, "fail")]


def test_no_null_rows(spark, rows, clean):
    assert results(spark, rows, q.no_null_rows("t", rows)) == [(None, 1, "fail")]
    assert results(spark, clean, q.no_null_rows("t", clean)) == [(None, 0, "pass")]


def test_ingestion_recent_only_warns(spark, rows, clean):
    assert results(spark, rows, q.ingestion_recent("t", rows, AS_OF)) == [("_ingestion_date", 2, "warn")]
    assert results(spark, clean, q.ingestion_recent("t", clean, AS_OF)) == [("_ingestion_date", 0, "pass")]
    plain = clean.drop("_ingestion_date")
    assert results(spark, plain, q.ingestion_recent("t", plain, AS_OF)) == [("_ingestion_date", None, "skipped")]


def test_not_null(spark, rows):
    expected = [("id", 2, "fail"), ("_source_system", 0, "pass"), ("other", None, "skipped")]
    assert results(spark, rows, q.not_null("t", rows, ["id", "_source_system", "other"])) == expected


def test_unique_key_counts_null_as_a_value(spark, rows, clean):
    assert results(spark, rows, q.unique_key("t", rows, ["id"])) == [("id", 2, "fail")]
    assert results(spark, rows, q.unique_key("t", rows, ["id", "email"])) == [("id,email", 0, "pass")]
    assert results(spark, rows, q.unique_key("t", rows, ["other"])) == [("other", None, "skipped")]
    with pytest.raises(ValueError, match="other"):
        q.unique_key("t", clean, ["other"], strict=True)


def test_trimmed_leaves_lineage_out(spark, rows):
    assert results(spark, rows, q.trimmed("t", rows)) == [("email", 1, "fail")]


def test_non_negative(spark, rows, clean):
    assert results(spark, rows, q.non_negative("t", rows, "amount")) == [("amount", 1, "fail")]
    assert results(spark, clean, q.non_negative("t", clean, "amount")) == [("amount", 0, "pass")]
    assert results(spark, clean, q.non_negative("t", clean)) == [("total_amount", None, "skipped")]


def test_email_format(spark, rows, clean):
    assert results(spark, rows, q.email_format("t", rows)) == [("email", 2, "fail")]
    assert results(spark, clean, q.email_format("t", clean, ["email", "other"])) == [("email", 0, "pass")]


def test_date_range(spark, rows, clean):
    assert results(spark, rows, q.date_range("t", rows, AS_OF)) == [
        ("seen", 1, "fail"), ("seen", 1, "fail"), ("born", 0, "pass"), ("born", 1, "fail")
    ]
    assert {r[2] for r in results(spark, clean, q.date_range("t", clean, AS_OF))} == {"pass"}


def revenue(spark, *rows: tuple):
    rows = [(day, Decimal(amount), customers) for day, amount, customers in rows]
    return spark.createDataFrame(rows, "report_date date, revenue decimal(18,2), unique_customers bigint")


def orders(spark, *rows: tuple):
    rows = [(customer, amount if amount is None else Decimal(amount)) for customer, amount in rows]
    return spark.createDataFrame(rows, "customer_id bigint, total_amount decimal(18,2)")


def test_revenue_reconciles_within_a_cent(spark):
    gold = revenue(spark, (DAY, "10.00", 1), (DAY, "5.01", 1))
    for total, observed, status in (("15.00", 0.01, "pass"), ("14.99", 0.02, "fail")):
        row = q.revenue_reconciles(spark, gold, orders(spark, (1, total), (2, None))).first()
        assert (round(row["observed"], 4), row["status"]) == (observed, status)
    assert q.revenue_reconciles(spark, revenue(spark), orders(spark)).first()["status"] == "pass"


def test_customer_count_is_a_lower_bound(spark):
    gold = revenue(spark, (DAY, 1, 1), (None, 1, 1))
    for ids, observed, status in (([1, 2, None], 0, "pass"), ([1, 2, 3, 3], -1, "fail"), ([1, 1], 1, "pass")):
        row = q.customer_count(spark, gold, orders(spark, *((i, 1) for i in ids))).first()
        assert (row["observed"], row["status"]) == (observed, status)


def test_freshness(spark):
    for day, observed, status in ((dt.date(2026, 6, 29), 2, "pass"), (dt.date(2026, 6, 28), 3, "fail"), (None, None, "pass")):
        gold = revenue(spark, (day, 1, 1), (None, 1, 1))
        assert results(spark, gold, q.freshness("t", gold, AS_OF)) == [("report_date", observed, status)]


def test_references_count_every_orphan(spark):
    child = spark.createDataFrame([(1, ["a", "x"]), (9, ["x"]), (9, []), (None, None)], "k bigint, lines array<string>")
    child = child.selectExpr("k", "transform(lines, l -> struct(l as sku)) as lines")
    parent = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "k bigint, sku string")
    plain = q.orphan_count(child, parent, q.Reference("c", "k", "p", "k")).first()
    nested = q.orphan_count(child, parent, q.Reference("c", "sku", "p", "sku", array_column="lines")).first()
    assert (plain["column"], plain["observed"], plain["status"]) == ("k", 2, "fail")
    assert (nested["column"], nested["observed"], nested["status"]) == ("lines.sku", 2, "fail")
    assert q.orphan_count(child.where("k = 1"), parent, q.Reference("c", "k", "p", "k")).first()["status"] == "pass"


def test_schema_diff(spark, rows):
    expected = T.StructType([T.StructField("id", T.LongType()), T.StructField("amount", T.StringType()), T.StructField("tier", T.StringType())])
    got = {r["column"]: (r["expected_type"], r["actual_type"], r["status"]) for r in q.schema_diff(spark, "t", rows.drop("seen", "born"), expected).collect()}
    assert got == {
        "id": ("bigint", "bigint", "ok"), "amount": ("string", "bigint", "retyped"),
        "tier": ("string", None, "missing"), "email": (None, "string", "extra"),
    }


@pytest.mark.parametrize("statuses, verdict", [(["pass", "warn", "skipped"], "pass"), (["pass", "fail"], "fail"), ([], "pass")])
def test_gate_fails_on_failures_only(spark, statuses, verdict):
    found = spark.createDataFrame([("c", "t", None, None, s) for s in statuses], q.RESULT_SCHEMA)
    gate = q.gate_row(spark, found)
    assert gate.count() == len(statuses) + 1
    assert [r["status"] for r in gate.where("check = 'gate'").collect()] == [verdict]
