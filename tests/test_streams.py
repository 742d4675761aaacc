"""Streaming jobs on small made-up drop folders: quarantine, late repeats, restarts."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import types as T

from retail_lake.streaming import streams

SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("revenue", T.DecimalType(18, 2)),
        T.StructField("_ingestion_date", T.DateType()),
        T.StructField("_source_system", T.StringType()),
        T.StructField("_raw_filename", T.StringType()),
    ]
)


def event(eid, session, kind, day, revenue=None):
    money = None if revenue is None else decimal.Decimal(revenue)
    return (eid, session, kind, dt.datetime(2026, 1, day, 12), money, dt.date(2026, 1, day), "web", f"f{day}")


def drop_day(spark, folder, day, rows, stamp):
    """Land one day's rows as one file, with a file time that orders the days."""
    target = f"{folder}/day={day:02d}"
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(target)
    for name in os.listdir(target):
        os.utime(os.path.join(target, name), (stamp, stamp))


def drop_lines(folder, day, lines):
    os.makedirs(f"{folder}/{day}")
    with open(f"{folder}/{day}/part-0.json", "w", encoding="utf-8") as out:
        out.write("".join(f"{line}\n" for line in lines))


def land_events(spark, scratch):
    return streams.land_events_stream(spark, f"{scratch}/drop", SCHEMA, f"{scratch}/raw", f"{scratch}/q", f"{scratch}/ck")


def test_land_events_stream_quarantines_unfit_lines(spark, scratch):
    # Made-up event lines for the test; the second is cut off, the third has a text id, the fourth a text as revenue.
    lines = [
        '{"event_id": 1, "session_id": "s", "event_type": "page_view", "_ingestion_date": "2026-01-01", "_source_system": "web"}',
        '{"event_id": 2, "session_id": ',
        '{"event_id": "three", "_ingestion_date": "2026-01-01", "_source_system": "web"}',
        '{"event_id": 4, "revenue": "much", "_ingestion_date": "2026-01-01", "_source_system": "web"}',
    ]
    drop_lines(f"{scratch}/drop", "2026-01-01", lines)
    land_events(spark, scratch)
    landed = spark.read.parquet(f"{scratch}/raw").collect()
    assert [r.event_id for r in landed] == [1] and landed[0]._source_system == "web"
    unfit = spark.read.parquet(f"{scratch}/q").collect()
    assert sorted(r.record for r in unfit) == sorted(lines[1:])
    assert all(r._raw_filename.endswith("2026-01-01/part-0.json") for r in unfit)


def test_land_events_stream_reads_fitting_lines_once(spark, scratch):
    # Made-up event lines for the test: two are equal, one has neither day nor source.
    line = '{"event_id": 1, "_ingestion_date": "2026-01-01", "_source_system": "web"}'
    drop_lines(f"{scratch}/drop", "2026-01-01", [line, line, '{"event_id": 2}'])
    query = land_events(spark, scratch)
    assert sum(p.numInputRows for p in query.recentProgress) == 3
    assert sorted(r.event_id for r in spark.read.parquet(f"{scratch}/raw").collect()) == [1, 1, 2]
    assert spark.read.parquet(f"{scratch}/q").count() == 0


def test_land_events_stream_replaces_a_batch_that_is_tried_again(spark, scratch):
    # Made-up event lines for the test; both batches land rows of one day, and the second has a cut-off line.
    lines = ['{"event_id": %d, "_ingestion_date": "2026-01-01", "_source_system": "web"}' % i for i in (1, 2)]
    drop_lines(f"{scratch}/drop", "2026-01-01", lines[:1])
    land_events(spark, scratch)
    drop_lines(f"{scratch}/drop", "2026-01-02", [lines[1], lines[1][:20]])
    land_events(spark, scratch)
    # As if the run had stopped after writing the second batch, before noting that it is done.
    for name in ("1", ".1.crc"):
        os.remove(f"{scratch}/ck/commits/{name}")
    land_events(spark, scratch)
    assert sorted(r.event_id for r in spark.read.parquet(f"{scratch}/raw").collect()) == [1, 2]
    assert [r.record for r in spark.read.parquet(f"{scratch}/q").collect()] == [lines[1][:20]]


def test_land_events_stream_refuses_a_table_of_the_file_sink(spark, scratch):
    os.makedirs(f"{scratch}/raw/_spark_metadata")
    with pytest.raises(ValueError, match="new folder"):
        land_events(spark, scratch)


def test_silver_events_drop_late_repeats_across_runs(spark, scratch):
    drop = f"{scratch}/drop"
    drop_day(spark, drop, 1, [event(1, "a", " Page_View ", 1), event(2, "a", "purchase", 1, 5)], 1_700_000_000)
    streams.silver_events_stream(spark, drop, SCHEMA, f"{scratch}/silver", f"{scratch}/ck")
    drop_day(spark, drop, 5, [event(1, "a", " Page_View ", 1), event(3, "b", "view_item", 5)], 1_700_000_100)
    streams.silver_events_stream(spark, drop, SCHEMA, f"{scratch}/silver", f"{scratch}/ck")
    rows = spark.read.parquet(f"{scratch}/silver").collect()
    assert sorted(r.event_id for r in rows) == [1, 2, 3]
    assert [r.event_type for r in rows if r.event_id == 1] == ["Page_View"]


def test_session_activity_counts_each_event_once(spark, scratch):
    drop = f"{scratch}/drop"
    drop_day(spark, drop, 1, [event(1, "a", "page_view", 1), event(2, "a", " PURCHASE ", 1, 5)], 1_700_000_000)
    drop_day(spark, drop, 2, [event(2, "a", " PURCHASE ", 1, 5), event(4, "a", "purchase", 2, 7), event(5, None, "click", 2)], 1_700_000_050)
    streams.session_activity_stream(spark, drop, SCHEMA, f"{scratch}/out", f"{scratch}/ck")
    got = {r.session_id: r for r in streams.read_session_activity(spark, f"{scratch}/out").collect()}
    assert list(got) == ["a"]
    a = got["a"]
    assert (a.event_count, a.purchases, str(a.revenue)) == (3, 2, "12.00")
    assert a.first_event_ts == dt.datetime(2026, 1, 1, 12) and a.last_event_ts == dt.datetime(2026, 1, 2, 12)
