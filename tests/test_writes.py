"""Table writes replace what they should, and versions of orders resolve to the newest."""

from __future__ import annotations

from pyspark.sql import functions as F

from retail_lake.operators.asof import carry_forward
from retail_lake.plans.upsert import add_versions, compact, create_table, read_current
from retail_lake.sources.zones import scan_raw, write_table


def test_overwrite_leaves_no_old_partition_in_either_mode(spark, scratch):
    for mode in ("static", "dynamic"):
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
        path = f"{scratch}/{mode}"
        write_table(spark.range(10).withColumn("day", F.lit("a")), path, ("day",))
        assert write_table(spark.range(5).withColumn("day", F.lit("b")), path, ("day",)) == 5
        assert {r.day for r in spark.read.parquet(path).collect()} == {"b"}
        write_table(spark.range(3).withColumn("day", F.lit("c")), path, ("day",), dynamic=True)
        assert spark.read.parquet(path).count() == 8
        assert write_table(spark.range(0).withColumn("day", F.lit("b")), path, ("day",)) == 0
        assert spark.read.parquet(path).count() == 0


def test_days_added_twice_and_out_of_order_end_at_the_newest_versions(spark, small_dir, scratch):
    raw = scan_raw(spark, small_dir, "shop_orders")
    days = sorted(r[0] for r in raw.select("_ingestion_date").distinct().collect())
    late, path = raw.where(F.col("_ingestion_date") >= days[-3]), f"{scratch}/orders"
    add_versions(spark, path, late)
    add_versions(spark, path, raw.where(F.col("_ingestion_date") < days[-3]))
    add_versions(spark, path, late)
    create_table(read_current(spark, path), f"{scratch}/whole")
    add_versions(spark, f"{scratch}/once", raw)
    expected = sorted(map(str, read_current(spark, f"{scratch}/once").collect()))
    assert sorted(map(str, read_current(spark, path).collect())) == expected
    assert compact(spark, path, f"{scratch}/compact") == len(expected)


def test_carry_forward_equals_a_plain_window_over_days(spark):
    rows = spark.range(200_000).select(
        F.when(F.col("id") % 3 == 0, F.col("id") % 50).otherwise(-1).alias("k"),
        F.timestamp_seconds(F.lit(1_700_000_000) + F.pmod(F.xxhash64("id"), F.lit(20_000_000))).alias("t"),
        "id",
        F.when(F.col("id") % 97 == 0, F.col("id")).alias("m"),
    )
    rows.createOrReplaceTempView("sessions_to_carry")
    plain = spark.sql(
        "select id, last(m, true) over (partition by k order by t, id rows unbounded preceding) want from sessions_to_carry"
    )
    got = carry_forward(rows, "k", ["t", "id"], "m", "got")
    assert got.join(plain, "id").where(~F.col("got").eqNullSafe(F.col("want"))).isEmpty()
