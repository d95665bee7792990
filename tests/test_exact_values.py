"""Ratings with several decimals, trailing newlines, days in other time zones, folders as streams, long chains."""

from pyspark.sql import functions as F

from marquee import jobs
from marquee.functions.parse import is_decimal_text, rating_value, utc_day
from marquee.operators.graph import connected_components


def test_ratings_keep_their_decimals(spark):
    rows = spark.createDataFrame([("7.14",), ("8.96",), ("1000",), ("8.0\n",)], "r string")
    got = rows.select(rating_value(F.col("r")).cast("double"), is_decimal_text(F.col("r"))).collect()
    assert [tuple(row) for row in got] == [(7.14, True), (8.96, True), (1000.0, True), (None, False)]


def test_days_do_not_follow_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = spark.createDataFrame([(1767571200,)], "s long").select(F.timestamp_seconds("s").alias("t"))
    try:
        for name in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert str(rows.select(utc_day(F.col("t"))).first()[0]) == "2026-01-05"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_stream_reads_a_folder_of_parts(spark, sf001, scratch):
    table = spark.read.parquet(f"{sf001}/title_scrapes.parquet")
    table.repartition(3).write.parquet(f"{scratch}/parts/title_scrapes.parquet")
    assert jobs.stream_dedupe_scrapes(spark, f"{scratch}/parts").count() == table.distinct().count()


def test_long_chain_is_one_component(spark):
    links = spark.range(299).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    got = connected_components(spark.range(300).toDF("node"), links)
    assert got.select("component").distinct().collect() == [(0,)]
