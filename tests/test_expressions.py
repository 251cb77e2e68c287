"""Column expressions on made-up values, including malformed ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reelstats.functions.columns import period, profit_pct, release_date, utc_day, utc_month, word_count


def test_release_date_reads_written_characters(spark):
    rows = [
        ("2001-01-01T00:00:00.000+02:00",),
        ("2000-12-31T23:00:00.000-05:00",),
        ("2005",),
        ("unknown",),
        ("",),
        (None,),
        ("2001-02-30",),
        ("2001-1-01xx",),
        ("2019-07-15",),
    ]
    got = [r[0] for r in spark.createDataFrame(rows, "r string").select(release_date("r")).collect()]
    assert got == [dt.date(2001, 1, 1), dt.date(2000, 12, 31), None, None, None, None, None, None, dt.date(2019, 7, 15)]


def test_word_count_counts_spaces_only(spark):
    rows = [("a b c",), ("a  b",), (" a ",), ("a\tb",), ("",), (None,), ("line\nbreak here",)]
    df = spark.createDataFrame(rows, "s string")
    got = [tuple(r) for r in df.select(word_count("s", "null"), word_count("s", "zero"), word_count("s", "one")).collect()]
    assert got == [(3, 3, 3), (3, 3, 3), (3, 3, 3), (1, 1, 1), (1, 1, 1), (None, 0, 1), (2, 2, 2)]


def test_period_open_and_capped(spark):
    df = spark.createDataFrame([(1999,), (2000,), (2004,), (2005,), (2019,), (2020,), (2026,)], "y int")
    got = [tuple(r) for r in df.select(period("y"), period("y", n_periods=4)).collect()]
    assert got == [(None, None), (1, 1), (1, 1), (2, 2), (4, 4), (5, 0), (6, 0)]


def test_profit_pct_divides_then_scales(spark):
    df = spark.createDataFrame([(100, 300), (200, 100), (0, 5), (1000, 3000000000)], "c long, r long")
    got = [r[0] for r in df.select(profit_pct("c", "r")).collect()]
    assert got == [200.0, -50.0, None, 299999900.0]


def test_utc_day_and_month_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([(0,)], "s long").select(F.timestamp_seconds(F.lit(86400 * 31 - 1)).alias("t"))
        got = df.select(utc_day("t"), utc_month("t")).first()
        assert got[0] == dt.date(1970, 1, 31) and got[1] == dt.date(1970, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
