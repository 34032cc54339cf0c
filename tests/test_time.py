"""Time helpers give the same UTC results in every session time zone, daylight-saving gaps included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tremor.functions.time import millis_to_utc, utc_date, utc_hour, utc_to_millis


def test_hour_and_date_ignore_the_session_zone(spark):
    rows = [(dt.datetime(2025, 3, 9, 2, 30),), (dt.datetime(2025, 11, 2, 1, 30),), (dt.datetime(1969, 12, 31, 23, 59),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    want = [
        (dt.datetime(2025, 3, 9, 2, 0), dt.date(2025, 3, 9)),
        (dt.datetime(2025, 11, 2, 1, 0), dt.date(2025, 11, 2)),
        (dt.datetime(1969, 12, 31, 23, 0), dt.date(1969, 12, 31)),
    ]
    for tz in ["America/Los_Angeles", "Asia/Kolkata", "UTC"]:
        spark.conf.set("spark.sql.session.timeZone", tz)
        got = [tuple(r) for r in df.select(utc_hour(F.col("t")), utc_date(F.col("t"))).collect()]
        assert got == want, tz
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")


def test_millis_round_trip(spark):
    df = spark.createDataFrame([(1704070800123,), (-1,), (None,)], "ms bigint")
    got = [r[0] for r in df.select(utc_to_millis(millis_to_utc(F.col("ms")))).collect()]
    assert got == [1704070800123, -1, None]
