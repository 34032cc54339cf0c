"""Tie and gap rules of the analytics on made-up rows."""

from __future__ import annotations

import datetime as dt

from tremor.operators import analytics

SCHEMA = ("earthquake_id string, event_timestamp timestamp_ntz, magnitude double, "
          "location_description string, has_tsunami_warning boolean, latitude double, longitude double, "
          "depth_km double, review_status string")


def _staged(spark, rows):
    full = [(i, t, m, p, None, 1.0, 1.0, 5.0, "reviewed") for i, t, m, p in rows]
    return spark.createDataFrame(full, SCHEMA)


def test_rolling_counts_fill_empty_days(spark):
    day = dt.datetime(2025, 1, 1, 12)
    rows = [("a", day, 1.0, "x, R"), ("b", day, 1.0, "x, R"), ("c", day + dt.timedelta(days=2), 1.0, "x, R"),
            ("d", day + dt.timedelta(days=9), 1.0, "x, R"), ("e", None, 1.0, "x, R")]
    got = [tuple(r) for r in analytics.rolling_weekly_counts(_staged(spark, rows)).orderBy("event_date").collect()]
    want_events = [2, 0, 1, 0, 0, 0, 0, 0, 0, 1]
    want_7d = [2, 2, 3, 3, 3, 3, 3, 1, 1, 1]
    assert [g[0] for g in got] == [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(10)]
    assert [g[1] for g in got] == want_events and [g[2] for g in got] == want_7d


def test_daily_top_events_tie_by_id(spark):
    t = dt.datetime(2025, 1, 1, 1)
    rows = [("b", t, 3.0, "p, A"), ("a", t, 3.0, "p, A"), ("c", t, 3.0, "p, A"), ("d", t, 2.0, "p, A")]
    top = analytics.daily_top_events(_staged(spark, rows), k=2).orderBy("rank")
    got = [(r.rank, r.earthquake_id) for r in top.collect()]
    assert got == [(1, "a"), (2, "b")]
