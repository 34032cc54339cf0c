"""Approximate queries checked against exact answers and their stated error bounds."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tremor.functions.text import region_name
from tremor.functions.time import millis_to_utc, utc_date
from tremor.operators import analytics, stream_table
from tremor.plans import marts
from tremor.sources import tables


def _base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_daily_distinct_within_bounds(spark):
    stream = tables.stream_quakes(spark, _base())
    got = {r.event_date: r.distinct_events for r in stream_table.approx_daily_distinct_events(stream).collect()}
    exact = {r.d: r.n for r in stream.where("id is not null and properties_time is not null")
             .groupBy(utc_date(millis_to_utc(F.col("properties_time"))).alias("d"))
             .agg(F.count_distinct("id").alias("n")).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= (3 if n < 60 else 0.05 * n), d
    doubled = stream.unionAll(stream)
    again = {r.event_date: r.distinct_events for r in stream_table.approx_daily_distinct_events(doubled).collect()}
    assert again == got


def test_magnitude_quantiles_rank_error(spark):
    staged = marts.staged_raw(spark, _base())
    got = {r.event_date: r for r in analytics.approx_magnitude_quantiles(staged).collect()}
    rows = staged.where("event_timestamp is not null and magnitude is not null").select(
        utc_date(F.col("event_timestamp")).alias("d"), "magnitude").collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r.d, []).append(r.magnitude)
    assert set(by_day) == set(got)
    for d, mags in by_day.items():
        n = len(mags)
        assert got[d].n == n
        for q, v in [(0.5, got[d].p50), (0.9, got[d].p90), (0.99, got[d].p99)]:
            assert v in mags
            assert sum(m <= v for m in mags) >= (q - 0.01) * n
            assert sum(m < v for m in mags) <= (q + 0.01) * n


def test_top_regions_membership(spark):
    stream = tables.stream_quakes(spark, _base())
    got = {r.region_name: r.estimated_events for r in stream_table.approx_top_regions(stream).collect()}
    exact = {r.region: r.n for r in stream.select("id", region_name(F.col("properties_place")).alias("region"))
             .where("id is not null and region is not null and region <> ''")
             .groupBy("region").agg(F.count_distinct("id").alias("n")).collect()}
    assert len(got) == min(20, len(exact))
    ranked = sorted(exact.values(), reverse=True)
    kth = ranked[min(20, len(ranked)) - 1]
    for region, est in got.items():
        assert abs(est - exact[region]) <= 0.02 * exact[region]
        assert exact[region] >= 0.98 * kth
    for region, n in exact.items():
        if n > 1.02 * kth:
            assert region in got


def test_network_review_speed_rank_error(spark):
    from tremor.operators import loads as L
    lf = tables.load_features(spark, _base())
    got = {r.net: r for r in L.network_review_speed(lf).collect()}
    lat = L.review_latency(lf).collect()
    by_net = {}
    for r in lat:
        by_net.setdefault(r.net, []).append(r.latency_ms)
    assert set(by_net) == set(got)
    for net, values in by_net.items():
        vals = [v for v in values if v is not None]
        assert got[net].reviewed_events == len(values) and got[net].timed_events == len(vals)
        for q, v in [(0.5, got[net].median_latency_ms), (0.9, got[net].p90_latency_ms)]:
            assert v in vals
            assert sum(x <= v for x in vals) >= (q - 0.01) * len(vals)
            assert sum(x < v for x in vals) <= (q + 0.01) * len(vals)
