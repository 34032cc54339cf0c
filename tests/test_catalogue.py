"""Analytics of the event catalogue against brute force, on events made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tremor import schemas
from tremor.operators import drift, ranks, rates, tiles, triggers

STAGED = ("earthquake_id string, event_timestamp timestamp_ntz, magnitude double, latitude double, longitude double, "
          "location_description string, depth_km double, significance_score int, stations_count int")


def _km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_triggers_equal_brute_force(spark):
    rng, start = random.Random(8), dt.datetime(2025, 1, 1)
    rows = []
    for i in range(260):
        swarm = i % 3 == 0
        place = (10 + rng.gauss(0, 0.02), 179.99 + rng.gauss(0, 0.02)) if swarm else (rng.uniform(-90, 90), rng.uniform(-180, 180))
        lon = (place[1] + 180) % 360 - 180
        when = start + dt.timedelta(milliseconds=rng.randrange(1, 8_000_000_000 if not swarm else 600_000))
        rows.append((f"e{i:03}", when, round(rng.expovariate(1.5) - 0.5, 1), place[0], lon))
    rows += [("same", rows[5][1], 2.0, rows[5][3], rows[5][4]), ("first", start, 7.9, 0.0, 0.0), ("tied", start, 1.0, 0.0, 0.0),
             ("no place", start, 1.0, None, None), ("no size", start, None, 1.0, 1.0)]
    staged = spark.createDataFrame(rows, STAGED.split(", location")[0])
    known = [r for r in rows if None not in r]

    def strongest(event):
        links = [(math.log10((event[1] - e[1]).total_seconds() / 31557600) + 1.6 * math.log10(max(_km(e[3:], event[3:]), 0.1)) - e[2], e[0])
                 for e in known if e[1] < event[1]]
        return min(links) if links else (None, None)

    expected = {e[0]: strongest(e) for e in known}
    for last_events in (0, 20, 500):
        got = {r["earthquake_id"]: r for r in triggers.nearest_triggers(staged, last_events=last_events).collect()}
        assert set(got) == set(expected)
        for id_, (strength, trigger) in expected.items():
            assert got[id_]["trigger_id"] == trigger
            assert (got[id_]["link_strength"] is None) == (strength is None)
            assert strength is None or abs(got[id_]["link_strength"] - strength) < 1e-6
            assert got[id_]["triggered"] == (strength is not None and strength <= -5)
    assert triggers.nearest_triggers(staged.limit(0)).count() == 0


@pytest.mark.parametrize("last_events", [0, 500])
def test_equal_links_go_to_the_smaller_id(spark, last_events):
    start = dt.datetime(2025, 1, 1)
    rows = [(id_, start, 3.0, 1.0, 1.0) for id_ in ("b", "a", "c")] + [("later", start + dt.timedelta(hours=1), 1.0, 1.0, 1.0)]
    got = triggers.nearest_triggers(spark.createDataFrame(rows, STAGED.split(", location")[0]), last_events=last_events)
    assert {r["earthquake_id"]: r["trigger_id"] for r in got.collect()} == {"a": None, "b": None, "c": None, "later": "a"}


def test_only_strong_links_are_sorted(spark):
    """The strongest link of each event is found by sorting, which must not take in every pair that was compared."""
    start = dt.datetime(2025, 1, 1)
    rows = [(f"e{i}", start + dt.timedelta(hours=i), 1.0, float(i), 0.0) for i in range(9)]
    staged = spark.createDataFrame(rows, STAGED.split(", location")[0])

    def below_sorts(found):
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        return [part.split("Aggregate")[0] for part in plan.split("min(struct(link_strength")[1:]]

    events = staged.selectExpr("earthquake_id id", "unix_millis(timestamp(event_timestamp)) t", "latitude", "longitude", "magnitude",
                               "0D x", "0D y", "0D z", "0 class")
    for found in (triggers.nearest_triggers(staged), triggers._links_up_to(-5.0, events, events, {0: 9}, 9 * 3_600_000, False)):
        parts = below_sorts(found)
        assert parts and all("LOG10" in part and "<=" in part.split("LOG10")[-1] for part in parts), parts


def test_times_with_few_events_are_searched_at_once():
    """Every ring copies events to the cells around them, so rings that hold hardly any events are joined into one."""
    span = 100 * 86_400_000
    assert [len(triggers._rings(level, {0: size}, span)) for level, size in ((-9, 1_000), (-6, 1_000), (-6, 1_000_000))] == [1, 1, 4]
    for _, _, km, _ in (triggers._rings(level, {0: 1_000}, span)[-1] for level in (-9, -6, -3)):
        assert km > 2 * 6371  # no distance is left out


def _cost(n, d, length):
    return 3 * math.log(length) - (2 * n * math.log(n / d) if n else 0)


@pytest.mark.parametrize("seed", range(12))
def test_periods_equal_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    length = int(rng.integers(1, 13))
    series = np.where(np.arange(length) < length // 2, rng.poisson(rng.choice([0, 1, 9]), length), rng.poisson(4, length))
    series[0] = max(series[0], 1)
    days = np.flatnonzero(series)
    found = rates.constant_rate_periods(days, series[days], length)
    assert [p[0] for p in found] == [0] + [p[1] for p in found[:-1]] and found[-1][1] == length
    best = min(sum(_cost(series[a:b].sum(), b - a, length) for a, b in itertools.pairwise((0, *cuts, length)))
               for k in range(length) for cuts in itertools.combinations(range(1, length), k))
    assert abs(sum(_cost(n, b - a, length) for a, b, n in found) - best) < 1e-9
    assert all(n == series[a:b].sum() for a, b, n in found)


def test_rate_changes_per_region(spark):
    day = dt.datetime(2025, 1, 1)
    rows = [(day + dt.timedelta(days=d), "1 km N of X, Quiet then busy") for d in range(60) for _ in range(1 if d < 30 else 20)]
    rows += [(day + dt.timedelta(days=3), None), (day, "no comma"), (None, "a, b")]
    staged = spark.createDataFrame(rows, "event_timestamp timestamp_ntz, location_description string")
    got = [tuple(r) for r in rates.region_rate_changes(staged).orderBy("region_name", "start_date").collect()]
    first, last = dt.date(2025, 1, 1), dt.date(2025, 3, 1)
    assert got == [(None, first, last, 1, 1 / 60), ("", first, last, 1, 1 / 60),
                   ("Quiet then busy", first, dt.date(2025, 1, 30), 30, 1.0),
                   ("Quiet then busy", dt.date(2025, 1, 31), last, 600, 20.0)]
    assert rates.region_rate_changes(staged.limit(0)).count() == 0


def test_slope_of_a_made_up_catalogue(spark):
    rng = np.random.default_rng(3)
    for slope in (0.8, 1.1):
        magnitudes = np.floor((rng.exponential(1 / (slope * math.log(10)), 60_000) + 1.5) * 10) / 10
        seen = magnitudes[(magnitudes >= 2) | (rng.random(60_000) < 0.2)]  # small events are often missed
        staged = spark.createDataFrame([(float(m), "a, b") for m in seen], "magnitude double, location_description string")
        row = rates.region_magnitude_slopes(staged).first()
        assert row["completeness"] == 2.0 and abs(row["slope"] - slope) < 4 * row["slope_error"]


def test_rank_correlation_with_ties_nulls_and_constants(spark):
    rng = random.Random(4)
    rows = [(float(rng.randrange(6)), rng.choice([None, 1, 2, 3]), None if i % 7 else float(i), 5) for i in range(300)]
    staged = spark.createDataFrame(rows, "magnitude double, significance_score int, depth_km double, stations_count int")
    got = {(r[0], r[1]): r[2:] for r in ranks.rank_correlations(staged).collect()}
    assert len(got) == 6
    table = staged.toPandas()
    for (a, b), (n, value) in got.items():
        both = table[[a, b]].dropna()
        assert n == len(both)
        expected = both[a].rank().corr(both[b].rank()) if both.nunique().min() > 1 else None
        assert value is None if expected is None else abs(value - expected) < 1e-9
    assert {tuple(r[2:]) for r in ranks.rank_correlations(staged.limit(0)).collect()} == {(0, None)}


def test_tiles_of_the_map_edge(spark):
    places = [(90.0, 180.0), (-90.0, -180.0), (85.06, 0.0), (-89.0, 179.999), (0.0, 0.0), (None, 1.0)]
    staged = spark.createDataFrame([(*p, None) for p in places], "latitude double, longitude double, magnitude double")
    got = tiles.map_tile_pyramid(staged, 3).collect()
    assert {(r.x, r.y): r.events for r in got if r.zoom == 3} == {(0, 0): 1, (0, 7): 1, (4, 0): 1, (7, 7): 1, (4, 4): 1}
    assert [r.events for r in sorted(got)[:1]] == [5]


def test_drift_is_close_to_the_exact_one(spark):
    rng = np.random.default_rng(6)
    start = dt.datetime(2025, 1, 1)
    values = [rng.normal(2, 1, 3000).round(1), rng.normal(2.5, 1, 5000).round(1), np.array([1.0, 1.0, 4.0]), np.array([])]
    rows = [(load, start + dt.timedelta(days=load), f"{load}-{i}", "Feature", json.dumps({"mag": float(v)}), None)
            for load, found in enumerate(values) for i, v in enumerate(found)]
    rows += [(3, start + dt.timedelta(days=3), "3-none", "Feature", "{}", None)]
    summaries = drift.load_summaries(spark.createDataFrame(rows, schemas.LOAD_FEATURES)).cache()
    got = {r["load_id"]: r for r in drift.drift_report(summaries).where("column_name = 'magnitude'").collect()}
    assert got[0]["drift"] is None and got[3]["drift"] is None and got[3]["median"] is None
    assert (got[3]["filled"], got[3]["missing"]) == (0, 1)
    for load in (1, 2):
        a, b = values[load - 1], values[load]
        points = np.concatenate((a, b))
        exact = max(abs((a <= x).mean() - (b <= x).mean()) for x in points)
        assert abs(got[load]["drift"] - exact) < 0.02
        assert (b < got[load]["p90"]).mean() <= 0.91 and (b <= got[load]["p90"]).mean() >= 0.89
    whole = drift.combined_summary(summaries).where("column_name = 'magnitude'")
    row = whole.select("filled", F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("median")).first()
    assert row["filled"] == 8003 and abs(row["median"] - np.median(np.concatenate(values))) <= 0.1
