"""Space-time jobs against brute-force versions, on the sf0.01 raw table and on made-up edge rows."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from tests.brute import UnionFind, aftershocks, haversine, sequences
from tests.golden import RAW_SCHEMA
from tremor.operators import components, spatial, staging
from tremor.plans import marts


def _events(staged):
    rows = staged.where("event_timestamp is not null and latitude is not null and longitude is not null").collect()
    epoch = dt.datetime(1970, 1, 1)
    return [(r.earthquake_id, r.magnitude, r.latitude, r.longitude,
             int((r.event_timestamp - epoch) / dt.timedelta(milliseconds=1))) for r in rows]


def _edge_raw(spark):
    """Made-up events: antimeridian and pole neighbours, exact repeats of place and time, a chain."""
    base = 1735689600000
    pts = [
        ("e01", 6.5, 0.0, 179.9, 0), ("e02", 2.0, 0.0, -179.9, 3_600_000),       # across the antimeridian
        ("e03", 6.1, 89.9, 0.0, 0), ("e04", 1.0, 89.9, 180.0, 86_400_000),        # near the pole
        ("e05", 7.0, 10.0, 10.0, 0), ("e06", None, 10.0, 10.0, 1),                 # same place, null magnitude
        ("e07", 3.0, 10.0, 10.4, 2 * 86_400_000), ("e08", 3.0, 10.0, 10.8, 4 * 86_400_000),  # a chain
        ("e09", 3.0, 10.0, 10.0, 0),                                                # same time as e05
        ("e10", 6.2, -45.0, 170.0, 0), ("e11", 1.0, -45.0, 170.0, 8 * 86_400_000),  # too late
    ]
    rows = []
    for eid, mag, lat, lon, t in pts:
        props = {"mag": mag, "time": base + t, "place": "x, Test Region", "status": "reviewed"}
        geom = {"type": "Point", "coordinates": [lon, lat, 10.0]}
        rows.append((eid, "Feature", json.dumps(props), json.dumps(geom), dt.datetime(2025, 1, 1)))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _staged_sets(spark, sf001):
    return [marts.staged_raw(spark, sf001), staging.stage_events(_edge_raw(spark))]


def test_aftershock_counts_brute_force(spark, sf001):
    for staged in _staged_sets(spark, sf001):
        want = aftershocks(_events(staged))
        got = {r.earthquake_id: (r.magnitude, r.followers, r.max_follower_magnitude)
               for r in spatial.aftershock_counts(staged).collect()}
        assert got == want


def test_event_sequences_brute_force(spark, sf001):
    for staged in _staged_sets(spark, sf001):
        want = sequences(_events(staged))
        got = {r.earthquake_id: (r.sequence_id, r.sequence_size)
               for r in spatial.event_sequences(staged).collect()}
        assert got == want


def test_dense_cell_clusters_brute_force(spark, sf0001, sf001):
    for base in [sf0001, sf001]:
        staged = marts.staged_raw(spark, base)
        rows = staged.where("latitude is not null and longitude is not null").select("latitude", "longitude").collect()
        counts = {}
        for r in rows:
            lon = math.floor(r.longitude)
            key = (math.floor(r.latitude), -180 if lon == 180 else lon)
            counts[key] = counts.get(key, 0) + 1
        dense = {k: v for k, v in counts.items() if v >= 3}
        uf = UnionFind(list(dense))
        for a in dense:
            for b in dense:
                dlon = abs(a[1] - b[1])
                if a != b and abs(a[0] - b[0]) <= 1 and min(dlon, 360 - dlon) <= 1:
                    uf.union(a, b)
        want = {}
        for members in uf.groups().values():
            anchor = min(members)
            for m in members:
                want[m] = (f"{anchor[0]}:{anchor[1]}", len(members), sum(dense[x] for x in members))
        got = {(r.cell_lat, r.cell_lon): (r.cluster_id, r.cluster_cells, r.cluster_events)
               for r in spatial.dense_cell_clusters(staged).collect()}
        assert got == want


def test_kmeans_assigns_every_located_event(spark, sf001):
    staged = marts.staged_raw(spark, sf001)
    got = spatial.kmeans_epicenters(staged, k=5).collect()
    located = staged.where("latitude is not null and longitude is not null").count()
    assert len(got) == located
    assert {r.cluster for r in got} <= set(range(5))
    for r in got[:50]:
        assert r.distance_km >= 0


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_connected_components_random_graphs(spark, seed):
    import random
    rnd = random.Random(seed)
    n = 60
    edges = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(45)]
    edges += [(i, i + 1) for i in range(30, 45)]  # a long chain
    nodes = spark.createDataFrame([(i,) for i in range(n)], "node bigint")
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.node: r.component for r in components.connected_components(nodes, e).collect()}
    uf = UnionFind(range(n))
    for a, b in edges:
        uf.union(a, b)
    want = {x: min(g) for g in uf.groups().values() for x in g}
    assert got == want


def test_haversine_known_distance():
    assert abs(haversine(0, 179.9, 0, -179.9) - 22.24) < 0.01


def test_kmeans_assigns_nearest_centre(spark, sf001):
    staged = marts.staged_raw(spark, sf001)
    rows = spatial.kmeans_epicenters(staged, k=6).collect()
    centres = {r.cluster: (r.centre_latitude, r.centre_longitude) for r in rows}
    coords = {r.earthquake_id: (r.latitude, r.longitude) for r in
              staged.where("latitude is not null and longitude is not null").collect()}
    for r in rows:
        lat, lon = coords[r.earthquake_id]
        assert abs(haversine(lat, lon, *centres[r.cluster]) - r.distance_km) < 1e-6
        nearest = min(haversine(lat, lon, *c) for c in centres.values())
        assert r.distance_km <= nearest + 1e-6


def test_event_sequences_hot_spot(spark):
    """Made-up persistent hot spot: hundreds of events at one place, one every 10 hours,
    with a 4-day pause that splits them, plus a neighbour 30 km away."""
    base = 1735689600000
    hour = 3_600_000
    times = [i * 10 * hour for i in range(150)] + [150 * 10 * hour + 96 * hour + i * 10 * hour for i in range(150)]
    rows = []
    for i, t in enumerate(times):
        props = {"mag": 1.0, "time": base + t, "place": "x, Hot"}
        rows.append((f"h{i:04d}", "Feature", json.dumps(props),
                     json.dumps({"type": "Point", "coordinates": [20.0, 40.0, 5.0]}), dt.datetime(2025, 1, 1)))
    rows.append(("n0001", "Feature", json.dumps({"mag": 2.0, "time": base + 5 * hour, "place": "y, Hot"}),
                 json.dumps({"type": "Point", "coordinates": [20.35, 40.0, 5.0]}), dt.datetime(2025, 1, 1)))
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    staged = staging.stage_events(raw)
    want = sequences(_events(staged))
    got = {r.earthquake_id: (r.sequence_id, r.sequence_size) for r in spatial.event_sequences(staged).collect()}
    assert got == want
    assert len({v[0] for v in got.values()}) == 2


def test_aftershock_decay_brute_force(spark, sf001):
    for staged in _staged_sets(spark, sf001):
        events = _events(staged)
        want = {}
        for mid, mmag, mlat, mlon, mt in events:
            if mmag is None or mmag < 6.0:
                continue
            for fid, fmag, flat, flon, ft in events:
                if mt < ft <= mt + 30 * 86_400_000 and haversine(mlat, mlon, flat, flon) <= 100.0:
                    day = (ft - mt - 1) // 86_400_000 + 1
                    n, m = want.get((mid, day), (0, None))
                    want[(mid, day)] = (n + 1, fmag if m is None else (m if fmag is None else max(m, fmag)))
        got = {(r.earthquake_id, r.day): (r.followers, r.max_magnitude)
               for r in spatial.aftershock_decay(staged).collect()}
        assert got == want


def test_sequence_summary_brute_force(spark, sf001):
    for staged in _staged_sets(spark, sf001):
        events = _events(staged)
        by_id = {e[0]: e for e in events}
        groups = {}
        for eid, (seq, size) in sequences(events).items():
            if size >= 2:
                groups.setdefault(seq, []).append(by_id[eid])
        want = {}
        for seq, members in groups.items():
            first = by_id[seq]
            ranked = sorted(members, key=lambda e: (e[1] is None, -(e[1] or 0), e[4], e[0]))
            want[seq] = (len(members), min(e[4] for e in members), max(e[4] for e in members),
                         round(max(haversine(first[2], first[3], e[2], e[3]) for e in members), 6),
                         ranked[0][0], ranked[0][1])
        epoch = dt.datetime(1970, 1, 1)
        got = {}
        for r in spatial.sequence_summary(staged).collect():
            def ms(ts):
                return int((ts - epoch) / dt.timedelta(milliseconds=1))
            got[r.sequence_id] = (r.events, ms(r.first_time), ms(r.last_time), round(r.extent_km, 6),
                                  r.strongest_id, r.max_magnitude)
        assert got == want


@pytest.mark.parametrize("seed", [11, 12])
def test_event_sequences_random_cluster(spark, seed):
    """Made-up cluster: 600 random events over about 100 km and five days."""
    import random
    rnd = random.Random(seed)
    base = 1735689600000
    rows = []
    for i in range(600):
        lat, lon = 35.0 + rnd.uniform(-0.45, 0.45), 140.0 + rnd.uniform(-0.55, 0.55)
        t = base + rnd.randrange(0, 5 * 86_400_000)
        props = {"mag": round(rnd.uniform(0, 5), 2), "time": t, "place": "x, Cluster"}
        rows.append((f"c{i:04d}", "Feature", json.dumps(props),
                     json.dumps({"type": "Point", "coordinates": [lon, lat, 10.0]}), dt.datetime(2025, 1, 1)))
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    staged = staging.stage_events(raw)
    want = sequences(_events(staged), km=8.0, days=0.3)
    got = {r.earthquake_id: (r.sequence_id, r.sequence_size)
           for r in spatial.event_sequences(staged, link_km=8.0, link_days=0.3).collect()}
    assert got == want
    assert 1 < len({v[0] for v in got.values()}) < 600
