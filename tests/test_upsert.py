"""Keyed upsert of loads into the raw table, and the refresh job around it."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from tests.golden import RAW_SCHEMA
from tremor.operators import merge

LOAD_SCHEMA = "load_id bigint, loaded_at timestamp_ntz, id string, type string, properties string, geometry string"
T0 = dt.datetime(2025, 1, 1)
T1 = dt.datetime(2025, 1, 4)


def _props(updated, mag):
    return json.dumps({"updated": updated, "mag": mag})


def _cases(spark):
    target = spark.createDataFrame([
        ("a", "Feature", _props(10, 1.0), None, T0),
        ("b", "Feature", _props(10, 2.0), None, T0),
        ("c", "Feature", _props(30, 3.0), None, T0),
    ], RAW_SCHEMA)
    loads = spark.createDataFrame([
        (1, T1, "b", "Feature", _props(20, None), None),
        (1, T1, "c", "Feature", _props(20, 3.5), None),
        (1, T1, "d", "Feature", _props(10, 4.0), None),
        (1, T1, "d", "Feature", _props(20, 4.5), None),
        (1, T1, "d", "Feature", _props(20, 4.5), None),
    ], LOAD_SCHEMA)
    return target, loads


def _state(df):
    out = {}
    for r in df.collect():
        p = json.loads(r.properties)
        out[r.id] = (p["updated"], p["mag"])
    return out


def test_upsert_cases(spark):
    target, loads = _cases(spark)
    got = _state(merge.upsert_loads(target, loads))
    assert got == {"a": (10, 1.0), "b": (20, None), "c": (20, 3.5), "d": (20, 4.5)}


def test_upsert_twice_changes_nothing(spark):
    target, loads = _cases(spark)
    once = merge.upsert_loads(target, loads)
    twice = merge.upsert_loads(once, loads)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_later_load_wins_even_if_older(spark):
    target, _ = _cases(spark)
    loads = spark.createDataFrame([
        (2, T1 + dt.timedelta(days=3), "a", "Feature", _props(5, 0.5), None),
        (1, T1, "a", "Feature", _props(50, 9.0), None),
    ], LOAD_SCHEMA)
    assert _state(merge.upsert_loads(target, loads))["a"] == (5, 0.5)


def test_null_id_refuses_the_load(spark):
    target, loads = _cases(spark)
    bad = loads.unionByName(spark.createDataFrame([(1, T1, None, "Feature", _props(1, 1.0), None)], LOAD_SCHEMA))
    with pytest.raises(merge.NullEventIdError):
        merge.upsert_loads(target, bad)


def test_landed_snapshot_upsert_rerun_changes_nothing(spark, sf001):
    from tremor.sources import snapshots, tables
    rows = snapshots.snapshot_raw_rows(tables.feed_polls(spark, sf001))
    first = merge.upsert_snapshots(rows).cache()
    again = merge.upsert_snapshots(rows, existing=first)
    assert first.count() > 0
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))


def test_upsert_ignores_partitioning(spark):
    import random
    rnd = random.Random(9)
    target = spark.createDataFrame([(f"e{i}", "Feature", _props(i, float(i)), None, T0) for i in range(30)],
                                   RAW_SCHEMA)
    records = []
    for load in range(4):
        loaded = T1 + dt.timedelta(days=load)
        for _ in range(60):
            i = rnd.randrange(45)
            # Made-up records: equal update times with different texts exercise the tie rule.
            records.append((load, loaded, f"e{i}", "Feature", _props(rnd.choice([1, 2, 2, 3]), rnd.random()),
                            rnd.choice([None, '{"coordinates":[1,2,3]}', '{"coordinates":[1,2,4]}'])))
    loads = spark.createDataFrame(records, LOAD_SCHEMA)
    results = set()
    for n in (1, 3, 7):
        got = merge.upsert_loads(target.repartition(n), loads.repartition(n, "load_id")).collect()
        results.add(tuple(sorted(map(tuple, got))))
    assert len(results) == 1
