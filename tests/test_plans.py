"""Plan shape: the row-wise transforms neither shuffle nor run Python, and the upsert shuffles once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.golden import golden_raw
from tremor import schemas
from tremor.operators import loads as L
from tremor.operators import merge, staging
from tremor.sources import tables
from tremor.streaming.transforms import snapshot_survivors

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_is_a_projection(spark):
    plan = _plan(staging.stage_events(golden_raw(spark)))
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_snapshot_dedup_needs_no_shuffle(spark, sf001):
    plan = _plan(snapshot_survivors(tables.feed_polls(spark, sf001)))
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_upsert_shuffles_records_once(spark, sf001):
    upserted = merge.upsert_loads(tables.quake_raw(spark, sf001), tables.load_features(spark, sf001),
                                  check_ids=False)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(upserted)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # One exchange on the event id; the per-load times are a small side aggregate.
    assert plan.count("Exchange hashpartitioning(id") == 1


def test_records_of_an_event_leave_the_reduction_side_by_side(spark):
    """Jobs that bring an event's loads together next then move runs of nearly equal texts, which compress well."""
    first = dt.datetime(2025, 1, 1)
    loads = spark.createDataFrame(
        [(load, first + dt.timedelta(hours=load), f"e{i}", "Feature", "{}", None) for load in range(9) for i in range(9)], schemas.LOAD_FEATURES)
    parts = merge.reduce_within_load(loads).select("id", "properties").rdd.glom().collect()
    assert sum(map(len, parts)) == 81
    for part in parts:
        runs = [row.id for i, row in enumerate(part) if not i or part[i - 1].id != row.id]
        assert len(runs) == len(set(runs))


def _inputs_of(plan, name: str) -> list[set[str]]:
    """The columns that each node called ``name`` reads."""
    children = [plan.children().apply(i) for i in range(plan.children().length())]
    found = [{c.output().apply(i).name() for i in range(c.output().length())} for c in children if plan.nodeName() == name]
    return found + [columns for c in children for columns in _inputs_of(c, name)]


def test_change_feed_brings_loads_together_without_their_texts(spark, sf001):
    changes = L.load_changes(tables.quake_raw(spark, sf001), tables.load_features(spark, sf001))
    (columns,) = _inputs_of(changes._jdf.queryExecution().optimizedPlan(), "Window")
    assert "id" in columns and not columns & {"properties", "geometry"}


def test_change_feed_tells_nulls_and_swapped_texts_apart(spark):
    first = dt.datetime(2025, 1, 1)
    texts = [("{}", None), ("{}", None), (None, "{}"), (None, None), ("null", None), ("null", "null"), ("null", "null"), ("", "null"), (None, "null")]
    rows = [(load, first + dt.timedelta(hours=load), id_, "Feature", *text) for load, text in enumerate(texts) for id_ in ("a", None)]
    loads = spark.createDataFrame(rows, "load_id bigint, loaded_at timestamp_ntz, id string, type string, properties string, geometry string")
    raw = loads.where((F.col("load_id") == 0) & F.col("id").isNotNull()).drop("load_id")
    got = {(r["id"], r["load_id"]): r["change"] for r in L.load_changes(raw, loads).collect()}
    updates = {(id_, load): "update" for id_ in ("a", None) for load in (2, 3, 4, 5, 7, 8)}
    assert got == {(None, 0): "insert", **updates}
