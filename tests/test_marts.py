"""Staging and the four marts on the golden events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.golden import EXPECTED, golden_raw
from tremor.operators import staging
from tremor.operators.staging import STAGING_COLUMNS


def test_staging_columns_and_types(spark):
    staged = staging.stage_events(golden_raw(spark))
    assert staged.columns == STAGING_COLUMNS
    types = dict(staged.dtypes)
    assert types["event_timestamp"] == "timestamp_ntz"
    assert types["significance_score"] == "int"
    assert types["has_tsunami_warning"] == "boolean"
    rows = {r.earthquake_id: r for r in staged.collect()}
    assert len(rows) == 11
    assert rows["g01"].event_timestamp == dt.datetime(2024, 1, 1, 0, 0, 0)
    assert rows["g02"].event_timestamp == dt.datetime(2024, 1, 1, 1, 0, 0, 123000)
    assert rows["g01"].updated_timestamp == rows["g01"].event_timestamp
    assert rows["g08"].depth_km is None and rows["g08"].latitude == 33.5
    assert rows["g10"].longitude is None
    assert rows["g11"].event_timestamp is None
    assert rows["g10"].has_tsunami_warning is None
    for gid, alert, *_ in EXPECTED:
        assert rows[gid].alert_level == alert


def test_region_name_edges(spark):
    from tremor.functions.text import region_name
    df = spark.createDataFrame([("a, b, c",), ("no comma",), (None,), ("x,  Château  Ville ",)], "p string")
    got = [r[0] for r in df.select(region_name(F.col("p"))).collect()]
    assert got == ["b", "", None, "Château  Ville"]


def test_strict_staging_fails_on_mistyped_numbers(spark):
    import json

    import pytest

    good = staging.stage_events(golden_raw(spark), strict=True)
    assert sorted(map(tuple, good.collect()), key=str) == sorted(
        map(tuple, staging.stage_events(golden_raw(spark)).collect()), key=str)
    # A made-up row whose magnitude is text.
    bad = spark.createDataFrame(
        [("b1", "Feature", json.dumps({"mag": "x", "time": 1}), None, dt.datetime(2024, 1, 1))],
        "id string, type string, properties string, geometry string, loaded_at timestamp_ntz")
    assert staging.stage_events(bad).first().magnitude is None
    with pytest.raises(Exception):
        staging.stage_events(bad, strict=True).collect()


def test_correlation_is_null_for_constant_or_tiny_inputs(spark):
    from tremor.operators import analytics
    schema = "magnitude double, depth_km double"
    cases = {
        "constant depth": [(1.0, 10.0), (2.0, 10.0), (3.0, 10.0)],
        "single row": [(1.0, 5.0)],
        "no complete rows": [(None, 5.0), (1.0, None)],
    }
    for name, rows in cases.items():
        got = analytics.depth_magnitude_correlation(spark.createDataFrame(rows, schema)).first()
        assert got.pearson_r is None, name
    r = analytics.depth_magnitude_correlation(
        spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.5)], schema)).first()
    assert r.n == 3 and 0.99 < r.pearson_r <= 1.0
