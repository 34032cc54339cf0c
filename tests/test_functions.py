"""Column helpers at their boundaries."""

from __future__ import annotations

from pyspark.sql import functions as F
from tremor.functions.text import coordinate_label


def _apply(spark, fn, values, type_name):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_name}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_coordinate_label_formats(spark):
    rows = [(38.25, 142.5), (-33.0, -70.5), (0.0005, -25.0), (10.0, 100.0), (0.0, 0.0),
            (-0.0001, 179.9999), (51.5, None), (None, 1.0), (1.23456789, -116.7776667),
            (12.3456789012345, 0.1234567890123)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    got = [r[0] for r in df.select(coordinate_label(F.col("lat"), F.col("lon"))).collect()]
    assert got == ["38.25,142.5", "-33,-70.5", "0.0005,-25", "10,100", "0,0", "-0.0001,179.9999",
                   None, None, "1.23456789,-116.7776667", "12.3456789012345,0.1234567890123"]
