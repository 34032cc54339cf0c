"""The raw table by month of origin, on records made up for the test."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F
from tremor import schemas
from tremor.operators import merge

JAN, FEB, MAR = (dt.date(2025, m, 1) for m in (1, 2, 3))
LOADED = dt.datetime(2025, 3, 5)


def props(month, mag=1.0):
    millis = None if month is None else int(dt.datetime(2025, month, 10, tzinfo=dt.timezone.utc).timestamp() * 1000)
    return json.dumps({"mag": mag, "time": millis, "updated": 1})


def load_of(spark, load_id, *rows):
    return spark.createDataFrame([(load_id, LOADED, id_, "Feature", p, None) for id_, p in rows], schemas.LOAD_FEATURES)


def test_records_of_one_load_stay_spread_over_tasks(spark):
    load = load_of(spark, 1, *[(str(i), props(1)) for i in range(40)]).repartition(4)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were very many loads
    try:
        assert merge.with_load_time(load).select(F.spark_partition_id()).distinct().count() == 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
