"""Refresh runs that share one raw table, on feed records made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tremor import schemas
from tremor.operators.learning import tsunami_flag_scores
from tremor.operators.staging import stage_events
from tremor.streaming import jobs

DAY = dt.datetime(2025, 3, 1)


def record(mag=1.0, status="reviewed", tsunami=0):
    return json.dumps({"mag": mag, "place": "10 km N of Here, There", "type": "earthquake", "status": status,
                       "time": 1740000000000, "updated": 1740000000000, "tsunami": tsunami})


def loads_of(spark, *rows):
    return spark.createDataFrame(
        [(load, DAY + dt.timedelta(hours=load), id_, "Feature", props, None) for load, id_, props in rows],
        schemas.LOAD_FEATURES)


def test_messages_are_read_once_and_bad_ones_skipped(spark, scratch_dir):
    def publish(*values):
        spark.createDataFrame([(bytearray(v),) for v in values], "value binary").write.mode("append").parquet(
            f"{scratch_dir}/messages")

    def ingest():
        jobs.start_ingest(spark, jobs.read_landed_messages(spark, f"{scratch_dir}/messages"), f"{scratch_dir}/table",
                          f"{scratch_dir}/report", f"{scratch_dir}/checkpoint", available_now=True).awaitTermination()
        return sorted(r["id"] for r in jobs.read_stream_table(spark, f"{scratch_dir}/table").collect())

    first = '{"features":[{"id":"é"},{"id":"é"},{"id":"b"}]}'.encode()
    # Made-up damaged messages: not JSON, and not UTF-8.
    publish(first, first, b"not json", b'{"features":[{"id":"\xff"}]}', b'{"features":[]}')
    assert ingest() == ["b", "b", "é", "é"]
    publish(b'{"features":[{"id":"c"}]}')
    assert ingest() == ["b", "b", "c", "é", "é"]
