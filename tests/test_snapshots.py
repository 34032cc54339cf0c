"""The snapshot gate, raw rows and flattening on hand-made poll rows.

The documents are made up for the test, including the malformed ones.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from tremor.sources import snapshots
from tremor.sources.tables import TABLE_SCHEMAS
from tremor.streaming import jobs

DOCS = [
    (1, 200, '  {"features":[{"id":"a","type":"Feature","properties":{"mag":"x","place":7,"time":1,'
             '"updated":2,"tz":null},"geometry":null},null,5,{"id":3}]} '),
    (2, 200, '{"features":[]}'),
    (3, 200, "{}"),
    (4, 200, '{"features":[{"id":"t"'),
    (5, 200, '{"a":1} x'),
    (6, None, None),
    (7, 503, "<!DOCTYPE html><html></html>"),
    (8, 200, "null"),
    (9, 200, ""),
    (10, 200, '{"features":{"a":1}}'),
    (11, 200, '[{"features":[1]}]'),
    (12, 200, None),
    (13, 200, '{"features":[{"id":"a"}]} {"x":1}'),
    (14, 200, '{"features":[{"id":"a"}]}}'),
    (15, 200, "1 2"),
    (16, 200, '{"features":[{"id":"a","id":"b","properties":{"mag":1.5,"mag":2.5}}]}'),
    (17, 200, "{'features':[{'id':'a'}]}"),
]


def _polls(spark):
    return spark.createDataFrame([(pid, 1, None, status, 10, body) for pid, status, body in DOCS],
                                 TABLE_SCHEMAS["feed_polls"])


def test_gate_outcomes(spark):
    got = {r.poll_id: (r.outcome, r.feature_count) for r in snapshots.poll_gate_report(_polls(spark)).collect()}
    assert got == {
        1: ("ok", 4), 2: ("no_features", 0), 3: ("no_features", 0), 4: ("not_json", 0), 5: ("not_json", 0),
        6: ("no_response", 0), 7: ("http_error", 0), 8: ("no_features", 0), 9: ("not_json", 0),
        10: ("no_features", 0), 11: ("no_features", 0), 12: ("not_json", 0),
        13: ("not_json", 0), 14: ("not_json", 0), 15: ("not_json", 0), 16: ("ok", 1), 17: ("not_json", 0),
    }


def test_raw_rows_keep_objects_only(spark):
    rows = snapshots.snapshot_raw_rows(_polls(spark)).collect()
    assert [(r.poll_id, r.position, r.id, r.type) for r in rows] == [(1, 0, "a", "Feature"), (1, 3, None, None),
                                                                       (16, 0, "b", None)]
    assert rows[0].geometry is None and '"mag":"x"' in rows[0].properties
    assert rows[2].properties == '{"mag":2.5}'  # the last value of a repeated name


def test_repeated_names_in_streams_and_columns(spark, scratch_dir):
    polls = _polls(spark).where("poll_id >= 16")
    assert [(r.id, r.properties_mag) for r in snapshots.poll_features_flat(polls).collect()] == [("b", 2.5)]
    polls.write.parquet(f"{scratch_dir}/polls")
    jobs.start_ingest(spark, jobs.read_snapshots(spark, f"{scratch_dir}/polls"), f"{scratch_dir}/table", f"{scratch_dir}/report",
                      f"{scratch_dir}/checkpoint", available_now=True).awaitTermination()
    assert [(r.id, r.properties_mag) for r in jobs.read_stream_table(spark, f"{scratch_dir}/table").collect()] == [("b", 2.5)]


def test_flatten_types_are_strict(spark):
    rows = {r.position: r for r in snapshots.poll_features_flat(_polls(spark)).where("poll_id = 1").collect()}
    assert sorted(rows) == [0, 1, 2, 3]
    a = rows[0]
    assert (a.id, a.properties_mag, a.properties_place, a.properties_time, a.properties_updated) == \
        ("a", None, None, 1, 2)
    assert all(v is None for k, v in rows[1].asDict().items() if k not in ("poll_id", "position"))
    assert rows[3].id is None  # a number is not an id


def test_messages_keep_the_body(spark):
    msgs = snapshots.snapshot_messages(_polls(spark)).select("poll_id", F.col("value").cast("string").alias("v"))
    got = {r.poll_id: r.v for r in msgs.collect()}
    assert set(got) == {1, 2, 3, 8, 10, 11, 16}
    assert got[2] == '{"features":[]}'
