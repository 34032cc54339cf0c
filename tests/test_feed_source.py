"""The feed URL source on local ``file://`` documents (no network is used).

The documents are made up for the test, including a truncated one.
"""

from __future__ import annotations

import json
import os

from tremor.plans.feed import scan_feed_documents
from tremor.sources import feed_http


def test_fetch_and_scan_file_urls(spark, scratch_dir):
    good = os.path.join(scratch_dir, "good.json")
    with open(good, "w") as f:
        f.write(json.dumps({"features": [{"id": "x1", "type": "Feature", "properties": {"mag": 2.5},
                                          "geometry": {"type": "Point", "coordinates": [1, 2, 3]}}]}))
    endpoints = spark.createDataFrame(
        [(1, "file://" + good, "any_1h"), (2, "file://" + os.path.join(scratch_dir, "missing.json"), "m25_1h")],
        "endpoint_id bigint, url string, feed_name string")
    fetched = feed_http.fetch_endpoints(spark, endpoints, timeout=5)
    by_id = {r.endpoint_id: r for r in fetched.collect()}
    assert by_id[1].status_code == 200 and by_id[2].status_code is None
    rows = scan_feed_documents(feed_http.as_polls(fetched), endpoints).collect()
    assert [(r.endpoint_id, r.feed_name, r.id, r.position) for r in rows] == [(1, "any_1h", "x1", 0)]


def test_archived_documents(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "archive", "endpoint_id=3")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w") as f:
        f.write('  {"features":[null,{"id":"q","properties":{}}]}\n')
    with open(os.path.join(folder, "b.json"), "w") as f:
        f.write('{"features":[{"id":"t"')  # truncated on purpose
    docs = feed_http.read_archived_documents(spark, os.path.join(scratch_dir, "archive", "endpoint_id=*", "*.json"))
    endpoints = spark.createDataFrame([(3, "x", "sig_1h")], "endpoint_id bigint, url string, feed_name string")
    rows = scan_feed_documents(docs, endpoints).collect()
    assert [(r.endpoint_id, r.id, r.position) for r in rows] == [(3, "q", 1)]


def test_polling_stream_lands_one_reply_per_endpoint(spark, scratch_dir):
    from tremor.streaming.jobs import start_feed_poll
    docs = []
    for i in (1, 2):
        path = os.path.join(scratch_dir, f"feed{i}.json")
        with open(path, "w") as f:
            f.write(json.dumps({"type": "FeatureCollection", "features": [{"id": f"p{i}", "properties": {}}]}))
        docs.append((i, "file://" + path))
    endpoints = spark.createDataFrame(docs, "endpoint_id bigint, url string")
    landing = os.path.join(scratch_dir, "landing")
    query = start_feed_poll(spark, endpoints, landing, os.path.join(scratch_dir, "ck"),
                            timeout=5, poll_seconds=60, processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    rows = spark.read.parquet(landing).collect()
    assert sorted(r.endpoint_id for r in rows)[:2] == [1, 2]
    assert all(r.status_code == 200 and '"features"' in r.body for r in rows)
