"""Streaming jobs run for real over landed poll files, one file per micro-batch, with a restart.

Snapshot documents are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time

from tremor.streaming import jobs

BASE_UPDATED = 1704067200000


def _feature(eid, rev, mag=1.0):
    return {"type": "Feature", "id": eid,
            "properties": {"mag": mag, "place": f"near {eid}, Region", "time": 1704060000000,
                           "updated": BASE_UPDATED + rev, "tz": None, "url": f"u/{eid}", "detail": f"d/{eid}"},
            "geometry": {"type": "Point", "coordinates": [1.0, 2.0, 3.0]}}


def _doc(*features):
    return json.dumps({"type": "FeatureCollection", "features": list(features)})


BATCHES = [
    [_doc(_feature("a", 1), _feature("b", 1)), _doc(_feature("a", 2), _feature("b", 1))],
    [_doc(_feature("a", 2), _feature("c", 1))],
    ['{"features":[]}', "{}", "{bad"],
    [_doc(_feature("d", 1, mag="x"))],
]
RESTART_BATCH = [_doc(_feature("c", 1), _feature("e", 1))]


def _write_batch(spark, folder, index, docs, first_poll):
    import pyarrow as pa
    import pyarrow.parquet as pq
    os.makedirs(folder, exist_ok=True)
    table = pa.table({
        "poll_id": pa.array([first_poll + i for i in range(len(docs))], pa.int64()),
        "endpoint_id": pa.array([1] * len(docs), pa.int64()),
        "requested_at": pa.array([dt.datetime(2024, 1, 1, 0, index, i) for i in range(len(docs))], pa.timestamp("us")),
        "status_code": pa.array([200] * len(docs), pa.int32()),
        "elapsed_ms": pa.array([5] * len(docs), pa.int32()),
        "body": pa.array(docs, pa.string()),
    })
    path = os.path.join(folder, f"polls-{index:03d}.parquet")
    pq.write_table(table, path)
    # Later files must look newer to the file source.
    stamp = time.time() + index
    os.utime(path, (stamp, stamp))
    return first_poll + len(docs)


def _land(spark, folder, batches, start_index=0, first_poll=1):
    for i, docs in enumerate(batches):
        first_poll = _write_batch(spark, folder, start_index + i, docs, first_poll)
    return first_poll


def _rows(df):
    return sorted((r.id, (r.properties_updated or 0) - BASE_UPDATED, r.properties_mag) for r in df.collect())


def test_ingest_appends_per_snapshot_and_resumes(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    next_poll = _land(spark, landing, BATCHES)
    out = os.path.join(scratch_dir, "out")
    snaps = jobs.read_snapshots(spark, landing, file_glob="*.parquet", max_files_per_trigger=1)
    q = jobs.start_ingest(spark, snaps, f"{out}/table", f"{out}/report", f"{out}/ck", available_now=True)
    q.awaitTermination()
    first = _rows(jobs.read_stream_table(spark, f"{out}/table"))
    assert first == [("a", 1, 1.0), ("a", 2, 1.0), ("a", 2, 1.0), ("b", 1, 1.0), ("b", 1, 1.0),
                     ("c", 1, 1.0), ("d", 1, None)]
    _land(spark, landing, [RESTART_BATCH], start_index=len(BATCHES), first_poll=next_poll)
    snaps = jobs.read_snapshots(spark, landing, file_glob="*.parquet", max_files_per_trigger=1)
    q = jobs.start_ingest(spark, snaps, f"{out}/table", f"{out}/report", f"{out}/ck", available_now=True)
    q.awaitTermination()
    after = _rows(jobs.read_stream_table(spark, f"{out}/table"))
    assert after == sorted(first + [("c", 1, 1.0), ("e", 1, 1.0)])
    report = {r.poll_id: r.rows_appended for r in jobs.read_ingest_report(spark, f"{out}/report").collect()}
    assert report == {1: 2, 2: 2, 3: 2, 7: 1, 8: 2}


def test_trigger_size_does_not_change_the_table(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    _land(spark, landing, BATCHES + [RESTART_BATCH])
    results = []
    for per_trigger in (1, None):
        out = os.path.join(scratch_dir, f"out-{per_trigger}")
        snaps = jobs.read_snapshots(spark, landing, max_files_per_trigger=per_trigger)
        jobs.start_ingest(spark, snaps, f"{out}/table", f"{out}/report", f"{out}/ck",
                          available_now=True).awaitTermination()
        results.append(_rows(jobs.read_stream_table(spark, f"{out}/table")))
    assert results[0] == results[1]


def test_revision_dedup_across_snapshots_and_restart(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    next_poll = _land(spark, landing, BATCHES)
    out = os.path.join(scratch_dir, "out")
    for extra in ([], RESTART_BATCH):
        if extra:
            _land(spark, landing, [extra], start_index=len(BATCHES), first_poll=next_poll)
        snaps = jobs.read_snapshots(spark, landing, max_files_per_trigger=1)
        jobs.start_revision_dedup(spark, snaps, f"{out}/table", f"{out}/ck", available_now=True).awaitTermination()
    got = _rows(jobs.compact_revisions(jobs.read_stream_table(spark, f"{out}/table")))
    assert got == [("a", 1, 1.0), ("a", 2, 1.0), ("b", 1, 1.0), ("c", 1, 1.0), ("d", 1, None), ("e", 1, 1.0)]


def test_strong_alerts_once_per_event(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    docs = [[_doc(_feature("a", 1, 4.0))], [_doc(_feature("a", 2, 4.6), _feature("b", 1, 5.0))],
            [_doc(_feature("a", 3, 6.0))]]
    _land(spark, landing, docs)
    out = os.path.join(scratch_dir, "out")
    snaps = jobs.read_snapshots(spark, landing, max_files_per_trigger=1)
    jobs.start_strong_alerts(spark, snaps, f"{out}/table", f"{out}/ck", available_now=True).awaitTermination()
    got = sorted((r.id, r.first_poll_id, r.magnitude) for r in spark.read.parquet(f"{out}/table").collect())
    assert got == [("a", 2, 4.6), ("b", 2, 5.0)]


def test_hourly_counts_over_everything_seen(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    _land(spark, landing, BATCHES + [RESTART_BATCH])
    out = os.path.join(scratch_dir, "out")
    snaps = jobs.read_snapshots(spark, landing, max_files_per_trigger=2)
    jobs.start_hourly_counts(spark, snaps, f"{out}/table", f"{out}/ck", available_now=True).awaitTermination()
    got = [(r.event_hour, r.events) for r in jobs.latest_hourly_counts(spark, f"{out}/table").collect()]
    assert got == [(dt.datetime(2023, 12, 31, 22, 0), 5)]


def test_watermark_dedup_keeps_each_revision_once(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    _land(spark, landing, BATCHES + [RESTART_BATCH])
    out = os.path.join(scratch_dir, "out")
    snaps = jobs.read_snapshots(spark, landing, max_files_per_trigger=1)
    jobs.start_watermark_dedup(spark, snaps, f"{out}/table", f"{out}/ck", available_now=True).awaitTermination()
    got = _rows(jobs.read_stream_table(spark, f"{out}/table"))
    # Every row is within the watermark here, so the result is the exact set of revisions.
    assert got == [("a", 1, 1.0), ("a", 2, 1.0), ("b", 1, 1.0), ("c", 1, 1.0), ("d", 1, None), ("e", 1, 1.0)]


def test_streams_without_rows_give_empty_tables(spark, scratch_dir):
    """Every poll failed: each job ends with an empty table of its usual columns."""
    from tremor import schemas
    from tremor.plans import live

    polls = spark.createDataFrame([(1, 1, None, 503, 5, "<html>"), (2, 1, None, None, 5, None)], schemas.FEED_POLLS)
    polls.write.parquet(f"{scratch_dir}/feed_polls.parquet")
    for job in (live.stream_ingest, live.stream_batch_counts, live.stream_ingest_dedup, live.stream_watermark_dedup,
                live.stream_new_strong_events, live.stream_hourly_counts):
        got = job(spark, scratch_dir)
        assert got.count() == 0 and got.columns, job.__name__


def test_large_snapshot_is_deduplicated_quickly(spark):
    import json

    from tremor import schemas
    from tremor.streaming.transforms import snapshot_survivors

    features = [{"id": f"e{i % 5000}", "properties": {"updated": i}} for i in range(10_000)]
    polls = spark.createDataFrame([(1, 1, None, 200, 5, json.dumps({"features": features}))], schemas.FEED_POLLS)
    start = time.time()
    rows = snapshot_survivors(polls).collect()
    assert sorted(r["properties_updated"] for r in rows) == list(range(5000, 10_000))
    assert time.time() - start < 60
