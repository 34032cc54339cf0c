"""The aftershock watch in several triggers and after a restart, on feed documents made up for the test."""

from __future__ import annotations

import json

from tests.compare import spark_rows
from tremor import schemas
from tremor.streaming import jobs, watch

DAY = 86_400_000


def poll(poll_id, *features, endpoint=1):
    body = {"features": [{"id": i, "properties": {"time": t, "mag": mag}, "geometry": {"coordinates": [lon, lat, 5]}}
                         for i, t, mag, lon, lat in features]}
    return poll_id, endpoint, None, 200, 1, json.dumps(body)


POLLS = [
    poll(5, ("near", DAY, 2.0, 179.9, 0.0), ("near", DAY, 3.0, -179.9, 0.1), ("far", DAY, 2.0, 170.0, 0.0)),
    poll(3, ("near", DAY, "2", 179.9, 0.0), ("early", -1, 2.0, 180.0, 0.0), ("main", 1, 6.5, 180.0, 0.0)),
    poll(4, ("late", 7 * DAY, 1.0, 180.0, 0.0), ("too late", 7 * DAY + 1, 1.0, 180.0, 0.0), (None, DAY, 1.0, 180.0, 0.0)),
    poll(2, ("near", DAY, 9.9, 179.9, 0.0), endpoint=2),
    poll(9, ("near", DAY, 4.0, 180.0, 0.0), ("no place", DAY, 4.0, None, 0.0), ("no time", None, 4.0, 180.0, 0.0)),
]
EXPECTED = {("near", "main", 3, None), ("late", "main", 4, 1.0), ("near", "other", 3, None), ("main", "other", 3, 6.5),
            ("late", "other", 4, 1.0)}


def test_first_sightings_whatever_the_triggers(spark, scratch_dir):
    strong = spark.createDataFrame([("main", 0.0, 180.0, 0), ("other", 0.1, -179.95, 0)], "id string, latitude double, longitude double, t long")
    table = spark.createDataFrame(POLLS, schemas.FEED_POLLS)
    states = []
    for run, first_part in (("whole", 5), ("restarted", 2)):
        base = f"{scratch_dir}/{run}"
        for part in (table.where(table.poll_id.isin([p[0] for p in POLLS[:first_part]])),
                     table.where(table.poll_id.isin([p[0] for p in POLLS[first_part:]]))):
            part.coalesce(1).write.mode("append").parquet(f"{base}/polls")
            snapshots = jobs.read_snapshots(spark, f"{base}/polls", max_files_per_trigger=1)
            watch.start_aftershock_watch(snapshots, strong, f"{base}/table", f"{base}/checkpoint", available_now=True).awaitTermination()
        found = watch.first_sightings(spark, f"{base}/table")
        states.append(spark_rows(found, found.columns))
    batch = watch.aftershock_sightings(table.where("endpoint_id = 1"), strong)
    assert states[0] == states[1] == spark_rows(batch, found.columns)
    assert {row[:4] for row in states[0]} == EXPECTED
