"""The swarm watch in several triggers and after a restart, on feed documents made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from tremor import schemas
from tremor.streaming import jobs, swarms

HOUR = 3_600_000
GAP = 6 * HOUR


def poll(poll_id, *features, endpoint=1):
    body = {"features": [{"id": i, "properties": {"time": t, "mag": mag, "place": place}} for i, t, mag, place in features]}
    return poll_id, endpoint, None, 200, 1, json.dumps(body)


POLLS = [
    poll(1, ("a", 0, 1.0, "5 km N of X, North"), ("b", GAP, None, "Y, North"), ("lone", 0, 5.0, "Z, South")),
    poll(2, ("a", 0, 1.0, "5 km N of X, North"), ("c", GAP + 1, 2.5, "North, North ,"), ("no region", 1, 9.0, "North")),
    poll(3, ("f", 4 * GAP, 3.0, "Y, North"), ("g", 4 * GAP, 3.5, "Y, North"), ("h", 4 * GAP + 5, None, "Y, North"),
         ("lone", 1, 5.0, "Z, South"), ("lone 2", GAP, 5.0, "Z, South")),
    poll(4, ("other feed", 2 * GAP + 1, 9.0, "Y, North"), endpoint=2),
    poll(5, ("late", 2 * GAP + 1, 0.1, "Y, North"), (None, 3, 1.0, "Z, South"), ("no time", None, 1.0, "Z, South")),
    poll(6, ("later", 3 * GAP + 1, 0.2, "Y, North")),
]


def when(millis):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=millis)


def rows(found):
    return {tuple(r) for r in found.select("region_name", "first_time", "last_time", "events", "max_magnitude").collect()}


FIRST = ("North", when(0), when(GAP + 1), 3, 2.5)
SECOND = ("North", when(4 * GAP), when(4 * GAP + 5), 3, 3.5)
JOINED = ("North", when(0), when(4 * GAP + 5), 8, 3.5)


def test_swarms_grow_and_join_across_restarts(spark, scratch_dir):
    table = spark.createDataFrame(POLLS, schemas.FEED_POLLS)

    def run(base, poll_ids):
        table.where(table.poll_id.isin(poll_ids)).coalesce(1).write.mode("append").parquet(f"{base}/polls")
        snapshots = jobs.read_snapshots(spark, f"{base}/polls", max_files_per_trigger=1)
        swarms.start_swarm_watch(snapshots, f"{base}/sightings", f"{base}/swarms", f"{base}/checkpoint",
                                 available_now=True).awaitTermination()
        return rows(swarms.current_swarms(spark, f"{base}/swarms"))

    assert run(f"{scratch_dir}/steps", [1]) == set()
    assert run(f"{scratch_dir}/steps", [2, 3]) == {FIRST, SECOND}
    # "late" is 6 hours after the first swarm and "later" closes the gap to the second.
    assert run(f"{scratch_dir}/steps", [4, 5]) == {("North", when(0), when(2 * GAP + 1), 4, 2.5), SECOND}
    assert run(f"{scratch_dir}/steps", [6]) == {JOINED}
    assert run(f"{scratch_dir}/whole", [1, 2, 3, 4, 5, 6]) == {JOINED}
