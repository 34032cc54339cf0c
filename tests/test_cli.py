"""The refresh command runs the batch job over explicit locations."""

from __future__ import annotations

import datetime as dt
import json
import os

from tests.golden import golden_raw
from tremor.__main__ import main

LOAD_SCHEMA = "load_id bigint, loaded_at timestamp_ntz, id string, type string, properties string, geometry string"


def test_refresh_command(spark, scratch_dir):
    raw_in, loads_in = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "loads")
    golden_raw(spark).write.parquet(raw_in)
    props = json.dumps({"time": 1704067200000, "updated": 1, "status": "reviewed", "place": "a, B",
                        "type": "earthquake", "mag": 4.2})
    spark.createDataFrame([(1, dt.datetime(2024, 2, 1), "new1", "Feature", props, None)], LOAD_SCHEMA) \
        .write.parquet(loads_in)
    out = os.path.join(scratch_dir, "out")
    code = main(["refresh", "--raw-in", raw_in, "--loads-in", loads_in, "--raw-out", f"{out}/raw",
                 "--report-out", f"{out}/report", "--marts-out", f"{out}/marts",
                 "--load-report-out", f"{out}/loads"])
    assert code == 0
    assert spark.read.parquet(f"{out}/raw").count() == 12
    assert spark.read.parquet(f"{out}/marts/dashboard").count() == 12
    assert [tuple(r) for r in spark.read.parquet(f"{out}/loads").select("load_id", "records").collect()] == [(1, 1)]


def test_ingest_command_catch_up(spark, scratch_dir):
    from tests.test_streaming import BATCHES, _land
    landing = os.path.join(scratch_dir, "landing")
    _land(spark, landing, BATCHES)
    out = os.path.join(scratch_dir, "out")
    code = main(["ingest", "--polls", landing, "--table", f"{out}/t", "--report", f"{out}/r",
                 "--checkpoint", f"{out}/k", "--available-now"])
    assert code == 0
    assert spark.read.parquet(f"{out}/t").count() == 7
