"""Archive backfill, restated figures and the aftershock forecast on tables made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import random
from pathlib import Path

from tremor import schemas
from tremor.operators import backfill, forecast
from tremor.operators.staging import stage_events
from tremor.sources.feed_http import read_archived_documents

DAY = dt.timedelta(days=1)
START = dt.datetime(2025, 1, 1)


def feature(id_, updated, mag=1.0):
    return {"type": "Feature", "id": id_, "properties": {"updated": updated, "mag": mag}, "geometry": None}


DOCUMENTS = [
    {"metadata": {"generated": 50}, "features": [feature("held", 9), feature("gap", 5, 2.0), feature("gap", 5, 3.0), feature(None, 1)]},
    {"metadata": {"generated": 70}, "features": [feature("held", 10), feature("gap", 5, 1.5), feature("fresh", 21), feature("undated", None)]},
    {"metadata": {"generated": "90"}, "features": [feature("gap", 5, 8.0), feature("gap", "6", 8.0), feature("unknown", 0)]},
]


def test_backfill_keeps_the_newest_revision(spark, scratch_dir):
    table = spark.createDataFrame([(i, "Feature", json.dumps({"updated": u, "mag": 4.0}), None, START)
                                   for i, u in (("held", 10), ("fresh", 20), ("unknown", None), ("table only", 1))], schemas.QUAKE_RAW)
    expected = {("held", "table", 10, 4.0, None), ("fresh", "archive", 21, 1.0, 70), ("unknown", "archive", 0, 1.0, None),
                ("table only", "table", 1, 4.0, None), ("gap", "archive", 5, 1.5, 70), ("undated", "archive", None, 1.0, 70)}
    record = ["id", "type", "properties", "geometry", "loaded_at"]
    for run, order in enumerate(((0, 1, 2), (2, 1, 0))):
        folder = Path(scratch_dir, str(run))
        folder.mkdir()
        texts = [json.dumps(DOCUMENTS[i]) for i in order] + ["<html>", '{"features": [', "[]", "{}"]
        for number, text in enumerate(texts):
            (folder / f"{number}.json").write_text(text)
        documents = read_archived_documents(spark, str(folder))
        filled = backfill.fill_gaps(table, documents)
        assert {tuple(r) for r in filled.select("id", "source", "updated", "magnitude", "document_time").collect()} == expected
        again = backfill.fill_gaps(filled.select(record), documents)
        assert sorted(again.select(record).collect(), key=str) == sorted(filled.select(record).collect(), key=str)
        assert {r.source for r in again.select("source").collect()} == {"table"}
    assert backfill.fill_gaps(table.limit(0), documents.limit(0)).count() == 0


def test_forecast_ignores_later_events(spark):
    rng, rows = random.Random(6), []
    for n in range(12):
        at, followers = START + DAY * 3 * n, rng.randrange(12)
        rows.append((f"main{n}", at, 6.0, 0.0, 10.0 * n))
        rows += [(f"m{n}f{i}", at + DAY * rng.uniform(0.01, 6.9), 2.0, 0.1, 10.0 * n) for i in range(followers)]
    rows.append(("no place", START, 7.0, None, 1.0))
    columns = "earthquake_id string, event_timestamp timestamp_ntz, magnitude double, latitude double, longitude double"

    def forecasts(known):
        return {r.earthquake_id: r for r in forecast.aftershock_forecast(spark.createDataFrame(known, columns)).collect()}

    whole = forecasts(rows)
    assert set(whole) == {f"main{n}" for n in range(12)}
    for n in (0, 5, 11):
        now = START + DAY * (3 * n + 1)
        early = forecasts([r for r in rows if r[1] <= now])[f"main{n}"]
        assert early.expected_rest == whole[f"main{n}"].expected_rest >= 0
        assert early.observed_rest is None
    assert whole["main0"].expected_rest == whole["main0"].first_day
    assert whole["main5"].observed_rest == sum(r[0].startswith("m5f") and r[1] > START + DAY * 16 for r in rows)
    assert forecasts(rows[:0]) == {}
