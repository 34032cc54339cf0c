"""Jobs without a SQL statement of their result still run on the tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import os

import pytest

from tremor.plans import feed, live, loads, marts


def _odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("job", [
    marts.kmeans_epicenters,
    marts.approx_magnitude_quantiles,
    feed.approx_daily_distinct_events,
    loads.network_review_speed,
    loads.tsunami_flag_classifier,
    live.stream_watermark_dedup,
], ids=lambda f: f.__name__)
def test_runs_on_odd_tables(spark, job):
    df = job(spark, _odd())
    rows = df.collect()
    assert df.columns and len(rows) > 0
