"""The shared folder comes from the session's settings; every run gets its own folder under it."""

from __future__ import annotations

from tremor.session import run_dir, shared_dir


def test_shared_dir_follows_the_session(spark):
    base = shared_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert base.removeprefix("file:").startswith(configured.removeprefix("file:"))
    assert spark.sparkContext.getCheckpointDir() is not None


def test_run_dirs_are_unique(spark):
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark)) and "/job-" in a
