"""Runs of the streaming jobs over a folder of landed poll files.

Each function starts its query with an ``availableNow`` trigger, so it
processes every snapshot present and stops, then returns the table the query
wrote. Outputs and checkpoints go to a new folder under the cluster's shared
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremor import schemas
from tremor.operators import spatial
from tremor.plans.catalogue import catalogue
from tremor.session import run_dir
from tremor.sources import tables
from tremor.sources.sinks import publish_messages, rebuilt
from tremor.sources.snapshots import snapshot_messages
from tremor.streaming import jobs, swarms, watch
from tremor.streaming.transforms import endpoint_snapshots


def snapshot_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The poll table read as a stream, whether it is one Parquet file or a folder of them."""
    path = tables.table_path(base_dir, "feed_polls").rstrip("/")
    name = path.rsplit("/", 1)[-1]
    files = spark.read.schema(schemas.FEED_POLLS).parquet(path).inputFiles()
    if files and all(f.rstrip("/").endswith("/" + name) for f in files):
        # A single file: watch its folder for that name.
        return jobs.read_snapshots(spark, path.rsplit("/", 1)[0], file_glob=name)
    return jobs.read_snapshots(spark, path, file_glob="*.parquet")


def _run(spark: SparkSession, base_dir: str, name: str, start) -> str:
    out = run_dir(spark, name)
    snaps = snapshot_stream(spark, base_dir)
    query = start(snaps, out)
    query.awaitTermination()
    return out


def stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live stream job: snapshots in, one event per id per snapshot appended to the stream table."""
    out = _run(spark, base_dir, "stream_ingest", lambda s, o: jobs.start_ingest(
        spark, s, f"{o}/table", f"{o}/report", f"{o}/checkpoint", available_now=True))
    return jobs.read_stream_table(spark, f"{out}/table")


def publish_and_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live path end to end: hourly snapshots published as messages, then ingested from those alone."""
    out = run_dir(spark, "publish_and_ingest")
    polls = endpoint_snapshots(tables.feed_polls(spark, base_dir))
    publish_messages(snapshot_messages(polls).select("value"), f"{out}/messages")
    jobs.start_ingest(spark, jobs.read_landed_messages(spark, f"{out}/messages"), f"{out}/table", f"{out}/report",
                      f"{out}/checkpoint", available_now=True).awaitTermination()
    return jobs.read_stream_table(spark, f"{out}/table")


def stream_batch_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stream job's load report: rows appended per snapshot."""
    out = _run(spark, base_dir, "stream_ingest", lambda s, o: jobs.start_ingest(
        spark, s, f"{o}/table", f"{o}/report", f"{o}/checkpoint", available_now=True))
    return jobs.read_ingest_report(spark, f"{out}/report")


def stream_ingest_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stream job keeping each revision of an event once across snapshots."""
    out = _run(spark, base_dir, "stream_revisions", lambda s, o: jobs.start_revision_dedup(
        spark, s, f"{o}/table", f"{o}/checkpoint", available_now=True))
    return jobs.compact_revisions(jobs.read_stream_table(spark, f"{out}/table"))


def stream_watermark_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeats removed within a watermark on update time; late rows dropped."""
    out = _run(spark, base_dir, "stream_watermark", lambda s, o: jobs.start_watermark_dedup(
        spark, s, f"{o}/table", f"{o}/checkpoint", available_now=True))
    return jobs.read_stream_table(spark, f"{out}/table")


def stream_new_strong_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live alerts: each event once, at the first snapshot showing magnitude 4.5 or more."""
    out = _run(spark, base_dir, "stream_alerts", lambda s, o: jobs.start_strong_alerts(
        spark, s, f"{o}/table", f"{o}/checkpoint", available_now=True))
    return jobs.read_alerts(spark, f"{out}/table")


def stream_hourly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct events per UTC hour of origin over everything the stream has seen."""
    out = _run(spark, base_dir, "stream_hourly", lambda s, o: jobs.start_hourly_counts(
        spark, s, f"{o}/table", f"{o}/checkpoint", available_now=True))
    return jobs.latest_hourly_counts(spark, f"{out}/table")


def stream_aftershock_watch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live watch: streamed events that follow a known strong earthquake closely, at their first sighting."""
    strong = rebuilt(spatial.strong_events(catalogue(spark, base_dir)), "strong_events")
    out = _run(spark, base_dir, "aftershock_watch", lambda s, o: watch.start_aftershock_watch(
        s, strong, f"{o}/table", f"{o}/checkpoint", available_now=True))
    return watch.first_sightings(spark, f"{out}/table")


def stream_swarm_watch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live watch: bursts of events in one region, as they stand after everything the stream has seen."""
    out = _run(spark, base_dir, "swarm_watch", lambda s, o: swarms.start_swarm_watch(
        s, f"{o}/sightings", f"{o}/swarms", f"{o}/checkpoint", available_now=True))
    return swarms.current_swarms(spark, f"{out}/swarms")
