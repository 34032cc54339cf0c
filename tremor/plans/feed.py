"""Jobs over the raw poll table ``feed_polls`` and the stream table ``stream_quakes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremor.operators import polls as P
from tremor.operators import stream_table as ST
from tremor.session import run_dir
from tremor.sources import sinks, snapshots, tables


def quarantine_polls(polls: DataFrame, report: DataFrame, quarantine_path: str) -> None:
    """Write every poll whose outcome is not ``ok`` to a quarantine location, with its outcome.

    Joins the polls to the failed poll ids of a written gate report, so bodies are
    not parsed again; the failed ids are few and are broadcast once measured small.
    """
    failed = report.where(report["outcome"] != snapshots.OK).select("poll_id", "outcome")
    sinks.overwrite_table(polls.join(failed, "poll_id"), quarantine_path)


def poll_gate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every poll classified by whether it yields a usable snapshot; unusable polls are quarantined."""
    polls = tables.feed_polls(spark, base_dir)
    out = run_dir(spark, "poll_gate")
    sinks.overwrite_table(snapshots.poll_gate_report(polls), f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    quarantine_polls(polls, report, f"{out}/quarantine")
    return report


def poll_health_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per endpoint and day: polls made, answered, failed, timed out, and response times."""
    return P.poll_health_daily(tables.feed_polls(spark, base_dir))


def repeated_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshots identical to the previous one from the same endpoint."""
    return P.repeated_snapshots(tables.feed_polls(spark, base_dir))


def snapshot_raw_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw event rows, one per feature object of every usable snapshot."""
    return snapshots.snapshot_raw_rows(tables.feed_polls(spark, base_dir))


def poll_features_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feature of every usable snapshot flattened to the stream table's columns."""
    return snapshots.poll_features_flat(tables.feed_polls(spark, base_dir))


def publish_snapshots(polls: DataFrame, target: str, topic: str | None = None,
                      kafka_servers: str | None = None) -> None:
    """Gate polls and publish each usable snapshot, whole, as one unkeyed message.

    Failed requests, error replies and unusable bodies are skipped, not raised.
    """
    sinks.publish_messages(snapshots.snapshot_messages(polls), target, topic, kafka_servers)


def snapshot_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable snapshots published as single unkeyed UTF-8 JSON messages to a landing folder."""
    landing = f"{run_dir(spark, 'snapshot_publish')}/messages"
    publish_snapshots(tables.feed_polls(spark, base_dir), landing)
    return spark.read.parquet(landing).select("poll_id", "endpoint_id", "requested_at", "value")


def stream_detection_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long after its origin each event first shows up in the hourly feed."""
    return P.stream_detection_latency(P.endpoint_features(tables.feed_polls(spark, base_dir)))


def stream_new_strong_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first snapshot in which each event shows magnitude 4.5 or more."""
    return P.first_strong_sightings(P.endpoint_features(tables.feed_polls(spark, base_dir)))


def compact_stream_table(spark: SparkSession, table_in: str, table_out: str) -> DataFrame:
    """Write the latest revision of each event to a new location and return it."""
    from tremor import schemas
    stream = spark.read.schema(schemas.STREAM_TABLE).parquet(table_in)
    sinks.write_derived_table(ST.latest_revisions(stream), table_out, table_in)
    return spark.read.parquet(table_out)


def stream_table_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stream table compacted to the latest revision of each event, written to a new location."""
    return compact_stream_table(spark, tables.table_path(base_dir, "stream_quakes"),
                                f"{run_dir(spark, 'stream_latest')}/table")


def stream_table_compact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stream table without exact repeated rows."""
    return ST.compact_copies(tables.stream_quakes(spark, base_dir))


def stream_copy_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the stream appended each event and how many revisions it holds."""
    return ST.copy_counts(tables.stream_quakes(spark, base_dir))


def event_local_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Origin time of each streamed event in UTC and in its local time."""
    return ST.event_local_time(ST.latest_revisions(tables.stream_quakes(spark, base_dir)))


def stream_batch_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which events the stream and batch paths hold, and where magnitudes disagree."""
    latest = ST.latest_revisions(tables.stream_quakes(spark, base_dir))
    return ST.reconcile_with_raw(latest, tables.quake_raw(spark, base_dir))


def approx_daily_distinct_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct events per UTC day of origin in the stream table."""
    return ST.approx_daily_distinct_events(tables.stream_quakes(spark, base_dir))


def approx_top_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty regions with the most distinct streamed events, approximately."""
    return ST.approx_top_regions(tables.stream_quakes(spark, base_dir))


def scan_feed_documents(documents: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Raw event rows from fetched or archived feed documents, tagged with their endpoint.

    ``documents`` is in the poll table's layout (``feed_http.fetch_endpoints`` or
    ``feed_http.read_archived_documents``); the endpoint table is small and
    joined by id.
    """
    rows = snapshots.snapshot_raw_rows(documents, keep=("endpoint_id",))
    names = endpoints.select("endpoint_id", "feed_name")
    return rows.join(names, "endpoint_id", "left").select(
        "endpoint_id", "feed_name", "poll_id", "position", "id", "type", "properties", "geometry")


def stream_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours in which an endpoint yielded no usable snapshot."""
    return P.stream_gap_report(tables.feed_polls(spark, base_dir))
