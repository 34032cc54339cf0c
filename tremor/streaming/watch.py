"""Live watch for aftershocks: streamed events close in time and place to a known strong earthquake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tremor.functions.geo import haversine_km
from tremor.operators.spatial import DAY_MS, follower_buckets, own_buckets
from tremor.sources.snapshots import located_features
from tremor.streaming import jobs
from tremor.streaming.transforms import STREAM_ENDPOINT, endpoint_snapshots

RADIUS_KM, WINDOW_DAYS = 100.0, 7.0
SIGHTINGS = "id string, strong_id string, first_poll_id long, magnitude double, distance_km double"


def aftershock_sightings(polls: DataFrame, strong: DataFrame, radius_km: float = RADIUS_KM,
                         window_days: float = WINDOW_DAYS) -> DataFrame:
    """Each pair of a feature and a strong event of another id that it follows, at its first poll (streaming or batch).

    ``strong`` has ``id, latitude, longitude, t``. A feature follows for up to ``window_days``
    and ``radius_km``. ``first_poll_id`` is the smallest such poll, whatever the order of
    arrival; ``magnitude`` is the largest and ``distance_km`` the smallest of the pair in it.
    """
    window_ms = int(window_days * DAY_MS)
    near = follower_buckets(strong, radius_km, window_ms).select(
        "cube", "tb", F.col("id").alias("strong_id"), F.col("t").alias("_t"),
        F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    features = located_features(polls).select("*", *own_buckets(radius_km, window_ms))
    distance = haversine_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
    pairs = features.join(near, ["cube", "tb"]).withColumn("distance_km", distance).where(
        (F.col("id") != F.col("strong_id")) & (F.col("t") > F.col("_t")) & (F.col("t") - F.col("_t") <= window_ms)
        & (F.col("distance_km") <= radius_km))
    largest = F.min(F.struct("poll_id", F.col("magnitude").isNull(), (-F.col("magnitude")).alias("m")))
    return pairs.groupBy("id", "strong_id").agg(
        largest.alias("_m"), F.min(F.struct("poll_id", "distance_km")).alias("_d")).select(
        "id", "strong_id", F.col("_d.poll_id").alias("first_poll_id"), (-F.col("_m.m")).alias("magnitude"), "_d.distance_km")


def start_aftershock_watch(snapshots: DataFrame, strong: DataFrame, table_path: str, checkpoint_path: str,
                           radius_km: float = RADIUS_KM, window_days: float = WINDOW_DAYS,
                           endpoint_id: int = STREAM_ENDPOINT, available_now: bool = False,
                           processing_time: str = jobs.DEFAULT_TRIGGER) -> StreamingQuery:
    """Write the sightings as they come; the first one of each pair is kept in the query's state across restarts.

    A micro-batch writes the pairs that it saw to its own partition, so a repeated batch
    replaces its output. ``strong`` is read again for every micro-batch.
    """
    sightings = aftershock_sightings(endpoint_snapshots(snapshots, endpoint_id), strong, radius_km, window_days)
    jobs.create_table(snapshots.sparkSession, table_path)
    return jobs.start_table(sightings, table_path, checkpoint_path, "update", available_now, processing_time)


def first_sightings(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per pair: its state after the latest micro-batch that saw it."""
    rows = spark.read.schema(f"{SIGHTINGS}, batch_id int").parquet(table_path)
    latest = F.max(F.struct("batch_id", "first_poll_id", "magnitude", "distance_km")).alias("_l")
    return rows.groupBy("id", "strong_id").agg(latest).select(
        "id", "strong_id", "_l.first_poll_id", "_l.magnitude", "_l.distance_km")
