"""Live watch for swarms: bursts of events in one region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tremor.functions.text import region_name
from tremor.functions.time import millis_to_utc
from tremor.streaming import jobs
from tremor.streaming.transforms import STREAM_ENDPOINT, endpoint_snapshots, snapshot_survivors

GAP_HOURS, LEAST_EVENTS = 6, 3
SIGHTINGS = "region_name string, id string, t long, magnitude double"
SWARMS = "region_name string, first_time timestamp_ntz, last_time timestamp_ntz, events long, max_magnitude double"


def region_sightings(survivors: DataFrame) -> DataFrame:
    """Each distinct sighting of an event with an id, an origin time and a region, once (streaming or batch)."""
    rows = survivors.select(region_name(F.col("properties_place")).alias("region_name"), "id",
                            F.col("properties_time").alias("t"), F.col("properties_mag").alias("magnitude"))
    return rows.where((F.col("region_name") != "") & F.col("id").isNotNull() & F.col("t").isNotNull()).dropDuplicates()


def find_swarms(sightings: DataFrame, gap_hours: float = GAP_HOURS, least_events: int = LEAST_EVENTS) -> DataFrame:
    """Chains of sightings in one region, each at most ``gap_hours`` after the one before, with ``least_events`` or more ids.

    Sightings within one period of ``gap_hours`` always belong together, so chains are built from
    one row per region and period. An id counts once per swarm, whatever its origin times.
    """
    gap = int(gap_hours * 3_600_000)
    rows = sightings.withColumn("period", F.floor(F.col("t") / gap))
    periods = rows.groupBy("region_name", "period").agg(F.min("t").alias("_first"), F.max("t").alias("_last"))
    by_time = Window.partitionBy("region_name").orderBy("period")
    starts = periods.withColumn("_starts", F.coalesce(F.col("_first") - F.lag("_last").over(by_time) > gap, F.lit(True)))
    chains = starts.select("region_name", "period", F.count_if("_starts").over(by_time).alias("chain"))
    # By event first: the ids of a large swarm are counted by many tasks.
    events = rows.join(chains, ["region_name", "period"]).groupBy("region_name", "chain", "id").agg(
        F.min("t").alias("_first"), F.max("t").alias("_last"), F.max("magnitude").alias("magnitude"))
    return events.groupBy("region_name", "chain").agg(
        millis_to_utc(F.min("_first")).alias("first_time"), millis_to_utc(F.max("_last")).alias("last_time"),
        F.count("*").alias("events"), F.max("magnitude").alias("max_magnitude"),
    ).where(F.col("events") >= least_events).drop("chain")


def start_swarm_watch(snapshots: DataFrame, sightings_path: str, swarms_path: str, checkpoint_path: str,
                      gap_hours: float = GAP_HOURS, least_events: int = LEAST_EVENTS, endpoint_id: int = STREAM_ENDPOINT,
                      available_now: bool = False, processing_time: str = jobs.DEFAULT_TRIGGER) -> StreamingQuery:
    """Keep the swarms of every region up to date as sightings come; runs until stopped.

    A micro-batch stores its new sightings and then the swarms of the regions that they lie in,
    from all sightings so far: a late one can join two swarms of any age. Both go to the
    batch's own partition, so a repeated batch replaces its output. Repeats from later polls
    are dropped by the query's state and cause no work.
    """
    spark = snapshots.sparkSession
    new = region_sightings(snapshot_survivors(endpoint_snapshots(snapshots, endpoint_id)))
    jobs.create_table(spark, sightings_path)
    jobs.create_table(spark, swarms_path)

    def update_regions(batch: DataFrame, batch_id: int) -> None:
        jobs.write_batch(batch, sightings_path, batch_id)
        known = batch.sparkSession.read.schema(f"{SIGHTINGS}, batch_id int").parquet(sightings_path)
        regions = known.where(F.col("batch_id") == batch_id).select("region_name").distinct()
        touched = known.where(F.col("batch_id") <= batch_id).join(regions, "region_name", "left_semi")
        jobs.write_batch(find_swarms(touched, gap_hours, least_events), swarms_path, batch_id)

    return jobs.start_batches(new, update_regions, checkpoint_path, "append", available_now, processing_time)


def current_swarms(spark: SparkSession, swarms_path: str) -> DataFrame:
    """The swarms as they stand: each region's from the latest micro-batch that changed it."""
    rows = spark.read.schema(f"{SWARMS}, batch_id int").parquet(swarms_path)
    latest = rows.groupBy("region_name").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, ["region_name", "batch_id"], "left_semi").drop("batch_id")
