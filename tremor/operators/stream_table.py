"""Jobs over the append-only stream table.

The stream table holds one row per event per snapshot, so an event recurs up
to once per poll. Compaction and counting here are keyed aggregations that
combine copies on the map side before the shuffle; the per-day distinct count
uses a fixed-size HyperLogLog++ sketch per day (files are appended in time
order, so a task sees few days).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.functions.text import region_name
from tremor.functions.time import millis_to_utc, utc_date
from tremor.schemas import STREAM_COLUMNS

#: Relative standard deviation of the per-day distinct-event sketch (2^14 registers).
DAILY_DISTINCT_RSD = 0.01


def _best_row_struct():
    rest = [c for c in STREAM_COLUMNS if c not in ("id", "properties_updated")]
    return F.struct("properties_updated", *rest)


def latest_revisions(stream: DataFrame) -> DataFrame:
    """One row per non-null id: greatest ``properties_updated`` (null lowest), then larger other columns."""
    return (
        stream.where(F.col("id").isNotNull())
        .groupBy("id").agg(F.max(_best_row_struct()).alias("_b"))
        .select(*[F.col("id") if c == "id" else F.col(f"_b.{c}").alias(c) for c in STREAM_COLUMNS])
    )


def compact_copies(stream: DataFrame) -> DataFrame:
    """Distinct rows over all eight columns (null equal to null); every revision kept once."""
    return stream.select(*STREAM_COLUMNS).dropDuplicates()


def copy_counts(stream: DataFrame) -> DataFrame:
    """Per id (null ids as one group): copies, distinct revisions and first/last update time."""
    return stream.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("properties_updated").alias("revisions"),
        F.min("properties_updated").alias("first_updated"),
        F.max("properties_updated").alias("last_updated"),
    )


def event_local_time(latest: DataFrame) -> DataFrame:
    """Origin time in UTC and shifted by the event's time-zone offset in minutes."""
    utc = millis_to_utc(F.col("properties_time"))
    return latest.select(
        "id",
        utc.alias("utc_time"),
        F.col("properties_tz").alias("tz_minutes"),
        F.timestamp_add("MINUTE", F.col("properties_tz"), utc).alias("local_time"),
    )


def reconcile_with_raw(latest: DataFrame, raw: DataFrame) -> DataFrame:
    """Full outer match of the compacted stream table and the raw table on id.

    Tells where each event is held and whether the latest magnitudes differ.
    """
    s = latest.select(
        F.col("id").alias("_sid"),
        F.col("properties_updated").alias("stream_updated"),
        F.col("properties_mag").alias("stream_magnitude"),
    )
    p = F.from_json("properties", "updated bigint, mag double")
    r = raw.select(
        F.col("id").alias("_rid"),
        p.getField("updated").alias("raw_updated"),
        p.getField("mag").alias("raw_magnitude"),
    )
    joined = s.join(r, s["_sid"] == r["_rid"], "full_outer")
    return joined.select(
        F.coalesce("_sid", "_rid").alias("id"),
        F.col("_sid").isNotNull().alias("in_stream"),
        F.col("_rid").isNotNull().alias("in_raw"),
        "stream_updated", "raw_updated", "stream_magnitude", "raw_magnitude",
        (F.col("stream_magnitude") != F.col("raw_magnitude")).alias("magnitude_differs"),
    )


def unified_events(latest: DataFrame, staged: DataFrame) -> DataFrame:
    """One row per event that the stream or the batch path knows, from the side with the newer revision.

    ``latest`` is the compacted stream table; ``staged`` is staging with the extra property
    ``updated``. The batch side wins ties. Nulls are not filled from the other side, but
    coordinates always come from the batch row, since the stream carries none.
    """
    s = latest.select(F.col("id").alias("_sid"), F.struct(
        F.col("properties_mag").alias("magnitude"), F.col("properties_place").alias("location_description"),
        millis_to_utc(F.col("properties_time")).alias("event_timestamp"),
        F.col("properties_updated").alias("updated")).alias("_s"))
    b = staged.select(F.col("earthquake_id").alias("_bid"), "latitude", "longitude", F.struct(
        "magnitude", "location_description", "event_timestamp", "updated").alias("_b"))
    newer = F.col("_s.updated").isNotNull() & (
        F.col("_b.updated").isNull() | (F.col("_s.updated") > F.col("_b.updated")))
    streamed = F.col("_bid").isNull() | (F.col("_sid").isNotNull() & newer)
    return (
        s.join(b, s["_sid"] == b["_bid"], "full_outer")
        .select(F.coalesce("_sid", "_bid").alias("id"),
                F.when(streamed, F.lit("stream")).otherwise(F.lit("batch")).alias("source"),
                F.when(streamed, F.col("_s")).otherwise(F.col("_b")).alias("_r"), "latitude", "longitude")
        .select("id", "source", "_r.*", "latitude", "longitude")
    )


def approx_daily_distinct_events(stream: DataFrame, rsd: float = DAILY_DISTINCT_RSD) -> DataFrame:
    """Estimated distinct ids per UTC day of origin; copies never raise an estimate."""
    rows = stream.where(F.col("id").isNotNull() & F.col("properties_time").isNotNull())
    return (
        rows.groupBy(utc_date(millis_to_utc(F.col("properties_time"))).alias("event_date"))
        .agg(F.approx_count_distinct("id", rsd).alias("distinct_events"))
    )


def approx_top_regions(stream: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` regions with the most distinct streamed events.

    Counted from distinct (region, id) pairs rather than per-region sketches.
    Copies are combined on the map side and the pairs are hashed on both columns,
    so a region holding most events still spreads over all tasks. A per-group
    HyperLogLog buffer at the precision the 2% bound needs is about 52 KB and is
    shipped once per task and region; with regions spread across every file,
    that is far more data than the distinct pairs, so the exact count is both
    cheaper and tighter than the bound.
    """
    rows = stream.select("id", region_name(F.col("properties_place")).alias("region_name"))
    rows = rows.where(F.col("id").isNotNull() & F.col("region_name").isNotNull() & (F.col("region_name") != ""))
    counts = rows.distinct().groupBy("region_name").agg(F.count(F.lit(1)).alias("estimated_events"))
    return counts.orderBy(F.col("estimated_events").desc(), F.col("region_name").asc()).limit(k)
