"""Typed staging of the raw event table.

One typed row per raw row, fifteen columns, no row dropped. ``properties`` and
``geometry`` are JSON text; each is parsed once, and an absent key and a JSON
null both give SQL null. The staging is a pure projection: it adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor import schemas
from tremor.functions import json as J
from tremor.functions.time import millis_to_utc

#: Default for a missing alert level.
UNRATED = "unrated"

STAGING_COLUMNS = [
    "earthquake_id", "location_description", "event_timestamp", "updated_timestamp",
    "event_type", "magnitude", "magnitude_type", "significance_score", "alert_level",
    "has_tsunami_warning", "longitude", "latitude", "depth_km", "review_status",
    "stations_count",
]


def _strict_parse(raw: DataFrame) -> DataFrame:
    """Parse JSON into the same structs, failing the job on a value of the wrong type."""
    p, g = F.parse_json("properties"), F.parse_json("geometry")
    fields = [F.variant_get(p, f"$.{f.name}", f.dataType.simpleString()).alias(f.name)
              for f in schemas.PROPERTIES.fields]
    coords = F.variant_get(g, "$.coordinates", "array<double>")
    return raw.select(
        "id",
        F.struct(*fields).alias("_p"),
        F.struct(F.variant_get(g, "$.type", "string").alias("type"), coords.alias("coordinates")).alias("_g"),
    )


def stage_events(raw: DataFrame, updated_from: str = "time", strict: bool = False,
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """Extract, cast and rename fifteen fields of raw rows ``(id, properties, geometry, ...)``.

    ``updated_timestamp`` repeats the origin time by default, as the feed's
    original model does; pass ``updated_from="updated"`` to read the revision time.
    By default a value of the wrong type (``"mag":"x"``) gives null in its column;
    with ``strict=True`` it fails the job instead, so bad input cannot pass silently.
    ``extra`` names further ``properties`` fields (such as ``felt`` or ``cdi``)
    to append after the fifteen columns.
    """
    if strict:
        parsed = _strict_parse(raw)
    else:
        # Parse each JSON column once into a struct, then read its fields; a
        # separate projection keeps Catalyst from re-parsing the text per field.
        parsed = raw.select(
            "id",
            J.properties(F.col("properties")).alias("_p"),
            J.geometry(F.col("geometry")).alias("_g"),
        )
    p, g = F.col("_p"), F.col("_g")
    event_ts = millis_to_utc(p.getField("time"))
    updated_ts = event_ts if updated_from == "time" else millis_to_utc(p.getField("updated"))
    return parsed.select(
        F.col("id").alias("earthquake_id"),
        p.getField("place").alias("location_description"),
        event_ts.alias("event_timestamp"),
        updated_ts.alias("updated_timestamp"),
        p.getField("type").alias("event_type"),
        p.getField("mag").alias("magnitude"),
        p.getField("magType").alias("magnitude_type"),
        p.getField("sig").alias("significance_score"),
        F.coalesce(p.getField("alert"), F.lit(UNRATED)).alias("alert_level"),
        (p.getField("tsunami") > 0).alias("has_tsunami_warning"),
        J.coordinate(g, 0).alias("longitude"),
        J.coordinate(g, 1).alias("latitude"),
        J.coordinate(g, 2).alias("depth_km"),
        p.getField("status").alias("review_status"),
        p.getField("nst").alias("stations_count"),
        *[p.getField(name).alias(name) for name in extra],
    )


def publish_staging_view(spark: SparkSession, raw_path: str, view_name: str = "stg_earthquake",
                         raw_format: str = "parquet") -> DataFrame:
    """Publish staging as a named temporary view over the raw table (a view, not a copy)."""
    raw = spark.read.format(raw_format).schema(schemas.QUAKE_RAW).load(raw_path)
    staged = stage_events(raw)
    staged.createOrReplaceTempView(view_name)
    return spark.table(view_name)
