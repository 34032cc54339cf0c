"""Declared schemas of the feed tables and of the JSON documents inside them.

Reading with a declared schema means no inference pass over the data and a
stable plan whatever the files hold.
"""

from __future__ import annotations

from pyspark.sql import types as T

FEED_ENDPOINTS = T.StructType([
    T.StructField("endpoint_id", T.LongType()),
    T.StructField("feed_name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("window_minutes", T.IntegerType()),
    T.StructField("poll_seconds", T.IntegerType()),
    T.StructField("timeout_seconds", T.IntegerType()),
    T.StructField("min_magnitude", T.DoubleType()),
    T.StructField("significant_only", T.BooleanType()),
])

FEED_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("endpoint_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("elapsed_ms", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

LOAD_FEATURES = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("properties", T.StringType()),
    T.StructField("geometry", T.StringType()),
])

QUAKE_RAW = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("properties", T.StringType()),
    T.StructField("geometry", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

#: The append-only stream table: one flattened feature per row.
STREAM_TABLE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("properties_mag", T.DoubleType()),
    T.StructField("properties_place", T.StringType()),
    T.StructField("properties_time", T.LongType()),
    T.StructField("properties_updated", T.LongType()),
    T.StructField("properties_tz", T.IntegerType()),
    T.StructField("properties_url", T.StringType()),
    T.StructField("properties_detail", T.StringType()),
])
STREAM_COLUMNS = [f.name for f in STREAM_TABLE.fields]

#: The fields of a feature's ``properties`` object that any job reads.
PROPERTIES = T.StructType([
    T.StructField("mag", T.DoubleType()),
    T.StructField("place", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("updated", T.LongType()),
    T.StructField("tz", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("detail", T.StringType()),
    T.StructField("alert", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("tsunami", T.IntegerType()),
    T.StructField("sig", T.IntegerType()),
    T.StructField("net", T.StringType()),
    T.StructField("nst", T.IntegerType()),
    T.StructField("magType", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("felt", T.IntegerType()),
    T.StructField("cdi", T.DoubleType()),
])

#: A GeoJSON point: ``coordinates`` is ``[longitude, latitude, depth_km]``.
GEOMETRY = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
])

#: Raw event rows: nested objects kept as JSON text.
RAW_EVENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("properties", T.StringType()),
    T.StructField("geometry", T.StringType()),
])
