"""Scans of the feed's tables, each with its declared schema.

A base folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tremor import schemas

TABLE_SCHEMAS: dict[str, StructType] = {
    "feed_endpoints": schemas.FEED_ENDPOINTS,
    "feed_polls": schemas.FEED_POLLS,
    "load_features": schemas.LOAD_FEATURES,
    "quake_raw": schemas.QUAKE_RAW,
    "stream_quakes": schemas.STREAM_TABLE,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def feed_endpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_endpoints")


def feed_polls(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_polls")


def load_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "load_features")


def quake_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "quake_raw")


def stream_quakes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stream_quakes")
