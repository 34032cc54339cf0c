"""Filling gaps of the raw event table from archived feed documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.functions.json import variant_number
from tremor.functions.time import millis_to_utc
from tremor.sources.snapshots import STRICT_JSON, keep_repeated_names, snapshot_raw_rows


def _record(properties: Column, from_table: bool, document_time: Column, loaded_at: Column) -> Column:
    """A record as a struct that sorts by revision; the table's own row comes before archived ones of the same revision."""
    parsed = F.try_parse_json(properties)
    return F.struct(
        variant_number(parsed, "$.updated", "bigint").alias("updated"), F.lit(from_table).alias("from_table"),
        document_time.alias("document_time"), variant_number(parsed, "$.mag", "double").alias("magnitude"),
        properties.alias("properties"), F.col("geometry"), F.col("type"), loaded_at.alias("loaded_at")).alias("_r")


def fill_gaps(table: DataFrame, documents: DataFrame) -> DataFrame:
    """``table`` with the events and newer revisions that archived ``documents`` hold.

    ``documents`` has the poll table's columns, as ``feed_http.read_archived_documents`` gives
    them; replies that aren't feed documents are skipped. An archived feature enters if the
    table lacks its id or has an older revision (``properties.updated``; null is oldest). Among
    archived ones the newest revision counts, then the newest document, then the larger
    magnitude, so neither the order nor the names of the files matter, and merging the same
    documents again changes no record. Features without an id are left out.

    Returns ``id, type, properties, geometry, loaded_at`` with ``source`` (``archive`` or
    ``table``), ``updated``, ``magnitude`` and ``document_time`` (epoch ms, null for the table's
    own rows). ``loaded_at`` of an archived record is its document's time.
    """
    generated = variant_number(F.from_json("body", "metadata variant", STRICT_JSON).getField("metadata"), "$.generated", "bigint")
    dated = keep_repeated_names(documents).withColumn("document_time", generated)
    archived = snapshot_raw_rows(dated, keep=("document_time",)).where(F.col("id").isNotNull())
    time = F.col("document_time")
    records = table.select("id", _record(F.col("properties"), True, F.lit(None).cast("bigint"), F.col("loaded_at"))).unionByName(
        archived.select("id", _record(F.col("properties"), False, time, millis_to_utc(time))))
    newest = records.groupBy("id").agg(F.max("_r").alias("_r"))
    return newest.select(
        "id", "_r.type", "_r.properties", "_r.geometry", "_r.loaded_at",
        F.when(F.col("_r.from_table"), "table").otherwise("archive").alias("source"),
        "_r.updated", "_r.magnitude", "_r.document_time")
