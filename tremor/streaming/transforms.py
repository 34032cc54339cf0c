"""Stateless snapshot-to-event transforms shared by the batch and streaming paths.

Deduplication within one snapshot needs no state: each snapshot is one row,
so its features are sorted as an array and the first element per id is kept,
all inside the row with built-in higher-order functions. The stream therefore
stays a pure map from snapshots to events up to the sink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.functions.json import variant_number, variant_text
from tremor.schemas import STREAM_COLUMNS
from tremor.sources.snapshots import OK_STATUS, features_array, is_json, keep_repeated_names

#: The hourly all-events endpoint.
STREAM_ENDPOINT = 1


def _event_struct(e: Column) -> Column:
    return F.struct(
        variant_text(e, "$.id").alias("id"),
        variant_number(e, "$.properties.updated", "bigint").alias("properties_updated"),
        variant_number(e, "$.properties.mag", "double").alias("properties_mag"),
        variant_text(e, "$.properties.place").alias("properties_place"),
        variant_number(e, "$.properties.time", "bigint").alias("properties_time"),
        variant_number(e, "$.properties.tz", "int").alias("properties_tz"),
        variant_text(e, "$.properties.url").alias("properties_url"),
        variant_text(e, "$.properties.detail").alias("properties_detail"),
    )


def snapshot_survivors(snapshots: DataFrame, keep: tuple[str, ...] = ("poll_id",)) -> DataFrame:
    """Gate snapshots, then emit one event per id per snapshot in the stream table's columns.

    The survivor of an id is the element with the greatest ``properties_updated``,
    then the larger other columns in output order; null sorts lowest and all null
    ids count as one id. Works on batch and streaming DataFrames alike.
    """
    body = F.col("body")
    gated = keep_repeated_names(snapshots).where((F.col("status_code") == OK_STATUS) & is_json(body)).select(*keep, features_array(body).alias("_f"))
    # A column of its own: inside the filter below, the array would be sorted again for every element.
    ordered = gated.select(*keep, F.sort_array(F.transform("_f", _event_struct), asc=False).alias("_o"))
    firsts = F.filter(
        F.col("_o"),
        lambda x, i: (i == 0) | ~F.element_at("_o", i).getField("id").eqNullSafe(x.getField("id")),
    )
    rows = ordered.select(*keep, F.explode(firsts).alias("_s"))
    return rows.select(*keep, *[F.col(f"_s.{c}").alias(c) for c in STREAM_COLUMNS])


def endpoint_snapshots(polls: DataFrame, endpoint_id: int = STREAM_ENDPOINT) -> DataFrame:
    return polls.where(F.col("endpoint_id") == endpoint_id)
