"""Keyed upsert of batch loads into the raw event table.

Applying loads one after another, each replacing the rows of the ids it
carries, gives for every id the record of the last load that carried it (or
the table's own row when none did). That is one arg-max per id over an
ordering struct ``(source, loaded_at, load_id, updated, properties, geometry)``,
so any number of loads is merged with a single shuffle, aggregated partially
on the map side, with no loop over loads and no MERGE support needed from the
storage format. Applying the same loads again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RAW_COLUMNS = ["id", "type", "properties", "geometry", "loaded_at"]


class NullEventIdError(ValueError):
    """A load carried a record without an event id."""


def updated_millis(properties_text: Column) -> Column:
    """``properties.updated`` (epoch ms) read from JSON text; null when absent."""
    return F.from_json(properties_text, "updated bigint").getField("updated")


def with_load_time(loads: DataFrame) -> DataFrame:
    """Load records with ``load_time``, the earliest ``loaded_at`` among the load's records.

    Loads are ordered by ``(load_time, load_id)``, so one load keeps one place in
    the order even if its records disagree on ``loaded_at``. The per-load times
    are one short row per load. Broadcasting them leaves the records where they are:
    shuffled by ``load_id``, all records of a load would go to one task.
    """
    times = loads.groupBy("load_id").agg(F.min("loaded_at").alias("load_time"))
    return loads.join(F.broadcast(times), "load_id")


def record_order(source_rank: Column | int = 1) -> list[Column]:
    """Fields of the ordering struct: later loads win, then later revisions, then larger text."""
    rank = source_rank if isinstance(source_rank, Column) else F.lit(source_rank)
    return [
        rank.alias("src"),
        F.col("load_time").alias("load_time"),
        F.col("load_id").alias("load_id"),
        updated_millis(F.col("properties")).alias("updated"),
        F.col("properties").alias("properties"),
        F.col("geometry").alias("geometry"),
        F.col("type").alias("type"),
    ]


def reduce_within_load(loads: DataFrame) -> DataFrame:
    """One record per (load, id): greatest ``updated`` (null lowest), then larger properties, then geometry text.

    ``loaded_at`` of the result is the load's time (see ``with_load_time``). Grouping sorts by ``id`` first, so that
    the often equal texts of an event's loads lie side by side and compress well when they are shuffled next.
    """
    best = F.max(F.struct(*record_order()[3:]))
    return (
        with_load_time(loads).groupBy("id", "load_id", F.col("load_time").alias("loaded_at"))
        .agg(best.alias("_r"))
        .select("load_id", "id", "loaded_at",
                F.col("_r.updated").alias("updated"), F.col("_r.type").alias("type"),
                F.col("_r.properties").alias("properties"), F.col("_r.geometry").alias("geometry"))
    )


def assert_ids_present(loads: DataFrame) -> None:
    """Raise when any load record has a null id (reads at most one row)."""
    if loads.where(F.col("id").isNull()).limit(1).count() > 0:
        raise NullEventIdError("a load record has a null event id; the load is refused")


def upsert_loads(raw: DataFrame, loads: DataFrame, check_ids: bool = True) -> DataFrame:
    """Apply every load, in order of load time then ``load_id``, to ``raw`` keyed on ``id``.

    A load's time is the earliest ``loaded_at`` of its records (``with_load_time``).

    ``raw`` has ``id, type, properties, geometry, loaded_at``; ``loads`` adds
    ``load_id``. The winning record replaces its id's row whole, even when its
    ``updated`` is older; ids absent from every load keep their row.
    """
    if check_ids:
        assert_ids_present(loads)
    existing = raw.select(
        "id",
        F.struct(F.lit(0).alias("src"), F.col("loaded_at").alias("load_time"),
                 F.lit(None).cast("bigint").alias("load_id"), F.lit(None).cast("bigint").alias("updated"),
                 "properties", "geometry", "type", "loaded_at").alias("_r"))
    incoming = with_load_time(loads).select(
        "id", F.struct(*record_order(1), F.col("loaded_at")).alias("_r"))
    return (
        existing.unionByName(incoming)
        .groupBy("id")
        .agg(F.max("_r").alias("_r"))
        .select("id", F.col("_r.type").alias("type"), F.col("_r.properties").alias("properties"),
                F.col("_r.geometry").alias("geometry"), F.col("_r.loaded_at").alias("loaded_at"))
    )


def records_per_load(loads: DataFrame) -> DataFrame:
    """The load report: records received per load."""
    return loads.groupBy("load_id").agg(F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("records"))


def upsert_snapshots(features: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Upsert raw feature rows from landed snapshots, keyed on ``id``.

    ``features`` has ``poll_id, position, id, type, properties, geometry``. Polls
    apply in ``poll_id`` order; within one poll an id's rows reduce to the greatest
    ``updated`` (null lowest), then the larger position. ``existing`` rows
    ``(id, type, properties, geometry, last_poll_id)`` lose to any poll.
    """
    order = F.struct(
        F.lit(1).alias("src"),
        F.col("poll_id"),
        updated_millis(F.col("properties")).alias("updated"),
        F.col("position"),
        "type", "properties", "geometry",
    )
    rows = features.where(F.col("id").isNotNull()).select("id", order.alias("_r"))
    if existing is not None:
        old = existing.select("id", F.struct(
            F.lit(0).alias("src"), F.col("last_poll_id").alias("poll_id"),
            F.lit(None).cast("bigint").alias("updated"), F.lit(None).cast("int").alias("position"),
            "type", "properties", "geometry").alias("_r"))
        rows = old.unionByName(rows)
    return (
        rows.groupBy("id").agg(F.max("_r").alias("_r"))
        .select("id", F.col("_r.type").alias("type"), F.col("_r.properties").alias("properties"),
                F.col("_r.geometry").alias("geometry"), F.col("_r.poll_id").alias("last_poll_id"))
    )
