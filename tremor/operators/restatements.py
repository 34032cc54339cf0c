"""Restated daily figures: what each batch load changed in the daily mart.

The mart is not rebuilt per load. Each record of an event counts for a span of loads, from the
one that brought it to the one that replaced it. Totals follow from the records that come and
go. For the strongest magnitude, which can't be subtracted, spans are cut into aligned blocks
of 1, 2, 4, ... loads; the records of a day then reduce to one maximum per block, and a load
looks up the few blocks that contain it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremor.functions import json as J
from tremor.functions.time import millis_to_utc, utc_date
from tremor.operators.merge import reduce_within_load

FIGURES = ["total", "max_magnitude", "tsunami_warnings"]


def _spans(raw: DataFrame, loads: DataFrame, order: DataFrame, end: int) -> DataFrame:
    """Per event and state of its figures: ``day, magnitude, tsunami`` and the loads ``[start, stop)`` it held for."""
    incoming = reduce_within_load(loads).join(order, "load_id").select("id", "properties", "start")
    records = raw.select("id", "properties", F.lit(0).alias("start")).unionByName(incoming)
    p = J.properties(F.col("properties"))
    state = F.struct(utc_date(millis_to_utc(p.getField("time"))).alias("day"), p.getField("mag").alias("magnitude"),
                     F.coalesce(p.getField("tsunami") > 0, F.lit(False)).alias("tsunami"))
    w = Window.partitionBy("id").orderBy("start")
    states = records.select("id", "start", state.alias("_s")).withColumn("_before", F.lag("_s").over(w))
    return states.where(~F.col("_before").eqNullSafe(F.col("_s"))).select(
        "_s.*", "start", F.lead("start", 1, end).over(w).alias("stop"))


def _blocks(levels: int) -> Column:
    """The aligned blocks that make up ``[start, stop)``: at most two of each size ``2 ** level``."""
    def of_level(level: int) -> Column:
        size = 1 << level
        first, after = F.ceil(F.col("start") / size), F.floor(F.col("stop") / size)
        block = [F.when((first < after) & (edge % 2 == 1), F.struct(F.lit(level).alias("level"), number.alias("block")))
                 for edge, number in ((first, first), (after, after - 1))]
        return F.array(*block)
    return F.explode(F.array_compact(F.flatten(F.array(*[of_level(level) for level in range(levels)]))))


def daily_figure_restatements(raw: DataFrame, loads: DataFrame) -> DataFrame:
    """Per load and day whose number of events, strongest magnitude or tsunami warnings it changed: both values of each.

    Loads apply to ``raw`` in the order of ``merge.upsert_loads``. A day without events has null
    figures. Events without an origin time form a day of their own, the null date.
    """
    times = loads.groupBy("load_id").agg(F.min("loaded_at").alias("_t"))
    # One row per load.
    order = times.select("load_id", F.row_number().over(Window.orderBy("_t", "load_id")).alias("start"))
    end = times.count() + 1
    levels = end.bit_length()
    spans = _spans(raw, loads, order, end)

    def step(at: str, sign: int) -> Column:
        return F.struct(F.col(at).alias("start"), F.lit(sign).alias("total"),
                        F.when(F.col("tsunami"), sign).otherwise(0).alias("tsunami_warnings"))

    steps = spans.select("day", F.explode(F.array(step("start", 1), step("stop", -1))).alias("_c")).where(F.col("_c.start") < end)
    changes = steps.groupBy("day", F.col("_c.start").alias("start")).agg(
        F.sum("_c.total").alias("total"), F.sum("_c.tsunami_warnings").alias("tsunami_warnings"))

    strongest = spans.where(F.col("magnitude").isNotNull()).select("day", "magnitude", _blocks(levels).alias("_b")).groupBy(
        F.col("day").alias("_day"), "_b").agg(F.max("magnitude").alias("magnitude"))
    containing = F.explode(F.array(*[F.struct(F.lit(k).alias("level"), F.floor(F.col("start") / (1 << k)).alias("block"))
                                     for k in range(levels)]))
    lookups = changes.select("*", containing.alias("_at"))
    found = lookups.join(strongest, F.col("day").eqNullSafe(F.col("_day")) & (F.col("_at") == F.col("_b")), "left")
    by_day = Window.partitionBy("day").orderBy("start")  # one row per load at most
    sums = found.groupBy("day", "start", "total", "tsunami_warnings").agg(F.max("magnitude").alias("max_magnitude")).select(
        "day", "start", "max_magnitude", *[F.sum(c).over(by_day).alias(c) for c in ("total", "tsunami_warnings")])
    after = sums.select("day", "start", F.when(F.col("total") > 0, F.struct(*FIGURES)).alias("_after"))
    both = after.withColumn("_before", F.lag("_after").over(by_day)).where(
        (F.col("start") > 0) & ~F.col("_before").eqNullSafe(F.col("_after")))
    return both.join(order, "start").select(
        "load_id", F.col("day").alias("event_date"),
        *[F.col(f"_{when}.{figure}").alias(f"{figure}_{when}") for figure in FIGURES for when in ("before", "after")])
