"""Whether a load's measurements are distributed as in the load before it.

Each load leaves one summary per measurement: counts and a KLL sketch, whose size stays
bounded however large the load is. New loads are compared with stored summaries, so old
records are never read again, and the summaries of several loads merge into one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremor.operators import merge
from tremor.operators.staging import stage_events

MEASUREMENTS = ("magnitude", "significance_score", "depth_km", "stations_count")
#: Accuracy of the sketches: ranks are off by about 0.2 %, in at most some 50 KB.
SKETCH_K = 2048
#: Distributions are compared at this many quantiles of each.
POINTS = 250


def load_summaries(loads: DataFrame) -> DataFrame:
    """One row per load and measurement: ``filled``, ``missing`` and a ``sketch`` of the non-null values.

    A load's records are first reduced to one per event id. The sketch is null without values.
    """
    rows = merge.reduce_within_load(loads)
    # Staging keeps rows in place but not the load, so the id carries it through.
    staged = stage_events(rows.withColumn("id", F.struct("load_id", "loaded_at", "id")))
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                                 for c in MEASUREMENTS]))
    measured = staged.select(F.col("earthquake_id.load_id").alias("load_id"),
                             F.col("earthquake_id.loaded_at").alias("loaded_at"), values.alias("_v"))
    return measured.groupBy("load_id", "loaded_at", F.col("_v.column_name").alias("column_name")).agg(
        F.count("_v.value").alias("filled"), F.count_if(F.col("_v.value").isNull()).alias("missing"),
        F.kll_sketch_agg_double("_v.value", SKETCH_K).alias("sketch")).withColumn(
        "sketch", F.when(F.col("filled") > 0, F.col("sketch")))


def combined_summary(summaries: DataFrame) -> DataFrame:
    """Summaries of any loads merged into one per measurement."""
    return summaries.groupBy("column_name").agg(
        F.sum("filled").alias("filled"), F.sum("missing").alias("missing"),
        F.kll_merge_agg_double("sketch", SKETCH_K).alias("sketch"))


def drift_report(summaries: DataFrame) -> DataFrame:
    """Per load and measurement: counts, median, 90th percentile and ``drift`` since the load before.

    Drift is the largest difference between the two cumulative distributions (0 to 1); null
    for the first load, or where either load has no value. Loads are ordered by load time,
    then id. Only the order is found in one task; the sketches are joined.
    """
    loads = summaries.select("load_id", "loaded_at").distinct().select(
        "load_id", F.row_number().over(Window.orderBy("loaded_at", "load_id")).alias("place"))
    placed = summaries.join(loads, "load_id")
    shares = F.array(*[F.lit(i / POINTS) for i in range(POINTS + 1)])
    quantiles = placed.select("*", F.when(F.col("filled") > 0, F.kll_sketch_get_quantile_double("sketch", shares)).alias("own"))
    before = quantiles.select("column_name", (F.col("place") + 1).alias("place"), F.col("own").alias("earlier"))
    compared = quantiles.join(before, ["column_name", "place"], "left")

    def share_up_to(quantiles: str, x: Column) -> Column:
        return (F.size(F.filter(quantiles, lambda q: q <= x)) - 1) / POINTS

    gaps = F.transform(F.concat("own", "earlier"), lambda x: F.abs(
        F.greatest(share_up_to("own", x), F.lit(0.0)) - F.greatest(share_up_to("earlier", x), F.lit(0.0))))
    return compared.select(
        "load_id", "column_name", "filled", "missing",
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("median"),
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.9)).alias("p90"),
        F.array_max(gaps).alias("drift"))
