"""Forecast of aftershocks one day after a strong earthquake."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremor.functions.time import utc_to_millis
from tremor.operators.spatial import DAY_MS, mainshock_followers

#: Before any sequence is known, the rest of the week is expected to bring as many followers as
#: the first day. This assumption weighs as much as sequences with this many first-day followers.
ASSUMED_FOLLOWERS = 10


def aftershock_forecast(staged: DataFrame, min_magnitude: float = 5.5, radius_km: float = 100.0, window_days: int = 7) -> DataFrame:
    """Per event of at least ``min_magnitude``: followers on its first day, and expected and observed ones in the rest of the window.

    The expected number is the first day's, times the ratio of later to first-day followers in
    all sequences that were complete by then. Only sequences of whole UTC days that ended
    at most one day after the event count, so nothing that happened later enters. The observed
    number is null while the catalogue ends before the window does.
    """
    mains, pairs = mainshock_followers(staged, min_magnitude, radius_km, float(window_days))
    early = F.col("delay_ms") <= DAY_MS
    counts = pairs.groupBy("id").agg(F.count_if(early).alias("first_day"), F.count_if(~early).alias("rest"))
    sequences = mains.select("id", "t", F.floor(F.col("t") / DAY_MS).alias("day")).join(counts, "id", "left").fillna(0)
    # One row per day with a strong event, so the running sums are small.
    known = Window.orderBy("day").rangeBetween(Window.unboundedPreceding, -window_days)
    ratios = sequences.groupBy("day").agg(F.sum("first_day").alias("_first"), F.sum("rest").alias("_rest")).select(
        "day", ((F.coalesce(F.sum("_rest").over(known), F.lit(0)) + ASSUMED_FOLLOWERS)
                / (F.coalesce(F.sum("_first").over(known), F.lit(0)) + ASSUMED_FOLLOWERS)).alias("ratio"))
    located = staged.dropna(subset=["event_timestamp", "latitude", "longitude"])
    latest = located.agg(F.max("event_timestamp").alias("_t")).select(utc_to_millis(F.col("_t"))).scalar()
    return sequences.join(ratios, "day").select(
        F.col("id").alias("earthquake_id"), "first_day", (F.col("first_day") * F.col("ratio")).alias("expected_rest"),
        F.when(F.col("t") + window_days * DAY_MS <= latest, F.col("rest")).alias("observed_rest"))
