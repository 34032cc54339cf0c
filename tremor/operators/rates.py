"""How often events of a region occur: by magnitude, and in which periods."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremor.functions.text import region_name
from tremor.functions.time import utc_date
from tremor.session import ship_package


def region_magnitude_slopes(staged: DataFrame) -> DataFrame:
    """Per region, the slope of the frequency-magnitude law above the magnitude of completeness.

    Magnitudes count as tenths, rounded down. The catalogue is taken as complete from the
    most frequent tenth on (ties: the larger), since smaller events are increasingly missed.
    The slope is Aki's maximum-likelihood estimate over the complete part: 1 means ten times
    fewer events per unit of magnitude. Events are counted by tenth before anything else
    moves, so a region with most of the events costs no more than others.
    """
    tenths = staged.where("magnitude is not null").groupBy(
        region_name(F.col("location_description")).alias("region_name"),
        F.floor(F.col("magnitude") * 10).alias("tenth")).agg(F.count("*").alias("n"))
    most = F.max(F.struct("n", "tenth")).over(Window.partitionBy("region_name")).getField("tenth")
    complete = F.col("tenth") >= F.col("first")
    per_region = tenths.withColumn("first", most).groupBy("region_name", "first").agg(
        F.sum("n").alias("events"), F.sum(F.when(complete, F.col("n"))).alias("complete_events"),
        F.sum(F.when(complete, F.col("n") * (F.col("tenth") - F.col("first")))).alias("above"))
    slope = math.log10(math.e) / (F.col("above") / F.col("complete_events") / 10 + 0.05)
    return per_region.select("region_name", "events", (F.col("first") / 10).alias("completeness"), "complete_events",
                             slope.alias("slope"), (slope / F.sqrt("complete_events")).alias("slope_error"))


#: Cost of one more period, as a multiple of the logarithm of the number of days.
PERIOD_COST = 3.0


def constant_rate_periods(days: np.ndarray, counts: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """Divide days 0 to ``length`` - 1 into periods of constant event rate: (first day, day after, events).

    ``days`` (ascending) are those with events, ``counts`` their numbers. The division has
    the smallest sum of -2 log-likelihood under Poisson counts, plus a cost per period. It is
    found by dynamic programming over the days next to a day with events, as a boundary
    inside a quiet stretch is never better than one at its edge. Starts that can no longer
    win are dropped (PELT; Killick et al., 2012), which changes nothing in the result.
    """
    edges = np.unique(np.concatenate(([0], days, days + 1, [length])))
    before = np.concatenate(([0], np.cumsum(counts)))[np.searchsorted(days, edges)]
    cost, start, open_ = np.zeros(len(edges)), np.zeros(len(edges), dtype=int), np.zeros(1, dtype=int)
    for end in range(1, len(edges)):
        n, span = before[end] - before[open_], edges[end] - edges[open_]
        total = cost[open_] - 2 * n * np.log(np.maximum(n, 1) / span)
        best = total.argmin()
        cost[end], start[end] = total[best] + PERIOD_COST * math.log(length), open_[best]
        open_ = np.append(open_[total <= cost[end]], end)
    periods, end = [], len(edges) - 1
    while end:
        first = start[end]
        periods.append((int(edges[first]), int(edges[end]), int(before[end] - before[first])))
        end = first
    return periods[::-1]


def region_rate_changes(staged: DataFrame) -> DataFrame:
    """Per region, the periods between lasting changes of its daily number of events.

    All regions cover the same days, from the first to the last event of any. One region's
    days, at most as many as the catalogue has, are handled together in one row.
    """
    daily = staged.where("event_timestamp is not null").groupBy(
        region_name(F.col("location_description")).alias("region_name"),
        F.unix_date(utc_date(F.col("event_timestamp"))).alias("day")).agg(F.count("*").alias("n"))
    schema = "region_name string, start_date date, end_date date, events long, events_per_day double"
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return staged.sparkSession.createDataFrame([], schema)
    ship_package(staged.sparkSession)
    regions = daily.groupBy("region_name").agg(F.sort_array(F.collect_list(F.struct("day", "n"))).alias("_d")).select(
        "region_name", "_d.day", "_d.n")

    def divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(region, start, end, n) for region, day, counts in batch.itertuples(index=False, name=None)
                    for start, end, n in constant_rate_periods(np.asarray(day) - first, np.asarray(counts), last - first + 1)]
            yield pd.DataFrame(rows, columns=["region_name", "start", "end", "events"])

    periods = regions.mapInPandas(divide, "region_name string, start int, end int, events long")
    return periods.select("region_name", F.date_from_unix_date(F.col("start") + first).alias("start_date"),
                          F.date_from_unix_date(F.col("end") + first - 1).alias("end_date"), "events",
                          (F.col("events") / (F.col("end") - F.col("start"))).alias("events_per_day"))
