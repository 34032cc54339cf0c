"""Dashboard panels and event analytics over staging and the marts.

All of these are grouped aggregations or ranked windows on built-in
functions: each aggregates partially per partition before the shuffle, so a
hot region, day or cell shuffles one small row per task, not its events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremor.functions.classify import depth_class
from tremor.operators.marts import magnitude_categories
from tremor.functions.time import utc_date

#: The four rated alert levels.
RATED_ALERT_LEVELS = ("green", "yellow", "orange", "red")


def map_points(dashboard: DataFrame) -> DataFrame:
    """Events and strongest magnitude per coordinate label (null labels left out)."""
    return (
        dashboard.where(F.col("location_coordinates").isNotNull())
        .groupBy("location_coordinates")
        .agg(F.count(F.lit(1)).alias("event_count"), F.max("magnitude").alias("max_magnitude"))
    )


def magnitude_distribution(dashboard: DataFrame) -> DataFrame:
    """Number of events per magnitude class."""
    return dashboard.groupBy("magnitude_category").agg(F.count(F.lit(1)).alias("event_count"))


def alert_level_shares(staged: DataFrame, levels=RATED_ALERT_LEVELS) -> DataFrame:
    """Count and share of events at each rated alert level; shares sum to 1.

    The total is a window over the grouped rows, at most one per level.
    """
    counts = (
        staged.where(F.col("alert_level").isin(*levels))
        .groupBy("alert_level")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
    total = F.sum("event_count").over(Window.partitionBy(F.lit(0)))
    return counts.select("alert_level", "event_count", (F.col("event_count") / total).alias("share"))


def emergency_level_summary(emergency: DataFrame) -> DataFrame:
    """Number of emergency-mart events per emergency level."""
    return emergency.groupBy("emergency_level").agg(F.count(F.lit(1)).alias("event_count"))


def daily_trend(dashboard: DataFrame) -> DataFrame:
    """Per UTC day of the dashboard: events and strongest magnitude (null day for null times)."""
    return (
        dashboard.groupBy(utc_date(F.col("event_timestamp")).alias("event_date"))
        .agg(F.count(F.lit(1)).alias("event_count"), F.max("magnitude").alias("max_magnitude"))
    )


def grid_density(staged: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    """Events and strongest magnitude per latitude-longitude cell of ``cell_degrees``."""
    located = staged.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return (
        located.groupBy(
            F.floor(F.col("latitude") / cell_degrees).cast("int").alias("cell_lat"),
            F.floor(F.col("longitude") / cell_degrees).cast("int").alias("cell_lon"),
        )
        .agg(F.count(F.lit(1)).alias("events"), F.max("magnitude").alias("max_magnitude"))
    )


def depth_magnitude_correlation(staged: DataFrame) -> DataFrame:
    """Sample Pearson correlation of depth and magnitude over rows with both.

    Null when fewer than two rows or either column is constant; never NaN or an error.
    """
    both = staged.where(F.col("magnitude").isNotNull() & F.col("depth_km").isNotNull())
    varies = (F.max("depth_km") > F.min("depth_km")) & (F.max("magnitude") > F.min("magnitude"))
    return both.agg(
        F.count(F.lit(1)).alias("n"),
        F.when(varies, F.try_divide(
            F.covar_samp("depth_km", "magnitude"),
            F.stddev_samp("depth_km") * F.stddev_samp("magnitude"),
        )).alias("pearson_r"),
    ).select("n", F.when(F.col("n") >= 2, F.col("pearson_r")).alias("pearson_r"))


def tsunami_risk_events(staged: DataFrame) -> DataFrame:
    """Staged events carrying a tsunami warning."""
    return staged.where(F.col("has_tsunami_warning")).select(
        "earthquake_id", "event_timestamp", "magnitude", "location_description",
        "latitude", "longitude", "review_status")


def region_daily_summary(staged: DataFrame) -> DataFrame:
    """Per region and UTC day: events, strongest magnitude and tsunami warnings.

    Null and empty regions are groups of their own. The categories mart is a
    row-by-row projection of staging, so the tsunami flag is carried along
    instead of joining staging back on the id.
    """
    rows = magnitude_categories(staged, carry=("has_tsunami_warning",))
    rows = rows.where(F.col("event_timestamp").isNotNull())
    return (
        rows.groupBy("region_name", utc_date(F.col("event_timestamp")).alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.max("magnitude").alias("max_magnitude"),
            F.count_if(F.col("has_tsunami_warning")).alias("tsunami_warnings"),
        )
    )


def daily_top_events(staged: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` strongest events of each UTC day, ties by smaller id.

    ``row_number() <= k`` plans a group limit that keeps only ``k`` rows per day
    and partition before the shuffle.
    """
    rows = staged.where(F.col("event_timestamp").isNotNull() & F.col("magnitude").isNotNull())
    rows = rows.select(
        utc_date(F.col("event_timestamp")).alias("event_date"),
        "earthquake_id", "magnitude", "location_description")
    w = Window.partitionBy("event_date").orderBy(F.col("magnitude").desc(), F.col("earthquake_id").asc())
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("event_date", "rank", "earthquake_id", "magnitude", "location_description")
    )


def rolling_weekly_counts(staged: DataFrame, days: int = 7) -> DataFrame:
    """Events per UTC day from the first to the last event date, with a trailing ``days``-day total.

    Each day's count is spread to the ``days`` dates it contributes to and summed,
    so no window has to see the whole calendar in one partition.
    """
    daily = (
        staged.where(F.col("event_timestamp").isNotNull())
        .groupBy(utc_date(F.col("event_timestamp")).alias("event_date"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    calendar = (
        daily.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi"))
        .where(F.col("lo").isNotNull())
        .select(F.explode(F.sequence("lo", "hi")).alias("event_date"))
    )
    spread = (
        daily.select(
            F.explode(F.transform(F.sequence(F.lit(0), F.lit(days - 1)),
                                  lambda i: F.date_add(F.col("event_date"), i))).alias("event_date"),
            "events")
        .groupBy("event_date").agg(F.sum("events").alias("events_7d"))
    )
    return (
        calendar.join(daily, "event_date", "left")
        .join(spread, "event_date", "left")
        .select(
            "event_date",
            F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
            F.coalesce(F.col("events_7d"), F.lit(0)).cast("bigint").alias("events_7d"),
        )
    )


def region_strongest_event(categories: DataFrame) -> DataFrame:
    """Per named region, its strongest event: ties by earlier time (null last), then smaller id.

    A ``min`` over an ordering struct picks the winner in one partial aggregation.
    """
    rows = categories.where(
        F.col("region_name").isNotNull() & (F.col("region_name") != "") & F.col("magnitude").isNotNull())
    key = F.struct(
        (-F.col("magnitude")).alias("neg_mag"),
        F.col("event_timestamp").isNull().alias("ts_null"),
        F.col("event_timestamp").alias("ts"),
        F.col("earthquake_id").alias("id"),
        F.col("magnitude").alias("mag"),
    )
    return (
        rows.groupBy("region_name").agg(F.min(key).alias("_w"))
        .select("region_name", F.col("_w.id").alias("earthquake_id"),
                F.col("_w.mag").alias("magnitude"), F.col("_w.ts").alias("event_timestamp"))
    )


def depth_class_matrix(staged: DataFrame) -> DataFrame:
    """Events per (depth class, magnitude class), depth carried through the categories mart."""
    rows = magnitude_categories(staged, carry=("depth_km",))
    return (
        rows.groupBy(depth_class(F.col("depth_km")).alias("depth_class"), "magnitude_category")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def approx_magnitude_quantiles(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC day: exact row count and approximate median, 90th and 99th percentile of magnitude.

    ``percentile_approx`` keeps a bounded sketch per day and returns a value from
    the data with rank error at most ``1 / accuracy``.
    """
    rows = staged.where(F.col("event_timestamp").isNotNull() & F.col("magnitude").isNotNull())
    q = F.percentile_approx("magnitude", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy(utc_date(F.col("event_timestamp")).alias("event_date"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("event_date", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))
    )


def region_activity_anomalies(staged: DataFrame, days: int = 30, factor: float = 3.0,
                              min_events: int = 3) -> DataFrame:
    """Per region and UTC day with events: the count against the region's trailing daily mean.

    ``trailing_mean`` is the mean daily count over the ``days`` days before (days
    without events count as zero). A day is anomalous when it has at least
    ``min_events`` events and at least ``factor`` times the trailing mean. Each
    day's count is spread to the ``days`` following dates and summed, so no
    window has to hold a region's whole history.
    """
    rows = magnitude_categories(staged).where(
        F.col("event_timestamp").isNotNull() & F.col("region_name").isNotNull() & (F.col("region_name") != ""))
    daily = rows.groupBy("region_name", utc_date(F.col("event_timestamp")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"))
    trailing = (
        daily.select("region_name", "events", F.explode(F.transform(
            F.sequence(F.lit(1), F.lit(days)), lambda i: F.date_add(F.col("event_date"), i))).alias("event_date"))
        .groupBy("region_name", "event_date").agg(F.sum("events").alias("prior_events"))
    )
    prior = F.coalesce(F.col("prior_events"), F.lit(0))
    # events >= factor * prior / days, compared without dividing so the test is exact.
    high = F.col("events") * F.lit(days) >= F.lit(float(factor)) * prior
    return (
        daily.join(trailing, ["region_name", "event_date"], "left")
        .select("region_name", "event_date", "events", (prior / F.lit(float(days))).alias("trailing_mean"),
                ((F.col("events") >= min_events) & high).alias("is_anomaly"))
    )
