"""Staging and mart jobs over the raw event table ``quake_raw``.

Each function takes a session and the folder holding the feed's tables and
returns a DataFrame; nothing is collected to the Spark driver. Marts and the check
report are written in full and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremor.operators import analytics, marts, quality, spatial, staging
from tremor.sources import tables
from tremor.sources.sinks import rebuilt


def staged_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.stage_events(tables.quake_raw(spark, base_dir))


def staging_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed staging of the raw table, published as the temporary view ``stg_earthquake``."""
    return staging.publish_staging_view(spark, tables.table_path(base_dir, "quake_raw"))


def daily_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily mart, rebuilt: per UTC day, events, strongest magnitude, mean depth and tsunami warnings."""
    return rebuilt(marts.daily_aggregates(staged_raw(spark, base_dir)), "daily_aggregates")


def magnitude_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories mart, rebuilt: every staged event with its magnitude class and region name."""
    return rebuilt(marts.magnitude_categories(staged_raw(spark, base_dir)), "magnitude_categories")


def emergency_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Emergency mart, rebuilt: significance of at least 400 or a tsunami warning, with a level."""
    return rebuilt(marts.emergency_events(staged_raw(spark, base_dir)), "emergency_events")


def _dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.dashboard_from_staging(staged_raw(spark, base_dir))


def dashboard_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard mart, rebuilt: every categorised event with its emergency level and coordinate label."""
    return rebuilt(_dashboard(spark, base_dir), "dashboard")


# --- data checks -------------------------------------------------------------

def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows with a null in a required column, one row per failing row and column."""
    return quality.check_not_null(staged_raw(spark, base_dir))


def check_unique_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event ids occurring more than once in staging."""
    return quality.check_unique(staged_raw(spark, base_dir))


def check_accepted_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows whose review status or alert level is outside its accepted list."""
    return quality.check_accepted_values(staged_raw(spark, base_dir))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report of the eight data checks on staging, written: failures per check and whether it passed."""
    return rebuilt(quality.quality_report(staged_raw(spark, base_dir)), "quality_report")


# --- dashboard panels and analytics ------------------------------------------

def daily_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day of the dashboard mart: events and strongest magnitude."""
    return analytics.daily_trend(_dashboard(spark, base_dir))


def map_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and strongest magnitude per coordinate label of the dashboard mart."""
    return analytics.map_points(_dashboard(spark, base_dir))


def magnitude_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per magnitude class of the dashboard mart."""
    return analytics.magnitude_distribution(_dashboard(spark, base_dir))


def alert_level_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of events at each rated alert level."""
    return analytics.alert_level_shares(staged_raw(spark, base_dir))


def emergency_level_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per emergency level in the emergency mart."""
    return analytics.emergency_level_summary(marts.emergency_events(staged_raw(spark, base_dir)))


def grid_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and strongest magnitude per one-degree cell."""
    return analytics.grid_density(staged_raw(spark, base_dir))


def depth_magnitude_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of depth and magnitude."""
    return analytics.depth_magnitude_correlation(staged_raw(spark, base_dir))


def tsunami_risk_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged events carrying a tsunami warning."""
    return analytics.tsunami_risk_events(staged_raw(spark, base_dir))


def region_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region and UTC day: events, strongest magnitude and tsunami warnings."""
    return analytics.region_daily_summary(staged_raw(spark, base_dir))


def daily_top_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three strongest events of each UTC day."""
    return analytics.daily_top_events(staged_raw(spark, base_dir))


def rolling_weekly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily event counts with a trailing seven-day total, empty days included."""
    return analytics.rolling_weekly_counts(staged_raw(spark, base_dir))


def region_strongest_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each named region's strongest event."""
    return analytics.region_strongest_event(magnitude_categories(spark, base_dir))


def depth_class_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per depth class and magnitude class."""
    return analytics.depth_class_matrix(staged_raw(spark, base_dir))


def approx_magnitude_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day, approximate median, 90th and 99th percentile of magnitude."""
    return analytics.approx_magnitude_quantiles(staged_raw(spark, base_dir))


# --- space-time jobs ---------------------------------------------------------

def aftershock_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each event of magnitude 6 or more, events following within 100 km and seven days."""
    return spatial.aftershock_counts(staged_raw(spark, base_dir))


def event_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earthquake sequences: chains of events within 50 km and three days."""
    return spatial.event_sequences(staged_raw(spark, base_dir))


def dense_cell_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected groups of dense one-degree cells."""
    return spatial.dense_cell_clusters(staged_raw(spark, base_dir))


def kmeans_epicenters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Epicentres grouped into eight clusters by k-means."""
    return spatial.kmeans_epicenters(staged_raw(spark, base_dir))


def aftershock_decay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Followers per day after each event of magnitude 6 or more, within 100 km and 30 days."""
    return spatial.aftershock_decay(staged_raw(spark, base_dir))


def region_activity_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region and day: events against the trailing 30-day daily mean, with an anomaly flag."""
    return analytics.region_activity_anomalies(staged_raw(spark, base_dir))


def sequence_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per earthquake sequence of two or more events: size, span, extent and strongest event."""
    return spatial.sequence_summary(staged_raw(spark, base_dir))


def felt_intensity_by_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Felt reports of each large event's followers per 25 km distance ring."""
    staged = staging.stage_events(tables.quake_raw(spark, base_dir), extra=("felt", "cdi"))
    return spatial.felt_intensity_by_distance(staged)
