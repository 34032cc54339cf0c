"""Jobs over the batch loads ``load_features`` and the raw table ``quake_raw``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremor.operators import learning, merge, stream_table
from tremor.operators import loads as L
from tremor.operators.staging import stage_events
from tremor.sources import tables
from tremor.sources.sinks import rebuilt


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.quake_raw(spark, base_dir), tables.load_features(spark, base_dir)


def load_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load: records, distinct ids, repeats and ids new to the raw table."""
    return L.load_summary(*_inputs(spark, base_dir))


def load_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change feed of the raw table: inserts and changed records per load."""
    return L.load_changes(*_inputs(spark, base_dir))


def event_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record the raw table has held per event, with its time span, written as a table."""
    return rebuilt(L.event_history(*_inputs(spark, base_dir)), "event_history")


def unified_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event of the batch or the stream path in its newest revision, written as one table."""
    raw, loads = _inputs(spark, base_dir)
    staged = stage_events(merge.upsert_loads(raw, loads), extra=("updated",))
    latest = stream_table.latest_revisions(tables.stream_quakes(spark, base_dir))
    return rebuilt(stream_table.unified_events(latest, staged), "unified_events")


def tsunami_flag_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events of the latest load with their tsunami flag and a probability learned from all other events."""
    raw, loads = _inputs(spark, base_dir)
    return learning.tsunami_flag_scores(*L.latest_load_and_rest(raw, loads))


def stale_raw_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw-table events that no load refreshes any more."""
    return L.stale_raw_ids(*_inputs(spark, base_dir))


def network_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per network of the raw table: events, magnitudes and status counts."""
    return L.network_summary(tables.quake_raw(spark, base_dir))


def magnitude_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each event's magnitude moved between its first and last load."""
    return L.magnitude_revisions(tables.load_features(spark, base_dir))


def status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of first-to-last review status pairs over the loads."""
    return L.status_transitions(tables.load_features(spark, base_dir))


def alert_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert-level changes between consecutive loads carrying an event."""
    return L.alert_changes(tables.load_features(spark, base_dir))


def review_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time from origin to each event's first reviewed solution."""
    return L.review_latency(tables.load_features(spark, base_dir))


def load_duplicate_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event ids arriving more than once within a single load."""
    return L.load_duplicate_records(tables.load_features(spark, base_dir))


def magnitude_revision_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per network, a linear correction from first to last loaded magnitude."""
    return L.magnitude_revision_model(tables.load_features(spark, base_dir))


def upserted_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging over the raw table with every load applied (lazy, nothing written)."""
    raw, loads = _inputs(spark, base_dir)
    return stage_events(merge.upsert_loads(raw, loads))


def tsunami_flag_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tsunami-flag predictions for every labelled event of the upserted raw table."""
    return learning.tsunami_flag_classifier(upserted_staging(spark, base_dir))


def magnitude_type_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per network and magnitude type: events, magnitudes and reviewed share."""
    return L.magnitude_type_summary(tables.quake_raw(spark, base_dir))


def felt_report_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region and day: events, felt events, felt reports and peak intensity."""
    return L.felt_report_summary(tables.quake_raw(spark, base_dir))


def network_review_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per network: reviewed events and median and 90th-percentile time to first review."""
    return L.network_review_speed(tables.load_features(spark, base_dir))
