"""Feed-health and feed-latency jobs over the raw poll table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.functions.time import utc_date, utc_hour, utc_to_millis
from tremor.operators.sequence import previous_row
from tremor.schemas import STREAM_COLUMNS
from tremor.sources.snapshots import OK_STATUS, poll_features_flat

#: The hourly all-events endpoint that feeds the stream table.
STREAM_ENDPOINT = 1
#: Magnitude from which a live alert is raised.
STRONG_MAGNITUDE = 4.5


def poll_health_daily(polls: DataFrame) -> DataFrame:
    """Per endpoint and UTC day: polls, answered, failed, no response, and response times."""
    status = F.col("status_code")
    return (
        polls.groupBy("endpoint_id", utc_date(F.col("requested_at")).alias("poll_date"))
        .agg(
            F.count(F.lit(1)).alias("polls"),
            F.count_if(status == OK_STATUS).alias("ok_polls"),
            F.count_if(status.isNotNull() & (status != OK_STATUS)).alias("error_polls"),
            F.count_if(status.isNull()).alias("no_response"),
            F.avg("elapsed_ms").alias("mean_elapsed_ms"),
            F.max("elapsed_ms").alias("max_elapsed_ms"),
        )
    )


def repeated_snapshots(polls: DataFrame) -> DataFrame:
    """Polls whose 200 body equals, byte for byte, the previous 200 body of the same endpoint.

    Bodies are compared by SHA-256 digest and length, so only small rows are shuffled.
    """
    ok = polls.where((F.col("status_code") == OK_STATUS) & F.col("body").isNotNull())
    digests = ok.select(
        "poll_id", "endpoint_id",
        F.sha2(F.col("body"), 256).alias("digest"), F.length("body").alias("size"))
    paired = previous_row(digests, ["endpoint_id"], "poll_id", ["digest", "size"])
    return paired.where(
        (F.col("digest") == F.col("prev_digest")) & (F.col("size") == F.col("prev_size"))
    ).select("poll_id", "endpoint_id", F.col("prev_poll_id").alias("previous_poll_id"))


def endpoint_features(polls: DataFrame, endpoint_id: int = STREAM_ENDPOINT) -> DataFrame:
    """Flattened features of one endpoint's usable snapshots, with ``requested_at``."""
    return poll_features_flat(polls.where(F.col("endpoint_id") == endpoint_id), keep=("requested_at",))


def per_poll_survivors(flat: DataFrame) -> DataFrame:
    """One row per (poll, id): greatest ``properties_updated``, then the other columns, larger first.

    All null ids of a poll count as one id. Null sorts lowest in every field.
    """
    rest = [c for c in STREAM_COLUMNS if c not in ("id", "properties_updated")]
    best = F.max(F.struct("properties_updated", *rest))
    return (
        flat.groupBy("poll_id", "id").agg(best.alias("_b"))
        .select("poll_id", *[F.col(f"_b.{c}").alias(c) if c != "id" else F.col("id") for c in STREAM_COLUMNS])
    )


def stream_detection_latency(flat: DataFrame) -> DataFrame:
    """Per id: first poll carrying it and the lag from its origin time to that poll's request."""
    per_poll = (
        flat.where(F.col("id").isNotNull())
        .groupBy("id", "poll_id")
        .agg(F.first("requested_at").alias("requested_at"), F.max("properties_time").alias("time"))
    )
    first = per_poll.groupBy("id").agg(F.min(F.struct("poll_id", "requested_at", "time")).alias("_f"))
    return first.select(
        "id",
        F.col("_f.poll_id").alias("first_poll_id"),
        (utc_to_millis(F.col("_f.requested_at")) - F.col("_f.time")).alias("latency_ms"),
    )


def first_strong_sightings(flat: DataFrame, threshold: float = STRONG_MAGNITUDE) -> DataFrame:
    """Per id, the first poll in which it shows magnitude ``threshold`` or more."""
    strong = flat.where(F.col("id").isNotNull() & (F.col("properties_mag") >= threshold))
    per_poll = strong.groupBy("id", "poll_id").agg(
        F.first("requested_at").alias("requested_at"), F.max("properties_mag").alias("magnitude"))
    first = per_poll.groupBy("id").agg(F.min(F.struct("poll_id", "requested_at", "magnitude")).alias("_f"))
    return first.select(
        "id", F.col("_f.poll_id").alias("first_poll_id"),
        F.col("_f.requested_at").alias("requested_at"), F.col("_f.magnitude").alias("magnitude"))


def stream_gap_report(polls: DataFrame) -> DataFrame:
    """Per endpoint, each UTC hour from its first to its last poll without a usable snapshot.

    ``polls_in_hour`` counts the polls made in that hour (0 when none were made).
    The calendar has one row per endpoint and hour, bounded by the polled time span.
    """
    from tremor.sources.snapshots import OK, gate_polls
    gated = gate_polls(polls).select(
        "endpoint_id", utc_hour(F.col("requested_at")).alias("hour"), "outcome")
    hourly = gated.groupBy("endpoint_id", "hour").agg(
        F.count(F.lit(1)).alias("polls_in_hour"), F.count_if(F.col("outcome") == OK).alias("usable"))
    span = hourly.groupBy("endpoint_id").agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    calendar = span.select("endpoint_id", F.explode(
        F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return (
        calendar.join(hourly, ["endpoint_id", "hour"], "left")
        .where(F.coalesce(F.col("usable"), F.lit(0)) == 0)
        .select("endpoint_id", F.col("hour").alias("gap_hour"),
                F.coalesce(F.col("polls_in_hour"), F.lit(0)).cast("bigint").alias("polls_in_hour"))
    )
