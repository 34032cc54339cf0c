"""The live feed as Structured Streaming queries.

Snapshots (one row per fetched poll, with a fixed schema) are read as a
stream, gated, exploded and deduplicated within each snapshot by the
stateless transform in ``transforms``. From there:

* ``start_ingest`` appends each micro-batch's events to the stream table and
  writes a per-snapshot report of rows appended. Each micro-batch is written
  into its own ``batch_id`` partition with dynamic overwrite, so a replayed
  batch replaces its own output instead of appending twice.
* ``start_revision_dedup`` keeps each (id, revision) once across snapshots and
  restarts, holding the distinct rows seen in the state store.
* ``start_watermark_dedup`` drops repeats within a watermark on update time.
* ``start_strong_alerts`` emits each event once, the first time it reaches a
  magnitude threshold.
* ``start_hourly_counts`` counts distinct events per UTC hour of origin.

Every query keeps its progress in a checkpoint folder and resumes there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tremor import schemas
from tremor.functions.time import millis_to_utc, utc_hour
from tremor.schemas import STREAM_COLUMNS
from tremor.session import ship_package
from tremor.sources.snapshots import OK_STATUS
from tremor.streaming.transforms import STREAM_ENDPOINT, endpoint_snapshots, snapshot_survivors

#: Cadence of the live feed.
DEFAULT_TRIGGER = "60 seconds"
#: Watermark delay on update time; longer than the feed's 60-minute window.
DEFAULT_WATERMARK = "2 hours"


def read_snapshots(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of poll rows from Parquet files landing in ``folder``, with the fixed poll schema."""
    reader = spark.readStream.schema(schemas.FEED_POLLS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_snapshot_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest",
                        max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream of published snapshots from a Kafka topic, in the poll table's layout.

    Starts at the latest offset by default and tolerates lost offsets. Every
    message is a snapshot that passed the publish gate, so it counts as a 200
    reply; ``poll_id`` is derived from the message's partition and offset. The
    Kafka connector must be on the classpath.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "false"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    msgs = reader.load()
    return _message_snapshots(
        msgs, (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")),
        millis_to_utc(F.unix_millis(F.col("timestamp"))))


def read_landed_messages(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of published snapshots from a landing folder, in the poll table's layout.

    Only the message bytes are read. ``poll_id`` is a hash of them, so equal documents
    share a line of the ingest report; each still adds its rows to the stream table.
    """
    reader = spark.readStream.schema("value binary")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _message_snapshots(reader.parquet(folder), F.xxhash64("value"), F.lit(None).cast("timestamp_ntz"))


def _message_snapshots(messages: DataFrame, poll_id: Column, requested_at: Column) -> DataFrame:
    """Messages as polls; bytes that are not UTF-8 give a null body, which the ingest gate skips."""
    return messages.select(
        poll_id.alias("poll_id"), F.lit(STREAM_ENDPOINT).cast("bigint").alias("endpoint_id"),
        requested_at.alias("requested_at"), F.lit(OK_STATUS).alias("status_code"),
        F.lit(None).cast("int").alias("elapsed_ms"),
        F.try_validate_utf8(F.col("value").cast("string")).alias("body"))


def _trigger(writer, available_now: bool, processing_time: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)


def create_table(spark: SparkSession, path: str) -> None:
    """Make an empty table at ``path`` unless there is one, so that it can be read before any row arrives."""
    spark.createDataFrame([], "batch_id int, value int").write.mode("ignore").partitionBy("batch_id").parquet(path)


def read_stream_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stream table written by ``start_ingest``, in its eight columns."""
    return spark.read.schema(schemas.STREAM_TABLE).parquet(table_path).select(*STREAM_COLUMNS)


def read_ingest_report(spark: SparkSession, report_path: str) -> DataFrame:
    """Rows appended per snapshot, as reported by ``start_ingest``."""
    return spark.read.schema("poll_id long, rows_appended long").parquet(report_path).select("poll_id", "rows_appended")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Make ``df`` the content of the micro-batch's own partition of the table at ``path``."""
    (df.withColumn("batch_id", F.lit(batch_id))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id").parquet(path))


def start_batches(rows: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint_path: str, output_mode: str,
                  available_now: bool, processing_time: str) -> StreamingQuery:
    """Call ``handle`` with each micro-batch of ``rows`` and its number; runs until stopped."""
    writer = rows.writeStream.outputMode(output_mode).foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    return _trigger(writer, available_now, processing_time).start()


def start_table(rows: DataFrame, table_path: str, checkpoint_path: str, output_mode: str, available_now: bool,
                processing_time: str) -> StreamingQuery:
    """Write each micro-batch of ``rows`` to its own partition of the table; runs until stopped."""
    return start_batches(rows, lambda batch, batch_id: write_batch(batch, table_path, batch_id), checkpoint_path,
                         output_mode, available_now, processing_time)


def start_ingest(spark: SparkSession, snapshots: DataFrame, table_path: str, report_path: str,
                 checkpoint_path: str, endpoint_id: int = STREAM_ENDPOINT,
                 available_now: bool = False, processing_time: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Append each snapshot's deduplicated events to the stream table; runs until stopped.

    Snapshots that fail the status or JSON gate yield nothing and do not stop the
    query; micro-batches without rows write nothing.
    """
    events = snapshot_survivors(endpoint_snapshots(snapshots, endpoint_id))
    create_table(spark, table_path)
    create_table(spark, report_path)

    def append_events(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            write_batch(batch.select(*STREAM_COLUMNS), table_path, batch_id)
            report = batch.groupBy("poll_id").agg(F.count(F.lit(1)).alias("rows_appended"))
            write_batch(report, report_path, batch_id)
        finally:
            batch.unpersist()

    writer = events.writeStream.foreachBatch(append_events).option("checkpointLocation", checkpoint_path)
    return _trigger(writer, available_now, processing_time).start()


# --- cross-snapshot deduplication of revisions ---------------------------------

_REST = [c for c in STREAM_COLUMNS if c not in ("id", "properties_updated")]


def revision_updates(survivors: DataFrame) -> DataFrame:
    """Each distinct copy of a revision, once, across snapshots (streaming or batch).

    Snapshots repeat the same revision of an event as exact copies, so keeping
    distinct rows in the state store drops nearly all of them. A differing copy of
    the same (id, revision), such as one whose magnitude failed to parse, is kept
    once too, and readers take the best copy per key (``compact_revisions``).
    """
    return survivors.select(*STREAM_COLUMNS).dropDuplicates(STREAM_COLUMNS)


def compact_revisions(rows: DataFrame) -> DataFrame:
    """One row per (id, revision), the best copy written so far."""
    best = F.max(F.struct(*_REST))
    return (rows.groupBy("id", "properties_updated").agg(best.alias("_b"))
            .select(*[F.col(c) if c in ("id", "properties_updated") else F.col(f"_b.{c}").alias(c)
                      for c in STREAM_COLUMNS]))


def start_revision_dedup(spark: SparkSession, snapshots: DataFrame, table_path: str, checkpoint_path: str,
                         endpoint_id: int = STREAM_ENDPOINT, available_now: bool = False,
                         processing_time: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Append each (id, revision) the first time any snapshot carries it, across restarts.

    The state store holds the distinct copies seen so far; a later copy that
    differs from every earlier one is appended too, and readers take the best copy
    per key (``compact_revisions``).
    """
    updates = revision_updates(snapshot_survivors(endpoint_snapshots(snapshots, endpoint_id)))
    create_table(spark, table_path)
    return start_table(updates, table_path, checkpoint_path, "append", available_now, processing_time)


def start_watermark_dedup(spark: SparkSession, snapshots: DataFrame, table_path: str, checkpoint_path: str,
                          delay: str = DEFAULT_WATERMARK, endpoint_id: int = STREAM_ENDPOINT,
                          available_now: bool = False, processing_time: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Drop repeats of (id, revision) seen within ``delay`` of the update-time watermark.

    State is bounded by the watermark; rows whose update time falls behind it are dropped as late.
    """
    rows = snapshot_survivors(endpoint_snapshots(snapshots, endpoint_id)).select(*STREAM_COLUMNS)
    rows = rows.where(F.col("properties_updated").isNotNull()).withColumn(
        "updated_at", F.timestamp_millis(F.col("properties_updated")))
    deduped = rows.withWatermark("updated_at", delay).dropDuplicatesWithinWatermark(["id", "properties_updated"])
    writer = (deduped.drop("updated_at").writeStream.format("parquet")
              .option("path", table_path).option("checkpointLocation", checkpoint_path).outputMode("append"))
    return _trigger(writer, available_now, processing_time).start()


# --- live alerts ----------------------------------------------------------------

_ALERT_OUT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("first_poll_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("magnitude", T.DoubleType()),
])
_ALERT_STATE = T.StructType([T.StructField("first_poll_id", T.LongType())])


def _alert_once(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.exists:
        return
    pdf = pd.concat(list(batches), ignore_index=True)
    if pdf.empty:
        return
    first = pdf["poll_id"].min()
    in_first = pdf[pdf["poll_id"] == first]
    state.update((int(first),))
    yield pd.DataFrame({
        "id": [key[0]], "first_poll_id": [int(first)],
        "requested_at": [in_first["requested_at"].iloc[0]],
        "magnitude": [float(in_first["properties_mag"].max())],
    })


def strong_alerts(snapshots: DataFrame, threshold: float = 4.5, endpoint_id: int = STREAM_ENDPOINT) -> DataFrame:
    """One alert per event: the first snapshot where it shows magnitude ``threshold`` or more."""
    from tremor.sources.snapshots import poll_features_flat
    flat = poll_features_flat(endpoint_snapshots(snapshots, endpoint_id), keep=("requested_at",))
    strong = flat.where(F.col("id").isNotNull() & (F.col("properties_mag") >= threshold))
    ship_package(snapshots.sparkSession)
    return strong.select("id", "poll_id", "requested_at", "properties_mag").groupBy("id").applyInPandasWithState(
        _alert_once, _ALERT_OUT, _ALERT_STATE, "append", GroupStateTimeout.NoTimeout)


def read_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    """The alerts written by ``start_strong_alerts``."""
    return spark.read.schema(_ALERT_OUT).parquet(table_path).select(*_ALERT_OUT.names)


def start_strong_alerts(spark: SparkSession, snapshots: DataFrame, table_path: str, checkpoint_path: str,
                        threshold: float = 4.5, available_now: bool = False,
                        processing_time: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Append each event's alert once; later revisions never retract or repeat it."""
    alerts = strong_alerts(snapshots, threshold)
    create_table(spark, table_path)
    return start_table(alerts, table_path, checkpoint_path, "append", available_now, processing_time)


# --- hourly distinct events -------------------------------------------------------

def hourly_distinct(survivors: DataFrame) -> DataFrame:
    """Distinct ids per UTC hour of origin (streaming or batch)."""
    rows = survivors.where(F.col("id").isNotNull() & F.col("properties_time").isNotNull())
    rows = rows.select(utc_hour(millis_to_utc(F.col("properties_time"))).alias("event_hour"), "id")
    return rows.dropDuplicates(["event_hour", "id"]).groupBy("event_hour").agg(F.count(F.lit(1)).alias("events"))


def start_hourly_counts(spark: SparkSession, snapshots: DataFrame, table_path: str, checkpoint_path: str,
                        endpoint_id: int = STREAM_ENDPOINT, available_now: bool = False,
                        processing_time: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Keep per-hour distinct-event counts over everything the stream has seen.

    Each micro-batch's changed hours are written as that batch's partition; the
    latest count per hour is the current value (``latest_hourly_counts``).
    """
    counts = hourly_distinct(snapshot_survivors(endpoint_snapshots(snapshots, endpoint_id)))
    create_table(spark, table_path)
    return start_table(counts, table_path, checkpoint_path, "update", available_now, processing_time)


def latest_hourly_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Current count per hour: the value from the latest micro-batch that changed it."""
    rows = spark.read.schema("event_hour timestamp_ntz, events long, batch_id int").parquet(table_path)
    latest = F.max(F.struct("batch_id", "events"))
    return rows.groupBy("event_hour").agg(latest.alias("_l")).select("event_hour", F.col("_l.events").alias("events"))


# --- polling the feed -------------------------------------------------------------

def start_feed_poll(spark: SparkSession, endpoints: DataFrame, landing_path: str, checkpoint_path: str,
                    timeout: float = 30, poll_seconds: int = 60,
                    processing_time: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Poll every endpoint once per ``poll_seconds`` on executors and land each reply as a poll row.

    Replies are landed whole, failures included, so the ingest job can read them
    as a stream and a replay re-reads the landed copy rather than the live feed.
    """
    from tremor.sources.feed_http import as_polls, poll_endpoints
    polls = as_polls(poll_endpoints(spark, endpoints, timeout=timeout, poll_seconds=poll_seconds))
    writer = (polls.writeStream.format("parquet").option("path", landing_path)
              .option("checkpointLocation", checkpoint_path).outputMode("append"))
    return writer.trigger(processingTime=processing_time).start()
