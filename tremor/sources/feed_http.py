"""Fetching feed documents on executors: a batch and a streaming Python data source.

Each endpoint URL is one input partition, so many endpoints are fetched in
parallel by tasks, never by the Spark driver. A fetch yields one row
``(endpoint_id, url, requested_at, status_code, elapsed_ms, body)``; a timeout
or refused connection gives a null status, which the snapshot gate then skips.
``file://`` URLs read archived documents the same way.

The streaming reader emits one poll of every endpoint per elapsed poll
interval: offsets count whole intervals since the epoch, so a restart resumes
from the checkpointed interval and never polls an interval twice.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.request
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceStreamReader,
                                    InputPartition)


DEFAULT_TIMEOUT_SECONDS = 30
DEFAULT_POLL_SECONDS = 60
FETCH_SCHEMA = ("endpoint_id bigint, url string, requested_at timestamp_ntz, "
                "status_code int, elapsed_ms int, body string")


class EndpointPartition(InputPartition):
    def __init__(self, endpoint_id: int, url: str, timeout: float, tick: int | None = None):
        super().__init__(json.dumps([endpoint_id, url, timeout, tick]))
        self.endpoint_id, self.url, self.timeout, self.tick = endpoint_id, url, timeout, tick


def fetch(endpoint_id: int, url: str, timeout: float) -> tuple:
    """One request; never raises. Failed requests give a null status and body."""
    requested = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    start = time.monotonic()
    status, body = None, None
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            raw = resp.read()
            status = getattr(resp, "status", None) or 200
            body = raw.decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        status = err.code
        try:
            body = err.read().decode("utf-8", errors="replace")
        except Exception:
            body = None
    except Exception:
        status, body = None, None
    elapsed = int((time.monotonic() - start) * 1000)
    return (endpoint_id, url, requested, status, elapsed, body)


def _endpoints(options: dict) -> list[tuple[int, str]]:
    return [(int(e), str(u)) for e, u in json.loads(options["endpoints"])]


class _FeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.endpoints = _endpoints(options)
        self.timeout = float(options.get("timeout", DEFAULT_TIMEOUT_SECONDS))

    def partitions(self):
        return [EndpointPartition(e, u, self.timeout) for e, u in self.endpoints]

    def read(self, partition) -> Iterator[tuple]:
        yield fetch(partition.endpoint_id, partition.url, partition.timeout)


class _FeedStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.endpoints = _endpoints(options)
        self.timeout = float(options.get("timeout", DEFAULT_TIMEOUT_SECONDS))
        self.interval = int(options.get("poll_seconds", DEFAULT_POLL_SECONDS))

    def _tick(self) -> int:
        return int(time.time()) // self.interval

    def initialOffset(self) -> dict:
        return {"tick": self._tick() - 1}

    def latestOffset(self) -> dict:
        return {"tick": self._tick()}

    def partitions(self, start: dict, end: dict):
        # One poll per endpoint for the newest elapsed interval; intervals missed
        # while stopped are not re-polled, as a live feed cannot be re-read.
        if end["tick"] <= start["tick"]:
            return []
        return [EndpointPartition(e, u, self.timeout, end["tick"]) for e, u in self.endpoints]

    def read(self, partition) -> Iterator[tuple]:
        yield fetch(partition.endpoint_id, partition.url, partition.timeout)

    def commit(self, end: dict) -> None:
        return None


class FeedDocumentSource(DataSource):
    """``spark.read.format("feed_documents")`` / ``spark.readStream.format("feed_documents")``.

    Options: ``endpoints`` (JSON list of ``[endpoint_id, url]``), ``timeout``
    seconds per request and, for streams, ``poll_seconds``.
    """

    @classmethod
    def name(cls) -> str:
        return "feed_documents"

    def schema(self) -> str:
        return FETCH_SCHEMA

    def reader(self, schema):
        return _FeedReader(self.options)

    def streamReader(self, schema):
        return _FeedStreamReader(self.options)


def register(spark: SparkSession) -> None:
    """Register the source. Its classes are pickled by value: streaming sources are
    planned in a separate Python process that may not see files added to the context."""
    import sys

    from pyspark import cloudpickle

    from tremor.session import ship_package
    ship_package(spark)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FeedDocumentSource)


def _endpoint_option(endpoints: DataFrame) -> str:
    # The endpoint list is configuration (a handful of rows), read once to plan partitions.
    rows = endpoints.select("endpoint_id", "url").collect()
    return json.dumps([[int(r["endpoint_id"]), r["url"]] for r in rows])


def fetch_endpoints(spark: SparkSession, endpoints: DataFrame,
                    timeout: float = DEFAULT_TIMEOUT_SECONDS) -> DataFrame:
    """Fetch every endpoint once, in parallel on executors; one row per endpoint."""
    register(spark)
    return (spark.read.format("feed_documents")
            .option("endpoints", _endpoint_option(endpoints)).option("timeout", str(timeout)).load())


def poll_endpoints(spark: SparkSession, endpoints: DataFrame, timeout: float = DEFAULT_TIMEOUT_SECONDS,
                   poll_seconds: int = DEFAULT_POLL_SECONDS) -> DataFrame:
    """A stream polling every endpoint once per ``poll_seconds``."""
    register(spark)
    return (spark.readStream.format("feed_documents")
            .option("endpoints", _endpoint_option(endpoints)).option("timeout", str(timeout))
            .option("poll_seconds", str(poll_seconds)).load())


def as_polls(fetched: DataFrame) -> DataFrame:
    """Fetched rows in the poll table's layout (``poll_id`` from the request time)."""
    from pyspark.sql import functions as F
    from tremor.functions.time import utc_to_millis
    return fetched.select(
        (utc_to_millis(F.col("requested_at")) * 1000 + F.col("endpoint_id")).alias("poll_id"),
        "endpoint_id", "requested_at", "status_code", "elapsed_ms", "body")


def read_archived_documents(spark: SparkSession, path: str) -> DataFrame:
    """Archived feed documents, one whole file per row, in the poll table's layout.

    Files are read whole (``wholetext``), in parallel; a file counts as a 200
    reply. ``endpoint_id`` comes from an ``endpoint_id=<n>`` folder when present.
    ``poll_id`` only tells files apart and gives no order; ``backfill.fill_gaps``
    merges such documents by the times that they state themselves.
    """
    from pyspark.sql import functions as F

    from tremor.functions.time import millis_to_utc
    docs = spark.read.option("wholetext", "true").option("recursiveFileLookup", "false").text(path)
    name = F.col("_metadata.file_path")
    return docs.select(
        F.xxhash64(name).alias("poll_id"),
        F.regexp_extract(name, r"endpoint_id=(\d+)", 1).cast("bigint").alias("endpoint_id"),
        millis_to_utc(F.unix_millis(F.col("_metadata.file_modification_time"))).alias("requested_at"),
        F.lit(200).alias("status_code"),
        F.lit(0).alias("elapsed_ms"),
        F.col("value").alias("body"),
    )

