"""Epoch-millisecond and calendar helpers that never depend on the session time zone.

Feed times are integers counting milliseconds since 1970-01-01 UTC. They are
turned into ``TIMESTAMP_NTZ`` values holding UTC wall-clock time, so dates and
hours come out the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The Unix epoch as a time-zone-free timestamp.
EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_ntz() -> Column:
    return F.expr(EPOCH_NTZ)


def millis_to_utc(ms: Column) -> Column:
    """Epoch milliseconds -> ``timestamp_ntz`` in UTC; null stays null."""
    return F.timestamp_add("MILLISECOND", ms, epoch_ntz())


def utc_to_millis(ts: Column) -> Column:
    """``timestamp_ntz`` in UTC -> epoch milliseconds (bigint).

    Built from the value's own date and clock fields, none of which involve a
    time zone: ``timestampdiff`` passes through the session zone and is off by
    an hour for wall-clock times that fall in that zone's daylight-saving gap.
    """
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * 86_400_000
        + F.hour(ts).cast("bigint") * 3_600_000
        + F.minute(ts).cast("bigint") * 60_000
        + F.floor(seconds * 1000).cast("bigint")
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of a UTC ``timestamp_ntz``."""
    return F.to_date(ts)


HOUR_MS = 3_600_000


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding a ``timestamp_ntz``.

    Computed on epoch milliseconds: ``date_trunc`` would pass through the session
    time zone and move wall-clock times that fall in a daylight-saving gap.
    """
    hours = F.floor(utc_to_millis(ts) / HOUR_MS)
    return millis_to_utc(hours * HOUR_MS)
