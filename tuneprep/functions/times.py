"""Arithmetic on ``TIMESTAMP_NTZ`` columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, timestamp_micros

MICROS_PER_SECOND = 1_000_000

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def micros(time: Column | str) -> Column:
    """Return the microseconds since the Unix epoch, without time zone conversion."""
    elapsed = (col(time) if isinstance(time, str) else time) - expr(_EPOCH)
    return (
        elapsed.cast("interval second").cast("decimal(18, 6)") * MICROS_PER_SECOND
    ).cast("long")


def event_time(time: Column | str) -> Column:
    """Interpret the timestamp as UTC, since watermarks and session windows require time-zone-aware timestamps."""
    return timestamp_micros(micros(time))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (micros(end) - micros(start)) / MICROS_PER_SECOND
