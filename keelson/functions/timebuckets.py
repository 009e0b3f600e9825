"""Epoch-aligned time buckets that do not depend on the session time zone.

Spark's ``date_trunc`` and ``to_date`` follow ``spark.sql.session.timeZone``; these helpers
work on microseconds since the epoch instead, so an hour or a day is always the UTC one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def bucket_start(ts: Column | str, width_us: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_us`` microseconds holding ``ts``."""
    us = F.unix_micros(_c(ts))
    return F.timestamp_micros(F.floor(us / F.lit(width_us)).cast("long") * F.lit(width_us))


def utc_hour(ts: Column | str) -> Column:
    return bucket_start(ts, MICROS_PER_HOUR)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``."""
    days = F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def tumbling(ts: Column | str, width_us: int) -> tuple[Column, Column]:
    """(start, end) of the epoch-aligned tumbling window ``[start, end)`` holding ``ts``."""
    start = bucket_start(ts, width_us)
    return start, F.timestamp_micros(F.unix_micros(start) + F.lit(width_us))
