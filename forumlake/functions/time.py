"""Time expressions.

Published times arrive as raw strings in several ISO-8601 shapes (``Z``,
``+00:00``, ``-02:00``, fractional seconds, no zone) or as junk. A string only
counts as a time when all of it has the shape of one and it casts to a
timestamp; Spark's cast alone would also accept ``'2023'``, zone names or
single digits. Zone-less values are read as UTC, so the session must be in UTC
(see :func:`forumlake.session.prepare`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
)
# Format of processed_at: ISO-8601 with microseconds and a +00:00 offset.
PROCESSED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def parse_iso(text: Column) -> Column:
    """Timestamp of an ISO-8601 string, or null when it is not one."""
    return F.when(text.rlike(ISO_TIME), text.try_cast("timestamp"))


def utc_date_text(ts: Column) -> Column:
    """``yyyy-MM-dd`` of a timestamp in UTC, ``''`` when null."""
    return F.coalesce(F.date_format(ts, "yyyy-MM-dd"), F.lit(""))


def whole_hours(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("HOUR", start, end)


def exact_hours(start: Column, end: Column) -> Column:
    """Hours from ``start`` to ``end`` as an exact double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(3_600_000_000.0)


def as_of_literal(as_of: str) -> Column:
    """The run clock as a timestamp literal."""
    return F.lit(as_of).try_cast("timestamp")


def processed_at_text(as_of: str) -> Column:
    return F.date_format(as_of_literal(as_of), PROCESSED_AT_FORMAT)


def utc_day(ts: Column) -> Column:
    return F.to_date(ts)


def week_start(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.date_trunc("week", day).cast("date")
