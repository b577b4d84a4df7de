"""Bronze object keys.

A key reads ``<host>/<entity>/<tag>/year=YYYY/month=MM/day=DD/hour=HH/<name>``.
Everything a job needs about a snapshot's origin (server, feed, hour) comes
from the key, never from the clock of the run that reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_PATTERN = (
    r"^([^/]*)/([^/]*)/([^/]*)/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/hour=([0-9]{2})/([^/]*)$"
)

DAY_KEY_PATTERN = (
    r"^([^/]*)/([^/]*)/([^/]*)/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/(?:hour=[0-9]{2}/)?([^/]*)$"
)


def _part(key: Column, i: int) -> Column:
    return F.regexp_extract(key, KEY_PATTERN, i)


def key_hour(key: Column) -> Column:
    """UTC hour encoded in the key's year/month/day/hour segments."""
    return F.try_to_timestamp(
        F.concat(
            _part(key, 4), F.lit("-"), _part(key, 5), F.lit("-"), _part(key, 6),
            F.lit(" "), _part(key, 7),
        ),
        F.lit("yyyy-MM-dd HH"),
    )


def with_key_parts(df: DataFrame, key: str = "file_key") -> DataFrame:
    """Add ``host, entity, tag, snapshot_hour, file_name`` parsed from a key."""
    k = F.col(key)
    return df.withColumns(
        {
            "host": _part(k, 1),
            "entity": _part(k, 2),
            "tag": _part(k, 3),
            "snapshot_hour": key_hour(k),
            "file_name": _part(k, 8),
        }
    )


def with_day_parts(df: DataFrame, key: str = "file_key") -> DataFrame:
    """Like :func:`with_key_parts` for day-level keys, which may lack the hour; ``snapshot_hour`` is midnight."""
    parts = {name: F.regexp_extract(key, DAY_KEY_PATTERN, k) for k, name in enumerate(["host", "entity", "tag"], 1)}
    date = F.concat_ws("-", *(F.regexp_extract(key, DAY_KEY_PATTERN, k) for k in (4, 5, 6)))
    return df.withColumns(
        parts
        | {
            "snapshot_hour": F.try_to_timestamp(date, F.lit("yyyy-MM-dd")),
            "file_name": F.regexp_extract(key, DAY_KEY_PATTERN, 7),
        }
    )


def partition_path(ts: Column, with_hour: bool = True) -> Column:
    """Zero-padded ``year=YYYY/month=MM/day=DD[/hour=HH]`` for a timestamp."""
    parts = [
        F.concat(F.lit("year="), F.date_format(ts, "yyyy")),
        F.concat(F.lit("month="), F.date_format(ts, "MM")),
        F.concat(F.lit("day="), F.date_format(ts, "dd")),
    ]
    if with_hour:
        parts.append(F.concat(F.lit("hour="), F.date_format(ts, "HH")))
    return F.concat_ws("/", *parts)
