"""Order-aware aggregates used across queries.

Spark has no row order, so "first" and "last" always name an explicit order.
These helpers express them as ``min_by``/``max_by`` over a struct of order
columns, which aggregate partially on the map side (one candidate per key per
task) before the single exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.functions.time import utc_day

SIGHTING_ORDER = ["snapshot_hour", "source_file", "pos"]


def order_struct(cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def first_by(values: list[str], order: list[str], alias: str) -> Column:
    return F.min_by(F.struct(*[F.col(v) for v in values]), order_struct(order)).alias(alias)


def last_by(values: list[str], order: list[str], alias: str) -> Column:
    return F.max_by(F.struct(*[F.col(v) for v in values]), order_struct(order)).alias(alias)


def valid_post_id(c: Column | None = None) -> Column:
    """A usable post id: neither null nor the id-less placeholder 0."""
    c = F.col("post_id") if c is None else c
    return c.isNotNull() & (c != 0)


def with_day(df: DataFrame, ts: str = "snapshot_hour", name: str = "day") -> DataFrame:
    return df.withColumn(name, utc_day(F.col(ts)))


def host_of(path: Column) -> Column:
    return F.split_part(path, F.lit("/"), F.lit(1))


def lower_median(df: DataFrame, group: list[str], value: str, name: str) -> DataFrame:
    """Exact lower median (smallest value whose cumulative share reaches 1/2) per group.

    A sort-based window ranks values within each group, so large groups
    stream through the sort (and spill) rather than being held in memory.
    """
    w = Window.partitionBy(*group).orderBy(F.col(value))
    ranked = df.select(*group, value).withColumns(
        {"_rn": F.row_number().over(w), "_n": F.count(F.lit(1)).over(Window.partitionBy(*group))}
    )
    return ranked.where(F.col("_rn") == F.ceil(F.col("_n") / 2)).select(*group, F.col(value).alias(name))
