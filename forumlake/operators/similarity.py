"""Exact similarity join of sets, for tables in which many rows hold equal sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# An element in more sets than this counts as frequent; it only orders the search, and never changes what is found.
FREQUENT = 100


def least_shared(size: Column) -> Column:
    """How many of their rarest elements two similar sets must share at least, by the smaller one's size."""
    return F.floor(size / 20) + 1


def prefix_length(size: Column, percent: int) -> Column:
    """How many of its rarest elements a set must be looked up by to share ``least_shared`` with every similar one."""
    return size - F.ceil(size * percent / 100) + least_shared(size)


def likely_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``id, other_id`` that share enough of their rarest elements; every similar pair is among them.

    Elements of many sets come last in the order of rarity: a phrase that
    every text holds brings no two texts together. Large sets must share
    several elements, so that chance brings few of them together either.
    """
    each = sets.select("id", F.size("elements").alias("size"), F.explode("elements").alias("element"))
    frequent = each.groupBy("element").agg(F.count(F.lit(1)).alias("sets")).where(F.col("sets") > FREQUENT)
    rare_first = Window.partitionBy("id").orderBy(F.coalesce("sets", F.lit(0)), "element")
    ranked = each.join(frequent, "element", "left").withColumn("place", F.row_number().over(rare_first))
    keys = ranked.where(F.col("place") <= prefix_length(F.col("size"), percent)).select("id", "size", "element", "place")
    a, b = keys.alias("a"), keys.alias("b")
    near_size = F.col("a.size") * 100 >= F.col("b.size") * percent
    near_size &= F.col("b.size") * 100 >= F.col("a.size") * percent
    # The first elements that two similar sets share have all the others they share behind them.
    needed = least_shared(F.least("a.size", "b.size"))
    shared = F.ceil((F.col("a.size") + F.col("b.size")) * percent / (100 + percent))
    early = F.col("a.place") <= F.col("a.size") - shared + needed
    early &= F.col("b.place") <= F.col("b.size") - shared + needed
    met = a.join(b, (F.col("a.element") == F.col("b.element")) & (F.col("a.id") < F.col("b.id")) & near_size & early)
    met = met.select(F.col("a.id").alias("id"), F.col("b.id").alias("other_id"), needed.alias("needed"))
    met = met.groupBy("id", "other_id", "needed").agg(F.count(F.lit(1)).alias("met"))
    return met.where(F.col("met") >= F.col("needed")).select("id", "other_id")


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of distinct sets that share at least ``percent`` of their union.

    ``sets`` has an ``id`` and the distinct ``elements`` (64-bit numbers) of
    each set. Returns ``id, other_id, shared, total`` once for each pair, with
    the sizes of its intersection and union.

    Two similar sets must share some of their rarest elements, so each set is
    looked up by those alone. Whole sets are compared only for the pairs found
    in this way.
    """
    pairs = likely_pairs(sets, percent)
    size = F.size("elements")
    others = sets.select(F.col("id").alias("other_id"), F.col("elements").alias("others"))
    shared = F.size(F.array_intersect("elements", "others"))
    found = pairs.join(sets.select("id", "elements"), "id").join(others, "other_id")
    found = found.select("id", "other_id", shared.alias("shared"), (size + F.size("others") - shared).alias("total"))
    return found.where(F.col("shared") * 100 >= F.col("total") * percent)
