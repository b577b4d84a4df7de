"""The daily gold merge: one row per key and UTC day, first sighting wins.

Rows are ordered by ``(gold_rank, snapshot_hour, source_file, pos)``: the
best-ranked feed first, then the earliest snapshot, then listing order. The
winner's columns are kept as they are (stale counts and nulls included) and
``sources`` lists every sighting's feed in that order, repeats kept.

Plan shape: a partial aggregate on each map task (``min_by`` keeps a single
candidate per key, plus one sighting count per configured feed), one
exchange on (day, key), and a final aggregate. Only the output array itself
grows with a key's sightings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake import contracts as C
from forumlake.functions.time import utc_day
from forumlake.operators.quality import quality_gate, require_contract

ORDER = ["gold_rank", "snapshot_hour", "source_file", "pos"]


def ranked_feed_rows(silver: DataFrame, feed_config: DataFrame, entity: str) -> DataFrame:
    """Silver rows of configured tags with ``tag``, ``gold_rank`` and ``day``.

    Rows whose tag has no feed row for the entity are left out. The feed
    table is a small dimension; Catalyst broadcasts it on its size estimate.
    """
    prefix = f"{entity}_"
    feeds = feed_config.where(F.col("entity") == entity).select(
        F.col("tag").alias("_tag"), F.col("gold_rank")
    )
    tagged = silver.withColumn(
        "_tag",
        F.when(F.col("source").startswith(prefix), F.substring(F.col("source"), len(prefix) + 1, 1 << 30)),
    )
    return (
        tagged.join(feeds, "_tag", "inner")
        .withColumnRenamed("_tag", "tag")
        .withColumn("day", utc_day(F.col("snapshot_hour")))
    )


def feed_ranks(feed_config: DataFrame, entity: str) -> list[tuple[int, str]]:
    """The entity's configured (gold_rank, tag) pairs in rank order (configuration, a few rows)."""
    rows = feed_config.where(F.col("entity") == entity).select("gold_rank", "tag").collect()
    return sorted((int(r["gold_rank"]), r["tag"]) for r in rows)


def merge_entity(
    ranked: DataFrame,
    entity: str,
    run_id: str,
    apply_gold_rules: bool = True,
    keep_text_posts: bool = False,
    ranks: list[tuple[int, str]] | None = None,
) -> DataFrame:
    """Merge ranked silver rows into gold rows (``day`` first, then gold columns).

    When every configured feed has its own rank (``ranks``), sightings
    ordered by (rank, hour, file, position) list each feed's source in one
    run, so ``sources`` is rebuilt from one count per feed: the aggregation
    state per key is bounded by the number of feeds, even for a key seen a
    billion times. Otherwise the ordered sightings are collected.
    """
    require_contract(ranked, entity)
    key = C.KEY[entity]
    gold_cols = [n for n, _ in C.gold_columns(entity) if n != "sources"]
    kept = [n for n in gold_cols if n != key]
    order = F.struct(*[F.col(c) for c in ORDER])
    winner = F.min_by(F.struct(*[F.col(c) for c in kept]), order).alias("_w")
    distinct_ranks = ranks is not None and len({r for r, _ in ranks}) == len(ranks)
    if distinct_ranks:
        counts = [
            F.count_if(F.col("gold_rank") == F.lit(r)).alias(f"_n{i}") for i, (r, _) in enumerate(ranks)
        ]
        merged = ranked.groupBy("day", key).agg(winner, *counts)
        sources = F.flatten(
            F.array(
                *[
                    F.array_repeat(F.lit(f"{entity}_{tag}"), F.col(f"_n{i}").cast("int"))
                    for i, (_, tag) in enumerate(ranks)
                ]
            )
        ) if ranks else F.array().cast("array<string>")
    else:
        merged = ranked.groupBy("day", key).agg(
            winner,
            F.array_sort(F.collect_list(F.struct(order.alias("o"), F.col("source").alias("s")))).alias("_l"),
        )
        sources = F.transform(F.col("_l"), lambda x: x["s"])
    out = merged.select(
        "day",
        F.col(key),
        *[F.col(f"_w.{c}").alias(c) for c in kept],
        sources.alias("sources"),
    ).withColumn("run_id", F.lit(run_id))
    out = out.select("day", *[n for n, _ in C.gold_columns(entity)])
    if apply_gold_rules:
        out = quality_gate(out, entity, gold=True, keep_text_posts=keep_text_posts)
    return out
