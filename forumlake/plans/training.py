"""The training table for like prediction, free of anything learned after the rating.

Each rating carries the rater's and the community's history as known strictly
before it. Histories are summed by day first. Then only the events of one day
are ordered in one task, however often a community is rated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlake.functions.time import parse_iso, utc_day
from forumlake.plans.ratings import PAIR
from forumlake.session import prepare, read_table

SNAPSHOT = ["subscribers", "users_active_week", "description_length"]

# What a row of history adds up to, by the column that it comes from.
TOTALS = {"n": F.sum, "likes": F.sum, "snapshot": F.max}


def with_history(events: DataFrame, key: list[str], totals: list[str]) -> DataFrame:
    """Add ``past_<total>`` over the events of the same key strictly before each event's ``at``."""
    days = events.groupBy(*key, utc_day(F.col("at")).alias("day")).agg(*(TOTALS[t](t).alias(t) for t in totals))
    earlier_days = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(*key, "day", *(TOTALS[t](t).over(earlier_days).alias(f"before_{t}") for t in totals))
    earlier = Window.partitionBy(*key, "day").orderBy(F.unix_micros("at")).rangeBetween(Window.unboundedPreceding, -1)
    same_day = events.withColumn("day", utc_day(F.col("at"))).withColumns(
        {f"today_{t}": TOTALS[t](t).over(earlier) for t in totals}
    )

    def past(total: str) -> Column:
        parts = [F.col(f"before_{total}"), F.col(f"today_{total}")]
        if TOTALS[total] is F.max:
            return F.greatest(*parts)
        return sum(F.coalesce(part, F.lit(0)) for part in parts)

    joined = same_day.join(before, [*key, "day"])
    return joined.select(*events.columns, *(past(t).alias(f"past_{t}") for t in totals))


def training_rows(ratings: DataFrame, communities: DataFrame) -> DataFrame:
    """One row per distinct rating with its label and what was known before it.

    A community's figures come from its latest snapshot among those already
    written at that moment; a snapshot written late counts from then on.
    """
    columns = ["rating_id", "rater_id", *PAIR, "rated_at", "liked"]
    rated = ratings.select(*columns).dropDuplicates(["rating_id"]).withColumns(
        {"at": F.col("rated_at"), "n": F.lit(1).cast("bigint"), "likes": F.col("liked").cast("bigint")}
    )
    rated = with_history(rated, ["rater_id"], ["n", "likes"]).withColumnsRenamed(
        {"past_n": "rater_count", "past_likes": "rater_likes"}
    )
    written = communities.select(
        *PAIR, parse_iso(F.col("processed_at")).alias("at"),
        F.struct("snapshot_hour", "source_file", "pos", *SNAPSHOT).alias("snapshot"),
    ).where(F.col("at").isNotNull())
    events = rated.unionByName(written, allowMissingColumns=True)
    known = with_history(events, PAIR, ["n", "likes", "snapshot"]).where(F.col("rating_id").isNotNull())
    return known.select(
        *columns, "rater_count", F.try_divide("rater_likes", "rater_count").alias("rater_like_share"),
        F.col("past_n").alias("community_count"), F.try_divide("past_likes", "past_n").alias("community_like_share"),
        *(F.col(f"past_snapshot.{name}").alias(name) for name in SNAPSHOT),
    )


def rating_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating with features as they stood at that moment."""
    prepare(spark)
    return training_rows(
        read_table(spark, tables_dir, "community_ratings"), read_table(spark, tables_dir, "silver_communities")
    )


# Each rating beside everything known before it, joined row by row.
RATING_TRAINING_SET_SQL = """
WITH r AS (
  SELECT DISTINCT rating_id, rater_id, community_name, instance, rated_at, liked FROM community_ratings
), s AS (
  SELECT *, TRY_CAST(processed_at AS TIMESTAMPTZ) AS written FROM silver_communities
), own AS (
  SELECT a.rating_id, count(b.rating_id) AS n, avg(CAST(b.liked AS INT)) AS share
  FROM r a LEFT JOIN r b ON a.rater_id = b.rater_id AND b.rated_at < a.rated_at GROUP BY ALL
), others AS (
  SELECT a.rating_id, count(b.rating_id) AS n, avg(CAST(b.liked AS INT)) AS share
  FROM r a LEFT JOIN r b
    ON a.community_name = b.community_name AND a.instance = b.instance AND b.rated_at < a.rated_at
  GROUP BY ALL
), known AS (
  SELECT a.rating_id, last(struct_pack(subscribers, users_active_week, description_length)
    ORDER BY snapshot_hour, source_file, pos) AS v
  FROM r a JOIN s ON a.community_name = s.community_name AND a.instance = s.instance AND s.written < a.rated_at
  GROUP BY ALL
)
SELECT r.rating_id, rater_id, community_name, instance, rated_at, liked, own.n, own.share, others.n, others.share,
  v.subscribers, v.users_active_week, v.description_length
FROM r JOIN own USING (rating_id) JOIN others USING (rating_id) LEFT JOIN known USING (rating_id)
"""
