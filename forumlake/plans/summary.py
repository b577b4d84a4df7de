"""The weekly and monthly summary of what was collected and how raters voted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.operators.ordered import valid_post_id
from forumlake.session import prepare, read_table

PERIODS = ("week", "month")
KEY = ["period", "period_start"]


def periods_of(time: Column) -> Column:
    """The week and the month of a time, to be taken with ``inline``."""
    starts = [F.struct(F.lit(p).alias("period"), F.date_trunc(p, time).cast("date").alias("period_start")) for p in PERIODS]
    return F.array(*starts)


def post_periods(posts: DataFrame) -> DataFrame:
    """Volume, posts, new posts, communities and the top community of each period."""
    row = F.min(F.struct("snapshot_hour", "post_id", "community_name")).alias("row")
    rows = posts.groupBy("source_file", "pos").agg(row).select("source_file", "row.*").where("snapshot_hour is not null")
    post = F.when(valid_post_id(), F.col("post_id"))
    seen = rows.select("*", F.inline(periods_of(F.col("snapshot_hour"))))
    volume = seen.groupBy(*KEY).agg(
        F.count_distinct("source_file").alias("snapshots"), F.count(F.lit(1)).alias("sightings"),
        F.count_distinct(post).alias("posts"), F.count_distinct("community_name").alias("communities"),
    )
    first_seen = rows.where(valid_post_id()).groupBy("post_id").agg(F.min("snapshot_hour").alias("first_seen"))
    new = first_seen.select(F.inline(periods_of(F.col("first_seen")))).groupBy(*KEY).agg(F.count(F.lit(1)).alias("new_posts"))
    named = seen.where(valid_post_id() & F.col("community_name").isNotNull())
    sizes = named.select(*KEY, "community_name", "post_id").distinct().groupBy(*KEY, "community_name").count()
    top = sizes.groupBy(*KEY).agg(
        F.min(F.struct((-F.col("count")).alias("rank"), "community_name")).getField("community_name").alias("top_community")
    )
    return volume.join(new, KEY, "left").join(top, KEY, "left")


def rating_periods(ratings: DataFrame) -> DataFrame:
    """Submitted ratings of each period and the share that liked."""
    once = ratings.groupBy("rating_id").agg(F.min(F.struct("rated_at", "liked")).alias("row")).select("row.*")
    seen = once.where("rated_at is not null").select("liked", F.inline(periods_of(F.col("rated_at"))))
    return seen.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("ratings"), (F.count_if("liked") / F.count(F.lit(1))).alias("like_share")
    )


def period_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each week and month with any post sighting or rating."""
    prepare(spark)
    posts = post_periods(read_table(spark, tables_dir, "silver_posts"))
    both = posts.join(rating_periods(read_table(spark, tables_dir, "community_ratings")), KEY, "full")
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return both.select(
        *KEY, *map(count, ["snapshots", "sightings", "posts", "new_posts", "communities"]), "top_community",
        count("ratings"), "like_share",
    )


# DuckDB statement of the report.
PERIOD_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT ON (source_file, pos) source_file, snapshot_hour AT TIME ZONE 'UTC' AS t, community_name,
    CASE WHEN post_id <> 0 THEN post_id END AS post_id FROM silver_posts),
r AS (SELECT DISTINCT ON (rating_id) rated_at AT TIME ZONE 'UTC' AS t, liked FROM community_ratings),
k AS (SELECT unnest(['week', 'month']) AS period),
p AS (SELECT period, CAST(date_trunc(period, t) AS DATE) AS period_start, s.*, min(t) OVER (PARTITION BY post_id) AS first
  FROM s, k),
c AS (SELECT period, period_start, community_name, count(DISTINCT post_id) AS n FROM p
  WHERE post_id IS NOT NULL AND community_name IS NOT NULL GROUP BY 1, 2, 3),
top AS (SELECT DISTINCT ON (period, period_start) * FROM c ORDER BY period, period_start, n DESC, community_name),
a AS (SELECT period, period_start, count(DISTINCT source_file) AS snapshots, count(*) AS sightings,
    count(DISTINCT post_id) AS posts,
    count(DISTINCT CASE WHEN date_trunc(period, first) = period_start THEN post_id END) AS new_posts,
    count(DISTINCT community_name) AS communities FROM p GROUP BY 1, 2),
b AS (SELECT period, CAST(date_trunc(period, t) AS DATE) AS period_start, count(*) AS ratings,
    avg(CASE WHEN liked THEN 1.0 ELSE 0.0 END) AS like_share FROM r, k GROUP BY 1, 2)
SELECT period, period_start, coalesce(snapshots, 0) AS snapshots, coalesce(sightings, 0) AS sightings,
  coalesce(posts, 0) AS posts, coalesce(new_posts, 0) AS new_posts, coalesce(communities, 0) AS communities,
  top.community_name AS top_community, coalesce(ratings, 0) AS ratings, like_share
FROM a FULL JOIN b USING (period, period_start) LEFT JOIN top USING (period, period_start)
"""
