"""Silver to gold: daily merges, writes, backfills and complete-day builds.

Gold lives under ``<lake_root>/gold/<entity>/year=YYYY/month=MM/day=DD``. Each
day's rows go to that day's partition, whichever day the job runs on; a day
the job reads without rows is rewritten empty.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake import contracts as C
from forumlake.operators.merge import feed_ranks, merge_entity, ranked_feed_rows
from forumlake.session import new_work_dir, prepare, read_table
from forumlake.sources import lake

DEFAULT_RUN_ID = "gold__2025-04-01T00:00:00+00:00"
GOLD_PARTITIONS = ["year", "month", "day"]


def gold_rows(silver: DataFrame, feed_config: DataFrame, entity: str, run_id: str = DEFAULT_RUN_ID,
              apply_gold_rules: bool = True, keep_text_posts: bool = False) -> DataFrame:
    """Daily gold rows of one entity from its silver rows and the feed configuration.

    ``keep_text_posts`` lets posts without a URL through the gold gate (they
    are dropped by default, as in silver).
    """
    ranks = feed_ranks(feed_config, entity)
    return merge_entity(ranked_feed_rows(silver, feed_config, entity), entity, run_id, apply_gold_rules,
                        keep_text_posts=keep_text_posts, ranks=ranks)


def _to_partitions(gold: DataFrame) -> DataFrame:
    d = F.col("day")
    return gold.select(
        *[c for c in gold.columns if c != "day"],
        F.date_format(d, "yyyy").alias("year"),
        F.date_format(d, "MM").alias("month"),
        F.date_format(d, "dd").alias("day"),
    )


def _day_key(day: dt.date) -> tuple[str, str, str]:
    return (f"{day.year:04d}", f"{day.month:02d}", f"{day.day:02d}")


def write_gold(gold: DataFrame, lake_root: str, entity: str, days: list[dt.date]) -> None:
    """Write gold rows to their own day partitions; ``days`` read without rows are emptied."""
    lake.write_partitions(
        _to_partitions(gold), f"{lake_root}/gold/{entity}", GOLD_PARTITIONS, [_day_key(d) for d in days]
    )


def gold_schema(entity: str):
    cols = [c for c in C.gold_columns(entity)] + [("year", "string"), ("month", "string"), ("day", "string")]
    return C.struct_type(cols)


def read_gold(spark: SparkSession, lake_root: str, entity: str) -> DataFrame:
    g = lake.read_partitioned(spark, f"{lake_root}/gold/{entity}", gold_schema(entity))
    day = F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))
    return g.select(day.alias("day"), *[n for n, _ in C.gold_columns(entity)])


def days_in(silver: DataFrame) -> list[dt.date]:
    """Distinct UTC days of ``snapshot_hour`` (partition keys only)."""
    return [r[0] for r in silver.select(F.to_date("snapshot_hour")).distinct().collect() if r[0] is not None]


def _gold_job(spark: SparkSession, tables_dir: str, entity: str, lake_root: str | None, run_id: str) -> DataFrame:
    prepare(spark)
    root = lake_root or new_work_dir(spark, "lake")
    silver = read_table(spark, tables_dir, f"silver_{entity}")
    feeds = read_table(spark, tables_dir, "feed_config")
    gold = gold_rows(silver, feeds, entity, run_id)
    write_gold(gold, root, entity, days_in(silver))
    return read_gold(spark, root, entity)


def gold_posts_job(spark: SparkSession, tables_dir: str, lake_root: str | None = None,
                   run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Merge all post silver into daily gold, write it and return it read back."""
    return _gold_job(spark, tables_dir, "posts", lake_root, run_id)


def gold_communities_job(spark: SparkSession, tables_dir: str, lake_root: str | None = None,
                         run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Merge all community silver into daily gold, write it and return it read back."""
    return _gold_job(spark, tables_dir, "communities", lake_root, run_id)


def merge_posts(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """The daily post merge as a pure query, without writing (the flagship query)."""
    prepare(spark)
    silver = read_table(spark, tables_dir, "silver_posts")
    feeds = read_table(spark, tables_dir, "feed_config")
    return gold_rows(silver, feeds, "posts", run_id)


# DuckDB statement of the daily post merge over ``silver_posts`` and ``feed_config``.
GOLD_POSTS_SQL = """
WITH r AS (
  SELECT s.*, f.gold_rank, CAST(s.snapshot_hour AT TIME ZONE 'UTC' AS DATE) AS day
  FROM silver_posts s JOIN feed_config f ON f.entity = 'posts' AND s.source = 'posts_' || f.tag
), g AS (
  SELECT day, post_id,
    first(struct_pack(title, body, url, community_id, community_name, creator_id, published_date,
                      score, num_comments, upvotes, downvotes, creator_name, is_nsfw,
                      featured_community, featured_local, created_date, processed_at,
                      engagement_ratio, comment_density, content_type, body_length, age_hours,
                      source_file) ORDER BY gold_rank, snapshot_hour, source_file, pos) AS w,
    list(source ORDER BY gold_rank, snapshot_hour, source_file, pos) AS sources
  FROM r GROUP BY day, post_id
)
SELECT day, post_id, w.title, w.body, w.url, w.community_id, w.community_name, w.creator_id,
  w.published_date, w.score, w.num_comments, w.upvotes, w.downvotes, w.creator_name, w.is_nsfw,
  w.featured_community, w.featured_local, w.created_date, w.processed_at, w.engagement_ratio,
  w.comment_density, w.content_type, w.body_length, w.age_hours, w.source_file,
  'gold__2025-04-01T00:00:00+00:00' AS run_id, sources
FROM g
WHERE regexp_matches(w.community_name, '[^\\x{0009}-\\x{000D}\\x{0020}\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]')
  AND w.url IS NOT NULL AND w.url <> ''
"""

# DuckDB statement of the daily community merge over ``silver_communities`` and ``feed_config``.
GOLD_COMMUNITIES_SQL = """
WITH r AS (
  SELECT s.*, f.gold_rank, CAST(s.snapshot_hour AT TIME ZONE 'UTC' AS DATE) AS day
  FROM silver_communities s JOIN feed_config f
    ON f.entity = 'communities' AND s.source = 'communities_' || f.tag
), g AS (
  SELECT day, community_name,
    first(struct_pack(title, description, subscribers, is_nsfw, url, published_date, instance, posts_count,
                      comments_count, users_active_week, icon, banner, created_date, processed_at,
                      description_length, is_active_community, age_hours, source_file)
          ORDER BY gold_rank, snapshot_hour, source_file, pos) AS w,
    list(source ORDER BY gold_rank, snapshot_hour, source_file, pos) AS sources
  FROM r GROUP BY day, community_name
)
SELECT day, community_name, w.title, w.description, w.subscribers, w.is_nsfw, w.url, w.published_date,
  w.instance, w.posts_count, w.comments_count, w.users_active_week, w.icon, w.banner, w.created_date,
  w.processed_at, w.description_length, w.is_active_community, w.age_hours, w.source_file,
  'gold__2025-04-01T00:00:00+00:00' AS run_id, sources
FROM g
WHERE regexp_matches(community_name, '[^\\x{0009}-\\x{000D}\\x{0020}\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]')
  AND w.subscribers >= 0 AND w.url IS NOT NULL AND w.url <> ''
"""

# Gold posts restricted to the default backfill range, in the backfill's columns.
GOLD_BACKFILL_SQL = f"""
SELECT day, post_id, score, num_comments, source_file, run_id, sources FROM ({GOLD_POSTS_SQL})
WHERE day BETWEEN DATE '2025-02-01' AND DATE '2025-02-14'
"""

# Gold posts of the days on which every configured post feed has silver.
GOLD_COMPLETE_DAYS_SQL = f"""
WITH present AS (
  SELECT DISTINCT CAST(snapshot_hour AT TIME ZONE 'UTC' AS DATE) AS day, source FROM silver_posts
), complete AS (
  SELECT d.day FROM (SELECT DISTINCT day FROM present) d
  WHERE NOT EXISTS (
    SELECT 1 FROM feed_config f WHERE f.entity = 'posts'
      AND NOT EXISTS (SELECT 1 FROM present p WHERE p.day = d.day AND p.source = 'posts_' || f.tag)
  )
)
SELECT g.day, post_id, score, source_file, sources FROM ({GOLD_POSTS_SQL}) g JOIN complete c ON c.day = g.day
"""

# The final gold posts a stream over silver rows leaves behind.
STREAM_GOLD_SQL = f"""
SELECT day, post_id, score, source_file, sources FROM ({GOLD_POSTS_SQL})
"""


def silver_days(spark: SparkSession, lake_root: str, entity: str, days: list[dt.date]) -> DataFrame:
    """Silver rows of the given UTC days, read with partition filters (only those days' folders)."""
    from forumlake.plans import silver as S

    s = S.read_silver(spark, lake_root, entity)
    keys = [f"{d.year:04d}-{d.month:02d}-{d.day:02d}" for d in days]
    part_day = F.concat_ws("-", F.col("year"), F.col("month"), F.col("day"))
    return s.where(part_day.isin(keys)).drop("tag", "year", "month", "day", "hour")


def build_gold_days(spark: SparkSession, lake_root: str, entity: str, days: list[dt.date],
                    feed_config: DataFrame, run_id: str = DEFAULT_RUN_ID,
                    require_all_tags: bool = False) -> list[dt.date]:
    """The scheduled daily merge: rebuild gold for ``days`` from the lake's silver of those days.

    Only the days' silver partitions are listed and read; each day is written
    to its own gold partition (emptied when it has no rows left). With
    ``require_all_tags`` a day is held back until every configured feed of
    the entity has silver for it. Returns the days built.
    """
    prepare(spark)
    silver = silver_days(spark, lake_root, entity, days)
    if require_all_tags:
        from forumlake.plans.audits import coverage_table

        complete = {r["day"] for r in coverage_table(silver, feed_config, entity).where("complete").collect()}
        days = [d for d in days if d in complete]
        if not days:
            return []
        silver = silver.where(F.to_date("snapshot_hour").isin(days))
    write_gold(gold_rows(silver, feed_config, entity, run_id), lake_root, entity, days)
    return days
