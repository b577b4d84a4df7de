"""Analyses of community silver: histories, rankings, dormancy, cross-server names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlake.functions import enrich as E
from forumlake.functions.text import code_points, has_visible_char
from forumlake.functions.time import as_of_literal, parse_iso, whole_hours
from forumlake.operators.ordered import SIGHTING_ORDER, first_by, host_of, last_by, valid_post_id, with_day
from forumlake.session import new_work_dir, prepare, read_table
from forumlake.sources import lake

PAIR = ["community_name", "instance"]


def _communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "silver_communities")


def community_popularity_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriber change per community and server between its first and last sighting."""
    c = _communities(spark, tables_dir).where(
        has_visible_char(F.col("community_name")) & (F.col("subscribers") >= 0)
    )
    g = c.groupBy(*PAIR).agg(
        first_by(["snapshot_hour", "subscribers"], SIGHTING_ORDER, "f"),
        last_by(["snapshot_hour", "subscribers"], SIGHTING_ORDER, "l"),
        F.count_distinct("source_file").alias("n_snapshots"),
    )
    change = F.col("l.subscribers") - F.col("f.subscribers")
    return g.select(
        *PAIR,
        F.col("f.snapshot_hour").alias("first_seen"),
        F.col("l.snapshot_hour").alias("last_seen"),
        F.col("f.subscribers").alias("first_subscribers"),
        F.col("l.subscribers").alias("last_subscribers"),
        change.alias("change"),
        F.when(F.col("f.subscribers") != 0, change / F.col("f.subscribers")).alias("pct_change"),
        "n_snapshots",
    )


def community_activity_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily league table of communities by peak weekly active users."""
    c = with_day(_communities(spark, tables_dir))
    g = c.groupBy("day", *PAIR).agg(F.max("users_active_week").alias("peak_active"))
    w = Window.partitionBy("day").orderBy(F.col("peak_active").desc())
    return g.select(
        "day", *PAIR, "peak_active",
        F.dense_rank().over(w).alias("dense_rank"),
        (F.col("peak_active") > 10).alias("is_active"),
    )


def cross_instance_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Community names seen on two or more servers (gold folds them into one row)."""
    c = _communities(spark, tables_dir)
    g = c.groupBy("community_name").agg(
        F.array_sort(F.collect_set("instance")).alias("instances"),
        F.array_sort(F.collect_set(F.when(F.col("url") != "", F.col("url")))).alias("urls"),
        F.max("subscribers").alias("max_subscribers"),
    )
    return g.select(
        "community_name", F.size("instances").cast("bigint").alias("n_instances"),
        "instances", "urls", "max_subscribers",
    ).where(F.col("n_instances") >= 2)


def new_communities_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day each community first appeared in a community feed on each server."""
    c = _communities(spark, tables_dir)
    g = c.groupBy(*PAIR).agg(first_by(["snapshot_hour", "source", "created_date"], SIGHTING_ORDER, "f"))
    return g.select(
        *PAIR,
        F.to_date("f.snapshot_hour").alias("first_day"),
        F.col("f.source").alias("first_source"),
        F.col("f.created_date").alias("created_date"),
    )


def dormant_communities(spark: SparkSession, tables_dir: str, min_days: int = 14) -> DataFrame:
    """Communities absent from every community feed for ``min_days`` or more at the end of the data."""
    c = _communities(spark, tables_dir)
    end = c.agg(F.max(F.unix_micros("snapshot_hour"))).first()[0]
    g = c.groupBy(*PAIR).agg(last_by(["snapshot_hour", "subscribers"], SIGHTING_ORDER, "l"))
    end_micros = F.lit(end).cast("bigint")
    days = F.floor((end_micros - F.unix_micros(F.col("l.snapshot_hour"))) / F.lit(86_400_000_000)).cast("bigint")
    return (
        g.select(*PAIR, F.col("l.snapshot_hour").alias("last_seen"), days.alias("days_absent"),
                F.col("l.subscribers").alias("last_subscribers"))
        .where(F.col("days_absent") >= min_days)
    )


HISTORY_VALUES = ["title", "description", "is_nsfw"]
# Parts of the stored history, by a hash of the community.
HISTORY_BUCKETS = 16


def history_versions(rows: DataFrame) -> DataFrame:
    """Versions of (title, description, is_nsfw) per community and server.

    A version starts at the first sighting and at each sighting whose values
    differ from the previous one in (snapshot_hour, source_file, pos) order.
    Copies of a row follow each other and never start a version.
    """
    w = Window.partitionBy(*PAIR).orderBy(*SIGHTING_ORDER)
    seen = rows.select(*PAIR, *SIGHTING_ORDER, F.struct(*HISTORY_VALUES).alias("values"))
    changed = ~F.col("values").eqNullSafe(F.lag("values").over(w))
    starts = seen.withColumn("starts", changed).where("starts")
    following = F.lead("snapshot_hour").over(w)
    return starts.select(
        *PAIR, F.col("snapshot_hour").alias("valid_from"), following.alias("valid_to"), "values.*",
        F.lead(F.lit(True)).over(w).isNull().alias("is_current"),
        F.col("source_file").alias("from_file"), F.col("pos").alias("from_pos"),
    )


def outdated_communities(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The communities whose history changes with ``new_rows``.

    New rows that come after the start of the current version and repeat its
    values change nothing. That is nearly all of them.
    """
    start = F.struct("valid_from", "from_file", "from_pos")
    current = history.where("is_current").select(*PAIR, start.alias("start"), F.struct(*HISTORY_VALUES).alias("current"))
    fits = F.struct(*HISTORY_VALUES).eqNullSafe(F.col("current")) & (F.struct(*SIGHTING_ORDER) >= F.col("start"))
    joined = new_rows.select(*PAIR, *SIGHTING_ORDER, *HISTORY_VALUES).join(current, PAIR, "left")
    return joined.where(~F.coalesce(fits, F.lit(False))).select(*PAIR).distinct()


def merge_history(new_rows: DataFrame, silver: DataFrame, table_root: str, buckets: int = HISTORY_BUCKETS) -> list[int]:
    """Merge new sightings into the stored history, closing the versions that they end.

    Histories that change are built again from ``silver``, which holds the new
    rows too, so late rows fall into their place and repeated runs change
    nothing. Only buckets of the table with such a history are rewritten;
    returns them.
    """
    spark = silver.sparkSession
    bucket = F.pmod(F.xxhash64(*PAIR), F.lit(buckets)).cast("int")
    schema = history_versions(silver).withColumn("bucket", bucket).schema
    history = lake.read_if_written(spark, table_root, schema)
    outdated = outdated_communities(history, new_rows).withColumn("bucket", bucket).checkpoint()
    touched = [r[0] for r in outdated.select("bucket").distinct().collect()]
    if touched:
        kept = history.where(F.col("bucket").isin(touched)).join(outdated.select(*PAIR), PAIR, "left_anti")
        rebuilt = history_versions(silver.join(outdated.select(*PAIR), PAIR, "left_semi")).withColumn("bucket", bucket)
        # The kept histories are read from the buckets that they will replace.
        lake.write_partitions(kept.unionByName(rebuilt).checkpoint(), table_root, ["bucket"])
    return touched


def community_history_scd(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Versioned history of each community's title, description and NSFW flag, merged month by month."""
    silver = _communities(spark, tables_dir)
    root = table_root or new_work_dir(spark, "community-history") + "/versions"
    month = F.trunc("snapshot_hour", "month")
    for (own,) in sorted(silver.select(month).distinct().collect()):
        merge_history(silver.where(month == F.lit(own)), silver.where(month <= F.lit(own)), root)
    schema = history_versions(silver).schema
    return lake.read_if_written(spark, root, schema).select(*PAIR, "valid_from", "valid_to", *HISTORY_VALUES, "is_current")


def community_features(spark: SparkSession, tables_dir: str, as_of: str = "2025-04-01T00:00:00Z",
                       threshold: int = 10) -> DataFrame:
    """Community enrichment columns recomputed for flat community rows."""
    c = _communities(spark, tables_dir).select(
        "source_file", "pos", "description", "users_active_week", "published_date"
    )
    return c.select(
        "source_file", "pos",
        code_points(F.col("description")).alias("description_length"),
        E.is_active(F.col("users_active_week"), threshold).alias("is_active_community"),
        whole_hours(parse_iso(F.col("published_date")), as_of_literal(as_of)).cast("double").alias("age_hours"),
    ).dropDuplicates(["source_file", "pos"])


def community_cards(spark: SparkSession, tables_dir: str, preview: int = 200) -> DataFrame:
    """What a rater is shown of a community: its latest description and size, and its top post with a preview."""
    latest = _communities(spark, tables_dir).where(has_visible_char(F.col("community_name"))).groupBy(*PAIR).agg(
        last_by(["title", "description", "subscribers"], SIGHTING_ORDER, "last")
    )
    posts = read_table(spark, tables_dir, "silver_posts").where(valid_post_id()).select(
        "community_name", host_of(F.col("source_file")).alias("instance"), "post_id", "title", "score", *SIGHTING_ORDER,
        F.substring("body", 1, preview).alias("text"),
    )
    best = F.struct("score", -F.col("post_id"), *SIGHTING_ORDER)
    tops = posts.groupBy(*PAIR).agg(
        F.max_by(F.struct("post_id", "title", "text"), best).alias("top"), F.count_distinct("post_id").alias("n_posts")
    )
    return latest.join(tops, PAIR, "left").select(
        *PAIR, "last.*", F.coalesce("n_posts", F.lit(0)).alias("n_posts"), F.col("top.post_id").alias("top_post_id"),
        F.col("top.title").alias("top_post_title"), F.col("top.text").alias("top_post_text"),
    )


# DuckDB statements of the queries above, used to test them.
_DAY = "CAST(snapshot_hour AT TIME ZONE 'UTC' AS DATE)"
_VISIBLE = (
    "regexp_matches(community_name, '[^\\x{0009}-\\x{000D}\\x{0020}\\x{0085}\\x{00A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]')"
)

COMMUNITY_POPULARITY_CHANGE_SQL = f"""
WITH g AS (
  SELECT community_name, instance, min(snapshot_hour) AS first_seen, max(snapshot_hour) AS last_seen,
    arg_min(subscribers, (snapshot_hour, source_file, pos)) AS first_subscribers,
    arg_max(subscribers, (snapshot_hour, source_file, pos)) AS last_subscribers,
    count(DISTINCT source_file) AS n_snapshots
  FROM silver_communities WHERE {_VISIBLE} AND subscribers >= 0 GROUP BY 1, 2
)
SELECT community_name, instance, first_seen, last_seen, first_subscribers, last_subscribers,
  last_subscribers - first_subscribers AS change,
  CASE WHEN first_subscribers <> 0 THEN (last_subscribers - first_subscribers) / first_subscribers END AS pct_change,
  n_snapshots
FROM g
"""

COMMUNITY_ACTIVITY_RANK_SQL = f"""
WITH g AS (
  SELECT {_DAY} AS day, community_name, instance, max(users_active_week) AS peak_active
  FROM silver_communities GROUP BY 1, 2, 3
)
SELECT day, community_name, instance, peak_active,
  CAST(dense_rank() OVER (PARTITION BY day ORDER BY peak_active DESC) AS INTEGER) AS dense_rank,
  peak_active > 10 AS is_active
FROM g
"""

CROSS_INSTANCE_COMMUNITIES_SQL = """
SELECT community_name, count(DISTINCT instance) AS n_instances, list_sort(list(DISTINCT instance)) AS instances,
  list_sort(list(DISTINCT url) FILTER (WHERE url <> '')) AS urls, max(subscribers) AS max_subscribers
FROM silver_communities GROUP BY 1 HAVING count(DISTINCT instance) >= 2
"""

NEW_COMMUNITIES_BY_DAY_SQL = f"""
SELECT community_name, instance, min({_DAY}) AS first_day,
  arg_min(source, (snapshot_hour, source_file, pos)) AS first_source,
  arg_min(created_date, (snapshot_hour, source_file, pos)) AS created_date
FROM silver_communities GROUP BY 1, 2
"""

DORMANT_COMMUNITIES_SQL = """
WITH e AS (SELECT max(snapshot_hour) AS end_hour FROM silver_communities),
g AS (
  SELECT community_name, instance, max(snapshot_hour) AS last_seen,
    arg_max(subscribers, (snapshot_hour, source_file, pos)) AS last_subscribers
  FROM silver_communities GROUP BY 1, 2
)
SELECT community_name, instance, last_seen,
  CAST(floor(epoch(end_hour - last_seen) / 86400) AS BIGINT) AS days_absent, last_subscribers
FROM g, e WHERE floor(epoch(end_hour - last_seen) / 86400) >= 14
"""

COMMUNITY_HISTORY_SCD_SQL = """
WITH d AS (
  SELECT DISTINCT community_name, instance, snapshot_hour, source_file, pos, title, description, is_nsfw
  FROM silver_communities
), l AS (
  SELECT *, row_number() OVER w AS rn, lag(title) OVER w AS pt, lag(description) OVER w AS pd,
    lag(is_nsfw) OVER w AS pn
  FROM d WINDOW w AS (PARTITION BY community_name, instance ORDER BY snapshot_hour, source_file, pos)
), s AS (
  SELECT * FROM l
  WHERE rn = 1 OR title IS DISTINCT FROM pt OR description IS DISTINCT FROM pd OR is_nsfw IS DISTINCT FROM pn
)
SELECT community_name, instance, snapshot_hour AS valid_from,
  lead(snapshot_hour) OVER w2 AS valid_to, title, description, is_nsfw,
  lead(snapshot_hour) OVER w2 IS NULL AND lead(rn) OVER w2 IS NULL AS is_current
FROM s WINDOW w2 AS (PARTITION BY community_name, instance ORDER BY snapshot_hour, source_file, pos)
"""

COMMUNITY_FEATURES_SQL = """
SELECT DISTINCT source_file, pos, CAST(length(coalesce(description, '')) AS BIGINT) AS description_length,
  coalesce(users_active_week, 0) > 10 AS is_active_community,
  CAST(trunc(epoch(TIMESTAMPTZ '2025-04-01 00:00:00+00' -
    CASE WHEN regexp_matches(published_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(published_date AS TIMESTAMPTZ) END) / 3600) AS DOUBLE) AS age_hours
FROM silver_communities
"""

COMMUNITY_CARDS_SQL = f"""
WITH c AS (SELECT DISTINCT ON (community_name, instance) community_name, instance, title, description, subscribers
  FROM silver_communities WHERE {_VISIBLE}
  ORDER BY community_name, instance, snapshot_hour DESC, source_file DESC, pos DESC),
p AS (SELECT *, split_part(source_file, '/', 1) AS host FROM silver_posts WHERE post_id <> 0),
n AS (SELECT community_name, host, count(DISTINCT post_id) AS n_posts FROM p GROUP BY 1, 2),
t AS (SELECT DISTINCT ON (community_name, host) * FROM p
  ORDER BY community_name, host, score DESC NULLS LAST, post_id, snapshot_hour DESC, source_file DESC, pos DESC)
SELECT c.*, coalesce(n_posts, 0) AS n_posts, t.post_id AS top_post_id, t.title AS top_post_title,
  substring(t.body, 1, 200) AS top_post_text
FROM c LEFT JOIN n ON n.community_name = c.community_name AND n.host = c.instance
LEFT JOIN t ON t.community_name = c.community_name AND t.host = c.instance
"""
