"""Each step of the bronze-silver-gold build as a query of its own over whole tables.

Useful for inspecting a build stage by stage: what the listings explode to,
what flattening keeps, what defaults fill, what the gate drops, which file
each snapshot hour uses, and how feeds line up for the daily merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake import contracts as C
from forumlake.operators import bronze as B
from forumlake.operators.merge import feed_ranks, merge_entity, ranked_feed_rows
from forumlake.operators.quality import fill_defaults, quality_gate
from forumlake.plans import gold as G
from forumlake.plans import silver as S
from forumlake.session import new_work_dir, prepare, read_table
from forumlake.sources import bronze_lake
from forumlake.sources.keys import partition_path, with_key_parts


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "snapshot_files")


def first_snapshot_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot file: its partition and whether it is the file used for its hour."""
    c = B.classify_snapshot_files(_files(spark, tables_dir))
    return c.select("file_key", "host", "entity", "tag", "snapshot_hour", "parseable", "status",
                    (F.col("status") == B.USED).alias("used"))


def explode_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every view of every used listing, in order, as JSON text."""
    out = []
    files = _files(spark, tables_dir)
    for entity in C.ENTITIES:
        used = S.classified_files(files, entity).where(F.col("status") == B.USED)
        out.append(B.explode_views(used).select("file_key", "entity", "pos", F.to_json("view").alias("view")))
    return out[0].unionByName(out[1])


def flatten_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post views flattened to base columns, malformed views dropped, defaults not yet filled."""
    return S.flat_views(S.classified_files(_files(spark, tables_dir), "posts"), "posts")


def flatten_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Community views flattened, nameless views dropped and each name's first view kept."""
    return S.flat_views(S.classified_files(_files(spark, tables_dir), "communities"), "communities")


def dedup_within_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Community names that repeat within one listing, with the position that is kept."""
    files = _files(spark, tables_dir)
    used = S.classified_files(files, "communities").where(F.col("status") == B.USED)
    from forumlake.operators.flatten import community_name_of

    views = B.explode_views(used).select("file_key", "pos", community_name_of(F.col("view")).alias("name"))
    named = views.where(F.col("name").isNotNull())
    g = named.groupBy("file_key", "name").agg(
        F.min("pos").alias("kept_pos"), F.count(F.lit(1)).alias("n_views")
    )
    return g.where(F.col("n_views") > 1).withColumnRenamed("name", "community_name")


def fill_post_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened post views with null defaults filled (before the quality rules)."""
    return fill_defaults(flatten_posts(spark, tables_dir))


def quality_gate_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver post rows that pass the gate's schema check and business rules."""
    prepare(spark)
    return quality_gate(read_table(spark, tables_dir, "silver_posts"), "posts")


def quality_gate_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver community rows that pass the gate's schema check and business rules."""
    prepare(spark)
    return quality_gate(read_table(spark, tables_dir, "silver_communities"), "communities")


def clean_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot files to silver post rows, in memory, without writing."""
    return S.build_silver(_files(spark, tables_dir), "posts").drop("tag")


def clean_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot files to silver community rows, in memory, without writing."""
    return S.build_silver(_files(spark, tables_dir), "communities").drop("tag")


def time_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each snapshot file's hour and its zero-padded day and hour partition paths."""
    f = with_key_parts(_files(spark, tables_dir))
    return f.select(
        "file_key", "snapshot_hour",
        partition_path(F.col("snapshot_hour"), with_hour=False).alias("day_path"),
        partition_path(F.col("snapshot_hour")).alias("hour_path"),
    )


def union_feeds(frames: dict[str, DataFrame], entity: str) -> DataFrame:
    """UNION ALL of per-tag silver frames in the given (merge priority) order.

    Schemas must agree exactly (names and types); Spark would otherwise widen
    types silently. Each frame is stamped with its ``gold_rank`` (its place
    in ``frames``) and ``tag``.
    """
    items = [(t, df) for t, df in frames.items() if df is not None]
    if not items:
        raise ValueError(f"no silver frames to merge for {entity}")
    first = [(f.name, f.dataType) for f in items[0][1].schema.fields]
    for tag, df in items[1:]:
        if [(f.name, f.dataType) for f in df.schema.fields] != first:
            raise ValueError(f"silver schema of {entity} tag {tag!r} differs from {items[0][0]!r}")
    out = None
    for rank, (tag, df) in enumerate(items):
        stamped = df.withColumns({"gold_rank": F.lit(rank), "tag": F.lit(tag)})
        out = stamped if out is None else out.unionByName(stamped)
    return out


def silver_collect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post silver rows of every configured gold feed with their feed rank and UTC day."""
    prepare(spark)
    silver = read_table(spark, tables_dir, "silver_posts")
    feeds = read_table(spark, tables_dir, "feed_config")
    return ranked_feed_rows(silver, feeds, "posts")


def merge_communities(spark: SparkSession, tables_dir: str, run_id: str = G.DEFAULT_RUN_ID) -> DataFrame:
    """The daily community merge as a pure query, without writing."""
    prepare(spark)
    silver = read_table(spark, tables_dir, "silver_communities")
    feeds = read_table(spark, tables_dir, "feed_config")
    return merge_entity(ranked_feed_rows(silver, feeds, "communities"), "communities", run_id,
                        ranks=feed_ranks(feeds, "communities"))


def bronze_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land snapshot files in a bronze lake and scan it back as (file_key, written_at, payload)."""
    files = _files(spark, tables_dir)
    root = new_work_dir(spark, "bronze")
    bronze_lake.land_snapshots(files, root, full_rebuild=True)
    return bronze_lake.read_bronze(spark, root)


def silver_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write post silver and scan it back with its partition columns."""
    files = _files(spark, tables_dir)
    root = new_work_dir(spark, "lake")
    S.write_silver(files, "posts", root, full_rebuild=True)
    return S.read_silver(spark, root, "posts")


def feed_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post silver of the configured feeds, each row with its feed's place in the merge order; one scan."""
    prepare(spark)
    silver = read_table(spark, tables_dir, "silver_posts")
    feeds = read_table(spark, tables_dir, "feed_config")
    tags = [tag for _, tag in feed_ranks(feeds, "posts")]
    sources = F.array(*(F.lit(f"posts_{tag}") for tag in tags)).cast("array<string>")
    place = (F.array_position(sources, F.col("source")) - 1).cast("int")
    placed = silver.withColumns({"gold_rank": place, "tag": F.regexp_replace("source", "^posts_", "")})
    return placed.where("gold_rank >= 0")


# DuckDB statements of some steps above, used to test them.
_NONBLANK = (
    "regexp_matches(community_name, '[^\\x{0009}-\\x{000D}\\x{0020}\\x{0085}\\x{00A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]')"
)

QUALITY_GATE_SQL = f"SELECT * FROM silver_posts WHERE {_NONBLANK} AND url IS NOT NULL AND url <> ''"

QUALITY_GATE_COMMUNITIES_SQL = (
    f"SELECT * FROM silver_communities WHERE {_NONBLANK} AND subscribers >= 0 AND url IS NOT NULL AND url <> ''"
)

SILVER_COLLECT_SQL = """
SELECT f.tag, s.*, f.gold_rank, CAST(s.snapshot_hour AT TIME ZONE 'UTC' AS DATE) AS day
FROM silver_posts s JOIN feed_config f ON f.entity = 'posts' AND s.source = 'posts_' || f.tag
"""

TIME_PARTITIONS_SQL = r"""
SELECT file_key,
  strptime(regexp_extract(file_key, 'year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/hour=([0-9]{2})', 0),
           'year=%Y/month=%m/day=%d/hour=%H') AS snapshot_hour,
  regexp_extract(file_key, 'year=[0-9]{4}/month=[0-9]{2}/day=[0-9]{2}', 0) AS day_path,
  regexp_extract(file_key, 'year=[0-9]{4}/month=[0-9]{2}/day=[0-9]{2}/hour=[0-9]{2}', 0) AS hour_path
FROM snapshot_files
"""

UNION_FEEDS_SQL = """
WITH r AS (
  SELECT tag, CAST(row_number() OVER (ORDER BY gold_rank) - 1 AS INTEGER) AS gold_rank
  FROM feed_config WHERE entity = 'posts'
)
SELECT s.*, r.gold_rank, r.tag FROM silver_posts s JOIN r ON s.source = 'posts_' || r.tag
"""

BRONZE_SCAN_SQL = "SELECT file_key, written_at, payload FROM snapshot_files"

FIRST_SNAPSHOT_FILE_SQL = """
WITH f AS (
  SELECT file_key, payload, split_part(file_key, '/', 1) AS host, split_part(file_key, '/', 2) AS entity,
    split_part(file_key, '/', 3) AS tag,
    strptime(regexp_extract(file_key, 'year=[0-9]{4}/month=[0-9]{2}/day=[0-9]{2}/hour=[0-9]{2}', 0),
             'year=%Y/month=%m/day=%d/hour=%H') AS snapshot_hour,
    json_valid(payload) AS parseable
  FROM snapshot_files
), r AS (
  SELECT *, row_number() OVER (PARTITION BY host, entity, tag, snapshot_hour ORDER BY NOT parseable, file_key) AS rn
  FROM f
), s AS (
  SELECT *, CASE WHEN NOT parseable THEN 'unparsable' WHEN rn > 1 THEN 'superseded'
    WHEN NOT coalesce(json_type(payload) = 'OBJECT' AND json_type(payload, '$.' || entity) = 'ARRAY', false)
      THEN 'no_listing' ELSE 'used' END AS status
  FROM r
)
SELECT file_key, host, entity, tag, snapshot_hour, parseable, status, status = 'used' AS used FROM s
"""

DEDUP_WITHIN_SNAPSHOT_SQL = f"""
WITH used AS (SELECT file_key FROM ({FIRST_SNAPSHOT_FILE_SQL}) WHERE used AND entity = 'communities'),
v AS (
  SELECT s.file_key, unnest(json_extract(s.payload, '$.communities[*]')) AS view,
    generate_subscripts(json_extract(s.payload, '$.communities[*]'), 1) - 1 AS pos
  FROM snapshot_files s JOIN used u USING (file_key)
), n AS (
  SELECT file_key, CAST(pos AS INTEGER) AS pos, json_extract_string(view, '$.community.name') AS name FROM v
  WHERE json_type(view, '$.community') = 'OBJECT'
)
SELECT file_key, name AS community_name, min(pos) AS kept_pos, count(*) AS n_views
FROM n WHERE name IS NOT NULL AND name <> '' GROUP BY 1, 2 HAVING count(*) > 1
"""


# Flattened community views: first view of each name per used listing, typed fields.
# DuckDB's JSON functions keep the first of repeated object keys where the build
# keeps the last, so this statement holds for listings without repeated keys.
FLATTEN_COMMUNITIES_SQL = f"""
WITH used AS (SELECT file_key FROM ({FIRST_SNAPSHOT_FILE_SQL}) WHERE used AND entity = 'communities'),
v AS (
  SELECT s.file_key, unnest(json_extract(s.payload, '$.communities[*]')) AS view,
    generate_subscripts(json_extract(s.payload, '$.communities[*]'), 1) - 1 AS pos
  FROM snapshot_files s JOIN used u USING (file_key)
), n AS (
  SELECT *, CASE WHEN json_type(view, '$.community') = 'OBJECT' THEN json_extract_string(view, '$.community.name') END AS name
  FROM v
), k AS (
  SELECT *, row_number() OVER (PARTITION BY file_key, name ORDER BY pos) AS rk FROM n WHERE name IS NOT NULL AND name <> ''
)
SELECT file_key, split_part(file_key, '/', 1) AS host, split_part(file_key, '/', 3) AS tag,
  strptime(regexp_extract(file_key, 'year=[0-9]{{4}}/month=[0-9]{{2}}/day=[0-9]{{2}}/hour=[0-9]{{2}}', 0),
           'year=%Y/month=%m/day=%d/hour=%H') AS snapshot_hour,
  CAST(pos AS INTEGER) AS pos,
  name AS community_name,
  CASE WHEN coalesce(json_extract_string(view, '$.community.title'), '') = '' THEN name
       ELSE json_extract_string(view, '$.community.title') END AS title,
  coalesce(json_extract_string(view, '$.community.description'), '') AS description,
  CASE WHEN json_type(view, '$.counts.subscribers') IS NULL THEN 0
       WHEN json_type(view, '$.counts.subscribers') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(view, '$.counts.subscribers') AS BIGINT) END AS subscribers,
  CASE WHEN json_type(view, '$.community.nsfw') IS NULL THEN false
       WHEN json_type(view, '$.community.nsfw') = 'BOOLEAN' THEN CAST(json_extract(view, '$.community.nsfw') AS BOOLEAN) END AS is_nsfw,
  coalesce(json_extract_string(view, '$.community.actor_id'), '') AS url,
  coalesce(json_extract_string(view, '$.community.published'), '') AS published_date,
  split_part(file_key, '/', 1) AS instance,
  CASE WHEN json_type(view, '$.counts.posts') IS NULL THEN 0
       WHEN json_type(view, '$.counts.posts') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(view, '$.counts.posts') AS BIGINT) END AS posts_count,
  CASE WHEN json_type(view, '$.counts.comments') IS NULL THEN 0
       WHEN json_type(view, '$.counts.comments') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(view, '$.counts.comments') AS BIGINT) END AS comments_count,
  CASE WHEN json_type(view, '$.counts.users_active_week') IS NULL THEN 0
       WHEN json_type(view, '$.counts.users_active_week') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(view, '$.counts.users_active_week') AS BIGINT) END AS users_active_week,
  json_extract_string(view, '$.community.icon') AS icon,
  json_extract_string(view, '$.community.banner') AS banner
FROM k WHERE rk = 1
"""
