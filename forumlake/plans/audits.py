"""Lake audits over silver and gold: coverage, accounting, lineage, drift and volume.

These are the data-quality and lineage reports a lake team runs beside the
builds: which feeds a day has, how many rows each merge folded, which bronze
files fed a gold row, and which snapshots look unusual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlake import contracts as C
from forumlake.functions.text import first_path_segment
from forumlake.operators.merge import ORDER, ranked_feed_rows
from forumlake.operators.ordered import lower_median, valid_post_id, with_day
from forumlake.operators.quality import satisfies_rules
from forumlake.plans.gold import GOLD_COMMUNITIES_SQL, GOLD_POSTS_SQL, gold_rows
from forumlake.session import prepare, read_table


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    return [read_table(spark, tables_dir, n) for n in names]


def _silver_keys(posts: DataFrame, comms: DataFrame) -> DataFrame:
    """Both silver tables as (entity, key, source, source_file, snapshot_hour) rows."""
    p = posts.select(
        F.lit("posts").alias("entity"),
        F.when(valid_post_id(), F.col("post_id").cast("string")).alias("key"),
        "source", "source_file", "snapshot_hour",
    )
    c = comms.select(
        F.lit("communities").alias("entity"), F.col("community_name").alias("key"),
        "source", "source_file", "snapshot_hour",
    )
    return p.unionByName(c)


def feed_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity and day, how many keys appear in exactly 1, 2, 3... distinct feeds."""
    posts, comms = _tables(spark, tables_dir, "silver_posts", "silver_communities")
    keys = with_day(_silver_keys(posts, comms)).where(F.col("key").isNotNull())
    per_key = keys.groupBy("entity", "day", "key").agg(F.count_distinct("source").cast("int").alias("n_feeds"))
    g = per_key.groupBy("entity", "day", "n_feeds").agg(F.count(F.lit(1)).alias("n_keys"))
    w = Window.partitionBy("entity", "day")
    return g.withColumn("share", F.col("n_keys") / F.sum("n_keys").over(w))


def volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots whose row count is below half or above twice their feed's median."""
    posts, comms = _tables(spark, tables_dir, "silver_posts", "silver_communities")
    snaps = (
        posts.select("source_file", "source", "snapshot_hour")
        .unionByName(comms.select("source_file", "source", "snapshot_hour"))
        .groupBy("source_file")
        .agg(F.min("source").alias("source"), F.min("snapshot_hour").alias("snapshot_hour"),
             F.count(F.lit(1)).alias("n_rows"))
    )
    med = lower_median(snaps, ["source"], "n_rows", "feed_median")
    n, m = F.col("n_rows"), F.col("feed_median")
    return snaps.join(med, "source").select(
        "source_file", "source", "snapshot_hour", "n_rows", "feed_median",
        ((n < m * 0.5) | (n > m * 2)).alias("anomalous"),
    )


def repeated_silver_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver snapshots holding exactly repeated rows."""
    posts, comms = _tables(spark, tables_dir, "silver_posts", "silver_communities")

    def per_file(df: DataFrame, entity: str) -> DataFrame:
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        return copies.groupBy("source_file").agg(
            F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
        ).select(F.lit(entity).alias("entity"), "source_file", "n_rows", "n_distinct")

    both = per_file(posts, "posts").unionByName(per_file(comms, "communities"))
    return both.withColumn("n_repeated", F.col("n_rows") - F.col("n_distinct")).where(F.col("n_repeated") > 0)


def run_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity and silver run id: rows, files, tags, snapshot span and late rows."""
    posts, comms = _tables(spark, tables_dir, "silver_posts", "silver_communities")
    cols = ["run_id", "source", "source_file", "snapshot_hour", "processed_at"]
    both = posts.select(F.lit("posts").alias("entity"), *cols).unionByName(
        comms.select(F.lit("communities").alias("entity"), *cols)
    )
    tag = F.regexp_replace(F.col("source"), r"^(posts|communities)_", "")
    late = F.col("processed_at").try_cast("timestamp") >= F.col("snapshot_hour") + F.expr("INTERVAL 24 HOURS")
    return both.groupBy("entity", "run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("source_file").alias("n_files"),
        F.array_sort(F.collect_set(tag)).alias("tags"),
        F.min("snapshot_hour").alias("first_snapshot"),
        F.max("snapshot_hour").alias("last_snapshot"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
    )


def coverage_table(silver_rows: DataFrame, feed_config: DataFrame, entity: str) -> DataFrame:
    """Present and missing configured tags per day for one entity's silver rows."""
    prefix = f"{entity}_"
    present = with_day(silver_rows).select(
        "day", F.regexp_replace(F.col("source"), f"^{prefix}", "").alias("tag")
    ).where(F.col("source").startswith(prefix)).distinct()
    days = with_day(silver_rows).select("day").distinct()
    # The configured feeds are a small dimension (one row per feed), read as
    # an ordered list of tags.
    tags = [r["tag"] for r in feed_config.where(F.col("entity") == entity).orderBy("gold_rank").collect()]
    configured = F.array(*[F.lit(t) for t in tags]).cast("array<string>")
    have = present.groupBy("day").agg(F.collect_set("tag").alias("_have"))
    joined = days.join(have, "day", "left")
    present_tags = F.filter(configured, lambda t: F.array_contains(F.coalesce(F.col("_have"), F.array()), t))
    missing_tags = F.array_except(configured, present_tags)
    return joined.select(
        F.lit(entity).alias("entity"), "day",
        present_tags.alias("present_tags"), missing_tags.alias("missing_tags"),
        (F.size(missing_tags) == 0).alias("complete"),
    )


def feed_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity and day, which configured gold feeds have silver and whether the day is complete."""
    posts, comms, feeds = _tables(spark, tables_dir, "silver_posts", "silver_communities", "feed_config")
    return coverage_table(posts, feeds, "posts").unionByName(coverage_table(comms, feeds, "communities"))


def feed_contribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity, day and feed: gold rows that it appears in, supplied the values of, or alone found."""
    posts, comms, feeds = _tables(spark, tables_dir, "silver_posts", "silver_communities", "feed_config")
    found = []
    for entity, silver in (("posts", posts), ("communities", comms)):
        gold = gold_rows(silver, feeds, entity).select("day", F.array_distinct("sources").alias("feeds"))
        each = gold.select("day", F.size("feeds").alias("n"), F.posexplode("feeds").alias("place", "source"))
        found.append(
            each.groupBy(F.lit(entity).alias("entity"), "day", "source").agg(
                F.count(F.lit(1)).alias("gold_rows"), F.count_if(F.col("place") == 0).alias("supplied"),
                F.count_if(F.col("n") == 1).alias("exclusive"),
            )
        )
    both = found[0].unionByName(found[1])
    return both.withColumn("exclusive_share", F.col("exclusive") / F.col("gold_rows"))


def _group_stats(ranked: DataFrame, entity: str) -> DataFrame:
    """One row per gold group with its winner, rule outcome and sighting stats."""
    key = C.KEY[entity]
    rule_cols = [c for c in ("community_name", "url", "subscribers", "post_id") if c in ranked.columns]
    order = F.struct(*[F.col(c) for c in ORDER])
    extra = ["score", "num_comments"] if entity == "posts" else []
    g = ranked.groupBy("day", key).agg(
        F.min_by(F.struct(*[F.col(c) for c in dict.fromkeys(rule_cols + ["source_file"] + extra)]), order).alias("w"),
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("source_file")).alias("files"),
        F.array_sort(F.collect_set("run_id")).alias("run_ids"),
        *([F.max("score").alias("max_score"), F.max("num_comments").alias("max_comments")] if extra else []),
    )
    winner = g.select("*", *[F.col(f"w.{c}").alias(f"_r_{c}") for c in rule_cols])
    pred = satisfies_rules(entity, column=lambda name: F.col(f"_r_{name}"))
    return winner.withColumn("kept", pred)


def merge_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity and day: rows merged, unique keys, duplicates, rows out and rule drops."""
    posts, comms, feeds = _tables(spark, tables_dir, "silver_posts", "silver_communities", "feed_config")
    out = []
    for entity, silver in (("posts", posts), ("communities", comms)):
        ranked = ranked_feed_rows(silver, feeds, entity)
        groups = _group_stats(ranked, entity).groupBy("day").agg(
            F.sum("n_rows").alias("rows_in"),
            F.count(F.lit(1)).alias("unique_keys"),
            F.count_if("kept").alias("rows_out"),
        )
        tags = ranked.select("day", "gold_rank", "tag").distinct().groupBy("day").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("gold_rank", "tag"))), lambda x: x["tag"]).alias("tags_seen")
        )
        out.append(
            groups.join(tags, "day").select(
                F.lit(entity).alias("entity"), "day", "rows_in", "unique_keys",
                (F.col("rows_in") - F.col("unique_keys")).alias("duplicates_merged"),
                "rows_out", (F.col("unique_keys") - F.col("rows_out")).alias("dropped_by_rules"),
                "tags_seen",
            )
        )
    return out[0].unionByName(out[1])


def lineage_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each gold post group traced to its silver rows, bronze files and runs."""
    posts, feeds = _tables(spark, tables_dir, "silver_posts", "feed_config")
    g = _group_stats(ranked_feed_rows(posts, feeds, "posts"), "posts")
    return g.select(
        "day", "post_id", F.col("w.source_file").alias("winner_file"), "files",
        F.size("files").cast("bigint").alias("n_files"), "n_rows", "run_ids",
    )


def stale_count_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far gold's chosen counts lag the day's highest counts for the same post."""
    posts, feeds = _tables(spark, tables_dir, "silver_posts", "feed_config")
    g = _group_stats(ranked_feed_rows(posts, feeds, "posts"), "posts").where("kept")
    return g.select(
        "day", "post_id",
        F.col("w.score").alias("gold_score"), "max_score",
        (F.col("max_score") - F.col("w.score")).alias("score_gap"),
        F.col("w.num_comments").alias("gold_comments"), "max_comments",
        (F.col("max_comments") - F.col("w.num_comments")).alias("comment_gap"),
    )


def gold_post_keys(posts: DataFrame, feeds: DataFrame) -> DataFrame:
    """(day, post_id) of gold post rows after the gold rules."""
    g = _group_stats(ranked_feed_rows(posts, feeds, "posts"), "posts")
    return g.where("kept").select("day", "post_id")


def gold_daily_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts entering or leaving the gold set from one calendar day to the next."""
    posts, feeds = _tables(spark, tables_dir, "silver_posts", "feed_config")
    keys = gold_post_keys(posts, feeds).where(F.col("post_id").isNotNull())
    span = keys.agg(F.min("day"), F.max("day")).first()
    if span[0] is None:
        return keys.select("day", "post_id", F.lit("entered").alias("change")).limit(0)
    first, last = span
    shifted = keys.select(F.date_add("day", 1).alias("day"), "post_id")
    entered = keys.join(shifted, ["day", "post_id"], "left_anti").where(F.col("day") > F.lit(first))
    left = shifted.join(keys, ["day", "post_id"], "left_anti").where(F.col("day") <= F.lit(last))
    return entered.select("day", "post_id", F.lit("entered").alias("change")).unionByName(
        left.select("day", "post_id", F.lit("left").alias("change"))
    )


def snapshot_change_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post snapshots that repeat their feed's previous snapshot unchanged."""
    (posts,) = _tables(spark, tables_dir, "silver_posts")
    p = posts.withColumn("host", first_path_segment(F.col("source_file")))
    snaps = p.groupBy("source_file").agg(
        F.min("host").alias("host"), F.min("source").alias("source"),
        F.min("snapshot_hour").alias("snapshot_hour"),
        F.transform(
            F.array_sort(F.collect_set(F.struct("pos", "post_id", "score", "num_comments"))),
            lambda x: F.struct(x["post_id"], x["score"], x["num_comments"]),
        ).alias("content"),
    )
    earlier_hours = (
        Window.partitionBy("host", "source")
        .orderBy(F.unix_seconds("snapshot_hour"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    previous = F.max(F.struct("snapshot_hour", "source_file", "content")).over(earlier_hours)
    linked = snaps.withColumn("_previous", previous).select(
        "source_file", "host", "source", "snapshot_hour", "content",
        F.col("_previous.source_file").alias("previous_file"), F.col("_previous.content").alias("_prev_content"),
    )
    ids = p.where(F.col("post_id").isNotNull()).select("source_file", "post_id").distinct()
    prev_ids = ids.select(F.col("source_file").alias("previous_file"), "post_id")
    new_ids = (
        ids.join(linked.select("source_file", "previous_file"), "source_file")
        .join(prev_ids, ["previous_file", "post_id"], "left_anti")
        .groupBy("source_file").agg(F.count(F.lit(1)).alias("new_posts"))
    )
    return linked.join(new_ids, "source_file", "left").select(
        "source_file", "host", "source", "snapshot_hour", "previous_file",
        F.coalesce(~F.col("content").eqNullSafe(F.col("_prev_content")) | F.col("previous_file").isNull(),
                   F.lit(True)).alias("changed"),
        F.coalesce(F.col("new_posts"), F.lit(0)).cast("bigint").alias("new_posts"),
    )


def post_context_rows(posts: DataFrame, comms: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Each distinct post sighting with its community's state as last seen at or before that hour.

    An as-of join without a range join: post sightings are reduced to their
    distinct (community, server, hour) probes, which are interleaved with
    community sightings in one sort per (community, server); the latest
    community row at or before each probe is carried forward, and the probes
    are joined back to the posts on an equality key.
    """
    p = posts.dropDuplicates(["source_file", "pos"]).withColumn(
        "instance", first_path_segment(F.col("source_file"))
    )
    probes = p.select("community_name", "instance", F.col("snapshot_hour").alias("t")).distinct()
    state = F.struct(
        F.col("snapshot_hour").alias("community_snapshot"), "subscribers", "users_active_week"
    )
    events = comms.select(
        "community_name", "instance", F.col("snapshot_hour").alias("t"), F.lit(0).alias("kind"),
        "source_file", "pos", state.alias("state"),
    ).unionByName(
        probes.select(
            "community_name", "instance", "t", F.lit(1).alias("kind"),
            F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("int").alias("pos"),
            F.lit(None).cast(state_type(comms)).alias("state"),
        )
    )
    w = (
        Window.partitionBy("community_name", "instance")
        .orderBy("t", "kind", "source_file", "pos")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = events.withColumn("match", F.last("state", ignorenulls=True).over(w)).where(F.col("kind") == 1)
    matched = matched.select("community_name", "instance", F.col("t").alias("snapshot_hour"), "match")
    joined = p.join(matched, ["community_name", "instance", "snapshot_hour"], "left")
    return joined.select(
        "source_file", "pos", "post_id", "community_name",
        F.col("match.subscribers").alias("subscribers"),
        F.col("match.users_active_week").alias("users_active_week"),
        F.col("match.community_snapshot").alias("community_snapshot"),
        *extra,
    )


def state_type(comms: DataFrame) -> str:
    types = dict(comms.dtypes)
    return (
        f"struct<community_snapshot:{types['snapshot_hour']},subscribers:{types['subscribers']},"
        f"users_active_week:{types['users_active_week']}>"
    )


def post_community_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post sighting with its community's state on the same server at that hour."""
    posts, comms = _tables(spark, tables_dir, "silver_posts", "silver_communities")
    return post_context_rows(posts, comms)


def engagement_by_community_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post engagement by community size class (order of magnitude of subscribers)."""
    posts, comms = _tables(spark, tables_dir, "silver_posts", "silver_communities")
    rows = post_context_rows(posts, comms, ["engagement_ratio", "comment_density"])
    subs = F.col("subscribers")
    size_class = (
        F.when(subs.isNull() | (subs < 0), F.lit(-1))
        .when(subs == 0, F.lit(0))
        .otherwise(F.length(subs.cast("string")) - 1)
    )
    return rows.withColumn("size_class", size_class.cast("int")).groupBy("size_class").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.when(valid_post_id(), F.col("post_id"))).alias("distinct_posts"),
        F.avg("engagement_ratio").alias("avg_engagement_ratio"),
        F.avg("comment_density").alias("avg_comment_density"),
    )


def schema_report(df: DataFrame, entity: str) -> list[tuple]:
    """Compare a silver table's schema with the contract (schema metadata only)."""
    expected = C.SILVER[entity]
    required = set(C.REQUIRED[entity])
    found = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = []
    for name, typ in expected:
        got = found.get(name)
        status = "missing" if got is None else ("ok" if got == typ else "wrong_type")
        rows.append((entity, name, typ, got, name in required, status))
    names = {n for n, _ in expected}
    for name, got in found.items():
        if name not in names:
            rows.append((entity, name, None, got, name in required, "extra"))
    return rows


def silver_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver tables checked against the silver contract, column by column."""
    posts, comms = _tables(spark, tables_dir, "silver_posts", "silver_communities")
    rows = schema_report(posts, "posts") + schema_report(comms, "communities")
    schema = "entity string, column_name string, expected_type string, found_type string, required boolean, status string"
    return spark.createDataFrame(rows, schema)


# DuckDB statements of the queries above, used to test them.
_DAY = "CAST(snapshot_hour AT TIME ZONE 'UTC' AS DATE)"
_VALID = "post_id IS NOT NULL AND post_id <> 0"
_NONBLANK = (
    "'[^\\x{0009}-\\x{000D}\\x{0020}\\x{0085}\\x{00A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]'"
)

FEED_OVERLAP_SQL = f"""
WITH k AS (
  SELECT 'posts' AS entity, {_DAY} AS day, CAST(post_id AS VARCHAR) AS key, source FROM silver_posts WHERE {_VALID}
  UNION ALL
  SELECT 'communities', {_DAY}, community_name, source FROM silver_communities
), per AS (SELECT entity, day, key, CAST(count(DISTINCT source) AS INTEGER) AS n_feeds FROM k GROUP BY 1, 2, 3),
g AS (SELECT entity, day, n_feeds, count(*) AS n_keys FROM per GROUP BY 1, 2, 3)
SELECT entity, day, n_feeds, n_keys, n_keys / sum(n_keys) OVER (PARTITION BY entity, day) AS share FROM g
"""

VOLUME_ANOMALIES_SQL = """
WITH s AS (
  SELECT source_file, min(source) AS source, min(snapshot_hour) AS snapshot_hour, count(*) AS n_rows
  FROM (SELECT source_file, source, snapshot_hour FROM silver_posts
        UNION ALL SELECT source_file, source, snapshot_hour FROM silver_communities) GROUP BY 1
), m AS (SELECT source, quantile_disc(n_rows, 0.5) AS feed_median FROM s GROUP BY 1)
SELECT source_file, s.source, snapshot_hour, n_rows, feed_median,
  n_rows < 0.5 * feed_median OR n_rows > 2 * feed_median AS anomalous
FROM s JOIN m USING (source)
"""

REPEATED_SILVER_ROWS_SQL = """
WITH p AS (
  SELECT 'posts' AS entity, source_file, count(*) AS n_rows, count(DISTINCT silver_posts) AS n_distinct
  FROM silver_posts GROUP BY 2
), c AS (
  SELECT 'communities' AS entity, source_file, count(*) AS n_rows, count(DISTINCT silver_communities) AS n_distinct
  FROM silver_communities GROUP BY 2
)
SELECT entity, source_file, n_rows, n_distinct, n_rows - n_distinct AS n_repeated
FROM (SELECT * FROM p UNION ALL SELECT * FROM c) WHERE n_rows > n_distinct
"""

RUN_LOOKUP_SQL = """
WITH b AS (
  SELECT 'posts' AS entity, run_id, source, source_file, snapshot_hour, processed_at FROM silver_posts
  UNION ALL
  SELECT 'communities', run_id, source, source_file, snapshot_hour, processed_at FROM silver_communities
)
SELECT entity, run_id, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
  list_sort(list(DISTINCT regexp_replace(source, '^(posts|communities)_', ''))) AS tags,
  min(snapshot_hour) AS first_snapshot, max(snapshot_hour) AS last_snapshot,
  count(*) FILTER (WHERE TRY_CAST(processed_at AS TIMESTAMPTZ) >= snapshot_hour + INTERVAL 24 HOUR) AS late_rows
FROM b GROUP BY 1, 2
"""

_RANKED_POSTS = f"""
  SELECT s.*, f.gold_rank, {_DAY} AS day
  FROM silver_posts s JOIN feed_config f ON f.entity = 'posts' AND s.source = 'posts_' || f.tag
"""

_POST_GROUPS = f"""
  SELECT day, post_id, count(*) AS n_rows,
    first(struct_pack(community_name, url, source_file, score, num_comments)
          ORDER BY gold_rank, snapshot_hour, source_file, pos) AS w,
    max(score) AS max_score, max(num_comments) AS max_comments,
    list_sort(list(DISTINCT source_file)) AS files, list_sort(list(DISTINCT run_id)) AS run_ids
  FROM ({_RANKED_POSTS}) GROUP BY 1, 2
"""

_KEPT = f"regexp_matches(w.community_name, {_NONBLANK}) AND w.url IS NOT NULL AND w.url <> ''"

LINEAGE_TRACE_SQL = f"""
SELECT day, post_id, w.source_file AS winner_file, files, CAST(len(files) AS BIGINT) AS n_files, n_rows, run_ids
FROM ({_POST_GROUPS})
"""

STALE_COUNT_GAP_SQL = f"""
SELECT day, post_id, w.score AS gold_score, max_score, max_score - w.score AS score_gap,
  w.num_comments AS gold_comments, max_comments, max_comments - w.num_comments AS comment_gap
FROM ({_POST_GROUPS}) WHERE {_KEPT}
"""

GOLD_DAILY_DIFF_SQL = f"""
WITH k AS (SELECT day, post_id FROM ({_POST_GROUPS}) WHERE {_KEPT} AND post_id IS NOT NULL),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM k),
entered AS (
  SELECT k.day, k.post_id, 'entered' AS change FROM k, span
  WHERE k.day > span.lo AND NOT EXISTS (SELECT 1 FROM k p WHERE p.post_id = k.post_id AND p.day = k.day - INTERVAL 1 DAY)
),
gone AS (
  SELECT CAST(k.day + INTERVAL 1 DAY AS DATE) AS day, k.post_id, 'left' AS change FROM k, span
  WHERE k.day + INTERVAL 1 DAY <= span.hi
    AND NOT EXISTS (SELECT 1 FROM k n WHERE n.post_id = k.post_id AND n.day = k.day + INTERVAL 1 DAY)
)
SELECT * FROM entered UNION ALL SELECT * FROM gone
"""

MERGE_ACCOUNTING_SQL = f"""
WITH r AS (
  SELECT 'posts' AS entity, {_DAY} AS day, CAST(post_id AS VARCHAR) AS key, post_id IS NULL AS null_key,
    f.gold_rank, f.tag, s.snapshot_hour, s.source_file, s.pos, s.community_name, s.url, 0 AS subscribers
  FROM silver_posts s JOIN feed_config f ON f.entity = 'posts' AND s.source = 'posts_' || f.tag
  UNION ALL
  SELECT 'communities', {_DAY}, community_name, false, f.gold_rank, f.tag, s.snapshot_hour, s.source_file, s.pos,
    s.community_name, s.url, s.subscribers
  FROM silver_communities s JOIN feed_config f ON f.entity = 'communities' AND s.source = 'communities_' || f.tag
), g AS (
  SELECT entity, day, key, count(*) AS n,
    first(struct_pack(community_name, url, subscribers) ORDER BY gold_rank, snapshot_hour, source_file, pos) AS w
  FROM r GROUP BY 1, 2, 3
), t AS (
  SELECT entity, day, list(tag ORDER BY gold_rank) AS tags_seen
  FROM (SELECT DISTINCT entity, day, tag, gold_rank FROM r) GROUP BY 1, 2
)
SELECT g.entity, g.day, CAST(sum(n) AS BIGINT) AS rows_in, count(*) AS unique_keys,
  CAST(sum(n) AS BIGINT) - count(*) AS duplicates_merged,
  count(*) FILTER (WHERE {_KEPT} AND w.subscribers >= 0) AS rows_out,
  count(*) - count(*) FILTER (WHERE {_KEPT} AND w.subscribers >= 0) AS dropped_by_rules,
  any_value(t.tags_seen) AS tags_seen
FROM g JOIN t ON t.entity = g.entity AND t.day = g.day GROUP BY 1, 2
"""

FEED_COVERAGE_SQL = f"""
WITH present AS (
  SELECT DISTINCT 'posts' AS entity, {_DAY} AS day, source FROM silver_posts
  UNION SELECT DISTINCT 'communities', {_DAY}, source FROM silver_communities
), days AS (SELECT DISTINCT entity, day FROM present),
cfg AS (SELECT entity, tag, gold_rank FROM feed_config),
grid AS (
  SELECT d.entity, d.day, c.tag, c.gold_rank,
    EXISTS (SELECT 1 FROM present p WHERE p.entity = d.entity AND p.day = d.day AND p.source = d.entity || '_' || c.tag) AS here
  FROM days d JOIN cfg c ON c.entity = d.entity
)
SELECT entity, day,
  coalesce(list(tag ORDER BY gold_rank) FILTER (WHERE here), []) AS present_tags,
  coalesce(list(tag ORDER BY gold_rank) FILTER (WHERE NOT here), []) AS missing_tags,
  count(*) FILTER (WHERE NOT here) = 0 AS complete
FROM grid GROUP BY 1, 2
"""

SNAPSHOT_CHANGE_DETECTION_SQL = """
WITH s AS (
  SELECT source_file, split_part(source_file, '/', 1) AS host, min(source) AS source,
    min(snapshot_hour) AS snapshot_hour
  FROM silver_posts GROUP BY 1
), c AS (
  SELECT source_file, list(struct_pack(post_id, score, num_comments) ORDER BY pos, post_id, score, num_comments) AS content
  FROM (SELECT DISTINCT source_file, pos, post_id, score, num_comments FROM silver_posts) GROUP BY 1
), h AS (
  SELECT host, source, snapshot_hour,
    lag(max(source_file)) OVER (PARTITION BY host, source ORDER BY snapshot_hour) AS prev_file
  FROM s GROUP BY host, source, snapshot_hour
), l AS (
  SELECT s.*, c.content, h.prev_file, p.content AS prev_content
  FROM s JOIN c USING (source_file) JOIN h USING (host, source, snapshot_hour)
  LEFT JOIN c p ON p.source_file = h.prev_file
), ids AS (SELECT DISTINCT source_file, post_id FROM silver_posts WHERE post_id IS NOT NULL),
n AS (
  SELECT l.source_file, count(i.post_id) AS new_posts FROM l JOIN ids i ON i.source_file = l.source_file
  WHERE NOT EXISTS (SELECT 1 FROM ids j WHERE j.source_file = l.prev_file AND j.post_id = i.post_id)
  GROUP BY 1
)
SELECT l.source_file, host, source, snapshot_hour, prev_file AS previous_file,
  prev_file IS NULL OR content IS DISTINCT FROM prev_content AS changed, coalesce(n.new_posts, 0) AS new_posts
FROM l LEFT JOIN n USING (source_file)
"""

_POST_CONTEXT = """
  WITH p AS (
    SELECT DISTINCT source_file, pos, post_id, community_name, snapshot_hour, engagement_ratio, comment_density,
      split_part(source_file, '/', 1) AS host
    FROM silver_posts
  ), m AS (
    SELECT p.source_file, p.pos,
      arg_max(struct_pack(subscribers := c.subscribers, uaw := c.users_active_week, t := c.snapshot_hour),
              (c.snapshot_hour, c.source_file, c.pos)) AS w
    FROM p JOIN silver_communities c
      ON c.community_name = p.community_name AND c.instance = p.host AND c.snapshot_hour <= p.snapshot_hour
    GROUP BY 1, 2
  )
  SELECT p.*, m.w.subscribers AS subscribers, m.w.uaw AS users_active_week, m.w.t AS community_snapshot
  FROM p LEFT JOIN m USING (source_file, pos)
"""

POST_COMMUNITY_CONTEXT_SQL = f"""
SELECT source_file, pos, post_id, community_name, subscribers, users_active_week, community_snapshot
FROM ({_POST_CONTEXT})
"""

ENGAGEMENT_BY_COMMUNITY_SIZE_SQL = f"""
SELECT CAST(CASE WHEN subscribers IS NULL OR subscribers < 0 THEN -1 WHEN subscribers = 0 THEN 0
            ELSE length(CAST(subscribers AS VARCHAR)) - 1 END AS INTEGER) AS size_class,
  count(*) AS n_rows, count(DISTINCT CASE WHEN {_VALID} THEN post_id END) AS distinct_posts,
  avg(engagement_ratio) AS avg_engagement_ratio, avg(comment_density) AS avg_comment_density
FROM ({_POST_CONTEXT}) GROUP BY 1
"""


# DuckDB statement of the schema check: the expected silver columns are listed
# in contract order, the found ones come from the catalog of the two tables.
SILVER_SCHEMA_CHECK_SQL = """
WITH expected(entity, column_name, expected_type, ord, required) AS (VALUES
    ('posts', 'post_id', 'bigint', 0, true),
    ('posts', 'title', 'string', 1, true),
    ('posts', 'body', 'string', 2, true),
    ('posts', 'url', 'string', 3, true),
    ('posts', 'community_id', 'bigint', 4, true),
    ('posts', 'community_name', 'string', 5, true),
    ('posts', 'creator_id', 'bigint', 6, true),
    ('posts', 'published_date', 'string', 7, false),
    ('posts', 'score', 'bigint', 8, true),
    ('posts', 'num_comments', 'bigint', 9, true),
    ('posts', 'upvotes', 'bigint', 10, false),
    ('posts', 'downvotes', 'bigint', 11, false),
    ('posts', 'creator_name', 'string', 12, false),
    ('posts', 'is_nsfw', 'boolean', 13, false),
    ('posts', 'featured_community', 'boolean', 14, false),
    ('posts', 'featured_local', 'boolean', 15, false),
    ('posts', 'source', 'string', 16, false),
    ('posts', 'created_date', 'string', 17, true),
    ('posts', 'processed_at', 'string', 18, true),
    ('posts', 'engagement_ratio', 'double', 19, false),
    ('posts', 'comment_density', 'double', 20, false),
    ('posts', 'content_type', 'string', 21, false),
    ('posts', 'body_length', 'bigint', 22, false),
    ('posts', 'age_hours', 'double', 23, false),
    ('posts', 'source_file', 'string', 24, false),
    ('posts', 'run_id', 'string', 25, false),
    ('communities', 'community_name', 'string', 0, true),
    ('communities', 'title', 'string', 1, true),
    ('communities', 'description', 'string', 2, true),
    ('communities', 'subscribers', 'bigint', 3, true),
    ('communities', 'is_nsfw', 'boolean', 4, true),
    ('communities', 'url', 'string', 5, true),
    ('communities', 'published_date', 'string', 6, false),
    ('communities', 'instance', 'string', 7, false),
    ('communities', 'posts_count', 'bigint', 8, false),
    ('communities', 'comments_count', 'bigint', 9, false),
    ('communities', 'users_active_week', 'bigint', 10, false),
    ('communities', 'icon', 'string', 11, false),
    ('communities', 'banner', 'string', 12, false),
    ('communities', 'source', 'string', 13, false),
    ('communities', 'created_date', 'string', 14, true),
    ('communities', 'processed_at', 'string', 15, true),
    ('communities', 'description_length', 'bigint', 16, false),
    ('communities', 'is_active_community', 'boolean', 17, false),
    ('communities', 'age_hours', 'double', 18, false),
    ('communities', 'source_file', 'string', 19, false),
    ('communities', 'run_id', 'string', 20, false)
), found AS (
  SELECT CASE table_name WHEN 'silver_posts' THEN 'posts' ELSE 'communities' END AS entity, column_name,
    CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(data_type) END AS found_type
  FROM information_schema.columns WHERE table_name IN ('silver_posts', 'silver_communities')
)
SELECT coalesce(e.entity, f.entity) AS entity, coalesce(e.column_name, f.column_name) AS column_name,
  e.expected_type, f.found_type, coalesce(e.required, false) AS required,
  CASE WHEN e.column_name IS NULL THEN 'extra' WHEN f.column_name IS NULL THEN 'missing'
       WHEN e.expected_type = f.found_type THEN 'ok' ELSE 'wrong_type' END AS status
FROM expected e FULL OUTER JOIN found f ON e.entity = f.entity AND e.column_name = f.column_name
"""

# What each feed adds to the gold rows of both entities.
FEED_CONTRIBUTION_SQL = f"""
WITH gold AS (
  SELECT 'posts' AS entity, day, sources FROM ({GOLD_POSTS_SQL})
  UNION ALL SELECT 'communities', day, sources FROM ({GOLD_COMMUNITIES_SQL})
), each AS (
  SELECT entity, day, sources, unnest(list_distinct(sources)) AS source FROM gold
)
SELECT entity, day, source, count(*) AS gold_rows, count_if(sources[1] = source) AS supplied,
  count_if(len(list_distinct(sources)) = 1) AS exclusive, exclusive / gold_rows AS exclusive_share
FROM each GROUP BY entity, day, source
"""
