"""Analyses of post silver: per-post histories, per-feed profiles, rankings.

Every query takes the folder of tables and returns a lazy DataFrame. Keys
with a hot value (the id-less post 0, a very large community) are either
excluded by the query's own definition or aggregated with map-side partial
aggregation before any exchange, so no single task collects a hot group's
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlake.functions import enrich as E
from forumlake.functions.text import code_points, first_path_segment
from forumlake.functions.time import exact_hours, parse_iso, utc_date_text, week_start, whole_hours
from forumlake.operators.ordered import (
    SIGHTING_ORDER,
    first_by,
    last_by,
    lower_median,
    valid_post_id,
    with_day,
)
from forumlake.session import new_work_dir, prepare, read_table
from forumlake.sources import lake


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "silver_posts")


def latest_post_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's latest observed state per UTC day (a null id is its own group)."""
    order = ["snapshot_hour", "processed_at", "source_file", "pos"]
    vals = ["snapshot_hour", "score", "num_comments", "upvotes", "downvotes", "source", "source_file"]
    g = with_day(_posts(spark, tables_dir)).groupBy("day", "post_id").agg(
        last_by(vals, order, "w"), F.count(F.lit(1)).alias("n_rows")
    )
    return g.select("day", "post_id", *[F.col(f"w.{v}").alias(v) for v in vals], "n_rows")


def feed_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot: parsed posts, and the age of its newest and median post at fetch time."""
    p = _posts(spark, tables_dir)
    age = exact_hours(parse_iso(F.col("published_date")), F.col("snapshot_hour"))
    p = p.withColumn("age", age)
    snaps = p.groupBy("source_file").agg(
        F.min("source").alias("source"),
        F.min("snapshot_hour").alias("snapshot_hour"),
        F.count("age").alias("n_parsed"),
        F.min("age").alias("newest_age_hours"),
    )
    med = lower_median(p.where(F.col("age").isNotNull()), ["source_file"], "age", "median_age_hours")
    return snaps.join(med, "source_file", "left").select(
        "source_file", "source", "snapshot_hour", "n_parsed", "newest_age_hours", "median_age_hours"
    )


def rank_position_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score, comments and image share by listing position in each feed."""
    return _posts(spark, tables_dir).groupBy("source", "pos").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("score").alias("avg_score"),
        F.avg("num_comments").alias("avg_comments"),
        F.avg(F.when(F.col("content_type") == "image", 1.0).otherwise(0.0)).alias("image_share"),
    )


def crosspost_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links used by two or more distinct posts, with the posts and communities."""
    p = _posts(spark, tables_dir).where(
        valid_post_id() & F.col("url").isNotNull() & (F.col("url") != "")
    )
    pairs = p.select("url", "post_id", "community_name").distinct()
    g = pairs.groupBy("url").agg(
        F.array_sort(F.collect_set("post_id")).alias("post_ids"),
        F.array_sort(F.collect_set("community_name")).alias("communities"),
    )
    return g.select("url", F.size("post_ids").cast("bigint").alias("n_posts"), "post_ids", "communities").where(
        F.col("n_posts") >= 2
    )


def community_weekly_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day distinct posts, sightings and active days per community.

    Distinct posts over a sliding window are computed by fanning each
    (community, day, post) triple out to the seven days whose window holds it,
    so a large community spreads over many (community, day) groups instead of
    holding sets of posts in one window partition.
    """
    p = with_day(_posts(spark, tables_dir))
    daily = p.groupBy("community_name", "day").agg(F.count(F.lit(1)).alias("sightings"))
    w = Window.partitionBy("community_name").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    rolling = daily.select(
        "community_name",
        "day",
        F.sum("sightings").over(w).alias("sightings_7d"),
        F.count(F.lit(1)).over(w).alias("active_days_7d"),
    )
    triples = p.where(valid_post_id()).select("community_name", "day", "post_id").distinct()
    fanned = triples.select(
        "community_name",
        F.explode(F.sequence(F.col("day"), F.date_add("day", 6))).alias("day"),
        "post_id",
    )
    posts7 = fanned.groupBy("community_name", "day").agg(F.count_distinct("post_id").alias("posts_7d"))
    return rolling.join(posts7, ["community_name", "day"], "left").select(
        "community_name",
        "day",
        F.coalesce(F.col("posts_7d"), F.lit(0)).cast("bigint").alias("posts_7d"),
        F.col("sightings_7d").cast("bigint"),
        F.col("active_days_7d").cast("bigint"),
    )


def hourly_publication_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts by UTC weekday (1 = Monday) and hour of publication, each post once."""
    p = _posts(spark, tables_dir).where(valid_post_id())
    first = p.groupBy("post_id").agg(first_by(["published_date"], SIGHTING_ORDER, "w"))
    ts = parse_iso(F.col("w.published_date"))
    return (
        first.select((F.weekday(ts) + 1).alias("weekday"), F.hour(ts).alias("hour"))
        .where(F.col("weekday").isNotNull())
        .groupBy("weekday", "hour")
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )


def instance_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per polled server and UTC day: snapshots, rows, distinct posts and communities."""
    prepare(spark)
    posts = read_table(spark, tables_dir, "silver_posts")
    comms = read_table(spark, tables_dir, "silver_communities")
    both = posts.select(
        F.lit(True).alias("is_post"), "source_file", "snapshot_hour",
        F.when(valid_post_id(), F.col("post_id")).alias("post_id"),
        F.lit(None).cast("string").alias("community_name"),
    ).unionByName(
        comms.select(
            F.lit(False).alias("is_post"), "source_file", "snapshot_hour",
            F.lit(None).cast("bigint").alias("post_id"), "community_name",
        )
    )
    both = with_day(both).withColumn("host", first_path_segment(F.col("source_file")))
    isp = F.col("is_post")
    return both.groupBy("host", "day").agg(
        F.count_distinct(F.when(isp, F.col("source_file"))).alias("post_snapshots"),
        F.count_distinct(F.when(~isp, F.col("source_file"))).alias("community_snapshots"),
        F.count_if(isp).alias("post_rows"),
        F.count_if(~isp).alias("community_rows"),
        F.count_distinct("post_id").alias("distinct_posts"),
        F.count_distinct("community_name").alias("distinct_communities"),
    )


def rising_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts that climbed ten or more places between consecutive hot snapshots of a server."""
    hot = _posts(spark, tables_dir).where(F.col("source") == "posts_hot")
    hot = hot.withColumn("host", first_path_segment(F.col("source_file")))
    snaps = hot.select("host", "source_file", "snapshot_hour").distinct()
    w = Window.partitionBy("host").orderBy("snapshot_hour", "source_file")
    links = snaps.select("source_file", F.lag("source_file").over(w).alias("previous_file")).where(
        F.col("previous_file").isNotNull()
    )
    positions = hot.where(valid_post_id()).groupBy("source_file", "post_id").agg(F.min("pos").alias("position"))
    prev = positions.select(
        F.col("source_file").alias("previous_file"), "post_id", F.col("position").alias("previous_position")
    )
    return (
        positions.join(links, "source_file")
        .join(prev, ["previous_file", "post_id"])
        .withColumn("climb", F.col("previous_position") - F.col("position"))
        .where(F.col("climb") >= 10)
        .select("source_file", "previous_file", "post_id", "position", "previous_position", "climb")
    )


def community_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per community and day: sightings, distinct posts, feeds, best position and daily change."""
    p = with_day(_posts(spark, tables_dir))
    daily = p.groupBy("community_name", "day").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.count_distinct(F.when(valid_post_id(), F.col("post_id"))).alias("distinct_posts"),
        F.count_distinct("source").alias("feeds"),
        F.min("pos").alias("best_pos"),
    )
    prev = daily.select(
        "community_name", F.date_add("day", 1).alias("day"), F.col("distinct_posts").alias("_prev")
    )
    return daily.join(prev, ["community_name", "day"], "left").select(
        "community_name", "day", "sightings", "distinct_posts", "feeds", "best_pos",
        (F.col("distinct_posts") - F.coalesce(F.col("_prev"), F.lit(0))).alias("change_vs_prev_day"),
    )


# Terms are runs of Unicode letters and digits in the lower-cased title.
TERM_SPLIT = r"[^\p{L}\p{N}]+"


def trending_terms_weekly(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The top title terms of each week by distinct posts (terms of 3+ code points)."""
    p = _posts(spark, tables_dir).where(valid_post_id())
    terms = p.select(
        week_start(F.to_date("snapshot_hour")).alias("week_start"),
        "post_id",
        F.explode(F.split(F.lower(F.col("title")), TERM_SPLIT)).alias("term"),
    ).where(F.length("term") >= 3)
    counts = terms.distinct().groupBy("week_start", "term").agg(F.count(F.lit(1)).alias("n_posts"))
    w = Window.partitionBy("week_start").orderBy(F.col("n_posts").desc(), F.col("term"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("week_start", "rank", "term", "n_posts")
    )


def feed_pair_jaccard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, Jaccard similarity of the post sets of every pair of post feeds.

    Pairs come from a join on (day, post): a post lies in at most one set per
    feed, so the fan-out per post is bounded by the number of feeds.
    """
    p = with_day(_posts(spark, tables_dir)).where(valid_post_id())
    sets = p.select("day", "source", "post_id").distinct()
    sizes = sets.groupBy("day", "source").agg(F.count(F.lit(1)).alias("n"))
    a = sets.select("day", "post_id", F.col("source").alias("source_a"))
    b = sets.select("day", "post_id", F.col("source").alias("source_b"))
    both = (
        a.join(b, ["day", "post_id"]).where(F.col("source_a") < F.col("source_b"))
        .groupBy("day", "source_a", "source_b").agg(F.count(F.lit(1)).alias("n_both"))
    )
    sa = sizes.select("day", F.col("source").alias("source_a"), F.col("n").alias("n_a"))
    sb = sizes.select("day", F.col("source").alias("source_b"), F.col("n").alias("n_b"))
    pairs = sa.join(sb, "day").where(F.col("source_a") < F.col("source_b"))
    return (
        pairs.join(both, ["day", "source_a", "source_b"], "left")
        .withColumn("n_both", F.coalesce(F.col("n_both"), F.lit(0)).cast("bigint"))
        .withColumn("n_either", (F.col("n_a") + F.col("n_b") - F.col("n_both")).cast("bigint"))
        .select("day", "source_a", "source_b", "n_both", "n_either",
                (F.col("n_both") / F.col("n_either")).alias("jaccard"))
    )


def top_posts_daily(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ten highest-scoring posts seen each day."""
    p = with_day(_posts(spark, tables_dir)).where(valid_post_id())
    per = p.groupBy("day", "post_id").agg(
        F.max("score").alias("max_score"),
        F.count_distinct("source").alias("n_feeds"),
        F.min_by(
            F.col("community_name"),
            F.struct(-F.col("score"), F.col("snapshot_hour"), F.col("source_file"), F.col("pos")),
        ).alias("community_name"),
    )
    w = Window.partitionBy("day").orderBy(F.col("max_score").desc(), F.col("post_id"))
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("day", "rank", "post_id", "max_score", "n_feeds", "community_name")
    )


def post_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's visible life: first and last sighting, feeds, peaks and days seen."""
    p = _posts(spark, tables_dir).where(valid_post_id())
    g = p.groupBy("post_id").agg(
        F.min("snapshot_hour").alias("first_seen"),
        F.max("snapshot_hour").alias("last_seen"),
        F.count_distinct("source_file").alias("n_snapshots"),
        F.array_sort(F.collect_set("source")).alias("feeds"),
        F.max("score").alias("max_score"),
        F.max("num_comments").alias("max_comments"),
        F.count_distinct(F.to_date("snapshot_hour")).alias("days_seen"),
    )
    return g.select(
        "post_id", "first_seen", "last_seen",
        whole_hours(F.col("first_seen"), F.col("last_seen")).alias("hours_visible"),
        "n_snapshots", "feeds", "max_score", "max_comments", "days_seen",
    )


def time_to_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from publication to a post's first appearance in a hot feed."""
    hot = _posts(spark, tables_dir).where(valid_post_id() & (F.col("source") == "posts_hot"))
    g = hot.groupBy("post_id").agg(first_by(["snapshot_hour", "published_date"], SIGHTING_ORDER, "w"))
    published = parse_iso(F.col("w.published_date"))
    return g.select(
        "post_id",
        F.col("w.snapshot_hour").alias("first_hot"),
        published.alias("published"),
        whole_hours(published, F.col("w.snapshot_hour")).alias("hours_to_hot"),
    )


def score_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score growth per hour between consecutive hours in which a post was seen."""
    p = _posts(spark, tables_dir).where(valid_post_id())
    hourly = p.groupBy("post_id", "snapshot_hour").agg(F.max("score").alias("score"))
    w = Window.partitionBy("post_id").orderBy("snapshot_hour")
    s = hourly.select(
        "post_id", "snapshot_hour", "score",
        F.lag("snapshot_hour").over(w).alias("prev_hour"),
        F.lag("score").over(w).alias("prev_score"),
    ).where(F.col("prev_hour").isNotNull())
    return s.select(
        "post_id", "snapshot_hour", "prev_hour", "score", "prev_score",
        ((F.col("score") - F.col("prev_score")) / exact_hours(F.col("prev_hour"), F.col("snapshot_hour")))
        .alias("score_per_hour"),
    )


def creator_leaderboard(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The creators whose posts gathered the most score, each post at its peak."""
    p = _posts(spark, tables_dir).where(valid_post_id())
    peak = p.groupBy("post_id").agg(
        F.max("score").alias("peak"),
        F.min_by(
            F.struct("creator_id", "community_name"),
            F.struct(-F.col("score"), F.col("snapshot_hour"), F.col("source_file"), F.col("pos")),
        ).alias("w"),
    )
    per = peak.groupBy(F.col("w.creator_id").alias("creator_id")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum("peak").alias("total_peak_score"),
        F.count_distinct("w.community_name").alias("n_communities"),
    )
    best = per.orderBy(F.col("total_peak_score").desc(), F.col("creator_id")).limit(top)
    w = Window.orderBy(F.col("total_peak_score").desc(), F.col("creator_id"))
    return best.select(
        F.row_number().over(w).alias("rank"), "creator_id", "n_posts", "total_peak_score", "n_communities"
    )


def content_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's daily sightings split into text, image and link posts."""
    p = with_day(_posts(spark, tables_dir))
    g = p.groupBy("day", "source", "content_type").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("day", "source")
    return g.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(w))


def idless_posts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, rows without a usable post id (folded into key 0 or null by gold)."""
    p = with_day(_posts(spark, tables_dir))
    g = p.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("post_id") == 0).alias("zero_id_rows"),
        F.count_if(F.col("post_id").isNull()).alias("null_id_rows"),
        F.count_distinct(F.when(F.col("post_id") == 0, F.col("title"))).alias("zero_id_titles"),
    )
    return g.select(
        "day", "n_rows", "zero_id_rows", "null_id_rows",
        ((F.col("zero_id_rows") + F.col("null_id_rows")) / F.col("n_rows")).alias("idless_share"),
        "zero_id_titles",
    )


def nsfw_share_by_community(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per community, the share of its distinct posts flagged not safe for work."""
    p = _posts(spark, tables_dir).where(valid_post_id())
    per_post = p.groupBy("community_name", "post_id").agg(F.bool_or("is_nsfw").alias("nsfw"))
    g = per_post.groupBy("community_name").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_if("nsfw").alias("nsfw_posts")
    )
    return g.withColumn("share", F.col("nsfw_posts") / F.col("n_posts"))


def post_current_state_table(rows: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Upsert post sightings into a current-state table keyed by ``post_id``.

    The state keeps the latest sighting's order key and the set of days seen,
    so folding days in any order, or a day twice, yields the same table.
    """
    order = ["snapshot_hour", "processed_at", "source_file", "pos"]
    vals = ["title", "score", "num_comments", "community_name"]
    batch = (
        rows.where(valid_post_id())
        .groupBy("post_id")
        .agg(
            F.min("snapshot_hour").alias("first_seen"),
            F.max_by(F.struct(*[F.col(c) for c in order + vals]), F.struct(*[F.col(c) for c in order])).alias("last"),
            F.collect_set(F.to_date("snapshot_hour")).alias("seen_days"),
        )
    )
    if state is not None:
        batch = state.select("post_id", "first_seen", "last", "seen_days").unionByName(batch)
    last_order = F.struct(*[F.col(f"last.{c}") for c in order])
    return batch.groupBy("post_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max_by(F.col("last"), last_order).alias("last"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen_days")))).alias("seen_days"),
    )


def current_state_view(state: DataFrame) -> DataFrame:
    return state.select(
        "post_id", "first_seen",
        F.col("last.snapshot_hour").alias("last_seen"),
        F.size("seen_days").cast("bigint").alias("days_seen"),
        F.col("last.title").alias("title"),
        F.col("last.score").alias("score"),
        F.col("last.num_comments").alias("num_comments"),
        F.col("last.community_name").alias("community_name"),
    )


# Post ids that share a part of the current-state table. Servers number posts as
# they come, so a day's posts fall into the latest parts.
STATE_ID_RANGE = 1 << 20


def upsert_current_state(rows: DataFrame, table_root: str, id_range: int = STATE_ID_RANGE) -> None:
    """Upsert a batch of post sightings into the current-state table at ``table_root``.

    Only the ranges of post ids that the batch touches are read, merged and
    rewritten. Replaying a batch changes nothing.
    """
    spark = rows.sparkSession
    part = F.floor(F.col("post_id") / id_range).cast("bigint")
    batch = post_current_state_table(rows).withColumn("id_range", part).checkpoint()
    touched = [r[0] for r in batch.select("id_range").distinct().collect()]
    if not touched:
        return
    existing = lake.read_if_written(spark, table_root, batch.schema).where(F.col("id_range").isin(touched))
    merged = post_current_state_table(rows.limit(0), existing.unionByName(batch).drop("id_range"))
    # The existing rows are read from the parts that they will replace.
    lake.write_partitions(merged.withColumn("id_range", part).checkpoint(), table_root, ["id_range"])


def read_current_state(spark: SparkSession, table_root: str) -> DataFrame:
    return current_state_view(spark.read.parquet(table_root).drop("id_range"))


def post_current_state(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """One row per post with its latest sighting, from a stored table upserted month by month."""
    rows = _posts(spark, tables_dir)
    root = table_root or new_work_dir(spark, "post-state") + "/posts"
    month = F.trunc("snapshot_hour", "month")
    months = sorted(rows.where(valid_post_id()).select(month).distinct().collect())
    for (own,) in months:
        upsert_current_state(rows.where(month == F.lit(own)), root)
    return read_current_state(spark, root) if months else current_state_view(post_current_state_table(rows))


def post_engagement_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post enrichment columns recomputed from base columns, one row per sighting."""
    p = _posts(spark, tables_dir).select("source_file", "pos", "upvotes", "downvotes", "num_comments",
                                         "score", "url", "body")
    return p.select(
        "source_file", "pos",
        E.engagement_ratio(F.col("upvotes"), F.col("downvotes")).alias("engagement_ratio"),
        E.comment_density(F.col("num_comments"), F.col("score")).alias("comment_density"),
        E.content_type(F.col("url")).alias("content_type"),
        E.body_length(F.col("body")).alias("body_length"),
    ).dropDuplicates(["source_file", "pos"])


def derived_columns() -> dict[str, Column]:
    """What each derived column of a silver post row must hold, from the row's other columns."""
    published = parse_iso(F.col("published_date"))
    processed = F.col("processed_at").try_cast("timestamp")
    return {
        "engagement_ratio": E.engagement_ratio(F.col("upvotes"), F.col("downvotes")),
        "comment_density": E.comment_density(F.col("num_comments"), F.col("score")),
        "content_type": E.content_type(F.col("url")),
        "body_length": code_points(F.col("body")).cast("bigint"),
        "created_date": utc_date_text(published),
        "age_hours": whole_hours(published, processed).cast("double"),
        "source": F.concat(F.lit("posts_"), F.split_part(F.col("source_file"), F.lit("/"), F.lit(3))),
    }


def same_value(name: str, stored: Column, expected: Column) -> Column:
    """Whether a stored derived column is right; ratios and ages may differ by rounding."""
    if name not in ("engagement_ratio", "comment_density", "age_hours"):
        return stored.eqNullSafe(expected)
    close = F.abs(stored - expected) <= F.lit(1e-9) * F.greatest(F.abs(stored), F.abs(expected))
    return (stored.isNull() & expected.isNull()) | F.coalesce(close | (stored == expected), F.lit(False))


def silver_consistency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver post rows whose stored derived columns disagree with their base columns."""
    p = _posts(spark, tables_dir)
    diffs = []
    for name, expected in derived_columns().items():
        stored = F.col(name)
        found = F.struct(F.lit(name).alias("column_name"), stored.cast("string").alias("stored"),
                         expected.cast("string").alias("expected"))
        diffs.append(F.when(~same_value(name, stored, expected), found))
    # One scan: every row yields its list of differing columns, exploded once.
    found = p.select("source_file", "pos", F.filter(F.array(*diffs), lambda d: d.isNotNull()).alias("d"))
    return (
        found.where(F.size("d") > 0)
        .select("source_file", "pos", F.inline("d"))
        .distinct()
    )


# DuckDB statements of the queries above, used to test them. ``silver_posts``
# is the post silver table; times are UTC.
_DAY = "CAST(snapshot_hour AT TIME ZONE 'UTC' AS DATE)"
_VALID = "post_id IS NOT NULL AND post_id <> 0"
_PUBLISHED = (
    "CASE WHEN regexp_matches(published_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN TRY_CAST(published_date AS TIMESTAMPTZ) END"
)

LATEST_POST_STATE_SQL = f"""
SELECT {_DAY} AS day, post_id,
  arg_max(snapshot_hour, (snapshot_hour, processed_at, source_file, pos)) AS snapshot_hour,
  arg_max(score, (snapshot_hour, processed_at, source_file, pos)) AS score,
  arg_max(num_comments, (snapshot_hour, processed_at, source_file, pos)) AS num_comments,
  arg_max(upvotes, (snapshot_hour, processed_at, source_file, pos)) AS upvotes,
  arg_max(downvotes, (snapshot_hour, processed_at, source_file, pos)) AS downvotes,
  arg_max(source, (snapshot_hour, processed_at, source_file, pos)) AS source,
  arg_max(source_file, (snapshot_hour, processed_at, source_file, pos)) AS source_file,
  count(*) AS n_rows
FROM silver_posts GROUP BY 1, 2
"""

RANK_POSITION_BIAS_SQL = """
SELECT source, pos, count(*) AS n_rows, avg(score) AS avg_score, avg(num_comments) AS avg_comments,
  avg(CASE WHEN content_type = 'image' THEN 1.0 ELSE 0.0 END) AS image_share
FROM silver_posts GROUP BY 1, 2
"""

CROSSPOST_URLS_SQL = f"""
SELECT url, count(DISTINCT post_id) AS n_posts, list_sort(list(DISTINCT post_id)) AS post_ids,
  list_sort(list(DISTINCT community_name)) AS communities
FROM silver_posts WHERE {_VALID} AND url IS NOT NULL AND url <> ''
GROUP BY url HAVING count(DISTINCT post_id) >= 2
"""

HOURLY_PUBLICATION_PROFILE_SQL = f"""
WITH first AS (
  SELECT post_id, arg_min(published_date, (snapshot_hour, source_file, pos)) AS published_date
  FROM silver_posts WHERE {_VALID} GROUP BY post_id
), t AS (SELECT {_PUBLISHED} AT TIME ZONE 'UTC' AS ts FROM first)
SELECT CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n_posts
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2
"""

INSTANCE_DAILY_SUMMARY_SQL = f"""
WITH p AS (
  SELECT split_part(source_file, '/', 1) AS host, {_DAY} AS day, count(DISTINCT source_file) AS post_snapshots,
    count(*) AS post_rows, count(DISTINCT CASE WHEN {_VALID} THEN post_id END) AS distinct_posts
  FROM silver_posts GROUP BY 1, 2
), c AS (
  SELECT split_part(source_file, '/', 1) AS host, {_DAY} AS day, count(DISTINCT source_file) AS community_snapshots,
    count(*) AS community_rows, count(DISTINCT community_name) AS distinct_communities
  FROM silver_communities GROUP BY 1, 2
)
SELECT coalesce(p.host, c.host) AS host, coalesce(p.day, c.day) AS day,
  coalesce(post_snapshots, 0) AS post_snapshots, coalesce(community_snapshots, 0) AS community_snapshots,
  coalesce(post_rows, 0) AS post_rows, coalesce(community_rows, 0) AS community_rows,
  coalesce(distinct_posts, 0) AS distinct_posts, coalesce(distinct_communities, 0) AS distinct_communities
FROM p FULL OUTER JOIN c ON p.host = c.host AND p.day = c.day
"""

COMMUNITY_DAILY_TREND_SQL = f"""
WITH d AS (
  SELECT community_name, {_DAY} AS day, count(*) AS sightings,
    count(DISTINCT CASE WHEN {_VALID} THEN post_id END) AS distinct_posts,
    count(DISTINCT source) AS feeds, min(pos) AS best_pos
  FROM silver_posts GROUP BY 1, 2
)
SELECT d.community_name, d.day, d.sightings, d.distinct_posts, d.feeds, d.best_pos,
  d.distinct_posts - coalesce(p.distinct_posts, 0) AS change_vs_prev_day
FROM d LEFT JOIN d p ON p.community_name = d.community_name AND p.day = d.day - INTERVAL 1 DAY
"""

TOP_POSTS_DAILY_SQL = f"""
WITH per AS (
  SELECT {_DAY} AS day, post_id, max(score) AS max_score, count(DISTINCT source) AS n_feeds,
    arg_min(community_name, (-score, snapshot_hour, source_file, pos)) AS community_name
  FROM silver_posts WHERE {_VALID} GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY max_score DESC, post_id) AS rank FROM per
)
SELECT day, CAST(rank AS INTEGER) AS rank, post_id, max_score, n_feeds, community_name FROM r WHERE rank <= 10
"""

POST_LIFECYCLE_SQL = f"""
SELECT post_id, min(snapshot_hour) AS first_seen, max(snapshot_hour) AS last_seen,
  CAST(trunc(epoch(max(snapshot_hour) - min(snapshot_hour)) / 3600) AS BIGINT) AS hours_visible,
  count(DISTINCT source_file) AS n_snapshots, list_sort(list(DISTINCT source)) AS feeds,
  max(score) AS max_score, max(num_comments) AS max_comments, count(DISTINCT {_DAY}) AS days_seen
FROM silver_posts WHERE {_VALID} GROUP BY post_id
"""

TIME_TO_HOT_SQL = f"""
WITH f AS (
  SELECT post_id, min(snapshot_hour) AS first_hot,
    arg_min(published_date, (snapshot_hour, source_file, pos)) AS published_date
  FROM silver_posts WHERE {_VALID} AND source = 'posts_hot' GROUP BY post_id
), t AS (SELECT post_id, first_hot, {_PUBLISHED} AS published FROM f)
SELECT post_id, first_hot, published,
  CAST(trunc(epoch(first_hot - published) / 3600) AS BIGINT) AS hours_to_hot
FROM t
"""

SCORE_VELOCITY_SQL = f"""
WITH h AS (
  SELECT post_id, snapshot_hour, max(score) AS score FROM silver_posts WHERE {_VALID} GROUP BY 1, 2
), l AS (
  SELECT *, lag(snapshot_hour) OVER w AS prev_hour, lag(score) OVER w AS prev_score
  FROM h WINDOW w AS (PARTITION BY post_id ORDER BY snapshot_hour)
)
SELECT post_id, snapshot_hour, prev_hour, score, prev_score,
  (score - prev_score) / (epoch(snapshot_hour - prev_hour) / 3600.0) AS score_per_hour
FROM l WHERE prev_hour IS NOT NULL
"""

CREATOR_LEADERBOARD_SQL = f"""
WITH peak AS (
  SELECT post_id, max(score) AS peak,
    arg_min(creator_id, (-score, snapshot_hour, source_file, pos)) AS creator_id,
    arg_min(community_name, (-score, snapshot_hour, source_file, pos)) AS community_name
  FROM silver_posts WHERE {_VALID} GROUP BY post_id
), per AS (
  SELECT creator_id, count(*) AS n_posts, sum(peak) AS total_peak_score,
    count(DISTINCT community_name) AS n_communities FROM peak GROUP BY creator_id
), r AS (SELECT *, row_number() OVER (ORDER BY total_peak_score DESC, creator_id) AS rank FROM per)
SELECT CAST(rank AS INTEGER) AS rank, creator_id, n_posts, CAST(total_peak_score AS BIGINT) AS total_peak_score,
  n_communities FROM r WHERE rank <= 100
"""

CONTENT_TYPE_MIX_SQL = f"""
WITH g AS (SELECT {_DAY} AS day, source, content_type, count(*) AS n_rows FROM silver_posts GROUP BY 1, 2, 3)
SELECT day, source, content_type, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY day, source) AS share FROM g
"""

IDLESS_POSTS_REPORT_SQL = f"""
SELECT {_DAY} AS day, count(*) AS n_rows, count(*) FILTER (WHERE post_id = 0) AS zero_id_rows,
  count(*) FILTER (WHERE post_id IS NULL) AS null_id_rows,
  (count(*) FILTER (WHERE post_id = 0) + count(*) FILTER (WHERE post_id IS NULL)) / count(*) AS idless_share,
  count(DISTINCT CASE WHEN post_id = 0 THEN title END) AS zero_id_titles
FROM silver_posts GROUP BY 1
"""

NSFW_SHARE_BY_COMMUNITY_SQL = f"""
WITH p AS (
  SELECT community_name, post_id, bool_or(is_nsfw) AS nsfw FROM silver_posts WHERE {_VALID} GROUP BY 1, 2
)
SELECT community_name, count(*) AS n_posts, count(*) FILTER (WHERE nsfw) AS nsfw_posts,
  count(*) FILTER (WHERE nsfw) / count(*) AS share
FROM p GROUP BY 1
"""

POST_CURRENT_STATE_SQL = f"""
SELECT post_id, min(snapshot_hour) AS first_seen,
  arg_max(snapshot_hour, (snapshot_hour, processed_at, source_file, pos)) AS last_seen,
  count(DISTINCT {_DAY}) AS days_seen,
  arg_max(title, (snapshot_hour, processed_at, source_file, pos)) AS title,
  arg_max(score, (snapshot_hour, processed_at, source_file, pos)) AS score,
  arg_max(num_comments, (snapshot_hour, processed_at, source_file, pos)) AS num_comments,
  arg_max(community_name, (snapshot_hour, processed_at, source_file, pos)) AS community_name
FROM silver_posts WHERE {_VALID} GROUP BY post_id
"""

FEED_PAIR_JACCARD_SQL = f"""
WITH s AS (SELECT DISTINCT {_DAY} AS day, source, post_id FROM silver_posts WHERE {_VALID}),
n AS (SELECT day, source, count(*) AS n FROM s GROUP BY 1, 2),
b AS (
  SELECT a.day, a.source AS source_a, c.source AS source_b, count(*) AS n_both
  FROM s a JOIN s c ON a.day = c.day AND a.post_id = c.post_id AND a.source < c.source GROUP BY 1, 2, 3
)
SELECT x.day, x.source AS source_a, y.source AS source_b, coalesce(b.n_both, 0) AS n_both,
  x.n + y.n - coalesce(b.n_both, 0) AS n_either,
  coalesce(b.n_both, 0) / (x.n + y.n - coalesce(b.n_both, 0)) AS jaccard
FROM n x JOIN n y ON x.day = y.day AND x.source < y.source
LEFT JOIN b ON b.day = x.day AND b.source_a = x.source AND b.source_b = y.source
"""

COMMUNITY_WEEKLY_WINDOW_SQL = f"""
WITH r AS (SELECT community_name, {_DAY} AS day, post_id FROM silver_posts),
d AS (SELECT DISTINCT community_name, day FROM r)
SELECT d.community_name, d.day,
  count(DISTINCT CASE WHEN r.post_id IS NOT NULL AND r.post_id <> 0 THEN r.post_id END) AS posts_7d,
  count(*) AS sightings_7d, count(DISTINCT r.day) AS active_days_7d
FROM d JOIN r ON r.community_name = d.community_name AND r.day BETWEEN d.day - INTERVAL 6 DAY AND d.day
GROUP BY 1, 2
"""

TRENDING_TERMS_WEEKLY_SQL = f"""
WITH t AS (
  SELECT DISTINCT CAST(date_trunc('week', {_DAY}) AS DATE) AS week_start, post_id,
    unnest(regexp_split_to_array(lower(title), '[^\\p{{L}}\\p{{N}}]+')) AS term
  FROM silver_posts WHERE {_VALID}
), c AS (
  SELECT week_start, term, count(*) AS n_posts FROM t WHERE length(term) >= 3 GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY n_posts DESC, term) AS rank FROM c)
SELECT week_start, CAST(rank AS INTEGER) AS rank, term, n_posts FROM r WHERE rank <= 20
"""

FEED_FRESHNESS_SQL = f"""
WITH a AS (
  SELECT source_file, source, snapshot_hour, epoch(snapshot_hour - {_PUBLISHED}) / 3600.0 AS age FROM silver_posts
)
SELECT source_file, min(source) AS source, min(snapshot_hour) AS snapshot_hour, count(age) AS n_parsed,
  min(age) AS newest_age_hours, quantile_disc(age, 0.5) AS median_age_hours
FROM a GROUP BY 1
"""

RISING_POSTS_SQL = f"""
WITH h AS (
  SELECT split_part(source_file, '/', 1) AS host, source_file, snapshot_hour, post_id, pos
  FROM silver_posts WHERE source = 'posts_hot'
), s AS (SELECT DISTINCT host, source_file, snapshot_hour FROM h),
l AS (
  SELECT source_file, lag(source_file) OVER (PARTITION BY host ORDER BY snapshot_hour, source_file) AS previous_file
  FROM s
), p AS (SELECT source_file, post_id, min(pos) AS position FROM h WHERE {_VALID} GROUP BY 1, 2)
SELECT c.source_file, l.previous_file, c.post_id, c.position, q.position AS previous_position,
  q.position - c.position AS climb
FROM p c JOIN l ON l.source_file = c.source_file
JOIN p q ON q.source_file = l.previous_file AND q.post_id = c.post_id
WHERE q.position - c.position >= 10
"""

POST_ENGAGEMENT_FEATURES_SQL = """
SELECT DISTINCT source_file, pos,
  CASE WHEN coalesce(upvotes, 0) + coalesce(downvotes, 0) = 0 THEN 0.5
       ELSE coalesce(upvotes, 0) / (coalesce(upvotes, 0) + coalesce(downvotes, 0)) END AS engagement_ratio,
  coalesce(num_comments, 0) / greatest(coalesce(score, 0), 1) AS comment_density,
  CASE WHEN url IS NULL OR url = '' THEN 'text'
       WHEN regexp_matches(url, '\\.(jpg|jpeg|png|gif|webp)\\z') THEN 'image' ELSE 'link' END AS content_type,
  CAST(length(coalesce(body, '')) AS BIGINT) AS body_length
FROM silver_posts
"""
