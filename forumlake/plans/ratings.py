"""Community ratings: current opinions, readiness, like rates and the like predictor.

Rows with the same ``rating_id`` are one submission stored twice. A rater's
current opinion of a (community, server) pair is their latest rating.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlake.functions.text import has_visible_char
from forumlake.functions.time import week_start
from forumlake.operators.ordered import SIGHTING_ORDER, last_by
from forumlake.session import checkpoint_root, prepare, read_table

PAIR = ["community_name", "instance"]
PREDICT_CUTOFF = "2025-03-11T00:00:00Z"


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "community_ratings")


def latest_opinions(ratings: DataFrame) -> DataFrame:
    """Each rater's latest rating per pair, with how often and whether they changed their mind."""
    g = ratings.groupBy("rater_id", *PAIR).agg(
        F.max_by(F.struct("rating_id", "liked", "rated_at"), F.struct("rated_at", "rating_id")).alias("l"),
        F.count_distinct("rating_id").alias("n_ratings"),
        (F.bool_or("liked") & F.bool_or(~F.col("liked"))).alias("changed_mind"),
    )
    return g.select(
        "rater_id", *PAIR,
        F.col("l.rating_id").alias("rating_id"), F.col("l.liked").alias("liked"),
        F.col("l.rated_at").alias("rated_at"), "n_ratings", "changed_mind",
    )


def latest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating history reduced to each rater's current opinion of each community."""
    return latest_opinions(_ratings(spark, tables_dir))


# Most liked communities of one rater that a task pairs with the rater's others at once.
LIKES_PER_CHUNK = 256


def also_liked(opinions: DataFrame, k: int = 10, chunk: int = LIKES_PER_CHUNK) -> DataFrame:
    """For each community the ``k`` others with the most similar set of likers; at least two must like both.

    A rater's likes are cut into chunks, and every like meets each chunk by
    itself, so the pairs of a very active rater are made by many tasks.
    """
    likes = opinions.where("liked").select("rater_id", F.struct(*PAIR).alias("community"))
    chunks = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("rater_id")) / chunk).cast("int")
    likes = likes.withColumn("chunks", chunks)
    each = likes.select("rater_id", "community", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))
    others = likes.select(
        "rater_id", F.col("community").alias("other"), F.pmod(F.xxhash64("community"), "chunks").cast("int").alias("chunk")
    )
    both = each.join(others, ["rater_id", "chunk"]).where(F.col("community") < F.col("other"))
    both = both.groupBy("community", "other").agg(F.count(F.lit(1)).alias("n_both")).where("n_both >= 2")
    likers = likes.groupBy("community").agg(F.count(F.lit(1)).alias("likers"))
    sized = both.join(likers, "community").join(likers.select(F.col("community").alias("other"), F.col("likers").alias("others")), "other")
    sized = sized.withColumn("similarity", F.col("n_both") / (F.col("likers") + F.col("others") - F.col("n_both")))
    values = ["n_both", "similarity"]
    ways = sized.select("community", "other", *values).union(sized.select("other", "community", *values))
    best = Window.partitionBy("community").orderBy(F.desc("similarity"), F.desc("n_both"), "other")
    return ways.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "community.*", "rank", F.col("other.community_name").alias("other_name"),
        F.col("other.instance").alias("other_instance"), *values,
    )


def also_liked_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten communities to show beside each liked one, by what its likers like too."""
    return also_liked(latest_opinions(_ratings(spark, tables_dir)))


def rating_readiness(spark: SparkSession, tables_dir: str, cold: int = 30, warm: int = 50) -> DataFrame:
    """Whether each rater has enough ratings for cold- or warm-start recommendations."""
    lat = latest_opinions(_ratings(spark, tables_dir))
    g = lat.groupBy("rater_id").agg(
        F.count(F.lit(1)).alias("n_rated"), F.count_if("liked").alias("n_liked")
    )
    mode = (
        F.when(F.col("n_rated") < cold, F.lit("none"))
        .when(F.col("n_rated") < warm, F.lit("cold_start"))
        .otherwise(F.lit("warm_start"))
    )
    return g.select(
        "rater_id", "n_rated", "n_liked", mode.alias("mode"),
        F.when(F.col("n_rated") < cold, F.lit(cold) - F.col("n_rated")).otherwise(F.lit(0)).cast("bigint")
        .alias("still_needed"),
    )


def like_rate_by_community(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rated community: raters and share of likes among current opinions."""
    lat = latest_opinions(_ratings(spark, tables_dir))
    g = lat.groupBy(*PAIR).agg(
        F.count_distinct("rater_id").alias("n_raters"), F.count_if("liked").alias("n_likes")
    )
    return g.withColumn("like_rate", F.col("n_likes") / F.col("n_raters"))


def preference_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rater's like ratio week by week, with their running number of ratings."""
    subs = _ratings(spark, tables_dir).select("rating_id", "rater_id", "liked", "rated_at").distinct()
    weekly = subs.groupBy("rater_id", week_start(F.to_date("rated_at")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_if("liked").alias("n_liked")
    )
    w = Window.partitionBy("rater_id").orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    return weekly.select(
        "rater_id", "week_start", "n_ratings", "n_liked",
        (F.col("n_liked") / F.col("n_ratings")).alias("like_ratio"),
        F.sum("n_ratings").over(w).cast("bigint").alias("cumulative_ratings"),
    )


def rating_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server, how many rated communities the silver lake knows."""
    ratings = _ratings(spark, tables_dir)
    known = read_table(spark, tables_dir, "silver_communities").select(*PAIR).distinct().withColumn(
        "_known", F.lit(True)
    )
    pairs = latest_opinions(ratings).select(*PAIR).distinct()
    g = pairs.join(known, PAIR, "left").groupBy("instance").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count_if(F.coalesce("_known", F.lit(False))).alias("n_known")
    )
    return g.select(
        "instance", "n_pairs", "n_known", (F.col("n_pairs") - F.col("n_known")).alias("n_unknown"),
        (F.col("n_known") / F.col("n_pairs")).alias("known_share"),
    )


def indexed(df: DataFrame, order: list[str], name: str = "idx") -> DataFrame:
    """Add a dense 0-based index in ``order`` without a single-partition window.

    Sorts by ``order`` (a distributed range sort), counts rows per partition,
    and offsets each partition by the rows before it; only one count per
    partition reaches the driver. Needs ``spark.checkpoint.dir``.
    """
    s = df.orderBy(*order).withColumn("_pid", F.spark_partition_id())
    w = Window.partitionBy("_pid").orderBy(*order)
    # Checkpointed, so the partition counts and the offsets below read the
    # very same sorted partitions even if a stage is recomputed.
    s = s.withColumn("_rn", F.row_number().over(w) - 1).checkpoint()
    counts = sorted((r[0], r[1]) for r in s.groupBy("_pid").count().collect())
    offsets, acc = [], 0
    for pid, n in counts:
        offsets.append((pid, acc))
        acc += n
    off = df.sparkSession.createDataFrame(offsets or [(0, 0)], "_pid int, _off bigint")
    return s.join(F.broadcast(off), "_pid").withColumn(name, F.col("_off") + F.col("_rn")).drop(
        "_pid", "_rn", "_off"
    )


def communities_to_rate(spark: SparkSession, tables_dir: str, seed: int = 7, k: int = 10) -> DataFrame:
    """Ten random unrated communities from silver for each rater (seeded, reproducible).

    No rater-by-community product is built. Each rater draws, without
    replacement, ``k + (pairs they rated)`` candidate indices from a uniform
    random permutation (a seeded numpy generator per rater); dropping the
    rated pairs and keeping the first ``k`` left in draw order is a uniform
    sample of ``k`` unrated candidates.
    """
    ratings = _ratings(spark, tables_dir)
    checkpoint_root(spark)
    cands = (
        read_table(spark, tables_dir, "silver_communities")
        .where(has_visible_char(F.col("community_name")))
        .select(*PAIR)
        .distinct()
    )
    cands = indexed(cands, PAIR)
    m = cands.count()
    rated = ratings.select("rater_id", *PAIR).distinct()
    raters = rated.groupBy("rater_id").agg(F.count(F.lit(1)).alias("n_rated"))

    def draw(batches):
        for pdf in batches:
            rows = []
            for rater, n_rated in zip(pdf["rater_id"].tolist(), pdf["n_rated"].tolist()):
                rng = np.random.default_rng([seed, int(rater)])
                size = min(k + int(n_rated), m)
                picks = rng.choice(m, size=size, replace=False) if size > 0 else []
                rows.extend((rater, int(i), j) for j, i in enumerate(picks))
            yield pd.DataFrame(rows, columns=["rater_id", "idx", "draw"]).astype(
                {"rater_id": "int64", "idx": "int64", "draw": "int64"}
            )

    drawn = raters.mapInPandas(draw, "rater_id bigint, idx bigint, draw bigint")
    picked = drawn.join(cands, "idx").join(rated, ["rater_id", *PAIR], "left_anti")
    w = Window.partitionBy("rater_id").orderBy("draw")
    return picked.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).select("rater_id", *PAIR)


def _log_odds(p):
    return F.log(p / (F.lit(1.0) - p))


def like_predictions(ratings: DataFrame, communities: DataFrame, cutoff: str = PREDICT_CUTOFF,
                     rater_prior: float = 1.0, community_prior: float = 3.0, flag_prior: float = 10.0) -> DataFrame:
    """Predict current opinions after ``cutoff`` from opinions before it.

    A smoothed log-odds model learned from the training opinions: the rater's
    own like rate plus how much other raters' liking of the community departs
    from the overall rate. With the given prior weights, a rater's rate shrinks
    toward the overall one. A community's shrinks toward that of communities
    with the same NSFW flag, as last seen in silver before ``cutoff``; one that
    silver does not know shrinks toward that of others unknown.
    """
    lat = latest_opinions(ratings)
    cut = F.lit(cutoff).cast("timestamp")
    train = lat.where(F.col("rated_at") < cut)
    test = lat.where(F.col("rated_at") >= cut)
    base = train.agg(F.avg(F.col("liked").cast("double"))).first()[0]
    base = 0.5 if base is None else float(min(max(base, 1e-3), 1 - 1e-3))
    by_rater = train.groupBy("rater_id").agg(
        F.sum(F.col("liked").cast("double")).alias("_rl"), F.count(F.lit(1)).alias("_rn")
    )
    by_comm = train.groupBy(*PAIR).agg(
        F.sum(F.col("liked").cast("double")).alias("_cl"), F.count(F.lit(1)).alias("_cn")
    )
    flags = communities.where(F.col("snapshot_hour") < cut).groupBy(*PAIR).agg(last_by(["is_nsfw"], SIGHTING_ORDER, "last"))
    flags = flags.select(*PAIR, F.col("last.is_nsfw").alias("is_nsfw"))
    by_flag = train.join(flags, PAIR, "left").groupBy(F.col("is_nsfw").alias("flag")).agg(
        ((F.count_if("liked") + flag_prior * base) / (F.count(F.lit(1)) + flag_prior)).alias("_flag_rate")
    )
    t = test.join(by_rater, "rater_id", "left").join(by_comm, PAIR, "left").join(flags, PAIR, "left")
    # At most three rows: NSFW, not NSFW and unknown.
    t = t.join(F.broadcast(by_flag), F.col("is_nsfw").eqNullSafe(F.col("flag")), "left")
    rr = (F.coalesce("_rl", F.lit(0.0)) + F.lit(rater_prior * base)) / (F.coalesce("_rn", F.lit(0)) + rater_prior)
    cr = (F.coalesce("_cl", F.lit(0.0)) + community_prior * F.coalesce("_flag_rate", F.lit(base))) / (
        F.coalesce("_cn", F.lit(0)) + community_prior
    )
    score = _log_odds(rr) + _log_odds(cr) - _log_odds(F.lit(base))
    return t.select("rater_id", *PAIR, (F.lit(1.0) / (F.lit(1.0) + F.exp(-score))).alias("p_like"), "liked")


def like_predictor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each rater likes each community they rated after the cutoff."""
    communities = read_table(spark, tables_dir, "silver_communities")
    return like_predictions(_ratings(spark, tables_dir), communities).drop("liked")


def recommendation_accuracy(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Predicted likes and dislikes against what each rater confirmed.

    Predictions are the like predictor's on held-out opinions; a prediction
    of like is ``p_like >= threshold``. One row per rater plus an ``all`` row:
    the confusion matrix, precision of predicted likes, and accuracy.
    """
    communities = read_table(spark, tables_dir, "silver_communities")
    pred = like_predictions(_ratings(spark, tables_dir), communities).withColumn(
        "pred", F.col("p_like") >= F.lit(threshold)
    )
    cells = [
        F.count_if(F.col("pred") & F.col("liked")).alias("true_likes"),
        F.count_if(F.col("pred") & ~F.col("liked")).alias("false_likes"),
        F.count_if(~F.col("pred") & ~F.col("liked")).alias("true_dislikes"),
        F.count_if(~F.col("pred") & F.col("liked")).alias("false_dislikes"),
    ]
    per = pred.groupBy(F.col("rater_id").cast("string").alias("rater")).agg(*cells)
    total = pred.groupBy(F.lit("all").alias("rater")).agg(*cells)
    both = per.unionByName(total)
    n = F.col("true_likes") + F.col("false_likes") + F.col("true_dislikes") + F.col("false_dislikes")
    return both.select(
        "rater", "true_likes", "false_likes", "true_dislikes", "false_dislikes",
        F.try_divide(F.col("true_likes"), F.col("true_likes") + F.col("false_likes")).alias("precision"),
        F.try_divide(F.col("true_likes") + F.col("true_dislikes"), n).alias("accuracy"),
    )


# DuckDB statements of the queries above, used to test them.
LATEST_RATINGS_SQL = """
SELECT rater_id, community_name, instance,
  arg_max(rating_id, (rated_at, rating_id)) AS rating_id, arg_max(liked, (rated_at, rating_id)) AS liked,
  max(rated_at) AS rated_at, count(DISTINCT rating_id) AS n_ratings, bool_or(liked) AND bool_or(NOT liked) AS changed_mind
FROM community_ratings GROUP BY 1, 2, 3
"""

RATING_READINESS_SQL = f"""
WITH l AS ({LATEST_RATINGS_SQL}),
g AS (SELECT rater_id, count(*) AS n_rated, count(*) FILTER (WHERE liked) AS n_liked FROM l GROUP BY 1)
SELECT rater_id, n_rated, n_liked,
  CASE WHEN n_rated < 30 THEN 'none' WHEN n_rated < 50 THEN 'cold_start' ELSE 'warm_start' END AS mode,
  CASE WHEN n_rated < 30 THEN 30 - n_rated ELSE 0 END AS still_needed
FROM g
"""

LIKE_RATE_BY_COMMUNITY_SQL = f"""
WITH l AS ({LATEST_RATINGS_SQL})
SELECT community_name, instance, count(DISTINCT rater_id) AS n_raters, count(*) FILTER (WHERE liked) AS n_likes,
  count(*) FILTER (WHERE liked) / count(DISTINCT rater_id) AS like_rate
FROM l GROUP BY 1, 2
"""

PREFERENCE_EVOLUTION_SQL = """
WITH s AS (SELECT DISTINCT rating_id, rater_id, liked, rated_at FROM community_ratings),
w AS (
  SELECT rater_id, CAST(date_trunc('week', CAST(rated_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week_start,
    count(*) AS n_ratings, count(*) FILTER (WHERE liked) AS n_liked
  FROM s GROUP BY 1, 2
)
SELECT rater_id, week_start, n_ratings, n_liked, n_liked / n_ratings AS like_ratio,
  CAST(sum(n_ratings) OVER (PARTITION BY rater_id ORDER BY week_start) AS BIGINT) AS cumulative_ratings
FROM w
"""

RATING_COVERAGE_SQL = """
WITH p AS (SELECT DISTINCT community_name, instance FROM community_ratings),
k AS (SELECT DISTINCT community_name, instance FROM silver_communities)
SELECT p.instance, count(*) AS n_pairs, count(k.community_name) AS n_known,
  count(*) - count(k.community_name) AS n_unknown, count(k.community_name) / count(*) AS known_share
FROM p LEFT JOIN k ON k.community_name = p.community_name AND k.instance = p.instance
GROUP BY 1
"""

ALSO_LIKED_SQL = """
WITH o AS (SELECT rater_id, community_name, instance, arg_max(liked, (rated_at, rating_id)) AS liked
  FROM community_ratings GROUP BY 1, 2, 3),
l AS (SELECT * FROM o WHERE liked),
n AS (SELECT community_name, instance, count(*) AS n FROM l GROUP BY 1, 2),
p AS (SELECT a.community_name, a.instance, b.community_name AS other_name, b.instance AS other_instance,
    count(*) AS n_both
  FROM l a JOIN l b ON a.rater_id = b.rater_id AND (a.community_name <> b.community_name OR a.instance <> b.instance)
  GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2),
s AS (SELECT p.*, n_both / (a.n + b.n - n_both) AS similarity FROM p
  JOIN n a ON a.community_name = p.community_name AND a.instance = p.instance
  JOIN n b ON b.community_name = other_name AND b.instance = other_instance),
r AS (SELECT *, row_number() OVER (PARTITION BY community_name, instance
  ORDER BY similarity DESC, n_both DESC, other_name, other_instance) AS rank FROM s)
SELECT community_name, instance, CAST(rank AS INTEGER) AS rank, other_name, other_instance, n_both, similarity
FROM r WHERE rank <= 10
"""
