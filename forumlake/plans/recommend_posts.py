"""Posts for each rater, one from each of the communities they are likeliest to like.

A community's standing is its share of likes among all raters, pulled towards
the overall share while it has few opinions. A rater's own opinion outweighs
it: communities they liked come first, then those they never rated, then those
they disliked. Each post id belongs to one community only, so a rater's posts
differ whenever their communities do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlake.functions.text import has_visible_char
from forumlake.operators.ordered import valid_post_id
from forumlake.plans.ratings import PREDICT_CUTOFF, indexed
from forumlake.session import prepare, read_table

# Opinions of average liking that every community starts with.
PRIOR_OPINIONS = 10


def best_posts(silver: DataFrame) -> DataFrame:
    """``community_name, post_id``: each community's highest-scoring post.

    A post id seen in several communities goes to the one with the fewest
    posts, which is the likeliest to have no other.
    """
    seen = silver.where(valid_post_id() & has_visible_char(F.col("community_name")))
    posts = seen.groupBy("community_name", "post_id").agg(F.max("score").alias("score"))
    sizes = posts.groupBy("community_name").agg(F.count(F.lit(1)).alias("n_posts"))
    owned = posts.join(sizes, "community_name").groupBy("post_id").agg(
        F.min_by(F.struct("community_name", "score"), F.struct("n_posts", "community_name")).alias("own")
    )
    best = F.max_by("post_id", F.struct(F.coalesce("own.score", F.lit(-(1 << 63))), -F.col("post_id")))
    return owned.groupBy("own.community_name").agg(best.alias("post_id"))


def recommend_posts(ratings: DataFrame, silver: DataFrame, min_rated: int = 30, k: int = 10) -> DataFrame:
    """``rater_id, rank, post_id, community_name``: ``k`` posts for raters of ``min_rated`` communities or more.

    A rater who rated n communities meets the n + k of best standing, which
    hold k that they did not rate, so the work grows with the ratings.
    """
    latest = F.max_by("liked", F.struct("rated_at", "rating_id")).alias("liked")
    opinions = ratings.groupBy("rater_id", "community_name").agg(latest)
    mean = opinions.agg(F.avg(F.col("liked").cast("int"))).first()[0] or 0.0
    standing = opinions.groupBy("community_name").agg(
        ((F.count_if("liked") + PRIOR_OPINIONS * mean) / (F.count(F.lit(1)) + PRIOR_OPINIONS)).alias("standing")
    )
    offers = best_posts(silver).join(standing, "community_name", "left").select(
        "community_name", "post_id", (-F.coalesce("standing", F.lit(mean))).alias("order")
    )
    offers = indexed(offers, ["order", "community_name"], "place")

    pairs = F.count_distinct("community_name", "instance")
    raters = ratings.groupBy("rater_id").agg(pairs.alias("n_rated")).where(F.col("n_rated") >= min_rated)
    own = opinions.join(raters, "rater_id", "left_semi").join(offers, "community_name")
    new = raters.select("rater_id", F.explode(F.sequence(F.lit(0), F.col("n_rated") + (k - 1))).alias("place"))
    new = new.join(offers, "place").join(opinions, ["rater_id", "community_name"], "left_anti")
    columns = ["rater_id", "community_name", "post_id", "place"]
    group = F.when(F.col("liked"), 0).otherwise(2).alias("group")
    offered = own.select(*columns, group).unionByName(new.select(*columns, F.lit(1).alias("group")))
    rank = F.row_number().over(Window.partitionBy("rater_id").orderBy("group", "place"))
    return offered.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "rater_id", "rank", "post_id", "community_name"
    )


def post_recommendations(spark: SparkSession, tables_dir: str, cutoff: str = PREDICT_CUTOFF) -> DataFrame:
    """Ten posts for each rater with 30 or more ratings, learned from the ratings before ``cutoff``."""
    prepare(spark)
    ratings = read_table(spark, tables_dir, "community_ratings")
    earlier = ratings.where(F.col("rated_at") < F.lit(cutoff).cast("timestamp"))
    return recommend_posts(earlier, read_table(spark, tables_dir, "silver_posts"))
