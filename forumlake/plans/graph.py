"""Community clusters linked by shared creators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlake.operators.graph import connected_components
from forumlake.operators.ordered import valid_post_id
from forumlake.session import checkpoint_root, prepare, read_table


def creator_links(posts: DataFrame, min_creators: int = 3) -> DataFrame:
    """Pairs of communities with at least ``min_creators`` distinct creators in common.

    An exact set-similarity join with prefix filtering, which never pairs up
    all communities of a creator:

    * creators are ordered globally from rarest to most common, and each
      community keeps the first ``|creators| - min_creators + 1`` of its
      creators as its prefix; two communities sharing ``min_creators``
      creators must share a prefix creator, so candidates come only from
      prefixes, where a creator active everywhere (the most common) seldom
      appears;
    * each candidate is verified exactly by probing the smaller community's
      creators against the larger one's.
    """
    member = posts.where(valid_post_id()).select("creator_id", "community_name").distinct()
    freq = member.groupBy("creator_id").agg(F.count(F.lit(1)).alias("_df"))
    sizes = member.groupBy("community_name").agg(F.count(F.lit(1)).alias("_size"))
    ranked = member.join(freq, "creator_id").join(sizes, "community_name")
    order = Window.partitionBy("community_name").orderBy("_df", "creator_id")
    prefix = ranked.withColumn("_r", F.row_number().over(order)).where(
        (F.col("_size") >= min_creators) & (F.col("_r") <= F.col("_size") - min_creators + 1)
    )
    a = prefix.select("creator_id", F.col("community_name").alias("x"), F.col("_size").alias("nx"))
    b = prefix.select("creator_id", F.col("community_name").alias("y"), F.col("_size").alias("ny"))
    cand = a.join(b, "creator_id").where(F.col("x") < F.col("y")).select("x", "nx", "y", "ny").distinct()
    smaller_first = F.struct(F.col("nx"), F.col("x")) <= F.struct(F.col("ny"), F.col("y"))
    probe = cand.select(
        F.when(smaller_first, F.col("x")).otherwise(F.col("y")).alias("small"),
        F.when(smaller_first, F.col("y")).otherwise(F.col("x")).alias("large"),
    )
    small_members = member.select(F.col("community_name").alias("small"), "creator_id")
    large_members = member.select(F.col("community_name").alias("large"), "creator_id")
    shared = (
        probe.join(small_members, "small")
        .join(large_members, ["large", "creator_id"], "left_semi")
        .groupBy("small", "large")
        .agg(F.count(F.lit(1)).alias("n_creators"))
        .where(F.col("n_creators") >= min_creators)
    )
    return shared.select(
        F.least("small", "large").alias("src"), F.greatest("small", "large").alias("dst")
    )


def community_affinity_components(spark: SparkSession, tables_dir: str, min_creators: int = 3) -> DataFrame:
    """Clusters of communities connected by creators who post in several of them."""
    prepare(spark)
    checkpoint_root(spark)
    posts = read_table(spark, tables_dir, "silver_posts")
    labels = connected_components(creator_links(posts, min_creators))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(
        F.col("vertex").alias("community_name"), "component", "size"
    )
