"""Community recommendations from description embeddings.

* **Embeddings.** Each (community, server) gets the vector of its latest
  description (its title when the description is empty) from the stored table
  of embeddings. Buckets are then weighted by inverse document frequency over
  all communities, and the vector is L2-normalised.
* **Preferences.** Cold start (30+ current opinions): the mean vector of
  liked communities. Warm start (50+): mean of liked minus mean of disliked.
* **Scoring in blocks.** Every block of raters meets every block of
  communities in one task, which takes one matrix product and keeps, per
  rater, only the best ``k + rated`` candidates. Dropping rated pairs from
  those and taking the best ``k`` per rater is exact, and no
  rater-by-community row is ever materialised.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlake.functions.text import has_visible_char
from forumlake.operators.ordered import SIGHTING_ORDER, last_by
from forumlake.plans.embeddings import DIMS, with_embeddings
from forumlake.plans.ratings import latest_opinions
from forumlake.session import prepare, read_table

PAIR = ["community_name", "instance"]
# Expected raters, and communities, of a block.
BLOCK_ROWS = 2048


def description_embeddings(communities: DataFrame, dims: int = DIMS, table: str | None = None) -> DataFrame:
    """``community_name, instance, idx array<int>, w array<double>``: sparse unit vectors."""
    latest = communities.where(has_visible_char(F.col("community_name"))).groupBy(*PAIR).agg(
        last_by(["description", "title"], SIGHTING_ORDER, "l")
    )
    text = F.when(F.col("l.description") != "", F.col("l.description")).otherwise(F.col("l.title"))
    return weighted_embeddings(latest.select(*PAIR, text.alias("text")), dims, table)


def weighted_embeddings(texts: DataFrame, dims: int = DIMS, table: str | None = None) -> DataFrame:
    """Sparse unit vectors of communities' ``text``, in which rare words weigh more."""
    tf = with_embeddings(texts, table, dims).select(
        *PAIR, F.posexplode("embedding").alias("idx", "tf")
    ).where("tf > 0")
    n_docs = texts.count()
    df = tf.groupBy("idx").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log(F.lit(float(n_docs + 1)) / (F.col("df") + 1)) + 1
    weighted = tf.join(df, "idx").withColumn("w", F.col("tf") * idf)
    norm = Window.partitionBy(*PAIR)
    unit = weighted.withColumn("w", F.col("w") / F.sqrt(F.sum(F.col("w") * F.col("w")).over(norm)))
    return _as_sparse(unit.groupBy(*PAIR).agg(F.collect_list(F.struct("idx", "w")).alias("_e")))


def preference_vectors(opinions: DataFrame, embeddings: DataFrame, mode: str, min_rated: int) -> DataFrame:
    """``rater_id, n_rated, idx, w``: one preference vector per eligible rater.

    Means are taken over the rated communities that have an embedding.
    """
    counts = opinions.groupBy("rater_id").agg(F.count(F.lit(1)).alias("n_rated"))
    eligible = opinions.join(counts.where(F.col("n_rated") >= min_rated), "rater_id")
    vec = eligible.join(embeddings, PAIR).select(
        "rater_id", "liked", F.explode(F.arrays_zip("idx", "w")).alias("e")
    )
    n = eligible.join(embeddings.select(*PAIR), PAIR, "left_semi").groupBy("rater_id").agg(
        F.count_if("liked").alias("n_liked"), F.count_if(~F.col("liked")).alias("n_disliked")
    )
    per = vec.groupBy("rater_id", F.col("e.idx").alias("idx")).agg(
        F.sum(F.when(F.col("liked"), F.col("e.w")).otherwise(0.0)).alias("liked_sum"),
        F.sum(F.when(~F.col("liked"), F.col("e.w")).otherwise(0.0)).alias("disliked_sum"),
    ).join(n, "rater_id")
    liked = F.try_divide(F.col("liked_sum"), F.col("n_liked"))
    disliked = F.try_divide(F.col("disliked_sum"), F.col("n_disliked"))
    if mode == "warm":
        w = F.coalesce(liked, F.lit(0.0)) - F.coalesce(disliked, F.lit(0.0))
    else:
        w = F.coalesce(liked, F.lit(0.0))
    vectors = per.select("rater_id", "idx", w.alias("w")).groupBy("rater_id").agg(
        F.collect_list(F.struct("idx", "w")).alias("_e")
    )
    return _as_sparse(vectors).join(counts, "rater_id")


def _as_sparse(df: DataFrame) -> DataFrame:
    """Split a list of (idx, w) entries into aligned ``idx`` and ``w`` arrays."""
    return df.withColumns(
        {"idx": F.transform("_e", lambda e: e["idx"]), "w": F.transform("_e", lambda e: e["w"])}
    ).drop("_e")


def _dense(idx_lists, w_lists, dims: int) -> np.ndarray:
    m = np.zeros((len(idx_lists), dims), dtype=np.float64)
    for i, (ix, ws) in enumerate(zip(idx_lists, w_lists)):
        if ix is not None and len(ix):
            m[i, np.asarray(ix, dtype=np.int64)] = np.asarray(ws, dtype=np.float64)
    return m


def best_of_blocks(preferences: DataFrame, embeddings: DataFrame, k: int, dims: int,
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each rater, the ``k + n_rated`` nearest communities of every block."""
    n_rater = preferences.count() // block_rows + 1
    n_community = embeddings.count() // block_rows + 1

    def dealt(df: DataFrame, key: list[str], own: str, parts: int, other: str, times: int) -> DataFrame:
        block = F.pmod(F.xxhash64(*key), F.lit(parts)).alias(own)
        return df.select("*", block, F.explode(F.sequence(F.lit(0), F.lit(times - 1))).alias(other))

    def score(raters: pd.DataFrame, communities: pd.DataFrame) -> pd.DataFrame:
        if raters.empty or communities.empty:
            return pd.DataFrame(columns=["rater_id", *PAIR, "score"], dtype=object)
        p = _dense(raters["idx"], raters["w"], dims)
        norms = np.linalg.norm(p, axis=1, keepdims=True)
        p = np.divide(p, norms, out=np.zeros_like(p), where=norms > 0)
        scores = p @ _dense(communities["idx"], communities["w"], dims).T
        limits = np.minimum(k + raters["n_rated"].to_numpy(), len(communities))
        best = [np.argpartition(-row, limit - 1)[:limit] for row, limit in zip(scores, limits)]
        chosen = np.concatenate(best)
        return pd.DataFrame({
            "rater_id": np.repeat(raters["rater_id"].to_numpy(), limits),
            "community_name": communities["community_name"].to_numpy()[chosen],
            "instance": communities["instance"].to_numpy()[chosen],
            "score": np.concatenate([row[own] for row, own in zip(scores, best)]),
        })

    left = dealt(preferences, ["rater_id"], "rater_block", n_rater, "community_block", n_community)
    right = dealt(embeddings, PAIR, "community_block", n_community, "rater_block", n_rater)
    blocks = ["rater_block", "community_block"]
    return left.groupBy(*blocks).cogroup(right.groupBy(*blocks)).applyInPandas(
        score, "rater_id bigint, community_name string, instance string, score double"
    )


def recommend(ratings: DataFrame, communities: DataFrame, mode: str, min_rated: int, k: int = 10,
              dims: int = DIMS, table: str | None = None) -> DataFrame:
    """Top ``k`` unrated communities per eligible rater, by cosine to the preference vector."""
    opinions = latest_opinions(ratings).select("rater_id", *PAIR, "liked")
    emb = description_embeddings(communities, dims, table).persist()
    prefs = preference_vectors(opinions, emb, mode, min_rated).persist()
    scored = best_of_blocks(prefs, emb, k, dims)
    rated = ratings.select("rater_id", *PAIR).distinct()
    fresh = scored.join(rated, ["rater_id", *PAIR], "left_anti")
    w = Window.partitionBy("rater_id").orderBy(F.col("score").desc(), *PAIR)
    return fresh.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "rater_id", "rank", *PAIR, "score"
    )


def cold_start_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Ten communities for each rater with 30+ opinions, nearest to what they liked."""
    prepare(spark)
    ratings = read_table(spark, tables_dir, "community_ratings")
    communities = read_table(spark, tables_dir, "silver_communities")
    return recommend(ratings, communities, "cold", 30, k)


def warm_start_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Ten unrated communities for each rater with 50+ opinions, by liked-minus-disliked preference."""
    prepare(spark)
    ratings = read_table(spark, tables_dir, "community_ratings")
    communities = read_table(spark, tables_dir, "silver_communities")
    return recommend(ratings, communities, "warm", 50, k)
