"""Topical categories of communities, and how raters like them.

Communities are clustered by the words of their title and description:
spherical k-means over the stored text embeddings. Only the centres pass
through Spark's driver. Weights are summed as whole numbers, which makes a
round's centres, and so the categories, the same in every run.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlake.functions.text import has_visible_char, words_of
from forumlake.operators.ordered import SIGHTING_ORDER, last_by
from forumlake.plans.embeddings import DIMS
from forumlake.plans.ratings import latest_opinions
from forumlake.plans.recommend import PAIR, weighted_embeddings
from forumlake.session import prepare, read_table

# Vectors among which the first centres are sought; every vector takes part in the rounds.
SEED_VECTORS = 2000
# Whole units that a weight of 1 counts for in sums.
UNITS = 1_000_000


def _dense(idx, weights, dims: int) -> np.ndarray:
    out = np.zeros((len(idx), dims))
    for row, places, values in zip(out, idx, weights):
        row[np.asarray(places, dtype=np.int64)] = values
    return out


def first_centres(vectors: np.ndarray, k: int) -> np.ndarray:
    """``k`` or fewer vectors, each the one least like those before it."""
    chosen = [0]
    nearest = vectors @ vectors[0]
    while len(chosen) < k and nearest.min() < 1 - 1e-9:
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    return vectors[chosen]


def nearest_centre(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add each vector's ``category``: the centre of largest cosine, the first of equals."""
    dims = centres.shape[1]

    @F.pandas_udf("int")
    def nearest(idx: pd.Series, w: pd.Series) -> pd.Series:
        scores = np.round(_dense(idx, w, dims) @ centres.T, 9)
        return pd.Series(scores.argmax(axis=1).astype(np.int32))

    return vectors.withColumn("category", nearest("idx", "w"))


def cluster(vectors: DataFrame, k: int, rounds: int, dims: int = DIMS) -> DataFrame:
    """Add a ``category`` below ``k`` to sparse unit vectors (``idx``, ``w``) of communities."""
    seeds = vectors.orderBy(F.xxhash64(*PAIR), *PAIR).limit(SEED_VECTORS).select("idx", "w").toPandas()
    if seeds.empty:
        return vectors.withColumn("category", F.lit(None).cast("int"))
    centres = first_centres(_dense(seeds["idx"], seeds["w"], dims), k)
    for _ in range(rounds):
        entries = nearest_centre(vectors, centres).select("category", F.explode(F.arrays_zip("idx", "w")).alias("e"))
        sums = entries.groupBy("category", "e.idx").agg(F.sum(F.round(F.col("e.w") * UNITS).cast("bigint")).alias("s"))
        moved = np.zeros_like(centres)
        for category, place, total in sums.collect():
            moved[category, place] = total
        length = np.linalg.norm(moved, axis=1, keepdims=True)
        moved = np.where(length > 0, moved / np.maximum(length, 1), centres)
        if np.array_equal(moved, centres):
            break
        centres = moved
    return nearest_centre(vectors, centres)


def typical_words(texts: DataFrame, n: int = 5) -> DataFrame:
    """``category, words``: the words whose communities gather most in the category.

    A word scores the communities of the category that use it, times their
    share of all communities that use it.
    """
    used = texts.select("category", F.explode(F.array_distinct(words_of(F.col("text")))).alias("word"))
    counts = used.groupBy("category", "word").agg(F.count(F.lit(1)).alias("own"))
    totals = counts.groupBy("word").agg(F.sum("own").alias("total"))
    scored = counts.join(totals, "word").withColumn("score", F.col("own") * F.col("own") / F.col("total"))
    place = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("score"), "word"))
    best = scored.withColumn("place", place).where(F.col("place") <= n)
    words = F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda e: e["word"])
    return best.groupBy("category").agg(words.alias("words"))


def categorise(communities: DataFrame, opinions: DataFrame, k: int = 20, rounds: int = 10) -> DataFrame:
    """Every community with its category, the category's typical words and its raters' share of likes.

    ``like_rank`` orders the categories that have opinions, best liked first.
    Communities without a word in title or description are in no category.
    """
    latest = communities.where(has_visible_char(F.col("community_name"))).groupBy(*PAIR).agg(
        last_by(["title", "description"], SIGHTING_ORDER, "last")
    )
    texts = latest.select(*PAIR, F.concat_ws(" ", "last.title", "last.description").alias("text"))
    vectors = weighted_embeddings(texts).persist()
    found = texts.join(cluster(vectors, k, rounds).select(*PAIR, "category"), PAIR, "left").checkpoint()
    vectors.unpersist()

    grouped = found.where(F.col("category").isNotNull())
    likes = grouped.join(opinions, PAIR).groupBy("category").agg(
        F.count(F.lit(1)).alias("n_opinions"), F.avg(F.col("liked").cast("int")).alias("like_rate")
    )
    # One row for each category, so one task ranks them.
    likes = likes.withColumn("like_rank", F.row_number().over(Window.orderBy(F.desc("like_rate"), "category")))
    sizes = grouped.groupBy("category").agg(F.count(F.lit(1)).alias("n_communities"))
    about = sizes.join(typical_words(grouped), "category", "left").join(likes, "category", "left")
    return found.drop("text").join(F.broadcast(about), "category", "left").select(
        *PAIR, "category", "words", "n_communities", F.coalesce("n_opinions", F.lit(0)).alias("n_opinions"),
        "like_rate", "like_rank",
    )


def community_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities by topic, with how much raters like each topic."""
    prepare(spark)
    opinions = latest_opinions(read_table(spark, tables_dir, "community_ratings")).select(*PAIR, "liked")
    return categorise(read_table(spark, tables_dir, "silver_communities"), opinions)
