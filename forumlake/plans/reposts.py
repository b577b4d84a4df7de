"""Posts whose text nearly repeats an earlier one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.functions.text import words_of
from forumlake.operators.ordered import SIGHTING_ORDER, order_struct, valid_post_id
from forumlake.operators.similarity import similar_sets
from forumlake.session import prepare, read_table

MIN_WORDS = 20
SHARED_PERCENT = 80


def word_triples(words: Column) -> Column:
    """Distinct runs of three consecutive words as 64-bit hashes, in ascending order."""
    at = F.sequence(F.lit(1), F.size(words) - 2)
    triple = lambda k: F.xxhash64(F.element_at(words, k), F.element_at(words, k + 1), F.element_at(words, k + 2))
    triples = F.array_sort(F.array_distinct(F.transform(at, triple)))
    return F.when(F.size(words) >= 3, triples).otherwise(F.array().cast("array<bigint>"))


def near_copies(posts: DataFrame, min_words: int = MIN_WORDS, percent: int = SHARED_PERCENT) -> DataFrame:
    """For each post, the first earlier post with nearly its text: ``post_id, original_post_id, similarity``.

    ``posts`` has one row for each ``post_id`` with its ``text`` and the time
    it was ``first_seen``. Texts with the same word triples form one class,
    which is compared once, whatever the number of its posts.
    """
    words = posts.select("post_id", "first_seen", words_of(F.col("text")).alias("words"))
    known = words.where(F.size("words") >= min_words).select("post_id", "first_seen", word_triples(F.col("words")).alias("elements"))
    known = known.withColumn("id", F.xxhash64("elements")).checkpoint()
    begin = F.min(F.struct("first_seen", "post_id")).alias("begin")
    classes = known.groupBy("id").agg(begin, F.first("elements").alias("elements")).checkpoint()
    pairs = similar_sets(classes.select("id", "elements"), percent).withColumn("similarity", F.col("shared") / F.col("total"))
    back = F.struct(F.col("other_id").alias("id"), F.col("id").alias("other_id"), "similarity")
    links = pairs.select(F.inline(F.array(F.struct("id", "other_id", "similarity"), back)))
    links = links.union(classes.select("id", "id", F.lit(1.0)))
    begins = classes.select(F.col("id").alias("other_id"), "begin")
    first = links.join(begins, "other_id").groupBy("id").agg(F.min(F.struct("begin", "similarity")).alias("first"))
    found = known.select("post_id", "first_seen", "id").join(first, "id")
    return found.where(F.col("first.begin") < F.struct("first_seen", "post_id")).select(
        "post_id", F.col("first.begin.post_id").alias("original_post_id"), "first.similarity"
    )


def reposted_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts of at least 20 words that share 80% of their word triples with an earlier post.

    A post's text is that of its latest sighting. Readers need not be shown
    the same text twice.
    """
    prepare(spark)
    rows = read_table(spark, tables_dir, "silver_posts").where(valid_post_id())
    posts = rows.groupBy("post_id").agg(
        F.min("snapshot_hour").alias("first_seen"),
        F.max_by(F.struct("body"), order_struct(SIGHTING_ORDER)).getField("body").alias("text"),
    )
    return near_copies(posts.where(F.col("text").isNotNull()))
