"""Text embeddings kept in a stored table, so that each text is embedded once.

A text's vector counts its words in hashed buckets, at unit length. It depends
on the text alone, which keeps stored vectors right while the corpus grows;
jobs that want rare words to weigh more apply such weights when they read. The
table is keyed by the text's SHA-256, so every job and every community with
the same text share a row, and only new and changed texts are embedded.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.functions.text import words_of
from forumlake.operators.ordered import SIGHTING_ORDER, last_by
from forumlake.session import new_work_dir, prepare, read_table
from forumlake.sources import lake

DIMS = 512
TABLE = "text_key string, embedding array<float>"


def embed(text: Column, dims: int) -> Column:
    """The unit vector of a text that has a word."""

    @F.pandas_udf("array<float>")
    def counted(buckets: pd.Series) -> pd.Series:
        counts = [np.bincount(own, minlength=dims) for own in buckets]
        return pd.Series([(own / np.linalg.norm(own)).astype(np.float32) for own in counts])

    return counted(F.transform(words_of(text), lambda word: F.pmod(F.xxhash64(word), F.lit(dims)).cast("int")))


def with_embeddings(rows: DataFrame, table: str | None = None, dims: int = DIMS) -> DataFrame:
    """Add the ``embedding`` of ``text``; rows whose text has no word are left out.

    Texts that ``table`` lacks are embedded and appended to it first. One
    table holds vectors of one length. Without a table a new one is made.
    """
    spark = rows.sparkSession
    table = table or new_work_dir(spark, "embeddings") + "/texts"
    keyed = rows.where(F.size(words_of(F.col("text"))) > 0).withColumn("text_key", F.sha2("text", 256))
    texts = keyed.groupBy("text_key").agg(F.first("text").alias("text"))
    unknown = texts.join(lake.read_if_written(spark, table, TABLE).select("text_key"), "text_key", "left_anti")
    unknown.select("text_key", embed(F.col("text"), dims).alias("embedding")).write.mode("append").parquet(table)
    return keyed.join(spark.read.schema(TABLE).parquet(table), "text_key").drop("text_key")


def community_embeddings(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Each community's current description with its embedding from the stored table."""
    prepare(spark)
    pair = ["community_name", "instance"]
    latest = read_table(spark, tables_dir, "silver_communities").groupBy(*pair).agg(
        last_by(["description"], SIGHTING_ORDER, "last")
    )
    described = with_embeddings(latest.select(*pair, F.col("last.description").alias("text")), table)
    return described.select(*pair, F.col("text").alias("description"), "embedding")
