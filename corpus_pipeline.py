"""From raw documents to packed training sequences.

Each stage works on everything its predecessor kept. Stages are functions of
``(spark, docs, tables_dir)``; their results are written and read again, so a
lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.llm import language_crf, line_rules, packing, simhash, substring_dedup
from forumlake.llm.tables import read_table, stored


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with letters, each with the language found in its text in place of the one given."""
    model = language_crf.learn_languages(docs)
    found = docs.withColumn("_found", language_crf.detect_language(F.col("text"), model))
    kept = found.where(F.col("_found.lang") != language_crf.UNKNOWN)
    return kept.withColumn("lang", F.col("_found.lang")).select(*docs.columns)


def clean_prose(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the line rules, without the lines that fail."""
    kept = line_rules.clean_lines(docs).where("kept").withColumn("text", F.col("cleaned_text"))
    return _measured(kept).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.first_of_each_group(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of earlier ones; those left without words go."""
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    kept = substring_dedup.drop_repeated_passages(docs, carry=others).where("n_removed < n_words")
    return _measured(kept.withColumnRenamed("kept_text", "text")).select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents packed into sequences beside their lexical neighbours."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("language", known_language),
    ("quality", clean_prose),
    ("near_duplicates", distinct_documents),
    ("passages", distinct_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
