"""The pipeline from end to end: clean documents survive, copies and junk do not."""

from __future__ import annotations

import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    kept = {"start": docs}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), f"test-{name}")
        assert docs.schema.names == kept["start"].schema.names
        assert docs.groupBy("doc_id").count().where("count > 1").isEmpty()
        kept[name] = docs
    good, bad = (labels.where(F.col("quality") == q) for q in (1, 0))
    count = lambda name, some: kept[name].join(some, "doc_id", "left_semi").count()
    assert count("quality", good) >= 0.97 * count("start", good)
    assert count("quality", bad) <= 0.1 * count("start", bad)
    assert kept["near_duplicates"].count() < kept["quality"].count()
    packed = corpus_pipeline.STAGES[4][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_the_language_found_replaces_a_wrong_one(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    english = docs.where("lang = 'en'").orderBy("doc_id").limit(40).agg(F.array_join(F.collect_list("text"), "\n"))
    wrong = spark.createDataFrame([(-1, english.head()[0], "de", "made up for this test", 0)], docs.schema)
    found = corpus_pipeline.known_language(spark, docs.union(wrong), folder)
    assert [row.lang for row in found.where("doc_id = -1").collect()] == ["en"]


def test_odd_rows_go_through(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert corpus_pipeline.run(spark, odd).count() > 0
