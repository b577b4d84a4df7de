"""Trees on known functions, and quality scores on documents kept from learning."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from forumlake.llm import boosted_trees


def walk(forest, row):
    """One row down every tree, node by node."""
    total = forest.start
    for feature, threshold, value in zip(forest.feature, forest.threshold, forest.value):
        node = 0
        while node < len(feature):
            node = 2 * node + 1 + (row[feature[node]] > threshold[node])
        total += value[node - len(feature)]
    return 1 / (1 + np.exp(-total))


def test_trees_learn_an_exclusive_or():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(4000, 5))
    labels = ((rows[:, 1] > 0) != (rows[:, 3] > 0.5)).astype(float)
    forest = boosted_trees.grow(rows[:3000], labels[:3000])
    scores = forest.predict(rows[3000:])
    assert ((scores > 0.5) == labels[3000:]).mean() > 0.95
    assert np.allclose(scores[:50], [walk(forest, row) for row in rows[3000:3050]])
    assert np.allclose(boosted_trees.grow(rows[:0], labels[:0]).predict(rows[:3]), 0.5)


def test_statistics_do_not_depend_on_neighbours():
    texts = ["Aa b, c! 12 #x aa aa", None, "", "é " * 2000, "one"]
    together = boosted_trees.statistics(pa.array(texts))
    alone = np.concatenate([boosted_trees.statistics(pa.array([text])) for text in texts])
    assert np.allclose(together, alone) and not together[1, 0]


def test_a_long_text_has_the_statistics_of_its_half():
    rng = np.random.default_rng(1)
    words = [f"word{k}" for k in rng.integers(0, 3000, 700_000)]
    texts = [" ".join(words[:size]) for size in (700_000, 350_000, 30_000)]
    rows = boosted_trees.statistics(pa.array(texts))
    lengths = [boosted_trees.FEATURES.index(name) for name in ("words", "line_length")]
    rows = np.delete(rows, lengths, axis=1)
    assert len(texts[0]) > 5_000_000 and np.allclose(rows, rows[0], rtol=0.01, atol=0.001)
    share = np.mean([len(set(words[k : k + 1000])) / 1000 for k in range(0, 30_000, 1000)])
    assert np.allclose(boosted_trees.statistics(pa.array(texts[2:]))[0, boosted_trees.FEATURES.index("distinct_words")], share)


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = boosted_trees.document_quality(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scored.join(labels, "doc_id").where("held_out").groupBy("quality").agg(F.avg("predicted").alias("share"), F.count("*")).collect()
    share = {r.quality: r.share for r in rows}
    assert share[1] > 0.98 and share[0] < 0.1
    odd = boosted_trees.document_quality(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    assert odd.where("score BETWEEN 0 AND 1 AND held_out IS NOT NULL").count() == odd.count()
