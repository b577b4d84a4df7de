"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumlake.llm import hard_negatives


def plain_negatives(rows, anchors):
    """``rows`` are ``(id, label, vector)``; every anchor is scored against all of them."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors = np.floor(256 * np.array([r[2] for r in rows], dtype=np.float64)).astype(np.int64)
    out = []
    for at in np.flatnonzero(np.isin(ids, anchors)):
        scores = vectors @ vectors[at]
        order = [k for k in np.lexsort((ids, -scores)) if k != at]
        for p in [k for k in order if labels[k] == labels[at]][:5]:
            hard = [n for n in order if labels[n] != labels[at] and 80 * scores[p] <= 100 * scores[n] <= 100 * scores[p]]
            out += [(ids[at], ids[p], rank + 1, ids[n], scores[p], scores[n]) for rank, n in enumerate(hard[:5])]
    return sorted(tuple(map(int, row)) for row in out)


def test_every_embedding(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    table = spark.read.parquet(f"{folder}/embeddings.parquet").toPandas()
    rows = [(i, (x + 1) % 10 if i % 7 == 0 else x, v) for i, v, x in zip(table.vec_id, table.embedding, table.label)]
    want = plain_negatives(rows, [i for i in table.vec_id if i % 100 == 0])
    assert len(want) > 100
    assert sorted(map(tuple, hard_negatives.embedding_negatives(spark, folder).collect())) == want


@pytest.fixture(scope="module")
def odd_rows():
    rng = np.random.default_rng(5)
    points = rng.normal(size=(400, 20)).round(2) + rng.normal(size=(8, 20))[rng.integers(0, 8, 400)]
    points[100:200] = points[7]  # many ties
    return [(k, "abc"[k * k % 3], points[k].tolist()) for k in range(400)]


def test_odd_rows_in_small_shards(spark, monkeypatch, odd_rows):
    monkeypatch.setattr(hard_negatives, "SHARD_VECTORS", 90)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 12)
    nan, inf, vector = float("nan"), float("inf"), [1.0] * 20
    more = [(500, None, vector), (510, "a", None), (520, "a", [nan] * 20), (530, "a", [inf] * 20), (None, "a", vector)]
    more += [(540, "a", [None] * 20), (550, "a", [1.0] * 19), odd_rows[10], odd_rows[11], (10, "z", vector)]
    rows = [(*r, 1) for r in odd_rows + more]
    df = spark.createDataFrame(rows, "vec_id long, label string, embedding array<double>, rank int").repartition(3)
    asked = df.where((F.col("vec_id") % 10 == 0) | F.col("vec_id").isNull())
    want = plain_negatives(odd_rows, range(0, 400, 10))
    assert sorted(map(tuple, hard_negatives.mine(df, asked).collect())) == want
    assert hard_negatives.mine(df.limit(0), df.limit(0)).collect() == []
    assert hard_negatives.mine(df, df.where("vec_id = 500")).collect() == []


def test_summaries_bound_every_score(odd_rows):
    vectors = np.floor(256 * np.array([r[2] for r in odd_rows])).astype(np.int64)
    scores = vectors @ vectors.T
    gaps = []
    for means, deviations in hard_negatives.summaries(vectors):
        slack = deviations @ deviations.T
        assert (np.abs(scores - means @ means.T) <= slack + 1e-6 * np.abs(scores) + 1e-3).all()
        gaps.append(slack.mean())
    assert gaps == sorted(gaps, reverse=True)
