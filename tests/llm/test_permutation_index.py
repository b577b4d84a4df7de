"""Neighbours against brute force."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from forumlake.llm import permutation_index


def brute_force(ids, vectors, queries, count):
    vectors = vectors.astype(np.float64)
    norms = np.sqrt((vectors**2).sum(axis=1))
    out = {}
    for i in queries:
        at = int(np.flatnonzero(ids == i)[0])
        scores = (vectors * vectors[at]).sum(axis=1) / (norms * norms[at])
        order = [k for k in np.lexsort((ids, -scores)) if ids[k] != i][:count]
        out[int(i)] = [(int(ids[k]), float(scores[k])) for k in order]
    return out


def test_recall_on_embeddings(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").toPandas()
    ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["embedding"].to_numpy())
    want = brute_force(ids, vectors, ids[ids % 50 == 0], 5)
    got = permutation_index.similar_embeddings(spark, folder).collect()
    assert len(got) == 5 * len(want)
    exact = {(q, i): s for q, found in want.items() for i, s in found}
    hits = [(r.query_id, r.vec_id) in exact for r in got]
    assert np.mean(hits) >= 0.9
    assert all(abs(exact[r.query_id, r.vec_id] - r.score) < 1e-12 for r, hit in zip(got, hits) if hit)


def test_odd_vectors_ties_and_shards(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(300, 8)).astype(np.float32)
    rows = [(k, points[k].tolist(), "x") for k in range(300)]
    rows += [(k, points[0].tolist(), "x") for k in range(400, 460)] + [(400, points[0].tolist(), "x")]
    usable = len(rows)
    nan, inf = float("nan"), float("inf")
    rows += [(500, None, "x"), (550, [0.0] * 8, "x"), (600, [nan] * 8, "x"), (650, [1.0, None] * 4, "x"), (700, [inf] * 8, "x")]
    rows += [(None, points[1].tolist(), "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string")
    asked = df.where((F.col("vec_id") % 50 == 0) | F.col("vec_id").isNull())
    got = {}
    for r in permutation_index.nearest_neighbours(df, asked, shard_vectors=100).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    ids, at = np.unique([r[0] for r in rows[:usable]], return_index=True)
    want = brute_force(ids, np.array([rows[k][1] for k in at], dtype=np.float32), ids[ids % 50 == 0], 5)
    assert {q: found for q, found in got.items()} == {q: [i for i, _ in found] for q, found in want.items()}
    few = df.where(F.col("vec_id").isin(0, 1, 2, 500))
    assert permutation_index.nearest_neighbours(few, few.where("vec_id = 0")).count() == 2
    assert permutation_index.nearest_neighbours(df.limit(0), df.limit(0)).collect() == []
