"""Recommendations against an all-pairs computation on the same embeddings."""

from __future__ import annotations

import itertools
import re
from collections import defaultdict

import numpy as np
import pytest

from forumlake.plans import embeddings, ratings, recommend
from forumlake.plans.ratings import latest_opinions
from forumlake.session import prepare, read_table


def _vec(idx, w, dims):
    v = np.zeros(dims)
    v[np.asarray(idx, dtype=int)] = w
    return v


@pytest.mark.parametrize("mode,min_rated", [("cold", 30), ("warm", 50)])
def test_recommendations_match_all_pairs(spark, mode, min_rated, request):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    prepare(spark)
    submitted = read_table(spark, d, "community_ratings")
    comms = read_table(spark, d, "silver_communities")
    dims = 64
    got = recommend.recommend(submitted, comms, mode, min_rated, k=10, dims=dims).collect()
    emb = {(r[0], r[1]): _vec(r[2], r[3], dims) for r in recommend.description_embeddings(comms, dims).collect()}
    ops = latest_opinions(submitted).collect()
    by_rater = defaultdict(list)
    for r in ops:
        by_rater[r["rater_id"]].append(r)
    rated = defaultdict(set)
    for r in submitted.select("rater_id", "community_name", "instance").collect():
        rated[r[0]].add((r[1], r[2]))
    keys = sorted(emb)
    mat = np.array([emb[c] for c in keys])
    want = {}
    for rater, rows in by_rater.items():
        if len(rows) < min_rated:
            continue
        liked = [emb[(r["community_name"], r["instance"])] for r in rows
                 if r["liked"] and (r["community_name"], r["instance"]) in emb]
        disliked = [emb[(r["community_name"], r["instance"])] for r in rows
                    if not r["liked"] and (r["community_name"], r["instance"]) in emb]
        p = np.mean(liked, axis=0) if liked else np.zeros(dims)
        if mode == "warm" and disliked:
            p = p - np.mean(disliked, axis=0)
        if not liked and not (mode == "warm" and disliked):
            continue
        p = p / np.linalg.norm(p) if np.linalg.norm(p) > 0 else p
        s = mat @ p
        order = sorted((c for c in range(len(keys)) if keys[c] not in rated[rater]), key=lambda c: (-s[c], keys[c]))
        want[rater] = [round(float(s[c]), 9) for c in order[:10]]
    have = defaultdict(list)
    for r in sorted(got, key=lambda r: (r["rater_id"], r["rank"])):
        have[r["rater_id"]].append(round(r["score"], 9))
        assert (r["community_name"], r["instance"]) not in rated[r["rater_id"]]
    assert set(have) == set(want)
    for rater in want:
        assert np.allclose(have[rater], want[rater], atol=1e-9), rater


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_only_new_texts_are_embedded(spark, request, which, tmp_path):
    folder, table = request.getfixturevalue(which), str(tmp_path / "texts")
    rows = embeddings.community_embeddings(spark, folder, table).collect()
    pairs = {(r.community_name, r.instance) for r in rows}
    assert len(pairs) == len(rows) > 0
    vectors = {r.description: np.array(r.embedding) for r in rows}
    assert all(np.allclose(np.linalg.norm(v), 1, atol=1e-5) and len(v) == embeddings.DIMS for v in vectors.values())
    stored = spark.read.parquet(table).count()
    assert stored == len(vectors)

    near, apart = [], []
    words = {text: {w for w in re.split(r"[\W_]+", text.lower()) if w} for text in vectors}
    for a, b in itertools.combinations(sorted(vectors), 2):
        shared, total = len(words[a] & words[b]), len(words[a] | words[b])
        if shared == 0 or shared * 4 >= total:
            (near if shared else apart).append(float(vectors[a] @ vectors[b]))
    assert len(near) < 10 or len(apart) < 10 or np.mean(near) > np.mean(apart) + 0.2

    texts = spark.createDataFrame([(rows[0].description,), ("A text that is new.",), ("...",), (None,)], "text string")
    assert embeddings.with_embeddings(texts, table).count() == 2
    assert spark.read.parquet(table).count() == stored + 1


def test_blocks_of_raters_and_communities_change_nothing(spark, sf1):
    prepare(spark)
    found = recommend.description_embeddings(read_table(spark, sf1, "silver_communities"), 64).persist()
    opinions = latest_opinions(read_table(spark, sf1, "community_ratings"))
    wanted = recommend.preference_vectors(opinions, found, "cold", 30).persist()
    best = [
        sorted((r.rater_id, -round(r.score, 9)) for r in recommend.best_of_blocks(wanted, found, 3, 64, size).collect())
        for size in (7, 100_000)
    ]
    top = [{rater: [s for _, s in rows][:3] for rater, rows in itertools.groupby(x, lambda r: r[0])} for x in best]
    assert top[0] == top[1] and top[0]


def test_a_very_active_rater_is_cut_into_chunks(spark, sf1):
    prepare(spark)
    opinions = latest_opinions(read_table(spark, sf1, "community_ratings"))
    whole, cut = (ratings.also_liked(opinions, chunk=size) for size in (10_000, 2))
    assert whole.count() and sorted(map(tuple, whole.collect())) == sorted(map(tuple, cut.collect()))
