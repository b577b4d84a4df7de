"""Bronze reports, estimates, clusters and samplers against brute-force statements."""

from __future__ import annotations

from collections import defaultdict

import pytest
import plain_silver as ref
from pyspark.sql import functions as F

from forumlake.plans import graph, ratings, sketches
from forumlake.session import read_table


def _files(spark, d):
    return [(r[0], r[1]) for r in read_table(spark, d, "snapshot_files").select("file_key", "payload").collect()]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_estimates_within_bounds(spark, request, which):
    d = request.getfixturevalue(which)
    p = read_table(spark, d, "silver_posts").withColumn("day", F.to_date("snapshot_hour"))
    ok = F.col("post_id").isNotNull() & (F.col("post_id") != 0)
    exact = {
        (r["day"], r["source"]): (r["a"], r["b"])
        for r in p.groupBy("day", "source").agg(
            F.count_distinct(F.when(ok, F.col("post_id"))).alias("a"),
            F.count_distinct(F.when(ok, F.col("creator_id"))).alias("b"),
        ).collect()
    }
    est = sketches.distinct_posts_approx(spark, d).collect()
    assert len(est) == len(exact)
    for r in est:
        a, b = exact[(r["day"], r["source"])]
        assert abs(r["est_posts"] - a) <= 0.05 * a
        assert abs(r["est_creators"] - b) <= 0.05 * b
    scores = defaultdict(list)
    for r in p.select("source", "score").collect():
        scores[r["source"]].append(r["score"])
    for r in sketches.score_quantiles_approx(spark, d).collect():
        vals = sorted(scores[r["source"]])
        n = len(vals)
        assert r["n_rows"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)
    total = p.count()
    counts = defaultdict(int)
    for r in p.select("community_name").collect():
        counts[r[0]] += 1
    got = {r["community_name"]: r["est_rows"] for r in sketches.heavy_hitter_communities(spark, d).collect()}
    for name, n in counts.items():
        if n >= 0.01 * total:
            assert name in got and abs(got[name] - n) <= 0.001 * total
    assert all(counts[n] >= 0.009 * total for n in got)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_clusters_match_union_find(spark, request, which):
    d = request.getfixturevalue(which)
    p = read_table(spark, d, "silver_posts").where("post_id IS NOT NULL AND post_id <> 0")
    members = defaultdict(set)
    for r in p.select("creator_id", "community_name").distinct().collect():
        members[r[0]].add(r[1])
    shared = defaultdict(int)
    for comms in members.values():
        cs = sorted(comms)
        for i in range(len(cs)):
            for j in range(i + 1, len(cs)):
                shared[(cs[i], cs[j])] += 1
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (a, b), n in shared.items():
        if n >= 3:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r["community_name"]: (r["component"], r["size"])
           for r in graph.community_affinity_components(spark, d).collect()}
    assert got == want


def test_communities_to_rate_is_valid_and_reproducible(spark, sf01):
    a = ratings.communities_to_rate(spark, sf01, seed=11)
    rows = a.collect()
    again = {tuple(r) for r in ratings.communities_to_rate(spark, sf01, seed=11).collect()}
    assert {tuple(r) for r in rows} == again
    rated = {tuple(r) for r in read_table(spark, sf01, "community_ratings")
             .select("rater_id", "community_name", "instance").collect()}
    per = defaultdict(set)
    for r in rows:
        assert tuple(r) not in rated
        per[r["rater_id"]].add((r["community_name"], r["instance"]))
    known = {tuple(r) for r in read_table(spark, sf01, "silver_communities")
             .select("community_name", "instance").distinct().collect() if r[0].strip()}
    raters = {r[0] for r in rated}
    for rater in raters:
        candidates = {c for c in known if (rater, *c) not in rated}
        assert len(per[rater]) == min(10, len(candidates))
        assert per[rater] <= candidates


def _auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("which", ["sf01", "sf1"])
def test_like_predictor_beats_rater_baseline(spark, request, which):
    d = request.getfixturevalue(which)
    opinions, communities = (read_table(spark, d, name) for name in ("community_ratings", "silver_communities"))
    preds = ratings.like_predictions(opinions, communities).collect()
    auc = _auc([(r["p_like"], r["liked"]) for r in preds])
    train = defaultdict(list)
    for r in ratings.latest_opinions(opinions).where(F.col("rated_at") < ratings.PREDICT_CUTOFF).collect():
        train[r.rater_id].append(r.liked)
    own = {rater: sum(likes) / len(likes) for rater, likes in train.items()}
    assert auc >= max(0.70, 0.05 + _auc([(own.get(r["rater_id"], 0.5), r["liked"]) for r in preds]))
    assert all(0.0 <= r["p_like"] <= 1.0 for r in preds)


def round_half_up(x):
    from decimal import ROUND_HALF_UP, Decimal

    return Decimal(repr(x)).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
