"""Recommended posts against a plain computation over all communities."""

from __future__ import annotations

from collections import defaultdict

import pytest

from forumlake.plans import recommend_posts
from forumlake.session import prepare, read_table


def plain(ratings, silver, k):
    latest, pairs = {}, defaultdict(set)
    for r in sorted(ratings, key=lambda r: (r.rated_at, r.rating_id)):
        latest[r.rater_id, r.community_name] = r.liked
        pairs[r.rater_id].add((r.community_name, r.instance))
    mean = sum(latest.values()) / len(latest)
    likes = defaultdict(list)
    for (_, name), liked in latest.items():
        likes[name].append(liked)

    scores = {}
    for r in silver:
        if r.post_id and r.community_name.strip():
            key = r.community_name, r.post_id
            scores[key] = max(scores.get(key, r.score), r.score)
    sizes = defaultdict(int)
    for name, _ in scores:
        sizes[name] += 1
    owners = {}
    for name, post in sorted(scores, key=lambda e: (sizes[e[0]], e[0])):
        owners.setdefault(post, name)
    best = {}
    for post, name in sorted(owners.items(), key=lambda e: (-scores[e[1], e[0]], e[0])):
        best.setdefault(name, post)

    def order(rater, name):
        group = {True: 0, None: 1, False: 2}[latest.get((rater, name))]
        return group, -round((sum(likes[name]) + 10 * mean) / (len(likes[name]) + 10), 12), name

    raters = [rater for rater, rated in pairs.items() if len(rated) >= 30]
    return {
        (rater, rank, best[name], name)
        for rater in raters
        for rank, name in enumerate(sorted(best, key=lambda name: order(rater, name))[:k], 1)
    }


@pytest.mark.parametrize("which", ["sf01", "sf1", "odd"])
@pytest.mark.parametrize("k", [10, 45])
def test_posts_come_from_the_likeliest_communities(spark, request, which, k):
    prepare(spark)
    folder = request.getfixturevalue(which)
    ratings, silver = (read_table(spark, folder, name) for name in ("community_ratings", "silver_posts"))
    got = [tuple(r) for r in recommend_posts.recommend_posts(ratings, silver, k=k).collect()]
    want = plain(ratings.collect(), silver.select("post_id", "community_name", "score").collect(), k)
    assert want and len(got) == len(want) and set(got) == want
    assert len({(rater, post) for rater, _, post, _ in got}) == len({(rater, name) for rater, _, _, name in got}) == len(got)


def test_later_ratings_are_not_used(spark, sf1):
    rows = recommend_posts.post_recommendations(spark, sf1).collect()
    earlier = recommend_posts.post_recommendations(spark, sf1, "2025-01-02T00:00:00Z").collect()
    assert len(rows) == 10 * len({r.rater_id for r in rows}) > len(earlier)
