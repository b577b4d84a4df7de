"""Community categories: stable between runs, and alike texts together."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumlake.plans import categories
from forumlake.session import prepare

CARD = "community_name string, instance string, title string, description string, snapshot_hour string, source_file string, pos int"


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_categories_are_stable_and_count_every_community(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = categories.community_categories(spark, folder).collect()
    pairs = {(r.community_name, r.instance): r.category for r in rows}
    assert len(pairs) == len(rows) > 100
    sizes = {}
    for r in rows:
        sizes[r.category] = sizes.get(r.category, 0) + 1
    assert len(sizes) > 5 and all(r.n_communities == sizes[r.category] and r.words for r in rows if r.category is not None)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = categories.community_categories(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert {(r.community_name, r.instance): r.category for r in again} == pairs


def test_topics_part_and_are_ranked_by_likes(spark):
    prepare(spark)
    topics = {"garden": "soil seeds roses compost pruning".split(), "chess": "openings endgame rook gambit blitz".split()}
    rows = [
        (f"{topic}{k}", "a.example", topic, " ".join(three), "2025-01-01", "f", k)
        for topic, words in topics.items() for k, three in enumerate(itertools.combinations(words, 3))
    ]
    rows.append(("wordless", "a.example", "...", None, "2025-01-01", "f", 99))
    communities = spark.createDataFrame(rows, CARD)
    opinions = communities.select("community_name", "instance", F.col("title").isin("chess", "...").alias("liked"))
    found = {r.community_name: r for r in categories.categorise(communities, opinions, k=2).collect()}
    assert found["wordless"].category is None and found["wordless"].n_communities is None
    for topic, rank, rate in (("chess", 1, 1.0), ("garden", 2, 0.0)):
        own = [r for name, r in found.items() if name.startswith(topic)]
        assert len({r.category for r in own}) == 1 and own[0].words[0] == topic
        assert {(r.like_rank, r.like_rate, r.n_communities, r.n_opinions) for r in own} == {(rank, rate, 10, 10)}
    assert not categories.categorise(communities.limit(0), opinions).count()


def test_first_centres_differ():
    vectors = np.array([[1.0, 0], [1, 0], [0, 1], [0.6, 0.8]])
    assert categories.first_centres(vectors, 3).tolist() == [[1, 0], [0, 1], [0.6, 0.8]]
    assert len(categories.first_centres(vectors, 9)) == 3
