"""The daily gold merge against an independent DuckDB statement of it."""

from __future__ import annotations

import pytest
from comparison import assert_same_rows, duckdb_rows, rows_of_spark

from forumlake.plans import gold


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_merge_posts_matches_sql(spark, which, request):
    d = request.getfixturevalue(which)
    got = rows_of_spark(gold.merge_posts(spark, d))
    want = duckdb_rows(d, gold.GOLD_POSTS_SQL, ["silver_posts", "feed_config"])
    assert_same_rows(got, want)


def test_sources_sum_to_rows_read(spark, sf01):
    from pyspark.sql import functions as F

    from forumlake.operators.merge import merge_entity, ranked_feed_rows
    from forumlake.session import read_table

    silver = read_table(spark, sf01, "silver_posts")
    feeds = read_table(spark, sf01, "feed_config")
    ranked = ranked_feed_rows(silver, feeds, "posts")
    merged = merge_entity(ranked, "posts", "r", apply_gold_rules=False)
    total = merged.agg(F.sum(F.size("sources"))).first()[0]
    assert total == ranked.count()


def test_count_based_sources_equal_ordered_sightings(spark, odd):
    from pyspark.sql import functions as F

    from forumlake.operators.merge import feed_ranks, merge_entity, ranked_feed_rows
    from forumlake.session import read_table

    for entity in ("posts", "communities"):
        silver = read_table(spark, odd, f"silver_{entity}")
        feeds = read_table(spark, odd, "feed_config")
        ranked = ranked_feed_rows(silver, feeds, entity)
        fast = merge_entity(ranked, entity, "r", ranks=feed_ranks(feeds, entity))
        slow = merge_entity(ranked, entity, "r")
        cmp = [F.col(c) for c in fast.columns if c != "sources"] + [F.array_join("sources", ",")]
        assert fast.select(*cmp).exceptAll(slow.select(*cmp)).count() == 0
        assert slow.select(*cmp).exceptAll(fast.select(*cmp)).count() == 0


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_merge_communities_matches_sql(spark, which, request):
    from forumlake.session import read_table

    d = request.getfixturevalue(which)
    silver = read_table(spark, d, "silver_communities")
    feeds = read_table(spark, d, "feed_config")
    got = rows_of_spark(gold.gold_rows(silver, feeds, "communities"))
    want = duckdb_rows(d, gold.GOLD_COMMUNITIES_SQL, ["silver_communities", "feed_config"])
    assert_same_rows(got, want)
