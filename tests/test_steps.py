"""Build steps as queries: union checks, exploded counts, per-listing dedup, partition paths."""

from __future__ import annotations

import plain_silver as ref
import pytest

from forumlake.plans import steps
from forumlake.session import read_table


def test_union_feeds_rejects_widened_types(spark):
    a = spark.createDataFrame([(1,)], "score bigint")
    b = spark.createDataFrame([(1.0,)], "score double")
    with pytest.raises(ValueError):
        steps.union_feeds({"hot": a, "new": b}, "posts")
    u = steps.union_feeds({"hot": a, "new": a}, "posts")
    assert sorted(r["gold_rank"] for r in u.collect()) == [0, 1]


def test_union_feeds_query_keeps_every_configured_row(spark, odd):
    u = steps.feed_union(spark, odd)
    assert u.count() == steps.silver_collect(spark, odd).count()


def test_explode_and_dedup_match_python(spark, odd):
    files = [(r[0], r[1]) for r in read_table(spark, odd, "snapshot_files").select("file_key", "payload").collect()]
    n_views = sum(len(listing) for e in ("posts", "communities") for _, listing, *_ in ref.chosen_files(files, e))
    assert steps.explode_listing(spark, odd).count() == n_views
    want = {}
    for key, listing, *_ in ref.chosen_files(files, "communities"):
        seen = {}
        for pos, v in enumerate(listing):
            c = ref.get(v, "community")
            name = ref.as_text(ref.get(c, "name")) if isinstance(c, dict) else None
            if name:
                seen.setdefault(name, []).append(pos)
        for name, ps in seen.items():
            if len(ps) > 1:
                want[(key, name)] = (ps[0], len(ps))
    got = {(r["file_key"], r["community_name"]): (r["kept_pos"], r["n_views"])
           for r in steps.dedup_within_snapshot(spark, odd).collect()}
    assert got == want


def test_time_partitions_are_zero_padded(spark, sf001):
    rows = steps.time_partitions(spark, sf001).collect()
    for r in rows:
        assert r["file_key"].split("/")[3:7] == r["hour_path"].split("/")
        assert r["hour_path"].startswith(r["day_path"])
