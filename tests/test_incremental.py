"""Incremental tables: upserting days in any order, or twice, equals one pass."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from forumlake.plans import communities, posts
from forumlake.session import prepare, read_table


def _same(a, b):
    cols = [F.col(c) for c in a.columns]
    return a.select(*cols).exceptAll(b.select(*cols)).count() == 0 and b.select(*cols).exceptAll(
        a.select(*cols)
    ).count() == 0


def test_current_state_upserts_in_any_order(spark, sf001, tmp_path):
    prepare(spark)
    rows = read_table(spark, sf001, "silver_posts")
    days = sorted(r[0] for r in rows.select(F.to_date("snapshot_hour")).distinct().collect())
    batches = [days[i:i + 7] for i in range(0, len(days), 7)]
    order = batches[:]
    random.Random(3).shuffle(order)
    order.append(batches[0])  # a replayed batch
    root = str(tmp_path / "state")
    for b in order:
        posts.upsert_current_state(rows.where(F.to_date("snapshot_hour").isin(b)), root)
    assert _same(posts.read_current_state(spark, root), posts.post_current_state(spark, sf001))


def test_an_upsert_rewrites_only_its_range_of_ids(spark, sf01, tmp_path):
    prepare(spark)
    rows, root = read_table(spark, sf01, "silver_posts"), str(tmp_path / "state")
    posts.upsert_current_state(rows, root, id_range=1000)
    before = {path: path.stat().st_mtime_ns for path in (tmp_path / "state").rglob("*.parquet")}
    newest = rows.agg(F.max("post_id")).first()[0]
    posts.upsert_current_state(rows.where(F.col("post_id") == newest), root, id_range=1000)
    after = {path: path.stat().st_mtime_ns for path in (tmp_path / "state").rglob("*.parquet")}
    assert {path.parent.name for path in before.keys() - after.keys()} == {f"id_range={newest // 1000}"}
    assert all(after[path] == before[path] for path in before.keys() & after.keys()) and len(before) > 3
    assert _same(posts.read_current_state(spark, root), posts.post_current_state(spark, sf01))


def test_history_merges_equal_one_pass(spark, sf01, tmp_path):
    prepare(spark)
    rows, root = read_table(spark, sf01, "silver_communities"), str(tmp_path / "history")
    weeks = [rows.where(F.weekofyear("snapshot_hour") % 4 == k) for k in range(4)]
    silver = rows.limit(0)
    # Each batch holds weeks from the whole period, so most of its rows are late.
    for k in (2, 0, 3, 1):
        silver = silver.unionByName(weeks[k])
        communities.merge_history(weeks[k], silver, root)
    cols = ["community_name", "instance", "valid_from", "valid_to", "title", "description", "is_nsfw", "is_current"]
    full = communities.history_versions(rows).select(*cols)
    assert _same(spark.read.parquet(root).select(*cols), full)
    current = rows.where(F.to_date("snapshot_hour") == rows.agg(F.to_date(F.max("snapshot_hour"))).first()[0])
    assert len(communities.merge_history(current, rows, root)) < communities.HISTORY_BUCKETS


def test_a_late_row_splits_a_version(spark, tmp_path):
    prepare(spark)
    kind = "community_name string, instance string, snapshot_hour timestamp_ltz, source_file string, pos int, title string, description string, is_nsfw boolean"

    def seen(*sightings):
        rows = [("c", "a.example", dt.datetime(2025, 1, 1, hour), "f", 0, title, "", False) for hour, title in sightings]
        return spark.createDataFrame(rows, kind)

    root, first, late = str(tmp_path), seen((1, "A"), (2, "A"), (3, "A"), (4, "A")), seen((2, "B"))
    assert communities.merge_history(first, first, root)
    assert not communities.merge_history(first, first, root)
    late = late.withColumn("source_file", F.lit("g"))
    assert communities.merge_history(late, first.unionByName(late), root)
    found = spark.read.parquet(root).orderBy("valid_from", "from_file").select(F.hour("valid_from"), "title", "is_current").collect()
    assert [tuple(r) for r in found] == [(1, "A", False), (2, "B", False), (3, "A", True)]
