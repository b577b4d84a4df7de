"""Strict silver, strict polling, outages, and repair and upgrade of a stored lake."""

from __future__ import annotations

import datetime as dt
import json
import os

import plain_silver as ref
import pytest
from pyspark.sql import functions as F

from forumlake import contracts as C
from forumlake.operators.quality import SchemaGateError
from forumlake.plans import audits, lake_care, posts, silver
from forumlake.session import prepare, read_table
from forumlake.sources import lake

TEXT, NUMBER, FLAG = str, int, bool
POST_TYPES = {
    "title": ("post", "name", TEXT), "body": ("post", "body", TEXT), "url": ("post", "url", TEXT),
    "community_name": ("community", "name", TEXT), "creator_name": ("creator", "name", TEXT),
    "post_id": ("post", "id", NUMBER), "community_id": ("community", "id", NUMBER),
    "creator_id": ("creator", "id", NUMBER), "score": ("counts", "score", NUMBER),
    "num_comments": ("counts", "comments", NUMBER), "upvotes": ("counts", "upvotes", NUMBER),
    "downvotes": ("counts", "downvotes", NUMBER), "is_nsfw": ("post", "nsfw", FLAG),
    "featured_community": ("post", "featured_community", FLAG), "featured_local": ("post", "featured_local", FLAG),
    "published_date": ("post", "published", TEXT),
}
COMMUNITY_TYPES = {
    "community_name": ("community", "name", TEXT), "title": ("community", "title", TEXT),
    "description": ("community", "description", TEXT), "url": ("community", "actor_id", TEXT),
    "icon": ("community", "icon", TEXT), "banner": ("community", "banner", TEXT),
    "published_date": ("community", "published", TEXT), "is_nsfw": ("community", "nsfw", FLAG),
    "subscribers": ("counts", "subscribers", NUMBER), "posts_count": ("counts", "posts", NUMBER),
    "comments_count": ("counts", "comments", NUMBER), "users_active_week": ("counts", "users_active_week", NUMBER),
}


def kept(listing, entity):
    names = set()
    for view in listing:
        post, community = ref.get(view, "post"), ref.get(view, "community")
        if entity == "posts":
            if isinstance(post, dict) and post and isinstance(community, dict) and community:
                yield view
        else:
            name = ref.as_text(ref.get(community, "name"))
            if name and name not in names:
                names.add(name)
                yield view


def faults(view, entity):
    found = set()
    for column, (part, field, kind) in (POST_TYPES if entity == "posts" else COMMUNITY_TYPES).items():
        value = ref.get(ref.get(view, part), field)
        if value is not ref.MISSING and value is not None and type(value) is not kind:
            found.add(column)
        if column == "published_date" and ref.parse_time(value) is None:
            found.add(column)
    for part in ("creator", "counts") if entity == "posts" else ("counts",):
        if not isinstance(view.get(part), (dict, type(None))):
            found.add(part)
    return found


@pytest.mark.parametrize("which", ["sf01", "sf1"])
def test_strict_silver(spark, request, which, tmp_path):
    folder, root = request.getfixturevalue(which), str(tmp_path / "lake")
    files = [tuple(r) for r in read_table(spark, folder, "snapshot_files").select("file_key", "payload").collect()]
    got = {r.file_key: r for r in silver.strict_silver_job(spark, folder, root).collect()}
    want = {}
    for entity, build in (("posts", ref.silver_posts), ("communities", ref.silver_communities)):
        rows = [r["source_file"] for r in build(files, silver.DEFAULT_AS_OF, "run")]
        for key, listing, *_ in ref.chosen_files(files, entity):
            bad = sorted(set().union(*(faults(view, entity) for view in kept(listing, entity))))
            want[key] = (entity, not bad, bad, 0 if bad else rows.count(key))
    assert {k: (r.entity, r.accepted, r.bad_fields, r.rows_out) for k, r in got.items()} == want
    assert {r.accepted for r in got.values()} == {True, False}
    aside = {
        r.file_key: r.reason for e in C.ENTITIES for r in silver.read_quarantine(spark, root, e).collect()
        if r.reason.startswith("rejected")
    }
    assert aside == {k: "rejected: " + ", ".join(v[2]) for k, v in want.items() if not v[1]}


def test_a_rejected_hour_stays_empty_beside_a_usable_file(spark, tmp_path):
    """Made-up listings: the first file of an hour has a score that is text, the second is faultless."""
    view = {"post": {"id": 1, "name": "a", "url": "https://a.example/x", "published": "2025-01-01T00:00:00Z"},
            "community": {"id": 1, "name": "c"}, "counts": {"score": "7"}}
    folder = "a.example/posts/hot/year=2025/month=01/day=01/hour=03/"
    rows = [(folder + "a.json", json.dumps({"posts": [view]})), (folder + "b.json", json.dumps({"posts": [view | {"counts": {}}]}))]
    files = spark.createDataFrame(rows, "file_key string, payload string").withColumn("written_at", F.lit(dt.datetime(2025, 1, 1)))
    files.write.parquet(str(tmp_path / "snapshot_files.parquet"))
    (row,) = silver.strict_silver_job(spark, str(tmp_path), str(tmp_path / "lake")).collect()
    assert (row.accepted, row.bad_fields, row.rows_out) == (False, ["score"], 0)
    assert silver.read_silver(spark, str(tmp_path / "lake"), "posts").count() == 0


def serve(root, host, feeds):
    for entity, tag, body in feeds:
        os.makedirs(root / host / entity, exist_ok=True)
        (root / host / entity / f"{tag}.json").write_text(body)


def data_files(root):
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_repair_rewrites_faulty_hours_alone(spark, request, which, tmp_path):
    folder, root = request.getfixturevalue(which), str(tmp_path / "lake")
    prepare(spark)
    rows = read_table(spark, folder, "silver_posts").withColumns(lake_care.lake_partitions())
    lake.replace_all(rows, f"{root}/silver/posts", silver.SILVER_PARTITIONS)
    before = data_files(root)
    faulty = lake_care.repair_posts(spark, root)
    leaves = [lake.leaf_path(f"{root}/silver/posts", silver.SILVER_PARTITIONS, values) for values in faulty]
    after = data_files(root)
    in_faulty = lambda files: {f for f in files if os.path.dirname(f) in leaves}
    assert faulty and before - in_faulty(before) == after - in_faulty(after) != set()
    assert not in_faulty(before) & in_faulty(after)
    assert lake_care.repair_posts(spark, root) == [] and data_files(root) == after

    repaired = silver.read_silver(spark, root, "posts").drop(*silver.SILVER_PARTITIONS)
    assert repaired.count() == rows.select("source_file", "pos").distinct().count()
    tables = str(tmp_path / "tables")
    repaired.write.parquet(f"{tables}/silver_posts.parquet")
    read_table(spark, folder, "silver_communities").limit(0).write.parquet(f"{tables}/silver_communities.parquet")
    assert posts.silver_consistency_audit(spark, tables).count() == 0
    assert audits.repeated_silver_rows(spark, tables).count() == 0
    base = [n for n, _ in C.silver_columns("posts") if n not in posts.derived_columns()]
    assert repaired.select(*base).exceptAll(rows.select(*base).distinct()).count() == 0


def test_upgrade_names_every_missing_column(spark, sf001):
    rows = read_table(spark, sf001, "silver_posts").drop("title", "score", "run_id")
    with pytest.raises(SchemaGateError, match="title, score$"):
        lake_care.conform_rows(rows, "posts")


def test_repair_sets_wrong_derived_columns_right(spark, sf001, tmp_path):
    """Three columns of one row, and one of another, are made wrong for the test."""
    prepare(spark)
    root = str(tmp_path / "lake")
    right = read_table(spark, sf001, "silver_posts").dropDuplicates(["source_file", "pos"]).persist()
    first, second = right.orderBy("source_file", "pos").select("source_file", "pos").limit(2).collect()
    here = lambda row: (F.col("source_file") == row.source_file) & (F.col("pos") == row.pos)
    broken = right.withColumns({
        "engagement_ratio": F.when(here(first), 7.0).otherwise(F.col("engagement_ratio")),
        "source": F.when(here(first), "posts_other").otherwise(F.col("source")),
        "created_date": F.when(here(first), None).otherwise(F.col("created_date")),
        "body_length": F.when(here(second), -1).otherwise(F.col("body_length")).cast("bigint"),
    })
    lake.replace_all(broken.withColumns(lake_care.lake_partitions()), f"{root}/silver/posts", silver.SILVER_PARTITIONS)
    faulty = lake_care.repair_posts(spark, root)
    assert len(faulty) == len({first.source_file, second.source_file})
    repaired = silver.read_silver(spark, root, "posts").select(*right.columns)
    assert repaired.exceptAll(right).count() == 0 and right.exceptAll(repaired).count() == 0
