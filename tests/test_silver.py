"""The Spark silver build against the plain-Python statement of the same rules."""

from __future__ import annotations

import datetime as dt
import math

import pytest
import plain_silver as ref
from pyspark.sql import functions as F

from forumlake import contracts as C
from forumlake.plans import silver
from forumlake.session import prepare, read_table

AS_OF = "2025-04-01T00:00:00Z"
RUN = "test-run"


def _expected(spark, d, entity):
    files = [
        (r["file_key"], r["payload"])
        for r in read_table(spark, d, "snapshot_files").select("file_key", "payload").collect()
    ]
    build = ref.silver_posts if entity == "posts" else ref.silver_communities
    return {(r["source_file"], r["pos"]): r for r in build(files, AS_OF, RUN)}


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


@pytest.mark.parametrize("entity", ["posts", "communities"])
@pytest.mark.parametrize("which", ["sf01", "odd", "sf1"])
def test_silver_matches_plain_python(spark, request, which, entity):
    d = request.getfixturevalue(which)
    prepare(spark)
    files = read_table(spark, d, "snapshot_files")
    got = silver.build_silver(files, entity, AS_OF, RUN).drop("tag").collect()
    want = _expected(spark, d, entity)
    assert len(got) == len(want)
    names = [n for n, _ in C.silver_columns(entity)]
    for row in got:
        exp = want[(row["source_file"], row["pos"])]
        for n in names:
            assert _same(row[n], exp[n]), (n, row["source_file"], row["pos"], row[n], exp[n])


def test_silver_schema_is_the_contract(spark, sf001):
    prepare(spark)
    files = read_table(spark, sf001, "snapshot_files")
    for entity in C.ENTITIES:
        df = silver.build_silver(files, entity).drop("tag")
        assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == C.silver_columns(entity)


def test_silver_job_rerun_replaces_and_empties(spark, sf001, tmp_path):
    """A rerun whose only file of an hour became unusable leaves that hour empty."""
    prepare(spark)
    root = str(tmp_path / "lake")
    files = read_table(spark, sf001, "snapshot_files")
    silver.write_silver(files, "posts", root, AS_OF, RUN)
    first = silver.read_silver(spark, root, "posts")
    hour_key = first.select("source_file").first()[0]
    n_before = first.count()
    # Made-up corruption for the test: truncate one used file's payload.
    broken = files.withColumn(
        "payload", F.when(F.col("file_key") == hour_key, F.lit('{"posts": [')).otherwise(F.col("payload"))
    )
    silver.write_silver(broken, "posts", root, AS_OF, RUN)
    after = silver.read_silver(spark, root, "posts")
    assert after.where(F.col("source_file") == hour_key).count() == 0
    assert after.count() < n_before
    assert [f.name for f in after.schema.fields][: len(C.SILVER_POSTS)] == [n for n, _ in C.SILVER_POSTS]
    silver.write_silver(files, "posts", root, AS_OF, RUN)
    assert silver.read_silver(spark, root, "posts").count() == n_before


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_file_choice_paths_agree(spark, request, which):
    """Files are chosen alike whether the decisions are broadcast or shuffled, and as one window would."""
    from forumlake.operators import bronze as B

    d = request.getfixturevalue(which)
    prepare(spark)
    files = read_table(spark, d, "snapshot_files")
    fast = B.classify_snapshot_files(files).select("file_key", "status")
    window = B.classify_snapshot_files(files, max_broadcast=-1).select("file_key", "status")
    assert fast.exceptAll(window).count() == 0 and window.exceptAll(fast).count() == 0
    whole = B.classify_files(B.parse_payloads(files)).select("file_key", "status")
    assert fast.exceptAll(whole).count() == 0 and whole.exceptAll(fast).count() == 0
    one_each = files.dropDuplicates(["file_key"]).where(~F.col("file_key").contains("data-1"))
    alone = B.classify_snapshot_files(one_each).select("file_key", "status")
    assert alone.where(F.col("status") == B.SUPERSEDED).count() == 0


def test_strict_mode_fails_on_unparsable_times(spark):
    import json

    prepare(spark)
    # Made-up listing for the test: one post with a junk publication time.
    view = {"post": {"id": 1, "name": "t", "url": "https://x.example/a", "published": "junk"},
            "community": {"id": 2, "name": "c"}, "counts": {"score": 1}}
    files = spark.createDataFrame(
        [("h.example/posts/hot/year=2025/month=01/day=02/hour=03/data.json", json.dumps({"posts": [view]}))],
        "file_key string, payload string",
    )
    lenient = silver.build_silver(files, "posts").collect()
    assert lenient[0]["age_hours"] is None and lenient[0]["created_date"] == ""
    with pytest.raises(Exception, match="unparsable published_date 'junk' in h.example/posts/hot"):
        silver.build_silver(files, "posts", strict=True).collect()


def test_text_posts_kept_on_request(spark):
    import json

    from forumlake.plans import gold

    prepare(spark)
    # Made-up listing for the test: a link post and a text post without a URL.
    views = [
        {"post": {"id": 1, "name": "a", "url": "https://x.example/a", "published": "2025-01-02T00:00:00Z"},
         "community": {"id": 2, "name": "c"}},
        {"post": {"id": 2, "name": "b", "url": None, "published": "2025-01-02T00:00:00Z"},
         "community": {"id": 2, "name": "c"}},
    ]
    files = spark.createDataFrame(
        [("h.example/posts/hot/year=2025/month=01/day=02/hour=03/data.json", json.dumps({"posts": views}))],
        "file_key string, payload string",
    )
    assert [r["post_id"] for r in silver.build_silver(files, "posts").collect()] == [1]
    kept = silver.build_silver(files, "posts", keep_text_posts=True).drop("tag")
    assert sorted((r["post_id"], r["content_type"]) for r in kept.collect()) == [(1, "link"), (2, "text")]
    feeds = spark.createDataFrame([("posts", "hot", 0)], "entity string, tag string, gold_rank int")
    assert gold.gold_rows(kept, feeds, "posts").count() == 1
    assert gold.gold_rows(kept, feeds, "posts", keep_text_posts=True).count() == 2


def test_repeated_keys_keep_the_last_value(spark):
    prepare(spark)
    # Made-up payload for the test: the post object repeats its id key.
    payload = ('{"posts": [{"post": {"id": 7, "id": 15, "name": "t", "url": "https://x.example/a"},'
               ' "community": {"id": 2, "name": "c"}}]}')
    files = spark.createDataFrame(
        [("h.example/posts/hot/year=2025/month=01/day=02/hour=03/data.json", payload)],
        "file_key string, payload string",
    )
    assert [r["post_id"] for r in silver.build_silver(files, "posts").collect()] == [15]


def test_one_file_is_used_in_folders_without_a_valid_hour(spark):
    from forumlake.operators import bronze as B

    prepare(spark)
    # Made-up keys for the test: two impossible hours, one of them with two files.
    keys = [f"h.example/posts/hot/year=2025/month=01/day=02/hour={name}.json" for name in ("77/a", "77/b", "78/b")]
    files = spark.createDataFrame([(key, '{"posts": []}') for key in keys], "file_key string, payload string")
    for bound in (B.MAX_BROADCAST_FILES, -1):
        chosen = B.classify_snapshot_files(files, "posts", bound).orderBy("file_key").collect()
        assert [row["status"] for row in chosen] == [B.USED, B.SUPERSEDED, B.USED]
