"""Daily silver against the plain-Python build of each day's one file."""

from __future__ import annotations

import re

import plain_silver
import pytest
from pyspark.sql import functions as F

from forumlake.plans import daily_silver, silver
from forumlake.session import prepare, read_table


def days_files(files, entity):
    """Each day's first parseable file, by key."""
    chosen = {}
    for key, payload in sorted(files):
        folder = re.sub("hour=[0-9]+/.*", "", key)
        if key.split("/")[1] == entity and folder not in chosen and plain_silver.loads(payload)[0]:
            chosen[folder] = (key, payload)
    return list(chosen.values())


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_daily_silver_matches_plain_python(spark, request, which, tmp_path):
    d = request.getfixturevalue(which)
    prepare(spark)
    files = [(r.file_key, r.payload) for r in read_table(spark, d, "snapshot_files").collect()]
    got = {(r.source_file, r.pos): tuple(r)[3:] for r in daily_silver.silver_daily_job(spark, d, str(tmp_path)).collect()}
    want = {}
    for entity, build in (("posts", plain_silver.silver_posts), ("communities", plain_silver.silver_communities)):
        for r in build(days_files(files, entity), silver.DEFAULT_AS_OF, silver.DEFAULT_RUN_ID):
            values = (r["source"], r["snapshot_hour"].date(), r["community_name"], r["url"])
            want[r["source_file"], r["pos"]] = values
    assert got == want and want


def test_keys_without_hour_and_days_without_listing(spark, tmp_path):
    """Files with and without an hour compete for one day; a rerun replaces the day that it reads."""
    prepare(spark)
    root, folder = str(tmp_path), "a.example/communities/top/year=2025/month=01/day=0"
    listing = '{"communities": [{"community": {"name": "%s", "actor_id": "https://a.example/c/x"}, "counts": {}}]}'
    # Made-up replies for the test.
    rows = [
        (f"{folder}1/data.json", "{"), (f"{folder}1/hour=03/data.json", listing % "early"),
        (f"{folder}1/hour=04/data.json", listing % "late"), (f"{folder}2/data.json", listing % "whole"),
        (f"{folder}3/a.json", '{"error": 1}'), (f"{folder}3/b.json", listing % "never"),
    ]

    def build(some):
        files = spark.createDataFrame(some, "file_key string, payload string").withColumn("written_at", F.now())
        daily_silver.write_daily_silver(files, "communities", root)
        read = daily_silver.read_daily_silver(spark, root, "communities").collect()
        aside = silver.read_quarantine(spark, root, "communities", daily_silver.DAY_PARTITIONS).collect()
        return {(r.day, r.community_name) for r in read}, {(r.file_key[len(folder):], r.reason) for r in aside}

    kept, aside = build(rows)
    assert kept == {("01", "early"), ("02", "whole")}
    assert aside == {
        ("1/data.json", "unparsable"), ("1/hour=04/data.json", "superseded"), ("3/a.json", "no_listing"),
        ("3/b.json", "superseded"),
    }
    kept, aside = build([(f"{folder}2/data.json", "{}"), (f"{folder}3/b.json", listing % "now")])
    assert kept == {("01", "early"), ("03", "now")}
    assert ("2/data.json", "no_listing") in aside and not any(key.startswith("3") for key, _ in aside)
