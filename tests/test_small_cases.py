"""Rare cases of silver reports, on rows made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from forumlake.operators.sketches import approx_distinct
from forumlake.plans import audits, posts
from forumlake.session import prepare



def _write_posts(spark, folder, snapshots):
    """Made-up snapshots ``(name, hour, post ids)`` of one server's hot feed."""
    prepare(spark)
    rows = [
        (f"h.example/{name}", f"2025-01-02 {hour:02d}:00:00", pos, post)
        for name, hour, ids in snapshots
        for pos, post in enumerate(ids)
    ]
    spark.createDataFrame(rows, "source_file string, hour string, pos int, post_id bigint").select(
        "source_file", F.lit("posts_hot").alias("source"), F.col("hour").cast("timestamp").alias("snapshot_hour"),
        "pos", "post_id", F.lit(1).cast("bigint").alias("score"), F.lit(0).cast("bigint").alias("num_comments"),
    ).write.parquet(f"{folder}/silver_posts.parquet")
    return str(folder)


def test_both_files_of_an_hour_follow_the_hour_before(spark, tmp_path):
    tables = _write_posts(spark, tmp_path, [("a", 1, [1, 2]), ("b", 2, [1, 2]), ("c", 2, [1, 2]), ("d", 3, [1, 3])])
    found = {r["source_file"][-1]: r for r in audits.snapshot_change_detection(spark, tables).collect()}
    assert {k: (r["previous_file"] or "-")[-1] for k, r in found.items()} == {"a": "-", "b": "a", "c": "a", "d": "c"}
    assert {k: r["changed"] for k, r in found.items()} == {"a": True, "b": False, "c": False, "d": True}
    assert {k: r["new_posts"] for k, r in found.items()} == {"a": 2, "b": 0, "c": 0, "d": 1}


def test_a_snapshot_without_ids_still_comes_between(spark, tmp_path):
    low, high = [*range(1, 12), 99], [99, *range(1, 12)]
    tables = _write_posts(spark, tmp_path, [("a", 1, low), ("b", 2, [0, None]), ("c", 3, high), ("d", 4, low),
                                            ("e", 5, high)])
    assert [(r["source_file"][-1], r["post_id"], r["climb"]) for r in posts.rising_posts(spark, tables).collect()] == [
        ("e", 99, 11)
    ]


def test_small_sets_are_counted_exactly(spark):
    groups = spark.range(300_000).select((F.col("id") % 20_000).alias("g"), F.col("id").alias("v"))
    nothing = F.when(F.col("v") < 0, F.col("v"))
    counted = groups.groupBy("g").agg(approx_distinct(F.col("v")).alias("n"), approx_distinct(nothing).alias("none"))
    assert counted.where("n != 15 OR none != 0").count() == 0
