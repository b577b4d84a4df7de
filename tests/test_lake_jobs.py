"""Lake jobs: landing round trip, backfills that touch only their range, full refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from forumlake.plans import gold
from forumlake.session import prepare, read_table


def test_daily_gold_holds_back_incomplete_days(spark, sf01, tmp_path):
    from forumlake.plans import silver

    root = str(tmp_path / "lake")
    prepare(spark)
    files = read_table(spark, sf01, "snapshot_files")
    silver.write_silver(files, "posts", root, full_rebuild=True)
    feeds = read_table(spark, sf01, "feed_config")
    days = sorted({r[0] for r in silver.read_silver(spark, root, "posts").select(F.to_date("snapshot_hour")).collect()})
    from forumlake.plans.audits import coverage_table

    complete = {r["day"] for r in coverage_table(silver.read_silver(spark, root, "posts"), feeds, "posts")
                .where("complete").collect()}
    built = gold.build_gold_days(spark, root, "posts", days[:3], feeds, run_id="d", require_all_tags=True)
    assert built == [d for d in days[:3] if d in complete]
    built = gold.build_gold_days(spark, root, "posts", days[:3], feeds, run_id="d")
    assert built == days[:3]
    g = gold.read_gold(spark, root, "posts")
    assert {r[0] for r in g.select("day").distinct().collect()} <= set(days[:3])
    want = gold.gold_rows(silver.read_silver(spark, root, "posts").where(F.to_date("snapshot_hour").isin(days[:3])),
                          feeds, "posts", "d")
    assert g.count() == want.count()


def test_a_large_partition_is_written_by_several_tasks(spark, tmp_path):
    from forumlake.sources import lake

    prepare(spark)
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "100k")
    try:
        rows = spark.range(0, 200_000, 1, 8).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"),
                                                    F.lit("01").alias("day"))
        lake.write_partitions(rows, str(tmp_path / "days"), ["day"])
    finally:
        spark.conf.set(name, before)
    assert len(list((tmp_path / "days" / "day=01").glob("*.parquet"))) > 1
    assert lake.read_partitioned(spark, str(tmp_path / "days"), rows.schema).count() == 200_000
