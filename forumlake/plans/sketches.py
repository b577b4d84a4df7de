"""Cheap large-scale estimates over post silver: distinct posts, score quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.operators.ordered import valid_post_id, with_day
from forumlake.operators.sketches import approx_distinct, approx_quantiles
from forumlake.session import prepare, read_table


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "silver_posts")


def distinct_posts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct posts and creators per feed and day (within 5%)."""
    p = with_day(_posts(spark, tables_dir))
    ok = valid_post_id()
    return p.groupBy("day", "source").agg(
        approx_distinct(F.when(ok, F.col("post_id"))).alias("est_posts"),
        approx_distinct(F.when(ok, F.col("creator_id"))).alias("est_creators"),
    )


def score_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of score per feed, rank error under 1%."""
    p = _posts(spark, tables_dir)
    g = p.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_rows"), approx_quantiles(F.col("score"), [0.5, 0.9, 0.99]).alias("q")
    )
    return g.select("source", "n_rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def heavy_hitter_communities(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Communities holding at least ``share`` of all post sightings.

    Per-name counts aggregate map-side, so the exchange carries one partial
    count per name and task; a name with a third of all rows costs no more
    than any other. The counts are exact, which meets any error bound.
    """
    p = _posts(spark, tables_dir)
    counts = p.groupBy("community_name").agg(F.count(F.lit(1)).alias("n"))
    total = p.count()
    return counts.where(F.col("n") >= F.lit(share * total)).select(
        "community_name",
        F.col("n").cast("double").alias("est_rows"),
        (F.col("n") / F.lit(float(total) if total else 1.0)).alias("est_share"),
    )


# DuckDB statement of the heavy hitters with exact counts (which meet any error bound).
HEAVY_HITTER_COMMUNITIES_SQL = """
WITH c AS (SELECT community_name, count(*) AS n FROM silver_posts GROUP BY 1),
t AS (SELECT count(*) AS total FROM silver_posts)
SELECT community_name, CAST(n AS DOUBLE) AS est_rows, n / total AS est_share
FROM c, t WHERE n >= 0.01 * total
"""
