"""A running monitor of arriving bronze files per server, feed and day.

A stateful streaming aggregation (state kept in the checkpoint) counts
files, parseable files and listed views per (host, entity, tag, day of the
key's hour). No watermark is set, so a file arriving days late still updates
its own day. Updated groups are merged into a table partitioned by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumlake.operators import bronze as B
from forumlake.session import checkpoint_root, prepare
from forumlake.sources import lake

MONITOR_SCHEMA = (
    "host string, entity string, tag string, n_files bigint, n_parseable bigint, n_views bigint, "
    "last_written timestamp, day string"
)


def monitor_counts(arrivals: DataFrame) -> DataFrame:
    parsed = B.parse_payloads(arrivals)
    listing = B.listing_of(F.col("doc"), F.col("entity"))
    views = F.when(F.col("parseable"), F.coalesce(F.size(listing), F.lit(0))).otherwise(F.lit(0))
    return parsed.groupBy("host", "entity", "tag", F.to_date("snapshot_hour").alias("day")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if("parseable").alias("n_parseable"),
        F.sum(views).cast("bigint").alias("n_views"),
        F.max("written_at").alias("last_written"),
    )


def start(arrivals: DataFrame, table_root: str, checkpoint: str,
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    spark = arrivals.sparkSession
    prepare(spark)
    checkpoint_root(spark)
    counts = monitor_counts(arrivals)

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        updated = batch.withColumn("day", F.date_format("day", "yyyy-MM-dd")).checkpoint()
        days = [r[0] for r in updated.select("day").distinct().collect()]
        if not days:
            return
        old = lake.read_if_written(spark, table_root, MONITOR_SCHEMA).where(F.col("day").isin(days))
        kept = old.join(updated.select("host", "entity", "tag", "day"), ["host", "entity", "tag", "day"], "left_anti")
        merged = updated.unionByName(kept.select(*updated.columns)).checkpoint()
        lake.write_partitions(merged, table_root, ["day"], [(d,) for d in days])

    w = counts.writeStream.outputMode("update").foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()


def read_monitor(spark: SparkSession, table_root: str) -> DataFrame:
    m = spark.read.schema(MONITOR_SCHEMA).parquet(table_root)
    return m.select("host", "entity", "tag", F.col("day").cast("date").alias("day"), "n_files", "n_parseable",
                    "n_views", "last_written")
