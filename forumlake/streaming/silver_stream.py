"""Streams over arriving silver rows: day-level gold rebuilds and volume alerts.

Arriving rows are first stored per (day, epoch) with a partition overwrite,
so a replayed epoch rewrites its own slice. Each batch then recomputes only
what it touched (gold days, feeds) from everything stored so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumlake import contracts as C
from forumlake.functions.text import first_path_segment
from forumlake.plans import gold as G
from forumlake.session import checkpoint_root, prepare
from forumlake.sources import lake

SILVER_POST_SCHEMA = C.ddl(C.silver_columns("posts"))


def _store_epoch(batch: DataFrame, store_root: str, epoch_id: int) -> list[str]:
    """Store a batch under ``day=/epoch=``; return the UTC days it touched."""
    rows = batch.withColumns(
        {"day": F.date_format(F.to_date("snapshot_hour"), "yyyy-MM-dd"), "epoch": F.lit(int(epoch_id))}
    )
    rows = rows.checkpoint()
    days = sorted(r[0] for r in rows.select("day").distinct().collect() if r[0] is not None)
    lake.write_partitions(rows, store_root, ["day", "epoch"])
    return days


def _stored(spark: SparkSession, store_root: str, days: list[str] | None = None) -> DataFrame:
    schema = SILVER_POST_SCHEMA + ", day string, epoch bigint"
    s = spark.read.schema(schema).parquet(store_root)
    if days is not None:
        s = s.where(F.col("day").isin(days))
    return s


def start_gold_stream(arrivals: DataFrame, feed_config: DataFrame, store_root: str, lake_root: str,
                      checkpoint: str, run_id: str = G.DEFAULT_RUN_ID,
                      available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Rebuild each touched day's gold posts from all of that day's silver so far."""
    spark = arrivals.sparkSession
    prepare(spark)
    checkpoint_root(spark)

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        days = _store_epoch(batch, store_root, epoch_id)
        if not days:
            return
        silver = _stored(spark, store_root, days).drop("day", "epoch")
        gold = G.gold_rows(silver, feed_config, "posts", run_id)
        import datetime as dt

        G.write_gold(gold, lake_root, "posts", [dt.date.fromisoformat(d) for d in days])

    w = arrivals.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()


def volume_alerts(snapshots: DataFrame, history: int = 10, ratio: float = 0.5) -> DataFrame:
    """Snapshots whose rows fall below ``ratio`` times the lower median of their feed's previous ``history``.

    ``snapshots`` holds ``source_file, host, source, snapshot_hour, n_rows``.
    The previous snapshots are gathered with a bounded window frame
    (``history`` rows), so each row holds at most ``history`` values.
    """
    w = (
        Window.partitionBy("host", "source")
        .orderBy("snapshot_hour", "source_file")
        .rowsBetween(-history, -1)
    )
    prev = snapshots.withColumn("_prev", F.collect_list("n_rows").over(w))
    sorted_prev = F.array_sort(F.col("_prev"))
    n = F.size(sorted_prev)
    baseline = F.when(n > 0, F.element_at(sorted_prev, F.ceil(n / 2).cast("int")))
    return (
        prev.withColumn("baseline", baseline.cast("bigint"))
        .where(F.col("baseline").isNotNull() & (F.col("n_rows") < F.col("baseline") * F.lit(ratio)))
        .select("source_file", "host", "source", "snapshot_hour", "n_rows", "baseline")
    )


def snapshot_sizes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("source_file").agg(
        F.min("source").alias("source"), F.min("snapshot_hour").alias("snapshot_hour"),
        F.count(F.lit(1)).alias("n_rows"),
    ).withColumn("host", first_path_segment(F.col("source_file")))


def start_alert_stream(arrivals: DataFrame, store_root: str, alerts_root: str, checkpoint: str,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep the volume-alert table current as silver rows arrive.

    Each batch recomputes alerts for the feeds it touched from all stored
    rows, so a late snapshot is judged against its snapshot-hour
    predecessors and re-judges the snapshots after it.
    """
    spark = arrivals.sparkSession
    prepare(spark)
    checkpoint_root(spark)

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        feeds = batch.select(first_path_segment(F.col("source_file")).alias("host"), "source").distinct()
        feeds = [tuple(r) for r in feeds.collect()]
        if not feeds:
            return
        _store_epoch(batch, store_root, epoch_id)
        touched = spark.createDataFrame(feeds, "host string, source string")
        sizes = snapshot_sizes(_stored(spark, store_root)).join(F.broadcast(touched), ["host", "source"], "left_semi")
        alerts = volume_alerts(sizes).withColumn("feed", F.concat_ws("|", "host", "source"))
        lake.write_partitions(alerts, alerts_root, ["feed"], [(f"{h}|{s}",) for h, s in feeds])

    w = arrivals.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()


def read_alerts(spark: SparkSession, alerts_root: str) -> DataFrame:
    schema = "source_file string, host string, source string, snapshot_hour timestamp, n_rows bigint, baseline bigint, feed string"
    return spark.read.schema(schema).parquet(alerts_root).drop("feed")


def arrivals_from(spark: SparkSession, inbox: str, files_per_batch: int = 1) -> DataFrame:
    """Silver post rows arriving as Parquet files in ``inbox``."""
    return spark.readStream.schema(SILVER_POST_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(inbox)
