"""Silver with one snapshot per feed and day, for lakes and readers that do without hours.

A day's snapshot comes from a single bronze file, the first parseable one
below the day's folder. Rows are those that hourly silver would hold for that
file; their ``snapshot_hour`` is the day's midnight.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake import contracts as C
from forumlake.functions.time import utc_day
from forumlake.operators import bronze as B
from forumlake.plans.silver import DEFAULT_AS_OF, DEFAULT_RUN_ID, flat_views, silver_rows, write_quarantine
from forumlake.session import new_work_dir, prepare, read_table
from forumlake.sources import lake
from forumlake.sources.keys import with_day_parts

DAY_PARTITIONS = ["tag", "year", "month", "day"]


def write_daily_silver(files: DataFrame, entity: str, lake_root: str, as_of: str = DEFAULT_AS_OF,
                       run_id: str = DEFAULT_RUN_ID) -> None:
    """Build daily silver for ``files`` under ``<lake_root>/silver/<entity>``.

    Every (tag, day) that the files touch is replaced, and emptied where its
    file has no listing, so ``files`` must hold those days' files of every
    server. Files that are not used go to quarantine with their reason.
    """
    decided = B.decide_daily_files(files, entity).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        few = decided.count() <= B.MAX_BROADCAST_FILES
        judged = files.join(F.broadcast(decided) if few else decided, "file_key")
        used = B.parse_payloads(judged.where(F.col("status") == B.USED), with_day_parts)
        used = used.withColumn("listing", B.listing_of(F.col("doc"), F.col("entity")))
        day = {name: part for name, part in lake.hour_partition_columns().items() if name in DAY_PARTITIONS}
        rows = silver_rows(flat_views(used, entity), entity, as_of, run_id).withColumns(day)
        touched = [tuple(r) for r in with_day_parts(decided).select("tag", *day.values()).distinct().collect()]
        lake.write_partitions(rows, f"{lake_root}/silver/{entity}", DAY_PARTITIONS, touched)
        write_quarantine(with_day_parts(judged), lake_root, entity, run_id, touched, DAY_PARTITIONS)
    finally:
        decided.unpersist()


def read_daily_silver(spark: SparkSession, lake_root: str, entity: str) -> DataFrame:
    schema = C.struct_type(C.silver_columns(entity) + [(name, "string") for name in DAY_PARTITIONS])
    return lake.read_partitioned(spark, f"{lake_root}/silver/{entity}", schema)


def silver_daily_job(spark: SparkSession, tables_dir: str, lake_root: str | None = None,
                     as_of: str = DEFAULT_AS_OF, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Build and write daily silver of both entities; return its rows' origin, community and address."""
    prepare(spark)
    root = lake_root or new_work_dir(spark, "lake")
    files = read_table(spark, tables_dir, "snapshot_files")
    written = []
    for entity in C.ENTITIES:
        write_daily_silver(files, entity, root, as_of, run_id)
        written.append(
            read_daily_silver(spark, root, entity).select(
                F.lit(entity).alias("entity"), "source_file", "pos", "source",
                utc_day(F.col("snapshot_hour")).alias("snapshot_day"), "community_name", "url",
            )
        )
    return written[0].unionByName(written[1])
