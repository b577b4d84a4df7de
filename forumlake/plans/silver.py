"""Bronze to silver.

One lazy plan per entity over any number of snapshot files: parse, choose a
file per (host, tag, hour), explode, flatten, enrich, fill, gate. Only the
file choice shuffles (by snapshot partition). The run clock ``as_of`` and
``run_id`` are arguments, so reruns and backfills are repeatable.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake import contracts as C
from forumlake.operators import bronze as B
from forumlake.operators import enrich as E
from forumlake.operators.flatten import first_of_each_name, flatten_communities, flatten_posts, listing_faults
from forumlake.operators.quality import fill_defaults, quality_gate
from forumlake.session import new_work_dir, prepare, read_table
from forumlake.sources import lake

DEFAULT_AS_OF = "2025-04-01T00:00:00Z"
DEFAULT_RUN_ID = "manual__2025-04-01T00:00:00+00:00"

_KEEP = ["file_key", "host", "tag", "snapshot_hour", "pos"]


def classified_files(files: DataFrame, entity: str) -> DataFrame:
    """Snapshot files of one entity with parse results and a usage ``status``."""
    return B.classify_snapshot_files(files, entity)


def reject_faulty_files(classified: DataFrame, entity: str) -> DataFrame:
    """Add ``bad_fields`` of every used file; where there are any, the file's status becomes ``rejected``."""
    faults = F.when(F.col("status") == B.USED, listing_faults(F.col("listing"), entity))
    found = classified.withColumn("bad_fields", F.coalesce(faults, F.array().cast("array<string>")))
    return found.withColumn("status", F.when(F.size("bad_fields") > 0, F.lit(B.REJECTED)).otherwise(F.col("status")))


def flat_views(classified: DataFrame, entity: str) -> DataFrame:
    """Base columns of every view that survives the per-listing drops.

    Posts drop views without a ``post`` or ``community`` object; communities
    drop nameless views and keep the first view of each name in a listing.
    Defaults are not filled yet, so nulls are still visible here.
    """
    used = classified.where(F.col("status") == B.USED)
    if entity == "posts":
        return flatten_posts(B.explode_views(used), _KEEP)
    named = first_of_each_name(used)
    views = named.select("*", F.posexplode("listing").alias("pos", "view")).drop("listing")
    return flatten_communities(views, _KEEP)


def silver_rows(
    flat: DataFrame,
    entity: str,
    as_of: str = DEFAULT_AS_OF,
    run_id: str = DEFAULT_RUN_ID,
    threshold: int = 10,
    keep_text_posts: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Flat views to silver rows: metadata, enrichment, lineage, defaults, rules.

    ``strict`` fails on an unparsable publication time instead of leaving
    ``age_hours`` null; use the lenient default for backfills of dirty data.
    """
    df = flat.withColumn("source", F.concat(F.lit(f"{entity}_"), F.col("tag")))
    df = E.add_created_date(df)
    df = E.add_processed_at(df, as_of)
    if entity == "posts":
        df = E.enrich_posts(df, as_of, strict)
    else:
        df = E.enrich_communities(df, as_of, threshold, strict)
    df = E.add_lineage(df, run_id)
    df = fill_defaults(df)
    df = quality_gate(df, entity, keep_text_posts=keep_text_posts)
    cols = [F.col(n).cast(t).alias(n) for n, t in C.silver_columns(entity)]
    return df.select(*cols, "tag")


def build_silver(
    files: DataFrame,
    entity: str,
    as_of: str = DEFAULT_AS_OF,
    run_id: str = DEFAULT_RUN_ID,
    threshold: int = 10,
    keep_text_posts: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Silver rows (contract columns, ``snapshot_hour``, ``pos``, ``tag``) from snapshot files."""
    classified = classified_files(files, entity)
    return silver_rows(flat_views(classified, entity), entity, as_of, run_id, threshold, keep_text_posts, strict)


def silver_schema(entity: str):
    cols = C.silver_columns(entity) + [
        ("tag", "string"), ("year", "string"), ("month", "string"), ("day", "string"), ("hour", "string"),
    ]
    return C.struct_type(cols)


SILVER_PARTITIONS = ["tag", "year", "month", "day", "hour"]


def write_silver(
    files: DataFrame,
    entity: str,
    lake_root: str,
    as_of: str = DEFAULT_AS_OF,
    run_id: str = DEFAULT_RUN_ID,
    threshold: int = 10,
    keep_text_posts: bool = False,
    extra_touched: list[tuple] = (),
    full_rebuild: bool = False,
    reject_faulty: bool = False,
) -> None:
    """Build silver for ``files`` and write it under ``<lake_root>/silver/<entity>``.

    Every (tag, hour) partition the files touch is replaced, including hours
    whose only file is unusable (they are rewritten empty), so ``files`` must
    hold those hours' files of every server. Unusable files are written beside
    the lake under ``<lake_root>/quarantine/<entity>`` with their reason and
    payload, in partitions that are replaced in the same way.

    With ``reject_faulty`` one value of a wrong type, or one unreadable
    publication time, sets its whole file aside and leaves the hour empty.
    """
    classified = classified_files(files, entity)
    if reject_faulty:
        classified = reject_faulty_files(classified, entity)
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = silver_rows(flat_views(classified, entity), entity, as_of, run_id, threshold, keep_text_posts)
        rows = rows.withColumns(lake.hour_partition_columns())
        if full_rebuild:
            lake.replace_all(rows, f"{lake_root}/silver/{entity}", SILVER_PARTITIONS)
            write_quarantine(classified, lake_root, entity, run_id)
            return
        touched = [
            tuple(r)
            for r in classified.select(F.col("tag"), *lake.hour_partition_columns().values())
            .distinct()
            .collect()
        ]
        touched = touched + [tuple(t) for t in extra_touched]
        lake.write_partitions(rows, f"{lake_root}/silver/{entity}", SILVER_PARTITIONS, touched)
        write_quarantine(classified, lake_root, entity, run_id, touched)
    finally:
        classified.unpersist()


def read_silver(spark: SparkSession, lake_root: str, entity: str) -> DataFrame:
    return lake.read_partitioned(spark, f"{lake_root}/silver/{entity}", silver_schema(entity))


def write_quarantine(
    classified: DataFrame, lake_root: str, entity: str, run_id: str, touched: list[tuple] | None = None,
    partitions: list[str] = SILVER_PARTITIONS,
) -> None:
    """Unusable files with reason and payload, beside the lake and partitioned like it.

    Replaces the ``touched`` partitions, or everything where none are given.
    """
    root = f"{lake_root}/quarantine/{entity}"
    reason = F.col("status")
    if "bad_fields" in classified.columns:
        named = F.concat(reason, F.lit(": "), F.array_join("bad_fields", ", "))
        reason = F.when(reason == B.REJECTED, named).otherwise(reason)
    rows = classified.where(F.col("status") != B.USED).select(
        "file_key", "entity", "snapshot_hour", "written_at", reason.alias("reason"), "payload",
        F.lit(run_id).alias("run_id"), "tag",
    ).withColumns({k: v for k, v in lake.hour_partition_columns().items() if k in partitions})
    if touched is None:
        lake.replace_all(rows, root, partitions)
        return
    names = {"/".join(v for v in values if v is not None) for values in touched}
    held = read_quarantine(classified.sparkSession, lake_root, entity, partitions).select(*partitions)
    held = held.where(F.concat_ws("/", *partitions).isin(list(names))).distinct().collect()
    lake.write_partitions(rows, root, partitions, held)


def read_quarantine(
    spark: SparkSession, lake_root: str, entity: str, partitions: list[str] = SILVER_PARTITIONS
) -> DataFrame:
    """All quarantined files of an entity, with their payloads and the run that set them aside."""
    schema = C.struct_type(
        [
            ("file_key", "string"), ("entity", "string"), ("snapshot_hour", "timestamp"), ("written_at", "timestamp"),
            ("reason", "string"), ("payload", "string"), ("run_id", "string"),
            *((name, "string") for name in partitions),
        ]
    )
    return lake.read_if_written(spark, f"{lake_root}/quarantine/{entity}", schema)


def _silver_job(spark: SparkSession, tables_dir: str, entity: str, lake_root: str | None,
                as_of: str, run_id: str) -> DataFrame:
    prepare(spark)
    root = lake_root or new_work_dir(spark, "lake")
    files = read_table(spark, tables_dir, "snapshot_files")
    write_silver(files, entity, root, as_of, run_id, full_rebuild=True)
    cols = [n for n, _ in C.silver_columns(entity)]
    return read_silver(spark, root, entity).select(*cols)


def silver_posts_job(spark: SparkSession, tables_dir: str, lake_root: str | None = None,
                     as_of: str = DEFAULT_AS_OF, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Build and write post silver from every snapshot file; return it read back."""
    return _silver_job(spark, tables_dir, "posts", lake_root, as_of, run_id)


def silver_communities_job(spark: SparkSession, tables_dir: str, lake_root: str | None = None,
                           as_of: str = DEFAULT_AS_OF, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Build and write community silver from every snapshot file; return it read back."""
    return _silver_job(spark, tables_dir, "communities", lake_root, as_of, run_id)


def strict_silver_job(spark: SparkSession, tables_dir: str, lake_root: str | None = None,
                      as_of: str = DEFAULT_AS_OF, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Build silver of both entities from faultless files alone; one row for each file with a listing.

    ``accepted`` files are written like any other build writes them, and
    ``rows_out`` counts their rows. The others go to quarantine with their
    ``bad_fields``, and their hours stay empty.
    """
    prepare(spark)
    root = lake_root or new_work_dir(spark, "lake")
    files = read_table(spark, tables_dir, "snapshot_files")
    reports = []
    for entity in C.ENTITIES:
        write_silver(files, entity, root, as_of, run_id, full_rebuild=True, reject_faulty=True)
        judged = reject_faulty_files(classified_files(files, entity), entity)
        judged = judged.where(F.col("status").isin(B.USED, B.REJECTED)).select("file_key", "entity", "status", "bad_fields")
        written = read_silver(spark, root, entity).groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
        reports.append(
            judged.join(written, F.col("file_key") == F.col("source_file"), "left").select(
                "file_key", "entity", (F.col("status") == B.USED).alias("accepted"), "bad_fields",
                F.coalesce("n", F.lit(0)).cast("bigint").alias("rows_out"),
            )
        )
    return reports[0].unionByName(reports[1])


def build_silver_hours(spark: SparkSession, bronze_root: str, lake_root: str, hours: list,
                       as_of: str = DEFAULT_AS_OF, run_id: str = DEFAULT_RUN_ID) -> None:
    """The scheduled hourly build: rebuild silver for ``hours`` from those hours' bronze only.

    ``hours`` are datetimes (UTC, on the hour). The bronze lake is read with
    partition filters on year/month/day/hour, so only those folders are
    listed and read; every silver partition of those hours is replaced, and
    emptied when its files are unusable.
    """
    from forumlake.sources import bronze_lake

    prepare(spark)
    files = bronze_lake.read_bronze(spark, bronze_root, hours)
    for entity in C.ENTITIES:
        write_silver(files, entity, lake_root, as_of, run_id)
