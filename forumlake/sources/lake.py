"""Partitioned Parquet lake I/O with rerun-replaces semantics.

Writes use dynamic partition overwrite, so a run replaces exactly the
partitions it produces. A partition the run *touched* (had input for) but
produced no rows for is overwritten with an empty, fully typed file, so old
rows never survive a rerun that empties a partition. To find those, a run that
lists what it touched also observes which partitions it wrote.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlake.functions.time import utc_day


def hour_partition_columns(ts: str = "snapshot_hour") -> dict:
    t = F.col(ts)
    return {
        "year": F.date_format(t, "yyyy"),
        "month": F.date_format(t, "MM"),
        "day": F.date_format(t, "dd"),
        "hour": F.date_format(t, "HH"),
    }


def leaf_path(root: str, names: list[str], values: Iterable) -> str:
    named = (f"{n}={NO_VALUE if v is None else v}" for n, v in zip(names, values))
    return root.rstrip("/") + "/" + "/".join(named)


# What Spark names the folder of a partition value that is null.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Upper bound on rows per output file, so a large partition is split into files.
MAX_RECORDS_PER_FILE = 5_000_000


def by_partition(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Cluster rows by output partition, so that small partitions get one file each.

    Adaptive execution splits a partition that is too large for one task,
    such as a whole day, among several. Hours are many and small, and cost
    time for each folder rather than each byte: they are spread over all
    tasks, a day's hours together.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if partition_by[-1] == "hour":
        return df.repartition(n, *partition_by[:-1])
    return df.hint("rebalance", n, *partition_by)


def replace_all(df: DataFrame, root: str, partition_by: list[str]) -> None:
    """Replace everything under ``root`` with ``df`` in one job (a full rebuild).

    Partitions without rows simply no longer exist; readers use the fixed
    schema, so they read as empty.
    """
    (
        by_partition(df, partition_by)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
        .parquet(root)
    )


def write_partitions(
    df: DataFrame,
    root: str,
    partition_by: list[str],
    touched: Iterable[tuple] = (),
) -> list[tuple]:
    """Write ``df`` partitioned by ``partition_by``, replacing what it touches.

    ``touched`` lists partition values (in ``partition_by`` order) the run had
    input for; those left without rows are rewritten empty. Returns the list
    of partitions emptied this way.
    """
    spark = df.sparkSession
    touched = {tuple(t) for t in touched}
    obs = Observation(f"partitions_{uuid.uuid4().hex}")
    rows = by_partition(df, partition_by)
    if touched:
        rows = rows.observe(obs, F.collect_set(F.struct(*partition_by)).alias("parts"))
    (
        rows.write.mode("overwrite")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(root)
    )
    emptied = list(touched - {tuple(r) for r in obs.get.get("parts") or []}) if touched else []
    if emptied:
        data_schema = T.StructType([f for f in df.schema.fields if f.name not in partition_by])
        empty = spark.createDataFrame([], data_schema).coalesce(1)

        def clear(values: tuple) -> None:
            empty.write.mode("overwrite").parquet(leaf_path(root, partition_by, values))

        # Emptied partitions are rare (hours whose only file was unusable);
        # their small writes run concurrently as separate Spark jobs.
        with ThreadPoolExecutor(max_workers=8) as pool:
            list(pool.map(clear, emptied))
    return emptied


def read_partitioned(spark: SparkSession, root: str, schema: T.StructType | str, folders: str = "") -> DataFrame:
    """Read a partitioned lake with a fixed schema (partition columns as text).

    ``folders``, a pattern of folders below ``root``, leaves out all others.
    Where it names many, Spark lists what they hold in parallel tasks.
    """
    path = re.sub(r"([\\{}\[\]*?])", r"\\\1", root.rstrip("/")) + ("/" + folders if folders else "")
    return spark.read.schema(schema).option("basePath", root).parquet(path)


def read_if_written(spark: SparkSession, root: str, schema: T.StructType | str, folders: str = "") -> DataFrame:
    """Like :func:`read_partitioned`, but without rows where nothing was written yet."""
    try:
        return read_partitioned(spark, root, schema, folders)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def with_day(df: DataFrame, ts: str = "snapshot_hour") -> DataFrame:
    return df.withColumn("day", utc_day(F.col(ts)))
