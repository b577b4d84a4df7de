"""Shared steps of the training-data jobs: reading tables, shuffle width, materialised steps, learning splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.session import checkpoint_root, new_work_dir, read_table

__all__ = ["checkpoint_root", "held_out", "new_work_dir", "partitions", "read_table", "stored"]


def partitions(spark: SparkSession) -> int:
    """How many partitions the session's shuffles have."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to the cluster's shared checkpoint folder and read it back.

    Later steps read the files, so a lost executor costs no recomputation.
    """
    path = new_work_dir(frame.sparkSession, purpose) + "/rows"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
