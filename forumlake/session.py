"""Session helpers shared by every job.

Jobs never create their own SparkSession; they take the caller's and only
pin the settings that change results (UTC time zone, duplicate JSON keys).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings the lake's semantics depend on.

    * All stored times are UTC, and zone-less ISO strings mean UTC.
    * A JSON object with a repeated key is valid and its last value wins.

    Write modes (dynamic or static partition overwrite) are set per write,
    never for the session.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the running context (``spark.checkpoint.dir``). Only a local
    session without one gets a private folder, so tests run anywhere; a
    cluster session must name a shared folder itself.
    """
    sc = spark.sparkContext
    found = None
    try:
        found = sc.getCheckpointDir()
    except Exception:
        found = None
    if not found:
        found = sc.getConf().get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for lake output and checkpoints"
        )
    import tempfile

    local = tempfile.mkdtemp(prefix="forumlake-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one job's output."""
    root = checkpoint_root(spark)
    path = f"{root}/forumlake/{purpose}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
