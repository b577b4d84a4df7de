"""Care of a stored silver lake: repair of faulty hours, and upgrade of rows written under an older schema.

Both rewrite whole partitions and leave every partition without need alone, so
their cost follows what is wrong or old, not the size of the lake.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlake import contracts as C
from forumlake.operators.quality import SchemaGateError
from forumlake.plans.posts import derived_columns, same_value
from forumlake.plans.silver import SILVER_PARTITIONS, read_silver
from forumlake.session import new_work_dir, prepare, read_table
from forumlake.sources import lake

ROW = ["source_file", "pos"]


def lake_partitions() -> dict[str, Column]:
    """Partition columns of a silver row; the feed's tag comes from the name of its snapshot file."""
    tag = F.split_part(F.col("source_file"), F.lit("/"), F.lit(3))
    return {"tag": tag} | lake.hour_partition_columns()


def faulty_partitions(rows: DataFrame) -> list[tuple]:
    """Partitions that hold a repeated row or a wrong derived column.

    Copies of a row count wherever they lie: each partition with one is faulty.
    """
    wrong = reduce(or_, [~same_value(name, F.col(name), value) for name, value in derived_columns().items()])
    rows = rows.select(*ROW, *SILVER_PARTITIONS, wrong.alias("wrong"))
    each = rows.groupBy(*ROW).agg(
        F.count(F.lit(1)).alias("copies"), F.max("wrong").alias("wrong"),
        F.collect_set(F.struct(*SILVER_PARTITIONS)).alias("found_in"),
    )
    faulty = each.where((F.col("copies") > 1) | F.col("wrong")).select(F.inline("found_in")).distinct()
    return [tuple(row) for row in faulty.collect()]


def repair_posts(spark: SparkSession, lake_root: str) -> list[tuple]:
    """Repair the post lake in place and return the partitions that were rewritten.

    Of rows with one ``source_file`` and ``pos`` the latest processed stays.
    Derived columns are set right from the row's own base columns. A second
    repair finds nothing and writes nothing.
    """
    rows = read_silver(spark, lake_root, "posts")
    faulty = faulty_partitions(rows)
    if not faulty:
        return []
    partition = F.concat_ws("/", *[F.coalesce(name, F.lit("")) for name in SILVER_PARTITIONS])
    names = ["/".join(value or "" for value in values) for values in faulty]
    columns = [F.col(name).desc_nulls_last() for name, _ in C.silver_columns("posts") if name not in ROW]
    first = Window.partitionBy(*ROW).orderBy(F.col("processed_at").desc_nulls_last(), *columns)
    kept = rows.where(partition.isin(names)).withColumn("copy", F.row_number().over(first)).where("copy = 1")
    right = {
        name: F.when(same_value(name, F.col(name), value), F.col(name)).otherwise(value)
        for name, value in derived_columns().items()
    }
    # The rows are read from the partitions that they will replace.
    repaired = kept.drop("copy").withColumns(right).checkpoint()
    lake.write_partitions(repaired, f"{lake_root}/silver/posts", SILVER_PARTITIONS, faulty)
    return faulty


def silver_repair(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Store post silver as a lake, repair its faulty hours and return its rows."""
    prepare(spark)
    root = lake_root or new_work_dir(spark, "lake")
    rows = read_table(spark, tables_dir, "silver_posts").withColumns(lake_partitions())
    lake.replace_all(rows, f"{root}/silver/posts", SILVER_PARTITIONS)
    repair_posts(spark, root)
    return read_silver(spark, root, "posts").select(
        *ROW, "post_id", "source", "created_date", "engagement_ratio", "comment_density", "content_type",
        "body_length", "age_hours",
    )


def conform_rows(rows: DataFrame, entity: str) -> DataFrame:
    """Rows of any older schema with the contract's columns, in its order and types.

    Columns that the rows lack are null, columns that the contract lacks go,
    and numbers stored as text are numbers again; text that is no number stops
    the job. Rows without a column that the gold merge needs are refused, and
    the error names every one of them.
    """
    found = set(rows.columns)
    if missing := [name for name in C.REQUIRED[entity] if name not in found]:
        raise SchemaGateError(f"{entity} rows lack {', '.join(missing)}")
    return rows.select(
        *[(F.col(n) if n in found else F.lit(None)).cast(kind).alias(n) for n, kind in C.silver_columns(entity)]
    )


def upgrade_silver(old: DataFrame, entity: str, lake_root: str) -> None:
    """Write rows of an older schema into the lake, beside the hours it has.

    Only hours that ``old`` holds are written. An hour that the lake holds
    too is replaced, which lets a broken upgrade run again.
    """
    tag = F.regexp_replace("source", f"^{entity}_", "")
    rows = conform_rows(old, entity).withColumns({"tag": tag} | lake.hour_partition_columns())
    lake.write_partitions(rows, f"{lake_root}/silver/{entity}", SILVER_PARTITIONS)
