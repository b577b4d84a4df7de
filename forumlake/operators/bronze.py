"""Reading raw listing payloads.

A payload is usable when it is exactly one JSON value (a repeated object key
is allowed and its last value wins) holding an array under the key of its
path's entity. Within one (host, entity, tag, hour) partition the first
parseable file by key is used; later parseable files are superseded, and a
chosen file without a listing array leaves its hour empty.

Payloads are parsed once, to Variant, as the first of two elements of an
array. The second is a fixed mark; it is in its place only if the payload is
exactly one value, since the parser ignores whatever follows the array.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.sources.keys import with_day_parts, with_key_parts

END_MARK = "end of payload"
USED = "used"
UNPARSABLE = "unparsable"
SUPERSEDED = "superseded"
NO_LISTING = "no_listing"
REJECTED = "rejected"


def parse_payloads(files: DataFrame, with_parts: Callable[[DataFrame], DataFrame] = with_key_parts) -> DataFrame:
    """Add key parts, ``doc`` (the parsed payload) and ``parseable``.

    Input needs ``file_key`` and ``payload``; other columns pass through.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit(f',"{END_MARK}"]')))
    first, second, third = (F.try_variant_get(wrapped, f"$[{k}]", "variant") for k in range(3))
    ended = F.try_variant_get(second, "$", "string") == END_MARK
    parseable = first.isNotNull() & ended & third.isNull()
    return with_parts(files).withColumns(
        {"doc": F.when(parseable, first), "parseable": F.coalesce(parseable, F.lit(False))}
    )


def listing_of(doc: Column, entity: Column) -> Column:
    """The array under the entity's key, or null when there is none."""
    return (
        F.when(entity == "posts", F.try_variant_get(doc, "$.posts", "array<variant>"))
        .when(entity == "communities", F.try_variant_get(doc, "$.communities", "array<variant>"))
    )


def payload_entity(doc: Column, parseable: Column) -> Column:
    """Entity named by the payload's top-level keys; ``posts`` wins over ``communities``."""
    def has(key: str) -> Column:
        return F.try_variant_get(doc, f"$.{key}", "variant").isNotNull()

    return (
        F.when(~parseable, F.lit("unparsable"))
        .when(has("posts"), F.lit("posts"))
        .when(has("communities"), F.lit("communities"))
        .otherwise(F.lit("none"))
    )


def folder_of(key: Column) -> Column:
    """The snapshot partition of a file: its key without the file's name."""
    return F.regexp_replace(key, "[^/]*$", "")


def classify_files(parsed: DataFrame) -> DataFrame:
    """Give every file a ``status``: used, unparsable, superseded or no_listing.

    Adds ``listing`` (the entity's view array of a used file, else null).
    The ranking window is keyed by the snapshot partition, which holds one or
    two files, so no key is hot.
    """
    part = Window.partitionBy(folder_of(F.col("file_key"))).orderBy(
        F.col("parseable").desc(), F.col("file_key")
    )
    listing = listing_of(F.col("doc"), F.col("entity"))
    ranked = parsed.withColumn("_rank", F.row_number().over(part))
    status = (
        F.when(~F.col("parseable"), F.lit(UNPARSABLE))
        .when(F.col("_rank") > 1, F.lit(SUPERSEDED))
        .when(listing.isNull(), F.lit(NO_LISTING))
        .otherwise(F.lit(USED))
    )
    return (
        ranked.withColumn("status", status)
        .withColumn("listing", F.when(F.col("status") == USED, listing))
        .drop("_rank")
    )


# Most files in shared folders whose keys are broadcast; Spark joins longer lists as it sees fit.
MAX_BROADCAST_FILES = 500_000


def classify_snapshot_files(
    files: DataFrame, entity: str | None = None, max_broadcast: int = MAX_BROADCAST_FILES
) -> DataFrame:
    """Parse snapshot files and give each a ``status``, shuffling as little as possible.

    Nearly every folder holds a single file, which is used if it parses and
    has a listing. A pass over keys finds the folders that hold several. Only
    their files are ranked, and what was decided joins the pass over all files.
    """
    if entity is not None:
        files = with_key_parts(files).where(F.col("entity") == entity).select(*files.columns)
    folder = folder_of(F.col("file_key")).alias("_folder")
    shared = files.select(folder).groupBy("_folder").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    few = (shared.agg(F.sum("_n")).first()[0] or 0) <= max_broadcast

    def joined(left: DataFrame, right: DataFrame, on: str, how: str) -> DataFrame:
        return left.join(F.broadcast(right) if few else right, on, how)

    crowded = joined(files.select("*", folder), shared.select("_folder"), "_folder", "left_semi").drop("_folder")
    decided = classify_files(parse_payloads(crowded)).select("file_key", F.col("status").alias("_decided"))
    listing = listing_of(F.col("doc"), F.col("entity"))
    alone = (
        F.when(~F.col("parseable"), F.lit(UNPARSABLE)).when(listing.isNull(), F.lit(NO_LISTING)).otherwise(F.lit(USED))
    )
    out = joined(parse_payloads(files), decided, "file_key", "left")
    out = out.withColumn("status", F.coalesce("_decided", alone)).drop("_decided")
    return out.withColumn("listing", F.when(F.col("status") == USED, listing))


def decide_daily_files(files: DataFrame, entity: str) -> DataFrame:
    """``file_key`` and ``status`` of an entity's files where a whole day has one snapshot.

    All files below a day's folder compete, whether or not their keys name an
    hour. The first parseable one by key is the day's, with a listing or not.
    Only keys and flags are shuffled; keys must be unique.
    """
    parsed = parse_payloads(files, with_day_parts).where(F.col("entity") == entity)
    listed = listing_of(F.col("doc"), F.col("entity")).isNotNull()
    day = F.regexp_replace("file_key", "(hour=[0-9]{2}/)?[^/]*$", "")
    flags = parsed.select("file_key", day.alias("folder"), "parseable", listed.alias("listed"))
    first = Window.partitionBy("folder").orderBy(F.desc("parseable"), "file_key")
    status = (
        F.when(~F.col("parseable"), F.lit(UNPARSABLE))
        .when(F.col("place") > 1, F.lit(SUPERSEDED))
        .when(~F.col("listed"), F.lit(NO_LISTING))
        .otherwise(F.lit(USED))
    )
    return flags.withColumn("place", F.row_number().over(first)).select("file_key", status.alias("status"))


def explode_views(used: DataFrame) -> DataFrame:
    """One row per element of ``listing``: ``pos`` (0-based) and ``view``."""
    return used.select("*", F.posexplode("listing").alias("pos", "view")).drop("listing")
