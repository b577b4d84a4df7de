"""Table contracts: silver and gold column lists, types and required columns.

Silver keeps two extra columns beside the contract: ``snapshot_hour`` (the hour
of the snapshot, from its key) and ``pos`` (the view's 0-based position in the
listing). Gold is silver without ``source``, with ``sources`` appended, keyed
per UTC ``day``.
"""

from __future__ import annotations

from pyspark.sql import types as T

POST_BASE = [
    ("post_id", "bigint"),
    ("title", "string"),
    ("body", "string"),
    ("url", "string"),
    ("community_id", "bigint"),
    ("community_name", "string"),
    ("creator_id", "bigint"),
    ("published_date", "string"),
    ("score", "bigint"),
    ("num_comments", "bigint"),
    ("upvotes", "bigint"),
    ("downvotes", "bigint"),
    ("creator_name", "string"),
    ("is_nsfw", "boolean"),
    ("featured_community", "boolean"),
    ("featured_local", "boolean"),
]

COMMUNITY_BASE = [
    ("community_name", "string"),
    ("title", "string"),
    ("description", "string"),
    ("subscribers", "bigint"),
    ("is_nsfw", "boolean"),
    ("url", "string"),
    ("published_date", "string"),
    ("instance", "string"),
    ("posts_count", "bigint"),
    ("comments_count", "bigint"),
    ("users_active_week", "bigint"),
    ("icon", "string"),
    ("banner", "string"),
]

METADATA = [("source", "string"), ("created_date", "string"), ("processed_at", "string")]

POST_ENRICHMENT = [
    ("engagement_ratio", "double"),
    ("comment_density", "double"),
    ("content_type", "string"),
    ("body_length", "bigint"),
    ("age_hours", "double"),
]

COMMUNITY_ENRICHMENT = [
    ("description_length", "bigint"),
    ("is_active_community", "boolean"),
    ("age_hours", "double"),
]

LINEAGE = [("source_file", "string"), ("run_id", "string")]

SILVER_EXTRA = [("snapshot_hour", "timestamp"), ("pos", "int")]

SILVER_POSTS = POST_BASE + METADATA + POST_ENRICHMENT + LINEAGE
SILVER_COMMUNITIES = COMMUNITY_BASE + METADATA + COMMUNITY_ENRICHMENT + LINEAGE

# Columns the gold merge needs before it may run.
REQUIRED_POSTS = [
    "post_id", "title", "body", "url", "community_id", "community_name",
    "creator_id", "created_date", "score", "num_comments", "processed_at",
]
REQUIRED_COMMUNITIES = [
    "community_name", "title", "description", "subscribers", "is_nsfw", "url",
    "created_date", "processed_at",
]

ENTITIES = ("posts", "communities")

SILVER = {"posts": SILVER_POSTS, "communities": SILVER_COMMUNITIES}
REQUIRED = {"posts": REQUIRED_POSTS, "communities": REQUIRED_COMMUNITIES}
KEY = {"posts": "post_id", "communities": "community_name"}


def silver_columns(entity: str, with_extra: bool = True) -> list[tuple[str, str]]:
    cols = list(SILVER[entity])
    return cols + SILVER_EXTRA if with_extra else cols


def gold_columns(entity: str) -> list[tuple[str, str]]:
    """Gold columns after ``day``: silver without ``source``, plus ``sources``."""
    return [c for c in SILVER[entity] if c[0] != "source"] + [("sources", "array<string>")]


def ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in columns)


def struct_type(columns: list[tuple[str, str]]) -> T.StructType:
    return T.StructType.fromDDL(ddl(columns))
